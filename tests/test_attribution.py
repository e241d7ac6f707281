"""Last-click attribution at its boundaries, on a few made-up events."""

import datetime as dt
from decimal import Decimal

from tillroll.operators import campaigns
from tillroll.sources.schemas import SCHEMAS
from tillroll.sources.store import Store


def _store(spark, events):
    empty = {name: spark.createDataFrame([], schema) for name, schema in SCHEMAS.items()}
    names = SCHEMAS["activity"].fieldNames()
    rows = [tuple(e.get(n) for n in names) for e in events]
    empty["activity"] = spark.createDataFrame(rows, SCHEMAS["activity"])
    return Store(**empty)


def test_seven_day_window_is_exact_and_ties_pick_lowest_campaign(spark):
    t0 = dt.datetime(2020, 3, 1, 12, 0, 0)
    week = dt.timedelta(days=7)

    def event(i, customer, ts, action, campaign=None, amount=None):
        return dict(event_id=i, customer_id=customer, ts=ts, received_ts=ts, action=action,
                    campaign_id=campaign, amount=None if amount is None else Decimal(amount))

    events = [
        event(1, 1, t0, "click", 5),
        event(2, 1, t0 + week, "purchase", amount="10.00"),
        event(3, 2, t0, "click", 6),
        event(4, 2, t0 + week + dt.timedelta(microseconds=500_000), "purchase", amount="20.00"),
        event(5, 3, t0, "click", 9),
        event(6, 3, t0, "click", 8),
        event(7, 3, t0, "purchase", amount="30.00"),
        event(8, 3, t0 + dt.timedelta(days=3), "purchase", amount="40.00"),
    ]
    got = {r.campaign_id: (r.purchases, r.amount, r.customers)
           for r in campaigns.campaign_attribution(_store(spark, events), 7).collect()}
    assert got == {5: (1, 10.0, 1), 8: (2, 70.0, 1)}
