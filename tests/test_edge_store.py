"""A small hand-built store with edge cases and answers worked out by hand.

All rows are made up for the test.  Dates are midnight unless shown; every
quantity is 1; billing places equal the customer's residence.
"""

import datetime as dt
from decimal import Decimal

import pytest

from tillroll.operators import campaigns, customers, sales
from tillroll.sources.schemas import SCHEMAS
from tillroll.sources.store import Store

D = Decimal


def _frame(spark, table, rows):
    schema = SCHEMAS[table]
    names = schema.fieldNames()
    full = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, schema)


@pytest.fixture(scope="module")
def edge_store(spark):
    customers_ = [
        dict(customer_id=1, first_name="Ann", last_name="Lee", city="Austin", state="TX", country="USA", address="a"),
        dict(customer_id=2, first_name="Ann", last_name="Lee", city="Boston", state="MA", country="USA", address="b"),
        dict(customer_id=3, first_name="Bo", last_name="Kim", city="Oslo", state=None, country="Norway", address="c"),
        dict(customer_id=4, first_name="Cy", last_name=None, city="Austin", state="TX", country="USA", address="d"),
    ]
    place = {c["customer_id"]: c for c in customers_}

    def invoice(iid, cid, when, total):
        c = place[cid]
        return dict(invoice_id=iid, customer_id=cid, invoice_date=when, billing_city=c["city"],
                    billing_state=c["state"], billing_country=c["country"], total=D(total), billing_address="x")

    t = dt.datetime
    invoices = [
        invoice(1, 1, t(2017, 1, 31), "3.00"), invoice(2, 1, t(2017, 2, 28), "1.00"),
        invoice(3, 2, t(2017, 3, 31, 10), "1.00"), invoice(4, 3, t(2017, 2, 1), "2.00"),
        invoice(5, 3, t(2020, 12, 30), "2.00"), invoice(6, 2, t(2020, 9, 30), "4.00"),
    ]
    lines = [(1, 1), (1, 2), (2, 1), (3, 3), (4, 2), (5, 1), (5, 5)]
    tracks = [(1, "One", 1, 1, "1.00"), (2, "Two", 2, 2, "2.00"), (3, "Three", 3, 3, "1.00"),
              (4, "Four", 3, 1, "1.00"), (5, "Five", None, None, "1.00")]
    return Store(
        genre=_frame(spark, "genre", [dict(genre_id=1, name="Rock"), dict(genre_id=2, name="Jazz"), dict(genre_id=3, name="Pop")]),
        artist=_frame(spark, "artist", [dict(artist_id=1, name="North"), dict(artist_id=2, name="South")]),
        album=_frame(spark, "album", [dict(album_id=1, title="Hits", artist_id=1), dict(album_id=2, title="Hits", artist_id=2),
                                      dict(album_id=3, title="Solo", artist_id=2)]),
        track=_frame(spark, "track", [dict(track_id=i, name=n, album_id=a, genre_id=g, unit_price=D(p), media_type_id=1,
                                           milliseconds=1) for i, n, a, g, p in tracks]),
        employee=_frame(spark, "employee", []),
        campaign=_frame(spark, "campaign", []),
        patron=_frame(spark, "patron", customers_),
        invoice=_frame(spark, "invoice", invoices),
        invoice_line=_frame(spark, "invoice_line", [dict(invoice_line_id=k, invoice_id=i, track_id=tr, quantity=1,
                                                         unit_price=D("1.00")) for k, (i, tr) in enumerate(lines)]),
        activity=_frame(spark, "activity", []),
    )


def test_top_customers_merges_namesakes_and_ranks_non_buyers_last(edge_store):
    rows = [tuple(r) for r in customers.top_customers_per_country(edge_store).collect()]
    assert rows == [("Norway", "Bo", "Kim"), ("USA", "Ann", "Lee"), ("USA", "Cy", None)]


def test_multi_genre_needs_one_name_with_three_genres(edge_store):
    assert [r[0] for r in customers.multi_genre_customers(edge_store, 3).collect()] == ["Ann Lee"]


def test_genre_rank_ties_share_a_rank(edge_store):
    got = {(r.name, r.sale_performance, r.rank) for r in sales.genre_rank(edge_store, "USA").collect()}
    assert got == {("Rock", 2.0, 1), ("Jazz", 2.0, 1), ("Pop", 1.0, 2)}


def test_tenure_segments_fan_out_header_totals(edge_store):
    got = {r.category: (r.total_spending, r.basket_size, r.customer_count)
           for r in customers.tenure_segments(edge_store).collect()}
    assert got == {"Long-term Customer": (6.0, 3, 1), "Short-term Customer": (8.0, 4, 2)}


def test_country_purchase_summary_weights_by_lines(edge_store):
    got = {r[0]: (r[1], round(r[2], 2), r[3]) for r in sales.country_purchase_summary(edge_store).collect()}
    assert got == {"USA": (2, 2.4, 4), "Norway": (1, 2.0, 3)}


def test_props_are_one_json_object_and_nothing_else(spark):
    # made-up properties, most of them broken on purpose
    texts = ['{"page":"a"}', ' {"page":"a"} ', '{"page":"a"} xyz', '{"page":"a"}{"page":"b"}', '{"page":"a"},"b":1',
             '{"page":"a"}}', '{"page":"a"}]', '["a"]', "", None]
    rows = [dict(event_id=i, received_ts=dt.datetime(2020, 1, 1), props=t) for i, t in enumerate(texts)]
    got = campaigns.activity_props(Store(activity=_frame(spark, "activity", rows))).orderBy("event_id").collect()
    assert [r.props_status for r in got] == ["ok", "ok"] + ["invalid"] * 7 + ["missing"]
    assert [r.page for r in got] == ["a", "a"] + [None] * 8
