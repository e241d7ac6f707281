"""Campaign measurement and the raw activity feed.

The feed is delivered at least once: exact repeats and later re-sends share
an ``event_id``, so every analysis first keeps one copy per event id.

Spark has no range join, so "event inside a campaign window" is an
equi-join on the calendar day (each campaign exploded into the days its
window touches, a table bounded by the sum of campaign lengths) followed by
the exact timestamp test.  Attribution looks back a bounded time, so it is
computed per (customer, week bucket) with the last click of the previous
week carried in, instead of one window over all of a customer's history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import micros_between
from tillroll.functions.money import as_double, ratio
from tillroll.operators.common import bucketed_scan
from tillroll.sources.store import Store


def unique_events(activity: DataFrame) -> DataFrame:
    """One row per event id: the copy with the smallest ``received_ts``.

    Copies of an event carry the same content, so a grouped ``min_by`` keeps
    the first-arriving copy with one aggregation on event id.
    """
    cols = [c for c in activity.columns if c != "event_id"]
    first = activity.groupBy("event_id").agg(F.min_by(F.struct(*cols), F.col("received_ts")).alias("e"))
    return first.select("event_id", *[F.col(f"e.{c}").alias(c) for c in cols])


def campaign_days(campaigns: DataFrame, start: F.Column, end: F.Column) -> DataFrame:
    """campaigns with one row per calendar day touched by [start, end]."""
    return campaigns.where(end >= start).withColumn(
        "day", F.explode(F.sequence(F.to_date(start), F.to_date(end), F.expr("INTERVAL 1 DAY")))
    )


def campaign_reach(store: Store) -> DataFrame:
    """Per campaign and participant residence country: participants, views, clicks, click rate.

    Events count when tagged with an existing campaign and timed inside its
    window.  Events are reduced to one row per (campaign, customer) before the
    patron lookup; anonymous events fall in country NULL.
    """
    tagged = unique_events(
        store.activity.select("event_id", "received_ts", "customer_id", "ts", "action", "campaign_id")
    ).where(F.col("campaign_id").isNotNull())
    windows = store.campaign.select("campaign_id", "start_ts", "end_ts")
    inside = tagged.join(windows, "campaign_id").where(
        (F.col("ts") >= F.col("start_ts")) & (F.col("ts") < F.col("end_ts"))
    )
    per_customer = inside.groupBy("campaign_id", "customer_id").agg(
        F.count_if(F.col("action") == "view").alias("views"),
        F.count_if(F.col("action") == "click").alias("clicks"),
    )
    per_country = (
        per_customer.join(store.patron.select("customer_id", "country"), "customer_id", "left")
        .groupBy("campaign_id", "country")
        .agg(
            F.count("customer_id").alias("participants"),
            F.sum("views").alias("views"),
            F.sum("clicks").alias("clicks"),
        )
    )
    return per_country.select(
        "campaign_id", "country", "participants", F.col("views").cast("long"), F.col("clicks").cast("long"),
        ratio("clicks", "views").alias("click_rate"),
    )


CAMPAIGN_REACH_SQL = """
WITH e AS (SELECT * FROM (SELECT * FROM activity QUALIFY ROW_NUMBER() OVER (PARTITION BY event_id ORDER BY received_ts) = 1) WHERE campaign_id IS NOT NULL),
i AS (SELECT e.* FROM e JOIN campaign c ON e.campaign_id = c.campaign_id AND e.ts >= c.start_ts AND e.ts < c.end_ts)
SELECT i.campaign_id, p.country, COUNT(DISTINCT i.customer_id) AS participants,
       COUNT(CASE WHEN action = 'view' THEN 1 END) AS views, COUNT(CASE WHEN action = 'click' THEN 1 END) AS clicks,
       CAST(COUNT(CASE WHEN action = 'click' THEN 1 END) AS DOUBLE)
         / NULLIF(CAST(COUNT(CASE WHEN action = 'view' THEN 1 END) AS DOUBLE), 0) AS click_rate
FROM i LEFT JOIN patron p ON i.customer_id = p.customer_id
GROUP BY i.campaign_id, p.country
"""


def purchase_events(store: Store) -> DataFrame:
    """Purchase events, each event id once (its first-arriving copy)."""
    events = unique_events(store.activity.select("event_id", "received_ts", "customer_id", "ts", "action", "amount"))
    return events.where(F.col("action") == "purchase").select("event_id", "customer_id", "ts", "amount")


def campaign_reactivation(store: Store, gap_days: int = 90) -> DataFrame:
    """Per campaign: customers whose purchase in its window came at least ``gap_days`` after their previous one.

    The previous purchase is the latest one with a strictly smaller time.
    Any purchase inside the window counts, whatever its campaign tag.
    """
    times = purchase_events(store).where(F.col("customer_id").isNotNull()).select("customer_id", "ts").distinct()
    scanned = bucketed_scan(times, "customer_id", F.to_date("ts"), ["ts"], lag_cols=("ts",))
    reactivating = scanned.where(
        F.col("prev_ts").isNotNull() & (F.col("ts") >= F.col("prev_ts") + F.make_interval(days=F.lit(gap_days)))
    ).select("customer_id", "ts", F.to_date("ts").alias("day"))
    days = campaign_days(store.campaign.select("campaign_id", "start_ts", "end_ts"), F.col("start_ts"), F.col("end_ts"))
    hits = (
        reactivating.join(days, "day")
        .where((F.col("ts") >= F.col("start_ts")) & (F.col("ts") < F.col("end_ts")))
        .groupBy("campaign_id")
        .agg(F.count_distinct("customer_id").alias("reactivated"))
    )
    return store.campaign.select("campaign_id").join(hits, "campaign_id", "left").select(
        "campaign_id", F.coalesce("reactivated", F.lit(0)).alias("reactivated")
    )


CAMPAIGN_REACTIVATION_SQL = """
WITH p AS (SELECT DISTINCT customer_id, ts FROM (SELECT * FROM activity QUALIFY ROW_NUMBER() OVER (PARTITION BY event_id ORDER BY received_ts) = 1) WHERE action = 'purchase' AND customer_id IS NOT NULL),
g AS (SELECT customer_id, ts, LAG(ts) OVER (PARTITION BY customer_id ORDER BY ts) AS prev FROM p),
r AS (SELECT * FROM g WHERE prev IS NOT NULL AND ts >= prev + INTERVAL 90 DAY)
SELECT c.campaign_id, COUNT(DISTINCT r.customer_id) AS reactivated
FROM campaign c LEFT JOIN r ON r.ts >= c.start_ts AND r.ts < c.end_ts
GROUP BY c.campaign_id
"""


def campaign_attribution(store: Store, days: int = 7) -> DataFrame:
    """Credit each purchase to the campaign of the customer's latest click at most ``days`` before it.

    A click at the same time as the purchase counts; among clicks at the same
    time the lowest campaign id wins.  Rows are split into (customer, bucket
    of ``days`` calendar days); since the look-back is at most ``days``, the
    last click of the previous bucket is the only older candidate, so it is
    carried in as a seed row.
    """
    events = unique_events(
        store.activity.select("event_id", "received_ts", "customer_id", "ts", "action", "campaign_id", "amount")
    ).where(F.col("customer_id").isNotNull())
    bucket = F.floor(F.datediff(F.to_date("ts"), F.lit("1970-01-01").cast("date")) / days).cast("long")
    clicks = events.where((F.col("action") == "click") & F.col("campaign_id").isNotNull()).select(
        "customer_id", "ts", "campaign_id", bucket.alias("bucket"), F.lit(0).alias("kind"),
        F.lit(None).cast("decimal(12,2)").alias("amount"),
    )
    purchases = events.where((F.col("action") == "purchase") & F.col("amount").isNotNull()).select(
        "customer_id", "ts", F.lit(None).cast("long").alias("campaign_id"), bucket.alias("bucket"),
        F.lit(1).alias("kind"), "amount",
    )
    seeds = (
        clicks.groupBy("customer_id", "bucket")
        .agg(F.max(F.struct("ts", (-F.col("campaign_id")).alias("neg"), "campaign_id")).alias("last"))
        .select(
            "customer_id", F.col("last.ts").alias("ts"), F.col("last.campaign_id").alias("campaign_id"),
            (F.col("bucket") + 1).alias("bucket"), F.lit(0).alias("kind"),
            F.lit(None).cast("decimal(12,2)").alias("amount"),
        )
    )
    rows = clicks.unionByName(seeds).unionByName(purchases)
    order = Window.partitionBy("customer_id", "bucket").orderBy(
        "ts", "kind", F.desc_nulls_last("campaign_id")
    ).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    latest_click = F.last(F.when(F.col("kind") == 0, F.struct("ts", "campaign_id")), ignorenulls=True).over(order)
    credited = (
        rows.withColumn("click", latest_click)
        .where(
            (F.col("kind") == 1) & F.col("click").isNotNull()
            & (micros_between("click.ts", "ts") <= days * 86_400_000_000)
        )
        .select("customer_id", "amount", F.col("click.campaign_id").alias("campaign_id"))
    )
    return credited.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("purchases"),
        as_double(F.sum("amount")).alias("amount"),
        F.count_distinct("customer_id").alias("customers"),
    )


CAMPAIGN_ATTRIBUTION_SQL = """
WITH e AS (SELECT * FROM (SELECT * FROM activity QUALIFY ROW_NUMBER() OVER (PARTITION BY event_id ORDER BY received_ts) = 1) WHERE customer_id IS NOT NULL),
c AS (SELECT customer_id, ts, campaign_id FROM e WHERE action = 'click' AND campaign_id IS NOT NULL),
p AS (SELECT event_id, customer_id, ts, amount FROM e WHERE action = 'purchase' AND amount IS NOT NULL),
m AS (
  SELECT p.event_id, p.customer_id, p.amount, c.campaign_id,
         ROW_NUMBER() OVER (PARTITION BY p.event_id ORDER BY c.ts DESC, c.campaign_id) AS rn
  FROM p JOIN c ON c.customer_id = p.customer_id AND c.ts <= p.ts AND c.ts >= p.ts - INTERVAL 7 DAY)
SELECT campaign_id, COUNT(*) AS purchases, CAST(SUM(amount) AS DOUBLE) AS amount,
       COUNT(DISTINCT customer_id) AS customers
FROM m WHERE rn = 1 GROUP BY campaign_id
"""


def late_activity_report(store: Store, late_after_seconds: int = 3600) -> DataFrame:
    """Per calendar day of event time: events, late arrivals and the worst delay in seconds."""
    first = unique_events(store.activity.select("event_id", "received_ts", "ts"))
    delay = micros_between("ts", "received_ts")
    return first.groupBy(F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(delay > late_after_seconds * 1_000_000).alias("late_events"),
        F.floor(F.max(delay) / 1_000_000).cast("long").alias("max_delay_seconds"),
    )


LATE_ACTIVITY_REPORT_SQL = """
WITH f AS (SELECT event_id, ts, received_ts AS r FROM (SELECT * FROM activity QUALIFY ROW_NUMBER() OVER (PARTITION BY event_id ORDER BY received_ts) = 1))
SELECT CAST(ts AS DATE) AS day, COUNT(*) AS events,
       COUNT(CASE WHEN date_diff('microsecond', ts, r) > 3600000000 THEN 1 END) AS late_events,
       CAST(floor(MAX(date_diff('microsecond', ts, r)) / 1000000) AS BIGINT) AS max_delay_seconds
FROM f GROUP BY 1
"""


def activity_props(store: Store) -> DataFrame:
    """Validate each event's JSON properties and extract page, referrer and device.

    ``props_status`` is 'missing' (NULL), 'invalid' (not one JSON object) or
    'ok'.  Parsing uses Spark's variant type, so it stays in the JVM; a field
    is returned only when it is a top-level string.  ``props`` is kept for
    quarantining invalid rows.

    The parser ignores what follows a complete value.  So the text is parsed as
    the member of an object and again as that of an array: nothing but white
    space can follow it and leave both valid.
    """
    events = unique_events(store.activity.select("event_id", "received_ts", "props"))
    member = F.try_parse_json(F.concat(F.lit('{"v":'), "props", F.lit("}")))
    element = F.try_parse_json(F.concat(F.lit("["), "props", F.lit("]")))
    parsed = events.withColumn("v", F.when(element.isNotNull(), F.variant_get(member, "$.v", "variant")))
    is_object = F.schema_of_variant("v").startswith("OBJECT")
    status = (
        F.when(F.col("props").isNull(), "missing")
        .when(F.col("v").isNull() | ~is_object, "invalid")
        .otherwise("ok")
    )

    def field(name: str) -> F.Column:
        value = F.variant_get("v", f"$.{name}", "variant")
        return F.when(
            (F.col("props_status") == "ok") & (F.schema_of_variant(value) == "STRING"),
            F.variant_get("v", f"$.{name}", "string"),
        )

    with_status = parsed.withColumn("props_status", status)
    return with_status.select(
        "event_id", "props_status", field("page").alias("page"), field("ref").alias("ref"),
        field("device").alias("device"), "props",
    )


ACTIVITY_PROPS_EXTRACT_SQL = """
WITH f AS (SELECT event_id, props FROM (SELECT * FROM activity QUALIFY ROW_NUMBER() OVER (PARTITION BY event_id ORDER BY received_ts) = 1)),
s AS (SELECT event_id, props,
             CASE WHEN props IS NULL THEN 'missing'
                  WHEN NOT json_valid(props) OR json_type(props) <> 'OBJECT' THEN 'invalid'
                  ELSE 'ok' END AS st
      FROM f)
SELECT event_id, st AS props_status,
       CASE WHEN st = 'ok' AND json_type(props, '$.page') = 'VARCHAR' THEN props->>'$.page' END AS page,
       CASE WHEN st = 'ok' AND json_type(props, '$.ref') = 'VARCHAR' THEN props->>'$.ref' END AS ref,
       CASE WHEN st = 'ok' AND json_type(props, '$.device') = 'VARCHAR' THEN props->>'$.device' END AS device
FROM s
"""
