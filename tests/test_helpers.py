"""Shared helpers checked against brute-force computations on small frames built here."""

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import Row, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import micros_between, months_before, whole_days, whole_months
from tillroll.functions.money import rounded_percent
from tillroll.operators.common import bucketed_scan, global_position


def _rows_with_hot_key(n=400, seed=3):
    rng = random.Random(seed)
    base = dt.datetime(2020, 1, 1)
    rows = []
    for i in range(n):
        key = 1 if rng.random() < 0.4 else rng.randint(2, 9)
        ts = base + dt.timedelta(minutes=rng.randint(0, 60 * 24 * 20))
        value = None if rng.random() < 0.05 else Decimal(rng.randint(-500, 5000)) / 100
        rows.append(Row(k=key, ts=ts, id=i, v=value))
    return rows


def test_bucketed_scan_matches_plain_window(spark):
    df = spark.createDataFrame(_rows_with_hot_key(), "k long, ts timestamp_ntz, id long, v decimal(12,2)")
    scanned = bucketed_scan(df, "k", F.to_date("ts"), ["ts", "id"], lag_cols=("v", "ts"), sum_cols=("v",))
    w = Window.partitionBy("k").orderBy("ts", "id")
    expected = df.select(
        "id", F.lag("v").over(w).alias("prev_v"), F.lag("ts").over(w).alias("prev_ts"),
        F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("running_v"),
    )
    got = {r.id: (r.prev_v, r.prev_ts, r.running_v) for r in scanned.collect()}
    want = {r.id: (r.prev_v, r.prev_ts, r.running_v) for r in expected.collect()}
    assert got == want


def test_global_position_is_a_permutation_in_order(spark):
    rows = [Row(x=random.Random(i).randint(0, 20), id=i) for i in range(300)]
    df = spark.createDataFrame(rows, "x long, id long")
    got = sorted((r.position, r.x, r.id) for r in global_position(df, [F.desc("x"), F.asc("id")]).collect())
    want = sorted(rows, key=lambda r: (-r.x, r.id))
    assert [p for p, _, _ in got] == list(range(1, 301))
    assert [(x, i) for _, x, i in got] == [(r.x, r.id) for r in want]


def test_whole_months_and_calendar_shift(spark):
    pairs = [
        ("2017-01-31 00:00:00", "2017-02-28 00:00:00", 0),
        ("2017-01-28 10:00:00", "2017-02-28 09:00:00", 0),
        ("2017-01-28 10:00:00", "2017-02-28 10:00:00", 1),
        ("2017-02-01 00:00:00", "2020-12-30 00:00:00", 46),
        ("2019-12-15 00:00:00", "2019-12-15 00:00:00", 0),
    ]
    df = spark.createDataFrame(pairs, "a string, b string, want int").select(
        F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b"), "want"
    )
    for r in df.select(whole_months("a", "b").alias("got"), "want").collect():
        assert r.got == r.want
    shifted = spark.createDataFrame([("2020-05-31 10:30:00",)], "t string").select(
        months_before(F.col("t").cast("timestamp_ntz"), 3).alias("s")
    )
    assert shifted.first().s == dt.datetime(2020, 2, 29, 10, 30)


def test_rounded_percent_is_exact_half_up(spark):
    cases = [(Decimal("1.00"), Decimal("8.00")), (Decimal("2.675"), Decimal("100")), (Decimal("-1.00"), Decimal("8.00")),
             (Decimal("1.00"), Decimal("3.00")), (Decimal("5.00"), Decimal("0"))]
    df = spark.createDataFrame(cases, "n decimal(20,3), d decimal(20,3)")
    for r in df.select("n", "d", rounded_percent("n", "d").alias("p")).collect():
        if r.d == 0:
            assert r.p is None
            continue
        exact = (r.n / r.d * 100).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert Decimal(str(r.p)) == exact


def test_rank_by_matches_sql_rank(spark):
    from tillroll.operators.common import rank_by

    rng = random.Random(5)
    rows = [Row(id=i, v=None if rng.random() < 0.1 else float(rng.randint(0, 30))) for i in range(200)]
    df = spark.createDataFrame(rows, "id long, v double")
    got = {r.id: r.rank for r in rank_by(df, "v").collect()}
    want = {r.id: r.rk for r in df.select("id", F.rank().over(Window.orderBy(F.desc_nulls_last("v"))).alias("rk")).collect()}
    assert got == want


def test_time_differences_ignore_clock_changes(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:  # clocks went from 2 to 3 in the night of 10 March 2019
        rows = [(dt.datetime(2019, 3, 10, 1, 30), dt.datetime(2019, 3, 10, 2, 30, 0, 5)),
                (dt.datetime(2019, 3, 10, 2, 30), dt.datetime(2019, 3, 10, 3, 30)),
                (dt.datetime(2019, 3, 9, 3, 0), dt.datetime(2019, 4, 9, 2, 59, 59))]
        text = spark.createDataFrame([(str(a), str(b)) for a, b in rows], "a string, b string")
        times = text.select(F.col("a").cast("timestamp_ntz"), F.col("b").cast("timestamp_ntz"))
        got = times.select(micros_between("a", "b"), whole_days("a", "b"), whole_months("a", "b")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [r[0] for r in got] == [(b - a) // dt.timedelta(microseconds=1) for a, b in rows]
    assert [r[1:] for r in got] == [(0, 0), (0, 0), (30, 0)]
