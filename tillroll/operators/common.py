"""Building blocks shared by several analyses.

The line tables are the largest inputs, so shared helpers aggregate lines
down to one row per key (track, invoice, customer) before joining them to
dimension tables: the big joins then move aggregates, not raw lines, and
partial aggregation absorbs hot keys such as a single best-selling track.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.sources.store import Store

ROWS_PER_TASK = 500_000


def billed_invoices(store: Store, country_filter: Column) -> DataFrame:
    """Invoice ids (with total) whose billing country satisfies ``country_filter``."""
    return store.invoice.where(country_filter).select("invoice_id", "total")


def lines_of(store: Store, invoices: DataFrame) -> DataFrame:
    """Invoice lines whose invoice is among ``invoices`` (a semi-join on invoice_id)."""
    return store.invoice_line.join(invoices.select("invoice_id"), "invoice_id", "left_semi")


def quantity_by_track(lines: DataFrame, *keys: str) -> DataFrame:
    """Summed quantity per track (and optional extra keys); NULL when every quantity is NULL."""
    return lines.groupBy(*keys, "track_id").agg(F.sum("quantity").alias("qty"))


def priced_tracks(per_track: DataFrame, store: Store, *track_cols: str) -> DataFrame:
    """Join per-track quantities to the catalogue and price them.

    ``revenue`` = catalogue unit_price times the summed quantity, exact; rows
    whose track is missing from the catalogue drop out.
    """
    tracks = store.track.select("track_id", "unit_price", *track_cols)
    return per_track.join(tracks, "track_id").withColumn("revenue", F.col("unit_price") * F.col("qty"))


def full_name(first: str = "first_name", last: str = "last_name") -> Column:
    """first_name, a space, last_name; NULL when either part is NULL."""
    return F.concat(F.col(first), F.lit(" "), F.col(last))


def spread(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df`` of about ``rows`` rows, dealt out by ``keys`` so that a task's share doesn't grow with the table.

    Spark merges small shuffle partitions by their compressed size, and rows of a few numbers take many
    times that in memory.
    """
    parts = max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))
    return df.repartition(parts, *keys)


def bucketed_scan(
    df: DataFrame,
    key: str,
    bucket: Column,
    order: list[Column | str],
    lag_cols: tuple[str, ...] = (),
    sum_cols: tuple[str, ...] = (),
) -> DataFrame:
    """Per-key ``lag`` and running sums without putting a whole key in one task.

    A plain ``Window.partitionBy(key)`` sends every row of a key to a single
    task, so one very active customer would become one huge task.  Here rows
    are split into (key, bucket) partitions, where ``bucket`` is a
    monotone coarsening of the order (for example the day of a timestamp).
    Each bucket is scanned locally; a second window over one summary row per
    (key, bucket) carries the last row and the running total of earlier
    buckets forward, and a join on (key, bucket) stitches them back.

    Adds ``prev_<c>`` (value of ``c`` on the previous row of the key, NULL on
    the first) for each ``lag_cols`` and ``running_<c>`` (sum of ``c`` over
    this and all earlier rows of the key) for each ``sum_cols``.  ``order``
    must be a total order within a key.
    """
    ordered = [F.col(c) if isinstance(c, str) else c for c in order]
    rows = df.withColumn("_bucket", bucket)
    local = Window.partitionBy(key, "_bucket").orderBy(*ordered)
    running = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("_pos", F.row_number().over(local))
    for c in lag_cols:
        rows = rows.withColumn(f"_lag_{c}", F.lag(c).over(local))
    for c in sum_cols:
        rows = rows.withColumn(f"_run_{c}", F.sum(c).over(running))

    order_key = F.struct(*ordered)
    summary_aggs = [F.max_by(F.col(c), order_key).alias(f"_last_{c}") for c in lag_cols]
    summary_aggs += [F.sum(c).alias(f"_total_{c}") for c in sum_cols]
    summary = rows.groupBy(key, "_bucket").agg(*summary_aggs)
    across = Window.partitionBy(key).orderBy("_bucket")
    before = across.rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(
        key, "_bucket",
        *[F.lag(f"_last_{c}").over(across).alias(f"_carry_{c}") for c in lag_cols],
        *[F.sum(f"_total_{c}").over(before).alias(f"_before_{c}") for c in sum_cols],
    )
    out = rows.join(carried, [key, "_bucket"])
    for c in lag_cols:
        out = out.withColumn(f"prev_{c}", F.when(F.col("_pos") == 1, F.col(f"_carry_{c}")).otherwise(F.col(f"_lag_{c}")))
    for c in sum_cols:
        total = F.col(f"_run_{c}")
        out = out.withColumn(
            f"running_{c}",
            F.when(F.col(f"_before_{c}").isNull(), total)
            .when(total.isNull(), F.col(f"_before_{c}"))
            .otherwise(total + F.col(f"_before_{c}")),
        )
    helper = ["_bucket", "_pos"] + [f"_{p}_{c}" for c in lag_cols for p in ("lag", "carry")]
    helper += [f"_{p}_{c}" for c in sum_cols for p in ("run", "before")]
    return out.drop(*helper)


def global_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add the 1-based position of each row under a total ``order``, computed in parallel.

    Rows are range-partitioned on the order and sorted within partitions; a
    row's position is the size of all earlier partitions plus its index in its
    own.  The sorted rows are checkpointed so both passes see the same
    partitions (range boundaries come from sampling).  Only one count per
    partition reaches the window that computes offsets.
    """
    spark = df.sparkSession
    from tillroll.session import checkpoint_dir

    checkpoint_dir(spark)
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    sorted_rows = (
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("long"), 33))
        .checkpoint(eager=True)
    )
    sizes = sorted_rows.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_pid",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    return (
        sorted_rows.join(offsets, "_pid")
        .withColumn(name, F.col("_offset") + F.col("_local") + 1)
        .drop("_pid", "_local", "_offset")
    )


def rank_by(df: DataFrame, value: str, name: str = "rank", descending: bool = True) -> DataFrame:
    """SQL ``RANK()`` of ``value`` over the whole frame (gaps after ties, NULL last), in parallel.

    A row's rank is the smallest sorted position among rows with the same
    value; positions come from ``global_position``, so no single task sees
    every row the way an unpartitioned window would.  The input is
    checkpointed first, so its plan runs once for the sort, the sample of
    range bounds and the final join.
    """
    from tillroll.session import checkpoint_dir

    checkpoint_dir(df.sparkSession)
    df = df.checkpoint(eager=True)
    order = F.desc_nulls_last(value) if descending else F.asc_nulls_last(value)
    positions = global_position(df.select(value), [order], "_p")
    first = positions.groupBy(value).agg(F.min("_p").alias(name)).withColumnRenamed(value, "_v")
    return df.join(first, df[value].eqNullSafe(first["_v"])).drop("_v")
