"""Artist affinity: connected components of the co-purchase graph.

Edges are artist pairs sharing at least ``min_count`` invoices (computed
with ``baskets.item_pairs``).  Components come from iterated min-label
propagation with label jumps, by DataFrame joins; lineage is cut with
``checkpoint()``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.baskets import invoice_items, item_pairs
from tillroll.session import checkpoint_dir
from tillroll.sources.store import Store


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for an undirected edge list (src, dst); component = smallest node id.

    Every round a node takes the least label of its neighbours and then that label's own label, so
    the labels of a long chain meet in a few rounds.
    """
    checkpoint_dir(edges.sparkSession)
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.distinct().checkpoint()
    labels = both.groupBy(F.col("src").alias("node")).agg(F.least("node", F.min("dst")).alias("component")).checkpoint()
    while True:
        offers = (
            both.join(labels.select(F.col("node").alias("dst"), F.col("component").alias("offer")), "dst")
            .groupBy(F.col("src").alias("node"))
            .agg(F.min("offer").alias("offer"))
        )
        nearest = labels.join(offers, "node").withColumn("nearest", F.least("component", "offer"))
        next_label = labels.select(F.col("node").alias("nearest"), F.col("component").alias("further"))
        moved = nearest.join(next_label, "nearest").select(
            "node", F.least("nearest", "further").alias("new"), F.col("component").alias("old")
        ).checkpoint()
        labels = moved.select("node", F.col("new").alias("component"))
        if moved.where("new != old").isEmpty():
            return labels


def artist_affinity_components(store: Store, min_count: int = 5) -> DataFrame:
    """Artists with at least one strong co-purchase link, with component id and size."""
    edges = item_pairs(invoice_items(store, "artist"), min_count, store.invoice_line.count()).select(
        F.col("item_a").alias("src"), F.col("item_b").alias("dst")
    )
    labels = connected_components(edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("artist_id"), F.col("component").alias("component_id"), "component_size"
    )


ARTIST_AFFINITY_COMPONENTS_SQL = """
WITH RECURSIVE it AS (
  SELECT DISTINCT il.invoice_id, al.artist_id
  FROM invoice_line il JOIN track t ON il.track_id = t.track_id JOIN album al ON t.album_id = al.album_id),
e AS (
  SELECT a.artist_id AS s, b.artist_id AS d FROM it a JOIN it b ON a.invoice_id = b.invoice_id AND a.artist_id < b.artist_id
  GROUP BY 1, 2 HAVING COUNT(*) >= 5),
u AS (SELECT s, d FROM e UNION SELECT d, s FROM e),
reach(node, other) AS (
  SELECT s, s FROM u
  UNION
  SELECT reach.node, u.d FROM reach JOIN u ON reach.other = u.s),
comp AS (SELECT node, MIN(other) AS component_id FROM reach GROUP BY node)
SELECT node AS artist_id, component_id, COUNT(*) OVER (PARTITION BY component_id) AS component_size FROM comp
"""
