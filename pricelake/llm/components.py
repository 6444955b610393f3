"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.sources.workspace import stage_parquet


def _to_smallest(rows: DataFrame, near: str, far: str) -> DataFrame:
    """``rows`` with ``low``, the smallest of a node and its neighbours."""
    low = rows.groupBy(near).agg(F.min(far).alias("m")).select(near, F.least(near, "m").alias("low"))
    return rows.join(low, near)


def connected(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a, b``).

    A component is named by its smallest node.  Two steps alternate until
    nothing changes: every node ties its larger neighbours to the smallest
    node it knows, then its smaller ones.  Chains shrink quickly this way, and
    a node with very many neighbours is reduced to its minimum before any
    shuffle.  Each round is written to the shared work folder.
    """
    edges, _ = stage_parquet(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    seen = None
    while True:
        # Compares whole rounds by their size and a sum of hashes.
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
        both = edges.union(edges.select("b", "a"))
        larger = _to_smallest(both, "a", "b").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = larger.where("a <> b").distinct()
        smaller = _to_smallest(larger, "a", "b")
        smaller = smaller.select(F.col("b").alias("a"), F.col("low").alias("b")).union(smaller.select("a", "low"))
        edges, _ = stage_parquet(smaller.where("a <> b").distinct(), "links")
    names = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(names)
