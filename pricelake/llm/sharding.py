"""Placing rows on shards by descending a weighted hash tree.

The tree has three levels: regions, racks and shards.  A row starts at the
root and picks one child per level.  Every child draws an exponential
variate ``-ln(u) / weight`` from a hash of the row's key and the child's own
name, and the smallest draw wins.  A child therefore receives its share of
the weight, and a change of one child's weight changes only that child's
draw: rows move into or out of that subtree and never between the others.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm.corpus import read_documents, unit_hash, whole_text

# region name -> rack name -> shard number -> weight
Tree = Mapping[str, Mapping[str, Mapping[int, float]]]

SHARDS_PER_RACK = 4
RACKS_PER_REGION = 2

# Rows of one shard are numbered in at least this many independent groups, and
# in one more for every so many rows, so that groups do not grow with the table.
SLOT_GROUPS = 1024
SLOT_ROWS = 1_000_000


def even_tree(shards: int) -> dict[str, dict[str, dict[int, float]]]:
    """Shards 0 to ``shards - 1`` with weight 1, in full racks and regions."""
    tree: dict[str, dict[str, dict[int, float]]] = {}
    for shard in range(shards):
        rack = shard // SHARDS_PER_RACK
        region = rack // RACKS_PER_REGION
        tree.setdefault(f"region-{region}", {}).setdefault(f"rack-{rack}", {})[shard] = 1.0
    return tree


def with_new_shard(tree: Tree, shard: int, weight: float = 1.0) -> dict:
    """The tree with one more shard, which arrives as a region of its own.

    No existing subtree changes weight, so the only rows that move are those
    the new shard wins.  Putting it into an existing region would also deal
    rows to that region's older shards.
    """
    name = f"region-of-{shard}"
    if name in tree or any(shard in rack for racks in tree.values() for rack in racks.values()):
        raise ValueError(f"shard {shard} is already in the tree")
    return {**tree, name: {f"rack-of-{shard}": {shard: weight}}}


def _pick(key: Column, path: str, weights: Mapping, value) -> Column:
    """``value(child)`` of the child with the smallest weighted draw."""
    live = {child: w for child, w in weights.items() if w > 0}
    if len(live) == 1:
        return value(next(iter(live)))
    draws = [
        F.struct(
            (-F.ln(unit_hash(key, F.lit(f"{path}/{child}"))) / F.lit(float(w))).alias("draw"),
            F.lit(i).alias("child"),
        )
        for i, (child, w) in enumerate(live.items())
    ]
    winner = F.array_min(F.array(*draws))["child"]
    # A switch over the winner descends into one subtree only.
    chosen = None
    for i, child in enumerate(live):
        branch = value(child)
        chosen = F.when(winner == i, branch) if chosen is None else chosen.when(winner == i, branch)
    return chosen


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard that the tree gives a key.  Equal keys, NULL too, share one."""
    rack_weight = {g: {r: sum(s.values()) for r, s in racks.items()} for g, racks in tree.items()}
    region_weight = {g: sum(racks.values()) for g, racks in rack_weight.items()}
    if not any(w > 0 for w in region_weight.values()):
        raise ValueError("the tree has no shard with a positive weight")

    def in_region(region):
        def in_rack(rack):
            shards = tree[region][rack]
            return _pick(key, f"{region}/{rack}", shards, lambda shard: F.lit(int(shard)))
        return _pick(key, region, rack_weight[region], in_rack)

    return _pick(key, "", region_weight, in_region)


def number_in_shard(rows: DataFrame, shard: str, order: list[str], slot: str = "slot") -> DataFrame:
    """Numbers the rows of every shard from 0 without gaps.

    Each shard is cut into hash groups, which are numbered
    side by side and then shifted by the count of the groups before them, so
    no shard is ever sorted in one task.  A column of ``rows`` with the name
    of ``slot`` is replaced.
    """
    rows = rows.drop(slot)
    groups = max(SLOT_GROUPS, rows.count() // SLOT_ROWS)
    group = F.pmod(F.xxhash64(*order), F.lit(groups)).cast("int")
    inner = rows.select(F.struct("*").alias("row"), F.col(shard).alias("s"), group.alias("g"))
    counts = inner.groupBy("s", "g").agg(F.count("*").alias("n"))
    before = counts.selectExpr(
        "s", "g",
        "coalesce(sum(n) OVER (PARTITION BY s ORDER BY g ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start",
    )
    place = "row_number() OVER (PARTITION BY s, g ORDER BY " + ", ".join(f"row.`{c}`" for c in order) + ") - 1"
    # One row for each group of each shard: a millionth of the table's rows in each shard.
    return (
        inner.selectExpr("row", "s", "g", f"{place} AS i")
        .join(F.broadcast(before), ["s", "g"])
        .select("row.*", (F.col("start") + F.col("i")).cast("long").alias(slot))
    )


def place_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Every document's shard and its slot there, now and with one more shard.

    ``size`` is the text's UTF-8 length plus one; a NULL text has size 1 and
    the checksum of an empty text.  Documents with the same id, also a NULL
    id, share a shard.  An empty table gives an empty result.
    """
    tree = even_tree(shards)
    text = whole_text(F.col("text"))
    placed = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), tree).alias("shard"),
        shard_of(F.col("doc_id"), with_new_shard(tree, shards)).alias("grown_shard"),
    )
    return number_in_shard(placed, "shard", ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Places the whole documents table on sixteen shards."""
    return place_documents(read_documents(spark, tables))
