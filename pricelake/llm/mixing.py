"""Mixing sources to target weights with nested hash thresholds.

Every document has a hash.  A source's budget is met by the documents whose
hash lies below a threshold, found from histograms alone: word counts are
summed by source and hash bucket, the running total shows in which bucket
the budget ends, and only that bucket is split again.  The documents are
never sorted, and a rerun finds the same threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm.corpus import read_documents, word_count
from pricelake.sources.workspace import sized_broadcast, stage_parquet

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3

# Each level of the histogram splits one bucket into this many.
LEVEL_BITS = 10
LEVELS = 4


def source_targets(sizes: DataFrame, weights=WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Target words per source, from ``source, source_size``.

    Sources take the weights in turn, in code-point order with NULL last,
    and share the total of all sizes by weight.  No target exceeds
    ``max_repeats`` times its source's size; what that cuts off goes to the
    others by weight.  Ordered by capacity per weight, the capped sources
    come first, so one running sum finds the common share of the rest.
    The windows run over one row per source.
    """
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.expr(f"turn % {len(weights)} + 1").cast("int"))
    ranked = (
        sizes.selectExpr("source", "source_size",
                         "row_number() OVER (ORDER BY source ASC NULLS LAST) - 1 AS turn")
        .withColumn("weight", weight)
        .withColumn("cap", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("fill", F.col("cap") / F.col("weight"))
    )
    order = "ORDER BY fill, turn ROWS BETWEEN"
    shares = ranked.selectExpr(
        "*",
        f"(sum(source_size) OVER () - coalesce(sum(cap) OVER ({order} UNBOUNDED PRECEDING AND 1 PRECEDING), 0))"
        f" / sum(weight) OVER ({order} CURRENT ROW AND UNBOUNDED FOLLOWING) AS share",
    )
    return shares.selectExpr(
        "source", "source_size",
        "coalesce(least(cap, weight * first(CASE WHEN share <= fill THEN share END, true)"
        f" OVER ({order} UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)), 0D) AS target",
    )


def _prefix(hashed: Column, level: int) -> Column:
    """The leading bits of a hash, as many as ``level`` levels use."""
    return F.shiftrightunsigned(hashed, 64 - LEVEL_BITS * level)


def _settled(cuts: DataFrame) -> DataFrame:
    """One row per source, written out so that no later plan repeats its making."""
    return sized_broadcast(stage_parquet(cuts, "mix-cuts")[0])


def hash_thresholds(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: whole repeats of everything, and the threshold for one more.

    ``rows`` has ``source, size, hash``.  Documents whose hash prefix lies
    below ``threshold`` are taken ``repeats + 1`` times, the others
    ``repeats`` times.
    """
    cuts = targets.select(
        F.col("source").alias("cut_source"), "source_size", "target",
        F.coalesce(F.floor(F.try_divide(F.col("target"), F.col("source_size"))), F.lit(0)).cast("long").alias("repeats"),
        F.lit(0).cast("long").alias("prefix"),
    ).withColumn("need", F.col("target") - F.col("repeats") * F.col("source_size"))
    for level in range(1, LEVELS + 1):
        cuts = _settled(cuts)
        inside = F.col("source").eqNullSafe(F.col("cut_source"))
        if level > 1:
            inside = inside & (_prefix(F.col("hash"), level - 1) == F.col("prefix"))
        histogram = (
            rows.join(cuts, inside)
            .groupBy("cut_source", _prefix(F.col("hash"), level).alias("bucket"))
            .agg(F.sum("size").alias("words"))
        )
        # The boundary bucket is the first whose running total passes the need.
        running = histogram.selectExpr(
            "cut_source AS bucket_source", "bucket", "words",
            "sum(words) OVER (PARTITION BY cut_source ORDER BY bucket) AS total",
        )
        ends = (
            cuts.join(running, F.col("cut_source").eqNullSafe(F.col("bucket_source")), "left")
            .groupBy("cut_source", "source_size", "target", "repeats", "need")
            .agg(
                F.min(F.when(F.col("total") > F.col("need"), F.struct("bucket", "total", "words"))).alias("edge"),
                F.max("bucket").alias("last"),
            )
        )
        bucket = F.coalesce(F.col("edge.bucket"), F.col("last") + 1, F.lit(0))
        left = F.coalesce(F.col("need") - (F.col("edge.total") - F.col("edge.words")), F.lit(0.0))
        cuts = ends.select(
            "cut_source", "source_size", "target", "repeats", bucket.alias("prefix"), left.alias("need"),
            F.coalesce(F.col("edge.words"), F.lit(0)).alias("edge_words"),
        )
    # The last bucket is taken whole when that comes nearer to the target.
    return cuts.select(
        "cut_source", "source_size", "target", "repeats",
        (F.col("prefix") + F.when(F.col("need") * 2 > F.col("edge_words"), 1).otherwise(0)).alias("threshold"),
    )


def mix(docs: DataFrame, weights=WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """How often the mix takes each document: all columns of ``docs`` plus ``mix``.

    ``mix`` is a struct of ``size, source_size, target, times``; ``size`` is
    the document's word count, 0 for a NULL text.  ``doc_id`` and the text
    decide the hash, so repeated rows are taken alike.  A NULL source is a
    source of its own.  Sources without words have target 0 and their
    documents are taken 0 times.  A column ``mix`` of ``docs`` is replaced.
    An empty table gives an empty result.
    """
    docs = docs.drop("mix")
    hashed = F.xxhash64("doc_id", "text", F.lit("mix"))
    rows, _ = stage_parquet(
        docs.select("source", word_count(F.col("text")).alias("size"), hashed.alias("hash")), "mix"
    )
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    cuts = _settled(hash_thresholds(rows, source_targets(sizes, weights, max_repeats)))
    times = F.col("repeats") + F.when(_prefix(F.col("h"), LEVELS) < F.col("threshold"), 1).otherwise(0)
    held = docs.select(F.struct("*").alias("row"), word_count(F.col("text")).alias("size"), hashed.alias("h"))
    return held.join(cuts, F.col("row.source").eqNullSafe(F.col("cut_source"))).select(
        "row.*",
        # Documents without words take nothing from a source's budget; they too keep to the limit.
        F.struct("size", "source_size", "target",
                 F.when(F.col("source_size") > 0, F.least(times, F.lit(max_repeats))).otherwise(0).alias("times"))
        .alias("mix"),
    )


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Words that the mix takes from every document of the documents table."""
    mixed = mix(read_documents(spark, tables).select("doc_id", "source", "text"))
    return mixed.select(
        "doc_id", "mix.size", "mix.source_size", "mix.target",
        (F.col("mix.size") * F.col("mix.times")).cast("long").alias("taken"),
    )
