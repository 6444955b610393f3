"""Prepares a training corpus: filters, deduplicates, mixes and shards documents.

Each stage is a function of the session, the documents its predecessor kept
and the folder of tables.  ``run`` applies them in order and writes what each
one returns to the shared work folder, so a lost executor costs at most the
stage in progress.  Further columns of the documents pass through, whatever
their names; only ``shard`` and ``slot`` are replaced by the last stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm import decontamination, mixing, sharding, simhash, toxicity
from pricelake.llm.corpus import read_documents
from pricelake.sources.tables import read_table
from pricelake.sources.workspace import stage_parquet

SHARDS = 16


def _packed(docs: DataFrame) -> DataFrame:
    """The columns that stages look at beside the whole ``row``, away from other columns' names."""
    return docs.select(F.struct("*").alias("row"), "doc_id", "text", "source")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps documents whose toxicity stays within the threshold."""
    scored = toxicity.score_toxicity(_packed(docs), read_table(spark, tables, "labels"))
    return scored.where(~F.col("toxicity.is_toxic")).select("row.*")


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return simhash.without_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps documents that contain no benchmark item."""
    leaks = decontamination.leaked_items(F.col("text"), read_table(spark, tables, "benchmark"))
    return docs.where(F.size(leaks) == 0)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Repeats or leaves out documents until sources have their target shares."""
    times = F.explode(F.array_repeat(F.lit(1), F.col("mix.times").cast("int")))
    return mixing.mix(_packed(docs)).select("row", times.alias("copy")).select("row.*")


def assign_shards(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Adds every document's ``shard`` and its ``slot`` there."""
    placed = docs.withColumn("shard", sharding.shard_of(F.col("doc_id"), sharding.even_tree(SHARDS)))
    return sharding.number_in_shard(placed, "shard", ["doc_id"])


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_copy),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """The documents table after all stages."""
    docs = read_documents(spark, tables)
    for name, stage in STAGES:
        docs, _ = stage_parquet(stage(spark, docs, tables), name)
    return docs
