"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint's bits are the majority votes of the hashes of a text's word
shingles, so texts that share most shingles differ in few bits.  Documents
are linked when their fingerprints differ in at most ``max_bits`` bits, and
linked documents form components.

Distinct fingerprints are dealt to shards by the blocks of bits on which
they agree.  With the 64 bits in 8 blocks, two fingerprints at most r bits
apart agree on some 8 - r blocks, so every link lies within a shard of one
choice of blocks; at r = 2 a shard holds no more than 65,536 fingerprints
however large the corpus is.  Each shard builds a BK-tree, whose children are
keyed by their Hamming distance to the parent, and a search follows only the
edges within the radius.  The trees are built where they are searched: as
they hold all fingerprints together, they are not broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm.components import connected
from pricelake.llm.corpus import read_documents, whole_text
from pricelake.sources.workspace import stage_parquet

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
BLOCKS = 8
# Hashes of a long text are counted in runs of this many.
RUN = 1 << 18
ALL_BITS = (1 << 64) - 1


def _votes(hashes: Iterator[int]) -> tuple[np.ndarray, int]:
    """How many hashes set each bit, and how many hashes there are."""
    from itertools import islice

    bits, n = np.zeros(64, dtype=np.int64), 0
    while len(run := np.fromiter(islice(hashes, RUN), dtype=">u8")):
        bits += np.unpackbits(run.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
        n += len(run)
    return bits, n


def simhash(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit fingerprint of a text; 0 for a text without words."""
    from xxhash import xxh64_intdigest

    # On bytes, lower() and split() know ASCII letters and white space only.
    words = text.encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        words = [b" ".join(words)]
        shingles = iter(words)
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    bits, n = _votes(xxh64_intdigest(s, HASH_SEED) for s in shingles)
    return int(np.packbits(bits * 2 > n).view(">i8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """A text column's fingerprints as signed integers; NULL counts as empty."""

    @F.pandas_udf("long")
    def bits(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return bits(whole_text(text))


def distance(a: int, b: int) -> int:
    """Bits in which two signed 64-bit fingerprints differ."""
    return ((a ^ b) & ALL_BITS).bit_count()


class BKTree:
    """Fingerprints as a tree whose edges carry Hamming distances."""

    def __init__(self):
        self.root: int | None = None
        self.children: dict[int, dict[int, int]] = {}

    def add(self, item: int) -> None:
        if self.root is None:
            self.root = item
        node = self.root
        while apart := distance(node, item):
            edges = self.children.setdefault(node, {})
            if apart not in edges:
                edges[apart] = item
                return
            node = edges[apart]

    def near(self, item: int, radius: int) -> Iterator[int]:
        """Members at most ``radius`` bits from ``item``."""
        stack = [] if self.root is None else [self.root]
        while stack:
            node = stack.pop()
            apart = distance(node, item)
            if apart <= radius:
                yield node
            for edge, child in self.children.get(node, {}).items():
                if abs(edge - apart) <= radius:
                    stack.append(child)


def shard_links(items: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that connect every two members of a shard within the radius.

    A link that joins members already connected is left out, so a shard of n
    members gives fewer than n links.
    """
    tree, parent, links = BKTree(), {}, []

    def find(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for item in items:
        parent[item] = item
        for other in tree.near(item, radius):
            a, b = find(item), find(other)
            if a != b:
                parent[a] = b
                links.append((item, other))
        tree.add(item)
    return links


def _masks(max_bits: int) -> list[int]:
    """Signed masks of every choice of blocks on which near fingerprints agree."""
    width = 64 // BLOCKS
    block = (1 << width) - 1
    chosen = [sum(block << (width * b) for b in blocks) for blocks in combinations(range(BLOCKS), BLOCKS - max_bits)]
    return [m - (1 << 64) if m >> 63 else m for m in chosen]


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints ``bits`` within ``max_bits``."""
    if not 0 <= max_bits < BLOCKS:
        raise ValueError(f"max_bits must lie between 0 and {BLOCKS - 1}")
    shards = (
        distinct.select("bits", F.posexplode(F.array(*[F.lit(m).cast("long") for m in _masks(max_bits)])).alias("choice", "mask"))
        .groupBy("choice", F.col("bits").bitwiseAND(F.col("mask")).alias("agreed"))
        .agg(F.collect_list("bits").alias("members"))
        .where(F.size("members") > 1)
    )

    @F.pandas_udf("array<struct<a: bigint, b: bigint>>")
    def links(shards: pd.Series) -> pd.Series:
        return pd.Series([
            [{"a": a, "b": b} for a, b in shard_links([int(x) for x in members], max_bits)] for members in shards
        ])

    return shards.select(F.inline(links("members"))).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Every row's fingerprint and component: ``doc_id, text_hash, bits, component, component_id``.

    ``component`` is one of the component's fingerprints; ``component_id`` is
    its smallest ``doc_id``; NULL ids never name one
    unless all its ids are NULL.  Texts without words share fingerprint 0 and
    are linked like any other.  Repeated rows stay repeated; an empty table
    gives an empty result.
    """
    marked, _ = stage_parquet(
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), fingerprint(F.col("text"), shingle_words).alias("bits")),
        "simhash",
    )
    distinct = marked.groupBy("bits").agg(F.min("doc_id").alias("first_doc"))
    found = connected(fingerprint_links(distinct, max_bits))
    grouped = distinct.join(found.withColumnRenamed("node", "bits"), "bits", "left").withColumn(
        "group", F.coalesce("component", "bits")
    )
    names = grouped.groupBy("group").agg(F.min("first_doc").alias("component_id"))
    named = grouped.join(names, "group").select("bits", F.col("group").alias("component"), "component_id")
    return marked.join(named, "bits").select("doc_id", "text_hash", "bits", "component", "component_id")


def without_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The columns of ``docs`` with one row of each group of near duplicates.

    The row with the smallest ``doc_id`` stays; if rows tie for it, one of
    them does.
    """
    found = near_duplicates(docs, shingle_words, max_bits)
    kept = found.where("doc_id <=> component_id").groupBy("component").agg(
        F.min("component_id").alias("kept_id"), F.min("text_hash").alias("kept_hash")
    )
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("text_hash"))
    same = F.col("row.doc_id").eqNullSafe(F.col("kept_id")) & (F.col("text_hash") == F.col("kept_hash"))
    return (
        rows.join(kept, same, "left_semi").withColumn("id", F.col("row.doc_id"))
        .dropDuplicates(["id", "text_hash"]).select("row.*")
    )


def document_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate components of the whole documents table."""
    found = near_duplicates(read_documents(spark, tables))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
