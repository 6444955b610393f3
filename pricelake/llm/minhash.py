"""Near-duplicate documents by bottom-k sketches of their word shingles.

One hash function numbers all shingles; a text's sketch holds the ``SKETCH``
smallest numbers of its set.  Two sets that share four fifths of their union
share at least ``SHARED`` of them but for one pair in ten million, so the
search compares sketches and confirms what it finds on the full sets:

* Equal sets are one class from the start.
* Inverted lists hold the classes per retained number.  A class stands only in
  the lists of its rarest numbers, as many as every pair with enough numbers in
  common must meet in.  A passage that many documents quote thus fills no list
  as long as the documents hold enough else.
* All lists led by the same class are searched as one group, in blocks of
  bounded size.  Overlaps with the sketch of the union estimate the
  similarity; pairs that pass are compared on their full sets, unless links
  connect them already.  A block gives fewer links than it has members.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm.components import connected
from pricelake.llm.corpus import read_documents, whole_text
from pricelake.sources.workspace import sized_broadcast, stage_parquet

SHINGLE_WORDS = 4
SKETCH = 64
SHARED = SKETCH // 2
# Links join sets whose intersection is at least this many percent of their union.
SIMILAR = 80
# Numbers of all sets in one block.
BLOCK = 1 << 19
# Characters of texts whose full sets a task holds at once.
TOGETHER = 1 << 22

FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53], dtype="uint64")


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit over all others."""
    for factor in FACTORS[2:]:
        x = (x ^ (x >> np.uint64(33))) * factor
    return x ^ (x >> np.uint64(33))


def shingle_sets(texts: Iterable[str], size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The sorted numbers of every text's distinct shingles, ASCII letters lower-cased.

    A text of fewer words than ``size`` has one shingle, all its words; a text
    without words has none.
    """
    from xxhash import xxh64_intdigest

    for text in texts:
        words = text.encode().lower().split()
        if not words:
            yield np.empty(0, "uint64")
            continue
        numbers = np.fromiter(map(xxh64_intdigest, words), "uint64", len(words))
        n = max(1, len(words) - size + 1)
        shingles = np.full(n, min(size, len(words)), "uint64")
        for k in range(min(size, len(words))):
            shingles = _mixed(shingles * FACTORS[0] + numbers[k : k + n]) if k else shingles + numbers[:n] * FACTORS[1]
        yield np.unique(_mixed(shingles))


SKETCHED = "n long, digest binary, sketch array<long>"


def sketched(text: Column, size: int = SHINGLE_WORDS) -> Column:
    """Number of shingles, digest of their set and its sketch."""

    @F.pandas_udf(SKETCHED)
    def sketch(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [(len(s), _digest(s), s[:SKETCH].view("int64")) for s in shingle_sets(texts, size)],
            columns=["n", "digest", "sketch"])

    return sketch(whole_text(text))


def _digest(numbers: np.ndarray) -> bytes:
    return blake2b(numbers, digest_size=16).digest()


def _full_sets(texts: DataFrame, size: int) -> DataFrame:
    """Digest and all numbers of the shingle sets of ``texts``' only column."""

    def numbers(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = frame.iloc[:, 0]
            for _, some in texts.groupby((texts.str.len().cumsum() // TOGETHER).to_numpy()):
                yield pd.DataFrame([(_digest(s), s.tobytes()) for s in shingle_sets(some, size)], columns=["digest", "numbers"])

    return texts.mapInPandas(numbers, "digest binary, numbers binary")


def block_links(sets: list[np.ndarray], first: int, similar: int = SIMILAR) -> list[tuple[int, int]]:
    """Links that connect all similar sets of a block.

    Where ``first`` is not 0, the sets before that place are compared with the
    others only.
    """
    sizes = np.array([len(s) for s in sets])
    bounds = np.r_[0, np.cumsum(sizes)]
    _, dense = np.unique(np.concatenate(sets), return_inverse=True)
    sketches = np.full((len(sets), SKETCH), dense.max() + 1)
    for line, start, end in zip(sketches, bounds, bounds[1:]):
        line[: end - start] = dense[start:end][:SKETCH]
    group, links = np.arange(len(sets)), []
    place, member = np.full(dense.max() + 2, SKETCH), np.zeros(dense.max() + 2, bool)
    for one in range(max(1, first), len(sets)):
        others = np.arange(first or one)
        low, high = np.minimum(sizes[others], sizes[one]), np.maximum(sizes[others], sizes[one])
        others = others[(group[others] != group[one]) & (100 * low >= similar * high)]
        if not len(others):
            continue
        own = sketches[one, : sizes[one]]
        place[own] = np.arange(len(own))
        # A shared number's rank in the union counts those below it in either sketch once.
        at = place[sketches[others]]
        shared = at < SKETCH
        rank = at + np.arange(SKETCH) - (np.cumsum(shared, axis=1) - shared)
        in_union = (shared & (rank < SKETCH)).sum(axis=1)
        kept = np.minimum(sizes[others], SKETCH) + len(own) - shared.sum(axis=1)
        others = others[2 * in_union >= np.minimum(kept, SKETCH)]
        place[own] = SKETCH
        if not len(others):
            continue
        whole = dense[bounds[one] : bounds[one + 1]]
        member[whole] = True
        for other in others:
            if group[other] != group[one]:
                both = np.count_nonzero(member[dense[bounds[other] : bounds[other + 1]]])
                if 100 * both >= similar * (sizes[one] + sizes[other] - both):
                    links.append((other, one))
                    group[group == group[other]] = group[one]
        member[whole] = False
    return links


def _groups(classes: DataFrame) -> DataFrame:
    """``leader, id``: groups in which every similar pair of classes meets."""
    entries = classes.select("id", "n", F.explode("sketch").alias("number"))
    common = entries.groupBy("number").agg(F.count("*").alias("lists")).where("lists > 1")
    listed = entries.join(common, "number").groupBy("id", "n").agg(
        F.sort_array(F.collect_list(F.struct("lists", "number"))).alias("found"))
    # Sets up to SKETCH * SIMILAR % numbers have similar sets that fit a sketch whole.
    kept = F.least("n", F.lit(SKETCH))
    share = F.when(F.col("n") * 100 <= SKETCH * SIMILAR, F.ceil(F.col("n") * SIMILAR / 100)).otherwise(SHARED)
    alone = kept - F.size("found")
    meeting = F.greatest(kept - share + 1 - alone, F.lit(0)).cast("int")
    rare, _ = stage_parquet(listed.select("id", F.explode(F.slice("found", 1, meeting)).alias("f")).select("id", "f.number"), "lists")
    leaders = rare.groupBy("number").agg(F.min("id").alias("leader"), F.count("*").alias("members")).where("members > 1")
    return rare.join(leaders, "number").select("leader", "id").distinct()


def _class_links(docs: DataFrame, classes: DataFrame, size: int, similar: int) -> DataFrame:
    """Links ``a, b`` that connect all similar classes."""
    groups, _ = stage_parquet(_groups(classes), "groups")
    members = classes.join(groups.select("id").distinct(), "id", "left_semi").select("id", "n", "first_doc", "digest")
    chosen = sized_broadcast(members.select(F.col("first_doc").alias("chosen")).distinct())
    texts = docs.join(chosen, F.col("doc_id").eqNullSafe(F.col("chosen")), "left_semi")
    sets = _full_sets(texts.select(whole_text(F.col("text"))), size).dropDuplicates(["digest"])
    sets, _ = stage_parquet(members.join(sets, "digest").select("id", "n", "numbers"), "sets")

    sized = groups.join(sets.select("id", "n"), "id")
    blocks = sized.groupBy("leader").agg(F.ceil(F.sum("n") / BLOCK).cast("int").alias("blocks"))
    # A large group is dealt to blocks, and every two blocks meet once.
    mine = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    dealt = groups.join(blocks, "leader").withColumn("mine", mine).select(
        "leader", "id", "mine", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    dealt = dealt.select("leader", "id", F.least("mine", "other").alias("x"), F.greatest("mine", "other").alias("y"),
                         (F.col("mine") > F.col("other")).alias("second"))
    gathered = dealt.join(sets, "id").groupBy("leader", "x", "y").agg(
        F.sort_array(F.collect_list(F.struct("second", "id", "numbers"))).alias("members")).where(F.size("members") > 1)

    @F.pandas_udf("array<struct<a: bigint, b: bigint>>")
    def links(blocks: pd.Series) -> pd.Series:
        found = []
        for members in blocks:
            sets = [np.frombuffer(m["numbers"], "uint64") for m in members]
            seconds = sum(m["second"] for m in members)
            first = len(sets) - seconds if seconds else 0
            found.append([{"a": members[a]["id"], "b": members[b]["id"]} for a, b in block_links(sets, first, similar)])
        return pd.Series(found)

    return gathered.select(F.inline(links("members")))


def near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, similar: int = SIMILAR) -> DataFrame:
    """Every row's set size and component: ``doc_id, n_shingles, component_id``.

    Documents are linked when their sets of ``size``-word shingles share at
    least ``similar`` percent of their union; linked documents form components,
    named by their smallest ``doc_id``.  Texts without words (NULL, empty) are
    linked with nothing and name themselves.  NULL ids never name a component
    unless all its ids are NULL.  Repeated rows stay repeated, and an empty
    table gives an empty result.
    """
    if similar < SIMILAR:
        raise ValueError(f"sketches find sets that share {SIMILAR} percent or more")
    marked, _ = stage_parquet(docs.select("doc_id", sketched(F.col("text"), size).alias("s")).select("doc_id", "s.*"), "sketches")
    classes, _ = stage_parquet(
        marked.where("n > 0").groupBy("digest").agg(F.min("doc_id").alias("first_doc"), F.first("n").alias("n"),
                                                   F.first("sketch").alias("sketch"))
        .withColumn("id", F.monotonically_increasing_id()), "classes")
    found = connected(_class_links(docs, classes, size, similar)).withColumnRenamed("node", "id")
    grouped = classes.select("id", "digest", "first_doc").join(found, "id", "left").withColumn(
        "component", F.coalesce("component", "id"))
    names = grouped.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    named = grouped.join(names, "component").select("digest", "component_id")
    component = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return marked.drop("sketch").join(named, "digest", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"))


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate components of the whole documents table; one document of each is kept."""
    found = near_duplicates(read_documents(spark, tables))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
