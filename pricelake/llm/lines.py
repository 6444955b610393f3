"""Removing lines that repeat across documents, in a way that can be undone.

The exact record is a reference table with one row per line key and document
holding it.  Its counts say which keys are shared, and by which document each
is kept.  The shared keys also go into cuckoo filters, sharded by key: two
bytes per key answer "surely not shared" for most lines, and only the others
are looked up in the exact counts.  Cuckoo filters can forget keys, so when
documents are deleted, a key that is no longer shared leaves its filter and
the line comes back.
"""

from __future__ import annotations

import string
from hashlib import md5

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm.corpus import read_documents, whole_text
from pricelake.sources.workspace import sized_broadcast, stage_parquet

MIN_CHARS = 10
BLANKS = " \t\n\x0b\x0c\r"

# Keys per filter, which then takes up to 256 KB.
SHARD_KEYS = 1 << 16
# References looked up together in one copy of their shard's filter, about 5 MB.
LOOKED_UP = 1 << 17

SLOTS = 4
MAX_KICKS = 500


def line_key(line: Column) -> Column:
    """A line without outer white space and with A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), string.ascii_uppercase, string.ascii_lowercase)


def _key_digest(line: Column, min_chars: int) -> Column:
    """Hex form of 128 bits that stand for a line's key; NULL for keys too short to count."""
    key = line_key(line)
    return F.when(F.char_length(key) >= min_chars, F.md5(key))


def without_lines(text: str, dropped: set[bytes], min_chars: int) -> tuple[str, int]:
    """A text without the lines whose keys' digests are given, and how many those are."""
    lines = text.split("\n")
    kept = []
    for line in lines:
        key = line.strip(BLANKS)
        # On bytes, lower() knows ASCII letters only.
        if len(key) < min_chars or md5(key.encode().lower()).digest() not in dropped:
            kept.append(line)
    return "\n".join(kept), len(lines) - len(kept)


def _lines(text: Column) -> Column:
    return F.split(whole_text(text), "\n", -1)


class CuckooFilter:
    """Set membership with deletion, 16 bits per key, for arrays of 64-bit hashes.

    A key may live in two buckets; the second follows from the first and the
    key's 16-bit tag, so keys can be moved without knowing them.
    """

    def __init__(self, slots: np.ndarray):
        self.slots = slots

    @classmethod
    def sized_for(cls, keys: int) -> CuckooFilter:
        buckets = 1 << max(2, int(np.ceil(np.log2(max(1, keys) / (SLOTS * 0.8)))))
        return cls(np.zeros((buckets, SLOTS), dtype=np.uint16))

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, dtype="<u2").astype(np.uint16).reshape(-1, SLOTS))

    def to_bytes(self) -> bytes:
        return self.slots.astype("<u2").tobytes()

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = hashes.astype(np.int64).view(np.uint64)
        tags = (hashes >> np.uint64(48)).astype(np.uint16)
        tags[tags == 0] = 1
        return tags, ((hashes >> np.uint64(16)) & np.uint64(len(self.slots) - 1)).astype(np.int64)

    def _other(self, tags: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        return buckets ^ ((tags.astype(np.int64) * 0x5BD1E995) & (len(self.slots) - 1))

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        tags, first = self._places(hashes)
        found = (self.slots[first] == tags[:, None]).any(axis=1)
        return found | (self.slots[self._other(tags, first)] == tags[:, None]).any(axis=1)

    def _settle(self, tags: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        """Puts tags into free slots of their buckets; says which found one."""
        placed = np.zeros(len(tags), dtype=bool)
        for slot in range(SLOTS):
            free = np.flatnonzero(~placed & (self.slots[buckets, slot] == 0))
            # One of those that want the same bucket gets the slot.
            _, one = np.unique(buckets[free], return_index=True)
            free = free[one]
            self.slots[buckets[free], slot] = tags[free]
            placed[free] = True
        return placed

    def insert(self, hashes: np.ndarray) -> bool:
        """Adds distinct keys; False if the filter is too full to take them."""
        tags, buckets = self._places(hashes)
        left = ~self._settle(tags, buckets)
        tags, buckets = tags[left], self._other(tags[left], buckets[left])
        for kick in range(MAX_KICKS):
            left = ~self._settle(tags, buckets)
            tags, buckets = tags[left], buckets[left]
            if not len(tags):
                return True
            # One tag in each full bucket makes room and moves to its other bucket.
            full, one = np.unique(buckets, return_index=True)
            out = self.slots[full, kick % SLOTS].copy()
            self.slots[full, kick % SLOTS] = tags[one]
            tags[one], buckets[one] = out, self._other(out, full)
        return False

    def delete(self, hashes: np.ndarray) -> None:
        """Removes keys that were inserted before."""
        for tag, first in zip(*self._places(hashes)):
            for bucket in (first, int(self._other(np.array([tag]), np.array([first]))[0])):
                held = np.flatnonzero(self.slots[bucket] == tag)
                if len(held):
                    self.slots[bucket, held[0]] = 0
                    break


def line_references(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """The exact record ``digest, doc_id``: which document holds which line key."""
    # Distinct strings are found by hashing; binary values would be compared in pairs.
    digests = F.array_distinct(F.transform(_lines(F.col("text")), lambda x: _key_digest(x, min_chars)))
    held = docs.select("doc_id", F.explode(digests).alias("digest")).where("digest IS NOT NULL")
    return held.select(F.unhex("digest").alias("digest"), "doc_id")


def without_documents(references: DataFrame, deleted: DataFrame) -> DataFrame:
    """The record after the documents listed in ``deleted`` (``doc_id``) are gone."""
    return references.join(deleted.select("doc_id").distinct(), "doc_id", "left_anti").select("digest", "doc_id")


def shared_lines(references: DataFrame) -> DataFrame:
    """Keys held by at least two documents: ``digest, holders, first_doc``."""
    return (
        references.groupBy("digest")
        .agg(F.count("doc_id").alias("holders"), F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
        .where("first_doc < last_doc")
        .drop("last_doc")
    )


def _hash(digest: Column) -> Column:
    return F.xxhash64(digest)


def build_filters(shared: DataFrame) -> DataFrame:
    """Cuckoo filters of the shared keys: ``shard, shards, filter``.

    The number of shards follows the number of keys, so that a filter stays
    about ``SHARD_KEYS`` keys large.
    """
    shards = 1 + shared.count() // SHARD_KEYS

    def build(keys: pd.DataFrame) -> pd.DataFrame:
        hashes, size = keys["h"].to_numpy(), len(keys)
        while not (made := CuckooFilter.sized_for(size)).insert(hashes):
            size *= 2
        return pd.DataFrame({"shard": [keys["shard"].iloc[0]], "shards": [shards], "filter": [made.to_bytes()]})

    return (
        shared.select(_hash(F.col("digest")).alias("h"))
        .select("h", F.pmod("h", F.lit(shards)).cast("int").alias("shard"))
        .distinct()
        .groupBy("shard")
        .applyInPandas(build, "shard int, shards int, filter binary")
    )


def update_filters(filters: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Filters brought from one state of the shared keys to another.

    Keys that became shared are inserted and those no longer shared are
    deleted; a filter that gets too full is built anew.
    """
    layout = filters.select("shards").first()
    if layout is None:
        return build_filters(after)
    shards = layout["shards"]

    def hashes(shared: DataFrame) -> DataFrame:
        return shared.select(_hash(F.col("digest")).alias("h")).distinct()

    old, new = hashes(before).withColumn("was", F.lit(True)), hashes(after).withColumn("now", F.lit(True))
    state = old.join(new, "h", "full").withColumn("shard", F.pmod("h", F.lit(shards)).cast("int"))

    def update(key: tuple, keys: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        was, now = keys["was"].notna().to_numpy(), keys["now"].notna().to_numpy()
        h = keys["h"].to_numpy()
        kept = CuckooFilter.from_bytes(held["filter"].iloc[0]) if len(held) else CuckooFilter.sized_for(now.sum())
        kept.delete(h[was & ~now])
        size = int(now.sum())
        if not kept.insert(h[now & ~was]):
            while not (kept := CuckooFilter.sized_for(size)).insert(h[now]):
                size *= 2
        return pd.DataFrame({"shard": [key[0]], "shards": [shards], "filter": [kept.to_bytes()]})

    return state.groupBy("shard").cogroup(filters.groupBy("shard")).applyInPandas(
        update, "shard int, shards int, filter binary"
    )


def _maybe_shared(references: DataFrame, filters: DataFrame) -> DataFrame:
    """References whose key is in its shard's filter.

    References and filters meet by shard.  A shard with many references, as
    one with a very common line, is looked up in several parts, each with its
    own copy of the filter.
    """
    layout = filters.select("shards").first()
    if layout is None:
        return references.limit(0)
    h = _hash(F.col("digest"))
    rows = references.select("*", h.alias("h"), F.pmod(h, F.lit(layout["shards"])).cast("int").alias("shard"))
    parts = sized_broadcast(rows.groupBy("shard").agg(F.ceil(F.count("*") / LOOKED_UP).cast("int").alias("parts")))
    dealt = rows.join(parts, "shard").withColumn("part", F.pmod(F.xxhash64("h", "doc_id"), "parts").cast("int"))
    copies = filters.join(parts, "shard").select("shard", "filter", F.explode(F.expr("sequence(0, parts - 1)")).alias("part"))

    columns = references.columns

    def look_up(rows: pa.Table, held: pa.Table) -> pa.Table:
        found = np.zeros(len(rows), dtype=bool)
        if len(held) and len(rows):
            found = CuckooFilter.from_bytes(held["filter"][0].as_py()).contains(rows["h"].to_numpy())
        return rows.filter(pa.array(found)).select(columns)

    return (
        dealt.drop("parts").groupBy("shard", "part").cogroup(copies.groupBy("shard", "part"))
        .applyInArrow(look_up, references.schema)
    )


def lines_to_drop(references: DataFrame, shared: DataFrame, filters: DataFrame) -> DataFrame:
    """Per document the line keys that an earlier document keeps: ``doc_id, dropped``."""
    return (
        _maybe_shared(references, filters)
        .join(shared, "digest")
        .where("doc_id IS NULL OR doc_id > first_doc")
        .groupBy("doc_id")
        .agg(F.collect_set("digest").alias("dropped"))
    )


def dedup_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Drops every shared line except in the smallest ``doc_id`` holding it.

    Returns the columns of ``docs`` with the kept lines as ``text``, and a
    struct ``lines`` of ``total, dropped``.  A NULL or empty text is one empty
    line.  Keys shorter than ``min_chars`` code points are never dropped, nor
    are lines repeated only within one document.  Rows with a NULL id keep no
    line that a numbered document holds.  A column ``lines`` of ``docs`` is
    replaced.  An empty table gives an empty result.
    """
    references, _ = stage_parquet(line_references(docs, min_chars), "line-references")
    shared, _ = stage_parquet(shared_lines(references), "shared-lines")
    filters, _ = stage_parquet(build_filters(shared), "line-filters")
    drops = lines_to_drop(references, shared, filters).withColumnRenamed("doc_id", "drop_id")
    rows = docs.select(F.struct("*").alias("row")).join(drops, F.col("row.doc_id").eqNullSafe(F.col("drop_id")), "left")

    @F.pandas_udf("text string, dropped long")
    def strip(texts: pd.Series, dropped: pd.Series) -> pd.DataFrame:
        made = [(None, 0) if d is None else without_lines(t, set(d), min_chars) for t, d in zip(texts, dropped)]
        return pd.DataFrame(made, columns=["text", "dropped"])

    text = whole_text(F.col("row.text"))
    # Texts that keep all their lines stay where they are.
    stripped = rows.select("row", strip(F.when(F.col("dropped").isNotNull(), text), "dropped").alias("kept"))
    others = [F.col("row")[c].alias(c) for c in docs.columns if c not in ("text", "lines")]
    return stripped.select(
        *others, F.coalesce("kept.text", text).alias("text"),
        F.struct(F.size(_lines(F.col("row.text"))).cast("long").alias("total"), F.col("kept.dropped").alias("dropped")).alias("lines"),
    )


def document_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Line counts and a digest of what is kept, for the whole documents table."""
    kept = dedup_lines(read_documents(spark, tables).select("doc_id", "text"))
    return kept.select(
        "doc_id", F.col("lines.total").alias("n_lines"), F.col("lines.dropped").alias("n_dropped"),
        F.sha2("text", 256).alias("kept_sha256"),
    )
