"""Hard negatives for contrastive training, mined from labelled vectors.

An anchor's positives are the rows of its own label that score highest with
it.  A positive's hard negatives are the best rows of other labels whose
scores lie in a window below the positive's.  The windows of one anchor
overlap, so they are not searched one by one: the positives' upper limits
split the scores into disjoint slots, every task keeps the best few rows per
slot, and a window's answer is the best of its own slot and those below it.

Anchors are a stated set of rows, compared with all rows in blocks: vectors
travel packed into matrices of bounded size, and only the best few rows of a
block leave it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.sources.workspace import sized_broadcast, stage_parquet

POSITIVES = 5
NEGATIVES = 10
# A negative scores between these percentages of its positive.
WINDOW = (30, 90)
# Numbers in a packed matrix, and scores held at once.
BLOCK = 1 << 18
SCORES = 1 << 21
# Packed anchor blocks that may be broadcast, about 64 MB.
BROADCAST_BLOCKS = 32

PACKED = "ids binary, labels binary, vectors binary"


def integer_vector(vector: Column, scale: int = 256) -> Column:
    """Components times ``scale``, rounded down; NULL if one is missing or not finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")))


def _pack(frame: pd.DataFrame) -> pd.DataFrame:
    """Rows as one row of three arrays, ordered by id; short vectors end in zeros."""
    frame = frame.sort_values("id", kind="stable")
    width = max(1, max(map(len, frame["vector"])))
    matrix = np.zeros((len(frame), width))
    for line, vector in zip(matrix, frame["vector"]):
        line[: len(vector)] = vector
    arrays = frame["id"].to_numpy("int64"), frame["label"].to_numpy("int64"), matrix
    return pd.DataFrame([[a.tobytes() for a in arrays]], columns=["ids", "labels", "vectors"])


def _pack_rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        if len(frame):
            step = max(1, BLOCK // max(1, max(map(len, frame["vector"]))))
            for start in range(0, len(frame), step):
                yield _pack(frame.iloc[start : start + step])


def _unpack(ids: bytes, labels: bytes, vectors: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids, "int64")
    return ids, np.frombuffer(labels, "int64"), np.frombuffer(vectors).reshape(len(ids), -1)


def best(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places ``(row, column)`` of every row's k highest scores; -inf never counts.

    Equal scores go by column, smallest first.
    """
    chosen = scores > -np.inf
    if scores.shape[1] > k:
        chosen &= scores >= np.partition(scores, -k, axis=1)[:, -k, None]
    row, col = np.nonzero(chosen)
    order = np.lexsort((col, -scores[row, col], row))
    row, col = row[order], col[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[first], col[first]


def _scored(pair, anchors: tuple) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """For runs of anchors: their places, scores, whether labels agree, and row ids."""
    a_ids, a_labels, a_vectors = anchors
    ids, labels, vectors = _unpack(pair.ids, pair.labels, pair.vectors)
    width = min(a_vectors.shape[1], vectors.shape[1])
    step = max(1, SCORES // len(ids))
    for start in range(0, len(a_ids), step):
        part = slice(start, start + step)
        scores = a_vectors[part, :width] @ vectors[:, :width].T
        yield part, scores, a_labels[part, None] == labels, ids


def _with_anchors(rows: DataFrame, anchors: DataFrame, columns: str) -> DataFrame:
    """Every packed block of ``rows`` beside every packed block of ``anchors``."""
    numbers = anchors.agg(F.sum(F.greatest(F.size("vector"), F.lit(1)))).first()[0] or 0
    blocks = -(-numbers // BLOCK) or 1
    names = columns.replace("ids", "a_ids").replace("labels", "a_labels").replace("vectors", "a_vectors")

    def pack(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        packed = _pack(frame).add_prefix("a_")
        if "limits" in frame:
            packed["limits"] = [[list(x) for x in frame.sort_values("id", kind="stable")["limits"]]]
        packed["block"] = key[0]
        return packed

    packed = anchors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))).groupBy("block").applyInPandas(
        pack, f"{names}, block long"
    )
    each = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block")
    return rows.select("*", each).join(sized_broadcast(packed, BROADCAST_BLOCKS), "block")


def _positives(rows: DataFrame, anchors: DataFrame, k: int) -> DataFrame:
    """Each anchor's k best rows of its label: ``anchor_id, positive_id, positive_score``."""

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for pair in frame.itertuples():
                anchors = _unpack(pair.a_ids, pair.a_labels, pair.a_vectors)
                for part, scores, alike, ids in _scored(pair, anchors):
                    own = anchors[0][part]
                    scores[~alike | (own[:, None] == ids)] = -np.inf
                    row, col = best(scores, k)
                    yield pd.DataFrame({"anchor_id": own[row], "positive_id": ids[col],
                                        "positive_score": scores[row, col].astype("int64")})

    found = _with_anchors(rows, anchors, PACKED).mapInPandas(
        search, "anchor_id long, positive_id long, positive_score long")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    return found.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k).drop("n")


def _slots(rows: DataFrame, anchors: DataFrame, k: int) -> DataFrame:
    """The k best rows of other labels per anchor and slot.

    ``anchors`` carries ``limits``: the slots' upper ends, highest first, then
    the least score that any window accepts.
    """

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for pair in frame.itertuples():
                anchors = _unpack(pair.a_ids, pair.a_labels, pair.a_vectors)
                slots = max(map(len, pair.limits)) - 1
                ends = np.array([[*x[:-1]] + [x[-1] - 1] * (slots + 2 - len(x)) for x in pair.limits], dtype="float64")
                for part, scores, alike, ids in _scored(pair, anchors):
                    scores[alike] = -np.inf
                    for slot in range(slots):
                        upper, lower = ends[part, slot, None], ends[part, slot + 1, None]
                        row, col = best(np.where((scores <= upper) & (scores > lower), scores, -np.inf), k)
                        yield pd.DataFrame({"anchor_id": anchors[0][part][row], "slot": slot, "negative_id": ids[col],
                                            "negative_score": scores[row, col].astype("int64")})

    found = _with_anchors(rows, anchors, f"{PACKED}, limits array<array<bigint>>").mapInPandas(
        search, "anchor_id long, slot int, negative_id long, negative_score long")
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("negative_score"), "negative_id")
    return found.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k).drop("n")


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   window: tuple[int, int] = WINDOW) -> DataFrame:
    """The best negatives of every anchor and positive.

    ``rows`` has ``id, label, vector`` (whole numbers as doubles, see
    ``integer_vector``) and is searched whole; anchors are its rows where
    ``is_anchor`` holds.  A score is the inner product with the anchor, exact
    up to 2**53; equal scores go by smaller id.  A positive's negatives carry
    another label and score between ``window`` percent of the positive's
    score; a positive without any gives no row.  Rows with a NULL id, label
    or vector take no part.  Rows that repeat an id are each searched, but an
    id is never its own positive and is one anchor, that of its smallest
    label and vector.  Other columns are ignored.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``.
    """
    low, high = window
    usable = rows.select(F.col("id").cast("long"), F.col("label").cast("long"), "vector", is_anchor.alias("anchor"))
    usable = usable.where("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL")
    anchors = usable.where("anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("v")).select("id", "v.*")
    packed, _ = stage_parquet(usable.drop("anchor").mapInPandas(_pack_rows, PACKED), "vectors")

    found = _positives(packed, anchors, positives).where(F.lit(low) * F.col("positive_score") <= high * F.col("positive_score"))
    limit = F.floor(F.col("positive_score") * high / F.lit(100)).cast("long")
    chosen, _ = stage_parquet(found.withColumn("limit", limit), "positives")
    least = F.floor(F.min("positive_score") * low / F.lit(100)).cast("long")
    limits = chosen.groupBy(F.col("anchor_id").alias("id")).agg(
        F.concat(F.sort_array(F.collect_set("limit"), asc=False), F.array(least)).alias("limits"))

    slots = _slots(packed, anchors.join(limits, "id"), negatives)
    ranked = slots.groupBy("anchor_id").agg(F.sort_array(F.collect_list(
        F.struct((-F.col("negative_score")).alias("below"), "negative_id", "slot"))).alias("found"))
    ends = limits.select(F.col("id").alias("anchor_id"), "limits")
    asked = chosen.join(ends, "anchor_id").join(ranked, "anchor_id").withColumn(
        "from_slot", F.array_position("limits", F.col("limit")).cast("int") - 1)
    reached = F.slice(F.filter("found", lambda x: x["slot"] >= F.col("from_slot")), 1, negatives)
    score = -F.col("n.below")
    return (
        asked.select("anchor_id", "positive_id", "positive_score", F.posexplode(reached).alias("place", "n"))
        .where((score * 100 >= low * F.col("positive_score")) & (score * 100 <= high * F.col("positive_score")))
        .select("anchor_id", "positive_id", (F.col("place") + 1).alias("rank"), F.col("n.negative_id").alias("negative_id"),
                "positive_score", score.alias("negative_score"))
    )
