"""Finding benchmark items inside training documents.

The items' questions form a BM25 inverted index whose postings are cut into
blocks, each with its largest impact.  Every passage of every document is a
query: block-max WAND returns all items that reach their threshold.  It passes
over blocks whose bounds cannot, and in the others moves from pivot to pivot,
the first item that the lists up to it could bring to the threshold.

An item counts as leaked when at least ``MIN_OVERLAP`` of the five-word
shingles of its question stand in one passage, and as many of its answer's
anywhere in the document: answer keys often stand apart from the questions.
A passage that passes this test lacks few of the question's words, so an item's
threshold is its score against itself less the largest impacts those words
could have: no leak scores below it.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm.corpus import read_documents, whole_text
from pricelake.sources.tables import read_table

K1, B = 1.2, 0.75
SHINGLE_WORDS = 5
MIN_OVERLAP = 0.8
BLOCK = 8
# Items in one index; a larger benchmark is searched index after index.
INDEX_ITEMS = 1_000
MIN_STEP_WORDS = 32
# An item's threshold in scaled scores, less what rounding may take.
REACHED = 1 - 1e-4

WORD = re.compile(r"[^\W_]+")
LEAKS = "array<struct<item_id: bigint, score: double, overlap: double>>"


def words_of(text: str) -> list[str]:
    """Letters and digits in lower case, without punctuation."""
    return WORD.findall(text.lower())


def shingles(words: list[str], n: int = SHINGLE_WORDS) -> set[str]:
    """Runs of n words; of fewer words, the whole sequence."""
    return {" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


class ItemIndex:
    """Inverted index over items given as ``(item_id, question, answer)``.

    An item without a question is searched by its answer.
    """

    def __init__(self, items: list[tuple[int, str, str]]):
        texts = [(i, words_of(q), words_of(a)) for i, q, a in items]
        texts = [(i, q or a, a if q else []) for i, q, a in texts if q or a]
        self.ids = [i for i, _, _ in texts]
        self.questions = [shingles(q) for _, q, _ in texts]
        self.answers = [shingles(a) for _, _, a in texts]
        counts = [Counter(q) for _, q, _ in texts]
        lengths = [sum(c.values()) for c in counts]
        mean = sum(lengths) / max(1, len(lengths))
        holders = Counter(term for c in counts for term in c)
        self.terms = {term: k for k, term in enumerate(holders, 1)}
        # Impacts are divided by the item's threshold, so that 1 is every item's threshold.
        postings: dict[int, list[tuple[int, float]]] = defaultdict(list)
        self.shares: list[float] = []
        for item, (count, length) in enumerate(zip(counts, lengths)):
            impact = {
                t: math.log(1 + (len(texts) - holders[t] + 0.5) / (holders[t] + 0.5))
                * n * (K1 + 1) / (n + K1 * (1 - B + B * length / mean))
                for t, n in count.items()
            }
            # Each missing shingle leaves at most one more word uncovered.
            missing = int((1 - MIN_OVERLAP) * len(self.questions[item]) + 1e-9)
            least = sum(sorted(impact.values())[: max(1, len(impact) - missing)])
            self.shares.append(least / sum(impact.values()))
            for t, x in impact.items():
                postings[self.terms[t]].append((item, x / least))
        # Postings of a term by block of items, and the largest impact in each block.
        self.postings: dict[tuple[int, int], list[tuple[int, float]]] = defaultdict(list)
        self.block_max = np.zeros((len(self.terms) + 1, 1 + len(texts) // BLOCK), dtype=np.float32)
        for t, held in postings.items():
            for item, impact in held:
                self.postings[t, item // BLOCK].append((item, impact))
                self.block_max[t, item // BLOCK] = max(self.block_max[t, item // BLOCK], impact)
        # Passages overlap by more than the longest item with some words added.
        overlap = math.ceil(1.25 * max(lengths, default=0))
        self.step = max(MIN_STEP_WORDS, overlap // 2)
        self.passage = self.step + overlap

    def search(self, terms: np.ndarray) -> list[tuple[int, float]]:
        """All items that distinct ``terms`` bring to their threshold, with scores."""
        reachable = np.flatnonzero(self.block_max[terms].sum(axis=0) >= REACHED)
        return [hit for block in reachable for hit in self._search_block(terms, block)]

    def _search_block(self, terms: np.ndarray, block: int) -> list[tuple[int, float]]:
        """WAND over the postings of one block, each list bounded by its largest impact there."""
        lists = [(float(self.block_max[t, block]), self.postings[t, block]) for t in terms if (t, block) in self.postings]
        found = []
        while lists:
            lists.sort(key=lambda one: one[1][0][0])
            bound, pivot = 0.0, None
            for largest, held in lists:
                bound += largest
                if bound >= REACHED:
                    pivot = held[0][0]
                    break
            if pivot is None:
                break
            if lists[0][1][0][0] == pivot:
                score = sum(held[0][1] for _, held in lists if held[0][0] == pivot)
                if score >= REACHED:
                    found.append((pivot, score))
                pivot += 1
            # No item before the pivot can reach its threshold.
            lists = [(largest, held[bisect_left(held, (pivot,)) :]) for largest, held in lists]
            lists = [one for one in lists if one[1]]
        return found

    def leaks(self, text: str) -> list[dict]:
        """Items found in a text, each with its best passage's score and overlap."""
        words = words_of(text)
        known = np.array([self.terms.get(w, 0) for w in words], dtype=np.int64)
        best: dict[int, tuple[float, float]] = {}
        for start in range(0, max(1, len(words) - self.passage + self.step), self.step):
            candidates = self.search(np.unique(known[start : start + self.passage]))
            if candidates:
                held = _Shingles(words[start : start + self.passage])
                for item, score in candidates:
                    overlap = held.share_of(self.questions[item])
                    if overlap >= MIN_OVERLAP:
                        best[item] = max(best.get(item, (0.0, 0.0)), (overlap, score * self.shares[item]))
        whole = _Shingles(words)
        found = []
        for item, (overlap, score) in sorted(best.items()):
            if self.answers[item]:
                overlap = min(overlap, whole.share_of(self.answers[item]))
            if overlap >= MIN_OVERLAP:
                found.append({"item_id": self.ids[item], "score": score, "overlap": overlap})
        return found


class _Shingles:
    """The shingles of some words, made once per length when first asked for."""

    def __init__(self, words: list[str]):
        self.words, self.sets = words, {}

    def share_of(self, part: set[str]) -> float:
        """Which share of an item's shingles, all of one length, is among these."""
        n = next(iter(part)).count(" ") + 1
        if n not in self.sets:
            self.sets[n] = shingles(self.words, n)
        return len(part & self.sets[n]) / len(part)


def _search(index: Broadcast):
    @F.pandas_udf(LEAKS)
    def search(texts: pd.Series) -> pd.Series:
        return texts.map(index.value.leaks)

    return search


def leaked_items(text: Column, items: DataFrame) -> Column:
    """An array column of the benchmark items that a text contains.

    ``items`` has ``item_id, text`` and may have ``answer``; without one, the
    text holds question and answer together.  Items without words are left
    out.  Indexes of at most ``INDEX_ITEMS`` items are sent to the executors.
    """
    answer = F.col("answer") if "answer" in items.columns else F.lit("")
    items = items.select("item_id", whole_text(F.col("text")).alias("q"), whole_text(answer).alias("a")).distinct()
    blocks = 1 + items.count() // INDEX_ITEMS
    found = []
    for block in range(blocks):
        mine = items.where(F.pmod(F.xxhash64("item_id", "q"), F.lit(blocks)) == block)
        index = ItemIndex(sorted(map(tuple, mine.collect()), key=str))
        found.append(_search(items.sparkSession.sparkContext.broadcast(index))(whole_text(text)))
    return F.concat(*found)


def contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs ``doc_id, item_id`` of documents and the items they contain.

    ``score`` is the BM25 score as a share of the item's score against itself,
    ``overlap`` the smaller of the shares of question and answer shingles found.
    NULL and empty texts contain nothing; repeated rows give repeated pairs;
    an empty table or benchmark gives an empty result.
    """
    return docs.select("doc_id", leaked_items(F.col("text"), items).alias("leaks")).select("doc_id", F.inline("leaks"))


def document_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark items found in the whole documents table."""
    return contaminated(read_documents(spark, tables), read_table(spark, tables, "benchmark"))
