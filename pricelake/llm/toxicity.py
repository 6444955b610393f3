"""Toxicity classification by a chain of linear models.

Categories are predicted one after another.  Each category's model sees which
telling words a text contains and the probabilities of the categories before
it.  While training, those probabilities come from models that did not see the
row (out-of-fold), so a later model learns how far to trust an earlier one.
The same probabilities set each category's threshold: of the labelled documents
without the category, at most a share of ``FALSE_ALARMS`` lies above it.

The models are fitted on at most ``MAX_LABELLED`` labelled documents, chosen
by hash; they are then applied to every document.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm.corpus import read_documents, whole_text
from pricelake.sources.tables import read_table
from pricelake.sources.workspace import stage_parquet

MAX_LABELLED = 10_000
MAX_WORDS = 512
# A word in five documents, all of a category that a seventh of them have, just passes.
MIN_CHI_SQUARED = 30.0
FOLDS = 5
RIDGE = 3e-4
STEPS = 400
FALSE_ALARMS = 0.005
# Room above the last document let through, so that its equals stay below too.
MARGIN = 0.005

WORD = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class Linear:
    """A logistic model: ``1 / (1 + exp(-(x . weights + bias)))``."""

    weights: np.ndarray
    bias: float

    def predict(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(x @ self.weights + self.bias, -30, 30)))


def fit(x: np.ndarray, y: np.ndarray) -> Linear:
    """Ridge logistic regression by accelerated gradient descent, in single precision."""
    if not len(y) or y.min() == y.max():
        share = (y.sum() + 0.5) / (len(y) + 1)
        return Linear(np.zeros(x.shape[1]), float(np.log(share / (1 - share))))
    x1, y = np.hstack([x, np.ones((len(x), 1))]).astype(np.float32), y.astype(np.float32)
    v = np.ones(x1.shape[1], dtype=np.float32)
    for _ in range(20):
        v = (x1 @ v) @ x1
        size = float(np.linalg.norm(v))
        v /= size
    step = np.float32(1 / (0.25 * size / len(y) + RIDGE))
    ridge = np.append(np.full(x.shape[1], RIDGE), 0.0).astype(np.float32)
    w = ahead = np.zeros(x1.shape[1], dtype=np.float32)
    for i in range(STEPS):
        p = 1 / (1 + np.exp(-np.clip(x1 @ ahead, -30, 30)))
        new = ahead - step * ((p - y) @ x1 / np.float32(len(y)) + ridge * ahead)
        ahead, w = new + np.float32(i / (i + 3)) * (new - w), new
    return Linear(w[:-1], float(w[-1]))


@dataclass(frozen=True)
class Chain:
    """The fitted models with the words they look for, in order of categories."""

    categories: tuple[str, ...]
    words: dict[str, int]
    models: tuple[Linear, ...]
    thresholds: tuple[float, ...]

    def features(self, texts) -> np.ndarray:
        x = np.zeros((len(texts), len(self.words)), dtype=np.float32)
        for row, text in enumerate(texts):
            x[row, [self.words[w] for w in self.words.keys() & set(WORD.findall(text.lower()))]] = 1
        return x

    def predict(self, texts) -> np.ndarray:
        """One column of probabilities per category."""
        x = self.features(texts)
        for model in self.models:
            x = np.hstack([x, model.predict(x)[:, None]])
        return x[:, len(self.words) :]


def threshold(y: np.ndarray, *predicted: np.ndarray) -> float:
    """The lowest bound that keeps to ``FALSE_ALARMS`` under each prediction of ``y``."""
    clean = y == 0
    if not clean.any():
        return 0.5
    allowed = int(FALSE_ALARMS * clean.sum())
    return max(float(np.sort(p[clean])[-1 - allowed]) for p in predicted) + MARGIN


def train_chain(x: np.ndarray, labels: np.ndarray, folds: np.ndarray) -> tuple[list[Linear], list[float]]:
    """One model and threshold per column of ``labels``, each fed the earlier ones' predictions."""
    models, thresholds = [], []
    for y in labels.T:
        unseen = np.zeros(len(y))
        for fold in np.unique(folds):
            held = folds == fold
            unseen[held] = fit(x[~held], y[~held]).predict(x[held])
        models.append(fit(x, y))
        # The final model is held to the rate as well: its level may differ from the folds'.
        thresholds.append(threshold(y, unseen, models[-1].predict(x)))
        x = np.hstack([x, unseen[:, None].astype(x.dtype)])
    return models, thresholds


def fit_chain(docs: DataFrame, labels: DataFrame, categories: tuple[str, ...]) -> Chain:
    """Fits the chain on labelled documents.

    ``labels`` has ``doc_id`` and one 0/1 column per category; rows with a
    NULL are left out.  The words with the largest chi-squared statistic for
    any category become features, if it is at least ``MIN_CHI_SQUARED``.  Equal texts share a fold.  Without labels
    of both kinds, a category gets one constant probability.
    """
    chosen = (
        labels.select("doc_id", *[F.col(c).cast("double").alias(f"label_{i}") for i, c in enumerate(categories)])
        .dropna().dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED)
    )
    marks = [f"label_{i}" for i in range(len(categories))]

    @F.pandas_udf("array<string>")
    def distinct_words(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: sorted(set(WORD.findall(t.lower()))))

    # At most MAX_LABELLED rows.
    sample, _ = stage_parquet(
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
            *marks, F.pmod(F.xxhash64("text"), F.lit(FOLDS)).alias("fold"),
            distinct_words(whole_text(F.col("text"))).alias("words"),
        ), "labelled",
    )
    totals = sample.agg(F.count("*").alias("n"), *[F.sum(m).alias(m) for m in marks]).first()
    n = float(totals["n"] or 1)

    def chi_squared(mark: str) -> Column:
        positive = float(totals[mark] or 0)
        expected = F.col("held") * (positive / n)
        spread = F.col("held") * (n - F.col("held")) * (positive * (n - positive) / n**3)
        return F.coalesce(F.try_divide((F.col(mark) - expected) ** 2, spread), F.lit(0.0))

    telling = (
        sample.select(*marks, F.explode("words").alias("word"))
        .groupBy("word").agg(F.count("*").alias("held"), *[F.sum(m).alias(m) for m in marks])
        .select("word", F.array_max(F.array(*map(chi_squared, marks))).alias("score"))
        .where(F.col("score") >= MIN_CHI_SQUARED)
        .orderBy(F.desc("score"), "word").limit(MAX_WORDS)
    )
    words = {r["word"]: i for i, r in enumerate(telling.collect())}
    known = F.array(*map(F.lit, words)) if words else F.array().cast("array<string>")
    rows = sample.select(*marks, "fold", F.array_intersect("words", known).alias("words")).collect()
    x = np.zeros((len(rows), len(words)), dtype=np.float32)
    for i, row in enumerate(rows):
        x[i, [words[w] for w in row["words"]]] = 1
    y = np.array([[row[m] for m in marks] for row in rows]).reshape(len(rows), len(marks))
    models, thresholds = train_chain(x, y, np.array([row["fold"] for row in rows]))
    return Chain(categories, words, tuple(models), tuple(thresholds))


def category_probabilities(text: Column, chain: Chain) -> Column:
    """A struct column with every category's probability and, as ``is_<category>``,
    whether that lies above its threshold."""
    fields = ", ".join([f"`{c}`: double" for c in chain.categories] + [f"`is_{c}`: boolean" for c in chain.categories])

    @F.pandas_udf(f"struct<{fields}>")
    def predict(texts: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame(chain.predict(texts).astype(float), columns=list(chain.categories))
        return found.join((found > chain.thresholds).add_prefix("is_"))

    return predict(whole_text(text))


# The labels known for documents, in the order in which they are predicted.
CATEGORIES = ("quality", "toxic")


def score_toxicity(docs: DataFrame, labels: DataFrame, categories: tuple[str, ...] = CATEGORIES) -> DataFrame:
    """All columns of ``docs`` and the struct ``toxicity`` of probabilities and decisions.

    A column ``toxicity`` of ``docs`` is replaced.  NULL texts count as empty.  Repeated rows are scored alike; an empty table
    gives an empty result.
    """
    chain = fit_chain(docs, labels, categories)
    return docs.drop("toxicity").select("*", category_probabilities(F.col("text"), chain).alias("toxicity"))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Category probabilities of the whole documents table, and what to reject."""
    scored = score_toxicity(read_documents(spark, tables).select("doc_id", "text"), read_table(spark, tables, "labels"))
    return scored.select(
        "doc_id", F.col("toxicity.quality").alias("quality_probability"),
        F.col("toxicity.toxic").alias("toxic_probability"), "toxicity.is_toxic",
    )
