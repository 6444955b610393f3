import random

from pyspark.sql import functions as F

from pricelake.llm import repeats
from tests.llm.frames import documents, odd_documents


def by_brute_force(words, least):
    """Start, length and period of every run, trying all periods."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(least, 2 * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((s, length, p) for (s, length), p in found.items())


def in_order(runs):
    return sorted(runs, key=lambda r: (r[0], r[2]))


def looping_text(draw):
    """Made-up words from a small vocabulary with stretches that repeat."""
    words = [str(draw.randrange(draw.choice([1, 2, 3, 5, 50]))) for _ in range(draw.randrange(100))]
    while words and draw.random() < 0.6:
        at, period = draw.randrange(len(words)), draw.randrange(1, 12)
        words[at:at] = [words[min(at + i % period, len(words) - 1)] for i in range(draw.randrange(60))]
    return " ".join(words)


def test_runs_match_brute_force():
    draw = random.Random(7)
    for _ in range(60):
        texts, least = [looping_text(draw) for _ in range(8)], draw.choice([4, 12, 12, 30])
        for text, (runs, n_words, collapsed) in zip(texts, repeats._search(texts, least)):
            words = text.split()
            want = in_order(by_brute_force(words, least))
            assert [(r["start"], r["length"], r["period"]) for r in runs] == want
            dropped = {i for start, length, period in want for i in range(start + period, start + length)}
            assert collapsed.split() == [w for i, w in enumerate(words) if i not in dropped]
            assert n_words == len(words)


def test_every_occurrence_of_a_symbol_gives_its_runs():
    loop = "a b c " * 5
    texts = [f"{loop} x1 x2 {loop} x3 {loop}"]
    (runs, _, collapsed), = repeats._search(texts, 12)
    assert [(r["start"], r["length"], r["period"]) for r in runs] == [(0, 15, 3), (17, 15, 3), (33, 15, 3)]
    assert collapsed == "a b c x1 x2 a b c x3 a b c"


def test_odd_documents(spark):
    found = odd_documents(spark).select("doc_id", repeats.periodic_runs(F.col("text")).alias("f")).select("doc_id", "f.*")
    rows = {r.doc_id: r for r in found.collect()}
    assert rows[1][1:] == rows[2][1:] == rows[3][1:] == ([], 0, "")
    assert rows[6].runs[0].asDict() == {"start": 0, "length": 50_000, "period": 1} and rows[6].collapsed == "x"
    assert found.count() == odd_documents(spark).count()
    assert documents(spark, []).select(repeats.periodic_runs(F.col("text"))).count() == 0


def test_long_text_with_many_repeated_phrases_stays_quick():
    # Made-up log lines: the same words around a number that never repeats.
    text = " ".join(f"request number {i} was served in time" for i in range(30_000))
    (runs, n_words, collapsed), = repeats._search([text], 12)
    assert runs == [] and n_words == 210_000 and collapsed == text
