import numpy as np
from pyspark.sql import functions as F

from pricelake.llm import negatives

VECTORS = "id long, label long, embedding array<double>"


def by_brute_force(rows, anchors, positives, kept, window):
    """All scores of every anchor, sorted and cut one window at a time."""
    found = []
    for a in anchors:
        anchor = rows[a]
        scored = sorted((-sum(int(x) * int(y) for x, y in zip(v, anchor[1])), i, label) for i, (label, v) in rows.items())
        own = [(s, i) for s, i, label in scored if label == anchor[0] and i != a][:positives]
        for s, i in own:
            near = [(t, j) for t, j, label in scored if label != anchor[0] and window[0] * -s <= 100 * -t <= window[1] * -s]
            found += [(a, i, n + 1, j, -s, -t) for n, (t, j) in enumerate(near[:kept])]
    return sorted(found)


def mined(spark, rows, **options):
    frame = spark.createDataFrame(rows, VECTORS).withColumn("vector", negatives.integer_vector(F.col("embedding")))
    return sorted(map(tuple, negatives.hard_negatives(frame, F.col("id") % 4 == 0, **options).collect()))


def test_negatives_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(negatives, "BLOCK", 200)
    draw = np.random.default_rng(3)
    # Few distinct values give many equal scores.
    rows = {int(i): (int(draw.integers(3)), (draw.integers(-1, 4, 5) / 256).tolist()) for i in draw.permutation(90)}
    whole = {i: (label, [round(256 * x) for x in v]) for i, (label, v) in rows.items()}
    for window in ((30, 90), (0, 100)):
        want = by_brute_force(whole, [i for i in rows if i % 4 == 0], 3, 4, window)
        assert mined(spark, [(i, *r) for i, r in rows.items()], positives=3, negatives=4, window=window) == want


def test_rows_that_take_no_part(spark):
    good = [(0, 1, [1.0, 1.0]), (1, 1, [1.0, 0.9]), (2, 2, [0.5, 0.5])]
    odd = [(None, 2, [0.5, 0.5]), (3, None, [0.5, 0.5]), (5, 2, None), (6, 2, [None, 0.5]), (7, 2, [float("nan"), 1.0]),
           (9, 2, [float("inf"), 1.0]), (10, 2, [])]
    found = mined(spark, good + odd)
    assert found == mined(spark, good) and [r[:4] for r in found] == [(0, 1, 1, 2)]
    assert mined(spark, [good[0], *good]) == found
    assert mined(spark, []) == []


def test_best_orders_ties_by_column():
    scores = np.array([[1.0, 5, 5, 5, 2], [-np.inf, -np.inf, 3, -np.inf, -np.inf]])
    row, col = negatives.best(scores, 2)
    assert list(zip(row.tolist(), col.tolist())) == [(0, 1), (0, 2), (1, 2)]
