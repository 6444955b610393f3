"""Approximate queries against brute-force exact answers."""

from __future__ import annotations

import math

from pyspark.sql import Window
from pyspark.sql import functions as F

from pricelake.operators import analytics, quality, reports
from pricelake.plans import table_jobs as jobs
from pricelake.sources.tables import read_survey


def test_quantiles_are_within_the_rank_error(spark, odd_tables):
    view = jobs.analysis_view(spark, odd_tables)
    got = analytics.approx_price_quantiles(view)
    key = ["product", "unit", "region"]
    priced = view.where(F.col("price_avg").isNotNull())
    ranked = priced.select(*key, "price_avg", F.row_number().over(
        Window.partitionBy(*key).orderBy("price_avg")).alias("pos"))
    # For each group: the rank range each value occupies in the sorted prices.
    spans = ranked.groupBy(*key, "price_avg").agg(F.min("pos").alias("lo"), F.max("pos").alias("hi"))
    spans_by = {}
    for r in spans.collect():
        spans_by.setdefault((r.product, r.unit, r.region), {})[r.price_avg] = (r.lo, r.hi)
    for r in got.collect():
        n = r.observations
        for q, value in ((0.5, r.p50), (0.9, r.p90)):
            lo, hi = spans_by[(r.product, r.unit, r.region)][value]
            target = math.ceil(q * n)
            slack = 0.01 * n
            assert lo - slack <= target <= hi + slack, (r, q)


def test_cardinality_estimates_are_close_and_small_ones_exact(spark, tables):
    raw = read_survey(spark, tables)
    est = {r.column_name: r.distinct_estimate for r in quality.approx_cardinality_profile(raw).collect()}
    for c in raw.columns:
        exact = raw.where(F.col(c).isNotNull()).select(c).distinct().count()
        if exact < 100:
            assert est[c] == exact, c
        else:
            assert abs(est[c] - exact) <= 0.05 * exact, c


def test_summary_of_an_absent_product_is_empty(spark, tables):
    view = jobs.analysis_view(spark, tables)
    got = {r.statistic: r for r in reports.price_summary(view, "QUEROSENE").collect()}
    assert got["count"].price_avg == 0 and got["mean"].price_avg is None and got["max"].price_max is None
    assert reports.top_states(view, "QUEROSENE").count() == 0
