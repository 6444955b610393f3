"""The single-pass gold marts equal their operators."""

from __future__ import annotations

from pricelake.operators import analytics, star
from pricelake.plans import lake_jobs
from pricelake.plans import table_jobs as jobs
from tests.frames import canon


def rows(df):
    return sorted((tuple(canon(v) if not isinstance(v, float) else round(v, 9) for v in r) for r in df.collect()),
                  key=lambda t: tuple((v is None, str(v)) for v in t))


def test_single_pass_marts_equal_operators(spark, odd_tables):
    view = jobs.analysis_view(spark, odd_tables)
    marts = lake_jobs.gold_marts(view)
    assert rows(marts["fact_aggregated"]) == rows(star.fact_aggregated(view))
    assert rows(marts["price_cube"]) == rows(analytics.price_cube(view))
    assert rows(marts["time_rollup"]) == rows(analytics.time_rollup(view))


def test_publishing_in_parts_equals_one_publish(spark, odd_tables, tmp_path):
    view = jobs.analysis_view(spark, odd_tables)
    lake_jobs.gold_marts_publish(view, str(tmp_path / "whole")).collect()
    early, late = view.where("year < 2013"), view.where("year >= 2013")
    assert early.count() and late.count()
    for part in (late, early, late):
        written = lake_jobs.gold_marts_publish(part, str(tmp_path / "parts")).collect()
    assert {r.year for r in written if r.year is not None and r.year < 2013} == set()
    for mart in ("fact_aggregated", "price_cube", "time_rollup"):
        parts, whole = (spark.read.parquet(str(tmp_path / f / mart)) for f in ("parts", "whole"))
        assert rows(parts.select(*whole.columns)) == rows(whole), mart


def test_publishing_nothing_writes_nothing(spark, odd_tables, tmp_path):
    nothing = jobs.analysis_view(spark, odd_tables).where("false")
    assert lake_jobs.gold_marts_publish(nothing, str(tmp_path)).count() == 0
