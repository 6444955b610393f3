"""Physical plans: pushdown, pruning, no Python evaluation, no needless shuffles."""

from __future__ import annotations

import contextlib
import io

from pricelake.operators import analytics, reports
from pricelake.plans import table_jobs as jobs


def plan(df) -> str:
    """The formatted physical plan, as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_product_filter_reaches_the_scan(spark, tables):
    text = plan(jobs.filter_product(spark, tables))
    pushed = text.split("PushedFilters: ")[1].split("\n")[0]
    assert "EqualTo(product,GASOLINA COMUM)" in pushed and "IsNotNull(state)" in pushed


def test_scan_reads_only_the_needed_columns(spark, tables):
    text = plan(jobs.top_states(spark, tables))
    schema = text.split("ReadSchema: ")[1].split("\n")[0]
    assert "price_avg" in schema
    for unused in ("price_stddev", "price_cv", "margin_avg", "municipality", "landed_at", "stations"):
        assert unused not in schema


def test_fact_is_a_map_only_step(spark, tables):
    text = plan(jobs.fact_prices(spark, tables))
    assert "Exchange" not in text and "Join" not in text


def test_analytics_stay_in_the_jvm(spark, tables):
    view = jobs.analysis_view(spark, tables)
    for op in (analytics.price_cube, analytics.state_vs_region, analytics.price_trend,
               analytics.seasonality, reports.product_avg_price):
        text = plan(op(view))
        assert "Python" not in text and "ArrowEval" not in text


def test_windows_run_over_aggregates_not_rows(spark, tables):
    text = plan(analytics.state_ranking(jobs.analysis_view(spark, tables)))
    tree = text.split("\n\n")[0]
    assert tree.index("Window") < tree.index("HashAggregate")


def test_group_statistics_are_broadcast(spark, tables):
    text = plan(jobs.price_outliers(spark, tables))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def _hinted(df) -> bool:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(True)
    return "strategy=broadcast" in out.getvalue()


def test_only_small_sides_get_the_broadcast_hint(spark):
    from pricelake.sources.workspace import sized_broadcast
    assert _hinted(sized_broadcast(spark.range(7), max_rows=10))
    assert not _hinted(sized_broadcast(spark.range(50), max_rows=10))
    wide = spark.range(5).selectExpr("id", "repeat('x', 1000) AS name")
    assert _hinted(sized_broadcast(wide, max_bytes=10_000))
    assert not _hinted(sized_broadcast(wide, max_bytes=4_000))


def test_gold_marts_and_dimensions_scan_the_survey_once(spark, tables):
    from pricelake.operators import star
    from pricelake.plans import lake_jobs
    totals = plan(lake_jobs.weekly_totals(jobs.analysis_view(spark, tables))).split("\n\n")[0]
    assert totals.count("Scan parquet") == 1 and "Expand" not in totals
    members = star.dimension_members(jobs.conformed_survey(spark, tables))
    tree = plan(members).split("\n\n")[0]
    assert tree.count("Scan parquet") == 1 and "Expand" in tree


def test_star_checks_scan_the_fact_once(spark, tables, tmp_path):
    from pricelake.operators import quality
    from pricelake.sources import silver
    silver.star_write(jobs.in_memory_star(spark, tables), str(tmp_path))
    stored = silver.star_load(spark, str(tmp_path))
    for check in (quality.referential_integrity, quality.data_quality_suite):
        scans = [part for part in plan(check(stored)).split("\n\n") if "Scan parquet" in part and "Location" in part]
        assert sum("/fact_prices" in part for part in scans) == 1
