"""Each job's result equals the DuckDB statement of what it computes.

Run on the smallest scale and on the odd tables (NULLs, repeated rows and
repeated keys)."""

from __future__ import annotations

import os

import pytest

from pricelake.operators import analytics_sql as A
from pricelake.operators import conform_sql as C
from pricelake.operators import quality_sql as Q
from pricelake.operators import repair_sql as P
from pricelake.operators import reports_sql as R
from pricelake.operators import snapshots_sql as S
from pricelake.operators import star_sql as T
from pricelake.plans import lake_sql as L
from pricelake.plans import repaired_jobs
from pricelake.plans import table_jobs as jobs
from tests.frames import assert_same_rows, duck

CASES = {
    "cast_measures": (jobs.cast_measures, C.CAST_MEASURES_SQL),
    "parse_period": (jobs.parse_period, C.PARSE_PERIOD_SQL),
    "calendar_parts": (jobs.calendar_parts, C.CALENDAR_PARTS_SQL),
    "survey_conform": (jobs.survey_conform, C.CONFORMED_SURVEY_SQL),
    "quarantine_bad_rows": (jobs.quarantine_bad_rows, C.QUARANTINED_ROWS_SQL),
    "surrogate_key": (jobs.surrogate_key, T.STATE_REGION_IDS_SQL),
    "dim_region": (jobs.dim_region, T.DIM_REGION_SQL),
    "dim_state": (jobs.dim_state, T.DIM_STATE_SQL),
    "dim_product": (jobs.dim_product, T.DIM_PRODUCT_SQL),
    "dim_period": (jobs.dim_period, T.DIM_PERIOD_SQL),
    "fact_prices_narrow_keys": (jobs.fact_prices_narrow_keys, T.FACT_NARROW_KEYS_SQL),
    "price_view": (jobs.price_view, T.PRICE_VIEW_SQL),
    "star_run_report": (jobs.star_run_report, T.STAR_COUNTS_SQL),
    "fact_drop_report": (jobs.fact_drop_report, T.FACT_DROP_REASONS_SQL),
    "fact_aggregated": (jobs.fact_aggregated, T.FACT_AGGREGATED_SQL),
    "dimension_codes": (jobs.dimension_codes, T.STATE_CODES_BY_NAME_SQL),
    "filter_product": (jobs.filter_product, R.GASOLINE_ROWS_SQL),
    "price_summary": (jobs.price_summary, R.GASOLINE_SUMMARY_SQL),
    "product_distribution": (jobs.product_distribution, R.RECORDS_PER_PRODUCT_SQL),
    "product_avg_price": (jobs.product_avg_price, R.MEAN_PRICE_PER_PRODUCT_SQL),
    "top_states": (jobs.top_states, R.DEAREST_GASOLINE_STATES_SQL),
    "preview": (jobs.preview, R.FIRST_VIEW_ROWS_SQL),
    "price_extremes": (jobs.price_extremes, A.EXTREME_PRICES_SQL),
    "price_evolution": (jobs.price_evolution, A.MONTHLY_CHANGE_SQL),
    "state_vs_region": (jobs.state_vs_region, A.STATE_REGION_NATIONAL_SQL),
    "price_volatility": (jobs.price_volatility, A.VOLATILITY_SQL),
    "cheapest_product": (jobs.cheapest_product, A.CHEAPEST_PRODUCT_SQL),
    "price_parity": (jobs.price_parity, A.ETHANOL_GASOLINE_PARITY_SQL),
    "state_ranking": (jobs.state_ranking, A.STATE_RANKING_SQL),
    "seasonality": (jobs.seasonality, A.SEASONAL_INDEX_SQL),
    "product_share": (jobs.product_share, A.PRODUCT_SHARE_SQL),
    "regional_concentration": (jobs.regional_concentration, A.REGIONAL_CONCENTRATION_SQL),
    "price_outliers": (jobs.price_outliers, A.OUTLIER_ROWS_SQL),
    "price_trend": (jobs.price_trend, A.MONTHLY_TREND_SQL),
    "price_cube": (jobs.price_cube, A.PRICE_CUBE_SQL),
    "time_rollup": (jobs.time_rollup, A.TIME_ROLLUP_SQL),
    "region_product_matrix": (jobs.region_product_matrix, A.REGION_MATRIX_SQL),
    "weekly_national_index": (jobs.weekly_national_index, A.WEEKLY_INDEX_SQL),
    "geo_rollup": (jobs.geo_rollup, A.GEO_ROLLUP_SQL),
    "margin_trend": (jobs.margin_trend, A.MARGIN_TREND_SQL),
    "price_dispersion": (jobs.price_dispersion, A.PRICE_DISPERSION_SQL),
    "regional_spread": (jobs.regional_spread, A.REGIONAL_SPREAD_SQL),
    "municipality_coverage": (jobs.municipality_coverage, A.MUNICIPALITY_COVERAGE_SQL),
    "schema_contract": (jobs.schema_contract, Q.SURVEY_SCHEMA_CHECK_SQL),
    "null_profile": (jobs.null_profile, Q.NULLS_PER_COLUMN_SQL),
    "cardinality_profile": (jobs.cardinality_profile, Q.DISTINCT_VALUES_PER_COLUMN_SQL),
    "rule_checks": (jobs.rule_checks, Q.STAR_RULE_RESULTS_SQL),
    "key_consistency_check": (jobs.key_consistency_check, Q.INCONSISTENT_KEYS_SQL),
    "duplicate_line_report": (jobs.duplicate_line_report, Q.REPEATED_LINES_SQL),
    "data_quality_suite": (jobs.data_quality_suite, Q.QUALITY_SUITE_SQL),
    "snapshot_dedup": (jobs.snapshot_dedup, S.CURRENT_STATE_SQL),
    "corrections_report": (jobs.corrections_report, S.RESTATED_KEYS_SQL),
    "delivery_reconciliation": (jobs.delivery_reconciliation, S.DELIVERY_RECONCILIATION_SQL),
    "star_write": (jobs.star_write, L.STORED_STAR_COUNTS_SQL),
    "star_read": (jobs.star_read, L.STORED_STAR_TABLES_SQL),
    "layer_snapshot_write": (jobs.layer_snapshot_write, C.CONFORMED_SURVEY_SQL),
    "fuel_price_analysis": (jobs.fuel_price_analysis, L.STANDARD_REPORTS_SQL),
    "gas_price_report": (jobs.gas_price_report, L.GASOLINE_REPORTS_SQL),
    "gold_marts_publish": (jobs.gold_marts_publish, L.GOLD_PARTITION_COUNTS_SQL),
    "incremental_star_merge": (jobs.incremental_star_merge, L.MERGED_CURRENT_STATE_SQL),
    "survey_repair": (repaired_jobs.survey_repair, P.REPAIRED_SURVEY_SQL),
    "survey_from_quotes": (repaired_jobs.survey_from_quotes, P.QUOTED_LINES_SQL),
    "price_pass_through": (repaired_jobs.price_pass_through, P.PASS_THROUGH_SQL),
    "economic_correlation": (repaired_jobs.economic_correlation, P.ECONOMIC_CORRELATION_SQL),
    "real_prices": (repaired_jobs.real_prices, P.REAL_PRICES_SQL),
}

SCALES = ["sf0.001", "odd"]


@pytest.fixture(scope="module")
def connections(data_root):
    return {s: duck(os.path.join(data_root, s)) for s in SCALES}


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_statement(spark, data_root, connections, name, scale):
    job, sql = CASES[name]
    assert_same_rows(job(spark, os.path.join(data_root, scale)), connections[scale], sql)
