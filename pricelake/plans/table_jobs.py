"""Runnable jobs over a folder of delivered survey tables.

Each function takes a ``SparkSession`` and the folder holding
``fuel_survey.parquet``, ``deliveries.parquet`` and ``state_codes.parquet``
and returns the job's result as a DataFrame.  Jobs that write (lakes, marts,
streams) write below a fresh folder under the session's shared checkpoint
folder and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.operators import analytics, conform, quality, reports, snapshots, star
from pricelake.plans import analysis, lake_jobs, merge
from pricelake.sources import lake, silver
from pricelake.sources.tables import read_deliveries, read_state_codes, read_survey
from pricelake.sources.workspace import new_work_dir


# --- shared inputs -------------------------------------------------------------

def conformed_survey(spark: SparkSession, folder: str) -> DataFrame:
    """Typed survey lines of the folder (every line kept)."""
    return conform.survey_conform(read_survey(spark, folder))


def analysis_view(spark: SparkSession, folder: str) -> DataFrame:
    """The analysis view: conformed lines that reach the fact."""
    return star.analysis_rows(conformed_survey(spark, folder))


def in_memory_star(spark: SparkSession, folder: str) -> star.Star:
    """The five star tables built from the folder, not stored."""
    built, _ = star.build_star(conformed_survey(spark, folder))
    return built


# --- conforming ----------------------------------------------------------------

def cast_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Station count and the six price measures typed; bad text to NULL."""
    return conform.cast_measures(read_survey(spark, folder))


def parse_period(spark: SparkSession, folder: str) -> DataFrame:
    """Week bounds parsed to dates; bad dates to NULL."""
    return conform.parse_period(read_survey(spark, folder))


def calendar_parts(spark: SparkSession, folder: str) -> DataFrame:
    """ISO week, month and year of every distinct parsed week start."""
    periods = conform.parse_period(read_survey(spark, folder), carry=())
    starts = periods.select("week_start").where(F.col("week_start").isNotNull()).distinct()
    return conform.calendar_parts(starts)


def survey_conform(spark: SparkSession, folder: str) -> DataFrame:
    """Typed survey lines: dates, calendar parts and measures."""
    return conformed_survey(spark, folder)


def quarantine_bad_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Split the survey into accepted and quarantined tables; return the quarantine."""
    work = new_work_dir(spark, "quarantine")
    lake_jobs.quarantine_split(read_survey(spark, folder), f"{work}/accepted", f"{work}/quarantined")
    return spark.read.parquet(f"{work}/quarantined")


# --- star ------------------------------------------------------------------------

def surrogate_key(spark: SparkSession, folder: str) -> DataFrame:
    """Stable ids of the distinct (state, region) pairs."""
    return star.surrogate_key(conformed_survey(spark, folder), ["state", "region"], "id")


def dim_region(spark: SparkSession, folder: str) -> DataFrame:
    """Region dimension."""
    return star.dim_region(conformed_survey(spark, folder))


def dim_state(spark: SparkSession, folder: str) -> DataFrame:
    """State dimension, pointing to its region."""
    return star.dim_state(conformed_survey(spark, folder))


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Product dimension: one member per (product, unit)."""
    return star.dim_product(conformed_survey(spark, folder))


def dim_period(spark: SparkSession, folder: str) -> DataFrame:
    """Period dimension: one member per (week start, week end)."""
    return star.dim_period(conformed_survey(spark, folder))


def fact_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Price fact with member ids, computed without joins."""
    return star.fact_prices(conformed_survey(spark, folder))


def fact_prices_narrow_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The fact as name-only lookups give it (inconsistent keys fan out)."""
    survey = conformed_survey(spark, folder)
    built, _ = star.build_star(survey)
    return star.fact_prices_narrow_keys(survey, built)


def price_view(spark: SparkSession, folder: str) -> DataFrame:
    """The analysis view read back through the star joins."""
    return star.price_view(in_memory_star(spark, folder))


def star_run_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows in the input, each table, and dropped."""
    return star.star_run_report(conformed_survey(spark, folder))


def fact_drop_report(spark: SparkSession, folder: str) -> DataFrame:
    """Dropped lines per first missing key."""
    return star.fact_drop_report(conformed_survey(spark, folder))


def fact_aggregated(spark: SparkSession, folder: str) -> DataFrame:
    """One row per product, state, region and week with combined measures."""
    return star.fact_aggregated(analysis_view(spark, folder))


def dimension_codes(spark: SparkSession, folder: str) -> DataFrame:
    """State and region abbreviations for every state member."""
    built = in_memory_star(spark, folder)
    return star.dimension_codes(star.named_states(built), read_state_codes(spark, folder))


# --- reports ---------------------------------------------------------------------

def filter_product(spark: SparkSession, folder: str) -> DataFrame:
    """Regular gasoline rows of the view (exact name)."""
    return reports.filter_product(analysis_view(spark, folder)).select(
        "product", "unit", "state", "region", "week_start", "price_avg", "price_min", "price_max"
    )


def price_summary(spark: SparkSession, folder: str) -> DataFrame:
    """count, mean, min and max of the gasoline price columns."""
    return reports.price_summary(analysis_view(spark, folder))


def product_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per product name, largest first."""
    return reports.product_distribution(analysis_view(spark, folder))


def product_avg_price(spark: SparkSession, folder: str) -> DataFrame:
    """Mean price and rows per product name, dearest first."""
    return reports.product_avg_price(analysis_view(spark, folder))


def top_states(spark: SparkSession, folder: str) -> DataFrame:
    """The five states with the dearest regular gasoline."""
    return reports.top_states(analysis_view(spark, folder))


def preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first five view rows in a fixed order."""
    return reports.preview(analysis_view(spark, folder))


# --- analytics -------------------------------------------------------------------

def _analytics(operator):
    """Wrap a view operator as a job over a folder of tables."""
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return operator(analysis_view(spark, folder))
    job.__name__ = operator.__name__
    job.__doc__ = operator.__doc__
    return job


price_extremes = _analytics(analytics.price_extremes)
price_evolution = _analytics(analytics.price_evolution)
state_vs_region = _analytics(analytics.state_vs_region)
price_volatility = _analytics(analytics.price_volatility)
cheapest_product = _analytics(analytics.cheapest_product)
price_parity = _analytics(analytics.price_parity)
state_ranking = _analytics(analytics.state_ranking)
seasonality = _analytics(analytics.seasonality)
product_share = _analytics(analytics.product_share)
regional_concentration = _analytics(analytics.regional_concentration)
price_outliers = _analytics(analytics.price_outliers)
price_trend = _analytics(analytics.price_trend)
price_cube = _analytics(analytics.price_cube)
time_rollup = _analytics(analytics.time_rollup)
region_product_matrix = _analytics(analytics.region_product_matrix)
approx_price_quantiles = _analytics(analytics.approx_price_quantiles)
weekly_national_index = _analytics(analytics.weekly_national_index)
geo_rollup = _analytics(analytics.geo_rollup)
margin_trend = _analytics(analytics.margin_trend)
price_dispersion = _analytics(analytics.price_dispersion)
regional_spread = _analytics(analytics.regional_spread)


def municipality_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Weeks reported per municipality and product, with the longest gap."""
    return analytics.municipality_coverage(conformed_survey(spark, folder))


# --- quality ---------------------------------------------------------------------

def schema_contract(spark: SparkSession, folder: str) -> DataFrame:
    """Expected survey columns, their stored types and unconvertible values."""
    return quality.schema_contract(read_survey(spark, folder))


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """NULL count per raw column."""
    return quality.null_profile(read_survey(spark, folder))


def cardinality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct values per raw column, NULL counted."""
    return quality.cardinality_profile(read_survey(spark, folder))


def approx_cardinality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Sketched distinct values per raw column, exact when small."""
    return quality.approx_cardinality_profile(read_survey(spark, folder))


def rule_checks(spark: SparkSession, folder: str) -> DataFrame:
    """The star quality rules against their expected counts."""
    return quality.rule_checks(in_memory_star(spark, folder).tables())


def key_consistency_check(spark: SparkSession, folder: str) -> DataFrame:
    """Natural keys with more than one companion value."""
    return quality.key_consistency_check(conformed_survey(spark, folder))


def duplicate_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Lines delivered more than once verbatim."""
    return quality.duplicate_line_report(read_survey(spark, folder))


def name_variant_report(spark: SparkSession, folder: str) -> DataFrame:
    """Name spellings differing only in case, spaces, accents or form."""
    return quality.name_variant_report(read_survey(spark, folder))


def data_quality_suite(spark: SparkSession, folder: str) -> DataFrame:
    """All star checks in one report."""
    return quality.data_quality_suite(in_memory_star(spark, folder))


# --- deliveries and current state --------------------------------------------------

def snapshot_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Current survey state: newest delivery per natural key."""
    return snapshots.snapshot_dedup(conformed_survey(spark, folder), read_deliveries(spark, folder))


def corrections_report(spark: SparkSession, folder: str) -> DataFrame:
    """Keys restated by later deliveries, first and latest price."""
    return snapshots.corrections_report(conformed_survey(spark, folder), read_deliveries(spark, folder))


def delivery_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file: validity, lines, repeats, weeks and late lines."""
    return snapshots.delivery_reconciliation(read_survey(spark, folder), read_deliveries(spark, folder))


# --- lake jobs over a fresh working lake ------------------------------------------

def _built_silver(spark: SparkSession, folder: str) -> tuple[str, dict[str, int]]:
    """Build the star over all lines and write it to a fresh silver folder."""
    silver_dir = f"{new_work_dir(spark, 'lake')}/silver"
    built, _ = star.build_star(conformed_survey(spark, folder))
    return silver_dir, silver.star_write(built, silver_dir)


def star_write(spark: SparkSession, folder: str) -> DataFrame:
    """Store a freshly built star; rows read back per table."""
    _, written = _built_silver(spark, folder)
    return silver.written_report(spark, written)


def star_read(spark: SparkSession, folder: str) -> DataFrame:
    """Load a stored star and register its tables for SQL."""
    silver_dir, _ = _built_silver(spark, folder)
    return silver.star_read(spark, silver_dir, register=True)


def table_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Committed marker, files, bytes and rows of each stored table."""
    silver_dir, _ = _built_silver(spark, folder)
    return silver.table_audit(spark, silver_dir)


def layer_snapshot_write(spark: SparkSession, folder: str, layer: str = "silver",
                         date: str = "20210501") -> DataFrame:
    """Keep a dated silver version of the conformed survey and read it back."""
    root = new_work_dir(spark, "lake")
    return lake.layer_snapshot_write(conformed_survey(spark, folder), root, layer, "weekly_fuel_survey", date)


def _analysed_view(spark: SparkSession, folder: str) -> DataFrame:
    """The view read from a freshly rebuilt and stored silver star."""
    silver_dir, _ = _built_silver(spark, folder)
    return star.price_view(silver.star_load(spark, silver_dir))


def fuel_price_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """The four standard reports from a rebuilt, stored star."""
    return analysis.fuel_price_analysis(_analysed_view(spark, folder))


def gas_price_report(spark: SparkSession, folder: str) -> DataFrame:
    """The gasoline reports from a rebuilt, stored star."""
    return analysis.gas_price_report(_analysed_view(spark, folder))


def gold_marts_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the gold marts by year into a fresh gold folder."""
    gold_root = f"{new_work_dir(spark, 'lake')}/gold"
    return lake_jobs.gold_marts_publish(analysis_view(spark, folder), gold_root)


def incremental_star_merge(spark: SparkSession, folder: str, batches: int = 3) -> DataFrame:
    """Merge the valid deliveries into a fresh silver star in ``batches`` runs, oldest first."""
    deliveries = read_deliveries(spark, folder)
    # One id per delivered file: a small, bounded list.
    ids = [r.delivery_id for r in merge.valid_deliveries(deliveries)
           .orderBy("delivered_at", "delivery_id").select("delivery_id").collect()]
    silver_dir = f"{new_work_dir(spark, 'lake')}/silver"
    survey = read_survey(spark, folder)
    size = max(1, -(-len(ids) // batches))
    for start in range(0, len(ids), size):
        chunk = ids[start:start + size]
        merge.incremental_star_merge(spark, survey.where(F.col("delivery_id").isin(chunk)), deliveries, silver_dir)
    return merge.current_state(spark, silver_dir)
