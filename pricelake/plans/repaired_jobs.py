"""Runnable jobs over repaired survey lines.

Each function takes a ``SparkSession`` and the folder of delivered tables and
returns the job's result, as in ``pricelake.plans.table_jobs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelake.operators import economy, forecast, quotes, repair
from pricelake.sources.tables import read_state_codes, read_survey, read_table


def repaired_survey(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical rows of all repairable lines; nothing is written."""
    return repair.repaired_rows(read_survey(spark, folder), read_state_codes(spark, folder))


def survey_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Split the survey into repaired rows and a quarantine; return the repaired rows."""
    return repair.survey_repair(read_survey(spark, folder), read_state_codes(spark, folder))[0]


def price_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Prices twelve weeks ahead per state and product, with a backtest."""
    return forecast.price_forecast(repaired_survey(spark, folder))


def survey_from_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Survey lines computed from station quotes beside the delivered ones."""
    return quotes.survey_from_quotes(read_table(spark, folder, "station_quotes"), repaired_survey(spark, folder))


def price_pass_through(spark: SparkSession, folder: str) -> DataFrame:
    """How many weeks state prices lag behind the national means."""
    return economy.price_pass_through(repaired_survey(spark, folder))


def economic_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Price changes against inflation, the dollar rate and crude oil, up to six months earlier."""
    return economy.economic_correlation(repaired_survey(spark, folder), read_table(spark, folder, "economic_indicators"))


def real_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly prices in constant money."""
    return economy.real_prices(repaired_survey(spark, folder), read_table(spark, folder, "economic_indicators"))
