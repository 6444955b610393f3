"""Reading the delivered Parquet tables of a survey folder.

A survey folder holds ``fuel_survey`` (raw lines, all measures as text),
``deliveries`` (one row per delivered file) and ``state_codes`` (an
abbreviation lookup), each as ``<folder>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SURVEY = "fuel_survey"
DELIVERIES = "deliveries"
STATE_CODES = "state_codes"

# The seventeen columns of a raw survey line, in delivered order.
SURVEY_COLUMNS = [
    "week_start", "week_end", "region", "state", "product", "unit",
    "stations", "price_avg", "price_stddev", "price_min", "price_max",
    "price_cv", "margin_avg", "municipality", "municipality_id",
    "delivery_id", "landed_at",
]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One delivered table as a DataFrame (lazy; columns are pruned later)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_survey(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SURVEY)


def read_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, DELIVERIES)


def read_state_codes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, STATE_CODES)
