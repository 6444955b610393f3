"""Bringing the lake up to date from pending deliveries.

Layout below a lake root, each folder a Parquet table::

    bronze/<source>/<dataset>_lines/snapshot=<yyyyMMdd>/delivery_id=<id>/   landed lines, values as delivered
    silver/<source>/<dataset>_current/month=<m>/      the current line per key
    silver/<source>/<dataset>_history/month=<m>/      every reported price
    silver/<source>/<dataset>_quarantine/delivery_id=<id>/   lines that cannot be repaired
    gold/<source>/<dataset>_monthly/month=<m>/        mean prices per state and product

A refresh lands, repairs and merges all pending deliveries together and
rewrites only the months they touch.  Every step replaces whole partitions or
takes a maximum, so it can be repeated; deliveries are recorded as processed
last.  A refresh that stops anywhere is therefore completed by the next one,
and the lake does not depend on how deliveries were split into refreshes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelake.functions.stats import exact_mean
from pricelake.operators.repair import REPAIRED_COLUMNS, with_repairs
from pricelake.operators.snapshots import delivery_times
from pricelake.plans.merge import rewrite_partitions, valid_deliveries
from pricelake.sources import lake
from pricelake.sources.tables import SURVEY_COLUMNS
from pricelake.sources.workspace import remove_staged, sized_broadcast, stage_parquet

LINE_KEY = ["week_start", "municipality_id", "product"]
MONTHLY_COLUMNS = "month date, region string, state string, product string, unit string, records bigint, mean_price double"
REPORT_COLUMNS = [*LINE_KEY, "delivered_at", "price_avg", "month"]


@dataclass(frozen=True)
class Lake:
    """Where one dataset's tables lie."""

    root: str
    source: str
    dataset: str

    @property
    def bronze(self) -> str:
        return f"{lake.bronze_path(self.root, self.source, self.dataset)}_lines"

    @property
    def silver(self) -> str:
        return lake.silver_path(self.root, self.source, self.dataset)

    @property
    def current(self) -> str:
        return f"{self.silver}_current"

    @property
    def history(self) -> str:
        return f"{self.silver}_history"

    @property
    def quarantine(self) -> str:
        return f"{self.silver}_quarantine"

    @property
    def processed(self) -> str:
        return f"{self.silver}_processed"

    @property
    def monthly(self) -> str:
        return f"{lake.gold_path(self.root, self.source, self.dataset)}_monthly"


def month_key(date: str) -> Column:
    """First day of a date's month as text, for partition folders."""
    return F.date_format(F.trunc(date, "month"), "yyyy-MM-dd")


def _replace(rows: DataFrame, path: str, *partitions: str) -> None:
    """Write ``rows`` in place of the partitions they belong to."""
    (rows.hint("rebalance", *partitions).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partitions).parquet(path))


def current_lines(rows: DataFrame) -> DataFrame:
    """One repaired row per key: newest delivery, then largest price, then first state.

    Written as a minimum, so lines are reduced before the shuffle.
    """
    rest = [c for c in rows.columns if c not in LINE_KEY]
    order = [-F.unix_micros("delivered_at"), -F.col("delivery_id"), -F.col("price_avg"), F.col("state")]
    first = F.min(F.struct(*[o.alias(f"_{i}") for i, o in enumerate(order)], *rest))
    return rows.groupBy(*LINE_KEY).agg(first.alias("first")).select(*LINE_KEY, *[f"first.{c}" for c in rest]).select(*rows.columns)


def monthly_mart(lines: DataFrame) -> DataFrame:
    """Current lines and their mean price per month, state and product."""
    return lines.groupBy("month", "region", "state", "product", "unit").agg(
        F.count("*").alias("records"), exact_mean().alias("mean_price"))


def pending_deliveries(spark: SparkSession, tables: Lake, landing: str, deliveries: DataFrame) -> dict[int, str]:
    """Files of valid deliveries that have arrived and are not processed yet, by delivery id.

    One row per delivered file, so the list is small.
    """
    done = {int(name) for name in lake.file_names(spark, tables.processed)}
    arrived = {(folder, name): path for path, folder, name, _ in lake.data_files(spark, landing, depth=2)}
    valid = valid_deliveries(deliveries).select("delivery_id", "snapshot", "file_name").collect()
    found = {r.delivery_id: arrived.get((r.snapshot, r.file_name)) for r in valid if r.delivery_id not in done}
    return {i: path for i, path in found.items() if path}


def land(spark: SparkSession, tables: Lake, files: dict[int, str], deliveries: DataFrame) -> DataFrame:
    """Land the deliveries' files in one job; their lines read back from bronze."""
    dates = sized_broadcast(deliveries.select(F.col("delivery_id").alias("id"), "snapshot"))
    lines = lake.read_landed(spark, list(files.values())).select(*SURVEY_COLUMNS)
    own = lines.where(F.col("delivery_id").isin(list(files))).join(dates, F.col("delivery_id") == F.col("id")).drop("id")
    # A task reads few files, and so writes few partitions: nothing needs to be shuffled.
    (own.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("snapshot", "delivery_id").parquet(tables.bronze))
    return landed(spark, tables).where(F.col("delivery_id").isin(list(files)))


def landed(spark: SparkSession, tables: Lake) -> DataFrame:
    """All landed lines, values as delivered."""
    stored = spark.read.parquet(tables.bronze)
    return stored.select(*[F.col(c).cast("bigint") if c == "delivery_id" else F.col(c) for c in SURVEY_COLUMNS])


def lake_refresh(spark: SparkSession, tables: Lake, landing: str, deliveries: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Land, repair and merge every pending delivery; the monthly mart read back.

    ``landing`` holds delivered files as ``<yyyyMMdd>/<file>``.  A delivery
    whose file is missing or holds no line stays pending.  The mart covers the
    current line of each week, municipality and product.
    """
    files = pending_deliveries(spark, tables, landing, deliveries)
    if files:
        raw = land(spark, tables, files, deliveries)
        aside = F.when(~F.col("repairable"), F.col("line")).alias("line")
        marked, staged = stage_parquet(
            with_repairs(raw, state_codes).select(aside, *REPAIRED_COLUMNS, "repairable"), "repaired")
        _replace(marked.where("NOT repairable").select("line.*"), tables.quarantine, "delivery_id")
        rows = marked.where("repairable").select(*REPAIRED_COLUMNS).join(delivery_times(deliveries), "delivery_id")
        merge_rows(tables, rows.withColumn("month", month_key("week_start")))
        for (done,) in marked.select("delivery_id").distinct().collect():
            lake.touch(spark, f"{tables.processed}/{done}")
        remove_staged(spark, staged)
    return read_monthly(spark, tables)


def merge_rows(tables: Lake, rows: DataFrame) -> None:
    """Merge repaired rows into the current lines and the history, then renew their months' mart."""
    spark = rows.sparkSession
    columns = [*REPAIRED_COLUMNS, "delivered_at", "month"]
    rewrite_partitions(tables.history, rows.select(*REPORT_COLUMNS), _merge_reports, "month")
    rewrite_partitions(tables.current, rows.select(*columns), _merge_current, "month")
    # At most one value per month of the survey.
    months = [m for (m,) in rows.select("month").distinct().collect()]
    touched = spark.read.parquet(tables.current).where(F.col("month").cast("string").isin(months))
    _replace(monthly_mart(touched), tables.monthly, "month")


def _merge_current(old: DataFrame, new: DataFrame) -> DataFrame:
    return current_lines(old.unionByName(new))


def _merge_reports(old: DataFrame, new: DataFrame) -> DataFrame:
    key = [c for c in REPORT_COLUMNS if c != "price_avg"]
    return old.unionByName(new).groupBy(*key).agg(F.max("price_avg").alias("price_avg")).select(*REPORT_COLUMNS)


def read_monthly(spark: SparkSession, tables: Lake) -> DataFrame:
    """The monthly mart; empty before the first delivery."""
    if not lake.path_exists(spark, tables.monthly):
        return spark.createDataFrame([], MONTHLY_COLUMNS)
    return spark.read.schema(MONTHLY_COLUMNS).parquet(tables.monthly).select(*[c.split()[0] for c in MONTHLY_COLUMNS.split(", ")])


def price_versions(reports: DataFrame) -> DataFrame:
    """Prices of each key with the time they were current.

    ``reports`` has one price per key and ``delivered_at``.  A version starts
    with the first report and with each that changes the price, and ends where
    the next one starts; the last has no end.
    """
    key = Window.partitionBy(*LINE_KEY).orderBy("delivered_at")
    changed = ~F.col("price_avg").eqNullSafe(F.lag("price_avg").over(key))
    return reports.withColumn("changed", changed).where("changed").select(
        *LINE_KEY, F.row_number().over(key).alias("version"), "price_avg", F.col("delivered_at").alias("valid_from"),
        F.lead("delivered_at").over(key).alias("valid_to"))


def survey_history(spark: SparkSession, tables: Lake) -> DataFrame:
    """All price versions of a refreshed lake."""
    return price_versions(spark.read.parquet(tables.history))


def prices_as_of(versions: DataFrame, time: Column) -> DataFrame:
    """The versions that were current at a past time."""
    return versions.where((F.col("valid_from") <= time) & (F.col("valid_to").isNull() | (F.col("valid_to") > time)))
