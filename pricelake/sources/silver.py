"""The silver star in storage: write, read and audit its five tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.operators.star import PRICE_MEASURES, STAR_TABLES, Star
from pricelake.sources.lake import SUCCESS_MARKER, _hadoop_path, path_exists


# Lists the deliveries merged into the star beside it.
MERGE_LOG = "merged_deliveries"


def table_path(silver: str, table: str) -> str:
    return f"{silver.rstrip('/')}/{table}"


def is_merged(spark: SparkSession, silver: str) -> bool:
    """Whether merges keep the star in this folder up to date."""
    return path_exists(spark, table_path(silver, MERGE_LOG))


def require_replaceable(spark: SparkSession, silver: str) -> None:
    """Raises if replacing the star would lose lines that its log lists as merged."""
    if is_merged(spark, silver):
        raise ValueError(f"{silver} holds a star kept up to date by merges; build into a folder of its own")


def star_write(star: Star, silver: str) -> dict[str, int]:
    """Replace the five silver tables, dimensions first; rows read back per table.

    Each table is committed by its own job (with a success marker) before the
    next starts, so a fact is never visible without its dimensions.  The
    counts come from the written files, not from recomputing the inputs.
    A star kept up to date by merges is never replaced: that raises.
    """
    spark = star.fact_prices.sparkSession
    require_replaceable(spark, silver)
    written = {}
    for name, df in star.tables().items():
        path = table_path(silver, name)
        df.write.mode("overwrite").parquet(path)
        written[name] = spark.read.parquet(path).count()
    return written


def written_report(spark: SparkSession, written: dict[str, int]) -> DataFrame:
    return spark.createDataFrame(list(written.items()), "table_name string, records bigint")


def star_tables(spark: SparkSession, silver: str, tables: list[str] | None = None,
                register: bool = False) -> dict[str, DataFrame]:
    """Load silver tables by name, optionally registered as temporary SQL views.

    A merged fact also stores names and natural keys; these are left out, and
    its rows get their ``fact_id`` as they are read.
    """
    tables = STAR_TABLES if tables is None else tables
    unknown = [t for t in tables if t not in STAR_TABLES]
    if unknown:
        raise ValueError(f"unknown silver tables: {unknown}")
    loaded = {t: spark.read.parquet(table_path(silver, t)) for t in tables}
    fact = loaded.get("fact_prices")
    if fact is not None and "fact_id" not in fact.columns:
        loaded["fact_prices"] = fact.select(
            F.monotonically_increasing_id().alias("fact_id"), "period_id", "state_id", "product_id", "stations", *PRICE_MEASURES
        )
    if register:
        for name, df in loaded.items():
            df.createOrReplaceTempView(name)
    return loaded


def star_load(spark: SparkSession, silver: str) -> Star:
    return Star(**star_tables(spark, silver))


def star_read(spark: SparkSession, silver: str, tables: list[str] | None = None,
              register: bool = False) -> DataFrame:
    """One row per requested table: rows read and its column names in stored order."""
    loaded = star_tables(spark, silver, tables, register)
    rows = [(name, df.count(), ",".join(df.columns)) for name, df in loaded.items()]
    return spark.createDataFrame(rows, "table_name string, records bigint, columns string")


def table_audit(spark: SparkSession, silver: str, tables: list[str] | None = None) -> DataFrame:
    """Per stored table: committed, data files, their bytes, rows, passed.

    A table passes when its folder holds a success marker, at least one data
    file and at least one row.  A missing table reports zeros.
    """
    tables = STAR_TABLES if tables is None else tables
    rows = []
    for name in tables:
        path = table_path(silver, name)
        if not path_exists(spark, path):
            rows.append((name, False, 0, 0, 0, False))
            continue
        fs, p = _hadoop_path(spark, path)
        found, data = fs.listFiles(p, True), []
        while found.hasNext():
            status = found.next()
            if not status.getPath().getName().startswith(("_", ".")):
                data.append(status)
        committed = path_exists(spark, f"{path}/{SUCCESS_MARKER}")
        files = len(data)
        size = sum(int(s.getLen()) for s in data)
        records = spark.read.parquet(path).count() if files else 0
        rows.append((name, committed, files, size, records, committed and files > 0 and records > 0))
    schema = "table_name string, committed boolean, files bigint, bytes bigint, records bigint, passed boolean"
    return spark.createDataFrame(rows, schema).withColumn("records", F.col("records").cast("bigint"))
