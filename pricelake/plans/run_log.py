"""A stored log of star builds, failed ones included."""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.operators.star import STAR_TABLES
from pricelake.plans import lake_jobs
from pricelake.sources import lake

log = logging.getLogger(__name__)

LOG_COLUMNS = ("run int, success boolean, error string, output_path string, files_created int, "
               "records_processed bigint, fact_records bigint, seconds double")


def read_log(spark: SparkSession, log_path: str) -> DataFrame:
    """One row per build, in any order; empty before the first."""
    if not lake.path_exists(spark, log_path):
        return spark.createDataFrame([], LOG_COLUMNS)
    return spark.read.schema(LOG_COLUMNS).parquet(log_path)


def logged_star_build(spark: SparkSession, lake_root: str, log_path: str, source: str = lake_jobs.SOURCE,
                      dataset: str = lake_jobs.DATASET, inputs: list[str] | None = None) -> DataFrame:
    """Build the star (``lake_jobs.star_build``) and append the outcome to the log.

    A failed build is logged with the text of its error and still raises it;
    its traceback goes to the application's log.  Input is read before any
    table is replaced, so a build without readable input leaves the stored
    star as it was.  Builds that share a log run one after another.
    """
    run = (read_log(spark, log_path).agg(F.max("run")).first()[0] or 0) + 1
    began = time.monotonic()

    def append(*outcome) -> None:
        row = (run, *outcome, time.monotonic() - began)
        spark.createDataFrame([row], LOG_COLUMNS).coalesce(1).write.mode("append").parquet(log_path)

    try:
        report = lake_jobs.star_build(spark, lake_root, source, dataset, inputs=inputs)
    except Exception as error:
        log.exception("star build %d failed", run)
        append(False, str(error), None, 0, 0, 0)
        raise
    counts = {r.table_name: r.records for r in report.collect()}
    append(True, None, lake.silver_path(lake_root, source, dataset), len(STAR_TABLES), counts["input"], counts["fact_prices"])
    return report
