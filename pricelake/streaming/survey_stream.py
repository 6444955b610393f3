"""Survey lines as a stream of delivered files.

The source is a delivery area laid out ``<root>/<folder>/<file>``: each
delivered TSV file is picked up once, oldest modification time first, and
its lines flow through the same conforming expressions as batch jobs.  Every
job runs with ``availableNow``: it processes what has arrived and stops, and
a rerun with the same checkpoint folder continues after the last committed
batch, so stops and restarts neither lose nor repeat lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.operators import star
from pricelake.operators.conform import CONFORMED_COLUMNS, mark_bad_rows, quarantined_rows, survey_conform
from pricelake.operators.snapshots import NATURAL_KEY, delivery_times
from pricelake.plans.merge import keep_newest, rewrite_partitions, state_rows
from pricelake.sources.tables import SURVEY_COLUMNS
from pricelake.sources.tsv import TSV_OPTIONS
from pricelake.sources.workspace import remove_staged, stage_parquet

# Delivered data files: tab-separated exports and Spark-style CSV parts.
DATA_FILE_GLOB = "{*.tsv,part-*.csv}"
TEXT_SCHEMA = ", ".join(f"`{c}` string" for c in SURVEY_COLUMNS)


def survey_stream(spark: SparkSession, root: str, files_per_trigger: int = 50) -> DataFrame:
    """Raw survey lines of delivered files as a stream (ids typed, text unchanged)."""
    text = (
        spark.readStream.schema(TEXT_SCHEMA).options(**TSV_OPTIONS)
        .option("pathGlobFilter", DATA_FILE_GLOB)
        .option("maxFilesPerTrigger", files_per_trigger)
        # A file may arrive long after newer ones; by default Spark skips those older than a week.
        .option("maxFileAge", "36500d")
        .csv(f"{root.rstrip('/')}/*")
    )
    typed = {"municipality_id": "bigint", "delivery_id": "bigint", "landed_at": "timestamp"}
    return text.select(*[F.col(c).cast(typed[c]).alias(c) if c in typed else F.col(c) for c in SURVEY_COLUMNS])


def _run(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_survey_ingest(spark: SparkSession, root: str, silver_dir: str, checkpoint_dir: str,
                         files_per_trigger: int = 50) -> DataFrame:
    """Conform arriving lines and append them to silver, quarantine as a side output.

    One query parses each arriving line once.  Every conformed line goes to
    ``<silver_dir>/survey`` and lines breaking a survey rule also go, with
    their reasons, to ``<silver_dir>/quarantine``.  Each micro-batch is
    written to its own ``batch=<id>`` folder in both tables, replacing that
    folder, so a batch replayed after a restart replaces itself: every line
    lands exactly once.  Returns the silver survey table.
    """
    marked = mark_bad_rows(survey_stream(spark, root, files_per_trigger))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            batch.select(*CONFORMED_COLUMNS).write.mode("overwrite").parquet(
                f"{silver_dir}/survey/batch={batch_id}")
            quarantined_rows(batch).write.mode("overwrite").parquet(
                f"{silver_dir}/quarantine/batch={batch_id}")
        finally:
            batch.unpersist()

    _run(marked.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir))
    return spark.read.parquet(f"{silver_dir}/survey")


def stream_latest_prices(spark: SparkSession, root: str, deliveries: DataFrame, table_dir: str,
                         checkpoint_dir: str, files_per_trigger: int = 50) -> DataFrame:
    """Upsert the current state per natural key as deliveries arrive.

    Each micro-batch is merged into the month-partitioned keyed table by
    ``keep_newest``, the newest line per key; a replayed batch
    or an older delivery arriving late never overwrites a newer line.
    """
    times = delivery_times(deliveries)
    survey = survey_conform(survey_stream(spark, root, files_per_trigger))
    keyed = survey.where(
        F.col("week_start").isNotNull() & F.col("product").isNotNull() & F.col("unit").isNotNull()
    ).join(times, "delivery_id", "left")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows, staged = stage_parquet(batch, "arrived")
        rewrite_partitions(table_dir, rows, keep_newest, "month")
        remove_staged(spark, staged)

    _run(state_rows(keyed).writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint_dir))
    return spark.read.parquet(table_dir).select(
        *NATURAL_KEY, "price_avg", "delivery_id")


WEEKLY_KEY = ["week_start", "state", "product", "unit"]


def _weekly_sums(view: DataFrame, keys: list[str]) -> DataFrame:
    return view.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("price_avg").alias("price_sum"),
        F.count("price_avg").alias("priced"),
    )


def _weekly_mean(df: DataFrame) -> DataFrame:
    cents = (F.col("price_sum") * 100).cast("decimal(38,0)").cast("double")
    return df.select(*WEEKLY_KEY, "records", (F.try_divide(cents, F.col("priced").cast("double")) / 100.0)
                     .alias("mean_price"))


def stream_weekly_state_prices(spark: SparkSession, root: str, table_dir: str, checkpoint_dir: str,
                               files_per_trigger: int = 50) -> DataFrame:
    """Running weekly mean per state and product, late lines included.

    A stateful streaming aggregation keeps per-group sums in the checkpointed
    state store; each batch's updated groups replace their rows in the
    month-partitioned table.  Nothing is dropped for lateness.
    """
    view = star.analysis_rows(survey_conform(survey_stream(spark, root, files_per_trigger)))
    sums = _weekly_sums(view, WEEKLY_KEY).withColumn("month", F.trunc("week_start", "month"))

    def replace_groups(old: DataFrame, new: DataFrame) -> DataFrame:
        return old.join(new.select(*WEEKLY_KEY), WEEKLY_KEY, "left_anti").unionByName(new)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        groups, staged = stage_parquet(batch, "groups")
        rewrite_partitions(table_dir, groups, replace_groups, "month")
        remove_staged(spark, staged)

    _run(sums.writeStream.outputMode("update").foreachBatch(upsert)
         .option("checkpointLocation", checkpoint_dir))
    return _weekly_mean(spark.read.parquet(table_dir))


def stream_weekly_with_cutoff(spark: SparkSession, root: str, out_dir: str, checkpoint_dir: str,
                              cutoff_days: int = 28, files_per_trigger: int = 50) -> DataFrame:
    """Weekly mean per state and product, final once a lateness cutoff passes.

    The watermark trails the latest week seen by ``cutoff_days``; a week's
    groups are written at the end of the micro-batch in which the watermark
    passes it (lines arriving in that same batch still count), and lines of
    that week arriving afterwards are dropped.  Weeks still open when the
    input ends are not written.
    """
    view = star.analysis_rows(survey_conform(survey_stream(spark, root, files_per_trigger)))
    timed = view.withColumn("week_time", F.col("week_start").cast("timestamp")) \
        .withWatermark("week_time", f"{cutoff_days} days")
    sums = _weekly_sums(timed, ["week_time", *WEEKLY_KEY])
    _run(sums.writeStream.outputMode("append").format("parquet")
         .option("checkpointLocation", checkpoint_dir).option("path", out_dir))
    return _weekly_mean(spark.read.parquet(out_dir))
