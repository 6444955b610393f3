"""Incremental upkeep of the silver star: merges, backfills and partition rewrites.

The merged star's fact is a table with one row per natural key
(week_start, municipality_id, product, unit), partitioned by month of
week_start.  A merge rewrites only the month partitions its new lines touch:
the new contents are staged in the shared work folder and then swapped in
with dynamic partition overwrite.  "Newest delivery wins" is a maximum, so
merging the same lines twice, or merging after a partial failure, gives the
same table: every step is safe to repeat.  Dimension members are appended
by anti-join on their stable ids, and a log of merged deliveries lets a
restart skip finished work.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.operators import star
from pricelake.operators.conform import survey_conform
from pricelake.operators.snapshots import (
    NATURAL_KEY,
    delivery_times,
    is_data_file,
    is_dated_snapshot,
    latest_by_key,
)
from pricelake.sources import lake, silver
from pricelake.sources.silver import MERGE_LOG
from pricelake.sources.workspace import cut_lineage, remove_staged, sized_broadcast, stage_parquet

FACT_TABLE = "fact_prices"
BACKFILL_LOG = "backfill_progress"
# Suffix of the folder beside a table that holds its unfinished rewrites.
SWAPS = "_swaps"

STATE_COLUMNS = [
    "week_start", "municipality_id", "product", "unit", "region", "state",
    "state_id", "product_id", "period_id", "stations", *star.PRICE_MEASURES,
    "delivery_id", "delivered_at", "month",
]
MERGED_COLUMNS = [
    "week_start", "municipality_id", "product", "unit", "state_id",
    "product_id", "period_id", "stations", "price_avg", "price_min",
    "price_max", "delivery_id",
]


def _exists(spark: SparkSession, path: str) -> bool:
    """A table folder is present (partitioned writes leave no root marker)."""
    return lake.path_exists(spark, path)


def _null_safe_in(col: str, values: list) -> F.Column:
    cond = F.col(col).isin([v for v in values if v is not None])
    if any(v is None for v in values):
        cond = cond | F.col(col).isNull()
    return cond


def _put(rows: DataFrame, table: str, partition_by: str) -> None:
    """Write ``rows`` in place of the partitions they belong to."""
    (rows.hint("rebalance", partition_by).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(partition_by).parquet(table))
    # Overwriting single partitions leaves no marker of its own.
    lake.touch(rows.sparkSession, f"{table}/{lake.SUCCESS_MARKER}")


def _swap(spark: SparkSession, table: str, swap: str, partition_by: str) -> None:
    """Put staged rows in place of the partitions they belong to."""
    _put(spark.read.parquet(f"{swap}/rows"), table, partition_by)
    lake.touch(spark, f"{table}{SWAPS}/{swap.rsplit('/', 1)[1]}.done")


def _finish_swaps(spark: SparkSession, table: str, partition_by: str) -> None:
    """Repeat swaps that were staged completely but stopped before their end."""
    done = {n.removesuffix(".done") for n in lake.file_names(spark, f"{table}{SWAPS}")}
    for name in lake.folder_names(spark, f"{table}{SWAPS}"):
        swap = f"{table}{SWAPS}/{name}"
        if name not in done and lake.is_committed(spark, f"{swap}/rows"):
            _swap(spark, table, swap, partition_by)


def rewrite_partitions(table: str, updates: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame],
                       partition_by: str = "year") -> None:
    """Replace the partitions of ``table`` that ``updates`` touches with
    ``combine(old rows of those partitions, updates)``.

    ``updates`` are read more than once, so they should come from stored rows.
    The touched partition values are few (years or months), so they are
    collected.  Partitions that the table does not have yet have no old rows and
    are written directly.  Other combined rows are staged next to the table first, because a table
    cannot be overwritten while it is being read.  The staged copy is removed
    only after the swap: should a swap stop halfway, the next call repeats it
    from that copy, so no row is lost.
    """
    spark = updates.sparkSession
    _finish_swaps(spark, table, partition_by)
    parts = [r[0] for r in updates.select(partition_by).distinct().collect()]
    known = []
    if parts and _exists(spark, table):
        old = spark.read.schema(updates.schema).parquet(table).where(_null_safe_in(partition_by, parts))
        known = [r[0] for r in old.select(partition_by).distinct().collect()]
    if known:
        combined = combine(old.select(*updates.columns), updates.where(_null_safe_in(partition_by, known)))
        swap = f"{table}{SWAPS}/{time.time_ns():020d}"
        combined.write.parquet(f"{swap}/rows")
        _swap(spark, table, swap, partition_by)
        remove_staged(spark, f"{swap}/rows")
    added = [p for p in parts if p not in known]
    if added:
        _put(combine(updates.limit(0), updates.where(_null_safe_in(partition_by, added))), table, partition_by)


def state_rows(survey: DataFrame) -> DataFrame:
    """Conformed rows with their delivery's time as rows of the merged fact."""
    return survey.select(
        *NATURAL_KEY, "region", "state",
        star.state_id().alias("state_id"), star.product_id().alias("product_id"),
        star.period_id().alias("period_id"), "stations", *star.PRICE_MEASURES,
        "delivery_id", "delivered_at", F.trunc("week_start", "month").alias("month"),
    )


def newest_rows(rows: DataFrame) -> DataFrame:
    """The newest line of each natural key."""
    return latest_by_key(rows, [c for c in STATE_COLUMNS if c not in NATURAL_KEY]).select(*STATE_COLUMNS)


def keep_newest(old: DataFrame, new: DataFrame) -> DataFrame:
    """Union of current rows and new rows reduced to the newest line per key."""
    return newest_rows(old.unionByName(new))


def append_new_members(spark: SparkSession, silver_dir: str, survey: DataFrame) -> None:
    """Append dimension members of ``survey`` missing from the stored dimensions.

    Ids are hashes of natural keys, so existing members never change and a
    member added twice is found by its id and skipped.
    """
    members = cut_lineage(star.dimension_members(survey))
    ids = {"dim_region": "region_id", "dim_state": "state_id", "dim_product": "product_id", "dim_period": "period_id"}
    for name, rows in star.dimensions_from_members(members).items():
        path = f"{silver_dir}/{name}"
        if _exists(spark, path):
            stored = spark.read.parquet(path).select(ids[name])
            rows = rows.join(stored, ids[name], "left_anti")
        rows.write.mode("append").parquet(path)


def merged_deliveries(spark: SparkSession, silver_dir: str) -> DataFrame:
    path = f"{silver_dir}/{MERGE_LOG}"
    if _exists(spark, path):
        return spark.read.parquet(path)
    return spark.createDataFrame([], "delivery_id bigint")


def incremental_star_merge(spark: SparkSession, lines: DataFrame, deliveries: DataFrame,
                           silver_dir: str) -> DataFrame:
    """Merge newly delivered raw survey lines into the silver star.

    Lines of deliveries already merged are skipped.  Usable lines (region,
    state, product, unit and week_start present) upsert the current state on
    the natural key, newest delivery first, then the largest price; new
    dimension members are appended; the merged deliveries are logged last.
    ``star_load`` reads the result like any other star.  Raises if the folder
    holds a star built as a whole, whose fact has no natural keys to merge on.
    Returns the current state with the star's surrogate keys.
    """
    fact = f"{silver_dir}/{FACT_TABLE}"
    if not silver.is_merged(spark, silver_dir) and _exists(spark, fact) and not lake.folder_names(spark, fact):
        raise ValueError(f"{silver_dir} holds a star built as a whole; merge into a folder of its own")
    done = sized_broadcast(merged_deliveries(spark, silver_dir))
    pending = lines.join(done, lines["delivery_id"].cast("bigint") == done["delivery_id"], "left_anti")
    # The lines are parsed once, whatever they come from.
    survey, staged = stage_parquet(survey_conform(pending), "pending")
    append_new_members(spark, silver_dir, survey)
    rows = survey.where(star.usable(survey)).join(delivery_times(deliveries), "delivery_id", "left")
    rewrite_partitions(fact, state_rows(rows), keep_newest, "month")
    survey.select("delivery_id").distinct().write.mode("append").parquet(f"{silver_dir}/{MERGE_LOG}")
    remove_staged(spark, staged)
    return current_state(spark, silver_dir)


def current_state(spark: SparkSession, silver_dir: str) -> DataFrame:
    """The merged current state: one row per natural key with surrogate keys."""
    path = f"{silver_dir}/{FACT_TABLE}"
    if not lake.path_exists(spark, path):
        return spark.createDataFrame([], ", ".join([
            "week_start date", "municipality_id bigint", "product string", "unit string",
            "state_id bigint", "product_id bigint", "period_id bigint", "stations int",
            "price_avg decimal(10,2)", "price_min decimal(10,2)", "price_max decimal(10,2)",
            "delivery_id bigint"]))
    return spark.read.parquet(path).select(*MERGED_COLUMNS)


def valid_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deliveries with an eight-digit snapshot name and a survey data file."""
    return deliveries.where(is_dated_snapshot("snapshot") & is_data_file("file_name"))


def snapshot_backfill(spark: SparkSession, landing: str, lake_root: str, deliveries: DataFrame,
                      source: str, dataset: str, merge_every: int = 1) -> DataFrame:
    """Land and merge every pending delivery, oldest first, resumable.

    Each valid delivery's date is landed as a bronze snapshot (one job each; the
    lines per delivery are counted during the write) and its lines are
    merged into the silver star.  A further file for a date that has already
    landed is added to that date's snapshot.  Progress is kept as one marker file per
    delivery and step (``<id>.landed.<lines>``, ``<id>.merged.<lines>``,
    ``<id>.ignored.0``), written right after the step, so a rerun after a stop
    resumes at the first unfinished delivery and never merges one twice.
    A valid delivery without lines is reported as ignored but stays pending.
    ``merge_every`` lands and merges that many deliveries at once; the result
    does not depend on it.  Returns (delivery_id, snapshot, status, lines)
    for every delivery.
    """
    silver_dir = lake.silver_path(lake_root, source, dataset)
    progress_dir = f"{silver_dir}/{BACKFILL_LOG}"
    rank = {"landed": 0, "ignored": 1, "merged": 1}

    def progress() -> dict[int, tuple[str, int]]:
        best: dict[int, tuple[str, int]] = {}
        for name in lake.file_names(spark, progress_dir):
            ident, status, lines = name.split(".")
            d = int(ident)
            if d not in best or rank[status] > rank[best[d][0]]:
                best[d] = (status, int(lines))
        return best

    def record(delivery_id: int, status: str, lines: int) -> None:
        lake.touch(spark, f"{progress_dir}/{delivery_id}.{status}.{lines}")

    # The deliveries table has one row per delivered file: small and bounded.
    ordered = deliveries.select("delivery_id", "snapshot", "file_name", "delivered_at") \
        .orderBy("delivered_at", "delivery_id").collect()
    valid = {r.delivery_id for r in valid_deliveries(deliveries).select("delivery_id").collect()}
    by_date: dict[str, list[int]] = {}
    for r in ordered:
        if r.delivery_id in valid:
            by_date.setdefault(r.snapshot, []).append(r.delivery_id)
    done = progress()
    pending: list[tuple[int, str, int]] = []

    def flush() -> None:
        if not pending:
            return
        paths = sorted({lake.bronze_path(lake_root, source, dataset, s) for _, s, _ in pending})
        ids = [d for d, _, _ in pending]
        lines = lake.read_landed(spark, paths).where(F.col("delivery_id").isin(ids))
        incremental_star_merge(spark, lines, deliveries, silver_dir)
        for d, _, n in pending:
            record(d, "merged", n)
        pending.clear()

    def land(date: str) -> dict[int, int]:
        target = lake.bronze_path(lake_root, source, dataset, date)
        got = lake.land_date(spark, landing, target, date, count_ids=by_date[date])
        if got is None:
            got = {d: lake.land_delivery(spark, landing, target, date, d) for d in by_date[date]}
        return got

    # A date has few files, so its job leaves most of a cluster idle: dates merged together also land together.
    waiting = list(dict.fromkeys(r.snapshot for r in ordered if r.delivery_id in valid and r.delivery_id not in done))
    landings: dict[str, Future[dict[int, int]]] = {}
    with ThreadPoolExecutor(max(1, min(merge_every, spark.sparkContext.defaultParallelism))) as pool:
        for r in ordered:
            status, n = done.get(r.delivery_id, (None, 0))
            if status in ("merged", "ignored"):
                continue
            if r.delivery_id not in valid:
                record(r.delivery_id, "ignored", 0)
                continue
            if status != "landed":
                if r.snapshot not in landings:
                    at = waiting.index(r.snapshot)
                    landings |= {d: pool.submit(land, d) for d in waiting[at : at + merge_every] if d not in landings}
                n = landings[r.snapshot].result()[r.delivery_id]
                if n == 0:
                    # Its file may still arrive, so the next run looks again.
                    continue
                record(r.delivery_id, "landed", n)
            pending.append((r.delivery_id, r.snapshot, n))
            if len(pending) >= merge_every:
                flush()
        flush()

    final = progress()
    rows = [(r.delivery_id, r.snapshot, *final.get(r.delivery_id, ("ignored", 0))) for r in ordered]
    return spark.createDataFrame(rows, "delivery_id bigint, snapshot string, status string, lines bigint")
