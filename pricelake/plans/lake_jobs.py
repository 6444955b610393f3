"""Lake stages: bronze to silver star, silver to gold marts, and the stage runner."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pricelake.operators import conform, star
from pricelake.operators.conform import survey_conform
from pricelake.sources import lake, silver
from pricelake.functions.stats import cents_sum, mean_of
from pricelake.sources.workspace import cut_lineage, remove_staged, stage_parquet

log = logging.getLogger(__name__)

SOURCE = "open_portal"
DATASET = "weekly-fuel-survey"


def star_build(spark: SparkSession, lake_root: str, source: str = SOURCE, dataset: str = DATASET,
               inputs: list[str] | None = None, bronze_root: str | None = None) -> DataFrame:
    """Bronze-to-silver job: read survey lines, build and write the star, report counts.

    ``inputs`` are landed files or folders; by default the newest valid
    snapshot below ``bronze_root`` (default: the lake's bronze dataset
    folder).  The text is parsed once: the conformed lines are staged as
    Parquet, and both the four dimensions (one grouping-sets aggregation,
    checkpointed) and the fact read that columnar copy.  The dimensions are
    committed before the fact.  Returns the run report (input, each table,
    dropped) and raises if the fact written does not hold every usable line,
    or if merges keep the star in that folder up to date.
    """
    silver.require_replaceable(spark, lake.silver_path(lake_root, source, dataset))
    if inputs is None:
        root = bronze_root or lake.bronze_path(lake_root, source, dataset)
        _, inputs = lake.latest_snapshot(spark, root)
    survey, staged = stage_parquet(survey_conform(lake.read_landed(spark, inputs)), "conformed")
    try:
        built, members = star.build_star(survey)
        written = silver.star_write(built, lake.silver_path(lake_root, source, dataset))
        report = star.run_report_from_members(members)
    finally:
        remove_staged(spark, staged)
    counts = {r.table_name: r.records for r in report.collect()}
    mismatched = {t: (counts[t], n) for t, n in written.items() if counts[t] != n}
    if mismatched:
        raise RuntimeError(f"silver tables do not hold the rows built: {mismatched}")
    return spark.createDataFrame(list(counts.items()), "table_name string, records bigint")


def quarantine_split(raw: DataFrame, accepted_path: str, quarantine_path: str) -> dict[str, int]:
    """Write conformed lines breaking no survey rule to ``accepted_path`` and
    the others, with their reasons, to ``quarantine_path``.

    Rows are counted by observations during the writes themselves; the job
    raises unless accepted + quarantined = input.  Returns the three counts.
    """
    marked = conform.mark_bad_rows(raw)
    seen = Observation("accepted")
    flagged = Observation("quarantined")
    bad = F.col("reasons").isNotNull()
    (conform.accepted_rows(marked.observe(seen, F.count(F.lit(1)).alias("input"),
                                          F.count_if(~bad).alias("accepted")))
     .write.mode("overwrite").parquet(accepted_path))
    (conform.quarantined_rows(marked).observe(flagged, F.count(F.lit(1)).alias("quarantined"))
     .write.mode("overwrite").parquet(quarantine_path))
    counts = {"input": seen.get["input"], "accepted": seen.get["accepted"],
              "quarantined": flagged.get["quarantined"]}
    if counts["accepted"] + counts["quarantined"] != counts["input"]:
        raise RuntimeError(f"quarantine split lost or doubled lines: {counts}")
    return counts


MART_COLUMNS = ["product", "unit", "state", "region", "week_start", "week_end", "year", "month"]


def _gid(grouped: list[str]) -> int:
    """grouping_id() over MART_COLUMNS for a set: bits of the columns left out."""
    n = len(MART_COLUMNS)
    return sum(1 << (n - 1 - i) for i, c in enumerate(MART_COLUMNS) if c not in grouped)


FACT_SET = ["product", "unit", "state", "region", "week_start", "week_end"]
CUBE_DIMS = ["product", "region", "year"]
CUBE_SETS = [["unit", *[d for i, d in enumerate(CUBE_DIMS) if m >> (2 - i) & 1]] for m in range(8)]
ROLLUP_LEVELS = [("all", []), ("year", ["year"]), ("month", ["year", "month"]), ("week", ["year", "month", "week_start"])]
ROLLUP_SETS = [["product", "unit", *cols] for _, cols in ROLLUP_LEVELS]


def weekly_totals(view: DataFrame) -> DataFrame:
    """fact_aggregated's rows with the sums from which all coarser marts follow.

    Counts, exact decimal sums and sums of squares add up, so any later grouping
    of these rows equals the same grouping of the survey's lines.
    """
    price = F.col("price_avg")
    return view.groupBy(*MART_COLUMNS).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(price).alias("priced"),
        F.sum(price).alias("price_sum"),
        F.sum(price * price).alias("square_sum"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
        *[F.avg(F.col(c).cast("double")).alias(c) for c in ("price_avg", "price_stddev", "price_cv")],
        F.min("price_min").alias("price_min"),
        F.max("price_max").alias("price_max"),
    )


def _sample_deviation(n: Column, total: Column, squares: Column) -> Column:
    """Sample standard deviation from exact decimal sums; NULL for fewer than two values."""
    spread = (n.cast("decimal(20,0)") * squares - total * total).cast("double")
    return F.when(n > 1, F.sqrt(spread / (n.cast("double") * (n - 1))))


def marts_from_totals(totals: DataFrame) -> dict[str, DataFrame]:
    """fact_aggregated, price_cube and time_rollup from rows of ``weekly_totals``.

    The ten distinct grouping sets of the cube and the rollup are aggregated
    together, checkpointed once, and split by grouping id.
    """
    fact = totals.select(*FACT_SET, "year", "records", "price_avg", "price_stddev", "price_cv", "price_min", "price_max")
    # The cube and the rollup share two sets; each set is aggregated once.
    sets = list({frozenset(g): g for g in [*CUBE_SETS, *ROLLUP_SETS]}.values())
    n, total = F.sum("priced"), F.sum("price_sum")
    both = cut_lineage(totals.groupingSets(sets, *MART_COLUMNS).agg(
        F.grouping_id().alias("gid"),
        F.sum("records").alias("records"),
        mean_of(cents_sum("price_sum"), n).alias("mean_price"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
        _sample_deviation(n, total, F.sum("square_sum")).alias("stddev_price"),
    ))
    cube_gid = {_gid(cs): sum(1 << (2 - i) for i, d in enumerate(CUBE_DIMS) if d not in cs) for cs in CUBE_SETS}
    cube_grouping = F.lit(None).cast("int")
    for gid, bits in cube_gid.items():
        cube_grouping = F.when(F.col("gid") == gid, F.lit(bits)).otherwise(cube_grouping)
    cube = both.where(F.col("gid").isin(list(cube_gid))).select(
        "unit", "product", "region", "year", cube_grouping.alias("grouping"), "records", "mean_price",
        "min_price", "max_price", "stddev_price")
    level = F.lit(None).cast("string")
    for name, cols in ROLLUP_LEVELS:
        level = F.when(F.col("gid") == _gid(["product", "unit", *cols]), F.lit(name)).otherwise(level)
    rollup = both.where(F.col("gid").isin([_gid(rs) for rs in ROLLUP_SETS])).select(
        "product", "unit", level.alias("level"), "year", "month", "week_start", "records", "mean_price")
    return {"fact_aggregated": fact, "price_cube": cube, "time_rollup": rollup}


def gold_marts(view: DataFrame) -> dict[str, DataFrame]:
    """fact_aggregated, price_cube and time_rollup from one scan of ``view``.

    Each mart equals its operator (``star.fact_aggregated``,
    ``analytics.price_cube``, ``analytics.time_rollup``), but the lines are
    aggregated once, to weeks, and the coarser marts follow from those.
    """
    return marts_from_totals(cut_lineage(weekly_totals(view)))


# Stored beside the marts: the weekly totals of every published year.
TOTALS_TABLE = "weekly_totals"


def gold_marts_publish(view: DataFrame, gold_root: str) -> DataFrame:
    """Publish the gold marts partitioned by year; only years in ``view`` are replaced.

    The published years' weekly totals are stored first.  The rows without a
    year (all-time totals) are then renewed from the totals of every stored
    year, so publishing year by year, in any order or repeatedly, gives the
    same marts as one publish of all lines.  A publish that stops halfway is
    completed by repeating it.  Returns (mart, year, records) for every
    partition written.
    """
    spark, root = view.sparkSession, gold_root.rstrip("/")
    totals = cut_lineage(weekly_totals(view))
    # One entry per year: small and bounded.
    years = [r.year for r in totals.select("year").distinct().collect()]
    if not years:
        return spark.createDataFrame([], "mart string, year int, records bigint")
    lake.gold_write(totals, f"{root}/{TOTALS_TABLE}")
    stored = spark.read.schema(totals.schema).parquet(f"{root}/{TOTALS_TABLE}")
    published = F.col("year").isin(years) | F.col("year").isNull()
    out = None
    for name, mart in marts_from_totals(stored).items():
        mart = mart.where(published)
        lake.gold_write(mart, f"{root}/{name}")
        counts = mart.groupBy("year").agg(F.count(F.lit(1)).alias("records")).select(
            F.lit(name).alias("mart"), F.col("year").cast("int").alias("year"), "records")
        out = counts if out is None else out.unionByName(counts)
    return out


STAGES = ["extract", "transform", "load"]


def etl_run(spark: SparkSession, landing: str, lake_root: str, stage: str = "all",
            date: str | None = None, input_folder: str | None = None,
            source: str = SOURCE, dataset: str = DATASET) -> DataFrame:
    """Run extract, transform and load alone or all in order; report each stage.

    extract lands delivery date ``date`` (default: the newest valid date in
    ``landing``); transform builds the silver star from ``input_folder``
    (default: the newest valid bronze snapshot); load publishes the gold
    marts from the silver star.  With 'all', the first failure stops the run
    and later stages are 'skipped'; the error is logged with its traceback.
    The star holds the newest snapshot only: where deliveries carry just new
    lines, pass all of them by ``input_folder`` or use the merge.  Records: lines landed, fact rows, gold
    rows written; NULL unless the stage is 'ok'.
    """
    if stage != "all" and stage not in STAGES:
        raise ValueError(f"unknown stage {stage!r}; expected one of {STAGES + ['all']}")
    wanted = STAGES if stage == "all" else [stage]

    def extract() -> int:
        day = date or lake.latest_snapshot(spark, landing)[0]
        return lake.land_snapshot(spark, landing, lake_root, source, dataset, day).count()

    def transform() -> int:
        inputs = None if input_folder is None else [input_folder]
        report = star_build(spark, lake_root, source, dataset, inputs=inputs)
        return report.where(F.col("table_name") == "fact_prices").first().records

    def load() -> int:
        built = silver.star_load(spark, lake.silver_path(lake_root, source, dataset))
        published = gold_marts_publish(star.price_view(built), lake.gold_path(lake_root, source, dataset))
        return published.agg(F.sum("records")).first()[0] or 0

    run = {"extract": extract, "transform": transform, "load": load}
    rows, failed = [], False
    for name in wanted:
        if failed:
            rows.append((name, "skipped", None))
            continue
        try:
            rows.append((name, "ok", int(run[name]())))
        except Exception:
            log.exception("stage %s failed", name)
            failed = True
            rows.append((name, "failed", None))
    return spark.createDataFrame(rows, "stage string, status string, records bigint")
