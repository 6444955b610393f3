"""Repaired survey prices over time, beside the wider economy.

Every operator takes repaired rows (``repair.repaired_rows``) and first
reduces them to means per product, place and week or month.  All later
joins and windows work on those, whose number depends on the calendar and not
on the number of lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions.stats import cents_sum, exact_mean, mean_of, ratio
from pricelake.sources.workspace import stage_parquet

INDICATORS = ["consumer_price_index", "usd_rate", "crude_oil_usd"]
PASS_THROUGH_PRODUCTS = ["GASOLINA COMUM", "OLEO DIESEL", "OLEO DIESEL S10"]


def month_of(date: str) -> Column:
    return F.trunc(date, "month")


def monthly_means(rows: DataFrame) -> DataFrame:
    """``product, unit, month, mean_price``, over the weeks that start in the month."""
    return rows.groupBy("product", "unit", month_of("week_start").alias("month")).agg(exact_mean().alias("mean_price"))


def real_prices(rows: DataFrame, indicators: DataFrame) -> DataFrame:
    """Monthly mean prices in money of the newest month with a consumer price index.

    ``real_price`` is NULL in months without a positive index; ``real_change``
    compares with the same month a year earlier.
    """
    index = indicators.where("consumer_price_index > 0").select("month", F.col("consumer_price_index").alias("level"))
    base = index.agg(F.max_by("level", "month")).first()[0]
    real = monthly_means(rows).join(F.broadcast(index), "month", "left").select(
        "product", "month", "unit", "mean_price", (F.col("mean_price") * F.lit(base).cast("double") / F.col("level")).alias("real_price"))
    # Months that miss leave gaps, so a year earlier is looked up and not counted back.
    year = Window.partitionBy("product").orderBy(F.year("month") * 12 + F.month("month")).rangeBetween(-12, -12)
    earlier = F.max("real_price").over(year)
    return real.withColumn("real_change", ratio(F.col("real_price"), earlier) - 1)


def _relative_change(value: str, by: str) -> Column:
    """A month's value over that of the month before, less 1; NULL across gaps."""
    month = Window.partitionBy(by).orderBy(F.year("month") * 12 + F.month("month")).rangeBetween(-1, -1)
    return ratio(F.col(value), F.max(value).over(month)) - 1


def economic_correlation(rows: DataFrame, indicators: DataFrame, max_lag: int = 6, least: int = 3) -> DataFrame:
    """Correlation of monthly price changes with indicator changes 0 to ``max_lag`` months before.

    One row for every product, indicator and lag, also those without pairs;
    ``correlation`` is NULL with under ``least`` pairs or where a side does not vary.
    """
    prices = monthly_means(rows).withColumn("price_change", _relative_change("mean_price", "product"))
    prices, _ = stage_parquet(prices, "monthly")
    long = indicators.select("month", F.explode(F.create_map(
        *[x for c in INDICATORS for x in (F.lit(c), F.col(c).cast("double"))])).alias("indicator", "value"))
    changes = long.withColumn("change", _relative_change("value", "indicator")).where("change IS NOT NULL")
    lags = F.explode(F.sequence(F.lit(0), F.lit(max_lag))).alias("lag")
    moved = changes.select("indicator", "month", "change", lags).withColumn("month", F.expr("add_months(month, lag)"))
    paired = prices.where("price_change IS NOT NULL").join(F.broadcast(moved), "month")
    found = paired.groupBy("product", "indicator", "lag").agg(
        F.count("*").alias("n"), _correlation("change", "price_change", least).alias("correlation"))
    grid = prices.select("product").distinct().select(
        "product", F.explode(F.array(*map(F.lit, INDICATORS))).alias("indicator")).select("product", "indicator", lags)
    return grid.join(found, ["product", "indicator", "lag"], "left").select(
        "product", "indicator", "lag", F.coalesce("n", F.lit(0)).cast("bigint").alias("pairs"), "correlation")


def _correlation(x: str, y: str, least: int) -> Column:
    """Pearson correlation; NULL with under ``least`` pairs or where a side does not vary."""
    varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when((F.count("*") >= least) & varies, F.corr(x, y))


def _weekly_change(by: list[str]) -> Column:
    """A week's mean less that of the week seven days earlier; NULL if that is missing."""
    earlier = Window.partitionBy(*by).orderBy(F.unix_date("week_start")).rangeBetween(-7, -7)
    return F.col("mean_price") - F.max("mean_price").over(earlier)


def price_pass_through(rows: DataFrame, products: list[str] | None = None, max_lag: int = 12, least: int = 10) -> DataFrame:
    """How many weeks each state's mean price follows changes of the national mean, and how far.

    Per product and state, the lag of 0 to ``max_lag`` weeks with the highest
    positive correlation (the smallest of equal ones) and the least-squares
    slope there.  States without such a lag keep their row, with NULLs.
    """
    chosen = rows.where(F.col("product").isin(PASS_THROUGH_PRODUCTS if products is None else products))
    states, _ = stage_parquet(chosen.groupBy("product", "state", "week_start").agg(
        cents_sum().alias("cents"), F.count("*").alias("records")), "weekly")
    national = states.groupBy("product", "week_start").agg(
        mean_of(F.sum("cents"), F.sum("records")).alias("mean_price")).withColumn("moved", _weekly_change(["product"]))
    followed = states.withColumn("mean_price", mean_of("cents", "records")).withColumn(
        "change", _weekly_change(["product", "state"])).where("change IS NOT NULL")
    lagged = followed.select("product", "state", "change", "week_start", F.explode(F.sequence(F.lit(0), F.lit(max_lag))).alias("lag"))
    pairs = lagged.withColumn("week_start", F.expr("date_sub(week_start, 7 * lag)")).join(
        national.where("moved IS NOT NULL").select("product", "week_start", "moved"), ["product", "week_start"])
    fits = pairs.groupBy("product", "state", "lag").agg(
        _correlation("moved", "change", least).alias("correlation"), F.regr_slope("change", "moved").alias("slope"),
        F.count("*").alias("pairs")).where("correlation > 0")
    best = fits.groupBy("product", "state").agg(F.max(F.struct("correlation", -F.col("lag"), "lag", "slope", "pairs")).alias("b"))
    return states.select("product", "state").distinct().join(best, ["product", "state"], "left").select(
        "product", "state", F.col("b.lag").alias("lag_weeks"), F.col("b.correlation").alias("correlation"),
        F.col("b.slope").alias("pass_through"), F.col("b.pairs").alias("pairs"))
