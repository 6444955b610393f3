"""Weekly price forecasts per state and product, with a backtest.

A state's price is forecast as its usual ratio to the national mean, recent
weeks counting most, times the national mean carried forward along half of
last year's trend.  States surveyed rarely thus move with the country instead
of staying at their last price.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions.stats import cents_sum, mean_of, ratio
from pricelake.sources.workspace import stage_parquet

HORIZON_WEEKS = 12
# Weeks after which a price counts half in a state's ratio to the nation.
HALF_LIFE = 13
LEVEL_WEEKS = 4
TREND_DAYS = 364
DAMPING = 0.5


def fit(weekly: DataFrame, last_week: dt.date) -> DataFrame:
    """``product, unit, state, level, slope`` from weeks up to ``last_week``: the price then and its weekly change."""
    age = F.datediff(F.lit(last_week), "week_start") / 7
    known = weekly.where(F.col("week_start") <= F.lit(last_week)).withColumn("age", age)
    national = known.groupBy("product", "week_start", "age").agg(mean_of(F.sum("cents"), F.sum("records")).alias("nation"))
    newest = Window.partitionBy("product").orderBy("age")
    trend = F.when(F.col("age") * 7 < TREND_DAYS, F.col("nation"))
    levels = national.withColumn("nth", F.row_number().over(newest)).groupBy("product").agg(
        F.avg(F.when(F.col("nth") <= LEVEL_WEEKS, F.col("nation"))).alias("national_level"),
        F.coalesce(-F.regr_slope(trend, "age") * DAMPING, F.lit(0.0)).alias("national_slope"))
    # Ages are counted from the series' newest week, so that weights of old series do not vanish.
    youngest = F.min("age").over(Window.partitionBy("product", "state"))
    weight = F.pow(F.lit(0.5), (F.col("age") - youngest) / HALF_LIFE) * F.col("records")
    weighed = known.join(national, ["product", "week_start", "age"]).withColumn("weight", weight)
    price = mean_of("cents", "records")
    states = weighed.groupBy("product", "unit", "state").agg(
        ratio(F.sum(F.col("weight") * ratio(price, F.col("nation"))), F.sum("weight")).alias("share"))
    share = F.coalesce("share", F.lit(1.0))
    return states.join(levels, "product").select(
        "product", "unit", "state", (share * F.col("national_level")).alias("level"), (share * F.col("national_slope")).alias("slope"))


def _at(weeks_ahead: Column) -> Column:
    return F.greatest(F.col("level") + F.col("slope") * weeks_ahead, F.lit(0.0))


def price_forecast(rows: DataFrame, horizon: int = HORIZON_WEEKS) -> DataFrame:
    """Weekly mean prices ``horizon`` weeks ahead, and the same forecast of the last ``horizon`` weeks.

    ``rows`` are repaired survey rows.  'backtest' rows hold weeks already
    surveyed beside their actual price; their forecast sees earlier weeks only.
    'future' rows follow the newest week.  Forecasts are never NULL or negative.
    """
    weekly, _ = stage_parquet(rows.groupBy("product", "unit", "state", "week_start").agg(
        cents_sum().alias("cents"), F.count("*").alias("records")), "weekly")
    newest = weekly.agg(F.max("week_start")).first()[0] or dt.date(1970, 1, 1)
    held_out = newest - dt.timedelta(weeks=horizon)

    ahead = F.datediff("week_start", F.lit(held_out)) / 7
    actual = weekly.where(F.col("week_start") > F.lit(held_out)).select(
        "product", "state", "week_start", mean_of("cents", "records").alias("actual"))
    backtest = fit(weekly, held_out).join(actual, ["product", "state"]).select(
        F.lit("backtest").alias("kind"), "product", "unit", "state", "week_start", _at(ahead).alias("forecast"), "actual")
    week = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("week")
    future = fit(weekly, newest).select("*", week).select(
        F.lit("future").alias("kind"), "product", "unit", "state", F.date_add(F.lit(newest), F.col("week") * 7).alias("week_start"),
        _at(F.col("week")).alias("forecast"), F.lit(None).cast("double").alias("actual"))
    return backtest.unionByName(future)
