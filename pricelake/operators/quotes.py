"""Weekly survey lines computed from single stations' quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.functions.stats import ratio

LINE_KEY = ["week_start", "municipality_id", "product"]


def week_of(date: str) -> F.Column:
    """The Sunday on or before a date."""
    return F.date_sub(date, F.dayofweek(date) - 1)


def survey_from_quotes(quotes: DataFrame, repaired: DataFrame) -> DataFrame:
    """One line per week, municipality and product with quotes, beside the delivered mean.

    A station counts once a week with its latest quote.  ``delivered_avg`` is
    the mean price of the newest repaired survey row of the same key; it is
    NULL where none was delivered.
    """
    dated = quotes.where("product IS NOT NULL AND price IS NOT NULL").withColumn("week_start", week_of("quoted_on"))
    last = dated.groupBy(*LINE_KEY, "station_id").agg(
        F.max(F.struct("quoted_on", "quote_id", "price", "purchase_price")).alias("q")).select(*LINE_KEY, "q.*")
    lines = last.groupBy(*LINE_KEY).agg(
        F.count("*").alias("stations"), F.avg("price").alias("price_avg"), F.percentile("price", F.lit(0.5)).alias("median_price"),
        F.stddev_samp("price").alias("price_stddev"), F.min("price").alias("price_min"), F.max("price").alias("price_max"),
        F.avg(F.col("price") - F.col("purchase_price")).alias("margin_avg"))
    # The survey reaches back much further than the quotes; only their weeks are shuffled.
    first, end = dated.agg(F.min("week_start"), F.max("week_start")).first()
    newest = repaired.where(F.col("week_start").between(F.lit(first), F.lit(end))).groupBy(*LINE_KEY).agg(
        F.max(F.struct("landed_at", "delivery_id", "price_avg"))["price_avg"].alias("delivered_avg"))
    return lines.join(newest, LINE_KEY, "left").select(
        *LINE_KEY, "stations", "price_avg", "median_price", "price_stddev", "price_min", "price_max",
        ratio(F.col("price_stddev"), F.col("price_avg")).alias("price_cv"), "margin_avg", "delivered_avg")
