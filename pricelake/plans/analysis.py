"""The analysis run: the standard reports as one long table.

All reports follow from one aggregation of the view by product and state
(``product_state_totals``), so its rows are read and joined once.  Each report
holds what the operator of the same name in ``pricelake.operators.reports``
gives for the view.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions.stats import cents_sum, mean_of
from pricelake.operators import reports
from pricelake.sources.workspace import cut_lineage

VALUE = "decimal(20,6)"
LONG_COLUMNS = ["report", "item", "metric", "value", "rank"]


def product_state_totals(view: DataFrame) -> DataFrame:
    """Counts, exact sums and extremes of the prices of every product in every state."""
    aggs = [F.count(F.lit(1)).alias("records")]
    for c in reports.SUMMARY_COLUMNS:
        aggs += [F.count(c).alias(f"count_{c}"), F.sum(c).alias(f"sum_{c}"),
                 F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}")]
    return view.groupBy("product", "state").agg(*aggs)


def _mean(col: str = "price_avg") -> Column:
    return mean_of(cents_sum(f"sum_{col}"), F.sum(f"count_{col}"))


def _entry(item: Column | str, metric: str, value: Column) -> Column:
    item = F.lit(item) if isinstance(item, str) else item
    return F.struct(item.alias("item"), F.lit(metric).alias("metric"), value.cast(VALUE).alias("value"))


def _long(df: DataFrame, report: str, entries: list[Column], rank: Column) -> DataFrame:
    return df.select(F.lit(report).alias("report"), rank.cast("int").alias("rank"),
                     F.inline(F.array(*entries))).select(*LONG_COLUMNS)


def _ranked(df: DataFrame, *order: Column) -> DataFrame:
    # Report-sized inputs (products or k states): one ordered window is cheap.
    return df.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def summary_rows(totals: DataFrame, product: str) -> DataFrame:
    """count, mean, min and max of each price column for one product."""
    aggs, entries = [], []
    for c in reports.SUMMARY_COLUMNS:
        found = {"count": F.coalesce(F.sum(f"count_{c}"), F.lit(0)), "mean": _mean(c),
                 "min": F.min(f"min_{c}"), "max": F.max(f"max_{c}")}
        aggs += [value.alias(f"{s}_of_{c}") for s, value in found.items()]
        entries += [_entry(s, c, F.col(f"{s}_of_{c}")) for s in found]
    return _long(reports.filter_product(totals, product).groupBy().agg(*aggs), "summary", entries, F.lit(None))


def top_state_rows(totals: DataFrame, product: str, k: int = 5) -> DataFrame:
    """The k states with the highest mean price of one product."""
    means = reports.filter_product(totals, product).groupBy("state").agg(_mean().alias("mean_price"))
    order = [F.desc_nulls_last("mean_price"), F.asc("state")]
    best = _ranked(means.orderBy(*order).limit(k), *order)
    return _long(best, "top_states", [_entry(F.col("state"), "mean_price", F.col("mean_price"))], F.col("rank"))


def distribution_rows(totals: DataFrame) -> DataFrame:
    """Rows per product, largest first."""
    d = _ranked(totals.groupBy("product").agg(F.sum("records").alias("records")), F.desc("records"), F.asc("product"))
    return _long(d, "distribution", [_entry(F.col("product"), "records", F.col("records"))], F.col("rank"))


def all_product_rows(totals: DataFrame) -> DataFrame:
    """Mean price and rows per product, dearest first."""
    a = totals.groupBy("product").agg(_mean().alias("mean_price"), F.sum("records").alias("records"))
    a = _ranked(a, F.desc_nulls_last("mean_price"), F.asc("product"))
    return _long(a, "all_products", [_entry(F.col("product"), c, F.col(c)) for c in ("mean_price", "records")], F.col("rank"))


def fuel_price_analysis(view: DataFrame, product: str = reports.GASOLINE) -> DataFrame:
    """summary, top_states, distribution and all_products reports as
    (report, item, metric, value, rank)."""
    totals = cut_lineage(product_state_totals(view))
    return (summary_rows(totals, product).unionByName(top_state_rows(totals, product))
            .unionByName(distribution_rows(totals)).unionByName(all_product_rows(totals)))


def gas_price_report(view: DataFrame) -> DataFrame:
    """The gasoline reports: summary, five dearest states and product distribution."""
    totals, product = cut_lineage(product_state_totals(view)), reports.GASOLINE
    return (summary_rows(totals, product).unionByName(top_state_rows(totals, product))
            .unionByName(distribution_rows(totals)))
