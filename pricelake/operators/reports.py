"""The standard price reports over the analysis view.

"Mean price" is the unweighted mean of non-NULL ``price_avg`` over rows:
station counts weight nothing.  Product names are matched and grouped exactly
as delivered (units merged), so 'gasolina comum' is not 'GASOLINA COMUM'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions.stats import exact_mean

GASOLINE = "GASOLINA COMUM"
SUMMARY_COLUMNS = ["price_avg", "price_min", "price_max"]
STATISTICS = ["count", "mean", "min", "max"]


def mean_price(col: str = "price_avg") -> F.Column:
    """Unweighted mean of a decimal price column, as a double."""
    return exact_mean(col)


def filter_product(view: DataFrame, product: str = GASOLINE) -> DataFrame:
    """View rows of one product name, matched exactly (any unit)."""
    return view.where(F.col("product") == F.lit(product))


def price_summary(view: DataFrame, product: str = GASOLINE, cols: list[str] | None = None) -> DataFrame:
    """count, mean, min and max of each price column for one product.

    One aggregation over the product's rows, reshaped to four rows
    (statistic, <col>...).  NULLs are skipped; no rows gives count 0 and NULLs.
    """
    cols = SUMMARY_COLUMNS if cols is None else cols
    rows = filter_product(view, product)
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).cast("double").alias(f"count_{c}"),
            F.avg(x).alias(f"mean_{c}"),
            F.min(x).alias(f"min_{c}"),
            F.max(x).alias(f"max_{c}"),
        ]
    stats = rows.groupBy().agg(*aggs)
    body = ", ".join(
        f"'{s}', " + ", ".join(f"{s}_{c}" for c in cols) for s in STATISTICS
    )
    return stats.selectExpr(f"stack({len(STATISTICS)}, {body}) as (statistic, {', '.join(cols)})")


def product_distribution(view: DataFrame) -> DataFrame:
    """Rows per product name, largest first, then by name."""
    return (
        view.groupBy("product").agg(F.count(F.lit(1)).alias("records"))
        .orderBy(F.desc("records"), F.asc("product"))
    )


def product_avg_price(view: DataFrame) -> DataFrame:
    """Mean price and all-row count per product name, dearest first."""
    return (
        view.groupBy("product")
        .agg(mean_price().alias("mean_price"), F.count(F.lit(1)).alias("records"))
        .orderBy(F.desc_nulls_last("mean_price"), F.asc("product"))
    )


def top_states(view: DataFrame, product: str = GASOLINE, k: int = 5) -> DataFrame:
    """The k states with the highest mean price of one product over all weeks.

    States are grouped by name (regions merged).  NULL means rank last and
    ties go to the smaller state name.  The sort is a top-k over per-state
    aggregates, never over raw rows.
    """
    order = [F.desc_nulls_last("mean_price"), F.asc("state")]
    best = (
        filter_product(view, product)
        .groupBy("state").agg(mean_price().alias("mean_price"))
        .orderBy(*order).limit(k)
    )
    # k rows at most: a single ordered window over them is cheap.
    return best.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "state", "mean_price"
    )


PREVIEW_ORDER = [
    "week_start", "state", "product", "unit", "price_avg", "price_min",
    "price_max", "stations", "price_stddev", "price_cv", "margin_avg",
    "week_end", "region",
]
PREVIEW_COLUMNS = ["week_start", "state", "product", "unit", "price_avg", "price_min", "price_max", "stations"]


def preview(view: DataFrame, n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """The first n rows in a stated order (ascending, NULLs first), numbered 1..n.

    The order makes the preview repeatable; Spark plans it as a top-n, so no
    full sort of the view happens.
    """
    order_by = PREVIEW_ORDER if order_by is None else order_by
    order = [F.asc_nulls_first(c) for c in order_by]
    first = view.orderBy(*order).limit(n)
    return first.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), *PREVIEW_COLUMNS
    )
