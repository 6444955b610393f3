"""Star schema over conformed survey rows.

Four dimensions (region, state within region, product with unit, survey
period) and one price fact.  Every dimension id is a stable hash of the
member's natural key (``pricelake.functions.surrogate_id``), so:

* all four dimensions come out of one scan and one shuffle, as grouping sets
  of a single aggregation (``dimension_members``);
* the fact computes its foreign keys from the row's own values: it is a
  filter and projection of the survey with no join and no shuffle, and its
  keys always exist in the dimensions built from the same rows;
* ids never change when members are added later or rows are repartitioned.

A row reaches the fact when region, state, product, unit and the parsed
week_start are all non-NULL; the others are counted as dropped.  Dimensions
keep NULL members, as the raw data has them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.functions import surrogate_id
from pricelake.operators.conform import PRICE_MEASURES, calendar_columns
from pricelake.sources.workspace import cut_lineage, sized_broadcast

DIMENSIONS = ["dim_region", "dim_state", "dim_product", "dim_period"]
STAR_TABLES = [*DIMENSIONS, "fact_prices"]

FACT_COLUMNS = ["fact_id", "period_id", "state_id", "product_id", "stations", *PRICE_MEASURES]

VIEW_COLUMNS = [
    "product", "unit", "state", "region", "week_start", "week_end", "week",
    "month", "year", "stations", *PRICE_MEASURES,
]

# Columns that must all be non-NULL for a row to reach the fact, in the order
# used to name the reason a row was dropped.
FACT_KEY_COLUMNS = ["region", "state", "product", "unit", "week_start"]


@dataclass(frozen=True)
class Star:
    """The five silver tables of a survey star."""

    dim_region: DataFrame
    dim_state: DataFrame
    dim_product: DataFrame
    dim_period: DataFrame
    fact_prices: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in STAR_TABLES}


def region_id(region: Column | str = "region") -> Column:
    return surrogate_id(region)


def state_id(state: Column | str = "state", region: Column | str = "region") -> Column:
    return surrogate_id(state, region)


def product_id(product: Column | str = "product", unit: Column | str = "unit") -> Column:
    return surrogate_id(product, unit)


def period_id(start: Column | str = "week_start", end: Column | str = "week_end") -> Column:
    return surrogate_id(start, end)


def surrogate_key(df: DataFrame, natural_key: list[str], name: str = "id") -> DataFrame:
    """Distinct natural keys of ``df`` with a stable 64-bit id column ``name``.

    Equal keys get equal ids, NULL differs from every text (including the
    empty string) and from other positions, and an id depends only on the
    key's values.
    """
    return df.select(*natural_key).distinct().withColumn(name, surrogate_id(*natural_key))


def usable(df: DataFrame) -> Column:
    """Rows that reach the fact: all of ``FACT_KEY_COLUMNS`` non-NULL."""
    cond = F.lit(True)
    for c in FACT_KEY_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return cond


# --- dimensions --------------------------------------------------------------

def _region_rows(members: DataFrame) -> DataFrame:
    return members.select(region_id().alias("region_id"), "region")


def _state_rows(members: DataFrame) -> DataFrame:
    return members.where(F.col("region").isNotNull()).select(
        state_id().alias("state_id"), "state", region_id().alias("region_id")
    )


def _product_rows(members: DataFrame) -> DataFrame:
    return members.select(product_id().alias("product_id"), "product", "unit")


def _period_rows(members: DataFrame) -> DataFrame:
    return members.select(
        period_id().alias("period_id"), "week_start", "week_end", *calendar_columns("week_start")
    )


def dim_region(survey: DataFrame) -> DataFrame:
    """One row per distinct raw region value, NULL included."""
    return _region_rows(survey.select("region").distinct())


def dim_state(survey: DataFrame) -> DataFrame:
    """One row per distinct (state, region) with a non-NULL region."""
    return _state_rows(survey.select("state", "region").distinct())


def dim_product(survey: DataFrame) -> DataFrame:
    """One row per distinct (product, unit), NULLs included."""
    return _product_rows(survey.select("product", "unit").distinct())


def dim_period(survey: DataFrame) -> DataFrame:
    """One row per observed (week_start, week_end), with week, month and year."""
    return _period_rows(survey.select("week_start", "week_end").distinct())


def dimension_members(survey: DataFrame) -> DataFrame:
    """Members of all four dimensions plus the line counts, in one aggregation.

    Grouping sets (region), (state, region), (product, unit),
    (week_start, week_end) and the grand total () over one scan of the
    survey; the partial aggregation runs before the shuffle, so a hot member
    costs no more than a cold one.  ``kind`` names the set of each row.  The
    grand-total row carries ``lines`` (all input lines) and ``kept`` (lines
    that reach the fact).
    """
    keep = F.when(usable(survey), 1).otherwise(0)
    g = survey.select(
        "region", "state", "product", "unit", "week_start", "week_end", keep.alias("keep")
    ).groupingSets(
        [["region"], ["state", "region"], ["product", "unit"], ["week_start", "week_end"], []],
        "region", "state", "product", "unit", "week_start", "week_end",
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("keep").alias("kept"),
        F.grouping("region").alias("g_region"),
        F.grouping("state").alias("g_state"),
        F.grouping("product").alias("g_product"),
        F.grouping("week_start").alias("g_start"),
    )
    kind = (
        F.when(F.col("g_state") == 0, "state")
        .when(F.col("g_region") == 0, "region")
        .when(F.col("g_product") == 0, "product")
        .when(F.col("g_start") == 0, "period")
        .otherwise("total")
    )
    return g.select(
        kind.alias("kind"), "region", "state", "product", "unit", "week_start",
        "week_end", "lines", F.coalesce(F.col("kept"), F.lit(0)).cast("bigint").alias("kept"),
    )


def dimensions_from_members(members: DataFrame) -> dict[str, DataFrame]:
    """Split ``dimension_members`` into the four dimension tables."""
    def of(kind: str) -> DataFrame:
        return members.where(F.col("kind") == kind)

    return {
        "dim_region": _region_rows(of("region")),
        "dim_state": _state_rows(of("state")),
        "dim_product": _product_rows(of("product")),
        "dim_period": _period_rows(of("period")),
    }


# --- fact ----------------------------------------------------------------------

def fact_prices(survey: DataFrame) -> DataFrame:
    """Price fact: every usable conformed row with its members' ids and measures.

    Repeats and corrections are all kept.  The ids are computed from the
    row's own natural keys, so this is a map-only step over the survey.
    ``fact_id`` is unique per row; its value carries no meaning.
    """
    return survey.where(usable(survey)).select(
        F.monotonically_increasing_id().alias("fact_id"),
        period_id().alias("period_id"),
        state_id().alias("state_id"),
        product_id().alias("product_id"),
        "stations",
        *PRICE_MEASURES,
    )


def build_star(survey: DataFrame, materialize: bool = True) -> tuple[Star, DataFrame]:
    """All five tables from conformed rows, plus the member/count frame.

    With ``materialize`` the member frame (dimension-sized) is checkpointed in
    the shared checkpoint folder, so writing four dimensions scans the survey
    once.
    """
    members = dimension_members(survey)
    if materialize:
        members = cut_lineage(members)
    dims = dimensions_from_members(members)
    return Star(fact_prices=fact_prices(survey), **dims), members


def run_report_from_members(members: DataFrame) -> DataFrame:
    """Run report (table_name, records) from ``dimension_members`` output."""
    counts = members.groupBy().agg(
        F.sum(F.when(F.col("kind") == "total", F.col("lines"))).alias("input"),
        F.count_if(F.col("kind") == "region").alias("dim_region"),
        F.count_if((F.col("kind") == "state") & F.col("region").isNotNull()).alias("dim_state"),
        F.count_if(F.col("kind") == "product").alias("dim_product"),
        F.count_if(F.col("kind") == "period").alias("dim_period"),
        F.sum(F.when(F.col("kind") == "total", F.col("kept"))).alias("fact_prices"),
    )
    counts = counts.select("*", (F.col("input") - F.col("fact_prices")).alias("dropped"))
    names = ["input", *DIMENSIONS, "fact_prices", "dropped"]
    stacked = ", ".join(f"'{n}', cast(coalesce({n}, 0) as bigint)" for n in names)
    return counts.selectExpr(f"stack({len(names)}, {stacked}) as (table_name, records)")


def star_run_report(survey: DataFrame) -> DataFrame:
    """Rows in the input, in each dimension, in the fact and dropped.

    Law: input = fact_prices + dropped.
    """
    return run_report_from_members(dimension_members(survey))


def fact_drop_report(survey: DataFrame) -> DataFrame:
    """Count of lines kept out of the fact per first NULL key (region, state, ...)."""
    reason = F.lit(None).cast("string")
    for c in reversed(FACT_KEY_COLUMNS):
        reason = F.when(F.col(c).isNull(), F.lit(c)).otherwise(reason)
    return (
        survey.select(reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


# --- views -----------------------------------------------------------------------

def analysis_rows(survey: DataFrame) -> DataFrame:
    """The analysis view computed straight from conformed rows.

    Equal, row for row, to ``price_view`` over a star built from the same
    rows (the fact keeps exactly the usable rows and the ids map back to the
    names), without building or joining the star.
    """
    return survey.where(usable(survey)).select(*VIEW_COLUMNS)


def named_states(star: Star) -> DataFrame:
    """dim_state with its region's name (both dimension-sized)."""
    return star.dim_state.join(sized_broadcast(star.dim_region), "region_id", "inner").select(
        "state_id", "state", "region_id", "region"
    )


def fact_members(star: Star) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(products, named states, periods) that fact rows can reference.

    Fact rows always carry a product, unit, state, region and week start, so
    members with a NULL in those names (malformed lines give many) can never
    match; leaving them out keeps the sides to broadcast small.
    """
    products = star.dim_product.where(F.col("product").isNotNull() & F.col("unit").isNotNull())
    # Both sides are dimensions; the joined result is size-checked by callers.
    states = star.dim_state.where(F.col("state").isNotNull()).join(
        star.dim_region.where(F.col("region").isNotNull()), "region_id", "inner"
    ).select("state_id", "state", "region_id", "region")
    periods = star.dim_period.where(F.col("week_start").isNotNull())
    return products, states, periods


def price_view(star: Star) -> DataFrame:
    """Every fact row with product, unit, state, region and period attributes.

    Each dimension, less the members no fact row can reference, is
    broadcast only after its size is checked; one too large to broadcast is
    joined by shuffle instead.
    """
    products, states, periods = fact_members(star)
    return (
        star.fact_prices
        .join(sized_broadcast(products), "product_id", "inner")
        .join(sized_broadcast(states), "state_id", "inner")
        .join(sized_broadcast(periods), "period_id", "inner")
        .select(*VIEW_COLUMNS)
    )


def fact_prices_narrow_keys(survey: DataFrame, star: Star) -> DataFrame:
    """The fact as name-only lookups give it: state by name, period by start.

    Each usable row matches every dim_state member with its state name and
    every dim_period member with its week_start, so inconsistent keys (a state
    under two regions, a start with two ends) multiply rows.  On consistent
    keys this equals ``fact_prices``.
    """
    products, named, dated = fact_members(star)
    states = named.select("state", F.col("region").alias("member_region"))
    periods = dated.select("week_start", F.col("week_end").alias("member_end"))
    regions = star.dim_region.where(F.col("region").isNotNull()).select("region")
    products = products.select("product", "unit")
    rows = survey.where(usable(survey)).select("state", "region", "week_start", "product", "unit", "price_avg")
    return (
        rows.join(sized_broadcast(regions), "region", "left_semi")
        .join(sized_broadcast(products), ["product", "unit"], "left_semi")
        .join(sized_broadcast(states), "state", "inner")
        .join(sized_broadcast(periods), "week_start", "inner")
        .select(
            "state", F.col("member_region").alias("region"), "week_start",
            F.col("member_end").alias("week_end"), "product", "unit", "price_avg",
        )
    )


def fact_aggregated(view: DataFrame) -> DataFrame:
    """One row per (product, unit, state, region, week_start, week_end).

    records counts rows; price_avg, price_stddev and price_cv are unweighted
    means of non-NULL values; price_min is the smallest minimum and price_max
    the largest maximum.
    """
    keys = ["product", "unit", "state", "region", "week_start", "week_end"]
    return view.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("records"),
        F.avg(F.col("price_avg").cast("double")).alias("price_avg"),
        F.avg(F.col("price_stddev").cast("double")).alias("price_stddev"),
        F.avg(F.col("price_cv").cast("double")).alias("price_cv"),
        F.min("price_min").alias("price_min"),
        F.max("price_max").alias("price_max"),
    ).select(
        *keys, F.year("week_start").alias("year"), "records", "price_avg",
        "price_stddev", "price_cv", "price_min", "price_max",
    )


def dimension_codes(states: DataFrame, codes: DataFrame) -> DataFrame:
    """Add state and region abbreviations from a lookup; unmatched get NULL.

    ``states`` has state and region names (``named_states``); ``codes`` has
    state, state_code, region, region_code.  Names match exactly.  Each
    lookup is reduced to one row per name first, so rows never multiply.
    """
    state_codes = codes.groupBy("state").agg(F.min("state_code").alias("state_code"))
    region_codes = codes.groupBy("region").agg(F.min("region_code").alias("region_code"))
    return (
        states.select("state", "region")
        .join(sized_broadcast(state_codes), "state", "left")
        .join(sized_broadcast(region_codes), "region", "left")
        .select("state", "region", "state_code", "region_code")
    )
