"""Price analytics over the analysis view.

Conventions shared by every operator here:

* "mean price" is the unweighted mean of non-NULL ``price_avg`` over rows
  (``pricelake.functions.stats.exact_mean``);
* "product" is the (product, unit) pair, so units never mix;
* raw rows are only ever aggregated; windows run over aggregated rows
  (months, weeks, states), never over the raw view, so a hot product or
  state cannot pile its rows into one task;
* per-row comparisons with group statistics join a dimension-sized table of
  statistics back to the rows, broadcast only after its size is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions.stats import cents_sum, exact_mean, mean_of, ratio
from pricelake.sources.workspace import sized_broadcast

PRODUCT = ["product", "unit"]


def priced(view: DataFrame) -> DataFrame:
    """View rows with a non-NULL average price."""
    return view.where(F.col("price_avg").isNotNull())


def price_extremes(view: DataFrame, by: tuple[str, ...] = ("product", "unit", "region", "year")) -> DataFrame:
    """Lowest price_min and highest price_max per group, with where and when.

    The state and week of each extreme come from the row holding it; ties go
    to the earliest week, then the smallest state name.  Prices are first
    reduced per week and state by hash aggregation; only those few rows are
    then compared as structs of a price and its place.
    """
    view = view.groupBy(*dict.fromkeys([*by, "week_start", "state"])).agg(
        F.min("price_min").alias("price_min"), F.max("price_max").alias("price_max"))
    low = F.when(F.col("price_min").isNotNull(), F.struct(
        F.col("price_min").alias("p"), F.col("week_start").alias("w"), F.col("state").alias("s")))
    high = F.when(F.col("price_max").isNotNull(), F.struct(
        (-F.col("price_max")).alias("p"), F.col("week_start").alias("w"), F.col("state").alias("s")))
    g = view.groupBy(*by).agg(F.min(low).alias("lo"), F.min(high).alias("hi"))
    return g.select(
        *by,
        F.col("lo.p").alias("min_price"), F.col("lo.s").alias("min_state"), F.col("lo.w").alias("min_week"),
        (-F.col("hi.p")).cast("decimal(10,2)").alias("max_price"),
        F.col("hi.s").alias("max_state"), F.col("hi.w").alias("max_week"),
    )


def monthly_means(view: DataFrame) -> DataFrame:
    """Mean price per (product, unit, month); months without a price are absent."""
    return (
        priced(view)
        .groupBy(*PRODUCT, F.trunc("week_start", "month").alias("period"))
        .agg(exact_mean().alias("mean_price"))
    )


def price_evolution(view: DataFrame) -> DataFrame:
    """Monthly mean per product with the change from the previous observed month."""
    w = Window.partitionBy(*PRODUCT).orderBy("period")
    m = monthly_means(view).withColumn("prev_mean", F.lag("mean_price").over(w))
    return m.select(
        *PRODUCT, "period", "mean_price", "prev_mean",
        (F.col("mean_price") - F.col("prev_mean")).alias("abs_change"),
        ratio(F.col("mean_price") - F.col("prev_mean"), F.col("prev_mean")).alias("pct_change"),
    )


def state_vs_region(view: DataFrame) -> DataFrame:
    """Each state's mean beside its region's and the national mean, per product.

    Region and national means are over rows (not means of means): they are
    built from the per-state cents sums and counts with window sums.
    """
    s = priced(view).groupBy(*PRODUCT, "region", "state").agg(
        cents_sum().alias("c"), F.count("price_avg").alias("n"))
    reg = Window.partitionBy(*PRODUCT, "region")
    nat = Window.partitionBy(*PRODUCT)
    s = s.select(
        *PRODUCT, "region", "state",
        mean_of("c", "n").alias("state_mean"),
        mean_of(F.sum("c").over(reg), F.sum("n").over(reg)).alias("region_mean"),
        mean_of(F.sum("c").over(nat), F.sum("n").over(nat)).alias("national_mean"),
    )
    return s.select(
        "*",
        (F.col("state_mean") - F.col("region_mean")).alias("gap_region"),
        (F.col("state_mean") - F.col("national_mean")).alias("gap_national"),
    )


def price_volatility(view: DataFrame, by: tuple[str, ...] = ("product", "unit", "state")) -> DataFrame:
    """Variation of the mean price over time beside the reported within-week CV."""
    x = F.col("price_avg").cast("double")
    g = view.groupBy(*by).agg(
        F.count("price_avg").alias("observations"),
        exact_mean().alias("mean_price"),
        F.stddev_samp(x).alias("stddev_time"),
        F.avg(F.col("price_cv").cast("double")).alias("mean_reported_cv"),
    )
    return g.select(
        *by, "observations", "mean_price", "stddev_time",
        ratio(F.col("stddev_time"), F.col("mean_price")).alias("cv_time"),
        "mean_reported_cv",
    )


def cheapest_product(view: DataFrame, by: tuple[str, ...] = ("region", "year", "unit")) -> DataFrame:
    """The product with the lowest mean per group and unit; ties to the smaller name."""
    means = priced(view).groupBy(*by, "product").agg(exact_mean().alias("mean_price"))
    best = means.groupBy(*by).agg(F.min(F.struct("mean_price", "product")).alias("b"))
    return best.select(*by, F.col("b.product").alias("product"), F.col("b.mean_price").alias("mean_price"))


def price_parity(view: DataFrame, a: str = "ETANOL HIDRATADO", b: str = "GASOLINA COMUM",
                 threshold: str = "0.70", unit: str = "R$/l") -> DataFrame:
    """Ratio of product a's mean to product b's per state and week where both exist.

    ``competitive`` compares the means exactly, as decimals, so a ratio of
    exactly the threshold counts as competitive.  Region is ignored.
    """
    rows = priced(view).where((F.col("unit") == unit) & F.col("product").isin(a, b))
    is_a = F.col("product") == a
    g = rows.groupBy("state", "week_start").agg(
        F.sum(F.when(is_a, F.col("price_avg"))).alias("sa"),
        F.count(F.when(is_a, 1)).alias("na"),
        F.sum(F.when(~is_a, F.col("price_avg"))).alias("sb"),
        F.count(F.when(~is_a, 1)).alias("nb"),
    ).where((F.col("na") > 0) & (F.col("nb") > 0))
    mean_a = mean_of((F.col("sa") * 100).cast("double"), F.col("na"))
    mean_b = mean_of((F.col("sb") * 100).cast("double"), F.col("nb"))
    # mean_a <= t * mean_b  <=>  sa * nb <= t * sb * na   (counts are positive)
    lhs = F.col("sa") * F.col("nb").cast("decimal(20,0)")
    rhs = F.lit(threshold).cast("decimal(4,2)") * F.col("sb") * F.col("na").cast("decimal(20,0)")
    return g.select(
        "state", "week_start",
        mean_a.alias("mean_a"), mean_b.alias("mean_b"),
        ratio(F.col("sa") * F.col("nb").cast("decimal(20,0)"), F.col("sb") * F.col("na").cast("decimal(20,0)")).alias("ratio"),
        (lhs <= rhs).alias("competitive"),
    )


def state_ranking(view: DataFrame) -> DataFrame:
    """Every state ranked by mean price per product, dearest first; ties share a rank."""
    means = priced(view).groupBy(*PRODUCT, "state").agg(exact_mean().alias("mean_price"))
    w = Window.partitionBy(*PRODUCT).orderBy(F.desc("mean_price"))
    return means.select(*PRODUCT, "state", "mean_price", F.rank().over(w).alias("rank"))


def seasonality(view: DataFrame) -> DataFrame:
    """Seasonal index per product and calendar month.

    For each year, month mean over that year's mean; averaged over the years
    with a non-zero year mean.
    """
    m = priced(view).groupBy(*PRODUCT, "year", "month").agg(
        cents_sum().alias("c"), F.count("price_avg").alias("n"))
    yw = Window.partitionBy(*PRODUCT, "year")
    m = m.select(
        *PRODUCT, "year", "month",
        mean_of("c", "n").alias("month_mean"),
        mean_of(F.sum("c").over(yw), F.sum("n").over(yw)).alias("year_mean"),
    ).where(F.col("year_mean") != 0)
    return m.groupBy(*PRODUCT, "month").agg(
        F.avg(F.col("month_mean") / F.col("year_mean")).alias("seasonal_index"),
        F.count(F.lit(1)).alias("years"),
    )


def product_share(view: DataFrame, by: tuple[str, ...] = ("year",)) -> DataFrame:
    """Each product's share of survey records and of stations surveyed per year."""
    g = view.groupBy(*by, *PRODUCT).agg(
        F.count(F.lit(1)).alias("records"), F.sum("stations").cast("bigint").alias("stations"))
    w = Window.partitionBy(*by)
    return g.select(
        *by, *PRODUCT, "records",
        ratio(F.col("records"), F.sum("records").over(w)).alias("record_share"),
        "stations",
        ratio(F.col("stations"), F.sum("stations").over(w)).alias("station_share"),
    )


def regional_concentration(view: DataFrame) -> DataFrame:
    """Regions' shares of the above-national-mean observations, with the HHI.

    A row is above when price_avg > the product-year mean, compared exactly
    (price * count > sum).  The product-year sums are dimension-sized and are
    joined back to the rows.
    """
    rows = priced(view)
    key = [*PRODUCT, "year"]
    stats = rows.groupBy(*key).agg(F.sum("price_avg").alias("s"), F.count("price_avg").alias("n"))
    j = rows.join(sized_broadcast(stats), key, "inner")
    above = F.col("price_avg") * F.col("n").cast("decimal(20,0)") > F.col("s")
    g = j.groupBy(*key, "region").agg(F.count_if(above).alias("above_lines"))
    w = Window.partitionBy(*key)
    g = g.withColumn("share", ratio(F.col("above_lines"), F.sum("above_lines").over(w)))
    return g.select(*key, "region", "above_lines", "share",
                    F.sum(F.col("share") * F.col("share")).over(w).alias("hhi"))


def price_outliers(view: DataFrame, z: float = 3.0, by: tuple[str, ...] = ("product", "unit", "year")) -> DataFrame:
    """Rows more than z sample standard deviations from their group's mean.

    Groups with one row or no spread flag nothing.  Repeated rows give
    repeated output rows.
    """
    rows = priced(view)
    stats = rows.groupBy(*by).agg(
        exact_mean().alias("mu"), F.stddev_samp(F.col("price_avg").cast("double")).alias("sd"))
    stats = stats.where(F.col("sd").isNotNull() & (F.col("sd") > 0))
    j = rows.join(sized_broadcast(stats), list(by), "inner")
    dev = F.col("price_avg").cast("double") - F.col("mu")
    return j.where(F.abs(dev) > F.lit(z) * F.col("sd")).select(
        *by, "state", "region", "week_start", "price_avg", (dev / F.col("sd")).alias("z_score"))


def price_trend(view: DataFrame, months: int = 12) -> DataFrame:
    """Monthly means with a trailing moving average and a least-squares trend.

    ``moving_avg`` averages the months with rows among the trailing
    ``months`` (by month index); slope, intercept and R² fit mean_price on
    the month index over all of the product's months.
    """
    m = monthly_means(view).withColumn(
        "month_index", F.year("period") * 12 + F.month("period") - 1)
    trail = Window.partitionBy(*PRODUCT).orderBy("month_index").rangeBetween(1 - months, 0)
    whole = Window.partitionBy(*PRODUCT)
    y, x = F.col("mean_price"), F.col("month_index").cast("double")
    m = m.select(
        *PRODUCT, "period", "mean_price",
        F.avg(y).over(trail).alias("moving_avg"),
        F.regr_slope(y, x).over(whole).alias("slope"),
        F.regr_intercept(y, x).over(whole).alias("intercept"),
        F.regr_r2(y, x).over(whole).alias("r2"),
        F.var_pop(y).over(whole).alias("var_y"),
        F.count(F.lit(1)).over(whole).alias("months"),
    )
    few = F.col("months") < 2
    return m.select(
        *PRODUCT, "period", "mean_price", "moving_avg",
        F.when(~few, F.col("slope")).alias("slope"),
        F.when(~few, F.col("intercept")).alias("intercept"),
        F.when(~few & (F.col("var_y") > 0), F.col("r2")).alias("r2"),
    )


def price_cube(view: DataFrame, dims: tuple[str, ...] = ("product", "region", "year"), within: str = "unit") -> DataFrame:
    """Price statistics for every subset of ``dims``, always within a unit.

    ``grouping`` has one bit per rolled-up dimension (the first dimension is
    the highest bit); a real NULL in a grouped column is its own group.
    """
    subsets = [[d for i, d in enumerate(dims) if mask >> (len(dims) - 1 - i) & 1]
               for mask in range(2 ** len(dims))]
    g = view.groupingSets([[within, *s] for s in subsets], within, *dims).agg(
        F.grouping_id().alias("grouping"),
        F.count(F.lit(1)).alias("records"),
        exact_mean().alias("mean_price"),
        F.min("price_avg").alias("min_price"),
        F.max("price_avg").alias("max_price"),
        F.stddev_samp(F.col("price_avg").cast("double")).alias("stddev_price"),
    )
    return g.select(within, *dims, F.col("grouping").cast("int").alias("grouping"),
                    "records", "mean_price", "min_price", "max_price", "stddev_price")


def time_rollup(view: DataFrame) -> DataFrame:
    """Count and mean price per product at the all-time, year, month and week levels."""
    levels = [[], ["year"], ["year", "month"], ["year", "month", "week_start"]]
    g = view.groupingSets([[*PRODUCT, *lv] for lv in levels], *PRODUCT, "year", "month", "week_start").agg(
        F.count(F.lit(1)).alias("records"),
        exact_mean().alias("mean_price"),
        F.grouping("year").alias("gy"), F.grouping("month").alias("gm"), F.grouping("week_start").alias("gw"),
    )
    level = (F.when(F.col("gy") == 1, "all").when(F.col("gm") == 1, "year")
             .when(F.col("gw") == 1, "month").otherwise("week"))
    return g.select(*PRODUCT, level.alias("level"), "year", "month", "week_start", "records", "mean_price")


# The five macro-regions as delivered, in the order of the matrix columns.
REGIONS = ["NORTE", "NORDESTE", "CENTRO OESTE", "SUDESTE", "SUL"]


def region_product_matrix(view: DataFrame, regions: list[str] | None = None) -> DataFrame:
    """Mean prices with products as rows and regions as columns.

    Regions are matched exactly; other spellings are ignored.  Column names
    are the region names in lower case with spaces as underscores.
    """
    regions = REGIONS if regions is None else regions
    rows = view.where(F.col("region").isin(regions))
    p = rows.groupBy(*PRODUCT).pivot("region", regions).agg(exact_mean())
    return p.select(*PRODUCT, *[F.col(f"`{r}`").alias(r.lower().replace(" ", "_")) for r in regions])


def approx_price_quantiles(view: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9),
                           accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of price_avg per product and region.

    Quantile sketches merge partially before the shuffle, so group size does
    not matter; rank error is at most n / ``accuracy``.
    """
    g = priced(view).groupBy(*PRODUCT, "region").agg(
        F.count("price_avg").alias("observations"),
        F.percentile_approx("price_avg", list(quantiles), accuracy).alias("q"),
    )
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    return g.select(*PRODUCT, "region", "observations",
                    *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def weekly_national_index(view: DataFrame) -> DataFrame:
    """Weekly national mean per product and its ratio to the first observed week."""
    g = priced(view).groupBy(*PRODUCT, "week_start").agg(
        exact_mean().alias("mean_price"), F.count_distinct("state").alias("states"))
    first = Window.partitionBy(*PRODUCT).orderBy("week_start")
    return g.select(*PRODUCT, "week_start", "mean_price", "states",
                    ratio(F.col("mean_price"), F.first("mean_price").over(first)).alias("index"))


def geo_rollup(view: DataFrame) -> DataFrame:
    """Count, mean price and stations per product at national, region and state levels."""
    levels = [[], ["region"], ["region", "state"]]
    g = view.groupingSets([[*PRODUCT, *lv] for lv in levels], *PRODUCT, "region", "state").agg(
        F.count(F.lit(1)).alias("records"),
        exact_mean().alias("mean_price"),
        F.sum("stations").cast("bigint").alias("stations"),
        F.grouping("region").alias("gr"), F.grouping("state").alias("gs"),
    )
    level = F.when(F.col("gr") == 1, "national").when(F.col("gs") == 1, "region").otherwise("state")
    return g.select(*PRODUCT, level.alias("level"), "region", "state", "records", "mean_price", "stations")


def margin_trend(view: DataFrame) -> DataFrame:
    """Monthly mean retail margin per product and state, beside the mean price.

    Only rows with both a margin and a price count (margins are surveyed
    from late 2010); ``margin_ratio`` is the margin's share of the price.
    """
    rows = view.where(F.col("margin_avg").isNotNull() & F.col("price_avg").isNotNull())
    g = rows.groupBy(*PRODUCT, "state", F.trunc("week_start", "month").alias("period")).agg(
        F.count(F.lit(1)).alias("lines"),
        exact_mean("margin_avg").alias("mean_margin"),
        exact_mean("price_avg").alias("mean_price"),
    )
    return g.select(*PRODUCT, "state", "period", "lines", "mean_margin", "mean_price",
                    ratio(F.col("mean_margin"), F.col("mean_price")).alias("margin_ratio"))


def price_dispersion(view: DataFrame) -> DataFrame:
    """Within-week spread of station quotes per product and state.

    ``mean_spread`` is the mean of price_max - price_min over rows with both;
    ``mean_relative_spread`` the mean of that spread over price_avg where the
    price is positive; ``mean_reported_cv`` the mean reported coefficient of
    variation.  A wide spread signals weak price competition.
    """
    spread = (F.col("price_max") - F.col("price_min")).cast("double")
    relative = F.when(F.col("price_avg") > 0, spread / F.col("price_avg").cast("double"))
    return view.groupBy(*PRODUCT, "state").agg(
        F.count(spread).alias("observations"),
        F.avg(spread).alias("mean_spread"),
        F.avg(relative).alias("mean_relative_spread"),
        F.avg(F.col("price_cv").cast("double")).alias("mean_reported_cv"),
    )


def municipality_coverage(survey: DataFrame) -> DataFrame:
    """Weeks reported per municipality and product, with the longest gap.

    Rows are first reduced to distinct (municipality, product, unit, week),
    so the window that finds consecutive weeks holds at most one row per
    week of the survey, however many lines a municipality delivers.
    ``longest_gap_weeks`` is the largest distance in weeks between two
    consecutive reported weeks (0 when there is one week).
    """
    key = ["municipality_id", *PRODUCT]
    rows = survey.where(F.col("week_start").isNotNull() & F.col("product").isNotNull()
                        & F.col("unit").isNotNull())
    weeks = rows.groupBy(*key, "week_start").agg(
        F.max("municipality").alias("municipality"), F.max("state").alias("state"))
    w = Window.partitionBy(*key).orderBy("week_start")
    gaps = weeks.withColumn("gap", F.datediff("week_start", F.lag("week_start").over(w)) / 7.0)
    return gaps.groupBy(*key).agg(
        F.max("municipality").alias("municipality"),
        F.max("state").alias("state"),
        F.count(F.lit(1)).alias("weeks"),
        F.min("week_start").alias("first_week"),
        F.max("week_start").alias("last_week"),
        F.coalesce(F.max("gap"), F.lit(0.0)).alias("longest_gap_weeks"),
    )


def regional_spread(view: DataFrame) -> DataFrame:
    """Monthly gap between the dearest and the cheapest region per product.

    Only the five regions take part; misspelled names are left out.  Region
    means are taken per month from the rows; the dearest and cheapest
    regions are named (ties to the smaller name) and ``spread`` is their
    difference, a measure of regional convergence over time.
    """
    rows = priced(view).where(F.col("region").isin(REGIONS))
    means = rows.groupBy(*PRODUCT, F.trunc("week_start", "month").alias("period"), "region").agg(
        exact_mean().alias("mean_price"))
    g = means.groupBy(*PRODUCT, "period").agg(
        F.count(F.lit(1)).alias("regions"),
        F.min(F.struct(F.col("mean_price"), F.col("region"))).alias("low"),
        F.min(F.struct((-F.col("mean_price")).alias("neg"), F.col("region"))).alias("high"),
    )
    return g.select(
        *PRODUCT, "period", "regions",
        F.col("high.region").alias("dearest_region"), (-F.col("high.neg")).alias("dearest_mean"),
        F.col("low.region").alias("cheapest_region"), F.col("low.mean_price").alias("cheapest_mean"),
        ((-F.col("high.neg")) - F.col("low.mean_price")).alias("spread"),
    )
