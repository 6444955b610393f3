"""Data-quality checks and profiles.

Every check returns a report DataFrame; none raises on a failed check, so the
caller decides what a failure means.  Checks over many columns or rules run
as one aggregation per table, never one job per column.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelake.functions import parse_date, parse_decimal, parse_integer_part
from pricelake.functions.keys import key_text
from pricelake.operators.star import Star

# Expected raw survey columns and their types: dates, text, an integer count
# and numeric measures (double or decimal both count as numeric).
SURVEY_SCHEMA = [
    ("week_start", "date"), ("week_end", "date"),
    ("region", "string"), ("state", "string"), ("product", "string"), ("unit", "string"),
    ("stations", "int"),
    ("price_avg", "numeric"), ("price_stddev", "numeric"), ("price_min", "numeric"),
    ("price_max", "numeric"), ("price_cv", "numeric"), ("margin_avg", "numeric"),
]

_TYPE_FAMILIES = {
    "date": {"date"},
    "string": {"string"},
    "int": {"int", "integer", "bigint", "smallint", "tinyint"},
    "numeric": {"double", "float", "decimal", "int", "integer", "bigint", "smallint", "tinyint"},
}


def _unpivot(df: DataFrame, names: list[str], key: str, value: str) -> DataFrame:
    """One row per name from a one-row frame whose columns are ``names``."""
    return df.unpivot([], [F.col(f"`{n}`").alias(n) for n in names], key, value)


def schema_contract(df: DataFrame, expected: list[tuple[str, str]] | None = None, exact: bool = False) -> DataFrame:
    """Check columns against an expected schema and count unconvertible values.

    One row per expected column (and, with ``exact``, per unexpected one):
    its stored type, the non-NULL values that will not convert (text columns
    are checked with the survey's own parsing rules) and a status: 'missing',
    'unexpected', 'wrong_type', 'bad_values' or 'ok'.  Column order is ignored.
    """
    expected = SURVEY_SCHEMA if expected is None else expected
    present = {f.name: f.dataType for f in df.schema.fields}
    parsers = {"date": parse_date, "int": parse_integer_part, "numeric": parse_decimal}
    bad = {}
    for name, kind in expected:
        dtype = present.get(name)
        if isinstance(dtype, T.StringType) and kind in parsers:
            c = F.col(f"`{name}`")
            bad[name] = F.count_if(c.isNotNull() & parsers[kind](c).isNull())
    counts = df.groupBy().agg(*[v.alias(k) for k, v in bad.items()]).collect()[0].asDict() if bad else {}
    rows = []
    for name, kind in expected:
        dtype = present.get(name)
        if dtype is None:
            rows.append((name, kind, None, 0, "missing"))
            continue
        actual = dtype.simpleString()
        family = actual.split("(")[0]
        n = int(counts.get(name) or 0)
        if family != "string" and family not in _TYPE_FAMILIES[kind]:
            status = "wrong_type"
        else:
            status = "bad_values" if n > 0 else "ok"
        rows.append((name, kind, actual, n, status))
    if exact:
        names = {n for n, _ in expected}
        rows += [(f.name, None, f.dataType.simpleString(), 0, "unexpected")
                 for f in df.schema.fields if f.name not in names]
    schema = "column_name string, expected string, actual string, bad_values bigint, status string"
    return df.sparkSession.createDataFrame(rows, schema)


def null_profile(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """NULL count per column; '-', empty and blank text are values, not NULLs."""
    cols = df.columns if cols is None else cols
    one = df.groupBy().agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in cols])
    return _unpivot(one, cols, "column_name", "null_count")


def cardinality_profile(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Exact distinct values per column, NULL counted as one more value."""
    cols = df.columns if cols is None else cols
    one = df.groupBy().agg(*[
        (F.count_distinct(F.col(f"`{c}`")) + F.max(F.col(f"`{c}`").isNull().cast("int"))).alias(c)
        for c in cols
    ])
    return _unpivot(one, cols, "column_name", "distinct_count")


# A sketch has two to this many buckets; 13 keeps the usual error near 1%.
SKETCH_BITS = 13


def approx_cardinality_profile(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Estimated distinct non-NULL values per column, for very large inputs.

    One HyperLogLog sketch per column, all in one scan; sketches merge
    partially before the shuffle.  Estimates lie within a few percent, and
    small cardinalities come out exact.
    """
    cols = df.columns if cols is None else cols
    one = df.groupBy().agg(*[
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(f"`{c}`").cast("string"), SKETCH_BITS)), F.lit(0)).alias(c)
        for c in cols
    ])
    return _unpivot(one, cols, "column_name", "distinct_estimate")


# Foreign keys of the fact and the dimension holding each.
FOREIGN_KEYS = {"state_id": "dim_state", "product_id": "dim_product", "period_id": "dim_period"}


def _fact_keys(star: Star, rules: list[str]) -> DataFrame:
    """Per foreign key: its orphans, and the fact's rows matching each of ``rules``.

    The fact is scanned once.  Its distinct keys are aggregated before the
    shuffle, so only those meet the dimensions.
    """
    g = star.fact_prices.groupingSets([[fk] for fk in FOREIGN_KEYS], *FOREIGN_KEYS).agg(
        *[F.grouping(fk).alias(f"without_{fk}") for fk in FOREIGN_KEYS],
        *[F.count(F.lit(1)) if r == ROW_COUNT else F.count_if(F.expr(r)) for r in rules],
    ).toDF(*FOREIGN_KEYS, *[f"without_{fk}" for fk in FOREIGN_KEYS], *[f"r{i}" for i in range(len(rules))])
    name = F.coalesce(*[F.when(F.col(f"without_{fk}") == 0, F.lit(fk)) for fk in FOREIGN_KEYS])
    keys = g.select(name.alias("foreign_key"), F.coalesce(*FOREIGN_KEYS).alias("key"),
                    *[f"r{i}" for i in range(len(rules))])
    members = None
    for fk, dim in FOREIGN_KEYS.items():
        mine = getattr(star, dim).select(F.lit(fk).alias("foreign_key"), F.col(fk).alias("key")).distinct()
        members = mine if members is None else members.unionByName(mine)
    return (
        keys.join(members.withColumn("known", F.lit(True)), ["foreign_key", "key"], "left")
        .groupBy("foreign_key")
        .agg(F.count_if(F.col("known").isNull()).alias("orphan_keys"),
             *[F.sum(f"r{i}").alias(f"r{i}") for i in range(len(rules))])
    )


def _every_foreign_key(star: Star, counted: DataFrame) -> DataFrame:
    """``counted`` with a row for each foreign key, also where the fact is empty."""
    names = star.fact_prices.sparkSession.createDataFrame([(fk,) for fk in FOREIGN_KEYS], "foreign_key string")
    return names.join(counted, "foreign_key", "left").na.fill(0)


def referential_integrity(star: Star) -> DataFrame:
    """Distinct fact keys missing from their dimension (a NULL key is an orphan)."""
    found = _every_foreign_key(star, _fact_keys(star, []))
    return found.withColumn("passed", F.col("orphan_keys") == 0)


# The rule that compares a table's number of rows.
ROW_COUNT = "row count"


def star_rules(regions: int = 5, states: int = 27) -> list[tuple[str, str, int]]:
    """The star's quality rules: (table, SQL predicate or 'row count', expected)."""
    return [
        ("dim_region", "region IS NULL", 0),
        ("dim_region", "row count", regions),
        ("dim_state", "state IS NULL", 0),
        ("dim_state", "row count", states),
        ("dim_product", "product IS NULL", 0),
        ("dim_product", "unit IS NULL", 0),
        ("fact_prices", "price_avg IS NULL", 0),
        ("fact_prices", "price_avg < 0", 0),
    ]


def rule_checks(tables: dict[str, DataFrame], rules: list[tuple[str, str, int]] | None = None) -> DataFrame:
    """Rows matching each rule's predicate (or the row count) against the expected count.

    All rules on one table are counted in a single aggregation.
    """
    rules = star_rules() if rules is None else rules
    out = None
    for table in dict.fromkeys(t for t, _, _ in rules):
        mine = [(r, e) for t, r, e in rules if t == table]
        aggs = [
            (F.count(F.lit(1)) if r == ROW_COUNT else F.count_if(F.expr(r))).alias(f"r{i}")
            for i, (r, _) in enumerate(mine)
        ]
        counts = tables[table].groupBy().agg(*aggs)
        stacked = ", ".join(
            f"'{r.replace(chr(39), chr(39) * 2)}', cast({e} as bigint), r{i}" for i, (r, e) in enumerate(mine)
        )
        part = counts.selectExpr(
            f"'{table}' as table_name",
            f"stack({len(mine)}, {stacked}) as (rule, expected, actual)",
        )
        out = part if out is None else out.unionByName(part)
    return out.withColumn("passed", F.col("actual") == F.col("expected"))


KEY_KINDS = {
    # kind: (key column, companion column, does a NULL companion count as a variant)
    "period_start": ("week_start", "week_end", True),
    "state": ("state", "region", False),
    "product": ("product", "unit", True),
}


def key_pairs(survey: DataFrame) -> DataFrame:
    """Distinct (kind, key, companion) with line counts, from one scan.

    Grouping sets over (week_start, week_end), (state, region) and
    (product, unit); partial aggregation runs before the shuffle.
    """
    g = survey.groupingSets(
        [["week_start", "week_end"], ["state", "region"], ["product", "unit"]],
        "week_start", "week_end", "state", "region", "product", "unit",
    ).agg(F.count(F.lit(1)).alias("lines"),
          F.grouping("week_start").alias("gp"), F.grouping("state").alias("gs"))
    kind = F.when(F.col("gp") == 0, "period_start").when(F.col("gs") == 0, "state").otherwise("product")
    key = (F.when(F.col("gp") == 0, F.date_format("week_start", "yyyy-MM-dd"))
           .when(F.col("gs") == 0, F.col("state")).otherwise(F.col("product")))
    companion = (F.when(F.col("gp") == 0, F.date_format("week_end", "yyyy-MM-dd"))
                 .when(F.col("gs") == 0, F.col("region")).otherwise(F.col("unit")))
    return g.select(kind.alias("key_kind"), key.alias("key_value"), companion.alias("companion"), "lines")


def _inconsistent(pairs: DataFrame) -> DataFrame:
    """Keys of ``key_pairs`` with more than one companion value."""
    counts_null = F.col("key_kind") != "state"
    variant = F.when(F.col("companion").isNotNull() | counts_null, 1)
    return (
        pairs.where(F.col("key_value").isNotNull())
        .groupBy("key_kind", "key_value")
        .agg(F.count(variant).alias("variants"), F.sum("lines").cast("bigint").alias("lines"))
        .where(F.col("variants") > 1)
    )


def key_consistency_check(survey: DataFrame) -> DataFrame:
    """Natural keys mapping to more than one companion value.

    period_start: a start with several ends (NULL end counts); state: a state
    under several non-NULL regions; product: a product with several units
    (NULL unit counts).  Such keys multiply fact rows when joined on the key
    alone.
    """
    return _inconsistent(key_pairs(survey))


def star_key_pairs(star: Star) -> DataFrame:
    """``key_pairs`` read from the dimensions (no line counts), all dimension-sized."""
    states = star.dim_state.join(star.dim_region, "region_id", "inner")
    periods = star.dim_period.select(
        F.lit("period_start").alias("key_kind"), F.date_format("week_start", "yyyy-MM-dd").alias("key_value"),
        F.date_format("week_end", "yyyy-MM-dd").alias("companion"))
    st = states.select(F.lit("state").alias("key_kind"), F.col("state").alias("key_value"),
                       F.col("region").alias("companion"))
    pr = star.dim_product.select(F.lit("product").alias("key_kind"), F.col("product").alias("key_value"),
                                 F.col("unit").alias("companion"))
    return periods.unionByName(st).unionByName(pr).withColumn("lines", F.lit(0).cast("bigint"))


def data_quality_suite(star: Star, rules: list[tuple[str, str, int]] | None = None) -> DataFrame:
    """All checks on a built star in one report: check, expected, actual, passed.

    Referential integrity per foreign key, every star rule, and the number
    of inconsistent keys of each kind (read from the dimensions).  Never
    raises on a failure.
    """
    rules = star_rules() if rules is None else rules
    own = [(r, e) for t, r, e in rules if t == "fact_prices"]
    # The fact's rules are counted while its keys are: every line has one key of each kind.
    checks = [F.struct(F.concat(F.lit("orphans:"), "foreign_key").alias("check"),
                       F.lit(0).cast("bigint").alias("expected"), F.col("orphan_keys").alias("actual"))]
    checks += [F.when(F.col("foreign_key") == next(iter(FOREIGN_KEYS)), F.struct(
        F.lit(f"fact_prices:{r}").alias("check"), F.lit(e).cast("bigint").alias("expected"),
        F.col(f"r{i}").alias("actual"))) for i, (r, e) in enumerate(own)]
    fact = _every_foreign_key(star, _fact_keys(star, [r for r, _ in own])).select(
        F.inline(F.array_compact(F.array(*checks))))
    dimensions = [rule for rule in rules if rule[0] != "fact_prices"]
    found = _inconsistent(star_key_pairs(star)).groupBy("key_kind").agg(F.count(F.lit(1)).alias("n"))
    kinds = star.fact_prices.sparkSession.createDataFrame([(k,) for k in KEY_KINDS], "key_kind string")
    kc = kinds.join(found, "key_kind", "left").select(
        F.concat(F.lit("inconsistent:"), "key_kind").alias("check"),
        F.lit(0).cast("bigint").alias("expected"), F.coalesce("n", F.lit(0)).cast("bigint").alias("actual"))
    found = fact.unionByName(kc)
    if dimensions:
        found = found.unionByName(rule_checks(star.tables(), dimensions).select(
            F.concat_ws(":", "table_name", "rule").alias("check"), "expected", "actual"))
    return found.withColumn("passed", F.col("actual") == F.col("expected"))


def duplicate_line_report(raw: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Sets of lines equal in every column (NULL equals NULL), with their copy count."""
    cols = raw.columns if cols is None else cols
    shown = ["week_start", "municipality_id", "product", "unit", "price_avg", "delivery_id"]
    # A 128-bit digest stands for the other columns, so lines are not shuffled whole.
    rest = F.unhex(F.md5(key_text(*[F.col(f"`{c}`") for c in cols if c not in shown])))
    return (
        raw.groupBy(*shown, rest.alias("rest")).agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1).select(*shown, "copies")
    )


def fold_name(text: str | None) -> str | None:
    """Compatibility-decompose, drop combining marks, trim and upper-case a name."""
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFKD", text)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch)).strip().upper()


@F.pandas_udf(T.StringType())
def fold_names(values: pd.Series) -> pd.Series:
    return values.map(fold_name, na_action="ignore")


NAME_COLUMNS = ["region", "state", "product", "unit"]


def name_variant_report(raw: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Spellings that differ only in case, outer spaces, accents or Unicode form.

    Distinct spellings are counted first (a small table); only those are
    folded, in Arrow batches, and grouped by their folded form.
    """
    cols = NAME_COLUMNS if cols is None else cols
    spellings = (
        raw.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("spelling")) for c in cols
        ])).alias("s"))
        .select("s.*")
        .where(F.col("spelling").isNotNull())
        .groupBy("column_name", "spelling").agg(F.count(F.lit(1)).alias("lines"))
    )
    return (
        spellings.withColumn("folded", fold_names("spelling"))
        .groupBy("column_name", "folded")
        .agg(F.count(F.lit(1)).alias("variants"), F.sum("lines").cast("bigint").alias("lines"))
        .where(F.col("variants") > 1)
    )
