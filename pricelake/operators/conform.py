"""Conforming raw survey lines into typed rows.

The raw survey delivers every value as text.  These operators give the
columns English names, parse the week bounds to dates, derive calendar parts,
type the station count and the six price measures, and split off rows that
break the survey's rules.  Names are never trimmed, case-folded or
normalised here: 'SÃO PAULO' and 'SAO PAULO' stay distinct, and reports
about such variants live in ``pricelake.operators.quality``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.functions import parse_date, parse_decimal, parse_integer_part

# Raw survey headers as delivered (Portuguese, accented, space separated),
# mapped to this library's column names.
RAW_HEADERS = {
    "DATA INICIAL": "week_start",
    "DATA FINAL": "week_end",
    "REGIÃO": "region",
    "ESTADO": "state",
    "PRODUTO": "product",
    "UNIDADE DE MEDIDA": "unit",
    "NÚMERO DE POSTOS PESQUISADOS": "stations",
    "PREÇO MÉDIO REVENDA": "price_avg",
    "DESVIO PADRÃO REVENDA": "price_stddev",
    "PREÇO MÍNIMO REVENDA": "price_min",
    "PREÇO MÁXIMO REVENDA": "price_max",
    "COEF DE VARIAÇÃO REVENDA": "price_cv",
    "MARGEM MÉDIA REVENDA": "margin_avg",
}

PRICE_MEASURES = ["price_avg", "price_stddev", "price_min", "price_max", "price_cv", "margin_avg"]
NAME_COLUMNS = ["region", "state", "product", "unit"]

CONFORMED_COLUMNS = [
    "week_start", "week_end", "week", "month", "year", "region", "state",
    "product", "unit", "stations", *PRICE_MEASURES, "municipality",
    "municipality_id", "delivery_id", "landed_at",
]


def conform_columns(raw: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Select the survey columns by their raw headers and rename them.

    Headers match exactly (accents and case matter) and in any order; other
    columns are dropped.  A missing header fails at once, before any job runs.
    """
    mapping = RAW_HEADERS if mapping is None else mapping
    missing = [h for h in mapping if h not in raw.columns]
    if missing:
        raise ValueError(f"survey is missing columns: {missing}")
    return raw.select([F.col(f"`{h}`").alias(name) for h, name in mapping.items()])


# Columns of a survey line beyond the thirteen survey fields, with their
# types; files delivered without them get NULLs.
OPTIONAL_COLUMNS = {
    "municipality": "string",
    "municipality_id": "bigint",
    "delivery_id": "bigint",
    "landed_at": "timestamp",
}


def as_survey_lines(raw: DataFrame) -> DataFrame:
    """Survey lines under this library's names, whatever header they came with.

    Files with the raw Portuguese headers are renamed (other columns kept);
    files that lack the municipality, delivery or landing columns get them
    as typed NULLs, so every later step sees one shape.
    """
    renamed = raw
    if any(h in raw.columns for h in RAW_HEADERS):
        renamed = raw.select([F.col(f"`{c}`").alias(RAW_HEADERS.get(c, c)) for c in raw.columns])
    missing = [F.lit(None).cast(t).alias(c) for c, t in OPTIONAL_COLUMNS.items() if c not in renamed.columns]
    return renamed.select("*", *missing) if missing else renamed


def measure_columns() -> list[Column]:
    """Typed station count and price measures of a line with text measures."""
    return [parse_integer_part("stations").alias("stations")] + [
        parse_decimal(m).alias(m) for m in PRICE_MEASURES
    ]


def cast_measures(survey: DataFrame, carry: tuple[str, ...] = ("municipality_id", "delivery_id")) -> DataFrame:
    """Type the measures: stations to int, prices to decimal(10,2); bad text to NULL."""
    return survey.select(*[F.col(c).cast("bigint") for c in carry], *measure_columns())


def parse_period(survey: DataFrame, carry: tuple[str, ...] = ("municipality_id", "delivery_id")) -> DataFrame:
    """Parse week_start and week_end to dates (see ``parse_date``)."""
    return survey.select(
        *[F.col(c).cast("bigint") for c in carry],
        parse_date("week_start").alias("week_start"),
        parse_date("week_end").alias("week_end"),
    )


def calendar_columns(date_col: str = "week_start") -> list[Column]:
    """ISO week number, calendar month and calendar year of a date.

    The year is the calendar year of the date, not the ISO week-based year, so
    2021-01-03 is week 53 of 2021.  Order and group weeks by their start date.
    """
    d = F.col(date_col)
    return [
        F.weekofyear(d).alias("week"),
        F.month(d).alias("month"),
        F.year(d).alias("year"),
    ]


def calendar_parts(df: DataFrame, date_col: str = "week_start") -> DataFrame:
    """Add week, month and year derived from ``date_col``."""
    return df.select("*", *calendar_columns(date_col))


def survey_conform(raw: DataFrame, keep_raw: tuple[str, ...] = ()) -> DataFrame:
    """Raw survey lines to conformed rows: every line kept, one pass, no shuffle.

    Dates are parsed, calendar parts derived from the start date, measures
    typed; names, municipality and delivery columns are copied unchanged.
    ``keep_raw`` names raw columns whose delivered text is carried along as
    ``raw_<name>`` (for quarantine reports).
    """
    dated = raw.select(
        parse_date("week_start").alias("week_start"),
        parse_date("week_end").alias("week_end"),
        *NAME_COLUMNS,
        *measure_columns(),
        "municipality",
        F.col("municipality_id").cast("bigint").alias("municipality_id"),
        F.col("delivery_id").cast("bigint").alias("delivery_id"),
        F.col("landed_at").cast("timestamp").alias("landed_at"),
        *[F.col(c).alias(f"raw_{c}") for c in keep_raw],
    )
    return calendar_parts(dated).select(*CONFORMED_COLUMNS, *[f"raw_{c}" for c in keep_raw])


# Survey rules, in reporting order: reason code and the condition breaking it,
# written over conformed column names.
QUARANTINE_RULES = [
    ("bad_week_start", "week_start IS NULL"),
    ("null_region", "region IS NULL"),
    ("null_state", "state IS NULL"),
    ("null_product", "product IS NULL"),
    ("null_unit", "unit IS NULL"),
    ("null_price", "price_avg IS NULL"),
    ("negative_price", "price_avg < 0"),
]

QUARANTINE_COLUMNS = ["delivery_id", "municipality_id", "week_start", "state", "product", "price_avg", "reasons"]


def rule_reasons() -> Column:
    """Codes of all broken survey rules joined by ',' (NULL when none is broken)."""
    codes = [F.when(F.expr(cond), F.lit(code)) for code, cond in QUARANTINE_RULES]
    joined = F.concat_ws(",", *codes)
    return F.when(joined != "", joined)


def mark_bad_rows(raw: DataFrame) -> DataFrame:
    """Conformed rows with ``reasons`` and the raw text of week_start and price_avg."""
    return survey_conform(raw, keep_raw=("week_start", "price_avg")).withColumn("reasons", rule_reasons())


def accepted_rows(marked: DataFrame) -> DataFrame:
    """Rows of ``mark_bad_rows`` that break no rule, as conformed rows."""
    return marked.where(F.col("reasons").isNull()).select(*CONFORMED_COLUMNS)


def quarantined_rows(marked: DataFrame) -> DataFrame:
    """Rows of ``mark_bad_rows`` breaking a rule, with raw text and reasons."""
    return marked.where(F.col("reasons").isNotNull()).select(
        "delivery_id", "municipality_id",
        F.col("raw_week_start").alias("week_start"), "state", "product",
        F.col("raw_price_avg").alias("price_avg"), "reasons",
    )


def quarantine_bad_rows(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw lines into (accepted conformed rows, quarantined rows with reasons).

    A line is quarantined when it breaks at least one survey rule; ``reasons``
    lists every broken rule in rule order.  Quarantined rows keep the raw text
    of week_start, state, product and price_avg for inspection.  Accepted plus
    quarantined rows are all lines.
    """
    marked = mark_bad_rows(raw)
    return accepted_rows(marked), quarantined_rows(marked)
