"""DuckDB statements of what the conforming operators return.

Each constant states, over views named after the delivered tables
(fuel_survey, deliveries, state_codes), what the operator of the same name
returns; tests compare the Spark operators with these statements.  The
fragments below are the survey's parsing rules written in SQL.
"""

from __future__ import annotations

from pricelake.sources.tables import SURVEY_COLUMNS

NUMBER_REGEX = r"-?[0-9]+(\.[0-9]+)?"
MEASURES = ["price_avg", "price_stddev", "price_min", "price_max", "price_cv", "margin_avg"]


def sql_date(c: str) -> str:
    """Leading yyyy-M-d part of a text column as a DATE, else NULL."""
    return f"try_strptime(nullif(regexp_extract({c}, '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}', 0), ''), '%Y-%m-%d')::DATE"


def sql_decimal(c: str) -> str:
    """A plain decimal text rounded to decimal(10,2), else NULL."""
    return f"CASE WHEN regexp_full_match({c}, '{NUMBER_REGEX}') THEN TRY_CAST({c} AS DECIMAL(10,2)) END"


def sql_integer_part(c: str) -> str:
    """Integer part of a plain decimal text as INTEGER, else NULL."""
    return (f"CASE WHEN regexp_full_match({c}, '{NUMBER_REGEX}') "
            f"THEN TRY_CAST(regexp_extract({c}, '^-?[0-9]+', 0) AS INTEGER) END")


CAST_MEASURES_SQL = f"""
SELECT municipality_id, delivery_id, {sql_integer_part('stations')} AS stations,
       {', '.join(f'{sql_decimal(m)} AS {m}' for m in MEASURES)}
FROM fuel_survey
"""

PARSE_PERIOD_SQL = f"""
SELECT municipality_id, delivery_id, {sql_date('week_start')} AS week_start, {sql_date('week_end')} AS week_end
FROM fuel_survey
"""

CALENDAR_PARTS_SQL = f"""
SELECT week_start, weekofyear(week_start)::INTEGER AS week, month(week_start)::INTEGER AS month,
       year(week_start)::INTEGER AS year
FROM (SELECT DISTINCT {sql_date('week_start')} AS week_start FROM fuel_survey)
WHERE week_start IS NOT NULL
"""

CONFORMED_SURVEY_SQL = f"""
SELECT week_start, week_end, weekofyear(week_start)::INTEGER AS week, month(week_start)::INTEGER AS month,
       year(week_start)::INTEGER AS year, region, state, product, unit, stations,
       {', '.join(MEASURES)}, municipality, municipality_id, delivery_id, landed_at
FROM (
  SELECT {sql_date('week_start')} AS week_start, {sql_date('week_end')} AS week_end,
         region, state, product, unit, {sql_integer_part('stations')} AS stations,
         {', '.join(f'{sql_decimal(m)} AS {m}' for m in MEASURES)},
         municipality, municipality_id, delivery_id, landed_at
  FROM fuel_survey
)
"""

SURVEY_CONFORM_SQL = CONFORMED_SURVEY_SQL

QUARANTINED_ROWS_SQL = f"""
WITH marked AS (
  SELECT delivery_id, municipality_id, week_start, state, product, price_avg,
         concat_ws(',',
           CASE WHEN {sql_date('week_start')} IS NULL THEN 'bad_week_start' END,
           CASE WHEN region IS NULL THEN 'null_region' END,
           CASE WHEN state IS NULL THEN 'null_state' END,
           CASE WHEN product IS NULL THEN 'null_product' END,
           CASE WHEN unit IS NULL THEN 'null_unit' END,
           CASE WHEN {sql_decimal('price_avg')} IS NULL THEN 'null_price' END,
           CASE WHEN {sql_decimal('price_avg')} < 0 THEN 'negative_price' END) AS reasons
  FROM fuel_survey
)
SELECT * FROM marked WHERE reasons <> ''
"""

CONFORMED_COLUMNS_SQL = """
SELECT week_start, week_end, region, state, product, unit, stations, price_avg, price_stddev,
       price_min, price_max, price_cv, margin_avg
FROM fuel_survey
"""

RAW_TEXT_SQL = "SELECT " + ", ".join(SURVEY_COLUMNS) + " FROM fuel_survey"
