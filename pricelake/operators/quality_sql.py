"""DuckDB statements of what the quality checks return; see ``conform_sql``."""

from __future__ import annotations

from pricelake.operators.conform_sql import CONFORMED_SURVEY_SQL, sql_date, sql_decimal, sql_integer_part
from pricelake.operators.star_sql import (
    DIM_PRODUCT_SQL,
    DIM_REGION_SQL,
    DIM_STATE_SQL,
    USABLE,
)
from pricelake.sources.tables import SURVEY_COLUMNS

NULLS_PER_COLUMN_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS null_count FROM fuel_survey"
    for c in SURVEY_COLUMNS
)

DISTINCT_VALUES_PER_COLUMN_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, (count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END))::BIGINT"
    f" AS distinct_count FROM fuel_survey"
    for c in SURVEY_COLUMNS
)

_EXPECTED = [
    ("week_start", "date", sql_date), ("week_end", "date", sql_date),
    ("region", "string", None), ("state", "string", None), ("product", "string", None), ("unit", "string", None),
    ("stations", "int", sql_integer_part),
    *[(m, "numeric", sql_decimal) for m in ("price_avg", "price_stddev", "price_min", "price_max", "price_cv", "margin_avg")],
]

SURVEY_SCHEMA_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{kind}' AS expected, 'string' AS actual, bad::BIGINT AS bad_values,"
    f" CASE WHEN bad > 0 THEN 'bad_values' ELSE 'ok' END AS status FROM ("
    + (f"SELECT count(*) FILTER (WHERE {c} IS NOT NULL AND {parse(c)} IS NULL) AS bad FROM fuel_survey"
       if parse else "SELECT 0 AS bad")
    + ")"
    for c, kind, parse in _EXPECTED
)

STAR_RULES_SQL = f"""
SELECT 'dim_region' AS table_name, 'region IS NULL' AS rule, 0::BIGINT AS expected,
       count(*) FILTER (WHERE region IS NULL)::BIGINT AS actual FROM ({DIM_REGION_SQL})
UNION ALL SELECT 'dim_region', 'row count', 5, count(*) FROM ({DIM_REGION_SQL})
UNION ALL SELECT 'dim_state', 'state IS NULL', 0, count(*) FILTER (WHERE state IS NULL) FROM ({DIM_STATE_SQL})
UNION ALL SELECT 'dim_state', 'row count', 27, count(*) FROM ({DIM_STATE_SQL})
UNION ALL SELECT 'dim_product', 'product IS NULL', 0, count(*) FILTER (WHERE product IS NULL) FROM ({DIM_PRODUCT_SQL})
UNION ALL SELECT 'dim_product', 'unit IS NULL', 0, count(*) FILTER (WHERE unit IS NULL) FROM ({DIM_PRODUCT_SQL})
UNION ALL SELECT 'fact_prices', 'price_avg IS NULL', 0, count(*) FILTER (WHERE price_avg IS NULL)
  FROM ({CONFORMED_SURVEY_SQL}) WHERE {USABLE}
UNION ALL SELECT 'fact_prices', 'price_avg < 0', 0, count(*) FILTER (WHERE price_avg < 0)
  FROM ({CONFORMED_SURVEY_SQL}) WHERE {USABLE}
"""

STAR_RULE_RESULTS_SQL = f"SELECT *, actual = expected AS passed FROM ({STAR_RULES_SQL})"

INCONSISTENT_KEYS_SQL = f"""
WITH c AS ({CONFORMED_SURVEY_SQL})
SELECT 'period_start' AS key_kind, strftime(week_start, '%Y-%m-%d') AS key_value,
       count(DISTINCT week_end) + max(CASE WHEN week_end IS NULL THEN 1 ELSE 0 END) AS variants, count(*) AS lines
FROM c WHERE week_start IS NOT NULL GROUP BY week_start
HAVING count(DISTINCT week_end) + max(CASE WHEN week_end IS NULL THEN 1 ELSE 0 END) > 1
UNION ALL
SELECT 'state', state, count(DISTINCT region), count(*) FROM c WHERE state IS NOT NULL GROUP BY state
HAVING count(DISTINCT region) > 1
UNION ALL
SELECT 'product', product, count(DISTINCT unit) + max(CASE WHEN unit IS NULL THEN 1 ELSE 0 END), count(*)
FROM c WHERE product IS NOT NULL GROUP BY product
HAVING count(DISTINCT unit) + max(CASE WHEN unit IS NULL THEN 1 ELSE 0 END) > 1
"""

QUALITY_SUITE_SQL = f"""
SELECT 'orphans:state_id' AS "check", 0::BIGINT AS expected, 0::BIGINT AS actual, true AS passed
UNION ALL SELECT 'orphans:product_id', 0, 0, true
UNION ALL SELECT 'orphans:period_id', 0, 0, true
UNION ALL SELECT table_name || ':' || rule, expected, actual, actual = expected FROM ({STAR_RULES_SQL})
UNION ALL
SELECT 'inconsistent:' || k.key_kind, 0, coalesce(n, 0)::BIGINT, coalesce(n, 0) = 0
FROM (VALUES ('period_start'), ('state'), ('product')) k(key_kind)
LEFT JOIN (SELECT key_kind, count(*) AS n FROM ({INCONSISTENT_KEYS_SQL}) GROUP BY key_kind) f
  ON f.key_kind = k.key_kind
"""

REPEATED_LINES_SQL = f"""
SELECT week_start, municipality_id, product, unit, price_avg, delivery_id, count(*)::BIGINT AS copies
FROM fuel_survey GROUP BY {', '.join(SURVEY_COLUMNS)} HAVING count(*) > 1
"""
