"""DuckDB statements of what the delivery and current-state operators return; see ``conform_sql``."""

from __future__ import annotations

from pricelake.operators.conform_sql import CONFORMED_SURVEY_SQL, sql_date
from pricelake.operators.star_sql import sql_id

_NEWEST_FIRST = ("d.delivered_at DESC NULLS LAST, c.delivery_id DESC NULLS LAST, (c.price_avg IS NOT NULL) DESC, "
                 "c.price_avg DESC NULLS LAST")


_BY_VALUES = ("c.region DESC NULLS LAST, c.state DESC NULLS LAST, c.stations DESC NULLS LAST, "
              "c.price_min DESC NULLS LAST, c.price_max DESC NULLS LAST")
_BY_KEYS_THEN_VALUES = ("c.region DESC NULLS LAST, c.state DESC NULLS LAST, "
                        f"{sql_id('c.state', 'c.region')} DESC, {sql_id('c.product', 'c.unit')} DESC, "
                        f"{sql_id('c.week_start', 'c.week_end')} DESC, c.stations DESC NULLS LAST, "
                        "c.price_min DESC NULLS LAST, c.price_max DESC NULLS LAST")


def newest_line_per_key_sql(where: str, ties: str = _BY_VALUES) -> str:
    """Rows of the conformed survey meeting ``where`` reduced to the newest line per
    natural key: latest delivery, then largest price, then ``ties``."""
    return f"""
SELECT * FROM (
  SELECT c.*, d.delivered_at,
         row_number() OVER (PARTITION BY c.week_start, c.municipality_id, c.product, c.unit
                            ORDER BY {_NEWEST_FIRST}, {ties}) AS rn
  FROM ({CONFORMED_SURVEY_SQL}) c LEFT JOIN deliveries d ON c.delivery_id = d.delivery_id
  WHERE {where}
) WHERE rn = 1
"""


KEYED = "c.week_start IS NOT NULL AND c.product IS NOT NULL AND c.unit IS NOT NULL"
USABLE_ROWS = ("c.region IS NOT NULL AND c.state IS NOT NULL AND c.product IS NOT NULL "
               "AND c.unit IS NOT NULL AND c.week_start IS NOT NULL")

CURRENT_STATE_SQL = f"""
SELECT week_start, municipality_id, product, unit, region, state, stations, price_avg, price_min, price_max, delivery_id
FROM ({newest_line_per_key_sql(KEYED)})
"""

CURRENT_PRICES_SQL = f"""
SELECT week_start, municipality_id, product, unit, price_avg, delivery_id
FROM ({newest_line_per_key_sql(KEYED)})
"""

MERGED_STATE_SQL = f"""
SELECT week_start, municipality_id, product, unit, {sql_id('state', 'region')} AS state_id,
       {sql_id('product', 'unit')} AS product_id, {sql_id('week_start', 'week_end')} AS period_id,
       stations, price_avg, price_min, price_max, delivery_id
FROM ({newest_line_per_key_sql(USABLE_ROWS, _BY_KEYS_THEN_VALUES)})
"""

RESTATED_KEYS_SQL = f"""
WITH per AS (
  SELECT c.week_start, c.municipality_id, c.product, c.unit, c.delivery_id, max(c.price_avg) AS price
  FROM ({CONFORMED_SURVEY_SQL}) c WHERE {KEYED} GROUP BY ALL
),
t AS (SELECT per.*, d.delivered_at FROM per LEFT JOIN deliveries d ON per.delivery_id = d.delivery_id),
r AS (SELECT *, row_number() OVER k_asc AS first_rn, row_number() OVER k_desc AS last_rn,
             count(*) OVER (PARTITION BY week_start, municipality_id, product, unit) AS deliveries
      FROM t
      WINDOW k_asc AS (PARTITION BY week_start, municipality_id, product, unit
                       ORDER BY delivered_at ASC NULLS FIRST, delivery_id ASC NULLS FIRST, price ASC NULLS FIRST),
             k_desc AS (PARTITION BY week_start, municipality_id, product, unit
                        ORDER BY delivered_at DESC NULLS LAST, delivery_id DESC NULLS LAST, price DESC NULLS LAST))
SELECT f.week_start, f.municipality_id, f.product, f.unit, f.deliveries::BIGINT AS deliveries,
       f.price AS first_price, l.price AS last_price, (l.price - f.price)::DECIMAL(11,2) AS change
FROM r f JOIN r l ON f.first_rn = 1 AND l.last_rn = 1 AND f.week_start = l.week_start
  AND f.municipality_id = l.municipality_id AND f.product = l.product AND f.unit = l.unit
WHERE f.deliveries >= 2
"""

DELIVERY_RECONCILIATION_SQL = f"""
WITH lines AS (
  SELECT delivery_id, count(*) AS lines, min({sql_date('week_start')}) AS first_week,
         max({sql_date('week_start')}) AS last_week
  FROM fuel_survey GROUP BY delivery_id
),
distinct_lines AS (SELECT delivery_id, count(*) AS n FROM (SELECT DISTINCT * FROM fuel_survey) GROUP BY delivery_id),
late AS (
  SELECT s.delivery_id, count(*) AS late_lines FROM fuel_survey s JOIN deliveries d ON s.delivery_id = d.delivery_id
  WHERE {sql_date('s.week_end')} IS NOT NULL
    AND date_diff('day', {sql_date('s.week_end')}, CAST(timezone('UTC', d.delivered_at) AS DATE)) > 60
  GROUP BY s.delivery_id
)
SELECT d.delivery_id, d.snapshot, d.file_name,
       (regexp_full_match(d.snapshot, '[0-9]{{8}}')
        AND (regexp_matches(d.file_name, '\\.tsv$') OR regexp_full_match(d.file_name, 'part-.*\\.csv'))
        AND coalesce(l.lines, 0) > 0) AS valid,
       coalesce(l.lines, 0)::BIGINT AS lines,
       (coalesce(l.lines, 0) - coalesce(x.n, 0))::BIGINT AS repeated_lines,
       l.first_week, l.last_week, coalesce(t.late_lines, 0)::BIGINT AS late_lines
FROM deliveries d LEFT JOIN lines l ON d.delivery_id = l.delivery_id
LEFT JOIN distinct_lines x ON d.delivery_id = x.delivery_id
LEFT JOIN late t ON d.delivery_id = t.delivery_id
"""
