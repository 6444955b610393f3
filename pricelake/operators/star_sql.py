"""DuckDB statements of what the star operators return; see ``conform_sql``."""

from __future__ import annotations

from pricelake.operators.conform_sql import CONFORMED_SURVEY_SQL


def sql_id(*parts: str) -> str:
    """The stable 60-bit id of a composite key: first 15 hex digits of the MD5
    of the parts encoded as <length>:<text>, NULL as '~'."""
    enc = " || ".join(
        f"(CASE WHEN {p} IS NULL THEN '~' ELSE length({p}::VARCHAR)::VARCHAR || ':' || {p}::VARCHAR END)"
        for p in parts
    )
    return f"CAST('0x' || substr(md5({enc}), 1, 15) AS BIGINT)"


USABLE = ("region IS NOT NULL AND state IS NOT NULL AND product IS NOT NULL "
          "AND unit IS NOT NULL AND week_start IS NOT NULL")

PRICE_VIEW_SQL = f"""
SELECT product, unit, state, region, week_start, week_end, week, month, year, stations,
       price_avg, price_stddev, price_min, price_max, price_cv, margin_avg
FROM ({CONFORMED_SURVEY_SQL}) WHERE {USABLE}
"""

DIM_REGION_SQL = f"""
SELECT {sql_id('region')} AS region_id, region
FROM (SELECT DISTINCT region FROM ({CONFORMED_SURVEY_SQL}))
"""

DIM_STATE_SQL = f"""
SELECT {sql_id('state', 'region')} AS state_id, state, {sql_id('region')} AS region_id
FROM (SELECT DISTINCT state, region FROM ({CONFORMED_SURVEY_SQL}) WHERE region IS NOT NULL)
"""

DIM_PRODUCT_SQL = f"""
SELECT {sql_id('product', 'unit')} AS product_id, product, unit
FROM (SELECT DISTINCT product, unit FROM ({CONFORMED_SURVEY_SQL}))
"""

DIM_PERIOD_SQL = f"""
SELECT {sql_id('week_start', 'week_end')} AS period_id, week_start, week_end,
       weekofyear(week_start)::INTEGER AS week, month(week_start)::INTEGER AS month,
       year(week_start)::INTEGER AS year
FROM (SELECT DISTINCT week_start, week_end FROM ({CONFORMED_SURVEY_SQL}))
"""

STATE_REGION_IDS_SQL = f"""
SELECT state, region, {sql_id('state', 'region')} AS id
FROM (SELECT DISTINCT state, region FROM ({CONFORMED_SURVEY_SQL}))
"""

STAR_COUNTS_SQL = f"""
WITH c AS ({CONFORMED_SURVEY_SQL})
SELECT 'input' AS table_name, count(*)::BIGINT AS records FROM c
UNION ALL SELECT 'dim_region', count(*) FROM ({DIM_REGION_SQL})
UNION ALL SELECT 'dim_state', count(*) FROM ({DIM_STATE_SQL})
UNION ALL SELECT 'dim_product', count(*) FROM ({DIM_PRODUCT_SQL})
UNION ALL SELECT 'dim_period', count(*) FROM ({DIM_PERIOD_SQL})
UNION ALL SELECT 'fact_prices', count(*) FILTER (WHERE {USABLE}) FROM c
UNION ALL SELECT 'dropped', count(*) FILTER (WHERE NOT ({USABLE})) FROM c
"""

STAR_TABLE_COUNTS_SQL = f"SELECT * FROM ({STAR_COUNTS_SQL}) WHERE table_name NOT IN ('input', 'dropped')"

FACT_DROP_REASONS_SQL = f"""
SELECT reason, count(*)::BIGINT AS lines FROM (
  SELECT CASE WHEN region IS NULL THEN 'region' WHEN state IS NULL THEN 'state'
              WHEN product IS NULL THEN 'product' WHEN unit IS NULL THEN 'unit'
              WHEN week_start IS NULL THEN 'week_start' END AS reason
  FROM ({CONFORMED_SURVEY_SQL})
) WHERE reason IS NOT NULL GROUP BY reason
"""

FACT_AGGREGATED_SQL = f"""
SELECT product, unit, state, region, week_start, week_end, year(week_start)::INTEGER AS year,
       count(*)::BIGINT AS records, avg(price_avg)::DOUBLE AS price_avg,
       avg(price_stddev)::DOUBLE AS price_stddev, avg(price_cv)::DOUBLE AS price_cv,
       min(price_min) AS price_min, max(price_max) AS price_max
FROM ({PRICE_VIEW_SQL})
GROUP BY product, unit, state, region, week_start, week_end
"""

STATE_CODES_BY_NAME_SQL = f"""
WITH s AS (SELECT DISTINCT state, region FROM ({CONFORMED_SURVEY_SQL}) WHERE region IS NOT NULL),
     sc AS (SELECT state, min(state_code) AS state_code FROM state_codes GROUP BY state),
     rc AS (SELECT region, min(region_code) AS region_code FROM state_codes GROUP BY region)
SELECT s.state, s.region, sc.state_code, rc.region_code
FROM s LEFT JOIN sc ON s.state = sc.state LEFT JOIN rc ON s.region = rc.region
"""

FACT_NARROW_KEYS_SQL = f"""
WITH c AS ({CONFORMED_SURVEY_SQL}),
     rows AS (SELECT * FROM c WHERE {USABLE}),
     states AS (SELECT DISTINCT state, region FROM c WHERE region IS NOT NULL),
     periods AS (SELECT DISTINCT week_start, week_end FROM c)
SELECT r.state, s.region, r.week_start, p.week_end, r.product, r.unit, r.price_avg
FROM rows r JOIN states s ON r.state = s.state JOIN periods p ON r.week_start = p.week_start
"""
