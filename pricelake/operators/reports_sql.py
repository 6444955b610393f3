"""DuckDB statements of what the standard reports return; see ``conform_sql``."""

from __future__ import annotations

from pricelake.operators.star_sql import PRICE_VIEW_SQL

GASOLINE_ROWS_SQL = f"""
SELECT product, unit, state, region, week_start, price_avg, price_min, price_max
FROM ({PRICE_VIEW_SQL}) WHERE product = 'GASOLINA COMUM'
"""

_STATS = {"count": "count({c})::DOUBLE", "mean": "avg({c})::DOUBLE", "min": "min({c})::DOUBLE", "max": "max({c})::DOUBLE"}

GASOLINE_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{s}' AS statistic, " + ", ".join(f"{e.format(c=c)} AS {c}" for c in ("price_avg", "price_min", "price_max"))
    + f" FROM ({GASOLINE_ROWS_SQL})"
    for s, e in _STATS.items()
)

RECORDS_PER_PRODUCT_SQL = f"""
SELECT product, count(*)::BIGINT AS records FROM ({PRICE_VIEW_SQL})
GROUP BY product ORDER BY records DESC, product
"""

MEAN_PRICE_PER_PRODUCT_SQL = f"""
SELECT product, avg(price_avg)::DOUBLE AS mean_price, count(*)::BIGINT AS records
FROM ({PRICE_VIEW_SQL}) GROUP BY product ORDER BY mean_price DESC NULLS LAST, product
"""

DEAREST_GASOLINE_STATES_SQL = f"""
SELECT row_number() OVER (ORDER BY mean_price DESC NULLS LAST, state)::INTEGER AS rank, state, mean_price
FROM (SELECT state, avg(price_avg)::DOUBLE AS mean_price FROM ({GASOLINE_ROWS_SQL}) GROUP BY state)
ORDER BY rank LIMIT 5
"""

FIRST_VIEW_ROWS_SQL = f"""
SELECT row_number() OVER (ORDER BY week_start NULLS FIRST, state NULLS FIRST, product NULLS FIRST,
         unit NULLS FIRST, price_avg NULLS FIRST, price_min NULLS FIRST, price_max NULLS FIRST,
         stations NULLS FIRST, price_stddev NULLS FIRST, price_cv NULLS FIRST, margin_avg NULLS FIRST,
         week_end NULLS FIRST, region NULLS FIRST)::INTEGER AS rank,
       week_start, state, product, unit, price_avg, price_min, price_max, stations
FROM ({PRICE_VIEW_SQL})
ORDER BY rank LIMIT 5
"""
