"""DuckDB statements of what the lake jobs return; see ``pricelake.operators.conform_sql``."""

from __future__ import annotations

from pricelake.operators.analytics_sql import PRICE_CUBE_SQL, TIME_ROLLUP_SQL
from pricelake.operators.reports_sql import (
    DEAREST_GASOLINE_STATES_SQL,
    GASOLINE_ROWS_SQL,
    MEAN_PRICE_PER_PRODUCT_SQL,
    RECORDS_PER_PRODUCT_SQL,
)
from pricelake.operators.snapshots_sql import MERGED_STATE_SQL
from pricelake.operators.star_sql import FACT_AGGREGATED_SQL, STAR_TABLE_COUNTS_SQL

STORED_STAR_COUNTS_SQL = STAR_TABLE_COUNTS_SQL

_COLUMNS = {
    "dim_region": "region_id,region",
    "dim_state": "state_id,state,region_id",
    "dim_product": "product_id,product,unit",
    "dim_period": "period_id,week_start,week_end,week,month,year",
    "fact_prices": "fact_id,period_id,state_id,product_id,stations,price_avg,price_stddev,price_min,price_max,price_cv,margin_avg",
}

STORED_STAR_TABLES_SQL = " UNION ALL ".join(
    f"SELECT table_name, records, '{cols}' AS columns FROM ({STAR_TABLE_COUNTS_SQL}) WHERE table_name = '{t}'"
    for t, cols in _COLUMNS.items()
)

_D = "DECIMAL(20,6)"
_SUMMARY = " UNION ALL ".join(
    f"SELECT 'summary' AS report, '{stat}' AS item, '{col}' AS metric, ({expr.format(c=col)})::{_D} AS value,"
    f" NULL::INTEGER AS rank FROM ({GASOLINE_ROWS_SQL})"
    for stat, expr in (("count", "count({c})"), ("mean", "avg({c})::DOUBLE"), ("min", "min({c})"), ("max", "max({c})"))
    for col in ("price_avg", "price_min", "price_max")
)
_TOP = (f"SELECT 'top_states', state, 'mean_price', mean_price::{_D}, rank FROM ({DEAREST_GASOLINE_STATES_SQL})")
_DIST = (f"SELECT 'distribution', product, 'records', records::{_D}, "
         f"row_number() OVER (ORDER BY records DESC, product)::INTEGER FROM ({RECORDS_PER_PRODUCT_SQL})")
_ALL = (f"SELECT 'all_products', product, metric, value, rank FROM ("
        f"SELECT product, mean_price::{_D} AS mp, records::{_D} AS rc, "
        f"row_number() OVER (ORDER BY mean_price DESC NULLS LAST, product)::INTEGER AS rank "
        f"FROM ({MEAN_PRICE_PER_PRODUCT_SQL})) "
        f"CROSS JOIN LATERAL (VALUES ('mean_price', mp), ('records', rc)) t(metric, value)")

STANDARD_REPORTS_SQL = " UNION ALL ".join([_SUMMARY, _TOP, _DIST, _ALL])
GASOLINE_REPORTS_SQL = " UNION ALL ".join([_SUMMARY, _TOP, _DIST])

GOLD_PARTITION_COUNTS_SQL = f"""
SELECT 'fact_aggregated' AS mart, year, count(*)::BIGINT AS records FROM ({FACT_AGGREGATED_SQL}) GROUP BY year
UNION ALL SELECT 'price_cube', year, count(*) FROM ({PRICE_CUBE_SQL}) GROUP BY year
UNION ALL SELECT 'time_rollup', year, count(*) FROM ({TIME_ROLLUP_SQL}) GROUP BY year
"""

MERGED_CURRENT_STATE_SQL = MERGED_STATE_SQL
