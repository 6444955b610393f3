"""DuckDB statements of what the price analytics return; see ``conform_sql``."""

from __future__ import annotations

from pricelake.operators.conform_sql import CONFORMED_SURVEY_SQL
from pricelake.operators.star_sql import PRICE_VIEW_SQL

V = f"({PRICE_VIEW_SQL})"
P = f"(SELECT * FROM {V} WHERE price_avg IS NOT NULL)"

EXTREME_PRICES_SQL = f"""
WITH v AS {V},
g AS (SELECT DISTINCT product, unit, region, year FROM v),
lo AS (SELECT product, unit, region, year, price_min, state, week_start,
              row_number() OVER (PARTITION BY product, unit, region, year ORDER BY price_min, week_start, state) AS rn
       FROM v WHERE price_min IS NOT NULL),
hi AS (SELECT product, unit, region, year, price_max, state, week_start,
              row_number() OVER (PARTITION BY product, unit, region, year ORDER BY price_max DESC, week_start, state) AS rn
       FROM v WHERE price_max IS NOT NULL)
SELECT g.product, g.unit, g.region, g.year,
       lo.price_min AS min_price, lo.state AS min_state, lo.week_start AS min_week,
       hi.price_max AS max_price, hi.state AS max_state, hi.week_start AS max_week
FROM g
LEFT JOIN lo ON lo.rn = 1 AND lo.product = g.product AND lo.unit = g.unit AND lo.region = g.region AND lo.year = g.year
LEFT JOIN hi ON hi.rn = 1 AND hi.product = g.product AND hi.unit = g.unit AND hi.region = g.region AND hi.year = g.year
"""

MONTHLY_MEANS_SQL = f"""
SELECT product, unit, date_trunc('month', week_start)::DATE AS period, avg(price_avg)::DOUBLE AS mean_price
FROM {P} GROUP BY ALL
"""

MONTHLY_CHANGE_SQL = f"""
SELECT product, unit, period, mean_price, prev_mean, mean_price - prev_mean AS abs_change,
       CASE WHEN prev_mean IS NULL OR prev_mean = 0 THEN NULL ELSE (mean_price - prev_mean) / prev_mean END AS pct_change
FROM (SELECT *, lag(mean_price) OVER (PARTITION BY product, unit ORDER BY period) AS prev_mean
      FROM ({MONTHLY_MEANS_SQL}))
"""

STATE_REGION_NATIONAL_SQL = f"""
WITH s AS (SELECT product, unit, region, state, sum(price_avg) AS c, count(*) AS n FROM {P} GROUP BY ALL),
m AS (SELECT product, unit, region, state, (c / n)::DOUBLE AS state_mean,
             (sum(c) OVER (PARTITION BY product, unit, region) / sum(n) OVER (PARTITION BY product, unit, region))::DOUBLE AS region_mean,
             (sum(c) OVER (PARTITION BY product, unit) / sum(n) OVER (PARTITION BY product, unit))::DOUBLE AS national_mean
      FROM s)
SELECT *, state_mean - region_mean AS gap_region, state_mean - national_mean AS gap_national FROM m
"""

VOLATILITY_SQL = f"""
SELECT product, unit, state, count(price_avg)::BIGINT AS observations, avg(price_avg)::DOUBLE AS mean_price,
       stddev_samp(price_avg::DOUBLE) AS stddev_time,
       CASE WHEN avg(price_avg) = 0 THEN NULL ELSE stddev_samp(price_avg::DOUBLE) / avg(price_avg)::DOUBLE END AS cv_time,
       avg(price_cv)::DOUBLE AS mean_reported_cv
FROM {V} GROUP BY product, unit, state
"""

CHEAPEST_PRODUCT_SQL = f"""
SELECT region, year, unit, product, mean_price FROM (
  SELECT *, row_number() OVER (PARTITION BY region, year, unit ORDER BY mean_price, product) AS rn
  FROM (SELECT region, year, unit, product, avg(price_avg)::DOUBLE AS mean_price FROM {P} GROUP BY ALL))
WHERE rn = 1
"""

ETHANOL_GASOLINE_PARITY_SQL = f"""
WITH r AS (SELECT state, week_start, product, price_avg FROM {P}
           WHERE unit = 'R$/l' AND product IN ('ETANOL HIDRATADO', 'GASOLINA COMUM')),
g AS (SELECT state, week_start,
             sum(price_avg) FILTER (WHERE product = 'ETANOL HIDRATADO') AS sa,
             count(*) FILTER (WHERE product = 'ETANOL HIDRATADO') AS na,
             sum(price_avg) FILTER (WHERE product = 'GASOLINA COMUM') AS sb,
             count(*) FILTER (WHERE product = 'GASOLINA COMUM') AS nb
      FROM r GROUP BY state, week_start)
SELECT state, week_start, (sa / na)::DOUBLE AS mean_a, (sb / nb)::DOUBLE AS mean_b,
       CASE WHEN sb = 0 THEN NULL ELSE ((sa * nb)::DOUBLE / (sb * na)::DOUBLE) END AS ratio,
       (sa * nb <= 0.70 * sb * na) AS competitive
FROM g WHERE na > 0 AND nb > 0
"""

STATE_RANKING_SQL = f"""
SELECT product, unit, state, mean_price,
       rank() OVER (PARTITION BY product, unit ORDER BY mean_price DESC)::INTEGER AS rank
FROM (SELECT product, unit, state, avg(price_avg)::DOUBLE AS mean_price FROM {P} GROUP BY ALL)
"""

SEASONAL_INDEX_SQL = f"""
WITH m AS (SELECT product, unit, year, month, sum(price_avg) AS c, count(*) AS n FROM {P} GROUP BY ALL),
r AS (SELECT product, unit, year, month, (c / n)::DOUBLE AS month_mean,
             (sum(c) OVER (PARTITION BY product, unit, year) / sum(n) OVER (PARTITION BY product, unit, year))::DOUBLE AS year_mean
      FROM m)
SELECT product, unit, month, avg(month_mean / year_mean) AS seasonal_index, count(*)::BIGINT AS years
FROM r WHERE year_mean <> 0 GROUP BY product, unit, month
"""

PRODUCT_SHARE_SQL = f"""
WITH g AS (SELECT year, product, unit, count(*)::BIGINT AS records, sum(stations)::BIGINT AS stations FROM {V} GROUP BY ALL)
SELECT year, product, unit, records, records / sum(records) OVER (PARTITION BY year) AS record_share, stations,
       CASE WHEN sum(stations) OVER (PARTITION BY year) = 0 THEN NULL
            ELSE stations / sum(stations) OVER (PARTITION BY year) END AS station_share
FROM g
"""

REGIONAL_CONCENTRATION_SQL = f"""
WITH p AS {P},
s AS (SELECT product, unit, year, sum(price_avg) AS s, count(*) AS n FROM p GROUP BY ALL),
a AS (SELECT p.product, p.unit, p.year, p.region, count(*) FILTER (WHERE p.price_avg * s.n > s.s)::BIGINT AS above_lines
      FROM p JOIN s ON p.product = s.product AND p.unit = s.unit AND p.year = s.year GROUP BY ALL),
b AS (SELECT *, CASE WHEN sum(above_lines) OVER (PARTITION BY product, unit, year) = 0 THEN NULL
                     ELSE above_lines / sum(above_lines) OVER (PARTITION BY product, unit, year) END AS share FROM a)
SELECT product, unit, year, region, above_lines, share::DOUBLE AS share,
       (sum(share * share) OVER (PARTITION BY product, unit, year))::DOUBLE AS hhi
FROM b
"""


def outlier_rows_sql(z: float = 3.0) -> str:
    return f"""
WITH p AS {P},
s AS (SELECT product, unit, year, avg(price_avg)::DOUBLE AS mu, stddev_samp(price_avg::DOUBLE) AS sd FROM p GROUP BY ALL)
SELECT p.product, p.unit, p.year, p.state, p.region, p.week_start, p.price_avg,
       (p.price_avg::DOUBLE - s.mu) / s.sd AS z_score
FROM p JOIN s ON p.product = s.product AND p.unit = s.unit AND p.year = s.year
WHERE s.sd IS NOT NULL AND s.sd > 0 AND abs(p.price_avg::DOUBLE - s.mu) > {z} * s.sd
"""


OUTLIER_ROWS_SQL = outlier_rows_sql(3.0)

MONTHLY_TREND_SQL = f"""
WITH x AS (SELECT *, 12 * year(period) + month(period) - 1 AS month_index FROM ({MONTHLY_MEANS_SQL}))
SELECT product, unit, period, mean_price,
       avg(mean_price) OVER (PARTITION BY product, unit ORDER BY month_index RANGE BETWEEN 11 PRECEDING AND CURRENT ROW) AS moving_avg,
       CASE WHEN count(*) OVER w >= 2 THEN regr_slope(mean_price, month_index::DOUBLE) OVER w END AS slope,
       CASE WHEN count(*) OVER w >= 2 THEN regr_intercept(mean_price, month_index::DOUBLE) OVER w END AS intercept,
       CASE WHEN count(*) OVER w >= 2 AND var_pop(mean_price) OVER w > 0
            THEN regr_r2(mean_price, month_index::DOUBLE) OVER w END AS r2
FROM x WINDOW w AS (PARTITION BY product, unit)
"""

PRICE_CUBE_SQL = f"""
SELECT unit, product, region, year, grouping(product, region, year)::INTEGER AS grouping,
       count(*)::BIGINT AS records, avg(price_avg)::DOUBLE AS mean_price, min(price_avg) AS min_price,
       max(price_avg) AS max_price, stddev_samp(price_avg::DOUBLE) AS stddev_price
FROM {V} GROUP BY unit, CUBE (product, region, year)
"""

TIME_ROLLUP_SQL = f"""
SELECT product, unit,
       CASE WHEN grouping(year) = 1 THEN 'all' WHEN grouping(month) = 1 THEN 'year'
            WHEN grouping(week_start) = 1 THEN 'month' ELSE 'week' END AS level,
       year, month, week_start, count(*)::BIGINT AS records, avg(price_avg)::DOUBLE AS mean_price
FROM {V} GROUP BY product, unit, ROLLUP (year, month, week_start)
"""

REGION_MATRIX_SQL = f"""
SELECT product, unit,
       (avg(price_avg) FILTER (WHERE region = 'NORTE'))::DOUBLE AS norte,
       (avg(price_avg) FILTER (WHERE region = 'NORDESTE'))::DOUBLE AS nordeste,
       (avg(price_avg) FILTER (WHERE region = 'CENTRO OESTE'))::DOUBLE AS centro_oeste,
       (avg(price_avg) FILTER (WHERE region = 'SUDESTE'))::DOUBLE AS sudeste,
       (avg(price_avg) FILTER (WHERE region = 'SUL'))::DOUBLE AS sul
FROM {V} WHERE region IN ('NORTE', 'NORDESTE', 'CENTRO OESTE', 'SUDESTE', 'SUL')
GROUP BY product, unit
"""

WEEKLY_INDEX_SQL = f"""
WITH g AS (SELECT product, unit, week_start, avg(price_avg)::DOUBLE AS mean_price,
                  count(DISTINCT state)::BIGINT AS states FROM {P} GROUP BY ALL)
SELECT product, unit, week_start, mean_price, states,
       CASE WHEN f = 0 THEN NULL ELSE mean_price / f END AS "index"
FROM (SELECT *, first_value(mean_price) OVER (PARTITION BY product, unit ORDER BY week_start) AS f FROM g)
"""

GEO_ROLLUP_SQL = f"""
SELECT product, unit,
       CASE WHEN grouping(region) = 1 THEN 'national' WHEN grouping(state) = 1 THEN 'region' ELSE 'state' END AS level,
       region, state, count(*)::BIGINT AS records, avg(price_avg)::DOUBLE AS mean_price,
       sum(stations)::BIGINT AS stations
FROM {V} GROUP BY product, unit, ROLLUP (region, state)
"""

MARGIN_TREND_SQL = f"""
SELECT product, unit, state, date_trunc('month', week_start)::DATE AS period, count(*)::BIGINT AS lines,
       avg(margin_avg)::DOUBLE AS mean_margin, avg(price_avg)::DOUBLE AS mean_price,
       CASE WHEN avg(price_avg) = 0 THEN NULL ELSE (avg(margin_avg) / avg(price_avg))::DOUBLE END AS margin_ratio
FROM {V} WHERE margin_avg IS NOT NULL AND price_avg IS NOT NULL
GROUP BY product, unit, state, date_trunc('month', week_start)
"""

PRICE_DISPERSION_SQL = f"""
SELECT product, unit, state, count(price_max - price_min)::BIGINT AS observations,
       avg((price_max - price_min)::DOUBLE) AS mean_spread,
       avg(CASE WHEN price_avg > 0 THEN (price_max - price_min)::DOUBLE / price_avg::DOUBLE END) AS mean_relative_spread,
       avg(price_cv::DOUBLE) AS mean_reported_cv
FROM {V} GROUP BY product, unit, state
"""

MUNICIPALITY_COVERAGE_SQL = f"""
WITH weeks AS (
  SELECT municipality_id, product, unit, week_start, max(municipality) AS municipality, max(state) AS state
  FROM ({CONFORMED_SURVEY_SQL})
  WHERE week_start IS NOT NULL AND product IS NOT NULL AND unit IS NOT NULL
  GROUP BY municipality_id, product, unit, week_start
),
gaps AS (
  SELECT *, date_diff('day', lag(week_start) OVER (PARTITION BY municipality_id, product, unit ORDER BY week_start),
                      week_start) / 7.0 AS gap
  FROM weeks
)
SELECT municipality_id, product, unit, max(municipality) AS municipality, max(state) AS state,
       count(*)::BIGINT AS weeks, min(week_start) AS first_week, max(week_start) AS last_week,
       coalesce(max(gap), 0.0)::DOUBLE AS longest_gap_weeks
FROM gaps GROUP BY municipality_id, product, unit
"""

REGIONAL_SPREAD_SQL = f"""
WITH m AS (SELECT product, unit, date_trunc('month', week_start)::DATE AS period, region,
                  avg(price_avg)::DOUBLE AS mean_price FROM {P}
           WHERE region IN ('NORTE', 'NORDESTE', 'CENTRO OESTE', 'SUDESTE', 'SUL') GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY product, unit, period ORDER BY mean_price DESC, region) AS hi,
                row_number() OVER (PARTITION BY product, unit, period ORDER BY mean_price, region) AS lo,
                count(*) OVER (PARTITION BY product, unit, period) AS regions FROM m)
SELECT h.product, h.unit, h.period, h.regions::BIGINT AS regions, h.region AS dearest_region,
       h.mean_price AS dearest_mean, l.region AS cheapest_region, l.mean_price AS cheapest_mean,
       h.mean_price - l.mean_price AS spread
FROM r h JOIN r l ON h.hi = 1 AND l.lo = 1 AND h.product = l.product AND h.unit = l.unit AND h.period = l.period
"""
