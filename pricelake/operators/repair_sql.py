"""DuckDB statements of what the jobs over repaired survey lines return.

Views are named after the delivered tables.  ``REPAIRED`` opens a statement
with the repaired rows as ``repaired``.
"""

from __future__ import annotations

from pricelake.operators.conform_sql import sql_date, sql_decimal, sql_integer_part

MEASURES = ["price_avg", "price_stddev", "price_min", "price_max", "price_cv", "margin_avg"]


def sql_folded(c: str) -> str:
    """Capitals without accents and outer spaces."""
    return f"replace(upper(trim(strip_accents({c}), ' \t\n\r')), '³', '3')"


def sql_pointed(c: str) -> str:
    return f"replace({c}, ',', '.')"


DAY_FIRST = r"regexp_extract(week_start, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}', 0)"

REPAIRED = f"""
WITH products(product, unit) AS (VALUES
  ('ETANOL HIDRATADO', 'R$/l'), ('GASOLINA COMUM', 'R$/l'), ('GLP', 'R$/13Kg'), ('GNV', 'R$/m3'),
  ('OLEO DIESEL', 'R$/l'), ('OLEO DIESEL S10', 'R$/l')),
read AS (
  SELECT coalesce({sql_date('week_start')}, try_strptime(nullif({DAY_FIRST}, ''), '%d/%m/%Y')::DATE) AS week_start,
         {sql_folded('state')} AS state_name, {sql_folded('product')} AS product_name, {sql_folded('unit')} AS unit_name,
         {sql_integer_part(sql_pointed('stations'))} AS stations,
         {', '.join(f'{sql_decimal(sql_pointed(m))} AS {m}' for m in MEASURES)},
         municipality, municipality_id, delivery_id, landed_at
  FROM fuel_survey),
repaired AS (
  SELECT week_start, week_start + 6 AS week_end, s.region, s.state, p.product, p.unit, stations, {', '.join(MEASURES)},
         municipality, municipality_id, delivery_id, landed_at
  FROM read r JOIN (SELECT DISTINCT state, region FROM state_codes) s ON {sql_folded('s.state')} = r.state_name
  JOIN products p ON p.product = r.product_name AND upper(p.unit) = r.unit_name
  WHERE week_start IS NOT NULL AND price_avg >= 0)
"""

REPAIRED_SURVEY_SQL = f"{REPAIRED} SELECT * FROM repaired"

QUOTED_LINES_SQL = f"""{REPAIRED},
last AS (
  SELECT *, quoted_on - dayofweek(quoted_on)::INTEGER AS week_start FROM station_quotes
  WHERE product IS NOT NULL AND price IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY station_id, municipality_id, product, quoted_on - dayofweek(quoted_on)::INTEGER
                             ORDER BY quoted_on DESC, quote_id DESC, price DESC, purchase_price DESC NULLS LAST) = 1),
delivered AS (
  SELECT week_start, municipality_id, product, price_avg AS delivered_avg FROM repaired
  QUALIFY row_number() OVER (PARTITION BY week_start, municipality_id, product
                             ORDER BY landed_at DESC, delivery_id DESC, price_avg DESC) = 1)
SELECT l.week_start, l.municipality_id, l.product, count(*) AS stations, avg(price) AS price_avg, median(price) AS median_price,
       stddev_samp(price) AS price_stddev, min(price) AS price_min, max(price) AS price_max,
       stddev_samp(price) / nullif(avg(price), 0) AS price_cv, avg(price - purchase_price) AS margin_avg,
       any_value(delivered_avg) AS delivered_avg
FROM last l LEFT JOIN delivered d USING (week_start, municipality_id, product)
GROUP BY ALL
"""

MONTHLY = """
monthly AS (
  SELECT product, unit, date_trunc('month', week_start)::DATE AS month, avg(price_avg::DOUBLE) AS mean_price
  FROM repaired GROUP BY ALL)
"""

REAL_PRICES_SQL = f"""{REPAIRED}, {MONTHLY},
base AS (SELECT arg_max(consumer_price_index, month) AS level FROM economic_indicators WHERE consumer_price_index > 0),
real AS (
  SELECT m.*, mean_price * base.level / i.consumer_price_index AS real_price
  FROM monthly m CROSS JOIN base LEFT JOIN economic_indicators i ON i.month = m.month AND i.consumer_price_index > 0)
SELECT r.product, r.month, r.unit, r.mean_price, r.real_price, r.real_price / nullif(e.real_price, 0) - 1 AS real_change
FROM real r LEFT JOIN real e ON e.product = r.product AND e.month = r.month - INTERVAL 12 MONTH
"""

ECONOMIC_CORRELATION_SQL = f"""{REPAIRED}, {MONTHLY},
prices AS (
  SELECT a.product, a.month, a.mean_price / nullif(b.mean_price, 0) - 1 AS y
  FROM monthly a JOIN monthly b ON b.product = a.product AND b.month = a.month - INTERVAL 1 MONTH),
series AS (UNPIVOT (SELECT month, consumer_price_index, usd_rate, crude_oil_usd FROM economic_indicators)
           ON consumer_price_index, usd_rate, crude_oil_usd INTO NAME indicator VALUE value),
moves AS (
  SELECT a.indicator, a.month, a.value / nullif(b.value, 0) - 1 AS x
  FROM series a JOIN series b ON b.indicator = a.indicator AND b.month = a.month - INTERVAL 1 MONTH),
grid AS (
  SELECT * FROM (SELECT DISTINCT product FROM repaired), (SELECT DISTINCT indicator FROM series),
                (SELECT range::INTEGER AS lag FROM range(7)))
SELECT g.product, g.indicator, g.lag, count(x + y) AS pairs,
       CASE WHEN count(x + y) >= 3 AND min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS correlation
FROM grid g LEFT JOIN (
  SELECT p.product, m.indicator, date_diff('month', m.month, p.month) AS lag, x, y
  FROM prices p JOIN moves m ON date_diff('month', m.month, p.month) BETWEEN 0 AND 6
  WHERE x IS NOT NULL AND y IS NOT NULL) j USING (product, indicator, lag)
GROUP BY ALL
"""

PASS_THROUGH_SQL = f"""{REPAIRED},
lines AS (SELECT * FROM repaired WHERE product IN ('GASOLINA COMUM', 'OLEO DIESEL', 'OLEO DIESEL S10')),
nation AS (SELECT product, week_start, sum(price_avg)::DOUBLE / count(*) AS m FROM lines GROUP BY ALL),
states AS (SELECT product, state, week_start, sum(price_avg)::DOUBLE / count(*) AS m FROM lines GROUP BY ALL),
moved AS (SELECT a.product, a.week_start, a.m - b.m AS x FROM nation a JOIN nation b
          ON b.product = a.product AND b.week_start = a.week_start - 7),
followed AS (SELECT a.product, a.state, a.week_start, a.m - b.m AS y FROM states a JOIN states b
             ON b.product = a.product AND b.state = a.state AND b.week_start = a.week_start - 7),
fits AS (
  SELECT f.product, f.state, (f.week_start - m.week_start) // 7 AS lag, corr(y, x) AS r, regr_slope(y, x) AS slope, count(*) AS n
  FROM followed f JOIN moved m ON m.product = f.product AND f.week_start - m.week_start BETWEEN 0 AND 84
                              AND (f.week_start - m.week_start) % 7 = 0
  GROUP BY ALL HAVING count(*) >= 10 AND min(x) < max(x) AND min(y) < max(y))
SELECT s.product, s.state, lag::INTEGER AS lag_weeks, r AS correlation, slope AS pass_through, n AS pairs
FROM (SELECT DISTINCT product, state FROM lines) s LEFT JOIN (
  SELECT * FROM fits WHERE r > 0 QUALIFY row_number() OVER (PARTITION BY product, state ORDER BY r DESC, lag) = 1) USING (product, state)
"""

VALID_DELIVERIES = r"""
valid AS (
  SELECT delivery_id, delivered_at FROM deliveries
  WHERE regexp_full_match(snapshot, '[0-9]{8}') AND regexp_matches(file_name, '(\.tsv$)|(^part-.*\.csv$)'))
"""

MONTHLY_MART_SQL = f"""{REPAIRED}, {VALID_DELIVERIES},
current AS (
  SELECT r.* FROM repaired r JOIN valid USING (delivery_id)
  QUALIFY row_number() OVER (PARTITION BY week_start, municipality_id, product
                             ORDER BY delivered_at DESC, delivery_id DESC, price_avg DESC, state) = 1)
SELECT date_trunc('month', week_start)::DATE AS month, region, state, product, unit, count(*) AS records,
       avg(price_avg::DOUBLE) AS mean_price
FROM current GROUP BY ALL
"""

PRICE_VERSIONS_SQL = f"""{REPAIRED}, {VALID_DELIVERIES},
reports AS (
  SELECT week_start, municipality_id, product, delivered_at, max(price_avg) AS price_avg
  FROM repaired JOIN valid USING (delivery_id) GROUP BY ALL),
changes AS (
  SELECT * FROM reports
  QUALIFY price_avg IS DISTINCT FROM lag(price_avg) OVER (PARTITION BY week_start, municipality_id, product ORDER BY delivered_at))
SELECT week_start, municipality_id, product, row_number() OVER k::INTEGER AS version, price_avg, delivered_at AS valid_from,
       lead(delivered_at) OVER k AS valid_to
FROM changes WINDOW k AS (PARTITION BY week_start, municipality_id, product ORDER BY delivered_at)
"""
