"""Reference SQL (DuckDB dialect) for jobs in `pricelens.plans.monitoring`, over the same tables as views."""

from pricelens.plans.feed_sql import DEAL_ALERTS_SQL, OFFERS_NORMALIZE_SQL
from pricelens.plans.star_sql import FACT_CTE, MARKET_VIEW_SQL, MEASURES, VIEW_CTE

PRICE_PERIODS_SQL = FACT_CTE + r"""
, seen AS (
  SELECT product_key, scraped_at, min(sale_price) AS sale_price FROM fact
  WHERE product_key IS NOT NULL AND scraped_at IS NOT NULL AND sale_price > 0 GROUP BY ALL
),
marked AS (
  SELECT *, lag(sale_price) OVER w AS before, row_number() OVER w AS n FROM seen WINDOW w AS (PARTITION BY product_key ORDER BY scraped_at)
),
starts AS (
  SELECT *, lead(n) OVER (PARTITION BY product_key ORDER BY n) AS next_n,
    lead(scraped_at) OVER (PARTITION BY product_key ORDER BY n) AS valid_to
  FROM marked WHERE before IS DISTINCT FROM sale_price
)
SELECT product_key, sale_price, scraped_at AS valid_from, valid_to,
  COALESCE(next_n, (SELECT count(*) + 1 FROM seen s WHERE s.product_key = starts.product_key)) - n AS observations,
  sale_price - before AS price_change
FROM starts
"""

PRICE_ANOMALIES_SQL = FACT_CTE + r"""
, usual AS (SELECT product_key, median(CAST(unit_price AS DOUBLE)) AS typical FROM fact WHERE unit_price > 0 GROUP BY 1)
SELECT fact_id, product_key, unit_price, typical AS typical_unit_price, CASE WHEN unit_price >= 2 * typical THEN 'high' ELSE 'low' END AS kind
FROM fact JOIN usual USING (product_key)
WHERE unit_price > 0 AND (unit_price >= 2 * typical OR 2 * unit_price <= typical)
"""

PLATFORM_PRICE_GAPS_SQL = "WITH n AS (" + OFFERS_NORMALIZE_SQL + r"""),
best AS (
  SELECT product_id, platform, min(sale_price / pack_quantity) AS own FROM n
  WHERE product_id <> '' AND sale_price > 0 AND pack_quantity > 0 GROUP BY 1, 2
),
pairs AS (
  SELECT a.product_id, a.platform, a.own, min(b.own) AS rival
  FROM best a JOIN best b ON a.product_id = b.product_id AND a.platform <> b.platform GROUP BY ALL
)
SELECT product_id, platform, CAST(round(own, 2) AS DECIMAL(13, 2)) AS unit_price, CAST(round(rival, 2) AS DECIMAL(13, 2)) AS rival_unit_price,
  (own - rival) / own * 100 AS rival_discount_pct, rival <= 0.8 * own AS undercut
FROM pairs
"""

SALE_REMINDERS_SQL = VIEW_CTE + r"""
, hours AS (
  SELECT product_key, product_name, CAST(hour_24 AS INTEGER) AS hour, count(*) FILTER (WHERE is_lowest_in_month) AS deals_count, count(*) AS observations
  FROM view WHERE product_key IS NOT NULL AND scraped_at IS NOT NULL GROUP BY ALL
)
SELECT * FROM hours WHERE deals_count > 0 QUALIFY row_number() OVER (PARTITION BY product_key ORDER BY deals_count DESC, hour) = 1
"""

MISSED_RUNS_SQL = r"""
WITH ids AS (SELECT batch_id FROM price_events UNION SELECT batch_id FROM closed_batches),
runs AS (
  SELECT DISTINCT try_strptime(substr(batch_id, 7, 15), '%Y%m%dT%H%M%S') AS due_at FROM ids
  WHERE regexp_full_match(batch_id, 'price_[0-9]{8}T[0-9]{6}(_.*)?', 's')
),
due AS (SELECT unnest(generate_series(min(due_at), max(due_at), INTERVAL '15 minutes')) AS due_at FROM runs WHERE minute(due_at) % 15 = 0 AND second(due_at) = 0),
missed AS (SELECT due_at, due_at - row_number() OVER (ORDER BY due_at) * INTERVAL '15 minutes' AS stretch FROM due WHERE due_at NOT IN (SELECT due_at FROM runs WHERE due_at IS NOT NULL))
SELECT min(due_at) AS first_missed_at, max(due_at) AS last_missed_at, count(*) AS runs,
  'price_' || strftime(min(due_at), '%Y%m%dT%H%M%S') AS first_batch_id, 'price_' || strftime(max(due_at), '%Y%m%dT%H%M%S') AS last_batch_id
FROM missed GROUP BY stretch
"""

ALERT_DIGEST_SQL = "WITH alerts AS (" + DEAL_ALERTS_SQL + r""")
SELECT batch_id, count(*) AS alerts, string_agg(replace(alert_text, chr(10), ' | '), chr(10) ORDER BY "partition", "offset") AS digest
FROM alerts GROUP BY batch_id
"""

_VIEW = "WITH v AS (" + MARKET_VIEW_SQL + ")"
_UNIT_MEAN = "CAST(sum(unit_price) AS DOUBLE) / NULLIF(count(unit_price), 0)"

DASHBOARD_REFRESH_SQL = _VIEW + r""", s AS (
  SELECT * FROM v WHERE scraped_at >= TIMESTAMP '2026-03-01 00:00:00' AND scraped_at < TIMESTAMP '2026-06-01 00:00:00'
    AND product_name IN (SELECT product_name FROM v WHERE brand = 'Mầm Xanh' AND product_name IS NOT NULL)
)
SELECT 'leaderboard' AS chart, product_name AS x, 'min_sale_price' AS series, CAST(min(sale_price) AS DOUBLE) AS value FROM s GROUP BY ALL
UNION ALL SELECT 'leaderboard', product_name, 'average_unit_price', """ + _UNIT_MEAN + r""" FROM s GROUP BY ALL
UNION ALL SELECT 'leaderboard', product_name, 'average_sale_price', avg(sale_price) FROM s GROUP BY ALL
UNION ALL SELECT 'price_trend', CAST(date_day AS VARCHAR), brand, """ + _UNIT_MEAN + r""" FROM s GROUP BY ALL
UNION ALL SELECT 'price_history', CAST(date_day AS VARCHAR), product_name, """ + _UNIT_MEAN + r""" FROM s GROUP BY ALL
UNION ALL SELECT 'deals', CAST(date_day AS VARCHAR), NULL, count(*) FILTER (WHERE is_lowest_in_month) FROM s GROUP BY ALL
UNION ALL SELECT 'deals_heatmap', CAST(hour_24 AS VARCHAR), day_name, count(*) FILTER (WHERE is_lowest_in_month) FROM s GROUP BY ALL
UNION ALL SELECT 'golden_hours', CAST(hour_24 AS VARCHAR), day_name, CAST(min(unit_price) AS DOUBLE) FROM s GROUP BY ALL
"""

FILTERED_METRICS_SQL = _VIEW + f""", s AS (SELECT * FROM v WHERE is_weekend AND time_slot = 'Tối')
SELECT false AS is_total, brand, {MEASURES} FROM s GROUP BY brand
UNION ALL SELECT true, NULL, {MEASURES} FROM s
"""

METRICS_BY_PERIOD_SQL = _VIEW + f""", s AS (
  SELECT 'week' AS grain, CAST(CAST(date_trunc('week', scraped_at) AS DATE) AS VARCHAR) AS bucket, * FROM v
  UNION ALL SELECT 'month', CAST(CAST(date_trunc('month', scraped_at) AS DATE) AS VARCHAR), * FROM v
  UNION ALL SELECT 'hour', CAST(hour(scraped_at) AS VARCHAR), * FROM v
  UNION ALL SELECT 'weekday', CAST(isodow(scraped_at) AS VARCHAR), * FROM v
)
SELECT grain, bucket, {MEASURES} FROM s GROUP BY 1, 2
"""

WAIT_OR_BUY_SQL = FACT_CTE + r"""
, seen AS (
  SELECT product_key, scraped_at, min(sale_price) AS price FROM fact
  WHERE product_key IS NOT NULL AND scraped_at IS NOT NULL AND sale_price > 0 GROUP BY ALL
), judged AS (
  SELECT a.product_key, a.scraped_at, any_value(a.price) AS price, min(b.price) AS later_low FROM seen a JOIN seen b
    ON a.product_key = b.product_key AND b.scraped_at > a.scraped_at AND b.scraped_at <= a.scraped_at + INTERVAL 168 HOURS
  GROUP BY ALL
)
SELECT product_key, count(*) AS judged_times, count(*) FILTER (later_low < price) AS cheaper_later,
  avg(greatest(price - later_low, 0) / price * 100) AS average_saving_pct
FROM judged GROUP BY product_key
"""

SALE_CYCLE_SQL = FACT_CTE + r"""
, rows AS (
  SELECT *, avg(sale_price) OVER (PARTITION BY product_key, month) AS usual FROM fact
  WHERE product_key IS NOT NULL AND scraped_at IS NOT NULL AND sale_price > 0
)
SELECT CAST(month AS DATE) AS month,
  CASE WHEN day(scraped_at) = month(scraped_at) THEN 'double_day' WHEN day(scraped_at) = 15 THEN 'mid_month' ELSE 'other' END AS day_kind,
  count(*) AS observations, count(*) FILTER (is_lowest_in_month) AS deals_count, avg(sale_price / usual * 100) AS price_level_pct
FROM rows GROUP BY 1, 2
"""
