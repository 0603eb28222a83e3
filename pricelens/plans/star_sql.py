"""Reference SQL (DuckDB dialect) for jobs in `pricelens.plans.star`, over the same tables as views.

Each constant states what its job returns, written independently of the DataFrame code, with
integer arithmetic for every rounded value. Tests run both and compare.
"""

# Staging rows of every raw row, with the typed payload fields.
STAGING_CTE = r"""
staging AS (
  SELECT e.id AS event_id, e.batch_id, e.product_id, e.product_name, e.sale_price, e.scraped_at, e.consumed_at,
    CASE WHEN json_valid(e.raw_data) AND json_type(e.raw_data) = 'OBJECT' THEN e.raw_data END AS doc
  FROM price_events e
),
typed AS (
  SELECT *,
    COALESCE(CASE
      WHEN json_type(doc, '$.pack_quantity') IN ('BIGINT', 'UBIGINT')
        THEN TRY_CAST(json_extract(doc, '$.pack_quantity')::VARCHAR AS INTEGER)
      WHEN json_type(doc, '$.pack_quantity') = 'VARCHAR'
           AND regexp_full_match(json_extract_string(doc, '$.pack_quantity'), '[0-9]+')
        THEN TRY_CAST(json_extract_string(doc, '$.pack_quantity') AS INTEGER)
    END, 1) AS pack_quantity,
    json_extract_string(doc, '$.brand') AS brand,
    json_extract_string(doc, '$.unit') AS unit,
    json_extract_string(doc, '$.product_link') AS product_link
  FROM staging
)
"""

# The fact of a full refresh: DONE batches only, exact unit price, monthly-low flag.
FACT_CTE = "WITH " + STAGING_CTE.strip() + r""",
gated AS (
  SELECT t.* FROM typed t WHERE t.batch_id IN (SELECT batch_id FROM closed_batches WHERE status = 'DONE')
),
keyed AS (
  SELECT
    md5(CAST(event_id AS VARCHAR) || COALESCE(strftime(scraped_at, '%Y-%m-%d %H:%M:%S'), '')) AS fact_id,
    CAST(year(scraped_at) * 10000 + month(scraped_at) * 100 + day(scraped_at) AS INTEGER) AS date_key,
    CAST(hour(scraped_at) * 100 + minute(scraped_at) AS INTEGER) AS time_key,
    product_id AS product_key, sale_price, pack_quantity,
    CASE WHEN pack_quantity <> 0 AND sale_price IS NOT NULL THEN
      CAST(CAST(sign(sale_price) * sign(pack_quantity)
        * ((200 * abs(CAST(sale_price AS BIGINT)) + abs(pack_quantity)) // (2 * abs(CAST(pack_quantity AS BIGINT))))
        AS DECIMAL(15, 0)) * 0.01 AS DECIMAL(13, 2))
    END AS unit_price,
    scraped_at,
    date_trunc('month', scraped_at) AS month,
    event_id, batch_id, consumed_at
  FROM gated
),
fact AS (
  SELECT *, COALESCE(sale_price = min(sale_price) OVER (PARTITION BY product_key, month), false) AS is_lowest_in_month
  FROM keyed
)
"""

FACT_SQL = FACT_CTE + r"""
SELECT fact_id, date_key, time_key, product_key, sale_price, pack_quantity, unit_price, is_lowest_in_month,
       scraped_at
FROM fact
"""

MONTHLY_MIN_PRICE_SQL = FACT_CTE + r"""
SELECT product_key, CAST(month AS DATE) AS month, min(sale_price) AS min_sale_price, count(*) AS observations
FROM fact WHERE product_key IS NOT NULL GROUP BY product_key, month
"""

MEASURES_BY_PRODUCT_SQL = FACT_CTE + r"""
SELECT product_key, count(*) AS count,
  CAST(sum(CAST(sale_price AS BIGINT)) AS DOUBLE) / NULLIF(count(sale_price), 0) AS average_sale_price,
  min(sale_price) AS min_sale_price,
  CAST(sum(unit_price) AS DOUBLE) / NULLIF(count(unit_price), 0) AS average_unit_price,
  count(*) FILTER (WHERE is_lowest_in_month) AS deals_count
FROM fact GROUP BY product_key
"""

DQ_POSITIVE_PRICE_SQL = FACT_CTE + "SELECT fact_id, sale_price FROM fact WHERE sale_price <= 0"

PRICE_ABOVE_FLOOR_SQL = FACT_CTE + r"""
, floored AS (
  SELECT fact_id, product_key, sale_price,
    CASE WHEN product_key IS NOT NULL THEN min(sale_price) OVER (PARTITION BY product_key, month) END AS floor_price
  FROM fact
)
SELECT fact_id, product_key, sale_price, floor_price,
  CASE
    WHEN floor_price IS NULL THEN NULL
    WHEN sale_price > 0 THEN CAST(CAST(
      (2 * 10000 * (CAST(sale_price AS BIGINT) - floor_price) + sale_price) // (2 * CAST(sale_price AS BIGINT))
      AS DECIMAL(17, 0)) * 0.01 AS DECIMAL(17, 2))
    ELSE CAST(0 AS DECIMAL(17, 2))
  END AS price_above_floor_pct
FROM floored
"""

LOWEST_IN_MONTH_SQL = r"""
SELECT fact_id, product_key, sale_price, scraped_at,
  COALESCE(sale_price = min(sale_price) OVER (PARTITION BY product_key, date_trunc('month', scraped_at)), false)
    AS is_lowest_in_month
FROM fact_history
"""

DQ_LOWEST_FLAG_SQL = r"""
WITH m AS (
  SELECT product_key, date_trunc('month', scraped_at) AS month, min(sale_price) AS real_min_price
  FROM fact_history WHERE product_key IS NOT NULL GROUP BY 1, 2
)
SELECT f.fact_id, f.sale_price, m.real_min_price
FROM fact_history f JOIN m ON f.product_key = m.product_key
  AND date_trunc('month', f.scraped_at) IS NOT DISTINCT FROM m.month
WHERE f.is_lowest_in_month AND f.sale_price > m.real_min_price
"""

BATCH_GATE_SQL = r"""
SELECT * FROM price_events WHERE batch_id IN (SELECT batch_id FROM closed_batches WHERE status = 'DONE')
"""

OPEN_BATCHES_SQL = r"""
SELECT e.batch_id, count(*) AS raw_rows, max(c.status) AS status,
  min(e.scraped_at) AS first_scraped_at, max(e.scraped_at) AS last_scraped_at
FROM price_events e LEFT JOIN closed_batches c ON e.batch_id = c.batch_id
WHERE e.batch_id IS NULL OR e.batch_id NOT IN (SELECT batch_id FROM closed_batches WHERE status = 'DONE')
GROUP BY e.batch_id
"""

TABLE_STATS_SQL = FACT_CTE + r"""
SELECT 'price_events' AS table_name, count(*) AS row_count, max(scraped_at) AS max_scraped_at FROM price_events
UNION ALL SELECT 'fact', count(*), max(scraped_at) FROM fact
UNION ALL SELECT 'fact_history', count(*), max(scraped_at) FROM fact_history
"""

UNIT_PRICE_SQL = "WITH " + STAGING_CTE.strip() + r"""
SELECT event_id, sale_price, pack_quantity,
  CASE WHEN pack_quantity <> 0 AND sale_price IS NOT NULL THEN
    CAST(CAST(sign(sale_price) * sign(pack_quantity)
      * ((200 * abs(CAST(sale_price AS BIGINT)) + abs(pack_quantity)) // (2 * abs(CAST(pack_quantity AS BIGINT))))
      AS DECIMAL(15, 0)) * 0.01 AS DECIMAL(13, 2))
  END AS unit_price
FROM typed
"""


# The product dimension (latest attributes per key) and the market view over fact and dimension.
VIEW_CTE = FACT_CTE + r"""
, dim AS (
  SELECT product_id AS product_key, product_name, brand, unit, product_link FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY scraped_at DESC NULLS LAST, event_id DESC) AS rn
    FROM gated) WHERE rn = 1
),
view AS (
  SELECT f.*, d.product_name, d.brand, d.unit, d.product_link, CAST(f.scraped_at AS DATE) AS date_day,
    hour(f.scraped_at) AS hour_24, minute(f.scraped_at) AS minute_val
  FROM fact f LEFT JOIN dim d ON f.product_key = d.product_key
)
"""

MEASURES = r"""count(*) AS count,
  CAST(sum(CAST(sale_price AS BIGINT)) AS DOUBLE) / NULLIF(count(sale_price), 0) AS average_sale_price,
  min(sale_price) AS min_sale_price,
  CAST(sum(unit_price) AS DOUBLE) / NULLIF(count(unit_price), 0) AS average_unit_price,
  count(*) FILTER (WHERE is_lowest_in_month) AS deals_count"""

DIM_PRODUCT_SQL = VIEW_CTE + "SELECT * FROM dim"

MARKET_METRICS_SQL = VIEW_CTE + f"""
SELECT brand, CAST(year(date_day) AS INTEGER) AS year, CAST(month(date_day) AS INTEGER) AS month, {MEASURES}
FROM view GROUP BY 1, 2, 3
"""

BRAND_COMPARISON_SQL = VIEW_CTE + r"""
SELECT brand, CAST(sum(unit_price) AS DOUBLE) / NULLIF(count(unit_price), 0) AS average_unit_price,
  count(*) AS observations
FROM view GROUP BY brand
"""

DEALS_PER_DAY_SQL = VIEW_CTE + r"""
SELECT date_day, count(*) FILTER (WHERE is_lowest_in_month) AS deals_count, count(*) AS observations
FROM view GROUP BY date_day
"""

GOLDEN_HOUR_HEATMAP_SQL = VIEW_CTE + r"""
SELECT CAST(hour_24 AS INTEGER) AS hour, CAST(isodow(date_day) AS INTEGER) AS weekday,
  min(unit_price) AS min_unit_price, count(*) AS observations
FROM view GROUP BY 1, 2
"""

FLASH_SALE_PROFILE_SQL = VIEW_CTE + r"""
SELECT CASE WHEN hour_24 < 6 THEN 'Sáng sớm' WHEN hour_24 < 12 THEN 'Sáng' WHEN hour_24 < 18 THEN 'Chiều'
            WHEN hour_24 IS NOT NULL THEN 'Tối' END AS time_slot,
  hour_24 IN (0, 9, 12, 21) AND minute_val = 0 AS is_flash_sale_frame,
  count(*) AS count,
  CAST(sum(unit_price) AS DOUBLE) / NULLIF(count(unit_price), 0) AS average_unit_price,
  count(*) FILTER (WHERE is_lowest_in_month) AS deals_count
FROM view GROUP BY 1, 2
"""

PRICE_LEADERBOARD_SQL = VIEW_CTE + r"""
SELECT brand, min(sale_price) AS min_sale_price,
  CAST(sum(unit_price) AS DOUBLE) / NULLIF(count(unit_price), 0) AS average_unit_price,
  CAST(sum(CAST(sale_price AS BIGINT)) AS DOUBLE) / NULLIF(count(sale_price), 0) AS average_sale_price
FROM view GROUP BY brand ORDER BY average_unit_price ASC NULLS LAST, brand ASC NULLS LAST
"""

PRODUCT_LEADERBOARD_SQL = VIEW_CTE + r"""
SELECT product_name, min(sale_price) AS min_sale_price,
  CAST(sum(unit_price) AS DOUBLE) / NULLIF(count(unit_price), 0) AS average_unit_price,
  CAST(sum(CAST(sale_price AS BIGINT)) AS DOUBLE) / NULLIF(count(sale_price), 0) AS average_sale_price
FROM view GROUP BY product_name
"""

BRAND_PRICE_TREND_SQL = VIEW_CTE + r"""
SELECT date_day, brand, CAST(sum(unit_price) AS DOUBLE) / NULLIF(count(unit_price), 0) AS average_unit_price
FROM view GROUP BY date_day, brand
"""

PRODUCT_PRICE_HISTORY_SQL = VIEW_CTE + r"""
SELECT product_name, date_day AS day, CAST(sum(unit_price) AS DOUBLE) / NULLIF(count(unit_price), 0) AS average_unit_price,
  count(*) AS observations
FROM view GROUP BY product_name, date_day
"""

DEALS_HEATMAP_SQL = VIEW_CTE + r"""
SELECT CAST(hour_24 AS INTEGER) AS hour_24, dayname(date_day) AS day_name,
  count(*) FILTER (WHERE is_lowest_in_month) AS deals_count
FROM view GROUP BY 1, 2
"""

METRICS_BY_TIME_GRAIN_SQL = VIEW_CTE + f"""
SELECT date_day AS day, {MEASURES}
FROM view GROUP BY date_day
"""

DQ_NOT_FUTURE_SQL = FACT_CTE + r"""
SELECT fact_id, scraped_at FROM fact WHERE scraped_at > TIMESTAMP '2027-01-10 00:00:00'
"""

PRODUCT_COVERAGE_SQL = VIEW_CTE + r"""
SELECT d.product_key, d.product_name,
  count(f.fact_id) AS observations, count(f.fact_id) FILTER (WHERE f.is_lowest_in_month) AS deals_count
FROM dim d LEFT JOIN fact f ON f.product_key = d.product_key
GROUP BY d.product_key, d.product_name
"""

TIME_COVERAGE_SQL = FACT_CTE + r"""
, minutes AS (
  SELECT CAST((m // 60) * 100 + m % 60 AS INTEGER) AS time_key,
    CASE WHEN m // 60 < 6 THEN 'Sáng sớm' WHEN m // 60 < 12 THEN 'Sáng' WHEN m // 60 < 18 THEN 'Chiều' ELSE 'Tối' END
      AS time_slot
  FROM range(0, 1440) t(m)
)
SELECT t.time_key, t.time_slot, count(f.fact_id) AS observations,
  count(f.fact_id) FILTER (WHERE f.is_lowest_in_month) AS deals_count
FROM minutes t LEFT JOIN fact f ON f.time_key = t.time_key
GROUP BY t.time_key, t.time_slot
"""


PCT_EXPR = r"""CASE
    WHEN {floor} IS NULL THEN NULL
    WHEN {price} > 0 THEN CAST(CAST(
      (2 * 10000 * (CAST({price} AS BIGINT) - {floor}) + {price}) // (2 * CAST({price} AS BIGINT))
      AS DECIMAL(17, 0)) * 0.01 AS DECIMAL(17, 2))
    ELSE CAST(0 AS DECIMAL(17, 2))
  END"""

PRODUCT_FLOOR_SQL = FACT_CTE + r"""
, floors AS (SELECT product_key, min(sale_price) AS floor_price FROM fact WHERE product_key IS NOT NULL GROUP BY 1)
SELECT f.fact_id, f.product_key, f.sale_price, fl.floor_price,
""" + PCT_EXPR.format(price="f.sale_price", floor="fl.floor_price") + r""" AS price_above_floor_pct
FROM fact f LEFT JOIN floors fl ON f.product_key = fl.product_key
"""

PRICE_ABOVE_FLOOR_LITERAL_SQL = FACT_CTE + r"""
, floors AS (SELECT product_key, min(sale_price) AS floor_price FROM fact WHERE product_key IS NOT NULL GROUP BY 1)
SELECT f.fact_id, f.product_key, f.sale_price, fl.floor_price,
  CASE WHEN fl.floor_price IS NULL THEN NULL
       WHEN f.sale_price > 0 THEN CAST(((CAST(f.sale_price AS BIGINT) - fl.floor_price) // f.sale_price) * 100 AS DECIMAL(17, 2))
       ELSE CAST(0 AS DECIMAL(17, 2)) END AS price_above_floor_pct
FROM fact f LEFT JOIN floors fl ON f.product_key = fl.product_key
"""

STAGING_PRICES_SQL = "WITH " + STAGING_CTE.strip() + r"""
SELECT event_id, product_id, product_name, brand, unit, pack_quantity, product_link, sale_price, scraped_at, consumed_at
FROM typed
"""

FACT_KEYS_SQL = "WITH " + STAGING_CTE.strip() + r"""
SELECT event_id,
  md5(CAST(event_id AS VARCHAR) || COALESCE(strftime(scraped_at, '%Y-%m-%d %H:%M:%S'), '')) AS fact_id,
  CAST(year(scraped_at) * 10000 + month(scraped_at) * 100 + day(scraped_at) AS INTEGER) AS date_key,
  CAST(hour(scraped_at) * 100 + minute(scraped_at) AS INTEGER) AS time_key,
  product_id AS product_key
FROM typed
"""

DIM_PRODUCT_VERSIONS_SQL = FACT_CTE + r"""
SELECT DISTINCT product_id AS product_key, product_name, brand, unit, product_link FROM gated
"""

SLOT_EXPR = r"""CASE WHEN {h} < 6 THEN 'Sáng sớm' WHEN {h} < 12 THEN 'Sáng' WHEN {h} < 18 THEN 'Chiều'
            WHEN {h} IS NOT NULL THEN 'Tối' END"""

DEALS_CTE = VIEW_CTE + r"""
, deals AS (
  SELECT v.fact_id, v.product_name, v.brand, v.unit, v.product_link, v.date_day,
    dayname(v.date_day) AS day_of_week, CAST(month(v.date_day) AS INTEGER) AS month,
    CAST(v.hour_24 AS INTEGER) AS hour_of_day, """ + SLOT_EXPR.format(h="v.hour_24") + r""" AS time_slot,
    v.sale_price, v.unit_price, v.is_lowest_in_month,
    """ + PCT_EXPR.format(
        price="v.sale_price",
        floor="CASE WHEN v.product_key IS NOT NULL THEN min(v.sale_price) OVER (PARTITION BY v.product_key, v.month) END",
    ) + r""" AS price_above_floor_pct,
    v.scraped_at
  FROM view v
)
"""

DAILY_DEALS_SQL = DEALS_CTE + "SELECT * FROM deals"

DEAL_LIST_SQL = DEALS_CTE + "SELECT * FROM deals WHERE is_lowest_in_month"

DASHBOARD_FILTERS_SQL = DEALS_CTE + r"""
SELECT * FROM deals
WHERE product_name IN (SELECT product_name FROM dim WHERE brand = 'Mầm Xanh' AND product_name IS NOT NULL)
  AND scraped_at >= TIMESTAMP '2026-03-01 00:00:00' AND scraped_at < TIMESTAMP '2026-06-01 00:00:00'
"""

MARKET_VIEW_SQL = VIEW_CTE + r"""
SELECT sale_price, unit_price, pack_quantity, is_lowest_in_month, scraped_at, product_name, brand, unit, product_link,
  date_day, CAST(year(date_day) AS INTEGER) AS year, CAST(month(date_day) AS INTEGER) AS month,
  dayname(date_day) AS day_name, isodow(date_day) >= 6 AS is_weekend,
  CAST(hour_24 AS INTEGER) AS hour_24, """ + SLOT_EXPR.format(h="hour_24") + r""" AS time_slot,
  hour_24 IN (0, 9, 12, 21) AND minute_val = 0 AS is_flash_sale_frame
FROM view
"""

CALENDAR_CTE = r"""
calendar AS (
  SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key, CAST(d AS DATE) AS date_day
  FROM range(DATE '2024-01-01', DATE '2027-01-01', INTERVAL 1 DAY) t(d)
),
minutes AS (SELECT CAST((m // 60) * 100 + m % 60 AS INTEGER) AS time_key FROM range(0, 1440) t(m))
"""

DATE_COVERAGE_SQL = FACT_CTE + ", " + CALENDAR_CTE.strip() + r"""
SELECT c.date_key, c.date_day, count(f.fact_id) AS observations,
  count(f.fact_id) FILTER (WHERE f.is_lowest_in_month) AS deals_count
FROM calendar c LEFT JOIN fact f ON f.date_key = c.date_key GROUP BY c.date_key, c.date_day
"""

DQ_NOT_NULL_SQL = VIEW_CTE + r"""
SELECT 'price_events' AS table_name, 'product_id' AS column_name, CAST(id AS VARCHAR) AS row_ref
FROM price_events WHERE product_id IS NULL
UNION ALL SELECT 'price_events', 'sale_price', CAST(id AS VARCHAR) FROM price_events WHERE sale_price IS NULL
UNION ALL SELECT 'dim_product', 'product_key', NULL FROM dim WHERE product_key IS NULL
UNION ALL SELECT 'fact', 'fact_id', NULL FROM fact WHERE fact_id IS NULL
"""

DQ_UNIQUE_SQL = FACT_CTE + r"""
, versions AS (SELECT DISTINCT product_id AS product_key, product_name, brand, unit, product_link FROM gated)
SELECT 'dim_product_versions' AS table_name, product_key AS key_value, count(*) AS n
FROM versions WHERE product_key IS NOT NULL GROUP BY product_key HAVING count(*) > 1
UNION ALL SELECT 'fact', fact_id, count(*) FROM fact WHERE fact_id IS NOT NULL GROUP BY fact_id HAVING count(*) > 1
UNION ALL SELECT 'fact_history', fact_id, count(*) FROM fact_history WHERE fact_id IS NOT NULL GROUP BY fact_id
  HAVING count(*) > 1
"""

DQ_RELATIONSHIPS_SQL = VIEW_CTE + ", " + CALENDAR_CTE.strip() + r"""
SELECT fact_id, 'product_key' AS column_name, product_key AS key_value FROM fact
WHERE product_key IS NOT NULL AND product_key NOT IN (SELECT product_key FROM dim WHERE product_key IS NOT NULL)
UNION ALL SELECT fact_id, 'date_key', CAST(date_key AS VARCHAR) FROM fact
WHERE date_key IS NOT NULL AND date_key NOT IN (SELECT date_key FROM calendar)
UNION ALL SELECT fact_id, 'time_key', CAST(time_key AS VARCHAR) FROM fact
WHERE time_key IS NOT NULL AND time_key NOT IN (SELECT time_key FROM minutes)
"""

REPLAYED_MESSAGES_SQL = r"""
SELECT min(id) AS first_id, max(id) AS last_id, count(*) AS copies, arg_min(batch_id, id) AS batch_id,
  arg_min(product_id, id) AS product_id, arg_min(scraped_at, id) AS scraped_at,
  min(consumed_at) AS first_consumed_at, max(consumed_at) AS last_consumed_at
FROM price_events WHERE raw_data IS NOT NULL GROUP BY raw_data HAVING count(*) >= 2
"""

BATCH_LOOKUP_SQL = r"""
SELECT e.id, e.batch_id, e.product_id, e.sale_price, e.scraped_at, c.status, c.completed_at
FROM price_events e LEFT JOIN closed_batches c ON e.batch_id = c.batch_id
WHERE e.batch_id = (SELECT batch_id FROM price_events ORDER BY id LIMIT 1)
"""


DQ_TEST_RUN_SQL = VIEW_CTE + ", " + CALENDAR_CTE.strip() + r"""
, rel AS (
  SELECT 'product_key' AS c FROM fact WHERE product_key IS NOT NULL
    AND product_key NOT IN (SELECT product_key FROM dim WHERE product_key IS NOT NULL)
  UNION ALL SELECT 'date_key' FROM fact WHERE date_key IS NOT NULL AND date_key NOT IN (SELECT date_key FROM calendar)
  UNION ALL SELECT 'time_key' FROM fact WHERE time_key IS NOT NULL AND time_key NOT IN (SELECT time_key FROM minutes)
),
mins AS (SELECT product_key, month, min(sale_price) AS m FROM fact WHERE product_key IS NOT NULL GROUP BY 1, 2),
counts AS (
  SELECT 'not_null_raw_product_id' AS test_name, (SELECT count(*) FROM price_events WHERE product_id IS NULL) AS failures
  UNION ALL SELECT 'not_null_raw_sale_price', (SELECT count(*) FROM price_events WHERE sale_price IS NULL)
  UNION ALL SELECT 'not_null_dim_product_key', (SELECT count(*) FROM dim WHERE product_key IS NULL)
  UNION ALL SELECT 'not_null_fact_id', (SELECT count(*) FROM fact WHERE fact_id IS NULL)
  UNION ALL SELECT 'not_null_date_key', 0
  UNION ALL SELECT 'not_null_time_key', 0
  UNION ALL SELECT 'unique_product_key', (SELECT count(*) FROM (SELECT product_key FROM dim WHERE product_key IS NOT NULL
                                          GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'unique_fact_id', (SELECT count(*) FROM (SELECT fact_id FROM fact WHERE fact_id IS NOT NULL
                                      GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'unique_date_key', 0
  UNION ALL SELECT 'unique_time_key', 0
  UNION ALL SELECT 'relationships_product_key', (SELECT count(*) FROM rel WHERE c = 'product_key')
  UNION ALL SELECT 'relationships_date_key', (SELECT count(*) FROM rel WHERE c = 'date_key')
  UNION ALL SELECT 'relationships_time_key', (SELECT count(*) FROM rel WHERE c = 'time_key')
  UNION ALL SELECT 'positive_price', (SELECT count(*) FROM fact WHERE sale_price <= 0)
  UNION ALL SELECT 'not_future', (SELECT count(*) FROM fact WHERE scraped_at > TIMESTAMP '2027-01-10 00:00:00')
  UNION ALL SELECT 'lowest_flag', (SELECT count(*) FROM fact f JOIN mins ON f.product_key = mins.product_key
                                   AND f.month IS NOT DISTINCT FROM mins.month
                                   WHERE f.is_lowest_in_month AND f.sale_price > mins.m)
)
SELECT test_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM counts
"""


DIM_DATE_SQL = FACT_CTE + r"""
, span AS (
  SELECT least(DATE '2024-01-01', COALESCE(min(CAST(scraped_at AS DATE)), DATE '2024-01-01')) AS lo,
         greatest(DATE '2026-12-31', COALESCE(max(CAST(scraped_at AS DATE)), DATE '2026-12-31')) AS hi
  FROM fact
),
days AS (SELECT CAST(unnest(range(lo, hi + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS d FROM span)
SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key, d AS date_day,
  CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
  dayname(d) AS day_name, isodow(d) >= 6 AS is_weekend
FROM days
"""
