"""Reference SQL (DuckDB dialect) for jobs in `pricelens.plans.feed` and the stream reports.

Whitespace in the pack-size rules is Unicode whitespace; DuckDB's whitespace class is ASCII-only, so
the classes add the separator category and the two control characters Java counts as whitespace.
"""

from pricelens.plans.star_sql import FACT_CTE

WS = r"[\s\p{Z}\x{0B}\x{85}]*"

PACK_QUANTITY_SQL = r"""
SELECT product_name, COALESCE(
  TRY_CAST(NULLIF(regexp_extract(lower(product_name), 'x""" + WS + r"""([0-9]+)', 1), '') AS INTEGER),
  TRY_CAST(NULLIF(regexp_extract(lower(product_name), '(?:combo|set|mua|lốc|thùng)""" + WS + r"""([0-9]+)', 1), '') AS INTEGER),
  TRY_CAST(NULLIF(regexp_extract(lower(product_name), '([0-9]+)""" + WS + r"""(?:gói|hộp|bịch|chai|lon|cuộn)', 1), '') AS INTEGER),
  1) AS pack_quantity
FROM (SELECT DISTINCT product_name FROM price_events)
"""

# Every topic record with its kind and reason, and the typed DATA fields.
ROUTE_CTE = r"""
WITH rec AS (
  SELECT "partition", "offset", value, "timestamp",
    CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS is_obj
  FROM price_feed
),
f AS (
  SELECT *,
    CASE WHEN is_obj THEN CASE WHEN json_type(value, '$.type') = 'VARCHAR' THEN json_extract_string(value, '$.type') END
    END AS t,
    CASE WHEN is_obj THEN json_type(value, '$.sale_price') END AS price_type,
    CASE WHEN is_obj THEN json_extract_string(value, '$.sale_price') END AS price_text,
    CASE WHEN is_obj THEN json_type(value, '$.scraped_at') END AS ts_type,
    CASE WHEN is_obj THEN json_extract_string(value, '$.scraped_at') END AS ts_text
  FROM rec
),
g AS (
  SELECT *,
    CASE
      WHEN price_type IN ('BIGINT', 'UBIGINT') OR (price_type = 'VARCHAR' AND regexp_full_match(price_text, '-?[0-9]+'))
        THEN CASE WHEN TRY_CAST(price_text AS HUGEINT) BETWEEN -2147483648 AND 2147483647
                  THEN CAST(price_text AS INTEGER) END
    END AS price
  FROM f
),
routed AS (
  SELECT *,
    CASE
      WHEN NOT is_obj THEN 'malformed'
      WHEN t IS NULL OR t NOT IN ('DATA', 'EOF') THEN 'unknown_type'
      WHEN t = 'DATA' AND (json_type(value, '$.batch_id') IS NULL OR json_type(value, '$.product_id') IS NULL
           OR json_type(value, '$.product_name') IS NULL OR json_type(value, '$.sale_price') IS NULL
           OR json_type(value, '$.scraped_at') IS NULL) THEN 'missing_key'
      WHEN t = 'EOF' AND COALESCE(json_type(value, '$.batch_id'), '') <> 'VARCHAR' THEN 'missing_key'
      WHEN t = 'DATA' AND NOT (
             (price_type = 'NULL' OR price IS NOT NULL)
             AND (ts_type = 'NULL' OR (ts_type = 'VARCHAR'
                  AND regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                  AND try_strptime(ts_text, '%Y-%m-%d %H:%M:%S') IS NOT NULL))) THEN 'bad_value'
    END AS reason
  FROM g
),
msgs AS (
  SELECT "partition", "offset", value, "timestamp", reason,
    CASE WHEN reason IS NULL THEN t ELSE 'REJECTED' END AS kind,
    CASE WHEN reason IS NULL THEN json_extract_string(value, '$.batch_id') END AS batch_id,
    CASE WHEN is_obj THEN json_extract_string(value, '$.product_id') END AS product_id,
    CASE WHEN is_obj THEN json_extract_string(value, '$.product_name') END AS product_name,
    price AS sale_price, ts_text,
    CASE WHEN is_obj THEN json_extract_string(value, '$.brand') END AS brand,
    CASE WHEN is_obj THEN json_extract_string(value, '$.product_link') END AS product_link
  FROM routed
)
"""

MESSAGE_ROUTE_SQL = ROUTE_CTE + """SELECT "partition", "offset", kind, reason, batch_id FROM msgs"""

DEAL_ALERTS_SQL = ROUTE_CTE + r"""
SELECT "partition", "offset", batch_id, product_id, product_name, sale_price,
  '🚨 DEAL HOT: ' || COALESCE(product_name, '') || chr(10) ||
  '🔖 Brand: ' || COALESCE(brand, 'No Brand') || chr(10) ||
  '💰 Giá: ' || format('{:,}', sale_price) || 'đ' || chr(10) ||
  '🔗 Link: ' || COALESCE(product_link, 'No Link') || chr(10) ||
  '⏰ Lúc: ' || COALESCE(ts_text, '') AS alert_text
FROM msgs WHERE kind = 'DATA' AND sale_price IS NOT NULL AND sale_price < 300000
"""

BATCH_BARRIER_SQL = ROUTE_CTE + r"""
, eof AS (SELECT batch_id, arg_max("partition", "offset") AS p, max("offset") AS closed_at_offset
          FROM msgs WHERE kind = 'EOF' GROUP BY batch_id)
SELECT e.batch_id, e.closed_at_offset,
  count(d."offset") FILTER (WHERE d."partition" = e.p AND d."offset" < e.closed_at_offset) AS data_before_close,
  count(d."offset") FILTER (WHERE d."partition" = e.p AND d."offset" > e.closed_at_offset) AS data_after_close
FROM eof e LEFT JOIN (SELECT * FROM msgs WHERE kind = 'DATA') d ON d.batch_id = e.batch_id
GROUP BY e.batch_id, e.closed_at_offset
"""

# Each accepted price that is strictly below all earlier ones of its product and month.
NEW_LOWS_SQL = ROUTE_CTE + r"""
, priced AS (
  SELECT "partition" * 281474976710656 + "offset" + 1 AS id, batch_id, product_id, product_name, sale_price,
    strptime(ts_text, '%Y-%m-%d %H:%M:%S') AS scraped_at
  FROM msgs WHERE kind = 'DATA' AND product_id IS NOT NULL AND ts_text IS NOT NULL AND sale_price > 0
), lows AS (
  SELECT *, min(sale_price) OVER (PARTITION BY product_id, date_trunc('month', scraped_at) ORDER BY scraped_at, id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_low
  FROM priced
)
SELECT id, batch_id, product_id, product_name, sale_price, previous_low, scraped_at FROM lows WHERE sale_price < previous_low
"""

# Batches without an EOF within 300 seconds of their first message, once the feed has gone past that time.
STALLED_BATCHES_SQL = ROUTE_CTE + r"""
, firsts AS (
  SELECT batch_id, min("timestamp") AS first_message_at, min("timestamp") + INTERVAL 300 SECONDS AS deadline
  FROM msgs WHERE kind IN ('DATA', 'EOF') AND batch_id IS NOT NULL GROUP BY batch_id
)
SELECT batch_id, first_message_at, count(*) FILTER (kind = 'DATA' AND "timestamp" <= deadline) AS data_messages
FROM msgs JOIN firsts USING (batch_id) GROUP BY batch_id, first_message_at, deadline
HAVING count(*) FILTER (kind = 'EOF' AND "timestamp" <= deadline) = 0 AND deadline < (SELECT max("timestamp") FROM msgs)
"""

STREAM_FANOUT_SQL = ROUTE_CTE + r"""
SELECT 'raw' AS sink, "partition", "offset" FROM msgs WHERE kind = 'DATA'
UNION ALL
SELECT 'alerts', "partition", "offset" FROM msgs WHERE kind = 'DATA' AND sale_price IS NOT NULL AND sale_price < 300000
"""

DQ_BATCH_RECONCILE_SQL = ROUTE_CTE + r"""
, closed AS (SELECT DISTINCT batch_id FROM msgs WHERE kind = 'EOF'),
per_batch AS (
  SELECT batch_id,
    count(*) FILTER (WHERE kind = 'DATA') AS messages,
    count(*) FILTER (WHERE kind = 'DATA') AS raw_rows,
    count(*) FILTER (WHERE kind = 'DATA' AND batch_id IN (SELECT batch_id FROM closed)) AS fact_rows,
    CASE WHEN bool_or(kind = 'EOF') THEN 'DONE' END AS status
  FROM msgs WHERE kind IN ('DATA', 'EOF') GROUP BY batch_id
)
SELECT batch_id, messages, raw_rows, fact_rows, status FROM per_batch
WHERE messages <> raw_rows OR raw_rows <> fact_rows OR status IS DISTINCT FROM 'DONE'
"""

# Usable responses (identical landed copies once) and their items in response order.
ITEMS_CTE = r"""
WITH r AS (SELECT DISTINCT * FROM search_responses),
ok AS (
  SELECT * FROM r
  WHERE status_code = 200 AND json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.data') = 'ARRAY'
),
items AS (
  SELECT batch_id, platform, keyword, fetched_at,
    CAST(generate_subscripts(json_extract(body, '$.data[*]'), 1) AS INTEGER) AS item_pos,
    unnest(json_extract(body, '$.data[*]')) AS item
  FROM ok
),
typed AS (
  SELECT *, json_type(item) AS it, json_type(item, '$.name') AS nt, json_type(item, '$.price') AS pt,
    json_extract_string(item, '$.price') AS ptext
  FROM items
),
offers AS (
  SELECT batch_id, platform, keyword, fetched_at, item_pos,
    COALESCE(json_extract_string(item, '$.id'), '') AS product_id,
    COALESCE(json_extract_string(item, '$.name'), '') AS product_name,
    COALESCE(json_extract_string(item, '$.brand_name'), 'No Brand') AS brand,
    'Cái' AS unit,
    CASE WHEN pt IS NULL THEN 0
         WHEN pt IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(ptext AS INTEGER)
         WHEN pt = 'DOUBLE' THEN TRY_CAST(trunc(CAST(ptext AS DOUBLE)) AS INTEGER)
         WHEN pt = 'VARCHAR' AND regexp_full_match(ptext, '[0-9]+') THEN TRY_CAST(ptext AS INTEGER)
    END AS sale_price,
    CASE platform WHEN 'shop_a' THEN 'https://shop.example/' WHEN 'market_b' THEN 'https://market-b.example/' END
      || COALESCE(json_extract_string(item, '$.url_path'), '') AS product_link
  FROM typed
  WHERE it = 'OBJECT' AND (nt IS NULL OR nt = 'VARCHAR')
)
"""

PACK_EXPR = r"""COALESCE(
  TRY_CAST(NULLIF(regexp_extract(lower(product_name), 'x""" + WS + r"""([0-9]+)', 1), '') AS INTEGER),
  TRY_CAST(NULLIF(regexp_extract(lower(product_name), '(?:combo|set|mua|lốc|thùng)""" + WS + r"""([0-9]+)', 1), '') AS INTEGER),
  TRY_CAST(NULLIF(regexp_extract(lower(product_name), '([0-9]+)""" + WS + r"""(?:gói|hộp|bịch|chai|lon|cuộn)', 1), '') AS INTEGER),
  1)"""

OFFERS_NORMALIZE_SQL = ITEMS_CTE + r"""
SELECT batch_id, platform, keyword, fetched_at, item_pos, product_id, product_name, brand, unit,
  """ + PACK_EXPR + r""" AS pack_quantity, sale_price, product_link
FROM offers WHERE sale_price IS NOT NULL
"""

OFFERS_PER_KEYWORD_SQL = OFFERS_NORMALIZE_SQL + " AND item_pos <= 5"

OFFERS_UNION_SQL = "SELECT batch_id, platform, product_id, product_name, brand, unit, pack_quantity, sale_price, " \
    "product_link FROM (" + OFFERS_PER_KEYWORD_SQL + ")"

PLATFORM_COMPARISON_SQL = r"""
SELECT platform, count(*) AS offers,
  min(CASE WHEN pack_quantity <> 0 THEN
    CAST(CAST(sign(sale_price) * sign(pack_quantity)
      * ((200 * abs(CAST(sale_price AS BIGINT)) + abs(pack_quantity)) // (2 * abs(CAST(pack_quantity AS BIGINT))))
      AS DECIMAL(15, 0)) * 0.01 AS DECIMAL(13, 2)) END) AS min_unit_price
FROM (""" + OFFERS_UNION_SQL + ") GROUP BY platform"


QUARANTINE_MESSAGES_SQL = ROUTE_CTE + """SELECT "partition", "offset", value, reason, "timestamp" FROM msgs
WHERE kind = 'REJECTED'"""

SCRAPE_PUBLISH_SQL = r"""
WITH data AS (""" + OFFERS_PER_KEYWORD_SQL + r"""),
batches AS (SELECT batch_id, max(fetched_at) AS closed_at FROM (SELECT DISTINCT * FROM search_responses) GROUP BY batch_id)
SELECT 'DATA' AS type, batch_id, product_id, product_name, brand, unit, pack_quantity, sale_price, product_link,
  strftime(fetched_at, '%Y-%m-%d %H:%M:%S') AS scraped_at, CAST(NULL AS VARCHAR) AS timestamp
FROM data
UNION ALL
SELECT 'EOF', batch_id, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, strftime(closed_at, '%Y-%m-%d %H:%M:%S')
FROM batches
"""


def _stream_fact_sql() -> str:
    sources = r"""
, price_events AS (
  SELECT CAST("partition" AS BIGINT) * 281474976710656 + "offset" + 1 AS id, batch_id, value AS raw_data,
    product_id, product_name, sale_price, CAST(strptime(ts_text, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS scraped_at,
    CAST(NULL AS TIMESTAMP) AS consumed_at
  FROM msgs WHERE kind = 'DATA'
),
closed_batches AS (SELECT DISTINCT batch_id, 'DONE' AS status FROM msgs WHERE kind = 'EOF'),
"""
    return ROUTE_CTE + sources + FACT_CTE[len("WITH "):] + r"""
SELECT fact_id, date_key, time_key, product_key, sale_price, pack_quantity, unit_price, is_lowest_in_month,
       scraped_at
FROM fact
"""


STREAM_TO_STAR_SQL = _stream_fact_sql()
