"""Reference SQL (DuckDB dialect) for the merge jobs in `pricelens.plans.incremental`.

Each states the merged fact as one query over the existing fact and the candidate rows.
"""

from pricelens.plans.star_sql import DIM_PRODUCT_SQL, FACT_CTE

# Existing fact with its month; candidate rows keyed as a full refresh keys them.
BASE_CTE = FACT_CTE + r"""
, hist AS (SELECT *, date_trunc('month', scraped_at) AS month FROM fact_history),
hist_mark AS (SELECT max(scraped_at) AS mark, count(*) AS n FROM fact_history)
"""


def _merge_sql(new_rows_where: str, flag_new_only: bool = False, with_batch: bool = False) -> str:
    batch_hist = ", CAST(NULL AS VARCHAR) AS batch_id" if with_batch else ""
    batch_new = ", batch_id" if with_batch else ""
    out_batch = ", batch_id" if with_batch else ""
    cols = "fact_id, date_key, time_key, product_key, sale_price, pack_quantity, unit_price, scraped_at, month"
    if flag_new_only:
        flag = r"""CASE WHEN is_new THEN COALESCE(sale_price = min(sale_price) FILTER (WHERE is_new)
                       OVER (PARTITION BY product_key, month, is_new), false)
                     ELSE stored_flag END"""
    else:
        flag = r"""CASE WHEN month IN (SELECT month FROM touched WHERE month IS NOT NULL)
                       OR (month IS NULL AND EXISTS (SELECT 1 FROM touched WHERE month IS NULL))
                     THEN COALESCE(sale_price = min(sale_price) OVER (PARTITION BY product_key, month), false)
                     ELSE stored_flag END"""
    return BASE_CTE + f"""
, new_rows AS (
  SELECT * FROM keyed k WHERE k.fact_id NOT IN (SELECT fact_id FROM fact_history) AND ({new_rows_where})
),
touched AS (SELECT DISTINCT month FROM new_rows),
unioned AS (
  SELECT {cols}, is_lowest_in_month AS stored_flag, false AS is_new{batch_hist} FROM hist
  UNION ALL SELECT {cols}, NULL, true{batch_new} FROM new_rows
)
SELECT fact_id, date_key, time_key, product_key, sale_price, pack_quantity, unit_price,
  {flag} AS is_lowest_in_month, scraped_at{out_batch}
FROM unioned
"""


FACT_INCREMENTAL_SQL = _merge_sql("true")

FACT_INCREMENTAL_HIGH_WATER_MARK_SQL = _merge_sql(
    "(SELECT n FROM hist_mark) = 0 OR k.scraped_at > (SELECT mark FROM hist_mark)")

LOWEST_IN_MONTH_DELTA_SQL = _merge_sql("true", flag_new_only=True)

FACT_SCHEMA_APPEND_SQL = _merge_sql("true", with_batch=True)

HIGH_WATER_MARK_SQL = BASE_CTE + r"""
SELECT fact_id, scraped_at FROM fact
WHERE (SELECT n FROM hist_mark) = 0 OR scraped_at > (SELECT mark FROM hist_mark)
"""

LATE_ROWS_SQL = BASE_CTE + r"""
SELECT fact_id, event_id AS id, batch_id, scraped_at, consumed_at FROM fact
WHERE (SELECT n FROM hist_mark) > 0
  AND fact_id NOT IN (SELECT fact_id FROM fact_history)
  AND (scraped_at IS NULL OR scraped_at <= (SELECT mark FROM hist_mark))
"""

# The fact by month before a merge, after one that was stopped, and after the merge.
FACT_MERGE_RECOVERY_SQL = f"""
WITH stages AS (
  SELECT unnest(['before', 'stopped']) AS stage, scraped_at, is_lowest_in_month, sale_price FROM fact_history
  UNION ALL SELECT 'done', scraped_at, is_lowest_in_month, sale_price FROM ({FACT_INCREMENTAL_SQL})
)
SELECT stage, CAST(date_trunc('month', scraped_at) AS DATE) AS month, count(*) AS fact_rows,
  count(*) FILTER (is_lowest_in_month) AS deals_count, CAST(sum(sale_price) AS BIGINT) AS sale_price_sum
FROM stages GROUP BY ALL
"""

# The fact as it is without the batches of manual runs.
FACT_REMOVE_BATCHES_SQL = FACT_CTE + r"""
SELECT fact_id, date_key, time_key, product_key, sale_price, pack_quantity, unit_price,
  COALESCE(sale_price = min(sale_price) OVER (PARTITION BY product_key, month), false) AS is_lowest_in_month, scraped_at
FROM keyed WHERE NOT starts_with(batch_id, 'real_')
"""

# The merged fact by day, hour and brand, built anew.
METRICS_ROLLUP_SQL = f"""
WITH merged AS ({FACT_INCREMENTAL_SQL}), products AS ({DIM_PRODUCT_SQL})
SELECT CAST(scraped_at AS DATE) AS date_day, CAST(hour(scraped_at) AS INTEGER) AS hour_24, brand, count(*) AS count,
  count(sale_price) AS priced_count, CAST(sum(sale_price) AS BIGINT) AS sale_price_sum, min(sale_price) AS min_sale_price,
  count(unit_price) AS unit_priced_count, CAST(sum(unit_price) AS DECIMAL(23, 2)) AS unit_price_sum,
  count(*) FILTER (is_lowest_in_month) AS deals_count
FROM merged LEFT JOIN products USING (product_key) GROUP BY ALL
"""
