"""DuckDB reference queries for the plans in :mod:`retailmart.plans.workflows`, using their default arguments."""

from retailmart.plans.loading_sql import INGEST_SKUS, INGEST_USERS
from retailmart.plans.medians_sql import MEDIAN_REPORT
from retailmart.plans.products_sql import TOP_PRODUCTS
from retailmart.plans.sales_sql import RANK_IN_MONTH

REPORT_WORKFLOW = f"""
SELECT 'province_consumption_day_aggr' AS table_name, count(*) AS row_count, CAST(sum(total_amount) AS DOUBLE) AS total
FROM ({RANK_IN_MONTH})
UNION ALL SELECT 'topten', count(*), CAST(sum(topprice) AS DOUBLE) FROM ({TOP_PRODUCTS})
UNION ALL SELECT 'nationmedian', count(*), sum(provincemedian) FROM ({MEDIAN_REPORT})
"""


def _keys_after_nightly_run_sql(entity: str, ingest_sql: str) -> str:
    """Build CTEs for the ``id, etl_date`` keys of a raw table and its dimension after the load and two merges."""

    def merged_keys_sql(dimension: str, etl_date: str) -> str:
        return f"""(
SELECT id, etl_date FROM {dimension} UNION SELECT id, etl_date FROM raw_{entity} WHERE etl_date = '{etl_date}'
UNION SELECT id, '{etl_date}' FROM {dimension} WHERE etl_date = (SELECT max(etl_date) FROM {dimension} WHERE etl_date < '{etl_date}')
)"""

    return f"""
raw_{entity} AS (SELECT id, etl_date FROM ods_{entity}_info UNION SELECT id, etl_date FROM ({ingest_sql})),
halfway_{entity} AS {merged_keys_sql(f"dim_{entity}_info", "20241208")},
merged_{entity} AS {merged_keys_sql(f"halfway_{entity}", "20241209")}"""


def _size(table_name: str, keys_cte: str) -> str:
    return f"""
SELECT '{table_name}' AS table_name, count(*) AS row_count, max(etl_date) AS latest_etl_date,
       count(*) FILTER (etl_date = (SELECT max(etl_date) FROM {keys_cte})) AS latest_count FROM {keys_cte}"""


NIGHTLY_WAREHOUSE_RUN = f"""
WITH {_keys_after_nightly_run_sql("user", INGEST_USERS)}, {_keys_after_nightly_run_sql("sku", INGEST_SKUS)},
pairs AS (SELECT DISTINCT user_id, sku_id FROM fact_order_detail JOIN fact_order_info USING (order_id)
          WHERE user_id IS NOT NULL
            AND sku_id IN (SELECT id FROM merged_sku WHERE etl_date = (SELECT max(etl_date) FROM merged_sku)))
{_size("ods_user_info", "raw_user")} UNION ALL {_size("ods_sku_info", "raw_sku")}
UNION ALL {_size("dim_user_info", "merged_user")} UNION ALL {_size("dim_sku_info", "merged_sku")}
UNION ALL SELECT table_name, row_count, NULL, NULL FROM ({REPORT_WORKFLOW})
UNION ALL SELECT 'user_sku_mapping', count(*), NULL, NULL FROM pairs
UNION ALL SELECT 'purchase_matrix', count(DISTINCT user_id), NULL, NULL FROM pairs
UNION ALL SELECT 'recommend_top', least(count(DISTINCT sku_id), 5), NULL, NULL FROM pairs
"""

REOPEN_WAREHOUSE = f"""
WITH {_keys_after_nightly_run_sql("user", INGEST_USERS)},
days AS (
  SELECT 'ods_user_info' AS table_name, etl_date FROM raw_user
  UNION ALL SELECT 'ods_sku_info', etl_date FROM ods_sku_info
  UNION ALL SELECT 'dim_user_info', etl_date FROM halfway_user
  UNION ALL SELECT 'dim_sku_info', etl_date FROM dim_sku_info)
SELECT *, count(*) AS record_count FROM days GROUP BY table_name, etl_date
QUALIFY table_name LIKE 'ods%' OR row_number() OVER (PARTITION BY table_name ORDER BY etl_date DESC) <= 2
"""
