"""DuckDB reference queries for the plans in :mod:`retailmart.plans.storage`, using their default arguments."""

from retailmart.plans.common_sql import latest
from retailmart.sources.schemas import DAILY_TABLES

SCAN_TABLE = "SELECT * FROM fact_order_detail"

SCAN_PARTITION = "SELECT * FROM ods_user_info WHERE etl_date = '20241208'"

SCAN_LATEST_PARTITION = f"SELECT * FROM {latest('dim_sku_info')}"

QUERY_VIEWS = (
    "SELECT * FROM dim_user_info QUALIFY rank() OVER (ORDER BY etl_date DESC) = 1"
)

PARTITION_COUNT = " UNION ALL ".join(f"""
SELECT '{spec.name}' AS table_name, 'named' AS scope, '20241208' AS etl_date, count(*) AS record_count
FROM {spec.name} WHERE etl_date = '20241208'
UNION ALL SELECT '{spec.name}', 'latest', max(etl_date), count(*) FROM {latest(spec.name)}
""" for spec in DAILY_TABLES)

APPEND_TABLE = "SELECT * FROM ods_sku_info"

OVERWRITE_TABLE = SCAN_LATEST_PARTITION

REGISTER_TABLE = "SELECT * FROM ods_sku_info"

SYNC_PARTITIONS = """
WITH days AS (SELECT etl_date, count(*) AS record_count FROM ods_user_info GROUP BY etl_date)
SELECT 'registered' AS stage, * FROM days WHERE etl_date = (SELECT min(etl_date) FROM days)
UNION ALL
SELECT 'added', * FROM days WHERE etl_date IN (SELECT min(etl_date) FROM days UNION SELECT max(etl_date) FROM days)
UNION ALL
SELECT 'discovered', * FROM days
"""

EXPIRE_SNAPSHOTS = " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, etl_date, count(*) AS rows_before,
       CASE WHEN rank() OVER (ORDER BY etl_date DESC) <= 2 THEN count(*) ELSE 0 END AS rows_after
FROM {table} GROUP BY etl_date
""" for table in ("dim_user_info", "dim_sku_info"))
