"""DuckDB reference queries for the plans in :mod:`retailmart.plans.loading` with their default arguments."""

_USER_DEDUP_ORDER = """operate_time DESC NULLS LAST, login_name DESC NULLS LAST, nick_name DESC NULLS LAST,
    user_level DESC NULLS LAST, create_time DESC NULLS LAST"""
_SKU_DEDUP_ORDER = """create_time DESC NULLS LAST, sku_name DESC NULLS LAST, sku_desc DESC NULLS LAST,
    category_id DESC NULLS LAST, price DESC NULLS LAST"""
_USER_CONTENT_COLUMNS = (
    "login_name",
    "nick_name",
    "user_level",
    "create_time",
    "operate_time",
)
_SKU_CONTENT_COLUMNS = ("sku_name", "sku_desc", "category_id", "price", "create_time")


def _content_differs_sql(content_columns: tuple[str, ...]) -> str:
    return " OR ".join(
        f"s.{column} IS DISTINCT FROM r.{column}" for column in ("id", *content_columns)
    )


def _reconcile_sql(
    source_table: str,
    raw_table: str,
    time_column: str,
    dedup_order: str,
    content_columns: tuple[str, ...],
) -> str:
    return f"""
WITH source AS (SELECT * REPLACE (coalesce({time_column}, create_time) AS {time_column}) FROM {source_table} WHERE id IS NOT NULL),
raw AS (SELECT * REPLACE (coalesce({time_column}, create_time) AS {time_column}) FROM {raw_table}),
s AS (SELECT * FROM source QUALIFY row_number() OVER (PARTITION BY id ORDER BY {dedup_order}) = 1),
r AS (SELECT * FROM raw QUALIFY row_number() OVER (PARTITION BY id ORDER BY {time_column} DESC NULLS LAST, etl_date DESC) = 1)
SELECT coalesce(s.id, r.id) AS id,
       CASE WHEN s.id IS NULL THEN 'deleted'
            WHEN (SELECT max({time_column}) FROM raw) IS NULL OR s.{time_column} > (SELECT max({time_column}) FROM raw) THEN 'pending'
            WHEN r.id IS NULL THEN 'missed_insert'
            ELSE 'missed_update' END AS status,
       s.{time_column} AS source_time, r.{time_column} AS stored_time
FROM s FULL JOIN r ON s.id = r.id WHERE {_content_differs_sql(content_columns)}
"""


HIGH_WATER_MARK = (
    "SELECT max(coalesce(operate_time, create_time)) AS mark FROM ods_user_info"
)

CHANGED_SINCE = f"""
SELECT * FROM user_info WHERE ({HIGH_WATER_MARK}) IS NULL OR coalesce(operate_time, create_time) > ({HIGH_WATER_MARK})
"""

CREATED_SINCE = """
SELECT * FROM sku_info
WHERE (SELECT max(create_time) FROM ods_sku_info) IS NULL OR create_time > (SELECT max(create_time) FROM ods_sku_info)
"""

BACKFILL_TIME = "SELECT * REPLACE (coalesce(operate_time, create_time) AS operate_time) FROM user_info"

STAMP_PARTITION = "SELECT *, '20241209' AS etl_date FROM sku_info"

LATEST_PER_KEY = """
SELECT * FROM ods_sku_info
QUALIFY row_number() OVER (PARTITION BY id ORDER BY create_time DESC NULLS LAST, etl_date DESC) = 1
"""

INGEST_USERS = f"""
WITH changed AS (SELECT * REPLACE (coalesce(operate_time, create_time) AS operate_time) FROM ({CHANGED_SINCE})),
batch AS (SELECT *, '20241209' AS etl_date FROM changed WHERE id IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY id ORDER BY {_USER_DEDUP_ORDER}) = 1)
SELECT * FROM batch
UNION ALL SELECT * FROM ods_user_info WHERE etl_date = '20241209' AND id NOT IN (SELECT id FROM batch)
"""

INGEST_SKUS = f"""
WITH batch AS (SELECT *, '20241209' AS etl_date FROM ({CREATED_SINCE}) WHERE id IS NOT NULL
               QUALIFY row_number() OVER (PARTITION BY id ORDER BY {_SKU_DEDUP_ORDER}) = 1)
SELECT * FROM batch
UNION ALL SELECT * FROM ods_sku_info WHERE etl_date = '20241209' AND id NOT IN (SELECT id FROM batch)
"""

INGEST_SKU_EDITS = f"""
WITH s AS (SELECT * FROM sku_info WHERE id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY {_SKU_DEDUP_ORDER}) = 1)
SELECT s.*, '20241209' AS etl_date, CASE WHEN r.id IS NULL THEN 'insert' ELSE 'update' END AS change_type
FROM s LEFT JOIN ({LATEST_PER_KEY}) r ON s.id = r.id WHERE {_content_differs_sql(_SKU_CONTENT_COLUMNS)}
"""

INGEST_USER_EDITS = f"""
WITH s AS (SELECT * FROM ({BACKFILL_TIME}) WHERE id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY {_USER_DEDUP_ORDER}) = 1),
r AS (SELECT * FROM (SELECT * REPLACE (coalesce(operate_time, create_time) AS operate_time) FROM ods_user_info)
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY operate_time DESC NULLS LAST, etl_date DESC) = 1)
SELECT s.*, '20241209' AS etl_date, CASE WHEN r.id IS NULL THEN 'insert' ELSE 'update' END AS change_type
FROM s LEFT JOIN r ON s.id = r.id WHERE {_content_differs_sql(_USER_CONTENT_COLUMNS)}
"""

RELOAD_USERS = f"""
WITH recent AS (SELECT *, strftime(operate_time, '%Y%m%d') AS etl_date FROM ({BACKFILL_TIME})
                WHERE id IS NOT NULL AND operate_time >= TIMESTAMP '2024-12-06'),
batch AS (SELECT * FROM recent QUALIFY row_number() OVER (PARTITION BY etl_date, id ORDER BY {_USER_DEDUP_ORDER}) = 1)
SELECT * FROM batch UNION ALL SELECT * FROM ods_user_info ANTI JOIN batch USING (etl_date, id)
"""

RECONCILE_USERS = _reconcile_sql(
    "user_info",
    "ods_user_info",
    "operate_time",
    _USER_DEDUP_ORDER,
    _USER_CONTENT_COLUMNS,
)

RECONCILE_SKUS = _reconcile_sql(
    "sku_info", "ods_sku_info", "create_time", _SKU_DEDUP_ORDER, _SKU_CONTENT_COLUMNS
)

COMPACT_USER_CHANGES = """
SELECT *, count(*) OVER (PARTITION BY id) AS version_count FROM ods_user_info
QUALIFY row_number() OVER (PARTITION BY id ORDER BY operate_time DESC NULLS LAST, etl_date DESC) = 1
"""

USER_HISTORY = """
WITH dated AS (SELECT *, coalesce(operate_time, create_time) AS valid_from FROM ods_user_info),
counted AS (SELECT * FROM dated WHERE valid_from IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY id, valid_from ORDER BY etl_date DESC) = 1),
starts AS (SELECT * FROM counted WINDOW earlier AS (PARTITION BY id ORDER BY valid_from)
           QUALIFY row_number() OVER earlier = 1
                OR login_name IS DISTINCT FROM lag(login_name) OVER earlier
                OR nick_name IS DISTINCT FROM lag(nick_name) OVER earlier
                OR user_level IS DISTINCT FROM lag(user_level) OVER earlier)
SELECT id, CAST(row_number() OVER w AS INTEGER) AS version, login_name, nick_name, user_level, valid_from,
       lead(valid_from) OVER w AS valid_to
FROM starts WINDOW w AS (PARTITION BY id ORDER BY valid_from)
"""
