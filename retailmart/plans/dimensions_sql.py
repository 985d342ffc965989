"""DuckDB reference queries for the plans in :mod:`retailmart.plans.dimensions` with their default arguments."""

from retailmart.plans.loading_sql import BACKFILL_TIME, INGEST_USERS

_LAST_MERGE_TIMESTAMP = "TIMESTAMP '2024-12-09 01:00:00'"
_RUN_TIMESTAMP = "TIMESTAMP '2024-12-10 01:00:00'"


def _scheduled_merge_time_sql(date_expr: str) -> str:
    return f"(strptime({date_expr}, '%Y%m%d') + INTERVAL 25 HOUR)"


def _merge_candidates_sql(raw_table: str, dim_table: str, etl_date: str) -> str:
    return f"""(
SELECT *, true AS is_change FROM {raw_table} WHERE etl_date = '{etl_date}'
UNION ALL BY NAME
SELECT *, false AS is_change FROM {dim_table}
WHERE etl_date = (SELECT max(etl_date) FROM {dim_table} WHERE etl_date < '{etl_date}')
)"""


def _latest_records_sql(
    raw_table: str, dim_table: str, etl_date: str, time_column: str
) -> str:
    return f"""(
SELECT * EXCLUDE (is_change, etl_date), '{etl_date}' AS etl_date FROM {_merge_candidates_sql(raw_table, dim_table, etl_date)}
QUALIFY row_number() OVER (PARTITION BY id ORDER BY {time_column} DESC NULLS LAST, is_change DESC) = 1
)"""


def _audit_columns_sql(relation: str, now: str, touch: bool) -> str:
    return f"""
SELECT * REPLACE ('user1' AS dwd_insert_user, 'user1' AS dwd_modify_user,
                  coalesce(dwd_insert_time, {now}) AS dwd_insert_time,
                  {now if touch else f"coalesce(dwd_modify_time, {now})"} AS dwd_modify_time)
FROM {relation}
"""


def _rebuild_snapshots_sql(raw_table: str, time_column: str, modified_on: str) -> str:
    return f"""
SELECT r.* EXCLUDE (etl_date), 'user1' AS dwd_insert_user, 'user1' AS dwd_modify_user,
       {_scheduled_merge_time_sql("r.etl_date")} AS dwd_insert_time, {_scheduled_merge_time_sql(modified_on)} AS dwd_modify_time, d.day AS etl_date
FROM {raw_table} r JOIN (SELECT DISTINCT etl_date AS day FROM {raw_table}) d ON r.etl_date <= d.day
QUALIFY row_number() OVER (PARTITION BY d.day, id ORDER BY {time_column} DESC NULLS LAST, r.etl_date DESC) = 1
"""


def _snapshot_diff_sql(dim_table: str, *compare_columns: str) -> str:
    changed_column_exprs = ", ".join(
        f"CASE WHEN o.{column} IS DISTINCT FROM n.{column} THEN '{column}' END"
        for column in compare_columns
    )
    return f"""
WITH aged AS (SELECT *, dense_rank() OVER (ORDER BY etl_date DESC) AS age FROM {dim_table}),
paired AS (
  SELECT coalesce(n.id, o.id) AS id,
         CASE WHEN o.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
         CASE WHEN o.id = n.id THEN list_filter([{changed_column_exprs}], lambda name: name IS NOT NULL) ELSE [] END AS changed_columns
  FROM (SELECT * FROM aged WHERE age = 2) o FULL JOIN (SELECT * FROM aged WHERE age = 1) n ON o.id = n.id)
SELECT * FROM paired WHERE change_type <> 'changed' OR len(changed_columns) > 0
"""


UNION_EVOLVING = f"SELECT * EXCLUDE (is_change) FROM {_merge_candidates_sql('ods_user_info', 'dim_user_info', '20241208')}"

AUDIT_TOUCH = _audit_columns_sql("dim_user_info", _LAST_MERGE_TIMESTAMP, touch=True)

AUDIT_KEEP = _audit_columns_sql("dim_sku_info", _LAST_MERGE_TIMESTAMP, touch=False)

MERGE_USER_DIM = _audit_columns_sql(
    _latest_records_sql("ods_user_info", "dim_user_info", "20241208", "operate_time"),
    _LAST_MERGE_TIMESTAMP,
    True,
)

MERGE_SKU_DIM = _audit_columns_sql(
    _latest_records_sql("ods_sku_info", "dim_sku_info", "20241208", "create_time"),
    _LAST_MERGE_TIMESTAMP,
    False,
)

RERUN_SKU_MERGE = f"""
WITH redone AS ({_audit_columns_sql(_latest_records_sql("ods_sku_info", "dim_sku_info", "20241206", "create_time"), _RUN_TIMESTAMP, False)})
SELECT * FROM redone UNION ALL SELECT * FROM dim_sku_info ANTI JOIN redone USING (etl_date, id)
"""

MIGRATE_TABLE_FORMAT = f"""
WITH merged AS ({MERGE_SKU_DIM})
SELECT * FROM merged UNION ALL SELECT * FROM dim_sku_info ANTI JOIN merged USING (etl_date, id)
"""

APPLY_DELETIONS = " UNION ALL ".join(
    f"""(
WITH merged AS ({merge_sql}),
deleted AS (
  SELECT id FROM (SELECT id FROM ods_{kind}_info UNION SELECT id FROM dim_{kind}_info) ANTI JOIN {kind}_info USING (id)
  WHERE (SELECT count(id) FROM {kind}_info) > 0),
snapshot AS (FROM merged UNION ALL FROM dim_{kind}_info ANTI JOIN merged USING (id) WHERE etl_date = '20241208')
SELECT '{kind}' AS kind, id, is_deleted, {name_column} AS name, dwd_insert_time, dwd_modify_time,
       greatest(etl_date, (SELECT max(etl_date) FROM dim_{kind}_info d WHERE d.id = r.id AND etl_date <> '20241208'))
         AS last_etl_date
FROM (SELECT *, false AS is_deleted FROM snapshot ANTI JOIN deleted USING (id)
      UNION ALL BY NAME SELECT id, true AS is_deleted FROM deleted) r
)"""
    for kind, name_column, merge_sql in (
        ("user", "nick_name", MERGE_USER_DIM),
        ("sku", "sku_name", MERGE_SKU_DIM),
    )
)

MERGE_KEEP_INSERT_TIME = f"""
WITH competing AS {_merge_candidates_sql("ods_user_info", "dim_user_info", "20241208")}
SELECT m.* REPLACE (coalesce(s.dwd_insert_time, {_LAST_MERGE_TIMESTAMP}) AS dwd_insert_time),
       CASE WHEN s.id IS NULL THEN 'inserted' WHEN c.id IS NULL THEN 'carried'
            WHEN s.operate_time IS NULL OR c.operate_time >= s.operate_time THEN 'replaced' ELSE 'stale' END AS outcome
FROM ({MERGE_USER_DIM}) m
LEFT JOIN (SELECT * FROM competing WHERE is_change) c ON c.id = m.id
LEFT JOIN (SELECT * FROM competing WHERE NOT is_change) s ON s.id = m.id
"""

FIRST_LOAD_USERS = f"""
SELECT *, 'user1' AS dwd_insert_user, 'user1' AS dwd_modify_user, {_RUN_TIMESTAMP} AS dwd_insert_time, {_RUN_TIMESTAMP} AS dwd_modify_time,
       '20241209' AS etl_date
FROM ({BACKFILL_TIME}) WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY operate_time DESC NULLS LAST, login_name DESC NULLS LAST,
    nick_name DESC NULLS LAST, user_level DESC NULLS LAST, create_time DESC NULLS LAST) = 1
"""

CATCH_UP_USER_DIM = f"""
WITH raw AS (SELECT * FROM ods_user_info WHERE etl_date <> '20241209' UNION ALL ({INGEST_USERS})),
pending AS (SELECT * FROM raw WHERE etl_date > (SELECT coalesce(max(etl_date), '') FROM dim_user_info)),
versions AS (
  SELECT *, {_scheduled_merge_time_sql("etl_date")} AS dwd_insert_time FROM pending
  UNION ALL BY NAME
  SELECT * REPLACE (coalesce(dwd_insert_time, {_scheduled_merge_time_sql("(SELECT min(etl_date) FROM pending)")}) AS dwd_insert_time)
  FROM dim_user_info WHERE etl_date = (SELECT max(etl_date) FROM dim_user_info))
SELECT id, login_name, nick_name, user_level, create_time, operate_time, 'user1' AS dwd_insert_user,
       'user1' AS dwd_modify_user, dwd_insert_time, {_scheduled_merge_time_sql("d.day")} AS dwd_modify_time, d.day AS etl_date
FROM versions v JOIN (SELECT DISTINCT etl_date AS day FROM pending) d ON v.etl_date <= d.day
QUALIFY row_number() OVER (PARTITION BY d.day, id ORDER BY operate_time DESC NULLS LAST, v.etl_date DESC) = 1
"""

REBUILD_USER_SNAPSHOTS = _rebuild_snapshots_sql(
    "ods_user_info", "operate_time", modified_on="d.day"
)

REBUILD_SKU_SNAPSHOTS = _rebuild_snapshots_sql(
    "ods_sku_info", "create_time", modified_on="r.etl_date"
)

USER_SNAPSHOT_DIFF = _snapshot_diff_sql(
    "dim_user_info",
    "login_name",
    "nick_name",
    "user_level",
    "create_time",
    "operate_time",
)

SKU_SNAPSHOT_DIFF = _snapshot_diff_sql(
    "dim_sku_info", "sku_name", "sku_desc", "category_id", "price", "create_time"
)

SKU_RANGE = """
SELECT id, sku_desc, dwd_insert_user, dwd_modify_time, etl_date FROM dim_sku_info WHERE id > 15 AND id <= 20 ORDER BY id
"""

SKU_PRICE_HISTORY = """
WITH numbered AS (SELECT id, price, etl_date, dense_rank() OVER (ORDER BY etl_date) AS n FROM dim_sku_info),
marked AS (SELECT *, lag(n) OVER w IS DISTINCT FROM n - 1 OR lag(price) OVER w IS DISTINCT FROM price AS starts
           FROM numbered WINDOW w AS (PARTITION BY id ORDER BY n)),
spells AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY id ORDER BY n) AS spell FROM marked)
SELECT id, min(etl_date) AS first_etl_date, max(etl_date) AS last_etl_date, price, count(*) AS snapshot_count,
       max(etl_date) = (SELECT max(etl_date) FROM dim_sku_info) AS is_current
FROM spells GROUP BY id, spell, price
"""
