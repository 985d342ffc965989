"""DuckDB reference queries for the plans in :mod:`retailmart.plans.features` with their default arguments."""

from retailmart.plans.common_sql import FILE_PAIRS, PURCHASE_LINES, latest

JOIN_PURCHASES = f"""
SELECT user_id, sku_id
FROM fact_order_detail JOIN (SELECT DISTINCT order_id, user_id FROM fact_order_info) USING (order_id)
WHERE user_id IS NOT NULL AND sku_id IN (SELECT id FROM {latest("dim_sku_info")})
"""

DISTINCT_PAIRS = f"SELECT DISTINCT user_id, sku_id FROM {PURCHASE_LINES}"

APPLY_INDEX = f"""
SELECT *, dense_rank() OVER (ORDER BY user_id) - 1 AS user_index, dense_rank() OVER (ORDER BY sku_id) - 1 AS sku_index
FROM ({DISTINCT_PAIRS})
"""

DENSE_INDEX = f"SELECT DISTINCT user_id, user_index FROM ({APPLY_INDEX})"

USER_SKU_MAPPING = (
    f"SELECT *, user_index || ':' || sku_index AS pair_text FROM ({APPLY_INDEX})"
)

FORMAT_PAIRS = USER_SKU_MAPPING

MAPPING_PREVIEW = f"{USER_SKU_MAPPING} ORDER BY user_index, sku_index LIMIT 5"

EXPORT_TEXT = (
    f"SELECT '(' || user_index || ',' || sku_index || ')' AS line FROM ({APPLY_INDEX})"
)

EXTEND_ID_INDICES = " UNION ALL ".join(f"""
SELECT '{kind}' AS kind, id, row_number() OVER (ORDER BY is_new, id) - 1 AS dense_index, is_new
FROM (SELECT {kind}_id AS id, NOT bool_or(line_load < '20240101' AND header_load < '20240101') AS is_new
      FROM {PURCHASE_LINES} GROUP BY ALL)
""" for kind in ("user", "sku"))

_INDEXED_PAIRS = f"""(
SELECT *, CAST(dense_rank() OVER (ORDER BY user_id) - 1 AS INTEGER) AS user_index,
       CAST(dense_rank() OVER (ORDER BY sku_id) - 1 AS INTEGER) AS sku_index,
       CAST(count(DISTINCT user_id) OVER () AS INTEGER) AS users,
       CAST(count(DISTINCT sku_id) OVER () AS INTEGER) AS width
FROM (SELECT DISTINCT user_id, sku_id FROM {FILE_PAIRS})
)"""

INDEX_LABELS = f"SELECT DISTINCT sku_id, sku_index FROM {_INDEXED_PAIRS}"

ONE_HOT = f"SELECT DISTINCT sku_id, sku_index, width, [sku_index] AS positions FROM {_INDEXED_PAIRS}"

ATTACH_ENCODING = (
    f"SELECT user_id, sku_id, width, [sku_index] AS positions FROM {_INDEXED_PAIRS}"
)

ASSEMBLE_FEATURES = f"""
SELECT user_id, sku_id, users + width AS width, [user_index, users + sku_index] AS positions FROM {_INDEXED_PAIRS}
"""

USER_BASKETS = f"SELECT user_id, list(sku_id ORDER BY sku_id) AS sku_ids FROM {_INDEXED_PAIRS} GROUP BY user_id"

USER_VECTORS = f"""
SELECT user_id, width, list(sku_index ORDER BY sku_index) AS positions FROM {_INDEXED_PAIRS} GROUP BY user_id, width
"""

FORMAT_FEATURES = f"""
SELECT user_id, string_agg(if(list_contains(positions, i), '1.0', '0.0'), ',' ORDER BY i) AS first_five
FROM (SELECT *, unnest(range(least(width, 5))) AS i FROM ({USER_VECTORS})) GROUP BY user_id
"""

MATRIX_PREVIEW = f"{FORMAT_FEATURES} ORDER BY user_id LIMIT 1"

BUYER_FEATURE_TABLE = f"""
WITH pairs AS ({DISTINCT_PAIRS}),
traits AS (
  SELECT user_id, sku_id, NULL AS user_level FROM pairs
  UNION SELECT user_id, NULL, user_level FROM pairs JOIN {latest("dim_user_info")} ON id = user_id
  WHERE user_level IS NOT NULL),
placed AS (
  SELECT *, CAST(dense_rank() OVER (ORDER BY sku_id NULLS LAST, user_level) - 1 AS INTEGER) AS place FROM traits)
SELECT user_id, (SELECT max(place) + 1 FROM placed) AS width, list(place ORDER BY place) AS positions,
       list(sku_id ORDER BY sku_id) FILTER (sku_id NOT NULL) AS sku_ids, max(user_level) AS user_level
FROM placed GROUP BY user_id
"""
