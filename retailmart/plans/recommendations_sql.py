"""DuckDB reference queries for the plans in :mod:`retailmart.plans.recommendations` that need no factor model."""

from retailmart.plans.common_sql import latest
from retailmart.plans.features_sql import DISTINCT_PAIRS

BOUGHT_TOGETHER = f"""
WITH items AS (
  SELECT *, count(*) OVER (PARTITION BY sku_id) AS orders
  FROM (SELECT DISTINCT order_id, sku_id FROM fact_order_detail
        WHERE order_id IS NOT NULL AND sku_id IN (SELECT id FROM {latest("dim_sku_info")}))),
shared AS (
  SELECT a.sku_id, b.sku_id AS other_sku_id, count(*) AS shared_orders, a.orders * b.orders AS product
  FROM items a JOIN items b ON a.order_id = b.order_id AND a.sku_id <> b.sku_id GROUP BY ALL)
SELECT sku_id,
       CAST(row_number() OVER (PARTITION BY sku_id ORDER BY shared_orders DESC, other_sku_id) AS INTEGER) AS rank,
       other_sku_id, shared_orders, shared_orders / sqrt(product) AS cosine
FROM shared QUALIFY rank <= 5
"""

RECOMMEND_BESTSELLERS = f"""
WITH pairs AS ({DISTINCT_PAIRS}),
places AS (SELECT sku_id, row_number() OVER (ORDER BY count(*) DESC, sku_id) AS place FROM pairs GROUP BY sku_id),
reach AS (SELECT user_id, unnest(range(1, count(*) + 6)) AS place FROM pairs GROUP BY user_id)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY place) AS INTEGER) AS rank, sku_id
FROM reach JOIN places USING (place) ANTI JOIN pairs USING (user_id, sku_id) QUALIFY rank <= 5
"""
