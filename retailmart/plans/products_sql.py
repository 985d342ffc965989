"""DuckDB reference queries for the plans in :mod:`retailmart.plans.products`, using their default arguments."""

from retailmart.plans.common_sql import YEAR_LINES, latest

_REVENUE = "CAST(sum(final_total_amount) AS DECIMAL(26, 2)) AS revenue"
_SALES = f"""(
SELECT CAST(year(order_date) AS INTEGER) AS year, sku_id, sku_name, count(order_id) AS quantity, {_REVENUE}
FROM fact_order_detail WHERE order_date IS NOT NULL GROUP BY ALL
)"""


def _ranked_sales_sql(measure: str, sequence_type: str = "INTEGER") -> str:
    order_by = f"{measure} DESC NULLS LAST, sku_id NULLS FIRST, sku_name NULLS FIRST"
    sequence_expr = f"CAST(row_number() OVER (PARTITION BY year ORDER BY {order_by}) AS {sequence_type})"
    return f"(SELECT *, {sequence_expr} AS sequence FROM {_SALES})"


SKU_QUANTITY = f"SELECT sku_id, sku_name, quantity FROM {_SALES} WHERE year = 2020"

SKU_REVENUE = f"SELECT sku_id, sku_name, revenue FROM {_SALES} WHERE year = 2020"

RANK_PRODUCTS = f"SELECT * EXCLUDE (year) FROM {_ranked_sales_sql('revenue', 'BIGINT')} WHERE year = 2020"

TOP_RANKED = f"SELECT * EXCLUDE (year) FROM {_ranked_sales_sql('quantity')} WHERE year = 2020 AND sequence <= 10"

ALIGN_COLUMNS = f"""
SELECT sku_id AS topquantityid, sku_name AS topquantityname, quantity AS topquantity,
       CAST(NULL AS BIGINT) AS toppriceid, CAST(NULL AS VARCHAR) AS toppricename,
       CAST(NULL AS DECIMAL(26, 2)) AS topprice, sequence
FROM ({TOP_RANKED})
"""

TOP_PRODUCTS = f"""
{ALIGN_COLUMNS}
UNION ALL
SELECT NULL, NULL, NULL, sku_id, sku_name, revenue, sequence
FROM {_ranked_sales_sql("revenue")} WHERE year = 2020 AND sequence <= 10
"""

STACK_RANKINGS = TOP_PRODUCTS

PUBLISH_TO_DATABASE = TOP_PRODUCTS

TOP_PRODUCTS_BY_YEAR = f"""
SELECT year, q.sku_id AS topquantityid, q.sku_name AS topquantityname, q.quantity AS topquantity,
       r.sku_id AS toppriceid, r.sku_name AS toppricename, r.revenue AS topprice, sequence
FROM {_ranked_sales_sql("quantity")} q JOIN {_ranked_sales_sql("revenue")} r USING (year, sequence) WHERE sequence <= 10
"""

TOP_PRODUCTS_BY_PROVINCE = f"""
WITH priced AS (SELECT * FROM {YEAR_LINES} WHERE sku_id IS NOT NULL AND final_total_amount IS NOT NULL),
nationwide AS (SELECT sku_id, row_number() OVER (ORDER BY sum(final_total_amount) DESC, sku_id) AS national_sequence
               FROM priced GROUP BY sku_id),
provincial AS (SELECT province_id, sku_id, {_REVENUE} FROM priced GROUP BY ALL)
SELECT province_id, province_name,
       CAST(row_number() OVER (PARTITION BY province_id ORDER BY revenue DESC, sku_id) AS INTEGER) AS sequence,
       sku_id, revenue, national_sequence
FROM provincial JOIN nationwide USING (sku_id) JOIN {latest("dim_province")} ON id = province_id
QUALIFY sequence <= 10
"""

# Exact counts behind the top SKUs that approx_top_products estimates.
YEARLY_SKU_QUANTITIES = """
SELECT year(order_date) AS year, sku_id, count(*) AS quantity FROM fact_order_detail
WHERE order_date IS NOT NULL AND order_id IS NOT NULL AND sku_id IS NOT NULL GROUP BY ALL
"""
