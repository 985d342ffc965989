"""DuckDB reference queries for the plans in :mod:`retailmart.plans.sales`, using their default arguments."""

from retailmart.plans.common_sql import YEAR_LINES, latest

_MONTH = "CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month"
_TOTALS = "CAST(sum(final_total_amount) AS DECIMAL(26, 2)) AS total_amount, count(order_id) AS total_count"
_ORDER_BY_AMOUNT = "ORDER BY total_amount DESC NULLS LAST, province_id, region_id"

FILTER_YEAR = f"SELECT * FROM {YEAR_LINES}"

ADD_YEAR_MONTH = f"SELECT *, {_MONTH} FROM fact_order_detail"

JOIN_GEOGRAPHY = f"""
SELECT l.*, province_name, region_name FROM fact_order_detail l
JOIN {latest("dim_province")} p ON p.id = l.province_id JOIN {latest("dim_region")} r ON r.id = l.region_id
"""

MONTHLY_TOTALS = f"SELECT {_MONTH}, province_id, region_id, {_TOTALS} FROM fact_order_detail GROUP BY ALL"

WHOLE_AMOUNT = f"SELECT * REPLACE (CAST(trunc(total_amount) AS BIGINT) AS total_amount) FROM ({MONTHLY_TOTALS})"

RANK_IN_MONTH = f"""
SELECT *, CAST(row_number() OVER (PARTITION BY year, month {_ORDER_BY_AMOUNT}) AS INTEGER) AS sequence
FROM (SELECT {_MONTH}, province_id, province_name, region_id, region_name, {_TOTALS}
      FROM ({JOIN_GEOGRAPHY}) GROUP BY ALL)
"""

# The stored summaries also have a random ``uuid`` column, which a reference query cannot reproduce.
CLOSED_MONTHS_WITHOUT_KEYS = f"""
SELECT *, CASE WHEN year < 2024 THEN 1 ELSE 2 END AS batch FROM ({RANK_IN_MONTH}) WHERE year IS NOT NULL
"""

REFRESH_CONSUMPTION = f"""
WITH touched AS (SELECT DISTINCT {_MONTH} FROM ({JOIN_GEOGRAPHY})
                 WHERE etl_date = (SELECT max(etl_date) FROM fact_order_detail))
SELECT s.*, EXISTS (SELECT 1 FROM touched t
                    WHERE t.year IS NOT DISTINCT FROM s.year AND t.month IS NOT DISTINCT FROM s.month) AS refreshed
FROM ({RANK_IN_MONTH}) s
"""

CONSUMPTION_LEADERS = f"""
SELECT province_id, province_name, region_name, total_amount, total_count, sequence, year, month
FROM (SELECT * REPLACE (CAST(trunc(total_amount) AS BIGINT) AS total_amount) FROM ({RANK_IN_MONTH}))
ORDER BY total_count DESC, total_amount DESC NULLS LAST, province_id DESC,
         year NULLS FIRST, month NULLS FIRST, region_id
LIMIT 5
"""

DAILY_CONSUMPTION = f"""
SELECT *, CAST(row_number() OVER (PARTITION BY order_day {_ORDER_BY_AMOUNT}) AS INTEGER) AS sequence,
       CAST(sum(total_amount) OVER (PARTITION BY province_id, region_id, year(order_day), month(order_day)
                                    ORDER BY order_day) AS DECIMAL(26, 2)) AS month_to_date
FROM (SELECT CAST(order_date AS DATE) AS order_day, province_id, province_name, region_id, region_name, {_TOTALS}
      FROM ({JOIN_GEOGRAPHY}) WHERE order_date IS NOT NULL GROUP BY ALL)
"""

CONSUMPTION_ROLLUP = " UNION ALL ".join(
    f"""
SELECT year, month, '{level}' AS level, region_id, province_id, {_TOTALS}, count(DISTINCT order_id) AS order_count
FROM (SELECT {_MONTH}, {region} AS region_id, {province} AS province_id, order_id, final_total_amount
      FROM ({JOIN_GEOGRAPHY}) WHERE order_date IS NOT NULL)
GROUP BY year, month, region_id, province_id
"""
    for level, region, province in (
        ("province", "region_id", "province_id"),
        ("region", "region_id", "NULL"),
        ("nation", "NULL", "NULL"),
    )
)

CONSUMPTION_GROWTH = f"""
WITH months AS (SELECT province_id, {_MONTH}, {_TOTALS} FROM ({JOIN_GEOGRAPHY})
                WHERE order_date IS NOT NULL GROUP BY ALL)
SELECT c.province_id, c.year, c.month, c.total_amount,
       m.total_amount AS previous_month_amount, y.total_amount AS previous_year_amount,
       CAST(c.total_amount - m.total_amount AS DOUBLE) / nullif(abs(m.total_amount), 0) AS month_growth,
       CAST(c.total_amount - y.total_amount AS DOUBLE) / nullif(abs(y.total_amount), 0) AS year_growth
FROM months c
LEFT JOIN months m ON m.province_id = c.province_id AND m.year * 12 + m.month = c.year * 12 + c.month - 1
LEFT JOIN months y ON y.province_id = c.province_id AND y.year = c.year - 1 AND y.month = c.month
"""

CONSUMPTION_BY_LEVEL_AND_CATEGORY = f"""
WITH buyers AS (SELECT order_id, user_id FROM fact_order_info WHERE user_id IS NOT NULL
                QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY etl_date DESC, user_id DESC) = 1)
SELECT CAST(year(order_date) AS INTEGER) AS year, user_level, category_id, {_TOTALS},
       count(DISTINCT user_id) AS buyer_count
FROM fact_order_detail LEFT JOIN buyers USING (order_id)
LEFT JOIN {latest("dim_user_info")} u ON u.id = user_id LEFT JOIN {latest("dim_sku_info")} s ON s.id = sku_id
GROUP BY ALL
"""

# Exact values of the counts that approx_distinct_buyers estimates.
DISTINCT_BUYERS = f"""
SELECT province_id, ['month', 'year', 'all'][grouping(year) + grouping(month) + 1] AS period, year, month,
       count(DISTINCT user_id) AS buyers, count(DISTINCT order_id) AS orders
FROM ({ADD_YEAR_MONTH}) JOIN fact_order_info USING (order_id)
WHERE order_date IS NOT NULL AND user_id IS NOT NULL AND province_id IN (SELECT id FROM {latest("dim_province")})
GROUP BY province_id, ROLLUP (year, month)
"""

VALIDATE_ORDER_LINES = f"""
SELECT * FROM (
  SELECT l.*, list_filter([
    CASE WHEN order_date IS NULL THEN 'no_date' END,
    CASE WHEN final_total_amount IS NULL THEN 'no_amount' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM fact_order_info h WHERE h.order_id = l.order_id AND h.user_id IS NOT NULL)
         THEN 'no_buyer' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM {latest("dim_sku_info")} WHERE id = l.sku_id) THEN 'unknown_sku' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM {latest("dim_province")} WHERE id = l.province_id) THEN 'unknown_province' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM {latest("dim_region")} WHERE id = l.region_id) THEN 'unknown_region' END
  ], lambda reason: reason IS NOT NULL) AS reasons
  FROM fact_order_detail l)
WHERE len(reasons) > 0
"""

LOAD_ORDER_LINES = f"""
SELECT *, {_MONTH}, CASE WHEN etl_date <= '20231231' THEN 1 WHEN etl_date <= '20241207' THEN 2 ELSE 3 END AS load_run
FROM fact_order_detail
"""

ENRICH_ORDER_LINES = f"""
WITH buyers AS (
  SELECT order_id, user_id FROM fact_order_info WHERE user_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY etl_date DESC, user_id DESC) = 1),
users AS (
  SELECT id, user_level, coalesce(operate_time, create_time) AS since FROM ods_user_info WHERE since IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, since ORDER BY etl_date DESC) = 1),
skus AS (
  SELECT id, category_id, price, create_time AS since FROM ods_sku_info WHERE since IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, since ORDER BY etl_date DESC) = 1)
SELECT l.*, b.user_id, user_level, u.since AS user_version_time, category_id, price, s.since AS sku_version_time,
       province_name, region_name
FROM fact_order_detail l LEFT JOIN buyers b ON l.order_id = b.order_id
ASOF LEFT JOIN users u ON b.user_id = u.id AND order_date >= u.since
ASOF LEFT JOIN skus s ON sku_id = s.id AND order_date >= s.since
LEFT JOIN {latest("dim_province")} p ON province_id = p.id
LEFT JOIN {latest("dim_region")} r ON region_id = r.id
"""

BUYER_RETENTION = """
WITH active AS (
  SELECT DISTINCT user_id, date_trunc('month', order_date) AS period
  FROM fact_order_detail JOIN fact_order_info USING (order_id) WHERE user_id IS NOT NULL AND order_date IS NOT NULL),
members AS (SELECT *, min(period) OVER (PARTITION BY user_id) AS cohort FROM active)
SELECT CAST(year(cohort) AS INTEGER) AS cohort_year, CAST(month(cohort) AS INTEGER) AS cohort_month,
       CAST(date_diff('month', cohort, shown) AS INTEGER) AS months_since, count(DISTINCT user_id) AS cohort_size,
       count(*) FILTER (period = shown) AS active_buyers,
       count(DISTINCT user_id) FILTER (period > cohort AND period <= shown) AS returned_buyers,
       active_buyers / cohort_size AS retention
FROM members JOIN (SELECT DISTINCT cohort, period AS shown FROM members) USING (cohort) GROUP BY cohort, shown
"""
