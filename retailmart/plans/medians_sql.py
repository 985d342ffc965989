"""DuckDB reference queries for the plans in :mod:`retailmart.plans.medians` with their default arguments."""

from retailmart.plans.common_sql import YEAR_LINES, latest

_AMOUNT = "CAST(final_total_amount AS DOUBLE)"


def _medians_sql(level: str) -> str:
    return f"""(
SELECT {level}_id, {level}_name, median({_AMOUNT}) AS {level}median
FROM {YEAR_LINES} JOIN {latest(f"dim_{level}")} ON id = {level}_id GROUP BY ALL
)"""


PROVINCE_MEDIAN = (
    f"SELECT * FROM {_medians_sql('province')} WHERE provincemedian IS NOT NULL"
)

REGION_MEDIAN = f"SELECT * FROM {_medians_sql('region')} WHERE regionmedian IS NOT NULL"

MEDIAN_REPORT = f"""
SELECT province_id, province_name, region_id, region_name, provincemedian, regionmedian
FROM (SELECT DISTINCT province_id, region_id FROM {YEAR_LINES})
JOIN {_medians_sql("province")} USING (province_id) LEFT JOIN {_medians_sql("region")} USING (region_id)
"""

ATTACH_REGION_MEDIAN = MEDIAN_REPORT

PUBLISH_MEDIAN_REPORT = MEDIAN_REPORT

MEDIAN_PREVIEW = (
    f"{MEDIAN_REPORT} ORDER BY region_id NULLS LAST, province_id NULLS LAST LIMIT 5"
)

# Order line amounts by province and region, from which approx_median_report estimates medians.
AMOUNTS_BY_PLACE = " UNION ALL ".join(f"""
SELECT '{level}' AS level, id AS place_id, {level}_name AS place_name, order_id, final_total_amount
FROM {YEAR_LINES} JOIN {latest(f"dim_{level}")} ON id = {level}_id WHERE final_total_amount IS NOT NULL
""" for level in ("province", "region"))

ORDER_MEDIAN_REPORT = f"""
SELECT level, place_id, place_name, count(*) AS order_count, median(CAST(value AS DOUBLE)) AS median_order_amount
FROM (SELECT level, place_id, place_name, order_id, sum(final_total_amount) AS value
      FROM ({AMOUNTS_BY_PLACE}) WHERE order_id IS NOT NULL GROUP BY ALL)
GROUP BY ALL
"""

MONTHLY_AMOUNT_QUARTILES = f"""
SELECT region_id, CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       count(*) AS line_count, quantile_cont({_AMOUNT}, 0.25) AS lower_quartile,
       quantile_cont({_AMOUNT}, 0.5) AS median_amount, quantile_cont({_AMOUNT}, 0.75) AS upper_quartile
FROM fact_order_detail
WHERE order_date IS NOT NULL AND final_total_amount IS NOT NULL AND region_id IN (SELECT id FROM {latest("dim_region")})
GROUP BY ALL
"""
