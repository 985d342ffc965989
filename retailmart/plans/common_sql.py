"""DuckDB SQL fragments shared by the reference queries. Tables are referenced by name."""


def latest(table: str) -> str:
    """Return a subquery that selects a table's latest ``etl_date`` partition."""
    return (
        f"(SELECT * FROM {table} WHERE etl_date = (SELECT max(etl_date) FROM {table}))"
    )


YEAR_LINES = "(SELECT * FROM fact_order_detail WHERE year(order_date) = 2020)"

PURCHASE_LINES = f"""(
SELECT user_id, sku_id, order_date, l.etl_date AS line_load, h.etl_date AS header_load
FROM fact_order_detail l JOIN fact_order_info h USING (order_id)
WHERE user_id IS NOT NULL AND sku_id IN (SELECT id FROM {latest("dim_sku_info")})
)"""

FILE_PAIRS = """(
SELECT CAST(split_part(digits, ',', 1) AS BIGINT) AS user_id, CAST(split_part(digits, ',', 2) AS BIGINT) AS sku_id,
       split_part(digits, ',', 2) AS sku_label, file_name, line_no
FROM (SELECT *, replace(line_text, '"', '') AS digits FROM pair_csv_lines
      WHERE regexp_full_match(line_text, '([0-9]{1,18}|"[0-9]{1,18}"),([0-9]{1,18}|"[0-9]{1,18}")'))
)"""
