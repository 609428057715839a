"""DuckDB statements that restate the data-quality and validation queries."""

from greenmarket.functions.sql_text import amount

PRODUCT_COUNTS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS total_products,
       CAST(count(*) FILTER (WHERE loss_rate_pct IS NULL) AS BIGINT) AS missing_loss_rate
FROM dim_product"""

PRODUCTS_PER_CATEGORY_SQL = """
SELECT category_name, CAST(count(*) AS BIGINT) AS products FROM dim_product GROUP BY category_name"""

FACT_EXTENT_SQL = """
SELECT CAST(count(*) AS BIGINT) AS total_rows, min(sale_date) AS first_sale_date, max(sale_date) AS last_sale_date
FROM fact"""

REVENUE_SANITY_SQL = f"""
SELECT CAST(sum({amount('gross_revenue_rmb')}) AS DOUBLE) AS total_gross_revenue,
       CAST(sum({amount('net_revenue_rmb')}) AS DOUBLE) AS total_net_revenue,
       CAST(count(DISTINCT item_code) AS BIGINT) AS unique_products,
       CAST(count(DISTINCT sale_date) AS BIGINT) AS trading_days
FROM fact WHERE txn_type = 'sale'"""

RAW_ROW_COUNTS_SQL = """
SELECT 'RAW_PRODUCTS' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM products
UNION ALL SELECT 'RAW_SALES', CAST(count(*) AS BIGINT) FROM sales
UNION ALL SELECT 'RAW_WHOLESALE_PRICES', CAST(count(*) AS BIGINT) FROM costs
UNION ALL SELECT 'RAW_LOSS_RATES', CAST(count(*) AS BIGINT) FROM loss_rates"""

_PROFILED = {
    "raw_products": ("item_code", "item_name", "category_code", "category_name"),
    "raw_sales": ("sale_date", "sale_time", "item_code", "quantity_sold_kg", "unit_price_rmb_kg", "sale_or_return",
                  "discount_yn"),
    "raw_wholesale_prices": ("price_date", "item_code", "wholesale_price_rmb_kg"),
    "raw_loss_rates": ("item_code", "item_name", "loss_rate_pct"),
}

RAW_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS rows, "
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS nulls, "
    f"CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_values FROM {t}"
    for t, cols in _PROFILED.items() for c in cols)

DUPLICATE_SALES_LINES_SQL = """
SELECT sale_date, sale_time, item_code, quantity_sold_kg, unit_price_rmb_kg, sale_or_return, discount_yn,
       CAST(count(*) AS BIGINT) AS copies
FROM raw_sales GROUP BY ALL HAVING count(*) >= 2"""

KEY_INTEGRITY_REPORT_SQL = """
WITH codes AS (SELECT DISTINCT item_code FROM products WHERE item_code IS NOT NULL)
SELECT 'product_code_repeated' AS check_name, CAST(count(*) AS BIGINT) AS failing
  FROM (SELECT item_code FROM products WHERE item_code IS NOT NULL GROUP BY 1 HAVING count(*) > 1) x
UNION ALL SELECT 'loss_code_repeated', CAST(count(*) AS BIGINT)
  FROM (SELECT item_code FROM loss_rates WHERE item_code IS NOT NULL GROUP BY 1 HAVING count(*) > 1) x
UNION ALL SELECT 'cost_key_repeated', CAST(count(*) AS BIGINT)
  FROM (SELECT price_date, item_code FROM costs GROUP BY 1, 2 HAVING count(*) > 1) x
UNION ALL SELECT 'sale_item_unknown', CAST(count(*) AS BIGINT)
  FROM sales s WHERE s.item_code IS NOT NULL AND s.item_code NOT IN (SELECT item_code FROM codes)
UNION ALL SELECT 'cost_item_unknown', CAST(count(*) AS BIGINT)
  FROM costs s WHERE s.item_code IS NOT NULL AND s.item_code NOT IN (SELECT item_code FROM codes)
UNION ALL SELECT 'loss_item_unknown', CAST(count(*) AS BIGINT)
  FROM loss_rates s WHERE s.item_code IS NOT NULL AND s.item_code NOT IN (SELECT item_code FROM codes)
UNION ALL SELECT 'product_without_loss_rate', CAST(count(*) AS BIGINT)
  FROM codes c WHERE c.item_code NOT IN (SELECT item_code FROM loss_rates WHERE item_code IS NOT NULL)
UNION ALL SELECT 'sale_without_cost', CAST(count(*) AS BIGINT)
  FROM fact WHERE txn_type = 'sale' AND wholesale_price_rmb_kg IS NULL"""
