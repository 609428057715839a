"""DuckDB statements that restate the returns and discount reports."""

from greenmarket.functions.sql_text import amount, measure, ratio, rounded, share

NET_RETURNS_SUMMARY_SQL = f"""
WITH g AS (
  SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, count(*) AS lines,
         count(*) FILTER (WHERE txn_type = 'return') AS return_lines,
         sum(txn_sign * {measure('quantity_sold_kg')}) AS s_qty, sum(txn_sign * {amount('gross_revenue_rmb')}) AS s_gross
  FROM fact GROUP BY 1)
SELECT month, CAST(lines AS BIGINT) AS lines, CAST(return_lines AS BIGINT) AS return_lines,
       {share('return_lines', 'lines', 2)} AS return_rate_pct, {rounded('s_qty', 2)} AS net_volume_kg,
       {rounded('s_gross', 2)} AS net_revenue
FROM g"""

RETURNS_BY_ITEM_SQL = f"""
WITH g AS (
  SELECT item_code, count(*) FILTER (WHERE txn_type = 'sale') AS sale_lines,
         count(*) FILTER (WHERE txn_type = 'return') AS return_lines,
         sum(CASE WHEN txn_type = 'return' THEN {measure('quantity_sold_kg')} END) AS s_ret
  FROM fact WHERE txn_type IN ('sale', 'return') GROUP BY 1)
SELECT item_code, CAST(sale_lines AS BIGINT) AS sale_lines, CAST(return_lines AS BIGINT) AS return_lines,
       {share('return_lines', 'sale_lines + return_lines', 2)} AS return_rate_pct,
       coalesce({rounded('s_ret', 2)}, 0.0) AS returned_kg
FROM g"""

DISCOUNT_RATE_BY_MONTH_CATEGORY_SQL = f"""
WITH g AS (
  SELECT CAST(date_trunc('month', f.sale_date) AS DATE) AS month, d.category_name, count(*) AS n,
         count(*) FILTER (WHERE f.has_discount) AS n_disc,
         sum(CASE WHEN f.has_discount THEN {measure('f.unit_price_rmb_kg')} END) AS s_disc,
         sum(CASE WHEN NOT f.has_discount THEN {measure('f.unit_price_rmb_kg')} END) AS s_full
  FROM fact f JOIN dim_product d ON f.item_code = d.item_code
  WHERE f.txn_type = 'sale' GROUP BY 1, 2)
SELECT month, category_name, CAST(n AS BIGINT) AS transactions, CAST(n_disc AS BIGINT) AS discounted,
       {share('n_disc', 'n', 2)} AS discount_rate_pct, {ratio('s_disc', 'n_disc', 2)} AS avg_price_discounted,
       {ratio('s_full', 'n - n_disc', 2)} AS avg_price_full
FROM g"""
