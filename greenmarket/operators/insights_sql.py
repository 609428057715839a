"""DuckDB statements that restate the further analyses with exact answers."""

from greenmarket.functions.sql_text import amount, measure, ratio, rounded

SHRINKAGE_COST_BY_ITEM_SQL = f"""
WITH g AS (
  SELECT item_code, count(*) AS lines, sum({measure('quantity_sold_kg')}) AS s_qty,
         sum({amount('effective_qty_kg')}) AS s_eff,
         sum({amount('gross_revenue_rmb')}) - sum({amount('net_revenue_rmb')}) AS s_lost_rev,
         sum(({measure('quantity_sold_kg')} - {amount('effective_qty_kg')}) * {measure('wholesale_price_rmb_kg')})
           AS s_lost_cost
  FROM fact WHERE txn_type = 'sale' AND wholesale_price_rmb_kg IS NOT NULL GROUP BY item_code)
SELECT item_code, CAST(lines AS BIGINT) AS lines, {rounded('s_qty', 2)} AS sold_kg,
       {rounded('s_qty - s_eff', 2)} AS lost_kg, {rounded('s_lost_rev', 2)} AS lost_revenue_rmb,
       {rounded('s_lost_cost', 2)} AS lost_cost_rmb
FROM g"""

DISCOUNT_UPLIFT_BY_CATEGORY_SQL = f"""
WITH g AS (
  SELECT CAST(date_trunc('month', f.sale_date) AS DATE) AS month, d.category_name,
         count(*) FILTER (WHERE f.has_discount) AS n_disc, count(*) FILTER (WHERE NOT f.has_discount) AS n_full,
         coalesce(sum(CASE WHEN f.has_discount THEN {measure('f.quantity_sold_kg')} END), 0) AS s_disc,
         coalesce(sum(CASE WHEN NOT f.has_discount THEN {measure('f.quantity_sold_kg')} END), 0) AS s_full
  FROM fact f JOIN dim_product d ON f.item_code = d.item_code
  WHERE f.txn_type = 'sale' GROUP BY 1, 2)
SELECT month, category_name, CAST(n_disc AS BIGINT) AS discounted_lines, CAST(n_full AS BIGINT) AS full_price_lines,
       {ratio('s_disc', 'n_disc', 4)} AS kg_per_discounted_line, {ratio('s_full', 'n_full', 4)} AS kg_per_full_price_line,
       CASE WHEN n_disc > 0 AND n_full > 0
            THEN {ratio('(s_disc * n_full - s_full * n_disc) * 100', 's_full * n_disc', 2)} END AS uplift_pct
FROM g"""
