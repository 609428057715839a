"""DuckDB statements that restate the clustering features."""

from greenmarket.functions.sql_text import amount, measure, ratio, rounded

PRODUCT_FEATURES_SQL = f"""
SELECT f.item_code, d.item_name, d.category_name,
       {ratio('sum(' + measure('f.unit_price_rmb_kg') + ')', 'count(*)', 3)} AS avg_price,
       {rounded('sum(' + measure('f.quantity_sold_kg') + ')', 2)} AS total_volume,
       {rounded('sum(' + amount('f.gross_revenue_rmb') + ')', 2)} AS total_revenue,
       CAST(count(DISTINCT f.sale_date) AS BIGINT) AS active_days
FROM fact f JOIN dim_product d ON f.item_code = d.item_code
WHERE f.txn_type = 'sale'
GROUP BY f.item_code, d.item_name, d.category_name"""

DELISTING_CANDIDATES_SQL = f"""
SELECT * FROM ({PRODUCT_FEATURES_SQL}) p
WHERE avg_price > 40 AND active_days > 0 AND CAST(total_volume AS DECIMAL(38,2)) < active_days"""
