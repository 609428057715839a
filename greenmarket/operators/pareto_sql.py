"""DuckDB statements that restate product revenue and the ABC analysis."""

from greenmarket.functions.sql_text import amount, measure, rounded, share

PRODUCT_REVENUE_SQL = f"""
SELECT f.item_code, d.item_name, d.category_name, d.category_slug, d.loss_rate_pct,
       {rounded('sum(' + amount('f.gross_revenue_rmb') + ')', 2)} AS total_revenue,
       {rounded('sum(' + measure('f.quantity_sold_kg') + ')', 2)} AS total_volume_kg,
       CAST(count(*) AS BIGINT) AS transactions, CAST(count(DISTINCT f.sale_date) AS BIGINT) AS active_days
FROM fact f JOIN dim_product d ON f.item_code = d.item_code
WHERE f.txn_type = 'sale'
GROUP BY f.item_code, d.item_name, d.category_name, d.category_slug, d.loss_rate_pct"""

_ORDER = ("total_revenue DESC, item_code ASC NULLS FIRST, item_name ASC NULLS FIRST, "
          "loss_rate_pct ASC NULLS FIRST, category_name ASC NULLS FIRST, category_slug ASC NULLS FIRST")

_CLASS = """CASE WHEN total > 0 AND cum <= total * 0.70 THEN 'A'
            WHEN total > 0 AND cum <= total * 0.90 THEN 'B' ELSE 'C' END"""

ABC_CLASSIFICATION_SQL = f"""
WITH r AS ({PRODUCT_REVENUE_SQL}),
w AS (
  SELECT *, CAST(total_revenue AS DECIMAL(38,2)) AS rev,
         sum(CAST(total_revenue AS DECIMAL(38,2))) OVER (ORDER BY {_ORDER}
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
         sum(CAST(total_revenue AS DECIMAL(38,2))) OVER () AS total,
         row_number() OVER (ORDER BY {_ORDER}) AS rank
  FROM r)
SELECT CAST(rank AS INTEGER) AS revenue_rank, item_code, item_name, category_name, category_slug, total_revenue,
       total_volume_kg, transactions, active_days, loss_rate_pct, {share('rev', 'total', 4)} AS revenue_share_pct,
       {share('cum', 'total', 2)} AS cumulative_share_pct, {_CLASS} AS abc_class,
       CASE WHEN active_days > 0 AND CAST(total_volume_kg AS DECIMAL(38,2)) >= active_days * 5 THEN 'Fast'
            WHEN active_days > 0 AND CAST(total_volume_kg AS DECIMAL(38,2)) >= active_days * 1 THEN 'Medium'
            ELSE 'Slow' END AS velocity_class
FROM w"""

ABC_SUMMARY_SQL = f"""
WITH a AS ({ABC_CLASSIFICATION_SQL}),
g AS (SELECT abc_class, count(*) AS n, sum({amount('revenue_share_pct')}) AS s_share FROM a GROUP BY 1),
t AS (SELECT *, sum(n) OVER () AS total FROM g)
SELECT abc_class, CAST(n AS BIGINT) AS sku_count, {share('n', 'total', 1)} AS sku_pct,
       {rounded('s_share', 1)} AS revenue_pct
FROM t"""

ABC_REVENUE_MIX_SQL = f"""
SELECT abc_class, sku_count AS products, revenue_pct FROM ({ABC_SUMMARY_SQL}) s"""

ABC_BY_CATEGORY_SQL = f"""
SELECT category_name, CAST(count(*) FILTER (WHERE abc_class = 'A') AS BIGINT) AS class_a,
       CAST(count(*) FILTER (WHERE abc_class = 'B') AS BIGINT) AS class_b,
       CAST(count(*) FILTER (WHERE abc_class = 'C') AS BIGINT) AS class_c
FROM ({ABC_CLASSIFICATION_SQL}) a GROUP BY category_name"""

_CAT_ORDER = ("total_revenue DESC, item_code ASC NULLS FIRST, item_name ASC NULLS FIRST, "
              "loss_rate_pct ASC NULLS FIRST, category_slug ASC NULLS FIRST")

ABC_WITHIN_CATEGORY_SQL = f"""
WITH r AS ({PRODUCT_REVENUE_SQL}),
w AS (
  SELECT *, sum(CAST(total_revenue AS DECIMAL(38,2))) OVER (PARTITION BY category_name ORDER BY {_CAT_ORDER}
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
         sum(CAST(total_revenue AS DECIMAL(38,2))) OVER (PARTITION BY category_name) AS total,
         row_number() OVER (PARTITION BY category_name ORDER BY {_CAT_ORDER}) AS rank
  FROM r)
SELECT category_name, CAST(rank AS INTEGER) AS category_rank, item_code, item_name, total_revenue,
       {share('cum', 'total', 2)} AS cumulative_share_pct, {_CLASS} AS abc_class
FROM w"""

TOP_ITEMS_PER_CATEGORY_SQL = f"""
WITH r AS ({PRODUCT_REVENUE_SQL}),
w AS (SELECT *, row_number() OVER (PARTITION BY category_name ORDER BY {_CAT_ORDER}) AS rank FROM r)
SELECT category_name, CAST(rank AS INTEGER) AS item_rank, item_code, item_name, total_revenue FROM w
WHERE rank <= 10"""

ABC_FISCAL_YEAR_MIGRATION_SQL = f"""
WITH s AS (
  SELECT f.item_code, f.gross_revenue_rmb,
         CASE WHEN month(f.sale_date) >= 7 THEN year(f.sale_date) ELSE year(f.sale_date) - 1 END AS fy
  FROM fact f JOIN dim_product d ON f.item_code = d.item_code
  WHERE f.txn_type = 'sale' AND f.sale_date BETWEEN DATE '2020-07-01' AND DATE '2023-06-30'),
r AS (SELECT fy, item_code, round(sum({amount('gross_revenue_rmb')}), 2) AS revenue FROM s GROUP BY 1, 2),
w AS (
  SELECT *, sum(revenue) OVER (PARTITION BY fy ORDER BY revenue DESC, item_code ASC NULLS FIRST
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
         sum(revenue) OVER (PARTITION BY fy) AS total
  FROM r),
c AS (SELECT fy, item_code, {_CLASS} AS cls FROM w),
pairs2 AS (
  SELECT y.fy, x.item_code, coalesce(a.cls, 'N') AS class_from, coalesce(b.cls, 'N') AS class_to
  FROM (VALUES (2020), (2021)) y(fy)
  JOIN (SELECT DISTINCT fy, item_code FROM c) x ON x.fy IN (y.fy, y.fy + 1)
  LEFT JOIN c a ON a.fy = y.fy AND a.item_code IS NOT DISTINCT FROM x.item_code
  LEFT JOIN c b ON b.fy = y.fy + 1 AND b.item_code IS NOT DISTINCT FROM x.item_code),
dedup AS (SELECT DISTINCT fy, item_code, class_from, class_to FROM pairs2)
SELECT fy || '-' || (fy + 1) AS fiscal_year_from, (fy + 1) || '-' || (fy + 2) AS fiscal_year_to,
       class_from, class_to, CAST(count(*) AS BIGINT) AS items
FROM dedup GROUP BY fy, class_from, class_to"""

