"""DuckDB statements that restate the sales reports, for checking them.

Each constant is the body of one query over the names defined in
:mod:`greenmarket.operators.star_schema_sql`.
"""

from greenmarket.functions.sql_text import amount, measure, ratio, rounded, share

_SALES_MONTHS = f"""
  SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month,
         sum({amount('gross_revenue_rmb')}) AS s_gross, sum({measure('quantity_sold_kg')}) AS s_qty,
         CAST(count(*) AS BIGINT) AS n
  FROM fact WHERE txn_type = 'sale' GROUP BY 1"""

MONTHLY_REVENUE_SQL = f"""
WITH m AS ({_SALES_MONTHS}),
g AS (SELECT *, lag(s_gross) OVER (ORDER BY month) AS prev FROM m)
SELECT month, {rounded('s_gross', 2)} AS revenue, {rounded('s_qty', 2)} AS volume_kg, n AS transactions,
       CAST(prev AS DOUBLE) AS prev_month_revenue, {share('s_gross - prev', 'prev', 2)} AS mom_growth_pct
FROM g"""

MONTHLY_VOLUME_SQL = f"""
WITH m AS ({_SALES_MONTHS})
SELECT month, {rounded('s_gross', 2)} AS revenue, {rounded('s_qty', 2)} AS volume_kg, n AS transactions FROM m"""

SAME_MONTH_YOY_GROWTH_SQL = f"""
WITH m AS ({_SALES_MONTHS})
SELECT a.month, {rounded('a.s_gross', 2)} AS revenue, CAST(b.s_gross AS DOUBLE) AS last_year_revenue,
       {share('a.s_gross - b.s_gross', 'b.s_gross', 2)} AS yoy_growth_pct
FROM m a LEFT JOIN m b ON b.month = CAST(a.month - INTERVAL 12 MONTH AS DATE)"""

SALES_KPIS_SQL = f"""
WITH s AS (SELECT * FROM fact WHERE txn_type = 'sale'),
t AS (
  SELECT count(*) AS n, count(DISTINCT sale_date) AS days, count(DISTINCT item_code) AS items,
         sum({measure('quantity_sold_kg')}) AS s_qty, sum({amount('gross_revenue_rmb')}) AS s_gross,
         sum({measure('unit_price_rmb_kg')}) AS s_price, count(*) FILTER (WHERE has_discount) AS n_disc,
         count(*) FILTER (WHERE txn_type = 'return') AS n_ret
  FROM s)
SELECT CAST(n AS BIGINT) AS total_transactions, CAST(days AS BIGINT) AS trading_days,
       CAST(items AS BIGINT) AS active_skus, {rounded('s_qty', 0)} AS total_volume_kg,
       {rounded('s_gross', 0)} AS total_gross_revenue_rmb, {ratio('s_price', 'n', 2)} AS avg_selling_price,
       {ratio('s_gross', 'days', 0)} AS avg_daily_revenue_rmb, {share('n_disc', 'n', 2)} AS discount_rate_pct,
       {share('n_ret', 'n', 2)} AS return_rate_pct
FROM t"""

_JOINED_SALES = """
  SELECT f.*, d.item_name, d.category_name, d.category_slug, d.loss_rate_pct
  FROM fact f JOIN dim_product d ON f.item_code = d.item_code
  WHERE f.txn_type = 'sale'"""

REVENUE_BY_CATEGORY_SQL = f"""
WITH j AS ({_JOINED_SALES}),
g AS (
  SELECT category_name, category_slug, sum({amount('gross_revenue_rmb')}) AS s_gross,
         sum({measure('quantity_sold_kg')}) AS s_qty, count(*) AS n, count(DISTINCT item_code) AS items,
         sum({measure('unit_price_rmb_kg')}) AS s_price
  FROM j GROUP BY ALL),
t AS (SELECT *, sum(s_gross) OVER () AS total FROM g)
SELECT category_name, category_slug, {rounded('s_gross', 2)} AS revenue_total, {rounded('s_qty', 2)} AS volume_kg,
       CAST(n AS BIGINT) AS transactions, CAST(items AS BIGINT) AS sku_count,
       {ratio('s_price', 'n', 2)} AS avg_price_per_kg, {share('s_gross', 'total', 2)} AS revenue_share_pct
FROM t"""

CATEGORY_PRICE_PROFILE_SQL = f"""
WITH j AS ({_JOINED_SALES})
SELECT category_name, {rounded('sum(' + amount('gross_revenue_rmb') + ')', 2)} AS revenue,
       {ratio('sum(' + measure('unit_price_rmb_kg') + ')', 'count(*)', 2)} AS avg_price,
       {rounded('sum(' + measure('quantity_sold_kg') + ')', 2)} AS volume_kg
FROM j GROUP BY category_name"""

_CATEGORY_MONTHS = f"""
  SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, category_name,
         sum({amount('gross_revenue_rmb')}) AS s_gross
  FROM ({_JOINED_SALES}) j GROUP BY 1, 2"""

CATEGORY_MONTHLY_GROWTH_SQL = f"""
WITH m AS ({_CATEGORY_MONTHS}),
g AS (SELECT *, lag(s_gross) OVER (PARTITION BY category_name ORDER BY month) AS prev FROM m)
SELECT category_name, month, {rounded('s_gross', 2)} AS revenue, CAST(prev AS DOUBLE) AS prev_month_revenue,
       {share('s_gross - prev', 'prev', 2)} AS mom_growth_pct
FROM g"""

CATEGORY_SHARE_BY_MONTH_SQL = f"""
WITH m AS ({_CATEGORY_MONTHS}),
t AS (SELECT *, sum(s_gross) OVER (PARTITION BY month) AS total FROM m)
SELECT month, category_name, {rounded('s_gross', 2)} AS revenue, {share('s_gross', 'total', 2)} AS share_pct
FROM t"""

_WEEKDAY_NAME = "strftime(sale_date, '%a')"

SALES_BY_WEEKDAY_SQL = f"""
WITH g AS (
  SELECT CAST(dayofweek(sale_date) AS INTEGER) AS day_num, min({_WEEKDAY_NAME}) AS day_name,
         sum({amount('gross_revenue_rmb')}) AS s_gross, sum({measure('quantity_sold_kg')}) AS s_qty,
         count(*) AS n
  FROM fact WHERE txn_type = 'sale' GROUP BY 1),
t AS (SELECT *, sum(n) OVER () AS total FROM g)
SELECT day_name, day_num, CASE WHEN day_num IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS day_type,
       CAST(n AS BIGINT) AS transactions, {rounded('s_gross', 2)} AS revenue_total,
       {ratio('s_gross', 'n', 4)} AS avg_ticket, {ratio('s_qty', 'n', 4)} AS avg_qty_kg,
       {share('n', 'total', 2)} AS pct_transactions
FROM t"""

WEEKDAY_HOUR_COUNTS_SQL = f"""
SELECT min({_WEEKDAY_NAME}) AS day_name, CAST(dayofweek(sale_date) AS INTEGER) AS day_num, sale_hour,
       CAST(count(*) AS BIGINT) AS transactions
FROM fact WHERE txn_type = 'sale' GROUP BY 2, 3"""

BUSIEST_HOURS_PER_WEEKDAY_SQL = f"""
WITH c AS ({WEEKDAY_HOUR_COUNTS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY day_num ORDER BY transactions DESC, sale_hour) AS hour_rank
      FROM c WHERE sale_hour IS NOT NULL)
SELECT day_num, day_name, CAST(hour_rank AS INTEGER) AS hour_rank, sale_hour, transactions FROM r
WHERE hour_rank <= 3"""

WEEKDAY_HOUR_PIVOT_SQL = f"""
WITH c AS ({WEEKDAY_HOUR_COUNTS_SQL}),
week(position, day_num, day_name) AS (VALUES (0, 1, 'Mon'), (1, 2, 'Tue'), (2, 3, 'Wed'), (3, 4, 'Thu'),
                                             (4, 5, 'Fri'), (5, 6, 'Sat'), (6, 0, 'Sun'))
SELECT w.day_name,
       {', '.join(f"CAST(sum(c.transactions) FILTER (WHERE c.sale_hour = {h}) AS BIGINT) AS h{h:02d}"
                  for h in range(24))}
FROM week w LEFT JOIN c ON c.day_num = w.day_num
GROUP BY w.position, w.day_name"""
