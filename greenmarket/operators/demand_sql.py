"""DuckDB statements that restate the demand series and calendar reports."""

from greenmarket.functions.sql_text import amount, measure, ratio, rounded

DAILY_ITEM_VOLUME_SQL = f"""
SELECT sale_date, item_code, {rounded('sum(' + measure('quantity_sold_kg') + ')', 4)} AS volume_kg,
       {rounded('sum(' + amount('gross_revenue_rmb') + ')', 4)} AS revenue, CAST(count(*) AS BIGINT) AS lines
FROM fact WHERE txn_type = 'sale' GROUP BY sale_date, item_code"""

ITEM_ACTIVITY_SPAN_SQL = f"""
WITH g AS (
  SELECT item_code, min(sale_date) AS first_sale_date, max(sale_date) AS last_sale_date,
         count(DISTINCT sale_date) AS active_days
  FROM fact WHERE txn_type = 'sale' GROUP BY item_code)
SELECT item_code, first_sale_date, last_sale_date, CAST(active_days AS BIGINT) AS active_days,
       CAST(last_sale_date - first_sale_date + 1 AS INTEGER) AS span_days,
       {ratio('active_days', 'last_sale_date - first_sale_date + 1', 4)} AS active_share
FROM g"""

_CATEGORY_DAILY = f"""
  WITH j AS (
    SELECT f.sale_date, d.category_name, {measure('f.quantity_sold_kg')} AS qty
    FROM fact f JOIN dim_product d ON f.item_code = d.item_code
    WHERE f.txn_type = 'sale' AND f.sale_date BETWEEN DATE '2020-07-01' AND DATE '2023-06-30'),
  daily AS (SELECT sale_date AS date_day, category_name, sum(qty) AS s_qty FROM j GROUP BY 1, 2),
  cats AS (SELECT DISTINCT category_name FROM daily)
  SELECT c.date_day, k.category_name, coalesce(d.s_qty, 0) AS s_qty
  FROM dim_date c JOIN cats k ON true
  LEFT JOIN daily d ON d.date_day = c.date_day AND d.category_name IS NOT DISTINCT FROM k.category_name"""

CATEGORY_DEMAND_MOVING_AVERAGE_SQL = f"""
WITH g AS ({_CATEGORY_DAILY}),
w AS (
  SELECT *, sum(s_qty) OVER w7 AS s7, count(*) OVER w7 AS n7, sum(s_qty) OVER w28 AS s28, count(*) OVER w28 AS n28
  FROM g
  WINDOW w7 AS (PARTITION BY category_name ORDER BY date_day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
         w28 AS (PARTITION BY category_name ORDER BY date_day ROWS BETWEEN 27 PRECEDING AND CURRENT ROW))
SELECT date_day, category_name, {rounded('s_qty', 4)} AS volume_kg, {ratio('s7', 'n7', 4)} AS avg_7d_kg,
       {ratio('s28', 'n28', 4)} AS avg_28d_kg
FROM w"""

WEEKDAY_DEMAND_INDEX_SQL = f"""
WITH g AS ({_CATEGORY_DAILY}),
d AS (SELECT category_name, CAST(dayofweek(date_day) AS INTEGER) AS day_num, sum(s_qty) AS s_qty, count(*) AS days
      FROM g GROUP BY 1, 2),
t AS (SELECT *, sum(s_qty) OVER (PARTITION BY category_name) AS all_qty,
             sum(days) OVER (PARTITION BY category_name) AS all_days FROM d)
SELECT category_name, day_num, {ratio('s_qty', 'days', 4)} AS avg_daily_kg,
       {ratio('s_qty * all_days', 'days * all_qty', 4)} AS demand_index
FROM t"""

ITEM_DEMAND_MOVING_AVERAGE_SQL = f"""
WITH d AS (
  SELECT item_code, sale_date AS date_day, sum({measure('quantity_sold_kg')}) AS s_qty
  FROM fact WHERE txn_type = 'sale' AND item_code IS NOT NULL GROUP BY 1, 2),
spans AS (SELECT item_code, min(date_day) AS first, max(date_day) AS last FROM d GROUP BY 1),
grid AS (
  SELECT s.item_code, CAST(t.day AS DATE) AS date_day
  FROM spans s, range(s.first, s.last + INTERVAL 1 DAY, INTERVAL 1 DAY) t(day)),
dense AS (
  SELECT g.item_code, g.date_day, coalesce(d.s_qty, 0) AS s_qty
  FROM grid g LEFT JOIN d ON d.item_code = g.item_code AND d.date_day = g.date_day),
w AS (
  SELECT *, sum(s_qty) OVER w7 AS s7, count(*) OVER w7 AS n7 FROM dense
  WINDOW w7 AS (PARTITION BY item_code ORDER BY date_day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))
SELECT item_code, date_day, {rounded('s_qty', 4)} AS volume_kg, {ratio('s7', 'n7', 4)} AS avg_7d_kg FROM w"""

FISCAL_PERIOD_REVENUE_SQL = f"""
SELECT c.fiscal_year, c.fiscal_quarter, c.season,
       {rounded('sum(' + amount('f.gross_revenue_rmb') + ')', 2)} AS revenue,
       {rounded('sum(' + measure('f.quantity_sold_kg') + ')', 2)} AS volume_kg,
       CAST(count(*) AS BIGINT) AS transactions, CAST(count(DISTINCT f.sale_date) AS BIGINT) AS trading_days
FROM fact f JOIN dim_date c ON f.date_key = c.date_key
WHERE f.txn_type = 'sale'
GROUP BY 1, 2, 3"""
