"""DuckDB statements that restate the margin, cost and shrinkage reports."""

from greenmarket.functions.sql_text import amount, measure, ratio, rounded, share

_COSTED = """
  SELECT f.*, CAST(date_trunc('month', f.sale_date) AS DATE) AS month_start
  FROM fact f WHERE f.txn_type = 'sale' AND f.wholesale_price_rmb_kg IS NOT NULL"""

_COSTED_JOINED = f"""
  SELECT c.*, d.category_name FROM ({_COSTED}) c JOIN dim_product d ON c.item_code = d.item_code"""

_COST_SUMS = f"""count(*) AS n, sum({amount('gross_revenue_rmb')}) AS s_gross, sum({amount('net_revenue_rmb')}) AS s_net,
         sum({measure('quantity_sold_kg')} * {measure('wholesale_price_rmb_kg')}) AS s_cost_value,
         sum({measure('unit_price_rmb_kg')}) AS s_price, sum({measure('wholesale_price_rmb_kg')}) AS s_cost,
         sum(CAST(margin_pct AS DECIMAL(38,2))) AS s_margin, count(margin_pct) AS n_margin"""

_MARGIN_COLUMNS = f"""{ratio('s_margin', 'n_margin', 2)} AS avg_margin_pct,
       {rounded('s_gross - s_cost_value', 2)} AS total_gross_profit, {rounded('s_gross', 2)} AS total_revenue"""

_SPREAD_COLUMNS = f"""{ratio('s_price', 'n', 3)} AS avg_selling_price, {ratio('s_cost', 'n', 3)} AS avg_wholesale_price,
       {ratio('s_price - s_cost', 'n', 3)} AS avg_spread, {share('s_price - s_cost', 's_cost', 2)} AS spread_pct"""

MARGIN_TREND_SQL = f"""
WITH g AS (SELECT month_start, category_name, {_COST_SUMS} FROM ({_COSTED_JOINED}) j GROUP BY 1, 2)
SELECT month_start, category_name, {_MARGIN_COLUMNS} FROM g"""

MARGIN_BY_CATEGORY_SQL = f"""
WITH g AS (SELECT category_name, {_COST_SUMS} FROM ({_COSTED_JOINED}) j GROUP BY 1)
SELECT category_name, {_MARGIN_COLUMNS} FROM g"""

PRICE_SPREAD_SQL = f"""
WITH g AS (SELECT month_start, {_COST_SUMS} FROM ({_COSTED}) c GROUP BY 1)
SELECT month_start, {_SPREAD_COLUMNS} FROM g"""

PRICE_SPREAD_BY_CATEGORY_SQL = f"""
WITH g AS (SELECT month_start, category_name, {_COST_SUMS} FROM ({_COSTED_JOINED}) j GROUP BY 1, 2)
SELECT month_start, category_name, {_SPREAD_COLUMNS} FROM g"""

LOSS_ADJUSTED_PNL_SQL = f"""
WITH g AS (SELECT month_start, category_name, {_COST_SUMS} FROM ({_COSTED_JOINED}) j GROUP BY 1, 2)
SELECT month_start, category_name, {rounded('s_gross', 2)} AS gross_revenue, {rounded('s_net', 2)} AS net_revenue,
       {rounded('s_gross - s_net', 2)} AS shrinkage, {rounded('s_cost_value', 2)} AS cost,
       {rounded('s_net - s_cost_value', 2)} AS profit
FROM g"""

BELOW_COST_SALES_BY_ITEM_SQL = f"""
SELECT item_code, CAST(count(*) AS BIGINT) AS lines, {rounded('sum(' + measure('quantity_sold_kg') + ')', 2)} AS volume_kg,
       {rounded('sum(' + measure('quantity_sold_kg') + ' * (' + measure('wholesale_price_rmb_kg') + ' - '
                + measure('unit_price_rmb_kg') + '))', 2)} AS shortfall_rmb
FROM ({_COSTED}) c WHERE unit_price_rmb_kg < wholesale_price_rmb_kg GROUP BY item_code"""

WHOLESALE_COST_TREND_SQL = f"""
WITH q AS (
  SELECT c.*, CAST(date_trunc('month', CAST(c.price_date AS DATE)) AS DATE) AS month_start
  FROM costs c
  WHERE regexp_full_match(c.price_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
    AND try_strptime(c.price_date, '%Y-%m-%d') IS NOT NULL AND c.wholesale_price_rmb_kg IS NOT NULL),
g AS (
  SELECT q.month_start, d.category_name, count(*) AS quotes, count(DISTINCT q.item_code) AS items,
         sum({measure('q.wholesale_price_rmb_kg')}) AS s_cost
  FROM q JOIN dim_product d ON q.item_code = d.item_code GROUP BY 1, 2)
SELECT month_start, category_name, CAST(quotes AS BIGINT) AS quotes, CAST(items AS BIGINT) AS items,
       {ratio('s_cost', 'quotes', 3)} AS avg_cost
FROM g"""

COST_COVERAGE_BY_MONTH_SQL = f"""
WITH g AS (
  SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, count(*) AS lines,
         count(wholesale_price_rmb_kg) AS costed_lines, count(*) FILTER (WHERE wholesale_price_rmb_kg = 0) AS zero_cost_lines
  FROM fact WHERE txn_type = 'sale' GROUP BY 1)
SELECT month, CAST(lines AS BIGINT) AS lines, CAST(costed_lines AS BIGINT) AS costed_lines,
       CAST(zero_cost_lines AS BIGINT) AS zero_cost_lines, {share('costed_lines', 'lines', 2)} AS coverage_pct
FROM g"""

