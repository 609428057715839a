"""The five reporting views as Spark SQL over the stored fact and product dimension.

The catalog keeps the text of a view, so any session can query it and sees the
tables as they are at that moment.  Each view returns the same rows as the
report of its name in ``operators``; the tests compare them.

Money and weights are summed as whole units, 10^-4 RMB and 10^-6 kg or RMB/kg,
and rounded once, halves away from zero.
"""

from __future__ import annotations

from greenmarket.functions.calendar import WEEKDAY_NAMES
from greenmarket.operators.pareto import ABC_CUTS, VELOCITY_CUTS

FACT = "analytics.fact_sales"
PRODUCTS = "analytics.dim_product"


def _units(column: str, places: int = 6) -> str:
    """Sum of a measure in whole units of 10^-places; infinite values are left out."""
    return f"sum(CASE WHEN abs({column}) < DOUBLE('Infinity') THEN CAST(rint({column} * 1e{places}) AS BIGINT) END)"


def _ratio(n: str, d: str, places: int) -> str:
    """n / d of whole numbers, d not negative, rounded halves away from zero; NULL where d is 0."""
    n, d = (f"CAST({x} AS DECIMAL(38,0))" for x in (n, d))
    return f"CAST(sign({n}) AS INT) * ((2 * abs({n}) * {10**places} + {d}) div nullif(2 * {d}, 0)) / 1e{places}"


def _rounded(total: str, unit: int, places: int = 2) -> str:
    return _ratio(total, str(10**unit), places)


_SUMS = f"count(*) AS n, {_units('gross_revenue_rmb', 4)} AS gross, {_units('quantity_sold_kg')} AS kg, {_units('unit_price_rmb_kg')} AS price"
_RESUMS = "sum(n) AS n, sum(gross) AS gross, sum(kg) AS kg, sum(price) AS price"

MONTHLY_REVENUE = f"""
WITH months AS (
  SELECT trunc(sale_date, 'month') AS month, {_SUMS} FROM {FACT} WHERE txn_type = 'sale' GROUP BY 1),
paired AS (SELECT *, lag(gross) OVER (ORDER BY month) AS earlier FROM months)
SELECT month, {_rounded('gross', 4)} AS revenue, {_rounded('kg', 6)} AS volume_kg, n AS transactions,
       earlier / 1e4 AS prev_month_revenue, {_ratio('100 * (gross - earlier)', 'earlier', 2)} AS mom_growth_pct
FROM paired"""

REVENUE_BY_CATEGORY = f"""
WITH items AS (SELECT item_code, {_SUMS} FROM {FACT} WHERE txn_type = 'sale' GROUP BY item_code),
categories AS (
  SELECT category_name, category_slug, {_RESUMS}, count(DISTINCT item_code) AS items
  FROM items JOIN {PRODUCTS} USING (item_code) GROUP BY category_name, category_slug)
SELECT category_name, category_slug, {_rounded('gross', 4)} AS revenue_total, {_rounded('kg', 6)} AS volume_kg,
       n AS transactions, items AS sku_count, {_ratio('price', 'n * 1000000', 2)} AS avg_price_per_kg,
       {_ratio('100 * gross', 'sum(gross) OVER ()', 2)} AS revenue_share_pct
FROM categories"""

SALES_BY_WEEKDAY = f"""
WITH days AS (
  SELECT dayofweek(sale_date) - 1 AS day_num, {_SUMS} FROM {FACT} WHERE txn_type = 'sale' GROUP BY 1)
SELECT element_at(array({', '.join(f"'{d}'" for d in WEEKDAY_NAMES)}), day_num + 1) AS day_name, day_num,
       CASE WHEN day_num IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS day_type, n AS transactions,
       {_rounded('gross', 4)} AS revenue_total, {_ratio('gross', 'n * 10000', 4)} AS avg_ticket,
       {_ratio('kg', 'n * 1000000', 4)} AS avg_qty_kg, {_ratio('100 * n', 'sum(n) OVER ()', 2)} AS pct_transactions
FROM days"""

# Cost is quantity times price, so its units are 10^-12 RMB.
MARGIN_TREND = f"""
WITH items AS (
  SELECT trunc(sale_date, 'month') AS month_start, item_code, {_units('gross_revenue_rmb', 4)} AS gross,
         sum(try_cast(quantity_sold_kg AS DECIMAL(16,6)) * try_cast(wholesale_price_rmb_kg AS DECIMAL(16,6))) AS cost,
         {_units('margin_pct', 2)} AS margin, count(margin_pct) AS margins
  FROM {FACT} WHERE txn_type = 'sale' AND wholesale_price_rmb_kg IS NOT NULL GROUP BY 1, 2),
categories AS (
  SELECT month_start, category_name, sum(gross) AS gross, sum(cost) AS cost, sum(margin) AS margin, sum(margins) AS margins
  FROM items JOIN {PRODUCTS} USING (item_code) GROUP BY month_start, category_name)
SELECT month_start, category_name, {_ratio('margin', 'margins * 100', 2)} AS avg_margin_pct,
       CAST(round(CAST(gross AS DECIMAL(26,0)) / 10000 - cost, 2) AS DOUBLE) AS total_gross_profit,
       {_rounded('gross', 4)} AS total_revenue
FROM categories"""

_IN_BAND = "PARTITION BY band ORDER BY cents DESC, item_code, item_name, loss_rate_pct, category_name, category_slug"

ABC_CLASSIFICATION = f"""
WITH item_days AS (SELECT item_code, sale_date, {_SUMS} FROM {FACT} WHERE txn_type = 'sale' GROUP BY item_code, sale_date),
items AS (SELECT item_code, {_RESUMS}, count(sale_date) AS active_days FROM item_days GROUP BY item_code),
listed AS (
  SELECT item_code, item_name, category_name, category_slug, loss_rate_pct, count(*) AS listings
  FROM {PRODUCTS} GROUP BY item_code, item_name, category_name, category_slug, loss_rate_pct),
products AS (
  SELECT item_code, item_name, category_name, category_slug, loss_rate_pct, n * listings AS n, gross * listings AS gross,
         kg * listings AS kg, active_days
  FROM items JOIN listed USING (item_code)),
priced AS (SELECT *, {_rounded('gross', 4)} AS total_revenue, {_rounded('kg', 6)} AS total_volume_kg FROM products),
banded AS (
  SELECT *, CAST(round(total_revenue * 100) AS BIGINT) AS cents, CAST(floor(log1p(total_revenue) * 200) AS INT) AS band FROM priced),
bands AS (SELECT band, sum(cents) AS band_cents, count(*) AS band_rows FROM banded GROUP BY band),
higher AS (
  SELECT band, sum(band_cents) OVER () AS total,
         coalesce(sum(band_cents) OVER (ORDER BY band DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS cents_before,
         coalesce(sum(band_rows) OVER (ORDER BY band DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS rows_before
  FROM bands),
ranked AS (
  SELECT *, cents_before + sum(cents) OVER ({_IN_BAND} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
         CAST(rows_before + row_number() OVER ({_IN_BAND}) AS INT) AS revenue_rank
  FROM banded JOIN higher USING (band))
SELECT revenue_rank, item_code, item_name, category_name, category_slug, total_revenue, total_volume_kg, n AS transactions,
       active_days, loss_rate_pct, {_ratio('100 * cents', 'total', 4)} AS revenue_share_pct,
       {_ratio('100 * cum', 'total', 2)} AS cumulative_share_pct,
       CASE WHEN total > 0 AND cum <= total * {ABC_CUTS[0]} THEN 'A' WHEN total > 0 AND cum <= total * {ABC_CUTS[1]} THEN 'B' ELSE 'C' END AS abc_class,
       CASE WHEN total_volume_kg >= active_days * {VELOCITY_CUTS[0]} THEN 'Fast'
            WHEN total_volume_kg >= active_days * {VELOCITY_CUTS[1]} THEN 'Medium' ELSE 'Slow' END AS velocity_class
FROM ranked"""

REPORTING_VIEWS = {
    "vw_monthly_revenue": MONTHLY_REVENUE,
    "vw_revenue_by_category": REVENUE_BY_CATEGORY,
    "vw_sales_by_weekday": SALES_BY_WEEKDAY,
    "vw_margin_trend": MARGIN_TREND,
    "vw_abc_classification": ABC_CLASSIFICATION,
}
