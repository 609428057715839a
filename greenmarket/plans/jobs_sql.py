"""DuckDB statements that restate what the table-writing jobs return."""

from greenmarket.operators import pareto_sql, reports_sql
from greenmarket.operators.margins_sql import MARGIN_TREND_SQL
from greenmarket.operators.star_schema_sql import FACT_COLUMN_LIST

BUILD_DIM_PRODUCT_SQL = """
SELECT item_code, item_name, category_code, category_name, category_slug, loss_rate_pct,
       CAST(retention_exact AS DOUBLE) AS retention_factor
FROM dim_product"""

BUILD_FACT_SALES_SQL = f"SELECT {FACT_COLUMN_LIST} FROM fact"

WAREHOUSE_BUILD_SQL = """
SELECT 'raw' AS layer, 'raw_products' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM products
UNION ALL SELECT 'raw', 'raw_sales', CAST(count(*) AS BIGINT) FROM sales
UNION ALL SELECT 'raw', 'raw_wholesale_prices', CAST(count(*) AS BIGINT) FROM costs
UNION ALL SELECT 'raw', 'raw_loss_rates', CAST(count(*) AS BIGINT) FROM loss_rates
UNION ALL SELECT 'analytics', 'dim_product', CAST(count(*) AS BIGINT) FROM dim_product
UNION ALL SELECT 'analytics', 'dim_date', CAST(count(*) AS BIGINT) FROM dim_date
UNION ALL SELECT 'analytics', 'fact_sales', CAST(count(*) AS BIGINT) FROM fact"""

PUBLISH_REPORTING_VIEWS_SQL = f"""
SELECT 'vw_monthly_revenue' AS view_name, CAST(count(*) AS BIGINT) AS rows FROM ({reports_sql.MONTHLY_REVENUE_SQL}) a
UNION ALL SELECT 'vw_revenue_by_category', CAST(count(*) AS BIGINT) FROM ({reports_sql.REVENUE_BY_CATEGORY_SQL}) b
UNION ALL SELECT 'vw_sales_by_weekday', CAST(count(*) AS BIGINT) FROM ({reports_sql.SALES_BY_WEEKDAY_SQL}) c
UNION ALL SELECT 'vw_margin_trend', CAST(count(*) AS BIGINT) FROM ({MARGIN_TREND_SQL}) d
UNION ALL SELECT 'vw_abc_classification', CAST(count(*) AS BIGINT) FROM ({pareto_sql.ABC_CLASSIFICATION_SQL}) e"""

# After the refresh, the stored fact holds every line once: the full fact.
FACT_SALES_PARTITION_REFRESH_SQL = BUILD_FACT_SALES_SQL

# The ad-hoc query's default text reads the monthly revenue view.
AD_HOC_SQL_SQL = reports_sql.MONTHLY_REVENUE_SQL
