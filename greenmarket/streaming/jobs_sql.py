"""DuckDB statements for the final state of the streaming jobs.

Once the whole input has arrived, a streaming job that neither loses nor
double counts a line holds exactly what the batch query holds.
"""

from greenmarket.functions.sql_text import amount, measure, rounded
from greenmarket.operators.reports_sql import WEEKDAY_HOUR_COUNTS_SQL
from greenmarket.operators.star_schema_sql import FACT_COLUMN_LIST

STREAMING_FACT_SALES_SQL = f"SELECT {FACT_COLUMN_LIST} FROM fact"

STREAMING_DAILY_REVENUE_SQL = f"""
SELECT sale_date, {rounded('sum(' + amount('gross_revenue_rmb') + ')', 2)} AS revenue,
       {rounded('sum(' + measure('quantity_sold_kg') + ')', 2)} AS volume_kg, CAST(count(*) AS BIGINT) AS lines
FROM fact WHERE txn_type = 'sale' GROUP BY sale_date"""

STREAMING_WEEKDAY_HOUR_COUNTS_SQL = WEEKDAY_HOUR_COUNTS_SQL

STREAMING_QUARANTINE_COUNTS_SQL = """
SELECT reason, CAST(count(*) AS BIGINT) AS rejected FROM sales_quarantine GROUP BY reason"""
