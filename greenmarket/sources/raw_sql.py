"""DuckDB statements that restate the validated loads and the quarantine."""

LOAD_RAW_PRODUCTS_SQL = "SELECT item_code, item_name, category_code, category_name FROM products"

LOAD_RAW_SALES_SQL = ("SELECT sale_date, sale_time, item_code, quantity_sold_kg, unit_price_rmb_kg, sale_or_return, "
                      "discount_yn FROM sales")

LOAD_RAW_WHOLESALE_PRICES_SQL = "SELECT price_date, item_code, wholesale_price_rmb_kg FROM costs"

LOAD_RAW_LOSS_RATES_SQL = "SELECT item_code, item_name, loss_rate_pct FROM loss_rates"

SALES_ROW_QUARANTINE_SQL = ("SELECT sale_date, sale_time, item_code, quantity_sold_kg, unit_price_rmb_kg, "
                            "sale_or_return, discount_yn, reason FROM sales_quarantine")

# The landing-file scan returns raw_sales with the text null tokens mapped to NULL.
CSV_SALES_LANDING_SCAN_SQL = ("SELECT sale_date, sale_time, item_code, quantity_sold_kg, unit_price_rmb_kg, "
                              "sale_or_return, discount_yn FROM sales_mapped")
