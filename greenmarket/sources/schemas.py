"""Declared schemas of the four raw inputs.

Codes are 64-bit integers (a 15-digit barcode overflows ``int``), measures
are doubles, and dates and times arrive as text.  Every column is nullable;
nothing declares a key.
"""

from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

RAW_PRODUCTS = StructType([
    StructField("item_code", LongType()),
    StructField("item_name", StringType()),
    StructField("category_code", LongType()),
    StructField("category_name", StringType()),
])

RAW_SALES = StructType([
    StructField("sale_date", StringType()),
    StructField("sale_time", StringType()),
    StructField("item_code", LongType()),
    StructField("quantity_sold_kg", DoubleType()),
    StructField("unit_price_rmb_kg", DoubleType()),
    StructField("sale_or_return", StringType()),
    StructField("discount_yn", StringType()),
])

# Lines of the tills that number their receipts.
RAW_RECEIPT_LINES = StructType([StructField("receipt_id", LongType()), *RAW_SALES.fields])

RAW_WHOLESALE_PRICES = StructType([
    StructField("price_date", StringType()),
    StructField("item_code", LongType()),
    StructField("wholesale_price_rmb_kg", DoubleType()),
])

RAW_LOSS_RATES = StructType([
    StructField("item_code", LongType()),
    StructField("item_name", StringType()),
    StructField("loss_rate_pct", DoubleType()),
])

RAW_SCHEMAS = {
    "raw_products": RAW_PRODUCTS,
    "raw_sales": RAW_SALES,
    "raw_receipt_lines": RAW_RECEIPT_LINES,
    "raw_wholesale_prices": RAW_WHOLESALE_PRICES,
    "raw_loss_rates": RAW_LOSS_RATES,
}

# Declared maximum text lengths, in characters, checked at load.
MAX_LENGTHS = {
    "raw_products": {"item_name": 200, "category_name": 100},
    "raw_sales": {"sale_date": 10, "sale_time": 30, "sale_or_return": 20, "discount_yn": 5},
    "raw_wholesale_prices": {"price_date": 10},
    "raw_loss_rates": {"item_name": 200},
}
