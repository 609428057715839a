"""Small hand-made inputs for edge cases.

All rows are invented for the tests.  The edge-case set covers a padded
category name, a missing loss rate, a zero cost, a cost on another day, a
return, an unknown item with no type, and lines that the fact drops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from greenmarket.sources import schemas

PRODUCTS = [
    (101, "Kale", 1, "Flower/Leaf Vegetables"),
    (102, " Enoki ", 2, "Edible Mushroom"),
    (103, "Napa", 3, " Cabbage "),
    (104, "Chili", 4, "Capsicum"),
]

LOSS_RATES = [
    (101, "Kale", 10.0),
    (102, "Enoki", 2.5),
    (104, "Chili", 0.0),
]

COSTS = [
    ("2021-01-02", 101, 4.0),
    ("2021-01-03", 102, 0.0),
    ("2021-03-01", 101, 10.0),
    ("2021-03-01", 103, 8.0),
]

SALES = [
    ("2021-01-02", "09:15:07.250", 101, 5.0, 5.0, "sale", "No"),
    ("2021-01-03", "10:00:00", 102, 1.0, 20.0, " SALE ", " yes "),
    ("2021-03-01", "17:30:00", 101, 5.0, 9.0, "sale", None),
    ("2021-03-02", "17:59:59.999", 103, 0.5, 20.0, "sale", "No"),
    ("2021-03-01", "18:00:00", 101, 1.0, 9.0, "return", "No"),
    ("2021-03-02", "11:00:00", 999, 2.0, 3.0, None, "No"),
    ("2021-03-02", "12:00:00", 101, -1.0, 9.0, "return", "No"),
    ("2021-03-02", "12:00:00", 101, 0.0, 9.0, "sale", "No"),
    ("2021-03-02", "12:00:00", 101, 1.0, 0.0, "sale", "No"),
    (None, "12:00:00", 101, 1.0, 9.0, "sale", "No"),
]


def frames(spark: SparkSession, sales=None, products=None, costs=None, loss=None) -> dict[str, DataFrame]:
    """The four raw inputs as DataFrames with their declared schemas."""
    return {
        "raw_products": spark.createDataFrame(PRODUCTS if products is None else products, schemas.RAW_PRODUCTS),
        "raw_sales": spark.createDataFrame(SALES if sales is None else sales, schemas.RAW_SALES),
        "raw_wholesale_prices": spark.createDataFrame(COSTS if costs is None else costs,
                                                      schemas.RAW_WHOLESALE_PRICES),
        "raw_loss_rates": spark.createDataFrame(LOSS_RATES if loss is None else loss, schemas.RAW_LOSS_RATES),
    }


def write_folder(spark: SparkSession, folder: str, **tables) -> str:
    """Write the inputs as ``<folder>/<name>.parquet``, the layout the queries read."""
    for name, df in frames(spark, **tables).items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
