"""Versions of the product catalog with the dates they applied, and the sales made under each.

A version is one distinct catalog row and one unbroken run of catalogs that
list it.  It holds from ``valid_from`` until ``valid_to``, which is null for
what the latest catalog lists.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greenmarket.functions.numeric import scaled, units
from greenmarket.operators.facts import gross_revenue

PRODUCT = ("item_code", "item_name", "category_code", "category_name")
HISTORY_SCHEMA = "item_code bigint, item_name string, category_code bigint, category_name string, valid_from date, valid_to date"


def catalog_rows(products: DataFrame) -> DataFrame:
    """The distinct rows of a loaded catalog, with trimmed names."""
    return products.select("item_code", F.trim("item_name").alias("item_name"), "category_code",
                           F.trim("category_name").alias("category_name")).distinct()


def changed_after(history: DataFrame, day: date) -> bool:
    """Whether a catalog later than ``day`` opened or closed a version."""
    return not history.where((F.col("valid_from") > F.lit(day)) | (F.col("valid_to") >= F.lit(day))).isEmpty()


def lists(history: DataFrame, catalog: DataFrame, day: date) -> bool:
    """Whether the versions that hold on ``day`` are exactly the rows of ``catalog``."""
    then = history.where((F.col("valid_from") <= F.lit(day)) & F.coalesce(F.col("valid_to") >= F.lit(day), F.lit(True))).select(*PRODUCT)
    return then.subtract(catalog).unionAll(catalog.subtract(then)).isEmpty()


def with_catalog(history: DataFrame, catalog: DataFrame, day: date) -> DataFrame:
    """The history once ``catalog`` applies from ``day`` on, which no catalog in it may be later than.

    What an earlier delivery for the same day opened or closed is taken back
    first, so a catalog can be applied again or corrected.  Rows match on all
    four columns, nulls included.  An empty catalog closes every version.
    """
    first = F.lit(day)
    before = history.where(F.col("valid_from") < first).withColumn("valid_to", F.when(F.col("valid_to") < F.date_sub(first, 1), F.col("valid_to")))
    closed = before.where("valid_to is not null")
    current = before.where("valid_to is null").select(*PRODUCT, "valid_from", F.lit(False).alias("listed"))
    new = catalog.select(*PRODUCT, F.lit(None).cast("date").alias("valid_from"), F.lit(True).alias("listed"))
    merged = current.unionAll(new).groupBy(*PRODUCT).agg(F.min("valid_from").alias("since"), F.bool_or("listed").alias("listed"))
    return closed.unionAll(merged.select(*PRODUCT, F.coalesce("since", first).alias("valid_from"),
                                         F.when(~F.col("listed"), F.date_sub(first, 1)).alias("valid_to")))


def sales_by_version(history: DataFrame, sales: DataFrame) -> DataFrame:
    """Every version with the lines and revenue of its item's sales while it held; 0 if there were none.

    ``sales`` are dated sales.  They are added up per item and day before they
    meet the versions, so an item brings at most one row per day to the join.
    A sale counts on each version of its code that held that day.
    """
    revenue = gross_revenue(F.col("quantity_sold_kg"), F.col("unit_price_rmb_kg"))
    daily = (sales.where("item_code is not null").groupBy(F.col("item_code").alias("sold_item"), "sale_date")
             .agg(F.count("*").alias("n"), F.sum(scaled(revenue, 4)).alias("s_gross")))
    held = ((F.col("item_code") == F.col("sold_item")) & (F.col("sale_date") >= F.col("valid_from"))
            & (F.col("valid_to").isNull() | (F.col("sale_date") <= F.col("valid_to"))))
    return (history.join(daily, held, "left").groupBy(*PRODUCT, "valid_from", "valid_to")
            .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("lines"),
                 F.coalesce(units(F.sum("s_gross"), 4).cast("double"), F.lit(0.0)).alias("revenue_rmb")))
