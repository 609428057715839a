"""The product and calendar dimensions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greenmarket.functions.calendar import calendar_columns
from greenmarket.functions.flags import category_slug, retention_factor

# The trading span of the chain: three fiscal years, July 2020 to June 2023.
CALENDAR_START = "2020-07-01"
CALENDAR_END = "2023-06-30"


def dim_product(products: DataFrame, loss_rates: DataFrame,
                slugs: dict[str, str] | None = None) -> DataFrame:
    """Catalog rows joined to their loss rates.

    A left equi-join on item_code: a product without a loss rate keeps a NULL
    rate (retention 1), a repeated code on either side multiplies rows, and a
    NULL code matches nothing.  Names are trimmed, but the slug is taken from
    the untrimmed category name, so a padded name falls into ``other``.
    """
    loss = loss_rates.select("item_code", "loss_rate_pct")
    return (products.join(loss, "item_code", "left")
            .select(
                "item_code",
                F.trim("item_name").alias("item_name"),
                "category_code",
                F.trim("category_name").alias("category_name"),
                category_slug("category_name", slugs).alias("category_slug"),
                "loss_rate_pct",
                retention_factor("loss_rate_pct").alias("retention_factor"),
            ))


def date_spine(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included."""
    days = (dt.date.fromisoformat(end) - dt.date.fromisoformat(start)).days + 1
    return spark.range(max(days, 0)).select(
        F.date_add(F.lit(start).cast("date"), F.col("id").cast("int")).alias("date_day"))


def dim_date(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END,
             fiscal_start_month: int = 7) -> DataFrame:
    """The calendar dimension: one row per day with calendar and fiscal attributes."""
    spine = date_spine(spark, start, end)
    cols = calendar_columns("date_day", fiscal_start_month)
    return spine.select("date_day", *[c.alias(n) for n, c in cols.items()])
