"""Data-quality and validation queries over the raw inputs, dimension and fact.

Distinct counts here are exact (``count_distinct``), never approximate.
Nothing is deduplicated silently: repeated keys and rows are reported.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greenmarket.functions.calendar import month_start
from greenmarket.functions.numeric import unit_sum, units
from greenmarket.operators.facts import sales_only


def product_counts(products: DataFrame) -> DataFrame:
    """Rows of the product dimension and rows lacking a loss rate."""
    return products.agg(F.count(F.lit(1)).alias("total_products"),
                        F.count_if(F.col("loss_rate_pct").isNull()).alias("missing_loss_rate"))


def products_per_category(products: DataFrame) -> DataFrame:
    """Rows of the product dimension per (trimmed) category name."""
    return products.groupBy("category_name").agg(F.count(F.lit(1)).alias("products"))


def calendar_day_count(calendar: DataFrame) -> DataFrame:
    """Days in the calendar dimension (the bounds decide: 1,095 for three fiscal years)."""
    return calendar.agg(F.count(F.lit(1)).alias("total_days"))


def days_per_fiscal_year(calendar: DataFrame) -> DataFrame:
    """Calendar days per fiscal year."""
    return calendar.groupBy("fiscal_year").agg(F.count(F.lit(1)).alias("days"))


def fact_extent(fact: DataFrame) -> DataFrame:
    """Row count and first and last sale date over all fact rows."""
    return fact.agg(F.count(F.lit(1)).alias("total_rows"), F.min("sale_date").alias("first_sale_date"),
                    F.max("sale_date").alias("last_sale_date"))


def revenue_sanity(fact: DataFrame) -> DataFrame:
    """Unrounded gross and net revenue, distinct items and trading days over sales."""
    day_item = sales_only(fact).groupBy("sale_date", "item_code").agg(
        unit_sum("gross_revenue_rmb", 4).alias("g"), unit_sum("net_revenue_rmb", 4).alias("n"))
    return day_item.agg(units(F.sum("g"), 4).cast("double").alias("total_gross_revenue"),
                        units(F.sum("n"), 4).cast("double").alias("total_net_revenue"),
                        F.count_distinct("item_code").alias("unique_products"),
                        F.count_distinct("sale_date").alias("trading_days"))


def raw_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One (table_name, rows) row per loaded raw table, upper-case names."""
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name.upper()).alias("table_name"), "rows")
              for name, df in tables.items()]
    return reduce(DataFrame.unionByName, counts)


def raw_null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, NULLs and exact distinct non-NULL values of every column.

    Each column is reduced to its values and their counts on its own, so a
    task holds values of one column and never whole rows.  NaN is a value, not
    NULL, and counts once.
    """
    parts = []
    for name, df in tables.items():
        for c in df.columns:
            values = df.groupBy(F.col(c).alias("value")).agg(F.count(F.lit(1)).alias("copies"))
            parts.append(values.agg(F.coalesce(F.sum("copies"), F.lit(0)).alias("rows"),
                                    F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("copies"))), F.lit(0)).alias("nulls"),
                                    F.count("value").alias("distinct_values"))
                         .select(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), "rows", "nulls", "distinct_values"))
    return reduce(DataFrame.unionByName, parts)


def duplicate_sales_lines(raw_sales: DataFrame) -> DataFrame:
    """Raw sales rows that occur more than once (NULLs and NaNs compare equal)."""
    cols = raw_sales.columns
    return (raw_sales.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def key_integrity_report(products: DataFrame, sales: DataFrame, costs: DataFrame,
                         loss_rates: DataFrame, fact: DataFrame) -> DataFrame:
    """Counts of key problems across the loaded inputs and the fact (eight checks).

    Orphans are found with left anti joins against the distinct catalog
    codes, so a repeated catalog code cannot multiply the counts.  Lines are
    reduced to one count per code before they meet the catalog.
    """
    codes = products.where(F.col("item_code").isNotNull()).select("item_code").distinct()

    def repeated(df: DataFrame, *keys: str) -> DataFrame:
        return (df.groupBy(*keys).count()
                .where(F.col("count") > 1).agg(F.count(F.lit(1)).alias("failing")))

    def unknown(df: DataFrame) -> DataFrame:
        # Rows are counted per code map-side first, so only one row per code
        # meets the catalog and a hot code never lands whole in one task.
        per_code = df.where(F.col("item_code").isNotNull()).groupBy("item_code").count()
        return (per_code.join(codes, "item_code", "left_anti")
                .agg(F.coalesce(F.sum("count"), F.lit(0)).alias("failing")))

    loss_codes = loss_rates.where(F.col("item_code").isNotNull()).select("item_code").distinct()
    checks = {
        "product_code_repeated": repeated(products.where(F.col("item_code").isNotNull()), "item_code"),
        "loss_code_repeated": repeated(loss_rates.where(F.col("item_code").isNotNull()), "item_code"),
        "cost_key_repeated": repeated(costs, "price_date", "item_code"),
        "sale_item_unknown": unknown(sales),
        "cost_item_unknown": unknown(costs),
        "loss_item_unknown": unknown(loss_rates),
        "product_without_loss_rate": codes.join(loss_codes, "item_code", "left_anti")
                                          .agg(F.count(F.lit(1)).alias("failing")),
        "sale_without_cost": sales_only(fact).where(F.col("wholesale_price_rmb_kg").isNull())
                                             .agg(F.count(F.lit(1)).alias("failing")),
    }
    parts = [df.select(F.lit(name).alias("check_name"), F.col("failing").cast("bigint"))
             for name, df in checks.items()]
    return reduce(DataFrame.unionByName, parts)


def rows_per_month(fact: DataFrame) -> DataFrame:
    """Rows of the fact per sale month, whatever their type."""
    return fact.groupBy(month_start("sale_date").alias("month")).agg(F.count(F.lit(1)).alias("rows"))


def months_short(live: DataFrame, new: DataFrame) -> DataFrame:
    """The months of ``live`` that have fewer rows, or none, in ``new`` (both from :func:`rows_per_month`)."""
    now = new.select("month", F.col("rows").alias("new_rows"))
    return live.join(now, "month", "left").where(F.coalesce("new_rows", F.lit(0)) < F.col("rows"))
