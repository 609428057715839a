"""Product revenue and Pareto (ABC) analysis.

Products are ranked by revenue, largest first; ties are broken by
item_code, item_name and loss_rate_pct (ascending, NULL first) so ranks are
reproducible.  The running total includes the current product and uses the
revenue rounded to two places.  A product is class ``A`` while the running
share is at most 70 %, ``B`` while at most 90 %, else ``C``; the product
that crosses 70 % is therefore ``B`` and a single product is ``C``.

Velocity classes use kilograms per active day: ``Fast`` from 5, ``Medium``
from 1, else ``Slow``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from greenmarket.functions.calendar import fiscal_year
from greenmarket.functions.numeric import AMOUNT, exact, rounded, share_pct
from greenmarket.operators.facts import sales_only
from greenmarket.operators.reports import gross, kg, line_sums, sales_sums, sums_per_product, through_products
from greenmarket.operators.windows import ordered_running_total

# Class boundaries on the running revenue share, and velocity boundaries in
# kilograms per active day.
ABC_CUTS = (0.70, 0.90)
VELOCITY_CUTS = (5, 1)

_CENTS = DecimalType(20, 2)
_PRODUCT_KEYS = ("item_code", "item_name", "category_name", "category_slug", "loss_rate_pct")


def revenue_order(value: str = "total_revenue") -> list[Column]:
    return [F.col(value).desc(), F.col("item_code").asc_nulls_first(), F.col("item_name").asc_nulls_first(),
            F.col("loss_rate_pct").asc_nulls_first()]


def product_revenue(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, volume, lines and active days per product.

    One row per distinct (item_code, item_name, category_name, category_slug,
    loss_rate_pct); a code listed under two names gives two rows.  Sales are
    reduced per (item, day) and then per item before the dimension is
    attached, which keeps the day count exact.
    """
    day_items = sales_sums(fact, "item_code", "sale_date").select("item_code", "sale_date", "n", "s_gross", "s_qty")
    g = sums_per_product(day_items, products, *_PRODUCT_KEYS[1:])
    return g.select(*_PRODUCT_KEYS,
                    rounded(gross(), 2).alias("total_revenue"),
                    rounded(kg(), 2).alias("total_volume_kg"),
                    F.col("n").alias("transactions"),
                    F.col("active_days"))


def abc_class(cum: Column, total: Column, cuts: tuple[float, float] = ABC_CUTS) -> Column:
    """Class of a running total against the grand total, compared exactly."""
    a, b = (F.lit(str(c)).cast(DecimalType(6, 4)) for c in cuts)
    positive = total > 0
    return (F.when(positive & (cum <= total * a), F.lit("A"))
            .when(positive & (cum <= total * b), F.lit("B"))
            .otherwise(F.lit("C")))


def velocity_class(volume: Column, days: Column, cuts: tuple[float, float] = VELOCITY_CUTS) -> Column:
    """Fast / Medium / Slow by kilograms per active day (no active day: Slow)."""
    fast, medium = cuts
    vol = volume.cast(AMOUNT)
    has_days = days > 0
    return (F.when(has_days & (vol >= days * F.lit(fast)), F.lit("Fast"))
            .when(has_days & (vol >= days * F.lit(medium)), F.lit("Medium"))
            .otherwise(F.lit("Slow")))


def abc_classification(revenue: DataFrame, cuts: tuple[float, float] = ABC_CUTS,
                       velocity_cuts: tuple[float, float] = VELOCITY_CUTS) -> DataFrame:
    """Pareto classes over ``product_revenue`` rows, with rank, shares and velocity."""
    order = revenue_order() + [F.col("category_name").asc_nulls_first(),
                               F.col("category_slug").asc_nulls_first()]
    r = ordered_running_total(revenue, order, exact("total_revenue", _CENTS))
    return r.select(
        F.col("rank").alias("revenue_rank"),
        *_PRODUCT_KEYS[:4],
        "total_revenue", "total_volume_kg", "transactions", "active_days", "loss_rate_pct",
        share_pct(exact("total_revenue", _CENTS), "total", 4).alias("revenue_share_pct"),
        share_pct("cum", "total", 2).alias("cumulative_share_pct"),
        abc_class(F.col("cum"), F.col("total"), cuts).alias("abc_class"),
        velocity_class(F.col("total_volume_kg"), F.col("active_days"), velocity_cuts).alias("velocity_class"),
    )


def abc_summary(abc: DataFrame) -> DataFrame:
    """Products, share of products and share of revenue per class."""
    g = abc.groupBy("abc_class").agg(F.count(F.lit(1)).alias("sku_count"),
                                     F.sum(exact("revenue_share_pct", AMOUNT)).alias("s_share"))
    everything = F.sum("sku_count").over(Window.partitionBy())
    return g.select("abc_class", "sku_count",
                    share_pct("sku_count", everything, 1).alias("sku_pct"),
                    rounded("s_share", 1).alias("revenue_pct"))


def abc_revenue_mix(abc: DataFrame) -> DataFrame:
    """Products and revenue share per class, the Pareto chart's data."""
    return abc_summary(abc).select("abc_class", F.col("sku_count").alias("products"), "revenue_pct")


def abc_by_category(abc: DataFrame) -> DataFrame:
    """Products of each class per category name; an empty cell is 0."""
    return abc.groupBy("category_name").agg(
        *[F.count_if(F.col("abc_class") == c).alias(f"class_{c.lower()}") for c in ("A", "B", "C")])


def abc_within_category(revenue: DataFrame, cuts: tuple[float, float] = ABC_CUTS) -> DataFrame:
    """ABC classes computed inside each category against the category's total."""
    order = revenue_order() + [F.col("category_slug").asc_nulls_first()]
    r = ordered_running_total(revenue, order, exact("total_revenue", _CENTS), by=("category_name",))
    return r.select(
        "category_name",
        F.col("rank").alias("category_rank"),
        "item_code", "item_name", "total_revenue",
        share_pct("cum", "total", 2).alias("cumulative_share_pct"),
        abc_class(F.col("cum"), F.col("total"), cuts).alias("abc_class"),
    )


def top_items_per_category(revenue: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` highest-revenue products of each category.

    ``row_number() <= k`` lets Spark insert a partial group limit before the
    shuffle, so a large category never sends all its products to one task.
    """
    order = revenue_order() + [F.col("category_slug").asc_nulls_first()]
    w = Window.partitionBy("category_name").orderBy(*order)
    return (revenue.withColumn("item_rank", F.row_number().over(w))
            .where(F.col("item_rank") <= top)
            .select("category_name", F.col("item_rank").cast("int"), "item_code", "item_name", "total_revenue"))


def abc_fiscal_year_migration(fact: DataFrame, products: DataFrame, first_day: str = "2020-07-01",
                              last_day: str = "2023-06-30", cuts: tuple[float, float] = ABC_CUTS,
                              fiscal_start_month: int = 7) -> DataFrame:
    """How item codes move between ABC classes from one fiscal year to the next.

    Classes are computed per fiscal year on revenue per item_code (sales
    joined to the dimension, rounded to two places).  A code without sales in
    a year has class ``N``.  One row per pair of consecutive years and class
    pair, among codes sold in either year.
    """
    sales = sales_only(fact).where(F.col("sale_date").between(F.lit(first_day).cast("date"),
                                                              F.lit(last_day).cast("date")))
    items = (sales.groupBy(fiscal_year("sale_date", fiscal_start_month).alias("fiscal_year"), "item_code")
             .agg(*line_sums()))
    joined = through_products(items, products)
    per_code = (joined.groupBy("fiscal_year", "item_code")
                .agg(F.sum("s_gross").alias("s_gross"))
                .select("fiscal_year", "item_code", F.round(gross(), 2).cast(_CENTS).alias("revenue")))
    order = [F.col("revenue").desc(), F.col("item_code").asc_nulls_first()]
    ranked = ordered_running_total(per_code, order, F.col("revenue"), by=("fiscal_year",))
    classes = ranked.select("fiscal_year", "item_code", abc_class(F.col("cum"), F.col("total"), cuts).alias("cls"))
    start_year = F.split("fiscal_year", "-").getItem(0).cast("int")
    label = _fiscal_label
    first_fy = int(first_day[:4]) if int(first_day[5:7]) >= fiscal_start_month else int(first_day[:4]) - 1
    last_fy = int(last_day[:4]) if int(last_day[5:7]) >= fiscal_start_month else int(last_day[:4]) - 1
    # Each (year, code) row speaks for the transitions into and out of that year.
    none = F.lit(None).cast("string")
    out_of = F.struct(label(start_year).alias("fiscal_year_from"), F.col("cls").alias("class_from"), none.alias("class_to"))
    into = F.struct(label(start_year - 1).alias("fiscal_year_from"), none.alias("class_from"), F.col("cls").alias("class_to"))
    both = classes.select("item_code", F.inline(F.array(out_of, into)))
    years = F.split("fiscal_year_from", "-").getItem(0).cast("int")
    pairs = (both.where((years >= F.lit(first_fy)) & (years < F.lit(last_fy)))
             .groupBy("fiscal_year_from", "item_code")
             .agg(F.coalesce(F.max("class_from"), F.lit("N")).alias("class_from"),
                  F.coalesce(F.max("class_to"), F.lit("N")).alias("class_to")))
    next_year = F.split("fiscal_year_from", "-").getItem(1).cast("int")
    return (pairs.groupBy("fiscal_year_from", "class_from", "class_to")
            .agg(F.count(F.lit(1)).alias("items"))
            .select("fiscal_year_from", label(next_year).alias("fiscal_year_to"), "class_from", "class_to",
                    "items"))


def _fiscal_label(start: Column) -> Column:
    return F.concat(start.cast("string"), F.lit("-"), (start + 1).cast("string"))


def delisting_candidates(features: DataFrame, min_price: float = 40.0, slow_kg_per_day: float = 1.0) -> DataFrame:
    """High-priced products selling under ``slow_kg_per_day`` kilograms per active day."""
    vol = exact("total_volume", AMOUNT)
    days = F.col("active_days")
    return features.where((F.col("avg_price") > min_price) & (days > 0) & (vol < days * F.lit(slow_kg_per_day)))
