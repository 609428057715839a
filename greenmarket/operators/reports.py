"""Sales reports: headline figures, monthly trends, categories and weekdays.

Every report starts from sales (fact rows of type ``sale``).  Reports by a
product attribute join the product dimension with an inner join: unknown
items drop out and a repeated dimension row multiplies the lines it matches.

Scale: the fact is first reduced to partial sums per item (and per month or
day where the report needs it).  That reduction is a map-side partial
aggregation, so the hot item that holds a tenth of all lines never reaches a
single task; only the small per-item rows are joined to the dimension.
Sums are exact decimals, so joining partial sums gives the same figures as
joining the lines.

The reports that start with :func:`sales_sums` also take the stored sums per
item and day (``operators.summary``) in place of the fact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from greenmarket.functions.calendar import WEEKDAY_NAMES, day_type, month_start, weekday_num
from greenmarket.functions.numeric import ratio, rounded, share_pct, unit_sum, units
from greenmarket.operators.facts import sales_only

# --- partial sums ------------------------------------------------------------


def line_sums(**extra: Column) -> list[Column]:
    """Partial sums of sales lines that most reports need.

    Money and weights are summed as whole units (10^-4 RMB of revenue,
    10^-6 kg and 10^-6 RMB/kg), so partial sums can be summed again at no
    cost; ``gross``, ``kg`` and ``price`` turn totals into exact decimals.
    """
    base = {
        "n": F.count(F.lit(1)),
        "s_gross": unit_sum("gross_revenue_rmb", 4),
        "s_qty": unit_sum("quantity_sold_kg"),
        "s_price": unit_sum("unit_price_rmb_kg"),
    }
    base.update(extra)
    return [c.alias(n) for n, c in base.items()]


def gross(name: str = "s_gross") -> Column:
    """Revenue in RMB from a sum of 10^-4 RMB units."""
    return units(name, 4)


def kg(name: str = "s_qty") -> Column:
    """Kilograms from a sum of 10^-6 kg units."""
    return units(name)


def price(name: str = "s_price") -> Column:
    """RMB per kilogram from a sum of 10^-6 units."""
    return units(name)


def _resum(*names: str) -> list[Column]:
    return [F.sum(F.col(n).cast("decimal(38,0)") if n.startswith("s_") else n).alias(n) for n in names]


def sales_sums(source: DataFrame, *keys: str | Column) -> DataFrame:
    """Partial sums of sales per ``keys``, from the fact's lines or from stored sums per item and day."""
    if "s_gross" in source.columns:
        return source.groupBy(*keys).agg(*_resum("n", "n_disc", "s_gross", "s_qty", "s_price"))
    return sales_only(source).groupBy(*keys).agg(*line_sums(n_disc=F.count_if(F.col("has_discount"))))


def per_item(rows: DataFrame, keys: tuple[str, ...] = (), **extra: Column) -> DataFrame:
    """Partial sums per ``keys`` and item_code (the map-side reduction)."""
    return rows.groupBy(*keys, "item_code").agg(*line_sums(**extra))


def through_products(item_rows: DataFrame, products: DataFrame, *product_cols: str) -> DataFrame:
    """Attach product attributes to per-item rows (inner join on item_code)."""
    dim = products.select("item_code", *product_cols)
    return item_rows.join(dim, "item_code", "inner")


def sums_per_product(item_days: DataFrame, products: DataFrame, *product_cols: str) -> DataFrame:
    """Sums and active days per distinct product, from partial sums with one row per item and day.

    Days are added up per item before names are attached, so the days of an
    item never meet the wide product columns.  A dimension row that occurs
    several times multiplies the sums, as joining the lines to it would.
    """
    sums = [c for c in item_days.columns if c == "n" or c.startswith("s_")]
    items = item_days.groupBy("item_code").agg(*[F.sum(c).alias(c) for c in sums], F.count("sale_date").alias("active_days"))
    listed = products.groupBy("item_code", *product_cols).agg(F.count(F.lit(1)).alias("listings"))
    return items.join(listed, "item_code").select("item_code", *product_cols, *[(F.col(c) * F.col("listings")).alias(c) for c in sums], "active_days")


# --- headline figures --------------------------------------------------------


def sales_kpis(fact: DataFrame) -> DataFrame:
    """One row of headline figures over all sales.

    return_rate_pct counts returns among sales and is therefore 0 on any
    non-empty input; the real return rate is in ``net_returns_summary``.
    Distinct days and items are counted after a reduction to (day, item).
    """
    t = sales_sums(fact, "sale_date", "item_code").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n"),
        F.count_distinct("sale_date").alias("days"),
        F.count_distinct("item_code").alias("items"),
        *_resum("s_gross", "s_qty", "s_price", "n_disc"),
    )
    return t.select(
        F.col("n").cast("bigint").alias("total_transactions"),
        F.col("days").cast("bigint").alias("trading_days"),
        F.col("items").cast("bigint").alias("active_skus"),
        rounded(kg(), 0).alias("total_volume_kg"),
        rounded(gross(), 0).alias("total_gross_revenue_rmb"),
        ratio(price(), "n", 2).alias("avg_selling_price"),
        ratio(gross(), "days", 0).alias("avg_daily_revenue_rmb"),
        share_pct("n_disc", "n", 2).alias("discount_rate_pct"),
        share_pct(F.lit(0), "n", 2).alias("return_rate_pct"),
    )


# --- monthly trends ------------------------------------------------------------


def monthly_totals(fact: DataFrame) -> DataFrame:
    """Exact sums of sales per month (month = first day)."""
    return sales_sums(fact, month_start("sale_date").alias("month"))


def period_growth(df: DataFrame, period: str, value: str, by: tuple[str, ...] = (),
                  prev_name: str = "prev", growth_name: str = "growth_pct") -> DataFrame:
    """Previous row's value (by ``period`` within ``by``) and the growth in percent.

    The previous period is the nearest earlier one present; gaps are not
    filled.  Growth is NULL on the first row and when the previous value is 0.
    The window runs on already aggregated rows.
    """
    w = Window.partitionBy(*by).orderBy(period)
    prev = F.lag(value).over(w)
    return (df.withColumn(prev_name, prev)
            .withColumn(growth_name, share_pct(F.col(value) - F.col(prev_name), prev_name, 2)))


def monthly_revenue(fact: DataFrame) -> DataFrame:
    """Monthly revenue, volume and lines with month-over-month growth."""
    g = period_growth(monthly_totals(fact), "month", "s_gross")
    return g.select(
        "month",
        rounded(gross(), 2).alias("revenue"),
        rounded(kg(), 2).alias("volume_kg"),
        F.col("n").alias("transactions"),
        gross("prev").cast("double").alias("prev_month_revenue"),
        F.col("growth_pct").alias("mom_growth_pct"),
    )


def monthly_volume(fact: DataFrame) -> DataFrame:
    """Monthly revenue, volume and lines, the trend chart's data."""
    return monthly_totals(fact).select(
        "month",
        rounded(gross(), 2).alias("revenue"),
        rounded(kg(), 2).alias("volume_kg"),
        F.col("n").alias("transactions"),
    )


def same_month_yoy_growth(fact: DataFrame) -> DataFrame:
    """Monthly revenue against the same month twelve months earlier."""
    m = monthly_totals(fact).select("month", "s_gross")
    last = m.select(F.add_months("month", 12).alias("month"), F.col("s_gross").alias("s_last"))
    j = m.join(last, "month", "left")
    return j.select(
        "month",
        rounded(gross(), 2).alias("revenue"),
        gross("s_last").cast("double").alias("last_year_revenue"),
        share_pct(F.col("s_gross") - F.col("s_last"), "s_last", 2).alias("yoy_growth_pct"),
    )


# --- categories --------------------------------------------------------------


def revenue_by_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, volume, lines, items, average price and share per category.

    Grouped by name and slug, so a padded name (slug ``other``) splits from
    its category.  The share is of all joined rows, from unrounded sums.
    """
    items = through_products(sales_sums(fact, "item_code"), products, "category_name", "category_slug")
    g = items.groupBy("category_name", "category_slug").agg(
        *_resum("n", "s_gross", "s_qty", "s_price"),
        F.count_distinct("item_code").alias("items"))
    total = F.sum("s_gross").over(Window.partitionBy())
    return g.select(
        "category_name", "category_slug",
        rounded(gross(), 2).alias("revenue_total"),
        rounded(kg(), 2).alias("volume_kg"),
        F.col("n").alias("transactions"),
        F.col("items").alias("sku_count"),
        ratio(price(), "n", 2).alias("avg_price_per_kg"),
        share_pct("s_gross", total, 2).alias("revenue_share_pct"),
    )


def category_price_profile(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, average price and volume per category name only."""
    items = through_products(per_item(sales_only(fact)), products, "category_name")
    g = items.groupBy("category_name").agg(*_resum("n", "s_gross", "s_qty", "s_price"))
    return g.select(
        "category_name",
        rounded(gross(), 2).alias("revenue"),
        ratio(price(), "n", 2).alias("avg_price"),
        rounded(kg(), 2).alias("volume_kg"),
    )


def category_month_totals(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Exact sums of sales per (month, category_name)."""
    rows = sales_only(fact).withColumn("month", month_start("sale_date"))
    items = through_products(per_item(rows, ("month",)), products, "category_name")
    return items.groupBy("month", "category_name").agg(*_resum("n", "s_gross", "s_qty", "s_price"))


def category_monthly_growth(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly revenue per category with the category's previous trading month."""
    g = period_growth(category_month_totals(fact, products), "month", "s_gross", by=("category_name",))
    return g.select(
        "category_name", "month",
        rounded(gross(), 2).alias("revenue"),
        gross("prev").cast("double").alias("prev_month_revenue"),
        F.col("growth_pct").alias("mom_growth_pct"),
    )


def category_share_by_month(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Each category's share of the month's revenue."""
    g = category_month_totals(fact, products)
    month_total = F.sum("s_gross").over(Window.partitionBy("month"))
    return g.select(
        "month", "category_name",
        rounded(gross(), 2).alias("revenue"),
        share_pct("s_gross", month_total, 2).alias("share_pct"),
    )


# --- weekdays and hours ------------------------------------------------------


def sales_by_weekday(fact: DataFrame) -> DataFrame:
    """Lines, revenue, average ticket and quantity per weekday (a ticket is a line)."""
    g = sales_sums(fact, weekday_num("sale_date").alias("day_num"))
    everything = F.sum("n").over(Window.partitionBy())
    return g.select(
        F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), F.col("day_num") + 1).alias("day_name"),
        "day_num",
        day_type("day_num").alias("day_type"),
        F.col("n").alias("transactions"),
        rounded(gross(), 2).alias("revenue_total"),
        ratio(gross(), "n", 4).alias("avg_ticket"),
        ratio(kg(), "n", 4).alias("avg_qty_kg"),
        share_pct("n", everything, 2).alias("pct_transactions"),
    )


def weekday_hour_counts(fact: DataFrame) -> DataFrame:
    """Sales lines per weekday and hour of day (a NULL hour is its own group)."""
    g = (sales_only(fact)
         .groupBy(weekday_num("sale_date").alias("day_num"), "sale_hour")
         .agg(F.count(F.lit(1)).alias("transactions")))
    return g.select(
        F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), F.col("day_num") + 1).alias("day_name"),
        "day_num", "sale_hour", "transactions")


def weekday_hour_pivot(spark: SparkSession, counts: DataFrame, hours: range = range(24)) -> DataFrame:
    """Weekday by hour matrix: seven rows Monday to Sunday, columns h00..h23.

    The hours are passed to ``pivot`` so Spark needs no extra job to find
    them.  A cell without lines is NULL.
    """
    p = (counts.where(F.col("sale_hour").isNotNull())
         .groupBy("day_num")
         .pivot("sale_hour", list(hours))
         .agg(F.sum("transactions")))
    for h in hours:
        p = p.withColumnRenamed(str(h), f"h{h:02d}")
    # Monday first, Sunday last.
    order = [(i, (i + 1) % 7) for i in range(7)]
    week = spark.createDataFrame(order, "position int, day_num int")
    out = week.join(p, "day_num", "left").orderBy("position")
    return out.select(
        F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), F.col("day_num") + 1).alias("day_name"),
        *[F.col(f"h{h:02d}").cast("bigint") for h in hours])


def busiest_hours_per_weekday(counts: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` busiest hours of each weekday, ties by the earlier hour."""
    w = Window.partitionBy("day_num").orderBy(F.col("transactions").desc(), F.col("sale_hour").asc())
    return (counts.where(F.col("sale_hour").isNotNull())
            .withColumn("hour_rank", F.row_number().over(w))
            .where(F.col("hour_rank") <= top)
            .select("day_num", "day_name", F.col("hour_rank").cast("int"), "sale_hour", "transactions"))
