"""Days on which an item probably ran out, and a price index that is free of shifts between items."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from greenmarket.functions.calendar import month_start
from greenmarket.functions.numeric import exact, unit_sum
from greenmarket.operators.facts import sales_only
from greenmarket.operators.purchasing import dated_sales
from greenmarket.operators.reports import through_products


def probable_stockouts(sales: DataFrame, min_later_lines: float = 3) -> DataFrame:
    """Item days whose last sale came unusually early, with the kilograms probably missed.

    After the day's last sale the item sells ``usual_later_lines`` lines on an
    average day that has sales.  Lines are first added up per item and time of
    day, and then within each hour and over the hours, so that even an item
    with a large share of all lines is spread over tasks.
    """
    time = F.when(F.length("sale_time") == 8, F.concat("sale_time", F.lit(".000"))).otherwise(F.col("sale_time"))
    lines = dated_sales(sales).where("item_code is not null and sale_time is not null").withColumn("time", time)
    times = (lines.groupBy("item_code", "time").agg(F.count("*").alias("n"), unit_sum("quantity_sold_kg").alias("kg"))
             .withColumn("hour", F.substring("time", 1, 2)))

    def later(window) -> list:
        after = window.rowsBetween(Window.unboundedPreceding, -1)
        return [F.coalesce(F.sum(c).over(after), F.lit(0)) for c in ("n", "kg")]

    in_hour = later(Window.partitionBy("item_code", "hour").orderBy(F.desc("time")))
    hours = times.groupBy("item_code", "hour").agg(F.sum("n").alias("n"), F.sum("kg").alias("kg"))
    in_hours = later(Window.partitionBy("item_code").orderBy(F.desc("hour")))
    days = lines.groupBy("item_code", "sale_date").agg(F.max("time").alias("time"), unit_sum("quantity_sold_kg").alias("sold"))
    open_days = days.groupBy("item_code").agg(F.count("*").alias("days"))
    found = (days.join(times.select("item_code", "time", "hour", in_hour[0].alias("n1"), in_hour[1].alias("kg1")), ["item_code", "time"])
             .join(hours.select("item_code", "hour", in_hours[0].alias("n2"), in_hours[1].alias("kg2")), ["item_code", "hour"])
             .join(open_days, "item_code"))
    return found.select(
        "item_code", "sale_date", F.col("time").alias("last_sale_time"), (F.col("sold") / 1e6).alias("sold_kg"),
        ((F.col("n1") + F.col("n2")) / F.col("days")).alias("usual_later_lines"),
        ((F.col("kg1") + F.col("kg2")) / 1e6 / F.col("days")).alias("missed_kg")).where(F.col("usual_later_lines") >= min_later_lines)


def category_price_index(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly price index per category over the items sold both in the month and in the one before it with sales.

    The index starts at 100 and moves by the geometric mean of the price change
    weighted by the earlier and by the later month's quantities (Fisher's
    index).  Items are matched per category, so selling more of a cheap item
    leaves it as it is.
    """
    value = exact("quantity_sold_kg") * exact("unit_price_rmb_kg")
    sold = (sales_only(fact).groupBy(month_start("sale_date").alias("month"), "item_code")
            .agg(unit_sum("quantity_sold_kg").alias("kg"), F.sum(value).alias("value")))
    items = (through_products(sold, products, "category_name").groupBy("category_name", "month", "item_code")
             .agg((F.sum("kg") / 1e6).alias("q"), F.sum("value").cast("double").alias("value"))
             .select("category_name", "month", "item_code", "q", (F.col("value") / F.nullif("q", F.lit(0.0))).alias("p")))
    by_month = Window.partitionBy("category_name").orderBy("month")
    months = items.select("category_name", "month").distinct().withColumn("next", F.lead("month").over(by_month))
    same = F.col("m.category_name").eqNullSafe(F.col("i.category_name")) & (F.col("m.month") == F.col("i.month"))
    earlier = (items.alias("i").join(months.alias("m"), same)
               .select(F.col("i.category_name").alias("c0"), F.col("next").alias("m0"), F.col("item_code").alias("i0"), F.col("q").alias("q0"), F.col("p").alias("p0")))
    on = F.col("category_name").eqNullSafe(F.col("c0")) & (F.col("month") == F.col("m0")) & (F.col("item_code") == F.col("i0"))
    sums = items.join(earlier, on, "left").groupBy("category_name", "month").agg(
        F.count("i0").alias("matched_items"), *[F.sum(F.when(F.col("i0").isNotNull(), F.col(p) * F.col(q))).alias(p + q)
                                                for p, q in (("p", "q0"), ("p0", "q0"), ("p", "q"), ("p0", "q"))])
    change = F.coalesce(F.sqrt(F.col("pq0") / F.col("p0q0") * (F.col("pq") / F.col("p0q"))), F.lit(1.0))
    # A category has one change for each month of the calendar at most.
    so_far = F.collect_list(change).over(by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return sums.select("category_name", "month", "matched_items", F.aggregate(so_far, F.lit(100.0), lambda index, x: index * x).alias("price_index"))
