"""Accounts for what arrived: where every landed sales line went, and which days have sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from greenmarket.functions.flags import null_tokens, txn_type
from greenmarket.operators.facts import sales_only
from greenmarket.sources.raw import sales_reject_reason


def sales_line_reconciliation(raw_sales: DataFrame, products: DataFrame, fact: DataFrame) -> DataFrame:
    """Lines per step from the landed file to the fact.

    ``quarantined``, ``no_date``, ``not_positive`` and ``valid`` share out the
    landed lines.  ``not_a_sale`` and ``unknown_item`` are valid lines that
    reports leave out.  ``added_by_repeats`` are the fact rows beyond the
    valid lines, made by repeated cost and catalog keys.
    """
    positive = (F.col("quantity_sold_kg") > 0) & (F.col("unit_price_rmb_kg") > 0)
    end = (F.when(sales_reject_reason().isNotNull(), "quarantined").when(null_tokens("sale_date").isNull(), "no_date")
           .when(F.coalesce(positive, F.lit(False)), "valid").otherwise("not_positive"))
    sale = F.coalesce(txn_type(null_tokens("sale_or_return")) == "sale", F.lit(False))
    lines = raw_sales.groupBy(end.alias("end"), sale.alias("sale"), "item_code").agg(F.count("*").alias("n"))
    known = products.select("item_code", F.lit(True).alias("known")).where("item_code is not null").distinct()
    lines = lines.join(known, "item_code", "left")

    def total(condition: str):
        return F.coalesce(F.sum(F.when(F.expr(condition), F.col("n"))), F.lit(0))

    steps = {"landed": "true", "quarantined": "end = 'quarantined'", "no_date": "end = 'no_date'", "not_positive": "end = 'not_positive'",
             "valid": "end = 'valid'", "not_a_sale": "end = 'valid' and not sale", "unknown_item": "end = 'valid' and sale and known is null"}
    counts = lines.agg(*(total(c).alias(s) for s, c in steps.items())).withColumn("fact", fact.agg(F.count("*")).scalar())
    counts = counts.withColumn("added_by_repeats", F.col("fact") - F.col("valid"))
    return counts.select(F.inline(F.array(*(F.struct(F.lit(s).alias("step"), F.col(s).alias("lines")) for s in counts.columns))))


def calendar_coverage(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Calendar days, days with sales and the longest run of days without, per fiscal year and for ``all``.

    Windows run over the days of the calendar, never over sales lines.
    """
    traded = sales_only(fact).select(F.col("sale_date").alias("date_day"), F.lit(True).alias("traded")).distinct()
    days = (calendar.join(traded, "date_day", "left")
            .select("date_day", F.col("traded").isNotNull().alias("traded"), F.explode(F.array("fiscal_year", F.lit("all"))).alias("fiscal_year")))
    before = Window.partitionBy("fiscal_year").orderBy("date_day")
    runs = (days.withColumn("run", F.count_if("traded").over(before)).groupBy("fiscal_year", "run")
            .agg(F.count("*").alias("days"), F.count_if("traded").alias("traded")))
    return runs.groupBy("fiscal_year").agg(
        F.sum("days").alias("days"), F.sum("traded").alias("trading_days"),
        F.max(F.col("days") - F.col("traded")).cast("int").alias("longest_gap_days"))
