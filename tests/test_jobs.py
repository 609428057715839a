"""Table-writing jobs: reruns change nothing, refreshes touch only their partitions."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from greenmarket.operators.dimensions import dim_product
from greenmarket.plans import jobs
from greenmarket.plans.inputs import RetailInputs
from greenmarket.sources import raw
from greenmarket.sources.warehouse import Warehouse
from tests.retail_rows import frames


def as_multiset(df):
    # NaN never equals itself, so it is compared by name.
    return Counter(tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in df.collect())


def test_refresh_is_idempotent_and_loses_nothing(spark, data_dir, scratch):
    inputs = RetailInputs(spark, f"{data_dir}/odd")
    early = F.coalesce(F.col("sale_date") < "2022-07-01", F.lit(False))
    wh = Warehouse(spark, scratch)
    jobs.refresh_fact_partitions(wh, inputs.sales.where(early), "one", inputs.costs, inputs.dim_product)
    jobs.refresh_fact_partitions(wh, inputs.sales.where(~early), "two", inputs.costs, inputs.dim_product)
    jobs.refresh_fact_partitions(wh, inputs.sales.where(~early), "two", inputs.costs, inputs.dim_product)
    assert as_multiset(jobs.stored_fact(wh)) == as_multiset(inputs.fact)


def test_refresh_keeps_earlier_batches_in_the_same_month(spark, data_dir, scratch):
    inputs = RetailInputs(spark, f"{data_dir}/sf0.001")
    half = F.coalesce(F.col("sale_time") < "12:00:00", F.lit(False))
    wh = Warehouse(spark, scratch)
    jobs.refresh_fact_partitions(wh, inputs.sales.where(half), "morning", inputs.costs, inputs.dim_product)
    jobs.refresh_fact_partitions(wh, inputs.sales.where(~half), "rest", inputs.costs, inputs.dim_product)
    assert as_multiset(jobs.stored_fact(wh)) == as_multiset(inputs.fact)


def test_a_corrected_batch_leaves_no_month_behind(spark, scratch):
    f = frames(spark)
    wh, lines = Warehouse(spark, scratch), raw.load_sales(f["raw_sales"])
    costs, products = raw.load_wholesale_prices(f["raw_wholesale_prices"]), dim_product(raw.load_products(f["raw_products"]), raw.load_loss_rates(f["raw_loss_rates"]))
    jobs.refresh_fact_partitions(wh, lines, "till 1", costs, products)
    jobs.refresh_fact_partitions(wh, lines, "till 2", costs, products)
    jobs.refresh_fact_partitions(wh, lines.where("sale_date < '2021-02-01'"), "till 1", costs, products)
    months = spark.table("analytics.fact_sales_by_month").groupBy("load_batch", "sale_month").count()
    assert {tuple(r) for r in months.collect()} == {("till 1", "2021-01", 2), ("till 2", "2021-01", 2), ("till 2", "2021-03", 4)}


def test_warehouse_build_reruns_to_the_same_tables(spark, data_dir, scratch):
    wh = Warehouse(spark, scratch)
    first = as_multiset(jobs.build_warehouse(wh, f"{data_dir}/sf0.001"))
    second = as_multiset(jobs.build_warehouse(wh, f"{data_dir}/sf0.001"))
    assert first == second and len(first) == 7
    views = {r.view_name: r.rows for r in jobs.view_row_counts(spark).collect()}
    assert set(views) == set(jobs.REPORTING_VIEWS)
    assert spark.table("vw_monthly_revenue").count() == views["vw_monthly_revenue"]


def test_stored_fact_is_sorted_for_date_reads(spark, data_dir, scratch):
    wh = Warehouse(spark, scratch)
    inputs = RetailInputs(spark, f"{data_dir}/sf0.001")
    jobs.build_fact_sales(wh, inputs.sales, inputs.costs, inputs.dim_product)
    files = spark.table("analytics.fact_sales").select(F.input_file_name().alias("f"), "sale_date")
    spans = files.groupBy("f").agg(F.min("sale_date").alias("lo"), F.max("sale_date").alias("hi")).orderBy("lo")
    bounds = [(r.lo, r.hi) for r in spans.collect()]
    assert all(prev[1] <= nxt[0] for prev, nxt in zip(bounds, bounds[1:]))


def test_ad_hoc_sql_lower_cases_columns(spark):
    assert jobs.ad_hoc_sql(spark, "SELECT 1 AS Total_Rows, 'x' AS LABEL").columns == ["total_rows", "label"]
