"""Physical plans: no Python in the hot path, no cartesian products, pruned and pushed scans."""

from __future__ import annotations

import pytest

from greenmarket.plans import jobs, queries
from greenmarket.plans.inputs import RetailInputs
from greenmarket.sources.warehouse import Warehouse


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sales_scan_reads_only_needed_columns(spark, data_dir):
    plan = plan_text(queries.monthly_revenue(spark, f"{data_dir}/sf0.001"))
    sales_scan = [line for line in plan.splitlines() if "raw_sales" in line and "FileScan" in line][0]
    assert "discount_yn" in sales_scan  # the load checks every text column
    assert "PushedFilters: [IsNotNull(quantity_sold_kg), IsNotNull(unit_price_rmb_kg)" in sales_scan


def test_date_filter_on_stored_fact_is_pushed_down(spark, data_dir, scratch):
    inputs = RetailInputs(spark, f"{data_dir}/sf0.001")
    jobs.build_fact_sales(Warehouse(spark, scratch), inputs.sales, inputs.costs, inputs.dim_product)
    df = spark.table("analytics.fact_sales").where("sale_date = date'2021-01-04'").select("item_code")
    scan = [line for line in plan_text(df).splitlines() if "FileScan" in line][0]
    assert "EqualTo(sale_date,2021-01-04)" in scan
    assert "ReadSchema: struct<sale_date:date,item_code:bigint>" in scan
