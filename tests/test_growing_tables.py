"""Reports and writes keep what one task holds and what is moved small when tables grow."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from greenmarket.operators import pareto, quality, segmentation
from greenmarket.operators.facts import FACT_COLUMNS, join_retention, parse_lines, valid_lines
from greenmarket.plans import jobs
from greenmarket.plans.inputs import RetailInputs
from greenmarket.sources.raw import load_sales
from greenmarket.sources.warehouse import Warehouse
from greenmarket.streaming.jobs import run_to_end, sales_stream
from tests.retail_rows import PRODUCTS, frames, write_folder


def plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.fixture()
def inputs(spark, scratch):
    # Made-up catalog: one product is listed twice, which doubles its lines in the fact and again in reports by product.
    return RetailInputs(spark, write_folder(spark, scratch, products=[*PRODUCTS, PRODUCTS[0]]))


def test_product_revenue_counts_days_before_it_attaches_names(inputs):
    revenue = pareto.product_revenue(inputs.fact, inputs.dim_product)
    assert "distinct" not in plan(revenue)
    kale = revenue.where("item_code = 101").first()
    assert (kale.transactions, kale.active_days, kale.total_revenue) == (8, 2, 280.0)


def test_stored_class_view_counts_days_before_it_attaches_names(spark, scratch, inputs):
    wh = Warehouse(spark, f"{scratch}/wh")
    products = jobs.build_dim_product(wh, inputs.products, inputs.loss_rates)
    fact = jobs.build_fact_sales(wh, inputs.sales, inputs.costs, products)
    jobs.publish_reporting_views(wh)
    view = spark.table("reporting.vw_abc_classification")
    assert "distinct" not in plan(view)
    report = pareto.abc_classification(pareto.product_revenue(fact, products))
    assert sorted(map(repr, view.select(*report.columns).collect())) == sorted(map(repr, report.collect()))


def test_product_features_count_days_before_they_attach_names(inputs):
    features = segmentation.product_features(inputs.fact, inputs.dim_product)
    assert "distinct" not in plan(features)
    kale = features.where("item_code = 101").first()
    assert (kale.avg_price, kale.active_days, kale.total_volume) == (7.0, 2, 40.0)


def test_class_migration_reads_the_classes_once(inputs):
    assert "Union" not in plan(pareto.abc_fiscal_year_migration(inputs.fact, inputs.dim_product))


def test_null_profile_takes_one_column_at_a_time(spark):
    # Made-up rows with a NULL, a repeated value and a NaN.
    table = frames(spark, loss=[(1, "a", float("nan")), (1, None, float("nan")), (2, "a", 1.0)])["raw_loss_rates"]
    profile = quality.raw_null_profile({"t": table})
    assert "Expand" not in plan(profile)
    assert sorted(map(tuple, profile.collect())) == [("t", "item_code", 3, 0, 2), ("t", "item_name", 3, 1, 1), ("t", "loss_rate_pct", 3, 0, 2)]
    empty = quality.raw_null_profile({"t": table.limit(0)}).collect()
    assert {tuple(r)[2:] for r in empty} == {(0, 0, 0)} and len(empty) == 3


@pytest.mark.parametrize("write", ["build", "release"])
def test_sorted_fact_moves_no_column_that_follows_from_others(spark, scratch, inputs, monkeypatch, write):
    moved, stage = [], Warehouse.stage
    monkeypatch.setattr(Warehouse, "stage", lambda self, df, *a, **k: moved.append(df.columns) or stage(self, df, *a, **k))
    wh = Warehouse(spark, f"{scratch}/wh")
    if write == "build":
        jobs.build_fact_sales(wh, inputs.sales, inputs.costs, inputs.dim_product)
    else:
        jobs.release_fact(wh, inputs.fact)
    assert "gross_revenue_rmb" not in moved[0]
    stored = wh.table("analytics", "fact_sales")
    assert stored.columns == list(FACT_COLUMNS)
    assert sorted(map(repr, stored.collect())) == sorted(map(repr, inputs.fact.collect()))


# Made-up lines of one item over many days, and of an unknown one.
HOT_SALES = [(f"2021-{m:02}-{d:02}", "09:00:00", 101 if d < 20 else 999, 1.0, 5.0, "sale", "No") for m in range(1, 7) for d in range(1, 21)]


@pytest.fixture()
def plain_joins(spark):
    """Tables too big to broadcast, and no help from adaptive execution."""
    names = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in names}
    for k, v in names.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_stream_deals_the_lines_of_an_item_to_several_tasks(spark, scratch, plain_joins):
    inputs = RetailInputs(spark, write_folder(spark, scratch, sales=HOT_SALES, products=[*PRODUCTS, PRODUCTS[0]]))

    def joined(raw_lines):
        return join_retention(parse_lines(valid_lines(load_sales(raw_lines))), inputs.dim_product)

    stream = joined(sales_stream(spark, f"{scratch}/raw_sales.parquet")).withColumn("task", F.spark_partition_id())
    writer = stream.writeStream.format("parquet").option("checkpointLocation", f"{scratch}/checkpoint").trigger(availableNow=True)
    run_to_end(writer.start(f"{scratch}/out"))
    out = spark.read.parquet(f"{scratch}/out")
    assert out.where("item_code = 101").select("task").distinct().count() > 1
    assert Counter(out.drop("task").collect()) == Counter(joined(inputs.raw("raw_sales")).collect())


def test_reports_by_product_never_gather_the_lines_of_an_item(spark, scratch, plain_joins):
    inputs = RetailInputs(spark, write_folder(spark, scratch, sales=HOT_SALES))
    assert inputs.fact.where("item_code = 101").select(F.spark_partition_id()).distinct().count() > 1
    assert segmentation.product_features(inputs.fact, inputs.dim_product).where("item_code = 101").first().active_days == 114
