"""Stored tables: views that follow rebuilds, safe replacement, summaries, releases, CSV builds and exports.

All rows are invented for the tests.
"""

from __future__ import annotations

import csv
import datetime as dt
from glob import glob

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from greenmarket.operators import margins, pareto, reports, summary
from greenmarket.operators.dimensions import dim_product
from greenmarket.operators.facts import fact_sales
from greenmarket.plans import jobs
from greenmarket.plans.views import REPORTING_VIEWS
from greenmarket.sources import raw
from greenmarket.sources.exports import write_in_order
from greenmarket.sources.warehouse import Warehouse
from tests.retail_rows import frames
from tests.test_jobs import as_multiset


@pytest.fixture(scope="module")
def inputs(spark):
    """Loaded sales, costs and products of the small hand-made inputs."""
    f = frames(spark)
    products = dim_product(raw.load_products(f["raw_products"]), raw.load_loss_rates(f["raw_loss_rates"])).cache()
    return raw.load_sales(f["raw_sales"]).cache(), raw.load_wholesale_prices(f["raw_wholesale_prices"]).cache(), products


def test_views_give_the_reports_and_follow_a_rebuild(spark, data_dir, scratch):
    wh = Warehouse(spark, scratch)
    sources = {n: raw.read_raw(spark, f"{data_dir}/sf0.001", n) for n in jobs.RAW_TABLES}
    jobs.build_star_schema(wh, sources | {"raw_sales": sources["raw_sales"].limit(0)})
    jobs.publish_reporting_views(wh)
    other = spark.newSession()
    assert {v: other.table(f"reporting.{v}").count() for v in REPORTING_VIEWS} == dict.fromkeys(REPORTING_VIEWS, 0)
    jobs.build_star_schema(wh, sources)
    fact, products = wh.table("analytics", "fact_sales"), wh.table("analytics", "dim_product")
    expected = {
        "vw_monthly_revenue": reports.monthly_revenue(fact),
        "vw_revenue_by_category": reports.revenue_by_category(fact, products),
        "vw_sales_by_weekday": reports.sales_by_weekday(fact),
        "vw_margin_trend": margins.margin_trend(fact, products),
        "vw_abc_classification": pareto.abc_classification(pareto.product_revenue(fact, products)),
    }
    other = spark.newSession()
    for view, report in expected.items():
        stored = other.table(f"reporting.{view}")
        assert stored.columns == report.columns
        assert as_multiset(stored) == as_multiset(report)


def test_a_write_that_stops_leaves_the_old_table(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.write(spark.range(5), "analytics", "kept")
    broken = spark.range(100).select(F.when(F.col("id") == 99, F.raise_error(F.lit("stop")).cast("bigint")).otherwise(F.col("id")).alias("id"))
    with pytest.raises(PySparkException):
        wh.write(broken, "analytics", "kept")
    assert wh.table("analytics", "kept").count() == spark.table("analytics.kept").count() == 5
    wh.write(spark.range(3).where("id > 5"), "analytics", "kept")
    assert (wh.rows("analytics", "kept"), spark.table("analytics.kept").count()) == (0, 0)


def test_a_release_with_missing_sales_is_not_published(spark, inputs, scratch):
    sales, costs, products = inputs
    wh, fact = Warehouse(spark, scratch), fact_sales(sales, costs, products)
    assert jobs.release_fact(wh, fact.where("sale_date < '2021-03-02'")) == ("published", 0)
    assert jobs.release_fact(wh, fact) == ("published", 0)
    assert jobs.release_fact(wh, fact.where("item_code = 101")) == ("rejected", 2)
    assert wh.table("analytics", "fact_sales").count() == spark.table("analytics.fact_sales").count() == 6


def test_reports_from_the_summary_equal_those_from_the_lines(spark, inputs, scratch):
    sales, costs, products = inputs
    wh, early = Warehouse(spark, scratch), F.coalesce(F.col("sale_time") < "12", F.lit(False))
    jobs.update_sales_summary(wh, "till 1", sales.where(early), costs, products)
    jobs.update_sales_summary(wh, "it's 2", sales.where(~early).withColumn("sale_date", F.lit("2023-07-01")), costs, products)
    stored = jobs.update_sales_summary(wh, "it's 2", sales.where(~early), costs, products)
    fact = fact_sales(sales, costs, products)
    for report in (reports.sales_kpis, reports.monthly_revenue, reports.sales_by_weekday, lambda x: reports.revenue_by_category(x, products),
                   lambda x: pareto.product_revenue(x, products)):
        assert as_multiset(report(stored)) == as_multiset(report(fact))
    assert {tuple(r) for r in summary.sales_by_item_day(stored).collect()} == {
        (dt.date(2021, 1, 2), 101, 1, 0, 5.0, 25.0, 5.0), (dt.date(2021, 1, 3), 102, 1, 1, 1.0, 20.0, 20.0),
        (dt.date(2021, 3, 1), 101, 1, 0, 5.0, 45.0, 9.0), (dt.date(2021, 3, 2), 103, 1, 0, 0.5, 10.0, 20.0)}


LANDED = {
    "raw_products": 'Code,Name,Category Code,Category\n101,"Kale, ""curly""\nlarge",1,Cabbage\n102,  Enoki  ,N/A,"Edible Mushroom"\n',
    "raw_sales": "Date,Time,Item,Quantity,Price,Type,Discount\n2021-01-02,09:15:07,101,2.5,4,sale,No\n2021-02-30,,101,1,1,sale,No\n2021-01-02,,102,NaN,1,,\n",
    "raw_wholesale_prices": "Date,Item,Price\n2021-01-02,101,3.2\n",
    "raw_loss_rates": "Item,Name,Loss\n101,NULL,10\n",
}


def landed(scratch, tmp_path_factory, **changed) -> str:
    folder = tmp_path_factory.mktemp("landing")
    for name, text in (LANDED | changed).items():
        (folder / name).mkdir()
        (folder / name / "1.csv").write_text(text)
    return str(folder)


def test_build_from_landing_files(spark, scratch, tmp_path_factory):
    wh = Warehouse(spark, scratch)
    counts = {r.table_name: (r.rows, r.rejected) for r in jobs.build_warehouse_from_csv(wh, landed(scratch, tmp_path_factory)).collect()}
    assert counts == {"raw_products": (2, 0), "raw_sales": (1, 2), "raw_wholesale_prices": (1, 0), "raw_loss_rates": (1, 0),
                      "dim_product": (2, None), "dim_date": (1095, None), "fact_sales": (1, None)}
    assert {tuple(r) for r in wh.table("raw", "raw_products").collect()} == {(101, 'Kale, "curly"\nlarge', 1, "Cabbage"), (102, "Enoki", None, "Edible Mushroom")}
    line = wh.table("analytics", "fact_sales").first()
    assert (line.gross_revenue_rmb, line.margin_pct, line.net_revenue_rmb) == (10.0, 25.0, 9.0)


@pytest.mark.parametrize("name, line", [("raw_products", "x,Kale,1,Cabbage\n"), ("raw_sales", "2021-01-02,,101\n"),
                                        ("raw_wholesale_prices", "2021-01-02,101,3.2,4\n"), ("raw_loss_rates", "101,Kale,ten\n")])
def test_a_malformed_line_fails_the_load(spark, scratch, tmp_path_factory, name, line):
    folder = landed(scratch, tmp_path_factory, **{name: LANDED[name] + line})
    wh = Warehouse(spark, scratch)
    with pytest.raises(Exception, match="(?i)malformed"):
        jobs.load_raw_table(wh, name, jobs.landing.scan_csv(spark, f"{folder}/{name}", jobs.RAW_SCHEMAS[name]))


def test_exported_lines_keep_one_order_over_several_files(spark, scratch):
    rows = [(i * 37 % 200, f'text "{i}", ' if i % 3 else None) for i in range(200)]
    df = spark.createDataFrame(rows, "n int, note string").repartition(5)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for _ in range(2):
            got = write_in_order(df, f"{scratch}/report", [F.col("n").desc()]).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert {(r.n, r.position) for r in got} == {(n, 200 - n) for n in range(200)}
    files = sorted(glob(f"{scratch}/report/*.csv"))
    assert len(files) > 1
    lines = []
    for file in files:
        with open(file, newline="") as f:
            header, *more = csv.reader(f)
            assert header == ["n", "note"]
            lines += more
    notes = dict(rows)
    assert lines == [[str(n), notes[n] or ""] for n in range(199, -1, -1)]


def test_an_infinite_measure_changes_no_other_figure(spark, inputs):
    sales, costs, products = inputs
    odd = [("2021-03-01", "10:00:00", 101, float("inf"), 9.0, "sale", "No"), ("2021-03-01", "10:00:00", 102, 1.0, float("inf"), "sale", "No")]
    more = sales.unionAll(raw.load_sales(frames(spark, sales=odd)["raw_sales"]))
    plain, fact = fact_sales(sales, costs, products), fact_sales(more, costs, products)
    kept = fact.where("quantity_sold_kg = double('Infinity') or unit_price_rmb_kg = double('Infinity')").collect()
    assert [(r.gross_revenue_rmb, r.net_revenue_rmb) for r in kept] == [(float("inf"),) * 2] * 2
    for report in (reports.monthly_revenue, reports.monthly_volume, reports.sales_by_weekday, reports.sales_kpis, margins.price_spread,
                   lambda f: reports.revenue_by_category(f, products), lambda f: margins.margin_trend(f, products),
                   lambda f: margins.loss_adjusted_pnl(f, products), lambda f: pareto.abc_classification(pareto.product_revenue(f, products))):
        report(fact).collect()
    revenue = lambda f: {r.month: r.revenue for r in reports.monthly_revenue(f).collect()}
    assert revenue(fact) == revenue(plain)
