"""Values at the edge of what loads, sums and fits accept."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from greenmarket.functions.numeric import half_away, in_units, mean_half_even
from greenmarket.operators.facts import gross_revenue, line_margin, loss_adjustment
from greenmarket.operators.insights import item_price_elasticity
from greenmarket.operators.reports import sales_kpis
from greenmarket.operators.segmentation import product_clusters
from greenmarket.sources.raw import sales_quarantine
from tests.retail_rows import frames
from tests.test_segmentation import planted

FACT = ("item_code long, sale_date date, txn_type string, has_discount boolean, quantity_sold_kg double, "
        "unit_price_rmb_kg double, gross_revenue_rmb double")


def fact(spark, rows):
    return spark.createDataFrame([(i, dt.date(2021, 1, 1) + dt.timedelta(d), "sale", False, kg, price, round(kg * price, 4)) for i, d, kg, price in rows], FACT)


def test_dates_and_times_with_a_final_newline_are_rejected(spark):
    sales = [("2021-01-02\n", "09:15:07", 1, 1.0, 1.0, "sale", "No"), ("2021-01-02", "09:15:07\n", 1, 1.0, 1.0, "sale", "No"),
             ("2021-01-02", "09:15:07", 1, 1.0, 1.0, "sale", "No")]
    assert sorted(r.reason for r in sales_quarantine(frames(spark, sales=sales)["raw_sales"]).collect()) == ["bad_date", "bad_time"]


def test_a_constant_price_has_no_elasticity_and_few_days_have_one(spark):
    steady = [(1, d, 1.0 + d, 5.1) for d in range(12) for _ in range(d % 3 + 1)]
    few = [(2, 0, 8.0, 1.0), (2, 1, 2.0, 2.0)]
    got = {r.item_code: r.elasticity for r in item_price_elasticity(fact(spark, steady + few)).collect()}
    assert got[1] is None
    assert got[2] == pytest.approx(-2.0)


def test_price_sums_beyond_a_long_of_units(spark):
    row = sales_kpis(fact(spark, [(1, d, 0.001, 8e9) for d in range(2000)])).first()
    assert row.avg_selling_price == 8e9


def test_means_are_rounded_once_with_halves_to_even(spark):
    rows = [(3_750_001, 30_000), (125, 1), (135, 1), (-125, 1), (0, 0)]
    df = spark.createDataFrame(rows, "total long, n long")
    assert [r[0] for r in df.select(mean_half_even(F.col("total"), F.col("n"), 3, 2)).collect()] == [0.13, 0.12, 0.14, -0.12, None]


def test_clusters_that_did_not_converge_are_an_error(spark):
    # A fit that is cut short goes on, so any difference from a full fit is an error.
    short, full = (product_clusters(planted(spark), starts=1, max_iter=n) for n in (1, 300))
    assert short.wcss == pytest.approx(full.wcss, rel=1e-9)
    assert sorted(map(tuple, short.products.collect())) == sorted(map(tuple, full.products.collect()))


def test_amounts_in_thousandths_are_those_of_exact_decimals(spark):
    # Made-up lines: amounts that end in a half, many decimals, and values too large for thousandths.
    rows = [(q, p, c, k) for q in (0.001, 0.05, 0.396, 1.235, 999.999, 1000.5, 0.1234567) for p in (0.05, 7.6, 12.345, 999.99, 1234.5)
            for c, k in ((4.0, 0.5), (0.8, 0.9071), (1000.0, 1.0), (16.0, 0.875), (3.333, 0.999999))]
    q, p, c, k = map(F.col, "qpck")
    got = spark.createDataFrame(rows, "q double, p double, c double, k double").select(
        "*", gross_revenue(q, p).alias("gross"), *[x.alias(n) for n, x in (line_margin(p, c) | loss_adjustment(q, k, p)).items()]).collect()

    def away(x: Decimal, places: int) -> float:
        return float(x.quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP))

    for r in got:
        q, p, c, k = (Decimal(repr(x)).quantize(Decimal("0.000001"), ROUND_HALF_UP) for x in r[:4])
        assert tuple(r[4:]) == (away(q * p, 4), away(p - c, 4), away((p - c) / c * 100, 2), away(q * k, 4), away(q * k * p, 4))


def test_only_values_that_fit_are_taken_in_thousandths(spark):
    df = spark.createDataFrame([(0.396,), (0.3965,), (1000.0,), (float("inf"),), (float("nan"),), (None,)], "x double")
    assert [r[0] for r in df.select(in_units(F.col("x"), 3)).collect()] == [396.0, None, None, None, None, None]
    halves = spark.createDataFrame([(0.5,), (1.5,), (-2.5,), (4999998.5,), (2.49999999,)], "x double")
    assert [r[0] for r in halves.select(half_away(F.col("x"))).collect()] == [1.0, 2.0, -3.0, 4999999.0, 2.0]
