"""Baskets, purchases and coverage against results worked out by hand; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from greenmarket.operators import baskets, coverage, purchasing
from greenmarket.operators.dimensions import dim_date, dim_product
from greenmarket.operators.facts import fact_sales
from greenmarket.sources import raw, schemas
from tests.retail_rows import frames

D = dt.date


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


@pytest.fixture(scope="module")
def receipts(spark):
    line = lambda receipt, day, item, kg=1.0, price=2.0, kind="sale": (receipt, day, "10:00:00", item, kg, price, kind, "No")
    data = [
        line(1, "2021-01-02", 10), line(1, "2021-01-03", 20), line(1, "2021-01-02", 10), line(1, "2021-01-02", 30, kind="return"),
        line(2, "2021-01-02", 10, 0.5, 0.01, " SALE "), line(2, "2021-01-02", 20), line(2, "2021-01-02", None),
        line(3, "2021-01-03", 20), line(None, "2021-01-03", 10), line(4, "2021-02-30", 10), line(4, None, 10), line(5, "2021-01-03", 10, -1.0),
        line(5, "2021-01-03", 10, float("nan")),
    ]
    return raw.load_receipt_lines(spark.createDataFrame(data, schemas.RAW_RECEIPT_LINES))


def test_a_basket_counts_on_its_earliest_day(receipts):
    got = rows(baskets.basket_size_by_weekday(receipts), "day_num")
    # Saturday: receipt 1 with 3 lines worth 6, receipt 2 with 3 lines worth 0.005 + 2 + 2.
    assert got == [("Sun", 0, 1, 1.0, 2.0), ("Sat", 6, 2, 3.0, 5.0)]


def test_pairs_count_receipts_not_lines(receipts):
    assert rows(baskets.items_bought_together(receipts), "item_a") == [(10, 20, 2, 2, 3, 1.0)]
    assert rows(baskets.items_bought_together(receipts.unionAll(receipts)), "item_a") == [(10, 20, 2, 2, 3, 1.0)]


def test_sales_take_the_latest_quote_up_to_their_day(spark):
    sale = lambda day, item, kg=2.0: (day, "10:00:00", item, kg, 5.0, "sale", "No")
    sales = [sale("2021-01-01", 1), sale("2021-01-05", 1), sale("2021-01-05", 1), sale("2021-01-09", 1), sale("2021-01-05", None), sale("2021-01-05", 2)]
    costs = [("2021-01-03", 1, 1.0), ("2021-01-03", 1, 1.0), ("2021-01-03", 1, 2.0), ("2021-01-09", 1, 0.0), ("2021/01/04", 1, 9.0),
             ("2021-01-04", 1, None), ("2021-01-06", 2, 1.0)]
    f = frames(spark, sales=sales, costs=costs)
    out = purchasing.sales_with_last_known_cost(raw.load_sales(f["raw_sales"]), raw.load_wholesale_prices(f["raw_wholesale_prices"]))
    got = [(r.item_code, r.sale_date.day, r.cost_date, r.wholesale_price_rmb_kg, r.cost_age_days, r.gross_profit_rmb)
           for r in out.orderBy("item_code", "sale_date").collect()]
    third = (1, 5, D(2021, 1, 3), pytest.approx(4 / 3), 2, 7.3333)
    assert got == [(None, 5, None, None, None, None), (1, 1, None, None, None, None), third, third,
                   (1, 9, D(2021, 1, 9), 0.0, 0, 10.0), (2, 5, None, None, None, None)]


def test_purchases_cover_the_weekday_mean_and_the_loss(spark):
    sale = lambda day, item, kg: (day, "10:00:00", item, kg, 5.0, "sale", "No")
    sales = [sale("2023-06-03", 1, 4.0), sale("2023-06-24", 1, 2.0), sale("2023-06-30", 1, 1.0), sale("2023-06-02", 2, 1.0), sale("2023-07-01", 2, 1.0),
             sale("2023-06-10", 3, 4.0)]
    f = frames(spark, sales=sales, loss=[(1, None, 10.0), (1, None, 50.0), (1, None, None), (3, None, 100.0)])
    got = rows(purchasing.replenishment_plan(raw.load_sales(f["raw_sales"]), raw.load_loss_rates(f["raw_loss_rates"])), "item_code", "plan_date")
    assert len(got) == 14
    assert got[0] == (1, D(2023, 7, 1), 1.5, 50.0, 3.0) and got[1] == (1, D(2023, 7, 2), 0.0, 50.0, 0.0)
    assert got[6] == (1, D(2023, 7, 7), 0.25, 50.0, 0.5) and got[7] == (3, D(2023, 7, 1), 1.0, 100.0, None)


def test_every_landed_line_is_accounted_for(spark):
    sales = [("2021-01-02", "10:00:00", 101, 1.0, 1.0, "sale", "No")] * 2 + [
        ("2021-02-30", "10:00:00", 101, 1.0, 1.0, "sale", "No"), ("NULL", "10:00:00", 101, 1.0, 1.0, "sale", "No"),
        ("2021-01-02", "10:00:00", 101, None, 1.0, "sale", "No"), ("2021-01-02", "10:00:00", 101, 1.0, 1.0, "return", "No"),
        ("2021-01-02", "10:00:00", 101, 1.0, 1.0, None, "No"), ("2021-01-02", "10:00:00", 999, 1.0, 1.0, "sale", "No"),
        ("2021-01-02", "10:00:00", None, 1.0, 1.0, "sale", "No")]
    f = frames(spark, sales=sales, costs=[("2021-01-02", 101, 1.0)] * 2)
    products = raw.load_products(f["raw_products"])
    fact = fact_sales(raw.load_sales(f["raw_sales"]), raw.load_wholesale_prices(f["raw_wholesale_prices"]),
                      dim_product(products, raw.load_loss_rates(f["raw_loss_rates"])))
    got = dict(rows(coverage.sales_line_reconciliation(f["raw_sales"], products, fact), "step"))
    assert got == {"landed": 9, "quarantined": 1, "no_date": 1, "not_positive": 1, "valid": 6, "not_a_sale": 2, "unknown_item": 2,
                   "fact": 10, "added_by_repeats": 4}
    empty = dict(rows(coverage.sales_line_reconciliation(f["raw_sales"].where("false"), products, fact.where("false")), "step"))
    assert len(empty) == 9 and set(empty.values()) == {0}


def test_gaps_end_at_fiscal_years_but_not_in_the_whole_calendar(spark):
    fact = spark.createDataFrame([(D(2021, 6, 28), "sale"), (D(2021, 6, 28), "sale"), (D(2021, 7, 4), "sale"), (D(2021, 7, 1), "return")],
                                 "sale_date date, txn_type string")
    calendar = dim_date(spark, "2021-06-27", "2021-07-05")
    assert rows(coverage.calendar_coverage(fact, calendar), "fiscal_year") == [
        ("2020-2021", 4, 1, 2), ("2021-2022", 5, 1, 3), ("all", 9, 2, 5)]
    assert rows(coverage.calendar_coverage(fact.where("false"), calendar), "fiscal_year")[-1] == ("all", 9, 0, 9)
