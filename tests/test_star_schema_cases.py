"""Edge cases of the fact and the reports on small hand-made inputs.

Expected values follow from the report definitions: a padded category name
gets the slug 'other', a missing cost leaves the whole price as margin, a
zero cost gives no markup, returns and NULL types never reach sales reports,
and the previous month is the previous month with sales.
"""

from __future__ import annotations

import datetime as dt

import pytest

from greenmarket.plans import queries as q
from tests.retail_rows import SALES, COSTS, write_folder

D = dt.date


def rows(df, *order):
    return [tuple(r) for r in (df.orderBy(*order) if order else df).collect()]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_folder(spark, str(tmp_path_factory.mktemp("cases")))


def test_fact_rows(spark, folder):
    fact = q.RetailInputs(spark, folder).fact
    got = rows(fact.select("sale_hour", "gross_revenue_rmb", "txn_type", "txn_sign", "has_discount",
                           "wholesale_price_rmb_kg", "margin_per_kg", "margin_pct", "effective_qty_kg",
                           "net_revenue_rmb"), "sale_date", "sale_time")
    assert got == [
        (9, 25.0, "sale", 1, False, 4.0, 1.0, 25.0, 4.5, 22.5),
        (10, 20.0, "sale", 1, True, 0.0, 20.0, None, 0.975, 19.5),
        (17, 45.0, "sale", 1, False, 10.0, -1.0, -10.0, 4.5, 40.5),
        (18, 9.0, "return", -1, False, 10.0, -1.0, -10.0, 0.9, 8.1),
        (11, 6.0, None, 1, False, None, 3.0, None, 2.0, 6.0),
        (17, 10.0, "sale", 1, False, None, 20.0, None, 0.5, 10.0),
    ]


def test_sales_kpis(spark, folder):
    assert rows(q.sales_kpis(spark, folder)) == [(4, 4, 3, 12.0, 100.0, 13.5, 25.0, 25.0, 0.0)]


def test_monthly_revenue_skips_months_without_sales(spark, folder):
    assert rows(q.monthly_revenue(spark, folder), "month") == [
        (D(2021, 1, 1), 45.0, 6.0, 2, None, None),
        (D(2021, 3, 1), 55.0, 5.5, 2, 45.0, 22.22),
    ]


def test_revenue_by_category_splits_padded_names(spark, folder):
    assert rows(q.revenue_by_category(spark, folder), "category_name") == [
        ("Cabbage", "other", 10.0, 0.5, 1, 1, 20.0, 10.0),
        ("Edible Mushroom", "mushroom", 20.0, 1.0, 1, 1, 20.0, 20.0),
        ("Flower/Leaf Vegetables", "leafy", 70.0, 10.0, 2, 1, 7.0, 70.0),
    ]


def test_sales_by_weekday(spark, folder):
    assert rows(q.sales_by_weekday(spark, folder), "day_num") == [
        ("Sun", 0, "Weekend", 1, 20.0, 20.0, 1.0, 25.0),
        ("Mon", 1, "Weekday", 1, 45.0, 45.0, 5.0, 25.0),
        ("Tue", 2, "Weekday", 1, 10.0, 10.0, 0.5, 25.0),
        ("Sat", 6, "Weekend", 1, 25.0, 25.0, 5.0, 25.0),
    ]


def test_margin_trend_counts_zero_costs_in_profit(spark, folder):
    assert rows(q.margin_trend(spark, folder), "month_start", "category_name") == [
        (D(2021, 1, 1), "Edible Mushroom", None, 20.0, 20.0),
        (D(2021, 1, 1), "Flower/Leaf Vegetables", 25.0, 5.0, 25.0),
        (D(2021, 3, 1), "Flower/Leaf Vegetables", -10.0, -5.0, 45.0),
    ]


def test_price_spread(spark, folder):
    assert rows(q.price_spread(spark, folder), "month_start") == [
        (D(2021, 1, 1), 12.5, 2.0, 10.5, 525.0),
        (D(2021, 3, 1), 9.0, 10.0, -1.0, -10.0),
    ]


def test_abc_boundaries_are_inclusive(spark, folder):
    got = rows(q.abc_classification(spark, folder).select("item_code", "revenue_rank", "cumulative_share_pct",
                                                         "abc_class", "velocity_class"), "revenue_rank")
    assert got == [(101, 1, 70.0, "A", "Fast"), (102, 2, 90.0, "B", "Medium"), (103, 3, 100.0, "C", "Slow")]


def test_abc_summary_and_cross_tab(spark, folder):
    assert rows(q.abc_summary(spark, folder), "abc_class") == [
        ("A", 1, 33.3, 70.0), ("B", 1, 33.3, 20.0), ("C", 1, 33.3, 10.0)]
    assert rows(q.abc_by_category(spark, folder), "category_name") == [
        ("Cabbage", 0, 0, 1), ("Edible Mushroom", 0, 1, 0), ("Flower/Leaf Vegetables", 1, 0, 0)]


def test_weekday_hour_pivot_has_seven_rows(spark, folder):
    got = q.weekday_hour_pivot(spark, folder).collect()
    assert [r.day_name for r in got] == ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]
    cells = {(r.day_name, h): r[f"h{h:02d}"] for r in got for h in range(24) if r[f"h{h:02d}"] is not None}
    assert cells == {("Sat", 9): 1, ("Sun", 10): 1, ("Mon", 17): 1, ("Tue", 17): 1}


def test_validation_queries(spark, folder):
    assert rows(q.product_counts(spark, folder)) == [(4, 1)]
    assert rows(q.fact_extent(spark, folder)) == [(6, D(2021, 1, 2), D(2021, 3, 2))]
    assert rows(q.revenue_sanity(spark, folder)) == [(100.0, 92.5, 3, 4)]


def test_unknown_items_count_only_without_the_product_join(spark, tmp_path):
    sales = list(SALES)
    sales[5] = ("2021-03-02", "11:00:00", 999, 2.0, 3.0, "sale", "No")
    folder = write_folder(spark, str(tmp_path), sales=sales)
    assert q.sales_kpis(spark, folder).first().total_gross_revenue_rmb == 106.0
    assert sum(r.revenue_total for r in q.revenue_by_category(spark, folder).collect()) == 100.0


def test_repeated_cost_row_multiplies_lines(spark, tmp_path):
    folder = write_folder(spark, str(tmp_path), costs=COSTS + [COSTS[0]])
    assert q.fact_extent(spark, folder).first().total_rows == 7


def test_revenue_ties_break_by_item_code(spark, tmp_path):
    sales = list(SALES)
    sales[3] = ("2021-03-02", "17:59:59.999", 103, 0.5, 40.0, "sale", "No")
    folder = write_folder(spark, str(tmp_path), sales=sales)
    ranks = {r.item_code: r.revenue_rank for r in q.abc_classification(spark, folder).collect()}
    assert ranks[102] < ranks[103]


def test_single_product_is_class_c(spark, tmp_path):
    folder = write_folder(spark, str(tmp_path), sales=[r for r in SALES if r[2] == 101])
    got = rows(q.abc_classification(spark, folder).select("item_code", "cumulative_share_pct", "abc_class"))
    assert got == [(101, 100.0, "C")]


def test_net_revenue_rounds_once(spark, tmp_path):
    sales = list(SALES)
    sales[1] = ("2021-01-03", "10:00:00", 102, 0.333, 20.0, " SALE ", " yes ")
    folder = write_folder(spark, str(tmp_path), sales=sales)
    row = q.RetailInputs(spark, folder).fact.where("item_code = 102").first()
    assert (row.effective_qty_kg, row.net_revenue_rmb) == (0.3247, 6.4935)


def test_no_sales_gives_one_empty_kpi_row(spark, tmp_path):
    folder = write_folder(spark, str(tmp_path), sales=[])
    assert rows(q.sales_kpis(spark, folder)) == [(0, 0, 0, None, None, None, None, None, None)]
    assert q.monthly_revenue(spark, folder).count() == 0
