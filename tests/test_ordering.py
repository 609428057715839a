"""Display orders: ascending keys with NULL last, measures descending with NULL first."""

from __future__ import annotations

from greenmarket.operators.ordering import in_display_order, sort_by_keys, sort_by_measure


def test_sort_by_keys_puts_null_last(spark):
    df = spark.createDataFrame([(None, 1), ("b", 2), ("a", 3)], "category_name string, n int")
    assert [r.category_name for r in sort_by_keys(df, "category_name").collect()] == ["a", "b", None]


def test_sort_by_measure_breaks_ties_by_key(spark):
    df = spark.createDataFrame([("b", 5.0), ("a", 5.0), ("c", None), ("d", 7.0)], "category_name string, revenue double")
    got = [r.category_name for r in sort_by_measure(df, "revenue", "category_name").collect()]
    assert got == ["c", "d", "a", "b"]


def test_reports_by_name(spark, data_dir):
    from greenmarket.plans import queries
    weekdays = in_display_order("sales_by_weekday", queries.sales_by_weekday(spark, f"{data_dir}/sf0.001"))
    assert [r.day_num for r in weekdays.collect()] == sorted(r.day_num for r in weekdays.collect())
    categories = in_display_order("revenue_by_category", queries.revenue_by_category(spark, f"{data_dir}/sf0.001"))
    revenue = [r.revenue_total for r in categories.collect()]
    assert revenue == sorted(revenue, reverse=True)
