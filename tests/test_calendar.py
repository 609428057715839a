"""The calendar dimension: length from the bounds, ISO weeks, fiscal years from July."""

from __future__ import annotations

import datetime as dt

from greenmarket.operators.dimensions import dim_date


def test_calendar_rows(spark):
    cal = dim_date(spark)
    assert cal.count() == 1095
    assert {r.fiscal_year: r["count"] for r in cal.groupBy("fiscal_year").count().collect()} == {
        "2020-2021": 365, "2021-2022": 365, "2022-2023": 365}
    picked = {r.date_day: r for r in cal.where(
        "date_day in (date'2020-07-01', date'2021-01-03', date'2022-10-01', date'2023-06-30')").collect()}
    cols = ("date_key", "month_label", "week_of_year", "day_of_week", "day_name", "is_weekend", "fiscal_year",
            "fiscal_quarter", "season")
    got = {d: tuple(r[c] for c in cols) for d, r in picked.items()}
    assert got == {
        dt.date(2020, 7, 1): (20200701, "Jul 2020", 27, 3, "Wed", False, "2020-2021", "FQ1", "Summer"),
        dt.date(2021, 1, 3): (20210103, "Jan 2021", 53, 0, "Sun", True, "2020-2021", "FQ3", "Winter"),
        dt.date(2022, 10, 1): (20221001, "Oct 2022", 39, 6, "Sat", True, "2022-2023", "FQ2", "Autumn"),
        dt.date(2023, 6, 30): (20230630, "Jun 2023", 26, 5, "Fri", False, "2022-2023", "FQ4", "Summer"),
    }


def test_calendar_columns_in_order(spark):
    assert dim_date(spark, "2021-01-01", "2021-01-02").columns == [
        "date_day", "date_key", "year", "quarter_num", "quarter_label", "month_num", "month_label", "week_of_year",
        "day_of_month", "day_of_week", "day_name", "is_weekend", "fiscal_year", "fiscal_quarter", "season"]


def test_calendar_validation_queries(spark):
    from greenmarket.operators.ordering import sort_by_keys
    from greenmarket.operators.quality import calendar_day_count, days_per_fiscal_year
    cal = dim_date(spark)
    assert calendar_day_count(cal).first().total_days == 1095
    assert [tuple(r) for r in sort_by_keys(days_per_fiscal_year(cal), "fiscal_year").collect()] == [
        ("2020-2021", 365), ("2021-2022", 365), ("2022-2023", 365)]
