"""Calendar attributes of a date column.

Weekdays are numbered 0 = Sunday to 6 = Saturday and named with three
letters.  The fiscal year starts in July by default and is labelled
``'2020-2021'``; fiscal quarters are ``FQ1`` (Jul-Sep) to ``FQ4`` (Apr-Jun).
Seasons are meteorological (Dec-Feb winter).  Weeks are ISO weeks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from greenmarket.functions.numeric import col_of

# Three-letter weekday names, indexed by weekday number (0 = Sunday).
WEEKDAY_NAMES = ("Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat")


def weekday_num(d: Column | str) -> Column:
    """0 = Sunday .. 6 = Saturday (Spark's ``dayofweek`` starts at 1)."""
    return (F.dayofweek(col_of(d)) - 1).cast("int")


def weekday_name(d: Column | str) -> Column:
    return F.date_format(col_of(d), "EEE")


def day_type(day_num: Column | str) -> Column:
    n = col_of(day_num)
    return F.when(n.isin(0, 6), F.lit("Weekend")).otherwise(F.lit("Weekday"))


def date_key(d: Column | str) -> Column:
    """The integer ``yyyymmdd`` of a date."""
    c = col_of(d)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def month_start(d: Column | str) -> Column:
    """First day of the month, still a date."""
    return F.trunc(col_of(d), "month")


def fiscal_year(d: Column | str, start_month: int = 7) -> Column:
    c = col_of(d)
    y = F.year(c)
    first = F.when(F.month(c) >= start_month, y).otherwise(y - 1)
    return F.concat(first.cast("string"), F.lit("-"), (first + 1).cast("string"))


def fiscal_quarter(d: Column | str, start_month: int = 7) -> Column:
    q = F.floor(F.pmod(F.month(col_of(d)) - start_month, F.lit(12)) / 3) + 1
    return F.concat(F.lit("FQ"), q.cast("int").cast("string"))


def season(d: Column | str) -> Column:
    m = F.month(col_of(d))
    return (
        F.when(m.isin(12, 1, 2), F.lit("Winter"))
        .when(m.isin(3, 4, 5), F.lit("Spring"))
        .when(m.isin(6, 7, 8), F.lit("Summer"))
        .otherwise(F.lit("Autumn"))
    )


def calendar_columns(d: Column | str, start_month: int = 7) -> dict[str, Column]:
    """All calendar attributes of ``d``, in the order of the date dimension."""
    c = col_of(d)
    q = F.quarter(c)
    return {
        "date_key": date_key(c),
        "year": F.year(c).cast("int"),
        "quarter_num": q.cast("int"),
        "quarter_label": F.concat(F.lit("Q"), q.cast("string")),
        "month_num": F.month(c).cast("int"),
        "month_label": F.date_format(c, "MMM yyyy"),
        "week_of_year": F.weekofyear(c).cast("int"),
        "day_of_month": F.dayofmonth(c).cast("int"),
        "day_of_week": weekday_num(c),
        "day_name": weekday_name(c),
        "is_weekend": weekday_num(c).isin(0, 6),
        "fiscal_year": fiscal_year(c, start_month),
        "fiscal_quarter": fiscal_quarter(c, start_month),
        "season": season(c),
    }
