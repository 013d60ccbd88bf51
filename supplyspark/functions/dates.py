"""Calendar expressions over a date column."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, functions as F


def date_key(d: Column) -> Column:
    """The date as the integer yyyyMMdd."""
    return F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)


def date_from_key(k: Column) -> Column:
    """Inverse of :func:`date_key`."""
    return F.make_date((k / 10000).cast("int"), ((k / 100) % 100).cast("int"), (k % 100).cast("int"))


def year_month(d: Column) -> Column:
    """Month label such as ``2024-01``."""
    return F.date_format(d, "yyyy-MM")


def in_range(d: Column, start: dt.date, end: dt.date) -> Column:
    """True when ``d`` lies in [start, end]; false (not null) for a null date."""
    return F.coalesce((d >= F.lit(start)) & (d <= F.lit(end)), F.lit(False))


def week_number(d: Column) -> Column:
    """Week of the year, 1 to 54: weeks start on Sunday and January 1 is in week 1."""
    jan1 = F.trunc(d, "year")
    return (F.floor((F.dayofyear(d) + F.dayofweek(jan1) - 2) / 7) + 1).cast("int")


def _flag(cond: Column) -> Column:
    return cond.cast("int")


def date_parts(d: Column) -> dict[str, Column]:
    """DayNumber, DayOfYear, MonthNumber, QuarterNumber and Year."""
    return {"DayNumber": F.dayofmonth(d), "DayOfYear": F.dayofyear(d), "MonthNumber": F.month(d),
            "QuarterNumber": F.quarter(d), "Year": F.year(d)}


def date_names(d: Column) -> dict[str, Column]:
    """Full English day and month names."""
    return {"DayName": F.date_format(d, "EEEE"), "MonthName": F.date_format(d, "MMMM")}


def day_of_week(d: Column) -> Column:
    """1 for Sunday through 7 for Saturday."""
    return F.dayofweek(d)


def period_labels(d: Column) -> dict[str, Column]:
    """YearMonth such as ``2024-01`` and YearQuarter such as ``2024-Q1``."""
    return {"YearMonth": year_month(d),
            "YearQuarter": F.concat(F.year(d).cast("string"), F.lit("-Q"), F.quarter(d).cast("string"))}


def is_weekend(d: Column) -> Column:
    return _flag(day_of_week(d).isin(1, 7))


def period_flags(d: Column, period: str) -> dict[str, Column]:
    """0/1 flags for the first and last day of the day's month, quarter or year."""
    name = period.capitalize()
    month_end = d == F.last_day(d)
    start, end = {
        "month": (F.dayofmonth(d) == 1, month_end),
        "quarter": (d == F.trunc(d, "quarter"), month_end & (F.month(d) % 3 == 0)),
        "year": (F.dayofyear(d) == 1, (F.month(d) == 12) & (F.dayofmonth(d) == 31)),
    }[period]
    return {f"Is{name}Start": _flag(start), f"Is{name}End": _flag(end)}


def calendar_columns(d: Column) -> list[Column]:
    """The twenty calendar attributes of a day, named and ordered as in the date dimension."""
    parts, names, labels = date_parts(d), date_names(d), period_labels(d)
    flags = {**period_flags(d, "month"), **period_flags(d, "quarter"), **period_flags(d, "year")}
    return [
        date_key(d).cast("int").alias("DateKey"), d.alias("FullDate"), parts["DayNumber"].alias("DayNumber"),
        names["DayName"].alias("DayName"), day_of_week(d).alias("DayOfWeek"), parts["DayOfYear"].alias("DayOfYear"),
        week_number(d).alias("WeekNumber"), parts["MonthNumber"].alias("MonthNumber"),
        names["MonthName"].alias("MonthName"), parts["QuarterNumber"].alias("QuarterNumber"),
        parts["Year"].alias("Year"), labels["YearMonth"].alias("YearMonth"),
        labels["YearQuarter"].alias("YearQuarter"), is_weekend(d).alias("IsWeekend"),
        *[flags[n].alias(n) for n in ("IsMonthStart", "IsMonthEnd", "IsQuarterStart", "IsQuarterEnd",
                                      "IsYearStart", "IsYearEnd")],
    ]
