"""Date rules: integer dates, future dates, date keys and calendar attributes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import col_of


def _div(a: Column, b: int) -> Column:
    return F.call_function("div", a, F.lit(b))


def days_in_month(year: Column, month: Column) -> Column:
    """Length of a month (1..12) of a proleptic Gregorian year."""
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    return (F.when(month == 2, F.when(leap, 29).otherwise(28))
            .when(month.isin(4, 6, 9, 11), 30).otherwise(31))


def parse_int_date(c: str | Column, strict: bool = True) -> Column:
    """``yyyyMMdd`` integer to DATE.

    NULL when the value is NULL, 0, or its decimal text (minus sign included) is
    not eight characters long.  An eight-character value that is no real date
    (a negative number, month 13, 30 February...) fails the query when
    ``strict``, else gives NULL.  Computed with integer arithmetic, which is
    much cheaper per row than parsing text with a date pattern.
    """
    x = col_of(c).cast("long")
    eight_digits = (x >= 10_000_000) & (x <= 99_999_999)
    eight_chars = eight_digits | ((x >= -9_999_999) & (x <= -1_000_000))
    y, m, d = _div(x, 10_000), _div(x, 100) % 100, x % 100
    real = eight_digits & (m >= 1) & (m <= 12) & (d >= 1) & (d <= days_in_month(y, m))
    out = F.when(real, F.make_date(y.cast("int"), m.cast("int"), d.cast("int")))
    if strict:
        msg = F.concat(F.lit("not a yyyyMMdd date: "), x.cast("string"))
        out = out.when(eight_chars, F.raise_error(msg).cast("date"))
    return out


def timestamp_literal(value: dt.datetime | dt.date) -> Column:
    """A TIMESTAMP_NTZ literal that does not depend on any time zone."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def null_after(c: str | Column, as_of: dt.datetime) -> Column:
    """NULL for values later than ``as_of``; there is no lower bound."""
    c = col_of(c)
    limit = timestamp_literal(as_of)
    return F.when(c.cast("timestamp_ntz") > limit, F.lit(None)).otherwise(c)


def date_key(c: str | Column) -> Column:
    """DATE to the integer key ``yyyyMMdd``."""
    c = col_of(c)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def calendar_attributes(c: str | Column) -> dict[str, Column]:
    """Calendar columns of a date: Sunday is weekday 1, names are full English."""
    c = col_of(c)
    return {
        "year": F.year(c).cast("int"),
        "quarter": F.quarter(c).cast("int"),
        "month": F.month(c).cast("int"),
        "month_name": F.date_format(c, "MMMM"),
        "day": F.dayofmonth(c).cast("int"),
        "weekday_number": F.dayofweek(c).cast("int"),
        "weekday_name": F.date_format(c, "EEEE"),
    }


def whole_years_between(born: str | Column, on: dt.date) -> Column:
    """Age in whole years on date ``on``; a birthday falling on ``on`` counts."""
    b = col_of(born)
    ref = F.lit(on.isoformat()[:10]).cast("date")
    years = F.year(ref) - F.year(b)
    before_birthday = (F.month(ref) < F.month(b)) | (
        (F.month(ref) == F.month(b)) & (F.dayofmonth(ref) < F.dayofmonth(b)))
    return (years - F.when(before_birthday, 1).otherwise(0)).cast("int")
