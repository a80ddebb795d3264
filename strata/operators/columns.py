"""Table-level forms of the column rules, for ad-hoc cleansing steps.

Each function returns ``df`` with the named columns replaced (or added) by a
built-in expression, so chains of them compose with ``DataFrame.transform``
and stay inside one generated projection.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import (
    calendar_attributes, date_key, decode_codes, derive_unit_price, normalize_aliases, null_after,
    parse_int_date, prefer_known, repair_amount, split_category, split_product_key, strip_prefix,
    strip_separator, timestamp_literal, trim_spaces,
)


def _replace(df: DataFrame, values: Mapping[str, F.Column]) -> DataFrame:
    return df.withColumns(dict(values))


def project_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Keeps the mapped columns, in mapping order, under their new names."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def require_keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drops rows where any of ``cols`` is NULL (blank strings pass)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def trim_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return _replace(df, {c: trim_spaces(c) for c in cols})


def decode_column(df: DataFrame, col: str, mapping: Mapping[str, str], default: str = "n/a",
                  out: str | None = None) -> DataFrame:
    return _replace(df, {out or col: decode_codes(col, mapping, default)})


def normalize_column(df: DataFrame, col: str, aliases: Mapping[str, str],
                     blank: str = "n/a") -> DataFrame:
    return _replace(df, {col: normalize_aliases(col, aliases, blank)})


def split_composite_key(df: DataFrame, col: str, head: str, tail: str, width: int = 5) -> DataFrame:
    """``head`` = first ``width`` characters ('-' as '_'); ``tail`` = the rest
    after one separator character."""
    return _replace(df, {head: split_category(col, width), tail: split_product_key(col, width + 2)})


def strip_separator_column(df: DataFrame, col: str, sep: str = "-") -> DataFrame:
    return _replace(df, {col: strip_separator(col, sep)})


def strip_prefix_column(df: DataFrame, col: str, prefix: str) -> DataFrame:
    return _replace(df, {col: strip_prefix(col, prefix)})


def fill_default(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replaces NULL only; every other value is kept."""
    return _replace(df, {c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def safe_timestamp(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Casts to TIMESTAMP_NTZ, NULL where a value does not convert."""
    return _replace(df, {c: F.col(c).try_cast("timestamp_ntz") for c in cols})


def parse_int_dates(df: DataFrame, cols: Sequence[str], strict: bool = True) -> DataFrame:
    return _replace(df, {c: parse_int_date(c, strict) for c in cols})


def null_future_dates(df: DataFrame, col: str, as_of: dt.datetime) -> DataFrame:
    return _replace(df, {col: null_after(col, as_of)})


def repair_sales_money(df: DataFrame, amount: str, qty: str, price: str) -> DataFrame:
    """Amount and price repaired together from the raw values of each row."""
    return _replace(df, {amount: repair_amount(amount, qty, price),
                         price: derive_unit_price(amount, qty, price)})


def source_precedence(df: DataFrame, primary: str, fallback: str, out: str,
                      unknown: str = "n/a") -> DataFrame:
    return _replace(df, {out: prefer_known(primary, fallback, unknown)})


def add_date_key(df: DataFrame, col: str, out: str = "date_key") -> DataFrame:
    return _replace(df, {out: date_key(col)})


def add_calendar_attributes(df: DataFrame, col: str) -> DataFrame:
    return _replace(df, calendar_attributes(col))


def audit_stamp(df: DataFrame, as_of: dt.datetime | None = None,
                col: str = "dwh_create_date") -> DataFrame:
    """Stamps every row with the load time (``as_of``, or the session clock)."""
    value = timestamp_literal(as_of) if as_of is not None else F.localtimestamp()
    return df.withColumn(col, value)


def preview(df: DataFrame, n: int, order: Sequence[str] | None = None) -> DataFrame:
    """A few rows for a look: any ``n`` rows, or the first ``n`` in ``order``."""
    return (df.orderBy(*order) if order else df).limit(n)
