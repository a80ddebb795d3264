"""Repairs of sales amounts and unit prices.

Both repairs read the raw values of the same line, so they must be evaluated in
one projection: the price is derived from the raw amount, never from the
repaired one.  Division is on integers and truncates toward zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import col_of


def repair_amount(amount: str | Column, qty: str | Column, price: str | Column) -> Column:
    """``qty * |price|`` when the amount is NULL, not positive or differs from
    it; otherwise the amount.  An unknown comparison keeps the amount."""
    a, q, p = col_of(amount).cast("long"), col_of(qty).cast("long"), col_of(price).cast("long")
    expected = q * F.abs(p)
    return F.when(a.isNull() | (a <= 0) | (a != expected), expected).otherwise(a)


def derive_unit_price(amount: str | Column, qty: str | Column, price: str | Column) -> Column:
    """The price when positive, else the raw amount divided by the quantity,
    truncating toward zero; NULL when the quantity is 0 or either is NULL."""
    a, q, p = col_of(amount).cast("long"), col_of(qty).cast("long"), col_of(price).cast("long")
    derived = F.call_function("div", a, F.nullif(q, F.lit(0)))
    return F.when(p > 0, p).otherwise(derived)
