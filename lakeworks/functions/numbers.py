"""Numeric expressions: line amounts, ratios, rounding and display formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def line_amount(qty: str | Column, discount: str | Column, price: str | Column) -> Column:
    """``qty * ((1 - discount) * price)`` computed in double; null when any operand is null."""
    d = _c(discount).cast("double")
    return _c(qty).cast("double") * ((F.lit(1.0) - d) * _c(price).cast("double"))


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double; null when the denominator is 0 or null (no ANSI error)."""
    return F.try_divide(_c(num).cast("double"), _c(den).cast("double"))


def format_metric(col: str | Column, digits: int = 0) -> Column:
    """Thousands separators with ``digits`` decimals (``1,234,567``); rounds half to even."""
    return F.format_number(_c(col), digits)


def round_even(col: str | Column, digits: int) -> Column:
    """Round half to even at ``digits`` decimals."""
    return F.bround(_c(col), digits)


def random_bucket(n: int, seed: int) -> Column:
    """Seeded integer in ``[0, n)``; use only where a repeatable assignment is not needed."""
    return (F.rand(seed) * n).cast("int")


def bitwise(col: str | Column, other: int, op: str) -> Column:
    """Bitwise AND, OR or XOR with a constant."""
    c = _c(col)
    if op == "and":
        return c.bitwiseAND(other)
    if op == "or":
        return c.bitwiseOR(other)
    if op == "xor":
        return c.bitwiseXOR(other)
    raise ValueError(op)
