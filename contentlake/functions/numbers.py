"""Numeric parsing and exact percentage arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, or a bare
# fraction. No spaces, exponents, thousands separators or words.
PLAIN_NUMBER = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def plain_number_to_long(c: Column) -> Column:
    """Read text as a plain decimal number rounded half away from zero; NULL otherwise.

    The value goes through DECIMAL(38,0), whose cast rounds half away from zero, so
    '12.5' gives 13. Malformed text, or a value outside the long range, gives NULL.
    """
    return F.when(c.rlike(PLAIN_NUMBER), c.try_cast("decimal(38,0)").try_cast("bigint"))


def _int_div(a: Column, b: Column) -> Column:
    """SQL integral division (``a div b``), truncating toward zero; NULL when b is 0."""
    return F.call_function("div", a, F.nullif(b, F.lit(0)))


def truncated_percent(num: Column, den: Column) -> Column:
    """``num / den * 100`` truncated toward zero to two decimals, from the exact ratio.

    Integral division on DECIMAL(38,0) avoids the binary floating-point error that
    makes ``floor(29 / 100 * 100, 2)`` come out as 28.99. NULL on a NULL input or a
    zero ``den``.
    """
    q = _int_div(num.cast("decimal(38,0)") * F.lit(10000), den.cast("decimal(38,0)"))
    return (q.cast("double") / F.lit(100.0)).cast("double")


def rounded_percent(num: Column, den: Column) -> Column:
    """``100 * num / den`` rounded half away from zero to two decimals, exactly.

    For non-negative counts: ``(20000 * num + den) div (2 * den) / 100``. NULL when
    ``den`` is zero or NULL.
    """
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    q = _int_div(n * F.lit(20000) + d, d * F.lit(2))
    return (q.cast("double") / F.lit(100.0)).cast("double")
