"""Rounding and short labels for money amounts in reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(x: Column | str, digits: int = 2) -> Column:
    """Round a double to ``digits`` decimals, halves to even: rint(x * 10^d) / 10^d."""
    scale = float(10 ** digits)
    return F.rint(_col(x).cast("double") * scale) / scale


def _in_units(amount: Column, exponent: int) -> Column:
    """``amount / 10^exponent`` as text with two decimals, halves to even.

    Rounding happens on the exact amount first (to a multiple of
    10^(exponent-2)), so the division that follows is exact and no
    intermediate decimal scale can move a half.
    """
    rounded = F.bround(amount, 2 - exponent)
    return (rounded / F.lit(10 ** exponent)).cast("decimal(38,2)").cast("string")


def abbreviate_amount(x: Column | str) -> Column:
    """Short label of an amount: ``1.25M``, ``12.50K`` or the plain number.

    From 1,000,000 the amount is shown in millions with two decimals and
    ``M``; from 1,000 in thousands with ``K`` (so 999,999 reads ``1000.00K``);
    below that, and for every negative amount, as the plain number with one or
    two decimals (``950.0``, ``12.25``).  Arithmetic is exact decimal and
    halves round to even.  A double input is first fixed to two decimals.
    """
    amount = _col(x).cast("decimal(38,2)")
    # 950.00 -> 950.0, 12.50 -> 12.5; 12.25 keeps both digits.
    plain = F.regexp_replace(amount.cast("string"), r"(\.\d)0$", "$1")
    return (F.when(amount >= 1000000, F.concat(_in_units(amount, 6), F.lit("M")))
            .when(amount >= 1000, F.concat(_in_units(amount, 3), F.lit("K")))
            .otherwise(plain))
