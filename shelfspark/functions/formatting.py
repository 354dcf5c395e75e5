"""Exact rounding and display text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**27 + 1: Dekker's constant for splitting a double into two 26-bit halves.
_SPLITTER = 134217729.0


def int_div(a: Column, b: Column) -> Column:
    """Integer division truncating toward zero (SQL ``a div b``)."""
    return F.call_function("div", a, b)


def hundredths_half_even(x: Column) -> Column:
    """The integer nearest to ``100 * x``, taking the exact binary value of the double ``x``
    and sending exact halves to the even neighbour.

    ``x * 100`` in floating point can round across a half, so the product is recomputed
    without error: ``x`` is split into two 26-bit halves whose products with 100 are exact,
    and their sum is carried as a rounded value plus its exact remainder (Knuth's two-sum).
    The rounded value decides the answer except when it sits exactly on a half, where the
    remainder's sign settles it. Valid for ``|x| < 2**53 / 100``.
    """
    c = x * F.lit(_SPLITTER)
    hi = c - (c - x)
    lo = x - hi
    p1 = hi * F.lit(100.0)
    p2 = lo * F.lit(100.0)
    y = p1 + p2
    bb = y - p1
    err = (p1 - (y - bb)) + (p2 - bb)
    n0 = F.rint(y)
    frac = y - n0
    step = (
        F.when((frac == 0.5) & (err > 0), F.lit(1.0))
        .when((frac == -0.5) & (err < 0), F.lit(-1.0))
        .otherwise(F.lit(0.0))
    )
    return (n0 + step).cast("long")


def round2_half_even(x: Column) -> Column:
    """``x`` rounded to two decimals, halves to even on the double's exact value.

    1.015 is stored as 1.01499999999999990..., so it becomes 1.01; 0.125 is exact and
    becomes 0.12. The result is the double nearest to the rounded decimal.
    """
    return hundredths_half_even(x) / F.lit(100.0)


def double_label(x: Column, suffix: str = "") -> Column:
    """Display text of ``round2_half_even(x)``: the shortest decimal that reads back as that
    double, with at least one digit after the point and no padding, then ``suffix``.

    Built from the integer number of hundredths, so large values never switch to exponent
    form: 5.5 -> "5.5", 2.0 -> "2.0", 12.34 -> "12.34". NULL stays NULL.
    """
    n = hundredths_half_even(x)
    plain = (n.cast("decimal(38,0)") / F.lit(100)).cast("decimal(38,2)").cast("string")
    trimmed = F.regexp_replace(plain, r"(\.\d)0$", "$1")
    return F.concat(trimmed, F.lit(suffix)) if suffix else trimmed


def percent_text(count: Column, total: Column) -> Column:
    """``100 * count / total`` rounded to two decimals, halves away from zero, printed with
    exactly two decimals and a percent sign: 23 of 160 -> "14.38%", 1 of 8 -> "12.50%".

    Uses integer arithmetic only, so no binary fraction can tip a half the wrong way.
    NULL when the total is zero or NULL. Counts are non-negative.
    """
    twice_total = total * F.lit(2)
    basis_points = int_div(count * F.lit(20000) + total, twice_total)
    whole = int_div(basis_points, F.lit(100))
    cents = F.lpad(F.pmod(basis_points, F.lit(100)).cast("string"), 2, "0")
    text = F.concat(whole.cast("string"), F.lit("."), cents, F.lit("%"))
    return F.when(total > 0, text)


def fraction(count: Column, total: Column) -> Column:
    """``count / total`` as a double; NULL when the total is zero or NULL."""
    return F.try_divide(count.cast("double"), total.cast("double"))


def id_text(col: Column) -> Column:
    """An integer id as plain decimal digits (a minus sign if negative): 1 -> "1"."""
    return col.cast("long").cast("string")
