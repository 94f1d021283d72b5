"""Display formatting for cards and briefs.

Money is abbreviated (`$1.2B`, `$3.4M`, `$57K`, `$999`) with a leading minus
and an em dash for missing values.  One-decimal text follows JavaScript's
``toFixed(1)``: it rounds the binary value of the double, so 1.15 gives 1.1
and 1.25 gives 1.3.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .expr import col

DASH = "—"  # em dash shown for a missing value


def _fixed1_abs(x: Column) -> Column:
    """One decimal of a non-negative double, halves of the binary value up.

    ``format_number`` rounds the exact binary value half-even, which equals
    half-up except at exact ties; exact ties at one decimal are the values
    whose quadruple is an odd integer, and there ``format_string`` (half-up)
    is used instead.
    """
    four = x * 4
    exact_tie = (four == F.floor(four)) & (F.pmod(F.floor(four), F.lit(2)) == 1)
    return F.when(exact_tie, F.format_string("%.1f", x)).otherwise(
        F.regexp_replace(F.format_number(x, 1), ",", "")
    )


def fixed1(c: str | Column) -> Column:
    """``toFixed(1)`` of a number (NULL stays NULL); negative values keep '-'."""
    x = col(c).cast("double")
    return F.when(x.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.when(x < 0, F.lit("-")).otherwise(F.lit("")), _fixed1_abs(F.abs(x)))
    )


def money(c: str | Column) -> Column:
    """Abbreviated dollars; the unit is chosen before rounding (999,999 -> $1000K)."""
    v = col(c).cast("double")
    a = F.abs(v)
    body = (
        F.when(a >= 1e9, F.concat(F.lit("$"), _fixed1_abs(a / 1e9), F.lit("B")))
        .when(a >= 1e6, F.concat(F.lit("$"), _fixed1_abs(a / 1e6), F.lit("M")))
        .when(a >= 1e3, F.concat(F.lit("$"), F.floor(a / 1e3 + 0.5).cast("string"), F.lit("K")))
        .otherwise(F.concat(F.lit("$"), F.floor(a + 0.5).cast("string")))
    )
    return F.when(v.isNull(), F.lit(DASH)).otherwise(
        F.concat(F.when(v < 0, F.lit("-")).otherwise(F.lit("")), body)
    )


def percent1(c: str | Column, plus: bool = False, missing: str = DASH) -> Column:
    """Percentage to one decimal with '%'; optional '+' for positive values."""
    x = col(c).cast("double")
    sign = F.when(x > 0, F.lit("+")).otherwise(F.lit("")) if plus else F.lit("")
    return F.when(x.isNull(), F.lit(missing)).otherwise(F.concat(sign, fixed1(x), F.lit("%")))


def grouped_int(c: str | Column) -> Column:
    """Integer with comma thousands grouping; em dash when NULL."""
    return F.coalesce(F.format_number(col(c).cast("long"), 0), F.lit(DASH))
