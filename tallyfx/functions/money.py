"""Exact money arithmetic.

Positions are reconciled with ``!=``, so every amount stays a decimal from the
source to the report; a single floating-point step would invent breaks.

Spark's decimal division keeps a limited number of fraction digits and rounds
there, which can round a quotient twice (first at the kept digits, then to
cents).  ``divide_round_half_away`` avoids that by working on the unscaled
integers and an exact remainder, so the cents are those of the true quotient.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Types of the blotter's money columns.
AMOUNT = DecimalType(24, 4)  # local amount
RATE = DecimalType(18, 8)  # local units per USD
MONEY = DecimalType(20, 2)  # USD to the cent

_INTEGER = DecimalType(38, 0)


def to_money(col: Column) -> Column:
    """Cast a decimal expression to USD cents, ``decimal(20,2)``."""
    return col.cast(MONEY)


def money_sum(col: Column | str) -> Column:
    """Sum of a money column, 0 when nothing is added, as ``decimal(20,2)``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY)


def _unscaled(col: Column, scale: int) -> Column:
    """The integer behind a decimal of at most ``scale`` fraction digits."""
    return (col * F.lit(10**scale)).cast(_INTEGER)


def divide_round_half_away(
    numerator: Column,
    denominator: Column,
    numerator_scale: int,
    denominator_scale: int,
    out_scale: int = 2,
) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``out_scale``.

    Both operands must be decimals with at most the given fraction digits.  The
    result is exact: the quotient of the unscaled integers is split into an
    integer part and a remainder, and the remainder decides the last digit.
    NULL when either operand is NULL or the denominator is 0.
    """
    n = _unscaled(numerator, numerator_scale)
    d = _unscaled(denominator, denominator_scale)
    shift = denominator_scale - numerator_scale + out_scale
    big_n = F.abs(n)
    big_d = F.when(d != 0, F.abs(d))
    if shift >= 0:
        big_n = (big_n * F.lit(10**shift)).cast(_INTEGER)
    else:
        big_d = (big_d * F.lit(10 ** (-shift))).cast(_INTEGER)
    remainder = big_n % big_d
    whole = ((big_n - remainder) / big_d).cast(_INTEGER)
    rounded = whole + F.when(remainder * 2 >= big_d, F.lit(1)).otherwise(F.lit(0))
    negative = (n < 0) != (d < 0)
    signed = F.when(negative, -rounded).otherwise(rounded).cast(_INTEGER)
    unit = F.lit(Decimal(1).scaleb(-out_scale))
    return (signed * unit).try_cast(DecimalType(38 - out_scale, out_scale))


def usd_from_local(amount_local: Column | str = "amount_local", rate: Column | str = "rate") -> Column:
    """USD value of a local amount: ``amount_local / rate`` to the cent, half away from zero."""
    a = F.col(amount_local) if isinstance(amount_local, str) else amount_local
    r = F.col(rate) if isinstance(rate, str) else rate
    return divide_round_half_away(a.cast(AMOUNT), r.cast(RATE), 4, 8, 2).try_cast(MONEY)


def differs(a: Column, b: Column) -> Column:
    """True when both values are present and unequal; a NULL on either side never differs."""
    return F.coalesce(a != b, F.lit(False))


def differs_null_safe(a: Column, b: Column) -> Column:
    """True when the values are unequal, a NULL against a value counting as unequal."""
    return ~a.eqNullSafe(b)
