"""Exact money arithmetic.

Money is ``decimal(38,9)``. Spark keeps that scale only when the operands of a
product are narrow enough for the result to fit 38 digits, so products are formed
from narrowed operands and fall back to wider ones only when a value does not fit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,9)"


def to_money(col: Column) -> Column:
    """A double as money: its shortest decimal form rounded half up to 9 decimals.

    NULL when the value is NaN, infinite or too large for ``decimal(38,9)``.
    """
    return col.try_cast(MONEY)


def money_times_count(count: Column, money: Column) -> Column:
    """Exact ``count * money`` as ``decimal(38,9)``, NULL when it does not fit.

    ``decimal(12,0) * decimal(25,9)`` and ``decimal(18,0) * decimal(19,9)`` both have
    result type ``decimal(38,9)``, so together they cover every product of a
    12-digit count with a 16-digit price and of an 18-digit count with a 10-digit
    price without losing scale. Anything larger goes through Spark's wide product
    (scale 6), which is still exact for the integral counts staged here unless the
    price carries more than six decimals.
    """
    narrow_a = F.try_multiply(count.try_cast("decimal(12,0)"), money.try_cast("decimal(25,9)"))
    narrow_b = F.try_multiply(count.try_cast("decimal(18,0)"), money.try_cast("decimal(19,9)"))
    wide = F.try_multiply(count.cast("decimal(20,0)"), money).try_cast(MONEY)
    return F.coalesce(narrow_a.cast(MONEY), narrow_b.cast(MONEY), wide)


def money_per_count(money: Column, count: Column) -> Column:
    """``money / count`` rounded half up to 9 decimals; NULL when the count is 0.

    Dividing ``decimal(38,9)`` by a bigint yields ``decimal(38,9)`` in Spark, rounded
    half up, so no explicit rounding step is needed.
    """
    return F.try_divide(money, count).cast(MONEY)


def money_sum(col: Column) -> Column:
    """Exact sum of money, NULL values skipped; stays ``decimal(38,9)``."""
    return F.sum(col).cast(MONEY)
