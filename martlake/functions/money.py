"""Exact decimal money arithmetic.

All money stays ``DecimalType`` end to end; rounding is Spark's ``round``,
which is half away from zero (unlike ``bround``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def cents(col: Column | str, precision: int = 38) -> Column:
    """Round to 2 places, half away from zero, as ``decimal(precision, 2)``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c, 2).cast(T.DecimalType(precision, 2))


def line_gross(unit_price: str = "unit_price", quantity: str = "quantity") -> Column:
    """unit_price × quantity, ``decimal(30,4)``; NULL price gives NULL."""
    return (F.col(unit_price) * F.col(quantity)).cast(T.DecimalType(30, 4))


def line_net(unit_price: str = "unit_price", quantity: str = "quantity",
             discount: str = "discount") -> Column:
    """unit_price × quantity × (1 − discount), a NULL discount counting as 0; ``decimal(38,8)``."""
    keep = F.lit(1) - F.coalesce(F.col(discount), F.lit(0).cast(T.DecimalType(5, 4)))
    return (F.col(unit_price) * F.col(quantity) * keep).cast(T.DecimalType(38, 8))


def rounded_mean(total: Column | str, count: Column | str, scale: int, precision: int = 38) -> Column:
    """``total / count`` rounded half away from zero to ``scale`` places, exactly.

    Spark's ``avg`` over decimals first rounds to a fixed scale, and rounding
    that again can move a value that sat just below a half.  Here the
    quotient is formed once on integers: with ``u`` = total in units of
    ``10^-scale``, the result is ``sign(u) * ((2|u| + count) div (2 count))``.
    NULL when ``count`` is 0.
    """
    t = F.col(total) if isinstance(total, str) else total
    n = F.col(count) if isinstance(count, str) else count
    dec0 = T.DecimalType(38, 0)
    units = (t * F.lit(10 ** scale)).cast(dec0)
    num = (F.abs(units) * F.lit(2) + n).cast(dec0)
    den = (n * F.lit(2)).cast(dec0)
    guess = F.floor(num / den).cast(dec0)
    # The decimal quotient is rounded; step the floor back onto the exact one.
    fixed = F.when(guess * den > num, guess - 1).when((guess + 1) * den <= num, guess + 1).otherwise(guess)
    signed = F.when(units < 0, -fixed).otherwise(fixed)
    return F.when(n > 0, (signed.cast(T.DecimalType(38, 0)) / F.lit(10 ** scale)).cast(T.DecimalType(precision, scale)))
