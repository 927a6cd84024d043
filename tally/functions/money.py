"""Exact money arithmetic on decimals."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# qty (int) x unit_price decimal(19,4) x (1 - discount) is exact in decimal(38,8).
LINE_VALUE_TYPE = T.DecimalType(38, 8)
# Sums of decimal(19,4) amounts.
AMOUNT_SUM_TYPE = T.DecimalType(29, 4)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_value(qty: Column | str = "qty", unit_price: Column | str = "unit_price",
               discount: Column | str = "unit_price_discount") -> Column:
    """``qty * unit_price * (1 - discount)`` as an exact decimal(38,8).

    The operands are narrowed first (qty to decimal(10,0), ``1 - discount``
    to decimal(7,4)) so the product needs exactly 38 digits with 8 places and
    Spark never trims scale.  NULL when ``unit_price`` is NULL.
    """
    q = _col(qty).cast(T.DecimalType(10, 0))
    p = _col(unit_price).cast(T.DecimalType(19, 4))
    keep = (F.lit(1) - _col(discount)).cast(T.DecimalType(7, 4))
    return (q * p * keep).cast(LINE_VALUE_TYPE)


def truncating_div(a: Column, b: Column) -> Column:
    """``a div b`` on decimals: the quotient truncated toward zero, exactly.

    The remainder ``a % b`` is exact, so ``a - a % b`` divides evenly and no
    rounding of the division can push the result across an integer.
    NULL when ``b`` is NULL (callers turn a zero divisor into NULL).
    """
    return ((a - a % b) / b).cast(T.DecimalType(38, 0))


def truncated_ratio(total: Column | str, count: Column | str,
                    out_type: T.DecimalType = T.DecimalType(19, 4)) -> Column:
    """``total / count`` truncated to 4 places; NULL when ``count`` is 0 or NULL."""
    scaled = (_col(total).cast(T.DecimalType(34, 4)) * F.lit(10000)).cast(T.DecimalType(38, 4))
    n = F.nullif(_col(count), F.lit(0)).cast(T.DecimalType(20, 0))
    units = truncating_div(scaled, n)
    return (units * F.lit(Decimal("0.0001"))).cast(out_type)


def truncated_mean(c: Column | str, out_type: T.DecimalType = T.DecimalType(19, 4)) -> Column:
    """Aggregate: the mean of the non-NULL amounts, truncated to 4 places.

    Computed as ``(sum * 10^4) div count`` exactly, rather than with ``avg``,
    whose result is already rounded at 8 places.  NULL when there are no
    values.
    """
    x = _col(c)
    return truncated_ratio(F.sum(x), F.count(x), out_type)
