"""Amount handling: splitting signed amounts, cent-exact sums and safe ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from donorlens.functions.clean import col_of, is_number

__all__ = ["contribution_amount", "refund_amount", "money", "money_sum", "ratio"]


def contribution_amount(amt: Column | str) -> Column:
    """The amount when it is a number above 0, else 0.0 (NULL, NaN, zero and refunds)."""
    a = col_of(amt)
    return F.when(is_number(a) & (a > 0), a).otherwise(F.lit(0.0))


def refund_amount(amt: Column | str) -> Column:
    """Minus the amount when it is below 0, else 0.0."""
    a = col_of(amt)
    return F.when(is_number(a) & (a < 0), -a).otherwise(F.lit(0.0))


def money(c: Column | str) -> Column:
    """A dollar amount as DECIMAL(28,2): sums of these are exact to the cent.

    A value that does not fit (an infinite amount) becomes NULL instead of failing the job.
    """
    return col_of(c).try_cast("decimal(28,2)")


def money_sum(c: Column | str) -> Column:
    """Cent-exact sum of a dollar amount, returned as double.

    The sum runs over DECIMAL(28,2) values, which Spark widens to DECIMAL(38,2) for the
    result, so it neither drifts nor overflows at any realistic table size. Amounts too large
    for that type (10^26 or more, infinite) are summed as double and added, so none is lost.
    Map-side partial aggregation still applies.
    """
    amount = col_of(c)
    exact = F.sum(money(amount)).cast("double")
    huge = F.sum(F.when(money(amount).isNull() & is_number(amount), amount.cast("double")))
    return F.when(huge.isNull(), exact).otherwise(huge + F.coalesce(exact, F.lit(0.0)))


def ratio(num: Column | str, den: Column | str, scale: float = 1.0) -> Column:
    """scale * num / den as double; NULL when the denominator is 0 or NULL."""
    n = col_of(num).cast("double")
    d = col_of(den).cast("double")
    r = F.try_divide(n, F.when(d != 0, d))
    return r if scale == 1.0 else r * F.lit(scale)
