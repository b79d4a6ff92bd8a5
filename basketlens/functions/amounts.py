"""Money arithmetic with explicit missing-value policies.

Amounts are ``decimal(18,2)``; sums are exact decimals so that results do not
depend on partitioning or summation order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(38,2)"

NULLS_PROPAGATE = "propagate"
NULLS_ZERO = "zero"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def net_amount(basket: Column | str = "basket", cost: Column | str = "discount_cost",
               nulls: str = NULLS_PROPAGATE) -> Column:
    """``basket - discount_cost``.

    ``nulls="propagate"``: null when either amount is null.
    ``nulls="zero"``: each null amount is read as 0 before subtracting.
    """
    b, c = _c(basket), _c(cost)
    if nulls == NULLS_ZERO:
        b, c = F.coalesce(b, F.lit(0).cast(MONEY)), F.coalesce(c, F.lit(0).cast(MONEY))
    elif nulls != NULLS_PROPAGATE:
        raise ValueError(f"nulls must be {NULLS_PROPAGATE!r} or {NULLS_ZERO!r}, not {nulls!r}")
    return (b - c).cast(MONEY_TOTAL)


def sum_or_null(col: Column | str) -> Column:
    """Aggregate: exact sum that is null when any input is null."""
    c = _c(col)
    return F.when(F.count_if(c.isNull()) == 0, F.sum(c)).cast(MONEY_TOTAL)


def sum_or_zero(col: Column | str) -> Column:
    """Aggregate: exact sum skipping nulls, 0 when every input is null."""
    return F.coalesce(F.sum(_c(col)), F.lit(0)).cast(MONEY_TOTAL)


def mean_or_null(col: Column | str) -> Column:
    """Aggregate: mean as double that is null when any input is null."""
    c = _c(col)
    return F.when(F.count_if(c.isNull()) == 0, F.avg(c.cast("double")))
