"""Exact money totals.

Amounts arrive as doubles.  Summing doubles in a different order (another
partitioning, another number of tasks) can move a total by a cent after
rounding.  Each amount is therefore rounded to six places as a decimal and
summed exactly, and the total is rounded half-up to two places once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

EXACT_AMOUNT = T.DecimalType(28, 6)


def six_places(amount: Column | str) -> Column:
    """An amount as an exact decimal with six places (half-up).

    A value no decimal can hold (NaN, infinity, beyond 22 integer digits)
    becomes null instead of failing the whole job.
    """
    c = F.col(amount) if isinstance(amount, str) else amount
    return c.try_cast(EXACT_AMOUNT)


def exact_total(amount: Column | str, empty_as_zero: bool = True) -> Column:
    """Aggregate: exact sum of amounts, rounded half-up to cents, as a double.

    Null amounts are ignored; a group without any amount totals 0.0 unless
    ``empty_as_zero`` is false.
    """
    total = F.round(F.sum(six_places(amount)), 2).cast(T.DoubleType())
    return F.coalesce(total, F.lit(0.0)) if empty_as_zero else total
