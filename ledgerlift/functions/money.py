"""Money columns: exact decimal types and the debit/credit split.

Amounts are signed: positive is a debit, negative a credit. Money is kept in
decimal so that balance tests are exact and do not depend on how Spark
partitions the sums.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)
TOTAL = DecimalType(38, 2)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def debit(amount: Column | str) -> Column:
    """The amount when positive, else 0 (NULL and zero give 0)."""
    a = _col(amount)
    return F.when(a > 0, a).otherwise(F.lit(0)).cast(MONEY)


def credit(amount: Column | str) -> Column:
    """The absolute amount when negative, else 0 (NULL and zero give 0)."""
    a = _col(amount)
    return F.when(a < 0, F.abs(a)).otherwise(F.lit(0)).cast(MONEY)


def total(c: Column | str) -> Column:
    """Exact sum of a money column as ``decimal(38,2)``; 0 over no rows."""
    return F.coalesce(F.sum(_col(c)), F.lit(0)).cast(TOTAL)