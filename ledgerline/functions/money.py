"""Money arithmetic that keeps exact decimal results.

Amounts are ``DECIMAL(18,4)``.  Summing them as decimals gives totals that do
not depend on partitioning or summation order, unlike doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Type of a sum of amounts: 10 more integer digits, as Spark widens ``sum``.
TOTAL = "decimal(28,4)"
#: Type of a sum of totals.
GRAND_TOTAL = "decimal(38,4)"


def scaled_sum(value: str | Column, times: str | Column, to_type: str) -> Column:
    """``sum(value * times)`` cast to ``to_type``; null when every value is null.

    Used to sum pre-aggregated partial totals that stand for ``times``
    identical contributions each.
    """
    v = F.col(value) if isinstance(value, str) else value
    t = F.col(times) if isinstance(times, str) else times
    return F.sum(v * t).cast(to_type)
