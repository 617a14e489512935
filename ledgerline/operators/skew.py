"""Joins that one frequent key cannot overload."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is frequent if it has at least one in so many rows; hence there are no more frequent keys than this.
FREQUENT = 1000


def join_per_key(rows: DataFrame, per_key: DataFrame, keys: list[str], n: str, total: int) -> DataFrame:
    """Inner join of ``rows`` with the one row that ``per_key`` holds for each combination of ``keys``.

    ``n`` names its column that tells how many of the ``total`` rows have this key.
    Frequent keys are at most ``FREQUENT``, so their side is broadcast and their rows stay where they
    are; only the others are shuffled.  Null keys equal each other.
    """
    own = per_key.withColumnsRenamed({k: f"_key_{k}" for k in keys})
    equal = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in keys])
    frequent = F.col(n) * FREQUENT >= total
    hot, rare = F.broadcast(own.where(frequent)), own.where(~frequent)
    columns = [*rows.columns, *[c for c in per_key.columns if c not in keys]]
    near = rows.join(hot, equal).select(*columns)
    return near.unionByName(rows.join(hot, equal, "left_anti").join(rare, equal).select(*columns))
