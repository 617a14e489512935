"""Deterministic orderings used by ranking and top-k jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def revenue_first(revenue: str, keys: list[str]) -> list[Column]:
    """Highest ``revenue`` first with nulls last; ties by ``keys`` ascending, nulls last."""
    return [F.desc_nulls_last(revenue)] + [F.asc_nulls_last(k) for k in keys]
