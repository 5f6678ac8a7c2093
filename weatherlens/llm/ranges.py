"""Ordered buckets: which of many sorted ranges a key falls into."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def range_bucket(key: Column, bounds: list) -> Column:
    """How many of the sorted `bounds` are at or below the key, by binary search; 0 for a null key."""
    if not bounds:
        return F.lit(0)
    steps = [1 << i for i in range(len(bounds).bit_length() - 1, -1, -1)]
    held = F.lit(bounds)
    return F.aggregate(F.lit(steps), F.lit(0), lambda at, step: F.when(F.get(held, at + step - 1) <= key, at + step).otherwise(at))
