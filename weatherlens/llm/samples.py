"""Samples of a bounded size from tables of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HASHES = 1 << 40


def hash_order(*keys: str) -> Column:
    """A fixed random order of rows; `keys` should tell them apart, so that copies don't stand together."""
    return F.pmod(F.xxhash64(*keys), F.lit(_HASHES))


def may_be_chosen(order: Column, size: int, total: int) -> Column:
    """Whether a row's hash is low enough to be among the first `size` of about `total` rows.

    About twice as many rows pass as are wanted, so what is left to sort stays
    small however large the table is.
    """
    return order < min(_HASHES, int(_HASHES * (2 * size + 100) / max(total, 1)))


def hashed_sample(rows: DataFrame, size: int, total: int, *keys: str) -> DataFrame:
    """At most `size` rows, those whose keys come first in hash order; `total` is about the number of rows."""
    order = hash_order(*keys)
    return rows.where(may_be_chosen(order, size, total)).orderBy(order, *keys).limit(size)
