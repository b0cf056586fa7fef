"""Samples of a stated size, chosen by key so that a re-run takes the same rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 30


def in_sample(key: str, size: int, total: int) -> Column:
    """Whether a row belongs to the about `size` of `total` rows that the hash of their key picks evenly."""
    return F.pmod(F.xxhash64(key), F.lit(SLOTS)) < int(SLOTS * min(1, size / max(total, 1)))


def sample_by_key(rows: DataFrame, key: str, size: int) -> DataFrame:
    """About `size` of the rows, or all if there are no more."""
    return rows.where(in_sample(key, size, rows.count()))
