"""Narrow bins of numbers, to count values by magnitude instead of sorting them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BINS_PER_DOUBLING = 64


def magnitude_bin(value: Column, per_doubling: int = BINS_PER_DOUBLING) -> Column:
    """A bin number that never falls as ``value`` rises; NaN, the largest double, is in the last bin."""
    size = F.floor((F.least(F.log2(F.abs(value)), F.lit(1100.0)) + F.lit(1100)) * F.lit(per_doubling)).cast("int") + F.lit(1)
    signed = F.when(value > 0, size).when(value < 0, -size).otherwise(F.lit(0))
    return F.when(F.isnan(value), F.lit(2**31 - 1)).otherwise(signed)
