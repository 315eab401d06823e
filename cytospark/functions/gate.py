"""The scatter gate: both scatter channels present and inside the valid range."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cytospark.schema import SCATTER_HIGH, SCATTER_LOW


def valid_scatter(
    fsc: str | Column = "fsc_a",
    ssc: str | Column = "ssc_a",
    low: int = SCATTER_LOW,
    high: int = SCATTER_HIGH,
) -> Column:
    """True when both scatter values are non-null and within [low, high].

    A null scatter value gives null, which a filter treats as false; the plain
    range test lets Catalyst push the predicate into the Parquet scan.
    """
    fsc = F.col(fsc) if isinstance(fsc, str) else fsc
    ssc = F.col(ssc) if isinstance(ssc, str) else ssc
    return fsc.between(low, high) & ssc.between(low, high)
