"""Gate measurements and turn them into clustering points."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytospark.functions.gate import valid_scatter
from cytospark.schema import SCATTER_HIGH, SCATTER_LOW, mask_channels


def gate_valid(measurements: DataFrame, low: int = SCATTER_LOW, high: int = SCATTER_HIGH) -> DataFrame:
    """Rows whose forward and side scatter are both non-null and in [low, high].

    Markers are not checked. The filter is pushed into the Parquet scan.
    """
    return measurements.filter(valid_scatter("fsc_a", "ssc_a", low, high))


def mask_features(
    measurements: DataFrame,
    mask: str,
    id_col: str = "event_id",
    keep: list[str] | None = None,
) -> DataFrame:
    """Clustering points: gated rows whose selected markers are all non-null,
    with ``features`` = the selected markers in file order. NaN stays NaN and
    repeated rows stay repeated. ``keep`` names extra columns to carry along.
    """
    channels = mask_channels(mask)
    present = None
    for c in channels:
        cond = F.col(c).isNotNull()
        present = cond if present is None else present & cond
    extra = [c for c in (keep or []) if c != id_col]
    return (
        gate_valid(measurements)
        .filter(present)
        .select(F.col(id_col), *extra, F.array(*[F.col(c).cast("double") for c in channels]).alias("features"))
    )
