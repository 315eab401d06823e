"""Column names, channel order, default parameters and parameter checks."""

from __future__ import annotations

from pyspark.sql import types as T

# The fourteen marker channels in file order; mask position i selects MARKERS[i].
MARKERS = [
    "cd48", "ly6g", "cd117", "sca1", "cd11b", "cd150", "cd11c", "b220", "ly6c",
    "marker_9", "marker_10", "marker_11", "marker_12", "marker_13",
]

# Inclusive bounds of a valid forward / side scatter value.
SCATTER_LOW = 0
SCATTER_HIGH = 150000

# Defaults of the clustering jobs: CD117, SCA1 and B220, ten clusters, ten steps.
DEFAULT_MASK = "00110001000000"
DEFAULT_K = 10
DEFAULT_ITERATIONS = 10
DEFAULT_SEED = 42
# Fraction of a cluster's stored size that the outlier trim keeps (rank < keep * size).
DEFAULT_KEEP = 0.9

# Header line of an experiment CSV file.
EXPERIMENT_HEADER = "sample,date,experiment,day,subject,kind,instrument,researchers"
EXPERIMENT_FIELDS = ["sample", "date", "experiment", "day", "subject", "kind", "instrument", "researchers"]

MEASUREMENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("sample", T.StringType()),
        T.StructField("fsc_a", T.IntegerType()),
        T.StructField("ssc_a", T.IntegerType()),
    ]
    + [T.StructField(m, T.DoubleType()) for m in MARKERS]
    + [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("acquired_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)


def mask_channels(mask: str) -> list[str]:
    """Marker columns a mask selects, in file order.

    Position i selects ``MARKERS[i]`` when it holds ``'1'``; any other
    character skips it. A mask with no ``'1'`` or with a ``'1'`` past the last
    channel is rejected.
    """
    if mask is None:
        raise ValueError("mask is required")
    chosen = [i for i, ch in enumerate(mask) if ch == "1"]
    if not chosen:
        raise ValueError(f"mask {mask!r} selects no marker channel")
    if chosen[-1] >= len(MARKERS):
        raise ValueError(f"mask {mask!r} selects position {chosen[-1]}, past the last channel")
    return [MARKERS[i] for i in chosen]


def panel_problem(mask: str | None, k: int | None, iterations: int | None) -> str | None:
    """Reason a clustering setting is invalid, or None when it is valid."""
    try:
        mask_channels(mask)
    except ValueError as err:
        return str(err)
    if k is None or k < 1:
        return f"k must be at least 1, got {k}"
    if iterations is None or iterations < 1:
        return f"iterations must be at least 1, got {iterations}"
    return None


def check_clustering(mask: str, k: int, iterations: int) -> list[str]:
    """Validate clustering parameters and return the selected channels."""
    problem = panel_problem(mask, k, iterations)
    if problem:
        raise ValueError(problem)
    return mask_channels(mask)
