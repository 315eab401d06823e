"""Per-group marker statistics in long form (one row per group and marker).

Aggregates are computed per group over the fourteen marker columns side by
side and turned into long form afterwards, so rows are not multiplied by
fourteen before the shuffle. NaN and null marker values are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cytospark.operators.ranking import MEDIAN_BINS, exact_median
from cytospark.schema import MARKERS


def clean(marker: str) -> Column:
    """The marker value, or null for NaN."""
    return F.when(~F.isnan(F.col(marker)), F.col(marker))


def to_long(wide: DataFrame, keys: list[str], stats: list[str], markers: list[str] = MARKERS) -> DataFrame:
    """Turn ``<stat>__<marker>`` columns into rows keyed by ``marker``."""
    entries = [
        F.struct(F.lit(m).alias("marker"), *[F.col(f"{s}__{m}").alias(s) for s in stats]) for m in markers
    ]
    return wide.select(*keys, F.inline(F.array(*entries)))


def marker_stats(frame: DataFrame, keys: list[str]) -> DataFrame:
    """n, mean, sample standard deviation, min and max per group and marker."""
    aggs = []
    for m in MARKERS:
        v = clean(m)
        aggs += [
            F.count(v).alias(f"n__{m}"),
            F.avg(v).alias(f"mean__{m}"),
            F.stddev_samp(v).alias(f"stddev__{m}"),
            F.min(v).alias(f"min__{m}"),
            F.max(v).alias(f"max__{m}"),
        ]
    wide = frame.groupBy(*keys).agg(*aggs)
    long = to_long(wide, keys, ["n", "mean", "stddev", "min", "max"])
    return long.filter(F.col("n") > 0)


def approx_quantiles(frame: DataFrame, keys: list[str], probs: list[float], names: list[str], accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles per group and marker (Greenwald-Khanna sketches,
    rank error about 1/accuracy; each reported value is one of the values)."""
    aggs = []
    for m in MARKERS:
        v = clean(m)
        aggs += [F.count(v).alias(f"n__{m}"), F.percentile_approx(v, probs, accuracy).alias(f"q__{m}")]
    wide = frame.groupBy(*keys).agg(*aggs)
    long = to_long(wide, keys, ["n", "q"]).filter(F.col("n") > 0)
    return long.select(*keys, "marker", "n", *[F.col("q")[i].alias(name) for i, name in enumerate(names)])


def melt_markers(frame: DataFrame, keys: list[str]) -> DataFrame:
    """(keys..., marker, value) with NaN and null values left out."""
    entries = [F.struct(F.lit(m).alias("marker"), clean(m).alias("value")) for m in MARKERS]
    return frame.select(*keys, F.inline(F.array(*entries))).filter(F.col("value").isNotNull())


def marker_medians(frame: DataFrame, keys: list[str], bins: int = MEDIAN_BINS) -> DataFrame:
    """Exact median per group and marker, spread over many tasks per group.

    More ``bins`` suit few groups of many rows (see ``exact_median``)."""
    long = melt_markers(frame, keys)
    return exact_median(long, [*keys, "marker"], "value", bins=bins)


def marker_histogram(frame: DataFrame, cofactor: float = 150.0, width: float = 0.25) -> DataFrame:
    """Counts per marker and bin floor(asinh(v / cofactor) / width)."""
    long = melt_markers(frame, [])
    bin_ = F.floor(F.asinh(F.col("value") / F.lit(cofactor)) / F.lit(width)).cast("int")
    return long.groupBy("marker", bin_.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
