"""A view of all cells in one plane: the two directions in which their markers differ most."""

from __future__ import annotations

import math

from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytospark.operators.measurements import gate_valid
from cytospark.operators.quality import dedupe_measurements
from cytospark.plans.normalization import display_scale
from cytospark.schema import MARKERS
from cytospark.session import run_path, stored
from cytospark.sources import tables

DIRECTION_SCHEMA = "component int, marker string, weight double, variance_share double"


def scaled_points(measurements: DataFrame) -> DataFrame:
    """(event_id, sample, markers) of valid events whose markers are all finite, once each, on the display scale."""
    finite = F.forall(F.array(*MARKERS), lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < math.inf))
    chosen = gate_valid(measurements).filter(finite).select("event_id", "sample", *[display_scale(F.col(m)).alias(m) for m in MARKERS])
    return dedupe_measurements(chosen)


def main_directions(points: DataFrame, number: int = 2) -> DataFrame:
    """Weights of the markers in the first principal components, and each component's share of the variance.

    A direction's entry of largest magnitude is positive. Fewer than two points have no directions.
    """
    spark = points.sparkSession
    if points.limit(2).count() < 2:
        return spark.createDataFrame([], DIRECTION_SCHEMA)
    model = PCA(k=number, inputCol="vector", outputCol="plane").fit(points.select(array_to_vector(F.array(*MARKERS)).alias("vector")))
    rows = []
    for i, (weights, share) in enumerate(zip(model.pc.toArray().T, model.explainedVariance.toArray(), strict=True)):
        sign = 1.0 if weights[abs(weights).argmax()] > 0 else -1.0
        rows += [(i + 1, marker, float(sign * w), float(share)) for marker, w in zip(MARKERS, weights, strict=True)]
    return spark.createDataFrame(rows, DIRECTION_SCHEMA)


def project_points(points: DataFrame, directions: DataFrame, number: int = 2) -> DataFrame:
    """(event_id, sample, component_1, ...): each point less the mean of all, along each direction."""
    weights = {(r.component, r.marker): r.weight for r in directions.collect()}  # components x markers
    means = points.agg(*[F.avg(m).alias(m) for m in MARKERS]).first()

    def along(component: int) -> F.Column:
        terms = [(F.col(m) - F.lit(means[m])) * F.lit(weights.get((component, m), 0.0)) for m in MARKERS]
        return sum(terms[1:], terms[0]).alias(f"component_{component}")

    return points.select("event_id", "sample", *[along(i) for i in range(1, number + 1)])


def project_markers_to_plane(spark: SparkSession, folder: str, report: str | None = None) -> DataFrame:
    """Every complete valid event of ``folder`` in the plane; the directions' weights are written as a table to ``report``."""
    points = stored(scaled_points(tables.measurements(spark, folder)), "scaled-points")
    directions = main_directions(points)
    directions.coalesce(1).write.mode("overwrite").parquet(report or run_path(spark, "plane-directions"))
    return project_points(points, directions)
