"""Scoring points against a saved model and trimming each cluster's farthest points.

A point survives the trim when its rank in its cluster (from 1, by distance,
then id) is strictly below ``keep`` times the cluster's *stored* size, the
size recorded in the model, never the live count. With keep = 0.9 that keeps
8 of 10, 89 of 100 and none of 1. Points that no centre can take (NaN
distances) carry size -1 and never survive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytospark.functions.distance import MAX_DISTANCE
from cytospark.operators.clustering import assign_with_sizes
from cytospark.operators.ranking import group_row_number
from cytospark.operators.selection import lowest_rows
from cytospark.schema import DEFAULT_KEEP
from cytospark.sources.models import Model


def score_points(points: DataFrame, model: Model, dimension: int, features: str = "features") -> DataFrame:
    """Add cluster_id, distance and model_size (the winner's stored size).

    A point with no winner gets cluster -1, the largest double as distance and
    size -1. The model's dimension must equal the points'.
    """
    model.require_dimension(dimension)
    return assign_with_sizes(points, model.as_pairs(), model.sizes, dimension, features)


def _assigned(scored: DataFrame) -> DataFrame:
    return scored.filter(F.col("distance") < F.lit(MAX_DISTANCE))


def rank_by_distance(scored: DataFrame, id_col: str) -> DataFrame:
    """Assigned points numbered within their cluster from 1 by distance, then id."""
    return group_row_number(_assigned(scored), ["cluster_id"], [F.col("distance").asc(), F.col(id_col).asc()], name="rank")


def trim_outliers(scored: DataFrame, id_col: str, keep: float = DEFAULT_KEEP) -> DataFrame:
    """Survivors of the trim: rank < keep * stored size.

    Only points whose distance is about that of the cluster's last survivor
    are ranked; for the others the number of nearer points decides."""
    survivors = F.ceil(F.col("model_size") * F.lit(float(keep))) - 1
    return lowest_rows(_assigned(scored), ["cluster_id"], "distance", id_col, survivors)
