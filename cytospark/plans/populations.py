"""Cell populations that samples have in common, found by clustering the samples' own clusters."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytospark.operators import clustering as km
from cytospark.plans.clustering import kmeans_per_sample
from cytospark.schema import DEFAULT_ITERATIONS, DEFAULT_K, DEFAULT_SEED
from cytospark.session import stored

DIMENSION = 3


def match_clusters(
    clusters: DataFrame, k: int = DEFAULT_K, iterations: int = DEFAULT_ITERATIONS, seed: int = DEFAULT_SEED, dimension: int = DIMENSION
) -> DataFrame:
    """``clusters`` (sample, cluster_id, size, center) with ``population_id``, which all samples share.

    Each centre is one point, whatever its cluster's size. Unassigned clusters
    (id -1) and those with a NaN or infinite centre get population -1.
    """
    usable = (F.col("cluster_id") != km.UNASSIGNED) & F.forall("center", lambda v: ~F.isnan(v) & (F.abs(v) < math.inf))
    points = clusters.filter(usable).withColumn("_id", F.concat_ws(":", "sample", F.col("cluster_id").cast("string")))
    fitted = km.kmeans(points.select("_id", F.col("center").alias("features")), k, iterations, seed, "_id", dimension=dimension)
    if fitted.run.centers:
        found = km.assign_nearest(points.withColumnRenamed("cluster_id", "_own"), fitted.run.centers, dimension, "center")
        found = found.withColumnRenamed("cluster_id", "population_id").withColumnRenamed("_own", "cluster_id")
    else:
        found = points.withColumn("population_id", F.lit(km.UNASSIGNED))
    columns = ["sample", "cluster_id", "size", "center", "population_id"]
    return found.select(*columns).unionByName(clusters.filter(~usable).withColumn("population_id", F.lit(km.UNASSIGNED)).select(*columns))


def match_populations_across_samples(spark: SparkSession, folder: str) -> DataFrame:
    """The clusters of every sample of ``folder`` with the population each belongs to."""
    return match_clusters(stored(kmeans_per_sample(spark, folder), "sample-clusters"))
