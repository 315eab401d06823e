"""Mini-batch k-means over streaming measurements.

Centres start from a saved model. Every micro-batch assigns its points to
the current centres (literals in the plan), sums them per cluster, and moves
each centre to the weighted mean of its previous position and the batch's
points: ``c' = (c * w * decay + sum) / (w * decay + n)``, ``w' = w * decay + n``.
The centres after each micro-batch are stored under ``batch_id=<n>`` and the
next micro-batch starts from the latest stored version, so a rerun of a
micro-batch recomputes the same centres.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytospark.operators.clustering import assign_nearest
from cytospark.operators.measurements import mask_features
from cytospark.schema import DEFAULT_MASK, mask_channels
from cytospark.session import run_path
from cytospark.sources import tables
from cytospark.sources.models import load_named_model
from cytospark.streaming.common import batch_path, latest_batch, run, table_stream

CENTER_STATE = "cluster_id int, weight double, center array<double>"


def _state_before(spark: SparkSession, state: str, batch_id: int, initial: list[tuple[int, float, list[float]]]):
    """Centres as stored by the latest micro-batch before ``batch_id``."""
    last = latest_batch(spark, state, batch_id)
    if last is None:
        return {cid: (w, list(c)) for cid, w, c in initial}
    rows = spark.read.schema(CENTER_STATE).parquet(batch_path(state, last)).collect()
    return {r.cluster_id: (float(r.weight), list(r.center)) for r in rows}


def start_minibatch_kmeans(
    stream: DataFrame,
    initial: list[tuple[int, float, list[float]]],
    mask: str,
    state: str,
    checkpoint: str,
    decay: float = 1.0,
    once: bool = True,
):
    """Start the mini-batch k-means over a stream of measurements."""
    dimension = len(mask_channels(mask))
    points = mask_features(stream, mask)

    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        current = _state_before(spark, state, batch_id, initial)
        centers = [(cid, c) for cid, (_, c) in sorted(current.items())]
        sums = (
            assign_nearest(batch, centers, dimension)
            .filter(F.col("cluster_id") != -1)
            .groupBy("cluster_id")
            .agg(F.count(F.lit(1)).alias("n"), *[F.sum(F.col("features")[j]).alias(f"s{j}") for j in range(dimension)])
            .collect()
        )
        updated = dict(current)
        for r in sums:
            w, c = current[r.cluster_id]
            kept = w * decay
            total = kept + r.n
            updated[r.cluster_id] = (total, [(c[j] * kept + r[f"s{j}"]) / total for j in range(dimension)])
        rows = [(int(cid), float(w), [float(v) for v in c]) for cid, (w, c) in sorted(updated.items())]
        spark.createDataFrame(rows, CENTER_STATE).coalesce(1).write.mode("overwrite").parquet(batch_path(state, batch_id))

    return run(points.writeStream.foreachBatch(each), checkpoint, once)


def read_centers(spark: SparkSession, state: str) -> DataFrame:
    """The centres stored by the latest micro-batch."""
    last = latest_batch(spark, state)
    if last is None:
        return spark.createDataFrame([], CENTER_STATE)
    return spark.read.schema(CENTER_STATE).parquet(batch_path(state, last))


def stream_minibatch_kmeans(spark: SparkSession, folder: str, model_name: str = "facility_default_k10") -> DataFrame:
    """Mini-batch k-means from a saved model's centres (finite centres only)."""
    model = load_named_model(tables.cluster_models(spark, folder), model_name)
    initial = [(cid, 0.0, c) for cid, c in model.as_pairs() if all(v == v for v in c)]
    base = run_path(spark, "stream-minibatch-kmeans")
    start_minibatch_kmeans(table_stream(spark, folder, "measurements"), initial, DEFAULT_MASK, f"{base}/state", f"{base}/checkpoint")
    return read_centers(spark, f"{base}/state")
