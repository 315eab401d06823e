"""Seeded k-means run separately within every group (such as every sample).

All groups iterate together as DataFrame jobs, so the work is spread over the
cluster whatever the number or size of the groups:

- initial centres: ``row_number() <= k`` per group over the seeded draw;
  Spark inserts a per-task group limit before the shuffle, so a group with a
  third of all points moves only k rows per task;
- a step: the current centres (at most k per group, plus the unassigned
  cluster) are packed into one row per group, one array column per id, and
  joined to the points, one match per point; distances are unrolled
  arithmetic, compiled once since the centres are data; new centres come from
  a grouped aggregate with map-side partial sums;
- the centre table of each step is checkpointed, so the plan does not grow.

The centre table is broadcast when its row count is below a checked bound;
beyond that it is joined by a shuffle, and adaptive execution splits the
partitions of oversized groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cytospark.functions.distance import UNASSIGNED, nearest_sql
from cytospark.operators.clustering import draw_key
from cytospark.session import session_conf

# Centre rows up to which the packed centre table is broadcast.
BROADCAST_CENTER_ROWS = 200_000


def initial_group_centers(points: DataFrame, group: str, k: int, seed: int, id_col: str) -> DataFrame:
    """The first k points of every group by the seeded draw, numbered from 0."""
    w = Window.partitionBy(group).orderBy(draw_key(id_col, seed), F.col(id_col))
    ranked = points.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= k)
    return ranked.select(group, (F.col("_rn") - 1).cast("int").alias("cluster_id"), F.col("features").alias("center"))


def _assign(points: DataFrame, centers: DataFrame, group: str, dimension: int, broadcast: bool, k: int) -> DataFrame:
    """Each point's nearest centre of its own group.

    A group's centres (ids -1 and 0..k-1, at most one each) are packed into
    one row with one array column per id, joined to the points (one match
    per point), and compared with unrolled arithmetic: the code is the same
    in every step, since the centres are data rather than literals.
    """
    ids = [UNASSIGNED, *range(k)]
    slots = [f"_c{i}" for i in range(len(ids))]
    packed = centers.groupBy(group).agg(
        *[F.first(F.when(F.col("cluster_id") == cid, F.col("center")), ignorenulls=True).alias(slot) for cid, slot in zip(ids, slots)]
    )
    if broadcast:
        packed = F.broadcast(packed)
    joined = points.join(packed, group, "left")
    dists = []
    for slot in slots:
        terms = [f"((features[{j}] - {slot}[{j}]) * (features[{j}] - {slot}[{j}]))" for j in range(dimension)]
        total = terms[0]
        for t in terms[1:]:
            total = f"({total} + {t})"
        dists.append(f"SQRT({total}) AS _d{slot}")
    with_dist = joined.selectExpr("*", *dists)
    cluster, _ = nearest_sql([f"_d{slot}" for slot in slots], ids)
    return with_dist.selectExpr("*", f"{cluster} AS cluster_id").drop(*slots, *[f"_d{slot}" for slot in slots])


def _update(assigned: DataFrame, group: str, dimension: int) -> DataFrame:
    n = F.count(F.lit(1))
    return assigned.groupBy(group, "cluster_id").agg(
        n.alias("size"), F.array(*[F.sum(F.col("features")[j]) / n for j in range(dimension)]).alias("center")
    )


def grouped_kmeans(
    points: DataFrame, group: str, k: int, iterations: int, seed: int, id_col: str, dimension: int
) -> DataFrame:
    """(group, cluster_id, size, center) after ``iterations`` steps and one
    final assignment, per group."""
    pts = points.select(group, id_col, "features").persist()
    try:
        centers = initial_group_centers(pts, group, k, seed, id_col).checkpoint(eager=True)
        # centres never outnumber their first draw (a group has at most k,
        # plus an unassigned cluster), so one count bounds every step
        broadcast = centers.count() * 2 <= BROADCAST_CENTER_ROWS
        # With a broadcast centre table the only shuffle carries partial sums;
        # with a shuffled join, adaptive execution stays on to split the
        # partitions of oversized groups.
        adaptive = "false" if broadcast else "true"
        with session_conf(points.sparkSession, spark__sql__adaptive__enabled=adaptive):
            for _ in range(iterations):
                step = _update(_assign(pts, centers, group, dimension, broadcast, k), group, dimension)
                centers = step.select(group, "cluster_id", "center").checkpoint(eager=True)
            return _update(_assign(pts, centers, group, dimension, broadcast, k), group, dimension).checkpoint(eager=True)
    finally:
        pts.unpersist()
