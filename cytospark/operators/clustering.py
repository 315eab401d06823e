"""Seeded k-means (Lloyd's algorithm) over an ``array<double>`` feature column.

Semantics:

- Initial centres are the first k points ordered by the lowercase hex MD5 of
  ``'<seed>:<id>'``, then by id; they take ids 0..k-1 in that order.
- A step assigns every point to the centre at the smallest Euclidean
  distance below the largest double, the lowest id on ties, or to cluster -1
  when there is none (NaN or infinite distances). Each cluster's new centre is
  the mean of its points; a centre with no point disappears for good.
- After the steps, points are assigned once more and every resulting cluster
  reports its size and mean; so the reported means are one step beyond the
  final centres.

Execution: centres are a handful of numbers that travel with each step's
tasks. The vectors are packed once into blocks of columns that stay persisted,
so a step need not convert them row by row: every task assigns its blocks of
points and returns one row of sums per cluster, and Spark adds these up.
Several independent runs (different seeds or k) share the same scan. The
centres of each step come back to the driver, which holds at most k vectors
per run.
"""

from __future__ import annotations

import math
from collections.abc import Hashable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


from cytospark.functions.distance import (
    MAX_DISTANCE,
    UNASSIGNED,
    distance_sql,
    feature_terms,
    with_nearest,
)

Centers = list[tuple[int, list[float]]]

CLUSTER_MODEL_SCHEMA = T.StructType(
    [
        T.StructField("cluster_id", T.IntegerType()),
        T.StructField("size", T.LongType()),
        T.StructField("center", T.ArrayType(T.DoubleType())),
    ]
)


def feature_list(dimension: int, features: str = "features") -> list[Column]:
    """Element columns of an array feature vector."""
    return [F.col(features)[i] for i in range(dimension)]


def draw_key(id_col: str, seed: int) -> Column:
    """The seeded, repeatable draw: MD5 of '<seed>:<id>' as lowercase hex."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")))


def vector_dimension(points: DataFrame, features: str = "features") -> int:
    """Length of the feature vectors (read from one row; all rows agree)."""
    row = points.select(F.size(features).alias("d")).limit(1).collect()
    return int(row[0].d) if row else 0


# ---------------------------------------------------------------------------
# Assignment to literal centres
# ---------------------------------------------------------------------------


def assign_nearest(points: DataFrame, centers: Centers, dimension: int, features: str = "features") -> DataFrame:
    """Add ``cluster_id`` and ``distance`` (to the winning centre)."""
    return with_nearest(points, features, dimension, centers)


def center_distances(points: DataFrame, centers: Centers, dimension: int, id_col: str, features: str = "features") -> DataFrame:
    """One row per point and centre: id, cluster_id, distance."""
    terms = feature_terms(features, dimension)
    pairs = ", ".join(
        f"named_struct('cluster_id', {int(cid)}, 'distance', {distance_sql(terms, c)})" for cid, c in sorted(centers)
    )
    return points.selectExpr(f"`{id_col}`", f"inline(array({pairs}))")


def _sums(features: str, dimension: int, mean: bool) -> str:
    if mean:
        parts = ", ".join(f"SUM(`{features}`[{i}]) / COUNT(1)" for i in range(dimension))
    else:
        parts = ", ".join(f"SUM(`{features}`[{i}])" for i in range(dimension))
    return f"array({parts})"


def cluster_sums(points: DataFrame, centers: Centers, dimension: int, features: str = "features") -> DataFrame:
    """Per receiving cluster: n and the element-wise sum of its vectors."""
    assigned = assign_nearest(points, centers, dimension, features)
    return assigned.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n"), F.expr(_sums(features, dimension, False)).alias("sums"))


def lloyd_step(points: DataFrame, centers: Centers, dimension: int, features: str = "features") -> DataFrame:
    """One update: each receiving cluster's size and the mean of its points."""
    assigned = assign_nearest(points, centers, dimension, features)
    return assigned.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("size"), F.expr(_sums(features, dimension, True)).alias("center")
    )


# ---------------------------------------------------------------------------
# Seeding
# ---------------------------------------------------------------------------


@dataclass
class Seed:
    cluster_id: int
    point_id: object
    center: list[float]


def initial_centers(points: DataFrame, k: int, seed: int, id_col: str, features: str = "features") -> list[Seed]:
    """The first k points by the seeded draw, numbered from 0.

    ``orderBy(...).limit(k)`` plans as a top-k: each task keeps k rows, so
    only k rows per task move. Repeated rows share their id and draw, so two
    copies can both be drawn.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    rows = (
        points.select(F.col(id_col).alias("_id"), F.col(features).alias("_f"), draw_key(id_col, seed).alias("_draw"))
        .orderBy("_draw", "_id")
        .limit(k)
        .collect()
    )
    return [Seed(i, r._id, [float(v) for v in r._f]) for i, r in enumerate(rows)]


# ---------------------------------------------------------------------------
# Lloyd iterations, several runs per scan
# ---------------------------------------------------------------------------


@dataclass
class PassResult:
    """What one scan reports for one run's centres."""

    sizes: dict[int, int]
    means: dict[int, list[float]]
    sse: float


@dataclass
class RunResult:
    """Outcome of one k-means run."""

    initial: Centers
    centers: Centers  # after the last step
    trace: list[tuple[Centers, float]] = field(default_factory=list)  # (centres of step t, sse of step t)
    summary_sizes: dict[int, int] = field(default_factory=dict)
    summary_means: dict[int, list[float]] = field(default_factory=dict)
    sse: float = 0.0  # of the final assignment, cluster -1 excluded
    steps: int = 0


def prepare_points(points: DataFrame, partitions: int | None = None) -> DataFrame:
    """Spread and persist the points that every step scans again.

    They are dealt evenly to ``partitions``, by default as many as the session
    has shuffle partitions, so that every scan keeps all tasks equally busy.
    """
    partitions = partitions or int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return points.repartition(partitions).persist(StorageLevel.MEMORY_AND_DISK)


def lloyd_pass(
    points: DataFrame,
    runs: dict[Hashable, Centers],
    dimension: int,
    features: str = "features",
    channels: dict[Hashable, list[int]] | None = None,
) -> dict[Hashable, PassResult]:
    """Assign every point for every run and return per-cluster sizes, means
    and SSE, from one scan.

    With ``channels``, run ``key`` uses the elements ``channels[key]`` of the
    feature vector and only the rows where they are all present; runs over
    different channel subsets then share the scan too.

    Each task adds up its own points and yields one row per run and cluster,
    so only (runs x clusters) rows per task are shuffled and at most that many
    rows reach the driver.
    """
    return _pass(points.select(features), runs, dimension, channels, packed=False)


def packed_vectors(points: DataFrame, features: str = "features") -> DataFrame:
    """The feature vectors in blocks of up to an Arrow batch: number of points,
    their elements column by column, and which of these are null (empty: none)."""
    return points.select(features).mapInArrow(_pack, "n int, elements binary, missing binary")


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(0).flatten()
        columns = values.to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1).T
        missing = values.is_null().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1).T[: columns.shape[0] if values.null_count else 0]
        block = [pa.array([batch.num_rows], pa.int32()), pa.array([columns.tobytes()]), pa.array([missing.tobytes()])]
        yield pa.RecordBatch.from_arrays(block, ["n", "elements", "missing"])


def _pass(
    vectors: DataFrame, runs: dict[Hashable, Centers], dimension: int, channels: dict[Hashable, list[int]] | None, packed: bool = True
) -> dict[Hashable, PassResult]:
    """``lloyd_pass`` over vectors that are ``packed`` already, or are packed on the way."""
    keys = list(runs)
    picks = [channels[key] if channels else list(range(dimension)) for key in keys]
    width = max(len(p) for p in picks)
    centers = [sorted(runs[key]) for key in keys]
    for chosen, own in zip(picks, centers, strict=True):
        for _, c in own:
            if len(c) != len(chosen):
                raise ValueError(f"centre has {len(c)} values, points have {len(chosen)}")
    sums = [f"s{j}" for j in range(width)]
    schema = f"run int, cluster int, n long, sse double, {', '.join(f'{s} double' for s in sums)}"
    add = _task_sums(centers, picks, width)
    partial = vectors.mapInArrow(add if packed else lambda batches: add(_pack(batches)), schema)
    grouped = partial.groupBy("run", "cluster").agg(*[F.sum(c).alias(c) for c in ("n", "sse", *sums)])
    out: dict[Hashable, PassResult] = {key: PassResult({}, {}, 0.0) for key in keys}
    for r in grouped.collect():
        res = out[keys[r["run"]]]
        cid, n = int(r["cluster"]), int(r["n"])
        res.sizes[cid] = n
        res.means[cid] = [float(r[f"s{j}"]) / n for j in range(len(picks[r["run"]]))]
        res.sse += float(r["sse"])
    return out


def _nearest(columns: list[np.ndarray], centers: Centers) -> tuple[np.ndarray, np.ndarray]:
    """Each point's place in ``centers`` (ascending ids) from 1, or 0 for none, and its distance."""
    best = np.full(len(columns[0]), MAX_DISTANCE)
    place = np.zeros(len(best), np.int64)
    for i, (_, center) in enumerate(centers, 1):
        total = np.square(columns[0] - center[0])
        for column, value in zip(columns[1:], center[1:], strict=True):
            diff = column - value
            diff *= diff
            total += diff
        distance = np.sqrt(total, out=total)
        nearer = distance < best  # never for NaN; a tie stays with the lower id
        np.copyto(best, distance, where=nearer)
        np.copyto(place, i, where=nearer)
    return place, best


def _task_sums(centers: list[Centers], picks: list[list[int]], width: int):
    """Per run and cluster of a task: number of points, squared error and sum of each element."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros((len(own) + 1, width + 2)) for own in centers]
        for n, elements, missing in (block for batch in batches for block in zip(*batch.columns, strict=True)):
            columns = np.frombuffer(elements.as_buffer(), np.float64).reshape(-1, n.as_py())
            missing = np.frombuffer(missing.as_buffer(), bool).reshape(-1, n.as_py())
            for own, chosen, total in zip(centers, picks, totals, strict=True):
                mine = [columns[j] for j in chosen]
                if len(missing) and missing[chosen].any():
                    present = ~missing[chosen].any(axis=0)
                    mine = [column[present] for column in mine]
                with np.errstate(over="ignore", invalid="ignore"):
                    place, distance = _nearest(mine, own)
                    error = np.where(place > 0, distance, 0.0)
                    for j, weights in enumerate([None, error * error, *mine]):
                        total[:, j] += np.bincount(place, weights, len(own) + 1)
        rows = [
            (i, cid, int(row[0]), *row[1:].tolist())
            for i, (own, total) in enumerate(zip(centers, totals, strict=True))
            for cid, row in zip([UNASSIGNED, *(c for c, _ in own)], total, strict=True)
            if row[0]
        ]
        if rows:
            types = [pa.int32(), pa.int32(), pa.int64(), *[pa.float64()] * (width + 1)]
            names = ["run", "cluster", "n", "sse", *[f"s{j}" for j in range(width)]]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types, strict=True)], names)

    return run


def same_centers(a: Centers, b: Centers) -> bool:
    """Ids and values exactly equal, a NaN value equal to a NaN value."""
    if [cid for cid, _ in a] != [cid for cid, _ in b]:
        return False
    for (_, u), (_, v) in zip(a, b):
        if len(u) != len(v):
            return False
        for x, y in zip(u, v):
            if not (x == y or (math.isnan(x) and math.isnan(y))):
                return False
    return True


def run_lloyd(
    points: DataFrame,
    initial: dict[Hashable, Centers],
    dimension: int,
    iterations: int | dict[Hashable, int],
    features: str = "features",
    until_stable: bool = False,
    channels: dict[Hashable, list[int]] | None = None,
) -> dict[Hashable, RunResult]:
    """Run every k-means in ``initial`` for ``iterations`` steps (one number,
    or one per run; with ``until_stable``, until a step leaves the centres
    unchanged, at most ``iterations`` steps), then assign once more and
    summarise. Runs that are still going share each scan.

    ``points`` should be persisted (see ``prepare_points``).
    """
    limits = iterations if isinstance(iterations, dict) else {key: iterations for key in initial}
    for key, limit in limits.items():
        if limit < 1:
            raise ValueError(f"iterations must be at least 1, got {limit} for {key!r}")
    results = {key: RunResult(initial=list(c), centers=list(c)) for key, c in initial.items()}
    active = {key: list(c) for key, c in initial.items()}
    blocks = packed_vectors(points, features).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        while active:
            stats = _pass(blocks, active, dimension, {k: channels[k] for k in active} if channels else None)
            finished = []
            for key, res in stats.items():
                run = results[key]
                run.trace.append((active[key], res.sse))
                new_centers = sorted(res.means.items())
                run.steps += 1
                stable = until_stable and same_centers(new_centers, sorted(active[key]))
                run.centers = new_centers
                active[key] = new_centers
                if run.steps >= limits[key] or stable:
                    finished.append(key)
            for key in finished:
                del active[key]
        final = _pass(blocks, {k: r.centers for k, r in results.items()}, dimension, channels)
    finally:
        blocks.unpersist()
    for key, res in final.items():
        run = results[key]
        run.trace.append((run.centers, res.sse))
        run.summary_sizes = res.sizes
        run.summary_means = res.means
        run.sse = res.sse
    return results


def model_frame(spark: SparkSession, sizes: dict[int, int], means: dict[int, list[float]]) -> DataFrame:
    """A (cluster_id, size, center) DataFrame from a run's summary."""
    rows = [(int(cid), int(sizes[cid]), [float(v) for v in means[cid]]) for cid in sorted(sizes)]
    return spark.createDataFrame(rows, CLUSTER_MODEL_SCHEMA)


@dataclass
class KMeansResult:
    model: DataFrame  # cluster_id, size, center
    run: RunResult
    seeds: list[Seed]


def kmeans(
    points: DataFrame,
    k: int,
    iterations: int,
    seed: int,
    id_col: str,
    features: str = "features",
    dimension: int | None = None,
    until_stable: bool = False,
) -> KMeansResult:
    """The cluster job over prepared points: seed, iterate, summarise."""
    spark = points.sparkSession
    prepared = prepare_points(points)
    try:
        dim = dimension if dimension is not None else vector_dimension(prepared, features)
        seeds = initial_centers(prepared, k, seed, id_col, features)
        start = [(s.cluster_id, s.center) for s in seeds]
        run = run_lloyd(prepared, {"run": start}, dim, iterations, features, until_stable)["run"]
    finally:
        prepared.unpersist()
    return KMeansResult(model_frame(spark, run.summary_sizes, run.summary_means), run, seeds)


def kmeans_many(
    points: DataFrame,
    configs: dict[Hashable, tuple[int, int]],
    iterations: int | dict[Hashable, int],
    id_col: str,
    features: str = "features",
) -> dict[Hashable, RunResult]:
    """Several seeded runs, ``configs[key] = (k, seed)``, sharing every scan;
    ``iterations`` is one number or one per run."""
    prepared = prepare_points(points)
    try:
        dim = vector_dimension(prepared, features)
        most: dict[int, int] = {}
        for k, seed in configs.values():
            most[seed] = max(k, most.get(seed, k))
        # The draw for a smaller k is the beginning of the draw for a larger one.
        drawn = {seed: initial_centers(prepared, k, seed, id_col, features) for seed, k in most.items()}
        starts = {key: [(s.cluster_id, s.center) for s in drawn[seed][:k]] for key, (k, seed) in configs.items()}
        return run_lloyd(prepared, starts, dim, iterations, features)
    finally:
        prepared.unpersist()


def kmeans_over_channels(
    points: DataFrame,
    configs: dict[Hashable, tuple[list[int], int, int, int]],
    id_col: str,
    features: str = "features",
) -> dict[Hashable, RunResult]:
    """Several seeded runs over subsets of one wide feature vector, sharing
    every scan. ``configs[key] = (channel indices, k, seed, iterations)``; a
    run's points are the rows whose chosen channels are all present."""
    prepared = prepare_points(points)
    try:
        most: dict[tuple, int] = {}
        for chosen, k, seed, _ in configs.values():
            most[tuple(chosen), seed] = max(k, most.get((tuple(chosen), seed), k))
        drawn = {}
        for (chosen, seed), k in most.items():
            present = " AND ".join(f"`{features}`[{i}] IS NOT NULL" for i in chosen)
            members = prepared.filter(present).select(
                F.col(id_col), F.expr(f"array({', '.join(f'`{features}`[{i}]' for i in chosen)})").alias("_vec")
            )
            drawn[chosen, seed] = [(s.cluster_id, s.center) for s in initial_centers(members, k, seed, id_col, "_vec")]
        starts = {key: drawn[tuple(chosen), seed][:k] for key, (chosen, k, seed, _) in configs.items()}
        picks = {key: list(chosen) for key, (chosen, *_) in configs.items()}
        limits = {key: iterations for key, (*_, iterations) in configs.items()}
        width = max(len(p) for p in picks.values())
        return run_lloyd(prepared, starts, width, limits, features, channels=picks)
    finally:
        prepared.unpersist()


def assign_with_sizes(points: DataFrame, centers: Centers, sizes: dict[int, int], dimension: int, features: str = "features") -> DataFrame:
    """Assignment plus the winner's stored size (-1 when unassigned).

    Points are assigned in batches of columns, as in a k-means step; one
    expression with all distances would be too long for Java to compile."""
    own = sorted(centers)
    for _, c in own:
        if len(c) != dimension:
            raise ValueError(f"centre has {len(c)} values, points have {dimension}")
    ids = np.array([UNASSIGNED, *(cid for cid, _ in own)], np.int32)
    stored_sizes = np.array([-1, *(-1 if sizes.get(cid) is None else sizes[cid] for cid, _ in own)], np.int64)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            values = batch.column(features).flatten().to_numpy(zero_copy_only=False)
            with np.errstate(over="ignore", invalid="ignore"):
                place, distance = _nearest(list(np.ascontiguousarray(values.reshape(batch.num_rows, -1).T)), own)
            added = [pa.array(ids[place]), pa.array(distance), pa.array(stored_sizes[place])]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, "cluster_id", "distance", "model_size"])

    added = T.StructType().add("cluster_id", T.IntegerType()).add("distance", T.DoubleType()).add("model_size", T.LongType())
    return points.mapInArrow(assign, T.StructType([*points.schema.fields, *added.fields]))
