"""The cluster job and the analyses built on it.

Points are the valid measurements whose selected markers are all present,
keyed by ``event_id``; repeated rows stay repeated and NaN stays NaN.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cytospark.functions.distance import with_nearest
from cytospark.operators import clustering as km
from cytospark.operators.measurements import mask_features as to_points
from cytospark.schema import (
    DEFAULT_ITERATIONS,
    DEFAULT_K,
    DEFAULT_MASK,
    DEFAULT_SEED,
    MARKERS,
    check_clustering,
    mask_channels,
)
from cytospark.plans import expected_sql as _ref
from cytospark.session import run_path
from cytospark.sources import sinks, tables
from cytospark.sources.models import load_named_model

ALL_MARKERS_MASK = "1" * len(MARKERS)

CENTER_ROW = T.StructType(
    [T.StructField("cluster_id", T.IntegerType()), T.StructField("center", T.ArrayType(T.DoubleType()))]
)


def default_points(spark: SparkSession, folder: str, mask: str = DEFAULT_MASK, keep: list[str] | None = None) -> DataFrame:
    """Clustering points of the measurements in ``folder`` for a mask (default CD117, SCA1, B220)."""
    return to_points(tables.measurements(spark, folder), mask, keep=keep)


def run_cluster_job(
    measurements: DataFrame,
    mask: str = DEFAULT_MASK,
    k: int = DEFAULT_K,
    iterations: int = DEFAULT_ITERATIONS,
    seed: int = DEFAULT_SEED,
    output: str | None = None,
) -> DataFrame:
    """Seeded k-means over the masked markers; (cluster_id, size, center).

    With ``output`` the model is written as ``cluster_id<TAB>size<TAB>v1...``
    lines ordered by id (replacing earlier output); without it the first 100
    rows are shown."""
    channels = check_clustering(mask, k, iterations)
    points = to_points(measurements, mask)
    model = km.kmeans(points, k, iterations, seed, "event_id", dimension=len(channels)).model
    if output:
        sinks.write_model_tsv(model, output)
    else:
        model.orderBy("cluster_id").limit(100).show(100, truncate=False)
    return model


def kmeans_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The default cluster job; the model is also written as text."""
    return run_cluster_job(tables.measurements(spark, folder), output=run_path(spark, "kmeans-model"))


def kmeans_all_markers(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster job over all fourteen markers with twelve clusters."""
    return run_cluster_job(tables.measurements(spark, folder), ALL_MARKERS_MASK, k=12, output=run_path(spark, "kmeans-all"))


def kmeans_unseeded(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster job with a seed drawn at random for each run, so results
    differ between runs."""
    import secrets

    return run_cluster_job(tables.measurements(spark, folder), seed=secrets.randbelow(2**31), output=run_path(spark, "kmeans-unseeded"))


def write_cluster_model_tsv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the default model twice to one path (the second write replaces
    the first) and return the file's lines."""
    model = run_cluster_job(tables.measurements(spark, folder), output=run_path(spark, "model-first"))
    out = run_path(spark, "model-tsv")
    sinks.write_model_tsv(model, out)
    sinks.write_model_tsv(model, out)
    return sinks.read_written_lines(spark, out)


def mask_features(spark: SparkSession, folder: str) -> DataFrame:
    """Valid measurements as clustering points: event id and the masked marker vector."""
    return default_points(spark, folder)


def initial_centers(spark: SparkSession, folder: str, k: int = DEFAULT_K, seed: int = DEFAULT_SEED) -> DataFrame:
    """The seeded draw of initial centres that the cluster job starts from."""
    seeds = km.initial_centers(default_points(spark, folder), k, seed, "event_id")
    schema = "cluster_id int, event_id bigint, center array<double>"
    return spark.createDataFrame([(s.cluster_id, int(s.point_id), s.center) for s in seeds], schema)


def lloyd_iterate(spark: SparkSession, folder: str, k: int = DEFAULT_K, iterations: int = DEFAULT_ITERATIONS) -> DataFrame:
    """The centres after exactly ``iterations`` steps (no summary pass)."""
    points = km.prepare_points(default_points(spark, folder))
    try:
        start = [(s.cluster_id, s.center) for s in km.initial_centers(points, k, DEFAULT_SEED, "event_id")]
        centers = start
        for _ in range(iterations):
            res = km.lloyd_pass(points, {"run": centers}, 3)["run"]
            centers = sorted(res.means.items())
    finally:
        points.unpersist()
    return spark.createDataFrame([(int(c), v) for c, v in centers], CENTER_ROW)


def _trace_rows(trace):
    rows = []
    for step, (centers, sse) in enumerate(trace):
        for cid, c in sorted(centers):
            rows.append((step, int(cid), [float(v) for v in c], float(sse)))
    return rows


def kmeans_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Centres and total squared error after every step of the default job."""
    run = km.kmeans(default_points(spark, folder), DEFAULT_K, DEFAULT_ITERATIONS, DEFAULT_SEED, "event_id", dimension=3).run
    return spark.createDataFrame(_trace_rows(run.trace), "step int, cluster_id int, center array<double>, step_sse double")


def kmeans_until_stable(spark: SparkSession, folder: str, max_steps: int = 100) -> DataFrame:
    """The default job run until a step leaves the centres unchanged."""
    res = km.kmeans(default_points(spark, folder), DEFAULT_K, max_steps, DEFAULT_SEED, "event_id", dimension=3, until_stable=True)
    return res.model.withColumn("steps", F.lit(res.run.steps).cast("int"))


def kmeans_elbow(spark: SparkSession, folder: str, ks: range = range(2, 13)) -> DataFrame:
    """Within-cluster error for each k; all runs share each scan."""
    runs = km.kmeans_many(default_points(spark, folder), {k: (k, DEFAULT_SEED) for k in ks}, DEFAULT_ITERATIONS, "event_id")
    rows = [(k, float(r.sse), len([c for c in r.summary_sizes if c != -1])) for k, r in sorted(runs.items())]
    return spark.createDataFrame(rows, "k int, sse double, n_clusters int")


def kmeans_best_of_restarts(spark: SparkSession, folder: str, seeds: range = range(1, 6)) -> DataFrame:
    """Five seeded runs; the one with the lowest error wins (ties to the lower seed)."""
    runs = km.kmeans_many(default_points(spark, folder), {s: (DEFAULT_K, s) for s in seeds}, DEFAULT_ITERATIONS, "event_id")
    best = min(sorted(runs), key=lambda s: (runs[s].sse, s))
    run = runs[best]
    model = km.model_frame(spark, run.summary_sizes, run.summary_means)
    return model.withColumn("seed", F.lit(best).cast("int")).withColumn("sse", F.lit(float(run.sse)).cast("double"))


def cluster_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Contingency table of the final assignments of two seeded runs."""
    points = default_points(spark, folder)
    runs = km.kmeans_many(points, {"a": (DEFAULT_K, 42), "b": (DEFAULT_K, 43)}, DEFAULT_ITERATIONS, "event_id")
    both = with_nearest(points, "features", 3, runs["a"].centers, "cluster_a", "_da", tag="a")
    both = with_nearest(both, "features", 3, runs["b"].centers, "cluster_b", "_db", tag="b")
    return both.groupBy("cluster_a", "cluster_b").agg(F.count(F.lit(1)).alias("n"))


PANELS_PER_SCAN = 50


def panel_faults() -> F.Column:
    """Every rule that a row of analysis settings breaks, as text; empty for valid settings."""
    mask = F.coalesce(F.col("mask"), F.lit(""))
    past_end = F.substring(mask, F.lit(len(MARKERS) + 1), F.greatest(F.length(mask), F.lit(1)))
    return F.concat_ws(
        "; ",
        F.when(~mask.contains("1"), "the mask selects no marker"),
        F.when(past_end.contains("1"), f"the mask selects a position after marker {len(MARKERS) - 1}"),
        F.when(F.coalesce(F.col("k"), F.lit(0)) < 1, "k is below 1"),
        F.when(F.coalesce(F.col("iterations"), F.lit(0)) < 1, "iterations is below 1"),
    )


def panel_rejections(spark: SparkSession, folder: str) -> DataFrame:
    """The analysis settings that ``run_panels`` leaves out, each with all its faults."""
    settings = tables.panels(spark, folder).select("panel_name", "mask", "k", "iterations", panel_faults().alias("reason"))
    return settings.filter(F.col("reason") != "")


def run_panels(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster job for every valid analysis setting; ``panel_rejections``
    reports the others.

    Settings share scans, ``PANELS_PER_SCAN`` at a time: the points carry all
    fourteen markers and each run reads its own channels from the rows where
    they are present. Each model is written as text, all of them as one table."""
    from cytospark.operators.measurements import gate_valid

    out = run_path(spark, "panels")
    valid = tables.panels(spark, folder).filter(panel_faults() == "").orderBy("panel_name").collect()
    wide = gate_valid(tables.measurements(spark, folder)).select(
        "event_id", F.array(*[F.col(m).cast("double") for m in MARKERS]).alias("features")
    )
    schema = "panel_name string, cluster_id int, size bigint, center array<double>"
    spark.createDataFrame([], schema).write.parquet(f"{out}/all")
    for start in range(0, len(valid), PANELS_PER_SCAN):
        batch = valid[start : start + PANELS_PER_SCAN]
        configs = {
            p.panel_name: ([MARKERS.index(c) for c in mask_channels(p.mask)], p.k, DEFAULT_SEED, p.iterations) for p in batch
        }
        runs = km.kmeans_over_channels(wide, configs, "event_id")
        for name, run in runs.items():
            model = km.model_frame(spark, run.summary_sizes, run.summary_means)
            sinks.write_model_tsv(model, f"{out}/models/{name}")
            model.select(F.lit(name).alias("panel_name"), "cluster_id", "size", "center").write.mode("append").parquet(f"{out}/all")
    return spark.read.schema(schema).parquet(f"{out}/all")


# ---------------------------------------------------------------------------
# Scoring against a saved model
# ---------------------------------------------------------------------------


def _model_points(spark: SparkSession, folder: str, model_name: str, keep: list[str] | None = None):
    model = load_named_model(tables.cluster_models(spark, folder), model_name)
    points = default_points(spark, folder, keep=keep)
    model.require_dimension(3)
    return model, points


def assign_nearest(spark: SparkSession, folder: str, model_name: str = "facility_default_k10") -> DataFrame:
    """Every point's nearest centre of a saved model."""
    model, points = _model_points(spark, folder, model_name)
    return km.assign_nearest(points, model.as_pairs(), 3).select("event_id", "cluster_id")


def center_distances(spark: SparkSession, folder: str, model_name: str = "facility_default_k10") -> DataFrame:
    """Distance from every point to every centre of a saved model."""
    model, points = _model_points(spark, folder, model_name)
    return km.center_distances(points, model.as_pairs(), 3, "event_id")


def cluster_sums(spark: SparkSession, folder: str, model_name: str = "facility_default_k10") -> DataFrame:
    """Point count and vector sum per cluster of a saved model."""
    model, points = _model_points(spark, folder, model_name)
    return km.cluster_sums(points, model.as_pairs(), 3)


def lloyd_step(spark: SparkSession, folder: str, model_name: str = "facility_default_k10") -> DataFrame:
    """One k-means update from a saved model's centres: size and new mean per cluster."""
    model, points = _model_points(spark, folder, model_name)
    return km.lloyd_step(points, model.as_pairs(), 3)


def compare_models(spark: SparkSession, folder: str, model_a: str = "pilot_default_k10", model_b: str = "facility_default_k10") -> DataFrame:
    """Match each centre of model A to the nearest centre of model B.

    Both models are a few rows; centres with a NaN value are left out."""
    models = tables.cluster_models(spark, folder)
    a = load_named_model(models, model_a)
    b = load_named_model(models, model_b)
    from cytospark.functions.distance import is_finite_vector

    b_pairs = [(cid, c) for cid, c in b.as_pairs() if is_finite_vector(c)]
    rows = [(cid, a.sizes[cid], c) for cid, c in a.as_pairs() if is_finite_vector(c)]
    dim = a.dimension
    frame = spark.createDataFrame(rows, "cluster_a int, size_a bigint, features array<double>")
    matched = km.assign_with_sizes(frame, b_pairs, b.sizes, dim)
    return matched.select(
        "cluster_a", "size_a", F.col("cluster_id").alias("cluster_b"), F.col("model_size").alias("size_b"), "distance"
    )


def kmeans_per_sample(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Seeded k-means within every sample, all samples iterating together."""
    from cytospark.operators.grouped_kmeans import grouped_kmeans

    points = default_points(spark, folder, keep=["sample"])
    result = grouped_kmeans(points, "sample", k, DEFAULT_ITERATIONS, DEFAULT_SEED, "event_id", 3)
    return result.select("sample", "cluster_id", "size", "center")


def sampled_kmeans(spark: SparkSession, folder: str, fraction: float = 0.1, sample_seed: int = 7) -> DataFrame:
    """k-means fitted on a seeded Bernoulli sample of the points, then every
    point assigned to the fitted centres; sizes and means over all points."""
    points = default_points(spark, folder)
    fitted = km.kmeans(points.sample(fraction=fraction, seed=sample_seed), DEFAULT_K, DEFAULT_ITERATIONS, DEFAULT_SEED, "event_id", dimension=3)
    return km.lloyd_step(points, fitted.run.centers, 3)


# ---------------------------------------------------------------------------
# Expected results as SQL (DuckDB), for the tests
# ---------------------------------------------------------------------------

MASK_FEATURES_SQL = f"SELECT event_id, f AS features FROM ({_ref.POINTS})"

INITIAL_CENTERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY md5('42:' || CAST(event_id AS VARCHAR)), event_id) - 1 AS INTEGER) AS cluster_id,
       event_id, f AS center
FROM ({_ref.POINTS}) QUALIFY cluster_id < 10
"""

KMEANS_CLUSTERS_SQL = _ref.kmeans(_ref.DEFAULT_POINTS_KEYED, 10, 10)

KMEANS_ALL_MARKERS_SQL = _ref.kmeans(
    f"""SELECT row_number() OVER () AS pid, event_id AS key, [{', '.join(_ref.MARKERS)}] AS f FROM measurements
        WHERE {_ref.VALID} AND {' AND '.join(m + ' IS NOT NULL' for m in _ref.MARKERS)}""",
    12, 10, dim=14,
)

LLOYD_ITERATE_SQL = _ref.kmeans(_ref.DEFAULT_POINTS_KEYED, 10, 10, summary=False)

_FACILITY = _ref.model("facility_default_k10")

ASSIGN_NEAREST_SQL = f"""
WITH pts AS MATERIALIZED ({_ref.POINTS}), m AS MATERIALIZED ({_FACILITY})
SELECT event_id, cluster_id FROM ({_ref.assigned('pts', 'm')})
"""

CENTER_DISTANCES_SQL = f"""
WITH pts AS MATERIALIZED ({_ref.POINTS}), m AS MATERIALIZED ({_FACILITY})
SELECT p.event_id, m.cluster_id, {_ref.distance('p.f', 'm.center')} AS distance FROM pts p, m
"""

CLUSTER_SUMS_SQL = f"""
WITH pts AS MATERIALIZED ({_ref.POINTS}), m AS MATERIALIZED ({_FACILITY})
SELECT cluster_id, count(*) AS n, [sum(f[1]), sum(f[2]), sum(f[3])] AS sums FROM ({_ref.assigned('pts', 'm')}) GROUP BY cluster_id
"""

LLOYD_STEP_SQL = f"""
WITH pts AS MATERIALIZED ({_ref.POINTS}), m AS MATERIALIZED ({_FACILITY})
SELECT cluster_id, count(*) AS size, [sum(f[1]) / count(*), sum(f[2]) / count(*), sum(f[3]) / count(*)] AS center
FROM ({_ref.assigned('pts', 'm')}) GROUP BY cluster_id
"""

COMPARE_MODELS_SQL = f"""
WITH a AS ({_ref.model('pilot_default_k10')}), b AS ({_ref.model('facility_default_k10')})
SELECT a.cluster_id AS cluster_a, a.size AS size_a, b.cluster_id AS cluster_b, b.size AS size_b,
       {_ref.distance('a.center', 'b.center')} AS distance
FROM a, b
WHERE NOT list_bool_or(list_transform(a.center, lambda x: isnan(x))) AND NOT list_bool_or(list_transform(b.center, lambda x: isnan(x)))
QUALIFY row_number() OVER (PARTITION BY a.cluster_id ORDER BY distance, b.cluster_id) = 1
"""

CLUSTER_COUNTS_SQL = f"""
WITH pts AS MATERIALIZED ({_ref.POINTS}), m AS MATERIALIZED ({_FACILITY})
SELECT cluster_id, count(*) AS n FROM ({_ref.assigned('pts', 'm')}) GROUP BY cluster_id
"""
