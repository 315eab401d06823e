"""The recluster job and the analyses that score points against a saved model.

The recluster job scores every point against a saved model, drops each
cluster's farthest points by the model's stored size, and clusters the
survivors afresh with the cluster job's seeding and steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cytospark.functions.bins import BINS_PER_DOUBLING
from cytospark.functions.distance import MAX_DISTANCE
from cytospark.operators import clustering as km
from cytospark.operators import outliers as ol
from cytospark.operators import stats
from cytospark.operators.measurements import mask_features as to_points
from cytospark.schema import (
    DEFAULT_ITERATIONS,
    DEFAULT_K,
    DEFAULT_KEEP,
    DEFAULT_MASK,
    DEFAULT_SEED,
    MARKERS,
    check_clustering,
)
from cytospark.plans import expected_sql as _ref
from cytospark.session import run_path
from cytospark.sources import sinks, tables
from cytospark.sources.models import Model, collect_model, load_named_model, read_model_text

BENCH_MODEL = "bench_default_k10"
FACILITY_MODEL = "facility_default_k10"
SECOND_HALF = "2026-07-01 00:00:00"


def survivors_of_trim(points: DataFrame, model: Model, dimension: int, id_col: str = "event_id", keep: float = DEFAULT_KEEP) -> DataFrame:
    """Points that survive the trim, checkpointed so that the clustering that
    follows scans a stored table instead of re-running the ranking."""
    scored = ol.score_points(points, model, dimension)
    kept = ol.trim_outliers(scored, id_col, keep).select(*points.columns)
    return kept.checkpoint(eager=True)


def run_recluster_job(
    measurements: DataFrame,
    model: Model,
    mask: str = DEFAULT_MASK,
    k: int = DEFAULT_K,
    iterations: int = DEFAULT_ITERATIONS,
    seed: int = DEFAULT_SEED,
    output: str | None = None,
) -> DataFrame:
    """Trim against ``model`` and cluster the survivors; (cluster_id, size, center).

    The model's dimension must equal the mask's. With ``output`` the new
    model is written as text ordered by id; without it the first 100 rows are
    shown."""
    channels = check_clustering(mask, k, iterations)
    model.require_dimension(len(channels))
    points = to_points(measurements, mask)
    survivors = survivors_of_trim(points, model, len(channels))
    result = km.kmeans(survivors, k, iterations, seed, "event_id", dimension=len(channels)).model
    if output:
        sinks.write_model_tsv(result, output)
    else:
        result.orderBy("cluster_id").limit(100).show(100, truncate=False)
    return result


def _bench_points(spark: SparkSession, folder: str, model_name: str, keep: list[str] | None = None):
    model = load_named_model(tables.cluster_models(spark, folder), model_name)
    model.require_dimension(3)
    return model, to_points(tables.measurements(spark, folder), DEFAULT_MASK, keep=keep)


def score_points(spark: SparkSession, folder: str, model_name: str = BENCH_MODEL) -> DataFrame:
    """Nearest centre, distance and that centre's stored size for every point."""
    model, points = _bench_points(spark, folder, model_name)
    return ol.score_points(points, model, 3).select("event_id", "cluster_id", "distance", "model_size")


def rank_by_distance(spark: SparkSession, folder: str, model_name: str = BENCH_MODEL) -> DataFrame:
    """Every assigned point numbered within its cluster, nearest first."""
    model, points = _bench_points(spark, folder, model_name)
    ranked = ol.rank_by_distance(ol.score_points(points, model, 3), "event_id")
    return ranked.select("cluster_id", "event_id", "distance", "rank", "model_size")


def trim_outliers(spark: SparkSession, folder: str, model_name: str = BENCH_MODEL) -> DataFrame:
    """The points that survive the trim against a saved model."""
    model, points = _bench_points(spark, folder, model_name)
    kept = ol.trim_outliers(ol.score_points(points, model, 3), "event_id")
    return kept.select("event_id", "cluster_id", "distance")


def recluster_without_outliers(spark: SparkSession, folder: str, model_name: str = BENCH_MODEL) -> DataFrame:
    """The recluster job against a saved model, reading the model from its text form."""
    model = load_named_model(tables.cluster_models(spark, folder), model_name)
    return run_recluster_job(tables.measurements(spark, folder), model, output=run_path(spark, "recluster-model"))


def cluster_then_recluster(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster, save the model as text, read it back, recluster against it."""
    from cytospark.plans.clustering import run_cluster_job

    measurements = tables.measurements(spark, folder)
    first = run_path(spark, "first-model")
    run_cluster_job(measurements, output=first)
    model = collect_model(read_model_text(spark, first))
    return run_recluster_job(measurements, model, output=run_path(spark, "second-model"))


def repeated_trimming(spark: SparkSession, folder: str, rounds: int = 3) -> DataFrame:
    """Trim and recluster ``rounds`` times, each round against the previous model."""
    points = to_points(tables.measurements(spark, folder), DEFAULT_MASK)
    previous = km.kmeans(points, DEFAULT_K, DEFAULT_ITERATIONS, DEFAULT_SEED, "event_id", dimension=3)
    model = Model(dict(previous.run.summary_means), dict(previous.run.summary_sizes))
    results = []
    for r in range(1, rounds + 1):
        points = survivors_of_trim(points, model, 3)
        current = km.kmeans(points, DEFAULT_K, DEFAULT_ITERATIONS, DEFAULT_SEED, "event_id", dimension=3)
        results.append(current.model.withColumn("round", F.lit(r).cast("int")))
        model = Model(dict(current.run.summary_means), dict(current.run.summary_sizes))
    out = results[0]
    for frame in results[1:]:
        out = out.unionByName(frame)
    return out.select("round", "cluster_id", "size", "center")


def outlier_counts_per_sample(spark: SparkSession, folder: str, model_name: str = BENCH_MODEL) -> DataFrame:
    """Points kept and trimmed per sample by the trim against a saved model."""
    model, points = _bench_points(spark, folder, model_name, keep=["sample"])
    scored = ol.score_points(points, model, 3)
    kept = ol.trim_outliers(scored, "event_id").groupBy("sample").agg(F.count(F.lit(1)).alias("n_kept"))
    total = scored.groupBy("sample").agg(F.count(F.lit(1)).alias("n_points"))
    return total.join(kept, "sample", "left").select(
        "sample",
        "n_points",
        F.coalesce("n_kept", F.lit(0)).cast("bigint").alias("n_kept"),
        (F.col("n_points") - F.coalesce("n_kept", F.lit(0))).cast("bigint").alias("n_trimmed"),
    )


def cluster_sse(spark: SparkSession, folder: str, model_name: str = FACILITY_MODEL) -> DataFrame:
    """Fit of a saved model on the current data, per cluster."""
    model, points = _bench_points(spark, folder, model_name)
    assigned = km.assign_nearest(points, model.as_pairs(), 3).filter(F.col("distance") < F.lit(MAX_DISTANCE))
    return assigned.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("distance") * F.col("distance")).alias("sse"),
        F.avg("distance").alias("mean_distance"),
        F.max("distance").alias("max_distance"),
    )


def _assigned_with(spark: SparkSession, folder: str, keep: list[str], model_name: str = FACILITY_MODEL) -> DataFrame:
    model, points = _bench_points(spark, folder, model_name, keep=keep)
    return km.assign_nearest(points, model.as_pairs(), 3)


def cluster_abundance_per_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each sample's points in each cluster of a saved model."""
    counts = _assigned_with(spark, folder, ["sample"]).groupBy("sample", "cluster_id").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("sample"))
    return counts.withColumn("fraction", F.col("n") / total)


def cluster_abundance_by_kind(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster shares per experiment kind (lower-cased, trimmed); a point
    counts once per kind of its sample, under a null kind when it has none."""
    per_sample = _assigned_with(spark, folder, ["sample"]).groupBy("sample", "cluster_id").agg(F.count(F.lit(1)).alias("n"))
    kind = F.lower(F.regexp_replace(F.col("kind"), r"(?U)\A\s+|\s+\z", ""))
    kinds = tables.experiments(spark, folder).filter(F.col("kind").isNotNull()).select("sample", kind.alias("kind")).distinct()
    joined = per_sample.join(kinds, "sample", "left")
    by_kind = joined.groupBy("kind", "cluster_id").agg(F.sum("n").cast("bigint").alias("n"))
    total = F.sum("n").over(Window.partitionBy("kind"))
    return by_kind.withColumn("fraction", F.col("n") / total)


def experiment_day(day) -> F.Column:
    """Day of the time course as a number: '7', ' 7' and 'd7' (any case) all
    give 7; anything else, or null, gives null."""
    text = F.lower(F.regexp_replace(day, r"(?U)\A\s+|\s+\z", ""))
    digits = F.regexp_extract(text, r"\Ad?([0-9]+)\z", 1)
    return F.when(digits != "", digits.try_cast("int"))


def cluster_abundance_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster shares of a saved model along the experiment time course.

    A sample's days are the distinct parsed days of its experiments rows; a
    point counts once for each of its sample's days, under a null day when it
    has none. Points are counted per (sample, cluster) before the join, so
    the join sees one row per sample and cluster."""
    per_sample = _assigned_with(spark, folder, ["sample"]).groupBy("sample", "cluster_id").agg(F.count(F.lit(1)).alias("n"))
    days = (
        tables.experiments(spark, folder)
        .select("sample", experiment_day(F.col("day")).alias("day"))
        .filter(F.col("day").isNotNull())
        .distinct()
    )
    by_day = per_sample.join(days, "sample", "left").groupBy("day", "cluster_id").agg(F.sum("n").cast("bigint").alias("n"))
    total = F.sum("n").over(Window.partitionBy("day"))
    return by_day.withColumn("fraction", F.col("n") / total)


def cluster_marker_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median of every marker per cluster of a saved model.

    Clusters are few and large, so narrow bins are cheap and leave few rows to rank."""
    assigned = _assigned_with(spark, folder, MARKERS)
    return stats.marker_medians(assigned, ["cluster_id"], bins=BINS_PER_DOUBLING).select("cluster_id", "marker", "n", "median")


def approx_cluster_marker_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median of every marker per cluster of a saved model."""
    assigned = _assigned_with(spark, folder, MARKERS)
    return stats.approx_quantiles(assigned, ["cluster_id"], [0.5], ["median"])


def predict_clusters_new_files(spark: SparkSession, folder: str, since: str = SECOND_HALF) -> DataFrame:
    """Label measurements received since ``since`` with a saved model's
    clusters and append them to a labels table."""
    model = load_named_model(tables.cluster_models(spark, folder), FACILITY_MODEL)
    measurements = tables.measurements(spark, folder)
    ts_type = measurements.schema["received_at"].dataType.simpleString()
    recent = measurements.filter(F.col("received_at") >= F.lit(since).cast(ts_type))
    points = to_points(recent, DEFAULT_MASK, keep=["sample"])
    labelled = km.assign_nearest(points, model.as_pairs(), 3).select("event_id", "sample", "cluster_id", "distance")
    out = run_path(spark, "labels")
    labelled.write.mode("append").parquet(out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------------------
# Expected results as SQL (DuckDB), for the tests
# ---------------------------------------------------------------------------

_BENCH = _ref.model(BENCH_MODEL)
_FACILITY = _ref.model(FACILITY_MODEL)

_SCORED_BENCH = f"""
  SELECT a.*, CASE WHEN a.distance < {_ref.MAX_DOUBLE} THEN m.size ELSE -1 END AS model_size
  FROM ({_ref.assigned('pts', 'm')}) a LEFT JOIN m USING (cluster_id)
"""

_RANKED_BENCH = f"""
  SELECT *, row_number() OVER (PARTITION BY cluster_id ORDER BY distance, event_id) AS rank
  FROM ({_SCORED_BENCH}) WHERE distance < {_ref.MAX_DOUBLE}
"""

SCORE_POINTS_SQL = f"""
WITH pts AS MATERIALIZED ({_ref.POINTS}), m AS MATERIALIZED ({_BENCH})
SELECT event_id, cluster_id, distance, model_size FROM ({_SCORED_BENCH})
"""

RANK_BY_DISTANCE_SQL = f"""
WITH pts AS MATERIALIZED ({_ref.POINTS}), m AS MATERIALIZED ({_BENCH})
SELECT cluster_id, event_id, distance, rank, model_size FROM ({_RANKED_BENCH})
"""

TRIM_OUTLIERS_SQL = f"""
WITH pts AS MATERIALIZED ({_ref.POINTS}), m AS MATERIALIZED ({_BENCH})
SELECT event_id, cluster_id, distance FROM ({_RANKED_BENCH}) WHERE rank < model_size * CAST(0.9 AS DOUBLE)
"""

OUTLIER_COUNTS_PER_SAMPLE_SQL = f"""
WITH pts AS MATERIALIZED ({_ref.POINTS}), m AS MATERIALIZED ({_BENCH}),
scored AS ({_SCORED_BENCH}),
kept AS (SELECT pid FROM ({_RANKED_BENCH}) WHERE rank < model_size * CAST(0.9 AS DOUBLE))
SELECT sample, count(*) AS n_points, count(kept.pid) AS n_kept, count(*) - count(kept.pid) AS n_trimmed
FROM scored LEFT JOIN kept USING (pid) GROUP BY sample
"""


def recluster_sql(points: str, model: str = _BENCH) -> str:
    """The recluster job over ``points``, a query with (pid, event_id, f), and a saved model."""
    survivors = f"""
  WITH pts AS MATERIALIZED ({points}), m AS MATERIALIZED ({model})
  SELECT row_number() OVER () AS pid, event_id AS key, f FROM ({_RANKED_BENCH}) WHERE rank < model_size * CAST(0.9 AS DOUBLE)
"""
    return _ref.kmeans(survivors, 10, 10)


RECLUSTER_WITHOUT_OUTLIERS_SQL = recluster_sql(_ref.POINTS)

CLUSTER_SSE_SQL = f"""
WITH pts AS MATERIALIZED ({_ref.POINTS}), m AS MATERIALIZED ({_FACILITY})
SELECT cluster_id, count(*) AS n, sum(distance * distance) AS sse, avg(distance) AS mean_distance, max(distance) AS max_distance
FROM ({_ref.assigned('pts', 'm')}) WHERE distance < {_ref.MAX_DOUBLE} GROUP BY cluster_id
"""

CLUSTER_ABUNDANCE_PER_SAMPLE_SQL = f"""
WITH pts AS MATERIALIZED ({_ref.POINTS}), m AS MATERIALIZED ({_FACILITY})
SELECT sample, cluster_id, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY sample) AS fraction
FROM ({_ref.assigned('pts', 'm')}) GROUP BY sample, cluster_id
"""

CLUSTER_ABUNDANCE_BY_KIND_SQL = f"""
WITH pts AS MATERIALIZED ({_ref.POINTS}), m AS MATERIALIZED ({_FACILITY}),
kinds AS (SELECT DISTINCT sample, lower(regexp_replace(kind, '^\\s+|\\s+$', '', 'g')) AS kind FROM experiments WHERE kind IS NOT NULL)
SELECT kinds.kind, a.cluster_id, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY kinds.kind) AS fraction
FROM ({_ref.assigned('pts', 'm')}) a LEFT JOIN kinds USING (sample) GROUP BY kinds.kind, a.cluster_id
"""

CLUSTER_ABUNDANCE_BY_DAY_SQL = f"""
WITH pts AS MATERIALIZED ({_ref.POINTS}), m AS MATERIALIZED ({_FACILITY}),
days AS (SELECT DISTINCT sample, CAST(regexp_extract(lower(regexp_replace(day, '^\\s+|\\s+$', '', 'g')), '^d?([0-9]+)$', 1) AS INTEGER) AS day
         FROM experiments WHERE regexp_matches(lower(regexp_replace(day, '^\\s+|\\s+$', '', 'g')), '^d?([0-9]+)$'))
SELECT days.day, a.cluster_id, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY days.day) AS fraction
FROM ({_ref.assigned('pts', 'm')}) a LEFT JOIN days USING (sample) GROUP BY days.day, a.cluster_id
"""

CLUSTER_MARKER_MEDIANS_SQL = f"""
WITH pts AS MATERIALIZED ({_ref.POINTS}), m AS MATERIALIZED ({_FACILITY})
SELECT cluster_id, marker, count(*) AS n, median(value) AS median
FROM ({_ref.long_markers(_ref.assigned('pts', 'm'), 'cluster_id')}) GROUP BY cluster_id, marker
"""

PREDICTED_CLUSTERS_SQL = f"""
WITH pts AS MATERIALIZED ({_ref.POINTS.replace('WHERE', "WHERE received_at >= TIMESTAMP '2026-07-01 00:00:00' AND", 1)}),
m AS MATERIALIZED ({_FACILITY})
SELECT event_id, sample, cluster_id, distance FROM ({_ref.assigned('pts', 'm')})
"""
