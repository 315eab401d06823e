"""Restartable jobs that keep their progress in the shared folder.

Both jobs write a new version of their state and then a commit record; a
restart reads the commit records and continues after the last committed
unit of work, so nothing is lost or done twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytospark.operators import attribution as attr
from cytospark.operators import clustering as km
from cytospark.operators.measurements import mask_features
from cytospark.schema import DEFAULT_ITERATIONS, DEFAULT_K, DEFAULT_MASK, DEFAULT_SEED, check_clustering
from cytospark.session import run_path, stored
from cytospark.sources import sinks, tables

COUNTS_SCHEMA = "researcher string, n_measurements bigint"
COMMIT_SCHEMA = "version int, day string, n_rows bigint"


def committed_records(spark: SparkSession, commits: str, schema: str) -> list:
    """Commit records written so far (none when the folder does not exist yet)."""
    try:
        return spark.read.schema(schema).parquet(commits).collect()
    except Exception as err:  # no commit folder yet: nothing was committed
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return []
        raise


# ---------------------------------------------------------------------------
# Per-researcher counts, upserted one received day at a time
# ---------------------------------------------------------------------------


def update_counts_daily(
    measurements: DataFrame,
    experiments: DataFrame,
    state: str,
    max_days: int | None = None,
) -> int | None:
    """Bring the counts up to date with all received days that are new or have changed.

    Files can still arrive for a day that was counted before, so each commit
    records the day's number of rows, and a day with another number now is
    counted again. One scan counts the valid rows of all such days per day and
    sample. For each day: turn these into counts per researcher, store them, add their difference from the day's earlier counts to
    the previous version of the counts table, write the new version, then
    commit. Returns the last committed version. ``max_days`` stops early (as
    if the job were stopped), for a later run to resume.
    """
    spark = measurements.sparkSession
    last, days_done = _counted_days(spark, state)
    day_col = F.date_format(F.col("received_at").cast("timestamp"), "yyyy-MM-dd")
    received = measurements.groupBy(day_col.alias("day")).agg(F.count(F.lit(1)).alias("n_rows")).orderBy("day").collect()
    changed = [(r.day, r.n_rows) for r in received if days_done.get(r.day, (0, 0))[1] != r.n_rows]
    tokens = attr.explode_researchers(experiments).groupBy("sample", "researcher").agg(F.count(F.lit(1)).alias("n_tokens")).persist()
    changed = changed[:max_days]
    if changed:
        # a typed range on the column itself reaches the Parquet scan, where
        # row-group statistics skip the other days' rows
        ts_type = measurements.schema["received_at"].dataType.simpleString()
        start = F.lit(f"{changed[0][0]} 00:00:00").cast(ts_type)
        end = F.lit(f"{changed[-1][0]} 00:00:00").cast(ts_type) + F.expr("INTERVAL 1 DAY")
        rows = measurements.filter((F.col("received_at") >= start) & (F.col("received_at") < end))
        rows = rows.filter(day_col.isin([day for day, _ in changed]))
        valid = stored(attr.valid_counts_by_sample(rows, [day_col.alias("day")]).coalesce(1), "valid-by-day")
    for day, n_rows in changed:
        version = 0 if last is None else last + 1
        tokens.join(valid.filter(F.col("day") == day), "sample").groupBy("researcher").agg(
            F.sum(F.col("n_tokens") * F.col("n_valid")).cast("bigint").alias("n_measurements")
        ).write.mode("overwrite").parquet(f"{state}/day-counts/version={version}")
        current = _read_version(spark, f"{state}/day-counts", version)
        if day in days_done:
            earlier = _read_version(spark, f"{state}/day-counts", days_done[day][0])
            current = current.unionByName(earlier.withColumn("n_measurements", -F.col("n_measurements")))
        if last is not None:
            current = current.unionByName(_read_version(spark, f"{state}/counts", last))
        current.groupBy("researcher").agg(F.sum("n_measurements").cast("bigint").alias("n_measurements")).write.mode(
            "overwrite"
        ).parquet(f"{state}/counts/version={version}")
        spark.createDataFrame([(version, day, n_rows)], COMMIT_SCHEMA).write.mode("append").parquet(f"{state}/commits")
        last = version
    tokens.unpersist()
    return last


def _counted_days(spark: SparkSession, state: str) -> tuple[int | None, dict[str, tuple[int, int]]]:
    """The last committed version, and each day's latest version and number of rows."""
    done = sorted(committed_records(spark, f"{state}/commits", COMMIT_SCHEMA), key=lambda r: r.version)
    return (done[-1].version if done else None), {r.day: (r.version, r.n_rows) for r in done}


def _read_version(spark: SparkSession, path: str, version: int) -> DataFrame:
    return spark.read.schema(COUNTS_SCHEMA).parquet(f"{path}/version={version}")


def read_counts(spark: SparkSession, state: str) -> DataFrame:
    """The counts table as of the last commit."""
    last, _ = _counted_days(spark, state)
    if last is None:
        return spark.createDataFrame([], COUNTS_SCHEMA)
    return _read_version(spark, f"{state}/counts", last).filter(F.col("n_measurements") > 0)


def incremental_researcher_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Daily upserts over all received days, stopped once midway and resumed."""
    state = run_path(spark, "daily-counts")
    m, e = tables.measurements(spark, folder), tables.experiments(spark, folder)
    update_counts_daily(m, e, state, max_days=3)
    update_counts_daily(m, e, state)
    return read_counts(spark, state)


# ---------------------------------------------------------------------------
# The cluster job with a saved state after every step
# ---------------------------------------------------------------------------

STEP_SCHEMA = "cluster_id int, center array<double>"
SETTINGS_SCHEMA = "k int, seed long, mask string"


def restartable_kmeans(
    points: DataFrame,
    state: str,
    k: int = DEFAULT_K,
    iterations: int = DEFAULT_ITERATIONS,
    seed: int = DEFAULT_SEED,
    id_col: str = "event_id",
    stop_after: int | None = None,
    mask: str = DEFAULT_MASK,
) -> DataFrame | None:
    """Seeded k-means that saves the centres of every step.

    Step 0 holds the initial centres. Each step's centres go to
    ``step=<t>`` and then a commit record; a restart continues from the
    last committed step. Returns the summary (cluster_id, size, center) once
    all steps are done, or None when stopped by ``stop_after``. ``k``, ``seed``
    and ``mask`` (the markers that ``points`` hold) are saved too: a restart with
    others is an error. More ``iterations`` than before continue the run.
    """
    spark = points.sparkSession
    commits = f"{state}/commits"
    _check_settings(spark, state, k, seed, mask)
    prepared = km.prepare_points(points)
    try:
        dim = km.vector_dimension(prepared)
        done = committed_records(spark, commits, "step int")
        step = max((r.step for r in done), default=None)
        if step is None:
            centers = [(s.cluster_id, s.center) for s in km.initial_centers(prepared, k, seed, id_col)]
            step = 0
            _save_step(spark, state, step, centers)
        else:
            rows = spark.read.schema(STEP_SCHEMA).parquet(f"{state}/step={step}").collect()
            centers = sorted((r.cluster_id, list(r.center)) for r in rows)
        ran = 0
        while step < iterations:
            if stop_after is not None and ran >= stop_after:
                return None
            res = km.lloyd_pass(prepared, {"run": centers}, dim)["run"]
            centers = sorted(res.means.items())
            step += 1
            ran += 1
            _save_step(spark, state, step, centers)
        final = km.lloyd_pass(prepared, {"run": centers}, dim)["run"]
        return km.model_frame(spark, final.sizes, final.means)
    finally:
        prepared.unpersist()


def _check_settings(spark: SparkSession, state: str, k: int, seed: int, mask: str) -> None:
    """Save the run's settings, or refuse to continue a run with other ones."""
    known = {tuple(r) for r in committed_records(spark, f"{state}/settings", SETTINGS_SCHEMA)}
    if not known:
        spark.createDataFrame([(k, seed, mask)], SETTINGS_SCHEMA).write.mode("append").parquet(f"{state}/settings")
    elif known != {(k, seed, mask)}:
        raise ValueError(f"{state} holds a run with (k, seed, mask) = {sorted(known)}, not {(k, seed, mask)}")


def _save_step(spark: SparkSession, state: str, step: int, centers) -> None:
    rows = [(int(c), [float(v) for v in vec]) for c, vec in centers]
    spark.createDataFrame(rows, STEP_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{state}/step={step}")
    spark.createDataFrame([(step,)], "step int").write.mode("append").parquet(f"{state}/commits")


def kmeans_resume_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """The default cluster job stopped after four steps and resumed."""
    check_clustering(DEFAULT_MASK, DEFAULT_K, DEFAULT_ITERATIONS)
    state = run_path(spark, "kmeans-steps")
    points = mask_features(tables.measurements(spark, folder), DEFAULT_MASK)
    restartable_kmeans(points, state, stop_after=4)
    model = restartable_kmeans(points, state)
    sinks.write_model_tsv(model, f"{state}/model")
    return model
