"""A lasting table of cluster labels that follows the measurements as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytospark.operators import clustering as km
from cytospark.operators.measurements import mask_features
from cytospark.plans import expected_sql as _ref
from cytospark.plans.incremental import committed_records
from cytospark.plans.outliers import FACILITY_MODEL
from cytospark.schema import DEFAULT_MASK, mask_channels
from cytospark.session import run_path
from cytospark.sources import tables
from cytospark.sources.models import Model, load_named_model

LABEL_SCHEMA = "event_id bigint, sample string, cluster_id int, distance double, acquired_on date, version int"
COMMIT_SCHEMA = "version int, day date, n_rows bigint"
DAYS_AT_ONCE = 30  # a backlog is read once for so many days, and a stop loses at most their work


def update_cluster_labels(
    measurements: DataFrame, model: Model, table: str, mask: str = DEFAULT_MASK, max_days: int | None = None
) -> int:
    """Label the events that ``table`` lacks, in order of the day (UTC) they were received; returns the number of days done.

    Up to ``DAYS_AT_ONCE`` days are one version of the table: its new labels are
    written first and then committed together with each day's number of rows. A
    run after a stop replaces the version that was not committed, and a day that
    has another number of rows now, since a file came late, is gone through
    again. ``max_days`` ends a run early.

    Rows with one ``event_id`` are copies of each other, so earlier labels of
    these events were acquired on the same dates. Labels are stored in order
    of that date, and only those of the days' range are read and compared.
    """
    model.require_dimension(len(mask_channels(mask)))
    spark = measurements.sparkSession
    done = committed_records(spark, f"{table}/commits", COMMIT_SCHEMA)
    version = max((r.version for r in done), default=-1)
    counted = {r.day: r.n_rows for r in sorted(done, key=lambda r: r.version)}
    days = measurements.groupBy(F.to_date("received_at").alias("day")).agg(F.count(F.lit(1)).alias("n_rows"))
    changed = [r for r in days.orderBy("day").collect() if r.day is not None and counted.get(r.day) != r.n_rows]
    received = measurements.schema["received_at"].dataType.simpleString()
    changed = changed[:max_days]
    for i in range(0, len(changed), DAYS_AT_ONCE):
        part = changed[i : i + DAYS_AT_ONCE]
        # a range on the column itself reaches the scan
        start, end = F.lit(part[0].day).cast(received), F.lit(part[-1].day).cast(received) + F.expr("INTERVAL 1 DAY")
        todays = measurements.filter((F.col("received_at") >= start) & (F.col("received_at") < end))
        todays = todays.filter(F.to_date("received_at").isin([r.day for r in part]))
        todays = todays.withColumn("acquired_on", F.to_date("acquired_at"))
        points = mask_features(todays, mask, keep=["sample", "acquired_on"]).dropDuplicates(["event_id"])
        if version >= 0:
            first, last = todays.agg(F.min("acquired_on"), F.max("acquired_on")).first()
            known = read_labels_with_dates(spark, table, version)
            known = known.filter(F.col("acquired_on").isNull() | F.col("acquired_on").between(F.lit(first), F.lit(last)))
            points = points.join(known.select("event_id"), "event_id", "left_anti")
        version += 1
        labels = km.assign_nearest(points, model.as_pairs(), model.dimension)
        labels.select("event_id", "sample", "cluster_id", "distance", "acquired_on").sortWithinPartitions("acquired_on").write.mode(
            "overwrite"
        ).parquet(f"{table}/labels/version={version}")
        records = [(version, r.day, r.n_rows) for r in part]
        spark.createDataFrame(records, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{table}/commits")
    return len(changed)


def read_labels_with_dates(spark: SparkSession, table: str, last_version: int) -> DataFrame:
    labels = spark.read.schema(LABEL_SCHEMA).option("basePath", f"{table}/labels").parquet(f"{table}/labels")
    return labels.filter(F.col("version") <= last_version)


def read_cluster_labels(spark: SparkSession, table: str) -> DataFrame:
    """All committed labels: (event_id, sample, cluster_id, distance)."""
    done = committed_records(spark, f"{table}/commits", COMMIT_SCHEMA)
    columns = ["event_id", "sample", "cluster_id", "distance"]
    if not done:
        return spark.createDataFrame([], LABEL_SCHEMA).select(*columns)
    return read_labels_with_dates(spark, table, max(r.version for r in done)).select(*columns)


def maintain_cluster_labels(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """The labels table at ``table``, brought up to date with the measurements of ``folder``.

    Without ``table`` a new one is made under the shared folder, by a run that
    stops after three days and one that resumes."""
    measurements = tables.measurements(spark, folder)
    model = load_named_model(tables.cluster_models(spark, folder), FACILITY_MODEL)
    if table is None:
        table = run_path(spark, "cluster-labels")
        update_cluster_labels(measurements, model, table, max_days=3)
    update_cluster_labels(measurements, model, table)
    return read_cluster_labels(spark, table)


CLUSTER_LABELS_SQL = f"""
WITH pts AS MATERIALIZED (SELECT * FROM ({_ref.POINTS}) QUALIFY row_number() OVER (PARTITION BY event_id) = 1),
m AS MATERIALIZED ({_ref.model(FACILITY_MODEL)})
SELECT event_id, sample, cluster_id, distance FROM ({_ref.assigned('pts', 'm')})
"""
