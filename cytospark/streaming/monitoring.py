"""Streaming counts over measurement rows as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytospark.functions.gate import valid_scatter
from cytospark.operators.attribution import explode_researchers
from cytospark.session import run_path, session_conf, stored
from cytospark.sources import tables
from cytospark.sources.models import load_named_model
from cytospark.operators.measurements import mask_features
from cytospark.operators.clustering import assign_nearest
from cytospark.schema import DEFAULT_MASK
from cytospark.streaming.common import batch_path, latest_batch, latest_per_key, read_batches, run, table_stream, write_batch


# ---------------------------------------------------------------------------
# Researcher counts: per-batch deltas joined to a fixed name table
# ---------------------------------------------------------------------------


def researcher_count_deltas(batch: DataFrame, tokens: DataFrame) -> DataFrame:
    """Per-researcher counts of one micro-batch's valid rows.

    Rows are counted per sample before the join with the (sample,
    researcher, n_tokens) table, so the join sees one row per sample."""
    per_sample = batch.filter(valid_scatter()).groupBy("sample").agg(F.count(F.lit(1)).alias("n_valid"))
    return tokens.join(per_sample, "sample").groupBy("researcher").agg(
        F.sum(F.col("n_tokens") * F.col("n_valid")).cast("bigint").alias("n_measurements")
    )


COUNTS_SCHEMA = "researcher string, n_measurements bigint"


def _latest_version(spark: SparkSession, output: str, before: int | None = None) -> DataFrame | None:
    """The counts table written by the latest micro-batch, if given by the latest ``before`` one."""
    last = latest_batch(spark, output, before)
    return None if last is None else spark.read.schema(COUNTS_SCHEMA).parquet(batch_path(output, last))


def start_researcher_counts(stream: DataFrame, experiments: DataFrame, output: str, checkpoint: str, once: bool = True):
    """Keep per-researcher counts current while measurement rows stream in.

    Each micro-batch adds its per-researcher deltas to the previous version
    of the counts table (one row per researcher) and writes the result as the
    version ``batch_id=<n>``; a replayed micro-batch rebuilds the same version
    from the same predecessor. Readers take the latest version."""
    tokens = stored(
        explode_researchers(experiments).groupBy("sample", "researcher").agg(F.count(F.lit(1)).alias("n_tokens")), "stream-researchers"
    )

    def each(batch: DataFrame, batch_id: int) -> None:
        delta = researcher_count_deltas(batch, tokens).withColumnRenamed("n_measurements", "_d")
        previous = _latest_version(batch.sparkSession, output, batch_id)
        if previous is None:
            current = delta.select("researcher", F.col("_d").alias("n_measurements"))
        else:
            current = previous.join(delta, "researcher", "full_outer").select(
                "researcher",
                (F.coalesce("n_measurements", F.lit(0)) + F.coalesce("_d", F.lit(0))).cast("bigint").alias("n_measurements"),
            )
        write_batch(current, output, batch_id)

    return run(stream.select("sample", "fsc_a", "ssc_a").writeStream.foreachBatch(each), checkpoint, once)


def read_researcher_counts(spark: SparkSession, output: str) -> DataFrame:
    """The counts table as of the latest micro-batch."""
    latest = _latest_version(spark, output)
    if latest is None:
        return spark.createDataFrame([], COUNTS_SCHEMA)
    return latest.filter(F.col("n_measurements") > 0)


def stream_researcher_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Researcher counts kept current over the measurements read as a stream."""
    base = run_path(spark, "stream-researcher-counts")
    start_researcher_counts(
        table_stream(spark, folder, "measurements"), tables.experiments(spark, folder), f"{base}/out", f"{base}/checkpoint"
    )
    return read_researcher_counts(spark, f"{base}/out")


# ---------------------------------------------------------------------------
# Per-file quality monitor: stateful streaming aggregation, update mode
# ---------------------------------------------------------------------------


def start_invalid_rate_per_file(stream: DataFrame, output: str, checkpoint: str, once: bool = True):
    """Rows seen and rows passing the gate per source file; each micro-batch
    writes the files whose totals changed."""
    totals = stream.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(F.when(valid_scatter(), F.lit(1))).alias("n_valid")
    )
    writer = totals.writeStream.outputMode("update").foreachBatch(lambda df, i: write_batch(df, output, i))
    return run(writer, checkpoint, once)


def read_invalid_rate_per_file(spark: SparkSession, output: str) -> DataFrame:
    """Current per-file totals: each file's row from its last update."""
    rows = read_batches(spark, output, "source_file string, n_rows bigint, n_valid bigint, batch_id long")
    latest = latest_per_key(rows, ["source_file"], ["n_rows", "n_valid"])
    return latest.withColumn("invalid_fraction", (F.col("n_rows") - F.col("n_valid")) / F.col("n_rows"))


def stream_invalid_rate_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """The per-file quality monitor over the measurements read as a stream."""
    base = run_path(spark, "stream-invalid-rate")
    start_invalid_rate_per_file(table_stream(spark, folder, "measurements"), f"{base}/out", f"{base}/checkpoint")
    return read_invalid_rate_per_file(spark, f"{base}/out")


# ---------------------------------------------------------------------------
# Hourly windows of acquisition time with a 24-hour lateness limit
# ---------------------------------------------------------------------------


def start_events_per_sample_hour(stream: DataFrame, output: str, checkpoint: str, lateness: str = "24 hours", once: bool = True):
    """Valid events per sample and UTC hour of acquisition. The watermark
    drops rows more than ``lateness`` behind the latest acquisition seen and
    lets Spark discard the state of windows older than that."""
    rows = (
        stream.filter(valid_scatter() & F.col("acquired_at").isNotNull())
        .select("sample", F.col("acquired_at").cast("timestamp").alias("acquired_at"))
        .withWatermark("acquired_at", lateness)
    )
    counts = rows.groupBy(F.window("acquired_at", "1 hour"), "sample").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.select(
        "sample", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "n"
    )
    writer = counts.writeStream.outputMode("update").foreachBatch(lambda df, i: write_batch(df, output, i))
    # acquisition times are stored without a zone and read as UTC, so the
    # windows are UTC hours whatever the session's zone
    with session_conf(stream.sparkSession, spark__sql__session__timeZone="UTC"):
        return run(writer, checkpoint, once)


def read_events_per_sample_hour(spark: SparkSession, output: str) -> DataFrame:
    """Current hourly counts: each window's row from its last update."""
    rows = read_batches(spark, output, "sample string, window_start timestamp, window_end timestamp, n bigint, batch_id long")
    return latest_per_key(rows, ["sample", "window_start"], ["window_end", "n"]).select(
        "sample", "window_start", "window_end", "n"
    )


def stream_events_per_sample_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly valid events per sample over the measurements read as a stream."""
    base = run_path(spark, "stream-hourly")
    start_events_per_sample_hour(table_stream(spark, folder, "measurements"), f"{base}/out", f"{base}/checkpoint")
    return read_events_per_sample_hour(spark, f"{base}/out")


# ---------------------------------------------------------------------------
# Running cluster counts under a saved model
# ---------------------------------------------------------------------------


def start_cluster_counts(stream: DataFrame, centers, dimension: int, mask: str, output: str, checkpoint: str, once: bool = True):
    """Assign streaming points to literal centres and keep a count per
    cluster (state: one row per cluster); each micro-batch writes the whole
    table as a new version, so readers always find one."""
    points = mask_features(stream, mask)
    counts = assign_nearest(points, centers, dimension).groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n"))
    writer = counts.writeStream.outputMode("complete").foreachBatch(
        lambda df, i: write_batch(df.coalesce(1), output, i)
    )
    return run(writer, checkpoint, once)


def read_cluster_counts(spark: SparkSession, output: str) -> DataFrame:
    """The counts as of the latest micro-batch."""
    return latest_per_key(read_batches(spark, output, "cluster_id int, n bigint, batch_id long"), ["cluster_id"], ["n"])


def stream_cluster_counts(spark: SparkSession, folder: str, model_name: str = "facility_default_k10") -> DataFrame:
    """Running counts per cluster of a saved model over streamed measurements."""
    base = run_path(spark, "stream-cluster-counts")
    model = load_named_model(tables.cluster_models(spark, folder), model_name)
    model.require_dimension(3)
    start_cluster_counts(
        table_stream(spark, folder, "measurements"), model.as_pairs(), 3, DEFAULT_MASK, f"{base}/out", f"{base}/checkpoint"
    )
    return read_cluster_counts(spark, f"{base}/out")


# ---------------------------------------------------------------------------
# Deduplication of repeated events
# ---------------------------------------------------------------------------


def start_dedupe_events(stream: DataFrame, output: str, checkpoint: str, once: bool = True, within: str | None = None):
    """Pass each event id on once; each micro-batch appends its first copies.

    By default the state keeps every id seen, since a repeat can arrive any
    time later. With ``within`` (such as ``"7 days"``) the state of an id is
    dropped once the watermark on ``received_at`` has moved that far past it,
    which bounds the state when repeats are known to arrive within the delay.
    """
    if within:
        first = stream.withWatermark("received_at", within).dropDuplicatesWithinWatermark(["event_id"])
    else:
        first = stream.dropDuplicates(["event_id"])
    writer = first.writeStream.outputMode("append").foreachBatch(lambda df, i: write_batch(df, output, i))
    return run(writer, checkpoint, once)


def stream_dedupe_events(spark: SparkSession, folder: str) -> DataFrame:
    """Streamed measurements with each event passed on once."""
    base = run_path(spark, "stream-dedupe")
    stream = table_stream(spark, folder, "measurements")
    start_dedupe_events(stream, f"{base}/out", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/out").drop("batch_id")
