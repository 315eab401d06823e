"""Data-quality reports over measurements and experiments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytospark.functions.gate import valid_scatter
from cytospark.schema import MARKERS


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def valid_counts_per_sample(measurements: DataFrame) -> DataFrame:
    """All rows and valid rows per sample name as written."""
    return measurements.groupBy("sample").agg(
        F.count(F.lit(1)).alias("n_rows"), _count_if(valid_scatter()).alias("n_valid")
    )


def gate_report_per_file(measurements: DataFrame) -> DataFrame:
    """Per source file: rows, distinct events, valid rows, and why rows fail
    the gate or carry missing / NaN markers. valid + null scatter + out of
    range = rows.

    Distinct events are counted as distinct (file, event) pairs with a
    partial aggregate first, so no per-file set of ids is built."""
    null_scatter = F.col("fsc_a").isNull() | F.col("ssc_a").isNull()
    out_of_range = ~null_scatter & ~valid_scatter()
    any_null = F.lit(False)
    any_nan = F.lit(False)
    for m in MARKERS:
        any_null = any_null | F.col(m).isNull()
        any_nan = any_nan | F.coalesce(F.isnan(m), F.lit(False))
    per_event = measurements.groupBy("source_file", "event_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        _count_if(valid_scatter()).alias("n_valid"),
        _count_if(null_scatter).alias("n_null_scatter"),
        _count_if(out_of_range).alias("n_out_of_range"),
        _count_if(any_null).alias("n_null_marker"),
        _count_if(any_nan).alias("n_nan_marker"),
        F.max("received_at").alias("received_at"),
    )
    sums = [F.sum(c).cast("bigint").alias(c) for c in ("n_rows",)]
    return per_event.groupBy("source_file").agg(
        *sums,
        F.count(F.lit(1)).alias("n_events"),
        *[F.sum(c).cast("bigint").alias(c) for c in ("n_valid", "n_null_scatter", "n_out_of_range", "n_null_marker", "n_nan_marker")],
        F.max("received_at").alias("received_at"),
    ).select(
        "source_file", "n_rows", "n_events", "n_valid", "n_null_scatter", "n_out_of_range",
        "n_null_marker", "n_nan_marker", "received_at",
    )


def orphan_samples(measurements: DataFrame, experiments: DataFrame) -> DataFrame:
    """Measurement samples that match no experiments row exactly."""
    per_sample = valid_counts_per_sample(measurements)
    known = experiments.select("sample").distinct()
    return per_sample.join(known, "sample", "left_anti").select("sample", "n_rows", "n_valid")


def experiments_without_measurements(measurements: DataFrame, experiments: DataFrame) -> DataFrame:
    """Experiment samples with no measurement rows, with their row counts."""
    per_sample = experiments.groupBy("sample").agg(F.count(F.lit(1)).alias("n_experiment_rows"))
    measured = measurements.select("sample").distinct()
    return per_sample.join(measured, "sample", "left_anti")


def dedupe_measurements(measurements: DataFrame) -> DataFrame:
    """One row per event id (rows sharing an id are exact copies)."""
    return measurements.dropDuplicates(["event_id"])


def duplicate_experiment_rows(experiments: DataFrame) -> DataFrame:
    """Groups of fully equal experiments rows (null equal to null) with two or more members."""
    cols = ["sample", "date", "experiment", "day", "subject", "kind", "instrument", "researchers"]
    return experiments.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_copies")).filter(F.col("n_copies") >= 2)


def late_files_report(measurements: DataFrame, max_delay_hours: float = 24.0) -> DataFrame:
    """Files that reached storage more than ``max_delay_hours`` after their first event."""
    per_file = measurements.groupBy("source_file").agg(
        F.min("acquired_at").alias("first_acquired_at"),
        F.max("received_at").alias("received_at"),
        F.first("sample").alias("sample"),
    )
    # microseconds between the two values as stored, whatever the session time zone
    delay = F.expr("timestampdiff(MICROSECOND, first_acquired_at, received_at)") / F.lit(3.6e9)
    return (
        per_file.filter(F.col("first_acquired_at").isNotNull())
        .withColumn("delay_hours", delay.cast("double"))
        .filter(F.col("delay_hours") > max_delay_hours)
        .select("source_file", "sample", "first_acquired_at", "received_at", "delay_hours")
    )


def gate_fraction_by_day(measurements: DataFrame) -> DataFrame:
    """Share of rows passing the gate per UTC acquisition date."""
    day = F.to_date(F.col("acquired_at"))
    return (
        measurements.groupBy(day.alias("day"))
        .agg(F.count(F.lit(1)).alias("n_rows"), _count_if(valid_scatter()).alias("n_valid"))
        .withColumn("valid_fraction", F.col("n_valid") / F.col("n_rows"))
    )


def scatter_density_grid(measurements: DataFrame, bin_width: int = 5000) -> DataFrame:
    """Two-dimensional histogram of valid forward against side scatter."""
    return (
        measurements.filter(valid_scatter())
        .groupBy(
            F.floor(F.col("fsc_a") / bin_width).cast("int").alias("fsc_bin"),
            F.floor(F.col("ssc_a") / bin_width).cast("int").alias("ssc_bin"),
        )
        .agg(F.count(F.lit(1)).alias("n"))
    )


__all__ = [
    "dedupe_measurements",
    "duplicate_experiment_rows",
    "experiments_without_measurements",
    "gate_fraction_by_day",
    "gate_report_per_file",
    "late_files_report",
    "orphan_samples",
    "scatter_density_grid",
    "valid_counts_per_sample",
]
