"""Data-quality and summary jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytospark.operators import quality as q
from cytospark.operators import stats
from cytospark.operators.measurements import gate_valid as gate
from cytospark.plans import expected_sql as _ref
from cytospark.session import run_path, stored
from cytospark.sources import tables


def gate_valid(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements whose scatter values pass the gate, all columns kept."""
    return gate(tables.measurements(spark, folder))


def valid_counts_per_sample(spark: SparkSession, folder: str) -> DataFrame:
    """All and valid rows per sample name as written."""
    return q.valid_counts_per_sample(tables.measurements(spark, folder))


def gate_report_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """The per-file validation report, written as a Parquet table and read back."""
    report = q.gate_report_per_file(tables.measurements(spark, folder))
    out = run_path(spark, "gate-report")
    report.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def orphan_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Measurement samples no experiments row names; their rows drop out of the counts."""
    return q.orphan_samples(tables.measurements(spark, folder), tables.experiments(spark, folder))


def experiments_without_measurements(spark: SparkSession, folder: str) -> DataFrame:
    """Experiment samples with no measurement rows."""
    return q.experiments_without_measurements(tables.measurements(spark, folder), tables.experiments(spark, folder))


def dedupe_measurements(spark: SparkSession, folder: str) -> DataFrame:
    """One row per event, written as a Parquet table and read back."""
    clean = q.dedupe_measurements(tables.measurements(spark, folder))
    out = run_path(spark, "measurements-dedup")
    clean.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def duplicate_experiment_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Experiments rows that occur more than once and so count twice."""
    return q.duplicate_experiment_rows(tables.experiments(spark, folder))


def late_files_report(spark: SparkSession, folder: str) -> DataFrame:
    """Files that reached storage more than a day after their first event."""
    return q.late_files_report(tables.measurements(spark, folder))


def gate_fraction_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Share of rows passing the gate per acquisition date."""
    return q.gate_fraction_by_day(tables.measurements(spark, folder))


def scatter_density_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Two-dimensional histogram of valid forward and side scatter."""
    return q.scatter_density_grid(tables.measurements(spark, folder))


def sample_marker_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, standard deviation, minimum and maximum per sample and marker."""
    return stats.marker_stats(gate(tables.measurements(spark, folder)), ["sample"])


def median_marker_per_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median fluorescence intensity per sample and marker."""
    return stats.marker_medians(gate(tables.measurements(spark, folder)), ["sample"]).select(
        "sample", "marker", "n", "median"
    )


def approx_marker_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles per sample and marker from mergeable sketches."""
    return stats.approx_quantiles(
        gate(tables.measurements(spark, folder)), ["sample"], [0.25, 0.5, 0.75], ["q25", "q50", "q75"]
    )


def marker_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Counts per marker on the inverse hyperbolic sine display scale."""
    return stats.marker_histogram(gate(tables.measurements(spark, folder)))


def approx_heavy_samples(spark: SparkSession, folder: str, threshold: float = 0.01) -> DataFrame:
    """Samples holding at least ``threshold`` of all valid rows.

    Counts per sample come from a partial aggregate (exact, and no larger than
    the number of samples); the total is their sum, a single number."""
    counts = gate(tables.measurements(spark, folder)).groupBy("sample").agg(F.count(F.lit(1)).alias("n_valid"))
    per_sample = stored(counts, "sample-counts")
    total = per_sample.agg(F.sum("n_valid")).collect()[0][0] or 0
    return per_sample.filter(F.col("n_valid") >= F.lit(total * threshold)).select(
        "sample", "n_valid", (F.col("n_valid") / F.lit(float(total) if total else None)).alias("share")
    )


# ---------------------------------------------------------------------------
# Expected results as SQL (DuckDB), for the tests
# ---------------------------------------------------------------------------

GATE_VALID_SQL = _ref.VALID_ROWS

VALID_COUNTS_PER_SAMPLE_SQL = f"""
SELECT sample, count(*) AS n_rows, count(*) FILTER (WHERE {_ref.VALID}) AS n_valid FROM measurements GROUP BY sample
"""

ORPHAN_SAMPLES_SQL = f"""
SELECT sample, count(*) AS n_rows, count(*) FILTER (WHERE {_ref.VALID}) AS n_valid
FROM measurements WHERE sample NOT IN (SELECT sample FROM experiments) GROUP BY sample
"""

EXPERIMENTS_WITHOUT_MEASUREMENTS_SQL = """
SELECT sample, count(*) AS n_experiment_rows FROM experiments
WHERE sample NOT IN (SELECT sample FROM measurements) GROUP BY sample
"""

DEDUPED_MEASUREMENTS_SQL = "SELECT DISTINCT * FROM measurements"

DUPLICATE_EXPERIMENT_ROWS_SQL = """
SELECT sample, date, experiment, day, subject, kind, instrument, researchers, count(*) AS n_copies
FROM experiments GROUP BY ALL HAVING count(*) >= 2
"""

LATE_FILES_SQL = """
SELECT source_file, any_value(sample) AS sample, min(acquired_at) AS first_acquired_at, max(received_at) AS received_at,
       CAST(epoch_us(max(received_at)) - epoch_us(min(acquired_at)) AS DOUBLE) / 3.6e9 AS delay_hours
FROM measurements GROUP BY source_file
HAVING min(acquired_at) IS NOT NULL AND delay_hours > 24
"""

GATE_FRACTION_BY_DAY_SQL = f"""
SELECT CAST(acquired_at AS DATE) AS day, count(*) AS n_rows, count(*) FILTER (WHERE {_ref.VALID}) AS n_valid,
       count(*) FILTER (WHERE {_ref.VALID}) / count(*) AS valid_fraction
FROM measurements GROUP BY 1
"""

SCATTER_DENSITY_GRID_SQL = f"""
SELECT CAST(floor(fsc_a / 5000) AS INTEGER) AS fsc_bin, CAST(floor(ssc_a / 5000) AS INTEGER) AS ssc_bin, count(*) AS n
FROM measurements WHERE {_ref.VALID} GROUP BY ALL
"""

_MARKERS_LONG = _ref.long_markers(_ref.VALID_ROWS, "sample")

SAMPLE_MARKER_STATS_SQL = f"""
SELECT sample, marker, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS stddev, min(value) AS min, max(value) AS max
FROM ({_MARKERS_LONG}) GROUP BY sample, marker
"""

MEDIAN_MARKER_PER_SAMPLE_SQL = f"""
SELECT sample, marker, count(*) AS n, median(value) AS median FROM ({_MARKERS_LONG}) GROUP BY sample, marker
"""

MARKER_HISTOGRAM_SQL = f"""
SELECT marker, CAST(floor(asinh(value / 150.0) / 0.25) AS INTEGER) AS bin, count(*) AS n
FROM ({_ref.long_markers(_ref.VALID_ROWS, "1 AS one")}) GROUP BY ALL
"""

GATE_REPORT_PER_FILE_SQL = f"""
SELECT source_file, count(*) AS n_rows, count(DISTINCT event_id) AS n_events,
       count(*) FILTER (WHERE {_ref.VALID}) AS n_valid,
       count(*) FILTER (WHERE fsc_a IS NULL OR ssc_a IS NULL) AS n_null_scatter,
       count(*) FILTER (WHERE fsc_a IS NOT NULL AND ssc_a IS NOT NULL AND NOT ({_ref.VALID})) AS n_out_of_range,
       count(*) FILTER (WHERE {' OR '.join(m + ' IS NULL' for m in _ref.MARKERS)}) AS n_null_marker,
       count(*) FILTER (WHERE {' OR '.join('coalesce(isnan(' + m + '), false)' for m in _ref.MARKERS)}) AS n_nan_marker,
       max(received_at) AS received_at
FROM measurements GROUP BY source_file
"""

INVALID_RATE_PER_FILE_SQL = f"""
SELECT source_file, count(*) AS n_rows, count(*) FILTER (WHERE {_ref.VALID}) AS n_valid,
       (count(*) - count(*) FILTER (WHERE {_ref.VALID})) / count(*) AS invalid_fraction
FROM measurements GROUP BY source_file
"""
