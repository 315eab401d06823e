"""The jobs over raw CSV files: the count job and the cluster job as they
read instrument exports, the readers on their own, and saved models.

Every function that reads a folder takes a path; the ``*_lines`` variants
take an already numbered (file_name, line_no, line) DataFrame, which is what
``read_text_lines`` returns for a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytospark.functions.gate import valid_scatter
from cytospark.functions.names import researcher_names
from cytospark.operators import clustering as km
from cytospark.plans.counting import deliver_counts
from cytospark.plans.outliers import survivors_of_trim
from cytospark.schema import DEFAULT_ITERATIONS, DEFAULT_K, DEFAULT_MASK, DEFAULT_SEED, check_clustering
from cytospark.sources import csv, sinks, tables
from cytospark.sources.lines import read_text_lines
from cytospark.sources.models import collect_model, read_model_text, scan_cluster_models


def write_quarantine(bad: DataFrame, path: str | None) -> None:
    """Store set-apart lines (file_name, line_no, line, reason), replacing earlier ones."""
    if path:
        bad.write.mode("overwrite").parquet(path)


def count_job_on_lines(
    measurement_lines: DataFrame,
    experiment_lines: DataFrame,
    output: str | None = None,
    quarantine: str | None = None,
) -> DataFrame:
    """The count job over CSV lines: each file's first line skipped, strict
    scatter integers, names from the eighth experiment field."""
    m_good, m_bad = csv.scan_measurement_csv(measurement_lines)
    e_good, e_bad = csv.scan_experiment_csv(experiment_lines)
    if quarantine:
        write_quarantine(m_bad, f"{quarantine}/measurements")
        write_quarantine(e_bad, f"{quarantine}/experiments")
    per_sample = m_good.filter(valid_scatter()).groupBy("sample").agg(F.count(F.lit(1)).alias("n_valid"))
    names = e_good.select("sample", F.explode(researcher_names("researchers")).alias("researcher"))
    counts = (
        names.join(per_sample, "sample")
        .groupBy("researcher")
        .agg(F.sum("n_valid").cast("bigint").alias("n_measurements"))
    )
    return deliver_counts(counts, output)


def count_job_on_files(
    spark: SparkSession, measurement_dir: str, experiment_dir: str, output: str | None = None, quarantine: str | None = None
) -> DataFrame:
    """The count job over two folders of CSV files."""
    return count_job_on_lines(
        read_text_lines(spark, measurement_dir), read_text_lines(spark, experiment_dir), output, quarantine
    )


def csv_points(lines: DataFrame, mask: str = DEFAULT_MASK) -> tuple[DataFrame, DataFrame]:
    """Gated clustering points from measurement lines, keyed by
    ``file_name:line_no``, and the lines set apart."""
    channels = check_clustering(mask, 1, 1)
    good, bad = csv.parse_measurement_points(lines, channels)
    points = good.filter(valid_scatter()).select(
        F.concat(F.col("file_name"), F.lit(":"), F.col("line_no").cast("string")).alias("point_key"), "features"
    )
    return points, bad


def cluster_job_on_lines(
    lines: DataFrame,
    mask: str = DEFAULT_MASK,
    k: int = DEFAULT_K,
    iterations: int = DEFAULT_ITERATIONS,
    seed: int = DEFAULT_SEED,
    output: str | None = None,
    quarantine: str | None = None,
) -> DataFrame:
    """The cluster job over measurement CSV lines (header lines dropped
    anywhere, padded numbers accepted)."""
    channels = check_clustering(mask, k, iterations)
    points, bad = csv_points(lines, mask)
    write_quarantine(bad, quarantine)
    model = km.kmeans(points, k, iterations, seed, "point_key", dimension=len(channels)).model
    if output:
        sinks.write_model_tsv(model, output)
    else:
        model.orderBy("cluster_id").limit(100).show(100, truncate=False)
    return model


def cluster_job_on_files(spark: SparkSession, measurement_dir: str, **params) -> DataFrame:
    """The cluster job over a folder of measurement CSV files."""
    return cluster_job_on_lines(read_text_lines(spark, measurement_dir), **params)


def recluster_job_on_lines(
    lines: DataFrame,
    model_dir: str,
    mask: str = DEFAULT_MASK,
    k: int = DEFAULT_K,
    iterations: int = DEFAULT_ITERATIONS,
    seed: int = DEFAULT_SEED,
    output: str | None = None,
    quarantine: str | None = None,
) -> DataFrame:
    """The recluster job over measurement CSV lines and a model saved as text in ``model_dir``."""
    channels = check_clustering(mask, k, iterations)
    model = collect_model(read_model_text(lines.sparkSession, model_dir))
    model.require_dimension(len(channels))
    points, bad = csv_points(lines, mask)
    write_quarantine(bad, quarantine)
    survivors = survivors_of_trim(points, model, len(channels), id_col="point_key")
    result = km.kmeans(survivors, k, iterations, seed, "point_key", dimension=len(channels)).model
    if output:
        sinks.write_model_tsv(result, output)
    else:
        result.orderBy("cluster_id").limit(100).show(100, truncate=False)
    return result


def scan_cluster_model(spark: SparkSession, folder: str) -> DataFrame:
    """Every saved model of the ``cluster_models`` table, typed."""
    return scan_cluster_models(tables.cluster_models(spark, folder))


# ---------------------------------------------------------------------------
# Expected results as SQL (DuckDB), for the tests
# ---------------------------------------------------------------------------

SCAN_CLUSTER_MODEL_SQL = """
SELECT model_name, CAST(trim(parts[1]) AS INTEGER) AS cluster_id, CAST(trim(parts[2]) AS BIGINT) AS size,
       list_transform(parts[3:], lambda x: CAST(trim(x) AS DOUBLE)) AS center
FROM (SELECT model_name, string_split(line, chr(9)) AS parts FROM cluster_models)
"""
