"""Researcher attribution: who measured what.

Counts have bag semantics: every experiments row and every token of its
researcher list counts again, and every repeated measurement row counts.
Valid measurements are counted per sample *before* the join, so the join
sees one row per sample instead of one per measurement; a sample holding a
third of all rows costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytospark.functions.gate import valid_scatter
from cytospark.functions.names import researcher_names


def explode_researchers(experiments: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per researcher token: sample, position (from 1), researcher."""
    extra = list(keep or [])
    return experiments.select(
        "sample", *extra, F.posexplode(researcher_names("researchers")).alias("_pos", "researcher")
    ).select("sample", (F.col("_pos") + 1).cast("int").alias("position"), "researcher", *extra)


def valid_counts_by_sample(measurements: DataFrame, extra_keys: list | None = None) -> DataFrame:
    """Valid measurement rows per sample (and optional extra grouping keys)."""
    keys = [F.col("sample")] + list(extra_keys or [])
    return (
        measurements.filter(valid_scatter())
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n_valid"))
    )


def researcher_sample_counts(measurements: DataFrame, experiments: DataFrame) -> DataFrame:
    """(researcher, sample, n_measurements): valid rows of the sample times the
    number of experiments rows and tokens of that sample giving the name."""
    per_sample = valid_counts_by_sample(measurements)
    tokens = explode_researchers(experiments).groupBy("sample", "researcher").agg(F.count(F.lit(1)).alias("n_tokens"))
    return tokens.join(per_sample, "sample").select(
        "researcher", "sample", (F.col("n_tokens") * F.col("n_valid")).alias("n_measurements")
    )


def count_by_researcher(measurements: DataFrame, experiments: DataFrame) -> DataFrame:
    """(researcher, n_measurements) with bag semantics; names with no valid
    measurement are absent. Unordered; see ``order_counts``."""
    return (
        researcher_sample_counts(measurements, experiments)
        .groupBy("researcher")
        .agg(F.sum("n_measurements").cast("bigint").alias("n_measurements"))
    )


def order_counts(counts: DataFrame) -> DataFrame:
    """Total order: count descending, then name ascending by UTF-8 bytes."""
    return counts.orderBy(F.col("n_measurements").desc(), F.col("researcher").asc())


def counts_by_researcher_and(measurements: DataFrame, experiments: DataFrame, measurement_key, experiment_key: str, name: str) -> DataFrame:
    """Per-researcher counts split by one more key, taken either from the
    measurement row (such as the acquisition month) or from the experiments
    row (such as the instrument)."""
    if measurement_key is not None:
        per_sample = valid_counts_by_sample(measurements, [measurement_key.alias(name)])
        tokens = explode_researchers(experiments).groupBy("sample", "researcher").agg(F.count(F.lit(1)).alias("n_tokens"))
        joined = tokens.join(per_sample, "sample")
    else:
        per_sample = valid_counts_by_sample(measurements)
        tokens = (
            explode_researchers(experiments, keep=[experiment_key])
            .groupBy("sample", "researcher", F.col(experiment_key).alias(name))
            .agg(F.count(F.lit(1)).alias("n_tokens"))
        )
        joined = tokens.join(per_sample, "sample")
    return joined.groupBy("researcher", name).agg(
        F.sum(F.col("n_tokens") * F.col("n_valid")).cast("bigint").alias("n_measurements")
    )


def sample_owners(experiments: DataFrame, drop_empty: bool = False) -> DataFrame:
    """Distinct (sample, researcher) pairs: a researcher owns every sample in
    whose experiments rows the name occurs."""
    names = explode_researchers(experiments).select("sample", "researcher")
    if drop_empty:
        names = names.filter(F.col("researcher") != "")
    return names.distinct()
