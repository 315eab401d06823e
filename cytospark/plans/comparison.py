"""Comparing cell populations between groups of samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytospark.plans import expected_sql as _ref
from cytospark.plans.outliers import FACILITY_MODEL, cluster_abundance_per_sample
from cytospark.session import stored
from cytospark.sources import tables


def compare_shares(abundance: DataFrame, groups: DataFrame, first: str, second: str) -> DataFrame:
    """Per cluster, the mean share in the samples of two groups, their difference and Welch's t.

    ``abundance`` has (sample, cluster_id, n), ``groups`` one row (sample, kind) per
    sample. Each sample is one replicate, whatever its size, and has a share of
    0 in clusters without its points. Means without a sample, and t with fewer than two
    or without any spread, are null.
    """
    counts = stored(abundance.join(groups.filter(F.col("kind").isin(first, second)), "sample"), "compared-shares")
    clusters = [r.cluster_id for r in counts.select("cluster_id").distinct().collect()]  # at most those of the model
    samples = counts.groupBy("sample", "kind").agg(
        F.map_from_entries(F.collect_list(F.struct("cluster_id", "n"))).alias("held"), F.sum("n").alias("total")
    )
    every = samples.withColumn("cluster_id", F.explode(F.lit(clusters).cast("array<int>")))
    every = every.withColumn("share", F.coalesce(F.try_element_at("held", "cluster_id"), F.lit(0)) / F.col("total"))
    sides = {name: F.when(F.col("kind") == name, F.col("share")) for name in (first, second)}
    stats = every.groupBy("cluster_id").agg(
        *[f(side).alias(f"{label}_{name}") for name, side in sides.items() for label, f in (("n", F.count), ("mean", F.avg), ("var", F.var_samp))]
    )
    difference = F.col(f"mean_{second}") - F.col(f"mean_{first}")
    error = F.sqrt(F.col(f"var_{first}") / F.col(f"n_{first}") + F.col(f"var_{second}") / F.col(f"n_{second}"))
    return stats.select(
        "cluster_id", f"n_{first}", f"n_{second}", f"mean_{first}", f"mean_{second}",
        difference.alias("difference"), F.try_divide(difference, error).alias("t_statistic"),
    )


def differential_abundance(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of a saved model whose share differs between treated and control samples.

    Samples of another kind, of several kinds or of none are left out."""
    kind = F.lower(F.regexp_replace("kind", r"(?U)\A\s+|\s+\z", ""))
    kinds = tables.experiments(spark, folder).select("sample", kind.alias("kind"))
    single = kinds.groupBy("sample").agg(F.min("kind").alias("kind"), F.max("kind").alias("other")).filter("kind = other")
    return compare_shares(cluster_abundance_per_sample(spark, folder), single.drop("other"), "control", "treated")


DIFFERENTIAL_ABUNDANCE_SQL = f"""
WITH pts AS MATERIALIZED ({_ref.POINTS}), m AS MATERIALIZED ({_ref.model(FACILITY_MODEL)}),
kinds AS (
  SELECT sample, min(k) AS kind FROM (SELECT sample, lower(regexp_replace(kind, '^\\s+|\\s+$', '', 'g')) AS k FROM experiments)
  GROUP BY sample HAVING min(k) = max(k) AND min(k) IN ('control', 'treated')
),
counts AS (SELECT sample, kind, cluster_id, count(*) AS n FROM ({_ref.assigned('pts', 'm')}) JOIN kinds USING (sample) GROUP BY ALL),
totals AS (SELECT sample, kind, sum(n) AS total FROM counts GROUP BY ALL),
shares AS (
  SELECT c.cluster_id, t.kind, coalesce(n, 0) / total AS share
  FROM totals t CROSS JOIN (SELECT DISTINCT cluster_id FROM counts) c LEFT JOIN counts USING (sample, kind, cluster_id)
),
stats AS (
  SELECT cluster_id, count(*) FILTER (WHERE kind = 'control') AS n_control, count(*) FILTER (WHERE kind = 'treated') AS n_treated,
         avg(share) FILTER (WHERE kind = 'control') AS mean_control, avg(share) FILTER (WHERE kind = 'treated') AS mean_treated,
         var_samp(share) FILTER (WHERE kind = 'control') AS v_c, var_samp(share) FILTER (WHERE kind = 'treated') AS v_t
  FROM shares GROUP BY cluster_id
)
SELECT cluster_id, n_control, n_treated, mean_control, mean_treated, mean_treated - mean_control AS difference,
       (mean_treated - mean_control) / nullif(sqrt(v_c / n_control + v_t / n_treated), 0) AS t_statistic
FROM stats
"""
