"""Jobs without expected-result SQL, checked against brute force or against each
other on the smallest tables."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cytospark.operators import clustering as km
from cytospark.plans import clustering, counting, outliers, quality
from cytospark.plans.clustering import default_points
from cytospark.sources import tables


def _model_rows(df):
    return sorted((r.cluster_id, r.size, tuple(r.center)) for r in df.collect())


def _same_models(a, b):
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x[:2] == y[:2]
        assert all((math.isnan(u) and math.isnan(v)) or math.isclose(u, v, rel_tol=1e-12) for u, v in zip(x[2], y[2]))


def test_trace_starts_at_the_draw_and_error_never_rises(spark, tiny):
    trace = clustering.kmeans_trace(spark, tiny).collect()
    steps = sorted({r.step for r in trace})
    assert steps == list(range(11))
    seeds = {r.cluster_id: list(r.center) for r in clustering.initial_centers(spark, tiny).collect()}
    assert {r.cluster_id: list(r.center) for r in trace if r.step == 0} == seeds
    sse = [next(r.step_sse for r in trace if r.step == s) for s in steps]
    assert all(b <= a * (1 + 1e-12) for a, b in zip(sse, sse[1:]))


def test_until_stable_equals_fixed_steps_at_its_step_count(spark, tiny):
    stable = clustering.kmeans_until_stable(spark, tiny)
    steps = stable.first().steps
    fixed = km.kmeans(default_points(spark, tiny), 10, steps, 42, "event_id", dimension=3).model
    _same_models(_model_rows(stable.drop("steps")), _model_rows(fixed))


def test_elbow_and_restarts_agree_with_single_runs(spark, tiny):
    elbow = {r.k: r for r in clustering.kmeans_elbow(spark, tiny).collect()}
    assert sorted(elbow) == list(range(2, 13))
    single = km.kmeans(default_points(spark, tiny), 10, 10, 42, "event_id", dimension=3)
    assert math.isclose(elbow[10].sse, single.run.sse, rel_tol=1e-12)
    assert elbow[10].n_clusters == len([c for c in single.run.summary_sizes if c != -1])
    best = clustering.kmeans_best_of_restarts(spark, tiny).collect()
    seed = best[0].seed
    errors = {s: km.kmeans(default_points(spark, tiny), 10, 10, s, "event_id", dimension=3).run.sse for s in range(1, 6)}
    assert seed == min(errors, key=lambda s: (errors[s], s))


def test_stability_table_counts_every_point_once(spark, tiny):
    table = clustering.cluster_stability(spark, tiny)
    assert table.agg(F.sum("n")).first()[0] == default_points(spark, tiny).count()
    a = km.kmeans(default_points(spark, tiny), 10, 10, 42, "event_id", dimension=3).run.summary_sizes
    by_a = {r.cluster_a: r.n for r in table.groupBy("cluster_a").agg(F.sum("n").alias("n")).collect()}
    assert by_a == a


def test_panels_run_valid_settings_and_match_the_cluster_job(spark, tiny):
    result = clustering.run_panels(spark, tiny)
    names = {r.panel_name for r in result.select("panel_name").distinct().collect()}
    assert names == {"default", "stem_fine", "all_markers", "myeloid", "b_cells_only", "named_nine", "default_typo", "single_cluster"}
    default = result.filter(F.col("panel_name") == "default").drop("panel_name")
    _same_models(_model_rows(default), _model_rows(clustering.run_cluster_job(tables.measurements(spark, tiny), output=None)))


def test_text_round_trip_recluster_equals_first_repeated_round(spark, tiny):
    via_text = outliers.cluster_then_recluster(spark, tiny)
    rounds = outliers.repeated_trimming(spark, tiny)
    _same_models(_model_rows(via_text), _model_rows(rounds.filter("round = 1").drop("round")))
    assert sorted(r[0] for r in rounds.select("round").distinct().collect()) == [1, 2, 3]


def _rank_ok(values, v, q, n):
    lo = int(np.searchsorted(values, v, side="left")) + 1
    hi = int(np.searchsorted(values, v, side="right"))
    return lo <= hi and (lo <= q * n + 0.01 * n + 1) and (hi >= q * n - 0.01 * n - 1)


def test_approximate_quantiles_are_within_one_percent_rank(spark, sf001):
    approx = quality.approx_marker_quantiles(spark, sf001).collect()
    pdf = tables.measurements(spark, sf001).filter("fsc_a BETWEEN 0 AND 150000 AND ssc_a BETWEEN 0 AND 150000").toPandas()
    for r in approx:
        vals = np.sort(pdf.loc[pdf["sample"] == r.sample, r.marker].dropna().to_numpy())
        assert len(vals) == r.n
        for q, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert _rank_ok(vals, v, q, r.n), (r.sample, r.marker, q)


def test_approximate_distinct_samples_and_heavy_samples(spark, sf001, duck_sf001):
    exact = {r[0]: r[1] for r in duck_sf001.execute(counting.APPROX_DISTINCT_SAMPLES_EXACT_SQL).fetchall()}
    got = {r.researcher: r.n_samples for r in counting.approx_distinct_samples_per_researcher(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= max(2, 0.05 * exact[k]) for k in exact)
    heavy = quality.approx_heavy_samples(spark, sf001).collect()
    total = tables.measurements(spark, sf001).filter("fsc_a BETWEEN 0 AND 150000 AND ssc_a BETWEEN 0 AND 150000").count()
    assert all(r.n_valid >= 0.009 * total and math.isclose(r.share, r.n_valid / total) for r in heavy)


@pytest.mark.parametrize("name", ["researcher_name_variants"])
def test_name_variants_group_case_and_space_variants(spark, name):
    # a no-break space survives the count job's trim but not the normal form
    rows = [("S1", "Ann Lee;ann lee; Ann  Lee\u00a0;Bo"), ("S2", "ANN LEE;Bo")]
    exp = spark.createDataFrame(rows, "sample string, researchers string")
    from cytospark.operators.attribution import explode_researchers
    from cytospark.plans.counting import normalized_name

    tokens = explode_researchers(exp).groupBy("researcher").count()
    forms = {r.researcher: r.f for r in tokens.select("researcher", normalized_name(F.col("researcher")).alias("f")).collect()}
    assert forms["Ann  Lee\u00a0"] == "ann lee" and forms["ANN LEE"] == "ann lee" and forms["Bo"] == "bo"
