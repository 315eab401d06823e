"""Remaining jobs without expected-result SQL, against brute force, exact
round trips or the exact jobs they approximate."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from cytospark.operators import clustering as km
from cytospark.plans import clustering, counting, outliers
from cytospark.plans.clustering import default_points
from cytospark.sources import tables
from cytospark.streaming.common import folder_stream
from cytospark.streaming.kmeans import read_centers, start_minibatch_kmeans
from tests.fixtures import measurement_frame


def test_sampled_kmeans_with_every_point_equals_the_cluster_job(spark, tiny):
    full = sorted(map(tuple, clustering.sampled_kmeans(spark, tiny, fraction=1.0).collect()))
    job = sorted(map(tuple, clustering.run_cluster_job(tables.measurements(spark, tiny)).collect()))
    assert [(a[0], a[1]) for a in full] == [(b[0], b[1]) for b in job]


def test_unseeded_runs_cover_every_point(spark, tiny):
    n = default_points(spark, tiny).count()
    for _ in range(2):
        assert clustering.kmeans_unseeded(spark, tiny).agg(F.sum("size")).first()[0] == n


def test_model_text_query_reads_back_to_the_model(spark, tiny):
    lines = [r.line for r in clustering.write_cluster_model_tsv(spark, tiny).orderBy("line_no").collect()]
    model = sorted(clustering.run_cluster_job(tables.measurements(spark, tiny)).collect())
    parsed = [l.split("\t") for l in lines]
    assert [int(p[0]) for p in parsed] == sorted(int(p[0]) for p in parsed)
    for p, m in zip(parsed, model):
        assert int(p[0]) == m.cluster_id and int(p[1]) == m.size
        assert all((math.isnan(float(x)) and math.isnan(y)) or float(x) == y for x, y in zip(p[2:], m.center))


def test_minibatch_kmeans_first_batch_moves_centres_to_batch_means(spark, tmp_path):
    m = measurement_frame(spark)
    src = str(tmp_path / "in")
    m.coalesce(1).write.parquet(src)
    initial = [(0, 0.0, [0.0, 0.0, 0.0]), (1, 0.0, [5.0, 5.0, 5.0])]
    start_minibatch_kmeans(folder_stream(spark, src, m.schema), initial, "00110001000000", str(tmp_path / "s"), str(tmp_path / "c"))
    got = {r.cluster_id: (r.weight, list(r.center)) for r in read_centers(spark, str(tmp_path / "s")).collect()}
    step = {r.cluster_id: (r.size, list(r.center)) for r in km.lloyd_step(default_points_of(m), [(0, [0.0] * 3), (1, [5.0] * 3)], 3).collect()}
    assert {k: (float(n), c) for k, (n, c) in step.items()} == got


def default_points_of(measurements):
    from cytospark.operators.measurements import mask_features

    return mask_features(measurements, "00110001000000")


def test_approximate_cluster_medians_are_within_one_percent_rank(spark, sf001):
    approx = {(r.cluster_id, r.marker): r for r in outliers.approx_cluster_marker_medians(spark, sf001).collect()}
    exact = {(r.cluster_id, r.marker): r for r in outliers.cluster_marker_medians(spark, sf001).collect()}
    assert set(approx) == set(exact)
    assigned = outliers._assigned_with(spark, sf001, ["cd48", "b220"]).select("cluster_id", "cd48", "b220").toPandas()
    for marker in ("cd48", "b220"):
        for cid, part in assigned.groupby("cluster_id"):
            vals = np.sort(part[marker].dropna().to_numpy())
            r = approx[(cid, marker)]
            assert r.n == len(vals) == exact[(cid, marker)].n
            lo = int(np.searchsorted(vals, r.median, "left")) + 1
            hi = int(np.searchsorted(vals, r.median, "right"))
            assert lo <= hi and lo <= 0.5 * r.n + 0.01 * r.n + 1 and hi >= 0.5 * r.n - 0.01 * r.n - 1


def _java_trim(s):
    return re.sub(r"\A[\x00-\x20]+|[\x00-\x20]+\Z", "", s)


def test_name_variants_against_brute_force(spark, sf001):
    counts = Counter()
    for r in tables.experiments(spark, sf001).collect():
        text = r.researchers or ""
        if re.fullmatch(r";+", text):
            continue
        for token in re.sub(r";+\Z", "", text).split(";"):
            counts[_java_trim(token)] += 1
    forms = defaultdict(set)
    for name in counts:
        norm = re.sub(r"\s+", " ", name.strip()).lower()
        if norm:
            forms[norm].add(name)
    expected = sorted((f, s, counts[s]) for f, names in forms.items() if len(names) >= 2 for s in names)
    got = sorted(map(tuple, counting.researcher_name_variants(spark, sf001).collect()))
    assert got == expected


def test_repeated_trimming_shrinks_each_round(spark, tiny):
    rounds = outliers.repeated_trimming(spark, tiny).groupBy("round").agg(F.sum("size").alias("n")).orderBy("round").collect()
    sizes = [r.n for r in rounds]
    assert sizes == sorted(sizes, reverse=True) and sizes[0] < default_points(spark, tiny).count()
