"""Restartable jobs resume after a stop with unchanged results."""

import pytest
from pyspark.sql import functions as F

from cytospark.operators import clustering as km
from cytospark.operators.attribution import count_by_researcher
from cytospark.operators.grouped_kmeans import grouped_kmeans
from cytospark.plans.incremental import read_counts, restartable_kmeans, update_counts_daily
from tests.fixtures import experiment_frame, measurement_frame, points_frame


def test_daily_counts_resume_after_stop(spark, tmp_path):
    m = measurement_frame(spark)
    m = m.withColumn("received_at", F.col("received_at") + F.expr("make_interval(0, 0, 0, CAST(event_id % 3 AS INT))"))
    e = experiment_frame(spark)
    state = str(tmp_path / "s")
    assert update_counts_daily(m, e, state, max_days=1) is not None
    update_counts_daily(m, e, state)
    update_counts_daily(m, e, state)  # nothing left: no day counts twice
    assert sorted(map(tuple, read_counts(spark, state).collect())) == sorted(map(tuple, count_by_researcher(m, e).collect()))


def test_kmeans_resumes_from_last_saved_step(spark, tmp_path):
    pts = points_frame(spark, [0, 1, 2, 3, 5, 13, 20, 21, 22, 40])
    state = str(tmp_path / "k")
    assert restartable_kmeans(pts, state, k=3, iterations=5, stop_after=2) is None
    resumed = sorted(map(tuple, restartable_kmeans(pts, state, k=3, iterations=5).collect()))
    straight = sorted(map(tuple, km.kmeans(pts, 3, 5, 42, "event_id").model.collect()))
    assert resumed == straight


def test_grouped_kmeans_equals_one_run_per_group(spark):
    values = [0, 1, 2, 3, 5, 13, 20, 21, 22, 40, 41, 7, 7, 7]
    rows = [(int(i), "A" if i % 3 else "B", [float(v)]) for i, v in enumerate(values)]
    pts = spark.createDataFrame(rows, "event_id long, sample string, features array<double>")
    got = grouped_kmeans(pts, "sample", 2, 4, 42, "event_id", 1)
    for s in ("A", "B"):
        alone = km.kmeans(pts.filter(F.col("sample") == s).select("event_id", "features"), 2, 4, 42, "event_id").model
        a = sorted((r.cluster_id, r.size, tuple(r.center)) for r in got.filter(F.col("sample") == s).collect())
        b = sorted((r.cluster_id, r.size, tuple(r.center)) for r in alone.collect())
        assert a == b


def test_daily_counts_replace_an_uncommitted_version(spark, tmp_path):
    m = measurement_frame(spark)
    m = m.withColumn("received_at", F.col("received_at") + F.expr("make_interval(0, 0, 0, CAST(event_id % 3 AS INT))"))
    e = experiment_frame(spark)
    state = str(tmp_path / "s")
    first = update_counts_daily(m, e, state, max_days=1)
    # a version written for the next day whose commit never happened (made up for the test)
    spark.createDataFrame([("Zed", 999)], "researcher string, n_measurements bigint").write.parquet(f"{state}/counts/version={first + 1}")
    update_counts_daily(m, e, state)
    assert sorted(map(tuple, read_counts(spark, state).collect())) == sorted(map(tuple, count_by_researcher(m, e).collect()))


def test_a_file_that_arrives_later_on_a_counted_day_counts_once(spark, tmp_path):
    m, e = measurement_frame(spark), experiment_frame(spark)
    state = str(tmp_path / "s")
    update_counts_daily(m.filter("event_id <= 4"), e, state)
    for _ in range(2):  # the second run finds nothing new
        update_counts_daily(m, e, state)
    assert sorted(map(tuple, read_counts(spark, state).collect())) == sorted(map(tuple, count_by_researcher(m, e).collect()))


def test_a_run_is_not_continued_with_other_settings(spark, tmp_path):
    state, points = str(tmp_path / "s"), points_frame(spark, [0, 1, 5, 9, 10])
    assert restartable_kmeans(points, state, k=2, iterations=3, stop_after=1) is None
    for other in ({"k": 3}, {"k": 2, "seed": 1}, {"k": 2, "mask": "1"}):
        with pytest.raises(ValueError, match="holds a run with"):
            restartable_kmeans(points, state, iterations=3, **other)
    assert sum(r.size for r in restartable_kmeans(points, state, k=2, iterations=3).collect()) == 5


def _three_days(spark):
    return measurement_frame(spark).withColumn(
        "received_at", F.col("received_at") + F.expr("make_interval(0, 0, 0, CAST(event_id % 3 AS INT))")
    )


def test_a_backlog_of_days_is_labelled_in_one_version(spark, tmp_path):
    from cytospark.plans.labels import update_cluster_labels
    from cytospark.sources.models import Model

    m, table = _three_days(spark), str(tmp_path / "labels")
    days = m.selectExpr("to_date(received_at)").distinct().count()
    assert days > 1 and update_cluster_labels(m, Model({0: [0.0, 0.0, 0.0]}, {0: 1}), table) == days
    commits = spark.read.parquet(f"{table}/commits")
    assert commits.select("version").distinct().count() == 1 and commits.count() == days


def test_a_backlog_of_days_is_counted_in_one_scan(spark, tmp_path, monkeypatch):
    from cytospark.operators import attribution

    scans, count = [], attribution.valid_counts_by_sample
    monkeypatch.setattr(attribution, "valid_counts_by_sample", lambda *a: scans.append(1) or count(*a))
    assert update_counts_daily(_three_days(spark), experiment_frame(spark), str(tmp_path / "s")) > 0
    assert len(scans) == 1
