"""Lasting labels, drift correction, sample metadata and group comparison on hand-written rows (all made up)."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from cytospark.plans.comparison import compare_shares
from cytospark.plans.labels import read_cluster_labels, update_cluster_labels
from cytospark.plans.metadata import sample_metadata, unreadable_metadata
from cytospark.plans.normalization import control_offsets, corrected_markers
from cytospark.schema import EXPERIMENT_FIELDS, MARKERS
from cytospark.sources.models import Model
from tests.fixtures import measurement_frame

MODEL = Model({0: [0.0, 0.0, 0.0], 4: [5.0, 5.0, 5.0]}, {0: 10, 4: 10})


def _labels(spark, table):
    return sorted(map(tuple, read_cluster_labels(spark, table).select("event_id", "cluster_id").collect()))


def test_labels_survive_a_stop_a_rerun_and_late_files(spark, tmp_path):
    m = measurement_frame(spark).withColumn("received_at", F.col("received_at") + F.expr("make_interval(0, 0, 0, CAST(event_id % 3 AS INT))"))
    table = str(tmp_path / "labels")
    assert _labels(spark, table) == []
    early = m.filter("event_id <> 5")  # its file comes after its day was labelled
    assert update_cluster_labels(early, MODEL, table, max_days=1) == 1
    # labels written by a run that stopped before its commit
    spark.createDataFrame([(999, "S1", 0, 0.0, None)], "event_id long, sample string, cluster_id int, distance double, acquired_on date").write.parquet(f"{table}/labels/version=1")
    assert update_cluster_labels(early, MODEL, table) == 2
    assert update_cluster_labels(early, MODEL, table) == 0
    before = _labels(spark, table)
    assert update_cluster_labels(m.union(m), MODEL, table) == 3  # every row is delivered twice now
    valid = {r.event_id for r in m.filter("fsc_a BETWEEN 0 AND 150000 AND ssc_a BETWEEN 0 AND 150000").collect()}
    after = _labels(spark, table)
    assert [e for e, _ in after] == sorted(valid) and set(before) <= set(after)
    assert dict(after)[8] == 4


def test_drift_is_removed_by_the_latest_control_day(spark):
    rows = []
    for sample, day, value in [
        ("CTRL-POOL-A", 2, 100.0), ("CTRL-POOL-A", 2, 100.0), ("CTRL-POOL-A", 5, 300.0), ("CTRL-POOL-A", 5, None),
        ("S1", 1, 100.0), ("S1", 4, -100.0), ("S1", 9, 300.0), ("S1", 9, math.nan), ("S1", None, 1.0),
    ]:
        rows.append((len(rows), sample, day and dt.datetime(2026, 3, day, 12), *[value] * 13, None))
    df = spark.createDataFrame(rows, "event_id int, sample string, acquired_at timestamp, " + ", ".join(f"{m} double" for m in MARKERS))
    got = {r.event_id: r for r in corrected_markers(df, control_offsets(df)).collect()}
    middle = 100.0  # median of all control rows: 100, 100, 300
    assert [got[i].cd48 for i in (0, 2, 4, 5, 6)] == pytest.approx([middle, middle, 100.0, -100.0, middle])
    assert got[3].cd48 is None and math.isnan(got[7].cd48) and got[8].cd48 is None
    assert all(r.marker_13 is None for r in got.values())
    without = corrected_markers(df.filter("sample = 'S1'"), control_offsets(df.filter("sample = 'S1'")))
    assert all(r.cd48 is None for r in without.collect()) and without.count() == 5


def test_metadata_rows_are_merged_and_contradictions_listed(spark):
    rows = [
        ("A", "2026-02-03", "1", "d7", "m1", "Control ", "I0", "Zoë; Bo"), ("A", "03/02/2026", "2", "7", None, "control", " ", "Bo;Émil;;"),
        ("A", "31/02/2026", None, "soon", "", None, "I0", None), ("B", "", None, "99999999999", None, None, None, ";"),
    ]
    sheets = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in EXPERIMENT_FIELDS))
    a, b = sample_metadata(sheets.union(sheets)).orderBy("sample").collect()
    assert tuple(a) == ("A", dt.date(2026, 2, 3), None, 7, "m1", "control", "I0", ["Bo", "Zoë", "Émil"], ["experiment"])
    assert tuple(b) == ("B", None, None, None, None, None, None, [], [])
    assert sorted(map(tuple, unreadable_metadata(sheets).collect())) == [
        ("A", "date", "31/02/2026", 1), ("A", "day", "soon", 1), ("B", "day", "99999999999", 1),
    ]


def test_every_sample_is_one_replicate(spark):
    counts = [("a", 0, 1), ("a", 1, 3), ("b", 0, 500), ("b", 1, 500), ("c", 0, 10), ("d", 2, 10)]
    abundance = spark.createDataFrame(counts, "sample string, cluster_id int, n long")
    groups = spark.createDataFrame([("a", "control"), ("b", "control"), ("c", "treated"), ("d", "sham"), ("e", "treated")], "sample string, kind string")
    got = {r.cluster_id: r for r in compare_shares(abundance, groups, "control", "treated").collect()}
    assert set(got) == {0, 1}
    assert (got[0].n_control, got[0].n_treated, got[0].mean_control, got[0].difference) == (2, 1, 0.375, 0.625)
    assert got[1].mean_treated == 0 and got[1].t_statistic is None
