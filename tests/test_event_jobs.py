"""Event table, unstable stretches, the plane of all cells and shared populations on small rows (all made up)."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cytospark.operators.clustering import draw_key
from cytospark.plans import acquisition
from cytospark.plans.acquisition import numbered_blocks, remove_unstable_acquisition, unstable_blocks
from cytospark.plans.events import listed_names
from cytospark.plans.populations import match_clusters
from cytospark.plans.projection import main_directions, project_points, scaled_points
from cytospark.schema import MARKERS


def _events(spark, values, files=None):
    """One event per row of marker values, in file order."""
    rows = [(i, "S1", 1, 1, (files or {}).get(i, "a.csv"), i + 2, *map(float, v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "event_id long, sample string, fsc_a int, ssc_a int, source_file string, line_no int, " + ", ".join(f"{m} double" for m in MARKERS))


def test_names_match_despite_case_and_outer_space(spark):
    written = spark.createDataFrame([("S1",), (" s1 ",), ("t",), ("u",), ("T ",), ("",)], "sample string")
    listed = spark.createDataFrame([("S1",), ("S1",), ("T",), ("T ",)], "sample string")
    got = {r.written_sample: (r.sample, r.candidates) for r in listed_names(written, listed).collect()}
    assert got == {"S1": ("S1", 1), " s1 ": ("S1", 1), "t": (None, 2), "u": (None, 0), "T ": ("T ", 2), "": (None, 0)}


def test_a_shifted_stretch_is_found_with_its_lines_and_markers(spark):
    rng = np.random.default_rng(1)
    values = rng.normal(100, 20, (1050, len(MARKERS)))
    values[300:400, 2] += 500
    values[:, 5] = 7  # never two different values
    values[::7, 6] = math.nan
    df = _events(spark, values, {i: "b.csv" for i in range(1000, 1050)})
    blocks = numbered_blocks(df.union(df))
    sizes = {(r.source_file, r.block): r["count"] for r in blocks.groupBy("source_file", "block").count().collect()}
    assert sizes == {("a.csv", b): 100 for b in range(10)} | {("b.csv", 0): 50}
    assert [tuple(r) for r in unstable_blocks(blocks).collect()] == [("a.csv", 3, 302, 401, [MARKERS[2]])]


def test_unstable_stretches_are_removed_and_events_stored_once(spark, tmp_path, monkeypatch):
    values = np.random.default_rng(3).normal(100, 20, (1260, len(MARKERS)))
    values[300:400, 2] += 500
    files = {i: "b.csv" if i < 1230 else None for i in range(1170, 1260)}  # a.csv ends with 70 events over, b.csv has 60
    df = _events(spark, values, files)
    df.union(df).write.parquet(str(tmp_path / "measurements.parquet"))
    kept, store = [], acquisition.stored
    monkeypatch.setattr(acquisition, "stored", lambda frame, job: kept.append(frame.count()) or store(frame, job))
    report = str(tmp_path / "report")
    stable = remove_unstable_acquisition(spark, str(tmp_path), str(tmp_path / "stable"), report)
    assert stable.columns == df.columns
    assert sorted(r.event_id for r in stable.collect()) == [i for i in range(1230) if not 300 <= i < 400]
    assert [tuple(r) for r in spark.read.parquet(report).collect()] == [("a.csv", 3, 302, 401, [MARKERS[2]])]
    blocks = {(r.source_file, r.block): r["count"] for r in numbered_blocks(df).groupBy("source_file", "block").count().collect()}
    assert blocks == {("a.csv", b): 100 for b in range(10)} | {("a.csv", 10): 170, ("b.csv", 0): 60}
    assert max(kept) == 2  # only what is known of each file; the ranking has stored the events


def test_the_plane_equals_a_plain_decomposition(spark):
    rng = np.random.default_rng(2)
    values = rng.normal(0, 1, (400, 4)) * [900, 300, 50, 10] @ rng.normal(0, 1, (4, len(MARKERS)))
    df = _events(spark, np.vstack([values, [math.inf] * len(MARKERS), [math.nan] * len(MARKERS)]))
    points = scaled_points(df.union(df))
    directions = main_directions(points)
    got = project_points(points, directions).orderBy("event_id").collect()
    y = np.arcsinh(values / 150)
    y = y - y.mean(axis=0)
    variances, vectors = np.linalg.eigh(np.cov(y.T))
    vectors = vectors[:, ::-1][:, :2]
    vectors = vectors * np.sign(vectors[abs(vectors).argmax(axis=0), [0, 1]])
    assert np.allclose([(r.component_1, r.component_2) for r in got], y @ vectors, atol=1e-6)
    shares = {r.component: r.variance_share for r in directions.collect()}
    assert shares[1] == pytest.approx(variances[-1] / variances.sum())
    single = points.limit(1)
    assert [r.component_1 for r in project_points(single, main_directions(single)).collect()] == [0.0]


def test_equal_clusters_of_samples_are_one_population(spark):
    rows = [(s, c, 10, [100.0 * c + i, 0.0, 0.0]) for i, s in enumerate("abcd") for c in range(3)]
    rows += [("a", -1, 4, [math.nan] * 3), ("b", 4, 1, [math.inf, 0.0, 0.0])]
    clusters = spark.createDataFrame(rows, "sample string, cluster_id int, size long, center array<double>")
    seeds = clusters.filter("size = 10").withColumn("id", F.concat_ws(":", "sample", "cluster_id")).orderBy(draw_key("id", 42)).limit(3)
    got = {(r.sample, r.cluster_id): r.population_id for r in match_clusters(clusters, k=3, iterations=5).collect()}
    assert len(got) == 14 and got["a", -1] == got["b", 4] == -1
    for i, r in enumerate(seeds.collect()):  # population i grew from the i-th centre drawn
        assert got[r.sample, r.cluster_id] in range(i + 1)
    assert all(got[s, c] == got["a", c] for s in "abcd" for c in range(3))
    empty = match_clusters(clusters.filter("cluster_id = -1"))
    assert [r.population_id for r in empty.collect()] == [-1]
