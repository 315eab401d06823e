"""k-means semantics on hand-sized cases: summary as an extra step, ties to
the lowest id, empty clusters vanish, NaN points go to cluster -1, trimming
by stored size."""

import math

import pytest

from cytospark.operators import clustering as km
from cytospark.operators.outliers import rank_by_distance, score_points, trim_outliers
from cytospark.sources.models import Model
from tests.fixtures import points_frame


def _summary(spark, values, centers, iterations=1):
    pts = km.prepare_points(points_frame(spark, values))
    start = [(i, [float(c)]) for i, c in enumerate(centers)]
    run = km.run_lloyd(pts, {"r": start}, 1, iterations)["r"]
    pts.unpersist()
    return [(cid, run.summary_sizes[cid], run.summary_means[cid][0]) for cid in sorted(run.summary_sizes)]


def _same(actual, expected):
    assert len(actual) == len(expected)
    for (a_id, a_n, a_m), (e_id, e_n, e_m) in zip(actual, expected):
        assert (a_id, a_n) == (e_id, e_n)
        assert (math.isnan(a_m) and math.isnan(e_m)) or a_m == e_m


@pytest.mark.parametrize(
    "values, centers, expected",
    [
        ([0, 1, 2, 10, 11], [0, 1], [(0, 3, 1.0), (1, 2, 10.5)]),  # the summary is one more step
        ([0, 1, 2], [0, 2], [(0, 2, 0.5), (1, 1, 2.0)]),  # a tie goes to the lowest id
        ([0, 0, 9], [0, 0, 9], [(0, 2, 0.0), (2, 1, 9.0)]),  # an empty cluster disappears
        ([0, 2, float("nan")], [0], [(-1, 1, float("nan")), (0, 2, 1.0)]),  # NaN to -1; k = 1
        ([0, 1, 2, 3, 5, 13], [0, 1], [(0, 3, 1.0), (1, 3, 7.0)]),
    ],
)
def test_lloyd_cases(spark, values, centers, expected):
    _same(_summary(spark, values, centers), expected)


def test_several_runs_share_a_scan_and_match_single_runs(spark):
    pts = km.prepare_points(points_frame(spark, [0, 1, 2, 3, 5, 13, 20, 21]))
    runs = {"a": [(0, [0.0]), (1, [1.0])], "b": [(0, [5.0]), (1, [20.0]), (2, [21.0])]}
    both = km.run_lloyd(pts, runs, 1, 3)
    for key, start in runs.items():
        alone = km.run_lloyd(pts, {key: start}, 1, 3)[key]
        assert alone.summary_sizes == both[key].summary_sizes
        assert alone.summary_means == both[key].summary_means
    pts.unpersist()


def test_seeded_draw_is_repeatable_and_numbered_from_zero(spark):
    pts = points_frame(spark, list(range(20)))
    a = km.initial_centers(pts, 5, 42, "event_id")
    b = km.initial_centers(pts.repartition(7), 5, 42, "event_id")
    assert [s.cluster_id for s in a] == [0, 1, 2, 3, 4]
    assert [s.point_id for s in a] == [s.point_id for s in b]
    assert len(km.initial_centers(points_frame(spark, [1, 2]), 10, 42, "event_id")) == 2


@pytest.mark.parametrize("size, kept", [(1, 0), (2, 1), (3, 2), (9, 8), (10, 8), (11, 9), (20, 17), (100, 89)])
def test_trim_keeps_ranks_below_nine_tenths_of_stored_size(spark, size, kept):
    pts = points_frame(spark, list(range(size)))
    model = Model({0: [0.0]}, {0: size})
    assert trim_outliers(score_points(pts, model, 1), "event_id").count() == kept


def test_trim_uses_stored_not_live_sizes(spark):
    pts = points_frame(spark, [0, 1, 2, 3, 5, 13])
    model = Model({0: [1.0], 1: [7.0]}, {0: 3, 1: 3})
    kept = sorted(r.event_id for r in trim_outliers(score_points(pts, model, 1), "event_id").collect())
    assert kept == [0, 1, 4, 5]  # values 0, 1, 5, 13


def test_unassignable_points_get_minus_one_and_no_size(spark):
    pts = points_frame(spark, [float("nan"), 1.0])
    model = Model({-1: [float("nan")], 0: [0.0]}, {-1: 3, 0: 5})
    rows = {r.event_id: r for r in score_points(pts, model, 1).collect()}
    assert rows[0].cluster_id == -1 and rows[0].model_size == -1 and rows[0].distance == 1.7976931348623157e308
    assert rows[1].cluster_id == 0 and rows[1].model_size == 5
    assert rank_by_distance(score_points(pts, model, 1), "event_id").count() == 1


def test_model_dimension_must_match(spark):
    with pytest.raises(ValueError):
        score_points(points_frame(spark, [1.0]), Model({0: [0.0, 1.0]}, {0: 1}), 1)


@pytest.mark.parametrize("mask", ["00000000000000", "000000000000001", "0O11000100000x0"])
def test_masks_without_a_channel_or_past_the_end_are_rejected(mask):
    from cytospark.schema import mask_channels

    if mask.count("1") and mask.rindex("1") < 14:
        assert mask_channels(mask)
    else:
        with pytest.raises(ValueError):
            mask_channels(mask)


def test_no_valid_points_give_empty_results(spark):
    from cytospark.operators.stats import marker_medians
    from cytospark.plans.clustering import run_cluster_job
    from cytospark.plans.outliers import run_recluster_job
    from tests.fixtures import measurement_frame

    none_valid = measurement_frame(spark).filter("fsc_a > 999999")
    assert run_cluster_job(none_valid).collect() == []
    assert run_recluster_job(none_valid, Model({0: [1.0, 2.0, 3.0]}, {0: 5})).collect() == []
    assert marker_medians(none_valid, ["sample"]).collect() == []


def test_until_stable_stops_when_only_nan_centres_remain_unchanged(spark):
    pts = points_frame(spark, [0, 1, 10, 11, float("nan")])
    res = km.kmeans(pts, 2, 100, 42, "event_id", dimension=1, until_stable=True)
    assert res.run.steps < 10  # the NaN cluster's centre stays NaN, which counts as unchanged
    assert res.run.summary_sizes[-1] == 1


def test_runs_with_one_seed_share_the_draw_of_the_largest_k(spark, monkeypatch):
    draws, draw = [], km.initial_centers
    monkeypatch.setattr(km, "initial_centers", lambda *a: draws.append(a[1]) or draw(*a))
    pts = points_frame(spark, [0, 1, 2, 3, 5, 13, 20, 21])
    runs = km.kmeans_many(pts, {k: (k, 42) for k in (2, 4, 3)}, 2, "event_id")
    assert draws == [4]
    for k, run in runs.items():
        assert run.initial == [(s.cluster_id, s.center) for s in draw(pts, k, 42, "event_id")]


def test_a_step_sums_in_the_tasks_and_shuffles_only_clusters(spark, monkeypatch):
    pts = points_frame(spark, [*range(100), float("nan"), float("inf")])
    seen, collect = [], type(pts).collect
    monkeypatch.setattr(type(pts), "collect", lambda self: seen.append(self._jdf.queryExecution().toString()) or collect(self))
    res = km.lloyd_pass(pts, {"a": [(3, [10.0]), (7, [90.0])]}, 1)["a"]
    assert "MapInArrow" in seen[0]
    assert res.sizes == {-1: 2, 3: 51, 7: 49} and res.means[3] == [25.0]


def test_vectors_are_packed_once_for_all_steps_with_nulls_apart_from_nan(spark, monkeypatch):
    rows = [(i, [float(i), None if i % 3 == 0 else float("nan") if i == 1 else 1.0]) for i in range(30)]
    pts = spark.createDataFrame(rows, "event_id long, features array<double>").coalesce(1)
    (block,) = km.packed_vectors(pts).collect()
    assert block.n == 30 and len(block.elements) == 30 * 2 * 8 and sum(block.missing) == 10
    packed, pack = [], km.packed_vectors
    monkeypatch.setattr(km, "packed_vectors", lambda *a: packed.append(a) or pack(*a))
    start = {"first": [(0, [0.0])], "both": [(0, [0.0, 0.0])]}
    runs = km.run_lloyd(pts, start, 2, 3, channels={"first": [0], "both": [0, 1]})
    assert len(packed) == 1
    assert runs["first"].summary_sizes == {0: 30} and runs["both"].summary_sizes == {-1: 1, 0: 19}


def test_scoring_assigns_points_in_batches(spark):
    pts = points_frame(spark, [0, 5, 6, 10, float("nan"), float("inf")])
    scored = score_points(pts, Model({7: [10.0], 3: [0.0]}, {3: 40, 7: 50}), 1)
    assert "MapInArrow" in scored._jdf.queryExecution().toString()
    rows = [(r.cluster_id, r.model_size) for r in scored.orderBy("event_id").collect()]
    assert rows == [(3, 40), (3, 40), (7, 50), (7, 50), (-1, -1), (-1, -1)]
