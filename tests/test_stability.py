"""Results stay right whatever else the session runs, and however tables are stored."""

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from cytospark.operators.outliers import score_points, trim_outliers
from cytospark.operators.ranking import window_row_number
from cytospark.plans import clustering, outliers
from cytospark.session import ensure_checkpoint_dir
from cytospark.sources.models import Model, collect_model, read_model_text
from cytospark.sources.sinks import write_model_tsv
from cytospark.streaming import monitoring


def test_ranking_is_right_after_another_job(spark, sf001):
    ranked = outliers.rank_by_distance(spark, sf001)
    outliers.recluster_without_outliers(spark, sf001)
    spark.catalog.clearCache()
    scored = outliers.score_points(spark, sf001).filter("model_size >= 0")
    expected = window_row_number(scored, ["cluster_id"], [F.col("distance"), F.col("event_id")])
    columns = ["cluster_id", "event_id", "distance", "rank", "model_size"]
    assert ranked.select(columns).exceptAll(expected.select(columns)).count() == 0
    assert ranked.count() == scored.count()


@pytest.mark.parametrize("size", [0, 1, 100, 89, 500, 10_000])
def test_trim_equals_a_plain_window_with_many_ties(spark, size):
    points = spark.range(1000).select(
        F.col("id").alias("event_id"), F.array((F.col("id") % 7).cast("double"), F.lit(0.0)).alias("features")
    )
    scored = score_points(points, Model({0: [0.0, 0.0], 3: [6.0, 0.0]}, {0: size, 3: 50}), 2)
    plain = window_row_number(scored, ["cluster_id"], [F.col("distance"), F.col("event_id")])
    expected = {r.event_id for r in plain.filter(F.col("rank") < F.col("model_size") * F.lit(0.9)).collect()}
    assert {r.event_id for r in trim_outliers(scored, "event_id").collect()} == expected


@pytest.mark.parametrize(
    "job", [monitoring.stream_researcher_counts, monitoring.stream_invalid_rate_per_file, monitoring.stream_cluster_counts]
)
def test_streams_read_tables_stored_as_folders(spark, tiny, tmp_path, job):
    for name in ("measurements", "experiments", "cluster_models"):
        table = spark.read.parquet(os.path.join(tiny, f"{name}.parquet"))
        table.repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    one, many = job(spark, tiny), job(spark, str(tmp_path))
    assert one.count() > 0 and one.exceptAll(many).count() == many.exceptAll(one).count() == 0


def test_a_local_session_needs_no_settings(tmp_path):
    code = (
        "from cytospark.session import local_session, run_path; s = local_session(2); "
        "s.range(5).write.parquet(run_path(s, 'x')); print(s.range(5).checkpoint().count())"
    )
    env = os.environ | {"SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": os.getcwd()}
    done = subprocess.run([sys.executable, "-c", code], env=env, capture_output=True, text=True, timeout=120)
    assert done.stdout.strip().endswith("5"), done.stderr[-2000:]


def test_a_cluster_without_a_shared_folder_is_an_error():
    class Context:
        master = "spark://host:7077"
        getCheckpointDir = staticmethod(lambda: None)

    class Session:
        sparkContext = Context
        conf = {}

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(Session)


def test_models_of_any_size_are_written_and_read(spark, tmp_path):
    rows = [(i, i + 1, [float(i), 0.5]) for i in range(5000)]
    write_model_tsv(spark.createDataFrame(rows, "cluster_id int, size bigint, center array<double>"), str(tmp_path / "m"))
    assert len(collect_model(read_model_text(spark, str(tmp_path / "m"))).centers) == 5000


def test_rejected_panels_name_every_fault(spark, tmp_path):
    rows = [("good", "01x", 1, 1), ("none", "", 0, 1), ("late", "0" * 14 + "1", 2, 0), ("k", "1", 0, 3)]
    spark.createDataFrame(rows, "panel_name string, mask string, k int, iterations int").write.parquet(str(tmp_path / "panels.parquet"))
    got = {r.panel_name: r.reason for r in clustering.panel_rejections(spark, str(tmp_path)).collect()}
    assert set(got) == {"none", "late", "k"} and len(set(got.values())) == 3
    assert got["none"] == "the mask selects no marker; k is below 1"
