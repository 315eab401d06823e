"""Plan properties that matter at scale."""

from pyspark.sql import functions as F

from cytospark.functions.distance import with_nearest
from cytospark.operators.ranking import _numbered_pieces, group_row_number
from cytospark.plans.clustering import default_points
from cytospark.sources.lines import read_text_lines
from cytospark.streaming import monitoring as mon
from cytospark.streaming.common import folder_stream
from tests.fixtures import measurement_frame


def test_a_hot_group_is_ranked_by_many_tasks(spark):
    rows = [(0 if i % 10 else i % 7 + 1, float(i % 997), i) for i in range(20000)]  # group 0 holds 90%
    df = spark.createDataFrame(rows, "g int, d double, id long")
    tagged, pieces = _numbered_pieces(df, ["g"], [F.col("d"), F.col("id")], 8)
    hot_tasks = pieces.filter("g = 0").count()
    tagged.unpersist()
    assert hot_tasks >= 4


def test_kmeans_step_stays_in_the_jvm_and_reads_only_needed_columns(spark, sf001):
    points = default_points(spark, sf001)
    step = with_nearest(points, "features", 3, [(0, [1.0, 2.0, 3.0]), (1, [4.0, 5.0, 6.0])]).groupBy("cluster_id").count()
    plan = step._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    # only the gate and the three selected markers are read
    assert "ReadSchema: struct<fsc_a:int,ssc_a:int,cd117:double,sca1:double,b220:double>" in plan


def test_cluster_counts_stream_over_batches_and_restart(spark, tmp_path):
    m = measurement_frame(spark)
    src = str(tmp_path / "in")
    for part in (m.filter("event_id <= 4"), m.filter("event_id > 4")):
        part.coalesce(1).write.mode("append").parquet(src)
    centers = [(0, [0.0, 0.0, 0.0]), (1, [5.0, 5.0, 5.0])]
    out, ckpt = str(tmp_path / "o"), str(tmp_path / "c")
    mon.start_cluster_counts(folder_stream(spark, src, m.schema, max_files=1), centers, 3, "00110001000000", out, ckpt)
    m.filter("event_id = 8").coalesce(1).write.mode("append").parquet(src)  # a repeat arrives later
    mon.start_cluster_counts(folder_stream(spark, src, m.schema, max_files=1), centers, 3, "00110001000000", out, ckpt)
    got = {r.cluster_id: r.n for r in mon.read_cluster_counts(spark, out).collect()}
    assert sum(got.values()) == 5  # four valid points, one repeated


def test_assignment_has_no_shuffle_and_a_step_shuffles_only_partial_sums(spark, sf001):
    from cytospark.operators import clustering as km

    points = default_points(spark, sf001)
    centers = [(0, [1.0, 2.0, 3.0]), (1, [4.0, 5.0, 6.0])]
    assigned = km.assign_nearest(points, centers, 3)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in assigned
    step = km.lloyd_step(points, centers, 3)._jdf.queryExecution().executedPlan().toString()
    lines = step.splitlines()
    exchanges = [i for i, line in enumerate(lines) if "Exchange" in line]
    assert len(exchanges) == 1
    below = "\n".join(lines[exchanges[0] + 1 :])
    assert "HashAggregate" in below and "partial_count" in below


def _final_exchanges(frame):
    frame.collect()
    plan = frame._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.split("Initial Plan")[0].splitlines() if "Exchange" in line and "BroadcastExchange" not in line]


def test_ranked_rows_are_not_shuffled_again(spark):
    rows = [(i % 3, float(i % 97), i) for i in range(3000)]
    ranked = group_row_number(spark.createDataFrame(rows, "g int, d double, id long"), ["g"], [F.col("d"), F.col("id")])
    assert _final_exchanges(ranked) == []


def test_numbering_lines_does_not_shuffle_them(spark, tmp_path):
    for i in range(3):
        (tmp_path / f"{i}.csv").write_text("".join(f"line {n}\n" for n in range(500)))
    lines = read_text_lines(spark, str(tmp_path))
    assert _final_exchanges(lines) == []
    assert all(r.line == f"line {r.line_no - 1}" for r in lines.collect()) and lines.count() == 1500
