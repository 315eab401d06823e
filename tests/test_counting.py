"""The count job on hand-sized inputs: gate, researcher lists, bag semantics, order."""

import pytest
from cytospark.functions.names import researcher_names
from cytospark.operators.attribution import count_by_researcher, order_counts
from cytospark.plans.counting import run_count_job
from cytospark.plans.files import count_job_on_lines
from cytospark.sources.sinks import read_written_lines
from tests.fixtures import MEASUREMENT_ROWS, experiment_frame, measurement_frame


@pytest.mark.parametrize(
    "text, names",
    [
        ("A;B", ["A", "B"]),
        ("A;", ["A"]),
        ("A; ", ["A", ""]),
        ("A;;B", ["A", "", "B"]),
        (";A", ["", "A"]),
        (";;", []),
        ("", [""]),
        (None, [""]),
        ("A;A", ["A", "A"]),
        ("\tA ; B", ["A", "B"]),
        ("\u00a0A", ["\u00a0A"]),  # a no-break space is not trimmed
    ],
)
def test_researcher_names(spark, text, names):
    df = spark.createDataFrame([(text,)], "researchers string")
    assert df.select(researcher_names("researchers").alias("n")).first().n == names


def test_counts_follow_bag_semantics_and_total_order(spark):
    counts = order_counts(count_by_researcher(measurement_frame(spark), experiment_frame(spark)))
    assert [tuple(r) for r in counts.collect()] == [("Zed", 3), ("Al", 2), ("Bo", 2)]


def test_count_job_writes_one_ordered_tsv_file(spark, tmp_path):
    out = str(tmp_path / "counts")
    run_count_job(measurement_frame(spark), experiment_frame(spark), out)
    run_count_job(measurement_frame(spark), experiment_frame(spark), out)  # overwrites
    lines = [r.line for r in read_written_lines(spark, out).orderBy("line_no").collect()]
    assert lines == ["Zed\t3", "Al\t2", "Bo\t2"]
    parts = [p for p in (tmp_path / "counts").iterdir() if p.name.startswith("part-")]
    assert len(parts) == 1 and parts[0].read_text() == "Zed\t3\nAl\t2\nBo\t2\n"


def test_empty_name_line_starts_with_tab(spark, tmp_path):
    exp = experiment_frame(spark, ["S1,d,1,0,m,k,I,A; "])
    out = str(tmp_path / "c")
    run_count_job(measurement_frame(spark), exp, out)
    text = next(p for p in (tmp_path / "c").iterdir() if p.name.startswith("part-")).read_text()
    assert sorted(text.splitlines()) == ["\t2", "A\t2"]


def test_join_is_after_per_sample_counting(spark):
    counts = count_by_researcher(measurement_frame(spark), experiment_frame(spark))
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    # the measurement side is aggregated per sample below the join
    join_at = plan.find("Join")
    assert join_at > 0 and "Aggregate [sample" in plan[join_at:]
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_gate_filter_reaches_the_parquet_scan(spark, tmp_path):
    path = str(tmp_path / "m")
    measurement_frame(spark).write.parquet(path)
    from cytospark.operators.measurements import gate_valid

    plan = gate_valid(spark.read.parquet(path)).select("sample")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(fsc_a), IsNotNull(ssc_a), GreaterThanOrEqual(fsc_a,0)" in plan
    assert "ReadSchema: struct<sample:string,fsc_a:int,ssc_a:int>" in plan


def test_names_with_tabs_and_line_breaks_are_returned_unchanged(spark, tmp_path):
    names = ["Ann\tLee", "Ann\nLee", "Bo"]
    exp = experiment_frame(spark, ["S1,d,1,0,m,k,I," + "; ".join(names)])
    got = run_count_job(measurement_frame(spark), exp, str(tmp_path / "a"))
    assert [tuple(r) for r in got.collect()] == [(n, 2) for n in names]

    def lines(name, rows):
        return spark.createDataFrame([(name, i, r) for i, r in enumerate(rows, 1)], "file_name string, line_no int, line string")

    cells = lines("m", ["header", *MEASUREMENT_ROWS])
    sheet = lines("e", ["header", "S1,d,1,0,m,k,I,Ann\tLee;Bo"])
    got = count_job_on_lines(cells, sheet, output=str(tmp_path / "b"))
    assert [tuple(r) for r in got.collect()] == [("Ann\tLee", 2), ("Bo", 2)]
