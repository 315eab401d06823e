"""Raw text files: line numbers across splits, the two measurement readers,
saved models, and exactly-once ingest across reruns."""

import os

import pytest

from cytospark.plans.files import cluster_job_on_files, count_job_on_files
from cytospark.sources import csv
from cytospark.sources.lines import read_text_lines
from cytospark.sources.models import collect_model, read_model_text
from cytospark.sources.sinks import write_model_tsv
from cytospark.streaming.ingest import ingest_measurement_folder, read_ingested
from tests.fixtures import EXPERIMENT_HEADER, EXPERIMENT_ROWS, MEASUREMENT_HEADER, MEASUREMENT_ROWS


def _write(path, name, lines, end="\n"):
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, name), "w", encoding="utf-8", newline="") as fh:
        fh.write("".join(line + end for line in lines))


def test_line_numbers_survive_splitting_a_file(spark, tmp_path):
    lines = [f"line {i} " + "x" * (i % 17) for i in range(5000)]
    _write(str(tmp_path), "big.txt", lines)
    _write(str(tmp_path), "small.txt", ["a", "", "b\r"])
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_text_lines(spark, str(tmp_path))
        rows = {(os.path.basename(r.file_name), r.line_no): r.line for r in got.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len(rows) == 5003
    assert all(rows[("big.txt", i + 1)] == lines[i] for i in range(5000))
    assert rows[("small.txt", 2)] == "" and rows[("small.txt", 3)] == "b\r"


def test_count_reader_skips_first_line_and_cluster_reader_drops_headers(spark, tmp_path):
    # two files, the second without a header: the count reader loses its first row
    m1, m2 = MEASUREMENT_ROWS[:4], MEASUREMENT_ROWS[4:]
    _write(str(tmp_path / "m"), "a.csv", [MEASUREMENT_HEADER] + m1 + [MEASUREMENT_HEADER])
    _write(str(tmp_path / "m"), "b.csv", m2, end="\r\n")
    _write(str(tmp_path / "e"), "e.csv", [EXPERIMENT_HEADER] + EXPERIMENT_ROWS)
    lines = read_text_lines(spark, str(tmp_path / "m"))
    good, bad = csv.scan_measurement_csv(lines)
    # a.csv: four rows, and its repeated header is a bad line; b.csv loses its first row
    assert good.count() == 4 + 3
    assert bad.count() == 1
    points, pbad = csv.parse_measurement_points(lines, ["cd117", "sca1", "b220"])
    assert points.count() == 8 and pbad.count() == 0
    counts = count_job_on_files(spark, str(tmp_path / "m"), str(tmp_path / "e"), output=str(tmp_path / "out"))
    # S2's valid row is the first line of b.csv and is skipped, so only S1's rows count
    assert [tuple(r) for r in counts.collect()] == [("Bo", 2), ("Zed", 2)]
    model = cluster_job_on_files(spark, str(tmp_path / "m"), k=2, iterations=2, output=str(tmp_path / "model"))
    assert sum(r.size for r in model.collect()) == 4  # four lines pass the gate


def test_padded_and_bad_values(spark, tmp_path):
    rows = [
        "S1, 10 ,20,0,0,1,2,0,0,0,3,0,0,0,0,0,0",
        "S1,10.0,20,0,0,1,2,0,0,0,3,0,0,0,0,0,0",
        "S1,10,20,0,0,n/a,2,0,0,0,3,0,0,0,0,0,0",
        "S1,10,20,0,0,NaN,2,0,0,0,3,0,0,0,0,0,x",
        "S1,10,20,0,0,1,2",
    ]
    _write(str(tmp_path), "m.csv", rows)
    lines = read_text_lines(spark, str(tmp_path))
    good, bad = csv.parse_measurement_points(lines, ["cd117", "sca1", "b220"])
    assert sorted(r.line_no for r in good.collect()) == [1, 4]
    typed, tbad = csv.parse_measurement_rows(lines)
    # the typed reader needs every field to parse: only the padded line passes
    assert sorted(r.line_no for r in typed.collect()) == [1]
    assert tbad.count() == 4


def test_model_text_round_trip(spark, tmp_path):
    frame = spark.createDataFrame(
        [(0, 5, [1.25e7, 4.2e-4, 3.0]), (-1, 2, [float("nan"), -0.25, 1e-3])], "cluster_id int, size bigint, center array<double>"
    )
    write_model_tsv(frame, str(tmp_path / "model"))
    text = next(p for p in (tmp_path / "model").iterdir() if p.name.startswith("part-")).read_text()
    assert text == "-1\t2\tNaN\t-0.25\t0.001\n0\t5\t1.25E7\t4.2E-4\t3.0\n"
    back = collect_model(read_model_text(spark, str(tmp_path / "model")))
    assert back.sizes == {-1: 2, 0: 5} and back.centers[0] == [1.25e7, 4.2e-4, 3.0]


def test_bad_model_line_fails(spark):
    from cytospark.sources.models import parse_model_lines

    df = spark.createDataFrame([("0\t5\t1.0\tabc",)], "line string")
    with pytest.raises(Exception):
        parse_model_lines(df).collect()


def test_ingest_loads_each_file_once(spark, tmp_path):
    src, base = str(tmp_path / "in"), str(tmp_path / "state")
    _write(src, "a.csv", [MEASUREMENT_HEADER] + MEASUREMENT_ROWS[:3] + ["S1,1,2"])
    ingest_measurement_folder(spark, src, f"{base}/t", f"{base}/q", f"{base}/c")
    ingest_measurement_folder(spark, src, f"{base}/t", f"{base}/q", f"{base}/c")  # rerun: nothing new
    assert read_ingested(spark, f"{base}/t").count() == 3
    _write(src, "b.csv", MEASUREMENT_ROWS[3:])
    ingest_measurement_folder(spark, src, f"{base}/t", f"{base}/q", f"{base}/c")
    rows = read_ingested(spark, f"{base}/t")
    assert rows.count() == 8
    assert rows.select("file_name", "line_no").distinct().count() == 8
    assert read_ingested(spark, f"{base}/q").count() == 1


def test_shortest_double_text_matches_java_forms():
    from cytospark.functions.text import shortest_double_text as t

    assert [t(v) for v in (12.5, 3.0, -0.25, 1.25e7, 4.2e-4, 0.001, 1e7, 9999999.0, float("nan"))] == [
        "12.5", "3.0", "-0.25", "1.25E7", "4.2E-4", "0.001", "1.0E7", "9999999.0", "NaN"
    ]
    assert t(1e23) == "1.0E23" and t(7.01725439066207e18) == "7.01725439066207E18"
    assert t(1.7976931348623157e308) == "1.7976931348623157E308" and t(-1e-5) == "-1.0E-5"


def test_ingest_failure_mid_batch_is_repaired_by_the_restart(spark, tmp_path, monkeypatch):
    from cytospark.streaming import ingest as ingest_module

    src, base = str(tmp_path / "in"), str(tmp_path / "state")
    _write(src, "a.csv", [MEASUREMENT_HEADER] + MEASUREMENT_ROWS + ["S1,1,2"])
    real = ingest_module.write_batch
    calls = {"n": 0}

    def failing(frame, path, batch_id):
        real(frame, path, batch_id)
        calls["n"] += 1
        if calls["n"] == 1:  # the good rows are written, then the job stops
            raise RuntimeError("stopped for the test")

    monkeypatch.setattr(ingest_module, "write_batch", failing)
    with pytest.raises(Exception):
        ingest_measurement_folder(spark, src, f"{base}/t", f"{base}/q", f"{base}/c")
    monkeypatch.setattr(ingest_module, "write_batch", real)
    ingest_measurement_folder(spark, src, f"{base}/t", f"{base}/q", f"{base}/c")
    rows = read_ingested(spark, f"{base}/t")
    assert rows.count() == 8 and rows.select("line_no").distinct().count() == 8
    assert read_ingested(spark, f"{base}/q").count() == 1
