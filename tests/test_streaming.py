"""Streaming jobs over several micro-batches, stopped and restarted, give
the batch results."""

import datetime as dt
import os

from pyspark.sql import functions as F

from cytospark.operators.attribution import count_by_researcher
from cytospark.operators.quality import dedupe_measurements
from cytospark.streaming import monitoring as mon
from cytospark.streaming.common import folder_stream
from tests.fixtures import experiment_frame, measurement_frame


def _arrivals(spark, tmp_path, measurements, pieces=4):
    """Split measurement rows over several Parquet files of one folder."""
    src = str(tmp_path / "incoming")
    rows = measurements.collect()
    size = max(1, len(rows) // pieces)
    for i in range(0, len(rows), size):
        spark.createDataFrame(rows[i : i + size], measurements.schema).coalesce(1).write.mode("append").parquet(src)
    return src


def _more_rows(spark):
    m = measurement_frame(spark)
    return m.unionByName(m.filter(F.col("sample") == "S1")).unionByName(m)  # repeats included


def test_researcher_counts_stream_equals_batch(spark, tmp_path):
    m, e = _more_rows(spark), experiment_frame(spark)
    src = _arrivals(spark, tmp_path, m)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    files = sorted(os.listdir(src))
    assert len([f for f in files if f.endswith(".parquet")]) >= 3
    mon.start_researcher_counts(folder_stream(spark, src, m.schema, max_files=1), e, out, ckpt)
    mon.start_researcher_counts(folder_stream(spark, src, m.schema, max_files=1), e, out, ckpt)  # restart: no new files
    got = sorted(map(tuple, mon.read_researcher_counts(spark, out).collect()))
    assert got == sorted(map(tuple, count_by_researcher(m, e).collect()))


def test_dedupe_and_file_monitor_streams(spark, tmp_path):
    m = _more_rows(spark)
    src = _arrivals(spark, tmp_path, m)
    mon.start_dedupe_events(folder_stream(spark, src, m.schema, max_files=1), str(tmp_path / "d"), str(tmp_path / "dc"))
    deduped = spark.read.parquet(str(tmp_path / "d")).drop("batch_id")
    assert deduped.count() == dedupe_measurements(m).count() == 8
    mon.start_invalid_rate_per_file(folder_stream(spark, src, m.schema, max_files=1), str(tmp_path / "f"), str(tmp_path / "fc"))
    rates = {r.source_file: (r.n_rows, r.n_valid) for r in mon.read_invalid_rate_per_file(spark, str(tmp_path / "f")).collect()}
    expected = {
        r.source_file: (r.n, r.v)
        for r in m.groupBy("source_file").agg(F.count("*").alias("n"), F.count(F.when(F.col("fsc_a").between(0, 150000) & F.col("ssc_a").between(0, 150000), 1)).alias("v")).collect()
    }
    assert rates == expected


def test_hourly_windows_drop_only_late_rows(spark, tmp_path):
    t0 = dt.datetime(2026, 3, 1, 10, 0)
    base = measurement_frame(spark).filter(F.col("sample") == "S9").first().asDict()
    early = [dict(base, event_id=i, acquired_at=t0 + dt.timedelta(minutes=10 * i)) for i in range(3)]
    later = [dict(base, event_id=10, acquired_at=t0 + dt.timedelta(days=3))]
    late = [dict(base, event_id=11, acquired_at=t0 + dt.timedelta(minutes=5))]  # 3 days behind: may be dropped
    schema = measurement_frame(spark).schema
    src = str(tmp_path / "in")
    for chunk in (early, later, late):
        spark.createDataFrame([tuple(r[c] for c in schema.names) for r in chunk], schema).coalesce(1).write.mode("append").parquet(src)
    mon.start_events_per_sample_hour(folder_stream(spark, src, schema, max_files=1), str(tmp_path / "o"), str(tmp_path / "c"))
    got = {(r.window_start.hour if r.window_start.day == 1 else 99): r.n for r in mon.read_events_per_sample_hour(spark, str(tmp_path / "o")).collect()}
    assert got[99] == 1 and got[10] in (3, 4)


def test_researcher_counts_replay_after_failure_counts_once(spark, tmp_path, monkeypatch):
    m, e = _more_rows(spark), experiment_frame(spark)
    src = _arrivals(spark, tmp_path, m)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    real = mon.write_batch
    calls = {"n": 0}

    def failing(frame, path, batch_id):
        real(frame, path, batch_id)
        calls["n"] += 1
        if calls["n"] == 2:  # the second micro-batch is written, then the job stops
            raise RuntimeError("stopped for the test")

    monkeypatch.setattr(mon, "write_batch", failing)
    try:
        mon.start_researcher_counts(folder_stream(spark, src, m.schema, max_files=1), e, out, ckpt)
    except Exception:
        pass
    monkeypatch.setattr(mon, "write_batch", real)
    mon.start_researcher_counts(folder_stream(spark, src, m.schema, max_files=1), e, out, ckpt)
    got = sorted(map(tuple, mon.read_researcher_counts(spark, out).collect()))
    assert got == sorted(map(tuple, count_by_researcher(m, e).collect()))
