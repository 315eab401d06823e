"""The command-line runner lists the folder jobs and runs one."""

import os

import pyarrow.parquet as pq

from cytospark.cli import jobs, main


def test_cli_lists_the_three_jobs():
    names = jobs()
    assert {"measurements_per_researcher", "kmeans_clusters", "recluster_without_outliers"} <= set(names)


def test_cli_runs_a_job_to_parquet(spark, tiny, tmp_path):
    out = str(tmp_path / "counts")
    assert main(["run", "measurements_per_researcher", tiny, "--output", out]) == 0
    table = pq.read_table(out)
    assert table.column_names == ["researcher", "n_measurements"] and table.num_rows > 0
    assert os.path.isdir(out)
