"""The jobs most sensitive to nulls, repeated rows and repeated keys give the
same rows as their expected-result SQL over the odd tables."""

import os

import pytest

from tests.compare import assert_same_rows
from tests.conftest import data_root, duck
from tests.test_against_sql import CASES

SENSITIVE = [
    "measurements_per_researcher",
    "explode_researchers",
    "researcher_sample_counts",
    "researcher_counts_by_month",
    "top_samples_per_researcher",
    "gate_valid",
    "valid_counts_per_sample",
    "gate_report_per_file",
    "orphan_samples",
    "dedupe_measurements",
    "duplicate_experiment_rows",
    "late_files_report",
    "sample_marker_stats",
    "median_marker_per_sample",
    "kmeans_clusters",
    "trim_outliers",
    "cluster_abundance_by_kind",
    "scan_cluster_model",
    "maintain_cluster_labels",
    "normalize_to_control",
    "clean_sample_metadata",
    "differential_abundance",
    "build_event_table",
    "remove_unstable_acquisition",
]


@pytest.fixture(scope="module")
def odd():
    folder = os.path.join(data_root(), "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables next to the scale folders")
    return folder


@pytest.mark.parametrize("name", SENSITIVE)
def test_odd_tables_match_expected_sql(name, spark, odd):
    job, sql = CASES[name]
    con = duck(odd)
    assert_same_rows(job(spark, odd).collect(), con.execute(sql).fetchall(), ordered=name == "measurements_per_researcher")
