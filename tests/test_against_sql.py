"""Every job that has expected-result SQL gives the same rows as that SQL (DuckDB)
over the sf0.01 tables."""

import pytest

from cytospark.plans import acquisition, clustering, comparison, counting, events, files, labels, metadata, normalization, outliers, quality
from tests.compare import assert_same_rows

CASES = {
    "measurements_per_researcher": (counting.measurements_per_researcher, counting.RESEARCHER_COUNTS_SQL),
    "preview_counts": (counting.preview_counts, counting.PREVIEW_COUNTS_SQL),
    "write_counts_tsv": (counting.write_counts_tsv, counting.COUNTS_TSV_LINES_SQL),
    "explode_researchers": (counting.explode_researchers, counting.RESEARCHER_TOKENS_SQL),
    "researcher_sample_counts": (counting.researcher_sample_counts, counting.RESEARCHER_SAMPLE_COUNTS_SQL),
    "researcher_counts_by_instrument": (counting.researcher_counts_by_instrument, counting.RESEARCHER_COUNTS_BY_INSTRUMENT_SQL),
    "researcher_counts_by_month": (counting.researcher_counts_by_month, counting.RESEARCHER_COUNTS_BY_MONTH_SQL),
    "top_samples_per_researcher": (counting.top_samples_per_researcher, counting.TOP_SAMPLES_PER_RESEARCHER_SQL),
    "gate_valid": (quality.gate_valid, quality.GATE_VALID_SQL),
    "valid_counts_per_sample": (quality.valid_counts_per_sample, quality.VALID_COUNTS_PER_SAMPLE_SQL),
    "gate_report_per_file": (quality.gate_report_per_file, quality.GATE_REPORT_PER_FILE_SQL),
    "orphan_samples": (quality.orphan_samples, quality.ORPHAN_SAMPLES_SQL),
    "experiments_without_measurements": (quality.experiments_without_measurements, quality.EXPERIMENTS_WITHOUT_MEASUREMENTS_SQL),
    "dedupe_measurements": (quality.dedupe_measurements, quality.DEDUPED_MEASUREMENTS_SQL),
    "duplicate_experiment_rows": (quality.duplicate_experiment_rows, quality.DUPLICATE_EXPERIMENT_ROWS_SQL),
    "late_files_report": (quality.late_files_report, quality.LATE_FILES_SQL),
    "gate_fraction_by_day": (quality.gate_fraction_by_day, quality.GATE_FRACTION_BY_DAY_SQL),
    "scatter_density_grid": (quality.scatter_density_grid, quality.SCATTER_DENSITY_GRID_SQL),
    "sample_marker_stats": (quality.sample_marker_stats, quality.SAMPLE_MARKER_STATS_SQL),
    "median_marker_per_sample": (quality.median_marker_per_sample, quality.MEDIAN_MARKER_PER_SAMPLE_SQL),
    "marker_histogram": (quality.marker_histogram, quality.MARKER_HISTOGRAM_SQL),
    "mask_features": (clustering.mask_features, clustering.MASK_FEATURES_SQL),
    "initial_centers": (clustering.initial_centers, clustering.INITIAL_CENTERS_SQL),
    "kmeans_clusters": (clustering.kmeans_clusters, clustering.KMEANS_CLUSTERS_SQL),
    "kmeans_all_markers": (clustering.kmeans_all_markers, clustering.KMEANS_ALL_MARKERS_SQL),
    "lloyd_iterate": (clustering.lloyd_iterate, clustering.LLOYD_ITERATE_SQL),
    "assign_nearest": (clustering.assign_nearest, clustering.ASSIGN_NEAREST_SQL),
    "center_distances": (clustering.center_distances, clustering.CENTER_DISTANCES_SQL),
    "cluster_sums": (clustering.cluster_sums, clustering.CLUSTER_SUMS_SQL),
    "lloyd_step": (clustering.lloyd_step, clustering.LLOYD_STEP_SQL),
    "compare_models": (clustering.compare_models, clustering.COMPARE_MODELS_SQL),
    "score_points": (outliers.score_points, outliers.SCORE_POINTS_SQL),
    "rank_by_distance": (outliers.rank_by_distance, outliers.RANK_BY_DISTANCE_SQL),
    "trim_outliers": (outliers.trim_outliers, outliers.TRIM_OUTLIERS_SQL),
    "outlier_counts_per_sample": (outliers.outlier_counts_per_sample, outliers.OUTLIER_COUNTS_PER_SAMPLE_SQL),
    "recluster_without_outliers": (outliers.recluster_without_outliers, outliers.RECLUSTER_WITHOUT_OUTLIERS_SQL),
    "cluster_sse": (outliers.cluster_sse, outliers.CLUSTER_SSE_SQL),
    "cluster_abundance_per_sample": (outliers.cluster_abundance_per_sample, outliers.CLUSTER_ABUNDANCE_PER_SAMPLE_SQL),
    "cluster_abundance_by_kind": (outliers.cluster_abundance_by_kind, outliers.CLUSTER_ABUNDANCE_BY_KIND_SQL),
    "cluster_abundance_by_day": (outliers.cluster_abundance_by_day, outliers.CLUSTER_ABUNDANCE_BY_DAY_SQL),
    "cluster_marker_medians": (outliers.cluster_marker_medians, outliers.CLUSTER_MARKER_MEDIANS_SQL),
    "predict_clusters_new_files": (outliers.predict_clusters_new_files, outliers.PREDICTED_CLUSTERS_SQL),
    "maintain_cluster_labels": (labels.maintain_cluster_labels, labels.CLUSTER_LABELS_SQL),
    "normalize_to_control": (normalization.normalize_to_control, normalization.NORMALIZED_SQL),
    "clean_sample_metadata": (metadata.clean_sample_metadata, metadata.SAMPLE_METADATA_SQL),
    "differential_abundance": (comparison.differential_abundance, comparison.DIFFERENTIAL_ABUNDANCE_SQL),
    "build_event_table": (events.build_event_table, events.EVENT_TABLE_SQL),
    "remove_unstable_acquisition": (acquisition.remove_unstable_acquisition, acquisition.STABLE_EVENTS_SQL),
    "scan_cluster_model": (files.scan_cluster_model, files.SCAN_CLUSTER_MODEL_SQL),
}

ORDERED = {"measurements_per_researcher"}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_sql(name, spark, sf001, duck_sf001):
    job, sql = CASES[name]
    result = job(spark, sf001)
    expected = duck_sf001.execute(sql).fetchall()
    actual = result.collect()
    assert [f.name for f in result.schema.fields] == [d[0] for d in duck_sf001.execute(sql).description]
    assert_same_rows(actual, expected, ordered=name in ORDERED)
