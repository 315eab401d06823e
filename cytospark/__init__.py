"""Spark-native analysis of flow-cytometry measurements.

The package counts valid measurements per researcher, clusters measurement
points with seeded k-means over any marker channels, trims each cluster's
farthest points against a saved model and clusters the survivors again.
Every job is a composition of DataFrame operators, so Catalyst plans it and
the work is spread over the cluster.

Layout:

- ``functions``: column expressions (scatter gate, researcher-list splitting,
  distances to literal centres, text formatting).
- ``sources``: table loading, raw text lines with line numbers, CSV parsing,
  saved models, text sinks.
- ``operators``: DataFrame-to-DataFrame steps (gate, attribution, clustering,
  ranking, statistics, data-quality reports).
- ``plans``: end-to-end jobs over a folder of tables.
- ``streaming``: Structured Streaming versions of the counting, monitoring,
  deduplication, scoring and ingest jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
