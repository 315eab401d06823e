"""Column expressions shared by the operators. All are built-in Spark SQL
functions, so they stay inside whole-stage code generation."""

from cytospark.functions.gate import valid_scatter
from cytospark.functions.names import researcher_names
from cytospark.functions.distance import MAX_DISTANCE, center_distance, with_nearest

__all__ = ["MAX_DISTANCE", "center_distance", "researcher_names", "valid_scatter", "with_nearest"]
