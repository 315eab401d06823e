"""The lowest rows of each group, up to a rank, without sorting the group.

A histogram over narrow bins of the values tells, for each group, in which bin
the last wanted row lies and how many rows lie below that bin. Rows in lower
bins are kept as they are, and only those of the one bin at the cut are ranked.
The bins follow the values' magnitude, about one percent wide, so they fit data
of any scale and their number does not grow with the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cytospark.functions.bins import magnitude_bin
from cytospark.operators.ranking import group_row_number, null_safe_join
from cytospark.session import stored


def lowest_rows(frame: DataFrame, by: list[str], value: str, tie: str, most: Column) -> DataFrame:
    """The first ``most`` rows of each group, by ``value`` and then ``tie``.

    ``most`` is an expression that is equal on all rows of a group. The result
    equals a filter on ``row_number()``; rows that agree in ``value`` and
    ``tie`` are interchangeable. Values must not be null. The rows are stored
    once, since they are read three times.
    """
    binned = stored(frame, "selection-rows").withColumn("_bin", magnitude_bin(F.col(value)))
    histogram = binned.groupBy(*by, "_bin").agg(F.count(F.lit(1)).alias("_n"), F.max(most).cast("bigint").alias("_most"))
    lower = Window.partitionBy(*by).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    below = histogram.withColumn("_below", F.coalesce(F.sum("_n").over(lower), F.lit(0)))
    # One row per group: its last bin that holds wanted rows. Stored, so that Spark plans the joins by the table's true size.
    last = below.filter(F.col("_below") < F.col("_most")).groupBy(*by).agg(
        F.max(F.struct("_bin", (F.col("_most") - F.col("_below")).alias("_left"), (F.col("_most") - F.col("_below") < F.col("_n")).alias("_cut"))).alias("_last")
    )
    cuts = stored(last.select(*by, F.col("_last._bin").alias("_last_bin"), "_last._left", "_last._cut"), "selection-cuts")
    placed = null_safe_join(binned, cuts, by)
    whole = placed.filter((F.col("_bin") < F.col("_last_bin")) | ((F.col("_bin") == F.col("_last_bin")) & ~F.col("_cut")))
    at_cut = placed.filter((F.col("_bin") == F.col("_last_bin")) & F.col("_cut")).select(*frame.columns, "_left")
    ranked = group_row_number(at_cut, by, [F.col(value).asc(), F.col(tie).asc()], name="_rank")
    return whole.select(*frame.columns).unionByName(ranked.filter(F.col("_rank") <= F.col("_left")).select(*frame.columns))
