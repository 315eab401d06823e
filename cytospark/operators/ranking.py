"""Exact row numbers within groups, without one task per group.

``Window.partitionBy(g).orderBy(o)`` sends every row of a group to one task.
When one group holds a third of the data (a big cluster, a pooled control
sample), that task does a third of the work. Here the rows are instead
range-partitioned on (group, order) keys, so a large group is split over many
tasks by its order keys. Each task numbers its rows in sorted order; a small
aggregate counts, per task and group, the rows of the group in earlier tasks,
and that offset is added back. The result equals ``row_number()`` over the
window for every row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cytospark.functions.bins import magnitude_bin
from cytospark.session import stored

#: Bins per doubling of the values when looking for a median. They are wide, so that far fewer bins than values are counted.
MEDIAN_BINS = 8


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Join on ``keys`` with null equal to null; the right side's key columns
    are renamed first so that frames derived from one another do not clash."""
    renamed = right.select(*[F.col(c).alias(f"_rk_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_rk_{k}"))
        cond = c if cond is None else cond & c
    return left.join(renamed, cond).drop(*[f"_rk_{k}" for k in keys])


def _numbered_pieces(frame: DataFrame, by: list[str], order: list[Column], partitions: int | None, size: str | None = None):
    """Rows range-partitioned and sorted on (by, order), tagged with their
    task and a position that increases in sorted order, and the per-(task,
    group) pieces: row count, first position, rows of the group in earlier
    tasks, and the rows of the whole group if ``size`` names a column for
    them. The tagged rows are stored in the shared folder and both results
    read them from there: sorting anew could draw other range bounds, and the
    pieces would no longer fit the rows."""
    spark = frame.sparkSession
    n = partitions or max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism
    )
    keys = [F.col(b) for b in by] + list(order)
    ranged = frame.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    tagged = stored(
        ranged.withColumn("_task", F.spark_partition_id()).withColumn("_pos", F.monotonically_increasing_id()), "ranking"
    )
    pieces = tagged.groupBy("_task", *by).agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    earlier = Window.partitionBy(*by).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    if size:
        pieces = pieces.withColumn(size, F.sum("_n").over(Window.partitionBy(*by)))
    return tagged, stored(pieces, "ranking-pieces")


def group_row_number(
    frame: DataFrame,
    by: list[str],
    order: list[Column],
    name: str = "rank",
    partitions: int | None = None,
    size: str | None = None,
) -> DataFrame:
    """Add ``name``: the 1-based row number within each ``by`` group in
    ``order`` (ascending columns; ties beyond ``order`` are rows that are
    interchangeable), and ``size``, if given: the group's number of rows.
    The rows are shuffled and stored once. The pieces table
    has about one row per task and group: it is broadcast while it is small, and
    beyond that joined by (task, group), so a large group stays spread over many tasks.
    """
    tagged, pieces = _numbered_pieces(frame, by, order, partitions, size)
    joined = null_safe_join(tagged, pieces.drop("_n"), ["_task", *by])
    ranked = joined.withColumn(name, (F.col("_before") + F.col("_pos") - F.col("_first") + 1).cast("bigint"))
    return ranked.drop("_task", "_pos", "_first", "_before")


def window_row_number(frame: DataFrame, by: list[str], order: list[Column], name: str = "rank") -> DataFrame:
    """The same numbering with a plain window; what tests compare against."""
    w = Window.partitionBy(*by).orderBy(*order)
    return frame.withColumn(name, F.row_number().over(w).cast("bigint"))


def _middle_bins(binned: DataFrame, by: list[str], value: str) -> DataFrame:
    """The one or two bins that hold a group's middle rows: with the positions
    ``_lower`` and ``_upper`` of these rows in the bin, the number ``n`` of the
    group's rows, and the bin's least and greatest value."""
    counts = binned.groupBy(*by, "_bin").agg(
        F.count(F.lit(1)).alias("_rows"), F.min(value).alias("_least"), F.max(value).alias("_greatest")
    )
    group = Window.partitionBy(*by)
    below = F.sum("_rows").over(group.orderBy("_bin")) - F.col("_rows")
    placed = counts.withColumn("_below", below).withColumn("n", F.sum("_rows").over(group))
    middles = placed.withColumns({"_lower": F.expr("(n + 1) div 2 - _below"), "_upper": F.expr("n div 2 + 1 - _below")})
    return middles.filter("_upper >= 1 AND _lower <= _rows").drop("_rows", "_below")


def exact_median(frame: DataFrame, by: list[str], value: str, partitions: int | None = None, bins: int = MEDIAN_BINS) -> DataFrame:
    """Exact median of ``value`` per group: the middle value, or the mean of
    the two middle values when the count is even. Null values are ignored.

    Values are first counted in bins, which tells in which bins a group's
    middle rows lie. Only the rows of these bins are stored and numbered, spread
    over many tasks (see ``group_row_number``). A bin whose values are all equal
    is not numbered, so a value that fills half a group costs no more than others.
    ``bins`` is the number of bins per doubling of the values: with more of them
    fewer rows are numbered, but more bins are counted for each group.
    """
    keys = [*by, "_bin"]
    binned = frame.filter(F.col(value).isNotNull()).select(*by, value, magnitude_bin(F.col(value), bins).alias("_bin"))
    middle_bins = stored(_middle_bins(binned, by, value), "median-bins")
    mixed = middle_bins.filter("_least < _greatest").select(*keys, "n", "_lower", "_upper")
    near = stored(null_safe_join(binned, mixed, keys), "median-rows")
    numbered = group_row_number(near, keys, [F.col(value).asc()], "_rank", partitions)
    middle = numbered.filter("_rank BETWEEN _lower AND _upper").select(*by, value, "n")
    equal = middle_bins.filter("_least = _greatest").select(*by, F.col("_least").alias(value), "n")
    return middle.unionByName(equal).groupBy(*by).agg(F.first("n").cast("bigint").alias("n"), F.avg(value).alias("median"))
