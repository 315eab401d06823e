"""Tab-separated text output, written as one ordered file.

Results written here are small (one line per researcher or per cluster), so
the ordered rows are coalesced into a single part file. The writer replaces
any earlier output at the same path. Values are written as they are: no
header, quoting or escaping, and doubles in Java's shortest form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cytospark.functions.text import shortest_double_text


def counts_lines(counts: DataFrame, name: str = "researcher", count: str = "n_measurements") -> DataFrame:
    """``name<TAB>count`` text per row, in the frame's order."""
    return counts.select(F.concat(F.col(name), F.lit("\t"), F.col(count).cast("string")).alias("value"))


def model_lines(model: DataFrame) -> DataFrame:
    """``cluster_id<TAB>size<TAB>v1...<TAB>vd`` text per cluster, by id.

    A model has one row per cluster; the rows are
    formatted on the driver (doubles in shortest round-trip form) and written
    from a single partition in id order."""
    rows = model.select("cluster_id", "size", "center").collect()
    text = [
        "\t".join([str(r.cluster_id), str(r.size), *[shortest_double_text(v) for v in r.center]])
        for r in sorted(rows, key=lambda r: r.cluster_id)
    ]
    spark = model.sparkSession
    return spark.createDataFrame([(t,) for t in text], "value string").coalesce(1)


def write_ordered_text(lines: DataFrame, path: str) -> None:
    """Write a ``value`` column as one newline-terminated text file, keeping
    the frame's order and overwriting ``path``."""
    lines.select("value").coalesce(1).write.mode("overwrite").text(path)


def write_counts_tsv(counts: DataFrame, path: str) -> None:
    """Write researcher counts as ``researcher<TAB>count`` lines, count
    descending, then name ascending by UTF-8 bytes.

    The result is one file, so one task writes it, after all tasks have
    counted; the rows are sorted inside
    that single partition, which spares the sampling pass of a global sort."""
    single = counts.repartition(1).sortWithinPartitions(F.col("n_measurements").desc(), F.col("researcher").asc())
    write_ordered_text(counts_lines(single), path)


def write_model_tsv(model: DataFrame, path: str) -> None:
    """Write a model (cluster_id, size, center) as one text file ordered by id."""
    write_ordered_text(model_lines(model), path)


def read_written_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of an ordered single-file output, numbered from 1 in file order."""
    from cytospark.sources.lines import read_text_lines

    lines = read_text_lines(spark, path, glob="part-*", recursive=False)
    return lines.select("line_no", "line")


def preview(frame: DataFrame, order: list[Column], rows: int = 100) -> DataFrame:
    """The first ``rows`` rows in a total order, numbered from 1 as ``position``.

    The limit is applied after a global sort, so Spark plans a top-k
    (``TakeOrderedAndProject``) and only ``rows`` rows leave each task.
    """
    top = frame.orderBy(*order).limit(rows)
    w = Window.orderBy(*order)
    return top.withColumn("position", F.row_number().over(w).cast("int"))
