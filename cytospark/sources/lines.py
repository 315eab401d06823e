"""Raw text files as (file_name, line_no, line) rows.

Files are read with Spark's splittable text source, so a large file is
spread over many tasks. Line numbers are recovered without gathering a file
into one task: every split of a file is read in order inside one partition,
so a row's position within its split follows from
``monotonically_increasing_id``; the lines of earlier splits of the same
file are counted in a small aggregate and added as an offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cytospark.session import stored


def text_source(spark: SparkSession, path: str, glob: str | None = None, recursive: bool = True) -> DataFrame:
    """Spark's text source split on ``\\n`` only, with the file path and the
    start of the split each line came from."""
    reader = spark.read.option("lineSep", "\n").option("recursiveFileLookup", str(recursive).lower())
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return with_source_columns(reader.text(path))


def with_source_columns(raw: DataFrame) -> DataFrame:
    """(file_name, _block, line) from a text source's rows and hidden metadata."""
    return raw.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("value").alias("line"),
    )


def read_text_lines(
    spark: SparkSession,
    path: str,
    glob: str | None = None,
    recursive: bool = True,
) -> DataFrame:
    """Every line of every file under ``path`` with its 1-based number.

    Lines are split on ``\\n`` only; a carriage return stays part of the line
    so that callers can strip exactly one. A trailing newline at the end of a
    file does not make an extra empty line.
    """
    return number_lines(text_source(spark, path, glob, recursive))


def number_lines(raw: DataFrame) -> DataFrame:
    """Add line numbers to (file_name, _block, line) rows.

    ``raw`` must come straight from the text source (or a streaming
    micro-batch of it), with no shuffle in between, so that rows are still in
    file order within each partition. The splits are counted at once and their
    table is stored: Spark then knows how small it is and joins it without
    shuffling the lines.
    """
    tagged = raw.withColumn("_pos", F.monotonically_increasing_id())
    splits = tagged.groupBy("file_name", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")
    )
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    offsets = stored(splits.select("file_name", "_block", "_first", "_before"), "line-offsets")
    return tagged.join(offsets, ["file_name", "_block"]).select(
        "file_name",
        (F.col("_before") + F.col("_pos") - F.col("_first") + 1).cast("int").alias("line_no"),
        "line",
    )


def strip_carriage_return(line: str | Column = "line") -> Column:
    """The line without one trailing carriage return."""
    col = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(col, r"\r\z", "")


def split_fields(line: Column) -> Column:
    """Comma-separated fields, keeping empty ones (no quoting applies)."""
    return F.split(line, ",", -1)
