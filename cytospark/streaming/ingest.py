"""Loading folders of raw CSV files into typed tables, exactly once.

Structured Streaming's file source records every file it has handed to a
micro-batch in the checkpoint, so a rerun or a restart after a stop skips
files already loaded and picks up the ones that arrived since. With
``once=True`` the job runs as a batch job (available-now trigger): it loads
what is there and stops.

Lines are read with the splittable text source; line numbers are recovered
inside each micro-batch (see ``cytospark.sources.lines``). Good rows go to
``<table>/batch_id=<n>``, bad lines to ``<quarantine>/batch_id=<n>``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cytospark.sources import csv
from cytospark.sources.lines import number_lines, with_source_columns
from cytospark.streaming.common import read_batches, run, write_batch


def text_file_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """New text files under ``folder`` (one level of subfolders included) as
    (file_name, _block, line) rows."""
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    raw = reader.load(folder)
    return with_source_columns(raw)


def start_ingest(stream: DataFrame, parser, table: str, quarantine: str, checkpoint: str, once: bool = True):
    """Parse each micro-batch's files with ``parser`` (lines -> (good, bad))."""

    def each(batch: DataFrame, batch_id: int) -> None:
        lines = number_lines(batch).persist()
        good, bad = parser(lines)
        write_batch(good, table, batch_id)
        write_batch(bad, quarantine, batch_id)
        lines.unpersist()

    return run(stream.writeStream.foreachBatch(each), checkpoint, once)


def ingest_measurement_folder(
    spark: SparkSession, folder: str, table: str, quarantine: str, checkpoint: str, once: bool = True, max_files: int | None = None
):
    """Typed measurement rows (17 fields, padded numbers accepted, empty
    fields null) from new CSV files in ``folder``."""
    return start_ingest(text_file_stream(spark, folder, max_files), csv.parse_measurement_rows, table, quarantine, checkpoint, once)


def ingest_experiment_folder(
    spark: SparkSession, folder: str, table: str, quarantine: str, checkpoint: str, once: bool = True, max_files: int | None = None
):
    """Typed experiment rows (8 fields, text unchanged, empty fields null)
    from new CSV files in ``folder``."""
    return start_ingest(text_file_stream(spark, folder, max_files), csv.parse_experiment_rows, table, quarantine, checkpoint, once)


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    """The loaded rows, without the micro-batch column."""
    return read_batches(spark, table).drop("batch_id")
