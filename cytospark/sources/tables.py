"""Loading the project's Parquet tables from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet`` as a DataFrame; columns and filters that a
    query uses are pushed into the Parquet scan by Catalyst."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def measurements(spark: SparkSession, folder: str) -> DataFrame:
    """The measurements table of ``folder``."""
    return read_table(spark, folder, "measurements")


def experiments(spark: SparkSession, folder: str) -> DataFrame:
    """The experiments table of ``folder``."""
    return read_table(spark, folder, "experiments")


def measurement_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw measurement CSV files of ``folder`` as numbered lines."""
    return read_table(spark, folder, "measurement_lines")


def experiment_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw experiment CSV files of ``folder`` as numbered lines."""
    return read_table(spark, folder, "experiment_lines")


def cluster_models(spark: SparkSession, folder: str) -> DataFrame:
    """Saved k-means models of ``folder`` as numbered text lines."""
    return read_table(spark, folder, "cluster_models")


def panels(spark: SparkSession, folder: str) -> DataFrame:
    """Clustering settings of ``folder``."""
    return read_table(spark, folder, "panels")
