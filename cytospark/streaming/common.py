"""Sources, idempotent sinks and drivers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def table_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """The table ``<folder>/<name>.parquet`` read as a stream, with its own schema.

    A table stored as a folder is followed as files are added to it. One
    stored as a single file is picked out of ``folder`` by its name, since a
    stream cannot start at a file.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = location.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if files.getFileStatus(location).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}*.parquet").parquet(folder)


def folder_stream(spark: SparkSession, path: str, schema, fmt: str = "parquet", max_files: int | None = None) -> DataFrame:
    """Files of one schema arriving in a folder, as a stream."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(path)


def batch_path(path: str, batch_id: int) -> str:
    """The output folder of one micro-batch."""
    return f"{path.rstrip('/')}/batch_id={batch_id}"


def latest_batch(spark: SparkSession, path: str, before: int | None = None) -> int | None:
    """Number of the newest complete micro-batch output under ``path``, if given of those ``before`` one; found by name alone."""
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{batch_path(path, 0)[:-1]}*/_SUCCESS")
    files = done.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    numbers = [int(f.getPath().getParent().getName().split("=")[1]) for f in files.globStatus(done) or []]
    return max((n for n in numbers if before is None or n < before), default=None)


def write_batch(frame: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows under ``batch_id=<n>``, replacing any
    earlier attempt of the same micro-batch."""
    frame.write.mode("overwrite").parquet(batch_path(path, batch_id))


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """All micro-batch outputs under ``path`` with their ``batch_id``."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(path)


def latest_per_key(frame: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """For update-mode outputs: the row of the last micro-batch per key.

    ``max_by`` keeps the aggregation partial per task; no per-key sort."""
    latest = frame.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(v) for v in values]), F.col("batch_id")).alias("_last")
    )
    return latest.select(*keys, *[F.col(f"_last.{v}").alias(v) for v in values])


def run(writer: DataStreamWriter, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Start a query with its checkpoint. With ``once`` it processes every
    available input and stops (a rerun then resumes after what was done)."""
    writer = writer.option("checkpointLocation", checkpoint)
    if once:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if once:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query
