"""Session helpers: a local session for tests and tools, and the shared
folder that jobs use for checkpoints and intermediate tables."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, app: str = "cytospark") -> SparkSession:
    """A local session tuned for small inputs: few shuffle partitions, AQE,
    UTC time, no web UI."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.default.parallelism", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    The cluster's setting is used as it is. Only a local session without one
    gets a fresh private folder: its tasks run on the same machine. On any
    other master a private folder would be invisible to the executors, so a
    missing setting is an error there.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(base)
        return base
    if not sc.getCheckpointDir():
        if not sc.master.startswith("local[") and sc.master != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that the driver and all executors share "
                f"(master is {sc.master})"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cytospark-checkpoints-"))
    return sc.getCheckpointDir()


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return "/".join([base, "cytospark", *parts])


def run_path(spark: SparkSession, job: str) -> str:
    """A folder of its own for one run of a job, under the shared folder."""
    return shared_path(spark, "runs", f"{job}-{uuid.uuid4().hex[:12]}")


def stored(frame: DataFrame, job: str) -> DataFrame:
    """Write ``frame`` to a folder of its own and read it back.

    Later steps then see the same rows however often they read them, a lost
    executor costs only the tasks it ran, and Spark knows the table's size when
    it plans a join: a small one is broadcast, a large one is not.
    """
    path = run_path(frame.sparkSession, job)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def session_conf(spark: SparkSession, **settings: str):
    """Set SQL options for the queries run inside the block, then restore them."""
    keys = {k.replace("__", "."): v for k, v in settings.items()}
    previous = {k: spark.conf.get(k, None) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
