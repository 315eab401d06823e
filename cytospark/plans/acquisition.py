"""Removing stretches of a file in which a clog, a bubble or a change of pressure shifted the signal."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cytospark.operators.quality import dedupe_measurements
from cytospark.operators.ranking import group_row_number
from cytospark.plans.normalization import display_scale
from cytospark.schema import MARKERS
from cytospark.session import run_path, stored
from cytospark.sources import tables

BLOCK_EVENTS = 100
SHIFT = 4.0  # standard errors


def numbered_blocks(measurements: DataFrame, block_events: int = BLOCK_EVENTS) -> DataFrame:
    """Each event once, with ``block``: its file's events in order, ``block_events`` at a time.

    What is left over at a file's end joins the last full block, or is the only one.
    """
    events = dedupe_measurements(measurements).filter(F.col("source_file").isNotNull())
    ranked = group_row_number(events, ["source_file"], [F.col("line_no"), F.col("event_id")], "_row", size="_events")
    last = F.greatest(F.floor(F.col("_events") / block_events) - 1, F.lit(0))
    block = F.least(F.floor((F.col("_row") - 1) / block_events), last)
    return ranked.withColumn("block", block).drop("_row", "_events")


def _finite(marker: str) -> Column:
    value = F.col(marker)
    return F.when(~F.isnan(value) & (F.abs(value) < math.inf), display_scale(value))


def unstable_blocks(blocks: DataFrame, shift: float = SHIFT) -> DataFrame:
    """(source_file, block, first_line, last_line, markers) of the blocks in which a marker's mean is off.

    Values are compared on the display scale; null, NaN and infinity do not count. A mean is off if it
    differs from the file's by more than ``shift`` standard errors. Files are summed up in their
    blocks' tasks first, so a large file needs no large task.
    """
    values = blocks.select("source_file", "block", "line_no", *[_finite(m).alias(m) for m in MARKERS])
    per_block = values.groupBy("source_file", "block").agg(
        F.min("line_no").alias("first_line"),
        F.max("line_no").alias("last_line"),
        *[f(m).alias(f"{m}_{name}") for m in MARKERS for f, name in ((F.avg, "mean"), (F.count, "n"))],
    )
    per_file = stored(
        values.groupBy("source_file").agg(
            *[F.avg(m).alias(f"{m}_all") for m in MARKERS],
            *[F.when(F.min(m) < F.max(m), F.stddev_samp(m)).alias(f"{m}_spread") for m in MARKERS],
        ),
        "file-markers",
    )

    def off(m: str) -> Column:
        return F.abs(F.col(f"{m}_mean") - F.col(f"{m}_all")) > shift * F.col(f"{m}_spread") / F.sqrt(f"{m}_n")

    markers = F.array_compact(F.array(*[F.when(off(m), F.lit(m)) for m in MARKERS])).alias("markers")
    found = per_block.join(per_file, "source_file").select("source_file", "block", "first_line", "last_line", markers)
    return found.filter(F.size("markers") > 0)


def remove_unstable_acquisition(spark: SparkSession, folder: str, output: str | None = None, report: str | None = None) -> DataFrame:
    """Events of ``folder`` outside unstable blocks, written as a table to ``output``; the removed stretches go to ``report``."""
    measurements = tables.measurements(spark, folder)
    blocks = numbered_blocks(measurements)
    report, output = report or run_path(spark, "removed-stretches"), output or run_path(spark, "stable-events")
    found = unstable_blocks(blocks)
    found.write.mode("overwrite").parquet(report)
    removed = spark.read.schema(found.schema).parquet(report).select("source_file", "block")
    stable = blocks.join(removed, ["source_file", "block"], "left_anti").select(*measurements.columns)
    stable.write.mode("overwrite").parquet(output)
    return spark.read.schema(stable.schema).parquet(output)


_SCALED = ", ".join(f"CASE WHEN isfinite({m}) THEN asinh({m} / 150) END AS y_{m}" for m in MARKERS)
_OFF = " OR ".join(
    f"""coalesce(abs(avg(y_{m}) - any_value(a_{m})) > 4 * any_value(s_{m}) / sqrt(nullif(count(y_{m}), 0)), false)""" for m in MARKERS
)

STABLE_EVENTS_SQL = f"""
WITH events AS (SELECT DISTINCT ON (event_id) *, {_SCALED} FROM measurements),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY line_no, event_id) - 1 AS place,
         count(*) OVER (PARTITION BY source_file) // {BLOCK_EVENTS} AS blocks
  FROM events
),
cut AS (SELECT *, least(place // {BLOCK_EVENTS}, greatest(blocks - 1, 0)) AS block FROM numbered),
files AS (
  SELECT source_file, {', '.join(f'avg(y_{m}) AS a_{m}, CASE WHEN min(y_{m}) < max(y_{m}) THEN stddev_samp(y_{m}) END AS s_{m}' for m in MARKERS)}
  FROM events GROUP BY source_file
),
unstable AS (SELECT source_file, block FROM cut JOIN files USING (source_file) GROUP BY source_file, block HAVING {_OFF})
SELECT event_id, sample, fsc_a, ssc_a, {', '.join(MARKERS)}, source_file, line_no, acquired_at, received_at
FROM cut ANTI JOIN unstable USING (source_file, block)
"""
