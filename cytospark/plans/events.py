"""The table that analyses start from: valid events with their sample's metadata."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cytospark.operators.measurements import gate_valid
from cytospark.operators.quality import dedupe_measurements
from cytospark.plans import expected_sql as _ref
from cytospark.plans.metadata import SAMPLE_METADATA_SQL, SPACE_PATTERN, sample_metadata
from cytospark.schema import MARKERS
from cytospark.session import run_path, stored
from cytospark.sources import tables

SAMPLE_FIELDS = ["experiment", "day", "subject", "kind", "instrument"]


def plain_name(name: Column) -> Column:
    """A sample name in lower case, without Unicode white space at both ends."""
    return F.lower(F.regexp_replace(name, r"(?U)\A\s+|\s+\z", ""))


def listed_names(written: DataFrame, listed: DataFrame) -> DataFrame:
    """(written_sample, sample, candidates): the sample of ``listed`` that each written name stands for.

    That is the one of the same name, or else the only one whose name differs just in case or outer white
    space. ``sample`` is null if none or several do; ``candidates`` counts them.
    """
    names = listed.select("sample").distinct()
    exact = names.select(F.col("sample").alias("written_sample"), F.lit(True).alias("is_exact"))
    similar = names.groupBy(plain_name(F.col("sample")).alias("plain")).agg(F.count("*").alias("n"), F.min("sample").alias("only"))
    found = (
        written.select(F.col("sample").alias("written_sample")).distinct()
        .join(exact, "written_sample", "left")
        .withColumn("plain", plain_name(F.col("written_sample")))
        .join(similar, "plain", "left")
    )
    sample = F.when(F.col("is_exact"), F.col("written_sample")).when(F.col("n") == 1, F.col("only"))
    return found.select("written_sample", sample.alias("sample"), F.coalesce("n", F.lit(0)).alias("candidates"))


def event_table(measurements: DataFrame, names: DataFrame, metadata: DataFrame) -> DataFrame:
    """Valid events, once each, with the listed name and the metadata of their sample.

    Names and metadata are brought together first, so the events are joined once, with one row per name.
    """
    samples = names.select("written_sample", "sample").join(metadata.select("sample", *SAMPLE_FIELDS), "sample", "left")
    samples = stored(samples.withColumnRenamed("sample", "listed"), "sample-names")
    events = dedupe_measurements(gate_valid(measurements)).withColumnRenamed("sample", "written_sample")
    return events.join(samples, "written_sample", "left").select(
        "event_id", F.coalesce("listed", "written_sample").alias("sample"), "written_sample",
        "fsc_a", "ssc_a", *MARKERS, "acquired_at", *SAMPLE_FIELDS,
    )


def build_event_table(spark: SparkSession, folder: str, output: str | None = None, report: str | None = None) -> DataFrame:
    """The event table of ``folder``, written to ``output``.

    The table at ``report`` lists the sample names that are not in the sheets as
    written: with the sample they were matched to, or none and the number of candidates.
    """
    measurements, experiments = tables.measurements(spark, folder), tables.experiments(spark, folder)
    names = stored(listed_names(gate_valid(measurements), experiments), "listed-names")
    unlisted = names.filter(~F.col("sample").eqNullSafe(F.col("written_sample")))
    unlisted.write.mode("overwrite").parquet(report or run_path(spark, "unlisted-names"))
    events = event_table(measurements, names, sample_metadata(experiments))
    output = output or run_path(spark, "event-table")
    events.write.mode("overwrite").parquet(output)
    return spark.read.schema(events.schema).parquet(output)


_PLAIN = f"lower(regexp_replace(sample, '^{SPACE_PATTERN}+|{SPACE_PATTERN}+$', '', 'g'))"

EVENT_TABLE_SQL = f"""
WITH metadata AS ({SAMPLE_METADATA_SQL}),
listed AS (SELECT DISTINCT sample FROM experiments),
alike AS (SELECT {_PLAIN} AS plain, min(sample) AS only FROM listed GROUP BY plain HAVING count(*) = 1),
events AS (SELECT DISTINCT ON (event_id) *, {_PLAIN} AS plain FROM ({_ref.VALID_ROWS})),
named AS (
  SELECT e.*, coalesce(l.sample, s.only) AS listed
  FROM events e LEFT JOIN listed l USING (sample) LEFT JOIN alike s USING (plain)
)
SELECT event_id, coalesce(listed, n.sample) AS sample, n.sample AS written_sample, fsc_a, ssc_a, {', '.join(MARKERS)}, acquired_at,
       {', '.join(f'm.{c}' for c in SAMPLE_FIELDS)}
FROM named n LEFT JOIN metadata m ON m.sample = n.listed
"""
