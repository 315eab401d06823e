"""Correcting instrument drift with a control sample that is measured again and again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cytospark.operators.measurements import gate_valid
from cytospark.operators.stats import marker_medians
from cytospark.plans import expected_sql as _ref
from cytospark.schema import MARKERS
from cytospark.session import run_path, stored
from cytospark.sources import tables

CONTROL_SAMPLE = "CTRL-POOL-A"
COFACTOR = 150.0


def display_scale(value: Column) -> Column:
    """asinh(value / 150), computed on the magnitude: for large negative values the plain formula loses digits."""
    return F.signum(value) * F.asinh(F.abs(value) / F.lit(COFACTOR))


def control_offsets(measurements: DataFrame, control: str = CONTROL_SAMPLE) -> DataFrame:
    """One row per control day (UTC): how far each marker's median lies above that of all control rows, on the display scale.

    Null where the day has no value of the marker."""
    rows = measurements.filter((F.col("sample") == control) & F.col("acquired_at").isNotNull())
    scaled = rows.select(F.to_date("acquired_at").alias("control_day"), *[display_scale(F.col(m)).alias(m) for m in MARKERS])
    overall = marker_medians(scaled, []).select("marker", F.col("median").alias("overall"))
    daily = marker_medians(scaled, ["control_day"]).join(F.broadcast(overall), "marker")  # one row per marker
    offsets = daily.groupBy("control_day").pivot("marker", MARKERS).agg(F.first(F.col("median") - F.col("overall")))
    # A control day whose markers are all missing is still the latest control day.
    return rows.select(F.to_date("acquired_at").alias("control_day")).distinct().join(offsets, "control_day", "left")


def corrected_markers(measurements: DataFrame, offsets: DataFrame) -> DataFrame:
    """``measurements`` with every marker less the offset of the row's control day.

    That is the latest control day not after the row's own date, or the first
    one if all are later. Markers are null where the value, the date or the
    day's offset is missing; NaN stays NaN.

    The control day is looked up once per date, so the rows only meet a table
    with one row per date. It is stored, for Spark to plan the join by its size.
    """
    dated = measurements.withColumn("_date", F.to_date("acquired_at"))
    dates = dated.select("_date").distinct().filter(F.col("_date").isNotNull())
    days = offsets.select(F.col("control_day").alias("_date"), F.col("control_day").alias("_day"))
    known = dates.join(days, "_date", "full").select("_date", "_day")
    so_far = Window.orderBy("_date")  # a calendar's length at most
    latest = F.coalesce(F.last("_day", ignorenulls=True).over(so_far), F.min("_day").over(Window.partitionBy()))
    calendar = known.select("_date", latest.alias("control_day")).join(offsets, "control_day", "left")
    calendar = stored(calendar.select("_date", *[F.col(m).alias(f"_offset_{m}") for m in MARKERS]), "control-offsets")
    corrected = {m: F.lit(COFACTOR) * F.sinh(display_scale(F.col(m)) - F.col(f"_offset_{m}")) for m in MARKERS}
    return dated.join(calendar, "_date", "left").withColumns(corrected).select(*measurements.columns)


def normalize_to_control(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Valid measurements with drift removed, written as a table to ``output`` (by default under the shared folder)."""
    valid = gate_valid(tables.measurements(spark, folder))
    corrected = corrected_markers(valid, stored(control_offsets(valid), "control-days")).select("event_id", "sample", *MARKERS)
    output = output or run_path(spark, "normalized-measurements")
    corrected.write.mode("overwrite").parquet(output)
    return spark.read.schema(corrected.schema).parquet(output)


_DAY = "CAST(acquired_at AS DATE)"
_CONTROL = f"SELECT {_DAY} AS day, * FROM ({_ref.VALID_ROWS}) WHERE sample = '{CONTROL_SAMPLE}' AND acquired_at IS NOT NULL"

NORMALIZED_SQL = f"""
WITH control AS MATERIALIZED ({_CONTROL}),
offsets AS MATERIALIZED (
  SELECT day, {', '.join(f'''median(asinh({m} / 150)) FILTER (WHERE NOT isnan({m}))
         - (SELECT median(asinh({m} / 150)) FILTER (WHERE NOT isnan({m})) FROM control) AS {m}''' for m in MARKERS)}
  FROM control GROUP BY day
),
dated AS (
  SELECT *, coalesce((SELECT max(day) FROM offsets WHERE day <= {_DAY}), (SELECT min(day) FROM offsets)) AS day
  FROM ({_ref.VALID_ROWS})
)
SELECT event_id, sample, {', '.join(f'CASE WHEN acquired_at IS NOT NULL THEN 150 * sinh(asinh(d.{m} / 150) - o.{m}) END AS {m}' for m in MARKERS)}
FROM dated d LEFT JOIN offsets o USING (day)
"""
