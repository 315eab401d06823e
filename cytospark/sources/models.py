"""Saved k-means models: tab-separated lines of id, stored size and centre."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytospark.functions.names import strip_control_and_space


def _strict(value, text, what: str):
    """Fail the job when non-empty text does not parse."""
    return F.when(value.isNull(), F.raise_error(F.concat(F.lit(f"unparsable {what}: "), F.coalesce(text, F.lit("<missing>"))))).otherwise(value)


def parse_model_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Typed model rows: cluster_id int, size bigint, center array<double>.

    Field 1 is the id, field 2 the stored size, every later field one centre
    value ('NaN' is NaN, '1.25E7' and '4.2E-4' are ordinary numbers, surrounding
    white space ignored). Any line that does not parse fails the job. Other
    columns of ``lines`` are kept.
    """
    parts = F.split(F.regexp_replace(F.col(line_col), r"\r\z", ""), "\t", -1)
    id_text = strip_control_and_space(F.get(parts, 0))
    size_text = strip_control_and_space(F.get(parts, 1))
    cluster_id = _strict(F.when(id_text.rlike(r"\A[+-]?[0-9]+\z"), id_text.try_cast("int")), id_text, "cluster id")
    size = _strict(F.when(size_text.rlike(r"\A[+-]?[0-9]+\z"), size_text.try_cast("bigint")), size_text, "cluster size")
    values = F.slice(parts, 3, F.greatest(F.size(parts) - 2, F.lit(0)))
    center = F.transform(
        values,
        lambda v: _strict(strip_control_and_space(v).try_cast("double"), v, "centre value"),
    )
    keep = [c for c in lines.columns if c != line_col]
    return lines.select(*keep, cluster_id.alias("cluster_id"), size.alias("size"), center.alias("center"))


def scan_cluster_models(models: DataFrame) -> DataFrame:
    """All saved models of a (model_name, line_no, line) table, typed."""
    return parse_model_lines(models).select("model_name", "cluster_id", "size", "center")


def read_model_text(spark: SparkSession, path: str) -> DataFrame:
    """A model written as text files (one line per centre) back as typed rows."""
    raw = spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")
    raw = raw.filter(F.length(F.regexp_replace("line", r"\r\z", "")) > 0)
    return parse_model_lines(raw).select("cluster_id", "size", "center")


@dataclass(frozen=True)
class Model:
    """A small model held on the driver: centres by id and stored sizes."""

    centers: dict[int, list[float]]
    sizes: dict[int, int]

    @property
    def dimension(self) -> int:
        dims = {len(c) for c in self.centers.values()}
        if len(dims) > 1:
            raise ValueError(f"model centres have different dimensions: {sorted(dims)}")
        return dims.pop() if dims else 0

    def require_dimension(self, dimension: int) -> None:
        if self.centers and self.dimension != dimension:
            raise ValueError(f"model has dimension {self.dimension}, points have {dimension}")

    def as_pairs(self) -> list[tuple[int, list[float]]]:
        return sorted(self.centers.items())


def collect_model(typed: DataFrame) -> Model:
    """Bring a typed model (cluster_id, size, center) to the driver.

    A model has one row per cluster, so it grows with k and not with the data.
    """
    rows = typed.select("cluster_id", "size", "center").collect()
    centers: dict[int, list[float]] = {}
    sizes: dict[int, int] = {}
    for r in rows:
        if r.cluster_id in centers:
            raise ValueError(f"model repeats cluster id {r.cluster_id}")
        centers[int(r.cluster_id)] = [float(v) for v in r.center]
        sizes[int(r.cluster_id)] = int(r.size)
    return Model(centers, sizes)


def load_named_model(models: DataFrame, name: str) -> Model:
    """One model of a (model_name, line_no, line) table, on the driver."""
    typed = parse_model_lines(models.filter(F.col("model_name") == name))
    model = collect_model(typed)
    if not model.centers:
        raise ValueError(f"no model named {name!r}")
    return model
