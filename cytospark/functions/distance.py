"""Euclidean distance to centres that travel with the plan as literals.

A model has at most a few dozen centres, so each centre's coordinates are
written into the expression, which unrolls into plain arithmetic that
whole-stage code generation compiles (no array allocation per row).
Expressions are produced as SQL text: a plan with hundreds of terms is then
one call into the JVM instead of one call per term.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The largest double: a point whose every distance is NaN or infinite is
# assigned to no centre.
MAX_DISTANCE = 1.7976931348623157e308

UNASSIGNED = -1


def sql_double(value: float) -> str:
    """A double as a Spark SQL literal, NaN and infinities included."""
    v = float(value)
    if math.isnan(v):
        return "CAST('NaN' AS DOUBLE)"
    if math.isinf(v):
        return "CAST('Infinity' AS DOUBLE)" if v > 0 else "CAST('-Infinity' AS DOUBLE)"
    return f"{v!r}D"


MAX_DISTANCE_SQL = sql_double(MAX_DISTANCE)


def feature_terms(features: str, dimension: int) -> list[str]:
    """SQL terms for the elements of an array feature column."""
    return [f"`{features}`[{i}]" for i in range(dimension)]


def squared_distance_sql(terms: Sequence[str], center: Sequence[float]) -> str:
    """Sum of squared differences, added left to right from the first dimension."""
    if len(terms) != len(center):
        raise ValueError(f"centre has {len(center)} values, points have {len(terms)}")
    parts = []
    for t, c in zip(terms, center):
        diff = f"({t} - {sql_double(c)})"
        parts.append(f"({diff} * {diff})")
    total = parts[0]
    for p in parts[1:]:
        total = f"({total} + {p})"
    return total


def distance_sql(terms: Sequence[str], center: Sequence[float]) -> str:
    """Euclidean distance to one literal centre, as SQL text."""
    return f"SQRT({squared_distance_sql(terms, center)})"


def center_distance(features: str, dimension: int, center: Sequence[float]) -> Column:
    """Euclidean distance between a feature column and one literal centre."""
    return F.expr(distance_sql(feature_terms(features, dimension), center))


def nearest_sql(distance_cols: Sequence[str], ids: Sequence[int]) -> tuple[str, str]:
    """(cluster id, distance) SQL over precomputed distance columns, whose ids
    are ``ids`` in ascending order.

    The smallest distance below the largest double wins, the lowest id on
    ties; with none (NaN or infinite distances, or no centres) the id is -1
    and the distance the largest double. A centre with a NaN coordinate never
    wins, as all its distances are NaN (and NaN sorts above every number).
    """
    if not distance_cols:
        return f"{UNASSIGNED}", MAX_DISTANCE_SQL
    best = distance_cols[0] if len(distance_cols) == 1 else f"LEAST({', '.join(distance_cols)})"
    cases = " ".join(f"WHEN {d} = {best} THEN {int(cid)}" for d, cid in zip(distance_cols, ids))
    found = f"{best} < {MAX_DISTANCE_SQL}"
    cluster = f"CAST(CASE WHEN {found} THEN CASE {cases} END ELSE {UNASSIGNED} END AS INT)"
    distance = f"CASE WHEN {found} THEN {best} ELSE {MAX_DISTANCE_SQL} END"
    return cluster, distance


def with_nearest(
    frame: DataFrame,
    features: str,
    dimension: int,
    centers: Sequence[tuple[int, Sequence[float]]],
    cluster_name: str = "cluster_id",
    distance_name: str = "distance",
    tag: str = "",
    channels: Sequence[int] | None = None,
    by_reference: bool = False,
) -> DataFrame:
    """Add the nearest centre's id and distance.

    By default the centre coordinates are constants in the generated code.
    With ``by_reference`` they travel as one constant array attached through
    an expression that depends on the row, so Spark keeps it out of the
    generated code: an iterative job whose centres move every step then
    reuses the compiled code instead of compiling new code per step (worth it
    for one run of a few centres; many centres read faster as constants).
    Distances are computed in one projection and compared in the next, so
    each is evaluated once per row.

    With ``channels``, the vector is those elements of ``features``
    (``dimension`` of them), and rows where any of them is null get a null id
    and distance.
    """
    ordered = sorted(centers, key=lambda c: c[0])
    if channels is None:
        terms = feature_terms(features, dimension)
    else:
        if len(channels) != dimension:
            raise ValueError(f"{len(channels)} channels for dimension {dimension}")
        terms = [f"`{features}`[{i}]" for i in channels]
    for _, c in ordered:
        if len(c) != dimension:
            raise ValueError(f"centre has {len(c)} values, points have {dimension}")
    if not ordered:
        return frame.selectExpr("*", f"{UNASSIGNED} AS `{cluster_name}`", f"{MAX_DISTANCE_SQL} AS `{distance_name}`")
    names = [f"_dist{tag}_{i}" for i in range(len(ordered))]
    if by_reference:
        holder = f"_centers{tag}"
        flat = ", ".join(sql_double(v) for _, c in ordered for v in c)
        base = frame.selectExpr("*", f"IF(`{features}` IS NULL, NULL, array({flat})) AS {holder}")
        dists = []
        for slot, name in enumerate(names):
            parts = []
            for i, t in enumerate(terms):
                diff = f"({t} - {holder}[{slot * dimension + i}])"
                parts.append(f"({diff} * {diff})")
            total = parts[0]
            for p in parts[1:]:
                total = f"({total} + {p})"
            dists.append(f"SQRT({total}) AS {name}")
        with_dist = base.selectExpr("*", *dists).drop(holder)
    else:
        with_dist = frame.selectExpr("*", *[f"{distance_sql(terms, c)} AS {n}" for (_, c), n in zip(ordered, names)])
    cluster, distance = nearest_sql(names, [cid for cid, _ in ordered])
    if channels is not None:
        present = " AND ".join(f"{t} IS NOT NULL" for t in terms)
        cluster = f"CASE WHEN {present} THEN {cluster} END"
        distance = f"CASE WHEN {present} THEN {distance} END"
    out = with_dist.selectExpr("*", f"{cluster} AS `{cluster_name}`", f"{distance} AS `{distance_name}`")
    return out.drop(*names)


def is_finite_vector(center: Sequence[float]) -> bool:
    """True when no coordinate of a centre is NaN."""
    return not any(math.isnan(float(v)) for v in center)
