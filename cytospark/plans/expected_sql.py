"""Building blocks of the expected-result SQL (DuckDB dialect) that the jobs'
tests compare against. Each job module states its own expected-result query
as a constant built from these parts."""

# Researcher names per experiments row: null is empty text, only-';' text
# gives none, trailing ';' dropped, tokens stripped of U+0000-U+0020.
NAMES = r"""
  SELECT *,
         CASE WHEN regexp_matches(coalesce(researchers, ''), '^;+$') THEN []::VARCHAR[]
              ELSE list_transform(string_split(regexp_replace(coalesce(researchers, ''), ';+$', ''), ';'),
                                  lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'))
         END AS names
  FROM experiments
"""

TOKENS = f"""
  SELECT sample, instrument, unnest(generate_series(1, len(names))) AS position, unnest(names) AS researcher
  FROM ({NAMES})
"""

VALID = "fsc_a BETWEEN 0 AND 150000 AND ssc_a BETWEEN 0 AND 150000"

VALID_ROWS = f"SELECT * FROM measurements WHERE {VALID}"

MARKERS = [
    "cd48", "ly6g", "cd117", "sca1", "cd11b", "cd150", "cd11c", "b220", "ly6c",
    "marker_9", "marker_10", "marker_11", "marker_12", "marker_13",
]

MAX_DOUBLE = "1.7976931348623157e308"


def long_markers(source: str, keys: str) -> str:
    """(keys, marker, value) rows, NaN and null left out."""
    parts = [
        f"SELECT {keys}, '{m}' AS marker, {m} AS value FROM ({source}) WHERE {m} IS NOT NULL AND NOT isnan({m})"
        for m in MARKERS
    ]
    return " UNION ALL ".join(parts)


def model(name: str) -> str:
    """Typed centres of one saved model."""
    return f"""
  SELECT CAST(trim(parts[1]) AS INTEGER) AS cluster_id, CAST(trim(parts[2]) AS BIGINT) AS size,
         list_transform(parts[3:], lambda x: CAST(trim(x) AS DOUBLE)) AS center
  FROM (SELECT string_split(line, chr(9)) AS parts FROM cluster_models WHERE model_name = '{name}')
"""


POINTS = f"""
  SELECT row_number() OVER () AS pid, [cd117, sca1, b220] AS f, *
  FROM measurements
  WHERE {VALID} AND cd117 IS NOT NULL AND sca1 IS NOT NULL AND b220 IS NOT NULL
"""


def distance(f: str = "f", c: str = "center", dim: int = 3) -> str:
    """Euclidean distance between two list expressions, added left to right."""
    terms = [f"(({f}[{i}] - {c}[{i}]) * ({f}[{i}] - {c}[{i}]))" for i in range(1, dim + 1)]
    total = terms[0]
    for t in terms[1:]:
        total = f"({total} + {t})"
    return f"sqrt({total})"


def assigned(points: str, centers: str, dim: int = 3) -> str:
    """Every point with its nearest centre (lowest id on ties, -1 when none)
    and the distance to it (the largest double when none). ``points`` and
    ``centers`` name materialized CTEs with (pid, f) and (cluster_id, center)."""
    return f"""
  SELECT p.*, coalesce(b.cluster_id, -1) AS cluster_id, coalesce(b.d, {MAX_DOUBLE}) AS distance
  FROM {points} p LEFT JOIN (
    SELECT pid, cluster_id, d FROM (
      SELECT p.pid, c.cluster_id, {distance('p.f', 'c.center', dim)} AS d FROM {points} p, {centers} c
    ) WHERE d < {MAX_DOUBLE}
    QUALIFY row_number() OVER (PARTITION BY pid ORDER BY d, cluster_id) = 1
  ) b USING (pid)
"""


def kmeans(points: str, k: int, steps: int, seed: int = 42, summary: bool = True, dim: int = 3) -> str:
    """Seeded Lloyd iterations as chained materialized CTEs. ``points`` is a
    query with (pid, key, f); the result is (cluster_id, size, center) after
    the final assignment, or (cluster_id, center) after ``steps`` steps when
    ``summary`` is false."""
    mean = ", ".join(f"sum(f[{i}]) / count(*)" for i in range(1, dim + 1))
    ctes = [
        f"pts AS MATERIALIZED ({points})",
        f"""c0 AS MATERIALIZED (
  SELECT CAST(row_number() OVER (ORDER BY md5('{seed}:' || CAST(key AS VARCHAR)), key) - 1 AS INTEGER) AS cluster_id, f AS center
  FROM pts QUALIFY cluster_id < {k})""",
    ]
    for t in range(1, steps + 1):
        ctes.append(f"a{t} AS MATERIALIZED ({assigned('pts', f'c{t - 1}', dim)})")
        ctes.append(f"c{t} AS MATERIALIZED (SELECT cluster_id, [{mean}] AS center FROM a{t} GROUP BY cluster_id)")
    if not summary:
        return "WITH " + ",\n".join(ctes) + f"\nSELECT cluster_id, center FROM c{steps}"
    ctes.append(f"fin AS MATERIALIZED ({assigned('pts', f'c{steps}', dim)})")
    return "WITH " + ",\n".join(ctes) + f"\nSELECT cluster_id, count(*) AS size, [{mean}] AS center FROM fin GROUP BY cluster_id"


DEFAULT_POINTS_KEYED = f"SELECT pid, event_id AS key, f FROM ({POINTS})"
