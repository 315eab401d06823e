import math
import random

import pytest

from cytospark.llm import search


def brute_force(rows, k):
    rows = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    result = set()
    for q, v in rows:
        if q % 10 == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in rows if i != q)
            result |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return result


@pytest.mark.parametrize("blocks", [(2048, 16_384), (7, 30)])
def test_matches_brute_force(spark, monkeypatch, blocks):
    monkeypatch.setattr(search, "QUERY_BLOCK", blocks[0])
    monkeypatch.setattr(search, "VECTOR_BLOCK", blocks[1])
    rng = random.Random(1)
    centres = [[rng.gauss(0, 0.3) for _ in range(19)] for _ in range(5)]
    rows = [(i, [c + rng.gauss(0, 0.05) for c in centres[i % 5]]) for i in range(250)]
    rows += [(300 + i, rows[3][1]) for i in range(30)]  # ties
    rows += [(400, None), (410, [1.0, None]), (420, [float("nan")]), (430, [float("inf")]), (440, [0.5, -0.25]), (450, [])]
    df = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<double>, id int")
    got = {tuple(r) for r in search.search_vectors(df, "vec_id % 10 = 0").collect()}
    assert got == brute_force(rows, 10)


def test_few_rows_and_empty_tables(spark):
    df = spark.createDataFrame([(0, [1.0]), (5, [2.0]), (None, [3.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in search.search_vectors(df, "vec_id % 100 = 0").collect()] == [(0, 1, 5, 2 * 1024 * 1024)]
    assert search.search_vectors(df.limit(0), "vec_id % 100 = 0").count() == 0
