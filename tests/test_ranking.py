"""The distributed row number equals a window row number, also with one
group holding most rows and with repeated rows."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cytospark.operators import ranking
from cytospark.operators.ranking import exact_median, group_row_number, window_row_number


def _frame(spark, n=3000, seed=1):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        g = 0 if rng.random() < 0.6 else rng.randint(1, 5)  # group 0 is hot
        d = float(rng.randint(0, 200))  # many ties in distance
        rows.append((g, d, i // 2))  # every id appears twice: repeated rows
    return spark.createDataFrame(rows, "g int, d double, id long")


def test_group_row_number_equals_window(spark):
    df = _frame(spark)
    order = [F.col("d").asc(), F.col("id").asc()]
    fast = group_row_number(df, ["g"], order, partitions=7).select("g", "d", "id", "rank")
    slow = window_row_number(df, ["g"], order).select("g", "d", "id", "rank")
    assert sorted(map(tuple, fast.collect())) == sorted(map(tuple, slow.collect()))


def test_exact_median_matches_numpy(spark):
    df = _frame(spark, 1001, seed=3)
    got = {r.g: (r.n, r.median) for r in exact_median(df, ["g"], "d").collect()}
    pdf = df.toPandas()
    for g, part in pdf.groupby("g"):
        assert got[g] == (len(part), float(np.median(part.d)))


@pytest.mark.parametrize(
    "values",
    [
        lambda r: r.choice([0.0, -0.0, 5e-324, 1e300, math.inf, -math.inf, -3.0, -3.001, math.nan, None]),
        lambda r: 7.5 if r.random() < 0.8 else r.uniform(7, 8),  # four in five are equal
        lambda r: r.choice([1.0, 1000.0]),  # the two middle rows may lie far apart
    ],
)
def test_exact_median_takes_the_middle_of_the_sorted_rows(spark, values):
    rng = random.Random(5)
    rows = [(g, values(rng)) for g, n in ((None, 40), (1, 301), (2, 500), (3, 1), (4, 2)) for _ in range(n)] + [(5, None)]
    got = {r.g: (r.n, r.median) for r in exact_median(spark.createDataFrame(rows, "g int, v double"), ["g"], "v").collect()}
    expected = {}
    for g in {g for g, v in rows if v is not None}:
        held = sorted((v for k, v in rows if k == g and v is not None), key=lambda v: (math.isnan(v), v))
        expected[g] = (len(held), (held[(len(held) - 1) // 2] + held[len(held) // 2]) / 2)
    assert {g: repr(x) for g, x in got.items()} == {g: repr((n, m + 0.0)) for g, (n, m) in expected.items()}


def test_cluster_medians_number_few_rows(spark, sf001, monkeypatch):
    from cytospark.plans import outliers

    numbered = []
    number = ranking._numbered_pieces
    monkeypatch.setattr(ranking, "_numbered_pieces", lambda frame, *a: numbered.append(frame.count()) or number(frame, *a))
    medians = outliers.cluster_marker_medians(spark, sf001).collect()
    assert len(medians) > 100 and numbered[0] < sum(r.n for r in medians) / 40


def test_only_rows_near_the_middle_are_numbered_for_a_median(spark, monkeypatch):
    numbered = []
    number = ranking._numbered_pieces
    monkeypatch.setattr(ranking, "_numbered_pieces", lambda frame, *a: numbered.append(frame.count()) or number(frame, *a))
    rng = random.Random(2)
    rows = [(i % 3, rng.lognormvariate(3, 1) if i % 3 else 7.5) for i in range(9000)]  # all values of group 0 are equal
    assert exact_median(spark.createDataFrame(rows, "g int, d double"), ["g"], "d").count() == 3
    assert 0 < numbered[0] < 900
