"""The lowest rows of each group equal a filter on a plain window's row number."""

import math
import random

import pytest
from pyspark.sql import functions as F

from cytospark.operators.ranking import window_row_number
from cytospark.operators.selection import lowest_rows, magnitude_bin


def _frame(spark, values, n=4000, seed=1):
    rng = random.Random(seed)
    groups = [0 if rng.random() < 0.6 else rng.choice([1, 2, 3, None]) for _ in range(n)]
    return spark.createDataFrame([(g, float(values(rng)), i // 2) for i, g in enumerate(groups)], "g int, v double, id long")


@pytest.mark.parametrize(
    "values",
    [
        lambda r: r.lognormvariate(3, 2),
        lambda r: 7.5 if r.random() < 0.8 else r.uniform(0, 20),  # four in five are equal
        lambda r: r.choice([0.0, -0.0, 5e-324, 1e308, math.inf, -3.0, -3.001, math.nan]),
    ],
)
def test_equals_a_window(spark, values):
    df = _frame(spark, values).persist()
    most = F.coalesce(F.element_at(F.create_map(*[F.lit(x) for x in (0, 1500, 1, 0, 2, 10**6, 3, 1)]), F.col("g")), F.lit(100))
    got = lowest_rows(df, ["g"], "v", "id", most)
    expected = window_row_number(df, ["g"], [F.col("v"), F.col("id")]).filter(F.col("rank") <= most).drop("rank")
    assert sorted(map(repr, got.collect())) == sorted(map(repr, expected.collect()))
    df.unpersist()


def test_bins_rise_with_the_values(spark):
    values = sorted([s * 10.0**e * m for s in (-1, 1) for e in range(-300, 300, 7) for m in (1, 1.001, 3)] + [0.0, math.inf, -math.inf])
    bins = [r.b for r in spark.createDataFrame([(v,) for v in values], "v double").select(magnitude_bin(F.col("v")).alias("b")).collect()]
    assert bins == sorted(bins)


def test_only_rows_at_the_cut_are_ranked(spark, monkeypatch):
    from cytospark.operators import selection

    ranked = []
    number = selection.group_row_number
    monkeypatch.setattr(selection, "group_row_number", lambda frame, *a, **k: ranked.append(frame.count()) or number(frame, *a, **k))
    df = _frame(spark, lambda r: r.lognormvariate(3, 1), n=20_000)
    assert lowest_rows(df, ["g"], "v", "id", F.lit(1000)).count() == 5000
    assert 0 < ranked[0] < 1000
