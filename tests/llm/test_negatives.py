import math
import random

import numpy as np
import pytest

from cytospark.llm import negatives
from cytospark.llm.negatives import RTree, mine_negatives


def brute_force(rows):
    rows = [
        (i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
        if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)
    ]
    result = set()
    for anchor, v, label in rows:
        if anchor % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), i, other) for i, w, other in rows if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            hard = [s for s in scored if s[2] != label and 50 * -score <= 100 * -s[0] <= 95 * -score][:3]
            result |= {(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(hard, 1)}
    return result


@pytest.mark.parametrize("leaf, fan_out, blocks", [(256, 16, (4096, 8192)), (4, 3, (7, 60))])
def test_matches_brute_force(spark, monkeypatch, leaf, fan_out, blocks):
    for name, value in {"LEAF": leaf, "FAN_OUT": fan_out, "QUERY_BLOCK": blocks[0], "VECTOR_BLOCK": blocks[1]}.items():
        monkeypatch.setattr(negatives, name, value)
    rng = random.Random(6)
    centres = [[rng.gauss(0, 0.4) for _ in range(9)] for _ in range(4)]
    rows = [(i, [c + rng.gauss(0, 0.15) for c in centres[i % 4]], rng.choice([i % 4, 1])) for i in range(300)]
    rows += [(400 + i, rows[3][1], i % 3) for i in range(30)]  # ties
    rows += [(500, None, 1), (510, [1.0, None], 1), (520, [math.nan], 1), (530, [math.inf], 1), (540, [0.5, -0.25], 2), (550, [], 1), (560, [0.0] * 9, 0), (570, rows[0][1], None), (None, rows[0][1], 1)]
    df = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<double>, label int, id int")
    got = [tuple(r) for r in mine_negatives(df.union(df.limit(40)), "vec_id % 10 = 0").collect()]
    assert len(got) == len(set(got)) and set(got) == brute_force(rows)


def test_empty_tables(spark):
    df = spark.createDataFrame([(0, [1.0], 1)], "vec_id long, embedding array<float>, label int")
    assert mine_negatives(df, "vec_id % 10 = 0").count() == 0
    assert mine_negatives(df.limit(0), "vec_id % 10 = 0").count() == 0


def test_boxes_hold_their_vectors(monkeypatch):
    monkeypatch.setattr(negatives, "LEAF", 5)
    vectors = np.random.default_rng(1).integers(-50, 50, (700, 6)).astype(float)
    tree = RTree(vectors)
    assert sorted(np.concatenate(tree.children[: tree.leaves])) == list(range(700)) and len(tree.top) <= negatives.FAN_OUT
    queries = vectors[:20]
    low, high = tree.bounds(queries)
    for node in range(tree.leaves):
        scores = queries @ vectors[tree.children[node]].T
        assert (scores.min(axis=1) >= low[:, node]).all() and (scores.max(axis=1) <= high[:, node]).all()
