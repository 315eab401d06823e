import random

import pytest

from cytospark.llm import jaccard


def shingles(text):
    words = "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def similarity(a, b):
    return len(a & b) / len(a | b) if a | b else 1.0


def brute_force(rows, threshold=0.8):
    """Class (smallest key) and number of similar distinct texts by comparing all pairs."""
    sets = {k: frozenset(shingles(t)) for k, t in rows}
    root = {k: k for k in sets}
    links = {}
    for a in sets:
        near = {sets[b] for b in sets if similarity(sets[a], sets[b]) >= threshold}
        links[a] = len(near - {sets[a]})
        for b in sets:
            if sets[b] in near:
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {k: new if r == old else r for k, r in root.items()}
    return {k: (root[k], links[k]) for k in sets}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(3000)]
    made = []
    for group in range(12):
        base = [rng.choice(words) for _ in range(rng.choice([60, 150, 400]))]
        made += [" ".join(base)] * (group % 3)
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randrange(1, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            made.append(" ".join(copy))
    made += ["", None, "one two", "One, two!", "  ", "x " * 20000]
    return list(enumerate(made))


@pytest.mark.parametrize("block", [2000, 5])
def test_classes_and_links_match_all_pairs(spark, rows, monkeypatch, block):
    monkeypatch.setattr(jaccard, "BLOCK", block)
    docs = spark.createDataFrame([(k, t, "x") for k, t in rows], "doc_id long, text string, content string")
    got = {r.doc_id: (r.class_id, r.n_links) for r in jaccard.near_duplicates(docs).collect()}
    assert got == brute_force(rows)


def test_repeated_rows_null_keys_and_empty_tables(spark):
    schema = "doc_id long, text string"
    docs = spark.createDataFrame([(3, "a b c d e f"), (3, "a b c d e f"), (None, "a b c d e f"), (5, None)], schema)
    got = sorted(map(tuple, jaccard.near_duplicates(docs).collect()), key=str)
    assert got == [(3, 3, 0, 2), (3, 3, 0, 2), (5, 5, 0, 1), (None, None, 0, None)]
    assert jaccard.near_duplicates(docs.limit(0)).count() == 0


def test_prefix_length_follows_the_recall():
    assert jaccard.shortest_prefix(0.8, 0.99) > jaccard.shortest_prefix(0.8, 0.9999)
