from collections import Counter

import numpy as np
import pytest

from cytospark.llm.mixing import draw_shards, mix_sources, mixed_documents, permuted, target_sizes

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, block string"


def test_targets_share_the_excess_until_none_is_above():
    assert target_sizes([10, 10, 100], [1, 2, 3]) == [22.5, 30, 67.5]
    targets = target_sizes([10, 1, 1000], [1, 1, 1])
    assert targets == [30, 3, 978]
    assert target_sizes([0, 0], [1, 2]) == [0, 0]


def test_shards_hold_exactly_the_slots():
    slots = np.array([1000, 0, 37])
    drawn = draw_shards(slots, 16, 1)
    assert (drawn.sum(axis=0) == slots).all() and drawn.sum(axis=1).max() <= 65


@pytest.mark.parametrize("size", [1, 2, 3, 17, 1000])
def test_permutation_visits_every_block_once(size):
    order = permuted(np.arange(size), np.full(size, size), np.full(size, 99))
    assert sorted(order) == list(range(size))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, " ".join(f"d{i}w{j}" for j in range(i % 50 * 7)), "en", f"s{i % 3}", 0, "x") for i in range(240)]
    rows += [(900, None, None, None, None, None), (901, "  lone\tword ", None, None, 0, None), (902, "", "en", "s0", 0, "")]
    rows += [(903, " ".join(f"long{j}" for j in range(9000)), "en", "s1", 0, "")]
    return spark.createDataFrame(rows, SCHEMA)


def test_sources_come_near_their_targets_and_reruns_agree(docs):
    mix, sizes = mix_sources(docs, block_words=32)
    rows = mix.collect()
    taken, totals = Counter(), Counter()
    for r in rows:
        taken[r.doc_id] += r.n_words
        totals[r.source_number] += r.n_words
    assert len(sizes.collect()) == 244
    for r in sizes.collect():
        assert taken[r.doc_id] <= 3 * r.size
    targets = sorted({round(r.target, 3) for r in sizes.collect()})
    assert all(min(abs(t - n) for t in targets) <= 64 for n in totals.values())
    assert sorted(rows) == sorted(mix_sources(docs.repartition(7), block_words=32)[0].collect())


def test_texts_of_the_mix_are_the_words_taken(docs):
    mix, _ = mix_sources(docs, block_words=32)
    expected = Counter()
    for r in mix.collect():
        expected[r.doc_id] += r.n_words
    got = Counter()
    originals = {r.doc_id: r.text for r in docs.collect()}
    for r in mixed_documents(docs, block_words=32).collect():
        assert r.text in originals[r.doc_id] and r.n_chars == len(r.text)
        got[r.doc_id] += len(r.text.split())
    assert got == expected


def test_empty_table(spark):
    mix, sizes = mix_sources(spark.createDataFrame([], SCHEMA))
    assert mix.count() == 0 and sizes.count() == 0
