import os
import random
import re
from collections import Counter
from math import log

import duckdb
import pytest

from cytospark.llm import ranking
from cytospark.llm.ranking import rank_documents
from tests.compare import assert_same_rows

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(docs, items, k):
    found = [(key, Counter(terms(text))) for key, text in docs if terms(text)]
    documents, length = len(found), sum(c.total() for _, c in found)
    frequency = Counter(t for _, c in found for t in c)
    result = []
    for item, text in items:
        scores = []
        for key, counts in found:
            m = 25 + 75 * counts.total() * documents // length
            score = sum(
                int(1000 * log((2 * documents + 2) / (2 * frequency[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * m))
                for t in terms(text) if counts[t]
            )
            if score > 0:
                scores.append((-score, key is None, key or 0))
        result += [(item, rank, None if none else key, -s) for rank, (s, none, key) in enumerate(sorted(scores)[:k], 1)]
    return result


@pytest.mark.parametrize("bucket, query_rows", [(512, 2048), (7, 9)])
def test_matches_brute_force(spark, monkeypatch, bucket, query_rows):
    monkeypatch.setattr(ranking, "BUCKET", bucket)
    monkeypatch.setattr(ranking, "QUERY_ROWS", query_rows)
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)] + ["Éa", "éa", "Ab1", "aB1", "漢字"]
    weights = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, rng.choice([" ", ", ", "_"]).join(rng.choices(words, weights, k=rng.randrange(1, 60)))) for i in range(300)]
    docs += [(400 + i, docs[3][1]) for i in range(15)]  # ties
    docs += [(500, None), (501, ""), (502, "., !"), (503, "w1 " * 5000), (None, docs[4][1]), docs[5], docs[5]]
    items = [(i, " ".join(rng.choices(words, k=rng.randrange(1, 12)))) for i in range(20)]
    items += [(50, docs[3][1]), (51, None), (52, ""), (53, "unknown"), (50, "w2 w2 w3"), (None, "w5 w6")]
    corpus = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, item_id int").repartition(3)
    got = rank_documents(corpus, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(brute_force(docs, items, 10), key=repr)


def test_empty_tables(spark):
    docs = spark.createDataFrame([("a", "one two"), ("b", "three")], "doc_id string, text string")
    items = spark.createDataFrame([(1, "two")], "item_id int, text string")
    assert [r.doc_id for r in rank_documents(docs, items).collect()] == ["a"]
    assert rank_documents(docs.limit(0), items).count() == 0
    assert rank_documents(docs, items.limit(0)).count() == 0


def test_documents_match_sql(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    con = duckdb.connect()
    for table in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
    got = ranking.documents_for_benchmark(spark, folder)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert_same_rows(got.collect(), con.execute(ranking.RANKED_DOCUMENTS_SQL).fetchall())
