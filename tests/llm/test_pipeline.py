import os

from corpus_pipeline import STAGES, run


def test_stages_leave_clean_documents_and_drop_copies(spark, tmp_path):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    extra = docs.where("doc_id < 3").selectExpr("doc_id + 100000 doc_id", "text", "lang", "source", "n_chars")
    odd = spark.createDataFrame([(200000, None, None, None, None), (200001, "", "en", "s", 0)], docs.schema)
    docs = docs.union(extra).union(odd)
    for name, stage in STAGES[:3]:
        before, docs = docs, stage(spark, docs, folder).cache()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        assert docs.join(before, "doc_id", "left_anti").count() == 0
        if name == "language identification":
            assert docs.where("doc_id >= 200000").count() == 0
        if name == "near-duplicate removal":
            assert docs.where("doc_id >= 100000").count() == 0
    assert docs.where("text rlike 'AKIA[A-Z0-9]{16}'").count() == 0


def test_run_gives_full_sequences(spark):
    rows = run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")).collect()
    lengths = {}
    for r in rows:
        lengths[r.sequence_id] = lengths.get(r.sequence_id, 0) + len(r.ids)
    assert len(lengths) == -(-sum(lengths.values()) // 4096)


def test_repeated_and_null_ids_are_rows_of_their_own(spark):
    texts = {name: " ".join(f"{name}{i}" for i in range(n)) for name, n in (("a", 300), ("b", 40), ("c", 90), ("d", 70))}
    rows = [(1, texts["a"]), (1, texts["a"]), (1, texts["a"]), (1, texts["b"]), (None, texts["c"]), (None, texts["d"])]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    stages = dict(STAGES)
    distinct = stages["near-duplicate removal"](spark, docs, "")
    assert sorted((r.doc_id or 0, r.text) for r in distinct.collect()) == sorted((i or 0, t) for i, t in set(rows))
    for given in (docs, distinct):
        words = sorted(w for r in given.collect() for w in r.text.split())
        assert sorted(w for r in stages["source mixing"](spark, given, "").collect() for w in r.text.split()) == words
