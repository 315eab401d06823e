import os
import random
import time

import pytest

from cytospark.llm.toxicity import SYMBOLS, ToxicityModel, attack_factors, document_toxicity, fit_toxicity, labelled_sample, score_toxicity

# All sentences are made up for these tests.
MODEL = ToxicityModel({"idiot": 1.0, "idi": 0.1}, slope=4, middle=0.9)


@pytest.mark.parametrize(
    ("text", "weight"),
    [
        ("An idiot.", 1.0), ("You idiots!", 1.2), ("It is not an idiot", 0.5), ("They said: an idiot", 1.0),
        ("She called him an idiot", 1.2 * 0.6), ("nonidiot", 0.0), (None, 0.0), ("", 0.0), ("idiot. not so", 1.0),
        ("I will find you.", 1.0), ("She wrote: one. Wrote he will find you", 1.6 - 1.0), ("Du Idiot!", 1.2), ("Ce n'est pas un idiot", 0.5),
    ],
)
def test_context_changes_the_weight(text, weight):
    assert MODEL.weigh(text) == pytest.approx(weight)


def test_composed_grammar_matches_its_rules():
    rng = random.Random(8)
    for _ in range(500):
        clause = rng.choices(SYMBOLS, k=rng.randrange(12))
        for i, (symbol, factor) in enumerate(zip(clause, attack_factors(clause), strict=True)):
            before = clause[:i]
            expected = 1.0
            if symbol in ("insult", "threat"):
                expected *= 0.5 if "negation" in before[-3:] else 1.0
                expected *= 0.6 if "report" in before else 1.0
            if symbol == "insult" and "target" in before:
                expected *= 1.2
            assert factor == pytest.approx(expected)


def test_time_grows_with_the_length_of_a_text():
    def seconds(text):
        began = time.process_time()
        MODEL.weigh(text)
        return time.process_time() - began

    clause = "you are an idiot, they said, and so on; "
    seconds(clause)
    assert seconds(clause * 50_000) < 60 * seconds(clause * 2500)  # 20 times the text


def test_sample_takes_equal_texts_once(spark):
    docs = spark.createDataFrame([(i, f"text {max(i, 50)}") for i in range(90)] + [(None, "no key"), (95, None)], "doc_id int, text string")
    labels = spark.createDataFrame([(i, int(i % 2 == 0 or i < 50)) for i in range(96)] + [(None, 1)], "doc_id int, toxic int")
    rows = labelled_sample(docs, labels, "doc_id", "text", "toxic", 10).collect()
    assert len(rows) == len(set(rows)) == 30 and sum(r.toxic for r in rows) == 10


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "idiot " * 50_000, "x")], "id int, text string, toxicity string")
    got = [r.toxicity for r in score_toxicity(docs, MODEL).orderBy("id").collect()]
    assert got[0] == got[1] < 0.1 and got[2] > 0.99
    unlabelled = spark.createDataFrame([], "id int, toxic int")
    assert score_toxicity(docs, fit_toxicity(docs, unlabelled, "id")).count() == 3


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = document_toxicity(spark, folder).where("held_out").join(labels, "doc_id").collect()
    hits = sum(r.predicted and r.toxic for r in rows)
    assert hits >= 0.8 * sum(r.toxic for r in rows)  # some toxic labels stand on texts without any attack
    assert hits >= 0.9 * sum(r.predicted for r in rows)
