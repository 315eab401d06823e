import os

import pytest
from pyspark.sql import functions as F

from cytospark.llm.common import held_out_rows
from cytospark.llm.language import document_languages, fit_languages, identify_languages

SAMPLE = {
    "en": ["the cat sat on the mat with that hat", "this is the thing that they think of", "there was nothing then"],
    "fi": ["kissa istui matolla ja katseli ikkunasta", "talossa asuu vanha mies yksin", "sataa taas koko päivän"],
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [(lang, text) for lang, texts in SAMPLE.items() for text in texts] + [(None, "x"), ("en", None), ("en", "12")]
    return fit_languages(spark.createDataFrame(rows, "lang string, text string"), centroids=2)


def test_odd_texts_have_defined_results(spark, model):
    texts = [None, "", "123 !?", "the other thing", "vanha talossa", "日本語の文章です", "the that " * 30000]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id int, text string, lang_pred string")
    got = [tuple(r) for r in identify_languages(docs, model).orderBy("doc_id").drop("text", "doc_id").collect()]
    assert got[:3] == [("und", 0.0, False)] * 3
    assert [g[0] for g in got[3:5]] == ["en", "fi"] and got[3][2] and got[4][2]
    assert not got[5][2]
    assert got[6][0] == "en"


def test_without_training_rows_nothing_is_known(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert identify_languages(docs, fit_languages(docs)).first().lang_pred == "und"


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, folder).where("held_out").join(docs, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] >= 0.98


def test_unlearned_languages_are_rejected_and_known_ones_stay(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    held_out = held_out_rows("doc_id")
    model = fit_languages(docs.where(~held_out))
    for text in (
        "Questa mattina il treno per Milano era in ritardo e molti viaggiatori hanno aspettato sulla banchina fredda.",
        "Vanochtend had de trein naar Utrecht vertraging en veel reizigers stonden te wachten op het koude perron.",
        "Dzisiaj rano pociąg do Krakowa był opóźniony i wielu podróżnych czekało na zimnym peronie.",
        "Tänä aamuna juna Tampereelle oli myöhässä ja monet matkustajat odottivat kylmällä laiturilla.",
    ):
        assert not model.classify(text)[2] and not model.classify(" ".join(text.split()[:5]))[2]
    found = identify_languages(docs.where(held_out), model)
    assert found.agg(F.avg(F.col("lang_accepted").cast("int"))).first()[0] >= 0.995


def test_texts_are_classified_once_when_rows_are_filtered(spark, model, capsys):
    docs = spark.createDataFrame([(1, "the other thing")], "doc_id int, text string")
    identify_languages(docs, model).where("lang_accepted").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
