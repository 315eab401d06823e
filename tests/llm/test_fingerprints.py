import pytest
from pyspark.sql import functions as F

from cytospark.llm.fingerprints import LANES, added, as_text, fingerprints, likeness, removed

WORDS = [f"word{i}," for i in range(400)]
TEXTS = {
    "ab": "first line\nsecond line", "ba": "second line\nfirst line", "a": "first line", "b": "second line",
    "aa": "first line\nfirst line", "null": None, "empty": "", "blank": "\n", "case": "First line",
    "whole": " ".join(WORDS), "half": " ".join(WORDS[:200] + [f"new{i}," for i in range(200)]),
    "other": " ".join(f"other{i}," for i in range(400)), "long": "some words, again\n" * 50_000,
}


@pytest.fixture(scope="module")
def prints(spark):
    docs = spark.createDataFrame([(k, t, 0) for k, t in TEXTS.items()], "name string, text string, phrase int")
    return fingerprints(docs.repartition(5), ["name"]).cache()


def test_equal_multisets_alone_have_equal_fingerprints(prints):
    got = {r.name: tuple(r.fingerprint) for r in prints.collect()}
    assert len(got) == len(TEXTS) and all(len(x) == LANES for x in got.values())
    assert got["ab"] == got["ba"] and got["null"] == got["empty"]
    assert len(set(got.values())) == len(TEXTS) - 2


def test_paragraphs_can_be_added_and_removed(prints):
    rows = prints.groupBy().pivot("name", ["a", "b", "ab", "aa"]).agg(F.first("fingerprint"))
    checks = rows.select(
        added(F.col("a"), F.col("b")) == F.col("ab"),
        removed(F.col("ab"), F.col("a")) == F.col("b"),
        removed(F.col("aa"), F.col("a")) == F.col("a"),
        F.length(as_text(F.col("a"))) == 8 * LANES,
    )
    assert all(checks.first())


def test_likeness_follows_the_shared_phrases(prints):
    rows = prints.groupBy().pivot("name", ["whole", "half", "other", "empty"]).agg(F.first("fingerprint"))
    pairs = [("whole", "whole"), ("whole", "half"), ("whole", "other"), ("whole", "empty")]
    same, half, other, empty = rows.select(*(likeness(F.col(a), F.col(b)) for a, b in pairs)).first()
    assert same == 1 and half == pytest.approx(0.5, abs=0.3) and other < 0.35 and empty < 0.35


def test_parts_of_one_text_and_empty_tables(spark):
    parts = spark.createDataFrame([(1, "x\ny"), (2, "x"), (2, "y"), (None, "x"), (None, "y")], "id long, text string")
    assert len({tuple(r.fingerprint) for r in fingerprints(parts, ["id"]).collect()}) == 1
    assert fingerprints(parts.limit(0), ["id"]).count() == 0
