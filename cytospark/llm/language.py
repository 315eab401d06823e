"""Language identification by nearest centroid.

A text becomes a normalised TF-IDF vector of its hashed letter n-grams. Each
language has several centroids, found by clustering its training texts, since
one language is written in many ways. The nearest centroid by cosine names the
language. A text is rejected if it is farther from it than the language's own
training texts are from each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cytospark.llm.common import held_out_rows
from cytospark.sources.tables import read_table

FEATURES = 1 << 13
CENTROIDS = 3
TEXTS_PER_LANGUAGE = 400
UNKNOWN = "und"
LEAST_SIMILARITY = 0.02  # whatever the training texts say
FARTHEST, ROOM = 0.005, 0.5  # share of training texts ignored as outliers; part of the next one's similarity that is enough
FULL_LENGTH = 150  # different n-grams; with fewer, similarity falls with the square root of their number
_LETTERS = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngram_counts(text: str | None) -> np.ndarray | None:
    """Counts of the hashed two- and three-letter runs of a whole text, word edges included.

    None if the text is null or has no letter.
    """
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = _LETTERS[points]
    if not letters.any():
        return None
    points = np.where(letters, points, 0).astype(np.uint32)
    points = np.concatenate([[0], points[letters | np.concatenate([[False], letters[:-1]])], [0]]).astype(np.uint32)
    pairs = points[:-1] * np.uint32(0x9E3779B1) + points[1:] * np.uint32(0x85EBCA6B)
    triples = pairs[:-1] * np.uint32(0xC2B2AE35) + points[2:] * np.uint32(0x27D4EB2F)
    hashed = np.concatenate([pairs, triples])
    return np.bincount((hashed ^ (hashed >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(19), minlength=FEATURES)


class LanguageModel:
    """Centroids of the known languages over TF-IDF features."""

    def __init__(self, languages: list[str], centroids: np.ndarray, weights: np.ndarray, least: np.ndarray, floor: float):
        self.languages, self.centroids = languages, centroids.astype(np.float32)
        self.weights, self.least, self.floor = weights.astype(np.float32), least, floor

    def vector(self, counts: np.ndarray) -> np.ndarray:
        return _normalised(np.log1p(counts) * self.weights)

    def classify(self, text: str | None) -> tuple[str, float, bool]:
        """Nearest language, cosine to its nearest centroid, and whether that is near enough."""
        counts = ngram_counts(text)
        if counts is None or not self.languages:
            return UNKNOWN, 0.0, False
        near = self.centroids @ self.vector(counts)
        best = int(near.argmax())
        score = float(min(max(near[best], 0.0), 1.0))
        return self.languages[best], score, bool(score >= max(self.floor, self.least[best] * _fullness((counts > 0).sum())))


def _normalised(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-12)


def _fullness(ngrams):
    """How similar a text with so many different n-grams can be expected to be, against a long one."""
    return np.sqrt(np.minimum(ngrams / FULL_LENGTH, 1.0))


def similarity_to_others(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Cosine of each text to its language's nearest centroid, had the text itself not been in it."""
    near = vectors @ centres.T
    nearest = near.argmax(axis=1)
    sums = np.array([vectors[nearest == i].sum(axis=0) for i in range(len(centres))])
    rest = sums[nearest] - vectors
    alone = np.bincount(nearest, minlength=len(centres))[nearest] == 1
    near[np.arange(len(vectors)), nearest] = np.where(alone, 0.0, (_normalised(rest) * vectors).sum(axis=1))
    return near.max(axis=1)


def cluster_centroids(vectors: np.ndarray, k: int, steps: int = 10) -> np.ndarray:
    """Spherical k-means from centres that lie far apart."""
    centres = [_normalised(vectors.mean(axis=0))]
    while len(centres) < min(k, len(vectors)):
        centres.append(vectors[(vectors @ np.array(centres).T).max(axis=1).argmin()])
    centres = np.array(centres)
    for _ in range(steps):
        nearest = (vectors @ centres.T).argmax(axis=1)
        centres = np.array([vectors[nearest == i].mean(axis=0) if (nearest == i).any() else c for i, c in enumerate(centres)])
        centres = _normalised(centres)
    return centres


def _training_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [(lang, ngram_counts(text)) for lang, text in zip(batch["lang"], batch["text"], strict=True)]
        kept = [(lang, counts) for lang, counts in found if counts is not None]
        yield pd.DataFrame(
            {
                "lang": [lang for lang, _ in kept],
                "features": [np.flatnonzero(c).astype(np.int32) for _, c in kept],
                "counts": [c[c > 0].astype(np.int32) for _, c in kept],
            }
        )


def fit_languages(
    labelled: DataFrame,
    text: str = "text",
    lang: str = "lang",
    texts_per_language: int = TEXTS_PER_LANGUAGE,
    centroids: int = CENTROIDS,
    least_similarity: float = LEAST_SIMILARITY,
) -> LanguageModel:
    """Fit on at most ``texts_per_language`` texts of each language, drawn by a hash of the text.

    Rows with a null language or a text without letters are left out. The
    driver receives n-gram counts, no texts. How near a text must be follows for
    each language from these texts; it is never under ``least_similarity``.
    """
    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang is not null and text is not null")
    rows = rows.withColumn("draw", F.xxhash64("text"))
    # Hashes are spread evenly, so the lowest ones of a common language lie below a share of the range.
    numbers = rows.groupBy("lang").agg(F.approx_count_distinct("draw").alias("texts"))
    share = F.least(F.lit(1.0), 2.0 * texts_per_language / F.col("texts"))
    limits = numbers.select("lang", ((share - 0.5) * 2.0**64).cast("long").alias("limit"))
    low = rows.join(F.broadcast(limits), "lang").where("draw <= limit").dropDuplicates(["lang", "draw"])
    drawn = Window.partitionBy("lang").orderBy("draw")
    chosen = low.withColumn("n", F.row_number().over(drawn)).where(F.col("n") <= texts_per_language)
    sample = chosen.select("lang", "text").mapInPandas(_training_counts, "lang string, features array<int>, counts array<int>")
    found = sorted(sample.collect(), key=lambda r: (r.lang, r.features, r.counts))
    counts = np.zeros((len(found), FEATURES), np.float32)
    for i, row in enumerate(found):
        counts[i, row.features] = row.counts
    weights = np.log((1 + len(found)) / (1 + (counts > 0).sum(axis=0))) + 0.1
    vectors = _normalised(np.log1p(counts) * weights)
    names, centres, least = [], [], []
    for name in sorted({r.lang for r in found}):
        rows = np.array([r.lang == name for r in found])
        own = cluster_centroids(vectors[rows], centroids)
        near = similarity_to_others(vectors[rows], own) / _fullness((counts[rows] > 0).sum(axis=1))
        least += [ROOM * float(np.quantile(near, FARTHEST))] * len(own)
        names += [name] * len(own)
        centres.append(own)
    stacked = np.concatenate(centres) if centres else np.zeros((0, FEATURES))
    return LanguageModel(names, stacked, weights, np.array(least), least_similarity)


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text", prefix: str = "lang_") -> DataFrame:
    """Add ``<prefix>pred``, ``<prefix>score`` and ``<prefix>accepted`` to each row.

    Null texts and texts without a letter are ``und``, score 0, not accepted.
    Columns that already have these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("pred string, score double, accepted boolean")
    def classify(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.classify(t) for t in texts], columns=["pred", "score", "accepted"])

    # Deterministic functions are called again for a filter on their result, by a second Python worker in each task.
    found = docs.withColumn("__language", classify.asNondeterministic()(F.col(text)))
    for name in ("pred", "score", "accepted"):
        found = found.withColumn(prefix + name, F.col(f"__language.{name}"))
    return found.drop("__language")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document of ``folder``, learned from two thirds of them."""
    docs = read_table(spark, folder, "documents")
    held_out = held_out_rows("doc_id")
    model = fit_languages(docs.where(~held_out))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), "lang_accepted"
    )
