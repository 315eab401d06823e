"""Toxicity scores from a weighted grammar of clauses.

Small transducers read the words of a clause from left to right. The lexicon
turns words into symbols: insults (learned from labelled texts, with weights),
threats, targets, negations and verbs of reported speech. One transducer each
follows who is meant, what is negated and what is only reported, and passes the
symbols on with a factor for attacks. Composed, they are one machine whose
state is that of all three. It gives each attack its weight in the clause; the
weights of a text's clauses then go through a logistic curve fitted on labels.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import product
from math import prod
from typing import NamedTuple

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytospark.llm.common import held_out_rows, stored
from cytospark.sources.tables import read_table

# Words of the grammar in English, German, French and Spanish.
TARGETS = frozenset(
    "you your yours yourself he she they him her them these those people everyone "
    "du dich dir dein deine ihr euch er sie ihn ihm ihnen diese leute alle "
    "tu toi vous ton ta tes votre vos il elle ils elles lui eux ces gens tous "
    "tú ti usted ustedes tus él ella ellos ellas estos esos gente todos".split()
)
NEGATIONS = frozenset(
    "not no never nobody isn't aren't wasn't don't doesn't didn't won't cannot can't "
    "nicht kein keine keinen nie niemals niemand ne pas jamais aucun aucune personne n'est nunca jamás ningún ninguna nadie".split()
)
REPORTS = frozenset(
    "said says say wrote writes called calls claimed claims reported quoted quotes according "
    "sagte sagt schrieb schreibt nannte nennt behauptete laut zitiert dit disait écrit écrivait appelé prétend selon cité "
    "dijo dice escribió escribe llamó llama afirmó según citó".split()
)
THREATS = (
    "kill you", "hurt you", "beat you", "find you", "make you pay", "watch your back",
    "bring dich um", "töte dich", "schlag dich", "finde dich", "mach dich fertig",
    "te tuer", "te frapper", "te retrouver", "te le faire payer",
    "te mato", "matarte", "pegarte", "te voy a encontrar", "vas a pagar",
)

INSULT, THREAT, TARGET, NEGATION, REPORT, OTHER = SYMBOLS = ("insult", "threat", "target", "negation", "report", "other")
AIMED, NEGATED, REPORTED = 1.2, 0.5, 0.6  # factors of an attack's weight
NEGATION_REACH = 3  # words

LABELLED_TEXTS = 3000
STEM_LETTERS = range(3, 9)
COMMON_TEXTS, LEAST_PURE = 20, 0.97
SURE_TEXTS = 5  # a stem found in so many toxic texts has half the full weight
WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
CLAUSE_END = re.compile(r"[.!?;:\n]")
PREDICT_FROM = 0.7


class Transducer(NamedTuple):
    """From a state and a symbol to the next state and a factor; the symbol itself is passed on."""

    start: object
    arcs: dict[tuple[object, str], tuple[object, float]]


def target_transducer() -> Transducer:
    """Insults count more once someone is meant; threats name their target themselves."""
    arcs = {(aimed, s): (aimed or s == TARGET, AIMED if aimed and s == INSULT else 1.0) for aimed in (False, True) for s in SYMBOLS}
    return Transducer(False, arcs)


def negation_transducer() -> Transducer:
    """Attacks within a few words after a negation count less; the state is the number of words it still reaches."""
    arcs = {}
    for left, s in product(range(NEGATION_REACH + 1), SYMBOLS):
        negated = left > 0 and s in (INSULT, THREAT)
        arcs[left, s] = (NEGATION_REACH if s == NEGATION else max(left - 1, 0), NEGATED if negated else 1.0)
    return Transducer(0, arcs)


def report_transducer() -> Transducer:
    """Attacks after a verb of reported speech count less, to the end of the clause."""
    arcs = {(told, s): (told or s == REPORT, REPORTED if told and s in (INSULT, THREAT) else 1.0) for told in (False, True) for s in SYMBOLS}
    return Transducer(False, arcs)


def compose(*machines: Transducer) -> Transducer:
    """One machine that runs all of them in a row: its state is theirs, its factor their product."""
    start = tuple(m.start for m in machines)
    arcs, open_ = {}, [start]
    seen = {start}
    while open_:
        state = open_.pop()
        for symbol in SYMBOLS:
            steps = [m.arcs[s, symbol] for m, s in zip(machines, state, strict=True)]
            following = tuple(s for s, _ in steps)
            arcs[state, symbol] = following, prod(f for _, f in steps)
            if following not in seen:
                seen.add(following)
                open_.append(following)
    return Transducer(start, arcs)


GRAMMAR = compose(target_transducer(), negation_transducer(), report_transducer())


def word_symbol(word: str) -> str:
    return NEGATION if word in NEGATIONS else REPORT if word in REPORTS else TARGET if word in TARGETS else OTHER


def attack_factors(symbols: list[str]) -> list[float]:
    """Factor of each symbol of a clause, as the composed grammar reads it."""
    state, factors = GRAMMAR.start, []
    for symbol in symbols:
        state, factor = GRAMMAR.arcs[state, symbol]
        factors.append(factor)
    return factors


class ToxicityModel:
    """Weighted stems of insults, and the curve from a text's total weight to its score."""

    def __init__(self, stems: dict[str, float], slope: float = 1.0, middle: float = 1.0):
        self.stems, self.slope, self.middle = stems, slope, middle
        self.finder = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"finder": None}

    def _attacks(self, text: str) -> dict[int, tuple[float, str]]:
        """Weight and kind of the attack that begins at each place; its heaviest stem counts."""
        if self.finder is None:
            self.finder = ahocorasick.Automaton()
            for stem, weight in self.stems.items():
                self.finder.add_word(stem, (len(stem), weight, INSULT))
            for phrase in THREATS:
                self.finder.add_word(phrase, (len(phrase), 1.0, THREAT))
            self.finder.make_automaton()
        found: dict[int, tuple[float, str]] = {}
        for last, (length, weight, kind) in self.finder.iter(text):
            start = last + 1 - length
            if not start or not text[start - 1].isalpha():
                found[start] = max(found.get(start, (0.0, kind)), (weight, kind))
        return found

    def weigh(self, text: str | None) -> float:
        """Total weight of the attacks in all clauses of a whole text."""
        lowered = (text or "").lower()
        attacks = self._attacks(lowered)
        places = sorted(attacks)
        total, done = 0.0, 0
        clause_end = -1
        while done < len(places):
            # The clause begins after the last mark before the attack; the previous clause's end is one.
            before = max(lowered.rfind(mark, max(clause_end, 0), places[done]) for mark in ".!?;:\n") + 1
            after = CLAUSE_END.search(lowered, places[done])
            clause_end = after.start() if after else len(lowered)
            words = list(WORD.finditer(lowered, before, clause_end))
            held = places[done : (done := bisect_left(places, clause_end, done + 1))]
            symbols = [attacks[m.start()][1] if m.start() in attacks else word_symbol(m[0]) for m in words]
            factors = dict(zip([m.start() for m in words], attack_factors(symbols), strict=True))
            total += sum(attacks[at][0] * factors.get(at, 1.0) for at in held)
        return total

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * (self.weigh(text) - self.middle), -30, 30))))


def _stem_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: dict[int, Counter] = {0: Counter(), 1: Counter()}

    def drained() -> pd.DataFrame:
        rows = [(stem, label, n) for label, found in counts.items() for stem, n in found.items()]
        for found in counts.values():
            found.clear()
        return pd.DataFrame(rows, columns=["stem", "toxic", "texts"])

    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
            words = {m[0] for m in WORD.finditer(text.lower())}
            counts[int(toxic)].update({w[:n] for w in words for n in STEM_LETTERS if n <= len(w)})
            if sum(map(len, counts.values())) > 500_000:
                yield drained()
    yield drained()


def labelled_sample(docs: DataFrame, labels: DataFrame, key: str, text: str, toxic: str, labelled_texts: int) -> DataFrame:
    """(text, toxic) of at most ``labelled_texts`` different toxic and twice as many other texts, drawn by a hash.

    Keys, labels and hashes alone are joined and ranked; only the chosen texts are then fetched.
    """
    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(text).alias("draw")).where("text is not null")
    marks = labels.select(F.col(key).alias("key"), F.col(toxic).cast("int").alias("toxic")).where("toxic in (0, 1)")
    different = source.select("key", "draw").join(marks, "key").groupBy("toxic", "draw").agg(F.min("key").alias("key"))
    chosen = stored(
        different.where("toxic = 1").orderBy("draw").limit(labelled_texts)
        .union(different.where("toxic = 0").orderBy("draw").limit(2 * labelled_texts)),
        "toxicity-draw",
    )
    fetched = source.join(F.broadcast(chosen), ["key", "draw"])  # at most three times ``labelled_texts`` rows
    return stored(fetched.groupBy("draw", "toxic").agg(F.first("text").alias("text")).repartition(16, "draw"), "toxicity-sample")


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    toxic: str = "toxic",
    labelled_texts: int = LABELLED_TEXTS,
) -> ToxicityModel:
    """Learn insults from the texts of ``docs`` that ``labels`` marks 0 or 1.

    Uses at most ``labelled_texts`` toxic and twice as many other texts. Equal
    texts count once. A stem is an insult if it occurs in toxic texts alone, and in
    so many of them that chance explains few of the stems found as often; a
    stem of ``COMMON_TEXTS`` or more may have a few other texts. Rows with a
    null key, text or label are left out.
    """
    sample = labelled_sample(docs, labels, key, text, toxic, labelled_texts)
    sizes = {r.toxic: r.n for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    positive, negative = sizes.get(1, 0), sizes.get(0, 0)
    if not positive or not negative:
        return ToxicityModel({})
    share = positive / (positive + negative)
    stems = stored(
        sample.select("text", "toxic").mapInPandas(_stem_counts, "stem string, toxic int, texts long")
        .groupBy("stem")
        .agg(F.sum(F.col("texts") * F.col("toxic")).alias("toxic"), F.sum("texts").alias("texts")),
        "toxicity-stems",
    )
    pure = F.col("toxic") >= F.when(F.col("texts") >= COMMON_TEXTS, LEAST_PURE).otherwise(1.0) * F.col("texts")
    by_size = stems.groupBy("texts").agg(F.count("*").alias("stems"), F.sum(pure.cast("int")).alias("pure")).collect()
    telling = [r.texts for r in by_size if r.pure and r.stems * share ** (LEAST_PURE * r.texts) <= 0.02 * r.pure]
    found = stems.where(pure & F.col("texts").isin(telling)).collect()  # stems of the bounded sample
    model = ToxicityModel({r.stem: (r.toxic / r.texts) ** 2 * r.toxic / (r.toxic + SURE_TEXTS) for r in found})

    @F.pandas_udf("double")
    def weigh(texts: pd.Series) -> pd.Series:
        return texts.map(model.weigh)

    weights = np.array([(r.weight, r.toxic) for r in sample.select(weigh("text").alias("weight"), "toxic").collect()])
    return ToxicityModel(model.stems, *_fitted_curve(weights[:, 0], weights[:, 1]))


def _fitted_curve(weights: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and middle of the curve that separates the labels best, among a grid, by log loss."""
    best = (np.inf, 4.0, 0.5)
    for middle in np.arange(0.1, 5.05, 0.1):
        for slope in (1, 2, 4, 8):
            z = np.clip(slope * (weights - middle), -30, 30)
            loss = np.mean(np.log1p(np.exp(np.where(toxic == 1, -z, z)))) + 1e-3 * slope
            best = min(best, (loss, float(slope), float(middle)))
    return best[1:]


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", output: str = "toxicity") -> DataFrame:
    """Add ``output``, from 0 to 1, to each row; null and empty texts get the lowest score."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in texts], dtype="float64")

    return docs.withColumn(output, score(F.col(text)))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document of ``folder``, learned from the labels of two thirds of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(~held_out_rows("doc_id")).select("doc_id", "toxic")
    scored = score_toxicity(docs, fit_toxicity(docs, labels))
    return scored.select(
        "doc_id",
        held_out_rows("doc_id").alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= PREDICT_FROM).cast("int").alias("predicted"),
    )
