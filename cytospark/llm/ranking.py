"""Ranked lexical search: the documents that best match the words of short texts.

A document is a vector of term impacts, a query a vector of term weights, and
the score their inner product. Documents are ordered by the length of their
vectors and cut into buckets. For each query, a bucket whose longest vector is
too short to reach the k-th best score known is skipped whole, by the
Cauchy-Schwarz inequality. In the others, the coordinates of the query's
heaviest terms and the length of the rest bound each document's score from
above, and only documents whose bound suffices are scored, in integers.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cytospark.llm.common import stored
from cytospark.sources.tables import read_table

BUCKET = 512
FOCUS = 4
QUERY_ROWS, QUERY_CHARS = 2048, 16_000_000  # queries searched together
IMPACT, LENGTH_SHARE = 1_000_000_000, 75

# Terms are runs of digits, letters and characters beyond ASCII; A to Z become lower case.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if chr(b).isalnum() or b > 127 else 32 for b in range(256))

RANKED_DOCUMENTS_SQL = r"""
WITH terms AS (
  SELECT doc_id, unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM documents
),
sizes AS (SELECT doc_id, count(*) AS n FROM terms GROUP BY doc_id),
totals AS (SELECT count(*) AS documents, CAST(sum(n) AS BIGINT) AS length FROM sizes),
found AS (SELECT doc_id, term, count(*) AS tf FROM terms GROUP BY ALL),
weights AS (
  SELECT term, CAST(floor(1000 * ln((2 * documents + 2) / (2 * count(*) + 1))) AS BIGINT) AS weight
  FROM found, totals GROUP BY term, documents
),
asked AS (
  SELECT item_id, unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM benchmark
),
scores AS (
  SELECT item_id, doc_id,
         CAST(sum(weight * ((1000000000 * tf) // (1000 * tf + 8 * (25 + (75 * n * documents) // length)))) AS BIGINT) AS score
  FROM asked JOIN weights USING (term) JOIN found USING (term) JOIN sizes USING (doc_id), totals
  GROUP BY item_id, doc_id
)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INTEGER) AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""


def terms_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(TERM_BYTES).split()


@dataclass
class Query:
    """A query's terms, heaviest coordinate first."""

    terms: np.ndarray
    weights: np.ndarray  # weight of a term times its occurrences in the query
    coordinates: np.ndarray
    length: float
    rest: float  # length without the first FOCUS coordinates


class Impacts:
    """What all documents' vectors depend on: the query terms' weights, and the corpus's size."""

    def __init__(self, queries: list[Counter], vocabulary: dict[bytes, int], frequencies: np.ndarray, documents: int, length: int):
        self.documents, self.length = documents, length
        self.weights = np.array([int(1000 * log((2 * documents + 2) / (2 * int(df) + 1))) for df in frequencies], np.int64)
        # The square root of a term's weight is a factor of both vectors, so common terms lengthen neither.
        self.roots = np.sqrt(self.weights)
        self.queries = [self._query(q, vocabulary) for q in queries]

    def _query(self, counts: Counter, vocabulary: dict[bytes, int]) -> Query:
        terms = np.array([vocabulary[t] for t in counts], np.int64)
        times = np.array(list(counts.values()), np.int64)
        coordinates = times * self.roots[terms]
        order = np.argsort(-coordinates, kind="stable")
        order = order[coordinates[order] > 0]
        terms, times, coordinates = terms[order], times[order], coordinates[order]
        length, rest = np.sqrt((coordinates**2).sum()), np.sqrt((coordinates[FOCUS:] ** 2).sum())
        return Query(terms, times * self.weights[terms], coordinates, float(length), float(rest))

    def of(self, terms: np.ndarray, times: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Impact of each term that occurs ``times`` in a document of ``sizes`` terms."""
        norm = 100 - LENGTH_SHARE + (LENGTH_SHARE * sizes * self.documents) // max(self.length, 1)
        return (IMPACT * times) // (1000 * times + 8 * norm)


class Bucket:
    """Documents of similar vector length, with their entries by document and by term."""

    def __init__(self, counts: np.ndarray, terms: np.ndarray, impacts: np.ndarray, coordinates: np.ndarray, lengths: np.ndarray):
        self.counts, self.terms, self.impacts = counts, terms, impacts
        self.starts = np.cumsum(counts) - counts
        self.lengths, self.longest = lengths, float(lengths.max())
        order = np.argsort(terms, kind="stable")
        self.sorted_terms = terms[order]
        self.rows = np.repeat(np.arange(len(counts)), counts)[order]
        self.coordinates = coordinates[order]

    def within_reach(self, query: Query, least: float) -> np.ndarray:
        """Rows whose score may be ``least`` or more, by their coordinates of the query's heaviest terms."""
        known, squares = np.zeros(len(self.counts)), np.zeros(len(self.counts))
        focus = query.terms[:FOCUS]
        firsts, lasts = np.searchsorted(self.sorted_terms, focus), np.searchsorted(self.sorted_terms, focus, "right")
        for coordinate, first, last in zip(query.coordinates, firsts, lasts):
            values = self.coordinates[first:last]
            known[self.rows[first:last]] += coordinate * values
            squares[self.rows[first:last]] += values**2
        upper = known + query.rest * np.sqrt(np.maximum(self.lengths**2 - squares, 0))
        return np.flatnonzero(upper * (1 + 1e-9) + 1 >= least)

    def scores(self, rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Exact scores; ``weights`` holds the query's weight of every term."""
        counts = self.counts[rows]
        ends = np.cumsum(counts)
        entries = np.arange(ends[-1]) + np.repeat(self.starts[rows] - ends + counts, counts)
        return np.add.reduceat(weights[self.terms[entries]] * self.impacts[entries], ends - counts)


def _buckets(impacts: Impacts, sizes: np.ndarray, counts: np.ndarray, terms: np.ndarray, times: np.ndarray) -> Iterator[tuple[np.ndarray, Bucket]]:
    """Documents with terms, longest vectors first, as (their rows, bucket)."""
    rows = np.repeat(np.arange(len(sizes)), counts)
    values = impacts.of(terms, times, sizes[rows])
    coordinates = values * impacts.roots[terms]
    lengths = np.sqrt(np.bincount(rows, coordinates**2, len(sizes)))
    order = np.argsort(-lengths, kind="stable")
    order = order[lengths[order] > 0]
    starts = np.cumsum(counts) - counts
    for at in range(0, len(order), BUCKET):
        held = order[at : at + BUCKET]
        entries = np.concatenate([np.arange(starts[i], starts[i] + counts[i]) for i in held])
        yield held, Bucket(counts[held], terms[entries], values[entries], coordinates[entries], lengths[held])


def _search_block(docs: DataFrame, texts: list[str | None], k: int) -> DataFrame:
    """(query, key, score): rows among which are the ``k`` best of each text, given by its place in ``texts``."""
    spark = docs.sparkSession
    queries = [Counter(terms_of(t.encode() if t else None)) for t in texts]
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*queries)))}
    known = spark.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = known.value.get
        for batch in batches:
            sizes, offsets, terms, times = [], [0], [], []
            for text in batch["text"].cast(pa.binary()).to_pylist():
                words = terms_of(text)
                found = [i for i in map(number, words) if i is not None]
                ids, counts = np.unique(np.array(found, np.int32), return_counts=True)
                sizes.append(len(words))
                offsets.append(offsets[-1] + len(ids))
                terms.append(ids)
                times.append(counts)
            lists = [
                pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int32), *part]), pa.int32()))
                for part in (terms, times)
            ]
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(sizes, pa.int64()), *lists], ["key", "size", "terms", "times"])

    key_type = docs.schema["key"].dataType.simpleString()
    vectors = stored(docs.mapInArrow(count, f"key {key_type}, size long, terms array<int>, times array<int>").where("size > 0"), "term-counts")
    totals = vectors.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    frequencies = np.zeros(len(vocabulary), np.int64)
    for row in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # at most one row per query term
        frequencies[row.term] = row["count"]
    shared = spark.sparkContext.broadcast(Impacts(queries, vocabulary, frequencies, *totals))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        impacts = shared.value
        best = np.zeros((len(impacts.queries), k), np.int64)  # the highest scores so far, unordered
        weights = np.zeros(len(impacts.weights), np.int64)
        longest = np.array([q.length for q in impacts.queries])
        for batch in batches:
            if not batch.num_rows:
                continue
            places = np.empty(batch.num_rows, np.int64)
            places[pc.sort_indices(batch["key"]).to_numpy()] = np.arange(batch.num_rows)
            counts = pc.list_value_length(batch["terms"]).to_numpy(zero_copy_only=False)
            terms, times = (pc.list_flatten(batch[c]).to_numpy().astype(np.int64) for c in ("terms", "times"))
            found: list[tuple[np.ndarray, ...]] = []
            for held, bucket in _buckets(impacts, batch["size"].to_numpy(), counts, terms, times):
                least = np.maximum(best.min(axis=1), 1)
                for i in np.flatnonzero(longest * bucket.longest * (1 + 1e-9) + 1 >= least):
                    query = impacts.queries[i]
                    rows = bucket.within_reach(query, least[i])
                    if not len(rows):
                        continue
                    weights[query.terms] = query.weights
                    scores = bucket.scores(rows, weights)
                    weights[query.terms] = 0
                    good = scores >= least[i]
                    rows, scores = held[rows[good]], scores[good]
                    top = np.lexsort((places[rows], -scores))[:k]
                    found.append((np.full(len(top), i), rows[top], scores[top]))
                    best[i] = np.sort(np.concatenate([best[i], scores[top]]))[-k:]
            if found:
                query, rows, scores = map(np.concatenate, zip(*found))
                good = scores >= best.min(axis=1)[query]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query[good], pa.int32()), batch["key"].take(pa.array(rows[good])), pa.array(scores[good], pa.int64())],
                    ["query", "key", "score"],
                )

    return vectors.mapInArrow(search, f"query int, key {key_type}, score long")


def rank_documents(
    docs: DataFrame, items: DataFrame, k: int = 10, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """The ``k`` documents that best match each row of ``items``: (item, rank, key, score).

    All arithmetic is on 64-bit integers, with divisions rounded down. A term
    in df of N documents weighs floor(1000 ln((2 N + 2) / (2 df + 1))), and in
    a document of n terms that holds it t times it has the impact 10^9 t / (1000 t + 8 m),
    where m is 25 plus 75 times n over the mean. Only scores above 0 count;
    equal ones are ordered by key, null keys last. Documents without terms
    take no part, and items without terms, or only such as no document holds, have
    no rows. Every row counts, repeated ones too. Names of other columns do not matter.

    Items are searched in blocks of bounded size, each against all documents,
    whose texts are read once per block.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    asked = items.select(F.col(item).alias("item"), F.col(item_text).alias("text"))
    rows, chars = asked.agg(F.count("*"), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    blocks = 1 + max(rows // QUERY_ROWS, chars // QUERY_CHARS)
    asked = stored(asked.repartition(blocks).withColumn("block", F.spark_partition_id()), "search-items")
    results = []
    for block in range(blocks):
        held = asked.where(F.col("block") == block).collect()
        numbers = spark.createDataFrame([(i, r.item) for i, r in enumerate(held)], f"query int, item {asked.schema['item'].dataType.simpleString()}")
        best = _search_block(source, [r.text for r in held], k)
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("key"))
        ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        results.append(ranked.join(F.broadcast(numbers), "query").select(F.col("item").alias(item), "rank", F.col("key").alias(key), "score"))
    return reduce(DataFrame.unionAll, results)


def documents_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents of ``folder`` that best match each benchmark item."""
    return rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
