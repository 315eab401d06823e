"""Exact search for the vectors with the largest inner products.

Each vector is summarised by the means and deviations of its segments, first
over few long segments, then over more short ones. They give a lower bound on
the distance of two vectors and, with their lengths, an upper bound on the
inner product. Candidates whose bound falls below the k-th best score known are
dropped level by level; only the survivors are compared in full.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cytospark.sources.tables import read_table

SCALE = 1024
LEVELS = (1, 4, 16)
QUERY_BLOCK, VECTOR_BLOCK = 2048, 16_384


def segment_features(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each segment, scaled so that the dot product of
    two such rows is an upper bound on the vectors' inner product."""
    parts = np.array_split(vectors, min(segments, vectors.shape[1]), axis=1)
    sizes = np.sqrt([p.shape[1] for p in parts])
    means = np.stack([p.mean(axis=1) for p in parts], axis=1)
    deviations = np.stack([p.std(axis=1) for p in parts], axis=1)
    return np.concatenate([means * sizes, deviations * sizes], axis=1)


def best_matches(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> list[tuple]:
    """(query, id, score) of each query's ``k`` largest inner products among ``vectors``; ties go to smaller ids."""
    found = []
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    levels = [(segment_features(queries, n), segment_features(vectors, n)) for n in LEVELS]
    coarse = levels[0][0] @ levels[0][1].T
    for i, query in enumerate(queries):
        bounds = coarse[i]
        own = ids == query_ids[i]
        likely = np.argpartition(-bounds, min(2 * k, len(ids) - 1))[: 2 * k + 1]
        scores = vectors[likely[~own[likely]]] @ query
        least = np.sort(scores)[-k] if len(scores) >= k else -np.inf
        left = np.flatnonzero(~own)
        for ours, theirs in levels:
            upper = theirs[left] @ ours[i]
            left = left[upper + 1e-9 * np.abs(upper) + 1e-3 >= least]
        scores = vectors[left] @ query
        best = np.argsort(-scores, kind="stable")[:k]
        found += [(query_ids[i], ids[left[b]], int(scores[b])) for b in best]
    return found


def search_vectors(df: DataFrame, queries: str, k: int = 10, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` best matches of each query row: (query_id, rank, key, score).

    ``queries`` is an SQL condition that picks the query rows; candidates are
    all other rows. Components are compared as floor(1024 x), and the score is
    their inner product, exact while it stays below 2**53. Ties go to smaller
    keys. Null vectors and those with null or non-finite components take no
    part, rows with a null key neither; shorter vectors are continued by
    zeros. Other columns are ignored.

    Queries meet all rows in blocks, so each task has a bounded number of both.
    """
    finite = F.forall(F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = df.where(finite & F.col(key).isNotNull()).select(
        F.col(key).alias("id"),
        F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * SCALE).cast("double")).alias("vector"),
        F.coalesce(F.expr(queries), F.lit(False)).alias("is_query"),
    )
    numbers = usable.agg(F.count("*"), F.coalesce(F.sum(F.col("is_query").cast("long")), F.lit(0))).first()
    vector_blocks, query_blocks = 1 + numbers[0] // VECTOR_BLOCK, 1 + numbers[1] // QUERY_BLOCK

    def dealt(rows: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other)
        return rows.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias(own), every)

    asked = dealt(usable.where("is_query"), "query_block", query_blocks, "vector_block", vector_blocks)
    stock = dealt(usable, "vector_block", vector_blocks, "query_block", query_blocks)

    def compare(ours: pd.DataFrame, theirs: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(ours) and len(theirs):
            width = max(max(map(len, ours["vector"])), max(map(len, theirs["vector"])), 1)
            left, right = (
                np.stack([np.pad(v, (0, width - len(v))) for v in part["vector"]]) for part in (ours, theirs)
            )
            found = best_matches(ours["id"].to_numpy(), left, theirs["id"].to_numpy(), right, k)
        return pd.DataFrame(found, columns=["query_id", "id", "score"])

    id_type = dict(usable.dtypes)["id"]
    blocks = ["query_block", "vector_block"]
    best = (
        asked.groupBy(*blocks)
        .cogroup(stock.groupBy(*blocks))
        .applyInPandas(compare, f"query_id {id_type}, id {id_type}, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(key), "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth vector of ``folder`` among all others."""
    return search_vectors(read_table(spark, folder, "embeddings"), "vec_id % 100 = 0")
