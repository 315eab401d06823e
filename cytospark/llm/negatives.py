"""Hard negatives for contrastive training: rows of another label that score
almost as high for an anchor as its positives do.

Vectors are packed into R-trees by the sort-tile-recursive scheme, one tree per
block. A tree node's bounding box gives an interval for each coordinate's share
of an inner product, and the sums of their ends bound the scores of all vectors
in the box. A best-first queue takes the boxes in order of their upper bound,
and leaves out those outside the wanted scores or strictly below the k-th best
score known.
"""

from __future__ import annotations

from collections.abc import Callable
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cytospark.llm.common import stored

SCALE = 256
LEAF, FAN_OUT = 256, 16
QUERY_BLOCK, VECTOR_BLOCK = 4096, 8192


def tiles(vectors: np.ndarray, rows: np.ndarray, size: int, axis: int = 0) -> list[np.ndarray]:
    """``rows`` cut into tiles of at most ``size``: sorted by one coordinate and sliced, then each slice by the next."""
    if len(rows) <= size:
        return [rows]
    number = -(-len(rows) // size)
    slices = max(2, round(number ** (1 / max(vectors.shape[1] - axis, 1))))
    order = rows[np.argsort(vectors[rows, axis % vectors.shape[1]], kind="stable")]
    per_slice = size * -(-number // slices)
    return [t for at in range(0, len(order), per_slice) for t in tiles(vectors, order[at : at + per_slice], size, axis + 1)]


class RTree:
    """Bounding boxes over vectors: ``children[n]`` are the nodes in node n, or for a leaf its vectors' rows."""

    def __init__(self, vectors: np.ndarray):
        leaves = tiles(vectors, np.arange(len(vectors)), LEAF)
        self.children, self.leaves = list(leaves), len(leaves)
        self.low = np.stack([vectors[rows].min(axis=0) for rows in leaves])
        self.high = np.stack([vectors[rows].max(axis=0) for rows in leaves])
        level = np.arange(len(leaves))
        while len(level) > FAN_OUT:
            centres = (self.low[level] + self.high[level]) / 2
            groups = [level[t] for t in tiles(centres, np.arange(len(level)), FAN_OUT)]
            level = np.arange(len(self.children), len(self.children) + len(groups))
            self.children += groups
            self.low = np.concatenate([self.low, [self.low[g].min(axis=0) for g in groups]])
            self.high = np.concatenate([self.high, [self.high[g].max(axis=0) for g in groups]])
        self.top = level

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest score that a vector in each node can have, one row per query."""
        up, down = np.maximum(queries, 0), np.minimum(queries, 0)
        return up @ self.low.T + down @ self.high.T, up @ self.high.T + down @ self.low.T


class Best:
    """The k best (score, id) so far within [low, high]; ties go to smaller ids."""

    def __init__(self, k: int, low: float = -np.inf, high: float = np.inf):
        self.k, self.low, self.high = k, low, high
        self.least = low  # scores strictly below this cannot enter
        self.scores, self.ids = np.zeros(0), None

    def wants(self, low: float, high: float) -> bool:
        return high >= self.least and low <= self.high

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = (scores >= self.least) & (scores <= self.high)
        if not good.any():
            return
        self.scores = np.concatenate([self.scores, scores[good]])
        self.ids = ids[good] if self.ids is None else np.concatenate([self.ids, ids[good]])
        order = np.lexsort((self.ids, -self.scores))[: self.k]
        self.scores, self.ids = self.scores[order], self.ids[order]
        if len(order) == self.k:
            self.least = max(self.low, self.scores[-1])


def search_tree(tree: RTree, low: np.ndarray, high: np.ndarray, visit: Callable[[np.ndarray], tuple], best: list[Best]) -> None:
    """Fill ``best`` with one query's results. ``low`` and ``high`` bound each node's scores; ``visit`` scores a leaf's rows."""
    queue = [(-high[n], n) for n in tree.top]
    heapify(queue)
    while queue:
        upper, node = heappop(queue)
        if not any(b.wants(low[node], -upper) for b in best):
            continue
        if node < tree.leaves:
            scores, ids = visit(tree.children[node])
            for b in best:
                b.add(scores, ids)
        else:
            for child in tree.children[node]:
                heappush(queue, (-high[child], child))


def _stacked(vectors: pd.Series, width: int) -> np.ndarray:
    return np.stack([np.pad(v, (0, width - len(v))) for v in vectors])


def _searched(queries: DataFrame, rows: DataFrame, same_label: bool, k: int) -> DataFrame:
    """For each wanted score range the ``k`` best rows of every block: (anchor, positive, positive_score, id, score).

    ``queries`` holds (anchor, vector, label, wanted), where ``wanted`` lists
    (positive, positive_score, low, high). Queries and rows meet in blocks, so a
    task has a bounded number of both.
    """
    vector_blocks, query_blocks = 1 + rows.count() // VECTOR_BLOCK, 1 + queries.count() // QUERY_BLOCK

    def dealt(frame: DataFrame, key: str, own: str, blocks: int, other: str, others: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other)
        # Both sides come from one table; new names for its columns keep the groups' columns apart.
        columns = [F.col(c).alias(c) for c in frame.columns]
        return frame.select(*columns, F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int").alias(own), every)

    asked = dealt(queries, "anchor", "query_block", query_blocks, "vector_block", vector_blocks)
    stock = dealt(rows, "id", "vector_block", vector_blocks, "query_block", query_blocks)

    def compare(ours: pd.DataFrame, theirs: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(ours) and len(theirs):
            width = max(max(map(len, ours["vector"])), max(map(len, theirs["vector"])), 1)
            left, right = _stacked(ours["vector"], width), _stacked(theirs["vector"], width)
            ids, labels = theirs["id"].to_numpy(), theirs["label"].to_numpy()
            tree = RTree(right)
            low, high = tree.bounds(left)
            slack = 1e-9 * np.abs(left).sum(axis=1, keepdims=True) * np.abs(right).max() + 1e-3
            low, high = low - slack, high + slack
            for i, (anchor, label, wanted) in enumerate(zip(ours["anchor"], ours["label"], ours["wanted"], strict=True)):

                def visit(held: np.ndarray) -> tuple:
                    held = held[((labels[held] == label) == same_label) & (ids[held] != anchor)]
                    return right[held] @ left[i], ids[held]

                best = [Best(k, w["low"], w["high"]) for w in wanted]
                search_tree(tree, low[i], high[i], visit, best)
                for w, b in zip(wanted, best, strict=True):
                    found += [(anchor, w["positive"], w["positive_score"], id_, int(s)) for s, id_ in zip(b.scores, b.ids if b.ids is not None else ())]
        return pd.DataFrame(found, columns=["anchor", "positive", "positive_score", "id", "score"], dtype=object)

    id_type = rows.schema["id"].dataType.simpleString()
    schema = f"anchor {id_type}, positive {id_type}, positive_score long, id {id_type}, score long"
    blocks = ["query_block", "vector_block"]
    return asked.groupBy(*blocks).cogroup(stock.groupBy(*blocks)).applyInPandas(compare, schema)


def _ranked(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_negatives(
    df: DataFrame,
    anchors: str,
    positives: int = 5,
    negatives: int = 3,
    least_percent: int = 50,
    most_percent: int = 95,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """Hard negatives: (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``anchors`` is an SQL condition that picks the anchor rows. Components are
    compared as floor(256 x), and a score is the inner product with the anchor,
    exact while it stays below 2**53. An anchor's positives are the highest-scoring
    other rows of its label; for each of them the highest-scoring rows of
    other labels follow whose score is ``least_percent`` to ``most_percent`` of the
    positive's, both included. Ties go to smaller keys. A positive that scores
    below 0 has no negatives.

    Rows with a null key, label or vector, or with null or non-finite
    components, take no part; shorter vectors are continued by zeros. Of rows
    with equal keys one takes part, that with the smallest vector and label. Other columns
    are ignored.
    """
    finite = F.forall(F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = df.where(finite & F.col(key).isNotNull() & F.col(label).isNotNull()).select(
        F.col(key).alias("id"),
        F.struct(
            F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * SCALE).cast("double")).alias("vector"),
            F.col(label).alias("label"),
            F.coalesce(F.expr(anchors), F.lit(False)).alias("is_anchor"),
        ).alias("row"),
    )
    rows = stored(usable.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"), "negative-rows")
    asked = rows.where("is_anchor").select(F.col("id").alias("anchor"), "vector", "label")

    id_type = rows.schema["id"].dataType.simpleString()
    wanted = f"array<struct<positive: {id_type}, positive_score: bigint, low: double, high: double>>"
    anything = F.expr(f"cast(array(struct(null, 0L, double('-infinity'), double('infinity'))) as {wanted})")
    near = _ranked(_searched(asked.withColumn("wanted", anything), rows.drop("is_anchor"), True, positives), ["anchor"], positives)
    # Integer scores between the bounds, so both are rounded inwards.
    window = F.struct(
        F.col("id").alias("positive"),
        F.col("score").alias("positive_score"),
        F.ceil(F.col("score") * least_percent / 100).cast("double").alias("low"),
        F.floor(F.col("score") * most_percent / 100).cast("double").alias("high"),
    )
    ranges = stored(near.where("score >= 0").groupBy("anchor").agg(F.collect_list(window).alias("wanted")), "negative-ranges")
    hard = _searched(asked.join(ranges, "anchor"), rows.drop("is_anchor"), False, negatives)
    return _ranked(hard, ["anchor", "positive"], negatives).select(
        F.col("anchor").alias("anchor_id"),
        F.col("positive").alias("positive_id"),
        "rank",
        F.col("id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
