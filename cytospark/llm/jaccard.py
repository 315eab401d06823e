"""Near-duplicate documents: a similarity join on word shingles.

Texts are compared by the Jaccard similarity of their sets of five-word runs.
Candidates come from a MinHash LSH forest: each tree labels a text with a
sequence of min-hashes, texts sorted by label form a prefix trie, and texts
that share a long prefix are compared first. Prefixes are then shortened until
the length at which a pair at the threshold shares one in some tree with the
wanted recall. Every candidate group is verified exactly on the whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytospark.llm.common import blocked, components, joined_roots, mixed, shingle_hashes, stored, word_hashes
from cytospark.sources.tables import read_table

TREES, DEPTH = 10, 8
BLOCK = 2000
_FACTORS = mixed(np.arange(1, TREES * DEPTH + 1, dtype=np.uint64)) | np.uint64(1)


def shortest_prefix(threshold: float, recall: float) -> int:
    """Longest prefix that pairs at ``threshold`` share in some tree with ``recall``."""
    fits = [d for d in range(1, DEPTH + 1) if 1 - (1 - threshold**d) ** TREES >= recall]
    return max(fits, default=1)


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """One byte of each min-hash of a non-empty set, by tree and depth."""
    least = np.full(TREES * DEPTH, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 512):
        part = shingles[i : i + 512, None] * _FACTORS
        np.minimum(least, (part ^ (part >> np.uint64(32))).min(axis=0), out=least)
    return mixed(least).astype(np.uint16)


def _content(shingles: np.ndarray) -> str:
    """A name that equal sets of shingles share; empty for a text without words."""
    if not len(shingles):
        return ""
    return f"{int(shingles.sum()):016x}{int(mixed(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum()):016x}"


def _signatures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for key, text in zip(batch["id"], batch["text"], strict=True):
            shingles = shingle_hashes(word_hashes(text)[0])
            rows.append((key, _content(shingles), min_hashes(shingles).tobytes() if len(shingles) else None))
        ids, contents, signatures = zip(*rows, strict=True) if rows else ((), (), ())
        yield pd.DataFrame({"id": pd.Series(ids, dtype=object), "content": contents, "signature": signatures})


def _shingle_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The shingle set of each text that stands for its content."""
    for batch in batches:
        sets = [shingle_hashes(word_hashes(text)[0]) for text in batch["text"]]
        wanted = [_content(x) == content for x, content in zip(sets, batch["content"], strict=True)]
        yield batch.drop(columns="text").assign(shingles=[x.tobytes() for x in sets])[wanted]


def _candidate_links(threshold: float, shortest: int):
    """Links that connect the likely near copies in some branches of one tree."""
    least_equal = (threshold - 4 * np.sqrt(threshold * (1 - threshold) / (TREES * DEPTH))) * TREES * DEPTH

    def links(branch: pd.DataFrame) -> pd.DataFrame:
        tree = int(branch["tree"].iat[0])
        signatures = np.stack([np.frombuffer(x, np.uint16) for x in branch["signature"]])
        order = np.lexsort(signatures[:, tree * DEPTH : (tree + 1) * DEPTH].T[::-1])
        signatures, ids = signatures[order], branch["content"].to_numpy()[order]
        own = branch["own_block"].to_numpy()[order]
        across = branch["left_block"].iat[0] != branch["right_block"].iat[0]
        labels = signatures[:, tree * DEPTH : (tree + 1) * DEPTH]
        root = np.arange(len(ids))
        for depth in range(DEPTH, shortest - 1, -1):
            same = (labels[1:, :depth] == labels[:-1, :depth]).all(axis=1)
            bounds = np.flatnonzero(np.concatenate([[True], ~same, [True]]))
            left, right = [], []
            several = np.flatnonzero(np.diff(bounds) > 1)
            for start, end in zip(bounds[several], bounds[several + 1], strict=True):
                if (root[start:end] == root[start]).all():
                    continue
                for i in range(start, end - 1):
                    rest = np.flatnonzero((root[i + 1 : end] != root[i]) & (not across or own[i + 1 : end] != own[i]))
                    rest += i + 1
                    near = rest[(signatures[rest] == signatures[i]).sum(axis=1) >= least_equal]
                    left.append(np.full(len(near), i))
                    right.append(near)
            if left:
                every = np.arange(len(ids))
                root = joined_roots(len(ids), np.concatenate([root, *left]), np.concatenate([every, *right]))
        linked = np.flatnonzero(root != np.arange(len(ids)))
        return pd.DataFrame({"a": ids[root[linked]], "b": ids[linked]})

    return links


def _verified(threshold: float):
    """Exact similarities of one task's texts: links of each text, and pairs that connect the similar ones."""

    def verify(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("content")
        sets = [np.frombuffer(x, np.uint64) for x in group["shingles"]]
        sizes = np.array([len(x) for x in sets])
        ids, own = group["content"].to_numpy(), group["own_block"].to_numpy()
        across = group["left_block"].iat[0] != group["right_block"].iat[0]
        owner = np.repeat(np.arange(len(sets)), sizes)
        _, shared, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        order = np.argsort(shared, kind="stable")
        firsts = np.cumsum(times) - times
        count, left, right = np.zeros(len(sets), np.int64), [], []
        begin = np.cumsum(sizes) - sizes
        for i in range(len(sets)):
            mine = shared[begin[i] : begin[i] + sizes[i]]
            mine = mine[times[mine] > 1]
            runs = times[mine]
            at = np.repeat(firsts[mine] - (np.cumsum(runs) - runs), runs) + np.arange(runs.sum())
            common = np.bincount(owner[order[at]], minlength=len(sets))
            near = common >= threshold * (sizes + sizes[i] - common) - 1e-9
            near[i] = False
            if across:
                near &= own != own[i]
            near = np.flatnonzero(near)
            count[i] = len(near)
            near = near[near > i]
            left.append(np.full(len(near), i))
            right.append(near)
        root = joined_roots(len(sets), np.concatenate(left), np.concatenate(right))
        return pd.DataFrame({"a": ids[root], "b": ids, "links": count})

    return verify


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = 0.8, recall: float = 0.99
) -> DataFrame:
    """One row per document: (key, class_id, n_links, n_copies).

    Documents are in one class when a chain of texts, each at least
    ``threshold`` similar to the next, connects them; ``class_id`` is the
    smallest key of the class. ``n_links`` counts the other distinct texts that
    are similar to the document's own, ``n_copies`` the documents with the same
    set of shingles, itself included. Texts without a word, null ones too, are
    copies of each other; texts under five words are one shingle. Repeated
    rows are copies and stay. Rows with a null key take no part: they come
    back with a null class and no links. Other columns are ignored.

    Copies are grouped before any comparison, and a group of near copies is
    compared in blocks, so no task or list of pairs grows with a group.
    """
    source = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    id_type = dict(source.dtypes)["id"]
    signed = stored(
        source.where("id is not null").mapInPandas(_signatures, f"id {id_type}, content string, signature binary"),
        "jaccard-signatures",
    )
    texts = stored(
        signed.groupBy("content").agg(
            F.min("id").alias("first"), F.count("*").alias("n_copies"), F.first("signature").alias("signature")
        ),
        "jaccard-texts",
    )

    shortest = shortest_prefix(threshold, recall)
    branches = (
        texts.where("signature is not null")
        .select("content", "signature", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"))
        .withColumn("branch", F.expr(f"xxhash64(tree, substring(signature, tree * {2 * DEPTH} + 1, {2 * shortest}))"))
    )
    # Small branches of one tree are compared together: a task call for each would cost more than its work.
    slices = 1 + texts.count() // BLOCK
    small = F.pmod("branch", F.lit(slices))
    candidates = (
        blocked(branches, "branch", "content", BLOCK)
        .withColumn("slice", F.when(F.col("right_block") == 0, small).otherwise(F.col("branch")))
        .groupBy("tree", "slice", "left_block", "right_block")
        .applyInPandas(_candidate_links(threshold, shortest), "a string, b string")
    )
    groups = components(candidates, "jaccard-candidates")

    members = texts.select("content", "first").join(groups, F.col("content") == F.col("node")).drop("node")
    verified = stored(
        source.join(blocked(members, "component", "content", BLOCK), F.col("id") == F.col("first"))
        .drop("id", "first")
        .mapInPandas(
            _shingle_sets,
            "content string, component string, own_block int, left_block int, right_block int, shingles binary",
        )
        .groupBy("component", "left_block", "right_block")
        .applyInPandas(_verified(threshold), "a string, b string, links long"),
        "jaccard-verified",
    )
    links = verified.groupBy(F.col("b").alias("content")).agg(F.sum("links").alias("n_links"))
    classes = components(verified.select("a", "b"), "jaccard-classes").withColumnRenamed("node", "content")
    known = (
        texts.select("content", "first", "n_copies")
        .join(classes, "content", "left")
        .join(links, "content", "left")
        .withColumn("component", F.coalesce("component", "content"))
    )
    smallest = known.groupBy("component").agg(F.min("first").alias("class_id"))
    classed = (
        signed.select("id", "content")
        .join(known.join(smallest, "component"), "content")
        .select(F.col("id").alias(key), "class_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), "n_copies")
    )
    keyless = source.where("id is null").select(
        F.col("id").alias(key), F.col("id").alias("class_id"), F.lit(0).cast("long"), F.lit(None).cast("long")
    )
    return classed.union(keyless)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of all documents of ``folder``."""
    return near_duplicates(read_table(spark, folder, "documents"))
