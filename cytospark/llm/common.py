"""What several corpus operators share: stored intermediate tables, blocked
groups, connected components and hashed words."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cytospark.session import run_path

WORD_CHARS = np.fromiter((chr(c).isalnum() for c in range(0x110000)), bool, 0x110000)


def stored(df: DataFrame, job: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` under the shared folder and read it back.

    This cuts the lineage, so a lost executor costs only the tasks it ran,
    and rows that later steps read twice are the same rows both times.
    """
    path = run_path(df.sparkSession, job)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered_rows(df: DataFrame, job: str) -> DataFrame:
    """Store ``df`` with a ``row_number`` that no two rows share, even if they are equal."""
    return stored(df.withColumn("row_number", F.monotonically_increasing_id()), job)


def held_out_rows(key: str) -> Column:
    """True for the third of rows, by a checksum of the key, that models never learn from."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 3 == 1, F.lit(False))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.cumprod(np.full(max(n, 1), 0x9E3779B97F4A7C15, np.uint64))


def word_hashes(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end (code points) of each word of a whole text.

    A word is a run of letters and digits in any case; null has none.
    """
    lowered = (text or "").lower()
    if len(lowered) != len(text or ""):  # a few letters change length in lower case; positions must stay
        lowered = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    points = np.frombuffer(lowered.encode("utf-32-le", "surrogatepass"), np.uint32)
    inside = WORD_CHARS[points]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64), starts, ends
    lengths = ends - starts
    offsets = np.cumsum(lengths) - lengths
    within = np.arange(offsets[-1] + lengths[-1]) - np.repeat(offsets, lengths)
    letters = mixed(points[inside].astype(np.uint64) + np.uint64(1)) * _powers(int(lengths.max()))[within]
    return mixed(np.add.reduceat(letters, offsets)), starts, ends


def shingle_hashes(words: np.ndarray, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; a shorter text is one run."""
    if not len(words):
        return words
    size = min(size, len(words))
    factors = _powers(size)
    total = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        total += words[i : len(words) - size + 1 + i] * factors[i]
    return np.unique(mixed(total + np.uint64(size)))


def blocked(members: DataFrame, group: str, member: str, block: int) -> DataFrame:
    """Deal the members of each group to tasks that together see every pair.

    A group of up to ``block`` members is one task. A larger one is cut into
    blocks of about that size, and there is one task per pair of blocks, so no
    task grows with the group. Adds ``left_block`` and ``right_block`` (the
    task) and ``own_block`` (the member's block): a pair of members of
    different blocks meets once, a pair of one block in that block's own task.
    """
    sizes = members.groupBy(group).agg(F.count("*").alias("group_size"))
    blocks = F.ceil(F.col("group_size") / block).cast("int")
    own = F.pmod(F.xxhash64(member), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return (
        members.join(sizes.where("group_size > 1"), group)
        .withColumn("blocks", blocks)
        .withColumn("own_block", own)
        .withColumn("other_block", other)
        .withColumn("left_block", F.least("own_block", "other_block"))
        .withColumn("right_block", F.greatest("own_block", "other_block"))
        .drop("blocks", "other_block", "group_size")
    )


def components(edges: DataFrame, job: str) -> DataFrame:
    """Connected components of ``edges`` (a, b): one row (node, component).

    ``component`` is the component's smallest node. Each round gives every node
    the smallest label among itself, its neighbours and its label's label, so
    long chains shrink quickly; labels are stored after each round. Both sums
    are partial aggregates, so a node with very many edges needs no large task.
    """
    pairs = stored(
        edges.selectExpr("a", "b").union(edges.selectExpr("b", "a")).where("a <> b").distinct(), f"{job}-edges"
    )
    labels = stored(pairs.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), job)
    while True:
        near = (
            pairs.join(labels, pairs.b == labels.node)
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("near"))
        )
        over = labels.select(F.col("node").alias("component"), F.col("component").alias("over"))
        new = stored(
            labels.join(near, "node")
            .join(over, "component")
            .select("node", F.least("component", "near", "over").alias("component"), F.col("component").alias("old")),
            job,
        )
        changed = new.where("component <> old").limit(1).count()
        labels = new.select("node", "component")
        if not changed:
            return labels


def joined_roots(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``n`` items the smallest item that the given pairs link it to."""
    root = np.arange(n)
    while len(left):
        low, high = np.minimum(root[left], root[right]), np.maximum(root[left], root[right])
        open_ = low != high
        left, right = left[open_], right[open_]
        np.minimum.at(root, high[open_], low[open_])
        while (root != root[root]).any():
            root = root[root]
    return root
