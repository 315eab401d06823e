"""Mixing sources to target weights.

The words of each source form one stream, cut into blocks of a fixed length.
Every output shard draws how many of its slots go to each source, and a
source's slots visit its blocks in a pseudorandom order, each block once before
any is repeated. Slots and blocks then meet in a join on the block's number.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cytospark.llm.common import mixed, numbered_rows, stored
from cytospark.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
MOST_REPEATS = 3
BLOCK_WORDS = 256
SHARDS = 64
ROWS_PER_PART = 10_000
SLOTS_PER_ROW = 65_536


def target_sizes(sizes: list[int], weights: list[float], most_repeats: float = MOST_REPEATS) -> list[float]:
    """Share the total of ``sizes`` by ``weights``; no target exceeds ``most_repeats`` times its size.

    What the limit cuts off is shared anew by weight among the rest, until no
    target is above its limit.
    """
    sizes_, weights_ = np.array(sizes, float), np.array(weights, float)
    limits = most_repeats * sizes_
    capped = np.zeros(len(sizes_), bool)
    targets = np.zeros(len(sizes_))
    while not capped.all():
        left = sizes_.sum() - limits[capped].sum()
        targets = np.where(capped, limits, left * weights_ / weights_[~capped].sum())
        above = ~capped & (targets > limits)
        if not above.any():
            break
        capped |= above
    return np.where(capped, limits, targets).tolist()


def draw_shards(slots: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Multinomial number of slots of each source in each shard: (shards, sources).

    Each shard draws in proportion to what the sources have left, so that all
    shards together hold exactly ``slots``.
    """
    rng, left = np.random.default_rng(seed), slots.astype(np.int64).copy()
    drawn = np.zeros((shards, len(slots)), np.int64)
    for shard in range(shards):
        open_ = -(-int(left.sum()) // (shards - shard))
        while open_ > 0:
            more = np.minimum(rng.multinomial(open_, left / left.sum()), left)
            drawn[shard] += more
            left -= more
            open_ -= int(more.sum())
    return drawn


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """A pseudorandom permutation of 0..size-1 for each ``key``, one position at a time.

    Four Feistel rounds permute the next power of four; positions that land
    beyond ``size`` are permuted again.
    """
    half = (np.ceil(np.log2(np.maximum(size, 2))).astype(np.uint64) + np.uint64(1)) // np.uint64(2)
    mask = (np.uint64(1) << half) - np.uint64(1)
    key, out = key.astype(np.uint64), index.astype(np.uint64)
    todo = np.ones(len(out), bool)
    while todo.any():
        left, right = out[todo] >> half[todo], out[todo] & mask[todo]
        for step in range(4):
            spread = mixed(right + mixed(key[todo] * np.uint64(4) + np.uint64(step + 1))) & mask[todo]
            left, right = right, left ^ spread
        out[todo] = (left << half[todo]) | right
        todo &= out >= size.astype(np.uint64)
    return out.astype(np.int64)


def _blocks_of_slots(seed: int):
    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            slot, blocks = batch["source_slot"].to_numpy(), batch["blocks"].to_numpy()
            keys = mixed(batch["source_number"].to_numpy(np.uint64) * np.uint64(64) + (slot // blocks).astype(np.uint64))
            chosen = permuted(slot % blocks, blocks, keys ^ np.uint64(seed))
            yield batch[["shard", "source_number", "source_slot"]].assign(block=chosen)

    return choose


def mix_sources(
    docs: DataFrame,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
    weights: tuple[float, ...] = WEIGHTS,
    block_words: int = BLOCK_WORDS,
    shards: int = SHARDS,
    seed: int = 7,
    row: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """The mix, and the sizes it is based on.

    First: (shard, slot, source_number, block, key, first_word, n_words), one
    row for each part of a document in each output slot; slots lie in their
    shard by ``slot``. Second: (key, size, source_size, target), one row per
    input row.

    Sources, by name and null last, take ``weights`` in turn and share the total
    number of words. A null or blank text has no words and no part in the mix.
    Repeated rows are documents of their own with one key; if ``row`` names a
    column with a number of each row, the mix has it too and tells them apart.
    The same input gives the same mix again. The driver handles one row per source.
    """
    spark = docs.sparkSession
    sized = stored(
        docs.select(
            F.col(key).alias("key"),
            F.col(source).alias("source"),
            F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            *([F.xxhash64(text).alias("content"), F.col(row).alias("row")] if row else []),
        ),
        "mix-sizes",
    )
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows")).collect()
    sources.sort(key=lambda r: (r.source is None, (r.source or "").encode("utf-32-be", "surrogatepass")))
    totals = [r.source_size for r in sources]
    targets = target_sizes(totals, [weights[i % len(weights)] for i in range(len(sources))])
    table = spark.createDataFrame(
        [(r.source, i, r.source_size, t) for i, (r, t) in enumerate(zip(sources, targets, strict=True))],
        "source string, source_number int, source_size long, target double",
    )
    numbered = sized.join(F.broadcast(table), sized.source.eqNullSafe(table.source)).drop(table.source)

    # Place of each document in its source's stream: within a part by order, and parts one after the other.
    parts = 1 + sum(r.rows for r in sources) // ROWS_PER_PART
    filled = numbered.where("size > 0").withColumn("part", F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(parts)))
    before = Window.partitionBy("source_number").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    part_sizes = filled.groupBy("source_number", "part").agg(F.sum("size").alias("words"))
    starts = part_sizes.select("source_number", "part", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("base"))
    told_apart = ["content", "row"] if row else []
    inside = Window.partitionBy("source_number", "part").orderBy("key", "size", *told_apart).rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("base") + F.coalesce(F.sum("size").over(inside), F.lit(0))
    placed = filled.join(starts, ["source_number", "part"]).withColumn("start", start)

    def block_of(word):
        return F.floor(word / block_words).cast("long")

    block_start = F.greatest(F.col("start"), F.col("block") * block_words)
    block_end = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block_words)
    pieces = placed.withColumn(
        "block", F.explode(F.sequence(block_of(F.col("start")), block_of(F.col("start") + F.col("size") - 1)))
    ).select(
        "source_number", "block", "key", (block_start - F.col("start")).alias("first_word"),
        (block_end - block_start).alias("n_words"), *told_apart[1:],
    )

    blocks = np.array([-(-n // block_words) for n in totals], np.int64)
    wanted = [t * b / max(n, 1) for t, b, n in zip(targets, blocks, totals, strict=True)]
    slots = np.minimum(np.round(wanted).astype(np.int64), MOST_REPEATS * blocks)
    drawn = draw_shards(slots, shards, seed)
    first = np.cumsum(drawn, axis=0) - drawn
    runs = [
        (shard, s, int(first[shard, s]), int(drawn[shard, s]), int(blocks[s]))
        for shard, s in zip(*np.nonzero(drawn), strict=True)
    ]
    runs = [(int(shard), int(s), *rest) for shard, s, *rest in runs]
    chosen = (
        spark.createDataFrame(runs, "shard int, source_number int, first long, n long, blocks long")
        .withColumn("run", F.explode(F.expr(f"sequence(first, first + n - 1, {SLOTS_PER_ROW})")))
        .repartition("shard", "run")
        .withColumn("source_slot", F.explode(F.expr(f"sequence(run, least(run + {SLOTS_PER_ROW}, first + n) - 1)")))
        .mapInPandas(_blocks_of_slots(seed), "shard int, source_number int, source_slot long, block long")
    )
    slot = F.xxhash64("source_number", "source_slot", F.lit(seed)).alias("slot")
    mix = chosen.join(pieces, ["source_number", "block"]).select(
        "shard", slot, "source_number", "block", F.col("key").alias(key), "first_word", "n_words",
        *([F.col("row").alias(row)] if row else []),
    )
    return mix, numbered.select(F.col("key").alias(key), "size", "source_size", "target")


def _cut_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    word = re.compile(WORD)
    for batch in batches:
        rows = []
        for text, parts in zip(batch["text"], batch["parts"], strict=True):
            starts = [m.start() for m in word.finditer(text)] + [len(text)]
            rows.append([text[starts[p["first_word"]] : starts[p["first_word"] + p["n_words"]]] for p in parts])
        yield batch.drop(columns=["text", "parts"]).assign(text=rows)


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix as documents: the columns of ``docs``, one row for each part in each slot.

    ``docs`` has doc_id, text, lang, source and n_chars; ids may repeat or be
    null. Text between words stays with the word before it.
    """
    docs = numbered_rows(docs, "mix-rows")
    mix, _ = mix_sources(docs, row="row_number", **options)
    parts = mix.groupBy("row_number").agg(F.collect_list(F.struct("first_word", "n_words")).alias("parts"))
    return (
        docs.select("row_number", F.col("doc_id").cast("string"), "text", "lang", "source")  # pandas has no null long
        .join(parts, "row_number")
        .drop("row_number")
        .mapInPandas(_cut_texts, "doc_id string, lang string, source string, text array<string>")
        .withColumn("text", F.explode("text"))
        .select(F.col("doc_id").cast("long"), "text", "lang", "source", F.length("text").cast("long").alias("n_chars"))
    )


def mixed_document_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from every document of ``folder``, beside its source's size and target."""
    mix, sizes = mix_sources(read_table(spark, folder, "documents"))
    taken = mix.groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
    return sizes.join(taken, "doc_id", "left").withColumn("taken", F.coalesce("taken", F.lit(0)))
