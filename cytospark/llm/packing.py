"""Packing tokenized documents into training sequences of a fixed length.

Only the number of pieces of each length matters for how well they pack, so
the search runs on these counts: at most ``capacity`` numbers, however large
the corpus. It is bin completion with branch and bound: the largest remaining
piece opens a sequence, undominated fillings of the rest are tried, best
first, and a branch ends once its waste rules out beating the best solution
known, at first that of best fit. The resulting patterns are then applied to
the pieces by their rank among those of equal length.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cytospark.llm.common import stored
from cytospark.llm.tokens import word_tokenizer
from cytospark.sources.tables import read_table

CAPACITY = 4096
END_OF_TEXT = 1
MOST_FILLINGS, MOST_STEPS = 4, 20_000

Pattern = tuple[tuple[int, ...], int]  # lengths in one sequence, number of such sequences


def _largest_up_to(counts: np.ndarray) -> np.ndarray:
    """For each space the largest remaining length that fits; 0 for none."""
    return np.maximum.accumulate(np.where(counts > 0, np.arange(len(counts)), 0))


def _filling(space: int, counts: np.ndarray, first: int = 0) -> list[int]:
    """Best fit: ``first`` if given, then always the largest remaining piece that fits."""
    chosen: list[int] = []
    left: dict[int, int] = {}
    length = first or space
    while space > 0:
        length = min(length, space)
        while length and left.get(length, int(counts[length])) == 0:
            length -= 1
        if not length:
            break
        left[length] = left.get(length, int(counts[length])) - 1
        chosen.append(length)
        space -= length
    return chosen


def fillings(space: int, counts: np.ndarray, most: int | None = MOST_FILLINGS) -> list[list[int]]:
    """Up to ``most`` (None: all) undominated fillings of ``space``, least waste and fewest pieces first.

    A filling is dominated when a longer remaining piece would fit in place of
    its first one.
    """
    fits = _largest_up_to(counts)
    firsts = np.flatnonzero(counts[: space + 1])[::-1]
    if not len(firsts):
        return [[]]
    rest, pieces = space - firsts, np.ones(len(firsts), np.int64)
    while True:
        following = fits[rest]
        if not following.any():
            break
        rest, pieces = rest - following, pieces + (following > 0)
    undominated = fits[firsts + rest] == firsts
    firsts, rest, pieces = firsts[undominated], rest[undominated], pieces[undominated]
    best = np.lexsort((pieces, rest))[:most]
    found = [_filling(space, counts, int(a)) for a in firsts[best]] or [_filling(space, counts)]
    return sorted(found, key=lambda f: (space - sum(f), len(f)))


def complete_bins(
    counts: np.ndarray, capacity: int, most_fillings: int | None = MOST_FILLINGS, most_steps: int | None = MOST_STEPS
) -> list[Pattern]:
    """Patterns that hold all pieces: ``counts[n]`` pieces of length n.

    Stops at a solution that meets the lower bound (total length over
    capacity, rounded up), or after ``most_steps`` placements with the best
    solution so far. At each, up to ``most_fillings`` are tried; None lifts a limit.
    """
    counts = np.array(counts, np.int64)
    lengths = np.arange(len(counts))
    total = int((counts * lengths).sum())
    bound = -(-total // capacity)

    def place(filling: list[int], largest: int) -> Pattern:
        pattern = (largest, *filling)
        used, times = np.unique(pattern, return_counts=True)
        number = int((counts[used] // times).min())
        counts[used] -= times * number
        return pattern, number

    def undo(pattern: Pattern) -> None:
        used, times = np.unique(pattern[0], return_counts=True)
        counts[used] += times * pattern[1]

    best: list[Pattern] = []
    while counts.any():  # best fit, the first incumbent
        largest = int(np.flatnonzero(counts)[-1])
        counts[largest] -= 1
        filling = _filling(capacity - largest, counts)
        counts[largest] += 1
        best.append(place(filling, largest))
    fewest = sum(n for _, n in best)
    for pattern in best:
        undo(pattern)

    path: list[tuple[Pattern, list[list[int]], int]] = []
    waste = steps = 0
    options: list[list[int]] | None = None
    while fewest > bound and (most_steps is None or steps < most_steps):
        steps += 1
        allowed = (fewest - 1) * capacity - total
        if options is None and not counts.any():
            best = [pattern for pattern, _, _ in path]
            fewest = sum(n for _, n in best)
            options = []
            continue
        if options is None:
            largest = int(np.flatnonzero(counts)[-1])
            counts[largest] -= 1
            options = fillings(capacity - largest, counts, most_fillings)
            counts[largest] += 1
        if not options or waste > allowed:
            if not path:
                break
            pattern, options, largest = path.pop()
            undo(pattern)
            waste -= (capacity - sum(pattern[0])) * pattern[1]
            continue
        pattern = place(options[0], largest)
        path.append((pattern, options[1:], largest))
        waste += (capacity - sum(pattern[0])) * pattern[1]
        options = None
    return best


def _pieces(path: str, capacity: int, keep_ids: bool):
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, task = word_tokenizer(path), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        end = np.array([END_OF_TEXT], "<u4").tobytes()
        for batch in batches:
            rows = []
            for key, text in zip(batch["key"], batch["text"], strict=True):
                ids = tokenizer.encode(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    length = len(part) // 4
                    row = (key, piece, at // 4, length, zlib.crc32(part), task, seen[length])
                    rows.append((*row, np.frombuffer(part, "<i4")) if keep_ids else row)
                    seen[length] += 1
                if len(rows) >= 2000:
                    yield pd.DataFrame(rows, dtype=object)
                    rows = []
            if rows:
                yield pd.DataFrame(rows, dtype=object)

    return cut


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    key: str = "doc_id",
    text: str = "text",
    capacity: int = CAPACITY,
    keep_ids: bool = False,
    most_fillings: int | None = MOST_FILLINGS,
    most_steps: int | None = MOST_STEPS,
) -> DataFrame:
    """One row per piece: (key, piece, start, length, ids_crc32, sequence_id, offset[, ids]).

    Each text becomes its token ids and an end mark; only longer ones are cut,
    into pieces of ``capacity``. Null texts are empty and hold the mark alone.
    Every input row is packed, repeated rows and null keys too; other columns
    are ignored. Pieces in a sequence lie one after the other from offset 0.
    ``keep_ids`` adds the ids themselves, to train on.

    ``most_fillings`` and ``most_steps`` bound the search for the fewest
    sequences (see ``complete_bins``); with None for both it is exact, and can take very long.
    """
    key_type = docs.select(F.col(key).alias("key")).dtypes[0][1]
    # As text, keys pass through pandas unchanged, where a null would turn whole numbers into floats.
    source = docs.select(F.col(key).cast("string").alias("key"), F.col(text).alias("text"))
    columns = "key string, piece int, start long, length long, ids_crc32 long, task int, seen long"
    pieces = stored(
        source.mapInPandas(_pieces(tokenizer, capacity, keep_ids), columns + ", ids array<int>" * keep_ids), "pieces"
    )

    per_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier"))
    counts = np.zeros(capacity + 1, np.int64)
    for row in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most ``capacity`` rows
        counts[row.length] = row.n

    uses: dict[int, list[tuple[int, int, int, int]]] = {}
    taken, sequences = np.zeros(capacity + 1, np.int64), 0
    for lengths, number in complete_bins(counts, capacity, most_fillings, most_steps):
        at = 0
        for length, times in zip(*np.unique(lengths, return_counts=True), strict=True):
            uses.setdefault(int(length), []).append((int(taken[length]), int(times), sequences, at))
            taken[length] += times * number
            at += int(length * times)
        sequences += number
    tables = {length: np.array(rows, np.int64) for length, rows in uses.items()}

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        sequence, offset = np.zeros(len(rank), np.int64), np.zeros(len(rank), np.int64)
        ranks = rank.to_numpy(np.int64)
        for size, rows in length.groupby(length).indices.items():
            table = tables[size]
            first, times, base, at = table[np.searchsorted(table[:, 0], ranks[rows], "right") - 1].T
            sequence[rows] = base + (ranks[rows] - first) // times
            offset[rows] = at + (ranks[rows] - first) % times * size
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    # Only lengths and ranks go to Python; token ids, nearly all of a row, stay where they are.
    ranked = pieces.join(offsets, ["length", "task"])
    placed = ranked.withColumn("place", place("length", F.col("seen") + F.col("earlier")))
    kept = ["piece", "start", "length", "ids_crc32", *["ids"] * keep_ids]
    return placed.select(F.col("key").cast(key_type).alias(key), *kept, "place.sequence_id", "place.offset")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of ``folder`` packed with the tokenizer file ``word_bpe_49k.json`` of $TOKENIZER_DIR."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, folder, "documents"), tokenizer)
