"""Removal of lines that many documents share, such as menus and licence notes.

Two Bloom filters take in the hash of every line: one holds the lines seen
once, the other those seen again. Only lines that the second filter knows are
shuffled, as digests, and counted exactly; a false alarm of the filter costs a
few bytes and changes nothing. Of the lines that enough documents hold, the
document with the largest key keeps its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from cytospark.llm.common import stored
from cytospark.sources.tables import read_table

LEAST_CHARS = 40
LEAST_DOCUMENTS = 5
FILTER_BITS = 1 << 28
PARTS = 16  # the filters are built in so many parts
HOT_SHARE = 1000
SPACE = b" \t\n\v\f\r"

REPEATED_LINES_SQL = """
WITH lines AS (
  SELECT doc_id, unnest(range(1, len(parts) + 1)) AS place, unnest(parts) AS line
  FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
),
keyed AS (
  SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM lines
),
repeated AS (
  SELECT key, max(doc_id) AS last FROM keyed WHERE length(key) >= 40
  GROUP BY key HAVING count(DISTINCT doc_id) >= 5
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (WHERE last > doc_id) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (WHERE last IS NULL OR last = doc_id), '')) AS kept_sha256
FROM keyed LEFT JOIN repeated USING (key) GROUP BY doc_id
"""


def line_key(line: bytes, least_chars: int) -> bytes | None:
    """The line without outer white space and in lower case (A to Z alone); None if it is too short to count."""
    key = line.strip(SPACE).lower()
    if len(key) < least_chars or (len(key) < 4 * least_chars and len(key.decode(errors="replace")) < least_chars):
        return None
    return key


def _long_lines(texts: pa.Array, least_chars: int) -> Iterator[set[bytes]]:
    """The distinct keys of each text; null has none."""
    for text in texts.cast(pa.binary()).to_pylist():
        keys = {line_key(line, least_chars) for line in (text or b"").split(b"\n") if len(line) >= least_chars}
        yield keys - {None}


def _filter_places(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The two places of each hash in a filter, one row each."""
    return np.stack([hashes % np.uint64(bits), (hashes >> np.uint64(32)) % np.uint64(bits)]).astype(np.int64)


def _hashes(keys: Iterator[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, keys), np.uint64)


def repeated_line_filter(docs: DataFrame, text: str, least_chars: int, bits: int) -> np.ndarray:
    """Bloom filter, as packed bits, of the lines that occur in two texts at least.

    Each batch of texts sends the places that it sets, and those that it sets
    twice. A place that two batches set was seen again too.
    """

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = _hashes(k for keys in _long_lines(batch.column(0), least_chars) for k in keys)
            once, times = np.unique(_filter_places(hashes, bits), return_counts=True)
            edges = np.searchsorted(once, np.arange(PARTS + 1) * (bits // PARTS))
            rows = [(part, once[a:b] - part * (bits // PARTS), times[a:b] > 1) for part, (a, b) in enumerate(zip(edges, edges[1:]))]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([part for part, _, _ in rows], pa.int32()),
                    pa.array([at.astype("<u4").tobytes() for _, at, _ in rows], pa.binary()),
                    pa.array([at[again].astype("<u4").tobytes() for _, at, again in rows], pa.binary()),
                ],
                ["part", "once", "again"],
            )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, once, twice = None, np.zeros(0, bool), np.zeros(0, bool)

        def done() -> pa.RecordBatch:
            packed = [] if current is None else [np.packbits(twice, bitorder="little").tobytes()]
            return pa.RecordBatch.from_arrays([pa.array([current] * len(packed), pa.int32()), pa.array(packed, pa.binary())], ["part", "bits"])

        for batch in batches:
            for row in batch.to_pylist():
                if row["part"] != current:
                    yield done()
                    current, once, twice = row["part"], np.zeros(bits // PARTS, bool), np.zeros(bits // PARTS, bool)
                new = np.frombuffer(row["once"], "<u4")
                twice[new[once[new]]] = True
                twice[np.frombuffer(row["again"], "<u4")] = True
                once[new] = True
        yield done()

    pieces = docs.select(text).mapInArrow(places, "part int, once binary, again binary")
    parts = pieces.repartition(PARTS, "part").sortWithinPartitions("part").mapInArrow(merge, "part int, bits binary")
    found = np.zeros((PARTS, bits // PARTS // 8), np.uint8)
    for row in parts.collect():  # PARTS rows, bits / 8 bytes in all
        found[row.part] = np.frombuffer(row.bits, np.uint8)
    return found.reshape(-1)


def _digest(key: bytes) -> bytes:
    return blake2b(key, digest_size=16).digest()


def drop_repeated_lines(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    least_chars: int = LEAST_CHARS,
    least_documents: int = LEAST_DOCUMENTS,
    filter_bits: int = FILTER_BITS,
) -> DataFrame:
    """``docs`` without the lines that ``least_documents`` rows share; adds ``n_lines`` and ``n_dropped``.

    Lines are split at newlines and compared without outer white space and in
    lower case (A to Z). Shorter ones than ``least_chars`` code points always
    stay. A shared line stays where the key is largest; rows that repeat that
    key all keep it. Null keys are smaller than any other. A null text is one
    empty line and stays null. ``n_lines`` counts the lines before the removal;
    columns of ``docs`` with these two names are replaced, others stay.

    ``filter_bits``, a multiple of 128 up to 2**32, sets the memory of each
    filter, 32 MB by default. The filter is exact enough up to about one line
    in eight bits; beyond that more lines are counted by shuffling digests,
    with the same result, so give it more bits for a larger corpus.
    """
    spark = docs.sparkSession
    known = spark.sparkContext.broadcast(repeated_line_filter(docs, text, least_chars, filter_bits))
    source = docs.select(F.struct("*").alias("row"), F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))

    def suspected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = list(_long_lines(batch["text"], least_chars))
            rows = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
            lines = [k for found in keys for k in found]
            places = _filter_places(_hashes(lines), filter_bits)
            again = ((known.value[places >> 3] >> (places & 7).astype(np.uint8)) & 1).all(axis=0)
            rows = pa.array(rows[again])
            digests = pa.array([_digest(lines[i]) for i in np.flatnonzero(again)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["key"].take(rows), batch["text_hash"].take(rows), digests], ["key", "text_hash", "line"])

    key_type = source.schema["key"].dataType.simpleString()
    places = stored(
        source.select("key", "text_hash", "text").mapInArrow(suspected, f"key {key_type}, text_hash long, line binary"), "suspected-lines"
    )
    counts = places.groupBy("line").agg(F.count("*").alias("documents"), F.max("key").alias("last"))
    shared = stored(counts.where(F.col("documents") >= least_documents), "shared-lines")
    # A line of more than a thousandth of all places is hot: at most HOT_SHARE such lines, so they are broadcast.
    hot = F.col("documents") * HOT_SHARE > places.count()
    common, others = F.broadcast(shared.where(hot).select("line", "last")), shared.where(~hot).select("line", "last")
    found = places.join(common, "line").unionByName(places.join(common, "line", "left_anti").join(others, "line"))
    gone = (
        found.where(~F.col("key").eqNullSafe(F.col("last")))
        .groupBy(F.col("key").alias("gone_key"), F.col("text_hash").alias("gone_hash"))
        .agg(F.collect_set("line").alias("gone"))
    )

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def kept(texts: pd.Series, dropped: pd.Series) -> pd.DataFrame:
        result = []
        for value, digests in zip(texts, dropped, strict=True):
            lines = (value or "").split("\n")
            left = lines
            if digests is not None:
                digests = set(digests)
                keys = [line_key(line.encode(), least_chars) for line in lines]
                left = [line for line, k in zip(lines, keys, strict=True) if k is None or _digest(k) not in digests]
            result.append((value if len(left) == len(lines) else "\n".join(left), len(lines), len(lines) - len(left)))
        return pd.DataFrame(result, columns=["text", "n_lines", "n_dropped"])

    same = source["key"].eqNullSafe(gone["gone_key"]) & (source["text_hash"] == gone["gone_hash"])
    result = source.join(gone, same, "left").select("row", kept("text", "gone").alias("kept"))
    columns = [F.col("kept.text").alias(c) if c == text else F.col("row").getField(c).alias(c) for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return result.select(*columns, "kept.n_lines", "kept.n_dropped")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document of ``folder`` has and loses, and a digest of what stays."""
    cleaned = drop_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))
