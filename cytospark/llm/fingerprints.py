"""Order-independent fingerprints of texts.

A text is a multiset of paragraphs (its lines). Each paragraph is hashed to a
wide vector, and the fingerprint is the sum of these vectors modulo powers of
two. So paragraphs can be added to or removed from a fingerprint without the
rest of the text, and equal multisets have equal fingerprints.

The vector has two parts. ``HASH_LANES`` are 32-bit values drawn from the
paragraph's SHA-512 digest, summed modulo 2**32; they tell texts apart.
``SIGN_LANES`` sum one sign per phrase of the paragraph, modulo 2**32 as well;
their cosine estimates how many phrases two texts share. All of it is made of
Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASH_LANES, SIGN_LANES = 16, 64
LANES = HASH_LANES + SIGN_LANES
MODULUS = 1 << 32
PARAGRAPH_END = "\n"
# A phrase ends with punctuation or with a word whose last letter is one of these.
PHRASE_END = r"(?<=[^\p{L}\p{N}\s]|[dehnort])\s+"


def _sums() -> list[Column]:
    """Partial sums over phrases; each long holds two lanes of 32 bits for the signs."""
    first = F.col("phrase_number") == 0
    halves = []
    for i in range(HASH_LANES // 2):
        drawn = F.xxhash64(F.lit(i), "digest")
        halves += [drawn.bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned(drawn, 32)]
    hashes = [F.sum(F.when(first, half).otherwise(0)).alias(f"hash{i}") for i, half in enumerate(halves)]
    both = F.lit(0x0000000100000001)
    signs = [
        F.sum(F.shiftrightunsigned("sign", i).bitwiseAND(both)).alias(f"sign{i}") for i in range(SIGN_LANES // 2)
    ]
    return [*hashes, *signs, F.count("*").alias("phrases")]


def fingerprints(df: DataFrame, keys: list[str], text: str = "text", output: str = "fingerprint") -> DataFrame:
    """One row per distinct ``keys``: the keys and ``output``, an array of lanes.

    Null texts are empty, and an empty text is one empty paragraph. Rows that
    share their keys, null ones too, are parts of one text. Texts of any length
    are handled phrase by phrase. Other columns are ignored.
    """
    paragraphs = F.transform(
        F.split(F.coalesce(F.col(text), F.lit("")), PARAGRAPH_END, -1),
        lambda p: F.struct(F.sha2(p, 512).alias("digest"), F.split(p, PHRASE_END, -1).alias("phrases")),
    )
    names = [f"__key{i}" for i in range(len(keys))]
    phrases = (
        df.select(*(F.col(k).alias(n) for k, n in zip(keys, names, strict=True)), F.explode(paragraphs).alias("p"))
        .select(*names, "p.digest", F.posexplode("p.phrases").alias("phrase_number", "phrase"))
        .select(*names, "phrase_number", "digest", F.xxhash64("phrase").alias("sign"))
    )
    summed = phrases.groupBy(*names).agg(*_sums())
    ones = [F.col(f"sign{i}").bitwiseAND(0xFFFFFFFF) for i in range(SIGN_LANES // 2)]
    ones += [F.shiftrightunsigned(f"sign{i}", 32) for i in range(SIGN_LANES // 2)]
    lanes = [F.col(f"hash{i}") for i in range(HASH_LANES)] + [2 * n - F.col("phrases") for n in ones]
    return summed.select(
        *(F.col(n).alias(k) for k, n in zip(keys, names, strict=True)),
        F.array(*(F.pmod(lane, F.lit(MODULUS)) for lane in lanes)).alias(output),
    )


def added(one: Column, other: Column) -> Column:
    """Fingerprint of both texts' paragraphs together."""
    return F.zip_with(one, other, lambda a, b: F.pmod(a + b, F.lit(MODULUS)))


def removed(one: Column, other: Column) -> Column:
    """Fingerprint of the first text without the second's paragraphs."""
    return F.zip_with(one, other, lambda a, b: F.pmod(a - b, F.lit(MODULUS)))


def as_text(fingerprint: Column) -> Column:
    """Eight hexadecimal digits per lane."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 8, "0")), ""))


def likeness(one: Column, other: Column) -> Column:
    """Estimated share of phrases in common, from 0 to 1; 1 for equal fingerprints."""

    def signs(fingerprint: Column) -> Column:
        lanes = F.slice(fingerprint, HASH_LANES + 1, SIGN_LANES)
        return F.transform(lanes, lambda x: F.when(x >= MODULUS // 2, x - MODULUS).otherwise(x).cast("double"))

    def dot(a: Column, b: Column) -> Column:
        return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)

    a, b = signs(one), signs(other)
    size = F.sqrt(dot(a, a) * dot(b, b))
    cosine = F.when(size > 0, dot(a, b) / size).otherwise(F.lit(0.0))
    return F.when(one == other, F.lit(1.0)).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), cosine)))
