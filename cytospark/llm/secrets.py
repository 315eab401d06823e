"""Finding secrets in texts: known key formats and high-entropy strings.

Known formats are matched by patterns. Besides, every long unbroken string is
read with a sliding window; where the window's Shannon entropy is as high as
random characters of the string's class have it, the string is reported too,
unless it is on the allow-list of harmless shapes. All of it is made of Spark
SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cytospark.sources.tables import read_table

ASSIGN = r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# kind, pattern, fewest characters of the whole match
KNOWN_FORMATS = [("assign", ASSIGN, 0), ("access", "AKIA[A-Z0-9]+", 20), ("hex", "[0-9a-f]+", 24)]
ASSIGNED_LENGTH = 6

WINDOW = 20
PIECE = 200
TEXT_PIECE = 4096
CANDIDATE = rf"[A-Za-z0-9+/_=-]{{{WINDOW},}}"
# class of a candidate string, its characters, least entropy (bits) of a window that looks random
CLASSES = [("digits and a-f", "^[0-9a-fA-F]+$", 3.0), ("letters and digits", "^[A-Za-z0-9]+$", 3.7), ("base64", ".", 3.9)]
# identifiers with dashes, joined words with a number at an end, numbers, placeholders
ALLOWED = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$"
    r"|^[A-Za-z+/_=-]*[0-9]*$"
    r"|^[0-9]*[A-Za-z]+$|^[0-9+/_=-]+$"
    r"|(?i)example|placeholder|abcdefgh|12345678|xxxxxxxx"
)

SPAN = "array<struct<start:bigint,rank:int,end:bigint>>"


def _matches(text: Column, pattern: str, rank: int, keep) -> Column:
    """Spans of all leftmost matches of ``pattern`` that ``keep`` accepts, in code points."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit(None).cast(SPAN).alias("spans"))

    def step(state: Column, pair: Column) -> Column:
        begin = state.at + F.length(pair.gap)
        end = begin + F.length(pair.found)
        span = F.array(F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end")))
        spans = F.coalesce(state.spans, F.array().cast(SPAN))
        spans = F.when(keep(pair.found), F.concat(spans, span)).otherwise(spans)
        return F.struct(end.cast("bigint").alias("at"), spans.cast(SPAN).alias("spans"))

    pairs = F.zip_with(found, gaps, lambda f, g: F.struct(f.alias("found"), g.alias("gap")))
    pairs = F.filter(pairs, lambda p: p.found.isNotNull())
    spans = F.aggregate(pairs, start, step, lambda state: state.spans)
    return F.coalesce(F.when(text.rlike(pattern), spans), F.array().cast(SPAN))


def highest_entropy(string: Column) -> Column:
    """Highest Shannon entropy (bits per character) of any window of ``string``.

    Long strings are read in overlapping pieces, since reaching into a string
    takes time in proportion to the position.
    """
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.length(string) - WINDOW + 1), F.lit(PIECE - WINDOW + 1))
    pieces = F.transform(starts, lambda at: string.substr(at, F.lit(PIECE)))
    return F.array_max(F.transform(pieces, _piece_entropy))


def _piece_entropy(string: Column) -> Column:
    """Highest window entropy of a short string.

    The sum of count x log2(count) over a window's characters changes by one
    term for the character that enters and one for the one that leaves.
    """

    def count(part: Column, char: Column) -> Column:
        return F.length(part) - F.length(F.replace(part, char, F.lit("")))

    def term(n: Column) -> Column:
        return F.when(n > 1, n * F.log2(n)).otherwise(F.lit(0.0))

    def step(state: Column, i: Column) -> Column:
        rest = string.substr(i, F.lit(WINDOW - 1))
        enters, leaves = string.substr(i + WINDOW - 1, F.lit(1)), string.substr(i - 1, F.lit(1))
        came, went = count(rest, enters), count(rest, leaves)
        total = state.total + term(came + 1) - term(came) - term(went + 1) + term(went)
        return F.struct(total.alias("total"), F.least(state.least, total).alias("least"))

    first = string.substr(F.lit(1), F.lit(WINDOW))
    letters = F.array_distinct(F.split(first, ""))
    total = F.aggregate(letters, F.lit(0.0), lambda s, c: s + term(count(first, c)))
    later = F.when(F.length(string) > WINDOW, F.sequence(F.lit(2), F.length(string) - WINDOW + 1))
    later = F.coalesce(later, F.array().cast("array<int>"))
    least = F.aggregate(later, F.struct(total.alias("total"), total.alias("least")), step, lambda s: s.least)
    return F.log2(F.lit(float(WINDOW))) - least / WINDOW


def _looks_random(string: Column) -> Column:
    bound = F.lit(None).cast("double")
    for _, characters, least in reversed(CLASSES):
        bound = F.when(string.rlike(characters), F.lit(least)).otherwise(bound)
    return F.when(string.rlike(ALLOWED), F.lit(False)).otherwise(highest_entropy(string) >= bound)


def _joined(spans: Column, touching: bool) -> Column:
    """Sorted ``spans`` with those that overlap made one; also those that only touch, if ``touching``."""
    nothing = F.array().cast(SPAN)
    first = F.struct(nothing.alias("done"), nothing.alias("open"))

    def step(state: Column, span: Column) -> Column:
        last = F.get(state.open, F.lit(0))
        goes_on = (span.start <= last.end) if touching else (span.start < last.end)
        longer = F.struct(last.start.alias("start"), F.lit(-1).alias("rank"), F.greatest(last.end, span.end).alias("end"))
        alone = F.struct(span.start.alias("start"), F.lit(-1).alias("rank"), span.end.alias("end"))
        return F.when(
            F.coalesce(goes_on, F.lit(False)), F.struct(state.done.alias("done"), F.array(longer).cast(SPAN).alias("open"))
        ).otherwise(F.struct(F.concat(state.done, state.open).alias("done"), F.array(alone).cast(SPAN).alias("open")))

    return F.aggregate(spans, first, step, lambda state: F.concat(state.done, state.open))


def _not_covered(spans: Column, cover: Column) -> Column:
    """Those of the sorted ``spans`` that ``cover`` leaves open somewhere, found in one pass over both."""
    first = F.struct(F.lit(0).cast("bigint").alias("to"), F.array().cast(SPAN).alias("apart"))

    def step(state: Column, span: Column) -> Column:
        apart = F.when(span.end <= state.to, state.apart).otherwise(F.concat(state.apart, F.array(span)))
        return F.when(span["rank"] < 0, F.struct(span.end.alias("to"), state.apart.alias("apart"))).otherwise(
            F.struct(state.to.alias("to"), apart.alias("apart"))
        )

    both = F.array_sort(F.concat(_joined(cover, touching=True), spans))
    return F.when(F.size(spans) > 0, F.aggregate(both, first, step, lambda state: state.apart)).otherwise(spans)


def find_secrets(df: DataFrame, text: str = "text", output: str = "secrets") -> DataFrame:
    """Add ``output``: an array of (kind, start, end), by start and then kind.

    Positions count code points from 0, ``end`` is exclusive. Kinds in order:
    ``assign`` (a password-like name with a value of six characters or more),
    ``access`` (access key ids), ``hex`` (24 or more hexadecimal digits) and
    ``entropy`` (random-looking strings that the other kinds do not cover whole). Null and
    empty texts have none. Each row is handled on its own; a column that
    already has the name ``output`` is replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))

    def long_enough(fewest: int):
        return lambda found: F.length(found) >= fewest

    def assigned(found: Column) -> Column:
        return F.length(F.regexp_extract(found, ASSIGN, 2)) >= ASSIGNED_LENGTH

    base = F.array_sort(
        F.concat(
            *(
                _matches(whole, pattern, rank, long_enough(fewest) if fewest else assigned)
                for rank, (_, pattern, fewest) in enumerate(KNOWN_FORMATS)
            )
        )
    )
    random = _matches(whole, CANDIDATE, len(KNOWN_FORMATS), _looks_random)
    kinds = F.array(*(F.lit(kind) for kind, _, _ in KNOWN_FORMATS), F.lit("entropy"))

    apart = _not_covered(F.col("__random"), F.col("__base"))
    named = F.transform(
        F.array_sort(F.concat("__base", apart)),
        lambda s: F.struct(F.element_at(kinds, s["rank"] + 1).alias("kind"), s.start.alias("start"), s.end.alias("end")),
    )
    return df.withColumn("__base", base).withColumn("__random", random).withColumn(output, named).drop("__base", "__random")


def redact_secrets(df: DataFrame, text: str = "text", mask: str = "[SECRET]") -> DataFrame:
    """Replace every secret in ``text`` by ``mask``; spans that overlap are one.

    Rows without secrets stay as they are, null texts too. The text is cut into
    pieces first, since reaching into a string takes time in proportion to the
    position.
    """
    pieces = F.regexp_extract_all(F.col(text), F.lit(rf"(?s).{{1,{TEXT_PIECE}}}"), F.lit(0))

    def between(held: Column, begin: Column, end: Column) -> Column:
        """The text from ``begin`` to ``end``, from the pieces it touches."""
        first, last = (F.floor(at / TEXT_PIECE).cast("int") for at in (begin, end))
        touched = F.array_join(F.slice(held, first + 1, last - first + 1), "")
        return touched.substr((begin % TEXT_PIECE + 1).cast("int"), (end - begin).cast("int"))

    spans = F.transform("__secrets", lambda s: F.struct(s.start.alias("start"), F.lit(0).alias("rank"), s.end.alias("end")))
    begins = F.concat(F.array(F.lit(0).cast("bigint")), F.transform("__spans", lambda s: s.end))
    ends = F.concat(F.transform("__spans", lambda s: s.start), F.array(F.length(text).cast("bigint")))
    # The pieces are the one element of an array, so that they are cut once and not for every gap.
    rest = F.transform(F.array(pieces), lambda held: F.zip_with(begins, ends, lambda begin, end: between(held, begin, end)))[0]
    clean = F.when(F.size("__secrets") > 0, F.array_join(rest, mask)).otherwise(F.col(text))
    found = find_secrets(df, text, "__secrets").withColumn("__spans", _joined(spans, touching=False))
    return found.withColumn(text, clean).drop("__secrets", "__spans")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document of ``folder``: counts per known format, a
    digest of the known formats' spans, and all spans as text."""
    found = find_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        parts = F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string")))
        return F.array_join(parts, ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("bigint").alias(f"n_{kind}")

    known = F.filter("secrets", lambda s: s.kind != "entropy")
    return found.select(
        "doc_id",
        *(number(kind) for kind, _, _ in KNOWN_FORMATS),
        F.sha2(listed(known), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
        number("entropy"),
    )
