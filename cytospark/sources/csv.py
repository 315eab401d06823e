"""Parsing measurement and experiment CSV lines.

Input is a lines DataFrame (file_name, line_no, line), as produced by
``read_text_lines``. Every parser returns ``(good, bad)``: typed rows, and the
lines it set apart with file name, line number, text and a reason. There are
two readers of measurement files, and they differ on purpose:

- the count job's reader skips the first line of every file whatever it
  holds, needs exactly 17 fields and strict integers for the scatter values;
- the clustering jobs' reader drops any line whose first field is exactly
  ``sample`` and accepts numbers padded with characters up to U+0020.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cytospark.functions.names import strip_control_and_space
from cytospark.schema import EXPERIMENT_FIELDS, EXPERIMENT_HEADER, MARKERS
from cytospark.sources.lines import split_fields, strip_carriage_return

# Integer text: optional sign and digits.
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"
# Decimal text as Java's Double.parseDouble reads it in these files, or NaN.
DECIMAL_TEXT = r"\A(?:[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN)\z"

MEASUREMENT_FIELD_COUNT = 17
EXPERIMENT_FIELD_COUNT = 8


def _field(fields: Column, index: int) -> Column:
    """1-based field, null when the line is too short."""
    return F.get(fields, index - 1)


def parse_int(text: Column) -> Column:
    """Integer value of text that matches INTEGER_TEXT and fits 32 bits, else null."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def parse_double(text: Column) -> Column:
    """Double value of decimal text or NaN, else null."""
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def _bad(lines: DataFrame, reason: Column) -> DataFrame:
    return lines.select("file_name", "line_no", "line", reason.alias("reason"))


def _prepared(lines: DataFrame) -> DataFrame:
    clean = strip_carriage_return("line")
    return lines.select("file_name", "line_no", "line", split_fields(clean).alias("_f"))


def scan_measurement_csv(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The count job's reader: skip each file's first line, keep sample, FSC-A, SSC-A.

    A later line is good when it has exactly 17 fields and fields 2 and 3 are
    integers written as digits with an optional sign (no padding, no decimal
    point). Other fields are not checked. No range gate is applied.
    """
    body = _prepared(lines.filter(F.col("line_no") > 1))
    fields = F.col("_f")
    fsc, ssc = parse_int(_field(fields, 2)), parse_int(_field(fields, 3))
    parsed = body.select(
        "file_name", "line_no", "line",
        F.size(fields).alias("_n"), _field(fields, 1).alias("sample"),
        fsc.alias("fsc_a"), ssc.alias("ssc_a"),
    )
    ok = (F.col("_n") == MEASUREMENT_FIELD_COUNT) & F.col("fsc_a").isNotNull() & F.col("ssc_a").isNotNull()
    good = parsed.filter(ok).select("file_name", "line_no", "sample", "fsc_a", "ssc_a")
    reason = F.when(F.col("_n") != MEASUREMENT_FIELD_COUNT, F.lit("field count")).otherwise(F.lit("scatter value"))
    bad = _bad(parsed.filter(~ok), reason)
    return good, bad


def scan_experiment_csv(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The count job's experiment reader: skip each file's first line, keep
    sample (field 1) and researchers (field 8) exactly as written; a line with
    fewer than 8 fields is bad. A header repeated inside a file is an ordinary
    row."""
    body = _prepared(lines.filter(F.col("line_no") > 1))
    fields = F.col("_f")
    parsed = body.select(
        "file_name", "line_no", "line", F.size(fields).alias("_n"),
        _field(fields, 1).alias("sample"), _field(fields, 8).alias("researchers"),
    )
    ok = F.col("_n") >= EXPERIMENT_FIELD_COUNT
    good = parsed.filter(ok).select("file_name", "line_no", "sample", "researchers")
    bad = _bad(parsed.filter(~ok), F.lit("field count"))
    return good, bad


def is_header(fields: Column) -> Column:
    """A line whose first field is exactly ``sample`` (case-sensitive, untrimmed)."""
    return F.coalesce(_field(fields, 1) == F.lit("sample"), F.lit(False))


def parse_measurement_points(lines: DataFrame, channels: list[str]) -> tuple[DataFrame, DataFrame]:
    """The clustering jobs' reader.

    Header lines are dropped wherever they are. Other lines are good when
    fields 2 and 3 are integers and the fields of the selected ``channels``
    are decimal numbers or NaN, each after stripping U+0000-U+0020; unselected
    fields are ignored. Output: file_name, line_no, fsc_a, ssc_a and
    ``features`` in channel order. No range gate is applied.
    """
    body = _prepared(lines).filter(~is_header(F.col("_f")))
    fields = F.col("_f")
    fsc = parse_int(strip_control_and_space(_field(fields, 2)))
    ssc = parse_int(strip_control_and_space(_field(fields, 3)))
    values = [parse_double(strip_control_and_space(_field(fields, 4 + MARKERS.index(c)))) for c in channels]
    parsed = body.select(
        "file_name", "line_no", "line", fsc.alias("fsc_a"), ssc.alias("ssc_a"),
        F.array(*values).alias("features"),
    )
    ok = F.col("fsc_a").isNotNull() & F.col("ssc_a").isNotNull() & F.forall("features", lambda v: v.isNotNull())
    good = parsed.filter(ok).select("file_name", "line_no", "fsc_a", "ssc_a", "features")
    bad = _bad(parsed.filter(~ok), F.lit("unparsable scatter or selected marker"))
    return good, bad


def parse_measurement_rows(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed measurement rows for ingest.

    Header lines are dropped. A line is good with exactly 17 fields, fields
    2-3 integers and 4-17 decimal numbers or NaN after stripping
    U+0000-U+0020; a field empty after stripping becomes null. The sample
    field is kept as written.
    """
    body = _prepared(lines).filter(~is_header(F.col("_f")))
    fields = F.col("_f")
    stripped = [strip_control_and_space(_field(fields, i)) for i in range(1, MEASUREMENT_FIELD_COUNT + 1)]

    def typed(i: int, parse) -> tuple[Column, Column]:
        text = stripped[i - 1]
        value = F.when(text == "", F.lit(None)).otherwise(parse(text))
        ok = (text == "") | value.isNotNull()
        return value, ok

    cols = [_field(fields, 1).alias("sample")]
    checks = [F.size(fields) == MEASUREMENT_FIELD_COUNT]
    for i, name in ((2, "fsc_a"), (3, "ssc_a")):
        value, ok = typed(i, parse_int)
        cols.append(value.cast("int").alias(name))
        checks.append(ok)
    for j, name in enumerate(MARKERS):
        value, ok = typed(4 + j, parse_double)
        cols.append(value.cast("double").alias(name))
        checks.append(ok)
    good_expr = checks[0]
    for c in checks[1:]:
        good_expr = good_expr & F.coalesce(c, F.lit(False))
    parsed = body.select("file_name", "line_no", "line", good_expr.alias("_ok"), *cols)
    good = parsed.filter("_ok").drop("line", "_ok")
    bad = _bad(parsed.filter(~F.col("_ok")), F.lit("malformed measurement line"))
    return good, bad


def parse_experiment_rows(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed experiment rows for ingest: header lines dropped anywhere, exactly
    8 fields, text unchanged, an empty field becoming null."""
    clean = strip_carriage_return("line")
    body = lines.select("file_name", "line_no", "line", clean.alias("_text")).filter(
        F.col("_text") != EXPERIMENT_HEADER
    )
    fields = split_fields(F.col("_text"))
    parsed = body.select("file_name", "line_no", "line", fields.alias("_f"))
    ok = F.size("_f") == EXPERIMENT_FIELD_COUNT
    cols = [
        F.when(_field(F.col("_f"), i + 1) == "", F.lit(None).cast("string")).otherwise(_field(F.col("_f"), i + 1)).alias(name)
        for i, name in enumerate(EXPERIMENT_FIELDS)
    ]
    good = parsed.filter(ok).select("file_name", "line_no", *cols)
    bad = _bad(parsed.filter(~ok), F.lit("field count"))
    return good, bad
