"""Splitting a ';'-separated researcher list the way the count job does.

The rules follow Java's ``String.split`` and ``String.trim``: trailing empty
tokens are dropped before trimming, a text made only of ';' gives no name, an
empty text gives one empty name, and trimming strips every character from
U+0000 to U+0020 (a no-break space stays).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ONLY_SEPARATORS = r"\A;+\z"
TRAILING_SEPARATORS = r";+\z"
EDGE_CONTROL_OR_SPACE = r"\A[\x00-\x20]+|[\x00-\x20]+\z"


def strip_control_and_space(text: Column) -> Column:
    """Remove characters U+0000-U+0020 from both ends, like Java's trim."""
    return F.regexp_replace(text, EDGE_CONTROL_OR_SPACE, "")


def researcher_names(researchers: str | Column = "researchers") -> Column:
    """Array of names in list order; null counts as empty text."""
    text = F.coalesce(F.col(researchers) if isinstance(researchers, str) else researchers, F.lit(""))
    tokens = F.split(F.regexp_replace(text, TRAILING_SEPARATORS, ""), ";", -1)
    return F.when(text.rlike(ONLY_SEPARATORS), F.array().cast("array<string>")).otherwise(
        F.transform(tokens, strip_control_and_space)
    )
