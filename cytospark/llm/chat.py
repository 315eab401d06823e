"""Conversations as training text, with the spans that count for the loss.

A formatted conversation is a row of messages

    <|turn|>role<|text|>text<|next|>text ...<|end|>

where ``<|next|>`` stands between texts of adjacent turns of one role, which
share a message. Control strings inside roles and texts get a ``^`` after their
first character, and those that have one get another, so every text can be read
back unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, NEXT, END = "<|turn|>", "<|text|>", "<|next|>", "<|end|>"
# marks of this template and of other common ones
CONTROL = r"([<\[])(\^*)(\||/?s>|<SYS>|</SYS>|/?INST\])"
ESCAPED = r"([<\[])\^(\^*)(\||/?s>|<SYS>|</SYS>|/?INST\])"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, "$1^$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def format_conversations(
    turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per conversation: (key, formatted, loss_spans).

    ``loss_spans`` holds (start, end) in code points of each assistant text in
    ``formatted``, marks excluded. Turns are ordered by number, then role and
    text; null numbers come first. Null roles and texts are empty. Repeated
    rows are turns of their own, and rows with a null key form a conversation.
    Other columns are ignored.
    """
    said = F.struct(
        F.col(turn).alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    ordered = turns.groupBy(F.col(key).alias(key)).agg(F.array_sort(F.collect_list(said)).alias("turns"))

    def part(t: Column, i: Column) -> Column:
        same = (i > 0) & (F.get("turns", i - 1)["role"] == t["role"])
        opening = F.concat(F.when(i > 0, END).otherwise(""), F.lit(TURN), escape(t["role"]), F.lit(TEXT))
        mark = F.when(same, F.lit(NEXT)).otherwise(opening)
        return F.struct(mark.alias("mark"), escape(t["text"]).alias("text"), (t["role"] == LEARNED_ROLE).alias("learned"))

    def advance(state: Column, p: Column) -> Column:
        start = state["at"] + F.length(p["mark"])
        end = start + F.length(p["text"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(p["learned"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    none = F.array().cast("array<struct<start:int,end:int>>")
    spans = F.aggregate("parts", F.struct(F.lit(0).alias("at"), none.alias("spans")), advance, lambda s: s["spans"])
    joined = F.array_join(F.transform("parts", lambda p: F.concat(p["mark"], p["text"])), "")
    return ordered.withColumn("parts", F.transform("turns", part)).select(
        key, F.concat(joined, F.lit(END)).alias("formatted"), spans.alias("loss_spans")
    )


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation, as they were."""

    def turns(message: Column) -> Column:
        halves = F.split(message, r"<\|text\|>", 2)
        role, texts = unescape(halves[0]), F.split(halves[1], r"<\|next\|>", -1)
        return F.transform(texts, lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    body = F.substring(formatted, F.lit(len(TURN) + 1), F.length(formatted) - len(TURN) - len(END))
    return F.flatten(F.transform(F.split(body, r"<\|end\|><\|turn\|>", -1), turns))


def learned_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss spans, as it was, one after the other."""
    parts = F.transform(spans, lambda s: unescape(formatted.substr(s["start"] + 1, s["end"] - s["start"])))
    return F.array_join(parts, "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What the formatted conversations hold, read back from them: number and
    digest of the turns, length and digest of the text that counts for the loss."""
    formatted = format_conversations(turns).withColumn("turns", read_turns(F.col("formatted")))
    formatted = formatted.withColumn("learned", learned_text(F.col("formatted"), F.col("loss_spans")))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return formatted.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
