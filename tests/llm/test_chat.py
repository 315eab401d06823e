import random

from pyspark.sql import functions as F

from cytospark.llm.chat import format_conversations, learned_text, read_turns

# All turns are made up for these tests.
PARTS = ["<|turn|>", "<^|end|>", "</s>[INST] ok [/INST]", "<", "|", "^", "[", "<<SYS>>", "é😀", "\n", "plain words ", "<|next|>", "\\$1", ""]


def test_turns_and_learned_text_are_read_back(spark):
    rng = random.Random(3)
    rows = []
    for conv in range(60):
        for turn in range(rng.randrange(1, 9)):
            text = rng.choice([None, "".join(rng.choices(PARTS, k=rng.randrange(6)))])
            rows.append((conv, turn, rng.choice(["user", "assistant", "assistant", "<|text|>", None, ""]), text, "x"))
    rows.append((999, 0, "assistant", "long " * 100_000, "x"))
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, turns string").repartition(7)
    expected = {}
    for conv, _, role, text, _ in rows:
        expected.setdefault(conv, []).append((role or "", text or ""))
    got = format_conversations(turns).select(
        "conv_id", "formatted", read_turns(F.col("formatted")), learned_text(F.col("formatted"), F.col("loss_spans"))
    )
    for conv, formatted, read, learned in got.collect():
        assert [tuple(t) for t in read] == expected[conv]
        assert learned == "".join(t for r, t in expected[conv] if r == "assistant")
        merged = sum(i == 0 or r != expected[conv][i - 1][0] for i, (r, _) in enumerate(expected[conv]))
        assert formatted.count("<|turn|>") == formatted.count("<|end|>") == merged
    assert len(expected) == got.count()


def test_ties_repeated_rows_and_empty_tables(spark):
    rows = [(1, 0, "user", "b"), (1, 0, "user", "a"), (1, 0, "user", "a"), (1, None, "user", "first"), (None, 1, "user", "n")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r.formatted for r in format_conversations(turns).collect()}
    assert got == {
        1: "<|turn|>user<|text|>first<|next|>a<|next|>a<|next|>b<|end|>",
        None: "<|turn|>user<|text|>n<|end|>",
    }
    assert format_conversations(turns.limit(0)).count() == 0
