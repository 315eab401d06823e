import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from cytospark.llm.packing import complete_bins, pack_documents
from cytospark.llm.tokens import WordTokenizer

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = [
    None, "", "Hello, it's MY dog's 2nd 12,5 _under_score!!", "éàÜß Œuvre ÷ × ªº ²", "<|endoftext|> tail", "İstanbul ΣΑΣ",
    "a\x1cb c d", "é combined", "emoji 😀 here", "snake_case'll'd 'Sx", "word " * 30000,
]


def test_word_ids_equal_the_tokenizer():
    plain, fast = Tokenizer.from_file(FILE), WordTokenizer(FILE, most_words=7)
    for text in TEXTS:
        expected = plain.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(fast.encode(text), "<u4").tolist() == expected, text


@pytest.mark.parametrize("seed", range(4))
def test_patterns_hold_every_piece_and_meet_the_bound(seed):
    rng = random.Random(seed)
    counts = np.zeros(101, int)
    for _ in range(rng.choice([5, 50, 3000])):
        counts[rng.randrange(1, 101)] += 1
    used, bins = np.zeros(101, int), 0
    for lengths, number in complete_bins(counts, 100):
        assert sum(lengths) <= 100 and number > 0
        np.add.at(used, list(lengths), number)
        bins += number
    assert (used == counts).all()
    fewest = max(-(-int((counts * np.arange(101)).sum()) // 100), int(counts[51:].sum()))
    assert bins <= fewest + 1


def test_search_beats_best_fit():
    counts = np.zeros(11, int)
    counts[[6, 5, 4, 3, 2]] = [1, 1, 1, 1, 1]  # 6+4 and 5+3+2 fill two bins of 10
    assert sum(n for _, n in complete_bins(counts, 10)) == 2


def test_packed_pieces_cover_the_texts_without_gaps(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS * 3)], "doc_id long, text string, task string")
    rows = pack_documents(docs.repartition(5), FILE, keep_ids=True).collect()
    plain = Tokenizer.from_file(FILE)
    by_doc, by_sequence = {}, {}
    for r in rows:
        assert r.length == len(r.ids) and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in enumerate(TEXTS * 3):
        parts = sorted(by_doc[i], key=lambda r: r.piece)
        assert [x for r in parts for x in r.ids] == [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        assert all(r.length == 4096 and r.start == 4096 * r.piece for r in parts[:-1])
    for spans in by_sequence.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= 4096
    assert len(by_sequence) == -(-sum(r.length for r in rows) // 4096)


def test_keys_stay_exact_beside_null_keys(spark):
    keys = [None, 9007199254740993, None, -1]
    docs = spark.createDataFrame([(k, "text") for k in keys], "doc_id long, text string").coalesce(1)
    packed = pack_documents(docs, FILE)
    assert packed.schema["doc_id"].dataType.simpleString() == "bigint"
    assert sorted(map(str, (r.doc_id for r in packed.collect()))) == sorted(map(str, keys))


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), FILE).count() == 0


def test_token_ids_are_placed_without_going_through_python(spark, capsys):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    pack_documents(docs, FILE, keep_ids=True).explain()
    steps = [line for line in capsys.readouterr().out.splitlines() if "Python" in line or "InPandas" in line]
    assert len(steps) == 1 and "ArrowEvalPython [place(length" in steps[0]
