import hashlib
import os
import random
from collections import defaultdict

import duckdb
import pytest

from cytospark.llm import lines
from cytospark.llm.lines import drop_repeated_lines

SPACE = " \t\n\v\f\r"


def key_of(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))


def brute_force(rows):
    """(key, text) of each row without lines that five rows share, except where the key is largest."""
    holders = defaultdict(list)
    for i, (_, text) in enumerate(rows):
        for line in {key_of(x) for x in (text or "").split("\n")}:
            holders[line].append(i)
    result = []
    for k, text in rows:
        kept = []
        for line in (text or "").split("\n"):
            found = holders[key_of(line)]
            keys = [rows[i][0] for i in found if rows[i][0] is not None]
            if len(key_of(line)) < 40 or len(found) < 5 or k == max(keys, default=None):
                kept.append(line)
        n = len((text or "").split("\n"))
        result.append((k, "\n".join(kept) if text is not None else None, n, n - len(kept)))
    return sorted(result, key=repr)


@pytest.mark.parametrize("bits", [1 << 20, 128])
def test_matches_brute_force(spark, bits):
    rng = random.Random(3)
    shared = [f"{'Shared notice ' * 3}number {i}" for i in range(12)] + ["é" * 40, "é" * 39, "İ" * 45, "  " + "A" * 40 + "\r", "a" * 40]
    rows = []
    for i in range(120):
        text = [f"A line of its own, and long enough to be counted, {rng.random()}" for _ in range(3)]
        text += [line.upper() if rng.random() < 0.2 and line.isascii() else line for line in rng.choices(shared, k=rng.randrange(6))]
        rng.shuffle(text)
        rows.append((i, "\n".join(text)))
    rows += [(200, None), (201, ""), (202, "\n\n"), rows[0], rows[0], (119, "é" * 40), (None, shared[0]), (None, shared[1] + "\nend")]
    rows += [(300 + i, "\n".join(["one common line that very many documents hold"] * 3)) for i in range(60)]
    docs = spark.createDataFrame([(*r, 7, "x") for r in rows], "doc_id long, text string, line int, n_lines string").repartition(5)
    got = drop_repeated_lines(docs, filter_bits=bits)
    assert got.columns == ["doc_id", "text", "line", "n_lines", "n_dropped"]
    assert sorted(((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in got.collect()), key=repr) == brute_force(rows)


def test_empty_tables_and_wholly_null_keys(spark):
    docs = spark.createDataFrame([(None, "x" * 50)] * 6, "doc_id string, text string")
    assert drop_repeated_lines(docs.limit(0)).count() == 0
    assert [r.n_dropped for r in drop_repeated_lines(docs).collect()] == [0] * 6


def test_documents_match_sql(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{folder}/documents.parquet'")
    got = {tuple(r) for r in lines.documents_without_repeated_lines(spark, folder).collect()}
    assert got == set(con.execute(lines.REPEATED_LINES_SQL).fetchall())
    assert sum(r[2] for r in got) > 0 and hashlib.sha256(b"").hexdigest() not in {r[3] for r in got if r[1] > r[2] + 1}
