"""Dropped lines against a count in plain Python. All texts are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from rollbook.llm.lines import documents_without_repeated_lines, drop_repeated_lines, repeated_lines

SPACE = " \t\n\v\f\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows, least_chars=40, least_documents=5):
    """(id, text) rows with what is left of each text, and how many lines it had and lost."""
    def key(line):
        return line.strip(SPACE).translate(LOWER)

    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    found = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = []
        for line in lines:
            ids = holders[key(line)]
            shared = len(key(line)) >= least_chars and len(ids) >= least_documents
            if not shared or doc_id == max(i for i in ids if i is not None):
                kept.append(line)
        found.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return found


def rows_of(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=str)


def test_lines_equal_a_count_in_python(spark):
    rng = random.Random(2)
    shared = [f"  Shared notice number {i} of the made-up site ÄÖÜ " + "x" * rng.choice([0, 5, 30]) for i in range(12)]
    short = ["menu", "", "   ", "HOME | About | contact"]
    rows = []
    for i in range(60):
        lines = []
        for _ in range(rng.choice([1, 3, 8, 150])):
            line = rng.choice([*shared, *short, f"Only document {i} says this, {rng.random()}, and nobody else"])
            lines.append(rng.choice([line, line.upper(), line + "\t\r"]))
        rows.append((i, "\n".join(lines)))
    rows += [(100, None), (101, ""), (102, "\n"), (None, "\n".join(shared)), (59, "\n".join(reversed(shared)))]
    rows += rows[:3]
    docs = spark.createDataFrame([(i, t, "x", 7) for i, t in rows], "doc_id long, text string, `a.b` string, n_lines int")
    found = drop_repeated_lines(docs.repartition(4))
    assert found.columns == ["doc_id", "text", "a.b", "n_lines", "n_dropped"]
    got = rows_of(found, "doc_id", "text", "n_lines", "n_dropped")
    want = sorted(expected(rows), key=str)
    assert got == want
    assert sum(r[3] for r in want) > 100


def test_bitmaps_leave_out_untouched_ends(spark):
    line = "A line that is long enough to be compared, made up."
    texts = {f"doc-{i}": line for i in range(5)}
    texts["doc-0"] = "\n".join(["own"] * 130 + [line] + ["own"] * 500)
    docs = spark.createDataFrame(list(texts.items()), "doc_id string, text string")
    found = {r["id"]: r for r in repeated_lines(docs).collect()}
    assert sorted(found) == ["doc-0", "doc-1", "doc-2", "doc-3"]
    assert found["doc-0"]["keep"] == [-1, -1, ~(1 << 2)]
    assert found["doc-1"]["keep"] == [~1]


def test_a_line_in_too_few_documents_stays(spark):
    line = "Repeated in one document only, and long enough for it."
    docs = spark.createDataFrame([(1, "\n".join([line] * 9)), *[(i, line) for i in (2, 3, 4)]], "doc_id long, text string")
    assert repeated_lines(docs).count() == 0
    assert repeated_lines(docs, least_documents=4).count() == 3
    assert repeated_lines(docs.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_documents_keep_what_python_keeps(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    rows = [tuple(r) for r in spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text").collect()]
    want = [(i, n, lost, hashlib.sha256(t.encode()).hexdigest()) for i, t, n, lost in expected(rows)]
    found = documents_without_repeated_lines(spark, source)
    assert sorted(map(tuple, found.collect())) == sorted(want)
