"""Corpus operators against plain Python over small texts made up for the tests."""

from __future__ import annotations

import hashlib
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import known_language
from rollbook.llm import language, repeats
from rollbook.llm.contamination import _word_hashes, find_benchmark_text, without_benchmark_text
from rollbook.llm.jaccard import similar_groups
from rollbook.llm.language import fit_languages, identify_languages
from rollbook.llm.licences import TEMPLATES, find_licences, word_rarity
from rollbook.llm.quality import estimate_quality, score_quality
from rollbook.llm.repeats import _runs, long_common_prefixes, remove_repeats
from rollbook.llm.textbytes import rolling

ROWS = "doc_id long, text string, kept string, b int"


def words(seed: int, count: int, vocabulary: int = 5000) -> list[str]:
    """Made-up words, the same for the same seed."""
    return [f"w{k}" for k in np.random.default_rng(seed).integers(0, vocabulary, count)]


@pytest.fixture(scope="module")
def texts() -> list[tuple[int, str | None]]:
    """Copies, near copies, shared passages, repetition, and empty, NULL and very long texts."""
    base, passage = words(1, 200), " ".join(words(2, 120))
    rows: list[tuple[int, str | None]] = [(0, None), (1, ""), (2, " \n\t"), (3, "One"), (4, "one")]
    for k in range(8):
        near = list(base)
        for at in range(k):
            near[(at * 37 + k * 11) % 200] = f"edit{k}x{at}"
        rows.append((10 + k, " ".join(near)))
    rows += [(30, " ".join(base)), (30, " ".join(base)), (31, " ".join(base).upper())]
    rows += [(40 + k, f"{' '.join(words(50 + k, 60))} {passage} end{k}") for k in range(3)]
    rows += [(50, "na " * 700), (51, "é" * 450 + " x " + "é" * 450), (52, " ".join(words(9, 30_000)))]
    return rows


def frame(spark, rows):
    """Documents with two more columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", None) for i, t in rows], ROWS).repartition(3)


def shingles(text: str | None) -> set[tuple[str, ...]]:
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(found) < 5:
        return {tuple(found)} if found else set()
    return {tuple(found[k : k + 5]) for k in range(len(found) - 4)}


def test_similar_groups_are_exact(spark, texts):
    sets = [(i, shingles(t)) for i, t in texts]
    group = {i: i for i, _ in sets}
    changed = True
    while changed:
        changed = False
        for i, a in sets:
            for j, b in sets:
                if a and b and 100 * len(a & b) >= 75 * len(a | b) and group[i] != group[j]:
                    group[i] = group[j] = min(group[i], group[j])
                    changed = True
    got = similar_groups(frame(spark, texts)).collect()
    assert Counter(map(tuple, got)) == Counter((i, len(s), group[i]) for i, s in sets)


def test_very_long_texts_link_exactly_at_the_bound(spark):
    # 96,000 shingles in common and 32,000 more in one text: three in four of all. One word more in
    # the second pair is too much.
    def pair(first: int, name: str, extra: int):
        own = [f"{name}{k}" for k in range(96_004 + extra)]
        return [(first, " ".join(own[:96_004])), (first + 1, " ".join(own))]

    texts = pair(1, "a", 32_000) + pair(3, "b", 32_001)
    got = {r.doc_id: r.component_id for r in similar_groups(frame(spark, texts)).collect()}
    assert got == {1: 1, 2: 1, 3: 3, 4: 4}


def cut_by_hand(texts, length: int) -> Counter:
    """Each text without its repeated strings: id, bytes, bytes removed, runs removed, checksum."""
    raw = [(i, (t or "").encode()) for i, t in texts]
    seen = Counter(b[k : k + length] for _, b in raw for k in range(len(b) - length + 1))
    expected = Counter()
    for i, b in raw:
        gone = np.zeros(len(b) + 1, dtype=bool)
        for k in range(len(b) - length + 1):
            if seen[b[k : k + length]] > 1:
                gone[k : k + length] = True
        kept = bytes(x for x, g in zip(b, gone) if not g)
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        expected[i, len(b), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest()] += 1
    return expected


def test_repeated_bytes_are_removed_exactly(spark, texts):
    length = 400
    expected = cut_by_hand(texts, length)
    cut = remove_repeats(frame(spark, texts), length=length)
    assert set(cut.columns) == {"doc_id", "b", "n_bytes", "n_removed", "n_spans", "kept"}
    got = cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256)).collect()
    assert Counter(map(tuple, got)) == expected
    whole = remove_repeats(frame(spark, texts), length=length, whole_characters=True)
    for row in whole.select("kept").collect():
        bytes(row.kept).decode("utf-8")


def test_no_task_chooses_and_cuts_texts_at_once(spark, texts, capsys):
    """A task that does both runs two Python workers, also where few texts repeat anything."""
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    remove_repeats(docs, length=100).explain()
    steps = re.findall(r"\b(?:ArrowEvalPython|MapInArrow|Exchange)\b", capsys.readouterr().out)
    choice = steps.index("ArrowEvalPython")
    assert steps[choice - 1] == "Exchange" and "MapInArrow" in steps[:choice]


def test_no_transform_holds_a_passage_of_very_many_texts(spark, texts, monkeypatch):
    length, most = 400, 20_000
    passage = " ".join(words(2, 120))
    rows = [(100 + k, f"{' '.join(words(500 + k, 90))} {passage} {k} end") for k in range(300)]
    find = repeats._repeated_windows(length)

    def bounded(table):
        for anchor in set(table.column("anchor").to_pylist()):
            own = table.filter(pc.equal(table.column("anchor"), anchor))
            assert pc.sum(pc.binary_length(own.column("text"))).as_py() <= most
        return find(table)

    monkeypatch.setattr(repeats, "TRANSFORM_BYTES", most)
    monkeypatch.setattr(repeats, "_repeated_windows", lambda length: bounded)
    cut = remove_repeats(frame(spark, texts + rows), length=length)
    got = cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256)).collect()
    assert Counter(map(tuple, got)) == cut_by_hand(texts + rows, length)


@pytest.mark.parametrize("size,symbols,least", [(60, 1, 5), (400, 2, 7), (3000, 3, 40)])
def test_common_prefixes(size, symbols, least):
    text = np.random.default_rng(size).integers(1, symbols + 1, size).astype(np.uint16)
    text[size // 2 : size // 2 + size // 5] = text[: size // 5]
    text[-1] = 0
    order, shares = long_common_prefixes(text, least)
    assert sorted(order) == list(range(size))
    parts = [tuple(text[k : k + least]) for k in order]
    for k in range(1, size):
        if len(parts[k]) == len(parts[k - 1]) == least:
            assert shares[k] == (parts[k] == parts[k - 1])


def test_benchmark_matches(spark, texts):
    spoken = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    split = lambda t: spoken.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    items = [
        ("a", " ".join(words(2, 40))),
        ("b", "ONE"),
        ("c", None),
        ("d", "na, " * 30),
        ("e", " ".join(words(77, 50))),
        (None, " ".join(words(1, 12))),
    ]
    windows = defaultdict(set)
    for name, text in items:
        said = split(text)
        size = min(10, len(said))
        for k in range(len(said) - size + 1 if said else 0):
            windows[tuple(said[k : k + size])].add(name or "")
    expected = Counter()
    for i, text in texts:
        said, hit, found = split(text), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(said) - size + 1):
                if names := windows.get(tuple(said[k : k + size])):
                    hit.update(range(k, k + size))
                    found |= names
        expected[i, len(said), len(hit), ",".join(sorted(found))] += 1
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    docs = frame(spark, texts)
    found = find_benchmark_text(docs, benchmark)
    names = F.array_join(F.array_sort(F.array_distinct("matches.item_id")), ",")
    got = found.select("doc_id", "n_words", "n_hit", names).collect()
    assert Counter(map(tuple, got)) == expected
    clean = without_benchmark_text(docs, benchmark)
    assert clean.columns == docs.columns
    assert clean.count() == sum(n for (_, _, hit, _), n in expected.items() if not hit)


def test_text_statistics(spark, texts):
    rows = [*texts, (60, "a b\n\n a b\na b\n#| <x>\n \n"), (61, "\na\na")]
    expected = Counter()
    for i, text in rows:
        text = text or ""
        said = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        seen = Counter(tuple(said[k : k + 8]) for k in range(len(said) - 7))
        again = set()
        for k in range(len(said) - 7):
            if seen[tuple(said[k : k + 8])] > 1:
                again.update(range(k, k + 8))
        symbols = sum(c in "#*$%&|<>" for c in text)
        counts = len(said), sum(map(len, said)), symbols, len(lines) - len(set(lines)), len(again)
        expected[i, *counts] += 1
    scored = score_quality(frame(spark, rows))
    got = scored.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    ).collect()
    assert Counter(map(tuple, got)) == expected


def test_votes_find_the_planted_classes():
    draw = np.random.default_rng(3)
    good = draw.random(5000) < 0.8
    right = draw.random((5000, 5)) < np.array([0.95, 0.9, 0.9, 0.85, 0.6])
    votes = np.where(right == good[:, None], 2, 0)
    votes[draw.random(votes.shape) < 0.2] = 1
    chance = estimate_quality(votes, np.ones(len(votes)))
    assert ((chance >= 0.5) == good).mean() > 0.93


def test_licences(spark):
    rows = [
        (1, "x Under the MIT-License, y. under the mit license"),
        (2, "Apache License, Version 2.0"),
        (3, "cc by nc cc by nc"),
        (4, "Permission is hereby granted, free of charge, to any person obtaining a copy"),
        (5, "mit license under the"),
        (6, None),
        (7, ""),
    ]
    docs = frame(spark, rows)
    found = find_licences(docs, word_rarity(docs)).select("doc_id", "n_words", "places", "labels")
    got = {r.doc_id: (r.n_words, sorted(r.places), r.labels) for r in found.collect()}
    assert got == {
        1: (10, [1, 6], ["mit"]),
        2: (5, [0], ["apache-2"]),
        3: (6, [0, 3], ["cc-by-nc"]),
        4: (13, [], ["mit"]),
        5: (4, [], []),
        6: (0, [], []),
        7: (0, [], []),
    }


def test_every_notice_of_a_text_is_found(spark):
    notices = [text for _, text, _ in TEMPLATES]
    scattered = " x ".join(sorted({w for text in notices[1:] for w in text.split()}))
    rows = [(1, " and ".join(notices)), (2, f"{scattered} {notices[0]}")]
    docs = frame(spark, rows)
    found = {r.doc_id: r.labels for r in find_licences(docs, word_rarity(docs)).collect()}
    assert found == {1: sorted({label for label, _, _ in TEMPLATES}), 2: ["mit"]}


def test_language_of_held_out_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    held = F.col("doc_id") % 4 == 0
    model = fit_languages(docs.where(~held))
    found = identify_languages(docs.where(held), model)
    assert found.where("lang = lang_pred").count() >= 0.97 * found.count()
    odd = identify_languages(frame(spark, [(1, None), (2, ""), (3, "12 !"), (4, "the")]), model)
    got = {r.doc_id: r.lang_pred for r in odd.collect()}
    assert [got[k] for k in (1, 2, 3)] == ["und"] * 3 and got[4] in model.languages


def test_copies_take_no_place_in_the_language_sample(spark, monkeypatch):
    monkeypatch.setattr(language, "SAMPLE_PER_LANGUAGE", 4)
    rows = [(" ".join(words(k, 20)), lang) for k in range(6) for lang in ("a", "b")]
    once, often = (
        fit_languages(spark.createDataFrame(rows * n, "text string, lang string")) for n in (1, 5)
    )
    assert np.array_equal(once.weights, often.weights)
    assert np.array_equal(once.common, often.common)


def test_texts_in_unknown_languages_go(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text", "lang")
    lettered = docs.where(F.col("text").rlike(r"\p{L}"))
    # Made up for the test: two languages that no document teaches, and random letters.
    letters = np.random.default_rng(5).choice(list("abcdefghijklmnopqrstuvwxyz    "), 600)
    unknown = [
        (-1, "Talvella järvi jäätyy, ja lapset luistelevat sen yli kouluun joka aamu. " * 2, None),
        (-2, "Зимой озеро замерзает, и дети каждое утро идут по льду в школу.", None),
        (-3, "".join(letters), None),
    ]
    mixed = lettered.union(spark.createDataFrame(unknown, lettered.schema))
    kept = known_language(spark, mixed, "")
    assert kept.where("doc_id < 0").count() == 0
    assert kept.count() == lettered.count()


def test_empty_tables(spark):
    docs = frame(spark, [(1, "a")]).where("doc_id > 1")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert similar_groups(docs).count() == 0
    assert remove_repeats(docs).count() == 0
    assert find_benchmark_text(docs, benchmark).count() == 0
    assert score_quality(docs).count() == 0
    assert find_licences(docs, word_rarity(docs)).count() == 0
    labelled = docs.withColumn("lang", F.lit("en"))
    assert identify_languages(docs, fit_languages(labelled)).count() == 0


def test_hashes_of_all_substrings_equal_single_ones():
    sums = rolling(np.frombuffer(b"abcabcab", dtype=np.uint8))
    at = np.arange(6)
    assert sums.all_hashes(3).tolist() == sums.hashes(at, at + 3).tolist()


def test_runs_that_hold_their_anchor_twice():
    text = "abcdefgh" * 3 + "0123456789ABCDEFGHIJKLMNOP"
    batch = pa.record_batch({"doc_id": [1], "text_key": [1], "text": [text]})
    (runs,) = _runs([batch], 12)
    every = np.arange(runs.starts.size)
    spans = zip(runs.anchors, runs.starts, runs.ends() - 3)
    plain = [int((runs.hashes[a:b] == anchor).sum()) > 1 for anchor, a, b in spans]
    assert any(plain) and not all(plain)
    assert runs.twice(every).tolist() == plain
    assert runs.twice(every[:0]).tolist() == []


def test_words_are_hashed_in_bounded_memory():
    """Words of a long block have the hashes of single ones, without tables as long as the block."""
    text = b" ".join(b"Word%d" % (k % 1000) + b"x" * 90 for k in range(160_000))
    data, offsets = np.frombuffer(text, dtype=np.uint8), np.array([0, 5000, len(text)])
    tracemalloc.start()
    found, hashes = _word_hashes(data, offsets)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 8 * len(text)
    for k in (0, 51, hashes.size // 2, hashes.size - 1):
        word = data[found.starts[k] : found.ends[k]]
        assert hashes[k] == rolling(word, lower=True).hashes(np.array([0]), np.array([word.size]))[0]
