"""Licence notices in documents, found through their rarest words.

A table lists where each template's rarest words stand in it. All of these words that a document
has are looked up there; a notice is present where several of them stand at the same distances as in
the template, and its key phrase follows word for word. Everything is a DataFrame expression.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.sources.load import table_path

# Exact phrases and the licence each names.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Wording of well-known licence notices: label, text, and the phrase that must stand in it.
TEMPLATES = (
    (
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this "
        "software and associated documentation files",
        "hereby granted free of charge",
    ),
    (
        "apache-2",
        "licensed under the apache license version 2 0 the license you may not use this file "
        "except in compliance with the license",
        "except in compliance with the license",
    ),
    (
        "bsd",
        "redistribution and use in source and binary forms with or without modification are "
        "permitted provided that the following conditions are met",
        "source and binary forms",
    ),
    (
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or "
        "without fee is hereby granted",
        "with or without fee is hereby granted",
    ),
    ("gpl", "licensed under the gnu general public license version", "gnu general public license"),
    ("gpl", "under the terms of the gnu general public license", "gnu general public license"),
    (
        "mpl-2",
        "this source code form is subject to the terms of the mozilla public license v 2 0",
        "mozilla public license v 2",
    ),
    (
        "cc-by",
        "this work is licensed under a creative commons attribution 4 0 international license",
        "creative commons attribution 4",
    ),
)

# Index words per template, and how many must agree on a place.
INDEX_WORDS = 4
AGREEING_WORDS = 3

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` made once: a lambda's argument isn't computed for every use."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD), F.lit(0))


def word_rarity(texts: DataFrame, text_column: str = "text") -> dict[str, float]:
    """Inverse document frequency of every word of the templates, over all of ``texts``.

    A word that no text has finds nothing and counts as common.
    """
    vocabulary = sorted({w for _, text, _ in TEMPLATES for w in text.split()})
    known = F.array(*[F.lit(w) for w in vocabulary])
    present = F.array_intersect(known, _words(F.coalesce(F.col(text_column), F.lit(""))))
    # One more row stands for an empty word in every document and so counts them.
    seen = texts.select(F.explode(F.concat(F.array(F.lit("")), present)).alias("word"))
    found = {r["word"]: r["count"] for r in seen.groupBy("word").count().collect()}
    total = found.pop("", 0)
    return {w: math.log((total + 1) / found[w]) if w in found else 0.0 for w in vocabulary}


def _places(words: Column, phrase: str) -> Column:
    """Where the phrase's words stand one after another, from 0."""
    first, *rest = phrase.split()
    last = F.size(words) - F.lit(len(rest) + 1)

    def stands(at: Column) -> Column:
        found = F.get(words, at) == first
        for k, word in enumerate(rest, start=1):
            found = found & (F.get(words, at + F.lit(k)) == word)
        return found

    every = F.when(last >= 0, F.sequence(F.lit(0), last))
    return F.when(F.array_contains(words, first), F.filter(every, stands))


def _notices(words: Column, rarity: dict[str, float]) -> Column:
    """Labels of the templates that stand in ``words``."""
    index: dict[str, list[tuple[int, int]]] = {}
    for number, (_, text, _) in enumerate(TEMPLATES):
        spoken = text.split()
        rare = sorted(set(spoken), key=lambda w: (-rarity[w], w))[:INDEX_WORDS]
        for place, word in enumerate(spoken):
            if word in rare:
                index.setdefault(word, []).append((number, place))
    present = F.array_intersect(F.array(*[F.lit(w) for w in sorted(index)]), words)
    postings = F.create_map(
        *[
            x
            for word, stands in index.items()
            for x in (
                F.lit(word),
                F.array(
                    *[F.struct(F.lit(t).alias("t"), F.lit(p).alias("p")) for t, p in stands]
                ),
            )
        ]
    )

    def hits(rare: Column) -> Column:
        numbered = F.transform(words, lambda w, i: F.struct(w.alias("w"), i.alias("i")))
        return F.filter(numbered, lambda x: F.array_contains(rare, x["w"]))

    def starts(rare: Column) -> Column:
        return F.array_sort(F.flatten(
            F.transform(
                hits(rare),
                lambda x: F.transform(
                    F.element_at(postings, x["w"]),
                    lambda p: F.struct(p["t"].alias("t"), (x["i"] - p["p"]).alias("at")),
                ),
            )
        ))

    def agreed(starts: Column) -> Column:
        # Equal starts are neighbours, so enough agree if one equals the next but so many.
        ahead = F.lit(AGREEING_WORDS - 1)
        return F.array_distinct(F.filter(starts, lambda x, k: F.get(starts, k + ahead) == x))

    def label(start: Column) -> Column:
        out = F.when(F.lit(False), F.lit(""))
        for number, (name, text, phrase) in enumerate(TEMPLATES):
            ahead = text[: text.index(phrase)].split()
            key = phrase.split()
            there = F.slice(words, F.greatest(start["at"] + len(ahead) + 1, F.lit(1)), len(key))
            same = there == F.array(*[F.lit(w) for w in key])
            out = out.when((start["t"] == number) & same, F.lit(name))
        return out

    def labels(rare: Column) -> Column:
        named = F.transform(_with(starts(rare), agreed), label)
        none = F.array().cast("array<string>")
        return F.when(F.size(rare) >= AGREEING_WORDS, F.array_compact(named)).otherwise(none)

    return _with(present, labels)


def find_licences(
    docs: DataFrame, rarity: dict[str, float], text_column: str = "text"
) -> DataFrame:
    """``docs`` with the licence notices of each whole text.

    Words are runs of ASCII letters and digits and characters beyond ASCII, in lower case. Adds:

    - ``n_words``;
    - ``places``: where each of ``PHRASES`` stands, as an array of word numbers from 0;
    - ``base_labels``: the licences those phrases name; ``labels``: these and the ones whose notice
      was found through ``rarity``; both distinct and sorted.

    A NULL text has no words. Columns of these names are replaced; rows stay where they are.
    """
    rest = docs.drop("n_words", "places", "base_labels", "labels")
    none = F.array().cast("array<int>")

    def scan(words: Column) -> Column:
        found = [F.coalesce(_places(words, phrase), none) for phrase in PHRASES]
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.array(*found).alias("found"),
            _notices(words, rarity).alias("notices"),
        )

    words = _words(F.coalesce(F.col(text_column), F.lit("")))
    scanned = rest.withColumn("_scan", _with(words, scan))
    labels = [
        F.when(F.size(F.get("_scan.found", F.lit(k))) > 0, F.lit(label))
        for k, label in enumerate(PHRASES.values())
    ]
    return scanned.select(
        *[F.col(f"`{c}`") for c in rest.columns],
        F.col("_scan.n_words").alias("n_words"),
        F.flatten("_scan.found").alias("places"),
        F.array_sort(F.array_compact(F.array(*labels))).alias("base_labels"),
        F.col("_scan.notices").alias("_notices"),
    ).withColumn("labels", F.array_sort(F.array_union("base_labels", "_notices"))).drop("_notices")


def document_licences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence notices of every document of the ``documents`` table.

    ``score`` is 1 for an exact phrase, 0.9 for a notice found through its rare words, else 0.
    """
    docs = spark.read.parquet(table_path(source_dir, "documents")).select("doc_id", "text")
    score = F.when(F.size("base_labels") > 0, 1.0).when(F.size("labels") > 0, 0.9).otherwise(0.0)
    return find_licences(docs, word_rarity(docs)).select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places").cast("long").alias("first_word"),
        F.array_max("places").cast("long").alias("last_word"),
        F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        score.alias("score"),
    )
