"""Aligned tokenizers against comparing every pair of tokens. All texts are made up for the test."""

from __future__ import annotations

import base64
import hashlib
import os
from collections import Counter

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rollbook.llm.alignment import BYTE_TOKENIZER, PIECE_TOKENIZER, align_tokenizers

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = [os.path.join(FOLDER, name) for name in (BYTE_TOKENIZER, PIECE_TOKENIZER)]
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
TEXTS = [
    (1, "The internationalization of 12345 tokenizers, isn't it?"),
    (2, "Ünïcödé çafé — 漢字 🙂 done.\n\n\tTabs  and   spaces  "),
    (2, "Ünïcödé çafé — 漢字 🙂 done.\n\n\tTabs  and   spaces  "),
    (3, None),
    (4, ""),
    (5, "Special strings are plain text: <|endoftext|> <s> </s> <unk> <0x41>"),
    # The second tokenizer writes this character as a space, so its tokens don't spell the text.
    (6, "under▁score"),
    (7, "a" * 1500 + " the end"),
    (8, " "),
    (None, "The internationalization of tokenizers"),
    (9, "The end of the text. " * 60),
]


def _spans(pieces: list[bytes]) -> list[tuple[int, int]]:
    spans, end = [], 0
    for piece in pieces:
        spans.append((end, end + len(piece)))
        end += len(piece)
    return spans


def _encoders():
    """Both tokenizers as functions from a text to its (id, bytes) tokens."""
    byte_level, pieces = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    byte_level.encode_special_tokens = True
    with open(RANKS, "rb") as file:
        known = {int(i): base64.b64decode(piece) for piece, i in map(bytes.split, file)}

    def spelled(i: int) -> bytes:
        text = pieces.id_to_piece(i)
        return bytes([int(text[3:5], 16)]) if pieces.is_byte(i) else text.replace("▁", " ").encode()

    return (
        lambda text: [(i, known[i]) for i in byte_level.encode(" " + text, add_special_tokens=False).ids],
        lambda text: [(i, spelled(i)) for i in pieces.encode(text)],
    )


def _expected(texts) -> tuple[list[tuple], dict]:
    encode_a, encode_b = _encoders()
    found, counts = [], Counter()
    for doc_id, text in texts:
        a, b = (encode(text) if text else [] for encode in (encode_a, encode_b))
        if any(b"".join(piece for _, piece in side) != f" {text}".encode() for side in (a, b)):
            a = b = []
        sides = [[(i, *span) for (i, _), span in zip(x, _spans([p for _, p in x]))] for x in (a, b)]
        links = Counter((i, j) for i, x, y in sides[0] for j, u, v in sides[1] if x < v and u < y)
        cuts = sorted({y for _, _, y in sides[0]} & {y for _, _, y in sides[1]})
        groups = ";".join(
            "|".join(",".join(str(i) for i, _, y in side if low < y <= high) for side in sides)
            for low, high in zip([0, *cuts], cuts)
        )
        counts.update(links.keys())
        found.append((doc_id, len(a), len(b), len(cuts), links, groups))
    highest = Counter()
    for (i, _), n in counts.items():
        highest[i] = max(highest[i], n)
    rows = [
        (
            doc_id,
            n_a,
            n_b,
            n_groups,
            sum(links.values()),
            sum(k for pair, k in links.items() if counts[pair] == highest[pair[0]]),
            sum(k * counts[pair] for pair, k in links.items()),
            hashlib.sha256(groups.encode()).hexdigest() if groups else "",
            groups,
        )
        for doc_id, n_a, n_b, n_groups, links, groups in found
    ]
    return rows, {pair: (n, n == highest[pair[0]]) for pair, n in counts.items()}


def test_alignment_equals_comparing_all_tokens(spark):
    rows, pairs = _expected(TEXTS)
    docs = spark.createDataFrame([(i, t, 0) for i, t in TEXTS], "doc_id long, text string, block int")
    found = align_tokenizers(docs.repartition(3), *FILES, with_groups=True)
    assert sorted(map(tuple, found.documents.collect()), key=str) == sorted(rows, key=str)
    assert {(r["a"], r["b"]): (r["documents"], r["best"]) for r in found.pairs.collect()} == pairs
    assert sum(r[1] == 0 for r in rows) == 3


def test_alignment_of_an_empty_table_and_of_texts_without_tokens(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert align_tokenizers(docs, *FILES).documents.collect() == []
    docs = spark.createDataFrame([(1, None), (2, "▁")], "doc_id long, text string")
    found = align_tokenizers(docs, *FILES).documents.collect()
    assert sorted(map(tuple, found)) == [(1, 0, 0, 0, 0, 0, 0, ""), (2, 0, 0, 0, 0, 0, 0, "")]
