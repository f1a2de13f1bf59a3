"""Aligning two tokenizers over the same texts: which tokens of one stand for which of the other.

Both tokenizers cut a text into pieces that cover it without gaps. Where two pieces end at the same
byte, the text falls into groups that stand for each other; between such places, pieces that overlap
are linked. Corpus-wide, the number of documents that link two ids tells how to carry embeddings or
probabilities over from one vocabulary to the other.

Texts are handled in blocks as Arrow tables, without a Python object for each token: token lists are
flattened, sizes summed up to ends, and ends joined. Each block counts its pairs of ids, and Spark
adds the counts up.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.llm.scratch import stored
from rollbook.llm.textbytes import text_blocks
from rollbook.sources.load import table_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
# Bytes of text whose tokens are aligned at once; a longer text forms a block of its own.
BLOCK_BYTES = 2 << 20
# How the byte-level tokenizer splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer: the bytes that each id stands for, and how to encode texts."""

    pieces: pa.Array
    encode: Callable[[list[str]], list[list[int]]]


def _byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write bytes with.

    Visible characters stand for their own byte; the others are numbered from 256 on.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(visible)]
    letters = {chr(b): b for b in visible}
    return letters | {chr(256 + n): b for n, b in enumerate(hidden)}


def _ids_to_pieces(pieces: dict[int, bytes]) -> pa.Array:
    return pa.array([pieces.get(i, b"") for i in range(max(pieces) + 1)], pa.binary())


@lru_cache(maxsize=1)
def byte_vocabulary(definition: str) -> Vocabulary:
    """A byte-level BPE tokenizer from its JSON definition; texts get a leading space.

    Ids are in the order in which merges were learned, so they rank the merges. Special tokens are
    left out, which makes their strings ordinary text.
    """
    import tiktoken

    content = json.loads(definition)
    letters = _byte_letters()
    special = {t["content"] for t in content["added_tokens"]}
    ranks = {
        bytes(letters[c] for c in piece): i
        for piece, i in content["model"]["vocab"].items()
        if piece not in special
    }
    encoding = tiktoken.Encoding(
        "bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}
    )
    return Vocabulary(
        _ids_to_pieces({i: piece for piece, i in ranks.items()}),
        lambda texts: [encoding.encode_ordinary(" " + text) for text in texts],
    )


@lru_cache(maxsize=1)
def piece_vocabulary(model: bytes) -> Vocabulary:
    """A SentencePiece tokenizer, which adds the leading space itself."""
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=model)

    def piece(i: int) -> bytes:
        text = processor.id_to_piece(i)
        if processor.is_byte(i):
            return bytes([int(text[3:5], 16)])
        return text.replace("▁", " ").encode()

    return Vocabulary(
        _ids_to_pieces({i: piece(i) for i in range(processor.get_piece_size())}),
        lambda texts: processor.encode(texts, num_threads=1),
    )


def _tokens(vocabulary: Vocabulary, texts: list[str], expected: list[bytes]) -> tuple[pa.Table, np.ndarray]:
    """All tokens of the texts as (doc, id, size), and which texts they spell exactly."""
    lists = pa.array(vocabulary.encode(texts), pa.list_(pa.int32()))
    ids = pc.list_flatten(lists)
    spelled = vocabulary.pieces.take(ids).cast(pa.large_binary())
    first = lists.offsets.to_numpy()
    _, offsets, data = spelled.buffers()
    ends = np.frombuffer(offsets, np.int64)[first] if len(ids) else np.zeros_like(first)
    view = memoryview(data).cast("B") if data else memoryview(b"")
    exact = [bool(want) and view[a:b] == want for want, a, b in zip(expected, ends, ends[1:])]
    table = pa.table(
        {
            "doc": pc.list_parent_indices(lists),
            "id": ids,
            "size": pc.binary_length(spelled),
        }
    )
    return table, np.array(exact, dtype=bool)


def _groups_text(segments: pa.Table, last: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Every token's id with the sign that follows it, group by group, and each one's document."""
    shared = segments["shared"].to_numpy()
    group = np.cumsum(shared) - shared
    order, texts, docs = [], [], []
    for side, (name, sign) in enumerate((("a", "|"), ("b", ";"))):
        own = segments[name].combine_chunks()
        rows = np.flatnonzero(own.is_valid().to_numpy(zero_copy_only=False))
        signs = np.where(shared[rows] == 1, sign, ",")
        if side == 1:
            signs[last[rows]] = ""
        number = own.take(pa.array(rows)).cast(pa.string())
        texts.append(pc.binary_join_element_wise(number, pa.array(signs, pa.string()), ""))
        order.append(2 * group[rows] + side)
        docs.append(segments["doc"].to_numpy()[rows])
    turn = np.argsort(np.concatenate(order), kind="stable")
    return pa.concat_arrays(texts).take(pa.array(turn)), np.concatenate(docs)[turn]


def _per_document(values: np.ndarray, size: int) -> pa.Array:
    return pa.array(np.bincount(values, minlength=size).astype(np.int64))


def align_block(a: Vocabulary, b: Vocabulary, texts: list[str]) -> tuple[pa.Table, pa.Table]:
    """Align the tokens of some texts.

    Returns a row per text (n_a, n_b, n_groups, n_links, groups, pairs, times) and a row per pair of
    linked ids (a, b, documents); ``pairs`` points at the latter's rows, ``times`` says how often.
    """
    expected = [b" " + text.encode() if text else b"" for text in texts]
    (tokens_a, exact_a), (tokens_b, exact_b) = (_tokens(v, texts, expected) for v in (a, b))
    sound = pa.array(exact_a & exact_b)

    def ends(tokens: pa.Table, name: str) -> pa.Table:
        # Both sides spell the same bytes, so a running total is the same key for the same place.
        kept = tokens.filter(sound.take(tokens["doc"].combine_chunks()))
        end = pc.cumulative_sum(kept["size"].cast(pa.int64()))
        return pa.table({"end": end, name: kept["id"], f"doc_{name}": kept["doc"].cast(pa.int64())})

    left, right = ends(tokens_a, "a"), ends(tokens_b, "b")
    joined = left.join(right, "end", join_type="full outer", use_threads=False).sort_by("end")
    both = pc.and_(joined["a"].is_valid(), joined["b"].is_valid())
    doc = pc.fill_null_backward(joined["doc_a"])
    segments = pa.table({"doc": doc, "a": joined["a"], "b": joined["b"], "shared": both.cast(pa.int64())})
    of, n = doc.to_numpy(), len(texts)
    last = np.append(of[1:] != of[:-1], True)[: of.size]

    written, owner = _groups_text(segments, last)
    bounds = np.searchsorted(owner, np.arange(n + 1))
    groups = pa.LargeListArray.from_arrays(pa.array(bounds), written)

    # Each stretch between two ends is where exactly two tokens overlap.
    covering = [pc.fill_null_backward(segments[name]).cast(pa.int64()) for name in ("a", "b")]
    pair = pc.add(pc.shift_left(covering[0], 32), covering[1])
    held = (
        pa.table({"doc": doc, "pair": pair})
        .group_by(["doc", "pair"], use_threads=False)
        .aggregate([([], "count_all")])
        .sort_by("doc")
    )
    known = held["pair"].combine_chunks().dictionary_encode()
    offsets = pa.array(np.searchsorted(held["doc"].to_numpy(), np.arange(n + 1)), pa.int32())
    documents = pa.table(
        {
            "n_a": _per_document(left["doc_a"].to_numpy(), n),
            "n_b": _per_document(right["doc_b"].to_numpy(), n),
            "n_groups": _per_document(of[segments["shared"].to_numpy() == 1], n),
            "n_links": _per_document(of, n),
            "groups": pc.binary_join(groups.cast(pa.list_(pa.string())), ""),
            "pairs": pa.ListArray.from_arrays(offsets, known.indices),
            "times": pa.ListArray.from_arrays(
                offsets, held["count_all"].combine_chunks().cast(pa.int32())
            ),
        }
    )
    ids = known.dictionary
    pairs = pa.table(
        {
            "a": pc.shift_right(ids, 32).cast(pa.int32()),
            "b": pc.bit_wise_and(ids, (1 << 32) - 1).cast(pa.int32()),
            "documents": _per_document(known.indices.to_numpy(), len(ids)),
        }
    )
    return documents, pairs


_COUNTS = ("n_a", "n_b", "n_groups", "n_links")
_BLOCKS = (
    "block long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
    "groups_sha256 string, pairs array<int>, times array<int>, "
    "linked array<struct<a: int, b: int, documents: long>>"
)


@dataclass(frozen=True)
class Alignment:
    """``documents``: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256, and
    ``groups`` if asked for. ``pairs``: the ids linked anywhere, (a, b, documents, best)."""

    documents: DataFrame
    pairs: DataFrame


def align_tokenizers(
    docs: DataFrame,
    byte_tokenizer: str,
    piece_tokenizer: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    with_groups: bool = False,
) -> Alignment:
    """Align a byte-level BPE tokenizer (A) with a SentencePiece one (B) over all texts.

    Both encode the text after a space, special tokens as plain text. ``groups`` writes the groups
    as ``a1,a2|b1;a3|b2,b3``, ids in order. ``pairs`` counts for every linked pair of ids the
    documents that link it; ``best`` marks those that no other pair of the same A id exceeds. A
    document's ``n_best`` is the number of its links that are such pairs, ``count_sum`` adds up the
    counts of all its links.

    A NULL or empty text has no tokens, nor has one that a tokenizer changes (such as by replacing
    characters): its counts are 0 and its groups ''. Repeated rows are documents of their own.

    The texts are read once. What is kept of them is each document's links, as positions in its
    block's list of pairs. Only these lists, with one row for each pair in a block, meet the
    corpus-wide counts. Every block then gets the counts of its own pairs.
    """
    with open(byte_tokenizer, encoding="utf-8") as file:
        definition = file.read()
    with open(piece_tokenizer, "rb") as file:
        model = file.read()

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = byte_vocabulary(definition), piece_vocabulary(model)
        schema = pa.schema(
            [(n, pa.int64()) for n in ("block", "doc_id", *_COUNTS)]
            + [("groups", pa.string()), ("groups_sha256", pa.string())]
            + [(n, pa.list_(pa.int32())) for n in ("pairs", "times")]
            + [("linked", pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32()), ("documents", pa.int64())])))]
        )
        block = TaskContext.get().partitionId() << 32
        for rows, _, _ in text_blocks(batches, "text", BLOCK_BYTES):
            texts = rows.column(1).fill_null("").to_pylist()
            found, pairs = align_block(a, b, texts)
            written = found["groups"].to_pylist()
            hashes = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in written]
            n = len(texts)
            columns = {
                "block": pa.array(np.full(n, block)),
                "doc_id": rows.column(0),
                **{name: found[name] for name in _COUNTS},
                "groups": found["groups"] if with_groups else pa.nulls(n, pa.string()),
                "groups_sha256": pa.array(hashes, pa.string()),
                "pairs": found["pairs"],
                "times": found["times"],
                "linked": pa.nulls(n, schema.field("linked").type),
            }
            yield from pa.table(columns, schema).to_batches()
            entries = pa.StructArray.from_arrays(
                [pairs[name].combine_chunks() for name in ("a", "b", "documents")],
                ["a", "b", "documents"],
            )
            last = {name: pa.nulls(1, schema.field(name).type) for name in schema.names}
            last["block"] = pa.array([block])
            last["linked"] = pa.ListArray.from_arrays(pa.array([0, len(entries)], pa.int32()), entries)
            yield from pa.table(last, schema).to_batches()
            block += 1

    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    blocks = stored(texts.mapInArrow(align, _BLOCKS), "aligned")
    shares = blocks.where("linked IS NOT NULL").select(
        F.col("block").alias("held_by"), F.posexplode("linked").alias("pair", "ids")
    ).select("held_by", "pair", "ids.*")
    totals = shares.groupBy("a", "b").agg(F.sum("documents").alias("documents"))
    # An A id is linked with as many B ids at most as there are in the vocabulary.
    highest = F.max("documents").over(Window.partitionBy("a"))
    totals = stored(totals.withColumn("best", F.col("documents") == highest), "pairs")
    counts = shares.drop("documents").join(totals, ["a", "b"]).drop("a", "b")
    aligned = blocks.where("linked IS NULL").drop("linked")
    kept = ("doc_id", *_COUNTS, "n_best", "count_sum", "groups_sha256", *(["groups"] if with_groups else []))
    documents = (
        aligned.groupBy("block")
        .cogroup(counts.groupBy("held_by"))
        .applyInArrow(
            _look_up,
            "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, "
            "count_sum long, groups_sha256 string, groups string",
        )
        .select(*kept)
    )
    return Alignment(documents, totals)


def _look_up(aligned: pa.Table, counts: pa.Table) -> pa.Table:
    """The documents of a block with what the corpus-wide counts say of their links."""
    counts = counts.sort_by("pair")
    pairs = aligned["pairs"].combine_chunks()
    held = pc.list_flatten(pairs).to_numpy()
    times = pc.list_flatten(aligned["times"].combine_chunks()).to_numpy().astype(np.int64)
    owner = pc.list_parent_indices(pairs).to_numpy()
    sums = {}
    for name, source in (("n_best", "best"), ("count_sum", "documents")):
        value = counts[source].cast(pa.int64()).to_numpy()[held] * times
        total = np.zeros(aligned.num_rows, dtype=np.int64)
        np.add.at(total, owner, value)
        sums[name] = pa.array(total)
    kept = {name: aligned[name] for name in ("doc_id", *_COUNTS)}
    return pa.table(
        {**kept, **sums, "groups_sha256": aligned["groups_sha256"], "groups": aligned["groups"]}
    )


def aligned_documents(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """How two public tokenizers align on every document of the ``documents`` table.

    ``tokenizer_dir`` holds their definitions and defaults to ``TOKENIZER_DIR`` of the environment.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    return align_tokenizers(
        docs, os.path.join(folder, BYTE_TOKENIZER), os.path.join(folder, PIECE_TOKENIZER)
    ).documents
