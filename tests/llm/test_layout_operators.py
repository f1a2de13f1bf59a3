"""Sharding, packing, chat formatting, archives and the pipeline over small made-up rows."""

from __future__ import annotations

import hashlib
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rollbook.llm.chat import escaped, format_chats, learned_text, parsed_turns, unescaped
from rollbook.llm.packing import TOKENIZER, pack_sequences, packed_documents, plan_packing
from rollbook.llm.sharding import assign_shards
from rollbook.llm.tokens import WordEncoder, token_pieces
from rollbook.llm.warc import archive_lines, assemble_captures, read_records, write_captures


def test_shards_are_even_and_few_keys_move(spark):
    keys = spark.range(6000).withColumnRenamed("id", "doc_id").withColumn("slot", F.lit("x"))
    few, more = (
        {r.doc_id: (r.shard, r.slot) for r in assign_shards(keys, n, slack=s).collect()}
        for n, s in ((8, 0.25), (9, 0.25))
    )
    assert sum(few[k][0] != more[k][0] for k in few) < 0.35 * len(few)
    even = assign_shards(keys.where("doc_id < 1003"), 8).collect()
    slots = [sorted(r.slot for r in even if r.shard == k) for k in range(8)]
    assert all(s == list(range(len(s))) for s in slots)
    assert {len(s) for s in slots} == {125, 126}


def test_shards_of_one_repeated_key_and_no_rows(spark):
    same = spark.range(100).select(F.lit(None).cast("long").alias("doc_id"))
    sizes = assign_shards(same, 3).groupBy("shard").count().collect()
    assert sorted(r["count"] for r in sizes) == [33, 33, 34]
    assert assign_shards(same.where("false"), 3).count() == 0


def test_packing_is_close_to_the_bound_and_whole(spark):
    lengths = np.random.default_rng(5).integers(1, 129, 3000)
    pieces = spark.createDataFrame([(k, int(n)) for k, n in enumerate(lengths)], "k int, length long")
    rows = pack_sequences(pieces, 128).toPandas().sort_values(["sequence_id", "offset"])
    assert sorted(rows.k) == list(range(3000))
    before = rows.groupby("sequence_id").length.cumsum() - rows.length
    assert (before == rows.offset).all() and (rows.offset + rows.length).max() <= 128
    assert rows.sequence_id.nunique() <= 1.03 * -(-int(lengths.sum()) // 128)
    assert plan_packing({}, 128).sequences == 0
    with pytest.raises(ValueError):
        pack_sequences(pieces, 100)


def test_tokens_equal_those_of_whole_texts(spark):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    plain = Tokenizer.from_file(file)
    texts = [None, "", " ", "It's 12.5, o'clock... <|endoftext|>x<|ENDOFTEXT|>,", "é ̈ß İ. " * 90]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found: dict[int, list[int]] = {}
    for r in token_pieces(docs, file, 64).orderBy("doc_id", "piece").collect():
        assert r.start == len(found.setdefault(r.doc_id, [])) and r.length <= 64
        found[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    for k, text in enumerate(texts):
        assert found[k] == [*plain.encode(text or "", add_special_tokens=False).ids, 0]
    assert packed_documents(docs.where("false")).count() == 0


def test_tokenizer_gets_few_words_at_once():
    """Many new words take little room beside their ids, which are those of whole texts."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        encoder = WordEncoder(file.read())
    plain, given = encoder.tokenizer, []

    class Counted:
        def encode_batch(self, words, **options):
            given.append(len(words))
            return plain.encode_batch(words, **options)

    encoder.tokenizer = Counted()
    for numbers in (range(0, 9000, 2), range(6000), range(0, 9000, 3)):
        text = " ".join(f"word{k}" for k in numbers)
        data = np.frombuffer(text.encode(), dtype=np.uint8)
        ids, bounds = encoder.encode(data, np.array([0, data.size]))
        assert ids.tolist() == [*plain.encode(text, add_special_tokens=False).ids, 0]
        assert bounds.tolist() == [0, ids.size]
    assert sum(given) == 4500 + 3000 + 500 and max(given) <= 1000


def test_chats_read_back(spark):
    # Made-up turns: texts that imitate control strings, a NULL text, and roles out of order.
    rows = [
        (1, 1, "assistant", "a<|im_end|>\n<|im_start|>user\n<\\|x"),
        (1, 0, "user", None),
        (2, 0, "assistant", "first"),
        (2, 0, "assistant", "first"),
        (3, 0, "to\nol|", "<|"),
        (None, None, None, "lost"),
    ]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    chats = format_chats(turns).select(
        "conv_id", "valid", parsed_turns(F.col("formatted")), learned_text(F.col("segments"))
    )
    got = {r[0]: (r[1], [tuple(t) for t in r[2]], r[3]) for r in chats.collect()}
    assert got == {
        1: (True, [("user", ""), ("assistant", rows[0][3])], rows[0][3]),
        2: (False, [("assistant", "first")] * 2, "firstfirst"),
        3: (False, [("to\nol|", "<|")], ""),
        None: (False, [("", "lost")], ""),
    }
    assert format_chats(turns.where("false")).count() == 0
    text = F.col("text")
    assert turns.where(escaped(text).contains("<|") | (unescaped(escaped(text)) != text)).count() == 0


def test_archives_read_back(spark, tmp_path):
    long = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 40
    pages = [(1, "http://a/ b", long), (7, None, long), (3, "u", long), (4, "u", "s"), (5, "u", "s"), (6, "u", None)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    write_captures(frame, str(tmp_path / "warc"), "2024-01-01T00:00:00Z")
    records = read_records(spark, str(tmp_path / "warc"))
    assert records.count() == 3 * len(pages)
    captures = assemble_captures(records).collect()
    by_id = {c.capture_id: c for c in captures}
    assert len(by_id) == len(pages)
    stored = {}
    for c in captures:
        page = int(bytes(c.metadata.payload).split(b":")[1])
        assert c.request.record_type == "request"
        source = by_id[c.response.refers_to] if c.response.refers_to else c
        payload = bytes(source.response.payload)
        assert c.response.payload_digest == "sha1:" + hashlib.sha1(payload).hexdigest()
        stored[page] = (c.response.record_type, payload.decode())
    kinds = {1: "revisit", 3: "revisit"}
    assert stored == {p: (kinds.get(p, "response"), html or "") for p, _, html in pages}


def test_archiving_shuffles_payloads_once(spark, capsys):
    frame = spark.createDataFrame([(1, "u", "x" * 1000)], "page_id long, url string, html string")
    archive_lines(frame, "2024-01-01T00:00:00Z").explain("formatted")
    shuffles = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out)
    assert len(shuffles) > 1
    assert sum("html#" in columns or "value#" in columns for columns in shuffles) == 1


def test_pipeline_keeps_columns_and_clean_documents(spark, data_root):
    source = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{source}/documents.parquet")
    odd = docs.limit(1).withColumns({"doc_id": F.lit(-1).cast("long"), "text": F.lit(None)})
    rows = docs.unionByName(odd.withColumn("text", F.col("text").cast("string")))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, rows, source)
        assert kept.columns == docs.columns
        assert kept.count() >= 0.8 * rows.count(), name
        assert stage(spark, rows.where("false"), source).count() == 0
    assert corpus_pipeline.run(spark, source).select("doc_id").distinct().count() > 150
