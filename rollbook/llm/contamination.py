"""Benchmark passages in a corpus, found with suffix arrays over the corpus.

Each task builds suffix arrays of its share of the documents, word by word, and looks up every
benchmark suffix in them by binary search. What starts alike is then followed word by word, which
gives the longest verbatim matches and where they are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from rollbook.llm.textbytes import (
    ALNUM_WORD,
    BLOCK_BYTES,
    Words,
    find_words,
    rolling,
    text_blocks,
    text_bytes,
)
from rollbook.sources.load import table_path

WINDOW_WORDS = 10
# Benchmark text that is searched for at once; a larger benchmark takes several passes.
PASS_BYTES = 32 << 20
# Corpus text that one suffix array covers.
SHARD_BYTES = 4 << 20

MATCH = StructType(
    [
        StructField("item_id", StringType()),
        StructField("item_word", LongType()),
        StructField("word", LongType()),
        StructField("words", LongType()),
    ]
)


def _word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[Words, np.ndarray]:
    """The words of a block of texts and their hashes.

    Hashing takes many times the memory of the text, so it goes over a limited part at once.
    """
    words = find_words(data, offsets, ALNUM_WORD)
    hashes = np.empty(words.starts.size, dtype=np.uint64)
    first = 0
    while first < hashes.size:
        begin = words.starts[first]
        last = max(int(np.searchsorted(words.ends, begin + BLOCK_BYTES)), first + 1)
        starts, ends = words.starts[first:last] - begin, words.ends[first:last] - begin
        part = rolling(data[begin : begin + ends[-1]], lower=True)
        hashes[first:last] = part.hashes(starts, ends)
        first = last
    return words, hashes


def _ranges(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The integers of all ranges ``[first, first + count)`` in a row."""
    return np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())


def _prefix_keys(codes: np.ndarray, at: np.ndarray, depth: int) -> np.ndarray:
    """The next ``depth`` word codes of each suffix as bytes that sort like the codes."""
    table = codes[at[:, None] + np.arange(depth)].astype(">u4")
    return np.ascontiguousarray(table).view(f"S{4 * depth}").ravel()


def _common_words(one: np.ndarray, two: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """How many words agree from ``one[i]`` and ``two[j]`` on; code 0 ends a text."""
    length, going = np.zeros(i.size, dtype=np.int64), np.arange(i.size)
    while going.size:
        a, b = one[i[going] + length[going]], two[j[going] + length[going]]
        going = going[(a == b) & (a != 0)]
        length[going] += 1
    return length


@dataclass(frozen=True)
class Benchmark:
    """Benchmark items as word codes, with the suffixes to look up."""

    vocabulary: np.ndarray
    codes: np.ndarray
    item: np.ndarray
    word: np.ndarray
    least: np.ndarray
    suffixes: np.ndarray
    window: int

    @classmethod
    def of(cls, texts: list[str | None], window: int) -> "Benchmark":
        data, offsets = text_bytes(pa.array(texts, pa.string()))
        words, hashes = _word_hashes(data, offsets)
        vocabulary, codes = np.unique(hashes, return_inverse=True)
        owner, count = words.owners(), words.counts
        place = np.arange(owner.size) + owner
        padded = np.zeros(owner.size + count.size + window + 1, dtype=np.int64)
        padded[place] = codes + 1
        item, word = np.zeros_like(padded), np.zeros_like(padded)
        item[place], word[place] = owner, np.arange(owner.size) - words.bounds[owner]
        least = np.zeros_like(padded)
        least[place] = np.minimum(count[owner], window)
        # A suffix counts if a whole window starts there.
        left = count[owner] - (np.arange(owner.size) - words.bounds[owner])
        suffixes = place[left >= np.minimum(count[owner], window)]
        return cls(vocabulary, padded, item, word, least, suffixes, window)

    def matches(self, data: np.ndarray, offsets: np.ndarray):
        """Longest verbatim matches in one shard: document, item, item's word, word, length."""
        words, hashes = _word_hashes(data, offsets)
        none = np.zeros(0, dtype=np.int64)
        if not (self.vocabulary.size and hashes.size):
            return words.counts, (none,) * 5
        near = np.minimum(np.searchsorted(self.vocabulary, hashes), self.vocabulary.size - 1)
        known = self.vocabulary[near] == hashes
        owner = words.owners()
        place = np.arange(owner.size) + owner
        codes = np.zeros(owner.size + offsets.size + self.window, dtype=np.int64)
        codes[place] = np.where(known, near + 1, 0)
        # Only suffixes with enough benchmark words ahead can match: the array holds those.
        gaps = np.flatnonzero(codes == 0)
        ahead = gaps[np.searchsorted(gaps, place)] - place
        shortest = int(self.least[self.suffixes].min()) if self.suffixes.size else self.window
        array = place[ahead >= shortest]
        keys = _prefix_keys(codes, array, self.window)
        order = np.argsort(keys, kind="stable")
        array, keys = array[order], keys[order]
        found_at, found_suffix = [none], [none]
        for size in np.unique(self.least[self.suffixes]):
            suffixes = self.suffixes[self.least[self.suffixes] == size]
            heads = keys if size == self.window else _prefix_keys(codes, array, int(size))
            wanted = _prefix_keys(self.codes, suffixes, int(size))
            low = np.searchsorted(heads, wanted, side="left")
            count = np.searchsorted(heads, wanted, side="right") - low
            found_at.append(array[_ranges(low, count)])
            found_suffix.append(np.repeat(suffixes, count))
        at, suffix = np.concatenate(found_at), np.concatenate(found_suffix)
        # A match that could start a word earlier is part of a longer one.
        earlier = (self.word[suffix] > 0) & (at > 0)
        longer = earlier & (codes[at - 1] == self.codes[suffix - 1]) & (codes[at - 1] != 0)
        at, suffix = at[~longer], suffix[~longer]
        length = _common_words(codes, self.codes, at, suffix)
        index = np.searchsorted(place, at)
        text = owner[index]
        word = index - words.bounds[text]
        order = np.lexsort((self.word[suffix], self.item[suffix], word, text))
        columns = text, self.item[suffix], self.word[suffix], word, length
        return words.counts, tuple(c[order] for c in columns)


def _covered(matches: Column) -> Column:
    """How many words lie in at least one match; ``matches`` are sorted by their first word."""
    start = F.struct(F.lit(0).cast("long").alias("total"), F.lit(0).cast("long").alias("end"))

    def add(state: Column, match: Column) -> Column:
        end = match["word"] + match["words"]
        fresh = F.greatest(end - F.greatest(state["end"], match["word"]), F.lit(0).cast("long"))
        return F.struct(
            (state["total"] + fresh).alias("total"), F.greatest(state["end"], end).alias("end")
        )

    by_word = F.array_sort(
        F.transform(matches, lambda m: F.struct(m["word"].alias("word"), m["words"].alias("words")))
    )
    return F.aggregate(by_word, start, add, lambda state: state["total"])


def find_benchmark_text(
    docs: DataFrame,
    benchmark: DataFrame,
    text_column: str = "text",
    item_column: str = "item_id",
    benchmark_text: str = "text",
    window: int = WINDOW_WORDS,
) -> DataFrame:
    """Find the longest verbatim matches between documents and benchmark items.

    Words are runs of letters, digits and characters beyond ASCII, with A-Z lower-cased. A match
    has at least ``window`` words, or all words of a shorter item. Adds to ``docs``:

    - ``n_words``: the document's words;
    - ``matches``: every longest match as (item_id as text, item_word, word, words), the two
      positions counting words from 0;
    - ``n_hit``: how many of the document's words lie in a match.

    Documents stay where they are: the benchmark travels to them, in passes of bounded size. A
    NULL text or item has no words and a NULL item id reads as ``''``. Columns of ``docs`` with the
    names above are replaced. An empty benchmark matches nothing.
    """
    items = benchmark.select(
        F.coalesce(F.col(item_column).cast("string"), F.lit("")).alias("item_id"),
        F.col(benchmark_text).alias("text"),
    ).where(F.col("text").isNotNull())
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = int(size) // PASS_BYTES + 1
    result = docs.drop("n_words", "matches", "n_hit")
    columns = result.columns
    parts: list[str] = []
    share = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    for k in range(passes):
        rows = items.where(share == k).collect()
        found = Benchmark.of([r.text for r in rows], window)
        ids = [r.item_id for r in rows]
        name = f"_matches_{k}"
        made = [StructField("_words", LongType()), StructField(name, ArrayType(MATCH))]
        result = result.drop("_words")
        schema = StructType([*result.schema.fields, *made])
        result = result.mapInArrow(_searcher(found, ids, text_column, schema.fieldNames()), schema)
        parts.append(name)
    return result.select(
        *[F.col(f"`{c}`") for c in columns],
        F.col("_words").alias("n_words"),
        F.concat(*parts).alias("matches"),
    ).withColumn("n_hit", _covered(F.col("matches")))


def _searcher(benchmark: Benchmark, ids: list[str], text_column: str, names: list[str]):
    """Append each document's word count and matches to its row."""

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches, text_column, SHARD_BYTES):
            counts, (text, item, *match) = benchmark.matches(data, offsets)
            ends = np.searchsorted(text, np.arange(rows.num_rows + 1)).astype(np.int32)
            named = pa.array(ids, pa.string()).take(pa.array(item))
            fields = [named, *(pa.array(c, pa.int64()) for c in match)]
            cells = pa.StructArray.from_arrays(fields, MATCH.fieldNames())
            lists = pa.ListArray.from_arrays(pa.array(ends), cells)
            columns = [*rows.columns, pa.array(counts, pa.int64()), lists]
            yield pa.RecordBatch.from_arrays(columns, names)

    return search


def without_benchmark_text(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that hold no benchmark passage, with their own columns only."""
    found = find_benchmark_text(docs, benchmark, **options)
    return found.where(F.col("n_hit") == 0).select(*[F.col(f"`{c}`") for c in docs.columns])


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document of ``documents`` stands in the ``benchmark`` table."""
    docs = spark.read.parquet(table_path(source_dir, "documents")).select("doc_id", "text")
    benchmark = spark.read.parquet(table_path(source_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.col("matches.item_id")))
    return find_benchmark_text(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
