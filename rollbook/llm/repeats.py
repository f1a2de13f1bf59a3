"""Removal of long byte strings that occur more than once in a corpus.

Every window of ``length`` bytes is assigned to the smallest hash among its short byte strings, so
equal windows always carry the same anchor wherever they stand. A first scan counts the anchors, and
a filter of fixed size remembers those that occur again, so that the next scan emits only stretches
of text that can repeat. They meet by anchor, and a Burrows-Wheeler transform of those stretches
tells which windows are repeated. Where an anchor has more different stretches than a transform
should hold of one, as at the edges of a passage that very many texts share, its windows meet one by
one instead, each by the hash of all its bytes.

Texts are scanned anew for each step instead of being shuffled to what is asked of them. Only those
that lose anything are shuffled, once, at the end.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.filters import holds, key_filter
from rollbook.llm.scratch import shuffle_partitions, stored
from rollbook.llm.textbytes import Rolling, mix, rolling, signed, text_blocks
from rollbook.sources.load import table_path

REPEATED_BYTES = 400
# The strings whose smallest hash anchors a window are this part of it. Longer ones are seldom shared
# by windows that differ; shorter ones cut a text into fewer stretches.
ANCHOR_SHARE = 3
# Bytes of text that a scan hashes at once.
SCAN_BYTES = 1 << 19
# Bytes of text that one transform should hold.
TRANSFORM_BYTES = 1 << 19
# One anchor's different stretches may fill this part of a transform. They resemble each other, and
# the work on common prefixes grows faster than the number of such texts.
ANCHOR_PART = 2


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    size = values.size - width + 1
    rows = -(-values.size // width)
    padded = np.full(rows * width, np.iinfo(values.dtype).max, dtype=values.dtype)
    padded[: values.size] = values
    table = padded.reshape(rows, width)
    ahead = np.minimum.accumulate(table, axis=1).ravel()
    behind = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:size], ahead[width - 1 : width - 1 + size])


@dataclass(frozen=True)
class _Runs:
    """A block of texts cut into runs of windows with one anchor.

    Run ``i`` has ``windows[i]`` windows, the first at ``starts[i]`` in the block, which is
    ``offset[i]`` in text ``owner[i]``. ``place`` is a hash that names the text and the offset.
    """

    length: int
    raw: np.ndarray
    sums: Rolling
    hashes: np.ndarray
    anchors: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    offset: np.ndarray
    place: np.ndarray
    ids: tuple[np.ndarray, np.ndarray]

    def twice(self, runs: np.ndarray) -> np.ndarray:
        """Whether each of these runs holds its anchor at more than one place."""
        anchor_bytes = self.raw.size - self.hashes.size + 1
        anchors, kind = np.unique(self.anchors[runs], return_inverse=True)
        # The low bits rule out most places, so that few are looked up among the anchors.
        low_bits = np.uint64(0xFFFF)
        possible = np.zeros(1 << 16, dtype=bool)
        possible[anchors & low_bits] = True
        at = np.flatnonzero(possible[self.hashes & low_bits])
        found = np.searchsorted(anchors, self.hashes[at])
        found[found == anchors.size] = 0
        same = anchors[found] == self.hashes[at]
        places = np.sort(found[same] * self.hashes.size + at[same])
        first = kind * self.hashes.size + self.starts[runs]
        last = first + self.windows[runs] + self.length - anchor_bytes
        return np.searchsorted(places, last) - np.searchsorted(places, first) > 1

    def ends(self) -> np.ndarray:
        return self.starts + self.windows + self.length - 1

    def stretches(self) -> np.ndarray:
        """A hash of all bytes of each run."""
        return self.sums.hashes(self.starts, self.ends())


def _runs(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[_Runs]:
    """Cut texts, given as (doc_id, text_key, text), into runs."""
    anchor_bytes = max(1, length // ANCHOR_SHARE)
    for rows, data, offsets in text_blocks(batches, "text", SCAN_BYTES):
        if data.size < length:
            continue
        sums = rolling(data)
        hashes = sums.all_hashes(anchor_bytes)
        least = _sliding_least(hashes, length - anchor_bytes + 1)
        text = np.repeat(np.arange(rows.num_rows), np.diff(offsets))[: least.size]
        valid = np.arange(least.size) + length <= offsets[1:][text]
        change = np.ones(least.size, dtype=bool)
        change[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1])
        change[1:] |= valid[1:] != valid[:-1]
        starts = np.flatnonzero(change)
        windows = np.diff(np.append(starts, least.size))
        keep = valid[starts]
        starts, windows = starts[keep], windows[keep]
        if starts.size:
            owner = text[starts]
            offset = starts - offsets[owner]
            ids = tuple(rows.column(k).to_numpy()[owner] for k in (0, 1))
            place = offset.astype(np.uint64)
            for part in ids:
                place = mix(place) ^ part.view(np.uint64)
            anchors = least[starts]
            del least, text, valid, change
            yield _Runs(length, data, sums, hashes, anchors, starts, windows, offset, mix(place), ids)


def _anchor_places(length: int):
    """The anchor of each run. What a block holds more than once comes twice, however often."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for runs in _runs(batches, length):
            anchors, count = np.unique(runs.anchors, return_counts=True)
            again = np.union1d(
                anchors[count > 1], runs.anchors[runs.twice(np.arange(runs.starts.size))]
            )
            yield pa.RecordBatch.from_arrays([signed(np.concatenate([anchors, again]))], ["anchor"])

    return cut


def _repeatable(length: int, anchors: np.ndarray):
    """The runs whose anchor the filter ``anchors`` holds."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for runs in _runs(batches, length):
            keep = np.flatnonzero(holds(anchors, runs.anchors))
            yield pa.RecordBatch.from_arrays(
                [
                    *[pa.array(part[keep]) for part in runs.ids],
                    pa.array(runs.offset[keep], pa.int64()),
                    pa.array(runs.windows[keep], pa.int64()),
                    *[signed(x[keep]) for x in (runs.anchors, runs.stretches(), runs.place)],
                    pa.array(runs.twice(keep)),
                ],
                ["doc_id", "text_key", "start", "windows", "anchor", "stretch", "place", "twice"],
            )

    return cut


def _single_windows(length: int, places: np.ndarray):
    """The hash of each window of the runs in the filter, and the window's place in its run."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for runs in _runs(batches, length):
            keep = np.flatnonzero(holds(places, runs.place))
            windows = runs.windows[keep]
            run = np.repeat(np.arange(keep.size), windows)
            at = np.arange(run.size) - np.repeat(np.cumsum(windows) - windows, windows)
            begin = runs.starts[keep][run] + at
            yield pa.RecordBatch.from_arrays(
                [
                    signed(runs.stretches()[keep][run]),
                    pa.array(at, pa.int64()),
                    signed(runs.sums.hashes(begin, begin + length)),
                ],
                ["stretch", "at", "window"],
            )

    return cut


def _cut_texts(length: int, places: np.ndarray):
    """The text of each run in the filter."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for runs in _runs(batches, length):
            keep = np.flatnonzero(holds(places, runs.place))
            raw, spans = runs.raw.tobytes(), zip(runs.starts[keep], runs.ends()[keep])
            texts = pa.array([raw[a:b] for a, b in spans], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [signed(runs.anchors[keep]), signed(runs.stretches()[keep]), texts],
                ["anchor", "stretch", "text"],
            )

    return cut


def suffix_order(symbols: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes sorted by at least their first ``depth`` symbols, and each suffix's rank.

    ``symbols`` are below 512. Suffixes that agree further than that stand in any order.
    """
    size, known = symbols.size, 7
    padded = np.concatenate([symbols, np.zeros(known, symbols.dtype)]).astype(np.uint64)
    key = np.zeros(size, dtype=np.uint64)
    for k in range(known):
        key = (key << np.uint64(9)) | padded[k : k + size]
    order = np.argsort(key, kind="stable")
    key = key[order]
    head = np.concatenate([[True], key[1:] != key[:-1]])
    slots = np.arange(size)
    group = np.zeros(size + 1, dtype=np.int64)
    group[order] = np.maximum.accumulate(np.where(head, slots, 0)) + 1
    tied = ~(head & np.append(head[1:], True))
    open_slots = np.flatnonzero(tied)
    while known < depth and open_slots.size:
        items = order[open_slots]
        later = group[np.minimum(items + known, size)]
        key = (group[items].astype(np.uint64) << np.uint64(32)) | later.astype(np.uint64)
        again = np.argsort(key, kind="stable")
        items, key = items[again], key[again]
        order[open_slots] = items
        head = np.concatenate([[True], key[1:] != key[:-1]])
        group[items] = np.maximum.accumulate(np.where(head, open_slots, 0)) + 1
        open_slots = open_slots[~(head & np.append(head[1:], True))]
        known *= 2
    rank = np.empty(size, dtype=np.int64)
    rank[order] = slots
    return order, rank


def long_common_prefixes(symbols: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, and which of them share ``least`` symbols with the one before.

    Common prefixes are derived by increasing value. Suffixes that differ in their first symbol
    have the value 0. Extending neighbours backwards by one symbol of the transform gives
    neighbours whose value is one more than the least value between them, so every breadth-first
    step from the ranks settled last settles the next value. The expansion stops at ``least``;
    ranks that are open then share at least so many symbols.
    """
    order, rank = suffix_order(symbols, least)
    size = symbols.size
    follow = np.where(order == size - 1, -1, rank[np.minimum(order + 1, size - 1)])
    first = symbols[order]
    settled = np.concatenate([[True], first[1:] != first[:-1]])
    ranks = np.flatnonzero(~settled)
    # An open rank extends the ranks [low, high).
    low = np.minimum(follow[ranks], follow[ranks - 1]) + 1
    high = np.maximum(follow[ranks], follow[ranks - 1]) + 1
    value, dense = 0, min(16, least - 1)
    kept = np.arange(0)
    while value < dense and ranks.size:
        before = np.concatenate([[0], np.cumsum(settled)])
        place = np.arange(before.size) - before
        now = before[high] > before[low]
        kept = np.flatnonzero(~now)
        low, high, ranks = place[low[kept]], place[high[kept]], ranks[kept]
        settled, value = now, value + 1
    # Few ranks settle at higher values: follow only what extends them.
    spans = high - low
    item = np.repeat(np.arange(ranks.size), spans)
    covered = np.repeat(low - np.cumsum(spans) + spans, spans) + np.arange(item.size)
    by_rank = np.argsort(covered, kind="stable")
    item = item[by_rank]
    bounds = np.searchsorted(covered[by_rank], np.arange(settled.size + 1))
    still = np.ones(ranks.size, dtype=bool)
    front = np.flatnonzero(settled)
    while value < least - 1 and front.size:
        spans = bounds[front + 1] - bounds[front]
        at = np.repeat(bounds[front] - np.cumsum(spans) + spans, spans) + np.arange(spans.sum())
        reached = item[at]
        reached = np.unique(reached[still[reached]])
        still[reached] = False
        front, value = kept[reached], value + 1
    shares = np.zeros(size, dtype=bool)
    shares[ranks[still]] = True
    return order, shares


def _repeated_windows(length: int):
    """Within one block of stretches: the runs of windows that occur more than once."""

    def find(table: pa.Table) -> pa.Table:
        names = table.column("stretch").to_numpy()
        _, first = np.unique(names, return_index=True)
        names = names[first]
        texts = table.column("text").take(pa.array(first)).combine_chunks()
        if isinstance(texts, pa.ChunkedArray):
            texts = pa.concat_arrays(texts.chunks)
        joined = b"\0".join([*texts.to_pylist(), b""])
        sizes = np.array([len(t) for t in texts.to_pylist()], dtype=np.int64)
        begins = np.cumsum(sizes + 1) - sizes - 1
        symbols = np.frombuffer(joined, dtype=np.uint8).astype(np.uint16) + 1
        symbols[begins + sizes] = 0
        order, shares = long_common_prefixes(symbols, length)
        repeated = np.zeros(symbols.size + 1, dtype=np.int8)
        repeated[order[shares | np.append(shares[1:], False)]] = 1
        # A window that reaches past its stretch is no window.
        tail = np.arange(symbols.size) + length > np.repeat(begins + sizes, sizes + 1)
        repeated[:-1][tail] = 0
        edges = np.diff(repeated, prepend=0)
        starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        owner = np.searchsorted(begins, starts, side="right") - 1
        return pa.table(
            {
                "stretch": pa.array(names[owner], pa.int64()),
                "first": pa.array(starts - begins[owner], pa.int64()),
                "last": pa.array(ends - 1 - begins[owner], pa.int64()),
            }
        )

    return find


def _with_split_characters(data: np.ndarray, gone: np.ndarray) -> np.ndarray:
    """``gone`` (one flag per byte) with all bytes of every character that loses any."""
    if not data.size:
        return gone
    heads = np.flatnonzero((data & 0xC0) != 0x80)
    heads = heads if heads.size and heads[0] == 0 else np.append(0, heads)
    return np.repeat(np.maximum.reduceat(gone, heads), np.diff(np.append(heads, data.size)))


def _remove(batches: Iterable[pa.RecordBatch], whole: bool) -> Iterator[pa.RecordBatch]:
    """Cut the spans out of each text."""
    for batch in batches:
        for rows, data, offsets in text_blocks([batch], "text"):
            lists = rows.column(rows.schema.get_field_index("spans"))
            spans = lists.flatten()
            owner = np.repeat(np.arange(rows.num_rows), lists.fill_null([]).value_lengths())
            change = np.zeros(data.size + 1, dtype=np.int64)
            np.add.at(change, offsets[owner] + spans.field(0).to_numpy(), 1)
            np.add.at(change, offsets[owner] + spans.field(1).to_numpy(), -1)
            gone = np.cumsum(change[:-1]) > 0
            gone = np.append(_with_split_characters(data, gone) if whole else gone, False)
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            heads = offsets[:-1]
            begins[heads] = gone[heads] & (offsets[1:] > heads)
            count = [np.concatenate([[0], np.cumsum(x)]) for x in (gone, begins)]
            removed, runs = (c[offsets[1:]] - c[offsets[:-1]] for c in count)
            ends = offsets - count[0][offsets]
            left = pa.py_buffer(data[~gone[:-1]].tobytes())
            kept = pa.Array.from_buffers(
                pa.binary(), rows.num_rows, [None, pa.py_buffer(ends.astype(np.int32)), left]
            )
            columns = [rows.column(k) for k in range(rows.num_columns - 2)]
            numbers = [pa.array(x, pa.int64()) for x in (np.diff(offsets), removed, runs)]
            names = [*rows.schema.names[:-2], "n_bytes", "n_removed", "n_spans", "kept"]
            yield pa.RecordBatch.from_arrays([*columns, *numbers, kept], names)


def _others(batches: Iterable[pa.RecordBatch], names: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The rows whose name, in the first column, is not in the filter; without that column."""
    for batch in batches:
        known = holds(names, batch.column(0).to_numpy().view(np.uint64))
        yield batch.filter(pa.array(~known)).select(batch.schema.names[1:])


def _key(id_column: str, text: Column) -> list[Column]:
    """What names a document here: its id and its text, so that repeated ids do no harm."""
    return [
        F.xxhash64(F.col(f"`{id_column}`")).alias("doc_id"),
        F.xxhash64(text).alias("text_key"),
    ]


def _repeated_by_hash(texts: DataFrame, places: np.ndarray, length: int) -> DataFrame:
    """The runs of windows that occur more than once among the stretches of ``texts`` in a filter."""
    windows = stored(
        texts.mapInArrow(_single_windows(length, places), "stretch long, at long, window long"),
        "single-windows",
    )
    counts = windows.groupBy("window").agg(F.count(F.lit(1)).alias("n"))
    again = stored(counts.where("n > 1").select("window"), "repeated-windows")
    places = windows.join(again, "window").groupBy("stretch").agg(
        F.sort_array(F.collect_list("at")).alias("at")
    )

    def edges(step: int) -> Column:
        """Places without a neighbour on one side."""
        beside = lambda k: F.when(k + step >= 0, F.get("at", k + step))
        return F.filter("at", lambda x, k: ~F.coalesce(beside(k) == x + step, F.lit(False)))

    runs = F.arrays_zip(edges(-1).alias("first"), edges(1).alias("last"))
    return places.select("stretch", F.inline(runs).alias("first", "last"))


def repeated_spans(
    docs: DataFrame, id_column: str, text_column: str, length: int = REPEATED_BYTES
) -> DataFrame:
    """Byte spans covered by repeated ``length``-byte strings: (doc_id, text_key, spans).

    ``doc_id`` and ``text_key`` are hashes of the id and the text. The spans may overlap. Documents
    without any are absent.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(f"`{text_column}`"), F.lit(""))
    keyed = docs.select(*_key(id_column, text), text.alias("text"))
    anchors = keyed.mapInArrow(_anchor_places(length), "anchor long").groupBy("anchor")
    again = key_filter(anchors.agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor"))
    found = stored(
        keyed.mapInArrow(
            _repeatable(length, again),
            "doc_id long, text_key long, start long, windows long, anchor long, stretch long, "
            "place long, twice boolean",
        ),
        "stretches",
    )
    copies = stored(
        found.groupBy("stretch", "anchor", "windows").agg(
            F.count(F.lit(1)).alias("n"), F.max("twice").alias("twice"), F.min("place").alias("place")
        ),
        "stretch-copies",
    )
    # An anchor of one stretch has nothing to compare, unless the stretch holds it twice. Stretches
    # with a copy are repeated whole, so one without must be among them.
    volumes = copies.groupBy("anchor").agg(
        F.count(F.lit(1)).alias("stretches"),
        F.min("n").alias("fewest"),
        F.max("twice").alias("twice"),
        F.sum(F.col("windows") + length).alias("volume"),
    )
    mixed = volumes.where("(stretches > 1 OR twice) AND fewest = 1").select("anchor", "volume")
    mixed = stored(copies.select("anchor", "place").join(mixed, "anchor"), "mixed-stretches")
    crowded = F.col("volume") > TRANSFORM_BYTES // ANCHOR_PART
    by_hash = None
    if not mixed.where(crowded).isEmpty():
        by_hash = _repeated_by_hash(keyed, key_filter(mixed.where(crowded).select("place")), length)
    volume = (
        mixed.where(~crowded).groupBy("anchor").agg(F.first("volume").alias("v")).agg(F.sum("v"))
    ).first()[0]
    blocks = max(shuffle_partitions(spark), int(volume or 0) // TRANSFORM_BYTES + 1)
    wanted = key_filter(mixed.where(~crowded).select("place"))
    windows = (
        keyed.mapInArrow(_cut_texts(length, wanted), "anchor long, stretch long, text binary")
        .groupBy(F.pmod(F.xxhash64("anchor"), F.lit(blocks)).alias("block"))
        .applyInArrow(_repeated_windows(length), "stretch long, first long, last long")
    )
    # Stretches with a copy are repeated whole, whatever the transform adds to them.
    whole = copies.where(F.col("n") > 1).select(
        "stretch", F.lit(0).cast("long").alias("first"), (F.col("windows") - 1).alias("last")
    )
    repeated = windows.union(whole)
    if by_hash is not None:
        repeated = repeated.union(by_hash)
    start = F.col("start") + F.col("first")
    end = F.col("start") + F.col("last") + F.lit(length)
    return (
        found.select("doc_id", "text_key", "start", "stretch")
        .join(repeated, "stretch")
        .select("doc_id", "text_key", F.struct(start.alias("start"), end.alias("end")).alias("span"))
        .groupBy("doc_id", "text_key")
        .agg(F.collect_set("span").alias("spans"))
    )


def remove_repeats(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    length: int = REPEATED_BYTES,
    whole_characters: bool = False,
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts anywhere else.

    Texts are compared as UTF-8 bytes, within and across documents, and judged as they come in:
    all occurrences of a repeated string go. Returns the columns of ``docs`` without the text, and

    - ``n_bytes``, ``n_removed``, ``n_spans``: the text's size, the bytes removed, and in how many
      maximal runs;
    - ``kept``: the remaining bytes, as binary, since a cut may fall inside a character. With
      ``whole_characters`` such a character goes altogether.

    A NULL text counts as empty. Repeated rows are copies like any other, so long ones lose all of
    their text. Columns of ``docs`` with the names above are replaced. An empty table gives no rows.
    """
    spans = stored(repeated_spans(docs, id_column, text_column, length), "repeated-spans")
    made = ("n_bytes", "n_removed", "n_spans", "kept")
    others = [c for c in docs.columns if c != text_column and c not in made]
    text = F.coalesce(F.col(f"`{text_column}`"), F.lit(""))
    named = docs.select(
        *[F.col(f"`{c}`").alias(f"c{k}") for k, c in enumerate(others)],
        *_key(id_column, text),
        text.alias("text"),
    )
    # Only texts that lose something are shuffled to their spans.
    name = F.xxhash64("doc_id", "text_key")
    losers = key_filter(spans.select(name.alias("name")))
    loses = F.arrow_udf(lambda names: pa.array(holds(losers, names.to_numpy().view(np.uint64))), "boolean")
    kinds = [f"c{k} {docs.schema[c].dataType.simpleString()}" for k, c in enumerate(others)]
    kinds = ", ".join([*kinds, "n_bytes long", "n_removed long", "n_spans long", "kept binary"])
    # The shuffle also keeps the two Python steps apart: in one stage, each task would run a worker
    # for either, and both stay alive. Few spans would be broadcast without the hint.
    cut = named.where(loses(name)).join(spans.hint("merge"), ["doc_id", "text_key"], "left")
    cut = cut.drop("doc_id", "text_key").mapInArrow(
        lambda batches: _remove(batches, whole_characters), kinds
    )
    none = F.lit(None).cast(spans.schema["spans"].dataType).alias("spans")
    rest = named.select(name.alias("name"), *[f"c{k}" for k in range(len(others))], "text", none)
    rest = rest.mapInArrow(lambda batches: _remove(_others(batches, losers), False), kinds)
    return cut.union(rest).toDF(*others, *made)


def repeated_text_removed(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the removal of repeated text leaves of every document of the ``documents`` table."""
    docs = spark.read.parquet(table_path(source_dir, "documents")).select("doc_id", "text")
    return remove_repeats(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), "kept"
    )
