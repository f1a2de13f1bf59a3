"""Packing token pieces into as few fixed-size sequences as possible.

Which lengths share a sequence is a cutting-stock problem: its linear program has one variable per
pattern of lengths that fits. Only the histogram of lengths matters, so the program has the same
size for any corpus. The pieces themselves are matched to the plan by Spark.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.llm.scratch import shuffle_partitions, stored
from rollbook.llm.tokens import token_pieces
from rollbook.sources.load import table_path

SEQUENCE_TOKENS = 2048
TOKENIZER = "word_bpe_49k.json"
# Patterns that the linear program may use, what part of the pieces left a pattern takes at most,
# and how fast a covered length loses weight.
PATTERNS = 256
STEP = 0.5
LEARNING_RATE = 0.5


def best_pattern(lengths: np.ndarray, values: np.ndarray, capacity: int) -> np.ndarray:
    """How often each length goes into the most valuable pattern (a knapsack, by capacity)."""
    best = np.zeros(capacity + 1)
    choice = np.full(capacity + 1, -1)
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        best[room] = best[room - 1]
        if count := fitting[room]:
            total = values[:count] + best[room - lengths[:count]]
            k = int(total.argmax())
            if total[k] > best[room]:
                best[room], choice[room] = total[k], k
    pattern, room = np.zeros(lengths.size, dtype=np.int64), capacity
    while room > 0:
        if (k := choice[room]) < 0:
            room -= 1
        else:
            pattern[k] += 1
            room -= lengths[k]
    return pattern


def fractional_patterns(
    lengths: np.ndarray, counts: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, float]]:
    """Patterns and how often to use each, by multiplicative weights on the linear program.

    Every length has a weight, at first more than its share of a sequence if it is long, since
    long pieces are hardest to place. Each step prices the pattern of the largest total weight,
    uses it for a part of the remaining pieces, and lowers the weights of the lengths it covers.
    """
    weights, left = (lengths / capacity) ** 1.5, counts.astype(float)
    found: list[tuple[np.ndarray, float]] = []
    for _ in range(PATTERNS):
        open_lengths = np.flatnonzero(left >= 1)
        if not open_lengths.size:
            break
        part = best_pattern(lengths[open_lengths], weights[open_lengths], capacity)
        pattern = np.zeros(lengths.size, dtype=np.int64)
        pattern[open_lengths] = np.minimum(part, left[open_lengths].astype(np.int64))
        used = pattern > 0
        times = STEP * float((left[used] / pattern[used]).min())
        found.append((pattern, times))
        left[used] -= times * pattern[used]
        weights[used] *= np.exp(-LEARNING_RATE * times * pattern[used] / counts[used])
    return found


def best_fit_pattern(lengths: np.ndarray, left: np.ndarray, capacity: int) -> np.ndarray:
    """The longest piece left, then again and again the longest that still fits."""
    pattern, room = np.zeros(lengths.size, dtype=np.int64), capacity
    k = lengths.size
    while room > 0:
        k = min(k, int(np.searchsorted(lengths, room, side="right")))
        available = np.flatnonzero(left[:k] - pattern[:k] > 0)
        if not available.size:
            break
        k = int(available[-1])
        fits = min(int(left[k] - pattern[k]), int(room // lengths[k]))
        pattern[k] += fits
        room -= fits * int(lengths[k])
    return pattern


@dataclass(frozen=True)
class PackingPlan:
    """Where the pieces go: the ``rank``-th piece of a length, from ``first`` on, goes to sequence
    ``sequence + rank - first`` at ``offset``. Rows are sorted by length and ``first``."""

    length: np.ndarray
    first: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    sequences: int

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of each piece, by its length and its rank among equal lengths."""
        key = (self.length << 44) | self.first
        at = np.searchsorted(key, (length << 44) | rank, side="right") - 1
        return self.sequence[at] + rank - self.first[at], self.offset[at]


def plan_packing(histogram: dict[int, int], capacity: int) -> PackingPlan:
    """Plan sequences for ``histogram`` (pieces by length, each from 1 to ``capacity``)."""
    lengths = np.array(sorted(histogram), dtype=np.int64)
    left = np.array([histogram[k] for k in lengths.tolist()], dtype=np.int64)
    uses = []
    for pattern, times in fractional_patterns(lengths, left, capacity):
        uses.append((pattern, int(times)))
    rows: list[tuple[int, int, int, int]] = []
    taken, sequences = np.zeros_like(left), 0

    def use(pattern: np.ndarray, times: int) -> None:
        nonlocal sequences
        offset = 0
        for k in np.flatnonzero(pattern).tolist():
            for _ in range(pattern[k]):
                rows.append((int(lengths[k]), int(taken[k]), sequences, offset))
                taken[k] += times
                offset += int(lengths[k])
        sequences += times

    for pattern, times in uses:
        if times:
            use(pattern, times)
    # Rounding down leaves some pieces of every length.
    while (rest := left - taken).any():
        pattern = best_fit_pattern(lengths, rest, capacity)
        used = pattern > 0
        use(pattern, int((rest[used] // pattern[used]).min()))
    table = np.array(sorted(rows), dtype=np.int64).reshape(-1, 4)
    return PackingPlan(*table.T, sequences)


def pack_sequences(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: their place in sequences of ``capacity``.

    ``pieces`` has a ``length`` column; its other columns pass through, and columns named
    ``sequence_id`` and ``offset`` are replaced. No sequence exceeds ``capacity`` and its pieces
    stand without gaps. Pieces of length 0 or NULL take no room: both new columns are NULL. A
    longer piece than ``capacity`` is an error. Pieces of one length are numbered in shares, so a
    length that a third of all pieces have is split over tasks.
    """
    spark = pieces.sparkSession
    rest = pieces.drop("sequence_id", "offset")
    columns = rest.columns
    table = stored(
        rest.withColumn("_row", F.monotonically_increasing_id()).withColumn(
            "_share", F.pmod(F.xxhash64("_row"), F.lit(shuffle_partitions(spark)))
        ),
        "pieces",
    )
    sized = table.where(F.col("length") > 0)
    shares = sized.groupBy("length", "_share").agg(F.count(F.lit(1)).alias("n"))
    histogram = {r.length: r.n for r in shares.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    if histogram and max(histogram) > capacity:
        raise ValueError(f"a piece has {max(histogram)} tokens, a sequence {capacity}")
    plan = plan_packing(histogram, capacity)

    earlier = Window.partitionBy("length").orderBy("_share").rowsBetween(
        Window.unboundedPreceding, -1
    )
    before = shares.select(
        "length", "_share", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before")
    )
    turn = F.row_number().over(Window.partitionBy("length", "_share").orderBy("_row"))
    ranked = (
        sized.withColumn("_turn", turn)
        .join(before, ["length", "_share"])
        .select(*columns, (F.col("_before") + F.col("_turn") - 1).alias("sequence_id"))
        .withColumn("offset", F.lit(0).cast("long"))
    )

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = columns.index("length")
        for rows in batches:
            length = rows.column(at).to_numpy().astype(np.int64)
            rank = rows.column(len(columns)).to_numpy()
            made = map(pa.array, plan.place(length, rank))
            yield pa.RecordBatch.from_arrays([*rows.columns[:-2], *made], rows.schema.names)

    missing = F.lit(None).cast("long")
    unplaced = table.where(F.coalesce(F.col("length") <= 0, F.lit(True))).select(
        *columns, missing.alias("sequence_id"), missing.alias("offset")
    )
    return ranked.mapInArrow(place, ranked.schema).union(unplaced)


def packed_documents(
    docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Documents tokenised, cut where longer than a sequence, and packed.

    ``tokenizer_dir`` holds the tokenizer definition and defaults to ``TOKENIZER_DIR`` of the
    environment. Each piece carries a checksum of its ids in ``ids_crc32``.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = token_pieces(docs, os.path.join(folder, TOKENIZER), capacity)
    return pack_sequences(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity)


def training_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document of the ``documents`` table packed into training sequences."""
    return packed_documents(spark.read.parquet(table_path(source_dir, "documents")))
