"""Vectorised work on the UTF-8 bytes of many texts at once.

The functions take Arrow record batches as Spark hands them to ``mapInArrow`` and treat a whole
block of texts as one byte array, so words are found and hashed without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Bytes of text handled at once; a longer text forms a block of its own.
BLOCK_BYTES = 1 << 20

_BYTES = np.arange(256)
# Everything but ASCII white space: the words of a running text.
SPACED_WORD = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))
# ASCII digits and letters, and every byte of a character beyond ASCII.
ALNUM_WORD = (
    ((_BYTES >= 48) & (_BYTES <= 57))
    | ((_BYTES >= 65) & (_BYTES <= 90))
    | ((_BYTES >= 97) & (_BYTES <= 122))
    | (_BYTES >= 128)
)

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits depend on each other (splitmix64)."""
    h = h + _BASE
    h ^= h >> np.uint64(30)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


_BYTE_CODES = mix(np.arange(256, dtype=np.uint64))
_LOWER_CODES = _BYTE_CODES[np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES)]


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    both = []
    for base in (_BASE, _BASE_INVERSE):
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        both.append(np.cumprod(steps, dtype=np.uint64))
    return both[0], both[1]


@dataclass(frozen=True)
class Rolling:
    """Prefix sums of a block's bytes that give the hash of any substring in constant time."""

    prefix: np.ndarray
    inverse: np.ndarray

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of the substrings ``[start, end)``; equal bytes have equal hashes."""
        return mix((self.prefix[ends] - self.prefix[starts]) * self.inverse[starts])

    def all_hashes(self, width: int) -> np.ndarray:
        """The hashes of all substrings of ``width`` bytes, in order."""
        sums = self.prefix[width:] - self.prefix[:-width]
        sums *= self.inverse[: sums.size]
        return mix(sums)


def rolling(data: np.ndarray, lower: bool = False) -> Rolling:
    """Prefix hashes of ``data``; ``lower`` treats A-Z as a-z."""
    size = 1 << max(16, int(data.size).bit_length())
    powers, inverse = _powers(size)
    prefix = np.zeros(data.size + 1, dtype=np.uint64)
    codes = (_LOWER_CODES if lower else _BYTE_CODES)[data]
    np.cumsum(codes * powers[: data.size], out=prefix[1:])
    return Rolling(prefix, inverse)


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and each text's offsets in them; NULL counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)
    return raw[ends[0] : ends[-1]], ends - ends[0]


def text_blocks(
    batches: Iterable[pa.RecordBatch], column: str, most: int = BLOCK_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut record batches into blocks of about ``most`` bytes of text: rows, bytes and offsets."""
    for batch in batches:
        if not batch.num_rows:
            continue
        data, offsets = text_bytes(batch.column(batch.schema.get_field_index(column)))
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1
            last = min(max(last, first + 1), batch.num_rows, first + 60_000)
            span = offsets[first : last + 1]
            yield batch.slice(first, last - first), data[span[0] : span[-1]], span - span[0]
            first = last
        # Workers are kept for later stages, and so is what isn't given back: by Arrow's allocator,
        # and by the system's, which NumPy and the tokenizers use.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()


@dataclass(frozen=True)
class Words:
    """The words of a block of texts: byte spans, and where each text's words begin."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(self.bounds.size - 1), self.counts)


def find_words(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray = SPACED_WORD) -> Words:
    """Maximal runs of word bytes; no word reaches from one text into the next."""
    inside = is_word[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    full = offsets[:-1] < offsets[1:]
    heads, tails = offsets[:-1][full], offsets[1:][full] - 1
    first[heads], last[tails] = inside[heads], inside[tails]
    starts = np.flatnonzero(first)
    return Words(starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets))


def runs_of_words(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` consecutive word hashes."""
    size = max(0, hashes.size - length + 1)
    total = np.zeros(size, dtype=np.uint64)
    for k in range(length):
        total = mix(total + hashes[k : k + size])
    return total


def shingle_sets(
    data: np.ndarray, offsets: np.ndarray, length: int = 5
) -> tuple[np.ndarray, np.ndarray]:
    """Each text's set of ``length``-word shingles: hashes sorted within a text, and its bounds.

    Words are runs without ASCII white space, with A-Z lower-cased. A text of fewer words has its
    whole sequence as the one shingle; a text without words has an empty set.
    """
    words = find_words(data, offsets)
    hashes = rolling(data, lower=True).hashes(words.starts, words.ends)
    counts, texts = words.counts, offsets.size - 1
    runs = runs_of_words(hashes, length)
    owners = words.owners()
    whole = owners[: runs.size] == owners[length - 1 : length - 1 + runs.size]
    found, owner = [runs[whole]], [owners[: runs.size][whole]]
    for size in range(1, length):
        short = np.flatnonzero(counts == size)
        if short.size:
            found.append(runs_of_words(hashes, size)[words.bounds[short]] ^ np.uint64(size))
            owner.append(short)
    values, owner = np.concatenate(found), np.concatenate(owner)
    order = np.argsort(values)
    order = order[np.argsort(owner[order].astype(np.uint16), kind="stable")]
    values, owner = values[order], owner[order]
    fresh = np.ones(values.size, dtype=bool)
    fresh[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return values[fresh], np.searchsorted(owner[fresh], np.arange(texts + 1))


def signed(values: np.ndarray) -> pa.Array:
    """Unsigned 64-bit values as Spark longs with the same bits."""
    return pa.array(np.ascontiguousarray(values).view(np.int64), pa.int64())


def binary_column(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary cell for each slice ``values[bounds[i]:bounds[i + 1]]``."""
    values = np.ascontiguousarray(values)
    ends = pa.py_buffer((bounds * values.itemsize).astype(np.int32))
    return pa.Array.from_buffers(pa.binary(), bounds.size - 1, [None, ends, pa.py_buffer(values)])
