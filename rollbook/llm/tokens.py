"""Token ids of whole texts, each distinct word encoded once per worker."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.textbytes import binary_column, find_words, rolling, text_blocks

# Distinct words a worker remembers; beyond that it starts afresh.
REMEMBERED_WORDS = 1_000_000
# Words given to the tokenizer at once: what it returns of a word takes far more room than its ids.
NEW_WORDS = 1000
# Bytes of text encoded at once; the tables built for them take many times their room.
TEXT_BYTES = 1 << 19
# Closes every document.
END_OF_DOCUMENT = 0


class WordEncoder:
    """Encodes texts with a tokenizer that never joins characters across white space.

    Such a tokenizer gives a text the ids of its words one after another, so a word's ids can be
    looked up once they are known.
    """

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, dtype=np.uint64)
        self.first = np.zeros(0, dtype=np.int64)
        self.count = np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.uint32)

    def learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Remember the ids of new words, sorted by their hashes."""
        ids = []
        for k in range(0, len(words), NEW_WORDS):
            part = self.tokenizer.encode_batch(words[k : k + NEW_WORDS], add_special_tokens=False)
            ids += [np.array(e.ids, dtype=np.uint32) for e in part]
        count = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids))
        first = self.ids.size + np.cumsum(count) - count
        self.ids = np.concatenate([self.ids, *ids])
        at = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, at, hashes)
        self.first = np.insert(self.first, at, first)
        self.count = np.insert(self.count, at, count)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each text closed by ``END_OF_DOCUMENT``, and bounds."""
        words = find_words(data, offsets)
        starts, ends = words.starts, words.ends
        # A full stop or comma after a letter is a token of its own.
        before = data[np.maximum(ends - 2, 0)] | 32
        closing = (ends - starts > 1) & np.isin(data[ends - 1], (44, 46))
        closing &= (before >= 97) & (before <= 122)
        marks = ends[closing] - 1
        ends = np.sort(np.concatenate([ends, marks]))
        starts = np.sort(np.concatenate([starts, marks]))
        hashes = rolling(data).hashes(starts, ends)
        distinct, example, which = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.known, distinct)
        seen = np.zeros(distinct.size, dtype=bool)
        inside = at < self.known.size
        seen[inside] = self.known[at[inside]] == distinct[inside]
        if not seen.all():
            if self.known.size + distinct.size > REMEMBERED_WORDS:
                self.forget()
                seen[:] = False
            new = np.flatnonzero(~seen)
            raw = data.tobytes()
            spans = zip(starts[example[new]].tolist(), ends[example[new]].tolist())
            self.learn(distinct[new], [raw[a:b].decode("utf-8", "replace") for a, b in spans])
            at = np.searchsorted(self.known, distinct)
        first, count = self.first[at][which], self.count[at][which]
        total = np.concatenate([[0], np.cumsum(count)])
        texts = np.searchsorted(starts, offsets)
        bounds = total[texts] + np.arange(offsets.size)
        flat = np.repeat(first - total[:-1], count) + np.arange(total[-1])
        owner = np.repeat(np.arange(offsets.size - 1), np.diff(total[texts]))
        out = np.full(bounds[-1], END_OF_DOCUMENT, dtype=np.uint32)
        out[np.arange(total[-1]) + owner] = self.ids[flat]
        return out, bounds


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def token_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    longest: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Each document's token ids in pieces of up to ``longest``.

    Rows (doc_id, piece, start, length, ids): ``ids`` holds little-endian unsigned 32-bit ids,
    ``start`` counts the document's ids before the piece. Only documents of more than ``longest``
    ids are cut. A NULL or empty text is the closing id alone; repeated rows stay repeated.

    ``tokenizer_file`` is a definition for the ``tokenizers`` library that splits at white space.
    The definition travels with the tasks, so workers need no copy of the file.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition)
        for rows, data, offsets in text_blocks(batches, "text", TEXT_BYTES):
            ids, bounds = encoder.encode(data, offsets)
            size = np.diff(bounds)
            pieces = -(-size // longest)
            owner = np.repeat(np.arange(size.size), pieces)
            piece = np.arange(owner.size) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * longest
            cuts = np.append(bounds[:-1][owner] + start, ids.size)
            columns = piece.astype(np.int32), start, np.minimum(size[owner] - start, longest)
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column(0).take(pa.array(owner)),
                    *map(pa.array, columns),
                    binary_column(ids.astype("<u4"), cuts),
                ],
                ["doc_id", "piece", "start", "length", "ids"],
            )

    return docs.select(
        F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")
    ).mapInArrow(encode, "doc_id long, piece int, start long, length long, ids binary")
