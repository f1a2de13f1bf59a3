"""Document quality by weak supervision.

Simple rules vote that a document is good or bad, or abstain. How far each rule can be trusted is
estimated from how the rules agree over the whole corpus (expectation-maximisation), and every
document gets a probability of being good. No single rule decides.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.scratch import stored
from rollbook.llm.textbytes import SPACED_WORD, find_words, rolling, runs_of_words, text_blocks
from rollbook.sources.load import table_path

REPEAT_WORDS = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letters",
    "n_capitals",
    "n_closed_words",
    "n_odd_words",
)

_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_CLOSING = np.isin(np.arange(256), np.frombuffer(b".,;:!?", np.uint8))
_CAPITAL = (np.arange(256) >= 65) & (np.arange(256) <= 90)
_LETTER = _CAPITAL | ((np.arange(256) >= 97) & (np.arange(256) <= 122))
# What a word of running text ends with.
_ENDING = (
    _LETTER
    | _CLOSING
    | (np.arange(256) >= 128)
    | np.isin(np.arange(256), np.frombuffer(b"0123456789'\")]}", np.uint8))
)
_LINE = np.arange(256) != 10


def _several(values: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each value occurs more than once in its text, and whether it did before."""
    order = np.lexsort((np.arange(values.size), values, owner))
    same = (values[order][1:] == values[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    again = np.zeros(values.size, dtype=bool)
    again[order[1:]] = same
    several = again.copy()
    several[order[:-1]] |= same
    return several, again


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The ``STATISTICS`` of each text."""

    def per_text(flags: np.ndarray, ends: np.ndarray = offsets) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags)])
        return total[ends[1:]] - total[ends[:-1]]

    words, lines = find_words(data, offsets), find_words(data, offsets, _LINE)
    sums, owner = rolling(data), words.owners()
    spaced = SPACED_WORD[data]
    filled = np.concatenate([[0], np.cumsum(spaced)])
    worded = filled[lines.ends] > filled[lines.starts]
    _, again = _several(sums.hashes(lines.starts, lines.ends), lines.owners())

    windows = runs_of_words(sums.hashes(words.starts, words.ends), REPEAT_WORDS)
    whole = np.flatnonzero(owner[: windows.size] == owner[REPEAT_WORDS - 1 :][: windows.size])
    several, _ = _several(windows[whole], owner[whole])
    covered = np.zeros(owner.size + 1, dtype=np.int64)
    np.add.at(covered, whole[several], 1)
    np.add.at(covered, whole[several] + REPEAT_WORDS, -1)
    return [
        words.counts,
        per_text(spaced & ((data & 0xC0) != 0x80)),
        per_text(_SYMBOL[data]),
        per_text(again & worded, lines.bounds),
        per_text(np.cumsum(covered[:-1]) > 0, words.bounds),
        per_text(worded, lines.bounds),
        per_text(_LETTER[data]),
        per_text(_CAPITAL[data]),
        per_text(_CLOSING[data[words.ends - 1]], words.bounds),
        per_text(~_ENDING[data[words.ends - 1]], words.bounds),
    ]


def _measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in text_blocks(batches, "text"):
        found = [pa.array(x, pa.int64()) for x in text_statistics(data, offsets)]
        yield pa.RecordBatch.from_arrays([rows.column(0), *found], ["doc_id", *STATISTICS])


def _vote(bad: Column, good: Column) -> Column:
    """0 for a vote against the document, 2 for one in favour, 1 for none."""
    return F.when(bad, 0).when(good, 2).otherwise(1)


def rule_votes() -> dict[str, Column]:
    """The rules, by name, over the columns of ``STATISTICS``."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    symbols = F.col("n_symbols") / chars
    repeated = F.col("n_repeat_words") / words
    lines = F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))
    capitals = F.col("n_capitals") / F.greatest("n_letters", F.lit(1))
    length, closed = chars / words, F.col("n_closed_words") / words
    odd = F.col("n_odd_words") / words
    return {
        "odd_words": _vote(odd > 0.15, odd < 0.05),
        "symbols": _vote(symbols > 0.05, symbols < 0.01),
        "repeated_words": _vote(repeated > 0.25, repeated < 0.02),
        "repeated_lines": _vote(lines > 0.3, lines < 0.05),
        "capitals": _vote(capitals > 0.4, capitals < 0.2),
        "word_length": _vote((length < 2.5) | (length > 15), (length > 3) & (length < 12)),
        "punctuation": _vote((closed > 0.6) | (closed == 0), (closed > 0.02) & (closed < 0.4)),
    }


def estimate_quality(votes: np.ndarray, counts: np.ndarray, steps: int = 100) -> np.ndarray:
    """The probability of being good for each distinct row of ``votes``.

    ``votes`` holds 0, 1 or 2 by rule, and ``counts`` says how many documents voted so. For each
    class of documents a rule has a probability of each vote, abstaining included: a rule for one
    defect says little about documents with another. The first guess takes a document for bad if
    any rule speaks against it, which also tells the two classes apart.
    """
    if not len(votes):
        return np.zeros(0)
    cast = np.stack([votes == v for v in range(3)], axis=2).astype(float)
    chance = np.array([0.95, 0.3, 0.05])[np.minimum((votes == 0).sum(axis=1), 2)]
    for _ in range(steps):
        log = np.zeros(len(votes))
        for weight, sign in ((counts * chance, 1), (counts * (1 - chance), -1)):
            habit = (np.einsum("p,prv->rv", weight, cast) + 1) / (weight.sum() + 3)
            log += sign * (np.einsum("prv,rv->p", cast, np.log(habit)) + np.log(weight.sum() + 1))
        chance = 1 / (1 + np.exp(-np.clip(log, -30, 30)))
    return chance


def score_quality(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Each document's statistics and its probability of being good, in ``quality``.

    The rules' accuracies come from the counts of all vote combinations in the corpus, of which
    there are 3 to the number of rules, so nothing that grows reaches the driver. A NULL text has
    no words. Repeated rows stay; other columns are ignored; an empty table gives no rows.
    """
    spark = docs.sparkSession
    rules = rule_votes()
    code = F.lit(0)
    for vote in rules.values():
        code = code * 3 + vote
    measured = docs.select(
        F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")
    )
    kind = measured.schema["doc_id"].dataType.simpleString()
    columns = ", ".join(f"{name} long" for name in STATISTICS)
    table = stored(
        measured.mapInArrow(_measure, f"doc_id {kind}, {columns}").withColumn("votes", code),
        "text-statistics",
    )
    seen = table.groupBy("votes").count().collect()
    codes = np.array([r.votes for r in seen], dtype=np.int64)
    powers = 3 ** np.arange(len(rules))[::-1]
    chance = estimate_quality(
        (codes[:, None] // powers) % 3, np.array([r["count"] for r in seen], dtype=float)
    )
    pairs = list(zip(codes.tolist(), chance.tolist()))
    known = spark.createDataFrame(pairs, "votes int, quality double")
    # At most 3 to the number of rules rows.
    return table.join(F.broadcast(known), "votes").drop("votes")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Statistics and verdict for every document of the ``documents`` table.

    Texts of fewer than ``LEAST_WORDS`` words and mostly repetitive ones fail whatever the rules
    say; any other document is kept if it is more likely good than bad.
    """
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    )
    return score_quality(docs).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (F.col("quality") >= 0.5)).alias("kept"),
        "quality",
    )
