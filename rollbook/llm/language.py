"""Language identification with a string kernel.

Two texts are as similar as the character n-grams of several lengths that both contain (a blended
spectrum, by presence). Ridge regression in that kernel, one language against the rest, is fitted
through a few landmark texts (the Nystrom approximation).

The regression only tells the learned languages apart. Whether a text is in any of them is judged by
how common its n-grams are among the texts of the learned languages.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from rollbook.llm.textbytes import text_blocks
from rollbook.sources.load import table_path

# Labelled texts per language that a model is fitted on, and how many of them are landmarks.
SAMPLE_PER_LANGUAGE = 500
LANDMARKS_PER_LANGUAGE = 64
# Shares that a language's texts are dealt to while the sample is chosen.
SHARES = 256
# Hashed n-grams of 1 to 3 bytes; a text's presence vector has one bit for each.
SPECTRUM = (1, 2, 3)
DIMENSIONS = 1 << 14
# Shorter n-grams are common in many languages and say little about an unknown one.
TELLING = SPECTRUM[-1:]
# An n-gram counts as occurring in this share of a language's texts at least.
RARE = 0.02
# A text is taken to hold so many familiar n-grams besides its own, so a few odd ones say little.
ASSUMED_FAMILIAR = 8
RIDGE = 0.1
UNDETERMINED = "und"
# Texts whose presence vectors form one matrix.
MATRIX_ROWS = 512

_BYTES = np.arange(256)
# Letters in lower case; everything in ASCII that is no letter counts as a space.
_PLAIN = np.where(
    (_BYTES >= 65) & (_BYTES <= 90),
    _BYTES + 32,
    np.where((_BYTES >= 128) | ((_BYTES >= 97) & (_BYTES <= 122)), _BYTES, 32),
).astype(np.uint32)


def _grams(
    data: np.ndarray, offsets: np.ndarray, sizes: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The n-grams of each size: their texts, their slots, and whether they end in a letter."""
    owner = np.repeat(np.arange(offsets.size - 1), np.diff(offsets))
    ends = np.repeat(offsets[1:], np.diff(offsets))
    plain = _PLAIN[data]
    gram = np.zeros(data.size, dtype=np.uint32)
    for n in range(1, max(sizes) + 1):
        size = data.size - n + 1
        if size <= 0:
            break
        gram = (gram[:size] << np.uint32(8)) | plain[n - 1 :]
        if n in sizes:
            slot = ((gram + np.uint32(n << 24)) * np.uint32(2654435761)) >> np.uint32(18)
            whole = np.arange(n, size + n) <= ends[:size]
            yield owner[:size][whole], slot[whole], plain[n - 1 :][whole] != 32


def presence(
    data: np.ndarray, offsets: np.ndarray, sizes: Sequence[int] = SPECTRUM
) -> np.ndarray:
    """For each text, which n-grams of its bytes occur in it (texts by dimensions, 0 or 1)."""
    rows = np.zeros((offsets.size - 1, DIMENSIONS), dtype=np.uint8)
    for owner, slot, _ in _grams(data, offsets, sizes):
        rows.reshape(-1)[owner * DIMENSIONS + slot] = 1
    return rows


def _commonness(texts: np.ndarray) -> np.ndarray:
    """How common each n-gram is among one language's texts (presence vectors), as a logarithm.

    0 is the average over the n-grams of one text as they occur in the others. A single text can't
    tell what is common; then every n-gram has the value 0.
    """
    if len(texts) < 2:
        return np.zeros(texts.shape[1])
    count = texts.sum(axis=0, dtype=np.float64)
    others = np.log(np.maximum((count - 1) / (len(texts) - 1), RARE))
    usual = (count * others).sum() / max(count.sum(), 1)
    return np.log(np.maximum(count / len(texts), RARE)) - usual


@dataclass(frozen=True)
class LanguageModel:
    """Learned languages, one weight per n-gram and language, and how common each n-gram is.

    The landmarks' kernel weights are multiplied into ``weights``, which gives the same scores as
    comparing a text with each landmark.
    """

    languages: tuple[str, ...]
    weights: np.ndarray
    common: np.ndarray

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Regression values of each text for each language, about 1 for its own and -1 else."""
        out = np.empty((offsets.size - 1, len(self.languages)), dtype=np.float32)
        for k in range(0, out.shape[0], MATRIX_ROWS):
            ends = offsets[k : k + MATRIX_ROWS + 1]
            rows = presence(data[ends[0] : ends[-1]], ends - ends[0]).astype(np.float32)
            norm = np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))
            out[k : k + MATRIX_ROWS] = (rows @ self.weights) / norm
        return out

    def familiarity(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """How common each text's n-grams are where they are most common, as a geometric mean.

        About 1 for a text in learned languages, also in several of them and whatever its length,
        and far less for one in an unknown language, which has many n-grams that none of them has.
        """
        total = np.zeros(offsets.size - 1)
        number = np.full(total.size, float(ASSUMED_FAMILIAR))
        for owner, slot, lettered in _grams(data, offsets, TELLING):
            owner, slot = owner[lettered], slot[lettered]
            total += np.bincount(owner, self.common[slot], total.size)
            number += np.bincount(owner, minlength=total.size)
        return np.exp(total / number)


def _packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Language and presence bits of the sampled texts, for all n-grams and the telling ones."""
    for batch in batches:
        for rows, data, offsets in text_blocks([batch], "text"):
            both = [np.packbits(presence(data, offsets, s), axis=1) for s in (SPECTRUM, TELLING)]
            bits = [pa.array([b.tobytes() for b in part], pa.binary()) for part in both]
            yield pa.RecordBatch.from_arrays([rows.column(0), *bits], ["lang", "bits", "telling"])


def _unpacked(bits: list[bytes]) -> np.ndarray:
    return np.unpackbits(np.array([np.frombuffer(b, np.uint8) for b in bits]), axis=1)


def fit_languages(
    labelled: DataFrame, text_column: str = "text", language_column: str = "lang"
) -> LanguageModel:
    """Fit a model on up to ``SAMPLE_PER_LANGUAGE`` different texts of each language.

    The sample is chosen by a hash of the text, so it doesn't depend on the order of rows or on how
    many copies a text has. Rows
    with a NULL or letterless text or a NULL language teach nothing; without any other rows the
    model knows no language. Only the sample's presence bits come to the driver.
    """
    text = F.col(text_column)
    known = labelled.select(F.col(language_column).alias("lang"), text.alias("text")).where(
        F.col("lang").isNotNull() & text.rlike(r"\p{L}")
    )
    known = known.withColumn("mark", F.xxhash64("text"))
    chosen = known.select("lang", "mark").distinct().withColumn("share", F.col("mark") % SHARES)
    # First within shares of a language, so that no task orders all texts of a common one.
    for part in (("lang", "share"), ("lang",)):
        turn = F.row_number().over(Window.partitionBy(*part).orderBy("mark"))
        chosen = chosen.withColumn("turn", turn).where(F.col("turn") <= SAMPLE_PER_LANGUAGE)
    chosen = chosen.select("lang", "mark")
    # The marks are few; sent to the texts, they keep all other texts where they are.
    sample = (
        known.join(F.broadcast(chosen), ["lang", "mark"])
        .groupBy("lang", "mark")
        .agg(F.min("text").alias("text"))
        .select("lang", "text")
    )
    packed = sample.mapInArrow(_packed, "lang string, bits binary, telling binary")
    rows = sorted(map(tuple, packed.collect()))
    if not rows:
        nothing = np.zeros((DIMENSIONS, 0), dtype=np.float32)
        return LanguageModel((), nothing, np.zeros(DIMENSIONS, dtype=np.float32))
    names = np.array([lang for lang, _, _ in rows])
    texts = _unpacked([bits for _, bits, _ in rows]).astype(np.float32)
    texts /= np.sqrt(texts.sum(axis=1, keepdims=True))
    languages = tuple(sorted(set(names.tolist())))
    chosen = [np.flatnonzero(names == lang)[:LANDMARKS_PER_LANGUAGE] for lang in languages]
    landmarks = texts[np.concatenate(chosen)]
    across = (texts @ landmarks.T).astype(np.float64)
    among = (landmarks @ landmarks.T).astype(np.float64)
    target = np.where(names[:, None] == np.array(languages)[None, :], 1.0, -1.0)
    among += 1e-6 * np.eye(len(among))
    solved = np.linalg.solve(across.T @ across + RIDGE * among, across.T @ target)
    telling = _unpacked([bits for _, _, bits in rows])
    common = np.max([_commonness(telling[names == lang]) for lang in languages], axis=0)
    weights = (landmarks.T @ solved).astype(np.float32)
    return LanguageModel(languages, weights, common.astype(np.float32))


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (0 to 1) and ``familiarity`` from each whole text.

    ``score`` compares the learned languages with each other. ``familiarity`` tells whether the
    text is in any of them at all: see :meth:`LanguageModel.familiarity`.

    A NULL text or one without a letter is ``und`` with score and familiarity 0. If the model knows
    no language, every text is ``und`` with score 0. Columns of these names are replaced; all others pass through.
    Ties go to the language that sorts first.
    """
    rest = docs.drop("lang_pred", "score", "familiarity")
    made = [
        StructField("lang_pred", StringType()),
        StructField("score", DoubleType()),
        StructField("familiarity", DoubleType()),
    ]
    schema = StructType([*rest.schema.fields, *made])

    def classify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNDETERMINED], dtype=object)
        for rows, data, offsets in text_blocks(batches, text_column):
            scores = model.scores(data, offsets)
            best = scores.argmax(axis=1) if model.languages else np.zeros(rows.num_rows, int)
            score = scores.max(axis=1) if model.languages else np.full(rows.num_rows, -1.0)
            familiar = model.familiarity(data, offsets)
            columns = [
                *rows.columns,
                pa.array(names[best], pa.string()),
                pa.array(np.clip((score + 1) / 2, 0, 1).astype(np.float64)),
                pa.array(familiar),
            ]
            yield pa.RecordBatch.from_arrays(columns, schema.fieldNames())

    lettered = F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False))
    return rest.mapInArrow(classify, schema).withColumns(
        {
            "lang_pred": F.when(lettered, F.col("lang_pred")).otherwise(UNDETERMINED),
            "score": F.when(lettered, F.col("score")).otherwise(0.0),
            "familiarity": F.when(lettered, F.col("familiarity")).otherwise(0.0),
        }
    )


def is_held_out(id_column: str) -> Column:
    """One document in five, by a checksum of its id, is never learned from."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 5 == 0, F.lit(True))


def predicted_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The predicted language of every document of the ``documents`` table."""
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    model = fit_languages(docs.where(~is_held_out("doc_id")))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", is_held_out("doc_id").alias("held_out"), "lang_pred", "score"
    )
