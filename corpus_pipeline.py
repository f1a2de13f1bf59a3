"""A training corpus from raw documents, in five stages.

Each stage takes (spark, documents, folder of tables) and returns the documents it keeps, with the
columns they came with; the last one returns packed training sequences. :func:`run` writes every
stage's result to the shared scratch folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.contamination import without_benchmark_text
from rollbook.llm.jaccard import similar_groups
from rollbook.llm.language import UNDETERMINED, fit_languages, identify_languages
from rollbook.llm.packing import packed_documents
from rollbook.llm.repeats import remove_repeats
from rollbook.llm.scratch import stored
from rollbook.sources.load import table_path

# A text less familiar than this is in no learned language. Of 12 000 labelled texts that a model had
# not learned from, the least familiar had 0.65; texts in a language left out had about 0.4.
LEAST_FAMILIARITY = 0.6
# A passage of fifty words that stands in several documents is boilerplate. Fifty short words, with
# the spaces between them, have about so many bytes.
REPEATED_PASSAGE_BYTES = 250


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents written in one of the languages that the labelled documents teach.

    A NULL text, one without letters and one in any other language go. Without any labelled documents nothing is known of
    languages, so every text with a letter stays.
    """
    model = fit_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(docs, model)
    kept = (F.col("lang_pred") != UNDETERMINED) & (F.col("familiarity") >= LEAST_FAMILIARITY)
    return found.where(kept).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id.

    Of repeated rows one stays.
    """
    groups = similar_groups(docs)
    others = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"])


def without_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that stand in several places.

    A document that consists of such passages alone goes; one that was empty stays.
    """
    cut = remove_repeats(docs, length=REPEATED_PASSAGE_BYTES, whole_characters=True)
    text = F.when(F.col("n_bytes") > 0, F.col("kept").cast("string")).otherwise(F.lit(""))
    cut = cut.where((F.col("n_bytes") == 0) | (F.col("n_removed") < F.col("n_bytes")))
    cut = cut.withColumn("text", text)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the ``benchmark`` table."""
    return without_benchmark_text(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document stands in the training sequences."""
    return packed_documents(docs)


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("repeated_text", without_repeated_text),
    ("benchmark_text", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder; returns the last one's rows."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
