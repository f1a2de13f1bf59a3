"""Dropping lines that many documents share, such as menus, footers and notices.

Lines are compared by 128-bit hashes. The hashes are dealt to ranges, each hash's documents in
descending order, so that the first document of a hash is the one that keeps the line. A line that a
third of all documents share spans many ranges, and only its count and its first document leave
each of them. What comes back for a document is not its text but a bit for each line. Everything is
a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.scratch import shuffle_partitions, stored
from rollbook.sources.load import table_path

LEAST_CHARS = 40
LEAST_DOCUMENTS = 5

WHITE_SPACE = " \t\n\v\f\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BITS = 64


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and all else as it is."""
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, _UPPER, _UPPER.lower())
    )


def line_key(line: Column) -> Column:
    """What two lines must have in common to be the same: no outer white space, no case."""
    return lower_ascii(F.btrim(line, F.lit(WHITE_SPACE)))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def repeated_lines(
    docs: DataFrame,
    least_chars: int = LEAST_CHARS,
    least_documents: int = LEAST_DOCUMENTS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Which lines each document loses: (id, text_hash, n_dropped, keep).

    A line of at least ``least_chars`` characters that stands in at least ``least_documents``
    documents is dropped everywhere but in the document with the largest id that holds it, where all
    its places stay. ``keep`` has a bit for each line from the first on, 64 to a word, set where the
    line stays; words after the last dropped line are left out. Documents that lose nothing give no
    row.

    Ids may be of any type that can be sorted. Rows with one id count as one document, a NULL id
    coming before all others; ``text_hash`` (xxhash64) tells their texts apart.
    """
    text = F.col(f"`{text_column}`")
    placed = docs.select(
        F.col(f"`{id_column}`").alias("id"),
        F.xxhash64(text).alias("text_hash"),
        F.posexplode(_lines(text)).alias("position", "line"),
    )
    key = placed.withColumn("key", line_key(F.col("line"))).where(F.length("key") >= least_chars)
    places = stored(
        key.select(
            F.xxhash64("key").alias("high"),
            F.xxhash64(F.lit(1), "key").alias("low"),
            "id",
            "text_hash",
            "position",
        ),
        "lines",
    )
    ranges = places.select("high", "low", "id").repartitionByRange(
        shuffle_partitions(docs.sparkSession), "high", "low", F.desc("id")
    )
    shared = (
        ranges.distinct()
        .groupBy("high", "low")
        .agg(F.count(F.lit(1)).alias("documents"), F.max("id").alias("keeper"))
        .where(F.col("documents") >= least_documents)
        .drop("documents")
    )
    dropped = places.join(stored(shared, "shared_lines"), ["high", "low"]).where(
        ~F.col("id").eqNullSafe(F.col("keeper"))
    )
    place = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("position") % _BITS)
    words = dropped.groupBy(
        "id", "text_hash", F.floor(F.col("position") / _BITS).cast("int").alias("word")
    ).agg(F.bit_or(place).alias("gone"))
    documents = words.groupBy("id", "text_hash").agg(
        F.sum(F.bit_count("gone")).cast("long").alias("n_dropped"),
        F.sort_array(F.collect_list(F.struct("word", F.bitwise_not("gone").alias("keep")))).alias("words"),
    )

    def filled(entry: Column, i: Column) -> Column:
        before = F.coalesce(F.get(F.col("words.word"), i - 1), F.lit(-1))
        untouched = F.array_repeat(F.lit(-1).cast("long"), entry["word"] - before - 1)
        return F.concat(untouched, F.array(entry["keep"]))

    return documents.select(
        "id", "text_hash", "n_dropped", F.flatten(F.transform("words", filled)).alias("keep")
    )


def kept_lines(text: Column, keep: Column) -> Column:
    """``text`` without the lines whose bit in ``keep`` is not set; all of it where that is NULL."""

    def stays(_: Column, i: Column) -> Column:
        word = F.coalesce(F.get(keep, F.floor(i / _BITS).cast("int")), F.lit(-1).cast("long"))
        return F.getbit(word, i % _BITS) == 1

    whole = F.coalesce(text, F.lit(""))
    return F.when(keep.isNull(), whole).otherwise(F.array_join(F.filter(_lines(text), stays), "\n"))


def drop_repeated_lines(
    docs: DataFrame,
    least_chars: int = LEAST_CHARS,
    least_documents: int = LEAST_DOCUMENTS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``docs`` without the lines that :func:`repeated_lines` names, the others joined as before.

    Adds ``n_lines`` (before dropping) and ``n_dropped``, replacing columns of these names. A NULL
    text becomes an empty one, which is one empty line. Other columns pass through, and repeated rows
    stay repeated.
    """
    marks = repeated_lines(docs, least_chars, least_documents, id_column, text_column)
    text = F.col(f"`{text_column}`")
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.col(f"`{id_column}`").alias("row_id"),
        F.xxhash64(text).alias("row_hash"),
    )
    same = F.col("row_id").eqNullSafe(F.col("id")) & (F.col("row_hash") == F.col("text_hash"))
    joined = rows.join(marks, same, "left")
    old = F.col("row").getField(text_column)
    new = {
        text_column: kept_lines(old, F.col("keep")),
        "n_lines": F.size(_lines(old)).cast("long"),
        "n_dropped": F.coalesce("n_dropped", F.lit(0)).cast("long"),
    }
    names = [*docs.columns, *[n for n in ("n_lines", "n_dropped") if n not in docs.columns]]
    return joined.select(
        *[new.get(n, F.col("row").getField(n)).alias(n) for n in names]
    )


def documents_without_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's lines and dropped lines, and a fingerprint of the text that stays."""
    docs = spark.read.parquet(table_path(source_dir, "documents")).select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )
