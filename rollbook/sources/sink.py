"""Delivering a report as Parquet or CSV, and the shared folder for intermediate output.

Parquet keeps the report's labels (spaces included), its types, and ``''``
apart from NULL. A default CSV round trip would read both back as NULL. There are
two CSV forms that don't:

- :func:`write_report_csv` writes NULL as the marker ``\\N`` and ``''`` as a quoted
  empty field, and :func:`read_report_csv` maps them back. Spark reads it without help.
- :func:`write_records` writes what people who ask for records open in a
  spreadsheet: NULL is nothing at all, ``''`` is two double quotes.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


class NotAReportFolder(FileExistsError):
    """The output folder exists but does not hold a report written earlier."""


def to_labels(df: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Rename columns positionally to ``labels`` (which may contain spaces)."""
    return df.toDF(*labels)


# How the CSV sink writes NULL; ``''`` is written as a quoted empty field.
CSV_NULL = "\\N"

# Options shared by the CSV writer and reader: a header row, the NULL marker,
# RFC 4180 quoting (a quote inside a field is doubled), text kept exactly as
# stored (no trimming), and ISO dates.
_CSV_TEXT = {
    "header": True,
    "nullValue": CSV_NULL,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
}


def _existing_columns(spark: SparkSession, path: str, fmt: str = "parquet") -> list[str] | None:
    """Column names of a report folder, [] if it holds no finished file, None if there is none."""
    try:
        if fmt == "csv":
            return spark.read.option("header", True).csv(path).columns
        return spark.read.parquet(path).columns
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc.getCondition() or "") or "Path does not exist" in str(exc):
            return None
        if "UNABLE_TO_INFER_SCHEMA" in str(exc.getCondition() or ""):
            return []
        raise NotAReportFolder(f"{path} exists and is not a report folder") from exc


def write_report(df: DataFrame, path: str, labels: Sequence[str]) -> None:
    """Write ``df`` under ``labels`` to the Parquet folder ``path``.

    A sorted DataFrame keeps its order in the written files: Spark writes one
    file per range partition, numbered in order. A rerun replaces an earlier
    report in ``path`` wholly; a folder holding anything else is refused
    rather than overwritten.
    """
    spark = df.sparkSession
    existing = _existing_columns(spark, path)
    if existing and list(existing) != list(labels):
        raise NotAReportFolder(f"{path} holds columns {existing}, not a report")
    mode = "errorifexists" if existing is None else "overwrite"
    to_labels(df, labels).write.mode(mode).parquet(path)


def read_report(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read a written report back, renaming its labels to ``columns``."""
    return spark.read.parquet(path).toDF(*columns)


def write_report_csv(df: DataFrame, path: str, labels: Sequence[str]) -> None:
    """Write ``df`` under ``labels`` as headed CSV files in the folder ``path``.

    NULL is written as ``\\N`` and ``''`` as ``""``, dates as ``yyyy-MM-dd``;
    quotes inside a field are doubled and text is not trimmed. A field holding
    exactly ``\\N`` reads back as NULL.
    The files are written in parallel, one per partition; for a sorted report,
    reading them in name order gives the rows in report order. A rerun
    replaces an earlier report in ``path``; a folder holding anything else is
    refused rather than overwritten.
    """
    spark = df.sparkSession
    existing = _existing_columns(spark, path, "csv")
    if existing and list(existing) != list(labels):
        raise NotAReportFolder(f"{path} holds columns {existing}, not a report")
    mode = "errorifexists" if existing is None else "overwrite"
    (
        to_labels(df, labels)
        .write.mode(mode)
        .options(**_CSV_TEXT)
        .option("emptyValue", '""')
        .csv(path)
    )


def read_report_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV report written by :func:`write_report_csv` with the given column types.

    The schema's names replace the header labels positionally.
    """
    labelled = spark.read.option("header", True).csv(path).columns
    typed = StructType([StructField(label, f.dataType, True) for label, f in zip(labelled, schema)])
    df = (
        spark.read.schema(typed)
        .options(**_CSV_TEXT)
        .option("emptyValue", "")
        .option("multiLine", True)
        .option("enforceSchema", False)
        .csv(path)
    )
    return df.toDF(*schema.fieldNames())


def _csv_field(value: Column) -> Column:
    text = value.cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    plain = (F.length(text) > 0) & ~text.rlike('[,"\\r\\n]')
    return F.when(text.isNull(), F.lit("")).when(plain, text).otherwise(quoted)


def csv_record(columns: Sequence[Column]) -> Column:
    """One CSV record of the columns, without a closing line break.

    NULL is nothing between the commas and ``''`` is two double quotes. Other values are quoted only
    if they hold a comma, a double quote or a line break; a double quote inside is doubled. Nothing
    is trimmed or escaped otherwise.
    """
    return F.concat_ws(",", *[_csv_field(c) for c in columns])


def csv_records(df: DataFrame, labels: Sequence[str]) -> DataFrame:
    """``df`` as CSV text in column ``record``: the labels' record first, then one for each row.

    The labels stand in a partition of their own before those of ``df``, whose order is kept.
    """
    spark = df.sparkSession
    header = spark.range(0, 1, 1, 1).select(csv_record([F.lit(x) for x in labels]).alias("record"))
    return header.union(df.select(csv_record([F.col(c) for c in df.columns]).alias("record")))


def write_records(records: DataFrame, path: str, labels: Sequence[str]) -> None:
    """Write the text of :func:`csv_records` as UTF-8 files in the folder ``path``.

    Every file starts with the header, so each opens as a table of its own; the first holds nothing
    else. Read in name order, the files give the rows in order. A rerun replaces an earlier export
    in ``path``; a folder holding anything else is refused rather than overwritten.
    """
    spark = records.sparkSession
    existing = _existing_columns(spark, path, "csv")
    if existing and list(existing) != list(labels):
        raise NotAReportFolder(f"{path} holds columns {existing}, not a report")
    mode = "errorifexists" if existing is None else "overwrite"
    # The low 33 bits of this id count the rows of a partition, each of which becomes a file.
    row = F.monotonically_increasing_id()
    leads = (row.bitwiseAND(F.lit((1 << 33) - 1)) == 0) & (row > 0)
    header = csv_record([F.lit(x) for x in labels])
    text = F.when(leads, F.concat(header, F.lit("\n"), "record")).otherwise(F.col("record"))
    records.select(text.alias("value")).write.mode(mode).option("maxRecordsPerFile", 0).text(path)


def shared_scratch_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for intermediate output: ``spark.checkpoint.dir``.

    It is the folder as configured, the same in every session. Where it is unset, the folder
    ``scratch`` in the SQL warehouse serves, which the cluster shares as well, and becomes the
    checkpoint folder too.
    """
    current = spark.sparkContext.getCheckpointDir()
    # Spark keeps each session's checkpoints in a folder of its own below the one it was given.
    configured = spark.conf.get("spark.checkpoint.dir", None) or (
        current.rsplit("/", 1)[0] if current else None
    )
    folder = configured or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/scratch"
    if not current:
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def fresh_output_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared scratch folder."""
    return f"{shared_scratch_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
