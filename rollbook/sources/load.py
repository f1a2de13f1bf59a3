"""Reading the source relations with their declared schemas."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rollbook.sources.schemas import DATED_STATUSES, GRADED_ENROLLMENTS, SCHEMAS, TABLES


class SchemaMismatch(ValueError):
    """A stored relation lacks a declared column or stores it with another type."""


def check_schema(df: DataFrame, declared: StructType, name: str) -> None:
    """Fail unless every declared column is present with its declared type.

    Only file footers are consulted, so the check runs no Spark job.
    """
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def declared_columns(df: DataFrame, name: str) -> DataFrame:
    """Validate ``df`` against the declared schema of ``name`` and keep only those columns."""
    declared = SCHEMAS[name]
    check_schema(df, declared, name)
    return df.select(*declared.fieldNames())


def read_stored(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one relation with all stored columns, after validating the declared ones."""
    df = spark.read.parquet(path)
    check_schema(df, SCHEMAS[name], name)
    return df


def scan_relation(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one relation from Parquet, validated and projected to its declared columns.

    Values are returned as stored: nothing is trimmed, re-cased or deduplicated.
    The projection lets Catalyst prune the Parquet scan to the declared columns.
    """
    return declared_columns(spark.read.parquet(path), name)


def dated_statuses(spark: SparkSession, source_dir: str) -> DataFrame:
    """The status history of the enrollments with the date of each entry."""
    df = spark.read.parquet(table_path(source_dir, "stc_statuses"))
    check_schema(df, DATED_STATUSES, "stc_statuses")
    return df.select(*DATED_STATUSES.fieldNames())


def graded_enrollments(spark: SparkSession, source_dir: str) -> DataFrame:
    """The enrollments with their course and verified grade."""
    df = spark.read.parquet(table_path(source_dir, "student_acad_cred"))
    check_schema(df, GRADED_ENROLLMENTS, "student_acad_cred")
    return df.select(*GRADED_ENROLLMENTS.fieldNames())


def open_in_parallel(
    spark: SparkSession,
    source_dir: str,
    names: Sequence[str],
    opener: Callable[[SparkSession, str, str], DataFrame] = scan_relation,
) -> dict[str, DataFrame]:
    """Open several relations of a folder at once, ``opener(spark, path, name)`` each.

    Opening a Parquet relation runs a small job reading a footer for its
    schema; submitting them from parallel threads lets them overlap.
    """
    def one(name: str) -> DataFrame:
        return opener(spark, table_path(source_dir, name), name)

    with ThreadPoolExecutor(max_workers=max(1, len(names))) as pool:
        return dict(zip(names, pool.map(one, names)))


def table_path(source_dir: str, name: str) -> str:
    """Location of relation ``name`` inside a folder of ``<name>.parquet`` extracts."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


@dataclass(frozen=True)
class Sources:
    """The ten input relations of the directory report, each a lazy DataFrame.

    A job that reads only some of them may leave the others out.
    """

    terms: DataFrame | None = None
    student_acad_cred: DataFrame | None = None
    stc_statuses: DataFrame | None = None
    person: DataFrame | None = None
    person_addresses_view: DataFrame | None = None
    countries: DataFrame | None = None
    perphone: DataFrame | None = None
    student_programs: DataFrame | None = None
    stpr_dates: DataFrame | None = None
    acad_programs: DataFrame | None = None

    @classmethod
    def from_parquet_dir(
        cls, spark: SparkSession, source_dir: str, names: Sequence[str] = TABLES
    ) -> "Sources":
        """Load the named relations from ``<source_dir>/<name>.parquet``, opened in parallel."""
        return cls(**open_in_parallel(spark, source_dir, names, scan_relation))

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str | None = None) -> "Sources":
        """Load each relation from catalog tables named as the relations."""
        prefix = f"{database}." if database else ""
        return cls(**{n: declared_columns(spark.table(prefix + n), n) for n in TABLES})

    @classmethod
    def from_frames(cls, frames: dict[str, DataFrame]) -> "Sources":
        """Wrap already-built DataFrames, validated against the declared schemas."""
        return cls(**{n: declared_columns(frames[n], n) for n in TABLES})


def load_sources(spark: SparkSession, source_dir: str) -> Sources:
    """Shorthand for :meth:`Sources.from_parquet_dir`."""
    return Sources.from_parquet_dir(spark, source_dir)
