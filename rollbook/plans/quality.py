"""Source checks run before the report trusts its inputs.

``table_profile`` counts rows, NULL keys, repeated keys and exact copies of
one relation; ``orphan_counts`` counts child rows whose reference finds no
parent. Both pre-aggregate before any shuffle-heavy step, so a value held by
a large share of the rows is collapsed map-side instead of landing in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.predicates import any_of

# References between the relations, as (child, column, parent, column).
REFERENCES: tuple[tuple[str, str, str, str], ...] = (
    ("student_acad_cred", "STC_PERSON_ID", "person", "ID"),
    ("student_acad_cred", "STC_TERM", "terms", "TERMS_ID"),
    ("stc_statuses", "STUDENT_ACAD_CRED_ID", "student_acad_cred", "STUDENT_ACAD_CRED_ID"),
    ("person", "PREFERRED_ADDRESS", "person_addresses_view", "ADDRESS_ID"),
    ("person_addresses_view", "ID", "person", "ID"),
    ("person_addresses_view", "COUNTRY", "countries", "COUNTRIES_ID"),
    ("perphone", "ID", "person", "ID"),
    ("stpr_dates", "STUDENT_PROGRAMS_ID", "student_programs", "STUDENT_PROGRAMS_ID"),
)


def table_profile(df: DataFrame, name: str, keys: Sequence[str]) -> DataFrame:
    """One row: ``table, rows, null_key_rows, duplicate_key_rows, exact_duplicate_rows``.

    Rows are first collapsed to distinct stored rows with their multiplicity
    (NULLs equal each other), then to keys; the final numbers are sums.
    """
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    null_key = any_of(*[F.col(k).isNull() for k in keys])
    per_key = copies.groupBy(*keys).agg(
        F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_distinct_rows")
    )
    totals = per_key.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum("_distinct_rows"), F.lit(0)).alias("_distinct"),
        F.coalesce(F.sum(F.when(null_key, F.col("_rows"))), F.lit(0)).alias("null_key_rows"),
        F.count(F.when(~null_key, F.lit(1))).alias("_distinct_keys"),
    )
    return totals.select(
        F.lit(name).alias("table"),
        F.col("rows").cast("bigint").alias("rows"),
        F.col("null_key_rows").cast("bigint").alias("null_key_rows"),
        (F.col("rows") - F.col("null_key_rows") - F.col("_distinct_keys"))
        .cast("bigint")
        .alias("duplicate_key_rows"),
        (F.col("rows") - F.col("_distinct")).cast("bigint").alias("exact_duplicate_rows"),
    )


def orphan_counts(
    child: DataFrame, child_col: str, parent: DataFrame, parent_col: str, reference: str
) -> DataFrame:
    """One row: ``reference, child_rows, orphan_rows`` for one child-to-parent reference.

    Child and parent values meet in one aggregate instead of a join: its partial step collapses
    frequent values, and a task holds each distinct value once.
    """
    absent = F.lit(None).cast("boolean")
    values = child.select(
        F.col(child_col).alias("_value"), F.lit(True).alias("_child"), absent.alias("_parent")
    ).union(parent.select(F.col(parent_col), absent, F.lit(True)))
    per_value = (
        values.where(F.col("_value").isNotNull())
        .groupBy("_value")
        .agg(F.count("_child").alias("_n"), F.max("_parent").alias("_found"))
    )
    return per_value.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("child_rows"),
        F.coalesce(F.sum(F.when(F.col("_found").isNull(), F.col("_n"))), F.lit(0))
        .cast("bigint")
        .alias("orphan_rows"),
    ).select(F.lit(reference).alias("reference"), "child_rows", "orphan_rows")


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
