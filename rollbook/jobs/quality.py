"""Jobs checking the source relations before a report relies on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.plans.quality import REFERENCES, orphan_counts, table_profile, union_all
from rollbook.sources.load import open_in_parallel, read_stored
from rollbook.sources.schemas import KEYS, TABLES


def validate_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per table: rows, rows with a NULL key, repeated keys and exact repeated rows.

    Each table is read with all stored columns after its declared columns are
    validated, so exact copies are compared on every stored column.
    """
    stored = open_in_parallel(spark, source_dir, TABLES, read_stored)
    return union_all([table_profile(stored[name], name, KEYS[name]) for name in TABLES])


def _profile_sql(name: str) -> str:
    keys = KEYS[name]
    any_null = " OR ".join(f"{k} IS NULL" for k in keys)
    none_null = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    key = keys[0] if len(keys) == 1 else "(" + ", ".join(keys) + ")"
    return (
        f"SELECT '{name}' AS \"table\", CAST(count(*) AS BIGINT) AS rows, "
        f"CAST(count(*) FILTER (WHERE {any_null}) AS BIGINT) AS null_key_rows, "
        f"CAST(count(*) FILTER (WHERE {none_null}) "
        f"- count(DISTINCT {key}) FILTER (WHERE {none_null}) AS BIGINT) AS duplicate_key_rows, "
        f"CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS BIGINT) "
        f"AS exact_duplicate_rows FROM {name}"
    )


VALIDATE_SOURCES_SQL = "\nUNION ALL\n".join(_profile_sql(name) for name in TABLES)


def orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per reference between the tables: child rows, and those finding no parent."""
    used = sorted({name for child, _, parent, _ in REFERENCES for name in (child, parent)})
    tables = open_in_parallel(spark, source_dir, used)
    counts = [
        orphan_counts(
            tables[child],
            child_col,
            tables[parent],
            parent_col,
            f"{child}.{child_col}->{parent}.{parent_col}",
        )
        for child, child_col, parent, parent_col in REFERENCES
    ]
    return union_all(counts)


def _orphan_sql(child: str, child_col: str, parent: str, parent_col: str) -> str:
    return (
        f"SELECT '{child}.{child_col}->{parent}.{parent_col}' AS reference, "
        f"CAST(count(*) AS BIGINT) AS child_rows, "
        f"CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM {parent} p "
        f"WHERE p.{parent_col} = c.{child_col})) AS BIGINT) AS orphan_rows "
        f"FROM {child} c WHERE c.{child_col} IS NOT NULL"
    )


ORPHAN_REFERENCES_SQL = "\nUNION ALL\n".join(_orphan_sql(*ref) for ref in REFERENCES)
