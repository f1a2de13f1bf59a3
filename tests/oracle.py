"""Comparing a Spark result with a DuckDB query over the same Parquet files."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame

from rollbook.sources.schemas import TABLES


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB with one view per source table."""
    con = duckdb.connect()
    for name in TABLES:
        con.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')"
        )
    return con


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    return value


def rows_of(df: DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def sql_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(_norm(v) for v in row) for row in cur.fetchall()]


def assert_same_rows(spark_rows: list[tuple], expected: list[tuple]) -> None:
    got, want = Counter(spark_rows), Counter(expected)
    missing = list((want - got).elements())[:5]
    extra = list((got - want).elements())[:5]
    assert not missing and not extra, f"missing {missing}; unexpected {extra}"
