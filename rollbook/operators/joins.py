"""Join operators the report is built from.

None of them hints a join strategy. Spark broadcasts a side only when its
estimated size is under ``spark.sql.autoBroadcastJoinThreshold`` and adaptive
execution re-checks that against the real shuffle size at run time; anything
larger falls back to a sort-merge join. The small fixed catalogs (terms,
countries, programs) are broadcast that way, and person-sized relations are
shuffled, so nothing broadcast grows with the enrollment volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.dates import open_end


def join_inner(left: DataFrame, right: DataFrame, on: Column | str | Sequence[str]) -> DataFrame:
    """Equi-join keeping matched rows only; repeated rows on either side multiply."""
    return left.join(right, on, "inner")


def join_current_entry(
    parent: DataFrame,
    history: DataFrame,
    key: str | Sequence[str],
    pos_col: str = "POS",
    current_pos: int = 1,
) -> DataFrame:
    """Each parent row with the current (position-1) entry of its ordered history.

    Parents without a current entry drop out. The position filter reaches the
    history's Parquet scan.
    """
    return parent.join(history.where(F.col(pos_col) == F.lit(current_pos)), key, "inner")


def join_semi(left: DataFrame, keys: DataFrame, on: Column | str | Sequence[str]) -> DataFrame:
    """Left rows that have a match in ``keys``, each kept once however many match."""
    return left.join(keys, on, "left_semi")


def join_left(left: DataFrame, right: DataFrame, on: Column | str | Sequence[str]) -> DataFrame:
    """Left outer join: every left row, matched right rows attached, NULLs otherwise.

    Duplicate right keys multiply left rows; nothing is deduplicated.
    """
    return left.join(right, on, "left")


def join_valid_at(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: Column,
    dim_key: Column,
    ts: Column,
    valid_from: Column,
    valid_to: Column,
    as_of: Column,
) -> DataFrame:
    """Interval join: equal keys and ``valid_from <= ts <= (valid_to or as_of)``.

    The equality keeps it a hash or sort-merge join with a residual range
    filter, never a nested loop.
    """
    cond = (fact_key == dim_key) & ts.between(valid_from, open_end(valid_to, as_of))
    return fact.join(dim, cond, "inner")
