"""Row predicates the report filters with.

Two exclusion rules differ on NULL on purpose: a listed-code exclusion drops
unknown values (:func:`not_in_codes`), while an opt-out keeps them
(:func:`not_opted_out`). Keep them separate.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.dates import open_end
from rollbook.functions.text import ColumnOrName, _col, fold


def in_codes(c: ColumnOrName, codes: Iterable[str]) -> Column:
    """Folded value is one of ``codes``; NULL never matches."""
    return fold(c).isin(list(codes))


def not_in_codes(c: ColumnOrName, codes: Iterable[str]) -> Column:
    """Value is known and its fold is none of ``codes``; NULL is dropped."""
    col = _col(c)
    return col.isNotNull() & ~fold(col).isin(list(codes))


def not_opted_out(flag: ColumnOrName, blocking: Iterable[str]) -> Column:
    """Flag is unset or its fold is none of ``blocking``; NULL never withholds."""
    col = _col(flag)
    return col.isNull() | ~fold(col).isin(list(blocking))


def between_inclusive(ts: ColumnOrName, lo: Column, hi: Column) -> Column:
    """``lo <= ts <= hi`` on full timestamps; a NULL operand fails."""
    return _col(ts).between(lo, hi)


def interval_overlaps(
    start: ColumnOrName, end: ColumnOrName, lo: Column, hi: Column, as_of: Column
) -> Column:
    """Whether ``[start, end or as_of]`` touches ``[lo, hi]``; false when anything is NULL."""
    touches = (_col(start) <= hi) & (open_end(end, as_of) >= lo)
    return F.coalesce(touches, F.lit(False))


def any_of(*conds: Column) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out
