"""Term parameters: the caller's term codes and the looked-up term bounds.

A request names one credit term and, optionally, the non-credit year whose
enrollments count when they start inside that term. The term's bounds are
fetched once, before the report is planned (a lookup of at most two rows in
the fixed ``terms`` catalog), and enter the plan as literals: they
constant-fold, are pushed into the Parquet scan of the enrollments, and need no
join. The same lookup rejects an ambiguous term before any large work starts.
"""

from __future__ import annotations

import weakref
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The template request the report was written for: winter term 2022/23, its
# non-credit year, and a clock pinned to the day the report was created.
DEFAULT_TERM = "W22/23"
DEFAULT_NC_TERM = "N22/23"
DEFAULT_AS_OF = "2023-06-26 12:00:00"

CREDIT_TERM_PREFIXES = ("F", "W", "S")
NON_CREDIT_PREFIX = "N"


@dataclass(frozen=True)
class Request:
    """One directory-information request.

    ``nc_term=None`` switches non-credit enrollments off. ``as_of`` is the one
    clock value of the run, read as a time without zone; ``None`` means the
    session's local time at execution.
    """

    term: str = DEFAULT_TERM
    nc_term: str | None = DEFAULT_NC_TERM
    as_of: str | datetime | None = DEFAULT_AS_OF

    def clock(self) -> Column:
        return as_of_clock(self.as_of)


def as_of_clock(as_of: str | datetime | None) -> Column:
    """The run's clock as a ``timestamp_ntz`` literal, never shifted by a time zone."""
    if as_of is None:
        return F.localtimestamp()
    if isinstance(as_of, datetime):
        as_of = as_of.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(as_of).cast("timestamp_ntz")


class AmbiguousTerm(ValueError):
    """A term code is listed more than once in ``terms``, so its bounds are undefined."""


def _ts_literal(value: datetime | None) -> Column:
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


@dataclass(frozen=True)
class TermBounds:
    """One term code looked up in ``terms``, its bounds as literal columns.

    ``start`` and ``end`` are NULL literals when the code is not listed, and
    ``listed`` says whether it is. Literal bounds constant-fold and reach the
    Parquet reader as pushed filters.
    """

    code: str | None
    listed: bool
    start_value: datetime | None = None
    end_value: datetime | None = None

    @property
    def start(self) -> Column:
        return _ts_literal(self.start_value)

    @property
    def end(self) -> Column:
        return _ts_literal(self.end_value)


def term_bounds(terms: DataFrame, code: str | None, unique: bool = True) -> TermBounds:
    """Fetch the start and end of ``code`` (at most two rows reach the driver).

    With ``unique`` a code listed more than once raises :class:`AmbiguousTerm`
    before any large work is planned. Without it, the first listing is used
    only to say whether the code is listed.
    """
    if code is None:
        return TermBounds(None, False)
    rows = (
        terms.where(F.col("TERMS_ID") == F.lit(code))
        .select("TERM_START_DATE", "TERM_END_DATE")
        .limit(2)
        .collect()
    )
    if unique and len(rows) > 1:
        raise AmbiguousTerm(f"term {code!r} is listed more than once in terms")
    if not rows:
        return TermBounds(code, False)
    return TermBounds(code, True, rows[0][0], rows[0][1])


# ``terms`` DataFrames already found free of repeated codes. A query that
# derives several steps from one catalog checks it once; weak references let
# finished queries' DataFrames go.
_UNIQUE_CATALOGS: weakref.WeakSet[DataFrame] = weakref.WeakSet()


def require_unique_terms(terms: DataFrame) -> None:
    """Fail fast when any term code is listed more than once (one tiny job per catalog)."""
    if terms in _UNIQUE_CATALOGS:
        return
    repeated = (
        terms.groupBy("TERMS_ID").count().where(F.col("count") > 1).select("TERMS_ID").limit(1)
    ).collect()
    if repeated:
        raise AmbiguousTerm(f"term {repeated[0][0]!r} is listed more than once in terms")
    _UNIQUE_CATALOGS.add(terms)


def scalar_lookup(terms: DataFrame, code: str) -> DataFrame:
    """One row: the code and its bounds, NULL bounds when it is not listed."""
    b = term_bounds(terms, code)
    return terms.sparkSession.range(1).select(
        F.lit(code).alias("TERMS_ID"),
        b.start.alias("TERM_START_DATE"),
        b.end.alias("TERM_END_DATE"),
    )


def parameterized_filter(
    enrollments: DataFrame, term: str, nc_term: str | None = None, column: str = "STC_TERM"
) -> DataFrame:
    """Rows whose term code equals ``term`` or ``nc_term`` exactly.

    The codes become literals, so the predicate reaches the Parquet scan and
    prunes partitions when the table is partitioned by term.
    """
    codes = [c for c in (term, nc_term) if c is not None]
    return enrollments.where(F.col(column).isin(codes))


def credit_terms(terms: DataFrame) -> DataFrame:
    """Terms whose code starts with F, W or S, each with its non-credit year's code.

    Fails fast if any term code is listed more than once.
    """
    require_unique_terms(terms)
    return terms.where(F.left("TERMS_ID", F.lit(1)).isin(*CREDIT_TERM_PREFIXES)).select(
        F.col("TERMS_ID").alias("term"),
        F.concat(F.lit(NON_CREDIT_PREFIX), F.substr("TERMS_ID", F.lit(2))).alias("nc_term"),
        F.col("TERM_START_DATE").alias("term_start"),
        F.col("TERM_END_DATE").alias("term_end"),
    )
