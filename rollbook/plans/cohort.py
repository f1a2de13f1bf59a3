"""Who is actively enrolled in a term.

An enrollment qualifies when it names a person and a listed term, its
academic level is credit or non-credit, its current status is new or added,
and it is either in the requested term or in the non-credit year with a start
inside the term's dates.

Scale notes. The enrollment table is the largest input and one placeholder
person may hold a large share of it. The plan filters it at the scan (term
codes and bounds are literals, so they reach Parquet row-group statistics and
prune term partitions), semi-joins it to the
current active statuses on the enrollment id (an evenly spread key), and only
then collapses to people; that distinct runs a map-side partial aggregate, so
the hot person costs one row per task in the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.predicates import between_inclusive, in_codes
from rollbook.sources.terms import TermBounds, credit_terms, term_bounds

# Academic levels and current statuses that count as active enrollment.
ACTIVE_LEVELS: tuple[str, ...] = ("C", "N")
ACTIVE_STATUSES: tuple[str, ...] = ("N", "A")


def enrollment_guard() -> Column:
    """An enrollment must name a person and a term."""
    return F.col("STC_PERSON_ID").isNotNull() & F.col("STC_TERM").isNotNull()


def level_filter(levels: Sequence[str] = ACTIVE_LEVELS) -> Column:
    """Academic level is one of ``levels``, ignoring case and trailing spaces."""
    return in_codes("STC_ACAD_LEVEL", levels)


def current_active(statuses: DataFrame, active: Sequence[str] = ACTIVE_STATUSES) -> DataFrame:
    """Distinct enrollment ids whose position-1 status is one of ``active``.

    Repeated status rows collapse before the shuffle, so copies of one row never meet in one task
    of the semi-joins that read this.
    """
    current = statuses.where((F.col("POS") == 1) & in_codes("STC_STATUS", active))
    return current.select("STUDENT_ACAD_CRED_ID").distinct()


def term_or_window(
    terms: DataFrame,
    term: str,
    nc_term: str | None,
    require_listed: bool,
    bounds: TermBounds | None = None,
) -> Column:
    """The term predicate: in ``term``, or in ``nc_term`` starting inside ``term``'s dates.

    With ``require_listed`` the code an enrollment names must also be listed in
    ``terms``. A NULL ``nc_term`` switches the second branch off. Either way
    ``term`` must be listed at most once. Every operand is a literal, so the
    whole predicate is pushed into the enrollment scan.
    """
    tb = bounds if bounds is not None else term_bounds(terms, term)
    branches = []
    if tb.listed or not require_listed:
        branches.append(F.col("STC_TERM") == F.lit(term))
    nc_listed = nc_term is not None and (
        not require_listed or term_bounds(terms, nc_term, unique=False).listed
    )
    if nc_listed and tb.listed:
        branches.append(
            (F.col("STC_TERM") == F.lit(nc_term))
            & between_inclusive("STC_START_DATE", tb.start, tb.end)
        )
    if not branches:
        return F.lit(False)
    cond = branches[0]
    for b in branches[1:]:
        cond = cond | b
    return cond


def qualifying_enrollments(
    enrollments: DataFrame,
    terms: DataFrame,
    term: str,
    nc_term: str | None = None,
    levels: Sequence[str] = ACTIVE_LEVELS,
    bounds: TermBounds | None = None,
) -> DataFrame:
    """Enrollment rows that count toward the term as long as their status is active."""
    window = term_or_window(terms, term, nc_term, True, bounds)
    return enrollments.where(enrollment_guard() & level_filter(levels) & window)


def active_enrollments(
    enrollments: DataFrame,
    statuses: DataFrame,
    terms: DataFrame,
    term: str,
    nc_term: str | None = None,
    levels: Sequence[str] = ACTIVE_LEVELS,
    active: Sequence[str] = ACTIVE_STATUSES,
    bounds: TermBounds | None = None,
) -> DataFrame:
    """Enrollment rows that make their person part of the term's active cohort."""
    rows = qualifying_enrollments(enrollments, terms, term, nc_term, levels, bounds)
    return rows.join(current_active(statuses, active), "STUDENT_ACAD_CRED_ID", "left_semi")


def active_cohort(
    enrollments: DataFrame,
    statuses: DataFrame,
    terms: DataFrame,
    term: str,
    nc_term: str | None = None,
    levels: Sequence[str] = ACTIVE_LEVELS,
    active: Sequence[str] = ACTIVE_STATUSES,
    bounds: TermBounds | None = None,
) -> DataFrame:
    """Distinct ``person_id`` of the term's active enrollments.

    ``bounds`` may pass in an earlier lookup of ``term`` to avoid repeating it.
    """
    rows = active_enrollments(enrollments, statuses, terms, term, nc_term, levels, active, bounds)
    return rows.select(F.col("STC_PERSON_ID").alias("person_id")).distinct()


def term_matches(terms: DataFrame) -> DataFrame:
    """How enrollment term codes map onto credit terms, for all credit terms at once.

    One row per credit term ``T`` matching its own code, plus one per listed
    non-credit year matching ``'N' + T[1:]`` with ``T``'s bounds as the start
    window. The table has at most twice as many rows as ``terms``, a fixed
    catalog, so it is safe to broadcast. Raises if a term code is listed twice.
    """
    ct = credit_terms(terms)
    own = ct.select(
        F.col("term").alias("match_code"),
        "term",
        F.lit(None).cast("timestamp_ntz").alias("window_start"),
        F.lit(None).cast("timestamp_ntz").alias("window_end"),
        F.lit(False).alias("windowed"),
    )
    listed = terms.select(F.col("TERMS_ID").alias("nc_term"))
    nc = ct.join(listed, "nc_term", "left_semi").select(
        F.col("nc_term").alias("match_code"),
        "term",
        F.col("term_start").alias("window_start"),
        F.col("term_end").alias("window_end"),
        F.lit(True).alias("windowed"),
    )
    return own.unionByName(nc)


def active_enrollments_by_term(
    enrollments: DataFrame,
    statuses: DataFrame,
    terms: DataFrame,
    levels: Sequence[str] = ACTIVE_LEVELS,
    active: Sequence[str] = ACTIVE_STATUSES,
) -> DataFrame:
    """Active enrollment rows tagged with every credit term they count toward.

    The status semi-join runs before the term fan-out, so enrollments are
    shuffled once; the term map is joined by broadcast. A non-credit row can
    count toward at most the three credit terms of its year.
    """
    rows = enrollments.where(enrollment_guard() & level_filter(levels)).join(
        current_active(statuses, active), "STUDENT_ACAD_CRED_ID", "left_semi"
    )
    return with_credit_terms(rows, terms)


def with_credit_terms(rows: DataFrame, terms: DataFrame) -> DataFrame:
    """Enrollment rows with every credit ``term`` they fall into, one row for each."""
    matched = rows.join(term_matches(terms), F.col("STC_TERM") == F.col("match_code"), "inner")
    return matched.where(
        ~F.col("windowed")
        | between_inclusive("STC_START_DATE", F.col("window_start"), F.col("window_end"))
    ).drop("match_code", "window_start", "window_end", "windowed")


def cohort_pairs(
    enrollments: DataFrame,
    statuses: DataFrame,
    terms: DataFrame,
    levels: Sequence[str] = ACTIVE_LEVELS,
    active: Sequence[str] = ACTIVE_STATUSES,
) -> DataFrame:
    """Distinct ``(term, person_id)`` of every credit term's active cohort."""
    rows = active_enrollments_by_term(enrollments, statuses, terms, levels, active)
    return rows.select("term", F.col("STC_PERSON_ID").alias("person_id")).distinct()


def cohort_by_term(
    enrollments: DataFrame, statuses: DataFrame, terms: DataFrame
) -> DataFrame:
    """Exact active-cohort size of every credit term, 0 for terms without one."""
    sizes = cohort_pairs(enrollments, statuses, terms).groupBy("term").agg(
        F.count(F.lit(1)).alias("active_people")
    )
    return (
        credit_terms(terms)
        .select("term")
        .join(sizes, "term", "left")
        .select("term", F.coalesce("active_people", F.lit(0)).cast("bigint").alias("active_people"))
    )


def approx_cohort_size_by_term(
    enrollments: DataFrame, statuses: DataFrame, terms: DataFrame, precision: int = 14
) -> DataFrame:
    """Estimated active-cohort size of every credit term (HyperLogLog).

    No distinct ``(term, person)`` set is shuffled: each task folds its rows
    into one small sketch per term, so the exchange is a few kilobytes per
    task whatever the enrollment volume or skew. The sketch has 2 to the ``precision`` counters
    and is exact for small terms.
    """
    rows = active_enrollments_by_term(enrollments, statuses, terms)
    sizes = rows.groupBy("term").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("STC_PERSON_ID", precision)).alias("approx_people")
    )
    return (
        credit_terms(terms)
        .select("term")
        .join(sizes, "term", "left")
        .select(
            "term", F.coalesce("approx_people", F.lit(0)).cast("double").alias("approx_people")
        )
    )
