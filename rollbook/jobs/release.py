"""Jobs that prepare figures and files for people outside, and the notice about opting out.

Each takes (spark, folder of extracts) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.plans import notices, released, term_sets
from rollbook.sources.load import Sources, graded_enrollments
from rollbook.sources.sink import shared_scratch_dir, write_report
from rollbook.sources.terms import Request


def attendance_periods(
    spark: SparkSession, source_dir: str, request: Request = Request()
) -> DataFrame:
    """Dates of attendance of everyone who may be disclosed, for employers and background checks."""
    names = ("terms", "student_acad_cred", "stc_statuses", "person")
    return term_sets.attendance_periods(Sources.from_parquet_dir(spark, source_dir, names), request)


def grade_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Grades by term and course, courses too small to hide a single grade pooled."""
    return released.grade_distribution(graded_enrollments(spark, source_dir))


def deidentified_students(
    spark: SparkSession, source_dir: str, request: Request = Request()
) -> DataFrame:
    """The term's students for research: no names, and every row shared by at least ten."""
    names = (
        "terms",
        "student_acad_cred",
        "stc_statuses",
        "person",
        "person_addresses_view",
        "student_programs",
        "stpr_dates",
        "acad_programs",
    )
    return released.deidentified_students(
        Sources.from_parquet_dir(spark, source_dir, names), request
    )


def opt_out_notices(
    spark: SparkSession,
    source_dir: str,
    unreached_dir: str | None = None,
    request: Request = Request(),
) -> DataFrame:
    """One letter per household about the right to opt out; whom it can't reach is written apart.

    ``unreached_dir`` defaults to ``opt_out_notices_unreached`` under the shared checkpoint folder; a
    rerun replaces the table written there. The recipients are checkpointed first, so that letters
    and table come from the same run and together hold everyone.
    """
    names = (
        "terms",
        "student_acad_cred",
        "stc_statuses",
        "person",
        "person_addresses_view",
        "countries",
    )
    scratch = shared_scratch_dir(spark).rstrip("/")
    sources = Sources.from_parquet_dir(spark, source_dir, names)
    recipients = notices.notice_recipients(sources, request).checkpoint(eager=True)
    path = unreached_dir or f"{scratch}/opt_out_notices_unreached"
    write_report(notices.unreached(recipients), path, notices.UNREACHED_COLUMNS)
    return notices.household_letters(recipients)
