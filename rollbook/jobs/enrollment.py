"""Jobs that count people over time and audit what the report discloses.

Each takes (spark, folder of extracts) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.jobs.columns import read_many
from rollbook.plans import exposure, history, term_sets
from rollbook.sources.load import Sources, dated_statuses
from rollbook.sources.terms import Request

# The clock of the earlier run that directory_report_changes compares with: the term's first day.
EARLIER_RUN = "2023-01-09 12:00:00"


def daily_headcount(spark: SparkSession, source_dir: str) -> DataFrame:
    """People enrolled on each day of every credit term, for census days and yearly comparisons."""
    enrollments, terms = read_many(spark, source_dir, "student_acad_cred", "terms")
    return history.daily_headcount(enrollments, dated_statuses(spark, source_dir), terms)


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many of each term's new people are enrolled in every later term."""
    return term_sets.cohort_retention(
        *read_many(spark, source_dir, "student_acad_cred", "stc_statuses", "terms")
    )


def program_enrollment(
    spark: SparkSession, source_dir: str, request: Request = Request()
) -> DataFrame:
    """Students per academic program in every credit term, for requests that ask for numbers."""
    names = (
        "terms",
        "student_acad_cred",
        "stc_statuses",
        "person",
        "student_programs",
        "stpr_dates",
        "acad_programs",
    )
    return term_sets.program_enrollment(Sources.from_parquet_dir(spark, source_dir, names), request)


def directory_report_changes(
    spark: SparkSession,
    source_dir: str,
    earlier: str = EARLIER_RUN,
    request: Request = Request(),
) -> DataFrame:
    """Who entered or left the report between two runs of the same request, and why."""
    names = ("terms", "student_acad_cred", "person")
    sources = Sources.from_parquet_dir(spark, source_dir, names)
    return history.directory_report_changes(
        sources, dated_statuses(spark, source_dir), earlier, request
    )


def opt_out_exposure(
    spark: SparkSession, source_dir: str, request: Request = Request()
) -> DataFrame:
    """Opted-out people whose address the report would print for someone else."""
    names = ("terms", "student_acad_cred", "stc_statuses", "person", "person_addresses_view")
    return exposure.opt_out_exposure(Sources.from_parquet_dir(spark, source_dir, names), request)
