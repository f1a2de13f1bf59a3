"""Jobs applying one of the report's row filters to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.dates import ADULT_AGE
from rollbook.functions.predicates import between_inclusive, interval_overlaps, not_opted_out
from rollbook.jobs.columns import read
from rollbook.jobs.sql import age_sql, fold_sql
from rollbook.plans.cohort import enrollment_guard, level_filter, term_or_window
from rollbook.plans.contact import listable_phones
from rollbook.plans.people import BLOCKED_DIRECTORY, BLOCKED_PRIVACY, age_column
from rollbook.sources import terms as term_params
from rollbook.sources.terms import Request, term_bounds

ENROLLMENT_COLUMNS = (
    "STUDENT_ACAD_CRED_ID",
    "STC_PERSON_ID",
    "STC_TERM",
    "STC_ACAD_LEVEL",
    "STC_START_DATE",
)
_ENROLLMENT_SQL_COLUMNS = ", ".join(ENROLLMENT_COLUMNS)

_BOUNDS_SQL = """bounds AS (
  SELECT TERM_START_DATE AS lo, TERM_END_DATE AS hi FROM terms WHERE TERMS_ID = $term
)"""


def filter_between(spark: SparkSession, source_dir: str, request: Request = Request()) -> DataFrame:
    """Non-credit enrollments starting inside the credit term's dates, bounds included."""
    terms = read(spark, source_dir, "terms")
    enrollments = read(spark, source_dir, "student_acad_cred")
    tb = term_bounds(terms, request.term)
    rows = enrollments.where(
        (F.col("STC_TERM") == F.lit(request.nc_term))
        & between_inclusive("STC_START_DATE", tb.start, tb.end)
    )
    return rows.select("STUDENT_ACAD_CRED_ID", "STC_START_DATE")


FILTER_BETWEEN_SQL = f"""
WITH {_BOUNDS_SQL}
SELECT c.STUDENT_ACAD_CRED_ID, c.STC_START_DATE
FROM student_acad_cred c LEFT JOIN bounds b ON TRUE
WHERE c.STC_TERM = $nc_term AND c.STC_START_DATE BETWEEN b.lo AND b.hi
"""


def filter_and_or(spark: SparkSession, source_dir: str, request: Request = Request()) -> DataFrame:
    """Enrollment rows in the term, or in the non-credit year starting inside the term."""
    terms = read(spark, source_dir, "terms")
    enrollments = read(spark, source_dir, "student_acad_cred")
    cond = term_or_window(terms, request.term, request.nc_term, require_listed=False)
    return enrollments.where(cond).select("STUDENT_ACAD_CRED_ID", "STC_TERM", "STC_START_DATE")


FILTER_AND_OR_SQL = f"""
WITH {_BOUNDS_SQL}
SELECT c.STUDENT_ACAD_CRED_ID, c.STC_TERM, c.STC_START_DATE
FROM student_acad_cred c LEFT JOIN bounds b ON TRUE
WHERE c.STC_TERM = $term OR (c.STC_TERM = $nc_term AND c.STC_START_DATE BETWEEN b.lo AND b.hi)
"""


def filter_opt_out(spark: SparkSession, source_dir: str) -> DataFrame:
    """People not opted out by either flag; unset flags never withhold."""
    person = read(spark, source_dir, "person")
    kept = person.where(
        not_opted_out("DIRECTORY_FLAG", BLOCKED_DIRECTORY)
        & not_opted_out("PRIVACY_FLAG", BLOCKED_PRIVACY)
    )
    return kept.select("ID")


FILTER_OPT_OUT_SQL = f"""
SELECT ID FROM person
WHERE (DIRECTORY_FLAG IS NULL OR {fold_sql('DIRECTORY_FLAG')} <> 'N')
  AND (PRIVACY_FLAG IS NULL OR {fold_sql('PRIVACY_FLAG')} NOT IN ('DU', 'L'))
"""


def interval_overlap(spark: SparkSession, source_dir: str, request: Request = Request()) -> DataFrame:
    """Whether each student-program period touches the term (open end = run's clock)."""
    terms = read(spark, source_dir, "terms")
    periods = read(spark, source_dir, "stpr_dates")
    tb = term_bounds(terms, request.term)
    overlaps = interval_overlaps("STPR_START_DATE", "STPR_END_DATE", tb.start, tb.end, request.clock())
    return periods.select("STUDENT_PROGRAMS_ID", "POS", overlaps.alias("overlaps"))


INTERVAL_OVERLAP_SQL = f"""
WITH {_BOUNDS_SQL}
SELECT d.STUDENT_PROGRAMS_ID, d.POS,
       coalesce(d.STPR_START_DATE <= b.hi AND coalesce(d.STPR_END_DATE, $as_of) >= b.lo, false)
         AS overlaps
FROM stpr_dates d LEFT JOIN bounds b ON TRUE
"""


def filter_compare(spark: SparkSession, source_dir: str, request: Request = Request()) -> DataFrame:
    """People whose computed age at the run's clock is at least 18."""
    person = read(spark, source_dir, "person")
    aged = person.select("ID", age_column(request.clock()).alias("age"))
    return aged.where(F.col("age") >= F.lit(ADULT_AGE))


FILTER_COMPARE_SQL = f"""
SELECT ID, age FROM (SELECT ID, {age_sql('BIRTH_DATE')} AS age FROM person) WHERE age >= 18
"""


def filter_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrollment rows naming both a person and a term."""
    enrollments = read(spark, source_dir, "student_acad_cred")
    return enrollments.where(enrollment_guard())


FILTER_NULL_SQL = f"""
SELECT {_ENROLLMENT_SQL_COLUMNS} FROM student_acad_cred
WHERE STC_PERSON_ID IS NOT NULL AND STC_TERM IS NOT NULL
"""


def filter_in(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrollment rows at the credit or non-credit level, ignoring case and trailing spaces."""
    enrollments = read(spark, source_dir, "student_acad_cred")
    return enrollments.where(level_filter())


FILTER_IN_SQL = f"""
SELECT {_ENROLLMENT_SQL_COLUMNS} FROM student_acad_cred
WHERE {fold_sql('STC_ACAD_LEVEL')} IN ('C', 'N')
"""


def filter_not_in(spark: SparkSession, source_dir: str) -> DataFrame:
    """Phone rows that may be listed: known type and number, neither fax nor business."""
    return listable_phones(read(spark, source_dir, "perphone"))


FILTER_NOT_IN_SQL = f"""
SELECT ID, POS, PERSONAL_PHONE_TYPE, PERSONAL_PHONE_NUMBER FROM perphone
WHERE PERSONAL_PHONE_NUMBER IS NOT NULL AND PERSONAL_PHONE_TYPE IS NOT NULL
  AND {fold_sql('PERSONAL_PHONE_TYPE')} NOT IN ('FAX', 'BUS')
"""


def parameterized_filter(
    spark: SparkSession, source_dir: str, request: Request = Request()
) -> DataFrame:
    """Enrollment rows in the caller's term or non-credit term, codes compared exactly."""
    enrollments = read(spark, source_dir, "student_acad_cred")
    return term_params.parameterized_filter(enrollments, request.term, request.nc_term)


PARAMETERIZED_FILTER_SQL = f"""
SELECT {_ENROLLMENT_SQL_COLUMNS} FROM student_acad_cred WHERE STC_TERM IN ($term, $nc_term)
"""
