"""Jobs computing one report column expression over a whole table.

Each job reads only the relations it needs (scans are pruned to the selected
columns) and returns a lazy DataFrame; the DuckDB query beside it states the
same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions import dates, text
from rollbook.jobs.sql import age_sql, fold_sql
from rollbook.operators.ranking import case_simple
from rollbook.plans.contact import PHONE_PRIORITY, decode_country, printed_country
from rollbook.sources.load import open_in_parallel, scan_relation, table_path
from rollbook.sources.terms import Request, term_bounds


def read(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return scan_relation(spark, table_path(source_dir, name), name)


def read_many(spark: SparkSession, source_dir: str, *names: str) -> tuple[DataFrame, ...]:
    """Several relations of the folder, opened in parallel, in the order named."""
    frames = open_in_parallel(spark, source_dir, names)
    return tuple(frames[n] for n in names)


# -- dates -------------------------------------------------------------------


def cast_to_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar birth date of every person."""
    person = read(spark, source_dir, "person")
    return person.select("ID", dates.cast_to_date("BIRTH_DATE").alias("birthdate"))


CAST_TO_DATE_SQL = "SELECT ID, CAST(BIRTH_DATE AS DATE) AS birthdate FROM person"


def date_to_yyyymmdd(spark: SparkSession, source_dir: str) -> DataFrame:
    """Birth date of every person as eight-digit ``yyyymmdd`` text."""
    person = read(spark, source_dir, "person")
    return person.select("ID", dates.date_to_yyyymmdd("BIRTH_DATE").alias("birth_yyyymmdd"))


DATE_TO_YYYYMMDD_SQL = "SELECT ID, strftime(BIRTH_DATE, '%Y%m%d') AS birth_yyyymmdd FROM person"


def integer_arithmetic(
    spark: SparkSession, source_dir: str, request: Request = Request()
) -> DataFrame:
    """Completed years of age by digit-date subtraction and truncating division."""
    person = read(spark, source_dir, "person")
    return person.select("ID", dates.age_in_years("BIRTH_DATE", request.clock()).alias("age"))


INTEGER_ARITHMETIC_SQL = f"SELECT ID, {age_sql('BIRTH_DATE')} AS age FROM person"


def as_of_clock(spark: SparkSession, source_dir: str, request: Request = Request()) -> DataFrame:
    """Catalog validity end, an open end read as the run's clock."""
    programs = read(spark, source_dir, "acad_programs")
    return programs.select(
        "ACAD_PROGRAMS_ID", dates.open_end("ACPG_END_DATE", request.clock()).alias("valid_until")
    )


AS_OF_CLOCK_SQL = (
    "SELECT ACAD_PROGRAMS_ID, coalesce(ACPG_END_DATE, $as_of) AS valid_until FROM acad_programs"
)


def _days_to_term(spark: SparkSession, source_dir: str, request: Request) -> DataFrame:
    terms = read(spark, source_dir, "terms")
    periods = read(spark, source_dir, "stpr_dates")
    tb = term_bounds(terms, request.term)
    return periods.select(
        "STUDENT_PROGRAMS_ID",
        "POS",
        dates.date_diff_days("STPR_START_DATE", tb.start).alias("days_to_term"),
    )


def date_diff_days(spark: SparkSession, source_dir: str, request: Request = Request()) -> DataFrame:
    """Signed midnights from each program period's start to the term's start."""
    return _days_to_term(spark, source_dir, request)


_TERM_START_SQL = "(SELECT TERM_START_DATE FROM terms WHERE TERMS_ID = $term)"

DATE_DIFF_DAYS_SQL = f"""
SELECT STUDENT_PROGRAMS_ID, POS,
       CAST(date_diff('day', CAST(STPR_START_DATE AS DATE), CAST({_TERM_START_SQL} AS DATE)) AS INTEGER)
         AS days_to_term
FROM stpr_dates
"""


def abs_value(spark: SparkSession, source_dir: str, request: Request = Request()) -> DataFrame:
    """Unsigned day distance between each program period's start and the term's start."""
    days = _days_to_term(spark, source_dir, request)
    return days.select("STUDENT_PROGRAMS_ID", "POS", F.abs("days_to_term").alias("distance_days"))


ABS_VALUE_SQL = f"""
SELECT STUDENT_PROGRAMS_ID, POS,
       CAST(abs(date_diff('day', CAST(STPR_START_DATE AS DATE), CAST({_TERM_START_SQL} AS DATE)))
            AS INTEGER) AS distance_days
FROM stpr_dates
"""


def coalesce_first(spark: SparkSession, source_dir: str, request: Request = Request()) -> DataFrame:
    """Effective end of each student-program period: stored end, else the run's clock."""
    periods = read(spark, source_dir, "stpr_dates")
    return periods.select(
        "STUDENT_PROGRAMS_ID",
        "POS",
        text.coalesce_first("STPR_END_DATE", request.clock()).alias("effective_end"),
    )


COALESCE_FIRST_SQL = (
    "SELECT STUDENT_PROGRAMS_ID, POS, coalesce(STPR_END_DATE, $as_of) AS effective_end "
    "FROM stpr_dates"
)

# -- text --------------------------------------------------------------------

_ADDRESS_TEXT = ("ADDRESS_LINE1", "ADDRESS_LINE2", "CITY", "STATE", "ZIP")


def null_to_blank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Address text with missing values printed as ``''``."""
    addresses = read(spark, source_dir, "person_addresses_view")
    return addresses.select(
        "ID", "ADDRESS_ID", *[text.null_to_blank(c).alias(c) for c in _ADDRESS_TEXT]
    )


NULL_TO_BLANK_SQL = "SELECT ID, ADDRESS_ID, " + ", ".join(
    f"coalesce({c}, '') AS {c}" for c in _ADDRESS_TEXT
) + " FROM person_addresses_view"


def case_searched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Printed country of every address row: blank for domestic or unknown codes."""
    addresses = read(spark, source_dir, "person_addresses_view")
    countries = read(spark, source_dir, "countries")
    decoded = decode_country(addresses, countries)
    return decoded.select("ID", "ADDRESS_ID", printed_country().alias("country"))


CASE_SEARCHED_SQL = f"""
SELECT a.ID, a.ADDRESS_ID,
       CASE WHEN {fold_sql('a.COUNTRY')} IN ('US', 'USA') THEN '' ELSE coalesce(c.CTRY_DESC, '') END
         AS country
FROM person_addresses_view a LEFT JOIN countries c ON a.COUNTRY = c.COUNTRIES_ID
"""


def case_simple_priority(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listing priority of each phone row's type: home 1, cell 2, else NULL."""
    phones = read(spark, source_dir, "perphone")
    return phones.select(
        "ID",
        "POS",
        "PERSONAL_PHONE_TYPE",
        case_simple("PERSONAL_PHONE_TYPE", PHONE_PRIORITY).cast("int").alias("priority"),
    )


CASE_SIMPLE_PRIORITY_SQL = f"""
SELECT ID, POS, PERSONAL_PHONE_TYPE,
       CAST(CASE {fold_sql('PERSONAL_PHONE_TYPE')} WHEN 'HOME' THEN 1 WHEN 'CELL' THEN 2 END AS INTEGER)
         AS priority
FROM perphone
"""


def string_left(spark: SparkSession, source_dir: str) -> DataFrame:
    """Person part of each packed student-program key: its first seven characters."""
    keys = read(spark, source_dir, "student_programs")
    return keys.select(
        "STUDENT_PROGRAMS_ID", text.key_person_part("STUDENT_PROGRAMS_ID").alias("person_part")
    )


STRING_LEFT_SQL = (
    "SELECT STUDENT_PROGRAMS_ID, left(STUDENT_PROGRAMS_ID, 7) AS person_part FROM student_programs"
)


def string_right(spark: SparkSession, source_dir: str) -> DataFrame:
    """Program part of each packed key, from the ninth character; ``''`` for short keys."""
    keys = read(spark, source_dir, "student_programs")
    return keys.select(
        "STUDENT_PROGRAMS_ID", text.key_program_part("STUDENT_PROGRAMS_ID").alias("program_part")
    )


STRING_RIGHT_SQL = (
    "SELECT STUDENT_PROGRAMS_ID, substr(rtrim(STUDENT_PROGRAMS_ID), 9) AS program_part "
    "FROM student_programs"
)


def string_length(spark: SparkSession, source_dir: str) -> DataFrame:
    """Length of each packed key ignoring trailing spaces."""
    keys = read(spark, source_dir, "student_programs")
    return keys.select(
        "STUDENT_PROGRAMS_ID", text.string_length("STUDENT_PROGRAMS_ID").alias("key_length")
    )


STRING_LENGTH_SQL = (
    "SELECT STUDENT_PROGRAMS_ID, CAST(length(rtrim(STUDENT_PROGRAMS_ID)) AS INTEGER) AS key_length "
    "FROM student_programs"
)
