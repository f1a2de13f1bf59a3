"""Jobs exercising each of the report's joins over the whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.text import key_program_part
from rollbook.jobs.columns import read, read_many
from rollbook.operators import joins
from rollbook.plans.cohort import active_cohort
from rollbook.plans.contact import decode_country, preferred_address_rows, preferred_phone
from rollbook.sources.terms import Request


def join_inner(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrollment rows matched to the term they name, with that term's dates."""
    enrollments = read(spark, source_dir, "student_acad_cred")
    terms = read(spark, source_dir, "terms")
    matched = joins.join_inner(enrollments, terms, F.col("STC_TERM") == F.col("TERMS_ID"))
    return matched.select("STUDENT_ACAD_CRED_ID", "STC_TERM", "TERM_START_DATE", "TERM_END_DATE")


JOIN_INNER_SQL = """
SELECT c.STUDENT_ACAD_CRED_ID, c.STC_TERM, t.TERM_START_DATE, t.TERM_END_DATE
FROM student_acad_cred c JOIN terms t ON c.STC_TERM = t.TERMS_ID
"""


def join_current_entry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each enrollment with the position-1 entry of its status history."""
    enrollments = read(spark, source_dir, "student_acad_cred")
    statuses = read(spark, source_dir, "stc_statuses")
    current = joins.join_current_entry(enrollments, statuses, "STUDENT_ACAD_CRED_ID")
    return current.select("STUDENT_ACAD_CRED_ID", "STC_PERSON_ID", "STC_STATUS")


JOIN_CURRENT_ENTRY_SQL = """
SELECT c.STUDENT_ACAD_CRED_ID, c.STC_PERSON_ID, s.STC_STATUS
FROM student_acad_cred c
JOIN stc_statuses s ON c.STUDENT_ACAD_CRED_ID = s.STUDENT_ACAD_CRED_ID AND s.POS = 1
"""


def join_semi(spark: SparkSession, source_dir: str, request: Request = Request()) -> DataFrame:
    """Person records of the term's active cohort, each once."""
    person = read(spark, source_dir, "person")
    cohort = active_cohort(
        *read_many(spark, source_dir, "student_acad_cred", "stc_statuses", "terms"),
        request.term,
        request.nc_term,
    )
    enrolled = joins.join_semi(person, cohort, F.col("ID") == F.col("person_id"))
    return enrolled.select("ID", "LAST_NAME", "FIRST_NAME", "BIRTH_DATE")


def join_left_composite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every person with the address rows matching both address id and person id."""
    person = read(spark, source_dir, "person")
    addresses = read(spark, source_dir, "person_addresses_view")
    rows = preferred_address_rows(person, addresses)
    return rows.select("ID", "ADDRESS_ID", "ADDRESS_LINE1")


JOIN_LEFT_COMPOSITE_SQL = """
SELECT p.ID, a.ADDRESS_ID, a.ADDRESS_LINE1
FROM person p
LEFT JOIN person_addresses_view a ON p.PREFERRED_ADDRESS = a.ADDRESS_ID AND p.ID = a.ID
"""


def join_left_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every address row with its country code decoded, NULL when unknown."""
    addresses = read(spark, source_dir, "person_addresses_view")
    countries = read(spark, source_dir, "countries")
    return decode_country(addresses, countries).select("ID", "ADDRESS_ID", "COUNTRY", "CTRY_DESC")


JOIN_LEFT_LOOKUP_SQL = """
SELECT a.ID, a.ADDRESS_ID, a.COUNTRY, c.CTRY_DESC
FROM person_addresses_view a LEFT JOIN countries c ON a.COUNTRY = c.COUNTRIES_ID
"""


def join_left_aggregate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every person with their preferred phone, NULL when they have no listable one."""
    person = read(spark, source_dir, "person").select("ID")
    phones = preferred_phone(read(spark, source_dir, "perphone"))
    return joins.join_left(person, phones, "ID").select("ID", "phone")


def join_valid_at(spark: SparkSession, source_dir: str, request: Request = Request()) -> DataFrame:
    """Every dated program period matched to the catalog entry valid on its start date."""
    periods = read(spark, source_dir, "stpr_dates")
    catalog = read(spark, source_dir, "acad_programs")
    matched = joins.join_valid_at(
        periods,
        catalog,
        key_program_part("STUDENT_PROGRAMS_ID"),
        F.col("ACAD_PROGRAMS_ID"),
        F.col("STPR_START_DATE"),
        F.col("ACPG_START_DATE"),
        F.col("ACPG_END_DATE"),
        request.clock(),
    )
    return matched.select("STUDENT_PROGRAMS_ID", "POS", "ACAD_PROGRAMS_ID", "ACPG_TITLE")


JOIN_VALID_AT_SQL = """
SELECT d.STUDENT_PROGRAMS_ID, d.POS, a.ACAD_PROGRAMS_ID, a.ACPG_TITLE
FROM stpr_dates d
JOIN acad_programs a
  ON a.ACAD_PROGRAMS_ID = substr(rtrim(d.STUDENT_PROGRAMS_ID), 9)
 AND d.STPR_START_DATE BETWEEN a.ACPG_START_DATE AND coalesce(a.ACPG_END_DATE, $as_of)
"""
