"""Jobs for the grouping, ranking, keep-the-best and ordering operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.jobs.columns import read, read_many
from rollbook.jobs.sql import fold_sql
from rollbook.operators.ranking import distinct_keys as distinct_rows
from rollbook.operators.ranking import group_conditional_max as conditional_max
from rollbook.plans.contact import preferred_phone, rank_phones
from rollbook.plans.people import name_sort_keys, preferred_name
from rollbook.plans.programs import best_program, rank_by_proximity as rank_programs
from rollbook.plans.programs import valid_programs
from rollbook.sources.terms import Request, term_bounds


def _valid(spark: SparkSession, source_dir: str, request: Request) -> DataFrame:
    return valid_programs(
        *read_many(spark, source_dir, "student_programs", "stpr_dates", "acad_programs"),
        request.clock(),
    )


def distinct_keys(spark: SparkSession, source_dir: str, request: Request = Request()) -> DataFrame:
    """Distinct people with any enrollment row in the term (level and status unchecked)."""
    enrollments = read(spark, source_dir, "student_acad_cred")
    in_term = enrollments.where(
        (F.col("STC_TERM") == F.lit(request.term)) & F.col("STC_PERSON_ID").isNotNull()
    )
    return distinct_rows(in_term, [F.col("STC_PERSON_ID").alias("person_id")])


DISTINCT_KEYS_SQL = """
SELECT DISTINCT STC_PERSON_ID AS person_id FROM student_acad_cred
WHERE STC_TERM = $term AND STC_PERSON_ID IS NOT NULL
"""


def group_conditional_max(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current status per enrollment id: the largest position-1 status, NULL without one."""
    statuses = read(spark, source_dir, "stc_statuses")
    return conditional_max(
        statuses, ["STUDENT_ACAD_CRED_ID"], F.col("POS") == 1, {"current_status": "STC_STATUS"}
    )


GROUP_CONDITIONAL_MAX_SQL = """
SELECT STUDENT_ACAD_CRED_ID, max(CASE WHEN POS = 1 THEN STC_STATUS END) AS current_status
FROM stc_statuses GROUP BY STUDENT_ACAD_CRED_ID
"""


def group_pick_columns(spark: SparkSession, source_dir: str, request: Request = Request()) -> DataFrame:
    """Program code and title taken together from each student's first-ranked program."""
    tb = term_bounds(read(spark, source_dir, "terms"), request.term)
    best = best_program(_valid(spark, source_dir, request), tb.start, tb.end, request.clock())
    return best.select(
        "person_id", F.col("program_code").alias("PROG"), F.col("title").alias("TITLE")
    )


def rank_by_priority(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listable phones numbered per person: unlisted types, home, cell, then position."""
    return rank_phones(read(spark, source_dir, "perphone")).select(
        "ID",
        "POS",
        "PERSONAL_PHONE_TYPE",
        "PERSONAL_PHONE_NUMBER",
        F.col("prank").cast("int").alias("prank"),
    )


def rank_by_proximity(spark: SparkSession, source_dir: str, request: Request = Request()) -> DataFrame:
    """Each student's valid programs numbered by closeness to the term."""
    tb = term_bounds(read(spark, source_dir, "terms"), request.term)
    ranked = rank_programs(_valid(spark, source_dir, request), tb.start, tb.end, request.clock())
    return ranked.select(
        "STUDENT_PROGRAMS_ID",
        "person_id",
        "program_code",
        F.col("distance").cast("int").alias("distance"),
        F.col("prank").cast("int").alias("prank"),
    )


def sort_multi_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every person ordered by folded last name and display first name, NULLs first."""
    people = preferred_name(read(spark, source_dir, "person"))
    ordered = people.orderBy(*name_sort_keys(), F.col("ID").asc())
    return ordered.select("ID", "LAST_NAME", F.col("display_first_name").alias("first_name"))


SORT_MULTI_KEY_SQL = f"""
SELECT ID, LAST_NAME, coalesce(PERSON_CHOSEN_FIRST_NAME, NICKNAME, FIRST_NAME) AS first_name
FROM person
ORDER BY {fold_sql('LAST_NAME')} NULLS FIRST,
         {fold_sql('coalesce(PERSON_CHOSEN_FIRST_NAME, NICKNAME, FIRST_NAME)')} NULLS FIRST, ID
"""


def top1_per_group(spark: SparkSession, source_dir: str, request: Request = Request()) -> DataFrame:
    """The single best-ranked program row per student, with all its details."""
    tb = term_bounds(read(spark, source_dir, "terms"), request.term)
    best = best_program(_valid(spark, source_dir, request), tb.start, tb.end, request.clock())
    return best.select(
        "person_id",
        "STUDENT_PROGRAMS_ID",
        "program_code",
        "title",
        "start_date",
        "end_date",
        F.col("distance").cast("int").alias("distance"),
    )


def derived_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Best-phone summary as a nested query: ranked rows inside, one row per person outside."""
    return preferred_phone(read(spark, source_dir, "perphone")).withColumnRenamed("phone", "PHONE1")
