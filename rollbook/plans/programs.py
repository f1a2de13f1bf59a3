"""One academic program per student for a term.

A student-program key packs a 7-character person id, one separator character
and the program code. A program is valid when its current (position-1) dates
start while its catalog entry is offered. Among a student's valid programs,
those overlapping the term rank first (distance 0); the others are measured
in calendar days from their *start* to the term's start. Ties go to the
earliest start, then the program code. An open end means the run's clock.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.dates import date_diff_days
from rollbook.functions.predicates import interval_overlaps
from rollbook.functions.text import (
    ColumnOrName,
    key_person_part,
    key_program_part,
    string_length,
)
from rollbook.operators.joins import join_current_entry, join_valid_at
from rollbook.operators.ranking import rank_within, top1_per_group

KEY = "STUDENT_PROGRAMS_ID"


def split_program_key(rel: DataFrame, key: str = KEY) -> DataFrame:
    """Rows whose key has more than one character, with ``person_id`` and ``program_code``.

    The separator position is skipped unchecked; keys shorter than nine
    characters give an empty program code, which matches no catalog entry.
    """
    return rel.where(string_length(key) > 1).withColumns(
        {"person_id": key_person_part(key), "program_code": key_program_part(key)}
    )


def valid_programs(
    student_programs: DataFrame, stpr_dates: DataFrame, acad_programs: DataFrame, as_of: Column
) -> DataFrame:
    """Student programs whose current dates start inside the catalog entry's validity."""
    split = split_program_key(student_programs)
    current = join_current_entry(split, stpr_dates, KEY)
    matched = join_valid_at(
        current,
        acad_programs,
        F.col("program_code"),
        F.col("ACAD_PROGRAMS_ID"),
        F.col("STPR_START_DATE"),
        F.col("ACPG_START_DATE"),
        F.col("ACPG_END_DATE"),
        as_of,
    )
    return matched.select(
        KEY,
        "person_id",
        "program_code",
        F.col("ACPG_TITLE").alias("title"),
        F.col("STPR_START_DATE").alias("start_date"),
        F.col("STPR_END_DATE").alias("end_date"),
    )


def program_distance(
    term_start: ColumnOrName,
    term_end: ColumnOrName,
    as_of: Column,
    start: ColumnOrName = "start_date",
    end: ColumnOrName = "end_date",
) -> Column:
    """0 when the program overlaps the term, else days between its start and the term's start."""
    ts = F.col(term_start) if isinstance(term_start, str) else term_start
    te = F.col(term_end) if isinstance(term_end, str) else term_end
    overlaps = interval_overlaps(start, end, ts, te, as_of)
    return F.when(overlaps, F.lit(0)).otherwise(F.abs(date_diff_days(start, ts)))


def proximity_order() -> list[Column]:
    return [
        F.col("distance").asc_nulls_first(),
        F.col("start_date").asc(),
        F.col("program_code").asc(),
        F.col(KEY).asc(),
    ]


def rank_by_proximity(
    valid: DataFrame,
    term_start: ColumnOrName,
    term_end: ColumnOrName,
    as_of: Column,
    partition_by: Sequence[str] = ("person_id",),
) -> DataFrame:
    """Adds ``distance`` and ``prank``, numbering each student's programs by closeness."""
    with_distance = valid.withColumn("distance", program_distance(term_start, term_end, as_of))
    return rank_within(with_distance, list(partition_by), proximity_order())


def best_program(
    valid: DataFrame,
    term_start: ColumnOrName,
    term_end: ColumnOrName,
    as_of: Column,
    partition_by: Sequence[str] = ("person_id",),
) -> DataFrame:
    """The rank-1 program row of each student, all columns and ``distance`` kept."""
    with_distance = valid.withColumn("distance", program_distance(term_start, term_end, as_of))
    return top1_per_group(with_distance, list(partition_by), proximity_order())


def program_for_term(
    valid: DataFrame, term_start: ColumnOrName, term_end: ColumnOrName, as_of: Column
) -> DataFrame:
    """``(person_id, program_code, title)`` of each student's best program for the term."""
    return best_program(valid, term_start, term_end, as_of).select(
        "person_id", "program_code", "title"
    )
