"""Statistics and files about students in which nobody can be picked out.

Both count people before anything else, so that what is grouped, pooled and released afterwards is as
small as the number of different values, whatever the number of students.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.text import blank_to_null, fold
from rollbook.operators.ranking import order_with_copies
from rollbook.plans.cohort import active_cohort
from rollbook.plans.contact import preferred_address_rows
from rollbook.plans.people import age_column
from rollbook.plans.programs import program_for_term, valid_programs
from rollbook.sources.load import Sources
from rollbook.sources.terms import Request, term_bounds

# A group of fewer people than this could give one of them away.
LEAST_PEOPLE = 10
AGE_BAND = 5


def grade_distribution(graded: DataFrame, least_people: int = LEAST_PEOPLE) -> DataFrame:
    """Grades by term and course: ``term``, ``course``, ``grade``, ``enrollments``, ``share``.

    ``graded`` has the columns of ``GRADED_ENROLLMENTS``. Enrollments without a person, term, course
    or grade don't count, and a repeated row counts once. Courses and grades are compared without
    case and trailing spaces.

    A course is published if at least ``least_people`` people have a grade in it and not all have
    the same, which would tell everybody's. A term's other courses are pooled under a NULL course,
    and the pool is published on the same conditions. ``share`` is of all enrollments of that course
    or pool.
    """
    known = [F.trim(c) != "" for c in graded.columns if c != "STUDENT_ACAD_CRED_ID"]
    held = (
        graded.where(reduce(lambda a, b: a & b, known))
        .select(
            "STUDENT_ACAD_CRED_ID",
            F.col("STC_PERSON_ID").alias("person_id"),
            F.col("STC_TERM").alias("term"),
            fold("STC_COURSE_NAME").alias("course"),
            fold("STC_VERIFIED_GRADE").alias("grade"),
        )
        .distinct()
        .groupBy("term", "course", "grade", "person_id")
        .agg(F.count(F.lit(1)).alias("enrollments"))
    )

    def publishable(rows: DataFrame) -> DataFrame:
        groups = rows.groupBy("term", "course").agg(
            F.count_distinct("person_id").alias("people"),
            F.sum("enrollments").alias("total"),
            (F.min("grade") != F.max("grade")).alias("mixed"),
        )
        return groups.where(F.col("mixed") & (F.col("people") >= least_people))

    alone = publishable(held).select("term", "course", F.lit(True).alias("alone"))
    pooled = held.join(alone, ["term", "course"], "left").withColumn(
        "course", F.when(F.col("alone"), F.col("course"))
    )
    totals = publishable(pooled).select(
        F.col("term").alias("total_term"), F.col("course").alias("total_course"), "total"
    )
    same = (F.col("term") == F.col("total_term")) & F.col("course").eqNullSafe(F.col("total_course"))
    return (
        pooled.groupBy("term", "course", "grade")
        .agg(F.sum("enrollments").alias("enrollments"))
        .join(totals, same)
        .select(
            "term", "course", "grade", "enrollments", (F.col("enrollments") / F.col("total")).alias("share")
        )
    )


def deidentified_students(
    sources: Sources, request: Request = Request(), least_people: int = LEAST_PEOPLE
) -> DataFrame:
    """The term's students without names, each row shared by at least ``least_people`` of them.

    Columns: ``program_code`` as the report picks it, ``state`` of the preferred address, ``age_from``
    (the age rounded down to a multiple of 5) and ``detail``. Missing and blank values are NULL and
    count as equal. Students too few to share all three values are grouped without the state, those
    still too few without the age, then without the program; values not grouped by are NULL, and
    ``detail`` is the number of those that were. Whoever is left after that isn't released.

    Rows are sorted by what they show, so their order tells nothing more. The students are counted
    once; each step groups only the counts that the one before left over.
    """
    clock = request.clock()
    bounds = term_bounds(sources.terms, request.term)
    cohort = active_cohort(
        sources.student_acad_cred,
        sources.stc_statuses,
        sources.terms,
        request.term,
        request.nc_term,
        bounds=bounds,
    ).withColumnRenamed("person_id", "ID")
    valid = valid_programs(sources.student_programs, sources.stpr_dates, sources.acad_programs, clock)
    programs = program_for_term(valid, bounds.start, bounds.end, clock).select(
        F.col("person_id").alias("ID"), "program_code"
    )
    age = (F.floor(age_column(clock) / AGE_BAND) * AGE_BAND).cast("int")
    people = sources.person.join(cohort, "ID", "left_semi").select(
        "ID", "PREFERRED_ADDRESS", age.alias("age_from")
    )
    addresses = sources.person_addresses_view.select("ID", "ADDRESS_ID", "STATE")
    left = (
        preferred_address_rows(people.join(programs, "ID", "left"), addresses, copies="copies")
        .select(
            blank_to_null("program_code").alias("program_code"),
            blank_to_null(fold("STATE")).alias("state"),
            "age_from",
            F.lit(1).cast("long").alias("people"),
        )
    )
    values = {"program_code": "string", "state": "string", "age_from": "int"}
    released = []
    for keys in (list(values), ["program_code", "age_from"], ["program_code"], []):
        groups = left.groupBy(*keys).agg(F.sum("people").alias("people"))
        shown = [F.col(c) if c in keys else F.lit(None).cast(t).alias(c) for c, t in values.items()]
        released.append(
            groups.where(F.col("people") >= least_people).select(
                *shown, F.lit(len(keys)).alias("detail"), "people"
            )
        )
        left = groups.where(F.col("people") < least_people)
    order = [F.col(c).asc_nulls_first() for c in (*values, "detail")]
    return order_with_copies(reduce(DataFrame.unionByName, released), order, copies="people")
