"""Looking back: who was enrolled on a day, and who was in the report at an earlier clock.

An enrollment's status history is a numbered list, position 1 being today's status. Seen from an
earlier day, the status in force is the one with the lowest position among the entries dated up to
then. An undated entry has always been there. So a status holds from its own date until the first
entry with a lower position appears, which turns the history into intervals without replaying it
day by day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.dates import ADULT_AGE, age_in_years
from rollbook.functions.predicates import in_codes
from rollbook.plans.cohort import (
    ACTIVE_STATUSES,
    enrollment_guard,
    level_filter,
    qualifying_enrollments,
    with_credit_terms,
)
from rollbook.plans.people import display_first_name, releasable
from rollbook.sources.load import Sources
from rollbook.sources.terms import Request, as_of_clock, credit_terms

ENROLLMENT = "STUDENT_ACAD_CRED_ID"

# Stands for the date of entries that have none: before every other date.
ALWAYS = "0001-01-01"


def active_intervals(
    statuses: DataFrame, active: Sequence[str] = ACTIVE_STATUSES
) -> DataFrame:
    """Days on which each enrollment had an active status: id, ``first_day``, ``last_day``.

    ``last_day`` is NULL while the status still holds. The status of a day is the one in force at
    its end. Copies of a history row collapse before the shuffle.
    """
    dated = statuses.select(
        ENROLLMENT,
        "POS",
        F.coalesce(in_codes("STC_STATUS", active), F.lit(False)).alias("active"),
        F.coalesce(F.col("STC_STATUS_DATE").cast("date"), F.lit(ALWAYS).cast("date")).alias("first_day"),
    ).distinct()
    lower = Window.partitionBy(ENROLLMENT).orderBy("POS").rangeBetween(Window.unboundedPreceding, -1)
    held = dated.withColumn("last_day", F.date_sub(F.min("first_day").over(lower), 1))
    never = F.col("last_day") < F.col("first_day")
    return held.where(F.col("active") & ~F.coalesce(never, F.lit(False))).drop("POS", "active")


def _calendar(terms: DataFrame) -> DataFrame:
    """Credit terms that have an end, as calendar dates ``opens`` to ``closes``."""
    dates = credit_terms(terms).select(
        "term",
        F.col("term_start").cast("date").alias("opens"),
        F.col("term_end").cast("date").alias("closes"),
    )
    return dates.where(F.col("opens") <= F.col("closes"))


def daily_headcount(enrollments: DataFrame, statuses: DataFrame, terms: DataFrame) -> DataFrame:
    """People enrolled on each day of every credit term: term, day, day_of_term, active_people.

    ``statuses`` needs ``STC_STATUS_DATE``. Each day counts the people whose enrollment has an active
    status at the end of that day, once each; days without anyone show 0. Terms without an end date
    have no calendar and are left out. Raises if a term code is listed twice.

    No row per person and day is made. Of a person's intervals in a term, only the longest from each
    first day is kept, which a partial aggregate does before the shuffle: even a placeholder person
    with a tenth of all enrollments sends a row per day of the term. Each interval then adds what
    the earlier ones have not covered, +1 on its first new day and -1 after its last, and the sums of
    these steps along the calendar are the headcounts.
    """
    calendar = _calendar(terms)
    # Copies of an enrollment would all meet in one task of the join.
    rows = enrollments.where(enrollment_guard() & level_filter()).distinct()
    tagged = with_credit_terms(rows.join(active_intervals(statuses), ENROLLMENT), terms)
    clipped = tagged.join(calendar, "term").select(
        "term",
        F.col("STC_PERSON_ID").alias("person_id"),
        F.greatest("first_day", "opens").alias("first_day"),
        F.least("last_day", "closes").alias("last_day"),
    )
    longest = (
        clipped.where(F.col("first_day") <= F.col("last_day"))
        .groupBy("term", "person_id", "first_day")
        .agg(F.max("last_day").alias("last_day"))
    )
    earlier = (
        Window.partitionBy("term", "person_id")
        .orderBy("first_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    covered = F.max("last_day").over(earlier)
    new = longest.select(
        "term", F.greatest("first_day", F.date_add(covered, 1)).alias("first_day"), "last_day"
    ).where(F.col("first_day") <= F.col("last_day"))
    step = F.explode(
        F.array(
            F.struct(F.col("first_day").alias("day"), F.lit(1).alias("change")),
            F.struct(F.date_add("last_day", 1).alias("day"), F.lit(-1).alias("change")),
        )
    )
    steps = new.select("term", step.alias("step")).groupBy("term", "step.day").agg(
        F.sum("step.change").alias("change")
    )
    days = calendar.select(
        "term", "opens", F.explode(F.sequence("opens", "closes")).alias("day")
    )
    so_far = Window.partitionBy("term").orderBy("day")
    return days.join(steps, ["term", "day"], "left").select(
        "term",
        "day",
        (F.datediff("day", "opens") + 1).alias("day_of_term"),
        F.coalesce(F.sum("change").over(so_far), F.lit(0)).cast("bigint").alias("active_people"),
    )


def active_at(clock: Column, active: Sequence[str] = ACTIVE_STATUSES) -> Column:
    """Aggregate over an enrollment's history: whether its status at ``clock`` was active."""
    known = F.col("STC_STATUS_DATE").isNull() | (F.col("STC_STATUS_DATE") <= clock)
    state = F.coalesce(in_codes("STC_STATUS", active), F.lit(False))
    return F.coalesce(F.min_by(state, F.when(known, F.col("POS"))), F.lit(False))


def directory_report_changes(
    sources: Sources, statuses: DataFrame, earlier: str, request: Request = Request()
) -> DataFrame:
    """People listed by the report at only one of two clocks, ``earlier`` and ``request.as_of``.

    Both the ages and the enrollments' statuses are taken at each clock; all else is as stored.
    ``statuses`` needs ``STC_STATUS_DATE``. Returns ID, ``change`` ('entered' or 'left'), the two
    possible reasons ``enrollment_changed`` and ``came_of_age``, and the person's names.

    Both clocks are answered in the same pass over the history and the enrollments.
    """
    before, after = as_of_clock(earlier), request.clock()
    history = statuses.groupBy(ENROLLMENT).agg(
        active_at(before).alias("before"), active_at(after).alias("after")
    )
    rows = qualifying_enrollments(
        sources.student_acad_cred, sources.terms, request.term, request.nc_term
    )
    cohort = (
        rows.join(history.where(F.col("before") | F.col("after")), ENROLLMENT)
        .groupBy(F.col("STC_PERSON_ID").alias("ID"))
        .agg(F.bool_or("before").alias("before"), F.bool_or("after").alias("after"))
    )
    listed_before = F.col("before") & F.coalesce(releasable(before), F.lit(False))
    listed_after = F.col("after") & F.coalesce(releasable(after), F.lit(False))
    grew_up = (age_in_years("BIRTH_DATE", before) < ADULT_AGE) & (
        age_in_years("BIRTH_DATE", after) >= ADULT_AGE
    )
    people = sources.person.join(cohort, "ID").where(listed_before != listed_after)
    return people.select(
        "ID",
        F.when(listed_after, "entered").otherwise("left").alias("change"),
        (F.col("before") != F.col("after")).alias("enrollment_changed"),
        grew_up.alias("came_of_age"),
        F.col("LAST_NAME").alias("Last_Name"),
        display_first_name().alias("First_Name"),
    ).distinct()
