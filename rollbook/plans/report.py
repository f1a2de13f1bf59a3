"""The term directory-information report.

For one term: every actively enrolled person who may be disclosed, with
display name, birth date, age, preferred mailing address, one phone number
and one academic program, sorted by program title, last name and first name.

Plan shape. The cohort is reduced to distinct person ids before it meets
``person`` (a semi-join, so several enrollments never repeat a person). The
phone and program summaries are each one row per person, computed with a
per-task top-1 before their shuffle, and join on the person id first. The
address joins last, by address and person id together; equal address rows stay
collapsed to a count until after the final range-partitioned sort. The small
catalogs (countries, programs, terms) are broadcast by size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.text import fold
from rollbook.operators.ranking import order_with_copies, repeat_rows
from rollbook.plans.cohort import active_cohort, cohort_pairs
from rollbook.plans.contact import mailing_address, preferred_phone
from rollbook.plans.people import (
    WITHHOLDING_RULES,
    disclosure_filter,
    name_sort_keys,
    preferred_name,
    withholding_flags,
    with_age,
)
from rollbook.plans.programs import best_program, program_for_term, valid_programs
from rollbook.sources.load import Sources
from rollbook.sources.terms import Request, TermBounds, credit_terms, term_bounds

# Column labels of the report as it is delivered, in order.
REPORT_LABELS: tuple[str, ...] = (
    "Last Name",
    "First Name",
    "Suffix",
    "Birthdate",
    "Age",
    "Address Line 1",
    "Address Line 2",
    "City",
    "State",
    "ZIP Code",
    "Country",
    "Phone",
    "Program Code",
    "Program Title",
)

# The same labels as DataFrame column names, '_' standing for each space.
REPORT_COLUMNS: tuple[str, ...] = tuple(label.replace(" ", "_") for label in REPORT_LABELS)

NAME_COLUMNS = REPORT_COLUMNS[:5]


# What the printed columns are made of.
_PRINTED = (
    "LAST_NAME",
    "display_first_name",
    "printed_suffix",
    "birthdate",
    "age",
    "mail_line1",
    "mail_line2",
    "mail_city",
    "mail_state",
    "mail_zip",
    "mail_country",
    "phone",
    "program_code",
    "title",
)


def _name_columns() -> list[Column]:
    return [
        F.col("LAST_NAME").alias("Last_Name"),
        F.col("display_first_name").alias("First_Name"),
        F.col("printed_suffix").alias("Suffix"),
        F.col("birthdate").alias("Birthdate"),
        F.col("age").alias("Age"),
    ]


def _report_columns() -> list[Column]:
    return _name_columns() + [
        F.col("mail_line1").alias("Address_Line_1"),
        F.col("mail_line2").alias("Address_Line_2"),
        F.col("mail_city").alias("City"),
        F.col("mail_state").alias("State"),
        F.col("mail_zip").alias("ZIP_Code"),
        F.col("mail_country").alias("Country"),
        F.coalesce("phone", F.lit("")).alias("Phone"),
        F.coalesce("program_code", F.lit("")).alias("Program_Code"),
        F.coalesce("title", F.lit("")).alias("Program_Title"),
    ]


def report_order() -> list[Column]:
    """Folded raw program title, last name, first name, NULLs first; person id breaks ties."""
    return [
        fold("title").asc_nulls_first(),
        fold("LAST_NAME").asc_nulls_first(),
        fold("display_first_name").asc_nulls_first(),
        F.col("ID").asc(),
    ]


def releasable_people(
    sources: Sources,
    request: Request,
    bounds: TermBounds | None = None,
    cohort: DataFrame | None = None,
) -> DataFrame:
    """``person`` rows of the term's active cohort that pass the disclosure rules.

    ``cohort`` (distinct ``person_id``) replaces the cohort otherwise derived
    from the enrollments.
    """
    if cohort is None:
        cohort = active_cohort(
            sources.student_acad_cred,
            sources.stc_statuses,
            sources.terms,
            request.term,
            request.nc_term,
            bounds=bounds,
        )
    enrolled = sources.person.join(cohort, F.col("ID") == F.col("person_id"), "left_semi")
    return disclosure_filter(enrolled, request.clock())


def releasable_adults(sources: Sources, request: Request = Request()) -> DataFrame:
    """The report's first five columns for its people, sorted by name; one row per person."""
    people = preferred_name(with_age(releasable_people(sources, request), request.clock()))
    return people.orderBy(*name_sort_keys(), F.col("ID").asc()).select(*_name_columns())


# Counts the equal address rows that a report row stands for until it is sorted.
_COPIES = "_address_copies"


def _with_phone(people: DataFrame, sources: Sources) -> DataFrame:
    """Attach the preferred phone by person id; nobody is dropped."""
    return people.join(preferred_phone(sources.perphone), "ID", "left")


def _with_address(people: DataFrame, sources: Sources) -> DataFrame:
    """Attach the printed address; equal address rows stay one row, counted in ``_COPIES``."""
    return mailing_address(
        people, sources.person_addresses_view, sources.countries, copies=_COPIES
    )


def directory_report(
    sources: Sources, request: Request = Request(), cohort: DataFrame | None = None
) -> DataFrame:
    """The 14-column directory report for one term, in report order.

    ``cohort`` may supply the term's active people (distinct ``person_id``)
    already computed, such as the table kept by :mod:`rollbook.streaming`;
    by default they are derived from the enrollments.
    """
    as_of = request.clock()
    tb = term_bounds(sources.terms, request.term)
    people = preferred_name(with_age(releasable_people(sources, request, tb, cohort), as_of))
    valid = valid_programs(
        sources.student_programs, sources.stpr_dates, sources.acad_programs, as_of
    )
    programs = program_for_term(valid, tb.start, tb.end, as_of).withColumnRenamed("person_id", "ID")
    # Joins on the person id share one shuffle; the address needs another and comes last.
    enriched = _with_address(_with_phone(people, sources).join(programs, "ID", "left"), sources)
    rows = enriched.select("ID", *_PRINTED, _COPIES)
    return order_with_copies(rows, report_order(), copies=_COPIES).select(*_report_columns())


def directory_report_credit_only(sources: Sources, request: Request = Request()) -> DataFrame:
    """The report with non-credit enrollments switched off."""
    return directory_report(sources, Request(request.term, None, request.as_of))


def directory_report_all_terms(sources: Sources, request: Request = Request()) -> DataFrame:
    """The report for every credit term at once, each row tagged with its ``Term``.

    Each credit term is paired with the non-credit year of the same academic
    year. One pass over the enrollments tags each active row with every term
    it counts toward; programs are ranked per ``(term, person)`` against that
    term's bounds. Only ``request.as_of`` is read. Row order is not defined.
    """
    clock = request.clock()
    pairs = cohort_pairs(sources.student_acad_cred, sources.stc_statuses, sources.terms)
    bounds = credit_terms(sources.terms).select("term", "term_start", "term_end")
    listed = disclosure_filter(sources.person, clock)
    tagged = listed.select("ID").join(pairs.withColumnRenamed("person_id", "ID"), "ID")
    valid = valid_programs(
        sources.student_programs, sources.stpr_dates, sources.acad_programs, clock
    )
    term_people = tagged.select("term", F.col("ID").alias("person_id")).join(bounds, "term")
    candidates = term_people.join(valid, "person_id", "inner")
    programs = (
        best_program(candidates, "term_start", "term_end", clock, ("term", "person_id"))
        .select("term", F.col("person_id").alias("ID"), "program_code", "title")
    )
    # Contact details are the same in every term: attach them once, then fan out by term.
    people = _with_phone(preferred_name(with_age(listed, clock)), sources)
    contacts = _with_address(people, sources).select("ID", *_PRINTED[:-2], _COPIES)
    rows = tagged.join(contacts, "ID").join(programs, ["term", "ID"], "left")
    return repeat_rows(rows, _COPIES).select(F.col("term").alias("Term"), *_report_columns())


def withheld_summary_by_term(sources: Sources, request: Request = Request()) -> DataFrame:
    """For every credit term, how many cohort people the report lists and holds back, by rule.

    Counts are of ``person`` records in the term's active cohort, as the report
    reads them. ``released + withheld = cohort_people``. A person failing
    several rules counts once under each. Terms without a cohort show zeros.

    The distinct ``(term, person)`` pairs meet ``person`` in one shuffle join on
    the person id. The count per term is a map-side partial aggregate, so the
    exchange before the final count carries one row per term per task.
    """
    clock = request.clock()
    pairs = cohort_pairs(sources.student_acad_cred, sources.stc_statuses, sources.terms)
    people = sources.person.join(pairs.withColumnRenamed("person_id", "ID"), "ID", "inner")
    flags = people.select("term", *withholding_flags(clock))
    withheld = F.lit(False)
    for rule in WITHHOLDING_RULES:
        withheld = withheld | F.col(rule)
    counts = flags.groupBy("term").agg(
        F.count(F.lit(1)).alias("cohort_people"),
        F.count_if(~withheld).alias("released"),
        F.count_if(withheld).alias("withheld"),
        *[F.count_if(F.col(rule)).alias(rule) for rule in WITHHOLDING_RULES],
    )
    measures = ("cohort_people", "released", "withheld", *WITHHOLDING_RULES)
    return (
        credit_terms(sources.terms)
        .select("term")
        .join(counts, "term", "left")
        .select("term", *[F.coalesce(m, F.lit(0)).cast("bigint").alias(m) for m in measures])
    )
