"""Every person's set of credit terms, and the counts that follow from it.

Questions about several terms at once (who came back, which programs people were in, term by term)
need each person's terms together. The set is kept as bits, one for each credit term in order of
its start, so that it is built by a partial aggregate before the shuffle: a person with a tenth of
all enrollments costs one row a task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.dates import cast_to_date
from rollbook.plans.cohort import active_enrollments_by_term
from rollbook.plans.people import disclosure_filter
from rollbook.plans.programs import KEY, program_distance, valid_programs
from rollbook.sources.load import Sources
from rollbook.sources.terms import Request, credit_terms

_BITS = 64
# Missing a term of these kinds interrupts attendance: fall and winter, but not summer.
REQUIRED_TERM_PREFIXES = ("F", "W")


@dataclass(frozen=True)
class TermSets:
    """People's term sets: ``people`` (person_id and the bit columns) and the numbered ``terms``."""

    people: DataFrame
    terms: DataFrame
    n_terms: int

    @property
    def bits(self) -> list[str]:
        """The columns that hold the bits, 64 terms in each."""
        return _bit_columns(self.n_terms)

    def members(self) -> Column:
        """The numbers of the terms in a set, ascending."""
        words = F.array(*self.bits)
        numbers = F.sequence(F.lit(0), F.lit(max(self.n_terms - 1, 0)))
        return F.filter(
            numbers,
            lambda n: F.getbit(F.get(words, F.floor(n / _BITS).cast("int")), n % _BITS) == 1,
        )


def _bit_columns(n_terms: int) -> list[str]:
    return [f"terms_{i}" for i in range(max(1, -(-n_terms // _BITS)))]


def _own_bits(n_terms: int) -> list[Column]:
    """The bit columns of a set that holds only the term of column ``number``."""
    word = F.floor(F.col("number") / _BITS)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("number") % _BITS)
    return [
        F.when(word == i, bit).otherwise(F.lit(0).cast("long")).alias(name)
        for i, name in enumerate(_bit_columns(n_terms))
    ]


def numbered_terms(terms: DataFrame) -> DataFrame:
    """The credit terms, numbered from 0 by start date, then code.

    The catalog has a few rows a year, so one task may number them.
    """
    order = Window.orderBy("term_start", "term")
    return credit_terms(terms).withColumn("number", F.row_number().over(order) - 1)


def term_sets(enrollments: DataFrame, statuses: DataFrame, terms: DataFrame) -> TermSets:
    """The credit terms in which each person is in the active cohort."""
    numbered = numbered_terms(terms)
    n_terms = credit_terms(terms).count()
    masks = numbered.select("term", *_own_bits(n_terms))
    rows = active_enrollments_by_term(enrollments, statuses, terms).join(masks, "term")
    people = rows.groupBy(F.col("STC_PERSON_ID").alias("person_id")).agg(
        *[F.bit_or(name).alias(name) for name in _bit_columns(n_terms)]
    )
    return TermSets(people, numbered, n_terms)


def cohort_retention(enrollments: DataFrame, statuses: DataFrame, terms: DataFrame) -> DataFrame:
    """Of those who first enrolled in a term, how many are enrolled in it and each later one.

    One row for each entry term that has people and each credit term from it on: ``terms_later``
    (0 for the entry term itself), ``people`` and their ``share`` of the entry term's people. Who
    paused and came back counts again. Raises if a term code is listed twice.

    People with equal term sets are counted together before any pair of terms is formed.
    """
    sets = term_sets(enrollments, statuses, terms)
    alike = sets.people.groupBy(*sets.bits).agg(F.count(F.lit(1)).alias("people"))
    members = alike.select("people", sets.members().alias("members"))
    pairs = members.select(
        F.get("members", F.lit(0)).alias("entry"), F.explode("members").alias("number"), "people"
    )
    counts = pairs.groupBy("entry", "number").agg(F.sum("people").alias("people"))
    entered = counts.where(F.col("entry") == F.col("number")).select(
        "entry", F.col("people").alias("entrants")
    )
    later = F.sequence(F.col("entry"), F.lit(max(sets.n_terms - 1, 0)))
    grid = entered.withColumn("number", F.explode(later))
    names = sets.terms.select("number", "term")
    entry_names = names.select(F.col("number").alias("entry"), F.col("term").alias("entry_term"))
    people = F.coalesce("people", F.lit(0)).cast("bigint")
    return (
        grid.join(counts, ["entry", "number"], "left")
        .join(names, "number")
        .join(entry_names, "entry")
        .select(
            "entry_term",
            "term",
            (F.col("number") - F.col("entry")).alias("terms_later"),
            people.alias("people"),
            (people / F.col("entrants")).alias("share"),
        )
    )


def attendance_periods(sources: Sources, request: Request = Request()) -> DataFrame:
    """Dates of attendance of everyone who may be disclosed, one row for each person and period.

    A period goes on until a fall or winter term is missed; a summer off doesn't end it. Each has its
    number ``period`` from 1, its ``first_term`` and ``last_term``, the days these start and end
    (NULL if the end isn't stored), and ``terms_attended``. Only ``request.as_of`` is read. Raises if
    a term code is listed twice.

    Two attended terms are of one period if equally many required terms were missed before them. That
    number is counted from the bits of the person's set, so people are shuffled once.
    """
    sets = term_sets(sources.student_acad_cred, sources.stc_statuses, sources.terms)
    own = sets.terms.withColumns(dict(zip(sets.bits, _own_bits(sets.n_terms))))
    # The catalog has a few rows a year, so one task may run through it.
    earlier = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    required = F.left("term", F.lit(1)).isin(*REQUIRED_TERM_PREFIXES)
    due = own.select(
        "number",
        *[
            F.coalesce(F.bit_or(F.when(required, F.col(b))).over(earlier), F.lit(0)).alias(f"due_{b}")
            for b in sets.bits
        ],
    )
    listed = disclosure_filter(sources.person, request.clock()).select(F.col("ID").alias("person_id"))
    attended = (
        sets.people.join(listed, "person_id", "left_semi")
        .withColumn("number", F.explode(sets.members()))
        .join(F.broadcast(due), "number")
    )
    missed = sum(
        (F.bit_count(F.col(f"due_{b}").bitwiseAND(F.bitwise_not(b))) for b in sets.bits), F.lit(0)
    )
    periods = attended.groupBy("person_id", missed.alias("missed")).agg(
        F.min("number").alias("first"),
        F.max("number").alias("last"),
        F.count(F.lit(1)).cast("int").alias("terms_attended"),
    )
    first = sets.terms.select(
        F.col("number").alias("first"), F.col("term").alias("first_term"), "term_start"
    )
    last = sets.terms.select(F.col("number").alias("last"), F.col("term").alias("last_term"), "term_end")
    in_order = Window.partitionBy("person_id").orderBy("first")
    return (
        periods.withColumn("period", F.row_number().over(in_order))
        .join(F.broadcast(first), "first")
        .join(F.broadcast(last), "last")
        .select(
            F.col("person_id").alias("ID"),
            "period",
            "first_term",
            "last_term",
            cast_to_date("term_start").alias("start_date"),
            cast_to_date("term_end").alias("end_date"),
            "terms_attended",
        )
    )


def _programs_held(valid: DataFrame) -> DataFrame:
    """Each person's valid programs as one array.

    A person has at most one row for each program key, so the array is as short as the catalog.
    """
    program = F.struct("start_date", "program_code", KEY, "title", "end_date")
    return valid.groupBy("person_id").agg(F.collect_set(program).alias("programs"))


def _nearest_program(term_start: Column, term_end: Column, as_of: Column) -> Column:
    """The program of the array ``programs`` that :func:`program_for_term` would give for a term."""

    def ranked(p: Column) -> Column:
        distance = program_distance(
            term_start, term_end, as_of, p["start_date"], p["end_date"]
        )
        return F.struct(
            distance.alias("distance"),
            p["start_date"].alias("start_date"),
            p["program_code"].alias("program_code"),
            p[KEY].alias(KEY),
            p["title"].alias("title"),
        )

    return F.array_min(F.transform("programs", ranked))


def program_enrollment(sources: Sources, request: Request = Request()) -> DataFrame:
    """Students per academic program in every credit term: numbers instead of names.

    Everyone in a term's active cohort counts once, under the program that the report would print
    for that term; people without one form a row with a NULL program. ``listed_people`` counts those
    whom the report may disclose. Only ``request.as_of`` is read. Raises if a term code is listed
    twice.

    People, their programs and their flags meet once, by person id. The nearest program of each term
    is picked from the person's own short array, so no ranking per term and person is shuffled.
    """
    clock = request.clock()
    sets = term_sets(sources.student_acad_cred, sources.stc_statuses, sources.terms)
    held = _programs_held(
        valid_programs(sources.student_programs, sources.stpr_dates, sources.acad_programs, clock)
    )
    listed = disclosure_filter(sources.person, clock).select(
        F.col("ID").alias("person_id"), F.lit(True).alias("listed")
    ).distinct()
    people = sets.people.join(held, "person_id", "left").join(listed, "person_id", "left")
    by_term = people.select(
        "programs", "listed", F.explode(sets.members()).alias("number")
    ).join(sets.terms, "number")
    best = _nearest_program(F.col("term_start"), F.col("term_end"), clock)
    return (
        by_term.select("term", best.alias("program"), "listed")
        .groupBy(
            "term",
            F.col("program.program_code").alias("program_code"),
            F.col("program.title").alias("program_title"),
        )
        .agg(
            F.count(F.lit(1)).alias("active_people"),
            F.count("listed").alias("listed_people"),
        )
    )
