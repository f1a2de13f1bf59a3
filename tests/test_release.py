"""Attendance periods, released statistics and notices: hand-worked cases and plain recounts."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from rollbook.jobs import release
from rollbook.plans import notices, released, term_sets
from rollbook.sources.schemas import GRADED_ENROLLMENTS
from rollbook.sources.terms import AmbiguousTerm, Request

from builders import AS_OF, World, ts

REQ = Request("W22/23", "N22/23", AS_OF)


def _calendar(w: World, *codes: str) -> World:
    w.rows["terms"] = []
    for i, code in enumerate(codes):
        end = None if code == "F99" else ts(2000 + i, 5, 1, 9)
        w.add("terms", TERMS_ID=code, TERM_START_DATE=ts(2000 + i, 1, 1, 8), TERM_END_DATE=end)
    return w


def _periods_of(codes: list[str], attended: set[str]) -> list[tuple]:
    """The definition, walked along the calendar."""
    periods: list[list[str]] = []
    interrupted = True
    for code in codes:
        if code in attended:
            if interrupted:
                periods.append([])
            periods[-1].append(code)
            interrupted = False
        elif code[0] in "FW":
            interrupted = True
    return [(i + 1, p[0], p[-1], len(p)) for i, p in enumerate(periods)]


def test_summers_off_do_not_end_a_period(spark):
    w = _calendar(World(), "F00", "W01", "S01", "F01", "W02", "F99").person("0000101", enrolled=False)
    for code in ("F00", "W01", "F01", "F99"):
        w.enrollment(code, "0000101", code).enrollment(code, "0000101", code)
    w.person("0000102", enrolled=False, DIRECTORY_FLAG="N").enrollment("X", "0000102", "F00")
    w.enrollment("Y", "0000999", "F00")
    rows = term_sets.attendance_periods(w.sources(spark), REQ).collect()
    assert sorted(tuple(map(str, r)) for r in rows) == [
        ("0000101", "1", "F00", "F01", "2000-01-01", "2003-05-01", "3"),
        ("0000101", "2", "F99", "F99", "2005-01-01", "None", "1"),
    ]


def test_periods_equal_a_walk_along_a_calendar_longer_than_one_word(spark):
    rng = random.Random(3)
    codes = [f"{rng.choice('FWS')}{i:03}" for i in range(140)]
    w = _calendar(World(), *codes)
    expected = {}
    for n in range(25):
        pid = f"{n:07}"
        w.person(pid, enrolled=False)
        attended = {c for c in codes if rng.random() < n / 25}
        for code in attended:
            w.enrollment(f"{pid}{code}", pid, code)
        expected[pid] = _periods_of(codes, attended)
    found = defaultdict(list)
    for r in term_sets.attendance_periods(w.sources(spark), REQ).collect():
        found[r["ID"]].append((r["period"], r["first_term"], r["last_term"], r["terms_attended"]))
    assert {p: sorted(rows) for p, rows in found.items()} == {p: v for p, v in expected.items() if v}


def _distribution(rows) -> dict:
    """Published grades recounted from the definition, with sets of people."""
    kept = [r for r in set(rows) if all(v is not None and v.strip(" ") for v in r[1:])]
    held = [(t, c.rstrip(" ").upper(), g.rstrip(" ").upper(), p) for _, p, t, c, g in kept]

    def fit(entries):
        groups = defaultdict(list)
        for t, c, g, p in entries:
            groups[t, c].append((g, p))
        return {
            k: Counter(g for g, _ in v)
            for k, v in groups.items()
            if len({p for _, p in v}) >= 10 and len({g for g, _ in v}) > 1
        }

    alone = fit(held)
    pools = fit([(t, None, g, p) for t, c, g, p in held if (t, c) not in alone])
    return {
        (t, c, g): (n, n / sum(grades.values()))
        for (t, c), grades in (alone | pools).items()
        for g, n in grades.items()
    }


def _found_grades(df) -> dict:
    rows = df.collect()
    found = {(r["term"], r["course"], r["grade"]): (r["enrollments"], r["share"]) for r in rows}
    assert len(found) == len(rows)
    return found


def test_small_and_uniform_courses_are_pooled(spark):
    def course(term, name, grades, first=0):
        return [(f"{term}{name}{i}", f"P{first + i}", term, name, g) for i, g in enumerate(grades)]

    rows = [
        *course("W1", "ART-1", ["A"] * 6 + ["b "] * 4),
        *course("W1", "art-1 ", ["a"], first=9),
        *course("W1", "BIO-1", ["A"] * 12),
        *course("W1", "CHEM-1", ["F"]),
        # Ten enrollments, but only nine people.
        *course("W2", "ART-1", ["A", "B"] * 4 + ["A"]),
        ("again", "P0", "W2", "ART-1", "C"),
        ("blank", "P99", "W2", "ART-1", " "),
        ("nobody", None, "W2", "ART-1", "A"),
    ]
    found = _found_grades(
        released.grade_distribution(spark.createDataFrame(rows + rows[:3], GRADED_ENROLLMENTS))
    )
    assert found == {
        ("W1", "ART-1", "A"): (7, 7 / 11),
        ("W1", "ART-1", "B"): (4, 4 / 11),
        ("W1", None, "A"): (12, 12 / 13),
        ("W1", None, "F"): (1, 1 / 13),
    }
    assert found == _distribution(rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_grades_equal_a_recount(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    stored = spark.read.parquet(f"{source}/student_acad_cred.parquet")
    rows = map(tuple, stored.select(*GRADED_ENROLLMENTS.fieldNames()).collect())
    expected = _distribution(rows)
    assert expected
    assert _found_grades(release.grade_distribution(spark, source)) == expected


def _released(students) -> Counter:
    """Rows released for (program, state, age) triples, grouped ever more coarsely."""
    out, left = Counter(), list(students)
    for detail, kept in ((3, (0, 1, 2)), (2, (0, 2)), (1, (0,)), (0, ())):
        def shown(s):
            return tuple(v if i in kept else None for i, v in enumerate(s))

        sizes = Counter(map(shown, left))
        out.update((*shown(s), detail) for s in left if sizes[shown(s)] >= 10)
        left = [s for s in left if sizes[shown(s)] < 10]
    return out


def test_students_too_few_to_hide_lose_detail(spark):
    w = World().catalog("ART", "Art").catalog("BIO", "Biology")
    people = [("ART", "CA", 2000)] * 11 + [("ART", "or ", 2000)] * 6 + [("ART", None, 2000)] * 5
    people += [("BIO", "CA", 1990)] * 4 + [("BIO", " ", 1980)] * 6 + [(None, "CA", 2000)] * 3
    for i, (program, state, born) in enumerate(people):
        pid = f"{i:07}"
        w.person(pid, BIRTH_DATE=ts(born, 1, 1), PREFERRED_ADDRESS="A", DIRECTORY_FLAG="N")
        for _ in range(1 + i % 2):
            w.add("person_addresses_view", ID=pid, ADDRESS_ID="A", STATE=state)
        if program:
            w.program(f"{pid}*{program}", ts(2022, 8, 1))
    found = released.deidentified_students(w.sources(spark), REQ).collect()
    assert Counter(map(tuple, found)) == {
        ("ART", "CA", 20, 3): 11,
        ("ART", None, 20, 2): 11,
        ("BIO", None, None, 1): 10,
    }
    order = [tuple((v is not None, v) for v in r) for r in found]
    assert order == sorted(order)


def test_no_students_release_nothing(spark):
    assert released.deidentified_students(World().sources(spark), REQ).collect() == []


def test_households_get_one_letter_and_the_rest_a_reason(spark):
    w = World().add("countries", COUNTRIES_ID="FR", CTRY_DESC="France")
    w.person("0000102", FIRST_NAME=" Bo ", LAST_NAME="Li", PREFERRED_ADDRESS="A1", PRIVACY_FLAG="L")
    w.person("0000101", NICKNAME="", LAST_NAME=" ", PREFERRED_ADDRESS="A1", BIRTH_DATE=None)
    w.person("0000103", PREFERRED_ADDRESS=None).person("0000104", PREFERRED_ADDRESS="A9")
    w.person("0000105", PREFERRED_ADDRESS="A2").person("0000106", PREFERRED_ADDRESS="A3")
    w.person("0000107", PREFERRED_ADDRESS="A1", enrolled=False).enrollment("E", "0000999")
    lines = [("0000101", "A1", "1 Rue", "Lyon"), ("0000102", "A1", "2 Rue", "Lyon")]
    lines += [lines[0], ("0000105", "A2", " ", "Lyon"), ("0000106", "A3", "3 Rue", None)]
    for pid, address, line, city in lines:
        w.add(
            "person_addresses_view",
            ID=pid,
            ADDRESS_ID=address,
            ADDRESS_LINE1=line,
            CITY=city,
            COUNTRY="FR",
        )
    recipients = notices.notice_recipients(w.sources(spark), REQ)
    assert list(map(tuple, notices.household_letters(recipients).collect())) == [
        ("A1", 2, ["", "Bo Li"], "1 Rue", "", "Lyon", "", "", "France")
    ]
    reasons = {r["ID"]: r["reason"] for r in notices.unreached(recipients).collect()}
    assert reasons == {
        "0000103": "no preferred address",
        "0000104": "preferred address not on file",
        "0000105": "no address line",
        "0000106": "no city",
    }


@pytest.mark.parametrize(
    "job", [release.attendance_periods, release.deidentified_students, release.opt_out_notices]
)
def test_repeated_term_code_fails(spark, data_root, tmp_path, job):
    source = f"{data_root}/sf0.001"
    for name in (
        "student_acad_cred",
        "stc_statuses",
        "person",
        "person_addresses_view",
        "countries",
        "student_programs",
        "stpr_dates",
        "acad_programs",
    ):
        (tmp_path / f"{name}.parquet").symlink_to(f"{source}/{name}.parquet")
    terms = spark.read.parquet(f"{source}/terms.parquet")
    terms.union(terms.where("TERMS_ID = 'W22/23'")).write.parquet(str(tmp_path / "terms.parquet"))
    with pytest.raises(AmbiguousTerm):
        job(spark, str(tmp_path))
