"""Counts over terms and days, report changes and address exposure: hand-worked cases and recounts."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from rollbook.jobs import enrollment
from rollbook.plans import exposure, history, term_sets
from rollbook.sources.schemas import DATED_STATUSES
from rollbook.sources.terms import AmbiguousTerm, Request

from builders import AS_OF, World, ts

REQ = Request("W22/23", "N22/23", AS_OF)
CLOCK = datetime(2023, 6, 26, 12)


def dated(spark, rows):
    """A status history from (enrollment, position, status, date) rows."""
    return spark.createDataFrame(rows, DATED_STATUSES)


def headcount(spark, w: World, rows) -> dict:
    found = history.daily_headcount(
        w.frame(spark, "student_acad_cred"), dated(spark, rows), w.frame(spark, "terms")
    )
    return {(r["term"], r["day"]): (r["day_of_term"], r["active_people"]) for r in found.collect()}


def recount(terms, enrollments, statuses) -> dict:
    """Every day counted anew from the definition, one person at a time."""
    by_enrollment = defaultdict(list)
    for eid, pos, status, when in statuses:
        by_enrollment[eid].append((pos, status, when))
    bounds = {t: (lo, hi) for t, lo, hi in terms}
    out = {}
    for term, (lo, hi) in bounds.items():
        if term[0] not in "FWS" or hi is None:
            continue
        day = lo.date()
        while day <= hi.date():
            people = set()
            for eid, person, code, level, start in enrollments:
                if person is None or code is None or (level or "").rstrip(" ").upper() not in ("C", "N"):
                    continue
                non_credit = code == "N" + term[1:] and code in bounds
                if code != term and not (non_credit and start is not None and lo <= start <= hi):
                    continue
                known = [(p, s) for p, s, when in by_enrollment[eid] if when is None or when.date() <= day]
                if known and (min(known)[1] or "").rstrip(" ").upper() in ("N", "A"):
                    people.add(person)
            out[term, day] = ((day - lo.date()).days + 1, len(people))
            day += timedelta(1)
    return out


def test_status_holds_from_its_date_until_a_lower_position_appears(spark):
    w = World().enrollment("E1", "0000101", status=None)
    found = headcount(
        spark,
        w,
        [
            ("E1", 2, "N", ts(2023, 1, 11, 9)),
            ("E1", 1, "D", ts(2023, 1, 14)),
            # A higher position never counts once a lower one is there.
            ("E1", 3, "A", ts(2023, 1, 20)),
        ],
    )
    assert len(found) == 117
    active = [day for (_, day), (_, n) in found.items() if n]
    assert sorted(active) == [date(2023, 1, 11), date(2023, 1, 12), date(2023, 1, 13)]
    assert found["W22/23", date(2023, 1, 11)] == (3, 1)


def test_person_with_overlapping_and_touching_enrollments_counts_once(spark):
    w = World()
    for eid in ("E1", "E2", "E3"):
        w.enrollment(eid, "0000101", status=None)
    w.enrollment("E4", "0000102", "N22/23", "N", ts(2023, 2, 1), status=None)
    found = headcount(
        spark,
        w,
        [
            ("E1", 2, "A", None),
            ("E1", 1, "W", ts(2023, 1, 12)),
            ("E2", 2, "a ", ts(2023, 1, 10)),
            ("E2", 1, "D", ts(2023, 1, 16)),
            ("E3", 1, "N", ts(2023, 1, 16)),
            ("E4", 1, "A", ts(2023, 5, 5, 23)),
        ],
    )
    counts = [n for _, (_, n) in sorted(found.items())]
    assert counts == [1] * 116 + [2]


def test_daily_headcount_equals_a_recount_of_random_histories(spark):
    rng = random.Random(5)
    terms = [
        ("W22/23", ts(2023, 1, 9), ts(2023, 2, 3)),
        ("S22/23", ts(2023, 2, 1, 8), ts(2023, 2, 20)),
        ("F22/23", ts(2022, 12, 20), None),
        ("N22/23", ts(2022, 7, 1), ts(2023, 6, 30)),
    ]

    def moment():
        return ts(2022, 12, 28) + timedelta(hours=rng.randrange(24 * 60))

    enrollments, statuses = [], []
    for i in range(400):
        person = rng.choice([None, "0000001", *(f"{n:07}" for n in range(30))])
        code = rng.choice(["W22/23", "S22/23", "N22/23", "N22/23", "F22/23", None, "X"])
        row = (f"E{i}", person, code, rng.choice(["C", "n ", "N", None, "X"]), rng.choice([None, moment()]))
        enrollments += [row] * rng.choice([1, 1, 2])
        for pos in range(1, rng.randrange(5)):
            entry = (f"E{i}", pos, rng.choice(["A", "N", "a ", "D", None]), rng.choice([None, moment(), moment()]))
            statuses += [entry] * rng.choice([1, 1, 3])
    w = World()
    w.rows["terms"] = [dict(zip(("TERMS_ID", "TERM_START_DATE", "TERM_END_DATE"), t)) for t in terms]
    columns = ("STUDENT_ACAD_CRED_ID", "STC_PERSON_ID", "STC_TERM", "STC_ACAD_LEVEL", "STC_START_DATE")
    w.rows["student_acad_cred"] = [dict(zip(columns, e)) for e in enrollments]
    expected = recount(terms, enrollments, statuses)
    assert max(n for _, n in expected.values()) > 2
    assert headcount(spark, w, statuses) == expected


def test_later_statuses_do_not_change_earlier_days(spark, data_root):
    source = f"{data_root}/odd"
    cut = date(2022, 10, 1)
    statuses = spark.read.parquet(f"{source}/stc_statuses.parquet").select(*DATED_STATUSES.fieldNames())
    known = statuses.where(F.col("STC_STATUS_DATE").isNull() | (F.col("STC_STATUS_DATE").cast("date") <= cut))
    tables = [spark.read.parquet(f"{source}/{n}.parquet") for n in ("student_acad_cred", "terms")]
    now = history.daily_headcount(tables[0], statuses, tables[1]).where(F.col("day") <= F.lit(cut))
    then = history.daily_headcount(tables[0], known, tables[1]).where(F.col("day") <= F.lit(cut))
    assert sorted(now.collect()) == sorted(then.collect())


def _terms(w: World, *codes) -> World:
    w.rows["terms"] = []
    for i, code in enumerate(codes):
        w.add("terms", TERMS_ID=code, TERM_START_DATE=ts(2020 + i, 1, 1), TERM_END_DATE=ts(2020 + i, 5, 1))
    return w


def test_retention_counts_people_who_pause_and_return(spark):
    w = _terms(World(), "W20", "F20", "S21")
    for person, codes in {"A": ["W20", "F20", "S21"], "B": ["W20", "S21"], "C": ["F20"], "D": ["W20"]}.items():
        for code in codes:
            w.enrollment(f"{person}{code}", person, code)
    found = term_sets.cohort_retention(
        *[w.frame(spark, n) for n in ("student_acad_cred", "stc_statuses", "terms")]
    )
    assert sorted(map(tuple, found.collect())) == [
        ("F20", "F20", 0, 1, 1.0),
        ("F20", "S21", 1, 0, 0.0),
        ("W20", "F20", 1, 1, 1 / 3),
        ("W20", "S21", 2, 2, 2 / 3),
        ("W20", "W20", 0, 3, 1.0),
    ]


def test_term_sets_hold_more_terms_than_one_word_has_bits(spark):
    codes = [f"F{i:03}" for i in range(150)]
    w = _terms(World(), *codes)
    for code in (codes[0], codes[63], codes[64], codes[149]):
        w.enrollment(code, "0000101", code)
    sets = term_sets.term_sets(
        *[w.frame(spark, n) for n in ("student_acad_cred", "stc_statuses", "terms")]
    )
    assert sets.people.select(sets.members()).collect()[0][0] == [0, 63, 64, 149]


def test_program_is_picked_anew_for_each_term(spark):
    w = World().person("0000101").person("0000102", DIRECTORY_FLAG="N")
    w.add("terms", TERMS_ID="F20/21", TERM_START_DATE=ts(2020, 8, 24), TERM_END_DATE=ts(2020, 12, 11))
    w.enrollment("OLD", "0000101", "F20/21").enrollment("GONE", "0000999", "F20/21")
    w.catalog("ART", "Art").catalog("BIO", None)
    w.program("0000101*ART", ts(2020, 8, 1), ts(2021, 5, 1)).program("0000101*BIO", ts(2022, 8, 1))
    found = term_sets.program_enrollment(w.sources(spark), REQ).collect()
    assert sorted(map(tuple, found), key=str) == [
        ("F20/21", "ART", "Art", 1, 1),
        ("F20/21", None, None, 1, 0),
        ("W22/23", "BIO", None, 1, 1),
        ("W22/23", None, None, 1, 0),
    ]


def test_changes_name_their_reasons(spark):
    w = World()
    birth = {"0000103": ts(2005, 3, 1), "0000104": ts(2005, 1, 9), "0000106": ts(2005, 3, 1)}
    for i in range(1, 8):
        pid = f"000010{i}"
        w.person(pid, enrolled=False, BIRTH_DATE=birth.get(pid, ts(2000, 1, 1)))
        w.enrollment(f"E{i}", pid, status=None)
    w.rows["person"][-1]["PRIVACY_FLAG"] = "L"
    statuses = dated(
        spark,
        [
            ("E1", 1, "A", ts(2023, 1, 9, 12, 0, 1)),
            ("E2", 2, "A", ts(2023, 1, 9, 12)),
            ("E2", 1, "D", ts(2023, 6, 26, 12)),
            ("E3", 1, "A", None),
            ("E4", 1, "N", ts(2022, 12, 1)),
            ("E5", 1, "A", ts(2023, 6, 26, 12, 1)),
            ("E6", 1, "A", ts(2023, 2, 1)),
            ("E7", 1, "A", ts(2023, 2, 1)),
        ],
    )
    rows = history.directory_report_changes(w.sources(spark), statuses, "2023-01-09 12:00:00", REQ)
    found = {r["ID"]: (r["change"], r["enrollment_changed"], r["came_of_age"]) for r in rows.collect()}
    assert found == {
        "0000101": ("entered", True, False),
        "0000102": ("left", True, False),
        "0000103": ("entered", False, True),
        "0000106": ("entered", True, True),
    }


def _lives(w: World, pid: str, *addresses: str) -> None:
    for a in addresses:
        w.add("person_addresses_view", ID=pid, ADDRESS_ID=a)


def test_exposure_counts_the_other_people_an_address_is_printed_for(spark):
    w = World()
    w.person("0000101", enrolled=False, DIRECTORY_FLAG="n ", PREFERRED_ADDRESS="A1")
    w.person("0000102", PREFERRED_ADDRESS="A1").person("0000103", PREFERRED_ADDRESS="A1")
    # Prefers the address, but the view doesn't hold it for them, so nothing is printed.
    w.person("0000104", PREFERRED_ADDRESS="A1")
    w.person("0000105", PREFERRED_ADDRESS="A2", enrolled=False)
    w.person("0000106", PREFERRED_ADDRESS="A3")
    w.person("0000107", PRIVACY_FLAG="DU", BIRTH_DATE=None)
    _lives(w, "0000101", "A1", "A1", "A2", "A3")
    _lives(w, "0000102", "A1", "A1")
    _lives(w, "0000103", "A1")
    _lives(w, "0000105", "A2")
    _lives(w, "0000106", "A3")
    _lives(w, "0000107", "A3", "A4")
    found = exposure.opt_out_exposure(w.sources(spark), REQ).collect()
    assert sorted(map(tuple, found)) == [
        ("0000101", "A1", True, 2),
        ("0000101", "A3", False, 1),
        ("0000107", "A3", False, 1),
    ]


def test_large_household_forms_no_pairs(spark):
    w = World()
    for i in range(300):
        pid = f"{i:07}"
        w.person(pid, PREFERRED_ADDRESS="DORM", DIRECTORY_FLAG="N" if i % 2 else None)
        _lives(w, pid, "DORM")
    found = exposure.opt_out_exposure(w.sources(spark), REQ)
    assert found.count() == 150
    assert {r["listed_people"] for r in found.collect()} == {150}


@pytest.mark.parametrize(
    "job", [enrollment.daily_headcount, enrollment.cohort_retention, enrollment.program_enrollment]
)
def test_repeated_term_code_fails(spark, data_root, tmp_path, job):
    source = f"{data_root}/sf0.001"
    for name in ("student_acad_cred", "stc_statuses", "person", "student_programs", "stpr_dates", "acad_programs"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{source}/{name}.parquet")
    terms = spark.read.parquet(f"{source}/terms.parquet")
    terms.union(terms.limit(1)).write.parquet(str(tmp_path / "terms.parquet"))
    with pytest.raises(AmbiguousTerm):
        job(spark, str(tmp_path))
