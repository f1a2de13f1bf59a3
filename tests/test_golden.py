"""Hand-worked cases for the report's edge rules, one small world each."""

from __future__ import annotations

import datetime as dt

import pytest

from rollbook.plans.contact import preferred_phone
from rollbook.plans.report import REPORT_COLUMNS, REPORT_LABELS, directory_report
from rollbook.sources.sink import read_report, write_report
from rollbook.sources.terms import AmbiguousTerm, Request

from builders import AS_OF, World, ts

REQ = Request("W22/23", "N22/23", AS_OF)


def report_rows(spark, world: World, request: Request = REQ) -> list[dict]:
    return [r.asDict() for r in directory_report(world.sources(spark), request).collect()]


def last_names(rows: list[dict]) -> list[str]:
    return sorted(r["Last_Name"] for r in rows)


def test_base_person_gives_one_blank_row(spark):
    rows = report_rows(spark, World().person("0000101"))
    assert len(rows) == 1
    row = rows[0]
    assert row["Age"] == 23 and row["Birthdate"] == dt.date(2000, 1, 1)
    assert row["Suffix"] == ""
    assert all(row[c] == "" for c in REPORT_COLUMNS[5:])


def test_several_enrollments_give_one_row(spark):
    w = World().person("0000101")
    w.enrollment("E2", "0000101").enrollment("E3", "0000101")
    assert len(report_rows(spark, w)) == 1


def test_only_the_current_status_counts(spark):
    w = World().person("0000101", enrolled=False).person("0000102", enrolled=False)
    w.enrollment("E1", "0000101", status="D")
    w.add("stc_statuses", STUDENT_ACAD_CRED_ID="E1", POS=2, STC_STATUS="A")
    w.enrollment("E2", "0000102", status=None)
    assert report_rows(spark, w) == []


def test_non_credit_start_compares_full_timestamps(spark):
    w = World()
    w.person("0000101", enrolled=False).enrollment("E1", "0000101", "N22/23", "N", ts(2023, 5, 5))
    w.person("0000102", enrolled=False).enrollment("E2", "0000102", "N22/23", "N", ts(2023, 5, 5, 9))
    assert last_names(report_rows(spark, w)) == ["Last0000101"]
    credit_only = Request("W22/23", None, AS_OF)
    assert report_rows(spark, w, credit_only) == []


def test_levels_fold_case_and_trailing_spaces(spark):
    w = World()
    for pid, level in [("0000101", "N"), ("0000102", "X"), ("0000103", "c"), ("0000104", "C "), ("0000105", None)]:
        w.person(pid, enrolled=False).enrollment(f"E{pid}", pid, level=level)
    assert last_names(report_rows(spark, w)) == ["Last0000101", "Last0000103", "Last0000104"]


def test_unlisted_term_gives_an_empty_report(spark):
    w = World().person("0000101")
    assert report_rows(spark, w, Request("W99/00", "N99/00", AS_OF)) == []


def test_duplicate_term_is_an_error(spark):
    w = World().person("0000101")
    w.add("terms", TERMS_ID="W22/23", TERM_START_DATE=ts(2023, 1, 9), TERM_END_DATE=ts(2023, 5, 5))
    with pytest.raises(AmbiguousTerm):
        report_rows(spark, w)
    with pytest.raises(AmbiguousTerm):
        report_rows(spark, w, Request("W22/23", None, AS_OF))


@pytest.mark.parametrize(
    "flag, kept",
    [("N", False), ("n", False), ("N ", False), ("Y", True), ("", True), (None, True)],
)
def test_directory_flag(spark, flag, kept):
    rows = report_rows(spark, World().person("0000101", DIRECTORY_FLAG=flag))
    assert len(rows) == (1 if kept else 0)


@pytest.mark.parametrize(
    "flag, kept",
    [("DU", False), ("L", False), ("du", False), ("DU ", False), ("X", True), (None, True)],
)
def test_privacy_flag(spark, flag, kept):
    rows = report_rows(spark, World().person("0000101", PRIVACY_FLAG=flag))
    assert len(rows) == (1 if kept else 0)


def test_eighteenth_birthday_boundaries(spark):
    w = World()
    w.person("0000101", BIRTH_DATE=ts(2005, 6, 26, 23, 0))
    w.person("0000102", BIRTH_DATE=ts(2005, 6, 27))
    w.person("0000103", BIRTH_DATE=None)
    rows = report_rows(spark, w)
    assert [(r["Last_Name"], r["Age"]) for r in rows] == [("Last0000101", 18)]


def test_leap_day_birthday_uses_digit_arithmetic(spark):
    w = World().person("0000101", BIRTH_DATE=ts(2004, 2, 29))
    assert report_rows(spark, w, Request("W22/23", "N22/23", "2022-02-28 12:00:00")) == []
    rows = report_rows(spark, w, Request("W22/23", "N22/23", "2022-03-01 00:00:00"))
    assert [r["Age"] for r in rows] == [18]


def test_display_first_name(spark):
    w = World()
    w.person("0000101", PERSON_CHOSEN_FIRST_NAME="Sky", NICKNAME="Bo")
    w.person("0000102", NICKNAME="Bo")
    w.person("0000103", PERSON_CHOSEN_FIRST_NAME="", NICKNAME="Bo")
    got = {r["Last_Name"]: r["First_Name"] for r in report_rows(spark, w)}
    assert got == {"Last0000101": "Sky", "Last0000102": "Bo", "Last0000103": ""}


def test_phone_priority_then_position(spark):
    w = World().person("0000101")
    w.phone("0000101", 1, "CELL", "555-0001").phone("0000101", 2, "HOME", "555-0002")
    w.phone("0000101", 3, "HOME", "555-0003")
    assert report_rows(spark, w)[0]["Phone"] == "555-0002"


def test_unlisted_phone_types_rank_first_by_default(spark):
    w = World().person("0000101")
    w.phone("0000101", 1, "HOME", "555-0001").phone("0000101", 2, "OTH", "555-0002")
    assert report_rows(spark, w)[0]["Phone"] == "555-0002"
    phones = preferred_phone(w.frame(spark, "perphone"), unlisted_first=False).collect()
    assert [r["phone"] for r in phones] == ["555-0001"]


def test_unlistable_phones_leave_a_blank(spark):
    w = World().person("0000101")
    w.phone("0000101", 1, "FAX", "555-0001").phone("0000101", 2, "BUS", "555-0002")
    w.phone("0000101", 3, None, "555-0003").phone("0000101", 4, "HOME", None)
    w.phone("0000101", 5, "fax ", "555-0005")
    rows = report_rows(spark, w)
    assert [r["Phone"] for r in rows] == [""]


def _address(w: World, pid: str, aid: str, line1: str, country: str | None = "US") -> None:
    w.add(
        "person_addresses_view",
        ID=pid,
        ADDRESS_ID=aid,
        ADDRESS_LINE1=line1,
        CITY="Town",
        STATE="ST",
        ZIP="00000",
        COUNTRY=country,
    )


def test_address_needs_both_keys_and_copies_repeat(spark):
    w = World().person("0000101", PREFERRED_ADDRESS="A1").person("0000102", PREFERRED_ADDRESS="A2")
    _address(w, "0000999", "A1", "1 Other St")
    _address(w, "0000102", "A2", "2 Main St")
    _address(w, "0000102", "A2", "2 Main St")
    rows = report_rows(spark, w)
    by_person = sorted((r["Last_Name"], r["Address_Line_1"]) for r in rows)
    assert by_person == [("Last0000101", ""), ("Last0000102", "2 Main St"), ("Last0000102", "2 Main St")]


def test_country_printing(spark):
    w = World()
    w.add("countries", COUNTRIES_ID="US", CTRY_DESC="United States")
    w.add("countries", COUNTRIES_ID="USA", CTRY_DESC="United States")
    w.add("countries", COUNTRIES_ID="CA", CTRY_DESC="Canada")
    codes = {"0000101": "US", "0000102": "USA", "0000103": None, "0000104": "ZZ", "0000105": "CA", "0000106": "us"}
    for pid, code in codes.items():
        w.person(pid, PREFERRED_ADDRESS=f"A{pid}")
        _address(w, pid, f"A{pid}", "1 Main St", code)
    got = {r["Last_Name"]: r["Country"] for r in report_rows(spark, w)}
    assert got == {f"Last{p}": ("Canada" if c == "CA" else "") for p, c in codes.items()}


def _program_world(*periods, as_of_catalog=ts(2000, 1, 1)) -> World:
    w = World().person("0000101")
    for code, start, end in periods:
        w.catalog(code, f"Title {code}", start=as_of_catalog)
        w.program(f"0000101*{code}", start, end)
    return w


def _program(spark, w: World, request: Request = REQ) -> str:
    return report_rows(spark, w, request)[0]["Program_Code"]


def test_overlapping_programs_prefer_the_earliest_start(spark):
    w = _program_world(("A", ts(2020, 9, 1), None), ("B", ts(2022, 9, 1), None))
    assert _program(spark, w) == "A"


def test_open_end_means_the_clock(spark):
    w = _program_world(("A", ts(2020, 9, 1), None), ("B", ts(2022, 9, 1), None))
    assert _program(spark, w, Request("W22/23", "N22/23", "2022-12-01 00:00:00")) == "B"


def test_distance_is_measured_from_the_start(spark):
    w = _program_world(("A", ts(2022, 1, 1), ts(2022, 12, 15)), ("B", ts(2023, 6, 1), None))
    assert _program(spark, w) == "B"


def test_distance_counts_midnights(spark):
    w = _program_world(
        ("A", ts(2023, 1, 7, 23), ts(2023, 1, 7, 23, 30)),
        ("B", ts(2023, 1, 8), ts(2023, 1, 8, 1)),
    )
    assert _program(spark, w) == "B"


def test_programs_outside_the_catalog_leave_blanks(spark):
    w = World().person("0000101").person("0000102")
    w.catalog("A", "Title A", start=ts(2021, 1, 1))
    w.program("0000101*A", ts(2020, 9, 1))
    w.catalog("B", "Title B")
    w.program("0000102*B", ts(2023, 7, 1))
    rows = report_rows(spark, w)
    assert [(r["Program_Code"], r["Program_Title"]) for r in rows] == [("", ""), ("", "")]


def test_junk_program_keys_match_nothing(spark):
    w = World().person("0000001")
    w.catalog("", "Empty code")
    for key in ["*", "00001", "0000001*"]:
        w.program(key, ts(2022, 9, 1))
    rows = report_rows(spark, w)
    assert [r["Program_Code"] for r in rows] == [""]


def test_report_order_folds_titles_and_puts_missing_first(spark):
    w = World()
    for pid, title in [("0000101", "Biology"), ("0000102", "art"), ("0000103", ""), ("0000104", None)]:
        w.person(pid)
        if title is not None:
            w.catalog(f"P{pid}", title)
            w.program(f"{pid}*P{pid}", ts(2022, 9, 1))
    rows = report_rows(spark, w)
    assert [r["Program_Title"] for r in rows] == ["", "", "art", "Biology"]
    assert rows[0]["Last_Name"] == "Last0000104"


def test_report_round_trips_through_parquet(spark, tmp_path):
    w = World().person("0000101", LAST_NAME=None)
    report = directory_report(w.sources(spark), REQ)
    path = str(tmp_path / "report")
    write_report(report, path, REPORT_LABELS)
    assert spark.read.parquet(path).columns == list(REPORT_LABELS)
    back = read_report(spark, path, REPORT_COLUMNS).collect()
    assert back[0]["Last_Name"] is None and back[0]["Suffix"] == ""
    assert [tuple(r) for r in back] == [tuple(r) for r in report.collect()]
