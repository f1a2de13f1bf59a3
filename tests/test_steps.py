"""Single jobs of the report on one small world, every expected row worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from rollbook.jobs import grouping, joins
from rollbook.sources.schemas import TABLES

from builders import World, ts


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    w = World()
    w.add("terms", TERMS_ID="F22/23", TERM_START_DATE=ts(2022, 8, 29), TERM_END_DATE=ts(2022, 12, 16))
    w.person("0000101", BIRTH_DATE=ts(2000, 6, 27, 9))
    w.person("0000102", DIRECTORY_FLAG="n ", PRIVACY_FLAG="L")
    w.person("0000103", BIRTH_DATE=ts(2005, 6, 27))
    w.person("0000104", enrolled=False, BIRTH_DATE=None)
    w.enrollment("FALL", "0000104", "F22/23").enrollment("LATE", "0000101", "N22/23", "N", ts(2022, 9, 1))
    w.enrollment("DROPPED", "0000103", "F22/23", status="D")
    w.phone("0000101", 1, "CELL", "555-0001").phone("0000101", 2, "HOME", "555-0002")
    w.phone("0000102", 1, "FAX", "555-0003")
    w.catalog("ART", "Art").catalog("BIO", "Biology", end=ts(2021, 1, 1)).catalog("CHE", None)
    # Overlaps the term; ends before it; starts after it, nearer than the one that ended.
    w.program("0000101*ART", ts(2022, 9, 1))
    w.program("0000101*BIO", ts(2020, 1, 9), ts(2020, 5, 1))
    w.program("0000102*BIO", ts(2020, 12, 31), ts(2021, 5, 1)).program("0000102*CHE", ts(2023, 6, 1))
    # Started when the program was no longer offered, and a past entry of the date history.
    w.program("0000103*BIO", ts(2021, 1, 2)).program("0000104*ART", ts(2022, 9, 1), pos=2)
    path = tmp_path_factory.mktemp("extracts")
    for name in TABLES:
        w.frame(spark, name).coalesce(1).write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def rows(df, *columns) -> list[tuple]:
    return sorted(map(tuple, df.select(*columns).collect()), key=str)


def test_programs_ranked_by_proximity(spark, folder):
    found = rows(grouping.rank_by_proximity(spark, folder), "person_id", "program_code", "distance", "prank")
    assert found == [
        ("0000101", "ART", 0, 1),
        ("0000101", "BIO", 1096, 2),
        ("0000102", "BIO", 739, 2),
        ("0000102", "CHE", 143, 1),
    ]


def test_best_program_of_each_student(spark, folder):
    found = rows(grouping.top1_per_group(spark, folder), "person_id", "program_code", "distance")
    assert found == [("0000101", "ART", 0), ("0000102", "CHE", 143)]


def test_phone_summary_keeps_people_without_one(spark, folder):
    found = rows(joins.join_left_aggregate(spark, folder), "ID", "phone")
    assert found == [("0000101", "555-0002"), ("0000102", None), ("0000103", None), ("0000104", None)]
