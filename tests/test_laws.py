"""Relations that must hold between queries, and row order, on whole tables."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from rollbook.jobs import filters, grouping
from rollbook.jobs.columns import read
from rollbook.jobs.joins import join_semi
from rollbook.plans import report as report_plans
from rollbook.sources.load import Sources, load_sources
from rollbook.sources.schemas import TABLES
from rollbook.sources.terms import Request

from oracle import rows_of


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def source_dir(request, data_root):
    return f"{data_root}/{request.param}"


def bag(df) -> Counter:
    return Counter(rows_of(df))


def test_no_non_credit_code_keeps_only_the_term(spark, source_dir):
    rows = filters.filter_and_or(spark, source_dir, Request(nc_term=None))
    assert {r["STC_TERM"] for r in rows.collect()} <= {"W22/23"}
    in_term = read(spark, source_dir, "student_acad_cred").where(F.col("STC_TERM") == "W22/23")
    assert rows.count() == in_term.count()


def test_report_does_not_depend_on_partitioning(spark, source_dir):
    src = load_sources(spark, source_dir)
    one = Sources(**{n: getattr(src, n).coalesce(1) for n in TABLES})
    many = Sources(**{n: getattr(src, n).repartition(13) for n in TABLES})
    a = bag(report_plans.directory_report(one))
    b = bag(report_plans.directory_report(many))
    assert a == b == bag(report_plans.directory_report(src))


def _fold(s: str | None):
    return None if s is None else s.rstrip(" ").upper()


def _null_first(s: str | None):
    return (0, "") if s is None else (1, s)


def test_people_sorted_by_folded_names_then_id(spark, source_dir):
    rows = grouping.sort_multi_key(spark, source_dir).collect()
    keys = [
        (_null_first(_fold(r["LAST_NAME"])), _null_first(_fold(r["first_name"])), r["ID"])
        for r in rows
    ]
    assert keys == sorted(keys)
