"""Physical-plan properties: no Python, no cartesian products, pushed filters, top-1 limits."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from rollbook.jobs import quality

SLOW_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/sf0.01"


@pytest.mark.parametrize(
    "job",
    [
        quality.validate_sources,
        quality.orphan_references,
    ],
)
def test_plans_stay_in_the_jvm_without_cartesian_joins(spark, sf, job):
    text = plan_text(job(spark, sf))
    for op in SLOW_OPERATORS:
        assert op not in text, op


def test_single_term_report_plan(spark, sf):
    from rollbook.plans.report import directory_report
    from rollbook.sources.load import load_sources

    text = plan_text(directory_report(load_sources(spark, sf)))
    for op in SLOW_OPERATORS:
        assert op not in text, op
    assert text.count("WindowGroupLimit") >= 2
    # The term and its date window reach the enrollment scan as literals.
    pushed = [line for line in text.splitlines() if "EqualTo(STC_TERM,W22/23)" in line]
    assert pushed and pushed[0].startswith("PushedFilters:")
    assert "GreaterThanOrEqual(STC_START_DATE,2023-01-09T00:00)" in pushed[0]
    assert "LessThanOrEqual(STC_START_DATE,2023-05-05T00:00)" in pushed[0]
    assert "IsNotNull(STC_PERSON_ID)" in text
    assert "EqualTo(POS,1)" in text


def test_orphan_counts_hold_each_value_once(spark, sf):
    # A join would sort and hold child and parent values side by side in every task.
    text = plan_text(quality.orphan_references(spark, sf))
    assert "Join" not in text
    assert "Sort" not in text


def simple_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_full_phone_numbering_splits_groups_by_range(spark, sf):
    from rollbook.jobs import grouping

    text = simple_plan(grouping.rank_by_priority(spark, sf))
    # The range assignment is read back from its checkpoint, and rows are
    # numbered within (range, person), never over a whole person at once.
    assert "ExistingRDD" in text
    assert re.search(r"hashpartitioning\(_slice#\d+L?, ID#\d+", text)
    assert "row_number()" not in text


def test_report_sort_and_address_join_collapse_copies_first(spark, sf):
    from rollbook.plans.report import directory_report
    from rollbook.sources.load import load_sources

    text = simple_plan(directory_report(load_sources(spark, sf)))
    assert "_addr_copies" in text
    assert "_chunk_rows" in text
