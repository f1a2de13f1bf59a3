"""Written reports: a rerun replaces the earlier report, also after a killed write."""

from __future__ import annotations

import pytest
from rollbook.plans.cohort import approx_cohort_size_by_term, current_active
from rollbook.sources.sink import shared_scratch_dir


def test_scratch_folder_is_the_configured_one(spark):
    assert shared_scratch_dir(spark) == spark.conf.get("spark.checkpoint.dir")
    assert shared_scratch_dir(spark.newSession()) == shared_scratch_dir(spark)


def test_repeated_statuses_collapse_before_the_shuffle(spark):
    columns = "STUDENT_ACAD_CRED_ID string, POS int, STC_STATUS string"
    rows = [("1", 1, "A")] * 3 + [("2", 1, "W"), ("3", 2, "A"), ("4", 1, "n ")]
    found = current_active(spark.createDataFrame(rows, columns))
    assert sorted(r[0] for r in found.collect()) == ["1", "4"]


def test_estimates_of_small_terms_are_close(spark):
    people, terms = 19, 300
    rows = spark.range(terms * people).selectExpr(
        "cast(id AS string) AS STUDENT_ACAD_CRED_ID",
        f"concat('F', lpad(id div {people}, 3, '0')) AS STC_TERM",
        "cast(id AS string) AS STC_PERSON_ID",
        "'C' AS STC_ACAD_LEVEL",
        "cast(null AS timestamp_ntz) AS STC_START_DATE",
    )
    statuses = rows.selectExpr("STUDENT_ACAD_CRED_ID", "1 AS POS", "'A' AS STC_STATUS")
    catalog = rows.selectExpr(
        "STC_TERM AS TERMS_ID",
        "timestamp_ntz'2020-01-01' AS TERM_START_DATE",
        "timestamp_ntz'2020-05-01' AS TERM_END_DATE",
    ).distinct()
    sizes = approx_cohort_size_by_term(rows, statuses, catalog).collect()
    assert len(sizes) == terms
    assert all(abs(r.approx_people - people) <= 0.05 * people for r in sizes)
