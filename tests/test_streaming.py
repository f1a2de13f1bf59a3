"""The streaming cohort intake against the batch cohort over the same enrollments."""

from __future__ import annotations

import contextlib
import io
import shutil
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rollbook.plans.cohort import active_cohort
from rollbook.plans.report import directory_report
from rollbook.sources.load import load_sources
from rollbook.streaming import read_cohort, start_cohort_intake, take_in_batch
from rollbook.streaming.intake import stored_enrollments

from oracle import rows_of


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def source_dir(request, data_root):
    return f"{data_root}/{request.param}"


def land(df, staging: Path, landing: Path, tag: str) -> None:
    """Write ``df`` as Parquet and copy its data files into the landing folder."""
    out = staging / tag
    df.write.parquet(str(out))
    landing.mkdir(exist_ok=True)
    for f in sorted(out.glob("*.parquet")):
        shutil.copy(f, landing / f"{tag}-{f.name}")


def batch_cohort(sources) -> set[str]:
    rows = active_cohort(
        sources.student_acad_cred, sources.stc_statuses, sources.terms, "W22/23", "N22/23"
    ).collect()
    return {r.person_id for r in rows}


def test_intake_in_two_runs_equals_the_batch_cohort(spark, source_dir, tmp_path):
    sources = load_sources(spark, source_dir)
    parts = sources.student_acad_cred.randomSplit([1.0, 1.0, 1.0], seed=11)
    landing, cohort_dir, progress = tmp_path / "landing", tmp_path / "cohort", tmp_path / "progress"

    land(parts[0], tmp_path / "staging", landing, "first")
    q = start_cohort_intake(
        spark, str(landing), source_dir, str(cohort_dir), checkpoint_dir=str(progress)
    )
    q.awaitTermination(300)
    after_first = [r.person_id for r in read_cohort(spark, str(cohort_dir), source_dir).collect()]

    land(parts[1], tmp_path / "staging", landing, "second")
    land(parts[2], tmp_path / "staging", landing, "third")
    q = start_cohort_intake(
        spark,
        str(landing),
        source_dir,
        str(cohort_dir),
        checkpoint_dir=str(progress),
        max_files_per_trigger=2,
    )
    q.awaitTermination(300)
    taken = [r.person_id for r in read_cohort(spark, str(cohort_dir), source_dir).collect()]

    assert len(taken) == len(set(taken)), "a person was taken in twice"
    assert set(after_first) <= set(taken)
    assert set(taken) == batch_cohort(sources)
    stored = stored_enrollments(spark, str(cohort_dir)).select("batch").distinct()
    batches = {r.batch for r in stored.collect()}
    assert len(batches) >= 2


def test_a_replayed_batch_writes_the_same_people(spark, source_dir, tmp_path):
    sources = load_sources(spark, source_dir)
    first, second = sources.student_acad_cred.randomSplit([1.0, 1.0], seed=5)
    cohort_dir = str(tmp_path / "cohort")

    take_in_batch(first, 0, source_dir, cohort_dir)
    take_in_batch(second, 1, source_dir, cohort_dir)
    once = Counter(rows_of(stored_enrollments(spark, cohort_dir)))
    take_in_batch(second, 1, source_dir, cohort_dir)
    twice = Counter(rows_of(stored_enrollments(spark, cohort_dir)))

    assert once == twice
    people = {r.person_id for r in read_cohort(spark, cohort_dir, source_dir).collect()}
    assert people == batch_cohort(sources)


def test_cohort_follows_later_statuses(spark, data_root, tmp_path):
    # Made-up enrollments: the first becomes active after it arrived, the second is withdrawn.
    source, cohort_dir = f"{data_root}/sf0.001", str(tmp_path / "cohort")
    sources = load_sources(spark, source)
    like = sources.student_acad_cred.schema
    rows = [
        {"STUDENT_ACAD_CRED_ID": k, "STC_PERSON_ID": p, "STC_TERM": "W22/23", "STC_ACAD_LEVEL": "C"}
        for k, p in (("1", "late"), ("2", "gone"))
    ]
    batch = spark.createDataFrame([{f: r.get(f) for f in like.fieldNames()} for r in rows], like)
    take_in_batch(batch, 0, source, cohort_dir)

    def people(tag, statuses):
        folder = tmp_path / tag
        rows = [(k, 1, status, None, None) for k, status in statuses]
        columns = "STUDENT_ACAD_CRED_ID string, POS int, STC_STATUS string"
        columns += ", STC_STATUS_DATE timestamp_ntz, STC_STATUS_REASON string"
        frame = spark.createDataFrame(rows, columns)
        frame.write.parquet(str(folder / "stc_statuses.parquet"))
        return {r.person_id for r in read_cohort(spark, cohort_dir, str(folder)).collect()}

    assert people("before", [("1", "W"), ("2", "A")]) == {"gone"}
    assert people("after", [("1", "A"), ("2", "W")]) == {"late"}


def test_report_from_the_taken_in_cohort_equals_the_batch_report(spark, source_dir, tmp_path):
    sources = load_sources(spark, source_dir)
    landing, cohort_dir = tmp_path / "landing", tmp_path / "cohort"
    land(sources.student_acad_cred, tmp_path / "staging", landing, "all")
    q = start_cohort_intake(
        spark, str(landing), source_dir, str(cohort_dir), checkpoint_dir=str(tmp_path / "progress")
    )
    q.awaitTermination(300)

    streamed = directory_report(sources, cohort=read_cohort(spark, str(cohort_dir), source_dir))
    assert Counter(rows_of(streamed)) == Counter(rows_of(directory_report(sources)))


def test_intake_plan_collapses_people_before_the_shuffle(spark, source_dir):
    sources = load_sources(spark, source_dir)
    cohort = active_cohort(
        sources.student_acad_cred, sources.stc_statuses, sources.terms, "W22/23", "N22/23"
    ).where(F.col("person_id").isNotNull())
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        cohort.explain()
    text = out.getvalue()
    # A partial aggregate per task, then the shuffle on the person id, then the final one.
    assert text.count("HashAggregate") >= 2
    assert "Exchange hashpartitioning(person_id" in text
