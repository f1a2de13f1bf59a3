"""Failure paths: ambiguous terms, schema drift, and unsafe output folders."""

from __future__ import annotations

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from rollbook.jobs import filters, joins
from rollbook.jobs.quality import validate_sources
from rollbook.plans.report import REPORT_LABELS, directory_report
from rollbook.sources.schemas import TABLES
from rollbook.sources.sink import NotAReportFolder, write_report
from rollbook.sources.terms import AmbiguousTerm, Request

from builders import AS_OF, World, ts

SPARK_ERRORS = (AmbiguousTerm, PySparkException, Py4JJavaError)


def write_world(spark, world: World, folder) -> str:
    for name in TABLES:
        world.frame(spark, name).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.fixture(scope="module")
def duplicated_term_dir(spark, tmp_path_factory):
    w = World().person("0000101")
    w.add("terms", TERMS_ID="W22/23", TERM_START_DATE=ts(2023, 1, 9), TERM_END_DATE=ts(2023, 5, 6))
    return write_world(spark, w, tmp_path_factory.mktemp("dup-term"))


@pytest.mark.parametrize(
    "job",
    [
        filters.filter_between,
        filters.filter_and_or,
        joins.join_semi,
    ],
)
def test_a_term_listed_twice_is_an_error(spark, duplicated_term_dir, job):
    with pytest.raises(SPARK_ERRORS):
        job(spark, duplicated_term_dir).collect()


def test_a_rerun_replaces_the_written_report(spark, tmp_path):
    w = World().person("0000101").person("0000102")
    path = str(tmp_path / "out")
    src = w.sources(spark)
    write_report(directory_report(src, Request(as_of=AS_OF)), path, REPORT_LABELS)
    assert spark.read.parquet(path).count() == 2
    write_report(directory_report(src, Request("W99/00", None, AS_OF)), path, REPORT_LABELS)
    assert spark.read.parquet(path).count() == 0


def test_a_foreign_folder_is_never_overwritten(spark, tmp_path):
    path = str(tmp_path / "other")
    spark.range(3).write.parquet(path)
    report_df = directory_report(World().person("0000101").sources(spark), Request(as_of=AS_OF))
    with pytest.raises(NotAReportFolder):
        write_report(report_df, path, REPORT_LABELS)
    assert spark.read.parquet(path).count() == 3
