"""Report sinks: CSV and Parquet round trips keep '' apart from NULL."""

from __future__ import annotations

import csv
import datetime as dt
import io
from collections import Counter

import pytest
from rollbook.plans.report import REPORT_LABELS, directory_report
from rollbook.sources.load import load_sources
from rollbook.sources.sink import (
    NotAReportFolder,
    csv_records,
    read_report_csv,
    write_records,
    write_report_csv,
)

from oracle import rows_of

SCHEMA = "name string, note string, born date, age int"
LABELS = ("Last Name", "Note, free text", "Birthdate", "Age")


def test_csv_round_trip_keeps_blanks_nulls_and_punctuation(spark, tmp_path):
    # Made-up rows with awkward text: blanks, NULLs, separators, quotes and a line break.
    rows = [
        ("", None, dt.date(2004, 2, 29), 19),
        (None, "", None, None),
        ("O'Neil, Jr.", 'said "hi"', dt.date(1999, 12, 31), 23),
        ("  padded  ", "line one\nline two", dt.date(2000, 1, 1), 0),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    path = str(tmp_path / "report_csv")
    write_report_csv(df, path, LABELS)
    back = read_report_csv(spark, path, df.schema)
    assert back.columns == df.columns
    assert Counter(rows_of(back)) == Counter(rows)


def test_csv_header_carries_the_labels(spark, tmp_path):
    df = spark.createDataFrame([("a", "b", None, 1)], SCHEMA)
    path = str(tmp_path / "labels")
    write_report_csv(df, path, LABELS)
    assert spark.read.option("header", True).csv(path).columns == list(LABELS)


def test_csv_rerun_replaces_and_foreign_folder_is_refused(spark, tmp_path):
    df = spark.createDataFrame([("a", "b", None, 1)], SCHEMA)
    path = str(tmp_path / "again")
    write_report_csv(df, path, LABELS)
    write_report_csv(df.union(df), path, LABELS)
    assert read_report_csv(spark, path, df.schema).count() == 2
    other = str(tmp_path / "other")
    spark.createDataFrame([(1,)], "x int").write.option("header", True).csv(other)
    with pytest.raises(NotAReportFolder):
        write_report_csv(df, other, LABELS)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_report_survives_a_csv_round_trip(spark, data_root, tmp_path, folder):
    report = directory_report(load_sources(spark, f"{data_root}/{folder}"))
    path = str(tmp_path / folder)
    write_report_csv(report, path, REPORT_LABELS)
    back = read_report_csv(spark, path, report.schema)
    assert Counter(rows_of(back)) == Counter(rows_of(report))


def test_records_keep_null_apart_from_blank(spark):
    # Made-up rows with awkward text: blanks, NULLs, separators, quotes and line breaks.
    rows = [
        (None, "", dt.date(2004, 2, 29), None),
        (" O'Neil, Jr. ", 'said "hi"', None, 23),
        ("a\rb", "c\nd", None, 0),
        ('"', "\\N é", None, 1),
    ]
    df = spark.createDataFrame(rows, SCHEMA).coalesce(1)
    assert [r["record"] for r in csv_records(df, LABELS).collect()] == [
        'Last Name,"Note, free text",Birthdate,Age',
        ',"",2004-02-29,',
        '" O\'Neil, Jr. ","said ""hi""",,23',
        '"a\rb","c\nd",,0',
        '"""",\\N é,,1',
    ]


def _files(path) -> list[str]:
    return [f.read_bytes().decode("utf-8") for f in sorted(path.glob("part-*"))]


def test_every_file_of_records_starts_with_the_header(spark, tmp_path):
    df = spark.createDataFrame([(str(i), 'x\n"', None, i) for i in range(50)], SCHEMA).repartition(4)
    path = tmp_path / "records"
    records = csv_records(df.checkpoint(), LABELS)
    write_records(records, str(path), LABELS)
    header = 'Last Name,"Note, free text",Birthdate,Age\n'
    texts = _files(path)
    assert len(texts) == 5 and all(t.startswith(header) for t in texts)
    written = "".join(t.removeprefix(header) for t in texts)
    assert written == "".join(r["record"] + "\n" for r in records.collect()[1:])
    write_records(csv_records(df.limit(0), LABELS), str(path), LABELS)
    assert "".join(_files(path)) == header


def test_records_refuse_a_foreign_folder(spark, tmp_path):
    path = str(tmp_path / "other")
    spark.range(3).write.csv(path, header=True)
    with pytest.raises(NotAReportFolder):
        write_records(csv_records(spark.createDataFrame([], SCHEMA), LABELS), path, LABELS)
