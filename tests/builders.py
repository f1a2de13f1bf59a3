"""Small hand-built source tables for rule-by-rule tests.

All names, ids, phone numbers and addresses here are made up for the tests.
The base world has terms W22/23 (2023-01-09 to 2023-05-05, midnight) and
N22/23, a catalog whose entries start on 2000-01-01 with no end, and a clock
of 2023-06-26 12:00.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rollbook.sources.load import Sources
from rollbook.sources.schemas import SCHEMAS, TABLES

AS_OF = "2023-06-26 12:00:00"
TERM_START = datetime(2023, 1, 9)
TERM_END = datetime(2023, 5, 5)


def ts(*parts: int) -> datetime:
    return datetime(*parts)


@dataclass
class World:
    """Rows of the ten relations, as dicts keyed by column name."""

    rows: dict[str, list[dict]] = field(default_factory=lambda: {n: [] for n in TABLES})

    def __post_init__(self) -> None:
        self.add("terms", TERMS_ID="W22/23", TERM_START_DATE=TERM_START, TERM_END_DATE=TERM_END)
        self.add(
            "terms",
            TERMS_ID="N22/23",
            TERM_START_DATE=ts(2022, 7, 1),
            TERM_END_DATE=ts(2023, 6, 30),
        )

    def add(self, table: str, **values) -> "World":
        unknown = set(values) - set(SCHEMAS[table].fieldNames())
        assert not unknown, f"{table} has no columns {unknown}"
        self.rows[table].append(values)
        return self

    def person(self, pid: str, enrolled: bool = True, **values) -> "World":
        """A person born 2000-01-01 with NULL flags and one active W22/23 enrollment."""
        base = {"ID": pid, "LAST_NAME": f"Last{pid}", "FIRST_NAME": "Pat", "BIRTH_DATE": ts(2000, 1, 1)}
        base.update(values)
        self.add("person", **base)
        if enrolled:
            self.enrollment(f"E{pid}", pid)
        return self

    def enrollment(
        self,
        eid: str,
        pid: str | None,
        term: str | None = "W22/23",
        level: str | None = "C",
        start: datetime | None = TERM_START,
        status: str | None = "A",
    ) -> "World":
        self.add(
            "student_acad_cred",
            STUDENT_ACAD_CRED_ID=eid,
            STC_PERSON_ID=pid,
            STC_TERM=term,
            STC_ACAD_LEVEL=level,
            STC_START_DATE=start,
        )
        if status is not None:
            self.add("stc_statuses", STUDENT_ACAD_CRED_ID=eid, POS=1, STC_STATUS=status)
        return self

    def phone(self, pid: str, pos: int, kind: str | None, number: str | None) -> "World":
        return self.add(
            "perphone", ID=pid, POS=pos, PERSONAL_PHONE_TYPE=kind, PERSONAL_PHONE_NUMBER=number
        )

    def catalog(self, code: str, title: str | None, start=ts(2000, 1, 1), end=None) -> "World":
        return self.add(
            "acad_programs",
            ACAD_PROGRAMS_ID=code,
            ACPG_TITLE=title,
            ACPG_START_DATE=start,
            ACPG_END_DATE=end,
        )

    def program(self, key: str, start: datetime, end: datetime | None = None, pos: int = 1) -> "World":
        if not any(r["STUDENT_PROGRAMS_ID"] == key for r in self.rows["student_programs"]):
            self.add("student_programs", STUDENT_PROGRAMS_ID=key)
        return self.add(
            "stpr_dates", STUDENT_PROGRAMS_ID=key, POS=pos, STPR_START_DATE=start, STPR_END_DATE=end
        )

    def frame(self, spark: SparkSession, table: str) -> DataFrame:
        schema = SCHEMAS[table]
        data = [tuple(r.get(c) for c in schema.fieldNames()) for r in self.rows[table]]
        return spark.createDataFrame(data, schema)

    def sources(self, spark: SparkSession) -> Sources:
        return Sources.from_frames({n: self.frame(spark, n) for n in TABLES})
