"""Declared schemas and keys of the ten student-records extracts.

Each relation is declared with the columns the directory report reads and
their Spark types. Stored files may carry more columns; readers keep only the
declared ones, so Parquet scans are pruned to what the report needs.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_S = StringType()
_I = IntegerType()
_TS = TimestampNTZType()


def _struct(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Declared columns and types per relation, named as stored.
SCHEMAS: dict[str, StructType] = {
    "terms": _struct(("TERMS_ID", _S), ("TERM_START_DATE", _TS), ("TERM_END_DATE", _TS)),
    "student_acad_cred": _struct(
        ("STUDENT_ACAD_CRED_ID", _S),
        ("STC_PERSON_ID", _S),
        ("STC_TERM", _S),
        ("STC_ACAD_LEVEL", _S),
        ("STC_START_DATE", _TS),
    ),
    "stc_statuses": _struct(("STUDENT_ACAD_CRED_ID", _S), ("POS", _I), ("STC_STATUS", _S)),
    "person": _struct(
        ("ID", _S),
        ("LAST_NAME", _S),
        ("FIRST_NAME", _S),
        ("NICKNAME", _S),
        ("PERSON_CHOSEN_FIRST_NAME", _S),
        ("SUFFIX", _S),
        ("BIRTH_DATE", _TS),
        ("PREFERRED_ADDRESS", _S),
        ("DIRECTORY_FLAG", _S),
        ("PRIVACY_FLAG", _S),
    ),
    "person_addresses_view": _struct(
        ("ID", _S),
        ("ADDRESS_ID", _S),
        ("ADDRESS_LINE1", _S),
        ("ADDRESS_LINE2", _S),
        ("CITY", _S),
        ("STATE", _S),
        ("ZIP", _S),
        ("COUNTRY", _S),
    ),
    "countries": _struct(("COUNTRIES_ID", _S), ("CTRY_DESC", _S)),
    "perphone": _struct(
        ("ID", _S), ("POS", _I), ("PERSONAL_PHONE_TYPE", _S), ("PERSONAL_PHONE_NUMBER", _S)
    ),
    "student_programs": _struct(("STUDENT_PROGRAMS_ID", _S)),
    "stpr_dates": _struct(
        ("STUDENT_PROGRAMS_ID", _S), ("POS", _I), ("STPR_START_DATE", _TS), ("STPR_END_DATE", _TS)
    ),
    "acad_programs": _struct(
        ("ACAD_PROGRAMS_ID", _S), ("ACPG_TITLE", _S), ("ACPG_START_DATE", _TS), ("ACPG_END_DATE", _TS)
    ),
}

# The status history with the date of each entry, for jobs that look back in time. The report itself
# needs no dates, so extracts without them still load.
DATED_STATUSES: StructType = StructType(
    [*SCHEMAS["stc_statuses"].fields, StructField("STC_STATUS_DATE", _TS, True)]
)

# The enrollments with the course and the grade recorded for it, for statistics of grades.
GRADED_ENROLLMENTS: StructType = _struct(
    ("STUDENT_ACAD_CRED_ID", _S),
    ("STC_PERSON_ID", _S),
    ("STC_TERM", _S),
    ("STC_COURSE_NAME", _S),
    ("STC_VERIFIED_GRADE", _S),
)

# Columns that identify one row of each relation (the grain the report assumes).
KEYS: dict[str, tuple[str, ...]] = {
    "terms": ("TERMS_ID",),
    "student_acad_cred": ("STUDENT_ACAD_CRED_ID",),
    "stc_statuses": ("STUDENT_ACAD_CRED_ID", "POS"),
    "person": ("ID",),
    "person_addresses_view": ("ID", "ADDRESS_ID"),
    "countries": ("COUNTRIES_ID",),
    "perphone": ("ID", "POS"),
    "student_programs": ("STUDENT_PROGRAMS_ID",),
    "stpr_dates": ("STUDENT_PROGRAMS_ID", "POS"),
    "acad_programs": ("ACAD_PROGRAMS_ID",),
}

TABLES: tuple[str, ...] = tuple(SCHEMAS)
