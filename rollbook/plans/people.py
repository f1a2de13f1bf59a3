"""Per-person columns and the disclosure rules.

Everything here is a projection or filter over ``person``, one row per
person, so it fuses into the person scan's codegen stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.dates import ADULT_AGE, age_in_years, cast_to_date
from rollbook.functions.predicates import not_opted_out
from rollbook.functions.text import coalesce_first, fold, null_to_blank

# Flag values that withhold a person from directory release.
BLOCKED_DIRECTORY: tuple[str, ...] = ("N",)
BLOCKED_PRIVACY: tuple[str, ...] = ("DU", "L")


def display_first_name() -> Column:
    """Chosen first name, else nickname, else legal first name; ``''`` counts as a value."""
    return coalesce_first("PERSON_CHOSEN_FIRST_NAME", "NICKNAME", "FIRST_NAME")


def preferred_name(people: DataFrame) -> DataFrame:
    """Adds ``display_first_name`` and ``printed_suffix`` (``''`` when NULL).

    The added names differ from the stored ``FIRST_NAME`` and ``SUFFIX`` even
    under Spark's default case-insensitive name resolution.
    """
    return people.withColumns(
        {"display_first_name": display_first_name(), "printed_suffix": null_to_blank("SUFFIX")}
    )


def age_column(as_of: Column) -> Column:
    return age_in_years("BIRTH_DATE", as_of)


def with_age(people: DataFrame, as_of: Column) -> DataFrame:
    """Adds ``birthdate`` (calendar date) and ``age`` (completed years at ``as_of``)."""
    return people.withColumns(
        {"birthdate": cast_to_date("BIRTH_DATE"), "age": age_column(as_of)}
    )


def directory_opt_out(blocked: Sequence[str] = BLOCKED_DIRECTORY) -> Column:
    """Directory flag withholds; false when the flag is NULL."""
    return F.coalesce(~not_opted_out("DIRECTORY_FLAG", blocked), F.lit(False))


def privacy_opt_out(blocked: Sequence[str] = BLOCKED_PRIVACY) -> Column:
    """Privacy flag withholds; false when the flag is NULL."""
    return F.coalesce(~not_opted_out("PRIVACY_FLAG", blocked), F.lit(False))


def releasable(
    as_of: Column,
    blocked_directory: Sequence[str] = BLOCKED_DIRECTORY,
    blocked_privacy: Sequence[str] = BLOCKED_PRIVACY,
    min_age: int = ADULT_AGE,
) -> Column:
    """No opt-out by either flag and a known age of at least ``min_age``."""
    return (
        not_opted_out("DIRECTORY_FLAG", blocked_directory)
        & not_opted_out("PRIVACY_FLAG", blocked_privacy)
        & (age_column(as_of) >= F.lit(min_age))
    )


def disclosure_filter(
    people: DataFrame,
    as_of: Column,
    blocked_directory: Sequence[str] = BLOCKED_DIRECTORY,
    blocked_privacy: Sequence[str] = BLOCKED_PRIVACY,
    min_age: int = ADULT_AGE,
) -> DataFrame:
    """People who may be listed: not opted out and known to be at least ``min_age``."""
    return people.where(releasable(as_of, blocked_directory, blocked_privacy, min_age))


# Names of the disclosure rules, in the order they are reported.
WITHHOLDING_RULES: tuple[str, ...] = (
    "directory_opt_out",
    "privacy_opt_out",
    "unknown_birth",
    "under_age",
)


def withholding_flags(as_of: Column, min_age: int = ADULT_AGE) -> list[Column]:
    """One non-NULL boolean per rule in :data:`WITHHOLDING_RULES`, true when it withholds."""
    age = age_column(as_of)
    return [
        directory_opt_out().alias("directory_opt_out"),
        privacy_opt_out().alias("privacy_opt_out"),
        F.col("BIRTH_DATE").isNull().alias("unknown_birth"),
        F.coalesce(age < F.lit(min_age), F.lit(False)).alias("under_age"),
    ]


def withholding_reasons(people: DataFrame, as_of: Column, min_age: int = ADULT_AGE) -> DataFrame:
    """People failing the disclosure rules, with one boolean per rule that fails."""
    flagged = people.select("ID", *withholding_flags(as_of, min_age))
    withheld = F.lit(False)
    for rule in WITHHOLDING_RULES:
        withheld = withheld | F.col(rule)
    return flagged.where(withheld)


def name_sort_keys() -> list[Column]:
    """Folded last name then folded display first name, NULLs first."""
    return [
        fold("LAST_NAME").asc_nulls_first(),
        fold(display_first_name()).asc_nulls_first(),
    ]
