"""Preferred mailing address and preferred phone number.

Phones: fax and business numbers are never listed, nor rows without a type
or number. Types other than home and cell rank *first* by default, because a
priority ``CASE`` without ``ELSE`` gives them NULL and NULL sorts lowest; pass
``unlisted_first=False`` to rank them after cell instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.predicates import in_codes, not_in_codes
from rollbook.functions.text import null_to_blank
from rollbook.operators.ranking import case_simple, rank_within, repeat_rows, top1_per_group

DOMESTIC_COUNTRIES: tuple[str, ...] = ("US", "USA")
PHONE_PRIORITY: dict[str, int] = {"HOME": 1, "CELL": 2}
EXCLUDED_PHONE_TYPES: tuple[str, ...] = ("FAX", "BUS")

ADDRESS_TEXT = ("ADDRESS_LINE1", "ADDRESS_LINE2", "CITY", "STATE", "ZIP")


def printed_country(domestic: Sequence[str] = DOMESTIC_COUNTRIES) -> Column:
    """``''`` for domestic codes, else the decoded description or ``''``."""
    return F.when(in_codes("COUNTRY", domestic), F.lit("")).otherwise(null_to_blank("CTRY_DESC"))


def decode_country(addresses: DataFrame, countries: DataFrame) -> DataFrame:
    """Addresses with ``CTRY_DESC`` of the exactly matching country code, NULL if none."""
    return addresses.join(countries, F.col("COUNTRY") == F.col("COUNTRIES_ID"), "left").drop(
        "COUNTRIES_ID"
    )


def preferred_address_rows(
    people: DataFrame, addresses: DataFrame, copies: str | None = None
) -> DataFrame:
    """Each person with the address rows matching both their preferred address id and id.

    People without a match keep one row with NULL address columns; repeated
    address rows repeat the person. Exact copies of an address row are
    collapsed to one row and a count before the join (a map-side partial
    aggregate) and expanded after it, so a mass of copies under one key never
    lands in a single join task; the left join could not split it there. With ``copies`` they
    stay collapsed, and that column counts them (NULL where there is no address).
    """
    a = addresses.withColumnRenamed("ID", "_ADDR_PERSON")
    collapsed = a.groupBy(*a.columns).agg(F.count(F.lit(1)).alias("_addr_copies"))
    cond = (F.col("PREFERRED_ADDRESS") == F.col("ADDRESS_ID")) & (
        F.col("ID") == F.col("_ADDR_PERSON")
    )
    joined = people.join(collapsed, cond, "left").drop("_ADDR_PERSON")
    if copies is not None:
        return joined.withColumnRenamed("_addr_copies", copies)
    return repeat_rows(joined, "_addr_copies")


def mailing_address(
    people: DataFrame,
    addresses: DataFrame,
    countries: DataFrame,
    domestic: Sequence[str] = DOMESTIC_COUNTRIES,
    copies: str | None = None,
) -> DataFrame:
    """People with their preferred address as printed text, ``''`` where missing.

    Adds ``mail_line1``, ``mail_line2``, ``mail_city``, ``mail_state``,
    ``mail_zip`` and ``mail_country``, named apart from the stored address
    columns. ``copies`` is as in :func:`preferred_address_rows`.
    """
    rows = preferred_address_rows(people, decode_country(addresses, countries), copies)
    return rows.withColumns(
        {
            "mail_line1": null_to_blank("ADDRESS_LINE1"),
            "mail_line2": null_to_blank("ADDRESS_LINE2"),
            "mail_city": null_to_blank("CITY"),
            "mail_state": null_to_blank("STATE"),
            "mail_zip": null_to_blank("ZIP"),
            "mail_country": printed_country(domestic),
        }
    )


def phone_priority(priority: dict[str, int] = PHONE_PRIORITY) -> Column:
    """Listing priority of a phone type by fold; NULL for every other type."""
    return case_simple("PERSONAL_PHONE_TYPE", priority)


def listable_phones(phones: DataFrame, excluded: Sequence[str] = EXCLUDED_PHONE_TYPES) -> DataFrame:
    """Phone rows with a known number and a known type that is not excluded."""
    return phones.where(
        F.col("PERSONAL_PHONE_NUMBER").isNotNull()
        & not_in_codes("PERSONAL_PHONE_TYPE", excluded)
    )


def phone_order(unlisted_first: bool = True, priority: dict[str, int] = PHONE_PRIORITY) -> list[Column]:
    p = phone_priority(priority)
    return [
        p.asc_nulls_first() if unlisted_first else p.asc_nulls_last(),
        F.col("POS").asc(),
        F.col("PERSONAL_PHONE_NUMBER").asc(),
    ]


def rank_phones(
    phones: DataFrame,
    unlisted_first: bool = True,
    priority: dict[str, int] = PHONE_PRIORITY,
    excluded: Sequence[str] = EXCLUDED_PHONE_TYPES,
) -> DataFrame:
    """Listable phones numbered per person (``prank``) by priority, position, number."""
    return rank_within(
        listable_phones(phones, excluded), ["ID"], phone_order(unlisted_first, priority)
    )


def preferred_phone(
    phones: DataFrame,
    unlisted_first: bool = True,
    priority: dict[str, int] = PHONE_PRIORITY,
    excluded: Sequence[str] = EXCLUDED_PHONE_TYPES,
) -> DataFrame:
    """One ``(ID, phone)`` per person with a listable phone."""
    best = top1_per_group(
        listable_phones(phones, excluded), ["ID"], phone_order(unlisted_first, priority)
    )
    return best.select("ID", F.col("PERSONAL_PHONE_NUMBER").alias("phone"))
