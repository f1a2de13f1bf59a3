"""Whom to send the notice that students may opt out of disclosure, and where."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.text import blank_to_null
from rollbook.plans.cohort import active_cohort
from rollbook.plans.contact import mailing_address
from rollbook.plans.people import display_first_name
from rollbook.sources.load import Sources
from rollbook.sources.terms import Request

# Columns of a letter's address, in the order they are printed.
ADDRESS = {
    "address_line1": "mail_line1",
    "address_line2": "mail_line2",
    "city": "mail_city",
    "state": "mail_state",
    "zip": "mail_zip",
    "country": "mail_country",
}
UNREACHED_COLUMNS = ("ID", "name", "reason")


def notice_recipients(sources: Sources, request: Request = Request()) -> DataFrame:
    """Everyone enrolled in the term, with ``name``, address and the ``reason`` no letter can go there.

    Nobody is left out for a flag or their age: all of them may opt out. ``reason`` is NULL for those
    who can be reached. A letter needs a first address line and a city.
    """
    cohort = active_cohort(
        sources.student_acad_cred,
        sources.stc_statuses,
        sources.terms,
        request.term,
        request.nc_term,
    ).withColumnRenamed("person_id", "ID")
    people = sources.person.join(cohort, "ID", "left_semi").select(
        "ID",
        "PREFERRED_ADDRESS",
        F.concat_ws(
            " ", *[F.trim(blank_to_null(c)) for c in (display_first_name(), F.col("LAST_NAME"))]
        ).alias("name"),
    )
    mailed = mailing_address(
        people, sources.person_addresses_view, sources.countries, copies="copies"
    )
    none_given = blank_to_null("PREFERRED_ADDRESS").isNull()
    reason = (
        F.when(F.col("ADDRESS_ID").isNull() & none_given, "no preferred address")
        .when(F.col("ADDRESS_ID").isNull(), "preferred address not on file")
        .when(blank_to_null("ADDRESS_LINE1").isNull(), "no address line")
        .when(blank_to_null("CITY").isNull(), "no city")
    )
    return mailed.select(
        "ID",
        "name",
        "ADDRESS_ID",
        *[F.col(stored).alias(name) for name, stored in ADDRESS.items()],
        reason.alias("reason"),
    )


def household_letters(recipients: DataFrame) -> DataFrame:
    """One letter for each address: ``ADDRESS_ID``, ``recipients``, their ``names``, and the address.

    Names are in order of the people's ids, and the address is printed as stored for the first of
    them. An address is one row, so its names must fit into one: a dormitory's do.
    """
    entry = F.struct("ID", "name")
    address = F.struct(*ADDRESS)
    return (
        recipients.where(F.col("reason").isNull())
        .groupBy("ADDRESS_ID")
        .agg(
            F.count(F.lit(1)).alias("recipients"),
            F.transform(F.array_sort(F.collect_list(entry)), lambda e: e["name"]).alias("names"),
            F.min_by(address, "ID").alias("address"),
        )
        .select("ADDRESS_ID", "recipients", "names", "address.*")
    )


def unreached(recipients: DataFrame) -> DataFrame:
    """Those no letter can reach: ``ID``, ``name`` and the ``reason``."""
    return recipients.where(F.col("reason").isNotNull()).select(*UNREACHED_COLUMNS)
