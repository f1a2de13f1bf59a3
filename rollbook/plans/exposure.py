"""Addresses of opted-out people that the report prints for somebody else."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.plans.cohort import active_cohort
from rollbook.plans.people import directory_opt_out, privacy_opt_out, releasable
from rollbook.sources.load import Sources
from rollbook.sources.terms import Request


def opt_out_exposure(sources: Sources, request: Request = Request()) -> DataFrame:
    """Opted-out people whose address the report prints for others: ID, ADDRESS_ID, ``preferred``,
    ``listed_people``.

    Opted-out people count whether or not they are enrolled, with every address they have.
    ``preferred`` says whether it is their preferred one. ``listed_people`` is the number of other
    people the report prints it for.

    People of one household are never paired. Each address has the number of people it is printed
    for, of which the opted-out person's own listing, if there is one, is subtracted.
    """
    cohort = active_cohort(
        sources.student_acad_cred,
        sources.stc_statuses,
        sources.terms,
        request.term,
        request.nc_term,
    ).select(F.col("person_id").alias("ID"), F.lit(True).alias("enrolled"))
    people = (
        sources.person.join(cohort, "ID", "left")
        .select(
            "ID",
            "PREFERRED_ADDRESS",
            (directory_opt_out() | privacy_opt_out()).alias("opted_out"),
            (F.col("enrolled") & releasable(request.clock())).alias("listed"),
        )
        .where(F.col("opted_out") | F.col("listed"))
    )
    lived_at = sources.person_addresses_view.select("ID", "ADDRESS_ID").distinct()
    preferred = F.coalesce(F.col("PREFERRED_ADDRESS") == F.col("ADDRESS_ID"), F.lit(False))
    links = (
        people.join(lived_at, "ID")
        .groupBy("ID", "ADDRESS_ID")
        .agg(
            F.bool_or("opted_out").alias("opted_out"),
            F.bool_or(preferred).alias("preferred"),
            F.coalesce(F.bool_or(F.col("listed") & preferred), F.lit(False)).alias("printed"),
        )
    )
    printed = links.where("printed").groupBy("ADDRESS_ID").agg(F.count(F.lit(1)).alias("people"))
    others = F.col("people") - F.col("printed").cast("int")
    return (
        links.where("opted_out")
        .join(printed, "ADDRESS_ID")
        .select("ID", "ADDRESS_ID", "preferred", others.cast("bigint").alias("listed_people"))
        .where(F.col("listed_people") > 0)
    )
