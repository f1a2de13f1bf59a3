"""Incremental cohort intake: enrollment extracts that land in a folder over time.

Registrars export enrollment rows in pieces, term after term. Rather than rescanning every
enrollment ever exported, a Structured Streaming query reads each new file of a landing folder once
and stores the enrollments that fall into the requested term. The report is then built from them
with ``directory_report(sources, request, cohort=read_cohort(spark, cohort_dir, source_dir))``.

Each micro-batch runs as an ordinary batch plan (``foreachBatch``). It applies the guard, level and
term rules of the batch cohort, drops repeated rows, and overwrites its own ``batch=<id>`` folder. A
batch replayed after a lost executor or a restart writes the same rows again, so nobody is dropped
or taken in twice.

Statuses are not looked at until :func:`read_cohort` joins the stored enrollments with the current
ones. An enrollment that becomes active later is therefore added, and one that is withdrawn removed.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollbook.plans.cohort import current_active, qualifying_enrollments
from rollbook.sources.load import declared_columns, scan_relation, table_path
from rollbook.sources.schemas import SCHEMAS
from rollbook.sources.sink import shared_scratch_dir
from rollbook.sources.terms import Request, term_bounds

ENROLLMENTS = "student_acad_cred"

# Stored layout of the cohort table: one folder per micro-batch.
ENROLLMENT_SCHEMA = "STUDENT_ACAD_CRED_ID STRING, person_id STRING"
COHORT_SCHEMA = f"{ENROLLMENT_SCHEMA}, batch BIGINT"

# Folder that exists before the first batch, so the table is always readable.
_SEED_BATCH = -1


def enrollment_stream(
    spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of the enrollment rows in the Parquet files of ``landing_dir``.

    Files are read with the declared enrollment schema, so extra stored columns
    are pruned. ``max_files_per_trigger`` bounds the size of one micro-batch.
    """
    reader = spark.readStream.schema(SCHEMAS[ENROLLMENTS])
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def read_cohort(spark: SparkSession, cohort_dir: str, source_dir: str) -> DataFrame:
    """The people who are active now, one row per person (``person_id``).

    The enrollments taken in so far meet the current statuses of ``source_dir`` here, so someone
    whose enrollment becomes active later is added and someone who withdraws is removed.
    """
    statuses = scan_relation(spark, table_path(source_dir, "stc_statuses"), "stc_statuses")
    active = stored_enrollments(spark, cohort_dir).join(
        current_active(statuses), "STUDENT_ACAD_CRED_ID", "left_semi"
    )
    return active.select("person_id").distinct()


def stored_enrollments(spark: SparkSession, cohort_dir: str) -> DataFrame:
    """The qualifying enrollments with the micro-batch that took each in."""
    return spark.read.schema(COHORT_SCHEMA).parquet(cohort_dir)


def _seed(spark: SparkSession, cohort_dir: str) -> None:
    empty = spark.createDataFrame([], ENROLLMENT_SCHEMA)
    empty.write.mode("ignore").parquet(f"{cohort_dir.rstrip('/')}/batch={_SEED_BATCH}")


def take_in_batch(
    batch: DataFrame,
    batch_id: int,
    source_dir: str,
    cohort_dir: str,
    request: Request = Request(),
) -> None:
    """Store one micro-batch's enrollments in the term, whatever their status is today."""
    spark = batch.sparkSession
    terms = scan_relation(spark, table_path(source_dir, "terms"), "terms")
    arrived = qualifying_enrollments(
        declared_columns(batch, ENROLLMENTS),
        terms,
        request.term,
        request.nc_term,
        bounds=term_bounds(terms, request.term),
    )
    rows = arrived.select("STUDENT_ACAD_CRED_ID", F.col("STC_PERSON_ID").alias("person_id"))
    rows.distinct().write.mode("overwrite").parquet(f"{cohort_dir.rstrip('/')}/batch={batch_id}")


def default_checkpoint_dir(spark: SparkSession, cohort_dir: str) -> str:
    """Progress folder of the intake feeding ``cohort_dir``, under the shared scratch folder."""
    tag = hashlib.sha1(cohort_dir.encode("utf-8")).hexdigest()[:16]
    return f"{shared_scratch_dir(spark).rstrip('/')}/cohort-intake-{tag}"


def start_cohort_intake(
    spark: SparkSession,
    landing_dir: str,
    source_dir: str,
    cohort_dir: str,
    request: Request = Request(),
    checkpoint_dir: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start taking in the term's active people from files landing in ``landing_dir``.

    ``source_dir`` holds the ``terms`` extract; statuses are read by :func:`read_cohort`.
    With ``available_now`` the query takes in every file present and stops;
    otherwise it polls every ``processing_time`` (default one minute).
    Progress lives in ``checkpoint_dir``; restarting with the same folder
    resumes after the last completed batch.
    """
    # Reject an ambiguous term before the stream starts.
    term_bounds(scan_relation(spark, table_path(source_dir, "terms"), "terms"), request.term)
    _seed(spark, cohort_dir)
    progress = checkpoint_dir or default_checkpoint_dir(spark, cohort_dir)
    writer = (
        enrollment_stream(spark, landing_dir, max_files_per_trigger)
        .writeStream.option("checkpointLocation", progress)
        .foreachBatch(
            lambda batch, batch_id: take_in_batch(batch, batch_id, source_dir, cohort_dir, request)
        )
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()
