"""Web archives (WARC 1.1): writing captures, reading records, and assembling transactions.

A capture is three records: the response (or a revisit of an earlier, equal one), the request and
its metadata. The last two name the first in ``WARC-Concurrent-To``, which is how a reader finds
what belongs together.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.scratch import shuffle_partitions
from rollbook.sources.load import table_path
from rollbook.sources.sink import fresh_output_path

# Shorter payloads are stored again rather than referred to.
REVISIT_BYTES = 1000
# Payload bytes that one archive file should hold; a reader takes a file whole.
ARCHIVE_BYTES = 16 << 20
# Copies of one payload are dealt into so many parts, so that no task gets all of a frequent one.
COPY_PARTS = 64
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_END = "\r\n"

RECORD = (
    "record_id string, record_type string, concurrent_to string, refers_to string, "
    "target_uri string, payload_digest string, payload binary"
)


def _record_id(page: Column, kind: str) -> Column:
    """A record's name, made from the page's id, so that a repeated task gives it again."""
    mark = F.md5(F.concat(F.lit(kind + ":"), F.coalesce(page.cast("string"), F.lit("null"))))
    parts = [F.substring(mark, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def _record(kind: Column | str, fields: dict[str, Column | str], block: Column) -> Column:
    """One record's text but for the empty lines that end it. NULL fields are left out."""
    as_column = lambda x: x if isinstance(x, Column) else F.lit(x)
    lines = [F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), as_column(kind))]
    lines += [F.concat(F.lit(name + ": "), as_column(value)) for name, value in fields.items()]
    lines.append(F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")))
    return F.concat(F.concat_ws(_END, *lines), F.lit(_END + _END), block)


def archive_lines(pages: DataFrame, captured_at: str) -> DataFrame:
    """The three records of each page as one ``value``, dealt out into archives of bounded size.

    The parameters are those of :func:`write_captures`.
    """
    spark = pages.sparkSession
    html = F.coalesce(F.col("html"), F.lit(""))
    plain = pages.select(
        "page_id",
        "url",
        html.alias("html"),
        F.sha1(html.cast("binary")).alias("digest"),
        F.pmod(F.xxhash64("page_id", "url"), F.lit(COPY_PARTS)).alias("part"),
    )
    long = F.octet_length("html") >= REVISIT_BYTES
    first = plain.where(long).groupBy("digest").agg(
        F.max("page_id").alias("stored_id"),
        F.count(F.lit(1)).alias("copies"),
        F.collect_set("part").alias("parts"),
    )
    first = first.where(F.col("copies") > 1).select(
        "digest", "stored_id", F.explode("parts").alias("part")
    )
    size = pages.agg(F.sum(F.octet_length("html"))).first()[0] or 0
    files = max(shuffle_partitions(spark), int(size) // ARCHIVE_BYTES + 1)
    # Payloads are shuffled once: this deals them out for the join and for the archives alike.
    known = plain.repartition(files, "digest", "part").join(first, ["digest", "part"], "left")
    revisit = F.col("stored_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("stored_id"))

    # White space and control characters have no place in a header line.
    uri = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7F]", "%20")
    own = _record_id(F.col("page_id"), "response")
    digest = F.concat(F.lit("sha1:"), F.col("digest"))
    shared = {"WARC-Target-URI": uri, "WARC-Date": captured_at}
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{_END}Content-Type: text/html; charset=utf-8{_END}Content-Length: "),
        F.octet_length("html").cast("string"),
        F.lit(_END + _END),
    )
    stored_id = F.when(revisit, _record_id(F.col("stored_id"), "response"))
    main = _record(
        F.when(revisit, "revisit").otherwise("response"),
        {
            "WARC-Record-ID": own,
            **shared,
            "WARC-Payload-Digest": digest,
            "WARC-Refers-To": stored_id,
            "WARC-Profile": F.when(revisit, F.lit(IDENTICAL_PAYLOAD)),
            "Content-Type": "application/http; msgtype=response",
        },
        F.when(revisit, http).otherwise(F.concat(http, F.col("html"))),
    )
    request = _record(
        "request",
        {
            "WARC-Record-ID": _record_id(F.col("page_id"), "request"),
            **shared,
            "WARC-Concurrent-To": own,
            "Content-Type": "application/http; msgtype=request",
        },
        F.concat(F.lit("GET "), uri, F.lit(f" HTTP/1.1{_END}{_END}")),
    )
    metadata = _record(
        "metadata",
        {
            "WARC-Record-ID": _record_id(F.col("page_id"), "metadata"),
            **shared,
            "WARC-Concurrent-To": own,
            "Content-Type": "application/warc-fields",
        },
        F.concat(
            F.lit("page-id: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(_END)
        ),
    )
    return known.select(F.concat_ws(_END + _END, main, request, metadata).alias("value"))


def write_captures(pages: DataFrame, path: str, captured_at: str) -> None:
    """Write one capture per row of ``pages`` (page_id, url, html) to new archives in ``path``.

    The payload is the HTML in UTF-8; a NULL is empty. Of equal payloads of at least
    ``REVISIT_BYTES``, the one with the largest page id is stored and the others are revisits that
    refer to it. Spark writes the archives, one gzip file per task, so ``path`` may be in any
    store. Other columns are ignored. ``captured_at`` is the captures' UTC time, as in
    ``2024-01-31T12:00:00Z``.
    """
    (
        archive_lines(pages, captured_at)
        .write.option("lineSep", _END + _END)
        .option("compression", "gzip")
        .text(path)
    )


_LENGTH = re.compile(rb"\r\ncontent-length:\s*(\d+)", re.IGNORECASE)


def _parse(data: bytes) -> Iterator[dict[str, object]]:
    """The records of one uncompressed archive."""
    at = 0
    while (at := data.find(b"WARC/", at)) >= 0:
        body = data.index(b"\r\n\r\n", at) + 4
        head = data[at:body]
        length = _LENGTH.search(head)
        if not length:
            raise ValueError(f"a record without Content-Length at byte {at}")
        at = body + int(length[1])
        lines = [line.partition(":") for line in head.decode("utf-8").split("\r\n")[1:]]
        fields = {name.lower(): value.strip() for name, _, value in lines if name}
        block = data[body:at]
        if fields.get("content-type", "").startswith("application/http"):
            block = block.partition(b"\r\n\r\n")[2]
        yield {
            "record_id": fields.get("warc-record-id"),
            "record_type": fields.get("warc-type"),
            "concurrent_to": fields.get("warc-concurrent-to"),
            "refers_to": fields.get("warc-refers-to"),
            "target_uri": fields.get("warc-target-uri"),
            "payload_digest": fields.get("warc-payload-digest"),
            "payload": block,
        }


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives in ``path``, plain or gzip: the columns of ``RECORD``.

    ``payload`` is the record's block, without the HTTP header where it has one. An archive is read
    by one task as a whole, which must have room for it. A folder without archives gives no rows.
    """
    schema = pa.schema(
        [(f.split()[0], pa.binary() if "binary" in f else pa.string()) for f in RECORD.split(", ")]
    )

    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import gzip

        for batch in batches:
            for content in batch.column(0):
                data = content.as_py()
                data = gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data
                records: list[dict[str, object]] = []
                size = 0
                for record in _parse(data):
                    records.append(record)
                    size += len(record["payload"])
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_pylist(records, schema)
                        records, size = [], 0
                if records:
                    yield pa.RecordBatch.from_pylist(records, schema)

    files = spark.read.format("binaryFile").load(path)
    return files.select("content").mapInArrow(parse, RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: (capture_id, response, request, metadata).

    A capture is a response or revisit; the request and metadata that name it in ``concurrent_to``
    join it, each a struct of all its columns, or NULL where there is none. Of several requests (or
    metadata records) for one capture, the one with the smallest id is taken. ``records`` may have
    other columns than :func:`read_records` gives, as long as it has ``record_id``,
    ``record_type`` and ``concurrent_to``; dropping payloads first keeps the joins small. Records
    of other types, and requests without their response, are left out.
    """
    fields = F.struct(*[F.col(f"`{c}`") for c in records.columns])
    main = records.where(F.col("record_type").isin("response", "revisit")).select(
        F.col("record_id").alias("capture_id"), fields.alias("response")
    )
    for kind in ("request", "metadata"):
        found = records.where((F.col("record_type") == kind) & F.col("concurrent_to").isNotNull())
        one = found.groupBy(F.col("concurrent_to").alias("capture_id")).agg(
            F.min_by(fields, "record_id").alias(kind)
        )
        main = main.join(one, "capture_id", "left")
    return main


def archived_pages(
    spark: SparkSession, source_dir: str, captured_at: str = "2024-01-01T00:00:00Z"
) -> DataFrame:
    """Archive every page of the ``pages`` table and report what reads back, one row per page.

    A revisit has the size of the response that it refers to.
    """
    path = fresh_output_path(spark, "archives")
    write_captures(spark.read.parquet(table_path(source_dir, "pages")), path, captured_at)
    records = read_records(spark, path)
    note = F.when(F.col("record_type") == "metadata", F.col("payload").cast("string"))
    page_id = F.regexp_extract(note, r"page-id: (-?\d+)", 1).try_cast("long")
    stored = F.col("record_type") == "response"
    small = records.select(
        "record_id",
        "record_type",
        "concurrent_to",
        "refers_to",
        F.substring("payload_digest", 6, 40).alias("declared_digest"),
        F.when(stored, F.sha1("payload")).alias("digest"),
        F.when(stored, F.octet_length("payload").cast("long")).alias("size"),
        page_id.alias("page_id"),
    )
    captures = assemble_captures(small).select(
        "capture_id", "response", F.col("metadata.page_id").alias("page_id")
    )
    originals = (
        captures.where(F.col("response.record_type") == "response")
        .groupBy(F.col("capture_id").alias("original"))
        .agg(
            F.max("page_id").alias("original_page"),
            F.max("response.size").alias("original_size"),
            F.max("response.digest").alias("original_digest"),
        )
    )
    return captures.join(
        originals, F.col("response.refers_to") == F.col("original"), "left"
    ).select(
        "page_id",
        F.coalesce("response.size", "original_size").alias("payload_bytes"),
        F.coalesce("response.digest", "original_digest").alias("payload_digest"),
        F.col("response.record_type").alias("record_type"),
        F.col("original_page").alias("refers_to"),
    )
