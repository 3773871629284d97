"""Web archives: writing pages as WARC records and reading captures back whole.

An archive file is gzip-compressed, so Spark never splits it; files are written
and read by Spark's own text source, with the blank line between records as the
line separator, which works on any storage Spark reads. The reader follows
Content-Length, so payloads may hold anything, blank lines and record headers
included.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.llm.corpus import ROW, numbered, read_corpus
from repolens.plans.workspace import RoundTables, run_folder

END = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreservation.org/warc/1.1/revisit/identical-payload-digest"
#: output column and the header it comes from
HEADERS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "concurrent_to": "warc-concurrent-to",
    "refers_to": "warc-refers-to",
    "target_uri": "warc-target-uri",
    "payload_digest": "warc-payload-digest",
    "content_type": "content-type",
}
RECORD = pa.schema([*[(name, pa.string()) for name in HEADERS], ("payload", pa.binary())])


def _record(kind: str, headers: list[tuple[str, Column]], block: Column) -> Column:
    """One record's text up to its closing blank line; headers with a null value are left out."""
    lines = [F.lit(f"WARC/1.1\r\nWARC-Type: {kind}")]
    lines += [F.coalesce(F.concat(F.lit(f"\r\n{name}: "), value), F.lit("")) for name, value in headers]
    return F.concat(*lines, F.lit("\r\nContent-Length: "), F.octet_length(block).cast("string"), F.lit(END), block)


def stored_place() -> Column:
    """Where a row of a stored Parquet table lies: a checksum of its file's path, and its position there."""
    return F.concat_ws("-", F.hex(F.xxhash64("_metadata.file_path")), F.col("_metadata.row_index").cast("string"))


def write_archives(
    pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", min_revisit: int = 100,
    place: Column | None = None,
) -> None:
    """Write a request, a response and a metadata record for every page.

    Of pages with the same payload of ``min_revisit`` bytes or more, the one
    with the smallest id holds it; the others are revisit records that refer to
    it. A null page is an empty payload, a null url leaves its header out. Every
    row has records of its own, also if its id is null or repeated. ``place`` tells
    such rows apart and must give the same text whenever a row is read, as
    ``stored_place`` does; without it, the pages are numbered and stored once more.
    """
    html = F.coalesce(F.col(html_col), F.lit(""))
    if place is None:
        pages = numbered(pages.select(id_col, url_col, html_col), "warc-pages").select("document.*", ROW)
        place = F.col(ROW).cast("string")
    rows = pages.select(
        place.alias(ROW),
        F.col(id_col).alias("id"),
        F.regexp_replace(F.col(url_col), r"[\r\n]", "%0A").alias("url"),
        html.alias("html"),
        F.sha2(html, 256).alias("digest"),
        (F.octet_length(html) >= min_revisit).alias("large"),
    )
    holder = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", ROW))
    first = rows.where("large").groupBy("digest").agg(holder.alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    rows = rows.join(first, "digest", "left")

    def name(page: Column, row: Column, part: str) -> Column:
        key = F.url_encode(F.coalesce(page.cast("string"), F.lit("")))
        return F.concat(F.lit("<urn:page:"), key, F.lit(":"), F.col("digest"), F.lit(":"), row, F.lit(f":{part}>"))

    date = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    common = [("WARC-Date", date), ("WARC-Target-URI", F.col("url"))]
    digest = ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest")))
    http = ("Content-Type", F.lit("application/http"))
    head = F.lit(f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8{END}")
    page, row = F.col("id"), F.col(ROW)
    response = ("WARC-Record-ID", name(page, row, "response"))
    request = _record(
        "request",
        [("WARC-Record-ID", name(page, row, "request")), ("WARC-Concurrent-To", response[1]), *common, http],
        F.concat(F.lit("GET "), F.coalesce("url", F.lit("/")), F.lit(f" HTTP/1.1{END}")),
    )
    full = _record("response", [response, *common, digest, http], F.concat(head, "html"))
    profile = [("WARC-Profile", F.lit(REVISIT_PROFILE)), ("WARC-Refers-To", name(F.col("first.id"), F.col(f"first.{ROW}"), "response"))]
    revisit = _record("revisit", [response, *profile, *common, digest, http], head)
    metadata = _record(
        "metadata",
        [("WARC-Record-ID", name(page, row, "metadata")), ("WARC-Concurrent-To", response[1]), *common, ("Content-Type", F.lit("application/warc-fields"))],
        F.concat(F.lit("payload-bytes: "), F.octet_length("html").cast("string")),
    )
    capture = F.when(F.col("large") & (F.col(f"first.{ROW}") != row), revisit).otherwise(full)
    records = rows.select(F.explode(F.array(request, capture, metadata)).alias("value"))
    records.write.option("lineSep", END).option("compression", "gzip").text(path)


def _parse(record: bytes, length: int, headers: dict[str, str]) -> dict:
    """A record's named headers and its payload: the block, without the HTTP head if it has one."""
    payload = record[:length]
    if headers.get("content-type", "").startswith("application/http"):
        payload = payload.partition(END.encode())[2]
    return {name: headers.get(header) for name, header in HEADERS.items()} | {"payload": payload}


def _read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    end, file, buffer = END.encode(), None, bytearray()
    for batch in batches:
        found = []
        for name, part in zip(batch["file"].to_pylist(), batch["part"], strict=True):
            if name != file:  # a file that was cut off leaves nothing behind
                file, buffer = name, bytearray()
            buffer += part.as_buffer()
            buffer += end
            while (stop := buffer.find(end)) >= 0:
                lines = bytes(buffer[:stop]).decode("utf-8", "replace").strip().split("\r\n")
                headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
                length = int(headers.get("content-length", 0))
                start = stop + len(end)
                if len(buffer) < start + length + len(end):
                    break
                found.append(_parse(bytes(buffer[start : start + length]), length, headers))
                del buffer[: start + length + len(end)]
        yield pa.RecordBatch.from_pylist(found, RECORD)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the gzip-compressed archives under ``path``: named headers and payload."""
    parts = spark.read.option("lineSep", END).text(path)
    parts = parts.select(F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("part"))
    return parts.mapInArrow(_read_records, ", ".join(f"{name} string" for name in HEADERS) + ", payload binary")


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: its ``response`` or revisit, ``requests`` and ``metadata``.

    ``records`` needs ``record_type``, ``record_id`` and ``concurrent_to``; all
    its columns are kept inside the nested values. Records that name a capture
    which is missing form a row with a null response. Records repeated with the
    same id count once; records without an id are ignored.
    """
    record = F.struct(*records.columns)
    known = records.where("record_id is not null").dropDuplicates(["record_id"])

    def beside(kind: str, column: str) -> DataFrame:
        own = known.where((F.col("record_type") == kind) & F.col("concurrent_to").isNotNull())
        return own.groupBy(F.col("concurrent_to").alias("capture_id")).agg(F.collect_list(record).alias(column))

    captures = known.where(F.col("record_type").isin("response", "revisit", "resource"))
    captures = captures.select(F.col("record_id").alias("capture_id"), record.alias("response"))
    return captures.join(beside("request", "requests"), "capture_id", "full").join(beside("metadata", "metadata"), "capture_id", "full")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every crawled page, then read the archives back: one row per page with its payload's size and digest.

    A revisit holds no payload: its own header names the digest, and the
    metadata record of the same capture the size.
    """
    path = run_folder(spark, "warc")
    write_archives(read_corpus(spark, root, "pages"), path, place=stored_place())
    payload = F.col("payload")
    records = read_archives(spark, path).select(
        *HEADERS,
        F.octet_length(payload).cast("long").alias("payload_bytes"),
        F.sha2(payload, 256).alias("sha256"),
        F.when(F.col("record_type") == "metadata", payload.cast("string")).alias("fields"),
    )
    records, _ = RoundTables(spark, "warc-records").keep(records, "records")  # assembly reads them three times
    captures = assemble_captures(records).where("response is not null")
    captures = captures.select("response.*", F.get("metadata", F.lit(0))["fields"].alias("stated"))
    revisit = F.col("record_type") == "revisit"

    def page(record_id: str) -> Column:
        return F.url_decode(F.regexp_extract(record_id, r"^<urn:page:([^:]*):", 1)).try_cast("long")

    return captures.select(
        page("record_id").alias("page_id"),
        F.when(revisit, F.regexp_extract("stated", r"payload-bytes: (\d+)", 1).try_cast("long")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(revisit, F.regexp_extract("payload_digest", "^sha256:(.*)", 1)).otherwise(F.col("sha256")).alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
        F.col("target_uri").alias("url"),
    )
