"""Web archives (WARC 1.1): pages written as captures, and archives read back as one nested row per capture.

A capture is a transaction of several records: what was asked for (request), what came back (response, or revisit where
an earlier response had the same payload) and what is known about it (metadata). The records name one another by
WARC-Concurrent-To and may lie in any order and in different files.

Archives are written and read by Spark's text source, a record taking the place of a line. Payloads pass byte by
byte, and finished files appear only with their task's commit. Files are compressed with gzip, as crawlers leave them.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.tables import stored

EOL, GAP, VERSION = "\r\n", "\r\n\r\n", "WARC/1.1"
#: Where reading cuts archives. No part of it equals its own beginning: Hadoop's line reader misses a separator that starts
#: anew inside itself, as two line breaks do, where one of its buffers ends.
START = "\nWARC/"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

#: `head` holds the HTTP headers of a record that has them, `payload` the rest of its block.
RECORDS = (
    "record_id string, type string, date string, uri string, concurrent_to array<string>, refers_to string, "
    "stated_digest string, head string, payload binary"
)
RECORDS_ARROW = pa.schema(
    [(name, pa.string()) for name in ("record_id", "type", "date", "uri")]
    + [("concurrent_to", pa.list_(pa.string()))]
    + [(name, pa.string()) for name in ("refers_to", "stated_digest", "head")]
    + [("payload", pa.binary())]
)


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base 32, the usual form of digests in archives. 40 bits at a time become eight digits."""
    digest = F.sha1(payload)
    parts = (F.lpad(F.conv(F.substring(digest, 10 * i + 1, 10), 16, 32), 8, "0") for i in range(4))
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def record_id(kind: str, page: Column, digest: Column) -> Column:
    """A name-based UUID, the same whenever a task is repeated."""
    name = F.md5(F.concat_ws("/", F.lit(kind), page.cast("string"), digest).cast("binary"))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(name, "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "$1-$2-3$3-8$4-$5"), F.lit(">"))


def line(name: str, value: Column | str) -> Column:
    """A header line; null, and so left out, without a value."""
    return F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value)


def record(kind: Column | str, identity: Column, content_type: str, block: Column, *headers: Column) -> Column:
    lines = [
        F.lit(VERSION), line("WARC-Type", kind), line("WARC-Record-ID", identity), *headers,
        line("Content-Type", content_type), line("Content-Length", F.octet_length(block).cast("string")),
    ]
    return F.concat(F.concat_ws(EOL, *lines), F.lit(GAP), block)


def write_archives(pages: DataFrame, target: str, least_bytes: int = 0) -> None:
    """Write a capture for each page (page_id, url, html) to a new folder of archives.

    Of pages with equal payloads of `least_bytes` or more, the one with the greatest page_id keeps its payload, and the
    others refer to it. Equal payloads are counted before they are shuffled; the few digests that repeat then meet the
    pages by a broadcast or, when they are many, by a join whose large partitions Spark splits.

    Without html the payload is empty; without a url the record has none. Line breaks in a url are percent-encoded. Rows
    that repeat both page_id and html become one capture when read. No pages make a folder without records.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", base32_sha1(F.col("html")))
    long_enough = pages.where(F.octet_length("html") >= least_bytes)
    groups = long_enough.groupBy("digest").agg(F.max("page_id").alias("kept_page"), F.count(F.lit(1)).alias("copies"))
    repeated = stored(groups.where("copies > 1").drop("copies"), "repeated-payloads")
    page, digest, html = F.col("page_id"), F.col("digest"), F.col("html")
    revisit = F.coalesce(page < F.col("kept_page"), F.lit(False))
    response = record_id("response", page, digest)
    uri = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    about = [line("WARC-Target-URI", uri), line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"))]
    with_response = line("WARC-Concurrent-To", response)
    path, host = F.regexp_extract(uri, r"^[^:]*://[^/?#]*([^#]*)", 1), F.regexp_extract(uri, "^[^:]*://([^/?#]*)", 1)
    asked = F.concat(F.lit("GET "), F.coalesce(F.nullif(path, F.lit("")), F.lit("/")), F.lit(f" HTTP/1.1{EOL}Host: "), F.coalesce(host, F.lit("")), F.lit(GAP))
    head = F.concat(
        F.lit(f"HTTP/1.1 200 OK{EOL}Content-Type: text/html; charset=utf-8{EOL}Content-Length: "),
        F.octet_length(html).cast("string"), F.lit(GAP),
    )
    records = F.array(
        record("request", record_id("request", page, digest), "application/http; msgtype=request", asked, *about, with_response),
        record(
            F.when(revisit, "revisit").otherwise("response"), response, "application/http; msgtype=response",
            F.when(revisit, head).otherwise(F.concat(head, html)), *about,
            line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), digest)),
            F.when(revisit, line("WARC-Refers-To", record_id("response", F.col("kept_page"), digest))),
            F.when(revisit, line("WARC-Profile", SAME_PAYLOAD)),
        ),
        record(
            "metadata", record_id("metadata", page, digest), "application/warc-fields",
            F.concat(F.lit("page_id: "), F.coalesce(page.cast("string"), F.lit("")), F.lit(EOL)), *about, with_response,
        ),
    )
    written = pages.join(repeated, "digest", "left").select(F.explode(records).alias("value"))
    written.write.option("lineSep", GAP).option("compression", "gzip").text(target)


def parsed(record: bytes) -> dict:
    """The fields of one whole record."""
    top, _, block = record.partition(GAP.encode())
    headers: dict[str, list[str]] = {}
    for text in top.decode("utf-8", "replace").split(EOL)[1:]:
        name, _, value = text.partition(":")
        headers.setdefault(name.strip().lower(), []).append(value.strip())
    first = lambda name: headers.get(name, [None])[0]
    head = None
    if (first("content-type") or "").startswith("application/http"):
        head, _, block = block.partition(GAP.encode())
        head = head.decode("utf-8", "replace")
    return {
        "record_id": first("warc-record-id"), "type": first("warc-type"), "date": first("warc-date"), "uri": first("warc-target-uri"),
        "concurrent_to": headers.get("warc-concurrent-to", []), "refers_to": first("warc-refers-to"),
        "stated_digest": first("warc-payload-digest"), "head": head, "payload": block,
    }


def block_end(record: bytes) -> int:
    """Where a record's block ends by its own Content-Length; its length where it states none."""
    top, gap, _ = record.partition(GAP.encode())
    for text in top.split(EOL.encode()):
        name, _, value = text.partition(b":")
        if name.strip().lower() == b"content-length" and value.strip().isdigit():
            return len(top) + len(gap) + int(value)
    return len(record)


def whole_records(pieces: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records from the pieces between what looks like their starts. A payload may hold such a start itself, so pieces are
    joined until a record has the length that it states. A record cut off at the end of its file is kept as it is."""
    begun, end, place = bytearray(), 0, None
    for batch in pieces:
        found = []
        for piece, file in zip(batch["value"].to_pylist(), batch["file"].to_pylist()):
            if begun and file == place and len(begun) < end:
                begun += START.encode() + piece
            else:
                if begun:
                    found.append(parsed(bytes(begun[:end])))
                begun, end, place = bytearray(piece), block_end(piece), file
        yield pa.RecordBatch.from_pylist(found, RECORDS_ARROW)
    if begun:
        yield pa.RecordBatch.from_pylist([parsed(bytes(begun[:end]))], RECORDS_ARROW)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the gzip-compressed archives under `path`, in columns (see RECORDS).

    `payload_bytes` and `payload_digest` tell of the full payload, also for a revisit, which states both instead of
    repeating it.
    """
    pieces = spark.read.option("lineSep", START).text(path)
    pieces = pieces.where("value <> ''").select(F.col("value").cast("binary"), F.col("_metadata.file_path").alias("file"))
    records, again = pieces.mapInArrow(whole_records, RECORDS), F.col("type") == "revisit"
    stated_bytes = F.regexp_extract("head", r"(?i)\nContent-Length: *([0-9]+)", 1).try_cast("long")
    return records.withColumns(
        {
            "payload_bytes": F.when(again, stated_bytes).otherwise(F.octet_length("payload").cast("long")),
            "payload_digest": F.when(again, F.regexp_replace("stated_digest", "^sha1:", "")).otherwise(base32_sha1(F.col("payload"))),
        }
    )


def members(records: DataFrame) -> DataFrame:
    """Requests and metadata with the capture that they belong to, whichever side names the other: one row for each."""
    others = records.where("type in ('request', 'metadata')")
    named = others.select(F.explode("concurrent_to").alias("capture"), "record_id")
    naming = records.where("type in ('response', 'revisit')").select(F.col("record_id").alias("capture"), F.explode("concurrent_to").alias("record_id"))
    return others.join(named.union(naming).distinct(), "record_id")


def captures(records: DataFrame) -> DataFrame:
    """One nested row for each capture: its response or revisit, its request and its metadata.

    Where several requests or metadata records name one capture, the row holds the one with the least id, and `others`
    counts the rest; `members` lists them all. A response without a request or metadata has nulls there. Records that were
    read twice count once. `records` is read several times, so store it first.
    """
    content = F.struct("record_id", "date", "uri", "head", "payload")
    of = lambda kind: F.min_by(content, F.when(F.col("type") == kind, F.col("record_id"))).alias(kind)
    number = lambda kind: F.count_distinct(F.when(F.col("type") == kind, F.col("record_id")))
    surplus = F.greatest(number("request") - 1, F.lit(0)) + F.greatest(number("metadata") - 1, F.lit(0))
    around = members(records).groupBy(F.col("capture").alias("record_id")).agg(of("request"), of("metadata"), surplus.alias("others"))
    main = records.where("type in ('response', 'revisit')").dropDuplicates(["record_id"])
    response = F.struct("date", "uri", "head", "payload", "payload_bytes", "payload_digest").alias("response")
    return main.join(around, "record_id", "left").select(
        "record_id", "type", "refers_to", response, "request", "metadata", F.coalesce("others", F.lit(0)).alias("others")
    )
