"""Web archives: what is written comes back, also payloads that look like records, and foreign archives are assembled."""

import gzip
from base64 import b32encode
from hashlib import sha1

from meterline.llm import archives

PAGES = "page_id long, url string, html string"


def test_round_trip_with_odd_pages(spark, tmp_path):
    # Made-up pages; one holds what looks like the start of further records.
    start = "\nWARC/\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n"
    rows = [
        (1, "http://a.example/x?y#z", "é" + 3 * start), (2, None, None), (3, "http://a.example", "same"), (4, "http://b.example/ü", "same"),
        (5, "a\nb", ""), (6, "http://c.example/", "x\n" * 300_000), (7, "http://c.example/", "\r\n\r\n"), (-8, "http://d.example/", "same"),
    ]
    pages = spark.createDataFrame(rows + rows[:1], PAGES).repartition(3)
    archives.write_archives(pages, str(tmp_path / "w"))
    records = archives.read_records(spark, str(tmp_path / "w")).cache()
    found = {int(r.metadata.payload.split(b":")[1]): r for r in archives.captures(records).collect()}
    ids = {r.record_id: page for page, r in found.items()}
    assert len(found) == len(ids) == len(rows)
    largest = {html or "": page for page, _, html in sorted(rows)}
    for page, url, html in rows:
        r, payload = found[page], (html or "").encode()
        assert r.response.payload_bytes == len(payload)
        assert r.response.payload_digest == b32encode(sha1(payload).digest()).decode()
        assert r.response.uri == (url and url.replace("\n", "%0A")) and r.request.head.startswith("GET /") and not r.others
        if largest[html or ""] == page:
            assert (r.type, r.refers_to, r.response.payload) == ("response", None, payload)
        else:
            assert r.type == "revisit" and ids[r.refers_to] == largest[html or ""]


def test_short_payloads_are_kept_and_no_pages(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")], PAGES)
    archives.write_archives(pages, str(tmp_path / "w"), least_bytes=3)
    kinds = archives.read_records(spark, str(tmp_path / "w")).groupBy("type").count().collect()
    assert dict(map(tuple, kinds)) == {"request": 4, "metadata": 4, "response": 3, "revisit": 1}
    archives.write_archives(pages.limit(0), str(tmp_path / "none"))
    assert archives.captures(archives.read_records(spark, str(tmp_path / "none"))).count() == 0


def test_no_record_is_lost_in_a_large_archive(spark, tmp_path):
    """Records of every length from one task, so that the ends of read buffers fall everywhere in the gaps between them."""
    pages = spark.range(0, 60_000, 1, 1).selectExpr("id AS page_id", "'u' AS url", "repeat('x', cast(id % 61 AS int)) AS html")
    archives.write_archives(pages, str(tmp_path / "w"), least_bytes=61)
    found = archives.read_records(spark, str(tmp_path / "w")).where("payload_bytes = octet_length(payload)").groupBy("type").count()
    assert dict(map(tuple, found.collect())) == dict.fromkeys(("request", "response", "metadata"), 60_000)


def test_records_from_other_crawlers(spark, tmp_path):
    """A response that names its request, metadata in another file, a stray record, and one cut off at the end."""

    def record(kind, name, block, *more):
        lines = ["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: <{name}>", f"Content-Length: {len(block)}", *more]
        return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"

    http = "Content-Type: application/http"
    first = [
        record("warcinfo", "i", b"software: made up"), record("request", "q", b"GET / HTTP/1.0\r\n\r\n", http),
        record("response", "r", b"HTTP/1.0 200 OK\r\n\r\n\x00\xff\r\n", http, "WARC-Concurrent-To: <q>", "warc-concurrent-to: <m2>"),
    ]
    second = [
        record("metadata", "m1", b"a: 1", "WARC-Concurrent-To: <r>"), record("metadata", "m2", b"a: 2"),
        record("metadata", "m3", b"a: 3", "WARC-Concurrent-To: <unknown>"), record("response", "cut", b"HTTP/1.0 200 OK\r\n\r\nabcdef", http)[:-6],
    ]
    for name, records in (("a", first), ("b", second)):  # each record compressed by itself, as crawlers do
        (tmp_path / f"{name}.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    records = archives.read_records(spark, str(tmp_path)).cache()
    assert records.count() == 7
    found = {r.record_id: r for r in archives.captures(records).collect()}
    whole = found["<r>"]
    assert whole.response.payload == b"\x00\xff\r\n" and whole.request.record_id == "<q>"
    assert whole.metadata.payload == b"a: 1" and whole.others == 1
    assert found["<cut>"].response.payload == b"abcd" and found["<cut>"].request is None
    assert {(r.capture, r.record_id) for r in archives.members(records).collect()} == {("<r>", "<q>"), ("<r>", "<m1>"), ("<r>", "<m2>"), ("<unknown>", "<m3>")}
