"""Archives read back as written, and damage is reported; all pages are made up for the tests."""

from __future__ import annotations

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from codecensus.llm import warc

PAGES = "page_id bigint, url string, payload binary"


def sha1(data):
    return hashlib.sha1(data).hexdigest()


def member(text: bytes) -> bytes:
    return zlib.compress(text, wbits=31)


def records_in(spark, tmp_path, data: bytes, **options):
    path = tmp_path / "made.warc.gz"
    path.write_bytes(data)
    return warc.read_archives(spark.createDataFrame([(str(path),)], "path string"), **options).collect()


@pytest.mark.parametrize("archive_bytes", [1, 1 << 30])
def test_pages_survive_the_round_trip(spark, tmp_path, archive_bytes):
    same, big = b"<p>" + b"same" * 400, bytes(range(256)) * 20_000
    rows = [(1, "http://a.example/1", same), (2, "http://a.example/2 with\r\nblanks", same), (3, None, same),
            (None, "http://a.example/no-id", same), (4, "http://a.example/é", b""), (5, "u", None), (6, "v", b"short"),
            (7, "w", b"short"), (8, "x", big), (9, "y", b"\r\n\r\nWARC/1.1\r\n\r\n"), (9, "y", b"\r\n\r\nWARC/1.1\r\n\r\n")]
    pages = spark.createDataFrame(rows, PAGES).repartition(3)
    archives = warc.write_archives(warc.with_revisits(pages), str(tmp_path / "out"), archive_bytes)
    assert archives.agg(F.sum("records")).first()[0] == len(rows)
    found = warc.read_archives(archives).collect()
    assert len(found) == len(rows) and all(r.problem is None for r in found)
    by_id = {r.record_id: r for r in found}
    for page_id, _, payload in rows:
        r, payload = by_id[f"urn:page:{'unknown' if page_id is None else page_id}"], payload or b""
        assert (r.payload_bytes, r.payload_digest) == (len(payload), sha1(payload))
        shared = payload == same and page_id != 3
        assert (r.record_type, r.refers_to) == (("revisit", "urn:page:3") if shared else ("response", None))
        assert r.payload == (None if shared else payload)
    assert by_id["urn:page:2"].url == "http://a.example/2%20with%0D%0Ablanks"
    assert by_id["urn:page:4"].url == "http://a.example/é"


def test_no_pages_and_an_empty_archive(spark, tmp_path):
    archives = warc.write_archives(warc.with_revisits(spark.createDataFrame([], PAGES)), str(tmp_path / "none"))
    assert warc.read_archives(archives).collect() == []
    assert records_in(spark, tmp_path, b"") == []


def test_damaged_archives_keep_their_sound_records(spark, tmp_path):
    good = member(warc.record(1, "u", b"payload", None, "2026-01-01T00:00:00Z"))
    wrong = member(warc.record(2, "u", b"payload", None, "2026-01-01T00:00:00Z").replace(b"\r\n\r\npayload", b"\r\n\r\nPAYLOAD"))
    found = records_in(spark, tmp_path, good + wrong + good)
    assert [r.problem for r in found] == [None, "payload differs from its digest", None]
    for end in (good[:-12], good[:5], b"no archive", member(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort"),
                member(b"WARC/1.1\r\n\r\n\r\n\r\n"), member(b"WARC/1.1\r\nContent-Length: 1\r\n\r\ntoo long\r\n\r\n"),
                member(b"other\r\n\r\n")):
        first, last = records_in(spark, tmp_path, good + end)
        assert first.problem is None and last.problem and last.record_id is None


def test_records_of_other_kinds(spark, tmp_path):
    info = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nwarc-record-id: <urn:x:1>\r\nContent-Length: 5\r\n\r\na: b\n\r\n\r\n"
    digest = b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Payload-Digest: sha1:" + sha1(b"abc").upper().encode() + \
        b"\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    found = records_in(spark, tmp_path, member(info) + member(digest), payloads=False)
    assert [(r.record_type, r.payload_bytes, r.payload, r.problem) for r in found] == [
        ("warcinfo", 5, None, None), ("resource", 3, None, None)]
