"""Archives: round trips, and archives as other tools write them (made up for the tests)."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import re

import pytest

from testpulse.llm import warc

PAGES = "page_id bigint, url string, html string, payload string"
ROWS = [(3, "http://a.com/é?q=a b", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "http://b.com", None), (5, "x\r\ny", ""), (4, "http://c.com", "long " * 50_000),
        (6, "http://d.com", "\r\n\r\nWARC/1.1\r\n"), (7, "http://d.com", "long " * 50_000)]


def digest(data):
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def test_pages_round_trip(spark, scratch_dir):
    pages = spark.createDataFrame([(*r, "extra") for r in ROWS], PAGES).repartition(3)
    got = {r.page_id: tuple(r)[1:] for r in warc.archived(pages, f"{scratch_dir}/w").collect()}
    first = {}
    for page_id, _, html in sorted(ROWS, key=lambda r: r[0]):
        first.setdefault(html or "", page_id)
    for page_id, _, html in ROWS:
        data, original = (html or "").encode(), first[html or ""]
        again = original != page_id
        assert got[page_id] == (len(data), digest(data), "revisit" if again else "response", original if again else None, None if again else True)
    stored = spark.read.format("warc").load(f"{scratch_dir}/w")
    assert {r.record_id: r.payload.decode() for r in stored.where("record_type = 'response'").collect()} == {
        str(i): html or "" for i, _, html in ROWS if first[html or ""] == i}
    assert {r.target_uri for r in stored.where("record_id in ('1', '4')").collect()} == {None, "http://c.com"}
    light = spark.read.format("warc").option("payload", "false").load(f"{scratch_dir}/w").where("record_type = 'response'").collect()
    assert {(int(r.record_id), r.payload_bytes, r.payload) for r in light} == {(i, got[i][0], None) for i in got if got[i][2] == "response"}


def test_archives_are_ordinary_gzip_files(spark, scratch_dir):
    warc.archived(spark.createDataFrame([(1, "http://a.com/", "<p>", None)], PAGES), scratch_dir)
    name, = (n for n in os.listdir(scratch_dir) if n.endswith(".warc.gz"))
    with gzip.open(f"{scratch_dir}/{name}") as file:
        version, *lines = file.read().decode().split("\r\n")
    assert version == "WARC/1.1" and "WARC-Record-ID: <urn:record:1>" in lines and "WARC-Target-URI: http://a.com/" in lines and "<p>" in lines
    assert any(re.fullmatch(r"WARC-Date: \d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", line) for line in lines)


def test_no_pages_give_no_records(spark, scratch_dir):
    assert warc.archived(spark.createDataFrame([], PAGES), f"{scratch_dir}/w").collect() == []


def standard_archive(payload, stated):
    http = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n" + payload
    return [b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:uuid:0>\r\nWARC-Date: 2020-01-01T00:00:00Z\r\nContent-Length: 5\r\n\r\na: b\n\r\n\r\n",
            b"WARC/1.0\r\nwarc-type: response\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Target-URI: <http://x.org/>\r\nWARC-Payload-Digest: sha1:"
            + stated.encode() + b"\r\nContent-Type: application/http;\r\n msgtype=response\r\nContent-Length: " + str(len(http)).encode() + b"\r\n\r\n" + http + b"\r\n\r\n",
            b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:uuid:2>\r\nContent-Type: text/plain\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"]


@pytest.mark.parametrize("packing", ["plain", "members", "one member"])
def test_archives_of_other_tools(spark, scratch_dir, packing):
    for name, stated in (("a", digest(b"<html>")), ("b", digest(b"damaged"))):
        parts = standard_archive(b"<html>", stated)
        data = {"plain": b"".join(parts), "members": b"".join(map(gzip.compress, parts)), "one member": gzip.compress(b"".join(parts))}[packing]
        with open(f"{scratch_dir}/{name}.warc{'' if packing == 'plain' else '.gz'}", "wb") as file:
            file.write(data)
    spark.dataSource.register(warc.WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    records = spark.read.format("warc").load(scratch_dir)
    assert sorted((r.record_id, r.record_type, bytes(r.payload), r.intact) for r in records.where("record_type <> 'response'").collect()) == sorted(
        [("urn:uuid:0", "warcinfo", b"a: b\n", None), ("urn:uuid:2", "resource", b"hi", None)] * 2)
    found = records.where("record_type = 'response'").collect()
    assert sorted((r.target_uri, bytes(r.payload), r.payload_digest, r.intact) for r in found) == [
        ("http://x.org/", b"<html>", digest(b"<html>"), intact) for intact in (False, True)]
