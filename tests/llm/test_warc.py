"""WARC round trips: every payload back, copies stored once."""

from __future__ import annotations

import base64
import glob
import gzip
import hashlib

from locusdepth.llm import warc

# Invented pages; some hold the text that separates records.
PAGES = [(5, "http://a/é", "<p>one</p>"), (2, None, "<p>one</p>"), (9, "http://b/\r\nX: y", "<p>one</p>"), (1, "u", None),
         (3, "u", ""), (4, "u", "a\r\n\r\nWARC/1.1\r\n\r\n"), (6, "u", "é" * 70_000), (7, "u", "\n"), (8, "u", "\r\n\r\n")]


def expected(least: int) -> dict:
    out = {}
    for i, _, text in PAGES:
        same = [j for j, _, t in PAGES if (t or "") == (text or "")] if len((text or "").encode()) >= least else [i]
        data = (text or "").encode()
        out[i] = ("response" if min(same) == i else "revisit", None if min(same) == i else min(same), len(data),
                  base64.b32encode(hashlib.sha1(data).digest()).decode())
    return out


def test_records_come_back_and_copies_are_revisits(spark, scratch):
    pages = spark.createDataFrame(PAGES, "id long, url string, payload string")
    for least in (0, 5):
        path = f"{scratch}/first-{least}"
        warc.write_archive(warc.resolve_revisits(pages, least), path, "2020-01-01T00:00:00Z")
        got = warc.read_archive(spark, path).collect()
        assert {r.id: (r.record_type, r.refers_to, r.payload_bytes, r.payload_digest) for r in got} == expected(least)
        assert {r.id: r.payload for r in got if r.record_type == "response"} == {
            i: t or "" for i, _, t in PAGES if expected(least)[i][0] == "response"}
    again = f"{scratch}/again"
    warc.deduplicate_archive(spark, path, again, "2021-01-01T00:00:00Z")
    got = warc.read_archive(spark, again, payloads=False).collect()
    assert {r.id: (r.record_type, r.refers_to, r.payload_bytes, r.payload_digest) for r in got} == expected(0)
    files = glob.glob(f"{again}/part-*")
    assert files and all(gzip.open(f).read().endswith(b"\r\n\r\n") for f in files)


def test_revisits_of_responses_elsewhere_stay(spark, scratch):
    pages = spark.createDataFrame(PAGES[:4], "id long, url string, payload string")
    resolved = warc.resolve_revisits(pages)
    warc.write_archive(resolved.where("id != 2"), f"{scratch}/part", "2020-01-01T00:00:00Z")
    warc.deduplicate_archive(spark, f"{scratch}/part", f"{scratch}/new", "2021-01-01T00:00:00Z")
    both = [sorted(map(tuple, warc.read_archive(spark, f"{scratch}/{f}", payloads=False).drop("url").collect()))
            for f in ("part", "new")]
    assert both[0] == both[1] and [r[:3] for r in both[0]] == [(1, "response", None), (5, "revisit", 2), (9, "revisit", 2)]


def test_archives_of_other_writers(spark, scratch):
    made = [("warcinfo", "<urn:uuid:1>", "", b"software: made up"), ("request", "<urn:uuid:2>", "", b"GET / HTTP/1.1"),
            ("response", "<urn:uuid:3>", "", b"HTTP/1.1 200 OK\r\n\r\nhello")]
    with gzip.open(f"{scratch}/other.warc.gz", "wb") as out:
        for kind, name, more, block in made:
            out.write(f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: {name}\r\n{more}Content-Length: {len(block)}\r\n\r\n"
                      .encode() + block + b"\r\n\r\n")
    digest = base64.b32encode(hashlib.sha1(b"hello").digest()).decode()
    assert [tuple(r) for r in warc.read_archive(spark, scratch).collect()] == [
        (None, None, "response", None, digest, 5, "hello")]


def test_an_empty_table(spark, scratch):
    none = spark.createDataFrame([], "id long, url string, payload string")
    warc.write_archive(warc.resolve_revisits(none), f"{scratch}/none", "2020-01-01T00:00:00Z")
    assert warc.read_archive(spark, f"{scratch}/none").collect() == []
