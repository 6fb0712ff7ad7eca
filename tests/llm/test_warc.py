"""Archives: an exact round trip, equal payloads stored once, and captures in one order."""

from __future__ import annotations

import gzip
import hashlib
import random
from pathlib import Path

import pytest

from lightmaps.llm import warc

PAGES = [
    (1, "http://www.Example.org/a?b=1#c", "x" * 1000), (2, "https://example.org/a?b=1", "x" * 1000), (3, None, "x" * 1000),
    (4, "http://example.org/", "short"), (5, "http://example.org/", "short"), (6, "http://[bad", None), (7, "", ""),
    (8, "http://sub.example.org/é \n", "ü" * 600 + "\r\n\r\nWARC/1.1\r\n\r\n"), (8, "http://sub.example.org/é \n", "ü" * 600 + "\r\n\r\nWARC/1.1\r\n\r\n"),
]


@pytest.mark.parametrize("archive_bytes", [64 << 20, 300])
def test_round_trip(spark, monkeypatch, tmp_path, archive_bytes):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", archive_bytes)
    pages = spark.createDataFrame([(*p, "extra") for p in PAGES], "page_id long, url string, html string, archive string").repartition(3)
    archives = warc.write_archives(pages, str(tmp_path))
    rows = warc.capture_history(warc.read_archives(archives, str(tmp_path))).collect()
    assert rows == sorted(rows, key=warc.capture_order) and len(rows) == len(PAGES)
    sources = {p[0]: (p[2] or "").encode() for p in PAGES}
    for r in rows:
        payload = sources[r.page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 3) if r.page_id in (1, 2) else ("response", None))
        with open(r.archive, "rb") as archive:
            archive.seek(r.position)
            fields, stored = warc.parse(next(warc.records([archive.read()]))[1])
        assert stored == (b"" if r.refers_to else payload) and fields["warc-type"] == r.record_type
    for path in Path(tmp_path).glob("*.warc.gz"):
        assert gzip.decompress(path.read_bytes()).startswith(b"WARC/1.1\r\n")


def test_loser_tree_merges_runs():
    rnd = random.Random(6)
    for n in range(9):
        runs = [sorted((f"a{k}", rnd.randrange(9), rnd.choice("xyz"), rnd.randrange(5), i) for i in range(rnd.randrange(12))) for k in range(n)]
        runs = [sorted(run, key=warc.capture_order) for run in runs]
        assert list(warc.merged(runs)) == sorted((row for run in runs for row in run), key=warc.capture_order)


def test_empty_table(spark):
    assert warc.archive_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_large_and_repeated_page_ids_and_time_zones(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = [(10**12, "a" * 1000), (5, "a" * 1000), (5, "b" * 1000), (6, "a" * 1000), (6, "b" * 1000)]
        pages = spark.createDataFrame(rows, "page_id long, html string").selectExpr("*", "'http://x' url", "timestamp_seconds(3600) captured_at")
        got = warc.archive_pages(pages).selectExpr("page_id", "record_type", "refers_to", "unix_seconds(captured_at) at").collect()
        assert sorted((r.page_id, r.refers_to or 0) for r in got) == [(5, 6), (5, 10**12), (6, 0), (6, 10**12), (10**12, 0)]
        assert {r["at"] for r in got} == {3600}
        assert {r.page_id for r in warc.archive_pages(pages.drop("captured_at")).collect()} == {5, 6, 10**12}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
