"""Archives are read back exactly, whole and by selection, and are plain WARC to another reader."""

from __future__ import annotations

import base64
import gzip
import hashlib

from pyspark.sql import functions as F

from tablequality.llm.warc import read_records, write_archives

PAGES = [
    (1, "http://a.example/", "<p>one</p>"), (2, "http://b.example/\r\nX: y", "<p>one</p>"), (3, None, None), (4, "", ""),
    (5, "http://é.example/", "\r\n\r\nWARC/1.1\r\n\r\n"), (6, "u", "long " * 100_000), (7, "u", "long " * 100_000),
    (8, "u", "tie"), (8, "u", "tie"), (None, "u", "tie"), (None, "u", "only here"),
]


def expected(pages, least):
    first = {}
    for i, _, html in pages:
        if i is not None:
            first[html or ""] = min(first.get(html or "", i), i)
    for i, _, html in pages:
        body = (html or "").encode()
        origin = first.get(html or "")
        revisit = len(body) >= least and origin is not None and origin != i
        yield (i, len(body), base64.b32encode(hashlib.sha1(body).digest()).decode(),
               "revisit" if revisit else "response", origin if revisit else None)


def rows(df):
    return sorted(map(repr, (tuple(r) for r in df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect())))


def test_round_trip(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").withColumn("digest", F.lit(1))
    for least in (0, 5):
        index = write_archives(pages, revisit_bytes=least)
        read = read_records(index)
        assert rows(read) == sorted(map(repr, expected(PAGES, least)))
        bodies = {r["page_id"]: bytes(r["payload"]) for r in read.where("record_type = 'response'").collect()}
        assert all(bodies[i] == (h or "").encode() for i, _, h in PAGES if i in bodies and i is not None)


def test_selection_reads_only_its_ranges_and_files_are_standard(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    index = write_archives(pages)
    some = index.where("page_id % 7 = 3")
    html = {r["page_id"]: r["html"] for r in pages.collect()}
    got = read_records(some, gap=0).collect()
    assert {r["page_id"] for r in got} == {i for i in html if i % 7 == 3}
    assert all(r["payload"].decode() == html[r["page_id"]] for r in got if r["record_type"] == "response")
    archive = index.first()["archive"].removeprefix("file://").removeprefix("file:")
    with gzip.open(archive) as file:
        data = file.read()
    count = index.where(F.col("archive") == index.first()["archive"]).count()
    assert data.startswith(b"WARC/1.1\r\n") and data.count(b"WARC/1.1\r\nWARC-Type: ") == count


def test_empty_table(spark):
    index = write_archives(spark.createDataFrame([], "page_id long, url string, html string"))
    assert index.count() == 0 and read_records(index).count() == 0
