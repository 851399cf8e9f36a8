"""WARC archives: an exact round trip, revisits, and reads of chosen records. The pages are made up for the test."""

import gzip
import hashlib

from pyspark.sql import functions as F

from riskgrid.llm.warc import joined_ranges, read_records, write_archives

LONG = "<p>é" + "long page " * 200
PAGES = [(1, "http://a.example/", LONG), (2, "http://b.example/x\r\ny", LONG), (9, None, LONG), (9, None, LONG),
         (3, "http://c.example/", "short"), (4, "http://d.example/", "short"), (5, "", ""), (6, "http://e.example/", None),
         (7, "http://f.example/", "\r\n\r\nWARC/1.1\r\n\r\n" * 100), (None, "http://g.example/", LONG), (None, None, None)]


def archived(spark, rows):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("same", F.lit(1))
    return write_archives(pages, min_revisit_bytes=1000)


def test_round_trip_with_revisits(spark):
    index, folder = archived(spark, PAGES)
    got = read_records(index, folder).collect()
    want = []
    for page, url, html in PAGES:
        payload = (html or "").encode()
        revisit = html == LONG and page != 9
        want.append((page and str(page), url and url.replace("\r\n", "%0D%0A"), "revisit" if revisit else "response",
                     "9" if revisit else None, len(payload), hashlib.sha1(payload).hexdigest(), None if revisit else payload))
    order = lambda row: tuple(str(x) for x in row)
    assert sorted([tuple(r)[:6] + (r.payload and bytes(r.payload) if r.payload is not None else None,) for r in got], key=order) == sorted(want, key=order)


def test_archives_are_plain_gzip_and_single_records_can_be_read(spark):
    index, folder = archived(spark, PAGES)
    some = index.where("page_id in ('3', '7')")
    assert {r.page_id: bytes(r.payload).decode() for r in read_records(some, folder).collect()} == {"3": "short", "7": PAGES[8][2]}
    whole = b"".join(gzip.decompress(r.content) for r in spark.read.format("binaryFile").load(folder).select("content").collect())
    assert whole.count(b"WARC-Record-ID: ") == len(PAGES)


def test_neighbouring_records_are_read_together():
    places = [("a", 0, 10), ("a", 10, 5), ("a", 200_000, 5), ("b", 0, 9_000_000), ("b", 9_000_000, 3)]
    assert list(joined_ranges(iter(places))) == [
        ("a", [(0, 10), (10, 5)]), ("a", [(200_000, 5)]), ("b", [(0, 9_000_000)]), ("b", [(9_000_000, 3)])]
    assert list(joined_ranges(iter([]))) == []


def test_no_pages(spark):
    index, folder = archived(spark, PAGES[:0])
    assert index.count() == 0 and read_records(index, folder).collect() == []
