"""Archives: round trip, revisits, and seekable members."""
import base64
import hashlib
import zlib

from snapfeed.llm import warc

SCHEMA = "page_id long, url string, html string, sha1 string, payload int, id int"


def pages(spark, rows):
    return spark.createDataFrame([(*r, "own", 1, 2) for r in rows], SCHEMA)


def test_pages_come_back_with_revisits(spark, tmp_dir):
    long = "é<p>\r\n\r\n" * 300_000
    rows = [(3, "http://a/ b\n", "same"), (1, None, "same"), (2, "http://c", None), (5, "http://d", ""),
            (4, "http://e", long), (7, "http://f", "alone"), (9, "http://g", "twice"), (9, "http://g", "twice")]
    got = sorted(warc.read_archives(spark, warc.archive_pages(pages(spark, rows), tmp_dir)).collect())
    want = []
    for i, _, html in rows:
        data = (html or "").encode()
        first = min(j for j, _, h in rows if (h or "") == (html or ""))
        want.append((i, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                     "response" if first == i else "revisit", None if first == i else first))
    assert [tuple(r) for r in got] == sorted(want)


def test_small_payloads_and_missing_ids(spark, tmp_dir):
    rows = [(1, "u", "ab"), (2, "u", "ab"), (None, "u", "abcd"), (4, "u", "abcd"), (5, "u", "abcd")]
    got = warc.read_archives(spark, warc.archive_pages(pages(spark, rows), tmp_dir, least_bytes=3)).collect()
    assert {(r.id, r.refers_to) for r in got} == {(1, None), (2, None), (None, None), (4, None), (5, 4)}


def test_every_record_is_a_member_at_its_offset(spark, tmp_dir):
    [path] = warc.archive_pages(pages(spark, [(i, "u", f"page {i}") for i in range(20)]).coalesce(1), tmp_dir)[:1]
    data = open(path.removeprefix("file:"), "rb").read()
    lines = open(path.removeprefix("file:") + ".index").read().splitlines()
    end = 0
    for offset, size, name in (line.split("\t") for line in lines):
        assert int(offset) == end
        end += int(size)
        assert name.encode() in zlib.decompress(data[int(offset):end], 31)
    assert end == len(data)


def test_no_pages(spark, tmp_dir):
    paths = warc.archive_pages(spark.createDataFrame([], SCHEMA), tmp_dir)
    assert paths == [] and warc.read_archives(spark, paths).count() == 0
