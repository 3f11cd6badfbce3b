"""Round trips through archives, and the records of equal payloads."""

import base64
import hashlib

from paysentry.llm import warc


def expected(pages):
    first = {}
    for k, html in sorted(pages, key=lambda p: p[0]):
        first.setdefault(html or "", k)
    rows = []
    for k, html in pages:
        raw, keeper = (html or "").encode(), first[html or ""]
        rows.append((k, len(raw), base64.b32encode(hashlib.sha1(raw).digest()).decode(),
                     "response" if keeper == k else "revisit", None if keeper == k else keeper))
    return sorted(rows)


def test_records_of_pages(spark, sf0001):
    pages = [tuple(r) for r in spark.read.parquet(f"{sf0001}/pages.parquet").select("page_id", "html").collect()]
    assert sorted(map(tuple, warc.page_records(spark, sf0001).collect())) == expected(pages)


def test_payloads_survive_in_chunks(spark, tmp_dir):
    pages = [(9, "https://a/ü?\r\nX: y", "ünï\r\n\r\ncode"), (2, None, None), (3, "u", ""), (4, "u", "x" * 10), (5, "u", "x" * 10), (1, "u", "x" * 95),
             (-7, "u", "WARC/1.1\r\n\r\n" * 9), (6, "u", "x" * 10), (8, "", "x" * 20)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").selectExpr("*", "1 as chunk", "'z' as data")
    archives = warc.write_archives(df.repartition(2), tmp_dir, chunk_bytes=10, archive_bytes=60)
    assert archives.count() > 2
    chunks = warc.read_archives(archives, tmp_dir, chunk_bytes=10).collect()
    found = {}
    for r in sorted(chunks, key=lambda r: (r["page_id"], r["chunk"])):
        assert len(r["data"]) <= 10
        found[r["page_id"]] = found.get(r["page_id"], b"") + bytes(r["data"])
        if r["record_type"] == "response":
            assert r["digest_so_far"] == base64.b32encode(hashlib.sha1(found[r["page_id"]]).digest()).decode()
    rows = sorted((r["page_id"], r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in chunks if r["is_last"])
    assert rows == expected([(k, h) for k, _, h in pages])
    assert all(found[k] == ((h or "").encode() if t[3] == "response" else b"") for t in rows for k, _, h in pages if k == t[0])
    assert warc.read_archives(warc.write_archives(df.limit(0), tmp_dir), tmp_dir).count() == 0
