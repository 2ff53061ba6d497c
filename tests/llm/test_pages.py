"""Page text and archive jobs on pages made up for the tests."""

import base64
import hashlib

import pytest

from sparkrisk.llm import warc_archive

ARTICLE = "<body><nav>Menu</nav><article><h1>T&eacute;a</h1><p>one\n two<br>three</p><aside>x</aside><p>four</article><p>after"
PAGES = [
    (1, "http://a.example/1", ARTICLE),
    (2, "http://a.example/2", ARTICLE),
    (3, None, None),
    (4, "http://a.example/4", ""),
    *((10 + i, f"http://b.example/{i}", f"<div>Read all our news here</div><div>Text {i} of {i * 7} page {i}</div>") for i in range(5)),
]


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame(PAGES, "page_id long, url string, html string").selectExpr("*", "'x' as text", "1 as host")


def test_archive_round_trip(pages, spark, scratch):
    folder = f"{scratch}/archive"
    warc_archive.write_archive(pages, folder)
    first = {}
    for page_id, _, html in PAGES:
        first.setdefault(html or "", page_id)
    for r in warc_archive.describe_archive(spark, folder).collect():
        payload = (next(html for i, _, html in PAGES if i == r.page_id) or "").encode()
        assert r.payload_bytes == len(payload)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        original = first[payload.decode()]
        assert (r.record_type, r.refers_to) == (("response", None) if original == r.page_id else ("revisit", original))
    records = warc_archive.read_archive(spark, folder).collect()
    assert sorted(bytes(r.payload) for r in records) == sorted((html or "").encode() for _, _, html in PAGES)
    assert all(r.header.startswith("WARC/1.1\r\n") and r.header.endswith("\r\n\r\n") for r in records)
    assert spark.read.parquet(f"{folder}/payloads").count() == len(first)
