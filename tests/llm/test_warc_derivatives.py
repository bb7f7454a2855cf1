from html.parser import HTMLParser

import pytest

from meterline.llm.warc_derivatives import derive_records, digest, read_page, serialized


class Reader(HTMLParser):
    """Words outside of scripts and styles, by the standard library's parser."""

    def __init__(self):
        super().__init__()
        self.skip, self.words = 0, []

    def handle_starttag(self, tag, attrs):
        self.skip += tag in ("script", "style")

    def handle_endtag(self, tag):
        self.skip -= tag in ("script", "style")

    def handle_data(self, data):
        self.words += [] if self.skip else data.split()


def test_pages_read_like_a_parser_reads_them(spark, small_dir):
    for row in spark.read.parquet(f"{small_dir}/pages.parquet").collect():
        reader = Reader()
        reader.feed(row.html)
        assert "".join(read_page(row.html)[0].split()) == "".join("".join(reader.words).split())


# Made-up pages, some of them broken on purpose.
@pytest.mark.parametrize("page,text", [
    ("", ""), ("a < b", "a < b"), ("<p>a<br>b &amp; c</p><!-- d", "a\nb & c"), ("<script>x</p>", ""), ("<p title='>'>a</p", "a"), ('<a href="x', ""),
    ("<a" * 50_000, ""), ("<!--" * 50_000, ""), ('<a "' * 50_000, ""), ("x<SCRIPT a=1>b</Script >y", "xy"),
])
def test_broken_pages(page, text):
    assert read_page(page)[0] == text


def test_records_are_linked(spark):
    page = "HTTP/1.1 200 OK\r\nServer: s\r\n\r\n<html lang=de><title>T &amp; U</title><a href='/x?a&amp;b'>é</a>"
    source = {"WARC-Record-ID": "<urn:uuid:1>", "WARC-Target-URI": "http://a.example/", "WARC-Date": "2025-01-01T00:00:00Z", "WARC-Payload-Digest": "sha1:AB"}
    responses = spark.createDataFrame([(1, source, page, "x"), (2, None, None, None)], "page_id long, headers map<string,string>, block string, content string")
    found = derive_records(responses).withColumn("whole", serialized("headers", "content")).collect()
    meta, text, *empty = found
    assert (meta.warc_type, text.warc_type, text.content) == ("metadata", "conversion", "T & U\né")
    for r in (meta, text):
        assert r.refers_to == r.headers["WARC-Refers-To"] == "<urn:uuid:1>" and r.headers["WARC-Target-URI"] == "http://a.example/"
        assert r.headers["WARC-Block-Digest"] == digest(r.content.encode()) and int(r.headers["Content-Length"]) == len(r.content.encode())
        assert r.whole.startswith("WARC/1.1\r\nWARC-Type: ") and r.whole.endswith(f"\r\n\r\n{r.content}\r\n\r\n")
    assert meta.content.split("\r\n") == [
        "title: T & U", "language: de", f"conversion: {text.record_id}", "source-warc-payload-digest: sha1:AB", "source-http: HTTP/1.1 200 OK", "source-http: Server: s", "outlink: /x?a&b", ""]
    assert [(r.page_id, r.refers_to) for r in empty] == [(2, ""), (2, "")] and empty[1].content == ""
    assert derive_records(responses.limit(0)).count() == 0
