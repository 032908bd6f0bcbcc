import base64
import gzip
import hashlib
import json

from pyarrow import fs

from amity.llm import warc
from amity.session import work_path

PAGES = [(1, "http://a/1", "<p>one</p>"), (2, "http://a/2", "<p>one</p>"), (3, None, "<p>é</p>"), (4, "http://a/4", None),
         (5, "http://a/5\nWARC-Type: x", ""), (6, "http://a/6", "long " * 200_000), (7, "http://b/7", "<p>one</p>"),
         (-8, "http://b/8", "a\r\n\r\nb")]


def test_records_round_trip(spark):
    folder = work_path(spark, "warc")
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, record_type string")
    warc.archive_pages(pages, folder)
    rows = {r.record_id: r for r in spark.read.format("warc").load(folder).collect()}
    assert len(rows) == len(PAGES)
    for page, url, html in PAGES:
        r, data = rows[f"<urn:page:{page}>"], (html or "").encode()
        same = [p for p, _, h in PAGES if (h or "") == (html or "")]
        assert r.payload_bytes == len(data)
        assert r.payload_digest == "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()
        if page == max(same):
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("response", None, data)
        else:
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("revisit", f"<urn:page:{max(same)}>", b"")
        assert r.url == (url and url.replace("\n", "%0A"))


def test_filters_reach_the_reader_and_leave_payloads_packed(spark, monkeypatch):
    folder = work_path(spark, "warc")
    warc.archive_pages(spark.createDataFrame(PAGES, "page_id long, url string, html string").coalesce(1), folder)
    read = spark.read.format("warc").load(folder)
    assert {r.url for r in read.where("record_type = 'revisit'").collect()} == {"http://a/1", "http://a/2", "http://a/4"}
    assert read.where("url in ('http://a/6', 'http://a/1') and record_type = 'response'").count() == 1
    reader = warc.WarcReader(folder)
    assert list(reader.pushFilters([warc.EqualTo(("record_type",), "revisit"), warc.EqualTo(("payload_bytes",), 1)])) == [
        warc.EqualTo(("payload_bytes",), 1)]
    inflated = []

    class Counting:
        def __init__(self, _):
            self.inner = zlib_decompressobj(-15)

        def decompress(self, data, most=0):
            out = self.inner.decompress(data, most)
            inflated.append(len(out))
            return out

        unconsumed_tail = property(lambda self: self.inner.unconsumed_tail)
    zlib_decompressobj = warc.zlib.decompressobj
    monkeypatch.setattr(warc.zlib, "decompressobj", Counting)
    assert sum(b.num_rows for p in reader.partitions() for b in reader.read(p)) == 3
    assert sum(inflated) < 50_000  # the million bytes of page 6 are stepped over


def test_short_payloads_never_revisit_and_any_gzip_reader_works(spark):
    folder = work_path(spark, "warc")
    warc.archive_pages(spark.createDataFrame(PAGES, "page_id long, url string, html string"), folder, least_bytes=1)
    assert spark.read.format("warc").load(folder).where("record_type = 'revisit'").count() == 2
    system, path = fs.FileSystem.from_uri(folder)
    with system.open_input_stream(f"{path}/manifest.json") as f:
        names = json.loads(f.read())
    text = b"".join(gzip.decompress(system.open_input_stream(f"{path}/{n}", compression=None).read()) for n in names)
    assert text.count(b"WARC/1.1\r\n") == len(PAGES)


def test_no_pages(spark):
    folder = work_path(spark, "warc")
    warc.archive_pages(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert spark.read.format("warc").load(folder).count() == 0


def test_archives_of_other_tools(spark, tmp_path):
    # Made-up records as crawlers write them: other header order and case, requests, no HTTP length.
    def record(kind, url, block, content="application/http; msgtype=response", extra=""):
        return (f"WARC/1.0\r\nContent-Length: {len(block)}\r\nWARC-Target-URI:{url}\r\nwarc-type: {kind}\r\n"
                f"Content-Type: {content}\r\n{extra}\r\n").encode() + block + b"\r\n\r\n"
    page = "<p>é</p>\r\n\r\n<p>two</p>".encode()
    records = [record("warcinfo", "", b"software: x\r\n\r\n", "application/warc-fields"),
               record("request", "http://a/1", b"GET / HTTP/1.1\r\n\r\n", "application/http; msgtype=request"),
               record("response", "http://a/1", b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n" + page, extra="WARC-Concurrent-To: <a>\r\nWARC-Concurrent-To: <b>\r\n"),
               record("revisit", "http://a/2", b"HTTP/1.1 200 OK\r\ncontent-length: 25\r\n\r\n"),
               record("revisit", "http://a/3", b""),
               record("resource", "http://a/4", b"x" * 3_000_000, "text/plain")]
    (tmp_path / "members.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (tmp_path / "one-member.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    (tmp_path / "notes.txt").write_text("not an archive")
    warc.register(spark)
    read = spark.read.format("warc").load(str(tmp_path))
    assert read.count() == 3 * len(records)
    found = [(r.url, r.payload_bytes, bytes(r.payload)) for r in read.where("record_type = 'response'").collect()]
    assert found == [("http://a/1", len(page), page)] * 3
    one = spark.read.format("warc").load(str(tmp_path / "members.warc.gz"))
    assert sorted((r.url, r.payload_bytes) for r in one.where("record_type in ('revisit', 'resource')").collect()) == [
        ("http://a/2", 25), ("http://a/3", None), ("http://a/4", 3_000_000)]


def test_rows_with_one_id_keep_their_own_payloads(spark):
    folder = work_path(spark, "warc")
    warc.archive_pages(spark.createDataFrame([(1, "u", "a"), (1, "v", "bb"), (1, "v", "bb"), (2, "w", "a")],
                                             "page_id long, url string, html string"), folder)
    got = sorted((r.url, r.record_type, r.payload_bytes) for r in spark.read.format("warc").load(folder).collect())
    assert got == [("u", "revisit", 1), ("v", "response", 2), ("v", "response", 2), ("w", "response", 1)]
