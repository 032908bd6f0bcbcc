"""The jobs over a folder of tables, with repeated rows, nulls and columns whose names clash with results."""

import base64
import hashlib
import re

import pytest

from amity.llm import exact_dedup, line_dedup, quality, tables, warc
from amity.session import work_path

TEXTS = ["one repeated line\nown words", "ONE repeated line \n\nshort\nshort", "one  repeated line", None, "", "own\twords  here", "own words here",
         "own words here", "x" * 50_000 + "\none repeated line"]


@pytest.fixture(scope="module")
def folder(spark):
    out = work_path(spark, "job-tables")
    (spark.createDataFrame([(i * 3, t, "en", "web", 7, True) for i, t in enumerate(TEXTS)],
                           "doc_id long, text string, lang string, source string, n_lines int, kept boolean")
     .write.parquet(f"{out}/documents.parquet"))
    (spark.createDataFrame([(i, None, t, "x") for i, t in enumerate(TEXTS)], "page_id long, url string, html string, payload_digest string")
     .write.parquet(f"{out}/pages.parquet"))
    spark.createDataFrame([(0, 1), (6, 0), (9, None)], "doc_id long, quality int").write.parquet(f"{out}/labels.parquet")
    return out


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_repeated_lines(spark, folder):
    key = lambda line: line.strip(" \t\n\v\f\r").lower()
    holders = {}
    for i, t in enumerate(TEXTS):
        for line in (t or "").split("\n"):
            holders.setdefault(key(line), set()).add(i)
    want = {}
    for i, t in enumerate(TEXTS):
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or len(holders[key(x)]) < 2 or min(holders[key(x)]) == i]
        want[i * 3] = (len(lines), len(lines) - len(kept), sha256("\n".join(kept)))
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in line_dedup.repeated_lines(spark, folder).collect()} == want


def test_exact_duplicates(spark, folder):
    plain = [re.sub(r"[ \t-\r]+", " ", t or "") for t in TEXTS]
    want = {i * 3: (plain.index(p) * 3, plain.count(p), plain.index(p) == i, sha256(p)) for i, p in enumerate(plain)}
    rows = exact_dedup.exact_duplicates(spark, folder).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in rows} == want


def test_page_archives(spark, folder):
    pages = [(t or "").encode() for t in TEXTS]
    last = {p: i for i, p in enumerate(pages)}
    want = {i: (len(p), base64.b32encode(hashlib.sha1(p).digest()).decode(), "response" if last[p] == i else "revisit", None if last[p] == i else last[p])
            for i, p in enumerate(pages)}
    rows = warc.page_archives(spark, folder).collect()
    assert {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows} == want


def test_document_quality_judges_every_document(spark, folder):
    rows = quality.document_quality(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == [i * 3 for i in range(len(TEXTS))]
    assert all(0 <= r.score <= 1 for r in rows)


def test_quality_of_documents_that_were_not_learned_from(spark, data_dir):
    documents, labels = (tables.load(spark, f"{data_dir}/sf0.01", t) for t in ("documents", "labels"))
    learned = quality.assess(documents, quality.train(documents, labels.where("crc32(string(doc_id)) % 5 != 0")), "source", "lang")
    rows = learned.join(labels.where("crc32(string(doc_id)) % 5 = 0 and quality is not null"), "doc_id").collect()
    right = sum(r.keep == bool(r.quality) for r in rows)
    print(f"{right} of {len(rows)} held-out documents judged as labelled")
    assert right >= 0.95 * len(rows)


def test_cluster_names_of_object_stores(monkeypatch):
    asked = []
    monkeypatch.setattr(tables.fs, "FileSystem", type("Known", (), {"from_uri": staticmethod(asked.append)}))
    for url in ("s3a://bucket/a", "s3n://bucket/a", "/shared/a", "hdfs://host/a"):
        tables.file_system(url)
    assert asked == ["s3://bucket/a", "s3://bucket/a", "/shared/a", "hdfs://host/a"]
