import hashlib
import math
import re
import zlib

import pytest

from amity.llm.resampling import benchmark_like_documents, resample


def brute(docs, target, percent, min_words, max_run, buckets, seed):
    def lower(text):
        return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")

    def features(text):
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        return len(w), [zlib.crc32(" ".join(w[i:i + k]).encode()) % buckets
                        for k in range(1, max_run + 1) for i in range(len(w) - k + 1)]

    own, s, t = {i: features(x) for i, x in docs}, [0] * buckets, [0] * buckets
    for _, f in own.values():
        for b in f:
            s[b] += 1
    for x in target:
        for b in features(x)[1]:
            t[b] += 1
    gain = [math.floor(1000 * math.log((b + 1) * (sum(s) + buckets) / ((a + 1) * (sum(t) + buckets)))) for a, b in zip(s, t)]
    out = {}
    for i, (_, f) in own.items():
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in f)
        out[i] = [len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    able = sorted((i for i, (n, _) in own.items() if n >= min_words), key=lambda i: (-out[i][2], i))
    for rank, i in enumerate(able[:percent * len(able) // 100], 1):
        out[i][3] = rank
    return {i: tuple(x) for i, x in out.items()}


@pytest.mark.parametrize("max_run", [1, 3])
def test_odd_texts_match_a_plain_computation(spark, max_run):
    # Made up for the test: no-break spaces and accents are parts of words, marks are not.
    docs = [(i, f"Word{i % 7} the, THE cat-{i} É é x\x00y\r\n" * (i % 5)) for i in range(200)]
    docs += [(900, None), (901, ""), (902, " ,;\n"), (903, "a,b;" * 50_000), (904, "cat " * 100_000), (-5, "the cat the cat the cat")]
    target = ["The cat sat", None, "", "word3 word3"]
    frame = spark.createDataFrame([(*x, 1, 2) for x in docs], "doc_id long, text string, weight int, rank int")
    wanted = spark.createDataFrame([(x, 0) for x in target], "text string, doc_id int")
    got = {r.doc_id: (r.n_features, r.weight, r.score, r.rank)
           for r in resample(frame, wanted, percent=30, min_words=5, max_run=max_run, buckets=1000, seed=7).collect()}
    assert got == brute(docs, target, 30, 5, max_run, 1000, 7)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d")], "doc_id long, text string")
    assert resample(docs.limit(0), docs).count() == 0
    assert [r.rank for r in resample(docs, docs.limit(0), percent=100, min_words=1).collect()] == [1]


def test_all_documents(spark, data_dir):
    import duckdb

    read = lambda t: duckdb.sql(f"select * from read_parquet('{data_dir}/sf0.001/{t}.parquet')").fetchall()
    got = benchmark_like_documents(spark, f"{data_dir}/sf0.001")
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    docs = [(r[0], r[1]) for r in read("documents")]
    want = brute(docs, [r[1] for r in read("benchmark")], 10, 20, 1, 10_000, 2024)
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == want
