import random
import re

import numpy as np

from amity.llm.line_dedup import CuckooFilter, LineStore, drop_repeated_lines
from amity.session import work_path


def key(line):
    k = re.sub("[A-Z]", lambda m: m[0].lower(), re.sub(r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "", line))
    return k if len(k) >= 10 else None


def brute(rows, held=()):
    holders = {}
    for d, t in [*rows, *held]:
        for line in (t or "").split("\n"):
            holders.setdefault(key(line), set()).add(d)
    out = set()
    for d, t in rows:
        lines = (t or "").split("\n")
        kept = [x for x in lines if key(x) is None or len(holders[key(x)]) == 1 or min(holders[key(x)]) == d]
        out.add((d, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return out


def corpus(seed, ids):
    r = random.Random(seed)
    lines = ["", " ", "short", "éééééééééé", "ééééééééé", "A line that repeats", "  a LINE that repeats\r", "É big one here",
             "é big one here", *(f"line number {i} of many" for i in range(60))]
    return [(i, None if i % 50 == 7 else "\n".join(r.choice(lines) for _ in range(r.randint(0, 6)))) for i in ids]


def test_lines_stay_in_the_first_document(spark):
    rows = corpus(1, range(150)) + [(200, "x " * 100_000 + "\nA line that repeats"), (201, "")]
    docs = spark.createDataFrame([(*x, "k") for x in rows], "doc_id long, text string, key string")
    assert {tuple(r) for r in drop_repeated_lines(docs).collect()} == brute(rows)
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_batches_and_deletions_act_like_one_corpus(spark):
    one, two, three = corpus(2, range(0, 120, 2)), corpus(3, range(1, 60, 2)), corpus(4, range(300, 340))
    frame = lambda rows: spark.createDataFrame(rows, "doc_id long, text string")
    folder = work_path(spark, "lines-test")
    store = LineStore(spark, folder)
    drop_repeated_lines(frame(one), store)
    got = drop_repeated_lines(frame(two), store)
    assert {tuple(r) for r in got.collect()} == brute(two, one)
    store.delete(frame(one[:50]))
    store = LineStore(spark, folder)  # reopened
    assert store.batch == 3
    got = drop_repeated_lines(frame(three), store)
    assert {tuple(r) for r in got.collect()} == brute(three, one[50:] + two)


def test_shards_grow_with_the_store(spark, monkeypatch):
    monkeypatch.setattr("amity.llm.line_dedup.SHARD_KEYS", 40)
    frame = lambda rows: spark.createDataFrame(rows, "doc_id long, text string")
    one = [(i, f"line number {i} of many") for i in range(10)]
    two = [(i, f"line number {i % 300} of many\nA line that repeats") for i in range(10, 400)]
    three = corpus(5, range(500, 540))
    store = LineStore(spark, work_path(spark, "lines-test"))
    drop_repeated_lines(frame(one), store)
    assert store.filters().count() == 1
    got = drop_repeated_lines(frame(two), store)
    assert {tuple(r) for r in got.collect()} == brute(two, one)
    assert store.filters().count() >= 15
    store.delete(frame(one))
    got = drop_repeated_lines(frame(three), store)
    assert {tuple(r) for r in got.collect()} == brute(three, two)


def test_cuckoo_filter_forgets_only_what_is_removed():
    hashes = np.random.default_rng(1).integers(0, 1 << 64, 30_000, dtype=np.uint64)
    f = CuckooFilter()
    f.add(hashes[:5_000])
    f.add(hashes[5_000:20_000])
    f = CuckooFilter(data=f.to_bytes())
    assert f.contains(hashes[:20_000]).all()
    assert f.contains(hashes[20_000:]).mean() < 0.01
    f.remove(hashes[:10_000])
    assert f.contains(hashes[10_000:20_000]).all()
    assert f.contains(hashes[:10_000]).mean() < 0.01
