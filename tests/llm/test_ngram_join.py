import random
import re

import pytest

from amity.llm import ngram_join
from amity.llm.ngram_join import drop_near_duplicates, near_duplicates


def shingles(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()}


def brute(rows):
    sets = [(d, shingles(t)) for d, t in rows]
    root = {d: d for d, _ in sets}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d
    for i, (a, x) in enumerate(sets):
        for b, y in sets[:i]:
            if x and y and 4 * min(len(x), len(y)) >= 3 * max(len(x), len(y)) and 100 * len(x & y) >= 75 * len(x | y):
                one, two = sorted((find(a), find(b)))
                root[two] = one
    return {(d, len(s), find(d)) for d, s in sets}


@pytest.fixture(scope="module")
def rows():
    r = random.Random(6)
    word = lambda: "".join(r.choice("abcdefghij") for _ in range(3))
    common = " ".join(word() for _ in range(30))
    texts = [None, "", " \n", "a b", "A  B", "a b c d", "a b c d e", "a b c d e f", "b c d e f", "x " * 30_000, "x " * 20_000 + "y"]
    for _ in range(60):
        words = [word() for _ in range(r.randint(5, 120))]
        for _ in range(r.choice([1, 1, 2, 5])):
            own = list(words)
            for _ in range(r.randint(0, 4)):
                own[r.randrange(len(own))] = word()
            texts.append(" ".join(own) + (" " + common if r.random() < 0.5 else ""))
    base = [word() for _ in range(100)]  # a large group at the edge of similarity, with chains
    for _ in range(150):
        own = list(base)
        for _ in range(r.randint(1, 3)):
            own[r.randrange(100)] = word()
        texts.append(" ".join(own))
    texts += texts[20:60]
    ids = list(range(len(texts)))
    r.shuffle(ids)
    return list(zip(ids, texts))


@pytest.mark.parametrize("sizes", [None, (500, 3000)])
def test_components_match_brute_force(spark, rows, sizes, monkeypatch):
    if sizes:  # many buckets, and groups dealt into blocks
        monkeypatch.setattr(ngram_join, "BUCKET_POSTINGS", sizes[0])
        monkeypatch.setattr(ngram_join, "TASK_SHINGLES", sizes[1])
    docs = spark.createDataFrame([(*x, 5) for x in rows], "doc_id long, text string, n long").repartition(4)
    want = brute(rows)
    assert {tuple(r) for r in near_duplicates(docs).collect()} == want
    if not sizes:
        kept = drop_near_duplicates(docs)
        assert kept.columns == docs.columns
        assert {r.doc_id for r in kept.collect()} == {d for d, _, c in want if d == c}


def test_no_documents(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
