import hashlib
import random
import re

from amity.llm.decontaminate import drop_contaminated, find_benchmark_passages


def words(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def brute(docs, items):
    out = set()
    for d, text in docs:
        w, hit, ids = words(text), set(), set()
        for i, item in items:
            v = words(item)
            n = min(10, len(v))
            for at in range(len(v) - n + 1 if n else 0):
                for p in range(len(w) - n + 1):
                    if w[p:p + n] == v[at:at + n]:
                        hit |= set(range(p, p + n))
                        ids.add(str(i))
        out.add((d, len(w), len(hit), len(ids), hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest(), bool(hit)))
    return out


def make(spark):
    r = random.Random(3)
    text = lambda n, of="abcdeé": " ".join(r.choice(of) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([0, 1, 3, 9, 10, 11, 25, 40])] + [
        (8, None), (9, "!?"), (10, "one TWO three"), (4, "z9 z8 z7 z6 z5 z4 z3 z2 z1 z0 y9"), (11, text(30, "ab"))]
    docs = [(0, None), (1, ""), (2, "x"), (3, "so: One,two;three... four"), (4, "q " + items[7][1].upper() + " q"),
            (5, "q " + " ".join(items[6][1].split()[3:14])), (6, "z9 z8 z7 z6 z5 z4 z3 z2 z1"),
            (7, items[11][1] + " q " + items[11][1]), *((i, text(300)) for i in range(8, 14)), (14, text(500, "ab")),
            (15, "q " * 20_000 + items[5][1])]
    items = [x for x in items if x[1] is None or len(x[1]) != 1]  # one-letter items would match everything
    return docs, items


def test_hits_match_brute_force(spark):
    docs, items = make(spark)
    d = spark.createDataFrame([(*x, "i") for x in docs], "doc_id long, text string, item_id string")
    b = spark.createDataFrame(items + items[3:5], "item_id long, text string")
    want = brute(docs, items)
    assert {tuple(r) for r in find_benchmark_passages(d, b).collect()} == want
    kept = drop_contaminated(d, b)
    assert kept.columns == d.columns
    assert {r.doc_id for r in kept.collect()} == {x[0] for x in want if not x[-1]}


def test_empty_tables(spark):
    docs, items = make(spark)
    d, b = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    assert find_benchmark_passages(d.limit(0), b).count() == 0
    assert not find_benchmark_passages(d, b.limit(0)).where("contaminated").count()
