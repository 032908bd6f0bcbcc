import hashlib
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from amity.llm.tables import load
from amity.llm.vector_codes import embedding_codes, encode, grow, nearest


def brute(rows, parts, entries, rounds, scale=256):
    """Plain k-means: every part is compared with every entry."""
    fine = lambda v: v and all(x is not None and math.isfinite(x) for x in v)
    kept = sorted((i, [math.floor(scale * x) for x in v], label) for i, v, label in rows if fine(v))
    size = len(kept[0][1]) // parts
    x = np.array([v for _, v, _ in kept]).reshape(len(kept), parts, size)
    books = x[:entries].transpose(1, 0, 2).copy()
    assign = lambda: np.stack([((x[:, p, None] - books[p]) ** 2).sum(-1).argmin(1) for p in range(parts)], 1)
    for _ in range(rounds):
        codes = assign()
        for p in range(parts):
            for e in set(codes[:, p].tolist()):
                own = x[codes[:, p] == e, p]
                books[p, e] = own.sum(0) // len(own)
    codes = assign()
    errors = [int(sum(((x[n, p] - books[p][c]) ** 2).sum() for p, c in enumerate(row))) for n, row in enumerate(codes)]
    by_label = defaultdict(int)
    for (_, _, label), e in zip(kept, errors):
        by_label[label] += e
    digest = hashlib.sha256(",".join(str(v) for v in books.ravel()).encode()).hexdigest()
    return {i: ("".join(f"{c:02x}" for c in row), e, by_label[label], digest) for (i, _, label), row, e in zip(kept, codes, errors)}


@pytest.mark.parametrize("spread", [0, 1, 3, 1000])
def test_trees_find_the_nearest_entry(spread):
    r = np.random.default_rng(spread)
    for n in (1, 40, 700, 3000):
        points = r.integers(-spread, spread + 1, (n, 3))
        points[: n // 3] = points[0]  # a third are copies
        entries = np.vstack([points[:20], r.integers(-spread, spread + 1, (30, 3))])
        codes, sums, counts = nearest(points, grow(points), entries)
        want = ((points[:, None] - entries) ** 2).sum(-1).argmin(1)
        assert (codes == want).all() and (counts == np.bincount(want, minlength=len(entries))).all()
        assert all((sums[e] == points[want == e].sum(0)).all() for e in range(len(entries)))


def test_odd_vectors(spark):
    r = random.Random(3)
    rows = [(i, [r.gauss(0, 0.2) for _ in range(8)], r.choice([1, 2, None])) for i in range(-20, 400)]
    rows += [(1000 + i, [0.25] * 8, 1) for i in range(300)]
    rows += [(-99, None, 1), (-98, [], 1), (-97, [0.1, None] * 4, 2), (-96, [float("nan")] * 8, 2), (-95, [float("-inf")] * 8, None)]
    frame = spark.createDataFrame([(*x, "a") for x in rows], "vec_id long, embedding array<double>, label int, code string").repartition(5)
    got, books = encode(frame, parts=4, entries=16, rounds=3)
    want = brute(rows, 4, 16, 3)
    assert {x.vec_id: (x.code, x.error) for x in got.collect()} == {i: x[:2] for i, x in want.items()}
    assert books.shape == (4, 16, 2)
    assert encode(frame.limit(0))[0].count() == 0
    assert encode(frame.where("vec_id < -20"))[0].count() == 0
    twice = encode(frame.unionByName(frame), parts=4, entries=16)[0]
    assert twice.count() == 2 * len(want)


def test_all_embeddings(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = embedding_codes(spark, folder)
    assert got.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    rows = [(x.vec_id, x.embedding, x.label) for x in load(spark, folder, "embeddings").collect()]
    assert {x.vec_id: tuple(x)[1:] for x in got.collect()} == brute(rows, 16, 64, 2)
