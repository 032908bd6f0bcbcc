"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are learned by k-means in whole numbers, so the result is the same on any
number of machines.  Tasks cut their vectors into blocks and grow a metric tree over
each part of a block (Moore, "The Anchors Hierarchy", UAI 2000).  Every ball of a
tree knows the sum and number of its parts.  An assignment starts at the largest
ball with all entries and hands smaller balls only those that can still be nearest;
when one is left, the whole ball is its own.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amity.llm.tables import load, ranges, stored

BLOCK = 4096  # vectors that one tree covers, at most
LEAF = 48     # a ball of so few parts isn't split
LARGEST = 1 << 25  # larger whole numbers count as this, so that squared distances fit 64 bits


def _squares(x: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", x, x)


class Anchors(NamedTuple):
    groups: list[np.ndarray]  #: the rows nearest to each anchor
    centres: np.ndarray
    radii: np.ndarray


def anchors(points: np.ndarray) -> Anchors:
    """About as many anchors as the root of the number of points, each the point farthest from those before it."""
    chosen, dist, owner = [0], np.sqrt(_squares(points - points[0])), np.zeros(len(points), np.int64)
    while len(chosen) ** 2 < len(points) and dist.max() > 0:
        far = int(dist.argmax())
        gap = np.sqrt(_squares(points[chosen] - points[far]))
        # By the triangle inequality, points nearer to their anchor than half the gap stay with it.
        near = np.flatnonzero(dist > gap[owner] / 2)
        d = np.sqrt(_squares(points[near] - points[far]))
        moved = d < dist[near]
        dist[near[moved]], owner[near[moved]] = d[moved], len(chosen)
        chosen.append(far)
    order = np.argsort(owner, kind="stable")
    starts = np.searchsorted(owner[order], np.arange(len(chosen)))
    return Anchors(np.split(order, starts[1:]), points[chosen], np.maximum.reduceat(dist[order], starts))


def merged(a: Anchors):
    """The anchors as a nested pair of pairs: those that share the smallest ball are put together first."""
    trees: list = list(range(len(a.radii)))
    centres, radii, off = a.centres.copy(), a.radii.copy(), np.inf
    ball = lambda i, gap: np.maximum(np.maximum(radii[i], radii), (gap + radii[i] + radii) / 2)
    size = np.array([ball(i, np.sqrt(_squares(centres - c))) for i, c in enumerate(centres)])
    np.fill_diagonal(size, off)
    for _ in range(len(trees) - 1):
        i, j = divmod(int(size.argmin()), len(trees))
        gap, r = np.sqrt(_squares(centres[i] - centres[j])), size[i, j]
        if gap > 0:
            centres[i] += np.clip((r - radii[i]) / gap, 0, 1) * (centres[j] - centres[i])
        trees[i], radii[i] = (trees[i], trees[j]), r
        gone = ~np.isfinite(size[i]) & (np.arange(len(trees)) != i)
        size[j], size[:, j] = off, off
        row = ball(i, np.sqrt(_squares(centres - centres[i])))
        row[gone | (np.arange(len(trees)) == i) | (np.arange(len(trees)) == j)] = off
        size[i], size[:, i] = row, row
        root = i
    return trees[root] if len(trees) > 1 else trees[0]


class Tree(NamedTuple):
    """Balls over the rows ``order[low:high]``; a ball without parts of its own has -1 as its children."""
    order: np.ndarray
    low: np.ndarray
    high: np.ndarray
    children: np.ndarray
    sums: np.ndarray
    centres: np.ndarray
    radii: np.ndarray


def grow(points: np.ndarray) -> Tree:
    """The metric tree of whole-number ``points``; the last ball holds all."""
    real = points.astype(float)
    order: list[np.ndarray] = []
    balls: list[tuple[int, int, int, int]] = []
    placed = 0

    def split(rows: np.ndarray) -> int:
        nonlocal placed
        if len(rows) > LEAF and len((a := anchors(real[rows])).groups) > 1:
            def place(tree) -> int:
                if isinstance(tree, int):
                    return split(rows[a.groups[tree]])
                left, right = place(tree[0]), place(tree[1])
                balls.append((balls[left][0], balls[right][1], left, right))
                return len(balls) - 1
            return place(merged(a))
        order.append(rows)
        balls.append((placed, placed + len(rows), -1, -1))
        placed += len(rows)
        return len(balls) - 1

    split(np.arange(len(points)))
    rows, (low, high, left, right) = np.concatenate(order), np.array(balls).T
    upto = np.vstack([np.zeros_like(points[:1]), np.cumsum(points[rows], axis=0)])
    sums, n = upto[high] - upto[low], high - low
    centres = sums / n[:, None]
    far = _squares(real[rows[ranges(low, n)]] - np.repeat(centres, n, axis=0))
    radii = np.sqrt(np.maximum.reduceat(far, np.cumsum(n) - n))
    return Tree(rows, low, high, np.stack([left, right], 1), sums, centres, radii)


def nearest(points: np.ndarray, tree: Tree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest entry of each point (ties to the first), and the sum and number of each entry's points."""
    k = len(entries)
    codes, sums, counts = np.empty(len(points), np.int64), np.zeros_like(entries), np.zeros(k, np.int64)
    apart = np.sqrt(_squares((entries[:, None] - entries).astype(float)))
    # An entry equal to an earlier one is never the first of the nearest.
    balls, able = np.array([len(tree.low) - 1]), ~np.tril(apart == 0, -1).any(axis=1)[None]
    while len(balls):
        d = np.where(able, _squares(tree.centres[balls, None] - entries), np.inf)
        best = d.argmin(axis=1)
        least = d[np.arange(len(balls)), best][:, None]
        # Squared distances of points are whole numbers, so half of one covers rounding of small values.
        able = able & (d - least <= 2 * tree.radii[balls, None] * apart[best] + 0.5 + 1e-9 * least)
        own = able.sum(axis=1) == 1
        low, n = tree.low[balls], tree.high[balls] - tree.low[balls]
        codes[tree.order[ranges(low[own], n[own])]] = np.repeat(best[own], n[own])
        np.add.at(sums, best[own], tree.sums[balls[own]])
        np.add.at(counts, best[own], n[own])
        whole = tree.children[balls, 0] < 0
        at = np.flatnonzero(~own & whole)
        if len(at):
            rows, ball = tree.order[ranges(low[at], n[at])], np.repeat(at, n[at])
            left = able[ball]
            width = left.sum(axis=1)
            starts, entry = np.cumsum(width) - width, np.nonzero(left)[1]
            d = _squares(np.repeat(points[rows], width, axis=0) - entries[entry])
            first = d == np.repeat(np.minimum.reduceat(d, starts), width)
            codes[rows] = chosen = np.minimum.reduceat(np.where(first, entry, k), starts)
            np.add.at(sums, chosen, points[rows])
            np.add.at(counts, chosen, 1)
        down = ~own & ~whole
        balls, able = tree.children[balls[down]].ravel(), np.repeat(able[down], 2, axis=0)
    return codes, sums, counts


def _blocks(vectors: DataFrame, dim: int, parts: int, scale: int) -> DataFrame:
    """``id, label, block``: vectors in blocks, each with its whole numbers and trees."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, BLOCK):
                b = whole.slice(at, BLOCK)
                x = b["vector"].flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, dim)
                x = np.clip(np.floor(scale * x), -LARGEST, LARGEST).astype(np.int64)
                cut = np.split(x, parts, axis=1)
                block = pickle.dumps([(p.astype(np.min_scalar_type(-np.abs(p).max() - 1)), grow(p)) for p in cut])
                yield pa.record_batch({"id": pa.array([b["id"].to_pylist()]), "label": pa.array([b["label"].to_pylist()], pa.list_(pa.int64())),
                                       "block": pa.array([block], pa.binary())})
    return vectors.mapInArrow(run, "id array<long>, label array<long>, block binary")


def _updated(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks ``[part, entry, position]`` moved to the means of their parts, rounded down; unused entries stay."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
        for b in batches:
            for block in b["block"]:
                for part, (x, tree) in enumerate(pickle.loads(block.as_py())):
                    _, s, n = nearest(x.astype(np.int64), tree, books[part])
                    sums[part] += s
                    counts[part] += n
        part, entry = np.nonzero(counts)
        values = np.column_stack([counts[part, entry], sums[part, entry]])
        position = np.tile(np.arange(values.shape[1]), len(part))
        yield pa.record_batch({"part": pa.array(np.repeat(part, values.shape[1]), pa.int32()), "entry": pa.array(np.repeat(entry, values.shape[1]), pa.int32()),
                               "position": pa.array(position, pa.int32()), "value": pa.array(values.ravel(), pa.int64())})
    rows = blocks.select("block").mapInArrow(run, "part int, entry int, position int, value long").groupBy(
        "part", "entry", "position").agg(F.sum("value").alias("value")).collect()  # as many rows as the codebooks have numbers
    totals = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
    for part, entry, position, value in rows:
        totals[part, entry, position] = value
    n = totals[:, :, :1]
    return np.where(n > 0, totals[:, :, 1:] // np.maximum(n, 1), books)


def encode(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256) -> tuple[DataFrame, np.ndarray]:
    """``vec_id, label, code, error`` for each row of ``vec_id, embedding, label``, and the codebooks.

    ``code`` has two hexadecimal digits for each part, ``error`` is the squared
    distance between a vector and its entries.  Components are multiplied by
    ``scale`` and rounded down.  Codebooks start as the parts of the first vectors
    by ``vec_id``.  Rows with a null, a null or endless component, no component or
    another length than the first vector are left out; repeated rows each count.
    """
    if entries > 256:
        raise ValueError("two hexadecimal digits number 256 entries at most")
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & fine).select(
        F.col("vec_id").alias("id"), F.col("label").cast("long").alias("label"), F.col("embedding").alias("vector"))
    shape = "vec_id long, label long, code string, error long"
    first = kept.orderBy("id", "vector").select("vector").limit(entries).collect()
    if not first:
        return vectors.sparkSession.createDataFrame([], shape), np.zeros((parts, 0, 0), np.int64)
    dim = len(first[0].vector)
    if dim % parts:
        raise ValueError(f"vectors of {dim} components can't be cut into {parts} equal parts")
    kept = kept.where(F.size("vector") == dim)
    start = np.array([x.vector for x in first if len(x.vector) == dim], float)
    start = np.clip(np.floor(scale * start), -LARGEST, LARGEST).astype(np.int64)
    books = start.reshape(len(start), parts, -1).transpose(1, 0, 2).copy()
    blocks = stored(_blocks(kept, dim, parts, scale), "vector-blocks")
    for _ in range(rounds):
        books = _updated(blocks, books)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for ids, labels, block in zip(b["id"], b["label"], b["block"]):
                codes, error = [], 0
                for part, (x, tree) in enumerate(pickle.loads(block.as_py())):
                    x = x.astype(np.int64)
                    code, _, _ = nearest(x, tree, books[part])
                    codes.append(code)
                    error = error + _squares(x - books[part][code])
                digits = np.stack(codes, 1).astype(np.uint8).tobytes().hex()
                yield pa.record_batch({"vec_id": ids.values, "label": labels.values, "error": pa.array(error, pa.int64()),
                                       "code": pa.array([digits[i:i + 2 * parts] for i in range(0, len(digits), 2 * parts)])}
                                      ).select(["vec_id", "label", "code", "error"])
    return blocks.mapInArrow(run, shape), books


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The embeddings as codes of 16 bytes, with what each vector and each label loses by it."""
    coded, books = encode(load(spark, folder, "embeddings"))
    coded = stored(coded, "vector-codes")
    labels = stored(coded.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors").alias("l")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.alias("v").join(labels, F.col("v.label").eqNullSafe(F.col("l.label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
