"""Near-duplicate documents: an exact Jaccard join on word shingles with multi-match prefixes.

If shingles are put in one global order, two similar texts must share some of
their first ones; the longer the prefixes, the more they must share (Wang, Li
and Feng, "Can we beat the prefix filtering?", SIGMOD 2012).  The join uses
this twice:

1. Over all documents, in buckets of shingles: a document stays a candidate only
   if enough of its prefix occurs in other texts.  Candidates are grouped by
   their rarest shared shingles; requiring several matches allows each text to
   ignore its most frequent ones, so common passages don't connect everything.
2. Within the groups, every document lengthens its prefix for as long as
   verifying the candidates would cost more than reading further shingles.

Texts with the same shingles are one class from the start.  Groups give links
that connect them, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amity.llm.components import components
from amity.llm.tables import bitmap, in_bitmap, load, ranges, slices, stored, utf8
from amity.llm.words import BY_SPACE, grams, mixed, split_words

SHINGLE = 5                 # words
BUCKET_POSTINGS = 2_000_000  # shingles that one task compares
TASK_SHINGLES = 2_000_000    # shingles of the texts that one task joins
_BITS = np.uint64(50)        # of a shingle's hash


def shared_least(n):
    """Shingles that a text of ``n`` (all positive) must share, at least: 3/4 of its own."""
    return (3 * n + 3) // 4


def matches(n):
    """Matches required of a text's long prefix."""
    return np.maximum(1, n // 8)


def ignorable(n):
    """Matches that a text can ignore and still meet every partner, which may have a quarter fewer shingles."""
    return matches(shared_least(n)) - 1


def shingle_sets(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text in ascending order, one text after the other, and their numbers."""
    words = split_words(texts, BY_SPACE)
    owner, n = words.owner(), np.diff(words.first)
    hashed = grams(words.hashes, SHINGLE)
    inside = owner[:len(hashed)] == owner[len(owner) - len(hashed):]
    found, owners = [hashed[inside]], [owner[:len(hashed)][inside]]
    for length in range(1, SHINGLE):  # short texts are one shingle
        short = np.flatnonzero(n == length)
        own = np.zeros(len(short), np.uint64)
        for j in range(length):
            own = mixed(own + words.hashes[words.first[short] + j])
        found.append(own)
        owners.append(short)
    keys = np.sort((np.concatenate(owners).astype(np.uint64) << _BITS) | np.concatenate(found) >> (np.uint64(64) - _BITS))
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
    sizes = np.bincount((keys >> _BITS).astype(np.int64), minlength=len(texts))
    return keys & np.uint64((1 << int(_BITS)) - 1), sizes


def signatures(shingles: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit hashes of each set."""
    ends = np.cumsum(sizes)
    out = []
    for salt in (0x51ED270B, 0xC2B2AE3D27D4EB4F):
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(shingles ^ np.uint64(salt)), dtype=np.uint64)])
        out.append(mixed(total[ends] - total[ends - sizes]).view(np.int64))
    return out[0], out[1]


_COLUMNS = ["classes", "sizes", "counts", "shingles"]
_POSTINGS = "bucket long, " + ", ".join(f"{c} binary" for c in _COLUMNS)
_POSTINGS_SCHEMA = pa.schema([("bucket", pa.int64()), *((c, pa.binary()) for c in _COLUMNS)])


def _deal(shingles: np.ndarray, owner: np.ndarray, classes: np.ndarray, sizes: np.ndarray, buckets: int) -> Iterator[pa.RecordBatch]:
    """Postings by bucket: of each class its size, how many shingles fall there, and the shingles."""
    bucket = (shingles % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    rest = (shingles[order] // np.uint64(buckets)).astype(np.uint32)
    owner = owner[order]
    numbers, starts = np.unique(bucket[order], return_index=True)
    rows = []
    for number, a, b in zip(numbers.tolist(), starts, [*starts[1:], len(order)]):
        own, counts = np.unique(owner[a:b], return_counts=True)
        rows.append((number, classes[own].tobytes(), sizes[own].astype(np.uint32).tobytes(),
                     counts.astype(np.uint32).tobytes(), rest[a:b].tobytes()))
    if rows:
        columns = list(zip(*rows))
        yield pa.record_batch([pa.array(columns[0], pa.int64()), *(pa.array(c, pa.binary()) for c in columns[1:])],
                              schema=_POSTINGS_SCHEMA)


def _gathered(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of one bucket: its classes, their sizes, and each posting once as (shingle, class number), by shingle."""
    column = lambda c, kind: np.frombuffer(b"".join(rows[c].to_pylist()), kind)
    classes, first, number = np.unique(column("classes", np.int64), return_index=True, return_inverse=True)
    keys = column("shingles", np.uint32).astype(np.uint64) << np.uint64(32) | np.repeat(
        number, column("counts", np.uint32)).astype(np.uint64)
    keys = np.unique(keys)
    return classes, column("sizes", np.uint32)[first], keys >> np.uint64(32), (keys & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _candidates(documents: DataFrame, total: int) -> DataFrame:
    """``class, grp`` of the texts that may have a near duplicate; only texts of one group can be similar."""
    buckets = total * 3 // 8 // BUCKET_POSTINGS + 1

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for b in slices(whole, "text"):
                shingles, sizes = shingle_sets(utf8(b["text"]))
                classes, first = np.unique(signatures(shingles, sizes)[0], return_index=True)
                starts, sizes = (np.cumsum(sizes) - sizes)[first], sizes[first]
                length = np.where(sizes > 0, sizes - shared_least(sizes) + matches(sizes), 0)
                yield from _deal(shingles[ranges(starts, length)], np.repeat(np.arange(len(first)), length),
                                 classes, sizes, buckets)

    def shared(key: tuple, rows: pa.Table) -> pa.Table:
        """Shingles that several classes have, dealt by class, with how many have each."""
        classes, sizes, shingle, number = _gathered(rows)
        count = np.diff(np.flatnonzero(np.concatenate([[True], shingle[1:] != shingle[:-1], [True]])))
        keep = np.repeat(count > 1, count)
        own = classes[number[keep]]
        part = own % buckets
        order = np.argsort(part, kind="stable")
        parts, starts = np.unique(part[order], return_index=True)
        columns = {"classes": own, "sizes": sizes[number[keep]],
                   "frequencies": np.repeat(count, count)[keep].astype(np.uint32),
                   "shingles": shingle[keep] * np.uint64(buckets) + np.uint64(key[0].as_py())}
        cut = lambda values: [x.tobytes() for x in np.split(values[order], starts[1:])] if len(parts) else []
        return pa.table({"part": pa.array(parts, pa.int64())} | {c: pa.array(cut(v), pa.binary()) for c, v in columns.items()})

    def rarest(rows: pa.Table) -> pa.Table:
        """Postings of classes with enough shared shingles, without the frequent ones that can be ignored."""
        column = lambda c, kind: np.frombuffer(b"".join(rows[c].to_pylist()), kind)
        shingle, sizes = column("shingles", np.uint64), column("sizes", np.uint32).astype(np.int64)
        classes, number = np.unique(column("classes", np.int64), return_inverse=True)
        order = np.lexsort((shingle, column("frequencies", np.uint32), number))
        n = np.bincount(number)
        first = np.cumsum(n) - n
        sizes = sizes[order][first]
        kept = np.maximum(0, n - ignorable(sizes))
        return pa.Table.from_batches(_deal(shingle[order][ranges(first, kept)], np.repeat(np.arange(len(classes)), kept),
                                           classes, sizes, buckets), _POSTINGS_SCHEMA)

    def connect(rows: pa.Table) -> pa.Table:
        classes, _, shingle, number = _gathered(rows)
        starts = np.flatnonzero(np.concatenate([[True], shingle[1:] != shingle[:-1]]))
        counts = np.diff([*starts, len(shingle)])
        label = np.arange(len(classes))
        while True:  # the smallest class number that shared shingles lead to
            new = label.copy()
            np.minimum.at(new, number, np.repeat(np.minimum.reduceat(label[number], starts), counts))
            new = new[new]
            if (new == label).all():
                return pa.table({"a": classes, "b": classes[label]})
            label = new

    edges = (documents.select("text").mapInArrow(prefixes, _POSTINGS).groupBy("bucket")
             .applyInArrow(shared, "part long, classes binary, sizes binary, frequencies binary, shingles binary")
             .groupBy("part").applyInArrow(rarest, _POSTINGS).groupBy("bucket").applyInArrow(connect, "a long, b long"))
    return components(edges).select(F.col("node").alias("class"), F.col("root").alias("grp"))


def join_sets(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect all sets with a Jaccard similarity of at least 3/4, as far as such links lead."""
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    owner = np.repeat(np.arange(len(sets)), sizes)
    posting = owner[np.argsort(codes, kind="stable")]
    frequency = np.bincount(codes)
    first = np.cumsum(frequency) - frequency
    marked = np.zeros(len(frequency), bool)
    waiting = np.ones(len(sets), bool)
    counts = np.zeros(len(sets), np.int64)  # only what a text meets is counted and cleared, so short texts stay cheap
    links = []
    for seed in range(len(sets)):
        queue = [seed] if waiting[seed] else []
        waiting[seed] = False
        while queue:
            i = queue.pop()
            own = codes[starts[i]:starts[i] + sizes[i]]
            own = own[np.argsort(frequency[own], kind="stable")]
            base = sizes[i] - shared_least(sizes[i])
            met, read, need = np.empty(0, np.int64), 0, 1
            while True:
                more = own[read:base + need]
                others = posting[ranges(first[more], frequency[more])]
                others = others[waiting[others]]
                np.add.at(counts, others, 1)
                met = np.concatenate([met, others])
                read = base + need
                found = np.unique(met[counts[met] >= need])
                found = found[(4 * sizes[found] >= 3 * sizes[i]) & (4 * sizes[i] >= 3 * sizes[found])]
                # Read on while that is cheaper than comparing what is left.
                step = max(1, need)
                if read + step > sizes[i] or sizes[found].sum() <= 2 * frequency[own[read:read + step]].sum():
                    break
                need += step
            counts[met] = 0
            if not len(found):
                continue
            marked[own] = True
            common = np.add.reduceat(marked[codes[ranges(starts[found], sizes[found])]].astype(np.int64),
                                     np.cumsum(sizes[found]) - sizes[found])
            marked[own] = False
            near = found[100 * common >= 75 * (sizes[i] + sizes[found] - common)]
            waiting[near] = False
            queue += near.tolist()
            links += [(i, int(j)) for j in near]
    return links


def _links(tasks: DataFrame) -> DataFrame:
    """``a, b``: links between the texts (``doc_id, shingles``) of each ``task``."""
    def run(rows: pa.Table) -> pa.Table:
        ids = rows["doc_id"].to_pylist()
        found = join_sets([np.frombuffer(x, np.uint64) for x in rows["shingles"].to_pylist()])
        return pa.table({"a": pa.array([ids[i] for i, _ in found], pa.int64()),
                         "b": pa.array([ids[j] for _, j in found], pa.int64())})
    return tasks.select("task", "doc_id", "shingles").groupBy("task").applyInArrow(run, "a long, b long")


def _similar(documents: DataFrame, members: DataFrame) -> DataFrame:
    """``node, root`` of the texts in ``members`` (``class, doc_id, n, grp``) that have a near duplicate."""
    wanted = documents.sparkSession.sparkContext.broadcast(bitmap(members, "class"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for b in slices(whole, "text"):
                shingles, sizes = shingle_sets(utf8(b["text"]))
                keep = np.flatnonzero(in_bitmap(wanted.value, signatures(shingles, sizes)[0].view(np.uint64)) & (sizes > 0))
                ends = np.cumsum(sizes)
                yield pa.record_batch({"doc_id": b["doc_id"].take(pa.array(keep)), "shingles": pa.array(
                    [shingles[ends[i] - sizes[i]:ends[i]].tobytes() for i in keep], pa.binary())})

    groups = members.groupBy("grp").agg(F.sum("n").alias("total"), F.min("doc_id").alias("pivot"))
    groups = stored(groups.withColumn("blocks", F.ceil(F.col("total") / TASK_SHINGLES)), "candidate-groups")
    small = (groups.where("blocks = 1").agg(F.sum("total")).first()[0] or 0) // TASK_SHINGLES + 1
    block = F.pmod(F.xxhash64("doc_id"), "blocks")
    dealt = members.join(groups, "grp").withColumn("block", block)
    texts = stored(documents.select("doc_id", "text").mapInArrow(sets, "doc_id long, shingles binary")
                   .join(dealt, "doc_id").dropDuplicates(["doc_id"]), "candidate-sets")
    # Small groups share tasks.  A large one is dealt into blocks that all hold its first text.
    task = lambda *more: F.concat_ws("-", "grp", *more)
    own = F.when(F.col("blocks") == 1, F.array(F.pmod(F.xxhash64("grp"), F.lit(small)).cast("string")))
    blocks = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda i: task(i))
    first = stored(_links(texts.withColumn("task", F.explode(own.otherwise(
        F.when(F.col("doc_id") == F.col("pivot"), blocks).otherwise(F.array(task("block"))))))), "near-links")
    large = texts.where("blocks > 1")
    if large.isEmpty():
        return components(first)
    # In a large group, texts outside its largest component still have to meet all others.
    labelled = stored(large.join(components(first), F.col("doc_id") == F.col("node"), "left")
                      .select("doc_id", "grp", "n", F.coalesce("root", "doc_id").alias("root")), "group-labels")
    main = (labelled.groupBy("grp", "root").agg(F.sum("n").alias("n")).groupBy("grp")
            .agg(F.max_by("root", F.struct("n", "root")).alias("main")))
    outside = stored(labelled.join(main, "grp").where("root != main").select("doc_id", "grp", "n"), "group-rest")
    rounds = outside.groupBy("grp").agg(F.ceil(F.sum("n") / TASK_SHINGLES).alias("rounds"))
    large = large.join(rounds, "grp")
    turn = F.pmod(F.xxhash64("doc_id", F.lit(1)), "rounds")
    hosts = large.withColumn("task", F.explode(F.transform(F.sequence(F.lit(0).cast("long"), F.col("rounds") - 1),
                                                           lambda i: task("block", i))))
    guests = large.join(outside.select("doc_id"), "doc_id", "left_semi").withColumn(
        "task", F.explode(F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda i: task(i, turn))))
    both = hosts.unionByName(guests).dropDuplicates(["task", "doc_id"])
    return components(first.unionByName(stored(_links(both), "near-links")))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of each document.

    Words are runs of anything but white space, with A-Z in lower case; a text's
    set holds its distinct runs of five words, or all of its words if it has
    fewer.  Documents link when their sets have a Jaccard similarity of at least
    0.75; ``component_id`` is the smallest ``doc_id`` that links lead to.  Null,
    empty and blank texts have no shingles and no links.  Rows that repeat a
    ``doc_id`` are returned each; other columns are ignored.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for b in slices(whole, "text"):
                shingles, sizes = shingle_sets(utf8(b["text"]))
                one, two = signatures(shingles, sizes)
                yield pa.record_batch({"doc_id": b["doc_id"], "n": pa.array(sizes, pa.int64()),
                                       "class": pa.array(one), "check": pa.array(two)})
    sets = stored(documents.select("doc_id", "text").mapInArrow(describe, "doc_id long, n long, class long, check long"), "sets")
    classes = stored(sets.where("n > 0").groupBy("class", "check", "n").agg(F.min("doc_id").alias("doc_id")), "classes")
    groups = _candidates(documents, sets.agg(F.sum("n")).first()[0] or 0)
    members = stored(classes.join(groups, "class").select("class", "doc_id", "n", "grp"), "members")
    roots = stored(classes.join(_similar(documents, members), F.col("doc_id") == F.col("node"), "left")
                   .select("class", "check", "n", F.coalesce("root", "doc_id").alias("root")), "class-roots")
    return sets.join(roots, ["class", "check", "n"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("root", "doc_id").alias("component_id"))


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of each group of near duplicates, that with the smallest ``doc_id``."""
    gone = stored(near_duplicates(documents).where("component_id != doc_id").select("doc_id"), "near-copies")
    return documents.join(gone, "doc_id", "left_anti").select(documents.columns)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near duplicates, directly or through others."""
    return near_duplicates(load(spark, folder, "documents"))
