"""Reversible line deduplication with sharded cuckoo filters and exact reference counts.

A store keeps one reference for each line key and document that holds it, as a
log of additions and removals, so documents can come and go.  Every shard of
keys also has a cuckoo filter of the keys in use.  A batch of documents is
screened against the filters: keys they don't know are new and need no look at
the references; for the others the exact counts decide.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amity.llm.tables import load, slices, stored, utf8
from amity.session import work_path

SHORTEST = 10        # code points in a line that counts as repeated
SHARD_KEYS = 100_000  # keys in one cuckoo filter, about
_SPACE = b" \t\n\x0b\x0c\r"


def line_key(line: bytes) -> bytes | None:
    """The 16-byte key of a line, or none if it is too short to count."""
    text = line.strip(_SPACE).lower()  # bytes: only A-Z
    if len(text) < SHORTEST or len(text) < 4 * SHORTEST and len(text.decode()) < SHORTEST:
        return None
    return hashlib.blake2b(text, digest_size=16).digest()


class CuckooFilter:
    """A set of 64-bit hashes kept as 16-bit fingerprints in buckets of four.

    It never misses a member, rarely takes another hash for one, and forgets
    members.  When a layer is full, the next one is twice as large.
    """

    def __init__(self, capacity: int = 1024, data: bytes = b""):
        self.capacity = capacity
        self.layers: list[np.ndarray] = []
        while data:
            size = int.from_bytes(data[:8], "little")
            self.layers.append(np.frombuffer(data[8:8 + size], "<u2").reshape(-1, 4).copy())
            data = data[8 + size:]

    def to_bytes(self) -> bytes:
        return b"".join(x.nbytes.to_bytes(8, "little") + x.astype("<u2").tobytes() for x in self.layers)

    @staticmethod
    def _places(layer: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Fingerprint and both buckets of each hash; either bucket follows from the other."""
        marks = ((hashes >> np.uint64(48)) % np.uint64(65535) + np.uint64(1)).astype(np.uint16)
        one = (hashes & np.uint64(len(layer) - 1)).astype(np.int64)
        return marks, one, one ^ CuckooFilter._step(layer, marks)

    @staticmethod
    def _step(layer: np.ndarray, marks):
        return (np.int64(0x5BD1E995) * np.asarray(marks, np.int64) >> 7) & (len(layer) - 1)

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        out = np.zeros(len(hashes), bool)
        for layer in self.layers:
            marks, one, two = self._places(layer, hashes)
            out |= ((layer[one] == marks[:, None]) | (layer[two] == marks[:, None])).any(axis=1)
        return out

    def add(self, hashes: np.ndarray) -> None:
        """Add distinct hashes that aren't members yet."""
        while len(hashes):
            room = int(0.9 * self.layers[-1].size) - np.count_nonzero(self.layers[-1]) if self.layers else 0
            if room > 0:
                hashes = np.concatenate([self._fill(self.layers[-1], hashes[:room]), hashes[room:]])
            if len(hashes):
                last = len(self.layers[-1]) if self.layers else 0
                size = 1 << max((max(len(hashes), self.capacity) // 3).bit_length(), last.bit_length())
                self.layers.append(np.zeros((size, 4), np.uint16))

    def _fill(self, layer: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Put hashes into free slots, moving others to their second bucket; returns what found no room."""
        marks, one, two = self._places(layer, hashes)
        order = np.argsort(one, kind="stable")
        bucket = one[order]
        slot = np.count_nonzero(layer[bucket], axis=1) + np.arange(len(bucket)) - np.searchsorted(bucket, bucket)
        layer[bucket[slot < 4], slot[slot < 4]] = marks[order[slot < 4]]
        left = []
        for i in order[slot >= 4].tolist():
            mark, at, moves = int(marks[i]), int(two[i]), []
            for turn in range(200):
                free = np.flatnonzero(layer[at] == 0)
                if len(free):
                    layer[at, free[0]] = mark
                    break
                slot_out = (turn + mark) % 4
                moves.append((at, slot_out))
                mark, layer[at, slot_out] = int(layer[at, slot_out]), mark
                at ^= int(self._step(layer, mark))
            else:  # undo the moves, so that no member is lost
                for at, slot_out in reversed(moves):
                    mark, layer[at, slot_out] = int(layer[at, slot_out]), mark
                left.append(i)
        return hashes[left]

    def remove(self, hashes: np.ndarray) -> None:
        """Forget members."""
        for i in range(len(hashes)):
            for layer in self.layers:
                mark, one, two = (x[0] for x in self._places(layer, hashes[i:i + 1]))
                at = next((b for b in (one, two) if mark in layer[b]), None)
                if at is not None:
                    row = layer[at].tolist()
                    row.remove(mark)
                    layer[at] = [*row, 0]  # slots fill from the first
                    break


def _references(documents: DataFrame) -> DataFrame:
    """``doc_id, key, hash``: one row for each document and line key in it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for b in slices(whole, "text"):
                keys = [{k for line in (x or b"").split(b"\n") if (k := line_key(line))} for x in utf8(b["text"])]
                flat = [k for own in keys for k in own]
                owners = np.repeat(np.arange(b.num_rows), [len(own) for own in keys])
                yield pa.record_batch({
                    "doc_id": b["doc_id"].take(pa.array(owners)), "key": pa.array(flat, pa.binary()),
                    "hash": pa.array(np.frombuffer(b"".join([k[:8] for k in flat]), "<i8"), pa.int64())})
    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, key binary, hash long")


class LineStore:
    """Line references and filters of a changing set of documents, under ``folder``.

    Each insertion or deletion appends a batch, which counts once its filters,
    written last, are complete.  ``insert`` expects documents that the store
    doesn't hold; ``delete`` takes back exactly what inserting them did.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder, self.batch = spark, folder, 0
        while self._exists(f"{folder}/filters/batch={self.batch}/_SUCCESS"):
            self.batch += 1

    def _exists(self, path: str) -> bool:
        p = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(p)

    def references(self) -> DataFrame:
        """``key, hash, doc_id`` of all lines of the documents now held."""
        if not self.batch:
            return self.spark.createDataFrame([], "key binary, hash long, doc_id long")
        log = self.spark.read.parquet(*[f"{self.folder}/references/batch={i}" for i in range(self.batch)])
        return log.groupBy("key", "hash", "doc_id").agg(F.sum("change").alias("n")).where("n > 0").drop("n")

    def filters(self) -> DataFrame:
        """``shard, shards, filter``: the cuckoo filter of each shard that has keys."""
        if not self.batch:
            return self.spark.createDataFrame([], "shard long, shards long, filter binary")
        return self.spark.read.parquet(f"{self.folder}/filters/batch={self.batch - 1}")

    def _log(self, references: DataFrame, change: int) -> DataFrame:
        path = f"{self.folder}/references/batch={self.batch}"
        changes = references.select("key", "hash", "doc_id", F.lit(change).alias("change"))
        changes.write.mode("overwrite").parquet(path)  # over what a failed attempt at this batch left
        return self.spark.read.schema(changes.schema).parquet(path)

    def _with_room(self, before: DataFrame, filters: DataFrame, n_added: int) -> tuple[DataFrame, int]:
        """The filters and their number of shards, made anew from the references when the store outgrows them.

        Shards at least double then, so that a growing store rarely does this.
        """
        shards = filters.agg(F.max("shards")).first()[0] or 0
        logged = [f"{self.folder}/references/batch={i}" for i in range(self.batch)]
        needed = ((self.spark.read.parquet(*logged).count() if logged else 0) + n_added) // SHARD_KEYS + 1
        if needed < 2 * shards:
            return filters, shards
        if shards:
            held = before.groupBy("key", "hash").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
            filters = _screen(held, filters.limit(0), needed, "all").where("filter is not null")
        return filters, needed

    def insert(self, documents: DataFrame) -> DataFrame:
        """Add ``documents``; returns ``key, first_doc`` of their lines that several documents hold."""
        before, filters = self.references(), self.filters()
        added = self._log(_references(documents), 1)
        # Per key: partial aggregation leaves a line of very many documents one row per task.
        keys = added.groupBy("key", "hash").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
        filters, shards = self._with_room(before, filters, added.count())
        screened = _screen(keys, filters, shards, "new")
        rows = screened.where("filter is null")
        maybe = stored(rows.where("known"), "maybe-known-lines")
        filters = screened.where("filter is not null")
        shared = rows.where("not known and first_doc < last_doc").select("key", "first_doc")
        if not maybe.isEmpty():
            held = stored(before.join(maybe.select("key"), "key", "left_semi").groupBy("key")
                          .agg(F.min("doc_id").alias("held_by")), "known-lines")
            checked = maybe.join(held, "key", "left")
            shared = shared.unionByName(checked.where("held_by is not null or first_doc < last_doc")
                                        .select("key", F.least("first_doc", "held_by").alias("first_doc")))
            # The filters took these for members, but they are new.
            filters = _screen(checked.where("held_by is null").select(keys.columns), filters, shards, "all").where(
                "filter is not null")
        self._finish(filters, shards)
        return shared

    def delete(self, documents: DataFrame) -> None:
        """Remove the references of ``documents`` (by ``doc_id``), and keys that nothing holds any more."""
        before, filters = self.references(), self.filters()
        gone = self._log(before.join(documents.select("doc_id"), "doc_id", "left_semi"), -1)
        left = before.join(gone.select("key", "doc_id"), ["key", "doc_id"], "left_anti")
        keys = (gone.groupBy("key", "hash").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
                .join(left.select("key"), "key", "left_anti"))
        shards = filters.agg(F.max("shards")).first()[0] or 1
        self._finish(_screen(keys, filters, shards, "none").where("filter is not null"), shards)

    def _finish(self, filters: DataFrame, shards: int) -> None:
        (filters.select("shard", F.lit(shards).cast("long").alias("shards"), "filter")
         .write.mode("overwrite").parquet(f"{self.folder}/filters/batch={self.batch}"))
        self.batch += 1


def _screen(keys: DataFrame, filters: DataFrame, shards: int, add: str) -> DataFrame:
    """Look up distinct ``keys`` in the filter of their shard, and update it.

    ``add``: the keys that the filter gets; ``none`` removes them instead.
    Returns the keys with ``known``, and one row with the new filter per shard.
    """
    def run(shard: tuple, own: pa.Table, old: pa.Table) -> pa.Table:
        members = CuckooFilter(data=old["filter"][0].as_py() if len(old) else b"")
        hashes = own["hash"].to_numpy().view(np.uint64)
        known = members.contains(hashes)
        if add == "none":
            members.remove(hashes)
        else:
            members.add(hashes if add == "all" else hashes[~known])
        n = len(own)
        columns = {c: own[c].to_pylist() + [None] for c in ("key", "hash", "first_doc", "last_doc")}
        return pa.table({**columns, "known": [*known.tolist(), None], "shard": [shard[0].as_py()] * (n + 1),
                         "filter": [None] * n + [members.to_bytes()]}, _SCREENED)

    dealt = keys.withColumn("shard", F.pmod("hash", F.lit(shards)).cast("long"))
    return stored(dealt.groupBy("shard").cogroup(filters.select("shard", "filter").groupBy("shard")).applyInArrow(
        run, "key binary, hash long, first_doc long, last_doc long, known boolean, shard long, filter binary"),
        "screened-lines")


_SCREENED = pa.schema([("key", pa.binary()), ("hash", pa.int64()), ("first_doc", pa.int64()), ("last_doc", pa.int64()),
                       ("known", pa.bool_()), ("shard", pa.int64()), ("filter", pa.binary())])


def drop_lines(documents: DataFrame, references: DataFrame, shared: DataFrame) -> DataFrame:
    """``doc_id, text, n_lines, n_dropped``: texts without the ``shared`` lines that another document keeps."""
    gone = stored(references.join(stored(shared, "shared-lines"), "key").where("doc_id != first_doc")
                  .groupBy("doc_id").agg(F.collect_set("key").alias("gone")), "dropped-lines")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for b in slices(whole, "text"):
                texts, n_lines, n_dropped = [], [], []
                for text, drop in zip(utf8(b["text"]), b["gone"].to_pylist()):
                    lines = (text or b"").split(b"\n")
                    drop = set(drop or ())
                    kept = [x for x in lines if line_key(x) not in drop] if drop else lines
                    texts.append(b"\n".join(kept))
                    n_lines.append(len(lines))
                    n_dropped.append(len(lines) - len(kept))
                yield pa.record_batch({"doc_id": b["doc_id"], "text": pa.array(texts, pa.binary()).cast(pa.string()),
                                       "n_lines": pa.array(n_lines, pa.int64()), "n_dropped": pa.array(n_dropped, pa.int64())})
    return (documents.select("doc_id", "text").join(gone.hint("shuffle_hash"), "doc_id", "left")
            .mapInArrow(run, "doc_id long, text string, n_lines long, n_dropped long"))


def drop_repeated_lines(documents: DataFrame, store: LineStore | None = None) -> DataFrame:
    """Insert ``documents`` into ``store`` and return their texts without repeated lines.

    Lines end at a newline.  A line repeats when at least two documents hold it,
    apart from white space around it and the case of A-Z, and it has at least
    ten code points then; only the smallest ``doc_id`` holding it keeps it, with
    all its occurrences there.  A null or empty text is one empty line.  Rows
    that repeat a ``doc_id`` are treated as one document.  Other columns are
    ignored.  Without a ``store``, a new one is made for these documents alone.
    """
    store = store or LineStore(documents.sparkSession, work_path(documents.sparkSession, "lines"))
    shared = store.insert(documents)
    added = documents.sparkSession.read.parquet(f"{store.folder}/references/batch={store.batch - 1}")
    return drop_lines(documents, added, shared)


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses, and the digest of the text that is left."""
    cleaned = drop_repeated_lines(load(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
