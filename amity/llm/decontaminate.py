"""Passages of benchmark items inside training documents, by winnowed fingerprints.

Of the k-gram hashes in each window of words only the smallest is kept, so two
texts that share a whole window always share a fingerprint.  Document
fingerprints that a benchmark also has are extended to the full window by
comparing its words.

Fingerprints of the benchmark are found in tasks and joined with those of the
documents.  A bitmap of fixed size tells beforehand which can match, so one pass
over the documents leaves only passages that probably are in the benchmark to shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amity.llm.tables import bitmap, in_bitmap, load, ranges, slices, stored, utf8
from amity.llm.words import BY_LETTERS, Words, grams, mixed, split_words

WINDOW = 10  # words


def fingerprints(hashes: np.ndarray, length: int) -> np.ndarray:
    """The fingerprint of each run of ``length`` words: the smallest hash of its k-grams, different for each length."""
    k = (length + 1) // 2
    hashed = grams(hashes, k)
    n = max(0, len(hashes) - length + 1)
    out = hashed[:n].copy()
    for j in range(1, length - k + 1):
        np.minimum(out, hashed[j:j + n], out=out)
    return mixed(out ^ np.uint64(length))


def window_text(words: Words, at: int, length: int) -> bytes:
    return b" ".join(words.text[words.starts[at]:words.ends[at + length - 1]].split())


def _windows(benchmark: DataFrame, window: int) -> DataFrame:
    """``mark, length, passage, item``: the windows of each item; one of fewer words is a window itself."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for b in slices(whole, "text"):
                words = split_words(utf8(b["text"]), BY_LETTERS)
                sizes = np.diff(words.first)
                for length in np.unique(np.minimum(sizes, window)).tolist():
                    rows = np.flatnonzero(np.minimum(sizes, window) == length)
                    if not length:
                        continue
                    n = sizes[rows] - length + 1
                    at = ranges(words.first[rows], n)
                    yield pa.record_batch({
                        "mark": pa.array(fingerprints(words.hashes, length)[at].view(np.int64)),
                        "length": pa.array(np.full(len(at), length), pa.int32()),
                        "passage": pa.array([window_text(words, i, length) for i in at.tolist()], pa.binary()),
                        "item": b["item"].take(pa.array(np.repeat(rows, n)))})
    return benchmark.select(F.col("item_id").cast("string").alias("item"), "text").mapInArrow(
        run, "mark long, length int, passage binary, item string").distinct()


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """For each document: ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated``.

    Words are runs of ASCII letters and digits (in lower case) and characters
    beyond ASCII.  ``n_hit`` counts the document words inside any occurrence of
    ``window`` consecutive words of an item; an item of fewer words must occur
    whole.  ``items_sha256`` is the digest of the matching item ids, sorted as
    strings and joined by commas.  Null and empty texts have no words and match
    nothing; repeated rows of one ``doc_id`` are reported once; repeated items
    count once; other columns are ignored.
    """
    known = stored(_windows(benchmark, window), "benchmark-windows")
    lengths = sorted(r.length for r in known.select("length").distinct().collect())  # ``window`` numbers at most
    marks = documents.sparkSession.sparkContext.broadcast(bitmap(known, "mark"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for b in slices(whole, "text"):
                words = split_words(utf8(b["text"]), BY_LETTERS)
                found: list[list[dict]] = [[] for _ in range(b.num_rows)]
                for length in lengths:
                    own = fingerprints(words.hashes, length)
                    places = np.flatnonzero(in_bitmap(marks.value, own))
                    docs = np.searchsorted(words.first, places, "right") - 1
                    inside = places + length <= words.first[docs + 1]
                    for doc, place in zip(docs[inside].tolist(), places[inside].tolist()):
                        found[doc].append({"place": place - int(words.first[doc]), "length": length, "mark": int(own[place].view(np.int64)),
                                           "passage": window_text(words, place, length)})
                yield pa.record_batch({"doc_id": b["doc_id"], "n_words": pa.array(np.diff(words.first), pa.int64()), "found": pa.array(found, kind)})

    kind = pa.list_(pa.struct({"place": pa.int64(), "length": pa.int32(), "mark": pa.int64(), "passage": pa.binary()}))
    read = stored(documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_words long, found array<struct<place:long, length:int, mark:long, passage:binary>>"), "document-marks")
    # Equal fingerprints only propose a passage; its words decide.
    near = read.select("doc_id", F.explode("found").alias("f")).select("doc_id", "f.*")
    hits = stored(near.join(known, ["mark", "length", "passage"]).select("doc_id", "place", "length", "item"), "benchmark-hits")
    # From left to right, each passage adds the words that those before it didn't cover.
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("upto"))
    covered = F.aggregate(F.array_sort("spans"), start, lambda a, s: F.struct(
        (a["n"] + F.greatest(s["end"] - F.greatest(s["place"], a["upto"]), F.lit(0))).alias("n"),
        F.greatest(a["upto"], s["end"]).alias("upto")))["n"]
    span = F.struct("place", (F.col("place") + F.col("length")).alias("end"))
    found = hits.groupBy("doc_id").agg(F.collect_set(span).alias("spans"), F.array_sort(F.collect_set("item")).alias("items"))
    found = stored(found.select("doc_id", covered.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                                F.array_join("items", ",").alias("items")), "contaminated-documents")
    return (read.groupBy("doc_id").agg(F.max("n_words").alias("n_words")).join(found, "doc_id", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce("n_items", F.lit(0).cast("long")).alias("n_items"),
                    F.sha2(F.coalesce("items", F.lit("")), 256).alias("items_sha256"), F.col("n_hit").isNotNull().alias("contaminated")))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that hold a passage of a benchmark item."""
    found = find_benchmark_passages(documents, benchmark)
    gone = stored(found.where("contaminated").select("doc_id"), "contaminated")
    return documents.join(gone, "doc_id", "left_anti").select(documents.columns)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats passages of the benchmark, and of which items."""
    return find_benchmark_passages(load(spark, folder, "documents"), load(spark, folder, "benchmark"))
