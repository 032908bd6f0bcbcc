"""Choose documents that resemble a target text collection, by hashed word counts.

Importance resampling (Xie et al., "Data Selection for Language Models via
Importance Resampling", NeurIPS 2023): every run of up to ``max_run`` words is a
feature, counted in a fixed number of buckets.  A bucket's gain is the logarithm
of how much more often the target uses it than all documents do.  A document's
gains add up to its weight; random noise from its id makes the highest scores a
draw in proportion to the weights, without replacement and repeatable.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from amity.llm.tables import load, slices, stored, utf8
from amity.operators.ranking import position_within_groups

#: ASCII letters and digits and everything beyond ASCII; texts are in lower case.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
GAIN_SCALE = 1000  # gains and noise are whole thousandths, so that sums don't depend on their order


class WordWindows:
    """Cuts texts into words with offsets and hashes runs of words."""

    def __init__(self, max_run: int):
        self.max_run = max_run
        self.cut = pre_tokenizers.Split(Regex(WORD), "removed", invert=True)

    def _words(self, chunks: list[bytes]) -> dict[bytes, bytes]:
        """The words of each chunk, joined by one space; all chunks are cut in one go."""
        text = b"\n".join(chunks).decode()
        breaks = np.frombuffer(text.encode("utf-32-le"), np.uint32) == 10
        line = np.cumsum(breaks)  # of each character; no word holds a line break
        found: list[list[str]] = [[] for _ in chunks]
        for word, (start, _) in self.cut.pre_tokenize_str(text):
            found[line[start]].append(word)
        return {c: " ".join(w).encode() for c, w in zip(chunks, found)}

    def features(self, texts: list[bytes | None]) -> Iterator[tuple[int, list[int]]]:
        """For each text its number of words, and the CRC-32 of each run of words."""
        # White space ends every word, so each different chunk between it is cut only once.
        parts = [(x or b"").lower().split() for x in texts]
        words = self._words(list({c: None for chunks in parts for c in chunks}))
        for chunks in parts:
            text = b" ".join(filter(None, map(words.__getitem__, chunks)))
            gaps = np.flatnonzero(np.frombuffer(text, np.uint8) == 32)
            starts, ends = [0, *(gaps + 1).tolist()], [*gaps.tolist(), len(text)]
            n = len(starts) if text else 0
            yield n, [zlib.crc32(text[a:b]) for k in range(min(self.max_run, n)) for a, b in zip(starts, ends[k:])]


def hashed_features(texts: DataFrame, key: str, max_run: int = 1, buckets: int = 10_000) -> DataFrame:
    """``key, n_words, n_features, buckets`` for each row; the last holds each feature's bucket, packed."""
    dtype, kind = np.min_scalar_type(buckets - 1), texts.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = WordWindows(max_run)
        for whole in batches:
            for b in slices(whole, "text"):
                rows = [(n, len(f), (np.array(f, np.uint32) % buckets).astype(dtype).tobytes())
                        for n, f in windows.features(utf8(b["text"]))]
                n, size, packed = zip(*rows)
                yield pa.record_batch({key: b[key], "n_words": pa.array(n, pa.int64()), "n_features": pa.array(size, pa.int64()),
                                       "buckets": pa.array(packed, pa.binary())})
    return texts.select(key, "text").mapInArrow(run, f"{key} {kind}, n_words long, n_features long, buckets binary")


def bucket_counts(features: DataFrame, buckets: int = 10_000) -> np.ndarray:
    """How many features fall into each bucket: tasks count first, so ``buckets`` numbers reach the driver."""
    dtype = np.min_scalar_type(buckets - 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for b in batches:
            for packed in b["buckets"]:
                total += np.bincount(np.frombuffer(packed.as_buffer(), dtype), minlength=buckets)
        at = np.flatnonzero(total)
        yield pa.record_batch({"bucket": pa.array(at, pa.int32()), "n": pa.array(total[at], pa.int64())})
    rows = features.select("buckets").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n")).collect()
    out = np.zeros(buckets, np.int64)
    for bucket, n in rows:
        out[bucket] = n
    return out


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's gain: the logarithm of its share in the target over that in the source, both smoothed by one."""
    k, s_all, t_all = len(source), float(source.sum()), float(target.sum())
    return np.array([math.floor(GAIN_SCALE * math.log((t + 1) * (s_all + k) / ((s + 1) * (t_all + k))))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def weighted(features: DataFrame, key: str, gain: np.ndarray) -> DataFrame:
    """``key, n_words, n_features, weight``: the gains of each row's features added up."""
    dtype, kind = np.min_scalar_type(len(gain) - 1), features.schema[key].dataType.simpleString()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            total = [int(gain[np.frombuffer(x.as_buffer(), dtype)].sum()) for x in b["buckets"]]
            yield pa.record_batch({c: b[c] for c in (key, "n_words", "n_features")} | {"weight": pa.array(total, pa.int64())})
    return features.mapInArrow(add, f"{key} {kind}, n_words long, n_features long, weight long")


def resample(documents: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, max_run: int = 1,
             buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score, rank`` for each document.

    Of the documents with ``min_words`` words or more, ``percent`` in a hundred
    are drawn: they have a ``rank`` from 1, the others null.  Equal scores go to
    the smaller ``doc_id``.  Null, empty and wordless texts weigh 0 and are never
    drawn; without a target text, gains only even out common words.  Other
    columns of either table are ignored.
    """
    features = stored(hashed_features(documents, "doc_id", max_run, buckets), "word-buckets")
    wanted = bucket_counts(hashed_features(target.select(F.lit(0).alias("id"), "text"), "id", max_run, buckets), buckets)
    gain = gains(bucket_counts(features, buckets), wanted)
    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-GAIN_SCALE * F.log(-F.log((h + 0.5) / 2.0 ** 32)))
    scored = stored(weighted(features, "doc_id", gain).withColumn("score", F.col("weight") + noise), "document-weights")
    enough = F.col("n_words") >= min_words
    drawn = scored.where(enough).count() * percent // 100
    ordered = position_within_groups(scored.where(enough), [], [F.desc("score"), F.asc("doc_id")], "rank")
    return (ordered.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
            .unionByName(scored.where(~enough).withColumn("rank", F.lit(None).cast("long"))))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn towards the wording of the benchmark."""
    return resample(load(spark, folder, "documents"), load(spark, folder, "benchmark")).select(
        "doc_id", "n_features", "weight", "score", "rank")
