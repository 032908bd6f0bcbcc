"""Exact duplicate documents by recipes of content-defined chunks.

A text is cut where its own content says so, each chunk gets an identifier,
and the ordered identifiers are the text's recipe.  Texts are equal when their
recipes are, so only recipes are compared.  Identifiers are verified: chunks of
texts whose recipes repeat are grouped by identifier, and if one identifier
ever stands for two different chunks, recipes are made again with longer ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amity.llm.tables import bitmap, in_bitmap, load, slices, stored, utf8

WINDOW = 16              # bytes that decide whether a chunk ends
MEAN_CHUNK = 4096        # bytes, a power of two
LARGEST_CHUNK = 1 << 16  # bytes; texts without content-defined cuts are cut here
_TO_SPACE = bytes(32 if 9 <= b <= 13 else b for b in range(256))
_GEAR = np.random.default_rng(7).integers(0, 1 << 32, 256, dtype=np.uint32)


def one_space(text: bytes | None) -> bytes:
    """``text`` with each run of white space replaced by one space; null is empty."""
    out = (text or b"").translate(_TO_SPACE)
    while b"  " in out:
        out = out.replace(b"  ", b" ")
    return out


def chunks(texts: list[bytes]) -> list[list[bytes]]:
    """Each text in content-defined chunks; equal texts have equal chunks."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    rolling = _GEAR[data]
    for step in (1, 2, 4, 8):  # doubles the window to 16 bytes
        rolling[step:] += rolling[:-step] << np.uint32(step)
    cuts = np.flatnonzero(rolling >> np.uint32(20) == 0) + 1 if len(data) else np.empty(0, np.int64)
    ends = np.cumsum([len(x) for x in texts])
    out = []
    for text, end in zip(texts, ends):
        start = end - len(text)
        own = cuts[np.searchsorted(cuts, start + WINDOW):np.searchsorted(cuts, end)] - start
        edges = [0, *own.tolist(), len(text)]
        out.append([text[i:min(i + LARGEST_CHUNK, b)] for a, b in zip(edges, edges[1:])
                    for i in range(a, b, LARGEST_CHUNK)])
    return out


def _identifier(chunk: bytes, size: int) -> bytes:
    return hashlib.blake2b(chunk, digest_size=size).digest()


def _recipes(documents: DataFrame, size: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for b in slices(whole, "text"):
                texts = [one_space(x) for x in utf8(b["text"])]
                recipes = [b"".join(_identifier(c, size) for c in cs) for cs in chunks(texts)]
                yield pa.record_batch({
                    "doc_id": b["doc_id"],
                    "text_sha256": pa.array([hashlib.sha256(x).hexdigest() for x in texts], pa.string()),
                    "recipe": pa.array(recipes, pa.binary()),
                    "recipe_hash": pa.array([_hash(r) for r in recipes], pa.int64())})
    return documents.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, text_sha256 string, recipe binary, recipe_hash long")


def _hash(recipe: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(recipe, digest_size=8).digest(), "little", signed=True)


def _ambiguous(documents: DataFrame, repeated: DataFrame, size: int) -> bool:
    """Whether an identifier stands for two different chunks among texts with repeated recipes."""
    wanted = documents.sparkSession.sparkContext.broadcast(bitmap(repeated, "recipe_hash"))

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for b in slices(whole, "text"):
                cut = chunks([one_space(x) for x in utf8(b["text"])])
                names = [[_identifier(c, size) for c in cs] for cs in cut]
                keys = np.array([_hash(b"".join(x)) for x in names], np.int64)
                keep = np.flatnonzero(in_bitmap(wanted.value, keys))
                found = list({(n, c) for i in keep for n, c in zip(names[i], cut[i])})
                yield pa.record_batch({"identifier": pa.array([x[0] for x in found], pa.binary()),
                                       "chunk": pa.array([x[1] for x in found], pa.binary())})
    found = documents.select("text").mapInArrow(contents, "identifier binary, chunk binary").distinct()
    return not found.groupBy("identifier").count().where("count > 1").isEmpty()


def find_copies(documents: DataFrame, identifier_bytes: int = 8) -> DataFrame:
    """For each document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when identical after replacing each run of white space by
    one space; of equal texts, the smallest ``doc_id`` stays.  Null texts count
    as empty, and empty texts equal each other.  Rows that repeat a ``doc_id``
    and its text are counted in ``group_size`` and share their decision.  Other
    columns are ignored.
    """
    size = identifier_bytes
    while True:
        recipes = stored(_recipes(documents, size), "recipes")
        groups = stored(recipes.groupBy("recipe")
                        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"),
                             F.first("recipe_hash").alias("recipe_hash"))
                        .where("group_size > 1"), "equal-recipes")
        if size >= 64 or not _ambiguous(documents, groups, size):
            break
        size *= 2
    return (recipes.join(groups.drop("recipe_hash"), "recipe", "left")
            .select("doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    (F.coalesce("keep_id", "doc_id") == F.col("doc_id")).alias("kept"), "text_sha256"))


def drop_copies(documents: DataFrame) -> DataFrame:
    """``documents`` without the rows of which an equal text with a smaller ``doc_id`` exists."""
    gone = stored(find_copies(documents).where("not kept").select("doc_id"), "copies")
    return documents.join(gone, "doc_id", "left_anti").select(documents.columns)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another one's text, and which row of each group stays."""
    return find_copies(load(spark, folder, "documents"))
