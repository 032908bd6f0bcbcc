"""Helpers shared by the corpus operators: inputs, written tables, fixed-size bitmaps."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amity.session import work_path


def load(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the shared checkpoint folder and read back.

    Cuts lineage, so that a lost executor recomputes from files every machine
    sees, and lets adaptive execution split hot keys of a later join.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def file_system(url: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``url`` and the path in it; Spark's names for S3 (``s3a``, ``s3n``) are known too."""
    scheme, found, rest = url.partition("://")
    return fs.FileSystem.from_uri(f"s3://{rest}" if found and scheme in ("s3a", "s3n") else url)


def slices(batch: pa.RecordBatch, column: str, limit: int = 1_900_000) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of up to 10,000 rows whose ``column`` holds about ``limit`` bytes, to bound working memory."""
    if batch.num_rows == 0:
        return
    sizes = np.array([len(x) if x else 0 for x in utf8(batch[column])], dtype=np.int64)
    run = np.cumsum(sizes) // limit + np.arange(len(sizes)) // 10_000
    cuts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        yield batch.slice(a, b - a)


def utf8(column: pa.Array) -> list[bytes | None]:
    """The UTF-8 bytes of each string."""
    return column.cast(pa.binary()).to_pylist()


#: Bits of a hash that index a bitmap: 2^24 bits are 2 MB, whatever the input.
BITMAP_BITS = 24


def bitmap(df: DataFrame, column: str) -> bytes:
    """Which values of the 64-bit hash ``column`` occur, as a bitmap over their top bits.

    Its size is fixed, so it can go to every task.  A value that is present is
    always found; an absent one is found by chance, so a hit needs a check.
    """
    slot = F.shiftrightunsigned(column, 64 - BITMAP_BITS) + 1
    rows = (df.select(F.bitmap_bucket_number(slot).alias("bucket"), F.bitmap_bit_position(slot).alias("bit"))
            .groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bits")).collect())
    size = 1 << 12  # bytes in one bucket of Spark's bitmap functions
    out = bytearray((1 << BITMAP_BITS) // 8)
    for bucket, bits in rows:
        out[(bucket - 1) * size:bucket * size] = bits
    return bytes(out)


def in_bitmap(bits: bytes, hashes: np.ndarray) -> np.ndarray:
    slot = hashes.astype(np.uint64) >> np.uint64(64 - BITMAP_BITS)
    return (np.frombuffer(bits, np.uint8)[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions from each start on, as many as its size."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)
