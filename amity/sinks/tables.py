"""Keyed parquet tables without a table format.

``write_keyed_table`` writes a snapshot hash-partitioned on its key, so a
later join or aggregation on that key reads co-located files.

Micro-batch outputs are written per batch id, each attempt into a fresh
folder ``batch_id_bucket=<n // 1000>/batch_id=<n>/attempt=<id>``; nothing is
ever overwritten or deleted.  Readers take exactly one committed attempt (one holding Spark's
``_SUCCESS`` marker) per batch id, so a batch replayed after a failure is
counted once, and an attempt that died half-way is never read.

``UpsertLog`` keeps a table that is updated in micro-batches: every batch
stores its new row versions, and the current table is, per key, the
greatest version under a total order -- the batch id for running totals,
or a version key such as "latest review time".  Because that choice is
associative and commutative, any batching of the same input gives the same
current table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def write_keyed_table(df: DataFrame, path: str, key: Sequence[str], partitions: int | None = None) -> None:
    """Write ``df`` to the new folder ``path`` hash-partitioned and sorted on ``key``."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df.repartition(n, *key).sortWithinPartitions(*key).write.parquet(path)


# Batch folders are grouped in buckets of this many batch ids, so a reader
# that needs only recent batches lists only the recent buckets.
BUCKET = 1000


def write_attempt(df: DataFrame, root: str, batch_id: int, column: str = "batch_id") -> str:
    """Write one attempt of batch ``batch_id`` under ``root``; returns its folder."""
    b = int(batch_id)
    # The letter keeps the attempt id a string when partitions are discovered.
    path = (f"{root.rstrip('/')}/{column}_bucket={b // BUCKET}/{column}={b}"
            f"/attempt=a{uuid.uuid4().hex}")
    df.write.parquet(path)
    return path


def committed_attempts(spark: SparkSession, root: str, column: str = "batch_id",
                       after: int | None = None) -> dict[int, str]:
    """``{batch id: folder}`` with one committed attempt per batch id (file listing only).

    With ``after``, only buckets that can hold later batch ids are listed.
    """
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(root.rstrip("/"))
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(base):
        return {}
    prefix = f"{column}_bucket="
    buckets = [st.getPath() for st in fs.listStatus(base)
               if st.isDirectory() and st.getPath().getName().startswith(prefix)
               and (after is None or int(st.getPath().getName()[len(prefix):]) >= after // BUCKET)]
    out: dict[int, str] = {}
    for bucket in buckets:
        pattern = jvm.org.apache.hadoop.fs.Path(bucket, f"{column}=*/attempt=*/_SUCCESS")
        for st in (fs.globStatus(pattern) or []):
            attempt = st.getPath().getParent()
            batch = int(attempt.getParent().getName().split("=", 1)[1])
            path = attempt.toString()
            if (after is None or batch > after) and (batch not in out or path < out[batch]):
                out[batch] = path
    return out


def last_committed(spark: SparkSession, root: str, column: str = "batch_id") -> tuple[int, str] | None:
    """``(batch id, folder)`` of the newest committed batch, listing buckets newest first."""
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(root.rstrip("/"))
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(base):
        return None
    prefix = f"{column}_bucket="
    buckets = sorted((int(st.getPath().getName()[len(prefix):]) for st in fs.listStatus(base)
                      if st.isDirectory() and st.getPath().getName().startswith(prefix)), reverse=True)
    for b in buckets:
        found = committed_attempts(spark, root, column, after=b * BUCKET - 1)
        if found:
            newest = max(found)
            return newest, found[newest]
    return None


def read_committed(spark: SparkSession, root: str, schema: str | None = None, after: int | None = None,
                   column: str = "batch_id") -> DataFrame:
    """Rows of one committed attempt per batch id (batches above ``after`` only), with ``column``."""
    attempts = committed_attempts(spark, root, column, after)
    if not attempts:
        if schema is None:
            raise FileNotFoundError(f"no committed batches under {root}")
        return spark.createDataFrame([], schema).withColumn(column, F.lit(None).cast("long"))
    paths = [p for _, p in sorted(attempts.items())]
    rows = spark.read.option("basePath", root.rstrip("/")).parquet(*paths)
    return (rows.drop("attempt", f"{column}_bucket")
            .withColumn(column, F.col(column).cast("long")))


class UpsertLog:
    """A table updated by micro-batches; see the module docstring.

    ``compact`` writes the current table as a snapshot under
    ``_snapshots/upto=<batch id>``; readers then combine the newest snapshot
    with only the batches after it, so reading stays proportional to the
    table plus recent updates, not to the whole log.
    """

    def __init__(self, path: str, key: Sequence[str], version: Sequence[str] | None = None):
        self.path = path.rstrip("/")
        self.key = list(key)
        # Columns ordering row versions; the batch id always breaks ties last.
        self.version = list(version or [])

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Store one batch's row versions (a replay adds an attempt that readers skip)."""
        write_attempt(rows, self.path, batch_id)

    def last_batch(self, spark: SparkSession) -> int | None:
        last = last_committed(spark, self.path)
        return None if last is None else last[0]

    def _reduce(self, rows: DataFrame) -> DataFrame:
        order: list[Column] = [F.col(c) for c in self.version] + [F.col("batch_id")]
        value_cols = [c for c in rows.columns if c not in self.key and c != "batch_id"]
        best = rows.groupBy(*self.key).agg(
            F.max(F.struct(*order, *[F.col(c).alias(f"_v_{c}") for c in value_cols])).alias("_best"))
        return best.select(*self.key, F.col("_best.batch_id").alias("batch_id"),
                           *[F.col(f"_best._v_{c}").alias(c) for c in value_cols])

    def _rows(self, spark: SparkSession, schema: str | None = None) -> DataFrame:
        last = last_committed(spark, f"{self.path}/_snapshots", "upto")
        if last is None:
            return read_committed(spark, self.path, schema)
        upto, folder = last
        snap = spark.read.parquet(folder)
        later = read_committed(spark, self.path, after=upto,
                               schema=", ".join(f"{f.name} {f.dataType.simpleString()}"
                                                for f in snap.schema.fields if f.name != "batch_id"))
        return snap.unionByName(later.select(*snap.columns))

    def current(self, spark: SparkSession, schema: str | None = None) -> DataFrame:
        """The current table: per key, the row with the greatest version."""
        return self._reduce(self._rows(spark, schema)).drop("batch_id")

    def compact(self, spark: SparkSession, upto: int) -> None:
        """Write the current table (batches up to ``upto``) as a snapshot."""
        rows = self._rows(spark).where(F.col("batch_id") <= upto)
        write_attempt(self._reduce(rows), f"{self.path}/_snapshots", upto, "upto")
