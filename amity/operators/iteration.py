"""Round-by-round state of iterative jobs, kept as written tables.

Each round's state is written as a parquet table under the shared folder
named by ``spark.checkpoint.dir`` and read back, which cuts the lineage to
one round and lets a lost executor recompute only from the last table.
Reading a written table also gives the optimizer a fresh relation, so plan
analysis does not grow from round to round.  Tables of rounds that a later
round replaced are deleted by the same run that wrote them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from amity.session import work_path


def rounds(limit: int | None) -> Iterator[int]:
    """Rounds for as long as the caller needs; more than ``limit`` raise, as the values haven't settled."""
    for done in count():
        if done == limit:
            raise RuntimeError(f"not settled after {limit} rounds")
        yield done


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the shared folder and read back, for plans that refer to it twice."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class RoundTables:
    """Write round states under one fresh folder; keep only the live ones."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = work_path(spark, name)
        self._count = 0
        self._written: dict[str, list[str]] = {}
        self.metrics: dict = {}

    def write(self, df: DataFrame, slot: str = "state", metrics: dict[str, Column] | None = None) -> DataFrame:
        """Write ``df`` as the next table of ``slot`` and return it read back.

        ``metrics`` (name -> aggregate expression) are computed while the
        table is written (``DataFrame.observe``), so reading them -- in
        :attr:`metrics` -- needs no extra pass.  The previous table of the same
        slot is deleted once the new one is written (no later plan refers
        to it).
        """
        path = f"{self.root}/{slot}-{self._count:05d}"
        self._count += 1
        observation = None
        if metrics:
            observation = Observation(f"{slot}-{self._count}")
            df = df.observe(observation, *[expr.alias(name) for name, expr in metrics.items()])
        df.write.parquet(path)
        self.metrics = observation.get if observation is not None else {}
        # The schema is known: reading it back needs no inference pass.
        out = self.spark.read.schema(df.schema).parquet(path)
        older = self._written.setdefault(slot, [])
        for p in older:
            self._delete(p)
        self._written[slot] = [path]
        return out

    def _delete(self, path: str) -> None:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)
