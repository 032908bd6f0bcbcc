"""Projections, filters, aggregates and top-k."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def project_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Pick, order and rename columns: ``{old: new}`` in output order."""
    return df.select(*[F.col(old).alias(new) for old, new in mapping.items()])


def filter_field_count(df: DataFrame, fields, n: int) -> DataFrame:
    """Keep rows whose array ``fields`` has exactly ``n`` elements."""
    col = F.col(fields) if isinstance(fields, str) else fields
    return df.where(F.size(col) == n)


def filter_contains(df: DataFrame, column: str, needle: str) -> DataFrame:
    """Keep rows whose ``column`` contains ``needle`` exactly.

    A literal, case-sensitive substring test: ``%`` and ``_`` are ordinary
    characters (unlike LIKE), and the predicate reaches the parquet scan.
    """
    return df.where(F.col(column).contains(F.lit(needle)))


def distinct_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows distinct on all of ``columns`` (NULLs equal each other)."""
    return df.select(*columns).distinct()


def group_mean(df: DataFrame, key, value: str, alias: str = "avg") -> DataFrame:
    """Arithmetic mean of ``value`` per ``key`` (partial aggregation before the shuffle)."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.avg(value).alias(alias))


def count_rows(df: DataFrame, alias: str = "row_count") -> DataFrame:
    """A one-row table with the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).alias(alias))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str | None = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, with their position 1..k in ``rank_col``.

    ``orderBy`` directly followed by ``limit`` plans as a per-partition
    top-k merged on one task (TakeOrderedAndProject): no full sort and at
    most ``k`` rows per partition cross the network.  ``order`` must be a
    total order (end it with a unique key) for the result to be stable.
    """
    top = df.orderBy(*order).limit(k)
    if rank_col is None:
        return top
    # k rows at most: a global window over them is a single small task.
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
