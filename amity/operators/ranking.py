"""Distributed ranking of a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from amity.operators.iteration import written


def dense_rank_desc(df: DataFrame, value: str, rank_col: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add ``rank_col``: the dense rank of ``value``, 1 for the highest.

    A global window would sort every row in one task.  Instead the
    distinct values are range-partitioned in descending order, each range
    is numbered locally, and each range is shifted by the number of values
    in the ranges before it (a table with one row per range).  Work and
    memory per task stay bounded by the range size; only the distinct
    values are shuffled, then joined back on the value.  The ranges are
    written once, so numbers and shifts always come from the same ranges.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    values = written(df.select(value).where(F.col(value).isNotNull()).distinct()
                     .repartitionByRange(n, F.desc(value))
                     .withColumn("_part", F.spark_partition_id()), "rank-ranges")
    local = values.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(F.desc(value))))
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    # One row per range: tiny, so a single-task running sum is fine here.
    offsets = sizes.withColumn(
        "_offset", F.coalesce(F.sum("_size").over(
            Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    ranks = (local.join(F.broadcast(offsets.select("_part", "_offset")), "_part")
             .select(value, (F.col("_local") + F.col("_offset")).cast("long").alias(rank_col)))
    return df.join(ranks, value, "left")


def numbered(df: DataFrame, column: str, number: str) -> DataFrame:
    """The distinct values of ``column`` and their ``number``, an INT that rises as the values fall.

    Jobs that shuffle text ids many times work on the numbers instead.  NULL has none.
    """
    values = dense_rank_desc(df.select(column).where(F.col(column).isNotNull()).distinct(), column, number)
    return written(values.select(column, F.col(number).cast("int").alias(number)), f"{column}-numbers")


def position_within_groups(df: DataFrame, group: list[str], order: list, pos_col: str = "pos",
                           partitions: int | None = None) -> DataFrame:
    """Add ``pos_col``: the 1-based position of each row inside its group under ``order``.

    ``order`` must make rows of a group distinct.  Rows are range-partitioned
    on (group, order), numbered inside each (partition, group), and shifted
    by the sizes of the same group's pieces in earlier partitions, so a
    group larger than any task is numbered by many tasks together.  The
    partitions are written once, as in :func:`dense_rank_desc`.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = written(df.repartitionByRange(n, *[F.col(g) for g in group], *order)
                    .withColumn("_part", F.spark_partition_id()), "position-ranges")
    local = parts.withColumn("_local", F.row_number().over(Window.partitionBy("_part", *group).orderBy(*order)))
    sizes = local.groupBy(*group, "_part").agg(F.count(F.lit(1)).alias("_size"))
    # One row per (group, partition piece): small, so a window per group is cheap.
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(
        Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (local.join(offsets.select(*group, "_part", "_offset"), [*group, "_part"])
            .withColumn(pos_col, (F.col("_local") + F.col("_offset")).cast("long"))
            .drop("_part", "_local", "_offset"))


def totals_before(df: DataFrame, group: list[str], order: list[str], sums: list[str], partitions: int | None = None) -> DataFrame:
    """Add ``<sum>_before`` for each of ``sums``: its total over the group's rows that come earlier in ``order``.

    ``order`` must make rows of a group distinct.  As in
    :func:`position_within_groups`, ranges of a group are added up by many
    tasks, and each range is shifted by the totals of those before it.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = written(df.repartitionByRange(n, *group, *order).withColumn("_part", F.spark_partition_id()), "total-ranges")
    earlier = lambda w, c: F.coalesce(F.sum(c).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    inside = Window.partitionBy("_part", *group).orderBy(*order)
    local = parts.select("*", *[earlier(inside, c).alias(f"_in_{c}") for c in sums])
    # One row per group and range.
    pieces = parts.groupBy(*group, "_part").agg(*[F.sum(c).alias(c) for c in sums])
    across = Window.partitionBy(*group).orderBy("_part")
    shifts = pieces.select(*group, "_part", *[earlier(across, c).alias(f"_up_{c}") for c in sums])
    return local.join(shifts, [*group, "_part"]).select(
        *df.columns, *[(F.col(f"_in_{c}") + F.col(f"_up_{c}")).alias(f"{c}_before") for c in sums])


def top_k_per_group(df: DataFrame, group: list[str], order: list, k: int, rank_col: str = "rank",
                    buckets: int = 64, bucket_by: str | None = None) -> DataFrame:
    """The first ``k`` rows of each group under ``order``, numbered 1..k.

    Two stages: first the top k inside (group, hash bucket) pieces, then the
    top k among at most ``buckets * k`` survivors per group -- a group with
    millions of rows is never sorted by a single task.
    """
    b = F.pmod(F.xxhash64(F.col(bucket_by)), F.lit(buckets)) if bucket_by else F.lit(0)
    first = (df.withColumn("_bucket", b)
             .withColumn("_r", F.row_number().over(Window.partitionBy(*group, "_bucket").orderBy(*order)))
             .where(F.col("_r") <= k).drop("_r", "_bucket"))
    return (first.withColumn(rank_col, F.row_number().over(Window.partitionBy(*group).orderBy(*order)).cast("int"))
            .where(F.col(rank_col) <= k))
