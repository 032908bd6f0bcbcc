"""Streaming maintenance of mutual-friend counts.

Adjacency rows arrive in micro-batches; a member's list may be spread over
several batches.  Lists only grow, so friendships only appear, and the
mutual count of a friendship can only change when one of its two members
received new rows.  Each batch therefore:

1. appends its listed (user, friend) pairs to a listed log,
2. finds the friendships touching a member of the batch (from the log rows
   naming such a member only),
3. recounts only those, from the full lists of their two ends, and
4. writes the new counts to an upsert log keyed by the pair (newest wins).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from amity.operators.iteration import written
from amity.operators.pairs import common_friend_counts, orient_by_degree
from amity.sinks.tables import UpsertLog, read_committed, write_attempt
from amity.sources.friend_lists import listed_pairs
from amity.streaming.reviews import DEFAULT_TRIGGER, log_writer

COUNTS_SCHEMA = "user1 bigint, user2 bigint, mutual_count bigint"


def _counts_log(output: str) -> UpsertLog:
    return UpsertLog(f"{output}/counts", ["user1", "user2"])


def start_mutual_friend_counts(friend_lists: DataFrame, output: str, checkpoint: str,
                               trigger: dict | None = None) -> StreamingQuery:
    """Maintain ``user1, user2, mutual_count`` as adjacency rows stream in."""
    listed_path = f"{output}/listed"
    store = log_writer(_counts_log(output))

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_attempt(listed_pairs(batch), listed_path, batch_id)
        listed = read_committed(spark, listed_path).select("user_id", "friend_id")
        touched = batch.select("user_id").distinct()
        # Friendships touching a member of this batch: only rows naming such
        # a member (at either end) can form or change one.
        near = (listed.join(touched, "user_id", "left_semi")
                .unionByName(listed.join(touched.withColumnRenamed("user_id", "friend_id"), "friend_id",
                                         "left_semi"))
                .distinct())
        affected = (near.groupBy(F.least("user_id", "friend_id").alias("user1"),
                                 F.greatest("user_id", "friend_id").alias("user2"))
                    .agg(F.count(F.lit(1)).alias("_ends")).where(F.col("_ends") == 2)
                    .select("user1", "user2"))
        affected = written(affected, "friendships-to-recount")
        # Recount them from the full lists of their two ends only.
        ends = (affected.select(F.col("user1").alias("user_id"))
                .unionByName(affected.select(F.col("user2").alias("user_id"))).distinct())
        lists = written(listed.join(ends, "user_id", "left_semi").distinct(), "lists-to-recount")
        degrees = written(lists.groupBy("user_id").agg(F.count(F.lit(1)).alias("degree")), "lengths-to-recount")
        store(common_friend_counts(orient_by_degree(affected, degrees), lists, degrees, "mutual_count"), batch_id)

    writer = friend_lists.writeStream.foreachBatch(update)
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or DEFAULT_TRIGGER)).start()


def mutual_friend_counts_table(spark: SparkSession, output: str) -> DataFrame:
    return _counts_log(output).current(spark, COUNTS_SCHEMA).select("user1", "user2", "mutual_count")
