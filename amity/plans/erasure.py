"""Erase members from the profiles and from everyone's friend lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.functions.ids import id_tokens, parse_id_token
from amity.operators.iteration import written
from amity.sources.tables import FRIEND_LISTS_SCHEMA, table_path


def without_members(friend_lists: DataFrame, erased: DataFrame) -> DataFrame:
    """``friend_lists`` without the rows of ``erased`` (distinct ``user_id``) and without tokens that name them.

    All other tokens stay as written and in their order.  Tokens are looked up as
    rows of their own, and each list is put together again from what is left.
    """
    rows = written(friend_lists.join(erased, "user_id", "left_anti")
                   .select("user_id", "friends", F.monotonically_increasing_id().alias("row")), "lists-to-keep")
    tokens = rows.select("row", "user_id", F.posexplode_outer(id_tokens("friends")).alias("place", "token"))
    gone = erased.select(F.col("user_id").alias("id"), F.lit(True).alias("gone"))
    left = F.when(F.col("gone").isNull() & F.col("token").isNotNull(), F.struct("place", "token"))
    return (tokens.withColumn("id", parse_id_token("token")).join(gone, "id", "left")
            .groupBy("row", "user_id").agg(F.array_sort(F.collect_list(left)).alias("left"), F.count("token").alias("tokens"))
            .select("user_id", F.when(F.col("tokens") > 0, F.array_join("left.token", ",")).alias("friends")))


def erase_country_members(friend_lists: DataFrame, members: DataFrame, country: str, output: str) -> DataFrame:
    """Write both tables to the new folder ``output`` without the members of ``country``; -> the friend lists.

    A member goes with all rows if any of them names exactly this country.  The
    written tables are searched for erased ids afterwards; finding one raises.
    """
    spark = friend_lists.sparkSession
    erased = written(members.where(F.col("country") == country).select("user_id").distinct(), "erased-members")
    lists_path, members_path = table_path(output, "friend_lists"), table_path(output, "members")
    without_members(friend_lists, erased).write.parquet(lists_path)
    members.join(erased, "user_id", "left_anti").write.parquet(members_path)
    lists = spark.read.schema(FRIEND_LISTS_SCHEMA).parquet(lists_path)
    named = (lists.select("user_id").unionByName(spark.read.schema(members.schema).parquet(members_path).select("user_id"))
             .unionByName(lists.select(F.explode(id_tokens("friends")).alias("token")).select(parse_id_token("token").alias("user_id"))))
    left = named.join(erased, "user_id", "left_semi").count()
    if left:
        raise RuntimeError(f"{left} mentions of erased members are left in {output}")
    return lists


ERASE_COUNTRY_MEMBERS_SQL = """
WITH gone AS (SELECT DISTINCT user_id FROM members WHERE country = 'DE'),
r AS MATERIALIZED (SELECT row_number() OVER () AS line, user_id, friends FROM friend_lists),
t AS (SELECT line, unnest(string_split(friends, ',')) AS token,
             generate_subscripts(string_split(friends, ','), 1) AS place FROM r),
kept AS (
  SELECT line, string_agg(token, ',' ORDER BY place) AS friends
  FROM (SELECT *, CASE WHEN regexp_full_match(trim(token, ' '), '[0-9]{1,19}')
                       THEN TRY_CAST(trim(token, ' ') AS BIGINT) END AS id FROM t)
  WHERE id IS NULL OR id NOT IN (SELECT user_id FROM gone)
  GROUP BY line)
SELECT r.user_id, CASE WHEN r.friends IS NOT NULL THEN coalesce(kept.friends, '') END AS friends
FROM r LEFT JOIN kept USING (line)
WHERE r.user_id NOT IN (SELECT user_id FROM gone)"""
