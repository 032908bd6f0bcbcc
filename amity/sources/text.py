"""Readers for the original delimited text layouts.

Each reader is ``spark.read.text`` plus built-in ``split``/``get``
expressions: files are split across tasks and lines never pass through
Python.  No quoting or escaping is interpreted (unlike the CSV reader).

* adjacency   ``user<TAB>f1,f2,...``            -> friend_lists layout
* profiles    ``id,first,last,street,city,state,zip,country,user,birthday``
* businesses  ``id::address::categories``
* reviews     ``review_id::user_id::business_id::stars``
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amity.functions.ids import parse_id_token
from amity.functions.text import split_fields


def scan_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text file(s) at ``path``: ``value``."""
    return spark.read.text(path)


def read_adjacency_text(spark: SparkSession, path: str) -> DataFrame:
    """Adjacency lines -> ``user_id BIGINT, friends STRING`` (the friend_lists layout).

    A line without a tab has no list: ``friends`` is NULL.  Lines whose
    user id is not an id are dropped.
    """
    f = split_fields("value", "\t")
    return (scan_text_lines(spark, path)
            .select(parse_id_token(F.get(f, 0)).alias("user_id"), F.get(f, 1).alias("friends"))
            .where(F.col("user_id").isNotNull()))


def read_members_text(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Profile lines -> ``user_id, first_name, last_name, full_address``.

    ``strict`` keeps lines of exactly ten fields, otherwise at least eight;
    the address is fields four to eight joined with ``,``.  Lines with a
    bad id are dropped; identical lines give one row.
    """
    f = split_fields("value", ",")
    n = F.size(f)
    lines = scan_text_lines(spark, path)
    lines = lines.where(n == 10) if strict else lines.where(n >= 8)
    return (lines.select(parse_id_token(F.get(f, 0)).alias("user_id"),
                         F.get(f, 1).alias("first_name"), F.get(f, 2).alias("last_name"),
                         F.array_join(F.slice(f, 4, 5), ",").alias("full_address"))
            .where(F.col("user_id").isNotNull())
            .distinct())


def read_businesses_text(spark: SparkSession, path: str) -> DataFrame:
    """Business lines -> ``business_id, full_address, categories``; extra fields ignored.

    Lines with fewer than three fields are dropped.
    """
    f = split_fields("value", "::")
    return (scan_text_lines(spark, path)
            .where(F.size(f) >= 3)
            .select(F.get(f, 0).alias("business_id"), F.get(f, 1).alias("full_address"),
                    F.get(f, 2).alias("categories")))


def read_reviews_text(spark: SparkSession, path: str) -> DataFrame:
    """Review lines -> the reviews layout (``review_time`` NULL: lines carry none).

    ``stars`` keeps everything after the third ``::``, so extra fields stay
    visible to the strict reading.  Lines with fewer than four fields are
    dropped.
    """
    f = split_fields("value", "::")
    n = F.size(f)
    return (scan_text_lines(spark, path)
            .where(n >= 4)
            .select(F.get(f, 0).alias("review_id"), F.get(f, 1).alias("user_id"),
                    F.get(f, 2).alias("business_id"),
                    F.array_join(F.slice(f, 4, n - 3), "::").alias("stars"),
                    F.lit(None).cast("timestamp_ntz").alias("review_time")))
