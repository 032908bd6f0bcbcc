"""The four input tables and their schemas.

``friend_lists(user_id BIGINT, friends STRING)``  adjacency lines
``members(user_id BIGINT, first_name .. birthday STRING)``  profile lines
``businesses(business_id, full_address, categories STRING)``  directory lines
``reviews(review_id, user_id, business_id, stars STRING, review_time TIMESTAMP_NTZ)``

Beside them, the loader keeps a log of its own:

``review_arrivals(review_id STRING, review_time, arrival_time TIMESTAMP_NTZ)``
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (LongType, StringType, StructField, StructType,
                               TimestampNTZType)

FRIEND_LISTS_SCHEMA = StructType([
    StructField("user_id", LongType()),
    StructField("friends", StringType()),
])

MEMBER_COLUMNS = ["user_id", "first_name", "last_name", "street", "city", "state",
                  "zipcode", "country", "username", "birthday"]
MEMBERS_SCHEMA = StructType(
    [StructField("user_id", LongType())]
    + [StructField(c, StringType()) for c in MEMBER_COLUMNS[1:]])

BUSINESSES_SCHEMA = StructType([
    StructField("business_id", StringType()),
    StructField("full_address", StringType()),
    StructField("categories", StringType()),
])

REVIEWS_SCHEMA = StructType([
    StructField("review_id", StringType()),
    StructField("user_id", StringType()),
    StructField("business_id", StringType()),
    StructField("stars", StringType()),
    StructField("review_time", TimestampNTZType()),
])

TABLES = {
    "friend_lists": FRIEND_LISTS_SCHEMA,
    "members": MEMBERS_SCHEMA,
    "businesses": BUSINESSES_SCHEMA,
    "reviews": REVIEWS_SCHEMA,
}

LOGS = {
    "review_arrivals": StructType([
        StructField("review_id", StringType()),
        StructField("review_time", TimestampNTZType()),
        StructField("arrival_time", TimestampNTZType()),
    ]),
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from the folder ``base`` (``<base>/<name>.parquet``).

    The declared schema is applied, so no footer inference is needed and a
    query only reads the columns it uses.
    """
    return spark.read.schema((TABLES | LOGS)[name]).parquet(table_path(base, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, base).reviews``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES | LOGS:
            return load_table(self.spark, self.base, name)
        raise AttributeError(name)
