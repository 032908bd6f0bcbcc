"""Values that must not depend on limits: iterations run until nothing changes."""

import os

import pytest
from pyspark.sql import functions as F

from amity import jobs
from amity.functions.ratings import parse_rating
from tests.conftest import friend_lists_df


def chain(spark, n):
    return friend_lists_df(spark, [(i, ",".join(str(j) for j in (i - 1, i + 1) if 0 <= j < n)) for i in range(n)])


def test_ratings_beyond_a_double_are_none(spark):
    df = spark.createDataFrame([("9" * 400,), ("4.5",)], "stars string").select(parse_rating(F.col("stars")).alias("v"))
    assert [r.v for r in df.collect()] == [None, 4.5]


def test_nothing_reviewed_is_recommended(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    found = jobs.business_recommendations(spark, folder)
    reviews = spark.read.parquet(f"{folder}/reviews.parquet")
    assert found.join(reviews, ["user_id", "business_id"], "left_semi").isEmpty()
