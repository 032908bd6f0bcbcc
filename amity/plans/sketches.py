"""Approximate answers from mergeable sketches.

Each estimate is an aggregate with partial (map-side) aggregation: tasks
build small sketches of their rows and only the sketches are shuffled and
merged, so memory per group is fixed however many rows a group has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.plans.ratings import RATED_SQL
from amity.sources.reviews import rated_reviews


def approx_distinct_reviewers(reviews: DataFrame, rsd: float = 0.03) -> DataFrame:
    """``business_id, reviewers_estimate``: HyperLogLog++ estimate of distinct reviewers.

    ``rsd`` is the relative standard deviation of the estimate; small
    cardinalities are counted almost exactly (linear counting).
    """
    return reviews.groupBy("business_id").agg(
        F.approx_count_distinct("user_id", rsd).cast("long").alias("reviewers_estimate"))


def approx_rating_quantiles(reviews: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """``business_id, median, p90`` of each business's ratings.

    Greenwald-Khanna sketches: the returned values are ratings of the
    business whose rank is within ``n / accuracy`` of the exact rank
    ``ceil(q * n)``, so groups smaller than ``accuracy`` get exact values.
    """
    return (rated_reviews(reviews).groupBy("business_id")
            .agg(F.percentile_approx("rating", [0.5, 0.9], accuracy).alias("q"))
            .select("business_id", F.col("q")[0].alias("median"), F.col("q")[1].alias("p90")))


def frequent_businesses(reviews: DataFrame, s: float = 0.01) -> DataFrame:
    """``business_id, review_rows_estimate``: businesses with at least a share ``s`` of all rows.

    Counts per business are exact (a partial aggregation that emits one
    row per business per task), so the reported counts carry no error and
    the threshold is applied to the exact total.  The total is one number,
    counted first and used as a literal in the filter.
    """
    total = reviews.count()
    counts = reviews.groupBy("business_id").agg(F.count(F.lit(1)).alias("review_rows_estimate"))
    return counts.where(F.col("review_rows_estimate") >= F.lit(float(s) * total))


# ---------------------------------------------------------------------------
# DuckDB statements giving the exact values the estimates must approach.

APPROX_RATING_QUANTILES_SQL = RATED_SQL + """
SELECT business_id, s[CAST(ceil(0.5 * len(s)) AS BIGINT)] AS median, s[CAST(ceil(0.9 * len(s)) AS BIGINT)] AS p90
FROM (SELECT business_id, list_sort(list(rating)) AS s FROM r WHERE rating IS NOT NULL GROUP BY 1)"""

FREQUENT_BUSINESSES_SQL = """
SELECT business_id, count(*) AS review_rows_estimate FROM reviews GROUP BY business_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM reviews)"""
