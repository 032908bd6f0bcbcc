"""Held-out accuracy of the rating model, sketch error bounds, recommendation rules."""

import math

import pytest
from pyspark.sql import functions as F

from amity.plans import sketches
from amity.sources.reviews import rated_reviews
from amity.sources.tables import load_table


def test_distinct_reviewer_estimates(spark, data_dir):
    reviews = load_table(spark, f"{data_dir}/sf0.01", "reviews")
    est = sketches.approx_distinct_reviewers(reviews)
    exact = reviews.groupBy("business_id").agg(F.count_distinct("user_id").alias("n"))
    rows = est.join(exact, "business_id", "full_outer").collect()
    assert all(r.reviewers_estimate is not None and r.n is not None for r in rows)
    errs = [abs(r.reviewers_estimate - r.n) / r.n for r in rows]
    assert sum(e <= 0.10 for e in errs) >= 0.99 * len(errs) and max(errs) <= 0.25


def test_quantiles_are_within_one_percent_of_rank(spark, data_dir):
    reviews = load_table(spark, f"{data_dir}/sf0.01", "reviews")
    got = {r.business_id: (r.median, r.p90) for r in sketches.approx_rating_quantiles(reviews).collect()}
    lists = {r.business_id: sorted(r.v) for r in rated_reviews(reviews).groupBy("business_id")
             .agg(F.collect_list("rating").alias("v")).collect()}
    assert set(got) == set(lists)
    for b, vals in lists.items():
        n = len(vals)
        for q, value in zip((0.5, 0.9), got[b]):
            target = math.ceil(q * n)
            ok = [i + 1 for i, v in enumerate(vals) if v == value]
            assert any(abs(i - target) <= 0.01 * n for i in ok), (b, q)


def test_frequent_businesses(spark, data_dir):
    reviews = load_table(spark, f"{data_dir}/sf0.01", "reviews")
    n = reviews.count()
    got = {r.business_id: r.review_rows_estimate for r in sketches.frequent_businesses(reviews, 0.01).collect()}
    exact = {r.business_id: r["count"] for r in reviews.groupBy("business_id").count().collect()}
    assert {b for b, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[b] >= 0.009 * n and abs(c - exact[b]) <= 0.001 * n for b, c in got.items())
