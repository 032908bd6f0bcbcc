"""Business and review analyses.

Ratings follow :mod:`amity.functions.ratings`: every reviews row counts
(repeats and re-sent review ids included) unless a job says otherwise, and
rows without a rating are ignored where a mean is taken.  Aggregations run
with partial (map-side) aggregation, so a business that receives a large
share of all reviews is pre-reduced in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from amity.functions.ratings import parse_rating
from amity.operators.iteration import written
from amity.operators.joins import bounded_broadcast
from amity.operators.ranking import dense_rank_desc
from amity.operators.relational import filter_contains, top_k
from amity.sources.reviews import rated_reviews, read_reviews

DIRECTORY_COLUMNS = ["business_id", "full_address", "categories"]


def distinct_businesses(businesses: DataFrame) -> DataFrame:
    """The directory without repeated rows (NULL categories equal each other)."""
    return businesses.select(*DIRECTORY_COLUMNS).distinct()


def location_businesses(businesses: DataFrame, needle: str) -> DataFrame:
    """Distinct ``business_id, full_address`` whose address contains ``needle`` exactly."""
    return filter_contains(businesses, "full_address", needle).select("business_id", "full_address").distinct()


def ratings_by_location(businesses: DataFrame, reviews: DataFrame, needle: str,
                        distinct_on=("business_id", "full_address")) -> DataFrame:
    """``user_id, rating_text`` for every review of a business whose address contains ``needle``.

    Matching directory rows are made distinct on ``distinct_on`` first, so a
    business with two matching addresses (or, with all three columns, two
    category texts) yields each of its reviews once per distinct row.  The
    output is a bag.  The filtered directory is small in practice; AQE turns
    the join into a broadcast when it measures it so, which also avoids the
    skew of a business with a large share of all reviews.
    """
    matched = filter_contains(businesses, "full_address", needle).select(*distinct_on).distinct()
    return (matched.join(reviews.select("business_id", "user_id", "stars"), "business_id")
            .select("user_id", F.col("stars").alias("rating_text")))


def business_average_ratings(reviews: DataFrame) -> DataFrame:
    """``business_id, rated_reviews, avg_rating`` for every business with a rating."""
    return (rated_reviews(reviews).groupBy("business_id")
            .agg(F.count(F.lit(1)).alias("rated_reviews"), F.avg("rating").alias("avg_rating")))


def top_rated_businesses(businesses: DataFrame, reviews: DataFrame, k: int = 10,
                         round_to: int | None = None, strict: bool | None = None) -> DataFrame:
    """``rank, business_id, full_address, categories, avg_rating``: the k best means.

    Business ids are ranked by mean rating (rounded half away from zero to
    ``round_to`` decimals first, when given), ties to the smaller id, and
    the first k are chosen before the directory is attached: an id without
    a directory row drops out and one with several distinct rows gives
    several.  ``strict`` (default: on when rounding) reads only four-field
    review lines.  The k chosen ids are broadcast (bounded by k).
    """
    if strict is None:
        strict = round_to is not None
    rows = read_reviews(reviews, strict=strict).where(F.col("rating").isNotNull())
    means = rows.groupBy("business_id").agg(F.avg("rating").alias("avg_rating"))
    if round_to is not None:
        means = means.withColumn("avg_rating", F.round("avg_rating", round_to))
    top = written(top_k(means, [F.desc("avg_rating"), F.asc("business_id")], k), "top-businesses")
    return (bounded_broadcast(top, k).join(directory_rows_of(businesses, top, k), "business_id")
            .select("rank", *DIRECTORY_COLUMNS, "avg_rating")
            .orderBy("rank", "full_address", "categories"))


def directory_rows_of(businesses: DataFrame, chosen: DataFrame, row_bound: int) -> DataFrame:
    """Distinct directory rows of the ``business_id`` values in ``chosen``.

    The chosen ids (at most ``row_bound``, e.g. a top-k) are broadcast into
    a semi-join on the directory scan, so only their rows are de-duplicated
    and shuffled, not the whole directory.
    """
    ids = bounded_broadcast(chosen.select("business_id"), row_bound)
    return distinct_businesses(businesses.join(ids, "business_id", "left_semi"))


def top_rated_location_businesses(businesses: DataFrame, reviews: DataFrame, needle: str,
                                  k: int = 10) -> DataFrame:
    """``rank, business_id, rated_reviews, avg_rating`` among businesses whose address contains ``needle``."""
    ids = filter_contains(businesses, "full_address", needle).select("business_id")
    # Means first: the join then meets one row for each business, however many reviews it has.
    means = business_average_ratings(reviews).join(ids, "business_id", "left_semi")
    return top_k(means, [F.desc("avg_rating"), F.asc("business_id")], k) \
        .select("rank", "business_id", "rated_reviews", "avg_rating")


def location_rating_summary(businesses: DataFrame, reviews: DataFrame, needle: str) -> DataFrame:
    """One row: ``businesses, review_rows, rated_reviews, avg_rating`` for a location."""
    matched = location_businesses(businesses, needle)
    per_business = (reviews.select("business_id", parse_rating("stars").alias("rating"))
                    .groupBy("business_id")
                    .agg(F.count(F.lit(1)).alias("rows"), F.count("rating").alias("rated"),
                         F.sum("rating").alias("total")))
    joined = matched.join(per_business, "business_id", "left")
    return joined.agg(
        F.count_distinct("business_id").alias("businesses"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("review_rows"),
        F.coalesce(F.sum("rated"), F.lit(0)).cast("long").alias("rated_reviews"),
        F.try_divide(F.sum("total"), F.sum("rated")).alias("avg_rating"))


def business_review_counts(reviews: DataFrame) -> DataFrame:
    """``business_id, review_rows, review_ids, reviewers`` per reviewed business."""
    return reviews.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("review_rows"),
        F.count_distinct("review_id").alias("review_ids"),
        F.count_distinct("user_id").alias("reviewers"))


def business_rating_histograms(reviews: DataFrame) -> DataFrame:
    """``business_id, rating, reviews``: rows per business and rating value."""
    return rated_reviews(reviews).groupBy("business_id", "rating").agg(F.count(F.lit(1)).alias("reviews"))


def business_rating_ranks(reviews: DataFrame) -> DataFrame:
    """``business_id, avg_rating, rating_rank``: dense rank of each rated business's mean."""
    means = rated_reviews(reviews).groupBy("business_id").agg(F.avg("rating").alias("avg_rating"))
    return dense_rank_desc(means, "avg_rating", "rating_rank").select("business_id", "avg_rating", "rating_rank")


def businesses_without_reviews(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """``business_id, row_count``: directory businesses no review names.

    The reviews side is reduced to distinct ids first (combined map-side),
    so a business with a large share of all reviews is one row in the join.
    """
    reviewed = reviews.select("business_id").distinct()
    return (businesses.join(reviewed, "business_id", "left_anti")
            .groupBy("business_id").agg(F.count(F.lit(1)).alias("row_count")))


def orphan_review_businesses(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """``business_id, review_rows``: ids named by reviews with no directory row.

    Reviews are counted per id first, so only one row per id meets the
    anti-join.
    """
    counts = reviews.groupBy("business_id").agg(F.count(F.lit(1)).alias("review_rows"))
    return counts.join(businesses.select("business_id"), "business_id", "left_anti")


def rating_text_profile(reviews: DataFrame) -> DataFrame:
    """``stars, row_count, rating``: each distinct rating text, its frequency and value."""
    return (reviews.groupBy("stars").agg(F.count(F.lit(1)).alias("row_count"))
            .withColumn("rating", parse_rating("stars")))


def reviewer_activity(reviews: DataFrame) -> DataFrame:
    """``user_id, review_rows, businesses, rated_reviews, avg_rating`` per reviewer."""
    return (reviews.select("user_id", "business_id", parse_rating("stars").alias("rating"))
            .groupBy("user_id").agg(
                F.count(F.lit(1)).alias("review_rows"),
                F.count_distinct("business_id").alias("businesses"),
                F.count("rating").alias("rated_reviews"),
                F.avg("rating").alias("avg_rating")))


def top_reviewers(reviews: DataFrame, k: int = 10) -> DataFrame:
    """``rank, user_id, reviews``: the k reviewers with the most distinct review ids."""
    counts = reviews.groupBy("user_id").agg(F.count_distinct("review_id").alias("reviews"))
    return top_k(counts, [F.desc("reviews"), F.asc("user_id")], k).select("rank", "user_id", "reviews")


def business_categories(businesses: DataFrame) -> DataFrame:
    """Distinct ``business_id, category``: categories split on ``,``, trimmed, empty dropped."""
    return (businesses.where(F.col("categories").isNotNull())
            .select("business_id", F.explode(F.split("categories", ",", -1)).alias("category"))
            .select("business_id", F.trim("category").alias("category"))
            .where(F.col("category") != "")
            .distinct())


def category_ratings(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """``category, businesses, rated_reviews, avg_rating`` per business category.

    Ratings are reduced to one (count, sum) row per business before the
    join, so the join never sees individual reviews.
    """
    per_business = (rated_reviews(reviews).groupBy("business_id")
                    .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total")))
    return (business_categories(businesses).join(per_business, "business_id", "left")
            .groupBy("category").agg(
                F.count(F.lit(1)).alias("businesses"),
                F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rated_reviews"),
                F.try_divide(F.sum("total"), F.sum("n")).alias("avg_rating")))


def monthly_review_counts(reviews: DataFrame) -> DataFrame:
    """``review_month, review_rows, reviewers, rated_reviews, avg_rating`` per month written."""
    return (reviews.where(F.col("review_time").isNotNull())
            .select(F.date_format("review_time", "yyyy-MM").alias("review_month"), "user_id",
                    parse_rating("stars").alias("rating"))
            .groupBy("review_month").agg(
                F.count(F.lit(1)).alias("review_rows"),
                F.count_distinct("user_id").alias("reviewers"),
                F.count("rating").alias("rated_reviews"),
                F.avg("rating").alias("avg_rating")))


def business_monthly_ratings(reviews: DataFrame) -> DataFrame:
    """Per business and month: rows, rated rows, mean, and the mean over that month and the two before.

    Reviews are first reduced to one row per business and month; the
    three-month mean is then a range window over month numbers within each
    business, which holds at most one row per month.
    """
    monthly = (reviews.where(F.col("review_time").isNotNull())
               .select("business_id",
                       (F.year("review_time") * 12 + F.month("review_time") - 1).alias("_m"),
                       parse_rating("stars").alias("rating"))
               .groupBy("business_id", "_m").agg(
                   F.count(F.lit(1)).alias("review_rows"),
                   F.count("rating").alias("rated_reviews"),
                   F.sum("rating").alias("_sum")))
    w = Window.partitionBy("business_id").orderBy("_m").rangeBetween(-2, 0)
    return monthly.select(
        "business_id",
        F.format_string("%04d-%02d", (F.col("_m") / 12).cast("int"), (F.col("_m") % 12 + 1).cast("int"))
        .alias("review_month"),
        "review_rows", "rated_reviews",
        F.try_divide(F.col("_sum"), F.col("rated_reviews")).alias("avg_rating"),
        F.try_divide(F.sum("_sum").over(w), F.sum("rated_reviews").over(w)).alias("avg_3_months"))


# ---------------------------------------------------------------------------
# DuckDB statements for the same results; tables are views under their names.

RATING_SQL = """(CASE WHEN regexp_full_match(trim(split_part(stars, '::', 1), ' '),
                  '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
      THEN TRY_CAST(trim(split_part(stars, '::', 1), ' ') AS DOUBLE) END)"""

RATED_SQL = f"WITH r AS (SELECT *, {RATING_SQL} AS rating FROM reviews) "

DISTINCT_BUSINESSES_SQL = "SELECT DISTINCT business_id, full_address, categories FROM businesses"

REVIEW_SPIKES_SQL = """
WITH days AS (
  SELECT business_id, CAST(review_time AS DATE) AS review_day, count(DISTINCT review_id) AS reviews
  FROM reviews WHERE review_time IS NOT NULL GROUP BY ALL),
usual AS (
  SELECT *, coalesce(sum(reviews) OVER (PARTITION BY business_id ORDER BY review_day
    RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING), 0) AS month FROM days)
SELECT business_id, review_day, reviews, month / 28 AS usual_reviews
FROM usual WHERE reviews >= 3 AND reviews * 28 >= 5 * month"""

LOCATION_BUSINESSES_SQL = """
SELECT DISTINCT business_id, full_address FROM businesses
WHERE contains(full_address, 'Quillfield, CA')"""

RATINGS_BY_LOCATION_SQL = """
SELECT r.user_id, r.stars AS rating_text
FROM (SELECT DISTINCT business_id, full_address FROM businesses
      WHERE contains(full_address, 'Quillfield, CA')) b
JOIN reviews r USING (business_id)"""

RATINGS_BY_LOCATION_FULL_ROW_SQL = """
SELECT r.user_id, r.stars AS rating_text
FROM (SELECT DISTINCT business_id, full_address, categories FROM businesses
      WHERE contains(full_address, 'Quillfield, CA')) b
JOIN reviews r USING (business_id)"""

BUSINESS_AVERAGE_RATINGS_SQL = RATED_SQL + """
SELECT business_id, count(*) AS rated_reviews, avg(rating) AS avg_rating
FROM r WHERE rating IS NOT NULL GROUP BY business_id"""

TOP_RATED_BUSINESSES_SQL = RATED_SQL + """
SELECT t.rank, t.business_id, b.full_address, b.categories, t.avg_rating
FROM (SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, business_id) AS INTEGER) AS rank, *
      FROM (SELECT business_id, avg(rating) AS avg_rating FROM r WHERE rating IS NOT NULL GROUP BY 1)
      ORDER BY avg_rating DESC, business_id LIMIT 10) t
JOIN (SELECT DISTINCT business_id, full_address, categories FROM businesses) b USING (business_id)"""

TOP_RATED_BUSINESSES_ROUNDED_SQL = RATED_SQL + """
SELECT t.rank, t.business_id, b.full_address, b.categories, t.avg_rating
FROM (SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, business_id) AS INTEGER) AS rank, *
      FROM (SELECT business_id, round(avg(rating), 1) AS avg_rating FROM r
            WHERE rating IS NOT NULL AND (stars IS NULL OR NOT contains(stars, '::')) GROUP BY 1)
      ORDER BY avg_rating DESC, business_id LIMIT 10) t
JOIN (SELECT DISTINCT business_id, full_address, categories FROM businesses) b USING (business_id)"""

TOP_RATED_LOCATION_BUSINESSES_SQL = RATED_SQL + """
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, business_id) AS INTEGER) AS rank,
       business_id, rated_reviews, avg_rating
FROM (SELECT business_id, count(*) AS rated_reviews, avg(rating) AS avg_rating FROM r
      WHERE rating IS NOT NULL AND business_id IN
        (SELECT business_id FROM businesses WHERE contains(full_address, 'Quillfield, CA'))
      GROUP BY 1)
ORDER BY avg_rating DESC, business_id LIMIT 10"""

LOCATION_RATING_SUMMARY_SQL = RATED_SQL + """
SELECT count(DISTINCT b.business_id) AS businesses, count(r.business_id) AS review_rows,
       count(r.rating) AS rated_reviews, avg(r.rating) AS avg_rating
FROM (SELECT DISTINCT business_id, full_address FROM businesses
      WHERE contains(full_address, 'Quillfield, CA')) b
LEFT JOIN r USING (business_id)"""

BUSINESS_REVIEW_COUNTS_SQL = """
SELECT business_id, count(*) AS review_rows, count(DISTINCT review_id) AS review_ids,
       count(DISTINCT user_id) AS reviewers
FROM reviews GROUP BY business_id"""

BUSINESS_RATING_HISTOGRAMS_SQL = RATED_SQL + """
SELECT business_id, rating, count(*) AS reviews FROM r WHERE rating IS NOT NULL GROUP BY 1, 2"""

BUSINESS_RATING_RANKS_SQL = RATED_SQL + """
SELECT business_id, avg_rating, dense_rank() OVER (ORDER BY avg_rating DESC) AS rating_rank
FROM (SELECT business_id, avg(rating) AS avg_rating FROM r WHERE rating IS NOT NULL GROUP BY 1)"""

BUSINESSES_WITHOUT_REVIEWS_SQL = """
SELECT business_id, count(*) AS row_count FROM businesses
WHERE business_id NOT IN (SELECT business_id FROM reviews) GROUP BY business_id"""

ORPHAN_REVIEW_BUSINESSES_SQL = """
SELECT business_id, count(*) AS review_rows FROM reviews
WHERE business_id NOT IN (SELECT business_id FROM businesses) GROUP BY business_id"""

RATING_TEXT_PROFILE_SQL = RATED_SQL + """
SELECT stars, count(*) AS row_count, any_value(rating) AS rating FROM r GROUP BY stars"""

REVIEWER_ACTIVITY_SQL = RATED_SQL + """
SELECT user_id, count(*) AS review_rows, count(DISTINCT business_id) AS businesses,
       count(rating) AS rated_reviews, avg(rating) AS avg_rating
FROM r GROUP BY user_id"""

TOP_REVIEWERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY reviews DESC, user_id) AS INTEGER) AS rank, user_id, reviews
FROM (SELECT user_id, count(DISTINCT review_id) AS reviews FROM reviews GROUP BY 1)
ORDER BY reviews DESC, user_id LIMIT 10"""

CATEGORY_RATINGS_SQL = RATED_SQL + """,
c AS (SELECT DISTINCT business_id, trim(unnest(string_split(categories, ',')), ' ') AS category
      FROM businesses WHERE categories IS NOT NULL),
pb AS (SELECT business_id, count(*) AS n, sum(rating) AS total FROM r WHERE rating IS NOT NULL GROUP BY 1)
SELECT category, count(*) AS businesses, CAST(coalesce(sum(n), 0) AS BIGINT) AS rated_reviews,
       sum(total) / sum(n) AS avg_rating
FROM c LEFT JOIN pb USING (business_id) WHERE category <> '' GROUP BY category"""

MONTHLY_REVIEW_COUNTS_SQL = RATED_SQL + """
SELECT strftime(review_time, '%Y-%m') AS review_month, count(*) AS review_rows,
       count(DISTINCT user_id) AS reviewers, count(rating) AS rated_reviews, avg(rating) AS avg_rating
FROM r WHERE review_time IS NOT NULL GROUP BY 1"""

BUSINESS_MONTHLY_RATINGS_SQL = RATED_SQL + """,
m AS (SELECT business_id, year(review_time) * 12 + month(review_time) - 1 AS mi,
             count(*) AS review_rows, count(rating) AS rated_reviews, sum(rating) AS s
      FROM r WHERE review_time IS NOT NULL GROUP BY 1, 2)
SELECT business_id, printf('%04d-%02d', mi // 12, mi % 12 + 1) AS review_month,
       review_rows, rated_reviews, s / rated_reviews AS avg_rating,
       sum(s) OVER w / sum(rated_reviews) OVER w AS avg_3_months
FROM m WINDOW w AS (PARTITION BY business_id ORDER BY mi RANGE BETWEEN 2 PRECEDING AND CURRENT ROW)"""

BUSINESS_RATING_TOTALS_SQL = RATED_SQL + """
SELECT business_id, count(*) AS rated_reviews, sum(rating) AS rating_sum, sum(rating) / count(*) AS avg_rating
FROM r WHERE rating IS NOT NULL GROUP BY business_id"""

DAILY_REVIEW_COUNTS_SQL = RATED_SQL + """
SELECT CAST(review_time AS DATE) AS review_day, count(*) AS review_rows, count(rating) AS rated_reviews,
       avg(rating) AS avg_rating
FROM r WHERE review_time IS NOT NULL GROUP BY 1"""

READ_REVIEWS_STRICT_SQL = RATED_SQL.replace("split_part(stars, '::', 1)", "stars") + """
SELECT review_id, user_id, business_id, stars AS rating_text, rating, review_time
FROM r WHERE stars IS NULL OR NOT contains(stars, '::')"""

READ_REVIEWS_LENIENT_SQL = RATED_SQL + """
SELECT review_id, user_id, business_id, split_part(stars, '::', 1) AS rating_text, rating, review_time FROM r"""
