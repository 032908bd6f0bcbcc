"""Reviews by region, category and year, with every subtotal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.functions.ratings import parse_rating
from amity.operators.iteration import RoundTables
from amity.plans.ratings import RATING_SQL, business_categories

# The end of an address: a state's two letters and five digits.
STATE_PATTERN = r" ([A-Z]{2}) [0-9]{5}\z"
ALL = ""  # stands where a report row covers every value
# Rows of reviewers and groups that one task adds up.
ROWS_PER_TASK = 1_000_000


def business_groups(businesses: DataFrame) -> DataFrame:
    """Distinct ``business_id, state, category``: the report groups a business belongs to, subtotals included.

    A business with several states or categories is in each of their groups, but
    only once in a group that covers them all.
    """
    ids = businesses.select("business_id").distinct()
    states = (businesses.select("business_id", F.regexp_extract("full_address", STATE_PATTERN, 1).alias("state"))
              .unionByName(ids.withColumn("state", F.lit(ALL))).where(F.col("state").isNotNull()).distinct())
    categories = business_categories(businesses).unionByName(ids.withColumn("category", F.lit(ALL)))
    return states.join(categories, "business_id")


def regional_review_report(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """``state, category, year, review_rows, reviewers, rated_reviews, avg_rating``.

    One row per combination with reviews; an empty text covers all values of its
    column, so subtotals and the grand total are rows like the others.  Reviews
    of businesses without a directory row are left out.  They are added up per
    business, year and reviewer, and meet the groups of their business as arrays.
    Only where all rows of a reviewer have arrived are they spread over the groups,
    so many tasks share that larger table and just its sums travel on.
    """
    year = F.date_format("review_time", "yyyy")
    facts = (reviews.select("business_id", "user_id", year.alias("year"), parse_rating("stars").alias("rating"))
             .groupBy("business_id", "year", "user_id")
             .agg(F.count(F.lit(1)).alias("n"), F.count("rating").alias("rated"), F.sum("rating").alias("total")))
    groups = business_groups(businesses).groupBy("business_id").agg(
        F.collect_set("state").alias("states"), F.collect_set("category").alias("categories"))
    tables = RoundTables(reviews.sparkSession, "regional-report")
    facts = tables.write(facts.join(groups, "business_id").drop("business_id"), "facts",
                         {"rows": F.sum(2 * F.size("states").cast("long") * F.size("categories"))})
    tasks = 1 + (tables.metrics["rows"] or 0) // ROWS_PER_TASK
    years = F.explode(F.array_compact(F.array(F.col("year"), F.lit(ALL))))
    sums = [F.sum(c).alias(c) for c in ("n", "rated", "total")]
    return (facts.repartition(tasks, "user_id")
            .withColumn("state", F.explode("states")).withColumn("category", F.explode("categories"))
            .select("state", "category", years.alias("year"), "user_id", "n", "rated", "total")
            .groupBy("state", "category", "year", "user_id").agg(*sums)
            .groupBy("state", "category", "year").agg(
                F.sum("n").alias("review_rows"), F.count("user_id").alias("reviewers"),
                F.sum("rated").alias("rated_reviews"), F.try_divide(F.sum("total"), F.sum("rated")).alias("avg_rating")))


REGIONAL_REVIEW_REPORT_SQL = f"""
WITH s AS (
  SELECT business_id, regexp_extract(full_address, ' ([A-Z]{{2}}) [0-9]{{5}}$', 1) AS state FROM businesses
  UNION SELECT business_id, '' FROM businesses),
c AS (
  SELECT business_id, trim(category, ' ') AS category
  FROM (SELECT business_id, unnest(string_split(categories, ',')) AS category FROM businesses)
  UNION SELECT business_id, '' FROM businesses),
r AS (
  SELECT business_id, user_id, {RATING_SQL} AS rating, strftime(review_time, '%Y') AS year FROM reviews WHERE review_time IS NOT NULL
  UNION ALL SELECT business_id, user_id, {RATING_SQL}, '' FROM reviews)
SELECT state, category, year, count(*) AS review_rows, count(DISTINCT user_id) AS reviewers,
       count(rating) AS rated_reviews, avg(rating) AS avg_rating
FROM r JOIN s USING (business_id) JOIN c USING (business_id)
GROUP BY state, category, year"""
