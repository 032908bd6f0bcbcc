"""Reviews with parsed ratings.

A review line is ``review_id::user_id::business_id::stars``; a ``::``
inside the stars text makes extra fields.  The strict reading keeps lines
of exactly four fields; the lenient one keeps every line and cuts the
rating text at its first ``::``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.functions.ratings import parse_number, parse_rating, rating_field
from amity.functions.text import concat_fields, split_fields


def review_field_count():
    return F.size(split_fields(
        concat_fields("::", "review_id", "user_id", "business_id", "stars"), "::"))


def read_reviews(reviews: DataFrame, strict: bool = False) -> DataFrame:
    """-> ``review_id, user_id, business_id, rating_text, rating, review_time``.

    ``rating_text`` is the rating field as written (NULL stays NULL) and
    ``rating`` its value, NULL when it is not a finite decimal number.
    Every row is kept, repeats included (strict: only four-field lines).
    """
    if strict:
        reviews = reviews.where(review_field_count() == 4)
        text = F.col("stars")
    else:
        text = rating_field("stars")
    return reviews.select(
        "review_id", "user_id", "business_id",
        text.alias("rating_text"),
        parse_number(text).alias("rating"),
        "review_time")


def rated_reviews(reviews: DataFrame) -> DataFrame:
    """Rows with a rating -> ``review_id, user_id, business_id, rating, review_time``.

    Lenient reading: every row counts, repeats included.
    """
    return (reviews
            .select("review_id", "user_id", "business_id",
                    parse_rating("stars").alias("rating"), "review_time")
            .where(F.col("rating").isNotNull()))
