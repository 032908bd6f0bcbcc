"""Streaming review jobs.

Every job takes a streaming reviews DataFrame, an output folder and a
checkpoint folder, and returns the started ``StreamingQuery``.  Progress
and state live in the checkpoint folder: restarting a job with the same
folders resumes after the last committed micro-batch, and outputs are
written per batch id (or by the exactly-once file sink); readers take one
committed attempt per batch id, so a replayed batch never adds rows twice.  ``*_table`` functions read the current
result back as a DataFrame.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from amity.functions.ratings import parse_rating
from amity.operators.joins import bounded_broadcast
from amity.operators.relational import filter_contains, top_k
from amity.plans.quality import latest_version_key
from amity.plans.ratings import directory_rows_of
from amity.sinks.tables import UpsertLog, last_committed, read_committed, write_attempt

DEFAULT_TRIGGER = {"availableNow": True}
# Upsert logs are compacted into a snapshot every this many batches.
COMPACT_EVERY = 50


def log_writer(log: UpsertLog, compact_every: int = COMPACT_EVERY):
    """foreachBatch function: store the batch, compacting every ``compact_every`` batches."""
    def write(df: DataFrame, batch_id: int) -> None:
        log.write_batch(df, batch_id)
        if batch_id > 0 and batch_id % compact_every == 0:
            log.compact(df.sparkSession, batch_id)
    return write


def _start(writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or DEFAULT_TRIGGER)).start()


def _static_table(df: DataFrame, checkpoint: str, name: str) -> DataFrame:
    """Write a static side once (at stream start) and read it back.

    Each micro-batch then joins against this small written table instead of
    re-deriving it from the whole directory.  Every start writes a fresh
    folder next to the checkpoint folder.
    """
    path = f"{checkpoint.rstrip('/')}-static-{uuid.uuid4().hex[:12]}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _latest_batch(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows of the newest committed batch under ``path`` (a replaced snapshot)."""
    last = last_committed(spark, path)
    if last is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(last[1])


# -- running totals ---------------------------------------------------------

TOTALS_SCHEMA = "business_id string, rated_reviews bigint, rating_sum double, avg_rating double"


def start_business_rating_totals(reviews: DataFrame, output: str, checkpoint: str,
                                 trigger: dict | None = None, compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Running count and sum of ratings per business (stateful aggregation, update mode).

    Each micro-batch emits the new totals of the businesses it touched into
    an upsert log keyed by business_id.
    """
    totals = (reviews.select("business_id", parse_rating("stars").alias("rating"))
              .where(F.col("rating").isNotNull())
              .groupBy("business_id")
              .agg(F.count(F.lit(1)).alias("rated_reviews"), F.sum("rating").alias("rating_sum")))
    log = UpsertLog(output, ["business_id"])
    writer = totals.writeStream.outputMode("update").foreachBatch(log_writer(log, compact_every))
    return _start(writer, checkpoint, trigger)


def business_rating_totals_table(spark: SparkSession, output: str) -> DataFrame:
    cur = UpsertLog(output, ["business_id"]).current(
        spark, "business_id string, rated_reviews bigint, rating_sum double")
    return cur.select("business_id", "rated_reviews", "rating_sum",
                      (F.col("rating_sum") / F.col("rated_reviews")).alias("avg_rating"))


# -- top-k with directory details ----------------------------------------------

def start_top_rated_businesses(reviews: DataFrame, businesses: DataFrame, output: str, checkpoint: str,
                               k: int = 10, trigger: dict | None = None) -> StreamingQuery:
    """Keep the k best mean ratings with their directory rows.

    The per-business totals are a stateful aggregation in complete mode:
    each micro-batch sees one row per business (bounded by the directory,
    not by the review volume), ranks them, attaches the static directory to
    the k chosen ids and replaces the snapshot.
    """
    totals = (reviews.select("business_id", parse_rating("stars").alias("rating"))
              .where(F.col("rating").isNotNull())
              .groupBy("business_id")
              .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        means = batch.select("business_id", (F.col("s") / F.col("n")).alias("avg_rating"))
        top = top_k(means, [F.desc("avg_rating"), F.asc("business_id")], k)
        snap = (bounded_broadcast(top, k).join(directory_rows_of(businesses, top, k), "business_id")
                .select("rank", "business_id", "full_address", "categories", "avg_rating"))
        write_attempt(snap, output, batch_id)

    writer = totals.writeStream.outputMode("complete").foreachBatch(publish)
    return _start(writer, checkpoint, trigger)


def top_rated_businesses_table(spark: SparkSession, output: str) -> DataFrame:
    return _latest_batch(spark, output, "rank int, business_id string, full_address string, "
                                        "categories string, avg_rating double")


# -- late data: counts per day written ---------------------------------------

DAILY_SCHEMA = "review_day date, review_rows bigint, rated_reviews bigint, rating_sum double"


def start_daily_review_counts(reviews: DataFrame, output: str, checkpoint: str, lateness: str | None = None,
                              trigger: dict | None = None) -> StreamingQuery:
    """Rows, rated rows and rating sum per calendar day of writing.

    A review updates the day it was written however late it arrives: the
    state is one small row per calendar day, so it stays bounded by the
    number of days, not by the review volume.  Passing ``lateness`` (for
    example ``"120 days"``) adds an event-time watermark that also drops
    the state of days older than that, at the price of ignoring rows that
    arrive later.  ``review_time`` carries no zone; its wall-clock value
    is used as a UTC instant, so the windows are calendar days as written.
    """
    t = F.col("review_time")
    # The wall-clock value read as a UTC instant, computed from its zone-free
    # fields, so neither the session time zone nor its daylight-saving gaps
    # can move a review to another day.
    event = F.timestamp_seconds(
        F.unix_date(F.to_date(t)).cast("long") * 86400 + F.hour(t) * 3600 + F.minute(t) * 60
        + F.extract(F.lit("SECOND"), t))
    rows = (reviews.where(F.col("review_time").isNotNull())
            .select(event.alias("event_time"), parse_rating("stars").alias("rating")))
    if lateness:
        rows = rows.withWatermark("event_time", lateness)
    counts = (rows.groupBy(F.window("event_time", "1 day"))
              .agg(F.count(F.lit(1)).alias("review_rows"), F.count("rating").alias("rated_reviews"),
                   F.sum("rating").alias("rating_sum"))
              .select(F.date_from_unix_date((F.unix_seconds(F.col("window.start")) / 86400).cast("int"))
                      .alias("review_day"),
                      "review_rows", "rated_reviews", "rating_sum"))
    log = UpsertLog(output, ["review_day"])
    writer = counts.writeStream.outputMode("update").foreachBatch(log_writer(log))
    return _start(writer, checkpoint, trigger)


def daily_review_counts_table(spark: SparkSession, output: str) -> DataFrame:
    cur = UpsertLog(output, ["review_day"]).current(spark, DAILY_SCHEMA)
    return cur.select("review_day", "review_rows", "rated_reviews",
                      F.try_divide(F.col("rating_sum"), F.col("rated_reviews")).alias("avg_rating"))


# -- days with unusually many reviews -----------------------------------------

DAY_COUNTS_SCHEMA = "business_id string, review_day date, reviews bigint"


def start_review_spikes(reviews: DataFrame, output: str, checkpoint: str, lateness: str = "91 days",
                        trigger: dict | None = None) -> StreamingQuery:
    """Count each business's different reviews per day of writing, for :func:`review_spikes_table`.

    Review ids are remembered until their day is ``lateness`` behind the newest one,
    so the state holds a few months of reviews.  The default takes in all reviews
    that arrive up to 90 days late, whatever their time of day.
    """
    day = F.timestamp_seconds(F.unix_date(F.to_date("review_time")).cast("long") * 86400)
    counts = (reviews.where(F.col("review_time").isNotNull()).select("business_id", "review_id", day.alias("day"))
              .withWatermark("day", lateness).dropDuplicates(["business_id", "review_id", "day"])
              .groupBy("business_id", "day").agg(F.count(F.lit(1)).alias("reviews"))
              .select("business_id", F.date_from_unix_date((F.unix_seconds("day") / 86400).cast("int")).alias("review_day"), "reviews"))
    log = UpsertLog(output, ["business_id", "review_day"])
    return _start(counts.writeStream.outputMode("update").foreachBatch(log_writer(log)), checkpoint, trigger)


def review_spikes_table(spark: SparkSession, output: str, least: int = 3, factor: float = 5) -> DataFrame:
    """``business_id, review_day, reviews, usual_reviews``: days with ``least`` reviews and ``factor`` times the usual number.

    Usual is the mean of the 28 days before, days without reviews included.  Flags
    follow from the current counts, so late reviews withdraw those they undo.
    """
    days = UpsertLog(output, ["business_id", "review_day"]).current(spark, DAY_COUNTS_SCHEMA)
    before = Window.partitionBy("business_id").orderBy(F.unix_date("review_day")).rangeBetween(-28, -1)
    return (days.withColumn("month", F.coalesce(F.sum("reviews").over(before), F.lit(0)))
            .where((F.col("reviews") >= least) & (F.col("reviews") * 28 >= F.col("month") * factor))
            .select("business_id", "review_day", "reviews", (F.col("month") / 28).alias("usual_reviews")))


# -- stream-static join ----------------------------------------------------------

def start_ratings_by_location(reviews: DataFrame, businesses: DataFrame, needle: str, output: str,
                              checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append ``user_id, rating_text`` for each streamed review of a matching business.

    The static side is the distinct matching (business_id, full_address)
    pairs; the file sink commits each batch exactly once.
    """
    matched = _static_table(
        filter_contains(businesses, "full_address", needle).select("business_id", "full_address").distinct(),
        checkpoint, "matched_businesses")
    out = (reviews.select("business_id", "user_id", "stars")
           .join(matched, "business_id")
           .select("user_id", F.col("stars").alias("rating_text")))
    writer = out.writeStream.outputMode("append").format("parquet").option("path", output)
    return _start(writer, checkpoint, trigger)


# -- upsert of the current version of each review --------------------------------

LATEST_SCHEMA = "review_id string, user_id string, business_id string, stars string, review_time timestamp_ntz"


def _latest_log(output: str) -> UpsertLog:
    return UpsertLog(output, ["review_id"], version=["review_time", "stars", "user_id", "business_id"])


def start_latest_reviews(reviews: DataFrame, output: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Merge each micro-batch into a table holding the current version per review id.

    A batch is first reduced to its best version per id; the table keeps,
    per id, the greatest version over all batches (latest time, then
    greatest stars), so replays, reordering and rebatching agree.
    """
    log = _latest_log(output)

    store = log_writer(log)

    def merge(batch: DataFrame, batch_id: int) -> None:
        best = batch.groupBy("review_id").agg(F.max(latest_version_key()).alias("v"))
        store(best.select("review_id", "v.user_id", "v.business_id", "v.stars", "v.review_time"), batch_id)

    return _start(reviews.writeStream.foreachBatch(merge), checkpoint, trigger)


def latest_reviews_table(spark: SparkSession, output: str) -> DataFrame:
    return _latest_log(output).current(spark, LATEST_SCHEMA).select(
        "review_id", "user_id", "business_id", "stars", "review_time")


# -- validation with a quarantine ---------------------------------------------

CLEAN_SCHEMA = "review_id string, user_id string, business_id string, rating double, review_time timestamp_ntz"
QUARANTINE_SCHEMA = "review_id string, business_id string, stars string, reason string"


def start_clean_reviews(reviews: DataFrame, businesses: DataFrame, output: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Write good rows to ``<output>/clean`` and bad rows with reasons to ``<output>/quarantine``.

    A row is bad when stars is NULL or holds ``::``, does not read as a
    finite decimal, or names a business with no directory row.  Both
    tables are written per batch id, and a replayed batch is read once.
    """
    known = _static_table(businesses.select("business_id").distinct().withColumn("_known", F.lit(True)),
                          checkpoint, "known_businesses")

    def route(batch: DataFrame, batch_id: int) -> None:
        flagged = (batch.join(known, "business_id", "left")
                   .withColumn("rating", parse_rating("stars"))
                   .withColumn("_reasons", F.array_compact(F.array(
                       F.when(F.col("stars").contains("::"), F.lit("extra_fields")),
                       F.when(F.col("rating").isNull(), F.lit("no_rating")),
                       F.when(F.col("_known").isNull(), F.lit("unknown_business"))))))
        flagged.persist()
        try:
            write_attempt(flagged.where(F.size("_reasons") == 0)
                          .select("review_id", "user_id", "business_id", "rating", "review_time"),
                          f"{output}/clean", batch_id)
            write_attempt(flagged.where(F.size("_reasons") > 0)
                          .select("review_id", "business_id", "stars", F.explode("_reasons").alias("reason")),
                          f"{output}/quarantine", batch_id)
        finally:
            flagged.unpersist()

    return _start(reviews.writeStream.foreachBatch(route), checkpoint, trigger)


def _all_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return read_committed(spark, path, schema).drop("batch_id")


def clean_reviews_table(spark: SparkSession, output: str) -> DataFrame:
    return _all_batches(spark, f"{output}/clean", CLEAN_SCHEMA).select(
        "review_id", "user_id", "business_id", "rating", "review_time")


def quarantined_reviews_table(spark: SparkSession, output: str) -> DataFrame:
    return _all_batches(spark, f"{output}/quarantine", QUARANTINE_SCHEMA)
