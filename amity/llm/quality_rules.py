"""Quality rules whose limits adapt to each language and source.

A text's measures (how long its words are, how many symbols, capitals, repeated
lines and repeated word sequences it has) are compared with what is usual in its
own language and source, as found by quantile sketches.  A sketch counts values in
buckets that grow by a constant factor (Masson et al., "DDSketch", VLDB 2019):
quantiles are right within that factor, sketches of parts are merged by adding up
their counts, and the result doesn't depend on the order of rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from amity.llm.tables import load, stored

SYMBOL = r"[#*$%&|<>]"

#: Buckets of a sketch grow by this factor, so a quantile is off by 2% at most.
GROWTH = 1.04
#: Smaller values count as 0.
SMALLEST = 0.001
#: A group of fewer documents than this is judged by its whole language, a small language by all documents.
MIN_GROUP = 100
#: A measure may leave the middle half of its group's values by so many times their spread.
REACH = 3

#: Each measure, and the spread that every group is granted in it, however alike its texts are.
MEASURES = {
    "word_length": ("word_chars / n_words", 0.5),
    "symbols": ("n_symbols / n_words", 0.05),
    "capitals": ("n_capitals / word_chars", 0.05),
    "repeated_lines": ("n_dup_lines / n_lines", 0.15),
    "repeated_words": ("n_repeat_words / n_words", 0.15),
}


def with_repeated_words(df: DataFrame, words: str, name: str, run: int = 3) -> DataFrame:
    """Add ``name``: how many of ``words`` are in a run of ``run`` words that the array holds twice or more.

    Runs are compared by hash.  Only an array with equal runs has them sorted,
    which puts equal ones side by side; words in overlapping runs count once.
    """
    keep = [c for c in df.columns if c != words]
    df = df.select(*keep, F.transform(words, lambda w: F.xxhash64(w)).alias("_h"))
    df = df.select(*keep, F.transform(
        F.slice("_h", F.lit(1), F.greatest(F.size("_h") - (run - 1), F.lit(0))),
        lambda _, i: F.xxhash64(*[F.get("_h", i + k) for k in range(run)])).alias("_runs"))
    placed = F.sort_array(F.transform("_runs", lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
    df = df.select(*keep, F.when(F.size(F.array_distinct("_runs")) < F.size("_runs"), placed).alias("_placed"))
    equal = lambda x, i: F.coalesce(F.get("_placed", i)["h"] == x["h"], F.lit(False))
    twice = F.filter("_placed", lambda x, i: equal(x, i + 1) | (i > 0) & equal(x, F.greatest(i - 1, F.lit(0))))
    # From left to right, each repeated run adds the words that the one before it didn't cover.
    covered = F.aggregate(F.sort_array(F.transform(twice, lambda x: x["at"])), F.struct(F.lit(0).alias("n"), F.lit(-run).alias("last")),
                          lambda a, p: F.struct((a["n"] + F.least(F.lit(run), p - a["last"])).alias("n"), p.alias("last")))
    return df.select(*keep, F.coalesce(covered["n"], F.lit(0)).cast("long").alias(name))


def measured(documents: DataFrame) -> DataFrame:
    """``doc_id, lang, source`` and whole-number measures of each text; a null text has no words."""
    words = F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "")
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    found = (documents.select("doc_id", "lang", "source", F.coalesce("text", F.lit("")).alias("text"))
             .select("doc_id", "lang", "source", words.alias("_words"), lines.alias("_lines"))
             .withColumn("_chars", F.array_join("_words", "")))
    less = lambda pattern: F.length("_chars") - F.length(F.regexp_replace("_chars", pattern, ""))
    counts = {"n_words": F.size("_words"), "word_chars": F.length("_chars"), "n_symbols": less(SYMBOL), "n_capitals": less(r"\p{Lu}"),
              "n_lines": F.size("_lines"), "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines"))}
    return with_repeated_words(found.select("doc_id", "lang", "source", "_words", *[c.cast("long").alias(k) for k, c in counts.items()]),
                               "_words", "n_repeat_words")


def sketched(measures: DataFrame) -> DataFrame:
    """``lang, source, measure, bucket, n``: quantile sketches of each language and source, counted before the shuffle."""
    values = F.explode(F.array(*[F.struct(F.lit(k).alias("measure"), F.expr(x).alias("value")) for k, (x, _) in MEASURES.items()]))
    bucket = F.when(F.col("v.value") >= SMALLEST, F.ceil(F.log("v.value") / math.log(GROWTH)))
    return (measures.where("n_words > 0").select("lang", "source", values.alias("v"))
            .groupBy("lang", "source", "v.measure", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n")))


def quartiles(sketch: DataFrame, *group: str) -> DataFrame:
    """``group, measure, n, q1, q3`` of sketches merged by ``group``."""
    merged = sketch.groupBy(*group, "measure", "bucket").agg(F.sum("n").alias("n"))
    w = Window.partitionBy(*group, "measure")
    value = F.coalesce(2 * F.pow(F.lit(GROWTH), F.col("bucket")) / (GROWTH + 1), F.lit(0.0))
    upto = F.sum("n").over(w.orderBy(F.asc_nulls_first("bucket")))
    at = lambda q: F.min(F.when(F.col("upto") > q * (F.col("total") - 1), F.col("value")))
    return (merged.select(*group, "measure", value.alias("value"), upto.alias("upto"), F.sum("n").over(w).alias("total"))
            .groupBy(*group, "measure").agg(F.max("total").alias("n"), at(0.25).alias("q1"), at(0.75).alias("q3")))


def limits(sketch: DataFrame, min_group: int = MIN_GROUP) -> DataFrame:
    """``lang, source`` and for each measure ``<measure>_low`` and ``<measure>_high``: what is usual there."""
    own = quartiles(sketch, "lang", "source").alias("own")
    lang, every = quartiles(sketch, "lang").alias("lang"), quartiles(sketch).alias("every")
    both = (own.join(lang, F.col("own.lang").eqNullSafe(F.col("lang.lang")) & (F.col("own.measure") == F.col("lang.measure")))
            .join(F.broadcast(every), F.col("own.measure") == F.col("every.measure")))  # one row for each measure
    pick = lambda q: (F.when(F.col("own.n") >= min_group, F.col(f"own.{q}")).when(F.col("lang.n") >= min_group, F.col(f"lang.{q}"))
                      .otherwise(F.col(f"every.{q}")))
    usual = both.select("own.lang", "own.source", "own.measure", pick("q1").alias("q1"), pick("q3").alias("q3"))
    out = []
    for name, (_, least) in MEASURES.items():
        spread = REACH * F.greatest(F.col("q3") - F.col("q1"), F.lit(least))
        for side, limit in (("low", F.col("q1") - spread), ("high", F.col("q3") + spread)):
            out.append(F.max(F.when(F.col("measure") == name, limit)).alias(f"{name}_{side}"))
    return usual.groupBy("lang", "source").agg(*out)


def judged(documents: DataFrame) -> DataFrame:
    """Each document's measures with ``base_failed`` and ``kept``.

    ``base_failed`` marks texts that are too short or mostly repeat themselves,
    whatever their source; others are kept unless a measure is unusual for their
    language and source.  Null texts have no words and fail; null languages and
    sources are groups of their own; other columns are ignored.
    """
    found = stored(measured(documents), "text-measures")
    usual = stored(limits(sketched(found)), "usual-measures")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    fits = F.lit(True)
    for name, (value, _) in MEASURES.items():
        fits &= F.expr(value).between(F.col(f"{name}_low"), F.col(f"{name}_high"))
    # Sources are joined by value, nulls included; Spark splits a source that holds many documents.
    found, usual = found.alias("d"), usual.alias("u")
    same = F.col("d.lang").eqNullSafe(F.col("u.lang")) & F.col("d.source").eqNullSafe(F.col("u.source"))
    return (found.join(usual, same, "left").withColumn("base_failed", failed)
            .select("d.*", "base_failed", F.when(F.col("base_failed"), False).otherwise(fits).alias("kept")))


def documents_by_adaptive_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass quality rules whose limits follow their language and source."""
    return judged(load(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
