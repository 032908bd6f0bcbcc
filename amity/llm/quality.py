"""Document quality from a text classifier and hierarchical empirical Bayes over sites.

A classifier on the form of a text gives each document its evidence.  The mean
evidence of a host, and of a path below it, are estimates of how good their
documents are.  They are shrunk towards the level above, the more the fewer
documents a site has; how strongly is estimated from how much sites differ.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from amity.llm.tables import load, slices, stored, utf8
from amity.llm.words import BY_SPACE, split_words

SAMPLE_ROWS = 20_000  # labelled texts that the classifier is fitted on, at most
N_FEATURES = 10


def form(texts: list[bytes | None]) -> np.ndarray:
    """How each text is written: counts and shares that don't depend on its language."""
    words = split_words(texts, BY_SPACE)
    sizes = np.array([len(x or b"") for x in texts], float)
    kind = np.full(256, 0, np.int64)  # 0: letters and beyond ASCII
    kind[[32, *range(9, 14)]] = 1
    kind[65:91] = 2
    kind[48:58] = 3
    marks = [b for b in range(33, 127) if not chr(b).isalnum()]
    kind[marks] = 4
    kind[[ord(c) for c in ".,"]] = 5
    data = np.frombuffer(b"".join(x or b"" for x in texts), np.uint8)
    owner = np.repeat(np.arange(len(texts)), sizes.astype(np.int64))
    counts = np.bincount(owner * 6 + kind[data], minlength=6 * len(texts)).reshape(-1, 6)
    n = np.diff(words.first)
    own = words.owner()
    distinct = np.bincount(np.unique(np.stack([own.astype(np.uint64), words.hashes]), axis=1)[0].astype(np.int64),
                           minlength=len(texts)) if len(own) else np.zeros(len(texts))
    same = np.bincount(own[1:], (words.hashes[1:] == words.hashes[:-1]) & (own[1:] == own[:-1]), len(texts)) if len(own) else 0
    some = np.maximum(n, 1)
    share = counts / np.maximum(sizes, 1)[:, None]
    return np.column_stack([np.log1p(n), np.log1p(sizes / some), share[:, 2], share[:, 3], counts[:, 4] / some,
                            counts[:, 5] / some, distinct / some, same / some, (n < 5), np.log1p(sizes) * (distinct / some)])


class Classifier:
    """Logistic regression on standardised features and their squares."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray):
        self.mean = rows.mean(axis=0) if len(rows) else np.zeros(N_FEATURES)
        self.scale = rows.std(axis=0) + 1e-6 if len(rows) else np.ones(N_FEATURES)
        x = self._expanded(rows)
        self.weights = np.zeros(x.shape[1])
        for _ in range(20):  # Newton's method
            p = 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))
            slope = x.T @ (p - labels) + self.weights
            self.weights -= np.linalg.solve((x.T * (p * (1 - p))) @ x + np.eye(x.shape[1]), slope)

    def _expanded(self, rows: np.ndarray) -> np.ndarray:
        z = np.clip((rows - self.mean) / self.scale, -5, 5)
        return np.column_stack([np.ones(len(z)), z, z ** 2])

    def evidence(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._expanded(rows) @ self.weights, -7, 7)))


def train(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Classifier:
    """Fit on at most ``sample_rows`` rows of ``labels`` (``doc_id, quality``) that have a document."""
    chosen = (labels.where("quality is not null").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "quality").limit(sample_rows))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for b in slices(whole, "text"):
                yield pa.record_batch({"quality": b["quality"].cast(pa.int32()), "form": pa.array(list(form(utf8(b["text"]))))})
    rows = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("quality", "text")
            .mapInArrow(features, "quality int, form array<double>").toArrow())
    return Classifier(np.array(rows["form"].to_pylist(), float).reshape(-1, N_FEATURES), rows["quality"].to_numpy().astype(float))


def shrunk(sites: DataFrame, prior: str) -> DataFrame:
    """``sites`` (``n, total, squares`` of the evidence, and a ``prior`` mean) with the posterior ``mean``.

    The prior weighs as many documents as the spread of evidence within sites
    exceeds that between them (the method of moments).
    """
    own = F.col("total") / F.col("n")
    moments = sites.agg(
        F.coalesce(F.sum(F.col("squares") - F.col("n") * own * own) / F.greatest(F.sum(F.col("n") - 1), F.lit(1)), F.lit(0.0)).alias("within"),
        F.coalesce(F.avg(F.when(F.col("n") > 1, (own - F.col(prior)) ** 2)), F.lit(0.0)).alias("spread"),
        F.coalesce(F.avg(F.when(F.col("n") > 1, 1 / F.col("n"))), F.lit(1.0)).alias("per_site")).first()
    between = max(moments["spread"] - moments["within"] * moments["per_site"], 1e-6)
    weight = min(max(moments["within"] / between, 1.0), 1e6)
    return sites.withColumn("mean", (F.col("total") + weight * F.col(prior)) / (F.col("n") + weight)).withColumn("weight", F.lit(weight))


def without_own(site: str, prior: Column) -> Column:
    """The posterior mean of ``site`` (a struct of :func:`shrunk`) as if the document's own ``evidence`` weren't in it."""
    others = F.greatest(F.col(f"{site}.n") - 1, F.lit(0))
    total = F.when(others > 0, F.col(f"{site}.total") - F.col("evidence")).otherwise(0.0)
    # Rounding in the subtraction must not leave the range of evidence.
    return F.least(F.greatest((total + F.col(f"{site}.weight") * prior) / (others + F.col(f"{site}.weight")), F.lit(1e-4)), F.lit(1 - 1e-4))


def assess(documents: DataFrame, classifier: Classifier, host: str, path: str) -> DataFrame:
    """``doc_id, evidence, host_quality, path_quality, score, keep`` for each document.

    ``host`` and ``path`` name columns; nulls are a site of their own.  A
    document stays when its evidence, weighed by how its path compares with all
    documents, makes good quality the likelier case.  Its own evidence counts once:
    ``host_quality`` and ``path_quality`` are what the site's other documents say.
    Null texts count as empty, rows that repeat a ``doc_id`` are documents of their
    own, and other columns are ignored.
    """
    given = documents.sparkSession.sparkContext.broadcast(classifier)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for b in slices(whole, "text"):
                yield pa.record_batch({"doc_id": b["doc_id"], "host": b["host"], "path": b["path"],
                                       "evidence": pa.array(given.value.evidence(form(utf8(b["text"]))))})
    name = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    found = stored(documents.select("doc_id", "text", name(host).alias("host"), name(path).alias("path")).mapInArrow(
        run, "doc_id long, host string, path string, evidence double"), "quality-evidence")
    sums = [F.count(F.lit(1)).alias("n"), F.sum("evidence").alias("total"), F.sum(F.col("evidence") ** 2).alias("squares")]
    overall = found.agg(F.avg("evidence")).first()[0] or 0.5
    site = F.struct("n", "total", "weight")
    hosts = shrunk(found.groupBy("host").agg(*sums).withColumn("prior", F.lit(overall)), "prior")
    paths = found.groupBy("host", "path").agg(*sums).join(hosts.select("host", F.col("mean").alias("prior"), site.alias("host_site")), "host")
    sites = stored(shrunk(paths, "prior").select("host", "path", "host_site", site.alias("path_site")), "site-quality")
    odds = lambda c: F.log(c / (1 - c))
    total = odds(F.col("evidence")) + odds(F.col("path_quality")) - odds(F.lit(overall))
    return (found.join(sites, ["host", "path"]).withColumn("host_quality", without_own("host_site", F.lit(overall)))
            .withColumn("path_quality", without_own("path_site", F.col("host_quality")))
            .withColumn("score", 1 / (1 + F.exp(-total)))
            .select("doc_id", "evidence", "host_quality", "path_quality", "score", (F.col("score") >= 0.5).alias("keep")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are worth keeping, judged by their text, their source and its section in their language."""
    documents = load(spark, folder, "documents")
    return assess(documents, train(documents, load(spark, folder, "labels")), "source", "lang")
