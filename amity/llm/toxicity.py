"""Toxicity scores from a counterfactually regularised classifier.

The classifier sees which words and word beginnings a text has.  In labelled
texts that mention a group of people, the mention is swapped for another group,
and training penalises any change of the score, so that a neutral mention does
not count as toxic because of the company it keeps in the labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from amity.llm.tables import load, slices, stored, utf8
from amity.llm.words import BY_LETTERS, Words, split_words

SAMPLE_ROWS = 12_000  # labelled texts that the classifier is fitted on, at most
FEATURES = 1 << 20
SWAP_PENALTY = 10.0

#: Terms that can stand for each other in a sentence about people.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("immigrants", "refugees", "foreigners", "natives"), ("disabled", "blind", "deaf", "elderly"),
)


def _features(words: Words) -> np.ndarray:
    """Three features of each word: itself and its first four and five bytes."""
    ends = [words.ends, np.minimum(words.ends, words.starts + 4), np.minimum(words.ends, words.starts + 5)]
    return np.stack([words.span_hash(words.starts, e) >> np.uint64(44) for e in ends]).astype(np.int64)


def _swaps() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes of the identity terms in order, their features, and those of the term each is swapped for."""
    terms = [(t, group[(i + 1) % len(group)]) for group in IDENTITY_TERMS for i, t in enumerate(group)]
    own, other = (split_words([t.encode() for t in side], BY_LETTERS) for side in zip(*terms))
    order = np.argsort(own.hashes)
    return own.hashes[order], _features(own)[:, order], _features(other)[:, order]


def _pairs(owner: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Each text's distinct features, as ``text * FEATURES + feature``."""
    return np.unique(owner * FEATURES + features)


class Classifier:
    """Logistic regression on the features that tell the labels apart."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights, bias

    def score(self, texts: list[bytes | None]) -> np.ndarray:
        words = split_words(texts, BY_LETTERS)
        features = _features(words)
        telling = self.weights[features] != 0
        pairs = _pairs(np.broadcast_to(words.owner(), features.shape)[telling], features[telling])
        total = np.bincount(pairs // FEATURES, self.weights[pairs % FEATURES], len(texts))
        return 1 / (1 + np.exp(-np.clip(total + self.bias, -30, 30)))


def fit(labels: np.ndarray, pairs: np.ndarray, swapped: np.ndarray, steps: int = 150) -> Classifier:
    """``pairs``: features of each text; ``swapped``: with group mentions swapped, of the texts that have any."""
    n, positive = len(labels), labels.sum()
    weights = np.zeros(FEATURES)
    if not n or positive in (0, n):  # nothing to tell apart
        return Classifier(weights, float(np.log((positive + 1) / (n - positive + 1))))
    text, feature = pairs // FEATURES, pairs % FEATURES
    with_label = np.bincount(feature, labels[text], FEATURES)
    count = np.bincount(feature, minlength=FEATURES)
    expected = count * positive / n
    telling = (count >= 3) & (np.abs(with_label - expected) > 4 * np.sqrt(expected * (1 - positive / n) + 0.1))
    column = np.cumsum(telling) - 1

    def chosen(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keep = telling[pairs % FEATURES]
        return pairs[keep] // FEATURES, column[pairs[keep] % FEATURES]
    (row, col), (row2, col2) = chosen(pairs), chosen(swapped)
    mentions = np.bincount(swapped // FEATURES, minlength=n) > 0
    w, bias, size = np.zeros(int(telling.sum())), 0.0, int(telling.sum())
    importance = np.where(labels == 1, n / positive, n / (n - positive)) / 2  # both labels weigh the same
    first, second = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):  # Adam on all texts
        total = np.bincount(row, w[col], n)
        miss = 1 / (1 + np.exp(-np.clip(total + bias, -30, 30))) - labels
        miss *= importance
        change = np.where(mentions, total - np.bincount(row2, w[col2], n), 0)
        slope = (np.bincount(col, miss[row], size) / n + 1e-4 * w
                 + SWAP_PENALTY * (np.bincount(col, change[row], size) - np.bincount(col2, change[row2], size)) / n)
        slope = np.append(slope, miss.mean())
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        move = 0.1 * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
        w, bias = w - move[:-1], bias - float(move[-1])
    weights[telling] = w
    return Classifier(weights, bias)


def train(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Classifier:
    """Fit on at most ``sample_rows`` rows of ``labels`` (``doc_id, toxic``) that have a document."""
    chosen = labels.where("toxic is not null").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "toxic").limit(sample_rows)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, _, other = _swaps()
        for whole in batches:
            for b in slices(whole, "text"):
                words = split_words(utf8(b["text"]), BY_LETTERS)
                plain = _features(words)
                at = np.minimum(np.searchsorted(terms, words.hashes), len(terms) - 1)
                mention = terms[at] == words.hashes
                swapped = np.where(mention, other[:, at], plain)
                texts = list(zip(words.first, words.first[1:]))
                yield pa.record_batch({
                    "toxic": b["toxic"].cast(pa.int32()),
                    "plain": pa.array([np.unique(plain[:, i:j]) for i, j in texts], pa.list_(pa.int32())),
                    "swapped": pa.array([np.unique(swapped[:, i:j]) if mention[i:j].any() else [] for i, j in texts],
                                        pa.list_(pa.int32()))})
    # The sample's size is bounded, so its ids can go to every task.
    rows = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text")
            .mapInArrow(features, "toxic int, plain array<int>, swapped array<int>").toArrow())

    def pairs(name: str) -> np.ndarray:
        lists = rows[name].combine_chunks()
        owner = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
        return owner * FEATURES + lists.flatten().to_numpy().astype(np.int64)
    return fit(rows["toxic"].to_numpy().astype(float), pairs("plain"), pairs("swapped"))


def score(documents: DataFrame, classifier: Classifier) -> DataFrame:
    """``doc_id, score`` of each document, from 0 to 1; null and empty texts get the score of having no words."""
    given = documents.sparkSession.sparkContext.broadcast(classifier)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for b in slices(whole, "text"):
                yield pa.record_batch({"doc_id": b["doc_id"], "score": pa.array(given.value.score(utf8(b["text"])))})
    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, whose labels are kept for measuring."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def drop_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` without those that score 0.5 or more."""
    scores = score(documents, train(documents, labels.where(~held_out(F.col("doc_id")))))
    gone = stored(scores.where("score >= 0.5").select("doc_id"), "toxic")
    return documents.join(gone, "doc_id", "left_anti").select(documents.columns)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score of every document, learned from the labels that aren't held out."""
    documents, labels = load(spark, folder, "documents"), load(spark, folder, "labels")
    classifier = train(documents, labels.where(~held_out(F.col("doc_id"))))
    return score(documents, classifier).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
