"""From raw documents to packed training sequences.

Each stage works on all that the one before kept: toxic documents go, then exact
copies, near copies and documents that hold benchmark passages; what is left is
packed into sequences.  Between stages the documents are written as Parquet, so
a lost executor never sets the run back by more than a stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from amity.llm.decontaminate import drop_contaminated
from amity.llm.exact_dedup import drop_copies
from amity.llm.ngram_join import drop_near_duplicates
from amity.llm.packing import pack_documents
from amity.llm.tables import load, stored
from amity.llm.toxicity import drop_toxic


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_toxic(docs, load(spark, sf_dir, "labels"))


def exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_copies(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


#: In order; all but the last return the columns of documents.
STAGES = [
    ("toxicity", toxicity),
    ("exact duplicates", exact_duplicates),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
