"""Streaming sources: parquet files arriving in a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from amity.sources.tables import FRIEND_LISTS_SCHEMA, REVIEWS_SCHEMA


def _watch_path(path: str) -> str:
    """A path the file stream source can watch.

    The source watches a folder or a glob.  A single file is watched
    through a glob matching only itself (its last character in brackets).
    """
    if os.path.isfile(path):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def file_stream(spark: SparkSession, path: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the parquet files under ``path`` in arrival order with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(_watch_path(path))


def review_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return file_stream(spark, path, REVIEWS_SCHEMA, max_files_per_trigger)


def friend_list_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return file_stream(spark, path, FRIEND_LISTS_SCHEMA, max_files_per_trigger)
