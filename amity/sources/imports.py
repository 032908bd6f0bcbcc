"""Load the original text files into typed tables, with every bad line set aside."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from amity.functions.ids import parse_id_token
from amity.functions.text import split_fields
from amity.sources.tables import MEMBER_COLUMNS
from amity.sources.text import scan_text_lines


def _fields(sep: str, *names: str) -> list[Column]:
    return [F.get(split_fields("value", sep), i).alias(name) for i, name in enumerate(names)]


def _layouts() -> dict[str, tuple[Column, str, list[Column]]]:
    """For each file: which lines can be loaded, why others can't, and the columns of its table."""
    members = _fields(",", *MEMBER_COLUMNS)
    listed = F.instr("value", "\t") > 0
    size = lambda sep: F.size(split_fields("value", sep))
    return {
        # All after the first tab is the list.
        "friend_lists": (listed, "no_list", [parse_id_token(F.substring_index("value", "\t", 1)).alias("user_id"),
                                             F.expr("substring(value, instr(value, '\t') + 1)").alias("friends")]),
        "members": (size(",") == 10, "wrong_field_count", [parse_id_token(members[0]).alias("user_id"), *members[1:]]),
        "businesses": (size("::") >= 3, "wrong_field_count", _fields("::", "business_id", "full_address", "categories")),
        "reviews": (size("::") == 4, "wrong_field_count", _fields("::", "review_id", "user_id", "business_id", "stars")),
    }


def import_text_files(spark: SparkSession, paths: Mapping[str, str], out: str) -> DataFrame:
    """Import the text files of ``paths`` (table name -> file or folder) into the new folder ``out``.

    Lines that fit their layout go to ``out/<table>``; the others, as written, to
    ``out/quarantine`` as ``file, reason, line``.  A line fits by its fields alone:
    an unreadable id is NULL in the table, friend tokens and ratings stay as text.
    -> ``file, outcome, lines``: how many lines of each file were ``loaded`` or set
    aside for which reason.  Loaded lines are counted while they are written, and
    only files with other lines are read a second time, to set those aside.
    """
    if not paths:
        raise ValueError("no file to import")
    loaded, rejected = [], []
    layouts = _layouts()
    for name, path in paths.items():
        fits, reason, columns = layouts[name]
        lines, seen, kept = scan_text_lines(spark, path), Observation(), Observation()
        n = F.count(F.lit(1)).alias("lines")
        lines.observe(seen, n).where(fits).select(*columns).observe(kept, n).write.parquet(f"{out}/{name}")
        loaded.append(F.struct(F.lit(name).alias("file"), F.lit("loaded").alias("outcome"), F.lit(kept.get["lines"]).cast("long").alias("lines")))
        others = lines.where(~fits).select(F.lit(name).alias("file"), F.lit(reason).alias("reason"), F.col("value").alias("line"))
        if kept.get["lines"] < seen.get["lines"]:
            rejected.append(others)
    # Without such lines the table is written too, as an empty one.
    reduce(DataFrame.unionByName, rejected or [others.limit(0)]).write.mode("append").parquet(f"{out}/quarantine")
    set_aside = spark.read.parquet(f"{out}/quarantine").groupBy("file", F.col("reason").alias("outcome")).agg(F.count(F.lit(1)).alias("lines"))
    return spark.range(0, 1, 1, 1).select(F.inline(F.array(*loaded))).where("lines > 0").unionByName(set_aside)
