from pyspark.sql import functions as F

from amity.functions import (array_common, array_without, concat_fields, field_count, parse_id_token,
                             parse_rating, split_field, valid_id_tokens)


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).first()["out"]


def test_id_tokens(spark):
    # Made-up tokens, deliberately malformed, covering each rule.
    cases = {
        "12": 12, "00123": 123, " 7": 7, "8 ": 8, "": None, "x": None, "null": None, "-17": None,
        "12ab": None, "7.0": None, "0x1F": None, "١٢": None, "12345678901234567890123": None,
        "9223372036854775807": 9223372036854775807, "9223372036854775808": None, "12\n": None,
    }
    for token, want in cases.items():
        assert _one(spark, parse_id_token("v"), token) == want, token


def test_valid_id_tokens_keeps_order_and_repeats(spark):
    assert _one(spark, valid_id_tokens("v"), "3,1,,x,3, 02") == [3, 1, 3, 2]
    assert _one(spark, valid_id_tokens("v"), "") == []
    assert _one(spark, valid_id_tokens("v"), None) is None


def test_parse_rating(spark):
    # Made-up rating texts, deliberately malformed, covering each rule.
    cases = {"4.0": 4.0, "5": 5.0, " 4.0": 4.0, "3.0 ": 3.0, "4.5": 4.5, "0.0": 0.0, "-1.0": -1.0,
             "x": None, "NaN": None, "inf": None, "": None, "４.０": None, "4.0::useful": 4.0,
             "+2": 2.0, "1e3": None, None: None}
    for text, want in cases.items():
        assert _one(spark, parse_rating("v"), text) == want, text


def test_split_and_concat_fields(spark):
    assert _one(spark, split_field("v", "::", 1), "a::b:c::d") == "b:c"
    assert _one(spark, split_field("v", "::", 5), "a::b") is None
    assert _one(spark, field_count("v", ","), "a,,b,") == 4
    df = spark.createDataFrame([("a", None, "c")], "x string, y string, z string")
    assert df.select(concat_fields(",", "x", "y", "z")).first()[0] == "a,,c"


def test_array_helpers(spark):
    df = spark.createDataFrame([([3, 1, 2, 2, None], [2, 3, 5, None])], "a array<bigint>, b array<bigint>")
    row = df.select(array_common("a", "b").alias("c"), array_without("a", F.lit(2)).alias("w")).first()
    assert row["c"] == [2, 3]
    assert row["w"] == [3, 1, None]
