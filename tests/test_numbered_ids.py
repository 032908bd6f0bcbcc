"""Text ids give way to numbers where they would be shuffled many times."""

from amity.operators.ranking import numbered


def test_numbers_fall_as_ids_rise(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("a",), (None,)], "id string")
    assert sorted(tuple(r) for r in numbered(df, "id", "n").collect()) == [("a", 3), ("b", 2), ("c", 1)]
