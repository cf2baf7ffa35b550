"""Cleaning, encoding and document helpers on small made-up rows."""

import pytest
from pyspark.sql import functions as F
from quarry.operators import features as Fe
from quarry.operators.profile import describe_categorical, null_counts
from quarry.operators.relational import find_one, stack_labelled


def test_number_words(spark):
    df = spark.createDataFrame([("Five",), (" twenty-one ",), ("one hundred seven",), ("eleven",), ("lots",), (None,)],
                               "w string")
    got = [r["w_number"] for r in Fe.words_to_int(df, "w").orderBy(F.col("w").asc_nulls_last()).collect()]
    assert sorted(x for x in got if x is not None) == [5, 11, 21, 107]
    assert Fe.number_word_table(spark).count() == 1000


def test_minmax_round_trip_and_constant_column(spark):
    df = spark.createDataFrame([(1.0, 3.0), (3.0, 3.0), (2.0, 3.0)], "a double, c double")
    mm = Fe.fit_minmax(df, ["a", "c"])
    scaled = mm.transform(df)
    assert sorted(r["a"] for r in scaled.collect()) == [0.0, 0.5, 1.0]
    assert {r["c"] for r in scaled.collect()} == {0.0}
    back = Fe.MinMax({"a": mm.lo["a"]}, {"a": mm.hi["a"]}).inverse(scaled.select("a"))
    assert sorted(r["a"] for r in back.collect()) == [1.0, 2.0, 3.0]


def test_encoders(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("a",)], "x string")
    assert sorted(r["x"] for r in Fe.label_encode(df, ["x"]).collect()) == [0, 0, 1, 2]
    hot = Fe.one_hot(df, ["x"], drop="first")
    assert hot.columns == ["x_b", "x_c"]


def test_impute_median_and_floor(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "v double")
    assert Fe.impute(df, ["v"], "median").filter(F.col("v") == 2.5).count() == 1
    assert Fe.impute(df, ["v"], "mean", floor=True).filter(F.col("v") == 2.0).count() == 2


def test_profiles(spark):
    df = spark.createDataFrame([("y", "a"), ("y", "a"), ("y", "b"), ("n", None)], "g string, v string")
    nulls = {r["column_name"]: r["n_missing"] for r in null_counts(df).collect()}
    assert nulls == {"g": 0, "v": 1}
    d = {r["g"]: r for r in describe_categorical(df, ["v"], ["g"]).collect()}
    assert d["y"]["top"] == "a" and d["y"]["freq"] == 2 and d["y"]["unique"] == 2
    first = find_one(df, F.col("g") == "y", [F.col("v").desc()]).first()
    assert first["v"] == "b"
    stacked = stack_labelled({"one": df.limit(1), "two": df.limit(2)})
    assert stacked.groupBy("source").count().orderBy("source").collect()[1]["count"] == 2


@pytest.mark.parametrize("scores,label", [([0.1, 0.7, 0.7], 1), ([0.9, 0.1], 0)])
def test_argmax_ties_first(spark, scores, label):
    df = spark.createDataFrame([(scores,)], "s array<double>")
    assert df.select(Fe.argmax_label(F.col("s"))).first()[0] == label
