"""Inputs that small clean tables never show: many rows with payload columns, constant groups, odd responses, failed writes."""

import json

import pytest
from pyspark.sql import functions as F

from quarry.functions.text import tokens
from quarry.operators.hypothesis import welch_anova
from quarry.operators.matrix import bh_adjust
from quarry.operators.ordering import global_position, kfold_assign, split_test_flags
from quarry.plans.expression import two_group_tests
from quarry.sources.payloads import flatten_observations, parse_payloads
from quarry.sources.tables import replace_table

ROWS = 120_000


@pytest.fixture(scope="module")
def wide(spark):
    """Rows in no order, with a column besides the sort key."""
    return spark.range(ROWS).select("id", F.pmod(F.xxhash64("id"), F.lit(50_000)).alias("value"),
                                    (F.col("id") % 3).cast("int").alias("label"), F.sha2(F.col("id").cast("string"), 256).alias("text"))


def test_positions_of_many_rows_are_complete_and_in_order(wide, tmp_path):
    global_position(wide, ["value", "id"]).write.parquet(str(tmp_path / "ranked"))
    ranked = wide.sparkSession.read.parquet(str(tmp_path / "ranked")).select("position", "value", "id").toPandas().sort_values("position")
    assert ranked["position"].tolist() == list(range(1, ROWS + 1))
    assert ranked[["value", "id"]].apply(tuple, axis=1).is_monotonic_increasing


def test_splits_and_folds_of_many_rows_have_exact_sizes(wide):
    assert split_test_flags(wide, "id", 0.2, 1).where("is_test").count() == ROWS // 5
    folds = kfold_assign(wide, "label", "id", 5).groupBy("label", "fold").count().collect()
    assert {r["count"] for r in folds} == {ROWS // 15}


def test_adjusted_p_values_of_many_rows(spark):
    rows = spark.range(20_000).select("id", F.sha2(F.col("id").cast("string"), 256).alias("text"),
                                      (F.pmod(F.xxhash64("id"), F.lit(10**6)) / 10**6).alias("p")).cache()
    got = bh_adjust(rows.union(spark.createDataFrame([(-1, "", None)], rows.schema)), "p", "id").toPandas().set_index("id")
    assert got.loc[-1, "adj_p"] != got.loc[-1, "adj_p"]
    own = got.drop(-1).sort_values(["p"])
    expected = (own["p"] * len(own) / range(1, len(own) + 1))[::-1].cummin()[::-1].clip(upper=1)
    assert (own["adj_p"] - expected).abs().max() < 1e-12


def test_constant_probe_and_constant_level_give_null_statistics(spark):
    values = [("flat", "a", 1.0), ("flat", "a", 1.0), ("flat", "b", 1.0), ("flat", "b", 1.0),
              ("live", "a", 1.0), ("live", "a", 2.0), ("live", "b", 4.0), ("live", "b", 6.0)]
    long = spark.createDataFrame([(p, "g", g, y) for p, g, y in values], "probe_id string, gene_symbol string, tissue string, y double")
    t = {r["probe_id"]: r["t"] for r in two_group_tests(long, "tissue", "b", "a").collect()}
    assert t["flat"] is None and t["live"] == pytest.approx(3.5 / (1.25**0.5))
    pairs = spark.createDataFrame(
        [("one", "a", 1.0), ("one", "a", 1.0), ("one", "b", 2.0), ("one", "b", 3.0),
         ("two", "a", 1.0), ("two", "a", 2.0), ("two", "b", 2.0), ("two", "b", 4.0)], "factor string, level string, value double")
    found = {r["factor"]: r["statistic"] for r in welch_anova(pairs).collect()}
    assert found["one"] is None and found["two"] == pytest.approx(1.8)


def test_responses_with_odd_fields_and_trailing_text(spark):
    # Made-up responses: only required fields decide whether a body is an observation.
    def body(**changes):
        main = {"temp": 277.46, "pressure": 1013, "humidity": 80} | changes
        return json.dumps({"name": "Bonn", "cod": 200, "dt": 1709498365, "timezone": -28800, "weather": [], "main": main})

    bodies = [body(), body(humidity="n/a"), body(pressure=1013.5), body() + " and more", body() + "," + body(), body(temp="cold"), "{", None]
    rows = spark.createDataFrame(list(enumerate(bodies)), "payload_id long, body string")
    parsed = parse_payloads(rows)
    assert {r["payload_id"]: r["reason"] for r in parsed.collect()} == {
        0: None, 1: None, 2: None, 3: "invalid_json", 4: "invalid_json", 5: "missing_temperature", 6: "invalid_json", 7: "invalid_json"}
    flat = {r["payload_id"]: r for r in flatten_observations(parsed, ["payload_id"]).collect()}
    assert flat[1]["humidity"] is None and flat[1]["temperature_farenheit"] == 39.758 and flat[2]["pressure"] == 1013


def test_capital_letters_that_lower_case_to_other_lengths(spark):
    found = spark.createDataFrame([("DİL ΟΣ",)], "t string").select(tokens("t")).first()[0]
    assert found == ["dil", "οσ"]


def test_a_failed_write_leaves_the_old_table(spark, tmp_path):
    path = str(tmp_path / "table")
    replace_table(spark.range(3), path)
    with pytest.raises(Exception):
        replace_table(spark.range(5).select(F.raise_error(F.lit("stopped midway")).alias("id")), path)
    assert spark.read.parquet(path).count() == 3
    replace_table(spark.range(5), path)
    assert spark.read.parquet(path).count() == 5
