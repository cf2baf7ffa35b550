"""Contiguous validation, stepwise search and wildcard matching against plain computations."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.functions.text import matches_wildcards
from quarry.operators.ordering import contiguous_fold
from quarry.plans import insurance

LEVELS = {"sex": ["male"], "smoker": ["yes"], "region": ["northwest", "southeast", "southwest"]}


@pytest.fixture(scope="module")
def people(spark, data_dir):
    rows = insurance.model_rows(spark, f"{data_dir}/sf0.01").toPandas().sort_values("policy_id")
    return rows.astype({"bmi": float, "charges": float, "age": float, "children": float})


def design(rows, terms):
    columns = [np.ones(len(rows))]
    for term in terms:
        columns += [(rows[term] == level).astype(float) for level in LEVELS[term]] if term in LEVELS else [rows[term]]
    return np.column_stack(columns)


def aic(rows, terms):
    x, y = design(rows, terms), rows["charges"].to_numpy()
    rest = y - x @ np.linalg.lstsq(x, y, rcond=None)[0]
    return len(y) * math.log(rest @ rest / len(y)) + 2 * x.shape[1]


def test_each_step_makes_the_best_single_change(spark, data_dir, people):
    steps = insurance.insurance_stepwise_directions(spark, f"{data_dir}/sf0.01").collect()
    for direction, group in itertools.groupby(steps, key=lambda r: r["direction"]):
        group = list(group)
        for step, after in itertools.zip_longest(group, group[1:]):
            assert step["aic"] == pytest.approx(aic(people, step["terms"]), abs=1e-6)
            changes = [set(step["terms"]) ^ {t} for t in insurance.TERMS if direction == "both" or t not in step["terms"]]
            best = min((aic(people, [t for t in insurance.TERMS if t in c]) for c in changes), default=math.inf)
            if after is None:
                assert best >= step["aic"] - 1e-6
            else:
                assert after["aic"] == pytest.approx(best, abs=1e-6) and best < step["aic"]


def test_contiguous_blocks_are_predicted_from_the_others(spark, data_dir, people):
    got = {r["fold"]: r for r in insurance.charges_contiguous_cv(spark, f"{data_dir}/sf0.01", k=4).collect()}
    x, y = design(people, insurance.TERMS), people["charges"].to_numpy()
    for fold, places in enumerate(np.array_split(np.arange(len(y)), 4)):
        others = np.setdiff1d(np.arange(len(y)), places)
        error = y[places] - x[places] @ np.linalg.lstsq(x[others], y[others], rcond=None)[0]
        row = got[fold]
        assert (row["first_position"], row["last_position"], row["n_test"]) == (places[0], places[-1], len(places))
        assert row["mae"] == pytest.approx(np.abs(error).mean())
        assert row["r2"] == pytest.approx(1 - error @ error / ((y[places] - y[places].mean()) ** 2).sum())


@pytest.mark.parametrize("n,k", [(10, 3), (9, 3), (2, 5), (1, 1)])
def test_contiguous_folds_differ_by_one_row_at_most(spark, n, k):
    folds = [r[0] for r in spark.range(n).orderBy("id").select(contiguous_fold("id", n, k)).collect()]
    assert folds == [fold for fold, places in enumerate(np.array_split(np.arange(n), k)) for _ in places]


@pytest.mark.parametrize("pattern,fitting", [
    ("%t_r%", {"T\u00d3R", "ste\u0301r", "a t r "}),
    ("t%r", {"T\u00d3R"}),
    ("100\\%", {"100%"}),
    ("100%", {"100%", "1000"}),
    ("a\\b", {"A\\b"}),
    ("_", {"\u00f8", "e\u0301"}),
    ("O", {"\u00f8"}),
    ("", {""}),
])
def test_wildcards_ignore_case_accents_and_strokes(spark, pattern, fitting):
    titles = ["T\u00d3R", "ste\u0301r", "a t r ", "100%", "1000", "A\\b", "\u00f8", "e\u0301", "", None]
    found = spark.createDataFrame([(t,) for t in titles], "title string").where(matches_wildcards(F.col("title"), pattern))
    assert {r["title"] for r in found.collect()} == fitting
