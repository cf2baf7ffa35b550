"""Customer segments, days without data, merged authors, imported forms and bagged models on small tables made up here."""

import datetime as dt

import numpy as np
import pytest
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import VectorAssembler

from quarry.operators.bagging import bagged_predictions, sample_size
from quarry.plans.expression import quantile_normalized
from quarry.plans.weather import missing_days


def measures(rows):
    x = np.array([[r.days_since_order, r.n_order_days, float(r.revenue_inr)] for r in rows])
    spread = np.ptp(x, axis=0)
    return (x - x.min(0)) / np.where(spread > 0, spread, 1)


def test_missing_days_at_the_edges_and_between(spark):
    day = [dt.date(2024, 2, d) for d in range(1, 30)]
    seen = spark.createDataFrame([("A", day[0]), ("A", day[9]), ("B", day[4]), ("B", day[4]), ("B", day[5]), ("a", None)], "city string, day date")
    got = sorted(missing_days(seen).collect())
    assert [tuple(r) for r in got] == [("A", day[1], day[8], 8), ("B", day[0], day[3], 4), ("B", day[6], day[9], 4)]
    assert missing_days(seen.limit(0)).count() == 0


def test_quantile_normalization(spark):
    # c has one value only, b lacks one, d repeats a value
    values = {"a": [5.0, 2.0, 3.0], "b": [4.0, None, 1.0], "c": [None, 9.0, None], "d": [7.0, 7.0, 1.0]}
    long = spark.createDataFrame([(f"p{i}", s, v) for s, x in values.items() for i, v in enumerate(x)], "probe_id string, sample_id string, log2_value double")
    got = {(r.sample_id, r.probe_id): r.normalized for r in quantile_normalized(long).collect()}
    target = np.mean([[2, 3, 5], [1, 2.5, 4], [1, 7, 7]], axis=0)
    want = {"a": target[[2, 0, 1]], "b": [target[2], None, target[0]], "c": [None] * 3, "d": [target[1:].mean()] * 2 + [target[0]]}
    assert len(got) == 12
    for (sample, probe), value in got.items():
        expected = want[sample][int(probe[1])]
        assert value is None if expected is None else value == pytest.approx(expected)


def test_bagging_takes_models_that_know_no_weights(spark):
    rows = spark.range(300).selectExpr("id", "id % 20 / 20D as x", "cast(id % 20 >= 10 as int) as label")
    rows = VectorAssembler(inputCols=["x"], outputCol="features").transform(rows)
    sizes = []

    def network(n):
        sizes.append(n)
        return MultilayerPerceptronClassifier(layers=[1, 2], maxIter=30, seed=1)

    voted = bagged_predictions(rows.where("id < 200"), rows.where("id >= 200"), network, "id", members=3, share=0.7, parallelism=3)
    assert voted.count() == 100 and voted.where("prediction = label").count() >= 90
    assert sizes == [140] * 3 and sample_size(10, 0.7) == 7
