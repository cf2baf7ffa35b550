"""Model selection: folds, scores, the saved winner and kernel features."""

import os

import numpy as np
import pytest
from pyspark.ml.classification import LinearSVC, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F
from quarry.plans import churn


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def newton_logistic(x, y, c):
    """The exact optimum of the summed log loss plus |w|^2 / (2c), intercept free."""
    x = np.c_[x, np.ones(len(x))]
    penalty = np.diag([1 / c] * (x.shape[1] - 1) + [0])
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.pinv((x * (p * (1 - p))[:, None]).T @ x + penalty) @ (x.T @ (p - y) + penalty @ w)
    return w


def test_search_scores_every_setting_on_the_same_folds(spark, folder, tmp_path):
    families = churn.model_families()
    chosen = {k: families[k] for k in ("logistic_regression", "naive_bayes_gaussian")}
    rows = churn.churn_model_search(spark, folder, chosen, target=str(tmp_path / "best")).collect()
    assert [(r.model, r.params) for r in rows] == [*(("logistic_regression", f"C={c}") for c in (1, 5, 10)), ("naive_bayes_gaussian", "")]
    assert [r.is_best for r in rows].count(True) == 1
    assert max(rows, key=lambda r: r.mean_accuracy).mean_accuracy == next(r for r in rows if r.is_best).mean_accuracy

    data = churn.churn_folds(spark, folder).orderBy("customerID").collect()
    x, y, fold = (np.array([r[c] for r in data], float) for c in ("features", "label", "fold"))
    for label in (0, 1):
        assert fold[y == label].tolist() == [k % 5 for k in range(int((y == label).sum()))]
    for row, c in zip(rows, (1, 5, 10)):
        right = [(((np.c_[x, np.ones(len(x))] @ newton_logistic(x[fold != k], y[fold != k], c)) > 0) == y)[fold == k].mean() for k in range(5)]
        assert row.mean_accuracy == pytest.approx(np.mean(right), abs=0.002)
        assert row.sd_accuracy == pytest.approx(np.std(right), abs=0.004)
    assert LogisticRegressionModel.load(str(tmp_path / "best")).numFeatures == x.shape[1]


@pytest.mark.parametrize("kernel", ["linear", "rbf"])
def test_vector_machines_reach_the_least_loss_in_few_passes(spark, kernel):
    draw = np.random.default_rng(5)
    x = draw.normal(size=(2000, 4))
    y = (x @ [1, -2, 0.5, 0] + draw.normal(size=2000) > 0.3).astype(int)
    data = spark.createDataFrame([(v.tolist(), int(c)) for v, c in zip(x, y)], "x array<double>, label int").select(
        array_to_vector("x").alias("features"), "label").coalesce(1).cache()
    data.count()
    spark.sparkContext.setJobGroup(f"machine-{kernel}", "one fit")
    model = churn.model_families()["svm"].build({"C": 1, "kernel": kernel}, 2000).fit(data)
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"machine-{kernel}"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < jobs < 100

    machine, z = model, data
    if kernel == "rbf":
        features, machine = model.stages
        z = features.transform(data).withColumn("features", F.col("kernel_features"))
    least = LinearSVC(regParam=1 / 2000, standardization=False, maxIter=60, tol=1e-6).fit(z)
    z, y = (np.array([r[c] for r in z.select(vector_to_array("features").alias("z"), "label").collect()]) for c in ("z", "label"))

    def loss(w, b):
        return np.maximum(0, 1 - (2 * y - 1) * (z @ w + b)).mean() + w @ w / 4000

    found = loss(np.array(machine.getOrDefault("coefficients")), machine.getOrDefault("intercept"))
    assert found < loss(least.coefficients.toArray(), least.intercept) + 0.005
