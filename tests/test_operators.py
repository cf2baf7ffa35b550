"""Operators on small made-up rows, checked against NumPy or direct reasoning."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.functions.text import equals_ci_ai, rounded_mean
from quarry.operators import linear as L
from quarry.operators.matrix import bh_adjust
from quarry.operators.ordering import global_position, kfold_assign, sample_rows, stratified_test_flags
from quarry.operators.profile import exact_quantiles, fivenum
from quarry.operators.relational import histogram


def test_global_position_matches_sort(spark):
    rng = np.random.default_rng(1)
    vals = rng.integers(0, 5, 500)  # many ties in the leading key
    df = spark.createDataFrame([(int(i), int(v)) for i, v in enumerate(vals)], "id long, v long")
    got = {r["id"]: r["position"] for r in global_position(df, ["v", "id"]).collect()}
    order = sorted(range(500), key=lambda i: (vals[i], i))
    assert all(got[i] == pos + 1 for pos, i in enumerate(order))


def test_sample_is_fixed_by_seed(spark):
    df = spark.range(1000).withColumn("g", F.col("id") % 7)
    a = sorted(tuple(r) for r in sample_rows(df, 50, 3).collect())
    b = sorted(tuple(r) for r in sample_rows(df.repartition(5), 50, 3).collect())
    assert a == b and len(a) == 50


def test_stratified_split_and_folds(spark):
    df = spark.createDataFrame([(i, "y" if i % 4 == 0 else "n") for i in range(103)], "k long, c string")
    flags = stratified_test_flags(df, "k", "c", 0.2, 9).collect()
    assert sum(r["is_test"] for r in flags) == 21
    for c, n in (("y", 26), ("n", 77)):
        t = sum(1 for r in flags if r["c"] == c and r["is_test"])
        assert abs(t - 0.2 * n) <= 1
    folds = kfold_assign(df, "c", "k", 5).groupBy("c", "fold").count().collect()
    for c in ("y", "n"):
        sizes = [r["count"] for r in folds if r["c"] == c]
        assert max(sizes) - min(sizes) <= 1


def test_quantiles_and_hinges(spark):
    vals = [1.0, 2.0, 3.0, 4.0, 10.0, 11.0, 12.5]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    q = {r["stat"]: r["q"] for r in exact_quantiles(df, "v", {"a": 0.25, "b": 0.5, "c": 0.9}).collect()}
    assert q == pytest.approx({"a": float(np.quantile(vals, 0.25)), "b": 4.0, "c": float(np.quantile(vals, 0.9))})
    h = {r["stat"]: r["q"] for r in fivenum(df, "v").collect()}
    assert h == pytest.approx({"min": 1.0, "lower_hinge": 2.5, "median": 4.0, "upper_hinge": 10.5, "max": 12.5})


def test_histogram_keeps_maximum(spark):
    df = spark.createDataFrame([("a", 0.0), ("a", 10.0), ("b", 5.0)], "g string, v double")
    rows = {(r["g"], r["bin"]): r["n"] for r in histogram(df, "v", 2, ["g"]).collect()}
    assert rows == {("a", 1): 1, ("a", 2): 1, ("b", 1): 0, ("b", 2): 1}


def test_collation_and_rounding(spark):
    df = spark.createDataFrame([("Bollywood", 7.0), ("bollywood", 7.1), ("Bollywood ", 8.0), ("Bóllywood", 1.0)],
                               "industry string, r double").withColumn("r", F.col("r").cast("decimal(3,1)"))
    assert df.filter(equals_ci_ai("industry", "bollywood")).count() == 3
    tie = spark.createDataFrame([(7.1,), (7.2,)], "r double").withColumn("r", F.col("r").cast("decimal(3,1)"))
    assert str(tie.agg(rounded_mean(F.col("r"), 1, 1)).first()[0]) == "7.2"


def test_ols_matches_numpy(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(200, 2))
    y = 1.5 + x @ np.array([2.0, -1.0]) + rng.normal(size=200)
    df = spark.createDataFrame([(float(a), float(b), float(c)) for (a, b), c in zip(x, y)], "a double, b double, y double")
    m = L.moments(df, F.col("y"), {"a": F.col("a"), "b": F.col("b")})
    fit = L.ols(m)
    design = np.column_stack([np.ones(200), x])
    beta, *_ = np.linalg.lstsq(design, y, rcond=None)
    assert np.allclose(fit.beta, beta)
    h = np.array([r[0] for r in df.select(fit.leverage({"a": F.col("a"), "b": F.col("b")})).collect()])
    assert h.sum() == pytest.approx(3.0)
    w = L.lasso(m, 100.0)
    assert abs(w[1]) < 1e-6 and abs(w[2]) < 1e-6


def test_bh_matches_numpy(spark):
    p = [0.01, 0.04, 0.03, 0.2, 0.5, 0.001]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(p)], "k long, p double")
    got = {r["k"]: r["adj_p"] for r in bh_adjust(df, "p", "k", partitions=3).collect()}
    order = np.argsort(p)
    ranked = np.array(p)[order] * len(p) / np.arange(1, len(p) + 1)
    adj = np.minimum.accumulate(ranked[::-1])[::-1].clip(max=1)
    exp = {int(order[i]): adj[i] for i in range(len(p))}
    assert got == pytest.approx(exp)


def test_set_enrichment_matches_direct_sum(spark):
    from math import comb

    from quarry.operators.matrix import set_enrichment
    # made-up annotation: term T1 is carried by genes g0..g9, T2 by g5..g29
    terms = [(f"g{i}", "T1") for i in range(10)] + [(f"g{i}", "T2") for i in range(5, 30)]
    universe = spark.createDataFrame([(f"g{i}",) for i in range(40)], "gene string")
    selected = spark.createDataFrame([(f"g{i}",) for i in range(8)], "gene string")
    t = spark.createDataFrame(terms, "gene string, term string")
    got = {r["term"]: r for r in set_enrichment(selected, universe, t, alpha=1.01).collect()}
    big_n, n = 30, 8
    exp = sum(comb(10, i) * comb(20, n - i) for i in range(8, 9)) / comb(big_n, n)
    assert got["T1"]["hits"] == 8 and got["T1"]["n_universe"] == 30
    assert abs(got["T1"]["p_value"] - exp) < 1e-12
    none = spark.createDataFrame([("x",)], "gene string")
    assert set_enrichment(none, universe, t).count() == 0
