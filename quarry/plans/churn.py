"""Telecom churn: data checks, feature preparation, splits and classifiers.

Features follow the subscriber table's cleaning rules: total charges read as a
number (rows that fail are dropped), "No phone service" and "No internet
service" mean No, yes/no columns become 0/1, gender becomes 1 for Female, the
three multi-level columns are one-hot encoded, and tenure and the two charge
columns are min-max scaled.  That gives 26 numeric features.
"""

from __future__ import annotations

import concurrent.futures as cf
import statistics

from pyspark.ml.classification import DecisionTreeClassifier, LinearSVC, LogisticRegression, NaiveBayes, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import neural
from quarry.operators.margin import MarginMachine
from quarry.operators.ordering import bootstrap_counts, kfold_assign, stratified_test_flags
from quarry.operators.relational import histogram
from quarry.operators.selection import Family, best_setting, described, fold_accuracies, mean, refit
from quarry.session import checkpoint_dir, materialize, scratch_path
from quarry.sources.tables import read_table

YES_NO = ["Partner", "Dependents", "PhoneService", "MultipleLines", "OnlineSecurity", "OnlineBackup",
          "DeviceProtection", "TechSupport", "StreamingTV", "StreamingMovies", "PaperlessBilling"]
ONE_HOT = ["InternetService", "Contract", "PaymentMethod"]
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def total_charges() -> Column:
    """TotalCharges as a number after trimming spaces; NULL when it is not a decimal number."""
    t = F.trim(F.col("TotalCharges"))
    return F.when(t.rlike(DECIMAL_TEXT), t.cast("double"))


def churn_total_charges_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Subscribers whose total charges text is not a number."""
    s = read_table(spark, folder, "subscribers")
    return s.filter(total_charges().isNull()).select("customerID", F.col("TotalCharges").alias("raw"), "tenure")


CHURN_TOTAL_CHARGES_FAILURES_SQL = r"""
SELECT customerID, TotalCharges AS raw, tenure FROM subscribers
WHERE NOT regexp_full_match(trim(TotalCharges), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
"""


def churn_tenure_histogram(spark: SparkSession, folder: str, bins: int = 10) -> DataFrame:
    """Equal-width histograms of tenure and monthly charges by churn, bins shared across classes."""
    s = read_table(spark, folder, "subscribers")
    parts = [histogram(s, m, bins, ["Churn"]).select(F.lit(m).alias("measure"), "*") for m in ("tenure", "MonthlyCharges")]
    return parts[0].unionByName(parts[1]).select("measure", "Churn", "bin", "lo", "hi", "n")


def _hist_sql(col: str, bins: int = 10) -> str:
    return f"""SELECT '{col}' AS measure, g.Churn, CAST(b.bin AS INTEGER) AS bin, e.lo + (b.bin - 1) * e.w AS lo,
       CASE WHEN b.bin < {bins} THEN e.lo + b.bin * e.w ELSE e.hi END AS hi, coalesce(c.n, 0) AS n
FROM (SELECT DISTINCT Churn FROM subscribers) g, (SELECT unnest(range(1, {bins + 1})) AS bin) b,
     (SELECT min({col})::DOUBLE AS lo, max({col})::DOUBLE AS hi, (max({col}) - min({col}))::DOUBLE / {bins} AS w
      FROM subscribers) e
LEFT JOIN (SELECT Churn, least(CAST(floor(({col} - lo) / w) AS INTEGER) + 1, {bins}) AS bin, count(*) AS n
           FROM subscribers, (SELECT min({col})::DOUBLE AS lo, (max({col}) - min({col}))::DOUBLE / {bins} AS w
                              FROM subscribers) GROUP BY ALL) c ON c.Churn = g.Churn AND c.bin = b.bin"""


CHURN_TENURE_HISTOGRAM_SQL = _hist_sql("tenure") + "\nUNION ALL\n" + _hist_sql("MonthlyCharges")


def churn_class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Class counts of the churn label and the minority-to-majority ratio."""
    s = read_table(spark, folder, "subscribers")
    counts = s.groupBy("Churn").agg(F.count(F.lit(1)).alias("n"))
    every_class = Window.partitionBy()  # the aggregate has one row per class
    return counts.withColumn("ratio", F.min("n").over(every_class) / F.max("n").over(every_class))


CHURN_CLASS_BALANCE_SQL = """
WITH c AS (SELECT Churn, count(*) AS n FROM subscribers GROUP BY Churn)
SELECT Churn, n, (SELECT min(n) FROM c)::DOUBLE / (SELECT max(n) FROM c) AS ratio FROM c
"""


def churn_stratified_split(spark: SparkSession, folder: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Test flag per subscriber; test rows drawn per churn class, fixed by the seed."""
    s = read_table(spark, folder, "subscribers")
    flags = stratified_test_flags(s.select("customerID", "Churn"), "customerID", "Churn", test_size, seed)
    return flags.select("customerID", "Churn", "is_test")


def churn_features(subscribers: DataFrame) -> DataFrame:
    """(customerID, features vector, label) for subscribers whose total charges parse."""
    s = subscribers.withColumn("_tc", total_charges()).filter(F.col("_tc").isNotNull())
    s = s.replace(["No internet service", "No phone service"], "No")
    cols: dict[str, Column] = {"gender": (F.col("gender") == "Female").cast("double"),
                               "SeniorCitizen": F.col("SeniorCitizen").cast("double")}
    for c in YES_NO:
        cols[c] = (F.col(c) == "Yes").cast("double")
    levels = s.agg(*[F.array_sort(F.collect_set(c)).alias(c) for c in ONE_HOT]).first()
    for c in ONE_HOT:
        for lv in levels[c]:
            cols[f"{c}_{lv}"] = (F.col(c) == F.lit(lv)).cast("double")
    raw = {"tenure": F.col("tenure").cast("double"), "MonthlyCharges": F.col("MonthlyCharges"),
           "TotalCharges": F.col("_tc")}
    bounds = s.agg(*[F.min(v).alias(f"lo_{k}") for k, v in raw.items()],
                   *[F.max(v).alias(f"hi_{k}") for k, v in raw.items()]).first()
    for k, v in raw.items():
        lo, hi = bounds[f"lo_{k}"], bounds[f"hi_{k}"]
        cols[k] = (v - F.lit(lo)) / F.lit(hi - lo) if hi > lo else F.lit(0.0)
    wide = s.select("customerID", (F.col("Churn") == "Yes").cast("int").alias("label"),
                    *[e.alias(k) for k, e in cols.items()])
    names = list(cols)
    return VectorAssembler(inputCols=names, outputCol="features").transform(wide).select(
        "customerID", "features", "label", *names)


def prepared(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Features with the stratified test flag."""
    s = read_table(spark, folder, "subscribers")
    feats = churn_features(s)
    flags = stratified_test_flags(s.select("customerID", "Churn"), "customerID", "Churn", 0.2, seed)
    checkpoint_dir(spark)
    # iterative fitters re-read this table many times: write it once and cut the lineage
    return feats.join(flags.select("customerID", "is_test"), "customerID").checkpoint()


def _test_output(pred: DataFrame, prob: Column, prediction: Column) -> DataFrame:
    return pred.filter("is_test").select("customerID", prob.alias("probability"),
                                         prediction.cast("int").alias("prediction"), F.col("label").alias("Churn"))


def churn_logistic(spark: SparkSession, folder: str, C: float = 1.0, seed: int = 42) -> DataFrame:
    """L2 logistic regression (penalty 1/(2C) |w|^2 on the summed log loss), scored on test rows."""
    data = prepared(spark, folder, seed)
    train = data.filter(~F.col("is_test"))
    n = train.count()
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=1.0 / (C * n),
                               elasticNetParam=0.0, standardization=False, maxIter=500, tol=1e-10).fit(train)
    pred = model.transform(data)
    p = vector_to_array("probability")[1]
    return _test_output(pred, p, p > 0.5)


def churn_decision_tree(spark: SparkSession, folder: str, impurity: str = "gini", seed: int = 42) -> DataFrame:
    """One classification tree; each leaf predicts its majority class."""
    data = prepared(spark, folder, seed)
    model = DecisionTreeClassifier(featuresCol="features", labelCol="label", impurity=impurity, maxDepth=4,
                                   minInstancesPerNode=20, maxBins=32, seed=seed).fit(data.filter(~F.col("is_test")))
    pred = model.transform(data)
    return _test_output(pred, vector_to_array("probability")[1], F.col("prediction"))


def churn_random_forest(spark: SparkSession, folder: str, trees: int = 100, seed: int = 42) -> DataFrame:
    """Random forest with sqrt feature subsets; probability is the trees' mean."""
    data = prepared(spark, folder, seed)
    model = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=trees,
                                   featureSubsetStrategy="sqrt", maxDepth=8, seed=seed).fit(
        data.filter(~F.col("is_test")))
    pred = model.transform(data)
    p = vector_to_array("probability")[1]
    return _test_output(pred, p, p > 0.5)


def churn_svm_linear(spark: SparkSession, folder: str, C: float = 1.0, seed: int = 42) -> DataFrame:
    """Linear SVM minimizing C * hinge + |w|^2 / 2, scored on test rows."""
    data = prepared(spark, folder, seed)
    train = data.filter(~F.col("is_test"))
    n = train.count()
    model = LinearSVC(featuresCol="features", labelCol="label", regParam=1.0 / (C * n), standardization=False,
                      maxIter=100, tol=1e-6).fit(train)
    pred = model.transform(data)
    score = vector_to_array("rawPrediction")[1]
    return pred.filter("is_test").select("customerID", score.alias("score"), (score > 0).cast("int").alias("prediction"),
                                         F.col("label").alias("Churn"))


def churn_mlp_classifier(spark: SparkSession, folder: str, epochs: int = 100, seed: int = 42) -> DataFrame:
    """26-26-1 network, rectified hidden units, sigmoid output, Adam on binary cross-entropy."""
    data = prepared(spark, folder, seed).withColumn("x", vector_to_array("features"))
    layers = neural.train(data.filter(~F.col("is_test")), "x", "label", [26, 26, 1], "sigmoid", epochs,
                          lr=0.02, seed=seed)
    test = data.filter("is_test")
    scored = neural.predict(test, "x", layers, "sigmoid", ["customerID", "label"])
    p = F.col("probs")[0]
    return scored.select("customerID", p.alias("probability"), (p > 0.5).cast("int").alias("prediction"),
                         F.col("label").alias("Churn"))


def model_families(trees_depth: int = 8, seed: int = 42) -> dict[str, Family]:
    """The classifiers that the churn search compares, with their grids."""
    def svm(p, n):
        return MarginMachine(regParam=1.0 / (p["C"] * n), gamma=1.0 / 26 if p["kernel"] == "rbf" else 0.0, landmarks=200, seed=seed)

    return {
        "svm": Family(svm, {"C": [1, 10, 20], "kernel": ["linear", "rbf"]}),
        "random_forest": Family(lambda p, n: RandomForestClassifier(numTrees=p["trees"], maxDepth=trees_depth, seed=seed), {"trees": [1, 5, 10]}),
        "logistic_regression": Family(lambda p, n: LogisticRegression(
            regParam=1.0 / (p["C"] * n), standardization=False, maxIter=200, tol=1e-7), {"C": [1, 5, 10]}),
        "naive_bayes_gaussian": Family(lambda p, n: NaiveBayes(modelType="gaussian"), {}),
        "naive_bayes_multinomial": Family(lambda p, n: NaiveBayes(modelType="multinomial"), {}),
        "tree": Family(lambda p, n: DecisionTreeClassifier(impurity=p["impurity"], maxDepth=trees_depth, seed=seed), {"impurity": ["entropy", "gini"]}),
    }


def churn_folds(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Features, label and class-balanced fold of every subscriber whose total charges parse, as a stored table."""
    features = churn_features(read_table(spark, folder, "subscribers")).select("customerID", "features", "label")
    folds = kfold_assign(features, "label", "customerID", k)
    # forests draw rows by their place, so every run stores them in the same places
    return materialize(folds.repartition(8, "customerID").sortWithinPartitions("customerID"), "churn-folds")


def churn_model_search(spark: SparkSession, folder: str, families: dict[str, Family] | None = None,
                       target: str | None = None, parallelism: int = 8) -> DataFrame:
    """Cross-validated accuracy of every model family and setting on shared folds, to choose a churn model.

    The best setting is fitted again on all rows and saved under ``target``, by default a new folder beside the
    session's checkpoints; load it with ``PipelineModel`` or the model's own class.  Ties go to the
    first model name, then to the first setting as text.
    """
    families = families or model_families()
    data = churn_folds(spark, folder)
    scored = fold_accuracies(data, families, parallelism=parallelism)
    best = best_setting(scored)
    refit(data, families, best, target or scratch_path(spark, "churn-model"))
    rows = [(s["model"], described(s["setting"]), mean(s["accuracies"]), statistics.pstdev(s["accuracies"]), s is best) for s in scored]
    return spark.createDataFrame(rows, "model string, params string, mean_accuracy double, sd_accuracy double, is_best boolean")


def _two_classes(label: str) -> Column:
    """The label, marked as 0 or 1, so that a classifier need not read the table to count its classes."""
    return F.col(label).cast("double").alias(label, metadata={"ml_attr": {"type": "nominal", "vals": ["0", "1"]}})


def churn_bagging_oob(spark: SparkSession, folder: str, members: int = 100, fraction: float = 0.8,
                      seed: int = 42, parallelism: int = 8) -> DataFrame:
    """Bagged trees, each on a bootstrap sample of ``fraction`` of the training row count; out-of-bag and test accuracy of the vote."""
    data = prepared(spark, folder, seed)
    train = data.filter(~F.col("is_test"))
    # a row's weight in a fit is the number of times that the member drew it; each fit reads its own column only
    drawn = bootstrap_counts(train, "customerID", members, int(fraction * train.count()), seed)
    weights = [f"_w{m}" for m in range(members)]
    train = materialize(drawn.select("customerID", "features", "label", "is_test",
                                     *[F.col("draws")[m].alias(w) for m, w in enumerate(weights)]), "bootstrap")
    data = train.unionByName(data.filter("is_test"), allowMissingColumns=True)

    def fit(m):
        weighted = train.select("features", _two_classes("label"), weights[m]).filter(F.col(weights[m]) > 0)
        model = DecisionTreeClassifier(featuresCol="features", labelCol="label", weightCol=weights[m], maxDepth=4,
                                       maxBins=16, seed=seed + m).fit(weighted)
        return m, model

    with cf.ThreadPoolExecutor(max_workers=parallelism) as pool:
        models = list(pool.map(fit, range(members)))
    # every member scores every row in one pass: one prediction column per member
    scored = data.select("customerID", "features", "label", "is_test", F.array(*weights).alias("draws"))
    for m, model in models:
        scored = model.copy().setPredictionCol(f"_p{m}").setRawPredictionCol("").setProbabilityCol("").transform(scored)
    votes = F.array(*[F.col(f"_p{m}") for m in range(members)])

    def total(column: str | Column) -> Column:
        return F.aggregate(column, F.lit(0.0), lambda a, b: a + b)

    unseen = F.transform("draws", lambda n: (n == 0).cast("double"))
    per_row = scored.select("label", "is_test", unseen.alias("unseen"), votes.alias("votes")).select(
        "label", "is_test", total(F.zip_with("unseen", "votes", lambda u, v: u * v)).alias("oob_yes"),
        total("unseen").alias("oob_n"), (total("votes") / F.lit(float(members))).alias("share_yes"))
    oob = per_row.filter(~F.col("is_test") & (F.col("oob_n") > 0)).agg(
        F.count(F.lit(1)).alias("oob_rows"),
        F.avg(((F.col("oob_yes") / F.col("oob_n") > 0.5).cast("int") == F.col("label")).cast("double"))
        .alias("oob_accuracy"))
    test = per_row.filter("is_test").agg(
        F.avg(((F.col("share_yes") > 0.5).cast("int") == F.col("label")).cast("double")).alias("test_accuracy"))
    summary = oob.withColumn("_one", F.lit(1)).join(test.withColumn("_one", F.lit(1)), "_one")
    return summary.select(F.lit(members).alias("members"), "oob_rows", "oob_accuracy", "test_accuracy")


def _logistic_step(feats: DataFrame, weights: tuple) -> tuple:
    """Mean log loss and mean gradient at ``weights``, one partial sum per partition.

    The weights travel in the task closure, so the query plan is the same every
    epoch and nothing is re-planned or re-compiled between steps.
    """
    import numpy as np
    import pandas as pd
    w1, w2, b = weights

    def partial(it):
        acc = np.zeros(5)
        for pdf in it:
            x1, x2, y = pdf["x1"].to_numpy(), pdf["x2"].to_numpy(), pdf["y"].to_numpy()
            p = 1.0 / (1.0 + np.exp(-(w1 * x1 + w2 * x2 + b)))
            q = np.clip(p, 1e-15, 1 - 1e-15)
            acc += [-(y * np.log(q) + (1 - y) * np.log(1 - q)).sum(), (x1 * (p - y)).sum(),
                    (x2 * (p - y)).sum(), (p - y).sum(), len(pdf)]
        yield pd.DataFrame([acc], columns=["loss", "g1", "g2", "gb", "n"])

    parts = feats.mapInPandas(partial, "loss double, g1 double, g2 double, gb double, n double").collect()
    tot = np.sum([[r["loss"], r["g1"], r["g2"], r["gb"], r["n"]] for r in parts], axis=0)
    return tuple(tot[:4] / tot[4])


def churn_gd_logistic(spark: SparkSession, folder: str, rate: float = 0.5, epochs: int = 1000,
                      threshold: float = 0.45) -> DataFrame:
    """One sigmoid neuron on scaled tenure and monthly charges, full-batch descent to a loss threshold."""
    feats = churn_features(read_table(spark, folder, "subscribers")).select(
        F.col("tenure").alias("x1"), F.col("MonthlyCharges").alias("x2"), F.col("label").cast("double").alias("y"))
    feats = feats.cache()
    w1, w2, b = 1.0, 1.0, 0.0
    out = []
    for epoch in range(1, epochs + 1):
        r = _logistic_step(feats, (w1, w2, b))
        w1, w2, b = w1 - rate * r[1], w2 - rate * r[2], b - rate * r[3]
        out.append((epoch, float(r[0]), float(w1), float(w2), float(b)))
        if r[0] <= threshold:
            break
    feats.unpersist()
    return spark.createDataFrame(out, "epoch int, loss double, w1 double, w2 double, b double")


CATEGORICAL = ["gender", "Partner", "Dependents", "PhoneService", "MultipleLines", "InternetService",
               "OnlineSecurity", "OnlineBackup", "DeviceProtection", "TechSupport", "StreamingTV", "StreamingMovies",
               "Contract", "PaperlessBilling", "PaymentMethod"]


def subscriber_level_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, distinct levels, most frequent level and its frequency of each text column, per churn class."""
    from quarry.operators.profile import describe_categorical
    return describe_categorical(read_table(spark, folder, "subscribers"), CATEGORICAL, ["Churn"])


SUBSCRIBER_LEVEL_SUMMARY_SQL = "\nUNION ALL\n".join(f"""
SELECT Churn, '{c}' AS column_name, sum(f) AS count, count(*) AS "unique",
       arg_min(level, struct_pack(nf := -f, level := level)) AS top, max(f) AS freq
FROM (SELECT Churn, {c} AS level, count(*) AS f FROM subscribers WHERE {c} IS NOT NULL GROUP BY ALL)
GROUP BY Churn""" for c in CATEGORICAL)


def subscriber_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Type, non-null, missing and distinct counts, and min and max of every subscriber column."""
    from quarry.operators.profile import profile_table
    return profile_table(read_table(spark, folder, "subscribers"))


SUBSCRIBER_COLUMNS = {"customerID": "string", "gender": "string", "SeniorCitizen": "int", "Partner": "string",
                      "Dependents": "string", "tenure": "int", "PhoneService": "string", "MultipleLines": "string",
                      "InternetService": "string", "OnlineSecurity": "string", "OnlineBackup": "string",
                      "DeviceProtection": "string", "TechSupport": "string", "StreamingTV": "string",
                      "StreamingMovies": "string", "Contract": "string", "PaperlessBilling": "string",
                      "PaymentMethod": "string", "MonthlyCharges": "double", "TotalCharges": "string",
                      "Churn": "string"}

SUBSCRIBER_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, '{t}' AS type, count("{c}") AS n, count(*) - count("{c}") AS n_missing,
       count(DISTINCT "{c}") AS n_distinct, CAST(min("{c}") AS VARCHAR) AS min, CAST(max("{c}") AS VARCHAR) AS max
FROM subscribers""" for c, t in SUBSCRIBER_COLUMNS.items())


def subscriber_means_by_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of each numeric subscriber column for churners and non-churners."""
    s = read_table(spark, folder, "subscribers")
    return s.groupBy("Churn").agg(F.count(F.lit(1)).alias("n"), F.avg("SeniorCitizen").alias("SeniorCitizen"),
                                  F.avg("tenure").alias("tenure"), F.avg("MonthlyCharges").alias("MonthlyCharges"),
                                  F.avg(total_charges()).alias("TotalCharges"))


SUBSCRIBER_MEANS_BY_CHURN_SQL = r"""
SELECT Churn, count(*) AS n, avg(SeniorCitizen) AS SeniorCitizen, avg(tenure) AS tenure,
       avg(MonthlyCharges) AS MonthlyCharges,
       avg(CASE WHEN regexp_full_match(trim(TotalCharges), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
                THEN CAST(trim(TotalCharges) AS DOUBLE) END) AS TotalCharges
FROM subscribers GROUP BY Churn
"""


def subscriber_contract_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Zero-filled churn counts by contract type and by payment method, with shares per level."""
    s = read_table(spark, folder, "subscribers")
    out = None
    for factor in ("Contract", "PaymentMethod"):
        cells = s.groupBy(F.col(factor).alias("level"), "Churn").agg(F.count(F.lit(1)).alias("n"))
        levels = cells.agg(F.collect_set("level").alias("_l"), F.collect_set("Churn").alias("_c"))
        grid = levels.select(F.explode("_l").alias("level"), "_c").select("level", F.explode("_c").alias("Churn"))
        full = grid.join(cells, ["level", "Churn"], "left").fillna(0, subset=["n"])
        totals = cells.groupBy("level").agg(F.sum("n").alias("_t"))
        part = full.join(totals, "level").select(F.lit(factor).alias("factor"), "level", "Churn",
                                                 F.col("n").cast("bigint"), (F.col("n") / F.col("_t")).alias("share"))
        out = part if out is None else out.unionByName(part)
    return out


SUBSCRIBER_CONTRACT_CROSSTAB_SQL = "\nUNION ALL\n".join(f"""
SELECT '{f}' AS factor, l.level, c.Churn, coalesce(x.n, 0) AS n, coalesce(x.n, 0) / t.t::DOUBLE AS share
FROM (SELECT DISTINCT {f} AS level FROM subscribers) l, (SELECT DISTINCT Churn FROM subscribers) c
LEFT JOIN (SELECT {f} AS level, Churn, count(*) AS n FROM subscribers GROUP BY ALL) x
  ON x.level = l.level AND x.Churn = c.Churn
JOIN (SELECT {f} AS level, count(*) AS t FROM subscribers GROUP BY ALL) t ON t.level = l.level""" for f in
                                                 ("Contract", "PaymentMethod"))
