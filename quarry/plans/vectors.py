"""Classification, clustering and components over feature vectors (``embeddings``).

Jobs take a DataFrame of (vec_id, embedding array<double>, label).  Model state
on the driver is at most a class-by-dimension table or a dimension-square
matrix; per-row scoring is array expressions or Arrow-batched NumPy.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.classification import LinearSVC, LogisticRegression, OneVsRest, RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import neural
from quarry.operators.neighbours import nearest, vote
from quarry.operators.ordering import kfold_assign
from quarry.session import materialize
from quarry.sources.tables import read_table

DIM = 64


def usable(embeddings: DataFrame, dim: int = DIM) -> DataFrame:
    """Rows with a label and an embedding of ``dim`` non-null, finite values, as doubles."""
    e = F.col("embedding").cast("array<double>")
    ok = (F.col("label").isNotNull() & e.isNotNull() & (F.size(e) == F.lit(dim))
          & F.forall(e, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))))
    return embeddings.filter(ok).select("vec_id", e.alias("embedding"), F.col("label").cast("int"))


def usable_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return usable(read_table(spark, folder, "embeddings"))


def is_query(col: str = "vec_id"):
    return F.pmod(F.col(col), F.lit(5)) == F.lit(0)


def folds(vectors: DataFrame, k: int = 5) -> DataFrame:
    return kfold_assign(vectors, "label", "vec_id", k)


def embeddings_kfold_assign(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Class-balanced folds: position within the label by vec_id, mod k."""
    return folds(usable_embeddings(spark, folder), k).select("vec_id", "label", "fold")


EMBEDDINGS_KFOLD_ASSIGN_SQL = """
SELECT vec_id, label, CAST((row_number() OVER (PARTITION BY label ORDER BY vec_id) - 1) % 5 AS INTEGER) AS fold
FROM embeddings
WHERE label IS NOT NULL AND embedding IS NOT NULL AND len(embedding) = 64
  AND len(list_filter(embedding, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0
"""


def _as_knn(df: DataFrame) -> DataFrame:
    cols = [F.col("vec_id").alias("id"), F.col("embedding").alias("vec"), "label"]
    if "fold" in df.columns:
        cols.append("fold")
    return df.select(*cols)


def knn_classify(vectors: DataFrame, k: int = 5) -> DataFrame:
    train = vectors.filter(~is_query())
    query = vectors.filter(is_query())
    neigh = nearest(_as_knn(train), _as_knn(query), k)
    pred = vote(neigh, [k]).select(F.col("q_id").alias("vec_id"), "predicted")
    return query.select("vec_id", "label").join(pred, "vec_id", "left")


def knn_grid(vectors: DataFrame, grid: list[int]) -> DataFrame:
    """Mean five-fold accuracy of the neighbour vote for every value in ``grid``."""
    f = materialize(folds(vectors, 5), "folds")
    neigh = nearest(_as_knn(f), _as_knn(f), max(grid), exclude_same_fold=True)
    pred = vote(neigh, grid)
    scored = pred.join(f.select(F.col("vec_id").alias("q_id"), "label", "fold"), "q_id")
    per_fold = scored.groupBy("k", "fold").agg(F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("a"))
    means = per_fold.groupBy("k").agg(F.avg("a").alias("mean_accuracy"))
    best_first = Window.orderBy(F.desc("mean_accuracy"), "k")  # one row for each value of the grid
    return means.select(F.col("k").cast("int").alias("neighbours"), "mean_accuracy",
                        (F.row_number().over(best_first) == 1).alias("is_best"))


def sample_grid(grid: list[int], n_iter: int, seed: int) -> list[int]:
    """A seeded subset of the grid: the n_iter values with the smallest seeded hash."""
    import hashlib
    keyed = sorted(grid, key=lambda g: hashlib.md5(f"{seed}:{g}".encode()).hexdigest())
    return sorted(keyed[:min(n_iter, len(grid))])


def gaussian_nb_params(train: DataFrame) -> DataFrame:
    """(label, log_prior, mu array, var array) with var smoothed by 1e-9 x the largest variance."""
    n = train.count()
    ex = train.select("label", F.posexplode("embedding").alias("pos", "x"))
    per = ex.groupBy("label", "pos").agg(F.avg("x").alias("mu"), F.var_pop("x").alias("var"),
                                         F.count(F.lit(1)).alias("n"))
    eps = 1e-9 * ex.groupBy("pos").agg(F.var_pop("x").alias("v")).agg(F.max("v")).first()[0]
    return per.groupBy("label").agg(
        F.log(F.first("n") / F.lit(float(n))).alias("log_prior"),
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "mu"))), lambda s: s["mu"]).alias("mu"),
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "var"))), lambda s: s["var"] + F.lit(eps))
        .alias("var"))


def gaussian_nb_predict(params: DataFrame, query: DataFrame) -> DataFrame:
    """Label maximizing log prior plus the summed normal log density (ties: smaller label)."""
    # model state: one row per class, a few dimensions each
    classes = sorted(params.collect(), key=lambda r: r["label"])
    scores = []
    for r in classes:
        mu = F.array(*[F.lit(float(x)) for x in r["mu"]])
        var = F.array(*[F.lit(float(x)) for x in r["var"]])
        const = float(r["log_prior"] - 0.5 * np.sum(np.log(2 * math.pi * np.array(r["var"]))))
        dev = F.aggregate(F.zip_with(F.zip_with("embedding", mu, lambda x, m: x - m), var,
                                     lambda d, v: d * d / (F.lit(2.0) * v)), F.lit(0.0), lambda a, x: a + x)
        scores.append(F.struct((F.lit(const) - dev).alias("s"), F.lit(-int(r["label"])).alias("neg")))
    best = F.array_max(F.array(*scores))
    return query.select("vec_id", "label", (-best["neg"]).cast("int").alias("predicted"),
                        best["s"].alias("log_score"))


def gaussian_nb(vectors: DataFrame) -> DataFrame:
    train = vectors.filter(~is_query())
    return gaussian_nb_predict(gaussian_nb_params(train), vectors.filter(is_query()).select("vec_id", "embedding",
                                                                                          "label"))


def cross_val_nb(vectors: DataFrame) -> DataFrame:
    f = materialize(folds(vectors, 5), "folds")
    out = None
    for k in range(5):
        params = gaussian_nb_params(f.filter(F.col("fold") != k))
        pred = gaussian_nb_predict(params, f.filter(F.col("fold") == k).select("vec_id", "embedding", "label"))
        acc = pred.agg(F.count(F.lit(1)).alias("n_test"),
                       F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("accuracy"))
        acc = acc.select(F.lit(k).alias("fold"), "*")
        out = acc if out is None else out.unionByName(acc)
    rows = out.collect()
    mean = float(np.mean([r["accuracy"] for r in rows]))
    spark = vectors.sparkSession
    return spark.createDataFrame([(r["fold"], r["n_test"], r["accuracy"], mean) for r in rows],
                                 "fold int, n_test bigint, accuracy double, mean_accuracy double")


def _vector_frame(vectors: DataFrame) -> DataFrame:
    return vectors.withColumn("features", array_to_vector("embedding")).withColumn("y", F.col("label").cast("double"))


def logistic_multiclass(vectors: DataFrame, C: float = 1.0) -> DataFrame:
    v = _vector_frame(vectors)
    train = v.filter(~is_query())
    n = train.count()
    model = LogisticRegression(featuresCol="features", labelCol="y", family="multinomial", regParam=1.0 / (C * n),
                               elasticNetParam=0.0, standardization=False, maxIter=300).fit(train)
    pred = model.transform(v.filter(is_query()))
    probs = vector_to_array("probability")
    return pred.select("vec_id", "label", F.col("prediction").cast("int").alias("predicted"),
                       F.array_max(probs).alias("probability"))


def random_forest(vectors: DataFrame, trees: int = 20, seed: int = 42) -> DataFrame:
    v = _vector_frame(vectors)
    model = RandomForestClassifier(featuresCol="features", labelCol="y", numTrees=trees, featureSubsetStrategy="sqrt",
                                   maxDepth=10, seed=seed).fit(v.filter(~is_query()))
    return model.transform(v.filter(is_query())).select("vec_id", "label",
                                                        F.col("prediction").cast("int").alias("predicted"))


def mlp_multiclass(vectors: DataFrame, epochs: int = 5, hidden: int = 100, seed: int = 42) -> DataFrame:
    train = vectors.filter(~is_query())
    k = int(train.agg(F.max("label")).first()[0]) + 1
    layers = neural.train(train, "embedding", "label", [DIM, hidden, k], "softmax", epochs, lr=0.005,
                          batches=10, seed=seed)
    scored = neural.predict(vectors.filter(is_query()), "embedding", layers, "softmax", ["vec_id", "label"])
    probs = F.col("probs")
    return scored.select("vec_id", "label", (F.array_position(probs, F.array_max(probs)) - 1).cast("int")
                         .alias("predicted"), F.array_max(probs).alias("probability"))


def svm_rbf(vectors: DataFrame, components: int = 512, C: float = 1.0, seed: int = 42) -> DataFrame:
    """RBF-kernel SVM approximated by random Fourier features (Rahimi and Recht), one-vs-rest linear SVMs."""
    train = vectors.filter(~is_query())
    n = train.count()
    var_all = train.select(F.explode("embedding").alias("x")).agg(F.var_pop("x")).first()[0]
    gamma = 1.0 / (DIM * var_all)
    rng = np.random.default_rng(seed)
    w = rng.normal(0.0, math.sqrt(2 * gamma), (DIM, components))
    b = rng.uniform(0, 2 * math.pi, components)
    spark = vectors.sparkSession
    bc = spark.sparkContext.broadcast((w, b))

    @F.pandas_udf("array<double>")
    def fourier(x: pd.Series) -> pd.Series:
        wm, bv = bc.value
        z = np.sqrt(2.0 / components) * np.cos(np.stack(x.to_numpy()) @ wm + bv)
        return pd.Series(list(z))

    v = vectors.withColumn("features", array_to_vector(fourier("embedding"))).withColumn("y", F.col("label").cast("double"))
    svc = LinearSVC(regParam=1.0 / (C * n), standardization=False, maxIter=50, tol=1e-6)
    model = OneVsRest(classifier=svc, featuresCol="features", labelCol="y", parallelism=4).fit(v.filter(~is_query()))
    return model.transform(v.filter(is_query())).select("vec_id", "label",
                                                        F.col("prediction").cast("int").alias("predicted"))


def kmeans_assign(vectors: DataFrame, k: int, seed: int) -> DataFrame:
    """Lloyd's k-means run to a fixed point; distance to the mean of each cluster's members."""
    v = vectors.withColumn("features", array_to_vector("embedding"))
    model = KMeans(k=k, seed=seed, maxIter=300, tol=0.0, featuresCol="features").fit(v)
    assigned = model.transform(v).select("vec_id", "embedding", F.col("prediction").cast("int").alias("cluster"))
    ex = assigned.select("cluster", F.posexplode("embedding").alias("pos", "x"))
    cent = ex.groupBy("cluster", "pos").agg(F.avg("x").alias("c")).groupBy("cluster").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "c"))), lambda s: s["c"]).alias("centroid"))
    out = assigned.join(F.broadcast(cent), "cluster")  # one centroid row per cluster
    d2 = F.aggregate(F.zip_with("embedding", "centroid", lambda a, c: (a - c) * (a - c)), F.lit(0.0),
                     lambda acc, x: acc + x)
    return out.select("vec_id", "cluster", F.sqrt(d2).alias("distance"))


def kmeans_elbow(vectors: DataFrame, ks=range(1, 10), seed: int = 42) -> DataFrame:
    spark = vectors.sparkSession
    ex = vectors.select(F.posexplode("embedding").alias("pos", "x"))
    total = ex.groupBy("pos").agg((F.count("x") * F.var_pop("x")).alias("ss")).agg(F.sum("ss")).first()[0]
    import concurrent.futures as cf
    cached = vectors.cache()

    def sse(k):
        if k == 1:
            return 1, float(total)
        return k, float(kmeans_assign(cached, k, seed).agg(F.sum(F.col("distance") ** 2)).first()[0])

    # the fits are independent Spark jobs: submit a few at a time
    with cf.ThreadPoolExecutor(max_workers=4) as pool:
        rows = sorted(pool.map(sse, ks))
    cached.unpersist()
    return spark.createDataFrame(rows, "k int, sse double")


def standardized_components(vectors: DataFrame):
    """Means, population sds, and eigen-decomposition of the correlation matrix of the kept positions."""
    ex = vectors.select(F.posexplode("embedding").alias("pos", "x"))
    st = {r["pos"]: (r["m"], r["s"]) for r in ex.groupBy("pos").agg(F.avg("x").alias("m"),
                                                                     F.stddev_pop("x").alias("s")).collect()}
    keep = [p for p in sorted(st) if st[p][1] and st[p][1] > 0]
    sel = vectors.select(array_to_vector(F.array(*[F.col("embedding")[p] for p in keep])).alias("v"))
    corr = np.array(Correlation.corr(sel, "v").first()[0].toArray())
    vals, vecs = np.linalg.eigh(corr)
    order = np.argsort(vals)[::-1]
    return st, keep, np.clip(vals[order], 0.0, None), vecs[:, order]


def pca_variance(vectors: DataFrame, target: float = 0.95) -> DataFrame:
    _, _, vals, _ = standardized_components(vectors)
    ratio = vals / vals.sum()
    cum = np.cumsum(ratio)
    need = int(np.argmax(cum >= target - 1e-12) + 1)
    spark = vectors.sparkSession
    return spark.createDataFrame([(i + 1, float(r), float(c), need) for i, (r, c) in enumerate(zip(ratio, cum))],
                                 "component int, explained_ratio double, cumulative double, needed_for_95 int")


def pca_scores(vectors: DataFrame, k: int = 2) -> DataFrame:
    st, keep, _, vecs = standardized_components(vectors)
    cols = []
    for j in range(k):
        comp = vecs[:, j]
        big = int(np.argmax(np.abs(comp)))
        if comp[big] < 0:
            comp = -comp
        expr = F.lit(0.0)
        for i, p in enumerate(keep):
            m, s = st[p]
            expr = expr + F.lit(float(comp[i] / s)) * (F.col("embedding")[p] - F.lit(float(m)))
        cols.append(expr.alias(f"pc{j + 1}"))
    return vectors.select("vec_id", *cols)


def embeddings_pca_variance_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """Explained variance ratio of every component of the standardized vectors; components for 95%."""
    return pca_variance(usable_embeddings(spark, folder))


def embeddings_pca_scores(spark: SparkSession, folder: str, k: int = 2) -> DataFrame:
    """First principal component scores of each standardized vector."""
    return pca_scores(usable_embeddings(spark, folder), k)


def leaderboard(vectors: DataFrame, seed: int = 42) -> DataFrame:
    """Best cross-validated accuracy and parameters per model family on shared folds."""
    spark = vectors.sparkSession
    f = materialize(folds(vectors, 5), "folds")
    rows = []
    grid = knn_grid(vectors, list(range(1, 21))).filter("is_best").first()
    rows.append(("knn", f"neighbours={grid['neighbours']}", float(grid["mean_accuracy"])))
    nb = cross_val_nb(vectors).first()
    rows.append(("gaussian_nb", "var_smoothing=1e-9", float(nb["mean_accuracy"])))
    v = _vector_frame(f)
    import concurrent.futures as cf

    def fold_accuracy(job):
        trees, k = job
        model = RandomForestClassifier(featuresCol="features", labelCol="y", numTrees=trees,
                                       featureSubsetStrategy="sqrt", seed=seed).fit(v.filter(F.col("fold") != k))
        pred = model.transform(v.filter(F.col("fold") == k))
        return trees, pred.agg(F.avg((F.col("prediction") == F.col("y")).cast("double"))).first()[0]

    grid = [(trees, k) for trees in (10, 30) for k in range(5)]
    with cf.ThreadPoolExecutor(max_workers=4) as pool:   # independent fits on the shared folds
        scores = list(pool.map(fold_accuracy, grid))
    for trees in (10, 30):
        rows.append(("random_forest", f"trees={trees}", float(np.mean([a for t, a in scores if t == trees]))))
    board = spark.createDataFrame(rows, "family string, params string, mean_accuracy double")
    return board.groupBy("family").agg(F.max_by("params", "mean_accuracy").alias("best_params"),
                                       F.max("mean_accuracy").alias("best_score"))


def knn_out_of_fold(vectors: DataFrame, k: int = 5) -> DataFrame:
    """Out-of-fold predictions: each row labelled by its k nearest rows of the other four folds."""
    f = materialize(folds(vectors, 5), "folds")
    neigh = nearest(_as_knn(f), _as_knn(f), k, exclude_same_fold=True)
    pred = vote(neigh, [k]).select(F.col("q_id").alias("vec_id"), "predicted")
    return f.select("vec_id", "label", "fold").join(pred, "vec_id", "left")


def knn_random_search(vectors: DataFrame, n_iter: int = 5, seed: int = 42) -> DataFrame:
    values = sample_grid(list(range(1, 21)), n_iter, seed)
    return knn_grid(vectors, values)


def model_leaderboard(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Grid search of several model families on shared class-balanced folds."""
    return leaderboard(usable_embeddings(spark, folder), seed)

