"""Many-feature analysis: per-feature tests, FDR adjustment and the matrix behind principal components.

Expression data is long: (feature, sample, value).  Per-feature statistics are
grouped aggregates.  Models and components take whole features in blocks of bounded size, as NumPy
matrices of features by samples.  Principal components come from products between samples that the executors
add up over all features, so the driver sees one S x S matrix for S samples and never a feature row.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from quarry.operators.ordering import global_position
from quarry.session import materialize

#: Values that are taken into a matrix at once.
BLOCK_VALUES = 250_000


def bh_adjust(df: DataFrame, p: str, key: str, name: str = "adj_p", partitions: int | None = None) -> DataFrame:
    """Benjamini-Hochberg adjusted p-values: min over j >= i of p_(j) m / j, capped at 1.

    The suffix minimum runs in equal-size position buckets: a running minimum
    inside each bucket (a window partitioned by bucket) plus the minimum of all
    later buckets from a table with one row per bucket.  Rows without a p-value
    are kept, do not count, and have no adjusted one.
    """
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranked = global_position(df.filter(F.col(p).isNotNull()), [p, key], name="_q_i")
    m = ranked.count()
    size = max(1, math.ceil(m / parts))
    q = ranked.withColumns({"_q": F.col(p) * F.lit(float(m)) / F.col("_q_i"),
                            "_q_b": F.floor((F.col("_q_i") - 1) / F.lit(size)).cast("long")})
    bucket_min = q.groupBy("_q_b").agg(F.min("_q").alias("_q_bmin"))
    carry = bucket_min.select("_q_b", F.min("_q_bmin").over(
        Window.orderBy(F.col("_q_b").desc()).rowsBetween(Window.unboundedPreceding, -1)).alias("_q_carry"))
    within = Window.partitionBy("_q_b").orderBy(F.col("_q_i").desc()).rowsBetween(Window.unboundedPreceding, 0)
    out = q.join(F.broadcast(carry), "_q_b").withColumn("_q_run", F.min("_q").over(within))
    adj = F.least(F.coalesce(F.least("_q_run", "_q_carry"), F.col("_q_run")), F.lit(1.0))
    out = out.withColumn(name, adj).drop("_q", "_q_b", "_q_carry", "_q_run", "_q_i")
    return out.unionByName(df.filter(F.col(p).isNull()).withColumn(name, F.lit(None).cast("double")))


@dataclass(frozen=True)
class Design:
    """A model matrix: one row per sample, one column per term."""

    samples: list[str]
    terms: list[str]
    matrix: np.ndarray


def factor_design(samples: DataFrame, sample: str, factors: dict[str, str]) -> Design:
    """An intercept and one indicator for each level of each factor, but for its baseline.

    ``factors`` maps columns to baseline levels.  A term is named by its column and level joined.
    """
    rows = samples.select(F.col(sample).alias("_sample"), *factors).distinct().orderBy("_sample").collect()
    levels = {f: sorted({r[f] for r in rows}) for f in factors}
    for factor, baseline in factors.items():
        if baseline not in levels[factor]:
            raise ValueError(f"no chosen sample has {factor} = {baseline!r}, its baseline")
    chosen = [(f, level) for f in factors for level in levels[f] if level != factors[f]]
    matrix = np.array([[1.0, *(float(r[f] == level) for f, level in chosen)] for r in rows])
    return Design([r["_sample"] for r in rows], ["(Intercept)", *(f"{f}{level}" for f, level in chosen)], matrix)


def feature_fits(long: DataFrame, feature: str, sample: str, value: str, design: Design) -> DataFrame:
    """Least squares of every feature's values on ``design``: one row per feature and term.

    A feature is fitted on its non-null values; all features of a block are solved together.  Without spare values
    (``df`` below 1) or with terms that the values cannot tell apart there are no rows.  A feature of equal
    values has a ``std_error`` of 0 and no ``t_value``.
    """
    matrix, terms = design.matrix, design.terms

    def fit(table: pa.Table) -> pa.Table:
        names, y = feature_matrix(table, len(matrix))
        basis, to_terms = np.linalg.qr(matrix)  # orthonormal columns keep the small systems well conditioned
        present = np.isfinite(y)
        squares = (basis[:, :, None] * basis[:, None, :]).reshape(len(basis), -1)
        systems = (present.astype(float) @ squares).reshape(-1, basis.shape[1], basis.shape[1])
        df = present.sum(1) - len(terms)
        told_apart = np.linalg.matrix_rank(matrix) == len(terms)
        kept = np.flatnonzero((df > 0) & told_apart & (np.linalg.eigvalsh(systems)[:, 0] > 1e-10))
        y, present, df = y[kept], present[kept], df[kept, None]
        level = y[np.arange(len(y)), present.argmax(1)][:, None]  # least squares on the distance from the first value: equal values leave exact zeros
        rest = np.where(present, y - level, 0.0)
        inverse = np.linalg.inv(systems[kept])
        back = np.linalg.inv(to_terms) if told_apart else to_terms
        beta = np.zeros((len(y), len(terms)))
        for _ in range(2):  # the second step removes the rounding of the first
            step = np.einsum("fij,fj->fi", inverse, rest @ basis)
            beta += step @ back.T
            rest = np.where(present, rest - step @ basis.T, 0.0)
        beta[:, 0] += level[:, 0]
        error = np.sqrt((rest**2).sum(1)[:, None] / df * np.einsum("ti,fij,tj->ft", back, inverse, back))
        t = np.divide(beta, error, out=np.full_like(beta, np.nan), where=error > 0)
        return pa.table({
            feature: names.take(pa.array(np.repeat(kept, len(terms)))), "term": pa.array(terms * len(kept), pa.string()), "estimate": beta.ravel(),
            "std_error": error.ravel(), "df": np.repeat(df, len(terms)).astype(np.int32), "t_value": pa.array(t.ravel(), pa.float64(), from_pandas=True)})

    return feature_blocks(long, feature, sample, value, design.samples).groupBy("block").applyInArrow(
        fit, f"{feature} string, term string, estimate double, std_error double, df int, t_value double")


def feature_blocks(long: DataFrame, feature: str, sample: str, value: str, samples: list[str]) -> DataFrame:
    """The values of ``samples`` as ``feature``, ``place`` of the sample and ``value``, with all of a feature in one ``block``.

    A block holds about ``BLOCK_VALUES`` values, or one feature if that has more.
    """
    # one row per sample: the sample axis is the small one, so the index is broadcast
    index = long.sparkSession.createDataFrame([(s, i) for i, s in enumerate(samples)], f"{sample} string, place int")
    blocks = max(1, math.ceil(long.count() / BLOCK_VALUES))
    return long.join(F.broadcast(index), sample).select(
        F.pmod(F.xxhash64(feature), F.lit(blocks)).alias("block"), F.col(feature).alias("feature"), "place", F.col(value).cast("double").alias("value"))


def feature_matrix(table: pa.Table, n_samples: int) -> tuple[pa.Array, np.ndarray]:
    """The features of a block and their values as a matrix of features by samples, NaN where missing."""
    coded = table["feature"].combine_chunks().dictionary_encode("encode")
    row, place = coded.indices.to_numpy(), table["place"].to_numpy()
    x = np.full((len(coded.dictionary), n_samples), np.nan)
    if np.bincount(row * n_samples + place).max() > 1:
        raise ValueError("a feature has more than one value for a sample")
    x[row, place] = table["value"].to_numpy()
    return coded.dictionary, x


def sample_products(long: DataFrame, feature: str, sample: str, value: str, samples: list[str]) -> np.ndarray:
    """Sums over features of the products of every two samples' values, in the upper half of an S x S matrix.

    Takes the features with a value in every sample that are not constant, each centred and divided by its standard deviation.
    Every task adds up its own features, and a sample's sums of all tasks meet in one row.
    """
    s = len(samples)

    def scaled(table: pa.Table) -> pa.Table:
        _, x = feature_matrix(table, s)
        x = x[np.isfinite(x).all(1)]
        x = x[x.min(1) < x.max(1)]
        x = (x - x.mean(1, keepdims=True)) / x.std(1, ddof=1, keepdims=True) if len(x) else x
        return pa.table({"x": pa.array([x.tobytes()], pa.binary())})

    def products(batches):
        total = np.zeros((s, s))
        for batch in batches:
            for packed in batch.column(0):
                x = np.frombuffer(packed.as_buffer()).reshape(-1, s)
                total += x.T @ x
        for i in range(s):
            yield pa.RecordBatch.from_arrays([pa.array([i], pa.int32()), pa.array([total[i, i:].tobytes()], pa.binary())], ["i", "sums"])

    def add(table: pa.Table) -> pa.Table:
        sums = sum(np.frombuffer(packed.as_buffer()) for packed in table["sums"])
        return pa.table({"i": table["i"][:1], "sums": pa.array([sums.tobytes()], pa.binary())})

    blocks = feature_blocks(long, feature, sample, value, samples).groupBy("block").applyInArrow(scaled, "x binary")
    parts = blocks.coalesce(long.sparkSession.sparkContext.defaultParallelism).mapInArrow(products, "i int, sums binary")
    total = np.zeros((s, s))
    for row in materialize(parts.groupBy("i").applyInArrow(add, "i int, sums binary"), "sample-products").toLocalIterator():
        total[row["i"], row["i"]:] = np.frombuffer(row["sums"])
    return total


def digamma(x: float) -> float:
    r = 0.0
    while x < 6:
        r -= 1 / x
        x += 1
    f = 1 / (x * x)
    return r + math.log(x) - 0.5 / x - f * (1 / 12 - f * (1 / 120 - f * (1 / 252 - f * (1 / 240 - f / 132))))


def trigamma(x: float) -> float:
    r = 0.0
    while x < 6:
        r += 1 / (x * x)
        x += 1
    f = 1 / (x * x)
    return r + 1 / x + f / 2 + f / x * (1 / 6 - f * (1 / 30 - f * (1 / 42 - f / 30)))


def tetragamma(x: float) -> float:
    r = 0.0
    while x < 6:
        r -= 2 / x ** 3
        x += 1
    return r - 1 / x ** 2 - 1 / x ** 3 - 1 / (2 * x ** 4) + 1 / (6 * x ** 6) - 1 / (6 * x ** 8) + 3 / (10 * x ** 10)


def trigamma_inverse(y: float) -> float:
    """Solve trigamma(x) = y by Newton's method (Smyth 2004)."""
    if y > 1e7:
        return 1 / math.sqrt(y)
    if y < 1e-6:
        return 1 / y
    x = 0.5 + 1 / y
    for _ in range(50):
        tri = trigamma(x)
        dif = tri * (1 - tri / y) / tetragamma(x)
        x += dif
        if -dif / x < 1e-8:
            break
    return x


def squeeze_prior(stats: list[tuple[float, float]]) -> tuple[float, float]:
    """Prior degrees of freedom d0 and scale s0^2 from (s^2, d) of all features (Smyth 2004)."""
    z = [(math.log(s2) - digamma(d / 2) + math.log(d / 2), d) for s2, d in stats if s2 and s2 > 0 and d > 0]
    g = len(z)
    if g < 2:
        return math.inf, (stats[0][0] if stats else float("nan"))
    mean = sum(e for e, _ in z) / g
    var = sum((e - mean) ** 2 for e, _ in z) / (g - 1) - sum(trigamma(d / 2) for _, d in z) / g
    if var > 0:
        d0 = 2 * trigamma_inverse(var)
        s02 = math.exp(mean + digamma(d0 / 2) - math.log(d0 / 2))
    else:
        d0 = math.inf
        s02 = math.exp(mean)
    return d0, s02


def _log_var_terms(s2: pd.Series, d: pd.Series) -> pd.DataFrame:
    e = [math.log(a) - digamma(b / 2) + math.log(b / 2) if a > 0 and b > 0 else None for a, b in zip(s2, d)]
    t = [trigamma(b / 2) if a > 0 and b > 0 else None for a, b in zip(s2, d)]
    return pd.DataFrame({"e": e, "tg": t})


_log_var_udf = F.pandas_udf(_log_var_terms, StructType([StructField("e", DoubleType()),
                                                         StructField("tg", DoubleType())]))


def squeeze_prior_distributed(df: DataFrame, s2: str, d: str) -> tuple[float, float]:
    """``squeeze_prior`` from three aggregates over features: mean and variance of the log-variance
    terms and the mean trigamma, computed per feature in Arrow batches."""
    terms = df.select(_log_var_udf(F.col(s2).cast("double"), F.col(d).cast("double")).alias("z")).select("z.*")
    r = terms.filter(F.col("e").isNotNull()).agg(F.count(F.lit(1)).alias("g"), F.avg("e").alias("m"),
                                                 F.var_samp("e").alias("v"), F.avg("tg").alias("t")).first()
    if not r["g"] or r["g"] < 2:
        return math.inf, float("nan")
    var = r["v"] - r["t"]
    if var > 0:
        d0 = 2 * trigamma_inverse(var)
        return d0, math.exp(r["m"] + digamma(d0 / 2) - math.log(d0 / 2))
    return math.inf, math.exp(r["m"])


def _hyper_upper(k: pd.Series, big_k: pd.Series, n: pd.Series, big_n: pd.Series) -> pd.Series:
    """P(X >= k) for X hypergeometric (population N, K successes, n draws), summed in log space."""
    def lchoose(a, b):
        return math.lgamma(a + 1) - math.lgamma(b + 1) - math.lgamma(a - b + 1)
    out = []
    for kk, kb, nn, nb in zip(k, big_k, n, big_n):
        kk, kb, nn, nb = int(kk), int(kb), int(nn), int(nb)
        hi = min(nn, kb)
        if kk > hi:
            out.append(0.0)
            continue
        logs = [lchoose(kb, i) + lchoose(nb - kb, nn - i) - lchoose(nb, nn) for i in range(max(kk, 0), hi + 1)
                if nn - i <= nb - kb]
        top = max(logs) if logs else -math.inf
        out.append(min(1.0, math.exp(top) * sum(math.exp(x - top) for x in logs)) if logs else 0.0)
    return pd.Series(out, dtype=float)


_hyper_udf = F.pandas_udf(_hyper_upper, DoubleType())


def set_enrichment(selected: DataFrame, universe: DataFrame, terms: DataFrame, gene: str = "gene",
                   term: str = "term", alpha: float = 0.025) -> DataFrame:
    """Hypergeometric over-representation of each term among selected genes.

    The universe is the distinct universe genes that carry at least one term; the
    selected genes are restricted to it.  Returns (term, k, K, n, N, expected,
    p_value) for terms with p below ``alpha``; an empty table when no selected
    gene carries a term.
    """
    ann = terms.select(F.col(gene).alias("g"), F.col(term).alias("term")).distinct()
    uni = universe.select(F.col(gene).alias("g")).distinct().join(ann.select("g").distinct(), "g", "left_semi")
    sel = selected.select(F.col(gene).alias("g")).distinct().join(uni, "g", "left_semi")
    big_n = uni.count()
    n = sel.count()
    ann_u = ann.join(uni, "g", "left_semi")
    per = ann_u.groupBy("term").agg(F.count(F.lit(1)).alias("term_size"))
    hits = ann_u.join(sel, "g", "left_semi").groupBy("term").agg(F.count(F.lit(1)).alias("hits"))
    out = hits.join(per, "term").withColumns({"n_selected": F.lit(n).cast("long"),
                                              "n_universe": F.lit(big_n).cast("long")})
    out = out.withColumns({"expected": F.col("term_size") * F.col("n_selected") / F.col("n_universe"),
                           "p_value": _hyper_udf("hits", "term_size", "n_selected", "n_universe")})
    return out.filter(F.col("p_value") < F.lit(alpha)).select("term", "hits", "term_size", "n_selected",
                                                              "n_universe", "expected", "p_value")
