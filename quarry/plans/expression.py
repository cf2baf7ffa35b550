"""Microarray expression analysis: long data, variable probes, per-probe tests, sample structure.

Per-probe models are grouped aggregates of closed-form sufficient statistics
(group counts, sums and sums of squares), so every probe is fitted in one
shuffle whatever the probe count.  Correlation distance, clustering and nearest
neighbours of samples work on a table of sample pairs; principal components come
from an S x S sample matrix summed over probes by the executors.
"""

from __future__ import annotations

import functools
import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import distributions as D
from quarry.operators import clustering as C
from quarry.operators import matrix as M
from quarry.operators.ordering import kfold_assign
from quarry.operators.relational import crosstab_margins, join_lookup
from quarry.session import materialize
from quarry.sources.tables import read_table

FOLD_CHANGE = math.log2(1.5)


def log2_value(col: str = "value"):
    v = F.col(col)
    return F.when(v > 0, F.log2(v))


def annotated_long(expression: DataFrame, samples: DataFrame) -> DataFrame:
    s = samples.select("sample_id", "tissue", "individual", "disease_state", "gender")
    joined = join_lookup(expression, s, "sample_id", "inner")
    return joined.select("probe_id", "gene_symbol", "sample_id", "tissue", "individual", "disease_state", "gender",
                         "value", log2_value().alias("log2_value"))


def expression_annotated_long(spark: SparkSession, folder: str) -> DataFrame:
    """Expression values with sample metadata and log2 values, one row per (probe, sample)."""
    return annotated_long(read_table(spark, folder, "expression"), read_table(spark, folder, "samples"))


EXPRESSION_ANNOTATED_LONG_SQL = """
SELECT e.probe_id, e.gene_symbol, e.sample_id, s.tissue, s.individual, s.disease_state, s.gender, e.value,
       CASE WHEN e.value > 0 THEN log2(e.value) END AS log2_value
FROM expression e JOIN samples s ON e.sample_id = s.sample_id
"""


def expression_sample_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Samples by tissue and smoking status with margins, and missing expression values per cell."""
    samples = read_table(spark, folder, "samples")
    missing = read_table(spark, folder, "expression").groupBy("sample_id").agg(
        F.count_if(F.col("value").isNull()).alias("_miss"))
    s = samples.join(missing, "sample_id", "left").fillna(0, subset=["_miss"])
    out = crosstab_margins(s, "tissue", "individual", extra={"n_missing": F.col("_miss")})
    return out.select("tissue", "individual", F.col("n").alias("n_samples"), "n_missing")


EXPRESSION_SAMPLE_CROSSTAB_SQL = """
WITH m AS (SELECT sample_id, count(*) FILTER (WHERE value IS NULL) AS miss FROM expression GROUP BY sample_id),
s AS (SELECT s.tissue, s.individual, coalesce(m.miss, 0) AS miss FROM samples s LEFT JOIN m USING (sample_id)),
g AS (SELECT t.tissue, i.individual FROM (SELECT DISTINCT tissue FROM samples) t,
                                         (SELECT DISTINCT individual FROM samples) i),
c AS (SELECT g.tissue, g.individual, count(s.tissue) AS n, coalesce(sum(s.miss), 0) AS miss
      FROM g LEFT JOIN s ON s.tissue = g.tissue AND s.individual = g.individual GROUP BY ALL)
SELECT tissue, individual, n AS n_samples, CAST(miss AS BIGINT) AS n_missing FROM c
UNION ALL SELECT 'Sum', individual, sum(n)::BIGINT, sum(miss)::BIGINT FROM c GROUP BY individual
UNION ALL SELECT tissue, 'Sum', sum(n)::BIGINT, sum(miss)::BIGINT FROM c GROUP BY tissue
UNION ALL SELECT 'Sum', 'Sum', sum(n)::BIGINT, sum(miss)::BIGINT FROM c
"""


def variable_probes(expression: DataFrame, factor: float = 2.0) -> DataFrame:
    """Probes whose log2 sd exceeds ``factor`` times the median sd over probes."""
    from quarry.operators.profile import exact_quantiles
    sd = (expression.select("probe_id", log2_value().alias("y")).filter(F.col("y").isNotNull())
                    .groupBy("probe_id").agg(F.stddev_samp("y").alias("sd"), F.count(F.lit(1)).alias("m"))
                    .filter(F.col("m") >= 2).select("probe_id", "sd")).cache()
    med = exact_quantiles(sd, "sd", {"median": 0.5}).first()["q"]
    threshold = factor * med
    return sd.filter(F.col("sd") > F.lit(threshold)).withColumn("threshold", F.lit(float(threshold)))


def probe_variance_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Probes with sd of log2 expression above twice the median sd."""
    return variable_probes(read_table(spark, folder, "expression"))


PROBE_VARIANCE_FILTER_SQL = """
WITH sd AS (SELECT probe_id, stddev_samp(log2(value)) AS sd FROM expression WHERE value > 0
            GROUP BY probe_id HAVING count(*) >= 2),
t AS (SELECT 2 * median(sd) AS threshold FROM sd)
SELECT probe_id, sd, threshold FROM sd, t WHERE sd > threshold
"""


def two_group_tests(long: DataFrame, group: str, a: str, b: str) -> DataFrame:
    """Pooled-variance two-sample t test of level ``a`` against ``b`` per probe (aggregated moments)."""
    y = F.col("y")
    in_a, in_b = F.col(group) == F.lit(a), F.col(group) == F.lit(b)
    g = long.filter(y.isNotNull()).groupBy("probe_id").agg(
        F.first("gene_symbol", ignorenulls=True).alias("gene_symbol"),
        F.count_if(in_a).alias("na"), F.count_if(in_b).alias("nb"),
        F.avg(F.when(in_a, y)).alias("ma"), F.avg(F.when(in_b, y)).alias("mb"),
        # centred moments: equal values have a variance of exactly zero
        F.var_pop(F.when(in_a, y)).alias("va"), F.var_pop(F.when(in_b, y)).alias("vb"))
    g = g.filter((F.col("na") >= 2) & (F.col("nb") >= 2))
    ma, mb = F.col("ma"), F.col("mb")
    df = F.col("na") + F.col("nb") - 2
    s2 = (F.col("va") * F.col("na") + F.col("vb") * F.col("nb")) / df
    se = F.sqrt(s2 * (1 / F.col("na") + 1 / F.col("nb")))
    return g.select("probe_id", "gene_symbol", (ma - mb).alias("log_fc"), F.try_divide(ma - mb, se).alias("t"),
                    df.cast("double").alias("df"), s2.alias("s2"),
                    (1 / F.col("na") + 1 / F.col("nb")).alias("unscaled"))


def _calls(df: DataFrame, p: str) -> DataFrame:
    call = (F.when((F.col("log_fc") > F.lit(FOLD_CHANGE)) & (F.col(p) < 0.01), F.lit("up"))
             .when((F.col("log_fc") < F.lit(-FOLD_CHANGE)) & (F.col(p) < 0.01), F.lit("down"))
             .otherwise(F.lit("none")))
    return df.withColumn("call", call)


def _tissue_long(spark, folder):
    return annotated_long(read_table(spark, folder, "expression"), read_table(spark, folder, "samples")) \
        .withColumnRenamed("log2_value", "y")


def tissue_probe_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Tumour versus normal t test per probe with Benjamini-Hochberg adjusted p-values and calls."""
    tests = two_group_tests(_tissue_long(spark, folder), "tissue", "tumor", "normal")
    tests = tests.withColumn("p_value", D.t_two_sided_udf("t", "df"))
    adj = M.bh_adjust(tests, "p_value", "probe_id")
    return _calls(adj, "adj_p").select("probe_id", "gene_symbol", "log_fc", "t", "p_value", "adj_p", "call")


def smoking_fits(long: DataFrame) -> DataFrame:
    """Per probe least squares on never (baseline), current and former smoker groups within tumours."""
    y = F.col("y")
    ind = F.col("individual")
    cur, form, nev = ind == "current smoker", ind == "former smoker", ind == "never smoker"
    g = long.filter((F.col("tissue") == "tumor") & y.isNotNull()).groupBy("probe_id").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(c).alias(f"n_{k}") for k, c in (("c", cur), ("f", form), ("z", nev))],
        *[F.avg(F.when(c, y)).alias(f"m_{k}") for k, c in (("c", cur), ("f", form), ("z", nev))],
        *[F.var_pop(F.when(c, y)).alias(f"v_{k}") for k, c in (("c", cur), ("f", form), ("z", nev))])
    ok = ((F.col("n") >= 4) & (F.col("n_c") > 0) & (F.col("n_c") < F.col("n")) & (F.col("n_f") > 0)
          & (F.col("n_f") < F.col("n")) & (F.col("n_z") > 0) & (F.col("n_c") + F.col("n_f") + F.col("n_z") == F.col("n")))
    g = g.filter(ok)
    mean = {k: F.col(f"m_{k}") for k in ("c", "f", "z")}
    rss = sum((F.col(f"v_{k}") * F.col(f"n_{k}") for k in ("c", "f", "z")), F.lit(0.0))
    df = F.col("n") - 3
    sigma = F.sqrt(rss / df)
    unscaled = 1 / F.col("n_c") + 1 / F.col("n_z")
    out = g.select("probe_id", mean["z"].alias("intercept"), (mean["c"] - mean["z"]).alias("coef_current"),
                   (mean["f"] - mean["z"]).alias("coef_former"), sigma.alias("sigma"), df.cast("int").alias("df"),
                   unscaled.alias("unscaled"))
    return out.withColumn("t_current", F.try_divide(F.col("coef_current"), F.col("sigma") * F.sqrt("unscaled")))


def probe_smoking_fits(spark: SparkSession, folder: str) -> DataFrame:
    """One linear model per probe of log2 expression on smoking status within tumour samples."""
    fits = smoking_fits(_tissue_long(spark, folder))
    fits = fits.withColumn("p_current", D.t_two_sided_udf("t_current", F.col("df").cast("double")))
    return fits.select("probe_id", "intercept", "coef_current", "coef_former", "sigma", "df", "t_current", "p_current")


#: Factors of the default probe model with their baseline levels.
PROBE_DESIGN = {"tissue": "normal", "individual": "never smoker", "gender": "female"}


def probe_design_fits(spark: SparkSession, folder: str, factors: dict[str, str] | None = None,
                      chosen: str = "true") -> DataFrame:
    """One linear model per probe of log2 expression on the given sample factors, so that each effect is adjusted for the others.

    ``factors`` maps sample columns to baseline levels; ``chosen`` is a SQL condition on samples.  Samples
    without a level in some factor are left out.
    """
    factors = PROBE_DESIGN if factors is None else factors
    samples = read_table(spark, folder, "samples").where(chosen).dropna(subset=list(factors))
    design = M.factor_design(samples, "sample_id", factors)
    values = read_table(spark, folder, "expression").withColumn("y", log2_value())
    fits = M.feature_fits(values, "probe_id", "sample_id", "y", design)
    fits = materialize(fits.withColumn("p_value", D.t_two_sided_udf("t_value", F.col("df").cast("double"))), "probe-fits")
    adjusted = [M.bh_adjust(fits.where(F.col("term") == term), "p_value", "probe_id") for term in design.terms]
    return functools.reduce(DataFrame.unionByName, adjusted).select(
        "probe_id", "term", "estimate", "std_error", "df", "t_value", "p_value", "adj_p")


def moderate(tests: DataFrame, coef: str, s2: str, df: str, unscaled: str) -> DataFrame:
    """Empirical-Bayes moderated t: probe variances shrunk toward a prior estimated from all probes."""
    d0, s02 = M.squeeze_prior_distributed(tests, s2, df)
    if math.isinf(d0):
        post = F.lit(float(s02))
        total = F.lit(float("inf"))
    else:
        post = (F.lit(d0 * s02) + F.col(df) * F.col(s2)) / (F.lit(d0) + F.col(df))
        total = F.lit(float(d0)) + F.col(df)
    out = tests.withColumns({"s2_post": post, "df_total": total.cast("double"), "d0": F.lit(float(d0)),
                             "s02": F.lit(float(s02))})
    out = out.withColumn("mod_t", F.try_divide(F.col(coef), F.sqrt(F.col("s2_post") * F.col(unscaled))))
    return out.withColumn("mod_p", D.t_two_sided_udf("mod_t", "df_total"))


def moderated_tissue(spark: SparkSession, folder: str) -> DataFrame:
    tests = two_group_tests(_tissue_long(spark, folder), "tissue", "tumor", "normal").cache()
    mod = moderate(tests, "log_fc", "s2", "df", "unscaled")
    return M.bh_adjust(mod, "mod_p", "probe_id")


def probe_moderated_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Moderated t statistics of tumour versus normal per probe, with the shared prior (d0, s0^2)."""
    out = moderated_tissue(spark, folder)
    return out.select("probe_id", "gene_symbol", "log_fc", "s2", "s2_post", "d0", "s02", "df_total",
                      F.col("mod_t").alias("t"), F.col("mod_p").alias("p_value"), "adj_p")


def _top_table(mod: DataFrame, contrast: str, n: int) -> DataFrame:
    top = mod.orderBy(F.abs("mod_t").desc(), "probe_id").limit(n)
    return _calls(top, "adj_p").select(F.lit(contrast).alias("contrast"), "probe_id", "gene_symbol", "log_fc",
                                       F.col("mod_t").alias("t"), F.col("mod_p").alias("p_value"), "adj_p", "call")


def moderated_smoking(spark: SparkSession, folder: str) -> DataFrame:
    long = _tissue_long(spark, folder)
    fits = smoking_fits(long).withColumn("s2", F.col("sigma") ** 2).withColumnRenamed("coef_current", "log_fc")
    genes = long.groupBy("probe_id").agg(F.first("gene_symbol", ignorenulls=True).alias("gene_symbol"))
    fits = fits.join(genes, "probe_id", "left").cache()
    mod = moderate(fits, "log_fc", "s2", "df", "unscaled")
    return M.bh_adjust(mod, "mod_p", "probe_id")


def differential_probes(spark: SparkSession, folder: str, n: int = 1000) -> DataFrame:
    """Top probes by moderated |t| for tumour versus normal, labelled up or down."""
    return _top_table(moderated_tissue(spark, folder), "tumor_vs_normal", n)


def differential_summary(spark: SparkSession, folder: str, n: int = 1000) -> DataFrame:
    """Differential probes and distinct genes per contrast and direction."""
    tops = _top_table(moderated_tissue(spark, folder), "tumor_vs_normal", n).unionByName(
        _top_table(moderated_smoking(spark, folder), "current_vs_never", n))
    called = tops.filter(F.col("call") != "none")
    return called.groupBy("contrast", F.col("call").alias("direction")).agg(
        F.count(F.lit(1)).alias("n_probes"), F.count_distinct("gene_symbol").alias("n_genes"))


def _variable_values(spark: SparkSession, folder: str) -> DataFrame:
    """Log2 values ``y`` of the variable probes."""
    expression = read_table(spark, folder, "expression")
    probes = variable_probes(expression).select("probe_id")
    return expression.join(probes, "probe_id", "left_semi").select("probe_id", "sample_id", log2_value().alias("y"))


def sample_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation distance ``a``, ``b``, ``n``, ``distance`` of every two samples over the variable probes."""
    return C.correlation_distances(C.sample_pair_sums(
        _variable_values(spark, folder), read_table(spark, folder, "samples"), "probe_id", "sample_id", "y"))


def sample_correlation_distance(spark: SparkSession, folder: str) -> DataFrame:
    """1 - Pearson correlation between every pair of samples over the variable probes."""
    return sample_distances(spark, folder).select(
        F.col("a").alias("sample_a"), F.col("b").alias("sample_b"), F.col("n").alias("n_probes"), "distance")


def sample_average_linkage(spark: SparkSession, folder: str) -> DataFrame:
    """Average-linkage merges of samples on correlation distance."""
    return C.average_linkage(sample_distances(spark, folder))


def sample_tree_cut(spark: SparkSession, folder: str, k: int = 2) -> DataFrame:
    """k flat clusters of the sample tree, with each sample's tissue."""
    samples = read_table(spark, folder, "samples").select("sample_id", "tissue").dropDuplicates(["sample_id"])
    clusters = C.cut_tree(sample_average_linkage(spark, folder), samples.select("sample_id"), k)
    return clusters.withColumnRenamed("item", "sample_id").join(samples, "sample_id")


def expression_pca_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Variance share of each principal component of samples on scaled complete probes."""
    expression = read_table(spark, folder, "expression")
    samples = sorted(r[0] for r in read_table(spark, folder, "samples").select("sample_id").distinct().collect())
    products = M.sample_products(expression.withColumn("y", log2_value()), "probe_id", "sample_id", "y", samples)
    vals = np.clip(np.linalg.eigvalsh(products, UPLO="U")[::-1], 0.0, None)
    vals = vals[vals > 1e-9 * max(vals.max(), 1e-300)]
    ratio = vals / vals.sum()
    cum = np.cumsum(ratio)
    need = int(np.argmax(cum >= 0.9 - 1e-12) + 1)
    return spark.createDataFrame([(i + 1, float(r), float(c), need) for i, (r, c) in enumerate(zip(ratio, cum))],
                                 "component int, variance_ratio double, cumulative double, needed_for_90 int")


def tissue_knn_crossval(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Leave-fold-out 1-nearest-neighbour tissue calls in ``k`` class-balanced folds, per-tissue scores."""
    samples = read_table(spark, folder, "samples").select("sample_id", "tissue").dropDuplicates(["sample_id"])
    folds = materialize(kfold_assign(samples, "tissue", "sample_id", k), "folds")
    sums = C.sample_pair_sums(_variable_values(spark, folder), samples, "probe_id", "sample_id", "y", missing=0.0)
    pairs = sums.select(F.explode(F.array(F.struct(F.col("a").alias("sample_id"), F.col("b").alias("other")),
                                          F.struct(F.col("b").alias("sample_id"), F.col("a").alias("other")))).alias("pair"),
                        F.expr("sum_aa + sum_bb - 2 * sum_ab").alias("squared")).select("pair.*", "squared")
    others = folds.select(F.col("sample_id").alias("other"), F.col("tissue").alias("called"), F.col("fold").alias("other_fold"))
    calls = (pairs.join(folds.select("sample_id", "fold"), "sample_id").join(others, "other").where("fold != other_fold")
             .groupBy("sample_id").agg(F.min_by("called", F.struct("squared", "other")).alias("called")))
    judged = materialize(folds.join(calls, "sample_id", "left").select(
        "tissue", "called", F.coalesce(F.col("called") == F.col("tissue"), F.lit(False)).cast("int").alias("right")), "calls")
    support = judged.groupBy("tissue").agg(F.count("*").alias("n"), F.sum("right").alias("right"))
    called = judged.groupBy(F.col("called").alias("tissue")).agg(F.count("*").alias("n_called"))
    precision, recall = F.coalesce(F.col("right") / F.col("n_called"), F.lit(0.0)), F.col("right") / F.col("n")
    return support.join(called, "tissue", "left").select("tissue", "n", precision.alias("precision"), recall.alias("recall")).select(
        "*", F.coalesce(F.expr("try_divide(2 * precision * recall, precision + recall)"), F.lit(0.0)).alias("f1"),
        F.lit(judged.agg(F.avg("right")).first()[0]).cast("double").alias("accuracy"))


SAMPLE_CORRELATION_DISTANCE_SQL = """
WITH sd AS (SELECT probe_id, stddev_samp(log2(value)) AS sd FROM expression WHERE value > 0
            GROUP BY probe_id HAVING count(*) >= 2),
keep AS (SELECT probe_id FROM sd WHERE sd > (SELECT 2 * median(sd) FROM sd)),
v AS (SELECT e.probe_id, e.sample_id, log2(e.value) AS y FROM expression e
      JOIN keep USING (probe_id) JOIN samples s USING (sample_id) WHERE e.value > 0)
SELECT a.sample_id AS sample_a, b.sample_id AS sample_b, count(*) AS n_probes, 1 - corr(a.y, b.y) AS distance
FROM v a JOIN v b ON a.probe_id = b.probe_id AND a.sample_id < b.sample_id
GROUP BY a.sample_id, b.sample_id
"""

TISSUE_KNN_CROSSVAL_SQL = """
WITH sd AS (SELECT probe_id, stddev_samp(log2(value)) AS sd FROM expression WHERE value > 0
            GROUP BY probe_id HAVING count(*) >= 2),
keep AS (SELECT probe_id FROM sd WHERE sd > (SELECT 2 * median(sd) FROM sd)),
grid AS (SELECT s.sample_id, k.probe_id FROM samples s CROSS JOIN keep k),
m AS (SELECT g.sample_id, g.probe_id, coalesce(max(CASE WHEN e.value > 0 THEN log2(e.value) END), 0) AS y
      FROM grid g LEFT JOIN expression e ON e.sample_id = g.sample_id AND e.probe_id = g.probe_id GROUP BY ALL),
f AS (SELECT sample_id, tissue, (row_number() OVER (PARTITION BY tissue ORDER BY sample_id) - 1) % 10 AS fold
      FROM samples),
d AS (SELECT a.sample_id AS a, b.sample_id AS b, sum((a.y - b.y) * (a.y - b.y)) AS d2
      FROM m a JOIN m b ON a.probe_id = b.probe_id AND a.sample_id <> b.sample_id GROUP BY ALL),
c AS (SELECT d.a, fb.tissue AS t, d.d2, d.b FROM d JOIN f fa ON fa.sample_id = d.a JOIN f fb ON fb.sample_id = d.b
      WHERE fa.fold <> fb.fold),
p AS (SELECT a, arg_min(t, struct_pack(d2 := d2, b := b)) AS pred FROM c GROUP BY a),
j AS (SELECT f.sample_id, f.tissue, p.pred FROM f LEFT JOIN p ON p.a = f.sample_id),
acc AS (SELECT avg(CASE WHEN pred = tissue THEN 1.0 ELSE 0.0 END) AS accuracy FROM j),
per AS (SELECT t.tissue, (SELECT count(*) FROM j WHERE j.tissue = t.tissue) AS n,
               (SELECT count(*) FROM j WHERE j.tissue = t.tissue AND j.pred = t.tissue) AS tp,
               (SELECT count(*) FROM j WHERE j.pred = t.tissue) AS pp
        FROM (SELECT DISTINCT tissue FROM samples) t),
sc AS (SELECT tissue, n, coalesce(tp / nullif(pp, 0), 0) AS precision, coalesce(tp / nullif(n, 0), 0) AS recall FROM per)
SELECT tissue, n, precision, recall,
       coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1, (SELECT accuracy FROM acc) AS accuracy
FROM sc
"""


def gene_set_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Annotation terms that are over-represented among the genes that differ between tumour and normal tissue."""
    genes = read_table(spark, folder, "expression").select("probe_id", "entrez_id").where("entrez_id is not null").distinct()
    called = tissue_probe_tests(spark, folder).where("call != 'none'").select("probe_id")
    return M.set_enrichment(genes.join(called, "probe_id", "left_semi"), genes, read_table(spark, folder, "gene_terms"),
                            gene="entrez_id", term="term_id")


def quantile_normalized(long: DataFrame) -> DataFrame:
    """Give all samples the same distribution of ``log2_value``: the mean over samples at each rank.

    Ranks are stretched to the number of probes, so that samples with missing values take part; values between two ranks
    are interpolated.  Equal values share their mean rank.  A sample with fewer than two values gets NULL.
    A sample is ranked in one task, which sorts one row per probe.
    """
    probes = long.select("probe_id").distinct().count()
    whole, in_order = Window.partitionBy("sample_id"), Window.partitionBy("sample_id").orderBy(F.asc_nulls_last("log2_value"))
    equal = F.count(F.lit(1)).over(Window.partitionBy("sample_id", "log2_value"))
    ranked = materialize(long.select(
        "probe_id", "sample_id", "log2_value", (F.row_number().over(in_order) - 1).cast("long").alias("place"),
        (F.rank().over(in_order) - 1 + (equal - 1) / 2).alias("shared"), F.lead("log2_value").over(in_order).alias("next"),
        (F.count("log2_value").over(whole) - 1).alias("top")), "ranked")
    if probes < 2:
        return ranked.select("probe_id", "sample_id", "log2_value", F.lit(None).cast("double").alias("normalized"))
    last = F.lit(probes - 1).cast("long")

    # the target ranks from this value up to the next one
    held = ranked.where("log2_value is not null and top > 0").withColumn("last", last).withColumns({
        "from": F.expr("(place * last + top - 1) div top"),
        "to": F.expr("if(place = top, last, ((place + 1) * last + top - 1) div top - 1)")}).where("from <= to")
    at = held.withColumn("rank", F.explode(F.sequence("from", "to")))
    between = F.col("rank") * F.col("top") / last - F.col("place")
    targets = at.groupBy("rank").agg(F.avg(F.col("log2_value") + between * F.coalesce(F.col("next") - F.col("log2_value"), F.lit(0.0))).alias("target"))
    # each rank with its own target and the following one
    both = targets.select(F.explode(F.array(F.struct("rank", F.col("target").alias("low"), F.lit(None).cast("double").alias("high")),
                                            F.struct((F.col("rank") - 1).alias("rank"), F.lit(None).cast("double").alias("low"), F.col("target").alias("high")))).alias("t"))
    steps = both.groupBy("t.rank").agg(F.max("t.low").alias("low"), F.max("t.high").alias("high"))

    stretched = F.when(F.col("log2_value").isNotNull() & (F.col("top") > 0), F.col("shared") * last / F.nullif("top", F.lit(0)))
    placed = ranked.withColumn("stretched", stretched).withColumn("rank", F.floor("stretched"))
    rise = F.coalesce(F.col("high") - F.col("low"), F.lit(0.0))
    return placed.join(steps, "rank", "left").select(
        "probe_id", "sample_id", "log2_value", (F.col("low") + (F.col("stretched") - F.col("rank")) * rise).alias("normalized"))


def expression_normalized(spark: SparkSession, folder: str) -> DataFrame:
    """Log2 expression values after quantile normalization, which makes samples comparable."""
    return quantile_normalized(expression_annotated_long(spark, folder))


EXPRESSION_NORMALIZED_SQL = f"""
WITH x AS (SELECT probe_id, sample_id, log2_value FROM ({EXPRESSION_ANNOTATED_LONG_SQL})),
p AS (SELECT count(DISTINCT probe_id) - 1 AS q FROM x),
s AS (SELECT sample_id, list(log2_value ORDER BY log2_value) AS v, count(*) - 1 AS m
      FROM x WHERE log2_value IS NOT NULL GROUP BY sample_id HAVING count(*) > 1),
places AS (SELECT v, i, i * m / q AS pos FROM s, (SELECT q, unnest(range(q + 1)) AS i FROM p)),
targets AS (SELECT i, avg(v[floor(pos)::INT + 1] + (pos - floor(pos)) * (v[ceil(pos)::INT + 1] - v[floor(pos)::INT + 1])) AS t
            FROM places GROUP BY i),
ranked AS (SELECT x.*, (rank() OVER w - 1 + (count(*) OVER (PARTITION BY sample_id, log2_value) - 1) / 2) * q / m AS pos
           FROM x JOIN s USING (sample_id), p WHERE log2_value IS NOT NULL WINDOW w AS (PARTITION BY sample_id ORDER BY log2_value))
SELECT x.probe_id, x.sample_id, x.log2_value, lo.t + (r.pos - floor(r.pos)) * (hi.t - lo.t) AS normalized
FROM x LEFT JOIN ranked r ON r.probe_id = x.probe_id AND r.sample_id = x.sample_id
       LEFT JOIN targets lo ON lo.i = floor(r.pos) LEFT JOIN targets hi ON hi.i = ceil(r.pos)
"""
