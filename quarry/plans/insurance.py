"""Health-insurance charges: profiling, group tests, linear models and their diagnostics.

All model fits come from one centred cross-product aggregate of the design
(``quarry.operators.linear``), so the full model, every stepwise candidate and
the sequential ANOVA cost two scans of the table, not one per model.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import distributions as D
from quarry.operators import hypothesis as H
from quarry.operators import linear as L
from quarry.operators.ordering import contiguous_fold, global_position, rank_bands, split_test_flags
from quarry.operators.profile import box_stats, describe, exact_quantiles
from quarry.operators.relational import crosstab_margins, histogram, level_counts
from quarry.session import materialize, scratch_path
from quarry.sources.tables import read_table

NUMERIC = ["age", "bmi", "children", "charges"]
CATEGORICAL = ["sex", "smoker", "region", "children"]

COEF_ORDER = ["age", "bmi", "children", "sexmale", "smokeryes", "regionnorthwest", "regionsoutheast",
              "regionsouthwest"]
TERMS = {"age": ["age"], "sex": ["sexmale"], "bmi": ["bmi"], "children": ["children"], "smoker": ["smokeryes"],
         "region": ["regionnorthwest", "regionsoutheast", "regionsouthwest"]}


def _design() -> dict:
    """Design columns of the full model; baselines female, no, northeast."""
    return {
        "age": F.col("age").cast("double"),
        "bmi": F.col("bmi").cast("double"),
        "children": F.col("children").cast("double"),
        "sexmale": (F.col("sex") == "male").cast("double"),
        "smokeryes": (F.col("smoker") == "yes").cast("double"),
        "regionnorthwest": (F.col("region") == "northwest").cast("double"),
        "regionsoutheast": (F.col("region") == "southeast").cast("double"),
        "regionsouthwest": (F.col("region") == "southwest").cast("double"),
    }


def _y():
    return F.col("charges").cast("double")


def model_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "policyholders").filter(F.col("bmi").isNotNull())


def age_band() -> F.Column:
    a = F.col("age")
    return F.when(a < 31, "young_adult").when(a < 45, "middle_age").when(a >= 45, "elderly")


def bmi_band() -> F.Column:
    b = F.col("bmi")
    return (F.when(b < 18.5, "underweight").when(b < 25, "normal").when(b < 30, "overweight")
             .when(b >= 30, "obese"))


def factors() -> dict:
    """The grouping factors of the charge tests."""
    return {"sex": F.col("sex"), "smoker": F.col("smoker"), "region": F.col("region"),
            "children": F.col("children").cast("string"), "age_band": age_band()}


def _pairs(spark, folder):
    return H.factor_pairs(read_table(spark, folder, "policyholders"), "charges", factors(), keep=["policy_id"])


def _frame(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


# ---------------------------------------------------------------- linear model

def full_fit(spark: SparkSession, folder: str):
    rows = model_rows(spark, folder)
    m = L.moments(rows, _y(), _design())
    return rows, m, L.ols(m)


def insurance_ols_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate, standard error, t and two-sided p per coefficient of the full model."""
    _, _, fit = full_fit(spark, folder)
    se = fit.std_errors()
    rows = [(nm, float(b), float(s), float(b / s), float(fit.df_resid)) for nm, b, s in zip(fit.names, fit.beta, se)]
    df = _frame(spark, rows, "term string, estimate double, std_error double, t_value double, _df double")
    return df.withColumn("p_value", D.t_two_sided_udf("t_value", "_df")).drop("_df")


def insurance_ols_fit_stats(spark: SparkSession, folder: str) -> DataFrame:
    """R squared, adjusted R squared, F test, residual error, AIC and relative error of the full model."""
    _, _, fit = full_fit(spark, folder)
    n, p, rss, tss = fit.n, fit.p, fit.rss, fit.tss
    r2 = 1 - rss / tss
    sigma = math.sqrt(rss / (n - p))
    row = (n, r2, 1 - (1 - r2) * (n - 1) / (n - p), ((tss - rss) / (p - 1)) / (rss / (n - p)), p - 1, n - p, sigma,
           n * math.log(2 * math.pi * rss / n) + n + 2 * (p + 1), sigma / fit.ybar)
    df = _frame(spark, [row], "n bigint, r2 double, adj_r2 double, f_value double, df1 int, df2 bigint, "
                              "sigma double, aic double, cv double")
    df = df.withColumn("p_value", D.f_sf_udf("f_value", F.col("df1").cast("double"), F.col("df2").cast("double")))
    return df.select("n", "r2", "adj_r2", "f_value", "df1", "df2", "p_value", "sigma", "aic", "cv")


def insurance_vif(spark: SparkSession, folder: str) -> DataFrame:
    """Generalized variance inflation of each term of the full model."""
    _, m, _ = full_fit(spark, folder)
    g = L.gvif(m, TERMS)
    rows = [(t, g[t], len(c), g[t] ** (1.0 / (2 * len(c)))) for t, c in TERMS.items()]
    return _frame(spark, rows, "term string, gvif double, df int, adjusted double")


def _aic(fit: L.Fit) -> float:
    return fit.n * math.log(fit.rss / fit.n) + 2 * fit.p


def stepwise_backward(m: L.Moments) -> list[tuple]:
    terms = list(TERMS)

    def cols(ts):
        return [c for t in ts for c in TERMS[t]]
    steps = [(0, "none", None, _aic(L.ols(m, cols(terms))), list(terms))]
    current = steps[0][3]
    while terms:
        cands = [(_aic(L.ols(m, cols([x for x in terms if x != t]))), t) for t in terms]
        best, drop = min(cands)
        if best >= current:
            break
        terms = [x for x in terms if x != drop]
        current = best
        steps.append((len(steps), "drop", drop, best, list(terms)))
    return steps


def insurance_stepwise_aic(spark: SparkSession, folder: str) -> DataFrame:
    """Backward stepwise selection of whole terms by AIC, one row per step."""
    _, m, _ = full_fit(spark, folder)
    return _frame(spark, stepwise_backward(m), "step int, action string, term string, aic double, terms array<string>")


def stepwise(m: L.Moments, start: list[str], may_drop: bool) -> list[tuple]:
    """Steps of a search by AIC that adds whole terms and, with ``may_drop``, drops them again.

    Each step makes the single change with the lowest AIC, ties in term order, until none lowers it.
    """
    def aic(terms: list[str]) -> float:
        return _aic(L.ols(m, [c for t in terms for c in TERMS[t]]))
    terms, current = list(start), aic(start)
    steps = [(0, "none", None, current, list(terms))]
    while True:
        changes = []
        for place, term in enumerate(TERMS):
            if term not in terms:
                changed = [t for t in TERMS if t in terms or t == term]
                changes.append((aic(changed), place, "add", term, changed))
            elif may_drop:
                changed = [t for t in terms if t != term]
                changes.append((aic(changed), place, "drop", term, changed))
        if not changes or min(changes)[0] >= current:
            return steps
        current, _, action, term, terms = min(changes)
        steps.append((len(steps), action, term, current, list(terms)))


def insurance_stepwise_directions(spark: SparkSession, folder: str) -> DataFrame:
    """Forward selection from the intercept alone and two-way selection from the full model, one row per step."""
    _, m, _ = full_fit(spark, folder)
    rows = [("forward", *step) for step in stepwise(m, [], may_drop=False)]
    rows += [("both", *step) for step in stepwise(m, list(TERMS), may_drop=True)]
    return _frame(spark, rows, "direction string, step int, action string, term string, aic double, terms array<string>")


def charges_contiguous_cv(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Fit of the full model on each of ``k`` contiguous blocks of policyholders, predicted from the other blocks."""
    placed = global_position(model_rows(spark, folder), ["policy_id"], name="_place").withColumn("_place", F.col("_place") - 1)
    rows = materialize(placed.withColumn("fold", contiguous_fold("_place", placed.count(), k)), "contiguous_folds")
    xs, predicted = _design(), F.lit(None).cast("double")
    for fold in range(k):
        fit = L.ols(L.moments(rows.where(F.col("fold") != fold), _y(), xs))
        predicted = F.when(F.col("fold") == fold, fit.prediction(xs)).otherwise(predicted)
    error = _y() - predicted
    return rows.groupBy("fold").agg(
        F.min("_place").alias("first_position"), F.max("_place").alias("last_position"),
        F.min("policy_id").alias("first_policy_id"), F.max("policy_id").alias("last_policy_id"),
        F.count(F.lit(1)).alias("n_test"),
        (1 - F.sum(error * error) / F.nullif(F.var_pop(_y()) * F.count(F.lit(1)), F.lit(0.0))).alias("r2"),
        F.avg(F.abs(error)).alias("mae"))


def insurance_anova_sequential(spark: SparkSession, folder: str) -> DataFrame:
    """Type I sums of squares, terms entered in column order."""
    _, m, fit = full_fit(spark, folder)
    order = ["age", "sex", "bmi", "children", "smoker", "region"]
    rows, used, prev = [], [], m.syy
    for t in order:
        used += TERMS[t]
        rss = L.ols(m, list(used)).rss
        rows.append((t, len(TERMS[t]), prev - rss))
        prev = rss
    mse = fit.rss / fit.df_resid
    data = [(t, d, ss, ss / d, (ss / d) / mse, float(fit.df_resid)) for t, d, ss in rows]
    df = _frame(spark, data, "term string, df bigint, ss double, ms double, f_value double, _d2 double")
    df = df.withColumn("p_value", D.f_sf_udf("f_value", F.col("df").cast("double"), "_d2")).drop("_d2")
    resid = _frame(spark, [("Residuals", fit.df_resid, fit.rss, mse, None, None)],
                   "term string, df bigint, ss double, ms double, f_value double, p_value double")
    return df.unionByName(resid)


def insurance_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Leverage and Cook's distance per row, flagged above 2p/n and 4/n."""
    rows, _, fit = full_fit(spark, folder)
    xs = _design()
    h = fit.leverage(xs)
    e = _y() - fit.prediction(xs)
    n, p, mse = fit.n, fit.p, fit.sigma2
    out = rows.select("policy_id", h.alias("leverage"), e.alias("_e"))
    cooks = F.col("_e") ** 2 * F.col("leverage") / (F.lit(p * mse) * (1 - F.col("leverage")) ** 2)
    return out.select("policy_id", "leverage", (F.col("leverage") > F.lit(2.0 * p / n)).alias("high_leverage"),
                      cooks.alias("cooks_d"), (cooks > F.lit(4.0 / n)).alias("influential"))


def insurance_residual_diagnostics(spark: SparkSession, folder: str) -> DataFrame:
    """Fitted values, raw and standardized residuals, scale-location and normal quantiles."""
    rows, _, fit = full_fit(spark, folder)
    xs = _design()
    sigma = math.sqrt(fit.sigma2)
    fitted = fit.prediction(xs)
    base = rows.select("policy_id", fitted.alias("fitted"), (_y() - fitted).alias("residual"),
                       fit.leverage(xs).alias("_h"))
    base = base.withColumn("std_residual", F.col("residual") / (F.lit(sigma) * F.sqrt(1 - F.col("_h"))))
    ranked = global_position(base, ["std_residual", "policy_id"], name="_i")
    q = D.norm_ppf_udf((F.col("_i") - F.lit(0.5)) / F.lit(float(fit.n)))
    return ranked.select("policy_id", "fitted", "residual", "std_residual",
                         F.sqrt(F.abs("std_residual")).alias("scale_location"), q.alias("theoretical_q"))


def selected_residuals(spark: SparkSession, folder: str) -> tuple[DataFrame, int]:
    """Residuals of the model chosen by backward stepwise AIC."""
    rows, m, _ = full_fit(spark, folder)
    final_terms = stepwise_backward(m)[-1][4]
    cols = [c for t in final_terms for c in TERMS[t]]
    fit = L.ols(m, cols)
    xs = _design()
    return rows.select("policy_id", (_y() - fit.prediction(xs)).alias("residual")), fit.n


def residual_mean_ttest(spark: SparkSession, folder: str) -> DataFrame:
    """One-sample t test that the selected model's residuals have mean zero."""
    res, _ = selected_residuals(spark, folder)
    return H.one_sample_t(res, "residual")


def shapiro_wilk(df: DataFrame, value: str, key: str) -> DataFrame:
    """Shapiro-Wilk W with Royston's (1995) approximation of the coefficients and p-value.

    The sorted position of each value comes from a distributed sort; the
    coefficients are column expressions of normal quantiles; W is one aggregate.
    """
    spark = df.sparkSession
    n = df.filter(F.col(value).isNotNull()).count()
    ranked = global_position(df.filter(F.col(value).isNotNull()), [value, key], name="_i")
    ranked = ranked.withColumn("_m", D.norm_ppf_udf((F.col("_i") - F.lit(0.375)) / F.lit(n + 0.25)))
    sums = ranked.agg(F.sum(F.col("_m") ** 2).alias("mm"), F.avg(value).alias("mean")).first()
    mm = sums["mm"]
    mn = float(D._norm_ppf_scalar((n - 0.375) / (n + 0.25)))
    mn1 = float(D._norm_ppf_scalar((n - 1 - 0.375) / (n + 0.25)))
    u = 1 / math.sqrt(n)
    an = mn / math.sqrt(mm) + 0.221157 * u - 0.147981 * u ** 2 - 2.071190 * u ** 3 + 4.434685 * u ** 4 \
        - 2.706056 * u ** 5
    an1 = mn1 / math.sqrt(mm) + 0.042981 * u - 0.293762 * u ** 2 - 1.752461 * u ** 3 + 5.682633 * u ** 4 \
        - 3.582633 * u ** 5
    phi = (mm - 2 * mn ** 2 - 2 * mn1 ** 2) / (1 - 2 * an ** 2 - 2 * an1 ** 2)
    i = F.col("_i")
    a = (F.when(i == n, F.lit(an)).when(i == n - 1, F.lit(an1)).when(i == 1, F.lit(-an)).when(i == 2, F.lit(-an1))
          .otherwise(F.col("_m") / F.lit(math.sqrt(phi))))
    agg = ranked.agg(F.sum(a * F.col(value)).alias("num"),
                     F.sum((F.col(value) - F.lit(sums["mean"])) ** 2).alias("ss")).first()
    w = agg["num"] ** 2 / agg["ss"]
    lu = math.log(n)
    mu = -1.5861 - 0.31082 * lu - 0.083751 * lu ** 2 + 0.0038915 * lu ** 3
    sg = math.exp(-0.4803 - 0.082676 * lu + 0.0030302 * lu ** 2)
    z = (math.log(1 - w) - mu) / sg
    out = spark.createDataFrame([(n, float(w), float(z))], "n bigint, statistic double, _z double")
    return out.select("n", "statistic", (F.lit(1.0) - D.norm_cdf_udf("_z")).alias("p_value"))


def residual_normality_test(spark: SparkSession, folder: str) -> DataFrame:
    """Shapiro-Wilk statistic and p-value of the selected model's residuals; beyond 5,000 rows the p-value extends its approximation."""
    res, _ = selected_residuals(spark, folder)
    return shapiro_wilk(res, "residual", "policy_id")


def charges_penalized_regression(spark: SparkSession, folder: str, alpha: float = 50.0) -> DataFrame:
    """Lasso and ridge coefficients of the full design with penalty ``alpha``."""
    _, m, _ = full_fit(spark, folder)
    names = ["(Intercept)", *m.names]
    rows = [("lasso", t, float(b)) for t, b in zip(names, L.lasso(m, alpha))]
    rows += [("ridge", t, float(b)) for t, b in zip(names, L.ridge(m, alpha))]
    return _frame(spark, rows, "model string, term string, estimate double")


def charges_holdout_ols(spark: SparkSession, folder: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Fit the full model on training rows and score the held-out rows."""
    rows = split_test_flags(model_rows(spark, folder), "policy_id", test_size, seed).cache()
    train = rows.filter(~F.col("is_test"))
    fit = L.ols(L.moments(train, _y(), _design()))
    pred = fit.prediction(_design())
    return rows.filter("is_test").select("policy_id", _y().alias("charges"), pred.alias("prediction"),
                                         (_y() - pred).alias("error"))


def regression_errors(df: DataFrame, y: str, pred: str) -> DataFrame:
    """MAE, MSE and R squared (1 - SSE/SST about the mean of y) of predictions, in one aggregate."""
    e = F.col(y) - F.col(pred)
    r = df.agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(e)).alias("mae"), F.avg(e * e).alias("mse"),
               F.sum(e * e).alias("_sse"), (F.var_pop(y) * F.count(y)).alias("_sst"))
    return r.select("n", "mae", "mse", (1 - F.col("_sse") / F.col("_sst")).alias("r2"))


def charges_holdout_metrics(spark: SparkSession, folder: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Held-out error of the full model: MAE, MSE and R squared on the test rows."""
    return regression_errors(charges_holdout_ols(spark, folder, test_size, seed), "charges", "prediction")


def policyholder_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing-value count and flag for every policyholder column."""
    from quarry.operators.profile import null_counts
    return null_counts(read_table(spark, folder, "policyholders"))


POLICYHOLDER_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS n_missing, "
    f"count(*) FILTER (WHERE {c} IS NULL) > 0 AS has_missing FROM policyholders"
    for c in ["policy_id", "age", "sex", "bmi", "children", "smoker", "region", "charges"])


def charges_saved_model_score(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Fit charges on age with MLlib, save the model, reload it and score every policyholder."""
    from pyspark.ml import Pipeline, PipelineModel
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression
    rows = read_table(spark, folder, "policyholders").withColumn("label", _y())
    pipe = Pipeline(stages=[VectorAssembler(inputCols=["age"], outputCol="features"),
                            LinearRegression(solver="normal", regParam=0.0, standardization=False)])
    model = pipe.fit(rows)
    path = path or scratch_path(spark, "charges_age_model")
    model.write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    return loaded.transform(rows).select("policy_id", "age", F.col("prediction"))


CHARGES_SAVED_MODEL_SCORE_SQL = """
WITH f AS (SELECT regr_slope(charges, age) AS b, regr_intercept(charges, age) AS a FROM policyholders)
SELECT policy_id, age, a + b * age AS prediction FROM policyholders, f
"""


def charges_simple_line(spark: SparkSession, folder: str, ages: tuple = (30, 60)) -> DataFrame:
    """Least-squares line of charges on age per smoker level, with forecasts at given ages."""
    p = read_table(spark, folder, "policyholders")
    lines = p.groupBy("smoker").agg(
        F.count(F.lit(1)).alias("n"), F.regr_slope(_y(), F.col("age").cast("double")).alias("slope"),
        F.regr_intercept(_y(), F.col("age").cast("double")).alias("intercept"),
        F.regr_r2(_y(), F.col("age").cast("double")).alias("r2"))
    lines = lines.withColumn("age", F.explode(F.array(*[F.lit(int(a)) for a in ages])))
    return lines.select("smoker", "age", "n", "slope", "intercept", "r2",
                        (F.col("intercept") + F.col("slope") * F.col("age")).alias("forecast"))


CHARGES_SIMPLE_LINE_SQL = """
WITH l AS (SELECT smoker, count(*) AS n, regr_slope(charges, age) AS slope, regr_intercept(charges, age) AS intercept,
                  regr_r2(charges, age) AS r2 FROM policyholders GROUP BY smoker)
SELECT smoker, CAST(a AS INTEGER) AS age, n, slope, intercept, r2, intercept + slope * a AS forecast
FROM l, (SELECT unnest([30, 60]) AS a)
"""


def _minmax_moments(spark, folder):
    rows = model_rows(spark, folder)
    s = rows.agg(*[F.min(c).alias(f"lo_{c}") for c in ("age", "bmi", "charges")],
                 *[F.max(c).alias(f"hi_{c}") for c in ("age", "bmi", "charges")]).first()

    def scaled(c):
        lo, hi = float(s[f"lo_{c}"]), float(s[f"hi_{c}"])
        return (F.col(c).cast("double") - F.lit(lo)) / F.lit(hi - lo if hi > lo else 1.0)
    return rows, scaled


def charges_gd_linear(spark: SparkSession, folder: str, rate: float = 0.01, epochs: int = 500,
                      tol: float = 1e-12) -> DataFrame:
    """Full-batch gradient descent on min-max scaled age, BMI and charges, one row per epoch.

    The MSE and its gradient are quadratic in the weights, so one aggregate of the
    second moments of (x1, x2, y) gives every epoch's exact cost and gradient.
    """
    rows, scaled = _minmax_moments(spark, folder)
    x1, x2, y = scaled("age"), scaled("bmi"), scaled("charges")
    names = {"x1": x1, "x2": x2, "y": y}
    aggs = [F.count(F.lit(1)).alias("n")] + [F.sum(c).alias(f"s_{k}") for k, c in names.items()]
    keys = list(names)
    aggs += [F.sum(names[a] * names[b]).alias(f"s_{a}{b}") for i, a in enumerate(keys) for b in keys[i:]]
    s = rows.agg(*aggs).first()
    n = s["n"]
    M = np.array([[s["s_x1x1"], s["s_x1x2"], s["s_x1"]], [s["s_x1x2"], s["s_x2x2"], s["s_x2"]],
                  [s["s_x1"], s["s_x2"], n]], dtype=float)
    v = np.array([s["s_x1y"], s["s_x2y"], s["s_y"]], dtype=float)
    yy = float(s["s_yy"])
    w = np.array([1.0, 1.0, 0.0])
    out, prev = [], None
    for epoch in range(1, epochs + 1):
        cost = (yy - 2 * w @ v + w @ M @ w) / n
        grad = -(2.0 / n) * (v - M @ w)
        w = w - rate * grad
        out.append((epoch, float(cost), float(w[0]), float(w[1]), float(w[2])))
        if prev is not None and abs(cost - prev) < tol:
            break
        prev = cost
    return _frame(spark, out, "epoch int, cost double, w1 double, w2 double, b double")


def charges_gd_minibatch(spark: SparkSession, folder: str, rate: float = 0.05, epochs: int = 50,
                         batches: int = 8, seed: int = 7) -> DataFrame:
    """Mini-batch gradient descent of the same scaled model, batches reshuffled every epoch.

    A row's batch in an epoch is a seeded hash of (epoch, policy_id).  Each epoch
    is one grouped aggregate of per-batch second moments; the batch steps are then
    taken in order, each on its own batch's exact gradient at the current weights.
    """
    rows, scaled = _minmax_moments(spark, folder)
    rows = rows.select("policy_id", scaled("age").alias("x1"), scaled("bmi").alias("x2"),
                       scaled("charges").alias("y")).cache()
    w = np.array([1.0, 1.0, 0.0])
    out = []
    n_total = rows.count()
    for epoch in range(1, epochs + 1):
        b = F.pmod(F.xxhash64(F.lit(seed), F.lit(epoch), F.col("policy_id")), F.lit(batches))
        per = rows.groupBy(b.alias("batch")).agg(
            F.count(F.lit(1)).alias("n"), F.sum("x1").alias("x1"), F.sum("x2").alias("x2"), F.sum("y").alias("y"),
            F.sum(F.col("x1") * F.col("x1")).alias("x1x1"), F.sum(F.col("x1") * F.col("x2")).alias("x1x2"),
            F.sum(F.col("x2") * F.col("x2")).alias("x2x2"), F.sum(F.col("x1") * F.col("y")).alias("x1y"),
            F.sum(F.col("x2") * F.col("y")).alias("x2y"), F.sum(F.col("y") * F.col("y")).alias("yy")).collect()
        # batches are visited in a seeded order that changes every epoch
        order = sorted(per, key=lambda r: hashlib.md5(f"{seed}:{epoch}:{r['batch']}".encode()).hexdigest())
        total_cost = 0.0
        for r in order:
            M = np.array([[r["x1x1"], r["x1x2"], r["x1"]], [r["x1x2"], r["x2x2"], r["x2"]],
                          [r["x1"], r["x2"], r["n"]]])
            v = np.array([r["x1y"], r["x2y"], r["y"]])
            total_cost += r["yy"] - 2 * w @ v + w @ M @ w
            w = w - rate * (-(2.0 / r["n"]) * (v - M @ w))
        out.append((epoch, float(total_cost / n_total), float(w[0]), float(w[1]), float(w[2])))
    rows.unpersist()
    return _frame(spark, out, "epoch int, cost double, w1 double, w2 double, b double")


# ------------------------------------------------------------- profiling

def insurance_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count, missing, mean, sd, min, quartiles and max of each numeric column."""
    return describe(read_table(spark, folder, "policyholders"), NUMERIC)


INSURANCE_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS n, count(*) - count({c}) AS n_missing,
       avg({c}::DOUBLE) AS mean, stddev_samp({c}::DOUBLE) AS sd, min({c})::DOUBLE AS min,
       quantile_cont({c}::DOUBLE, 0.25) AS q1, quantile_cont({c}::DOUBLE, 0.5) AS median,
       quantile_cont({c}::DOUBLE, 0.75) AS q3, max({c})::DOUBLE AS max FROM policyholders""" for c in NUMERIC)


def insurance_level_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency and share of each level of the categorical columns."""
    return level_counts(read_table(spark, folder, "policyholders"), CATEGORICAL)


INSURANCE_LEVEL_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS level, count(*) AS n,
       count(*) / (SELECT count(*) FROM policyholders)::DOUBLE AS share FROM policyholders GROUP BY {c}"""
    for c in CATEGORICAL)


def insurance_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Age band and BMI band of each policyholder, bands closed on the left."""
    return read_table(spark, folder, "policyholders").select("policy_id", age_band().alias("age_band"),
                                                              bmi_band().alias("bmi_band"))


INSURANCE_BANDS_SQL = """
SELECT policy_id,
  CASE WHEN age < 31 THEN 'young_adult' WHEN age < 45 THEN 'middle_age' WHEN age >= 45 THEN 'elderly' END AS age_band,
  CASE WHEN bmi < 18.5 THEN 'underweight' WHEN bmi < 25 THEN 'normal' WHEN bmi < 30 THEN 'overweight'
       WHEN bmi >= 30 THEN 'obese' END AS bmi_band
FROM policyholders
"""


def insurance_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric columns, in one aggregate."""
    p = read_table(spark, folder, "policyholders")
    aggs = []
    for x in NUMERIC:
        for y in NUMERIC:
            both = F.col(x).isNotNull() & F.col(y).isNotNull()
            aggs += [F.count_if(both).alias(f"n_{x}_{y}"),
                     F.corr(F.col(x).cast("double"), F.col(y).cast("double")).alias(f"r_{x}_{y}")]
    wide = p.agg(*aggs)
    long = wide.select(F.explode(F.array(*[
        F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), F.col(f"n_{x}_{y}").alias("n"),
                 F.col(f"r_{x}_{y}").alias("r")) for x in NUMERIC for y in NUMERIC])).alias("c")).select("c.*")
    return long.withColumn("r", F.when(F.isnan("r"), None).otherwise(F.col("r")))


INSURANCE_CORRELATIONS_SQL = " UNION ALL ".join(
    f"""SELECT '{x}' AS x, '{y}' AS y, count(*) FILTER (WHERE {x} IS NOT NULL AND {y} IS NOT NULL) AS n,
       CASE WHEN isnan(corr({x}::DOUBLE, {y}::DOUBLE)) THEN NULL ELSE corr({x}::DOUBLE, {y}::DOUBLE) END AS r
       FROM policyholders""" for x in NUMERIC for y in NUMERIC)


def policyholder_outlier_filter(spark: SparkSession, folder: str, z: float = 3.0) -> DataFrame:
    """Rows with no numeric value more than z population sd from its mean."""
    p = read_table(spark, folder, "policyholders")
    s = p.agg(*[F.avg(c).alias(f"m_{c}") for c in NUMERIC], *[F.stddev_pop(c).alias(f"s_{c}") for c in NUMERIC])
    s = s.first()
    out = F.lit(False)
    for c in NUMERIC:
        sd = s[f"s_{c}"]
        if sd and sd > 0:
            out = out | F.coalesce(F.abs((F.col(c) - F.lit(s[f"m_{c}"])) / F.lit(sd)) > F.lit(z), F.lit(False))
    return p.filter(~out)


POLICYHOLDER_OUTLIER_FILTER_SQL = """
WITH s AS (SELECT avg(age) ma, stddev_pop(age) sa, avg(bmi) mb, stddev_pop(bmi) sb, avg(children) mc,
                  stddev_pop(children) sc, avg(charges) mh, stddev_pop(charges) sh FROM policyholders)
SELECT p.* FROM policyholders p, s
WHERE NOT (coalesce(abs((age - ma) / sa) > 3, false) OR coalesce(abs((bmi - mb) / sb) > 3, false)
        OR coalesce(abs((children - mc) / sc) > 3, false) OR coalesce(abs((charges - mh) / sh) > 3, false))
"""


def bmi_imputation(spark: SparkSession, folder: str, floor: bool = False) -> DataFrame:
    """Missing BMI filled with the interpolated median and, alternatively, the mean of known values."""
    p = read_table(spark, folder, "policyholders")
    med = exact_quantiles(p, "bmi", {"median": 0.5}).first()["q"]
    mean = p.agg(F.avg("bmi")).first()[0]
    if floor:
        med, mean = math.floor(med), math.floor(mean)
    return p.select("policy_id", F.coalesce("bmi", F.lit(float(med))).alias("bmi_median"),
                    F.coalesce("bmi", F.lit(float(mean))).alias("bmi_mean"), F.col("bmi").isNull().alias("was_missing"))


BMI_IMPUTATION_SQL = """
WITH s AS (SELECT median(bmi) AS med, avg(bmi) AS mean FROM policyholders)
SELECT policy_id, coalesce(bmi, med) AS bmi_median, coalesce(bmi, mean) AS bmi_mean, bmi IS NULL AS was_missing
FROM policyholders, s
"""


def age_rank_bands(spark: SparkSession, folder: str, cuts: list[int] | None = None) -> DataFrame:
    """Position in (age, policy_id) order and the band cut at the given positions."""
    p = read_table(spark, folder, "policyholders")
    if cuts is None:
        n = p.count()
        cuts = [n // 3, (5 * n) // 8]
    return rank_bands(p, ["age", "policy_id"], cuts).select("policy_id", "position", "band")


AGE_RANK_BANDS_SQL = """
WITH r AS (SELECT policy_id, row_number() OVER (ORDER BY age, policy_id) AS position FROM policyholders),
c AS (SELECT count(*) AS n FROM policyholders)
SELECT policy_id, position, CAST(CASE WHEN position <= n // 3 THEN 1 WHEN position <= (5 * n) // 8 THEN 2 ELSE 3 END
                                 AS INTEGER) AS band FROM r, c
"""


def smoker_sex_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Smoker by sex counts with row, column and grand totals."""
    return crosstab_margins(read_table(spark, folder, "policyholders"), "smoker", "sex")


SMOKER_SEX_CROSSTAB_SQL = """
WITH l AS (SELECT s.smoker, x.sex FROM (SELECT DISTINCT smoker FROM policyholders) s,
                                       (SELECT DISTINCT sex FROM policyholders) x),
c AS (SELECT l.smoker, l.sex, count(p.policy_id) AS n FROM l LEFT JOIN policyholders p
      ON p.smoker = l.smoker AND p.sex = l.sex GROUP BY l.smoker, l.sex)
SELECT smoker, sex, n FROM c
UNION ALL SELECT 'Sum', sex, sum(n)::BIGINT FROM c GROUP BY sex
UNION ALL SELECT smoker, 'Sum', sum(n)::BIGINT FROM c GROUP BY smoker
UNION ALL SELECT 'Sum', 'Sum', sum(n)::BIGINT FROM c
"""


def charges_histogram(spark: SparkSession, folder: str, bins: int = 30) -> DataFrame:
    """Equal-width histogram of charges per smoker level, edges shared across levels."""
    return histogram(read_table(spark, folder, "policyholders"), "charges", bins, ["smoker"])


CHARGES_HISTOGRAM_SQL = """
WITH e AS (SELECT min(charges) AS lo, max(charges) AS hi, (max(charges) - min(charges)) / 30 AS w FROM policyholders),
b AS (SELECT unnest(range(1, 31)) AS bin),
g AS (SELECT DISTINCT smoker FROM policyholders),
c AS (SELECT smoker, least(CAST(floor((charges - lo) / w) AS INTEGER) + 1, 30) AS bin, count(*) AS n
      FROM policyholders, e GROUP BY ALL)
SELECT g.smoker, CAST(b.bin AS INTEGER) AS bin, e.lo + (b.bin - 1) * e.w AS lo,
       CASE WHEN b.bin < 30 THEN e.lo + b.bin * e.w ELSE e.hi END AS hi, coalesce(c.n, 0) AS n
FROM g, b, e LEFT JOIN c ON c.smoker = g.smoker AND c.bin = b.bin
"""


def charges_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot numbers of charges per level of each factor."""
    return box_stats(_pairs(spark, folder), "value", ["factor", "level"])


def charges_anova_oneway(spark: SparkSession, folder: str) -> DataFrame:
    """Between and within sums of squares, F and p of charges for each factor."""
    return H.anova_oneway(_pairs(spark, folder))


def charges_welch_anova(spark: SparkSession, folder: str) -> DataFrame:
    """Welch's unequal-variance one-way test of charges for each factor."""
    return H.welch_anova(_pairs(spark, folder))


def charges_tukey_hsd(spark: SparkSession, folder: str) -> DataFrame:
    """Tukey honest significant differences of mean charges between level pairs of each factor."""
    return H.tukey_hsd(_pairs(spark, folder))


def charges_fligner_test(spark: SparkSession, folder: str) -> DataFrame:
    """Fligner-Killeen test of equal variance of charges for each factor."""
    return H.fligner_killeen(_pairs(spark, folder), "policy_id")


POLICYHOLDER_SCHEMA = ("policy_id bigint, age int, sex string, bmi double, children int, smoker string, "
                       "region string, charges double")


def read_policyholders_csv(spark: SparkSession, path: str) -> DataFrame:
    """Semicolon-separated policyholder file with a header; empty fields are NULL.

    The reader drops a leading byte-order mark and blank lines, so neither
    becomes part of a column name or a row.
    """
    from quarry.sources.tables import read_csv
    return read_csv(spark, path, POLICYHOLDER_SCHEMA, sep=";", header=True, mode="FAILFAST", null_value="")


# epochs of full-batch descent unrolled by a recursive query over the second moments
CHARGES_GD_LINEAR_SQL = """
WITH RECURSIVE b AS (
  SELECT min(age)::DOUBLE a0, max(age)::DOUBLE a1, min(bmi) b0, max(bmi) b1, min(charges) c0, max(charges) c1
  FROM policyholders WHERE bmi IS NOT NULL),
s AS (SELECT (age - a0) / (a1 - a0) AS x1, (bmi - b0) / (b1 - b0) AS x2, (charges - c0) / (c1 - c0) AS y
      FROM policyholders, b WHERE bmi IS NOT NULL),
m AS (SELECT count(*)::DOUBLE AS n, sum(x1) AS s1, sum(x2) AS s2, sum(y) AS sy, sum(x1 * x1) AS s11,
             sum(x1 * x2) AS s12, sum(x2 * x2) AS s22, sum(x1 * y) AS s1y, sum(x2 * y) AS s2y, sum(y * y) AS syy
      FROM s),
g(epoch, cost, w1, w2, b, stop) AS (
  SELECT 0, NULL::DOUBLE, 1.0::DOUBLE, 1.0::DOUBLE, 0.0::DOUBLE, false
  UNION ALL
  SELECT g.epoch + 1,
         (m.syy - 2 * (g.w1 * m.s1y + g.w2 * m.s2y + g.b * m.sy)
          + g.w1 * g.w1 * m.s11 + g.w2 * g.w2 * m.s22 + g.b * g.b * m.n
          + 2 * (g.w1 * g.w2 * m.s12 + g.w1 * g.b * m.s1 + g.w2 * g.b * m.s2)) / m.n,
         g.w1 - 0.01 * (-(2 / m.n) * (m.s1y - (g.w1 * m.s11 + g.w2 * m.s12 + g.b * m.s1))),
         g.w2 - 0.01 * (-(2 / m.n) * (m.s2y - (g.w1 * m.s12 + g.w2 * m.s22 + g.b * m.s2))),
         g.b - 0.01 * (-(2 / m.n) * (m.sy - (g.w1 * m.s1 + g.w2 * m.s2 + g.b * m.n))),
         g.cost IS NOT NULL AND abs((m.syy - 2 * (g.w1 * m.s1y + g.w2 * m.s2y + g.b * m.sy)
          + g.w1 * g.w1 * m.s11 + g.w2 * g.w2 * m.s22 + g.b * g.b * m.n
          + 2 * (g.w1 * g.w2 * m.s12 + g.w1 * g.b * m.s1 + g.w2 * g.b * m.s2)) / m.n - g.cost) < 1e-12
  FROM g, m WHERE g.epoch < 500 AND NOT g.stop)
SELECT CAST(epoch AS INTEGER) AS epoch, cost, w1, w2, b FROM g WHERE epoch >= 1
"""


def _box_sql() -> str:
    factors = {"sex": "sex", "smoker": "smoker", "region": "region", "children": "CAST(children AS VARCHAR)",
               "age_band": "CASE WHEN age < 31 THEN 'young_adult' WHEN age < 45 THEN 'middle_age' "
                           "WHEN age >= 45 THEN 'elderly' END"}
    pairs = " UNION ALL ".join(f"SELECT '{f}' AS factor, {e} AS level, charges AS v FROM policyholders"
                               for f, e in factors.items())
    return f"""
WITH p AS ({pairs}),
r AS (SELECT factor, level, v, row_number() OVER (PARTITION BY factor, level ORDER BY v) AS i,
             count(*) OVER (PARTITION BY factor, level) AS n FROM p WHERE v IS NOT NULL),
d AS (SELECT DISTINCT factor, level, n, floor((n + 3) / 2) / 2 AS n4 FROM r),
h AS (SELECT d.factor, d.level, d.n,
        (SELECT (min(v) FILTER (WHERE i = floor(d.n4)) + min(v) FILTER (WHERE i = ceil(d.n4))) / 2
         FROM r WHERE r.factor = d.factor AND r.level = d.level) AS lh,
        (SELECT (min(v) FILTER (WHERE i = floor((d.n + 1) / 2)) + min(v) FILTER (WHERE i = ceil((d.n + 1) / 2))) / 2
         FROM r WHERE r.factor = d.factor AND r.level = d.level) AS med,
        (SELECT (min(v) FILTER (WHERE i = floor(d.n + 1 - d.n4)) + min(v) FILTER (WHERE i = ceil(d.n + 1 - d.n4))) / 2
         FROM r WHERE r.factor = d.factor AND r.level = d.level) AS uh
      FROM d)
SELECT h.factor, h.level, h.n,
       min(r.v) FILTER (WHERE r.v >= h.lh - 1.5 * (h.uh - h.lh)) AS lower_whisker, h.lh AS lower_hinge,
       h.med AS median, h.uh AS upper_hinge, max(r.v) FILTER (WHERE r.v <= h.uh + 1.5 * (h.uh - h.lh)) AS upper_whisker,
       h.med - 1.58 * (h.uh - h.lh) / sqrt(h.n) AS notch_low, h.med + 1.58 * (h.uh - h.lh) / sqrt(h.n) AS notch_high,
       count(*) FILTER (WHERE r.v < h.lh - 1.5 * (h.uh - h.lh) OR r.v > h.uh + 1.5 * (h.uh - h.lh)) AS n_outliers
FROM h JOIN r ON r.factor = h.factor AND r.level = h.level
GROUP BY h.factor, h.level, h.n, h.lh, h.med, h.uh
"""


CHARGES_BOX_STATS_SQL = _box_sql()
