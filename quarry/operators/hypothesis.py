"""Hypothesis tests over groups: one-way ANOVA, Welch, Tukey HSD, Fligner-Killeen, t tests.

Inputs are long tables of (factor, level, value) so one pass serves every factor.
Group moments are partial aggregates; the per-factor statistics are aggregates
over the small group table; p-values come from Arrow-batched distribution UDFs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions import distributions as D
from quarry.operators.ordering import position_within
from quarry.operators.profile import exact_quantiles


def factor_pairs(df: DataFrame, value: str, factors: dict, keep: list[str] | None = None) -> DataFrame:
    """(factor, level, value) rows: each input row once per factor, levels as text."""
    keep = keep or []
    return df.select(*keep, F.col(value).cast("double").alias("value"), F.explode(F.array(*[
        F.struct(F.lit(name).alias("factor"), col.cast("string").alias("level")) for name, col in factors.items()
    ])).alias("_f")).select(*keep, "_f.factor", "_f.level", "value")


def group_moments(pairs: DataFrame) -> DataFrame:
    return (pairs.filter(F.col("value").isNotNull()).groupBy("factor", "level")
                 .agg(F.count(F.lit(1)).alias("n_g"), F.avg("value").alias("mean_g"),
                      F.var_samp("value").alias("var_g"), F.sum("value").alias("sum_g")))


def _factor_totals(groups: DataFrame) -> DataFrame:
    return groups.groupBy("factor").agg(
        F.sum("n_g").alias("N"), F.count(F.lit(1)).alias("k"),
        (F.sum("sum_g") / F.sum("n_g")).alias("grand"))


def anova_oneway(pairs: DataFrame) -> DataFrame:
    g = group_moments(pairs)
    t = _factor_totals(g)
    per = g.join(t, "factor").groupBy("factor").agg(
        F.sum(F.col("n_g") * (F.col("mean_g") - F.col("grand")) ** 2).alias("ss_b"),
        F.sum(F.coalesce((F.col("n_g") - 1) * F.col("var_g"), F.lit(0.0))).alias("ss_w"),
        F.first("N").alias("N"), F.first("k").alias("k"))
    per = per.withColumns({"df_b": (F.col("k") - 1).cast("int"), "df_w": (F.col("N") - F.col("k")).cast("int")})
    per = per.withColumns({"ms_b": F.col("ss_b") / F.col("df_b"), "ms_w": F.col("ss_w") / F.col("df_w")})
    per = per.withColumn("f", F.col("ms_b") / F.col("ms_w"))
    per = per.withColumn("p", D.f_sf_udf(F.col("f"), F.col("df_b").cast("double"), F.col("df_w").cast("double")))
    between = per.select("factor", F.lit("between").alias("source"), F.col("df_b").alias("df"),
                         F.col("ss_b").alias("ss"), F.col("ms_b").alias("ms"), F.col("f").alias("f_value"),
                         F.col("p").alias("p_value"))
    within = per.select("factor", F.lit("within").alias("source"), F.col("df_w").alias("df"),
                        F.col("ss_w").alias("ss"), F.col("ms_w").alias("ms"),
                        F.lit(None).cast("double").alias("f_value"), F.lit(None).cast("double").alias("p_value"))
    return between.unionByName(within)


def welch_anova(pairs: DataFrame) -> DataFrame:
    g = group_moments(pairs).withColumn("w", F.try_divide("n_g", "var_g"))
    sums = g.groupBy("factor").agg(F.sum("w").alias("sw"), (F.sum(F.col("w") * F.col("mean_g")) / F.sum("w"))
                                   .alias("m"), F.count(F.lit(1)).alias("k"))
    per = g.join(sums, "factor").groupBy("factor").agg(
        F.first("k").alias("k"), F.count("w").alias("weighted"),
        F.sum(F.col("w") * (F.col("mean_g") - F.col("m")) ** 2).alias("_a"),
        F.sum((1 - F.col("w") / F.col("sw")) ** 2 / (F.col("n_g") - 1)).alias("L"))
    k = F.col("k").cast("double")
    a = F.col("_a") / (k - 1)
    stat = a / (1 + 2 * (k - 2) * F.col("L") / (k * k - 1))
    df2 = (k * k - 1) / (3 * F.col("L"))
    # A level without variance has no weight, and its factor no statistic.
    stat, df2 = (F.when(F.col("weighted") == F.col("k"), x) for x in (stat, df2))
    out = per.select("factor", stat.alias("statistic"), (k - 1).alias("df1"), df2.alias("df2"))
    return out.withColumn("p_value", D.f_sf_udf("statistic", "df1", "df2"))


def tukey_hsd(pairs: DataFrame, level: float = 0.95) -> DataFrame:
    g = group_moments(pairs)
    aov = anova_oneway(pairs).filter(F.col("source") == "within").select(
        "factor", F.col("ms").alias("mse"), F.col("df").alias("df_w"))
    k = g.groupBy("factor").agg(F.count(F.lit(1)).alias("k"))
    a = g.select("factor", F.col("level").alias("level_a"), F.col("n_g").alias("n_a"), F.col("mean_g").alias("m_a"))
    b = g.select("factor", F.col("level").alias("level_b"), F.col("n_g").alias("n_b"), F.col("mean_g").alias("m_b"))
    # one row per pair of levels of a factor: the table being joined holds one row per level
    pairs_ab = a.join(b, "factor").filter(F.col("level_a") < F.col("level_b")).join(aov, "factor").join(k, "factor")
    se = F.sqrt(F.col("mse") / 2 * (1 / F.col("n_a") + 1 / F.col("n_b")))
    out = pairs_ab.withColumns({"diff": F.col("m_b") - F.col("m_a"), "se": se})
    out = out.withColumn("q", D.qtukey_udf(F.lit(level), F.col("k").cast("double"), F.col("df_w").cast("double")))
    out = out.withColumn("p_adj", D.ptukey_sf_udf(F.abs("diff") / F.col("se"), F.col("k").cast("double"),
                                                  F.col("df_w").cast("double")))
    return out.select("factor", "level_a", "level_b", "diff", (F.col("diff") - F.col("q") * F.col("se")).alias("lwr"),
                      (F.col("diff") + F.col("q") * F.col("se")).alias("upr"), "p_adj")


def fligner_killeen(pairs: DataFrame, key: str) -> DataFrame:
    """Fligner-Killeen: ranks of |x - group median| scored by normal quantiles, chi-square on k-1 df."""
    pairs = pairs.filter(F.col("value").isNotNull())
    med = exact_quantiles(pairs, "value", {"median": 0.5}, ["factor", "level"]).select(
        "factor", "level", F.col("q").alias("med"))
    a = pairs.join(med, ["factor", "level"]).withColumn("a", F.abs(F.col("value") - F.col("med")))
    ranked = position_within(a, ["factor"], ["a", key], name="pos")
    ties = ranked.groupBy("factor", "a").agg(((F.min("pos") + F.max("pos")) / 2.0).alias("r"))
    totals = ranked.groupBy("factor").agg(F.count(F.lit(1)).alias("N"))
    scored = ranked.join(ties, ["factor", "a"]).join(totals, "factor")
    scored = scored.withColumn("s", D.norm_ppf_udf((1 + F.col("r") / (F.col("N") + 1)) / 2))
    overall = scored.groupBy("factor").agg(F.avg("s").alias("ms"), F.var_samp("s").alias("vs"))
    groups = scored.groupBy("factor", "level").agg(F.count(F.lit(1)).alias("n_g"), F.avg("s").alias("mg"))
    stat = groups.join(overall, "factor").groupBy("factor").agg(
        (F.sum(F.col("n_g") * (F.col("mg") - F.col("ms")) ** 2) / F.first("vs")).alias("statistic"),
        (F.count(F.lit(1)) - 1).cast("int").alias("df"))
    return stat.withColumn("p_value", D.chi2_sf_udf("statistic", F.col("df").cast("double")))


def one_sample_t(df: DataFrame, value, mu: float = 0.0, level: float = 0.95) -> DataFrame:
    v = F.col(value) if isinstance(value, str) else value
    s = df.agg(F.count(v).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("sd"))
    se = F.col("sd") / F.sqrt(F.col("n"))
    s = s.withColumns({"t": (F.col("mean") - F.lit(mu)) / se, "df": (F.col("n") - 1).cast("bigint"), "_se": se})
    s = s.withColumns({"p_value": D.t_two_sided_udf("t", F.col("df").cast("double")),
                       "_tq": D.t_ppf_udf(F.lit((1 + level) / 2), F.col("df").cast("double"))})
    return s.select("n", "mean", "t", "df", "p_value", (F.col("mean") - F.col("_tq") * F.col("_se")).alias("ci_low"),
                    (F.col("mean") + F.col("_tq") * F.col("_se")).alias("ci_high"))
