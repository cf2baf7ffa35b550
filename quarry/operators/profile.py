"""Profiling: exact order statistics, quantiles, box-plot numbers and column summaries.

Exact quantiles never buffer a group's values in one task: values are ranked by
a range-partitioned sort (``position_within``), the wanted positions are derived
from the group counts, and only the rows at those positions are joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.ordering import position_within


def unpivot_columns(df: DataFrame, columns: dict[str, Column], keep: list[str] | None = None,
                    name: str = "column_name", value: str = "value") -> DataFrame:
    """Long form: one row per (input row, column) with the column's name and value."""
    keep = keep or []
    return df.select(*keep, F.explode(F.array(*[
        F.struct(F.lit(k).alias(name), c.cast("double").alias(value)) for k, c in columns.items()
    ])).alias("_q_u")).select(*keep, f"_q_u.{name}", f"_q_u.{value}")


def _pick(df: DataFrame, value: str, by: list[str], requests: DataFrame) -> DataFrame:
    """Interpolated order statistics; ``requests`` has (by..., stat, lo, hi, frac), positions 1-based."""
    ranked = position_within(df.filter(F.col(value).isNotNull()), by, [value], name="_q_pos")
    wanted = requests.select(*by, "stat", "frac", F.explode(F.array(
        F.struct(F.lit("lo").alias("which"), F.col("lo").alias("_q_pos")),
        F.struct(F.lit("hi").alias("which"), F.col("hi").alias("_q_pos")))).alias("_w")).select(
        *by, "stat", "frac", "_w.which", "_w._q_pos")
    hits = wanted.join(ranked.select(*by, "_q_pos", F.col(value).alias("_v")), [*by, "_q_pos"], "inner")
    return hits.groupBy(*by, "stat").agg(
        F.max(F.when(F.col("which") == "lo", F.col("_v"))).alias("_lo"),
        F.max(F.when(F.col("which") == "hi", F.col("_v"))).alias("_hi"),
        F.first("frac").alias("_f")).select(
        *by, "stat", (F.col("_lo") + F.col("_f") * (F.col("_hi") - F.col("_lo"))).alias("q"))


def group_counts(df: DataFrame, value: str, by: list[str]) -> DataFrame:
    return df.filter(F.col(value).isNotNull()).groupBy(*by).agg(F.count(F.lit(1)).alias("n"))


def exact_quantiles(df: DataFrame, value: str, probs: dict[str, float], by: list[str] | None = None) -> DataFrame:
    """Quantiles with linear interpolation at position p*(n-1) (zero-based) of the sorted non-null values.

    Returns (by..., stat, q) with one row per group and named probability.
    """
    if not by:
        return exact_quantiles(df.withColumn("_q_all", F.lit(0)), value, probs, ["_q_all"]).drop("_q_all")
    counts = group_counts(df, value, by)
    reqs = None
    for stat, p in probs.items():
        h = F.lit(float(p)) * (F.col("n") - F.lit(1))
        r = counts.select(*by, F.lit(stat).alias("stat"), (F.floor(h) + 1).cast("long").alias("lo"),
                          (F.ceil(h) + 1).cast("long").alias("hi"), (h - F.floor(h)).alias("frac"))
        reqs = r if reqs is None else reqs.unionByName(r)
    return _pick(df, value, by, reqs)


def fivenum(df: DataFrame, value: str, by: list[str] | None = None) -> DataFrame:
    """Tukey's five numbers per group: min, lower hinge, median, upper hinge, max (rows: stat, q)."""
    if not by:
        return fivenum(df.withColumn("_q_all", F.lit(0)), value, ["_q_all"]).drop("_q_all")
    counts = group_counts(df, value, by)
    n = F.col("n")
    n4 = F.floor((n + F.lit(3)) / F.lit(2)) / F.lit(2)
    depths = {"min": F.lit(1.0), "lower_hinge": n4, "median": (n + F.lit(1)) / F.lit(2),
              "upper_hinge": n + F.lit(1) - n4, "max": n.cast("double")}
    reqs = None
    for stat, d in depths.items():
        r = counts.select(*by, F.lit(stat).alias("stat"), F.floor(d).cast("long").alias("lo"),
                          F.ceil(d).cast("long").alias("hi"),
                          F.when(F.floor(d) != F.ceil(d), F.lit(0.5)).otherwise(F.lit(0.0)).alias("frac"))
        reqs = r if reqs is None else reqs.unionByName(r)
    return _pick(df, value, by, reqs)


def describe(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, missing, mean, sample sd, min, quartiles and max per numeric column."""
    long = unpivot_columns(df, {c: F.col(c) for c in columns})
    stats = long.groupBy("column_name").agg(
        F.count("value").alias("n"), F.count_if(F.col("value").isNull()).alias("n_missing"),
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    qs = exact_quantiles(long, "value", {"q1": 0.25, "median": 0.5, "q3": 0.75}, ["column_name"])
    wide = qs.groupBy("column_name").pivot("stat", ["q1", "median", "q3"]).agg(F.first("q"))
    return stats.join(wide, "column_name", "left").select(
        "column_name", "n", "n_missing", "mean", "sd", "min", "q1", "median", "q3", "max")


def box_stats(pairs: DataFrame, value: str, by: list[str]) -> DataFrame:
    """Hinges, 1.5 IQR whiskers, notches and outlier counts per group."""
    five = fivenum(pairs, value, by)
    wide = five.groupBy(*by).pivot("stat", ["lower_hinge", "median", "upper_hinge"]).agg(F.first("q"))
    h = F.col("upper_hinge") - F.col("lower_hinge")
    wide = wide.withColumns({"_lo_fence": F.col("lower_hinge") - F.lit(1.5) * h,
                             "_hi_fence": F.col("upper_hinge") + F.lit(1.5) * h})
    v = F.col(value)
    joined = pairs.filter(v.isNotNull()).join(wide, by, "inner")
    agg = joined.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.when(v >= F.col("_lo_fence"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("_hi_fence"), v)).alias("upper_whisker"),
        F.count_if((v < F.col("_lo_fence")) | (v > F.col("_hi_fence"))).alias("_n_out0"))
    out = wide.join(agg, by, "inner")
    iqr = F.col("upper_hinge") - F.col("lower_hinge")
    notch = F.lit(1.58) * iqr / F.sqrt(F.col("n"))
    return out.select(
        *by, "n", "lower_whisker", "lower_hinge", "median", "upper_hinge", "upper_whisker",
        (F.col("median") - notch).alias("notch_low"), (F.col("median") + notch).alias("notch_high"),
        F.col("_n_out0").alias("n_outliers"))


def null_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """(column_name, n_missing, has_missing) for every column, counted in one pass."""
    columns = columns or df.columns
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    long = wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n_missing")) for c in columns])).alias("x"))
    return long.select("x.*").withColumn("has_missing", F.col("n_missing") > 0)


def describe_categorical(df: DataFrame, columns: list[str], by: list[str] | None = None) -> DataFrame:
    """Count, number of distinct levels, the most frequent level and its frequency per column and group.

    Ties for the top level go to the smaller level text.
    """
    by = by or []
    long = df.select(*by, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("level")) for c in columns
    ])).alias("x")).select(*by, "x.column_name", "x.level").filter(F.col("level").isNotNull())
    freq = long.groupBy(*by, "column_name", "level").agg(F.count(F.lit(1)).alias("f"))
    return freq.groupBy(*by, "column_name").agg(
        F.sum("f").alias("count"), F.count(F.lit(1)).alias("unique"),
        F.min_by(F.struct(F.col("f"), F.col("level")), F.struct(-F.col("f"), F.col("level"))).alias("_top")) \
        .select(*by, "column_name", "count", "unique", F.col("_top.level").alias("top"),
                F.col("_top.f").alias("freq"))


def profile_table(df: DataFrame) -> DataFrame:
    """Per column: type, non-null count, missing count, distinct count, and min and max as text."""
    types = dict(df.dtypes)
    aggs = []
    for c in df.columns:
        aggs += [F.count(c).alias(f"n_{c}"), F.count_if(F.col(c).isNull()).alias(f"m_{c}"),
                 F.count_distinct(c).alias(f"d_{c}")]
        if not types[c].startswith(("array", "map", "struct")):
            aggs += [F.min(c).cast("string").alias(f"lo_{c}"), F.max(c).cast("string").alias(f"hi_{c}")]
        else:
            aggs += [F.lit(None).cast("string").alias(f"lo_{c}"), F.lit(None).cast("string").alias(f"hi_{c}")]
    wide = df.agg(*aggs)
    long = wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(types[c]).alias("type"), F.col(f"n_{c}").alias("n"),
                 F.col(f"m_{c}").alias("n_missing"), F.col(f"d_{c}").alias("n_distinct"),
                 F.col(f"lo_{c}").alias("min"), F.col(f"hi_{c}").alias("max")) for c in df.columns])).alias("x"))
    return long.select("x.*")
