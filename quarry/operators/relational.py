"""Relational helpers: size-checked broadcast joins, frequency tables, crosstabs, histograms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_MAX_ROWS = 2_000_000


def is_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; stops counting just past the bound."""
    return df.limit(max_rows + 1).count() <= max_rows


def join_lookup(df: DataFrame, lookup: DataFrame, on, how: str = "inner",
                max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join to a lookup table, broadcasting it only when its row count is proven small.

    Beyond the bound the join is left to the planner (sort-merge or shuffled hash,
    with adaptive skew splitting).
    """
    side = F.broadcast(lookup) if is_small(lookup, max_rows) else lookup
    return df.join(side, on, how)


def find_one(df: DataFrame, predicate: Column, order: list) -> DataFrame:
    """The first row matching ``predicate`` in ``order`` (a top-1, never a full sort)."""
    return df.filter(predicate).orderBy(*order).limit(1)


def where_like(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """Case-insensitive SQL wildcard match (``%`` and ``_``)."""
    return df.filter(F.col(col).ilike(pattern))


def attach(df: DataFrame, other: DataFrame, key: list[str]) -> DataFrame:
    """Put two frames side by side on a key (full outer), instead of by row position."""
    return df.join(other, key, "full")


def stack_labelled(frames: dict[str, DataFrame], label: str = "source") -> DataFrame:
    """Concatenate frames, keeping duplicates, with a column naming each row's source."""
    out = None
    for name, frame in frames.items():
        part = frame.withColumn(label, F.lit(name))
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out


def level_counts(df: DataFrame, columns: list[str], total: int | None = None) -> DataFrame:
    """(column_name, level, n, share) for every level of each column, levels as text.

    All columns are counted in one pass: rows are unpivoted to (column, level)
    pairs and aggregated with map-side combine.
    """
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("level")) for c in columns
    ])).alias("p")).select("p.*")
    counts = pairs.groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("n"))
    n_rows = df.count() if total is None else total
    return counts.withColumn("share", F.col("n") / F.lit(float(n_rows)))


def crosstab_margins(df: DataFrame, a: str, b: str, total_label: str = "Sum",
                     extra: dict[str, Column] | None = None) -> DataFrame:
    """Zero-filled two-way counts of observed levels plus row, column and grand totals.

    ``extra`` adds further sum-able measures per cell (each a column of 0/1 or counts).
    """
    measures = {"n": F.lit(1), **(extra or {})}
    cells = df.groupBy(a, b).agg(*[F.sum(m).alias(k) for k, m in measures.items()])
    # grid of observed levels: one row of the two level sets, exploded twice
    levels = cells.agg(F.collect_set(F.struct(F.col(a).alias("v"))).alias("_la"),
                       F.collect_set(F.struct(F.col(b).alias("v"))).alias("_lb"))
    grid = (levels.select(F.explode("_la").alias("_x"), "_lb")
                  .select(F.col("_x.v").alias(a), F.explode("_lb").alias("_y"))
                  .select(a, F.col("_y.v").alias(b)))
    full = grid.join(cells, [a, b], "left").fillna(0, subset=list(measures))
    cube = full.cube(a, b).agg(*[F.sum(k).alias(k) for k in measures],
                               F.grouping_id().alias("_g"))
    return cube.select(
        F.when(F.col("_g").bitwiseAND(2) > 0, F.lit(total_label)).otherwise(F.col(a).cast("string")).alias(a),
        F.when(F.col("_g").bitwiseAND(1) > 0, F.lit(total_label)).otherwise(F.col(b).cast("string")).alias(b),
        *[F.col(k).cast("bigint").alias(k) for k in measures])


def histogram(df: DataFrame, value: str, bins: int, by: list[str]) -> DataFrame:
    """Equal-width bins over [min, max] of all rows, shared across groups, empty bins as 0.

    Bin i (1-based) holds lo <= v < hi; the last bin also holds the maximum.
    """
    spark = df.sparkSession
    stats = df.agg(F.min(value).cast("double").alias("lo"), F.max(value).cast("double").alias("hi")).first()
    lo, hi = stats["lo"], stats["hi"]
    width = (hi - lo) / bins if hi is not None and hi > lo else 1.0
    v = F.col(value).cast("double")
    idx = F.least(F.floor((v - F.lit(lo)) / F.lit(width)).cast("int") + F.lit(1), F.lit(bins))
    counted = (df.filter(F.col(value).isNotNull()).withColumn("bin", idx)
                 .groupBy(*by, "bin").agg(F.count(F.lit(1)).alias("n")))
    edges = spark.createDataFrame([(i, lo + (i - 1) * width, lo + i * width if i < bins else hi)
                                   for i in range(1, bins + 1)], "bin int, lo double, hi double")
    groups = df.select(*by).distinct().withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    grid = groups.join(F.broadcast(edges), "bin")  # edges: one row per bin
    return (grid.join(counted, [*by, "bin"], "left").fillna(0, subset=["n"])
                .select(*by, "bin", "lo", "hi", F.col("n").cast("bigint")))
