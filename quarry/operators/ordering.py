"""Row order on a distributed table: global positions, bands, samples, splits and folds.

Spark rows have no order, so every operator here takes an explicit ordering that
ends in a unique key.  Positions are computed without a single-partition window:
the table is range-partitioned on the ordering (the range partitioner samples the
whole sort key, so a hot leading value is spread over several partitions), each
partition is sorted, a row's index inside its partition comes from
``monotonically_increasing_id``, and partition offsets come from a tiny count
table that is broadcast (its size is the partition count).  The sorted rows are
written once and counted from there: a second range partitioning would draw its
own boundaries, and offsets counted from it would not fit the rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.keys import hash64
from quarry.session import materialize


def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def global_position(df: DataFrame, order, name: str = "position", partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order`` (which must be total)."""
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n_parts, *_cols(order))
                .sortWithinPartitions(*_cols(order))
                .withColumn("_q_pid", F.spark_partition_id())
                .withColumn("_q_mid", F.monotonically_increasing_id()))
    ranged = materialize(ranged, "positions")
    counts = ranged.groupBy("_q_pid").agg(F.count(F.lit(1)).alias("_q_n"))
    offsets = counts.select(
        "_q_pid",
        (F.sum("_q_n").over(Window.orderBy("_q_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_q_off"))
    offsets = offsets.select("_q_pid", F.coalesce("_q_off", F.lit(0)).alias("_q_off"))
    local_index = F.col("_q_mid") - F.shiftleft(F.col("_q_pid").cast("long"), 33)
    return (ranged.join(F.broadcast(offsets), "_q_pid")
                  .withColumn(name, F.col("_q_off") + local_index + F.lit(1))
                  .drop("_q_pid", "_q_mid", "_q_off"))


def position_within(df: DataFrame, group: list[str], order, name: str = "position") -> DataFrame:
    """1-based position inside each group, from one global ordering and per-group offsets.

    Works for groups of any size: a group holding a third of the rows is still
    spread over many range partitions.
    """
    ranked = global_position(df, [*group, *order], name="_q_gpos")
    starts = ranked.groupBy(*group).agg(F.min("_q_gpos").alias("_q_start"))
    return (ranked.join(starts, group, "inner")
                  .withColumn(name, F.col("_q_gpos") - F.col("_q_start") + F.lit(1))
                  .drop("_q_gpos", "_q_start"))


def rank_bands(df: DataFrame, order, cuts: list[int], position: str = "position", band: str = "band") -> DataFrame:
    """Sort, then label bands: 1 up to the first cut position, 2 up to the second, ..."""
    out = global_position(df, order, name=position)
    expr = None
    for i, cut in enumerate(cuts):
        cond = F.col(position) <= F.lit(int(cut))
        expr = F.when(cond, F.lit(i + 1)) if expr is None else expr.when(cond, F.lit(i + 1))
    expr = F.lit(len(cuts) + 1) if expr is None else expr.otherwise(F.lit(len(cuts) + 1))
    return out.withColumn(band, expr.cast("int"))


def sample_rows(df: DataFrame, n: int, seed: int) -> DataFrame:
    """n rows without replacement, each row equally likely, fixed by the seed alone.

    Each row draws a seeded hash of its own content; the n smallest draws win.
    ``orderBy().limit()`` plans as a per-partition top-n plus a merge of n rows per
    partition, so nothing larger than n rows per task is ever gathered.
    """
    cols = df.columns
    return (df.withColumn("_q_draw", hash64(seed, *cols))
              .orderBy("_q_draw", *cols)
              .limit(int(n))
              .drop("_q_draw"))


def split_test_flags(df: DataFrame, key: str, test_size: float, seed: int, flag: str = "is_test") -> DataFrame:
    """Exactly ``ceil(test_size * n)`` test rows, chosen by a seeded hash of the key."""
    n = df.count()
    m = int(math.ceil(test_size * n))
    ranked = global_position(df.withColumn("_q_draw", hash64(seed, key)), ["_q_draw", key], name="_q_pos")
    return ranked.withColumn(flag, F.col("_q_pos") <= F.lit(m)).drop("_q_draw", "_q_pos")


def allocate_stratified(counts: dict, test_size: float) -> dict:
    """Per-class test counts that total ceil(test_size * n), each within 1 of test_size * n_c."""
    total = sum(counts.values())
    target = int(math.ceil(test_size * total))
    exact = {c: test_size * n for c, n in counts.items()}
    alloc = {c: int(math.floor(v)) for c, v in exact.items()}
    short = target - sum(alloc.values())
    order = sorted(counts, key=lambda c: (-(exact[c] - alloc[c]), str(c)))
    for c in order[:max(short, 0)]:
        alloc[c] += 1
    return alloc


def stratified_test_flags(df: DataFrame, key: str, label: str, test_size: float, seed: int,
                          flag: str = "is_test") -> DataFrame:
    """Test rows drawn per class so class shares are kept; the seed alone fixes the split."""
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    alloc = allocate_stratified(counts, test_size)
    spark = df.sparkSession
    alloc_df = spark.createDataFrame([(k, int(v)) for k, v in alloc.items()],
                                     f"{label} {df.schema[label].dataType.simpleString()}, _q_m long")
    ranked = position_within(df.withColumn("_q_draw", hash64(seed, key)), [label], ["_q_draw", key], name="_q_pos")
    return (ranked.join(F.broadcast(alloc_df), [label], "left")
                  .withColumn(flag, F.col("_q_pos") <= F.col("_q_m"))
                  .drop("_q_draw", "_q_pos", "_q_m"))


def contiguous_fold(place: str, n: int, k: int) -> Column:
    """The fold, from 0, of the zero-based position ``place`` among ``n`` rows cut into ``k`` contiguous folds.

    The first ``n mod k`` folds hold one row more than the others.
    """
    size, longer = divmod(n, k)
    in_longer = longer * (size + 1)
    at = F.col(place)
    return F.when(at < in_longer, F.floor(at / (size + 1))).otherwise(
        longer + F.floor((at - in_longer) / max(size, 1))).cast("int")


def kfold_assign(df: DataFrame, label: str, order: str, k: int, fold: str = "fold") -> DataFrame:
    """Class-balanced folds: zero-based position within the label, in ``order``, mod k."""
    ranked = position_within(df, [label], [order], name="_q_pos")
    return ranked.withColumn(fold, ((F.col("_q_pos") - 1) % F.lit(k)).cast("int")).drop("_q_pos")


def bootstrap_counts(df: DataFrame, key: str, members: int, size: int, seed: int, name: str = "draws") -> DataFrame:
    """Bootstrap samples of exactly ``size`` rows each, drawn with replacement, for ``members`` models at once.

    Adds an array that says how often each member drew the row.  Every draw is a seeded hash that hits a
    position in the order of ``key``, so the samples depend on neither partitions nor earlier draws.
    """
    ranked = global_position(df, [key], name="_q_pos")
    n = df.count()
    draws = df.sparkSession.range(members * size).select(
        (F.col("id") % members).cast("int").alias("member"),
        (F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(max(n, 1))) + 1).alias("_q_pos")).repartition("_q_pos")  # for both counts
    counts = draws.groupBy("_q_pos", "member").count().groupBy("_q_pos").agg(
        F.map_from_entries(F.collect_list(F.struct("member", "count"))).alias("_q_drawn"))
    each = F.transform(F.sequence(F.lit(0), F.lit(members - 1)),
                       lambda m: F.coalesce(F.try_element_at("_q_drawn", m), F.lit(0)).cast("double"))
    return ranked.join(counts, "_q_pos", "left").withColumn(name, each).drop("_q_pos", "_q_drawn")
