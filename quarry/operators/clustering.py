"""Distances between samples and hierarchical clustering, as tables of sample pairs.

The number of pairs grows with the square of the samples, so no step gathers them:
sums over features are made for one pair of sample blocks and one share of the features at a time,
clusters merge in rounds of joins, and a tree is cut by following its links.
"""

from __future__ import annotations

import functools
import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.ordering import global_position
from quarry.session import materialize

#: Samples of a block, and about how many features two blocks are multiplied over at once.
BLOCK = 256
FEATURES = 4_000
SUMS = ["n", "sum_a", "sum_b", "sum_aa", "sum_bb", "sum_ab"]


def sample_pair_sums(long: DataFrame, samples: DataFrame, feature: str, sample: str, value: str,
                     missing: float | None = None, block: int = BLOCK) -> DataFrame:
    """Sums over features of the values of every two samples ``a`` < ``b``: count, sums, squares and products.

    ``samples`` lists the samples; values of others are left out, and a sample without values is kept.
    A feature counts where both samples have a value; with ``missing``, every
    feature counts and absent values are read as that number.  ``long`` has one row per feature and sample.
    """
    numbered = materialize(global_position(samples.select(F.col(sample).alias("name")).distinct(), ["name"], "i")
                           .select("name", (F.col("i") - 1).alias("i")), "samples")
    n = numbered.count()
    places = numbered.select(F.col("name").alias(sample), F.floor(F.col("i") / block).cast("int").alias("block"),
                             (F.col("i") % block).cast("int").alias("at"))
    values = long.select(F.col(feature).alias("feature"), sample, F.col(value).cast("double").alias("v")).join(places, sample)
    # one empty cell for each sample keeps those without values in the result
    empty = places.select(F.lit(None).cast("string").alias("feature"), F.lit(None).cast("double").alias("v"), "block", "at")
    cells = materialize(values.select("feature", "v", "block", "at").unionByName(empty)
                        .groupBy("feature", "block").agg(F.collect_list("at").alias("at"),
                                                         F.collect_list(F.coalesce("v", F.lit(math.nan))).alias("v")), "cells")
    shares = max(1, math.ceil(cells.select("feature").distinct().count() / FEATURES))

    def multiply(key: tuple, table: pa.Table) -> pa.Table:
        first, second = key[0].as_py(), key[1].as_py()
        row, names = pd.factorize(table["feature"].to_pandas(), use_na_sentinel=False)
        own = table["block"].to_numpy()
        row, own = (np.repeat(x, table["at"].combine_chunks().value_lengths().to_numpy()) for x in (row, own))
        at, v = (table[c].combine_chunks().flatten().to_numpy() for c in ("at", "v"))

        def side(which: int) -> tuple[np.ndarray, np.ndarray]:
            x, here = np.full((len(names), block), np.nan), own == which
            x[row[here], at[here]] = v[here]
            present = np.isfinite(x)
            if missing is None:
                return np.where(present, x, 0.0), present.astype(float)
            return np.where(present, x, missing), np.ones_like(x)

        (x, in_x), (y, in_y) = side(first), side(second)
        a, b = first * block + np.arange(block)[:, None], second * block + np.arange(block)[None, :]
        wanted = (a < b) & (b < n)
        sums = (in_x.T @ in_y, x.T @ in_y, in_x.T @ y, (x * x).T @ in_y, in_x.T @ (y * y), x.T @ y)
        return pa.table({"i": np.broadcast_to(a, wanted.shape)[wanted], "j": np.broadcast_to(b, wanted.shape)[wanted],
                         **{name: s[wanted] for name, s in zip(SUMS, sums)}})

    meetings = cells.select("*", F.explode(F.sequence(F.lit(0), F.lit(max(math.ceil(n / block) - 1, 0)))).alias("other")).select(
        F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"),
        F.pmod(F.xxhash64("feature"), F.lit(shares)).alias("share"), "feature", "block", "at", "v")
    sums = (meetings.groupBy("first", "second", "share")
            .applyInArrow(multiply, "i long, j long, " + ", ".join(f"{name} double" for name in SUMS))
            .groupBy("i", "j").agg(*[F.sum(name).alias(name) for name in SUMS]))
    return (sums.join(numbered.select("i", F.col("name").alias("a")), "i")
            .join(numbered.select(F.col("i").alias("j"), F.col("name").alias("b")), "j").select("a", "b", *SUMS))


def correlation_distances(sums: DataFrame) -> DataFrame:
    """``a``, ``b``, ``n`` and ``distance``, 1 - Pearson correlation, from pair sums; NaN where there is no correlation."""
    covariance = F.expr("sum_ab - try_divide(sum_a * sum_b, n)")
    spread = F.expr("sqrt((sum_aa - try_divide(sum_a * sum_a, n)) * (sum_bb - try_divide(sum_b * sum_b, n)))")
    return sums.select("a", "b", F.col("n").cast("long").alias("n"),
                       F.coalesce(1 - F.try_divide(covariance, spread), F.lit(math.nan)).alias("distance"))


def average_linkage(pairs: DataFrame) -> DataFrame:
    """Merges of average-linkage clustering: ``step`` from 1, ``left``, ``right``, ``height`` and ``size``.

    ``pairs`` holds the ``distance`` of every two items ``a`` < ``b``.  A cluster is named by its smallest
    item, ties go to the smaller pair of names, and NaN is farther than any number.  Two clusters that are each other's
    nearest stay so whatever else merges, so each round merges all such pairs at once; ordered by height, the merges
    are those of merging the closest pair step by step.
    """
    one = F.lit(1).cast("long")
    near = materialize(pairs.select(F.struct(F.col("a").alias("name"), one.alias("size")).alias("a"),
                                    F.struct(F.col("b").alias("name"), one.alias("size")).alias("b"), "distance"), "clusters")
    rounds = []
    while True:
        nearest = near.select(F.explode(F.array("a", "b")).alias("cluster"), F.struct("distance", "a", "b").alias("pair")).groupBy(
            "cluster").agg(F.min("pair").alias("pair"))
        merged = materialize(nearest.groupBy("pair").count().where("count = 2").select(
            F.col("pair.a.name").alias("left"), F.col("pair.b.name").alias("right"), F.col("pair.distance").alias("height"),
            (F.col("pair.a.size") + F.col("pair.b.size")).alias("size")), "merges")
        rounds.append(merged)
        if merged.isEmpty():
            break
        moved = merged.select(F.explode(F.array("left", "right")).alias("name"), F.struct(F.col("left").alias("name"), "size").alias("now"))
        a, b = F.coalesce("to_a.now", "a"), F.coalesce("to_b.now", "b")
        weight = F.col("a.size") * F.col("b.size")
        mean = F.sum(weight * F.col("distance")) / F.sum(weight)
        near = materialize(
            near.join(moved.alias("to_a"), F.col("a.name") == F.col("to_a.name"), "left")
            .join(moved.alias("to_b"), F.col("b.name") == F.col("to_b.name"), "left")
            .where(a["name"] != b["name"])
            .groupBy(F.least(a, b).alias("_a"), F.greatest(a, b).alias("_b"))
            # rounding must not move a mean out of the range of its values, or equal distances would no longer tie
            .agg(F.greatest(F.least(mean, F.max("distance")), F.min("distance")).alias("distance"))
            .select(F.col("_a").alias("a"), F.col("_b").alias("b"), "distance"), "clusters")
    merges = global_position(functools.reduce(DataFrame.unionByName, rounds), ["height", "left", "right"], "step")
    return merges.select(F.col("step").cast("int").alias("step"), "left", "right", "height", F.col("size").cast("int").alias("size"))


def cut_tree(merges: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """``item`` and ``cluster``, from 1 by smallest item, after all but the last ``k`` - 1 merges.

    ``items`` has one column.  Every item follows its links to the first of its cluster; each round doubles the
    length of all links, so the rounds grow with the logarithm of the tree's depth.
    """
    merges = materialize(merges, "merges")
    kept = merges.where(F.col("step") <= merges.count() - (k - 1)).select(F.col("right").alias("item"), F.col("left").alias("first"))
    links = materialize(items.toDF("item").distinct().join(kept, "item", "left").select(
        "item", F.coalesce("first", "item").alias("first"), F.lit(True).alias("moved")), "links")
    while not links.where("moved").isEmpty():
        ahead = links.select(F.col("item").alias("first"), F.col("first").alias("next"))
        links = materialize(links.drop("moved").join(ahead, "first").select(
            "item", F.col("next").alias("first"), (F.col("next") != F.col("first")).alias("moved")), "links")
    numbers = global_position(links.select("first").distinct(), ["first"], "cluster")
    return links.join(numbers, "first").select("item", F.col("cluster").cast("int").alias("cluster"))
