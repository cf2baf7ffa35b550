"""Poisson replication: repeat or thin documents so that sources reach target shares.

Each document is drawn independently: a hash of its content and the seed gives a number
from 0 to 1, and inverting the Poisson distribution with its source's mean repetition rate
turns that into a count of copies.  No coordination between rows is needed, so the draw runs
where the document lies, and a repeated task draws the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from quarry.llm.staging import documents

BROADCAST_SOURCES = 20_000


def poisson_mixture(docs: DataFrame, targets: DataFrame | None = None, flatten: float = 0.7,
                    growth: float = 1.0, seed: int = 0) -> DataFrame:
    """Replicate documents so that each source holds its target share of all characters.

    ``targets`` has columns ``source`` and ``weight``; sources it lacks get weight 0 and
    vanish.  Without it, weights are the sources' present sizes to the power ``flatten``,
    which raises small sources.  ``growth`` is the expected size of the result relative to the
    input.  The result has the input's columns and ``copy``, numbered from 1, in a global
    random order; an input column named copy is replaced.  A null source is a source of its
    own.  Null and empty texts count one character, so that they are drawn like others.
    Rows that repeat exactly draw the same count.
    """
    held = [c for c in docs.columns if c != "copy"]
    ready = docs.select(F.struct(*held).alias("row"), _name(F.col("source")).alias("name"))
    sizes = (docs.groupBy(_name(F.col("source")).alias("name"))
             .agg(F.sum(F.greatest(F.coalesce(F.length("text"), F.lit(1)), F.lit(1)).cast("double")).alias("size")))
    if targets is None:
        weighted = sizes.withColumn("weight", F.pow("size", F.lit(flatten)))
    else:
        wanted = targets.select(_name(F.col("source")).alias("name"), F.col("weight").cast("double").alias("weight"))
        weighted = sizes.join(wanted, "name", "left").fillna(0.0, ["weight"])
    size, weight = weighted.agg(F.sum("size"), F.sum("weight")).first()
    rate = F.col("weight") / F.col("size") * F.lit(growth * size / weight if weight else 0.0)
    rates = weighted.select("name", _poisson_steps(rate).alias("steps")).cache()
    small = rates.limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES

    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "row.doc_id", "row.text"), 11) * F.lit(2.0**-53)
    copies = F.size(F.filter("steps", lambda step: step <= F.col("draw")))
    return (ready.withColumn("draw", draw).join(F.broadcast(rates) if small else rates, "name")
            .withColumn("copies", copies).where("copies > 0")
            .select("row", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
            .withColumn("place", F.xxhash64(F.lit(seed + 1), "row.doc_id", "row.text", "copy"))
            .repartition("place").sortWithinPartitions("place").select("row.*", "copy"))


def _name(source: Column) -> Column:
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit("null"))


def _poisson_steps(rate: Column) -> Column:
    """P(X <= 0), P(X <= 1), ... up to where the rest is below the resolution of a double."""
    last = F.ceil(rate + 12 * F.sqrt(rate) + 40).cast("int")
    start = F.struct((-rate).alias("log_p"), F.array(F.exp(-rate)).alias("sums"))

    def step(state: Column, k: Column) -> Column:
        log_p = state["log_p"] + F.log(rate) - F.log(k.cast("double"))
        return F.struct(log_p.alias("log_p"),
                        F.concat(state["sums"], F.array(F.element_at(state["sums"], -1) + F.exp(log_p))).alias("sums"))

    return F.when(rate > 0, F.aggregate(F.sequence(F.lit(1), last), start, step, lambda state: state["sums"])) \
        .otherwise(F.array(F.lit(1.0)))


def mixed_documents(spark: SparkSession, folder: str, seed: int = 17) -> DataFrame:
    """The documents at flattened source shares: small sources repeat, the largest is thinned."""
    return poisson_mixture(documents(spark, folder), seed=seed)
