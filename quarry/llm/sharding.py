"""Proportional stratified interleaving: shards that all hold the same mixture of sources.

Rows are shuffled by a seeded hash and ranked inside their source.  A row's fractional rank
(rank - 1/2) / rows of its source spreads every source evenly over the interval from 0 to 1,
so any cut of the rows sorted by it holds each source in proportion, to within about a row.

No rank is taken in one large window.  Hashes and fractional ranks are spread evenly, so fixed
slices of their range are of equal size, however large one source is; a rank is the rank in
the slice plus the rows of the slices before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from quarry.llm.staging import body, documents, staged

SLICES = 4096


def stratified_shards(rows: DataFrame, shards: int, stratum: str = "source", key: str = "doc_id",
                      seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 in each shard) to every row.

    Shard sizes differ by at most one row.  A null stratum is a stratum of its own; rows that
    repeat in every column take neighbouring places; an empty table gives an empty result.
    Input columns named shard or slot are replaced; all others are carried along, so drop what
    need not be shuffled.
    """
    draw = F.xxhash64(F.lit(seed), F.col(key))
    held = [c for c in rows.columns if c not in ("shard", "slot")]
    ready = rows.select(
        F.struct(*held).alias("row"),
        F.coalesce(F.concat(F.lit("="), F.col(stratum).cast("string")), F.lit("null")).alias("stratum"),
        draw.alias("draw"), _slice(F.shiftrightunsigned(draw, 11) * F.lit(2.0**-53)).alias("slice"))
    counts = ready.groupBy("stratum", "slice").agg(F.count("*").alias("n"))
    whole = Window.partitionBy("stratum")
    before = counts.select("stratum", "slice", F.sum("n").over(whole).alias("total"),
                           (F.sum("n").over(whole.orderBy("slice")) - F.col("n")).alias("before"))
    inside = F.row_number().over(Window.partitionBy("stratum", "slice").orderBy("draw", "row"))
    spread = staged(
        ready.withColumn("rank", inside).join(before, ["stratum", "slice"])
        .select("row", "stratum", "draw", ((F.col("before") + F.col("rank") - 0.5) / F.col("total")).alias("share"))
        .withColumn("slice", _slice(F.col("share"))), "spread")

    # One row for each of at most SLICES slices: small on any input.
    everything = Window.partitionBy(F.lit(0))
    cuts = (spread.groupBy("slice").agg(F.count("*").alias("n"))
            .select("slice", F.sum("n").over(everything).alias("total"),
                    (F.sum("n").over(everything.orderBy("slice")) - F.col("n")).alias("before")))
    order = Window.partitionBy("slice").orderBy("share", "stratum", "draw", "row")
    placed = (spread.withColumn("rank", F.row_number().over(order)).join(F.broadcast(cuts), "slice")
              .withColumn("place", F.col("before") + F.col("rank") - 1)
              .withColumn("shard", F.expr(f"cast(place * {shards} div total as int)")))
    return placed.select("row.*", "shard", F.expr(f"place - (shard * total + {shards - 1}) div {shards}").alias("slot"))


def _slice(share: Column) -> Column:
    return F.floor(share * SLICES).cast("int")


def document_shards(spark: SparkSession, folder: str, shards: int = 40, seed: int = 17) -> DataFrame:
    """Place every document in one of ``shards`` training shards of the same source mixture.

    ``size`` is the bytes of the text plus 16 for a record header.  The shards hold equal
    numbers of rows (law ``rows``), so ``grown_shard``, the shard after adding one more, is null.
    """
    slim = documents(spark, folder).select(
        "doc_id", "source", (F.octet_length(body()) + 16).cast("long").alias("size"),
        F.crc32(body().cast("binary")).alias("text_crc32"))
    return stratified_shards(slim, shards, seed=seed).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")
