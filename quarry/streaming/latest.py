"""The latest observation of every city, kept up to date from landed payload files.

The state is a table of one row per city.  Each micro-batch reads the version that the batch before it
wrote, merges its own rows in and writes the next version, so a batch that runs again after a stop
gives the same version again.  The later of two observations is the one measured later, then the one landed
later, then the one of larger id; this order alone decides, so late deliveries, batch sizes and
restarts make no difference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.payloads import OBSERVATION_COLUMNS, PAYLOAD_SCHEMA, flatten_landed, parse_payloads, quarantine

LATEST = ["city", "payload_id", "landed_at", *(c for c in OBSERVATION_COLUMNS if c != "city")]


def latest_by_city(observations: DataFrame) -> DataFrame:
    """One row per city: the last by ``measured_at``, ``landed_at`` and ``payload_id``.  Rows without a city are left out."""
    row = F.struct("measured_at", *LATEST)
    last = F.max_by(row, F.struct("measured_at", "landed_at", "payload_id"))
    return observations.where("city is not null").groupBy(F.col("city").alias("_city")).agg(last.alias("last")).select("last.*")


def run_latest(spark: SparkSession, source: str, work: str, late: str = "30 days", max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every payload file landed in ``source`` since the last call, and return the latest row of each city.

    ``work`` holds the versions of the state, the quarantined bodies and the stream's progress; versions before the last
    two are no longer read.  The watermark on ``landed_at`` reports how far the stream has come.  What is remembered
    is one row per city, so no delivery, however late, is dropped.
    """
    work = work.rstrip("/")
    reader = spark.readStream.schema(PAYLOAD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    landed = reader.parquet(source).withColumn("landed_time", F.col("landed_at").cast("timestamp")).withWatermark("landed_time", late)

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = flatten_landed(batch).persist()
        try:
            fresh = batch.where("reason is null").select("measured_at", *LATEST)
            if batch_id:
                fresh = fresh.unionByName(batch.sparkSession.read.parquet(f"{work}/latest/version={batch_id - 1}"))
            latest_by_city(fresh).write.mode("overwrite").parquet(f"{work}/latest/version={batch_id}")
            quarantine(batch).write.mode("overwrite").parquet(f"{work}/quarantine/batch_id={batch_id}")
        finally:
            batch.unpersist()

    (parse_payloads(landed).writeStream.foreachBatch(merge).option("checkpointLocation", f"{work}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    versions = spark.read.parquet(f"{work}/latest")
    last = versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == last).select(*LATEST)
