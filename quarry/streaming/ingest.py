"""Incremental weather ingest with Structured Streaming.

Landed payload files are read as a file stream with a declared schema.  Each
micro-batch is parsed with the batch transform, enriched with the static city
lookup and written under a folder named by its batch id.  A replayed batch after
a restart rewrites exactly its own folder, and the source offsets live in the
checkpoint, so a restart neither loses nor repeats payload rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.relational import is_small
from quarry.sources.payloads import PAYLOAD_SCHEMA, flatten_landed, parse_payloads, quarantine

ENRICHED = ["payload_id", "city", "description", "temperature_farenheit", "feels_like_farenheit",
            "minimun_temp_farenheit", "maximum_temp_farenheit", "pressure", "humidity", "wind_speed",
            "time_of_record", "sunrise_local_time", "sunset_local_time", "state", "census_2020",
            "land_area_sq_mile_2020"]


def start_ingest(spark: SparkSession, source: str, lookup: DataFrame, sink: str, quarantine_sink: str,
                 checkpoint: str, max_files_per_trigger: int | None = None):
    """Start the stream over every file landed so far (``availableNow``) and return the query."""
    reader = spark.readStream.schema(PAYLOAD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    payloads = reader.parquet(source)
    parsed = parse_payloads(payloads)
    city = lookup.select("city", "state", "census_2020", "land_area_sq_mile_2020")
    city = F.broadcast(city) if is_small(city) else city

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = flatten_landed(batch).persist()
        try:
            enriched = batch.where("reason is null").join(city, "city", "inner").select(*ENRICHED)
            enriched.write.mode("overwrite").parquet(f"{sink.rstrip('/')}/batch_id={batch_id}")
            quarantine(batch).write.mode("overwrite").parquet(f"{quarantine_sink.rstrip('/')}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    return (parsed.writeStream
                  .foreachBatch(write_batch)
                  .option("checkpointLocation", checkpoint)
                  .trigger(availableNow=True)
                  .start())


def run_ingest(spark: SparkSession, source: str, lookup: DataFrame, sink: str, quarantine_sink: str,
               checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process everything landed so far, then return the output table."""
    query = start_ingest(spark, source, lookup, sink, quarantine_sink, checkpoint, max_files_per_trigger)
    query.awaitTermination()
    return read_output(spark, sink)


def read_output(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink).select(*ENRICHED)
