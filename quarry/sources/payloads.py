"""Landed weather API responses: declared schema, validation and flattening.

Each landed row carries one JSON response body.  Bodies are parsed against a
declared schema (never inferred); bodies that are not observations go to a
quarantine with a reason instead of silently becoming NULL rows.  The same
transform serves batch loads and the streaming ingest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DoubleType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)

PAYLOAD_SCHEMA = StructType([
    StructField("payload_id", LongType()),
    StructField("landed_at", TimestampNTZType()),
    StructField("source_file", StringType()),
    StructField("body", StringType()),
])

BODY_SCHEMA = StructType([
    StructField("name", StringType()),
    StructField("cod", StringType()),
    StructField("dt", LongType()),
    StructField("timezone", LongType()),
    StructField("weather", ArrayType(StructType([
        StructField("id", LongType()), StructField("main", StringType()),
        StructField("description", StringType()), StructField("icon", StringType())]))),
    StructField("main", StructType([
        StructField("temp", DoubleType()), StructField("feels_like", DoubleType()),
        StructField("temp_min", DoubleType()), StructField("temp_max", DoubleType()),
        StructField("pressure", DoubleType()), StructField("humidity", DoubleType())])),
    StructField("wind", StructType([StructField("speed", DoubleType()), StructField("deg", DoubleType())])),
    StructField("sys", StructType([StructField("sunrise", LongType()), StructField("sunset", LongType())])),
])

# the twelve observation columns, in table order
OBSERVATION_COLUMNS = [
    "city", "description", "temperature_farenheit", "feels_like_farenheit", "minimun_temp_farenheit",
    "maximum_temp_farenheit", "pressure", "humidity", "wind_speed", "time_of_record", "sunrise_local_time",
    "sunset_local_time",
]



def kelvin_to_fahrenheit(k: Column, digits: int = 3) -> Column:
    """(K - 273.15) * 9/5 + 32, rounded half up to ``digits`` places."""
    return F.round((k - F.lit(273.15)) * F.lit(9.0 / 5.0) + F.lit(32.0), digits)


def local_wall_time(epoch_seconds: Column, offset_seconds: Column) -> Column:
    """Epoch seconds shifted by a UTC offset, as a zone-less wall-clock timestamp."""
    return F.timestamp_add("SECOND", epoch_seconds + offset_seconds, F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Parse bodies and classify them; adds ``_obs`` (the parsed struct) and ``reason``.

    ``reason`` is NULL for observations: valid JSON, cod 200 and numeric dt,
    timezone and main.temp.  Any other field of the wrong type is NULL in the observation.
    """
    # As the only element of an array the body must be valid to its end, and it must be a single value.
    # Exploding a one-element array makes the parsed value a column of its own, so later tests don't parse again.
    whole = F.from_json(F.concat(F.lit("["), "body", F.lit("]")), ArrayType(BODY_SCHEMA))
    parsed = payloads.select("*", F.explode(F.array(whole)).alias("_all"))
    parsed = parsed.withColumn("_obs", F.when(F.size("_all") == 1, F.get("_all", 0))).drop("_all")
    o = F.col("_obs")
    reason = (F.when(F.col("body").isNull() | o.isNull(), F.lit("invalid_json"))
               .when(F.coalesce(o["cod"], F.lit("")) != F.lit("200"), F.lit("error_response"))
               .when(o["dt"].isNull(), F.lit("missing_dt"))
               .when(o["timezone"].isNull(), F.lit("missing_timezone"))
               .when(o["main"]["temp"].isNull(), F.lit("missing_temperature")))
    return parsed.withColumn("reason", reason)


def observation_columns() -> list[Column]:
    """The twelve observation columns of a parsed body; NULL for a body that is not an observation."""
    o = F.col("_obs")
    tz = o["timezone"]
    values = [
        o["name"],
        F.get(o["weather"], 0)["description"],
        kelvin_to_fahrenheit(o["main"]["temp"]),
        kelvin_to_fahrenheit(o["main"]["feels_like"]),
        kelvin_to_fahrenheit(o["main"]["temp_min"]),
        kelvin_to_fahrenheit(o["main"]["temp_max"]),
        o["main"]["pressure"].cast("int"),
        o["main"]["humidity"].cast("int"),
        o["wind"]["speed"],
        local_wall_time(o["dt"], tz),
        local_wall_time(o["sys"]["sunrise"], tz),
        local_wall_time(o["sys"]["sunset"], tz),
    ]
    return [F.when(F.col("reason").isNull(), v).alias(name) for name, v in zip(OBSERVATION_COLUMNS, values, strict=True)]


def flatten_observations(parsed: DataFrame, keep: list[str | Column]) -> DataFrame:
    """One flat observation row per valid body, with the columns in ``keep`` carried along."""
    return parsed.filter(F.col("reason").isNull()).select(*keep, *observation_columns())


def flatten_landed(parsed: DataFrame) -> DataFrame:
    """Every landed row with its ``reason``, ``measured_at`` and observation columns, without the bodies.

    This is what is worth keeping in memory when observations and quarantined rows are both written: a body
    and its parsed form take many times the room.
    """
    return parsed.select("payload_id", "landed_at", "source_file", "reason", F.col("_obs.dt").alias("measured_at"), *observation_columns())


def read_payload_files(spark, path: str) -> DataFrame:
    """Responses landed as JSON-lines files, read with the declared schema.

    Lines that are not valid JSON keep their raw text in ``_corrupt`` instead of
    failing the read; they classify as ``invalid_json`` in ``parse_payloads``-style
    checks.
    """
    schema = StructType(BODY_SCHEMA.fields + [StructField("_corrupt", StringType())])
    return (spark.read.schema(schema)
                 .option("mode", "PERMISSIVE")
                 .option("columnNameOfCorruptRecord", "_corrupt")
                 .json(path))


def quarantine(parsed: DataFrame) -> DataFrame:
    """Rows that are not observations, with their id and reason."""
    return parsed.filter(F.col("reason").isNotNull()).select("payload_id", "landed_at", "source_file", "reason")
