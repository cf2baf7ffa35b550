"""Weather pipeline: parse landed responses, append observations, refresh and join the city lookup.

The daily extract-transform-load flow is one lazy plan per step: read landed
payloads, parse against a declared schema, quarantine what is not an
observation, join to the city lookup (broadcast only after its size is
checked), and write.  ``quarry.streaming.ingest`` runs the same transform
incrementally.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

from quarry.operators.relational import join_lookup
from quarry.session import materialize, scratch_path
from quarry.sources.payloads import OBSERVATION_COLUMNS, flatten_observations, parse_payloads, quarantine
from quarry.sources.tables import (append_table, create_table, read_csv, read_table, replace_table, stamp,
                                   write_csv)
from quarry.streaming.ingest import run_ingest

CITY_SCHEMA = StructType([
    StructField("city", StringType(), False),
    StructField("state", StringType(), False),
    StructField("census_2020", DecimalType(12, 0), False),
    StructField("land_area_sq_mile_2020", DecimalType(10, 2), False),
])

LOOKUP_COLUMNS = ["state", "census_2020", "land_area_sq_mile_2020"]


def observations(payloads: DataFrame, keep: tuple[str, ...] = ("payload_id", "landed_at")) -> DataFrame:
    return flatten_observations(parse_payloads(payloads), list(keep))


def weather_payload_parse(spark: SparkSession, folder: str, quarantine_target: str | None = None) -> DataFrame:
    """Every landed response parsed into one flat observation; the rest quarantined with a reason."""
    parsed = parse_payloads(read_table(spark, folder, "weather_payloads"))
    append_table(quarantine(parsed), quarantine_target or scratch_path(spark, "weather_quarantine"))
    return flatten_observations(parsed, ["payload_id", "landed_at"])


_F = "round((CAST({x} AS DOUBLE) - 273.15) * 1.8 + 32, 3)"
_T = "make_timestamp(1970, 1, 1, 0, 0, 0) + to_seconds({x} + tz)"

WEATHER_PAYLOAD_PARSE_SQL = f"""
WITH p AS (
  SELECT payload_id, landed_at, CAST(body AS JSON) AS j FROM weather_payloads WHERE json_valid(body)),
o AS (
  SELECT payload_id, landed_at, j->>'$.name' AS city, j->>'$.weather[0].description' AS description,
         TRY_CAST(j->>'$.main.temp' AS DOUBLE) AS temp, TRY_CAST(j->>'$.main.feels_like' AS DOUBLE) AS feels,
         TRY_CAST(j->>'$.main.temp_min' AS DOUBLE) AS tmin, TRY_CAST(j->>'$.main.temp_max' AS DOUBLE) AS tmax,
         TRY_CAST(j->>'$.main.pressure' AS INTEGER) AS pressure, TRY_CAST(j->>'$.main.humidity' AS INTEGER) AS humidity,
         TRY_CAST(j->>'$.wind.speed' AS DOUBLE) AS wind_speed, TRY_CAST(j->>'$.dt' AS BIGINT) AS dt,
         TRY_CAST(j->>'$.timezone' AS BIGINT) AS tz, TRY_CAST(j->>'$.sys.sunrise' AS BIGINT) AS sunrise,
         TRY_CAST(j->>'$.sys.sunset' AS BIGINT) AS sunset, j->>'$.cod' AS cod
  FROM p)
SELECT payload_id, landed_at, city, description,
       {_F.format(x='temp')} AS temperature_farenheit, {_F.format(x='feels')} AS feels_like_farenheit,
       {_F.format(x='tmin')} AS minimun_temp_farenheit, {_F.format(x='tmax')} AS maximum_temp_farenheit,
       pressure, humidity, wind_speed,
       CAST({_T.format(x='dt')} AS TIMESTAMP) AS time_of_record,
       CAST({_T.format(x='sunrise')} AS TIMESTAMP) AS sunrise_local_time,
       CAST({_T.format(x='sunset')} AS TIMESTAMP) AS sunset_local_time
FROM o WHERE cod = '200' AND dt IS NOT NULL AND tz IS NOT NULL AND temp IS NOT NULL
"""


def weather_observations_append(spark: SparkSession, folder: str, target: str | None = None,
                                quarantine_target: str | None = None) -> DataFrame:
    """Daily load: append today's parsed observations to the accumulating table, creating it if absent."""
    target = target or scratch_path(spark, "weather_observations")
    parsed = parse_payloads(read_table(spark, folder, "weather_payloads"))
    obs = flatten_observations(parsed, [])
    create_table(obs.limit(0), target, mode="ignore")
    append_table(obs.select(*OBSERVATION_COLUMNS), target)
    append_table(quarantine(parsed), quarantine_target or scratch_path(spark, "weather_quarantine"))
    return spark.read.parquet(target)


WEATHER_OBSERVATIONS_APPEND_SQL = f"""
SELECT {', '.join(OBSERVATION_COLUMNS)} FROM ({WEATHER_PAYLOAD_PARSE_SQL})
"""


def refresh_lookup(spark: SparkSession, csv_path: str, target: str) -> DataFrame:
    """Replace the city lookup with exactly the rows of a headed CSV file.

    The file is read with the declared types in fail-fast mode and every field is
    required, so a bad line fails the run before the table is touched.
    """
    rows = read_csv(spark, csv_path, CITY_SCHEMA, sep=",", header=True, mode="FAILFAST")
    create_table(rows.limit(0), target, mode="ignore")
    staged = rows.cache()
    try:
        replace_table(staged, target, required=[f.name for f in CITY_SCHEMA.fields])
    finally:
        staged.unpersist()
    return spark.read.parquet(target)


def enrich(obs: DataFrame, lookup: DataFrame) -> DataFrame:
    """Inner join of observations to the lookup on exact city text."""
    return join_lookup(obs, lookup.select("city", *LOOKUP_COLUMNS), "city", "inner")


ENRICHED_COLUMNS = ["payload_id", *OBSERVATION_COLUMNS, *LOOKUP_COLUMNS]


def weather_enriched_export(spark: SparkSession, folder: str, run_ts: dt.datetime | None = None,
                            out_root: str | None = None) -> DataFrame:
    """Join all observations to the city lookup and write them as CSV under a run-stamped folder."""
    run_ts = run_ts or dt.datetime(2025, 2, 3, 12, 0, 0)
    obs = observations(read_table(spark, folder, "weather_payloads"), ("payload_id",))
    joined = enrich(obs, read_table(spark, folder, "city_census")).select(*ENRICHED_COLUMNS)
    root = (out_root or scratch_path(spark, "exports")).rstrip("/")
    write_csv(joined, f"{root}/joined_weather_data_{stamp(run_ts)}", header=True, mode="overwrite")
    return joined


WEATHER_ENRICHED_EXPORT_SQL = f"""
SELECT o.payload_id, {', '.join('o.' + c for c in OBSERVATION_COLUMNS)}, c.state, c.census_2020,
       c.land_area_sq_mile_2020
FROM ({WEATHER_PAYLOAD_PARSE_SQL}) o JOIN city_census c ON o.city = c.city
"""


def weather_daily_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Daily weather per city; a measurement that was delivered several times counts once, as last delivered."""
    parsed = parse_payloads(read_table(spark, folder, "weather_payloads")).withColumn("_dt", F.col("_obs")["dt"])
    obs = flatten_observations(parsed, ["payload_id", "landed_at", "_dt"]).where("city is not null")
    values = F.struct("time_of_record", "temperature_farenheit", "humidity", "wind_speed", "description")
    measured = obs.groupBy("city", "_dt").agg(F.max_by(values, F.struct("landed_at", "payload_id")).alias("m")).select("city", "m.*")
    return measured.groupBy("city", F.to_date("time_of_record").alias("day")).agg(
        F.count(F.lit(1)).alias("n_observations"),
        F.min("temperature_farenheit").alias("min_temperature"), F.avg("temperature_farenheit").alias("mean_temperature"),
        F.max("temperature_farenheit").alias("max_temperature"), F.avg("humidity").alias("mean_humidity"),
        F.max("wind_speed").alias("max_wind_speed"), F.mode("description", True).alias("main_description"))


# Measurements are told apart by wall time here: a city's UTC offset does not change within the tables compared.
WEATHER_DAILY_BY_CITY_SQL = f"""
WITH measured AS (
  SELECT * FROM ({WEATHER_PAYLOAD_PARSE_SQL}) WHERE city IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY city, time_of_record ORDER BY landed_at DESC, payload_id DESC) = 1),
common AS (
  SELECT city, CAST(time_of_record AS DATE) AS day, description FROM measured WHERE description IS NOT NULL
  GROUP BY city, CAST(time_of_record AS DATE), description
  QUALIFY row_number() OVER (PARTITION BY city, CAST(time_of_record AS DATE) ORDER BY count(*) DESC, description) = 1)
SELECT m.city, CAST(m.time_of_record AS DATE) AS day, count(*) AS n_observations,
       min(temperature_farenheit) AS min_temperature, avg(temperature_farenheit) AS mean_temperature,
       max(temperature_farenheit) AS max_temperature, avg(humidity) AS mean_humidity, max(wind_speed) AS max_wind_speed,
       any_value(c.description) AS main_description
FROM measured m LEFT JOIN common c ON c.city = m.city AND c.day = CAST(m.time_of_record AS DATE)
GROUP BY m.city, CAST(m.time_of_record AS DATE)
"""


def incremental_ingest(spark: SparkSession, landing: str, folder: str, work: str) -> DataFrame:
    """Streaming ingest of payload files landed in ``landing``, enriched once with the city lookup.

    ``work`` holds the output table, the quarantine and the checkpoint; calling
    again after more files land processes only the new ones.
    """
    work = work.rstrip("/")
    lookup = read_table(spark, folder, "city_census")
    return run_ingest(spark, landing, lookup, f"{work}/observations", f"{work}/quarantine", f"{work}/checkpoint")


WEATHER_LATEST_BY_CITY_SQL = f"""
SELECT city, payload_id, landed_at, {', '.join(c for c in OBSERVATION_COLUMNS if c != 'city')}
FROM ({WEATHER_PAYLOAD_PARSE_SQL}) JOIN (
  SELECT payload_id, CAST(CAST(body AS JSON)->>'$.dt' AS BIGINT) AS measured_at FROM weather_payloads WHERE json_valid(body)) USING (payload_id)
WHERE city IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city ORDER BY measured_at DESC, landed_at DESC, payload_id DESC) = 1
"""


def weather_city_lookup_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Observed cities with no lookup row, and the observations the enrichment join drops for each."""
    obs = observations(read_table(spark, folder, "weather_payloads"), ()).filter(F.col("city").isNotNull())
    cities = read_table(spark, folder, "city_census").select("city")
    missing = obs.join(cities, "city", "left_anti")
    return missing.groupBy("city").agg(
        F.count(F.lit(1)).alias("n_observations"),
        F.min("time_of_record").alias("first_seen"),
        F.max("time_of_record").alias("last_seen"))


WEATHER_CITY_LOOKUP_GAPS_SQL = f"""
SELECT city, count(*) AS n_observations, min(time_of_record) AS first_seen, max(time_of_record) AS last_seen
FROM ({WEATHER_PAYLOAD_PARSE_SQL}) o WHERE city NOT IN (SELECT city FROM city_census)
GROUP BY city
"""


def missing_days(observed: DataFrame) -> DataFrame:
    """Unbroken stretches of days without a row for each city of ``observed`` (city, day), null days aside.

    The calendar runs from the first to the last day of all cities.
    """
    days = materialize(observed.where("day is not null").distinct(), "observed-days")  # at most one row per city and day
    first, last = days.agg(F.min("day"), F.max("day")).first()
    around = F.array(F.date_sub(F.lit(first).cast("date"), 1), F.date_add(F.lit(last).cast("date"), 1))
    edges = days.select("city").distinct().select("city", F.explode(around).alias("day"))
    before = F.lag("day").over(Window.partitionBy("city").orderBy("day"))
    return (days.unionByName(edges).withColumn("before", before).where(F.datediff("day", "before") > 1)
            .select("city", F.date_add("before", 1).alias("first_day"), F.date_sub("day", 1).alias("last_day"),
                    (F.datediff("day", "before") - 1).alias("n_days")))


def weather_backfill_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches of days for which a city has no observation, so that missed daily loads can be fetched again."""
    seen = observations(read_table(spark, folder, "weather_payloads"), ()).where("city is not null")
    return missing_days(seen.select("city", F.to_date("time_of_record").alias("day")))


WEATHER_BACKFILL_PLAN_SQL = f"""
WITH seen AS (SELECT DISTINCT city, CAST(time_of_record AS DATE) AS day FROM ({WEATHER_PAYLOAD_PARSE_SQL}) WHERE city IS NOT NULL),
calendar AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM seen),
missed AS (
  SELECT c.city, d.day, d.day - CAST(row_number() OVER (PARTITION BY c.city ORDER BY d.day) AS INTEGER) AS stretch
  FROM (SELECT DISTINCT city FROM seen) c, calendar d WHERE (c.city, d.day) NOT IN (SELECT (city, day) FROM seen))
SELECT city, min(day) AS first_day, max(day) AS last_day, CAST(count(*) AS INTEGER) AS n_days FROM missed GROUP BY city, stretch
"""
