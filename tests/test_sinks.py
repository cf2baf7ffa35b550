"""Writers keep their promises: appends never rewrite, refreshes replace as one unit, exports land by run stamp."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from quarry.plans import weather
from quarry.sources.tables import write_csv


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="quarry-test-")


def test_observations_append_twice(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    target = os.path.join(scratch, "observations")
    first = weather.weather_observations_append(spark, folder, target=target,
                                                quarantine_target=os.path.join(scratch, "q")).count()
    second = weather.weather_observations_append(spark, folder, target=target,
                                                 quarantine_target=os.path.join(scratch, "q"))
    assert second.count() == 2 * first
    assert second.columns == weather.OBSERVATION_COLUMNS


def test_lookup_refresh_replaces_and_fails_without_change(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    city = spark.read.parquet(f"{folder}/city_census.parquet")
    good = os.path.join(scratch, "good")
    write_csv(city.coalesce(1), good)
    target = os.path.join(scratch, "lookup")
    old = spark.createDataFrame([("Old", "ZZ")], "city string, state string")  # made-up prior row
    old.select("city", "state", F.lit(1).cast("decimal(12,0)").alias("census_2020"),
               F.lit(1.0).cast("decimal(10,2)").alias("land_area_sq_mile_2020")).write.parquet(target)
    out = weather.refresh_lookup(spark, good, target)
    assert out.exceptAll(city).count() == 0 and city.exceptAll(out).count() == 0
    bad = os.path.join(scratch, "bad")
    write_csv(city.limit(5).withColumn("state", F.lit(None).cast("string")).coalesce(1), bad)
    with pytest.raises(Exception):
        weather.refresh_lookup(spark, bad, target)
    assert spark.read.parquet(target).count() == city.count()


def test_export_lands_under_run_stamp(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    run = dt.datetime(2024, 3, 5, 7, 8, 9)
    rows = weather.weather_enriched_export(spark, folder, run_ts=run, out_root=scratch)
    path = os.path.join(scratch, "joined_weather_data_05032024070809")
    back = spark.read.option("header", "true").csv(path)
    assert back.count() == rows.count()
    assert back.columns == rows.columns


def test_json_lines_with_a_truncated_line(spark, data_dir, scratch):
    from quarry.sources.payloads import read_payload_files
    folder = os.path.join(data_dir, "sf0.001")
    bodies = [r["body"] for r in spark.read.parquet(f"{folder}/weather_payloads.parquet").limit(20).collect()]
    path = os.path.join(scratch, "landed.json")
    with open(path, "w", encoding="utf-8") as fh:
        for b in bodies:
            fh.write(b.replace("\n", " ") + "\n")
        fh.write('{"name": "Cut off", "main": {"temp": 28\n')  # made-up truncated delivery
    rows = read_payload_files(spark, path).cache()  # queries on the corrupt column alone need a cached scan
    assert rows.count() == len(bodies) + 1
    assert rows.filter(F.col("_corrupt").isNotNull()).count() >= 1
