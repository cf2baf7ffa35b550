"""Arriving files: the latest row of each city whatever the batches, and sales lines by position."""

import datetime as dt
import json
import random
from quarry.sources.payloads import PAYLOAD_SCHEMA, flatten_landed, flatten_observations, parse_payloads
from quarry.streaming.latest import LATEST, run_latest

NOON = dt.datetime(2024, 5, 1, 12)


def bodies():
    """Invented responses: late deliveries, repeats, ties, a city without a name and bodies that are no observations."""
    draw = random.Random(4)
    rows = []
    for k in range(120):
        body = {"name": draw.choice(["Oslo", "oslo", "Łódź", None]), "cod": "200", "dt": 1_700_000_000 + draw.randrange(40), "timezone": 3600,
                "main": {"temp": 280.0 + k}}
        rows.append((k, NOON + dt.timedelta(days=draw.randrange(90)), "f", draw.choice(["{", '{"cod": "404"}']) if k % 17 == 0 else json.dumps(body)))
    return rows


def expected(rows):
    best = {}
    for payload_id, landed_at, _, body in rows:
        if payload_id % 17 and (city := json.loads(body)["name"]):
            best[city] = max(best.get(city, ()), (json.loads(body)["dt"], landed_at, payload_id))
    return {(city, *last[:0:-1]) for city, last in best.items()}


def test_latest_by_city_does_not_depend_on_batches_or_restarts(spark, tmp_path):
    rows = bodies()
    schema = "payload_id long, landed_at timestamp_ntz, source_file string, body string"
    for run, waves in enumerate(([rows], [rows[::-1][:50], rows[::-1][50:]], [rows[k::5] for k in range(5)])):
        landing, work = str(tmp_path / f"landing{run}"), str(tmp_path / f"work{run}")
        for wave in waves:
            spark.createDataFrame(wave, schema).repartition(3).write.mode("append").parquet(landing)
            found = run_latest(spark, landing, work, max_files_per_trigger=2)
        assert found.columns == LATEST
        assert {(r.city, r.payload_id, r.landed_at) for r in found.collect()} == expected(rows)
        assert spark.read.parquet(f"{work}/quarantine").count() == 8
        assert {(r.city, r.payload_id, r.landed_at) for r in run_latest(spark, landing, work).collect()} == expected(rows)


def test_rows_kept_in_memory_hold_observations_but_no_bodies(spark):
    # bodies made up for the test; the second is an error response whose pressure fits no int
    good = '{"name":"Here","cod":"200","dt":1700000000,"timezone":0,"main":{"temp":273.15,"pressure":1000}}'
    bad = '{"name":"There","cod":"404","dt":1700000000,"timezone":0,"main":{"temp":273.15,"pressure":1e300}}'
    landed = spark.createDataFrame([(1, None, "a", good), (2, None, "b", bad), (3, None, "c", "{")], PAYLOAD_SCHEMA)
    parsed = parse_payloads(landed)
    kept = flatten_landed(parsed)
    assert not {"body", "_obs"} & set(kept.columns)
    assert [(r.payload_id, r.reason, r.city, r.pressure) for r in kept.orderBy("payload_id").collect()] == [
        (1, None, "Here", 1000), (2, "error_response", None, None), (3, "invalid_json", None, None)]
    flat = flatten_observations(parsed, ["payload_id"])
    assert kept.where("reason is null").select(flat.columns).collect() == flat.collect()
