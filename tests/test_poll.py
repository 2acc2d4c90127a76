import json

from pyspark.sql import functions as F

from stratus.operators import ingest
from stratus.schemas import CITY_SCHEMA
from stratus.sources.fetch import fetch_responses, poll_once, poll_stream
from tests.rows import ts


def fake_fetcher(city, api_key, units, timeout):
    """Made-up service for the test: one city fails like a timed-out request."""
    if city == "Limbe":
        return None, None, f"Read timed out: /data/2.5/weather?q={city}&appid={api_key}&units={units}"
    if city == "Kumba":
        return 404, '{"cod":"404","message":"city not found"}', None
    return 200, json.dumps({"name": city, "main": {"temp": 20.0}, "sys": {"sunrise": 1}}), None


def cities(spark):
    rows = [(1, "Buea", "CM", 4.1, 9.2, True, ts("2024-01-01 00:00:00")),
            (2, "Limbe", "CM", 4.0, 9.1, True, ts("2024-01-01 00:00:00")),
            (3, "Kumba", "CM", 4.6, 9.4, True, ts("2024-01-01 00:00:00")),
            (4, "Tiko", "CM", 4.0, 9.3, False, ts("2024-01-01 00:00:00"))]
    return spark.createDataFrame(rows, CITY_SCHEMA)


def test_fetch_lands_one_row_per_active_city_with_redacted_errors(spark):
    # The key below is made up for the test.
    landed = fetch_responses(cities(spark), fake_fetcher, api_key="secret123", parallelism=3)
    got = {r.city: r for r in landed.collect()}
    assert set(got) == {"Buea", "Limbe", "Kumba"}
    assert got["Limbe"].status_code is None and got["Limbe"].elapsed_s is None
    assert "secret123" not in got["Limbe"].error and "appid=***" in got["Limbe"].error
    assert len({r.trace_id for r in got.values()}) == 3 and all(len(r.trace_id) == 32 for r in got.values())
    outcomes = {r.city: r.outcome for r in ingest.classify_responses(landed).collect()}
    assert outcomes == {"Buea": "ok", "Limbe": "request_error", "Kumba": "http_error"}


def test_poll_cycles_land_as_batches(spark, tmp_path):
    landing = str(tmp_path / "landing")
    first = poll_once(spark, cities(spark), fake_fetcher, landing, cycle=7)
    assert first.count() == 3
    query = poll_stream(spark, cities(spark), fake_fetcher, landing, str(tmp_path / "ck"), available_now=True)
    query.awaitTermination()
    batches = spark.read.parquet(landing).groupBy("batch_id").agg(F.count(F.lit(1)).alias("n")).collect()
    assert sorted((r.batch_id, r.n) for r in batches) == [(0, 3), (7, 3)]
