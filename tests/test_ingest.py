import json

from pyspark.sql import functions as F

from stratus.operators import ingest, loading
from stratus.operators.ids import consecutive_ids
from tests.rows import response, responses


def body(**over):
    doc = {
        "coord": {"lon": 9.2, "lat": 4.1},
        "weather": [{"id": 500, "main": "Rain", "description": "light rain"}],
        "main": {"temp": 25.5, "feels_like": 27.0, "pressure": 1010, "humidity": 80},
        "visibility": 9000,
        "wind": {"speed": 3.5, "deg": 200},
        "sys": {"country": "CM", "sunrise": 1700000000},
        "name": "Buea",
    }
    for k, v in over.items():
        if v is ...:
            doc.pop(k, None)
        else:
            doc[k] = v
    return json.dumps(doc)


def test_outcomes_first_match_wins(spark):
    rows = [
        response(1, None, status=None, error="timed out"),
        response(2, '{"cod":"404"}', status=404),
        response(3, body()[:40]),
        response(4, body(name=...)),
        response(5, body(weather=[])),
        response(6, body(main=None)),
        response(7, body(sys={"country": "CM", "sunrise": None})),
        response(8, body(weather=[None])),
        response(9, body(name=None)),
        response(10, '{"name": "X"}'),
        response(11, body()),
        response(11, body()),
        response(12, "<html>502</html>", status=200),
        response(13, "[1, 2]"),
        response(14, body(wind="calm")),
    ]
    got = {r.request_id: r.outcome for r in ingest.classify_responses(responses(spark, rows)).collect()}
    assert got == {
        1: "request_error", 2: "http_error", 3: "bad_json", 4: "missing_name", 5: "bad_shape",
        6: "bad_shape", 7: "bad_shape", 8: "bad_shape", 9: "ok", 10: "ok", 11: "ok", 12: "bad_json",
        13: "bad_json", 14: "bad_shape",
    }


def test_flatten_defaults_nulls_and_numeric_text(spark):
    rows = [
        response(1, '{"name": "X"}'),
        response(2, body(main={"temp": None, "humidity": "70", "pressure": 1012.6})),
        response(3, body(weather=[{}])),
        response(4, body(weather=[{"description": "first"}, {"description": "second"}])),
        response(5, body(wind=..., visibility=...)),
        response(6, body(name="  Buea ")),
    ]
    got = {r.request_id: r for r in ingest.flatten_payload(responses(spark, rows)).collect()}
    x = got[1]
    assert (x.city, x.country, x.latitude, x.temperature, x.humidity, x.description, x.visibility, x.is_daytime) == (
        "X", "", 0.0, 0.0, 0, "", 0, False)
    assert got[2].temperature is None and got[2].humidity == 70 and got[2].pressure == 1013
    assert got[2].feels_like == 0.0
    assert got[3].description == ""
    assert got[4].description == "first"
    assert got[5].wind_speed == 0.0 and got[5].visibility == 0
    assert got[6].city == "  Buea "


def test_enforce_schema_reasons_in_order(spark):
    rows = [
        response(1, body(name=None, main={"temp": None})),
        response(2, body(name="x" * 256)),
        response(3, body(main={"humidity": 3_000_000_000})),
        response(4, body()),
    ]
    got = {r.request_id: (r.valid, r.reasons) for r in ingest.enforce_schema(responses(spark, rows)).collect()}
    assert got[1] == (False, ["city:null", "temperature:null"])
    assert got[2] == (False, ["city:too_long"])
    assert got[3] == (False, ["humidity:out_of_range"])
    assert got[4] == (True, [])


def test_stamp_uses_request_time_and_trace(spark):
    rows = [response(1, body(), requested_at="2025-01-01 10:00:00.5", trace_id=""), response(2, body(), trace_id="ab" * 16)]
    got = {r.request_id: r for r in ingest.stamp_ingest(responses(spark, rows)).collect()}
    assert got[1].trace_id == "no_trace_id" and str(got[1].created_at) == "2025-01-01 10:00:00.500000"
    assert got[2].trace_id == "ab" * 16


def test_consecutive_ids_match_a_global_row_number(spark):
    df = spark.range(0, 5000).select(
        (F.col("id") * 7919 % 5000).alias("request_id"),
        F.expr("TIMESTAMP_NTZ'2024-01-01 00:00:00' + make_dt_interval(0, 0, 0, id % 97)").alias("requested_at"),
    )
    got = consecutive_ids(df, ["requested_at", "request_id"], start=10, partitions=7)
    brute = df.selectExpr("request_id", "row_number() OVER (ORDER BY requested_at, request_id) + 9 AS id")
    assert got.select("request_id", "id").exceptAll(brute).count() == 0
    assert got.count() == 5000


def test_repeat_write_gives_untraced_copy_the_next_id(spark):
    rows = [response(1, body(), requested_at="2025-01-01 00:00:02"), response(2, body(), requested_at="2025-01-01 00:00:01")]
    got = sorted((r.id, r.request_id, r.copy, r.trace_id) for r in ingest.repeat_write(ingest.accepted(responses(spark, rows))).collect())
    assert got == [(1, 2, 1, f"{2:032x}"), (2, 2, 2, "no_trace_id"), (3, 1, 1, f"{1:032x}"), (4, 1, 2, "no_trace_id")]


def test_ingest_batch_is_idempotent_and_quarantines(spark, tmp_path):
    rows = [response(1, body()), response(1, body()), response(2, body(name=...)), response(3, body(name="y" * 300))]
    df = responses(spark, rows)
    target, quarantine = str(tmp_path / "obs"), str(tmp_path / "quarantine")
    first = loading.ingest_responses(spark, df, target, quarantine, batch_id=1).collect()
    again = loading.ingest_responses(spark, df, target, quarantine, batch_id=1).collect()
    assert [r.id for r in first] == [1] and [r.id for r in again] == [1]
    q = {r.request_id: r.reason for r in spark.read.parquet(quarantine).collect()}
    assert q == {2: "missing_name", 3: "city:too_long"}
    more = loading.ingest_responses(spark, responses(spark, [response(9, body())]), target, quarantine, batch_id=2)
    assert [r.id for r in more.collect()] == [2]


def test_merge_inserts_only_unstored_traces(spark, tmp_path):
    from tests.rows import observation, observations

    stored = observations(spark, [observation(5, trace_id=f"{1:032x}"), observation(6, trace_id="no_trace_id")])
    rows = [response(1, body()), response(2, body(), requested_at="2025-01-02 00:00:00")]
    fresh = loading.merge_new_observations(spark, responses(spark, rows), str(tmp_path / "obs"), 1, base=stored).collect()
    assert [(r.id, r.trace_id) for r in fresh] == [(7, f"{2:032x}")]


def test_read_sharded_by_id_covers_every_row_once(spark):
    from stratus.sources.tables import read_sharded
    from tests.rows import observation, observations

    obs = observations(spark, [observation(i * 37) for i in range(1, 200)])
    tagged = read_sharded(obs, by="id", shards=5)
    assert tagged.count() == 199 and tagged.select("id").distinct().count() == 199
    assert sorted(r.shard for r in tagged.select("shard").distinct().collect()) == [0, 1, 2, 3, 4]
    ranges = tagged.groupBy("shard").agg(F.min("id").alias("lo"), F.max("id").alias("hi")).orderBy("shard").collect()
    assert all(a.hi < b.lo for a, b in zip(ranges, ranges[1:]))
