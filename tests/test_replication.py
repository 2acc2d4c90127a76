import json

from pyspark.sql import functions as F

from stratus.operators import raw, replication, synclog
from stratus.schemas import RAW_SCHEMA, SUMMARY_SCHEMA
from stratus.sources.tables import read_cities, read_observations
from tests.rows import observation, observations, ts


def test_incremental_syncs_add_up_to_a_full_sync(spark, tmp_path):
    obs = observations(spark, [observation(i, created_at=f"2025-01-0{i} 00:00:00") for i in range(1, 7)])
    dest = spark.createDataFrame([("x", ts("2025-01-01 00:00:00"), None, raw.encode_raw(obs.filter("id <= 2")).first()._data)], RAW_SCHEMA)
    append, state = str(tmp_path / "append"), str(tmp_path / "state")
    first = replication.sync_incremental_raw(spark, obs.filter("id <= 4"), dest, append, state, "2025-02-01 00:00:00")
    assert sorted(r._raw_id for r in first.collect()) == ["inc1-2", "inc1-3", "inc1-4"]
    again = replication.sync_incremental_raw(spark, obs.filter("id <= 4"), dest, append, state, "2025-02-01 00:00:00")
    assert again.count() == 0
    more = replication.sync_incremental_raw(spark, obs, dest, append, state, "2025-02-02 00:00:00")
    assert sorted(raw.decode_raw(more).select("id").toPandas()["id"]) == [5, 6]


def test_full_sync_overwrites_and_counts(spark, tmp_path):
    obs = observations(spark, [observation(i) for i in range(1, 4)])
    target = str(tmp_path / "raw")
    replication.sync_full_raw(spark, obs, target, "2025-01-01 00:00:00", str(tmp_path / "runs"))
    out = replication.sync_full_raw(spark, obs, target, "2025-01-02 00:00:00", str(tmp_path / "runs"))
    assert out.count() == 3 and out.select("_raw_id").distinct().count() == 3

    def write(df):
        df.write.mode("overwrite").parquet(str(tmp_path / "filtered"))

    stats = replication.replicate(spark, obs, write, "2025-01-01 00:00:00", "t", predicate="id > 1")
    assert (stats["records_emitted"], stats["records_filtered_out"], stats["records_committed"]) == (3, 1, 2)
    assert stats["bytes_committed"] < stats["bytes_emitted"] and stats["status"] == "completed"


def test_reconcile_and_mismatches(spark):
    obs = observations(spark, [observation(1, city="A"), observation(2, city="A", humidity=81), observation(3, city="B")])
    enc = raw.encode_raw(obs.filter("id <= 2")).collect()
    rows = [(f"r{e.id}", ts("2025-01-01 00:00:00"), None, e._data) for e in enc]
    rows.append(("r2b", ts("2025-01-02 00:00:00"), None, enc[1]._data.replace('"humidity":81', '"humidity":82')))
    rows.append(("junk", ts("2025-01-02 00:00:00"), None, "{}"))
    raw_df = spark.createDataFrame(rows, RAW_SCHEMA)
    counts = {r.city: (r.typed_rows, r.raw_ids, r.raw_rows) for r in replication.reconcile_sync_counts(obs, raw_df).collect()}
    assert counts == {"A": (2, 2, 3), "": (0, 0, 1)}
    diffs = [(r.id, r.field, r.typed_value, r.raw_value) for r in replication.replica_mismatches(obs, raw_df).collect()]
    assert diffs == [(2, "humidity", "81", "82")]


# A summary document in the shape the replication orchestrator logs, with the
# stage timings of a published sample run.
SAMPLE = """2025-02-25 10:00:00 replication-orchestrator INFO sync summary: {
  "status" : "completed", "recordsSynced" : 2219, "bytesSynced" : 652838,
  "startTime" : 1740477600000, "endTime" : 1740477603138,
  "totalStats" : { "recordsCommitted" : 2219 },
  "performanceMetrics" : {
    "processFromSource" : { "elapsedTimeInNanos" : 232984994, "executionCount" : 2223, "avgExecTimeInNanos" : 104806.56500224922 },
    "readFromSource" : { "elapsedTimeInNanos" : 1638341273, "executionCount" : 3131, "avgExecTimeInNanos" : 523264.539444267 },
    "processFromDest" : { "elapsedTimeInNanos" : 26957750, "executionCount" : 1, "avgExecTimeInNanos" : 2.695775E7 },
    "writeToDest" : { "elapsedTimeInNanos" : 499143790, "executionCount" : 2220, "avgExecTimeInNanos" : 224839.54504504506 },
    "readFromDest" : { "elapsedTimeInNanos" : 2786901093, "executionCount" : 1611, "avgExecTimeInNanos" : 1729919.9832402235 },
    "idle" : { "elapsedTimeInNanos" : 5, "executionCount" : 0, "avgExecTimeInNanos" : NaN }
  }
}"""

FAILED = """2025-03-05 11:19:16 replication-orchestrator INFO sync summary: {
  "status" : "failed", "recordsSynced" : 0, "bytesSynced" : 0, "startTime" : 1741173554143, "endTime" : 1741173554143,
  "totalStats" : { "recordsCommitted" : 0 },
  "failures" : [ { "failureOrigin" : "destination", "externalMessage" : "Connection refused" },
                 { "failureOrigin" : "source", "externalMessage" : "second" } ]
}"""


def test_sync_log_metrics_known_answer(spark):
    rows = [(1, "c", ts("2025-02-25 10:00:00"), SAMPLE), (1, "c", ts("2025-02-25 10:00:00"), SAMPLE),
            (2, "c", ts("2025-03-05 11:19:16"), FAILED)]
    df = spark.createDataFrame(rows, SUMMARY_SCHEMA)
    got = {(r.run_id, r.stage): r for r in synclog.sync_log_metrics(df).collect()}
    assert got[(1, "processFromSource")].avg_ns == 232984994 / 2223
    assert got[(1, "processFromDest")].avg_ns == 26957750.0
    assert got[(1, "readFromDest")].avg_ns == 2786901093 / 1611
    assert got[(1, "idle")].avg_ns is None
    first = got[(1, "readFromSource")]
    assert first.duration_ms == 3138 and str(first.started_at) == "2025-02-25 10:00:00"
    assert abs(first.records_per_s - 2219 / 3.138) < 1e-9
    assert got[(2, None)].records_per_s is None and len(got) == 7
    fails = synclog.sync_failures(df).collect()
    assert [(r.run_id, r.failure_origin, r.failure_message, r.records_committed) for r in fails] == [
        (2, "destination", "Connection refused", 0)]


def test_failed_write_is_reported(spark):
    obs = observations(spark, [observation(1), observation(2)])

    def write(df):
        raise RuntimeError("destination refused the write")

    stats = replication.replicate(spark, obs, write, "2025-01-01 00:00:00", "t")
    assert stats["status"] == "failed" and stats["records_committed"] == 0
    assert "refused" in stats["error"]
    rows = replication.stats_frame(spark, stats).collect()
    assert [(r.stream, r.status) for r in rows] == [("weather_data", "failed"), (None, "failed")]


def test_streams_of_one_run(spark, tables_small, tmp_path):
    target, runs = str(tmp_path / "raw"), str(tmp_path / "runs")
    cities, obs = read_cities(spark, tables_small), read_observations(spark, tables_small)
    streams = {"cities": replication.Stream(cities, "city_id", "active"), "weather_data": replication.Stream(obs, "id", F.lit(None) | (F.col("humidity") > 50))}
    for _ in range(2):
        report = {r.stream: r for r in replication.sync_streams(spark, streams, target, "2025-04-01 00:00:00", runs).collect()}
    assert set(report) == {"cities", "weather_data", None}
    assert report["cities"].records_committed == cities.filter("active").count() < cities.count() == report["cities"].records_emitted
    assert report["weather_data"].records_committed == obs.filter("humidity > 50").count() == replication.read_full_raw(spark, f"{target}/weather_data").count()
    for row in report.values():
        assert row.status == "completed"
        for what in ("records", "bytes"):
            assert row[f"{what}_emitted"] == row[f"{what}_filtered_out"] + row[f"{what}_committed"] > 0
            assert report[None][f"{what}_emitted"] == report["cities"][f"{what}_emitted"] + report["weather_data"][f"{what}_emitted"]
    city = replication.read_full_raw(spark, f"{target}/cities").selectExpr("from_json(_data, 'city_id long, name string') c").select("c.*")
    assert city.exceptAll(cities.select("city_id", "name")).count() == 0

    broken = streams | {"cities": replication.Stream(cities.withColumn("name", F.raise_error(F.lit("lost"))), "city_id")}
    report = {r.stream: r for r in replication.sync_streams(spark, broken, target, "2025-04-01 00:00:00", runs).collect()}
    assert {s: r.status for s, r in report.items()} == {"cities": "failed", "weather_data": "completed", None: "failed"}
    assert report[None].records_committed == report["weather_data"].records_committed
    assert replication.read_full_raw(spark, f"{target}/cities").count() == city.count()
    logged = [json.loads(r.run) for r in spark.read.parquet(runs).collect()]
    assert sorted(r["status"] for r in logged) == ["completed", "completed", "failed"]
    assert ["lost" in (s["error"] or "") for r in logged if r["status"] == "failed" for s in r["streams"]] == [True, False]
