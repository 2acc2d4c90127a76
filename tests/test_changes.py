"""Updates and deletes reach the replica, compared with a row-by-row check in plain Python."""

import json

from pyspark.sql import functions as F

from stratus.operators import changes, replication
from stratus.sources.tables import read_observations, read_raw
from tests.rows import observation, observations, ts

TIME = "2025-04-01 00:00:00"
RAW = "_raw_id string, _extracted_at timestamp_ntz, _data string"


def _content(df):
    rows = [json.loads(r._data) for r in df.collect()]
    return {r["id"]: r for r in rows}, len(rows)


def _source(obs):
    return {r.id: json.loads(r._data) for r in obs.select("id", changes.raw_json().alias("_data")).collect()}


def test_changes_of_stored_tables(spark, tables_odd, tmp_path):
    target, runs = str(tmp_path / "t"), str(tmp_path / "runs")
    raw, stored = read_raw(spark, tables_odd), read_observations(spark, tables_odd)
    obs = stored.filter("id % 97 != 3").withColumn("temperature", F.expr("temperature + if(id % 97 = 7, 1, 0)"))
    found = {r.id: r for r in changes.sync_changes_raw(spark, obs, raw, target, TIME, runs, rows_per_block=100).collect()}

    newest = {}
    for r in sorted(raw.collect(), key=lambda r: (r._extracted_at, r._raw_id.encode())):
        try:
            row = json.loads(r._data)
        except (TypeError, ValueError):
            continue
        if isinstance(row, dict) and type(row.get("id")) is int:
            newest[row["id"]] = row
    source, want = _source(obs), {}
    for i in source.keys() | newest.keys():
        if i not in newest:
            want[i] = "insert"
        elif i not in source:
            want[i] = "delete"
        else:
            mine, copy = dict(source[i]), {k: newest[i].get(k) for k in source[i]}
            for row in (mine, copy):
                row["created_at"] = row["created_at"] and ts(row["created_at"])
            if mine != copy:
                want[i] = "update"
    assert {i: r.change for i, r in found.items()} == want and set(want.values()) == {"insert", "update", "delete"}
    assert all((r._data is None) == (r.change == "delete") for r in found.values())
    repaired, rows = _content(changes.read_repaired(spark, raw, target))
    assert rows == len(source) and repaired.keys() == source.keys()
    assert all(repaired[i] == source[i] for i, change in want.items() if change != "delete")

    assert changes.sync_changes_raw(spark, obs, raw, target, TIME, runs).isEmpty()
    later = stored.filter("id % 97 != 5")
    changed = changes.sync_changes_raw(spark, later, raw, target, TIME, runs)
    kinds = {r.change: r["count"] for r in changed.groupBy("change").count().collect()}
    count = lambda rule: stored.filter(rule).count()
    assert kinds == {"insert": count("id % 97 = 3"), "delete": count("id % 97 = 5"), "update": count("id % 97 = 7")}
    assert _content(changes.read_repaired(spark, raw, target))[0].keys() == _source(later).keys()
    logged = sorted((json.loads(r.run)["records_deleted"] for r in spark.read.parquet(runs).collect()))
    assert logged == sorted([0, kinds["delete"], list(want.values()).count("delete")])


def test_values_compare_by_value_and_type(spark, tmp_path):
    obs = observations(spark, [observation(i, trace_id=None, wind_speed=0.0) for i in range(1, 10)])
    good = json.loads(obs.select(changes.raw_json().alias("d")).first().d)
    # Made-up copies: the first four hold the same values, the others don't.
    altered = [{"humidity": 50.0}, {"trace_id": ...}, {"created_at": "2025-01-01T00:00:00"}, {"wind_speed": -0.0, "more": 1},
               {"humidity": "50"}, {"city": "buea"}, {"trace_id": 7}, {"country": ...}]
    rows = [(f"r{i}", ts("2025-01-02"), json.dumps({k: v for k, v in (good | a | {"id": i}).items() if v is not ...})) for i, a in enumerate(altered, 1)]
    rows += [("old", ts("2025-01-01"), json.dumps(good | {"id": 1, "city": "X"})), ("tail", ts("2025-01-03"), rows[0][2] + " x"), ("none", None, None)]
    raw = spark.createDataFrame(rows, RAW)
    found = changes.sync_changes_raw(spark, obs, raw, str(tmp_path / "t"), TIME, str(tmp_path / "runs"))
    assert {r.id: r.change for r in found.collect()} == {5: "update", 6: "update", 7: "update", 8: "update", 9: "insert"}


def test_empty_sides_and_a_stopped_run(spark, tmp_path, monkeypatch):
    obs = observations(spark, [observation(1), observation(2)])
    raw, none = replication.raw_rows(obs, TIME, "t"), observations(spark, [])
    args = raw, str(tmp_path / "t"), TIME, str(tmp_path / "runs")
    assert changes.sync_changes_raw(spark, none, raw.limit(0), str(tmp_path / "e"), *args[2:]).isEmpty()
    assert changes.sync_changes_raw(spark, obs, *args).isEmpty()

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(changes, "write_version", stop)
        try:
            changes.sync_changes_raw(spark, none, *args)
        except RuntimeError:
            pass
    assert changes.read_repaired(spark, raw, args[1]).count() == 2
    assert [r.change for r in changes.sync_changes_raw(spark, none, *args).collect()] == ["delete"] * 2
    assert changes.read_repaired(spark, raw, args[1]).isEmpty()
    assert changes.sync_changes_raw(spark, obs, *args).count() == 2
