"""Stops, retries and odd input: nothing is lost, doubled or renumbered."""

import pytest
from pyspark.sql import functions as F

from stratus.functions.jsonfields import lenient_field, parse_object
from stratus.operators import loading, replication
from stratus.sources.sinks import read_batches, write_batch
from tests.rows import observation


def test_only_one_whole_object_is_accepted(spark):
    # Made-up bodies, most of them broken on purpose.
    texts = ['{"a":1}', ' {"a": {"b":[1,2]}} \n', '{"a":1} trailing', '{"a":1}{"a":2}', '{"a":1},{"a":2}', '{"a":1}]', "[1]", "{", "", '{"a":1},"end of text"', None]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, body string")
    found = {r.i: r.ok for r in rows.select("i", parse_object(F.col("body")).isNotNull().alias("ok")).collect()}
    assert [i for i, ok in found.items() if ok] == [0, 1]


def test_unreadable_values_are_null(spark):
    values = ['70', '"70"', '" -7.5e1 "', 'true', '"70d"', '"NaN"', '{"x":1}', '[1]', 'null']
    rows = spark.createDataFrame([(i, f'{{"v":{v}}}') for i, v in enumerate(values)] + [(99, "{}")], "i int, body string")
    v = F.parse_json("body")
    found = rows.select(lenient_field(v, "$.v", "double", 0.0).alias("n"), lenient_field(v, "$.v", "string", "").alias("t")).collect()
    assert [r.n for r in found] == [70, 70, -75, None, None, None, None, None, None, 0]
    assert [r.t for r in found] == ["70", "70", " -7.5e1 ", None, "70d", "NaN", None, None, None, ""]


def test_ids_are_kept_by_a_retry_and_never_given_twice(spark, tmp_path):
    target = str(tmp_path / "observations")
    loading.create_if_absent(spark, target, loading.OBSERVATION_SCHEMA)
    assert loading.reserve_ids(spark, target, 1, 5) == 1  # the batch stops here, before writing rows
    assert loading.reserve_ids(spark, target, 2, 3) == 6
    assert loading.reserve_ids(spark, target, 1, 5) == 1
    assert loading.reserve_ids(spark, target, 2, 9) == 9  # has grown: moves above every other id


def test_writers_take_turns_on_one_table(spark, tables_small, tmp_path):
    """Ingest, merge and append in any order, with retries and repeats, give every observation one id."""
    responses = spark.read.parquet(f"{tables_small}/api_responses.parquet")
    part = lambda i: responses.filter(F.pmod("request_id", F.lit(4)) == i)
    for order in ("imaim", "amima"):
        target, quarantine = str(tmp_path / order / "obs"), str(tmp_path / order / "bad")
        for batch, writer in enumerate(order * 2):
            # The second time round, a batch is either retried or loaded again as a new one.
            batch_id, number = (batch if batch < 5 or batch % 2 else batch - 5), batch % 5 % 4
            if writer == "i":
                loading.ingest_responses(spark, part(number), target, quarantine, batch_id)
            elif writer == "m":
                loading.merge_new_observations(spark, part(number), target, batch_id, quarantine_path=quarantine)
            elif batch < 5:
                rows = [observation(1000 * (batch + 1) + i, trace_id=f"made up {batch} {i}") for i in range(3)]
                loading.append_observations(spark, spark.createDataFrame(rows, loading.OBSERVATION_SCHEMA), target, batch_id, unique=True)
        stored = read_batches(spark, target, loading.STORED_SCHEMA)
        assert stored.count() == stored.select("id").distinct().count()
        requests = stored.filter("request_id is not null")
        assert requests.count() == requests.select("request_id").distinct().count() > 10
        bad = spark.read.parquet(quarantine)
        assert bad.count() == bad.select("request_id").distinct().count()


def test_taken_ids_are_refused(spark, tmp_path):
    rows = spark.createDataFrame([observation(7), observation(9)], loading.OBSERVATION_SCHEMA)
    target = str(tmp_path / "obs")
    assert loading.append_observations(spark, rows, target, 1, unique=True).count() == 2
    assert loading.append_observations(spark, rows, target, 1, unique=True).count() == 2
    with pytest.raises(ValueError, match="already stored"):
        loading.append_observations(spark, rows.limit(1), target, 2, unique=True)
    with pytest.raises(ValueError, match="already stored"):
        loading.reserve_ids(spark, target, 3, rows=5, start=6)
    assert loading.reserve_ids(spark, target, 3, rows=5) == 10


def test_an_empty_retry_clears_the_batch(spark, tmp_path):
    rows = spark.range(3)
    write_batch(rows, str(tmp_path), 1)
    write_batch(rows, str(tmp_path), 2)
    write_batch(rows.limit(0), str(tmp_path), 1)
    assert read_batches(spark, str(tmp_path), rows.schema).filter("batch_id = 1").count() == 0
    assert read_batches(spark, str(tmp_path), rows.schema).count() == 3


def test_rows_that_arrive_during_a_sync_follow_later(spark, tmp_path, monkeypatch):
    table, out = str(tmp_path / "source"), [str(tmp_path / n) for n in ("raw", "state")]
    observation_rows = [observation(i) for i in (1, 2, 3)]
    source = lambda: spark.read.schema(loading.OBSERVATION_SCHEMA).parquet(table)
    spark.createDataFrame(observation_rows[:2], loading.OBSERVATION_SCHEMA).write.parquet(table)
    empty = spark.createDataFrame([], "_data string")
    write = replication.write_batch

    def write_then_grow(frame, path, batch_id):
        write(frame, path, batch_id)
        if path == out[0] and batch_id == 0:
            spark.createDataFrame(observation_rows[2:], loading.OBSERVATION_SCHEMA).write.mode("append").parquet(table)
            spark.catalog.refreshByPath(table)

    monkeypatch.setattr(replication, "write_batch", write_then_grow)
    for _ in range(3):
        replication.sync_incremental_raw(spark, source(), empty, *out, "2025-01-01 00:00:00")
    ids = [r._raw_id.split("-")[1] for r in spark.read.parquet(out[0]).collect()]
    assert sorted(ids) == ["1", "2", "3"]


def test_a_failed_full_sync_keeps_the_old_snapshot(spark, tmp_path):
    target, runs = str(tmp_path / "raw"), str(tmp_path / "runs")
    rows = spark.createDataFrame([observation(1), observation(2)], loading.OBSERVATION_SCHEMA)
    assert replication.sync_full_raw(spark, rows, target, "2025-01-01 00:00:00", runs).count() == 2
    broken = rows.withColumn("city", F.when(F.col("id") == 2, F.raise_error(F.lit("lost"))).otherwise(F.col("city")))
    with pytest.raises(RuntimeError, match="lost"):
        replication.sync_full_raw(spark, broken, target, "2025-01-02 00:00:00", runs)
    assert replication.read_full_raw(spark, target).count() == 2
    assert spark.read.parquet(runs).filter("run like '%\"failed\"%'").count() == 1


def test_merging_again_inserts_nothing(spark, tables_small, tmp_path):
    responses = spark.read.parquet(f"{tables_small}/api_responses.parquet")
    target = str(tmp_path / "observations")
    first = loading.merge_new_observations(spark, responses, target, 1)
    before = sorted(first.select("id", "trace_id").collect())
    assert before and loading.merge_new_observations(spark, responses, target, 2).count() == 0
    stored = spark.read.parquet(target).select("id", "trace_id")
    assert sorted(stored.collect()) == before


def test_a_small_batch_is_one_file(spark, tables_small, tmp_path):
    """Every later load opens all files of the table, so a batch has no more than its rows need."""
    responses = spark.read.parquet(f"{tables_small}/api_responses.parquet")
    loading.ingest_responses(spark, responses, str(tmp_path / "obs"), str(tmp_path / "bad"), 1)
    assert len(list((tmp_path / "obs" / "batch_id=1").glob("*.parquet"))) == 1
