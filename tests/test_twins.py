"""Each raw-table question agrees with its typed-table twin on replicated rows."""

import pytest
from pyspark.sql import functions as F

from stratus.operators import ingest
from stratus.operators import raw as raw_ops
from stratus.operators import typed
from stratus.sources.tables import read_observations, read_raw_lines, read_responses


@pytest.fixture(scope="module")
def pair(spark, tables_small):
    # Rows with an insert time: the raw order sorts a missing time as '' (last),
    # the typed order ranks it first, so only timed rows have identical answers.
    obs = read_observations(spark, tables_small).filter(F.col("created_at").isNotNull()).cache()
    replicated = raw_ops.encode_raw(obs).select(
        F.concat(F.lit("r"), F.col("id").cast("string")).alias("_raw_id"),
        F.lit(None).cast("timestamp_ntz").alias("_extracted_at"),
        F.lit(None).cast("string").alias("_meta"),
        "_data",
    ).cache()
    return obs, replicated


def rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_maxima_twins(pair):
    obs, rep = pair
    assert rows(typed.hottest(obs, 25), ["city", "country", "max_temperature"]) == rows(
        raw_ops.raw_hottest(rep, 25), ["city", "country", "max_temperature"])
    assert rows(typed.windiest(obs, 25), ["city", "country", "max_wind_speed"]) == rows(
        raw_ops.raw_windiest(rep, 25), ["city", "country", "max_wind_speed"])


def test_condition_twins(pair):
    obs, rep = pair
    cols = ["city", "country", "temperature", "humidity", "wind_speed"]
    assert rows(typed.rainy(obs, 30), cols) == rows(raw_ops.raw_rainy(rep, 30), cols)
    assert rows(typed.clear_sky(obs, 30), cols) == rows(raw_ops.raw_clear_sky(rep, 30), cols)
    assert rows(typed.extreme(obs, n=30), cols + ["visibility"]) == rows(raw_ops.raw_extreme(rep, n=30), cols + ["visibility"])
    hw = ["city", "country", "temperature", "humidity"]
    assert rows(typed.heatwave(obs, n=30), hw) == rows(raw_ops.raw_heatwave(rep, n=30), hw)


def test_latest_twins(pair):
    obs, rep = pair
    cols = ["city", "country", "temperature", "humidity", "description"]
    assert rows(typed.latest_per_city(obs), cols) == rows(raw_ops.raw_latest_per_city(rep), cols)


def test_json_lines_reader_feeds_raw_queries(spark, pair, tmp_path):
    _, rep = pair
    rep.select(F.col("_data").alias("value")).write.text(str(tmp_path / "lines"))
    from_lines = read_raw_lines(spark, str(tmp_path / "lines"))
    assert raw_ops.raw_count(from_lines).first().n == rep.count()
    cols = ["city", "country", "max_temperature"]
    assert rows(raw_ops.raw_hottest(from_lines), cols) == rows(raw_ops.raw_hottest(rep), cols)


def test_valid_plus_rejected_is_every_distinct_request(spark, tables_odd):
    responses = read_responses(spark, tables_odd)
    checked = ingest.validated(responses)
    accepted = ingest.accepted_rows(checked).select("request_id")
    rejected = ingest.rejected_rows(checked).select("request_id")
    everything = responses.select("request_id").distinct()
    assert accepted.join(rejected, "request_id").count() == 0
    assert accepted.unionByName(rejected).exceptAll(everything).count() == 0
    assert everything.exceptAll(accepted.unionByName(rejected)).count() == 0
