"""Plan shapes: pushed filters, partial group limits, partition pruning, no Python."""

from stratus.operators import raw as raw_ops
from stratus.operators import typed
from stratus.sources.tables import read_observations, read_raw


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_range_filter_reaches_the_scan(spark, tables_small):
    text = plan(typed.time_range(read_observations(spark, tables_small)))
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at" in text


def test_rain_filter_and_pruning_reach_the_scan(spark, tables_small):
    text = plan(typed.rainy(read_observations(spark, tables_small)))
    assert "StringContains(description,rain)" in text
    read_schema = text.split("ReadSchema: ")[1]
    assert read_schema.startswith("struct<id:bigint,city:string,country:string,temperature:double,humidity:int")
    assert "latitude" not in read_schema and "pressure" not in read_schema
    assert "TakeOrderedAndProject" in text


def test_newest_per_city_limits_before_the_shuffle(spark, tables_small):
    df = typed.latest_per_city(read_observations(spark, tables_small))
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in text


def test_no_python_in_table_queries(spark, tables_small):
    obs, raw = read_observations(spark, tables_small), read_raw(spark, tables_small)
    for df in [typed.hottest(obs), typed.latest_per_city(obs), raw_ops.raw_latest_per_city(raw), raw_ops.decode_raw(raw)]:
        text = plan(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_filters_on_decoded_fields_do_not_repeat_the_parse(spark, tables_small):
    from stratus.sources.tables import read_responses
    from stratus.operators import ingest

    raw_plan = plan(raw_ops.raw_extreme(read_raw(spark, tables_small)))
    assert raw_plan.count("parseJson") == 1
    ingest_plan = plan(ingest.flatten_payload(read_responses(spark, tables_small)))
    assert ingest_plan.count("parseJson") == 1


def test_partition_counts_follow_size(spark, tables_small):
    from stratus.runtime import partitions_for

    obs = read_observations(spark, tables_small)
    floor = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert partitions_for(obs) == floor
    assert partitions_for(obs, target_bytes=1024) > floor
    assert partitions_for(spark.createDataFrame([(1,)], "x int")) == floor
