"""Properties over generated rows: encoding round-trips, incremental syncs add up."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stratus.operators import raw
from stratus.schemas import OBSERVATION_SCHEMA

texts = st.text(min_size=0, max_size=12)
finite = st.floats(allow_nan=False, allow_infinity=False, width=64)
ints = st.integers(min_value=-(2**31), max_value=2**31 - 1)
times = st.one_of(
    st.none(),
    st.datetimes(min_value=dt.datetime(1970, 1, 2), max_value=dt.datetime(2100, 1, 1)),
)
rows = st.lists(
    st.tuples(texts, texts, finite, finite, finite, finite, ints, ints, finite, ints, texts, ints,
              st.booleans(), times, st.one_of(st.none(), texts)),
    min_size=1,
    max_size=25,
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_decoding_inverts_encoding(spark, generated):
    data = [(i + 1,) + r for i, r in enumerate(generated)]
    obs = spark.createDataFrame(data, OBSERVATION_SCHEMA)
    encoded = raw.encode_raw(obs).withColumnRenamed("id", "source_id")
    decoded = {r.source_id: r for r in raw.decode_raw(encoded, keep=("source_id",)).collect()}
    for row in data:
        got = decoded[row[0]]
        assert got.id == row[0]
        assert (got.city, got.country, got.description) == (row[1], row[2], row[11])
        assert (got.latitude, got.longitude, got.temperature, got.feels_like, got.wind_speed) == (
            row[3], row[4], row[5], row[6], row[9])
        assert (got.humidity, got.pressure, got.wind_direction, got.visibility) == (row[7], row[8], row[10], row[12])
        assert got.is_daytime == row[13]
        expected = "" if row[14] is None else row[14].strftime("%Y-%m-%dT%H:%M:%S.%f")
        assert got.created_at == expected


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(st.tuples(st.integers(0, 10**6), st.integers(0, 50)), min_size=1, max_size=300, unique_by=lambda t: t[0]),
    st.integers(1, 9),
    st.integers(-5, 100),
)
def test_consecutive_ids_follow_the_global_order(spark, pairs, partitions, start):
    from stratus.operators.ids import consecutive_ids

    rows = [(rid, dt.datetime(2024, 1, 1) + dt.timedelta(seconds=s)) for rid, s in pairs]
    df = spark.createDataFrame(rows, "request_id long, requested_at timestamp_ntz")
    got = {r.request_id: r.id for r in consecutive_ids(df, ["requested_at", "request_id"], start, partitions=partitions).collect()}
    order = sorted(rows, key=lambda r: (r[1], r[0]))
    assert got == {rid: start + i for i, (rid, _) in enumerate(order)}


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(1, 40), min_size=1, max_size=3))
def test_incremental_syncs_add_up_to_the_full_table(spark, tmp_path_factory, cuts):
    from pyspark.sql import functions as F

    from stratus.operators import replication
    from stratus.schemas import RAW_SCHEMA

    folder = tmp_path_factory.mktemp("sync")
    data = [(i,) + ("c", "CM", 1.0, 2.0, 20.0, 21.0, 50, 1000, 1.0, 90, "mist", 9000, True,
                    dt.datetime(2025, 1, 1) + dt.timedelta(minutes=i), "a" * 32) for i in range(1, 41)]
    obs = spark.createDataFrame(data, OBSERVATION_SCHEMA)
    empty = spark.createDataFrame([], RAW_SCHEMA)
    appended = []
    for cut in sorted(cuts) + [40]:
        run = replication.sync_incremental_raw(
            spark, obs.filter(F.col("id") <= cut), empty, str(folder / "append"), str(folder / "state"),
            "2025-02-01 00:00:00")
        appended += [r.id for r in raw.decode_raw(run).select("id").collect()]
    assert sorted(appended) == list(range(1, 41))
