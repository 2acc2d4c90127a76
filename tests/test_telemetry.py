import json
import random

from stratus.operators import telemetry
from tests.rows import observation, observations, response, responses


def test_request_log_events_and_redaction(spark):
    ok = json.dumps({"name": "Buea", "main": {"temp": 21.5, "humidity": "70"}, "weather": [{"main": "Clouds"}]})
    # Made-up transport error text for the test; the key is not a real one.
    err = "Max retries exceeded with url: /weather?q=Buea&appid=abc123&units=metric (Caused by timeout)"
    rows = [
        response(1, ok),
        response(2, None, status=None, error=err, elapsed=None),
        response(3, '{"cod":401}', status=401),
        response(4, '{"main": {}}'),
        response(5, "cut {"),
        response(6, "x" * 600),
    ]
    got = {r.request_id: r for r in telemetry.request_log(responses(spark, rows)).collect()}
    assert got[1].events == ["request_started", "response_received", "fetched"]
    assert (got[1].temperature, got[1].humidity, got[1].weather_description, got[1].error) == (21.5, 70, "Unknown", False)
    assert got[2].events == ["request_started", "request_exception"] and got[2].error
    assert "appid=***&units" in got[2].error_message and "abc123" not in got[2].error_message
    assert got[3].events == ["request_started", "response_received", "http_failure"]
    assert got[4].events == ["request_started", "response_received", "missing_name"]
    assert got[5].events == ["request_started", "response_received"] and got[5].temperature is None
    assert len(got[6].response_body) == 500


def test_histogram_counts_and_quantiles(spark):
    rng = random.Random(7)
    values = [rng.random() * 3 for _ in range(2000)]
    rows = [response(i, "{}", elapsed=v) for i, v in enumerate(values)]
    rows += [response(0, "{}", elapsed=values[0]), response(5000, None, status=None, elapsed=None)]
    df = responses(spark, rows)
    hist = {r.le: r for r in telemetry.latency_histogram(df).collect()}
    assert hist[float("inf")].cumulative_count == 2000 == hist[0.5]["count"]
    assert hist[1.0].cumulative_count == sum(v <= 1.0 for v in values)
    assert abs(hist[0.005].sum_s - sum(values)) < 1e-6
    ordered = sorted(values)
    for r in telemetry.latency_quantiles(df).collect():
        below = sum(v <= r.elapsed_s for v in ordered) / len(ordered)
        strictly = sum(v < r.elapsed_s for v in ordered) / len(ordered)
        assert below >= r.p - 0.01 and strictly <= r.p + 0.01


def test_approx_distinct_cities_is_close(spark):
    rows = [response(i, json.dumps({"name": "x"}), city=f"c{i % 900}", requested_at="2025-01-01 05:00:00") for i in range(3000)]
    got = telemetry.approx_distinct_cities(responses(spark, rows)).collect()
    assert len(got) == 1 and abs(got[0].cities - 900) <= 45


def test_landing_duplicates_and_late(spark):
    rows = [
        response(1, "{}", requested_at="2025-01-01 00:00:00", landed_at="2025-01-01 01:00:00"),
        response(1, "{}", requested_at="2025-01-01 00:00:00", landed_at="2025-01-01 01:00:00"),
        response(2, "{}", requested_at="2025-01-01 00:00:00", landed_at="2025-01-01 01:00:00.000001"),
        response(2, "{}", requested_at="2025-01-01 00:00:00", landed_at="2025-01-01 03:00:00"),
        response(3, None, status=None, error=None),
        response(3, None, status=None, error=None),
    ]
    df = responses(spark, rows)
    dup = {r.request_id: (r.copies, r.identical) for r in telemetry.landing_duplicates(df).collect()}
    assert dup == {1: (2, True), 2: (2, False), 3: (2, True)}
    late = telemetry.late_responses(df).collect()
    assert [r.request_id for r in late] == [2] and late[0].delay_s in (3600.000001, 10800.0)


def test_city_name_mismatch_loose_equality(spark):
    rows = [
        response(1, json.dumps({"name": "Yaoundé"}), city="Yaoundé"),
        response(2, json.dumps({"name": " buea "}), city="Buea"),
        response(3, json.dumps({"name": "Limbe"}), city="Limbe"),
        response(4, json.dumps({"name": "Kumba"}), city="Tiko"),
        response(5, json.dumps({"name": None}), city="Tiko"),
        response(6, json.dumps({"name": "STRASSE"}), city="straße"),
    ]
    got = {r.request_id: r.same_loosely for r in telemetry.city_name_mismatch(responses(spark, rows)).collect()}
    assert got == {1: True, 2: True, 4: False, 6: True}


def test_trace_lookup_routes_untraced_rows_around_the_join(spark):
    obs = observations(spark, [observation(1, trace_id="a" * 32), observation(2, trace_id="no_trace_id"),
                               observation(3, trace_id=None), observation(4, trace_id="b" * 32)])
    reqs = responses(spark, [response(9, "{}", trace_id="a" * 32), response(9, "{}", trace_id="a" * 32)])
    got = sorted((r.id, r.request_id, r.matched) for r in telemetry.trace_lookup(obs, reqs).collect())
    assert got == [(1, 9, True), (2, None, False), (3, None, False), (4, None, False)]


def test_request_counts_by_any_subset(spark):
    rows = [response(1, '{"name": "x"}', city="A"), response(2, None, status=None, city="A"),
            response(3, '{"name": "y"}', city="B"), response(3, '{"name": "y"}', city="B")]
    df = responses(spark, rows)
    both = {(r.city, r.outcome): r.requests for r in telemetry.request_counts(df).collect()}
    assert both == {("A", "ok"): 1, ("A", "request_error"): 1, ("B", "ok"): 1}
    by_city = {(r.city, r.outcome): r.requests for r in telemetry.request_counts(df, by=("city",)).collect()}
    assert by_city == {("A", None): 2, ("B", None): 1}
    total = telemetry.request_counts(df, by=()).collect()
    assert [(r.city, r.outcome, r.requests) for r in total] == [(None, None, 3)]


def test_stream_session_keeps_settings_but_sizes_state(spark):
    from stratus.streaming.queries import stream_session

    child = stream_session(spark, 3)
    assert child.conf.get("spark.sql.shuffle.partitions") == "3"
    assert child.conf.get("spark.sql.session.timeZone") == spark.conf.get("spark.sql.session.timeZone")
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert stream_session(spark, None) is spark


def test_stale_cities_boundaries(spark):
    from stratus.schemas import CITY_SCHEMA
    from tests.rows import ts

    ok = json.dumps({"name": "x"})
    cities = spark.createDataFrame([
        (1, "Kribi", "CM", 2.9, 9.9, True, ts("2024-01-01 00:00:00")),
        (2, "Kribi", "GA", 0.4, 9.4, True, ts("2024-01-01 00:00:00")),
        (3, "Edea", "CM", 3.8, 10.1, True, ts("2024-01-01 00:00:00")),
        (4, "Old", "CM", 3.0, 10.0, False, ts("2024-01-01 00:00:00")),
        (5, "Never", "CM", 3.0, 10.0, True, ts("2024-01-01 00:00:00")),
    ], CITY_SCHEMA)
    reqs = responses(spark, [
        response(1, ok, city="Kribi", requested_at="2025-03-31 00:00:00"),
        response(2, ok, city="Edea", requested_at="2025-03-30 23:59:59.999999"),
        response(3, ok, city="Edea", requested_at="2025-04-02 00:00:00"),
        response(4, '{"cod":500}', status=500, city="Never", requested_at="2025-03-31 12:00:00"),
    ])
    got = {r.city_id: r.last_ok_at for r in telemetry.stale_cities(cities, reqs).collect()}
    assert set(got) == {3, 5}
    assert str(got[3]) == "2025-03-30 23:59:59.999999" and got[5] is None


def test_delays_do_not_depend_on_the_session_zone(spark):
    # The request time falls in a daylight-saving gap of the test session's zone.
    rows = [response(1, "{}", requested_at="2025-03-09 02:00:18.429487", landed_at="2025-03-09 09:33:51.725046")]
    late = telemetry.late_responses(responses(spark, rows)).collect()
    assert late[0].delay_s == 27213.295559
