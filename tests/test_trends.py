"""Reports whose answer is approximate or needs hand-made rows."""

from stratus.operators import trends
from stratus.plans.trends import ingest_lag_by_day_job
from stratus.sources.tables import read_responses
from tests.rows import response, responses, ts


def test_lag_percentiles_are_lags_of_the_day(spark, tables_small):
    lags = {}
    for r in read_responses(spark, tables_small).dropDuplicates(["request_id"]).collect():
        lags.setdefault(r.landed_at.date(), []).append((r.landed_at - r.requested_at).total_seconds())
    found = ingest_lag_by_day_job(spark, tables_small).collect()
    assert {r.day for r in found} == set(lags) and len(found) == 3 * len(lags)
    for r in found:
        day = lags[r.day]
        assert r.requests == len(day)
        assert sum(x <= r.lag_s + 1e-6 for x in day) >= (r.p - 0.01) * len(day)
        assert sum(x < r.lag_s - 1e-6 for x in day) <= (r.p + 0.01) * len(day)


def test_gaps_within_and_over_days(spark):
    # Made-up requests of one city: a status of 500 is a failed one.
    times = [("01 01:00", 200), ("01 02:00", 500), ("01 09:00", 200), ("01 09:00", 500), ("01 10:00", 500), ("02 08:00", 500), ("04 03:00", 500),
             ("04 05:00", 200), ("04 05:30", 200), ("04 23:00", 500), ("05 09:00", 200), ("06 00:00", 500)]
    rows = [response(i, '{"name": "Buea"}', status=s, requested_at=f"2025-01-{t}:00") for i, (t, s) in enumerate(times)]
    for max_gap, want in (("1 day", [("01 09", "04 05", 3), ("04 05", "05 09", 1)]), ("2 hours", [("01 01", "01 09", 1), ("01 09", "04 05", 3), ("04 05", "05 09", 1)])):
        found = trends.reading_gaps(responses(spark, rows + rows[:3]), max_gap).orderBy("gap_start").collect()
        assert [(f"{r.gap_start:%d %H}", f"{r.gap_end:%d %H}", r.failed_requests) for r in found] == want


def test_raw_quality_counts(spark):
    # Made-up rows, most of them broken on purpose.
    texts = ['{"id":1,"city":"x"}', '{"id":"2"}', '{"ID":3}', "{", '{"id":4} x', '{"id":5,"City":"y"}', "{}"]
    rows = spark.createDataFrame([(ts("2025-01-01 10:00:00"), t) for t in texts], "_extracted_at timestamp_ntz, _data string")
    assert [tuple(r)[1:] for r in trends.raw_quality_report(rows).collect()] == [(7, 2, 3, 2, 6, 6 / 7)]
