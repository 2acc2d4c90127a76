"""Rolling percentiles against exact ranks, and summaries that follow late landings."""

import datetime as dt
import os
from bisect import bisect_left, bisect_right

from pyspark.sql import functions as F

from stratus.operators import latency
from stratus.sources.tables import read_responses
from tests.rows import response, responses


def _check(found, rows, error=0.01):
    """Each row's count is exact and its value lies within the rank error."""
    days = sorted({d for d, _ in rows})
    assert sorted({r.day for r in found}) == days and len(found) == len(days) * 6
    for r in found:
        start = r.day - dt.timedelta(days=r.window_days - 1)
        seen = sorted(x for d, x in rows if start <= d <= r.day)
        assert r.requests == len(seen) and r.elapsed_s in seen
        assert bisect_right(seen, r.elapsed_s) >= (r.p - error) * len(seen)
        assert bisect_left(seen, r.elapsed_s) <= (r.p + error) * len(seen)


def test_rolling_percentiles_of_stored_responses(spark, tables_odd, tmp_path):
    stored, table = read_responses(spark, tables_odd), str(tmp_path / "days")
    timed = stored.filter("elapsed_s is not null").dropDuplicates(["request_id"])
    rows = [(r.day, r.elapsed_s) for r in timed.select(F.to_date("requested_at").alias("day"), "elapsed_s").collect()]
    latency.update_daily_latencies(spark, stored, table)
    _check(latency.rolling_latency(spark, table).collect(), rows)


def test_many_observations_stay_within_the_rank_error(spark, tmp_path):
    table = str(tmp_path / "days")
    made = spark.range(120_000).select(
        F.col("id").alias("request_id"), F.expr("timestamp_ntz'2025-01-01 00:00:00' + make_interval(0, 0, 0, cast(id % 4 as int))").alias("requested_at"),
        F.expr("pmod(id * 7919, 120011) / 1000.0D").alias("elapsed_s"),
    )
    latency.update_daily_latencies(spark, made, table)
    rows = [(dt.date(2025, 1, 1 + i % 4), (i * 7919 % 120011) / 1000.0) for i in range(120_000)]
    _check(latency.rolling_latency(spark, table).collect(), rows)


def test_late_landings_touch_only_their_day(spark, tmp_path):
    table = str(tmp_path / "days")
    first = [response(i, "{}", requested_at=f"2025-01-0{1 + i % 3} 12:00:00", elapsed=i / 10) for i in range(1, 10)]
    first.append(response(50, None, status=None, requested_at="2025-01-05 00:00:00", elapsed=None))
    late = [response(20, "{}", requested_at="2025-01-02 23:59:59", elapsed=9.0), first[0]]
    latency.update_daily_latencies(spark, responses(spark, first), table)
    files = lambda: {d: sorted(os.listdir(f"{table}/{d}")) for d in os.listdir(table) if d.startswith("day=")}
    before = files()
    everything = responses(spark, first + late)
    latency.update_daily_latencies(spark, everything, table, landed=responses(spark, late))
    assert {d for d, names in files().items() if names != before[d]} == {"day=2025-01-02"}
    latency.update_daily_latencies(spark, everything, table, landed=responses(spark, []))
    rows = {(r[0], r[2].date(), r[7]) for r in first + late if r[7] is not None}
    _check(latency.rolling_latency(spark, table).collect(), [(d, x) for _, d, x in rows])


def test_no_responses(spark, tmp_path):
    latency.update_daily_latencies(spark, responses(spark, []), str(tmp_path / "days"))
    assert latency.rolling_latency(spark, str(tmp_path / "days")).isEmpty()
