"""Jobs for request telemetry and landing quality, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus.operators import latency, telemetry
from stratus.plans.ingest import CLASSIFIED_CTE, lenient_double_sql, lenient_string_sql
from stratus.runtime import new_run_dir
from stratus.sources.tables import read_cities, read_observations, read_responses


def request_log_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return telemetry.request_log(read_responses(spark, tables_dir))


def latency_histogram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return telemetry.latency_histogram(read_responses(spark, tables_dir))


def request_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return telemetry.request_counts(read_responses(spark, tables_dir))


def latency_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return telemetry.latency_quantiles(read_responses(spark, tables_dir))


def rolling_latency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarise every day's response times, then report the last 7 and 28 days for each day."""
    table = f"{new_run_dir(spark, 'latency')}/days"
    latency.update_daily_latencies(spark, read_responses(spark, tables_dir), table)
    return latency.rolling_latency(spark, table)


def approx_distinct_cities_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return telemetry.approx_distinct_cities(read_responses(spark, tables_dir))


def trace_lookup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return telemetry.trace_lookup(read_observations(spark, tables_dir), read_responses(spark, tables_dir))


def landing_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return telemetry.landing_duplicates(read_responses(spark, tables_dir))


def late_responses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return telemetry.late_responses(read_responses(spark, tables_dir))


def city_name_mismatch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return telemetry.city_name_mismatch(read_responses(spark, tables_dir))


def stale_cities_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return telemetry.stale_cities(read_cities(spark, tables_dir), read_responses(spark, tables_dir))


REQUESTS_BY_CITY_AND_OUTCOME_SQL = CLASSIFIED_CTE + """
SELECT city, outcome, count(*) AS requests FROM classified GROUP BY city, outcome
"""

STALE_ACTIVE_CITIES_SQL = CLASSIFIED_CTE + """
, last_ok AS (
  SELECT city AS name, max(requested_at) AS last_ok_at FROM classified
  WHERE outcome = 'ok' AND requested_at <= TIMESTAMP '2025-04-01 00:00:00' GROUP BY city)
SELECT c.city_id, c.name, c.country, l.last_ok_at
FROM cities c LEFT JOIN last_ok l ON c.name = l.name
WHERE c.active AND (l.last_ok_at IS NULL OR l.last_ok_at < TIMESTAMP '2025-03-31 00:00:00')
"""

LATENCY_HISTOGRAM_SQL = """
WITH obs AS (
  SELECT request_id, any_value(elapsed_s) AS elapsed_s FROM api_responses GROUP BY request_id
), seen AS (SELECT * FROM obs WHERE elapsed_s IS NOT NULL),
bounds AS (SELECT unnest([0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0, 'inf'::DOUBLE]) AS le)
SELECT b.le, (SELECT count(*) FROM seen WHERE elapsed_s <= b.le) AS cumulative_count,
       (SELECT coalesce(sum(elapsed_s), 0.0) FROM seen) AS sum_s, (SELECT count(*) FROM seen) AS count
FROM bounds b
"""

TRACE_LINKS_SQL = """
WITH req AS (
  SELECT request_id, any_value(trace_id) AS trace_id, any_value(requested_at) AS requested_at,
         any_value(status_code) AS status_code
  FROM api_responses GROUP BY request_id)
SELECT o.id, o.trace_id, r.request_id, r.requested_at, r.status_code AS response_code,
       r.request_id IS NOT NULL AS matched
FROM weather_obs o LEFT JOIN req r
  ON o.trace_id = r.trace_id AND o.trace_id <> 'no_trace_id'
"""

REPEATED_LANDINGS_SQL = """
SELECT request_id, count(*) AS copies,
  count(DISTINCT (city, requested_at, landed_at, trace_id, status_code, body, elapsed_s, error)) = 1 AS identical,
  min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM api_responses GROUP BY request_id HAVING count(*) >= 2
"""

LATE_LANDINGS_SQL = """
WITH req AS (
  SELECT request_id, any_value(city) AS city, any_value(requested_at) AS requested_at,
         any_value(landed_at) AS landed_at
  FROM api_responses GROUP BY request_id)
SELECT request_id, city, requested_at, landed_at,
       date_diff('microsecond', requested_at, landed_at) / 1000000.0 AS delay_s
FROM req WHERE date_diff('microsecond', requested_at, landed_at) > 3600000000
"""


REQUEST_LOG_SQL = CLASSIFIED_CTE + f"""
SELECT request_id, trace_id, city, status_code AS response_code, substring(body, 1, 500) AS response_body,
  outcome <> 'ok' AS error,
  CASE WHEN outcome = 'ok' THEN {lenient_double_sql('$.main.temp')} END AS temperature,
  CASE WHEN outcome = 'ok' THEN CAST(round({lenient_double_sql('$.main.humidity')}) AS INTEGER) END AS humidity,
  CASE WHEN outcome = 'ok' THEN {lenient_string_sql('$.weather[0].description', 'Unknown')} END AS weather_description,
  list_filter([
    'request_started',
    CASE WHEN outcome <> 'request_error' THEN 'response_received' END,
    CASE outcome WHEN 'ok' THEN 'fetched' WHEN 'missing_name' THEN 'missing_name'
                 WHEN 'http_error' THEN 'http_failure' WHEN 'request_error' THEN 'request_exception' END
  ], lambda x: x IS NOT NULL) AS events,
  regexp_replace(error, 'appid=[^& ]*', 'appid=***', 'g') AS error_message
FROM classified
"""
