"""Jobs that replicate the typed table and report on replication runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus.operators import replication, synclog
from stratus.plans.raw import DECODED_RAW_CTE
from stratus.runtime import new_run_dir
from stratus.sources.tables import read_cities, read_observations, read_raw, read_summaries

# The extraction time stamped on rows written by the replication jobs.
SYNC_TIME = "2025-04-01 00:00:00"


def sync_transform_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows a sync with no filter and all columns sends."""
    return replication.sync_transform(read_observations(spark, tables_dir))


def sync_run_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replicate the typed table once and report its records and bytes."""
    target = f"{new_run_dir(spark, 'sync')}/raw"

    def write(df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(target)

    stats = replication.replicate(
        spark, read_observations(spark, tables_dir), write, SYNC_TIME, run_tag="full"
    )
    return replication.stats_frame(spark, stats)


def sync_full_raw_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace a new raw destination with a snapshot of the typed table; return it."""
    run = new_run_dir(spark, "sync-full")
    return replication.sync_full_raw(
        spark, read_observations(spark, tables_dir), f"{run}/raw", SYNC_TIME, f"{run}/runs"
    )


def sync_streams_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replicate the active cities and all observations in one run; return its counters."""
    run = new_run_dir(spark, "sync-streams")
    streams = {
        "cities": replication.Stream(read_cities(spark, tables_dir), key="city_id", predicate="active"),
        "weather_data": replication.Stream(read_observations(spark, tables_dir), key="id"),
    }
    return replication.sync_streams(spark, streams, f"{run}/raw", SYNC_TIME, f"{run}/runs")


def sync_incremental_raw_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the typed rows past the stored replica's cursor; return the appended rows."""
    run = new_run_dir(spark, "sync-incremental")
    return replication.sync_incremental_raw(
        spark,
        read_observations(spark, tables_dir),
        read_raw(spark, tables_dir),
        append_path=f"{run}/appended",
        state_path=f"{run}/state",
        extracted_at=SYNC_TIME,
    )


def reconcile_sync_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replication.reconcile_sync_counts(read_observations(spark, tables_dir), read_raw(spark, tables_dir))


def replica_mismatches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replication.replica_mismatches(read_observations(spark, tables_dir), read_raw(spark, tables_dir))


def sync_log_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return synclog.sync_log_metrics(read_summaries(spark, tables_dir))


def sync_failures_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return synclog.sync_failures(read_summaries(spark, tables_dir))


ALL_ROWS_SQL = "SELECT * FROM weather_obs"

PER_CITY_RECONCILIATION_SQL = DECODED_RAW_CTE + """
, cursor_value AS (SELECT coalesce(max(id), 0) AS c FROM decoded_raw WHERE is_object),
typed_side AS (
  SELECT city, count(*) AS typed_rows FROM weather_obs
  WHERE id <= (SELECT c FROM cursor_value) GROUP BY city),
raw_side AS (
  SELECT city, count(DISTINCT CASE WHEN is_object AND id > 0 THEN id END) AS raw_ids, count(*) AS raw_rows
  FROM decoded_raw GROUP BY city)
SELECT coalesce(t.city, r.city) AS city, coalesce(t.typed_rows, 0) AS typed_rows,
       coalesce(r.raw_ids, 0) AS raw_ids, coalesce(r.raw_rows, 0) AS raw_rows
FROM typed_side t FULL OUTER JOIN raw_side r ON t.city = r.city
"""

# Logged summaries in DuckDB; the NaN averages (not used) are turned into nulls first.
PARSED_SUMMARIES_CTE = """
WITH runs AS (SELECT run_id, any_value(connection) AS connection, any_value(log_line) AS log_line
              FROM sync_summaries GROUP BY run_id),
docs AS (
  SELECT run_id, connection,
    replace(substr(log_line, instr(log_line, 'sync summary: ') + 14), ': NaN', ': null')::JSON AS j
  FROM runs)
"""

RUN_STAGE_METRICS_SQL = PARSED_SUMMARIES_CTE + """
, runs_parsed AS (
  SELECT run_id, j ->> '$.status' AS status,
    make_timestamp(CAST(j ->> '$.startTime' AS BIGINT) * 1000) AS started_at,
    CAST(j ->> '$.endTime' AS BIGINT) - CAST(j ->> '$.startTime' AS BIGINT) AS duration_ms,
    CAST(j ->> '$.recordsSynced' AS BIGINT) AS records_synced,
    CAST(j ->> '$.bytesSynced' AS BIGINT) AS bytes_synced,
    j -> '$.performanceMetrics' AS stages
  FROM docs),
stage_names AS (
  SELECT run_id, unnest(CASE WHEN json_type(stages) = 'OBJECT' AND len(json_keys(stages)) > 0
                             THEN json_keys(stages) ELSE [NULL] END) AS stage
  FROM runs_parsed)
SELECT r.run_id, r.status, r.started_at, r.duration_ms, r.records_synced, r.bytes_synced,
  CAST(r.records_synced AS DOUBLE) / nullif(r.duration_ms / 1000.0, 0) AS records_per_s,
  s.stage,
  CAST(json_extract(r.stages, '$."' || s.stage || '".elapsedTimeInNanos') AS BIGINT) AS elapsed_ns,
  CAST(json_extract(r.stages, '$."' || s.stage || '".executionCount') AS BIGINT) AS execution_count,
  CAST(json_extract(r.stages, '$."' || s.stage || '".elapsedTimeInNanos') AS DOUBLE)
    / nullif(CAST(json_extract(r.stages, '$."' || s.stage || '".executionCount') AS BIGINT), 0) AS avg_ns
FROM runs_parsed r JOIN stage_names s ON r.run_id = s.run_id
"""

UNFINISHED_RUNS_SQL = PARSED_SUMMARIES_CTE + """
SELECT run_id, connection, j ->> '$.status' AS status,
  make_timestamp(CAST(j ->> '$.startTime' AS BIGINT) * 1000) AS started_at,
  CAST(j ->> '$.totalStats.recordsCommitted' AS BIGINT) AS records_committed,
  j ->> '$.failures[0].failureOrigin' AS failure_origin,
  j ->> '$.failures[0].externalMessage' AS failure_message
FROM docs WHERE coalesce(j ->> '$.status', '') <> 'completed'
"""

# Field-by-field differences between the typed table and the latest raw copy, in DuckDB.
FIELD_MISMATCHES_SQL = DECODED_RAW_CTE + """
, latest AS (
  SELECT * EXCLUDE (rk) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY _extracted_at DESC, _raw_id DESC) AS rk
    FROM decoded_raw WHERE is_object AND id > 0)
  WHERE rk = 1),
pairs AS (
  SELECT t.id, f.field, f.typed_value, f.raw_value, f.differs
  FROM weather_obs t JOIN latest r ON t.id = r.id,
  LATERAL (VALUES
    ('city', coalesce(t.city, ''), r.city, coalesce(t.city, '') IS DISTINCT FROM r.city),
    ('country', coalesce(t.country, ''), r.country, coalesce(t.country, '') IS DISTINCT FROM r.country),
    ('latitude', CAST(coalesce(t.latitude, 0) AS VARCHAR), CAST(r.latitude AS VARCHAR), coalesce(t.latitude, 0) IS DISTINCT FROM r.latitude),
    ('longitude', CAST(coalesce(t.longitude, 0) AS VARCHAR), CAST(r.longitude AS VARCHAR), coalesce(t.longitude, 0) IS DISTINCT FROM r.longitude),
    ('temperature', CAST(coalesce(t.temperature, 0) AS VARCHAR), CAST(r.temperature AS VARCHAR), coalesce(t.temperature, 0) IS DISTINCT FROM r.temperature),
    ('feels_like', CAST(coalesce(t.feels_like, 0) AS VARCHAR), CAST(r.feels_like AS VARCHAR), coalesce(t.feels_like, 0) IS DISTINCT FROM r.feels_like),
    ('humidity', CAST(coalesce(t.humidity, 0) AS VARCHAR), CAST(r.humidity AS VARCHAR), coalesce(t.humidity, 0) IS DISTINCT FROM r.humidity),
    ('pressure', CAST(coalesce(t.pressure, 0) AS VARCHAR), CAST(r.pressure AS VARCHAR), coalesce(t.pressure, 0) IS DISTINCT FROM r.pressure),
    ('wind_speed', CAST(coalesce(t.wind_speed, 0) AS VARCHAR), CAST(r.wind_speed AS VARCHAR), coalesce(t.wind_speed, 0) IS DISTINCT FROM r.wind_speed),
    ('wind_direction', CAST(coalesce(t.wind_direction, 0) AS VARCHAR), CAST(r.wind_direction AS VARCHAR), coalesce(t.wind_direction, 0) IS DISTINCT FROM r.wind_direction),
    ('description', coalesce(t.description, ''), r.description, coalesce(t.description, '') IS DISTINCT FROM r.description),
    ('visibility', CAST(coalesce(t.visibility, 0) AS VARCHAR), CAST(r.visibility AS VARCHAR), coalesce(t.visibility, 0) IS DISTINCT FROM r.visibility),
    ('is_daytime', CAST(coalesce(t.is_daytime, false) AS VARCHAR), CAST(r.is_daytime AS VARCHAR), coalesce(t.is_daytime, false) IS DISTINCT FROM r.is_daytime),
    ('created_at', coalesce(strftime(t.created_at, '%Y-%m-%dT%H:%M:%S.%f'), ''), r.created_at,
     coalesce(strftime(t.created_at, '%Y-%m-%dT%H:%M:%S.%f'), '') IS DISTINCT FROM r.created_at)
  ) AS f(field, typed_value, raw_value, differs))
SELECT id, field, typed_value, raw_value FROM pairs WHERE differs
"""
