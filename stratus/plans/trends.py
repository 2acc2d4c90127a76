"""Jobs for day-to-day reports, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus.operators import trends
from stratus.plans.ingest import CLASSIFIED_CTE
from stratus.sources.tables import read_observations, read_raw, read_responses


def city_daily_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.city_daily_summary(read_observations(spark, tables_dir))


def ingest_lag_by_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.ingest_lag_by_day(read_responses(spark, tables_dir))


def reading_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.reading_gaps(read_responses(spark, tables_dir))


def raw_quality_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.raw_quality_report(read_raw(spark, tables_dir))


DAILY_TEMPERATURES_SQL = """
SELECT city, country, CAST(created_at AS DATE) AS day, count(*) AS readings,
  min(temperature) AS min_temperature, max(temperature) AS max_temperature, avg(temperature) AS mean_temperature
FROM weather_obs GROUP BY ALL
"""

GAPS_BETWEEN_READINGS_SQL = CLASSIFIED_CTE + """
, good AS (SELECT DISTINCT city, requested_at FROM classified WHERE outcome = 'ok'),
gaps AS (
  SELECT city, lag(requested_at) OVER (PARTITION BY city ORDER BY requested_at) AS gap_start, requested_at AS gap_end FROM good)
SELECT city, gap_start, gap_end, date_diff('microsecond', gap_start, gap_end) / 1e6 AS gap_s,
  (SELECT count(*) FROM classified c WHERE c.city = gaps.city AND c.outcome <> 'ok'
     AND c.requested_at > gap_start AND c.requested_at < gap_end) AS failed_requests
FROM gaps WHERE gap_end - gap_start > INTERVAL 1 DAY
"""
