"""Jobs over the replicated raw table, with reference SQL for each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.operators import raw as raw_ops
from stratus.sources.tables import read_observations, read_raw


def first_replicated_city(raw: DataFrame) -> str:
    """Decoded city of the decodable raw row with the smallest positive id."""
    decoded = raw_ops.decode_raw(raw, with_object_flag=True, fields=("id", "city"))
    row = (
        decoded.filter(F.col("_is_object") & (F.col("id") > 0))
        .orderBy(F.col("id").asc(), F.col("_raw_id").asc())
        .select("city")
        .first()
    )
    return "" if row is None else row["city"]


def decode_raw_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_ops.decode_raw(read_raw(spark, tables_dir))


def raw_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_ops.raw_count(read_raw(spark, tables_dir))


def raw_latest_per_city_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_ops.raw_latest_per_city(read_raw(spark, tables_dir))


def raw_hottest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_ops.raw_hottest(read_raw(spark, tables_dir))


def raw_windiest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_ops.raw_windiest(read_raw(spark, tables_dir))


def raw_city_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest ten replicated readings of the first replicated city."""
    raw = read_raw(spark, tables_dir)
    return raw_ops.raw_city_history(raw, first_replicated_city(raw))


def raw_rainy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_ops.raw_rainy(read_raw(spark, tables_dir))


def raw_clear_sky_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_ops.raw_clear_sky(read_raw(spark, tables_dir))


def raw_extreme_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_ops.raw_extreme(read_raw(spark, tables_dir))


def raw_heatwave_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_ops.raw_heatwave(read_raw(spark, tables_dir))


def raw_latest_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_ops.raw_latest_report(read_raw(spark, tables_dir))


def encode_raw_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_ops.encode_raw(read_observations(spark, tables_dir))


def raw_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest extracted copy of every replicated source id."""
    return raw_ops.raw_dedup(read_raw(spark, tables_dir))


# Decoding in DuckDB: a field counts only when its JSON type fits the column.
DECODED_RAW_CTE = """
WITH parsed AS (
  SELECT _raw_id, _extracted_at,
         CASE WHEN json_valid(_data) AND json_type(_data) = 'OBJECT' THEN _data END AS j
  FROM raw_weather
), decoded_raw AS (
  SELECT _raw_id, _extracted_at, j IS NOT NULL AS is_object,
    CASE WHEN json_type(j, '$.id') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.id') AS BIGINT) ELSE 0 END AS id,
    CASE WHEN json_type(j, '$.city') = 'VARCHAR' THEN json_extract_string(j, '$.city') ELSE '' END AS city,
    CASE WHEN json_type(j, '$.country') = 'VARCHAR' THEN json_extract_string(j, '$.country') ELSE '' END AS country,
    CASE WHEN json_type(j, '$.latitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.latitude') AS DOUBLE) ELSE 0 END AS latitude,
    CASE WHEN json_type(j, '$.longitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.longitude') AS DOUBLE) ELSE 0 END AS longitude,
    CASE WHEN json_type(j, '$.temperature') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.temperature') AS DOUBLE) ELSE 0 END AS temperature,
    CASE WHEN json_type(j, '$.feels_like') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.feels_like') AS DOUBLE) ELSE 0 END AS feels_like,
    CASE WHEN json_type(j, '$.humidity') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.humidity') AS BIGINT) ELSE 0 END AS humidity,
    CASE WHEN json_type(j, '$.pressure') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.pressure') AS BIGINT) ELSE 0 END AS pressure,
    CASE WHEN json_type(j, '$.wind_speed') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.wind_speed') AS DOUBLE) ELSE 0 END AS wind_speed,
    CASE WHEN json_type(j, '$.wind_direction') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.wind_direction') AS BIGINT) ELSE 0 END AS wind_direction,
    CASE WHEN json_type(j, '$.description') = 'VARCHAR' THEN json_extract_string(j, '$.description') ELSE '' END AS description,
    CASE WHEN json_type(j, '$.visibility') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.visibility') AS BIGINT) ELSE 0 END AS visibility,
    CASE WHEN json_type(j, '$.is_daytime') = 'BOOLEAN' THEN CAST(json_extract(j, '$.is_daytime') AS BOOLEAN) ELSE false END AS is_daytime,
    CASE WHEN json_type(j, '$.created_at') = 'VARCHAR' THEN json_extract_string(j, '$.created_at') ELSE '' END AS created_at
  FROM parsed
)
"""

DECODED_RAW_SQL = DECODED_RAW_CTE + """
SELECT _raw_id, id, city, country, latitude, longitude, temperature, feels_like, humidity, pressure,
       wind_speed, wind_direction, description, visibility, is_daytime, created_at
FROM decoded_raw
"""

RAW_ROW_COUNT_SQL = "SELECT count(*) AS n FROM raw_weather"

RAW_LATEST_PER_CITY_SQL = DECODED_RAW_CTE + """
SELECT city, country, temperature, humidity, wind_speed, description, created_at, row_num FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY city ORDER BY created_at DESC, id DESC) AS INTEGER) AS row_num
  FROM decoded_raw)
WHERE row_num = 1
"""

RAW_HOTTEST_PLACES_SQL = DECODED_RAW_CTE + """
SELECT city, country, max(temperature) AS max_temperature FROM decoded_raw
GROUP BY city, country ORDER BY max_temperature DESC, city, country LIMIT 10
"""

RAW_WINDIEST_PLACES_SQL = DECODED_RAW_CTE + """
SELECT city, country, max(wind_speed) AS max_wind_speed FROM decoded_raw
GROUP BY city, country ORDER BY max_wind_speed DESC, city, country LIMIT 10
"""

RAW_FIRST_CITY_HISTORY_SQL = DECODED_RAW_CTE + """
SELECT created_at AS timestamp, temperature, humidity, pressure, wind_speed, description AS weather_condition
FROM decoded_raw
WHERE city = (SELECT city FROM decoded_raw WHERE is_object AND id > 0 ORDER BY id, _raw_id LIMIT 1)
ORDER BY created_at DESC, id DESC LIMIT 10
"""

RAW_NEWEST_RAIN_SQL = DECODED_RAW_CTE + """
SELECT city, country, temperature, humidity, wind_speed, description AS weather_condition, created_at AS timestamp
FROM decoded_raw WHERE description LIKE '%rain%'
ORDER BY created_at DESC, id DESC LIMIT 10
"""

RAW_NEWEST_CLEAR_SKY_SQL = DECODED_RAW_CTE + """
SELECT city, country, temperature, humidity, wind_speed, description AS weather_condition, created_at AS timestamp
FROM decoded_raw WHERE description LIKE '%clear sky%'
ORDER BY created_at DESC, id DESC LIMIT 10
"""

RAW_NEWEST_EXTREME_SQL = DECODED_RAW_CTE + """
SELECT city, country, temperature, humidity, wind_speed, visibility, description AS weather_condition,
       created_at AS timestamp
FROM decoded_raw WHERE wind_speed > 10 OR visibility < 2000
ORDER BY created_at DESC, id DESC LIMIT 10
"""

RAW_NEWEST_HEATWAVE_SQL = DECODED_RAW_CTE + """
SELECT city, country, temperature, humidity, description AS weather_condition, created_at AS timestamp
FROM decoded_raw WHERE temperature > 35 AND humidity > 70
ORDER BY created_at DESC, id DESC LIMIT 10
"""

RAW_LATEST_REPORT_SQL = DECODED_RAW_CTE + """
SELECT city, country, temperature, humidity, description AS weather_condition, created_at AS timestamp, row_num FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY city ORDER BY created_at DESC, id DESC) AS INTEGER) AS row_num
  FROM decoded_raw)
WHERE row_num = 1
"""

RAW_LATEST_COPY_PER_ID_SQL = DECODED_RAW_CTE + """
SELECT id, city, country, latitude, longitude, temperature, feels_like, humidity, pressure, wind_speed,
       wind_direction, description, visibility, is_daytime, created_at, _extracted_at FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY _extracted_at DESC, _raw_id DESC) AS rk
  FROM decoded_raw WHERE is_object AND id > 0)
WHERE rk = 1
"""
