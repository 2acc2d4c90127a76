"""Jobs over the typed observation table, with reference SQL for each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.operators import places, typed
from stratus.sources.tables import read_cities, read_observations


def first_stored_city(obs: DataFrame) -> str | None:
    """The city of the lowest-id observation: the example city the reports use."""
    row = obs.orderBy(F.col("id").asc()).select("city").first()
    return None if row is None else row["city"]


def preview_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed.preview(read_observations(spark, tables_dir))


def row_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed.row_count(read_observations(spark, tables_dir))


def city_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to ten rows of the city of the first stored observation."""
    obs = read_observations(spark, tables_dir)
    return typed.city_rows(obs, first_stored_city(obs) or "")


def hottest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed.hottest(read_observations(spark, tables_dir))


def windiest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed.windiest(read_observations(spark, tables_dir))


def time_range_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows inserted from 1 February 2025 00:00 to 28 February 2025 00:00, bounds included."""
    return typed.time_range(read_observations(spark, tables_dir))


def rainy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed.rainy(read_observations(spark, tables_dir))


def clear_sky_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed.clear_sky(read_observations(spark, tables_dir))


def extreme_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed.extreme(read_observations(spark, tables_dir))


def heatwave_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed.heatwave(read_observations(spark, tables_dir))


def latest_per_city_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed.latest_per_city(read_observations(spark, tables_dir))


def link_cities_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The listed city of every stored reading, whatever spelling it came with."""
    return places.link_cities(read_observations(spark, tables_dir), read_cities(spark, tables_dir))


def latest_per_place_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest stored reading of every place, its spellings taken together."""
    return places.latest_per_place(read_observations(spark, tables_dir), read_cities(spark, tables_dir))


FIRST_ROWS_BY_ID_SQL = "SELECT * FROM weather_obs ORDER BY id LIMIT 10"

ROW_COUNT_SQL = "SELECT count(*) AS n FROM weather_obs"

FIRST_CITY_ROWS_SQL = """
SELECT * FROM weather_obs
WHERE city = (SELECT city FROM weather_obs ORDER BY id LIMIT 1)
ORDER BY id LIMIT 10
"""

HOTTEST_PLACES_SQL = """
SELECT city, country, max(temperature) AS max_temperature
FROM weather_obs GROUP BY city, country
ORDER BY max_temperature DESC, city, country LIMIT 10
"""

WINDIEST_PLACES_SQL = """
SELECT city, country, max(wind_speed) AS max_wind_speed
FROM weather_obs GROUP BY city, country
ORDER BY max_wind_speed DESC, city, country LIMIT 10
"""

FEBRUARY_RANGE_SQL = """
SELECT * FROM weather_obs
WHERE created_at >= TIMESTAMP '2025-02-01 00:00:00' AND created_at <= TIMESTAMP '2025-02-28 00:00:00'
"""

NEWEST_RAIN_SQL = """
SELECT city, country, temperature, humidity, wind_speed, description
FROM weather_obs WHERE description LIKE '%rain%'
ORDER BY created_at DESC NULLS FIRST, id DESC LIMIT 10
"""

NEWEST_CLEAR_SKY_SQL = """
SELECT city, country, temperature, humidity, wind_speed, description
FROM weather_obs WHERE description LIKE '%clear sky%'
ORDER BY created_at DESC NULLS FIRST, id DESC LIMIT 10
"""

NEWEST_EXTREME_SQL = """
SELECT city, country, temperature, humidity, wind_speed, visibility, description
FROM weather_obs WHERE wind_speed > 10 OR visibility < 2000
ORDER BY created_at DESC NULLS FIRST, id DESC LIMIT 10
"""

NEWEST_HEATWAVE_SQL = """
SELECT city, country, temperature, humidity, description
FROM weather_obs WHERE temperature > 35 AND humidity > 70
ORDER BY created_at DESC NULLS FIRST, id DESC LIMIT 10
"""

LATEST_PER_CITY_SQL = """
SELECT city, country, temperature, humidity, description, created_at, row_num FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY city ORDER BY created_at DESC NULLS FIRST, id DESC) AS INTEGER) AS row_num
  FROM weather_obs)
WHERE row_num = 1
"""
