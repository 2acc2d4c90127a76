"""Questions asked of the typed observation table.

Every function takes the table as stored (both copies of a double-written
reading count) and returns a DataFrame. Text comparisons are exact.

Plan shapes: filters and ranges reach the Parquet scan as pushed filters;
"top n" sorts run as ``TakeOrderedAndProject`` (a per-partition top n merged
once, no full sort); maxima use a partial aggregate before the shuffle; the
newest row per city uses ``row_number`` = 1, which Spark runs with a partial
``WindowGroupLimit`` before the shuffle, so a city holding a large share of
the rows sends at most one row per task across the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions.ordering import newest_first_typed
from stratus.functions.timefmt import ntz
from stratus.schemas import OBSERVATION_COLUMNS

CONDITION_COLUMNS = ["city", "country", "temperature", "humidity", "wind_speed", "description"]


def preview(obs: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` rows with the lowest id, all columns."""
    return obs.orderBy(F.col("id").asc()).limit(n)


def row_count(obs: DataFrame) -> DataFrame:
    """One row ``n``: the number of stored rows."""
    return obs.agg(F.count(F.lit(1)).alias("n"))


def city_rows(obs: DataFrame, city: str, n: int = 10) -> DataFrame:
    """Up to ``n`` rows of one exactly named city, lowest ids first."""
    return obs.filter(F.col("city") == F.lit(city)).orderBy(F.col("id").asc()).limit(n)


def _top_maxima(obs: DataFrame, column: str, alias: str, n: int) -> DataFrame:
    return (
        obs.groupBy("city", "country")
        .agg(F.max(column).alias(alias))
        .orderBy(F.col(alias).desc(), F.col("city").asc(), F.col("country").asc())
        .limit(n)
    )


def hottest(obs: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` (city, country) pairs by highest temperature."""
    return _top_maxima(obs, "temperature", "max_temperature", n)


def windiest(obs: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` (city, country) pairs by highest wind speed."""
    return _top_maxima(obs, "wind_speed", "max_wind_speed", n)


def time_range(
    obs: DataFrame, start="2025-02-01 00:00:00", end="2025-02-28 00:00:00"
) -> DataFrame:
    """Rows with ``start <= created_at <= end``; bounds are inclusive timestamps."""
    return obs.filter(F.col("created_at").between(ntz(start), ntz(end)))


def recent(rows: DataFrame, n: int) -> DataFrame:
    """The ``n`` newest rows: unknown insert time first, then time and id descending."""
    return rows.orderBy(*newest_first_typed()).limit(n)


def rainy(obs: DataFrame, n: int = 10) -> DataFrame:
    """Newest ``n`` rows whose description contains ``rain`` (case-sensitive)."""
    kept = obs.filter(F.col("description").contains("rain"))
    return recent(kept, n).select(*CONDITION_COLUMNS)


def clear_sky(obs: DataFrame, n: int = 10) -> DataFrame:
    """Newest ``n`` rows whose description contains ``clear sky`` (case-sensitive)."""
    kept = obs.filter(F.col("description").contains("clear sky"))
    return recent(kept, n).select(*CONDITION_COLUMNS)


def extreme(obs: DataFrame, wind: float = 10, visibility: int = 2000, n: int = 10) -> DataFrame:
    """Newest ``n`` rows with wind above ``wind`` or visibility below ``visibility``."""
    kept = obs.filter((F.col("wind_speed") > F.lit(wind)) | (F.col("visibility") < F.lit(visibility)))
    return recent(kept, n).select(
        "city", "country", "temperature", "humidity", "wind_speed", "visibility", "description"
    )


def heatwave(obs: DataFrame, temperature: float = 35, humidity: int = 70, n: int = 10) -> DataFrame:
    """Newest ``n`` rows both hotter than ``temperature`` and more humid than ``humidity``."""
    kept = obs.filter((F.col("temperature") > F.lit(temperature)) & (F.col("humidity") > F.lit(humidity)))
    return recent(kept, n).select("city", "country", "temperature", "humidity", "description")


def newest_per_group(rows: DataFrame, keys: list[str], order) -> DataFrame:
    """Rank rows within each key group by ``order`` and keep rank 1 as ``row_num``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumn("row_num", F.row_number().over(w)).filter(F.col("row_num") == 1)


def latest_per_city(obs: DataFrame) -> DataFrame:
    """The newest row of every city name (a name in two countries is one group)."""
    ranked = newest_per_group(obs, ["city"], newest_first_typed())
    return ranked.select(
        "city", "country", "temperature", "humidity", "description", "created_at", "row_num"
    )
