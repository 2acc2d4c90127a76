"""The replicated raw table: decoding, encoding and its questions.

A raw row holds one JSON object in a text column. Decoding reads each field
with a fixed default when the key is absent, null, of the wrong JSON type, or
the text is not a JSON object at all: ``''`` for text, 0 for numbers, false
for booleans. Text is parsed once per row into a variant and every field is
looked up in it, so a query that needs six fields parses once, not six times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions.jsonfields import parse_object, strict_field
from stratus.functions.ordering import newest_first_raw
from stratus.functions.timefmt import ISO_MICROS
from stratus.operators.typed import newest_per_group
from stratus.schemas import OBSERVATION_COLUMNS, RAW_FIELD_TYPES

_DEFAULTS = {"bigint": 0, "double": 0.0, "string": "", "boolean": False}


def decoded_fields(v: Column, fields=None) -> list[Column]:
    """Decoded columns of a parsed raw object ``v`` (all fifteen, or ``fields``)."""
    out = []
    for name, kind in RAW_FIELD_TYPES:
        if fields is not None and name not in fields:
            continue
        value = strict_field(v, f"$.{name}", kind)
        out.append(F.coalesce(value, F.lit(_DEFAULTS[kind]).cast(kind)).alias(name))
    return out


def decode_raw(
    raw: DataFrame,
    data_col: str = "_data",
    keep: tuple = ("_raw_id",),
    with_object_flag: bool = False,
    fields=None,
) -> DataFrame:
    """One row per raw row with the decoded fields (defaults for anything bad).

    ``fields`` limits decoding to the named fields (all fifteen by default);
    ``with_object_flag`` adds ``_is_object``: whether the text was a JSON object.
    """
    parsed = raw.select(*keep, parse_object(F.col(data_col)).alias("_v"))
    flag = [F.col("_v").isNotNull().alias("_is_object")] if with_object_flag else []
    decoded = F.struct(*decoded_fields(F.col("_v"), fields), *flag)
    # The fields come out of a generator: Spark evaluates its input once per
    # row and cannot push a filter on its outputs beneath it. A filter on a
    # decoded field therefore runs on the decoded value instead of being
    # rewritten into (and repeating) the parse of the text for each field.
    # Spark does not prune unused generator outputs, hence ``fields``.
    return parsed.select(*keep, F.inline(F.array(decoded)))


def raw_count(raw: DataFrame) -> DataFrame:
    """One row ``n``: every raw row, junk and re-extracted copies included."""
    return raw.agg(F.count(F.lit(1)).alias("n"))


def _recent(decoded: DataFrame, n: int) -> DataFrame:
    return decoded.orderBy(*newest_first_raw()).limit(n)


def raw_latest_per_city(raw: DataFrame) -> DataFrame:
    """Newest raw reading per decoded city, with wind."""
    cols = ("id", "city", "country", "temperature", "humidity", "wind_speed", "description", "created_at")
    ranked = newest_per_group(decode_raw(raw, fields=cols), ["city"], newest_first_raw())
    return ranked.select(
        "city", "country", "temperature", "humidity", "wind_speed", "description", "created_at", "row_num"
    )


def raw_latest_report(raw: DataFrame) -> DataFrame:
    """Newest raw reading per decoded city, without wind."""
    cols = ("id", "city", "country", "temperature", "humidity", "description", "created_at")
    ranked = newest_per_group(decode_raw(raw, fields=cols), ["city"], newest_first_raw())
    return ranked.select(
        "city",
        "country",
        "temperature",
        "humidity",
        F.col("description").alias("weather_condition"),
        F.col("created_at").alias("timestamp"),
        "row_num",
    )


def _top_maxima(raw: DataFrame, column: str, alias: str, n: int) -> DataFrame:
    return (
        decode_raw(raw, fields=("city", "country", column))
        .groupBy("city", "country")
        .agg(F.max(column).alias(alias))
        .orderBy(F.col(alias).desc(), F.col("city").asc(), F.col("country").asc())
        .limit(n)
    )


def raw_hottest(raw: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` decoded (city, country) pairs by highest temperature."""
    return _top_maxima(raw, "temperature", "max_temperature", n)


def raw_windiest(raw: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` decoded (city, country) pairs by highest wind speed."""
    return _top_maxima(raw, "wind_speed", "max_wind_speed", n)


def raw_city_history(raw: DataFrame, city: str, n: int = 10) -> DataFrame:
    """Newest ``n`` raw readings of one exactly named city."""
    cols = ("id", "city", "temperature", "humidity", "pressure", "wind_speed", "description", "created_at")
    kept = decode_raw(raw, fields=cols).filter(F.col("city") == F.lit(city))
    return _recent(kept, n).select(
        F.col("created_at").alias("timestamp"),
        "temperature",
        "humidity",
        "pressure",
        "wind_speed",
        F.col("description").alias("weather_condition"),
    )


_CONDITION_FIELDS = ("id", "city", "country", "temperature", "humidity", "wind_speed", "description", "created_at")


def _condition_columns() -> list:
    return [
        "city",
        "country",
        "temperature",
        "humidity",
        "wind_speed",
        F.col("description").alias("weather_condition"),
        F.col("created_at").alias("timestamp"),
    ]


def raw_rainy(raw: DataFrame, n: int = 10) -> DataFrame:
    """Newest ``n`` raw readings whose description contains ``rain``."""
    kept = decode_raw(raw, fields=_CONDITION_FIELDS).filter(F.col("description").contains("rain"))
    return _recent(kept, n).select(*_condition_columns())


def raw_clear_sky(raw: DataFrame, n: int = 10) -> DataFrame:
    """Newest ``n`` raw readings whose description contains ``clear sky``."""
    kept = decode_raw(raw, fields=_CONDITION_FIELDS).filter(F.col("description").contains("clear sky"))
    return _recent(kept, n).select(*_condition_columns())


def raw_extreme(raw: DataFrame, wind: float = 10, visibility: int = 2000, n: int = 10) -> DataFrame:
    """Newest ``n`` raw readings with strong wind or poor visibility."""
    kept = decode_raw(raw, fields=_CONDITION_FIELDS + ("visibility",)).filter(
        (F.col("wind_speed") > F.lit(wind)) | (F.col("visibility") < F.lit(visibility))
    )
    return _recent(kept, n).select(
        "city",
        "country",
        "temperature",
        "humidity",
        "wind_speed",
        "visibility",
        F.col("description").alias("weather_condition"),
        F.col("created_at").alias("timestamp"),
    )


def raw_heatwave(raw: DataFrame, temperature: float = 35, humidity: int = 70, n: int = 10) -> DataFrame:
    """Newest ``n`` raw readings that are both very hot and very humid."""
    kept = decode_raw(raw, fields=_CONDITION_FIELDS).filter(
        (F.col("temperature") > F.lit(temperature)) & (F.col("humidity") > F.lit(humidity))
    )
    return _recent(kept, n).select(
        "city",
        "country",
        "temperature",
        "humidity",
        F.col("description").alias("weather_condition"),
        F.col("created_at").alias("timestamp"),
    )


def raw_json(columns: list[str] | None = None) -> Column:
    """One JSON object of the given columns: nulls kept, times with six fraction digits."""
    cols = columns or OBSERVATION_COLUMNS
    return F.to_json(
        F.struct(*[F.col(c) for c in cols]),
        {"timestampNTZFormat": ISO_MICROS, "ignoreNullFields": "false"},
    )


def encode_raw(obs: DataFrame) -> DataFrame:
    """Each typed row as ``(id, _data)``, ``_data`` holding all sixteen columns."""
    return obs.select("id", raw_json().alias("_data"))


def raw_dedup(raw: DataFrame) -> DataFrame:
    """The latest extracted copy of each source id among decodable rows with id > 0.

    Ties on ``_extracted_at`` go to the larger ``_raw_id``. Ranking with
    ``row_number`` = 1 keeps a partial group limit before the shuffle.
    """
    decoded = decode_raw(raw, keep=("_raw_id", "_extracted_at"), with_object_flag=True)
    usable = decoded.filter(F.col("_is_object") & (F.col("id") > 0))
    w = Window.partitionBy("id").orderBy(F.col("_extracted_at").desc(), F.col("_raw_id").desc())
    best = usable.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1)
    return best.select(*[name for name, _ in RAW_FIELD_TYPES], "_extracted_at")
