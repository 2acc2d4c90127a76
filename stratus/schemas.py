"""Schemas of the tables the pipelines read and write.

Tables are always read with an explicit schema so that no job depends on
schema inference and a wrongly typed file fails fast.
"""

from pyspark.sql import types as T

# The typed observation table, in table order.
OBSERVATION_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("feels_like", T.DoubleType()),
        T.StructField("humidity", T.IntegerType()),
        T.StructField("pressure", T.IntegerType()),
        T.StructField("wind_speed", T.DoubleType()),
        T.StructField("wind_direction", T.IntegerType()),
        T.StructField("description", T.StringType()),
        T.StructField("visibility", T.IntegerType()),
        T.StructField("is_daytime", T.BooleanType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("trace_id", T.StringType()),
    ]
)
OBSERVATION_COLUMNS = [f.name for f in OBSERVATION_SCHEMA.fields]

# The thirteen columns that come from a response payload.
PAYLOAD_COLUMNS = OBSERVATION_COLUMNS[1:14]

# Landed API responses, one row per attempt (copies share request_id).
RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("trace_id", T.StringType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("elapsed_s", T.DoubleType()),
        T.StructField("error", T.StringType()),
    ]
)

# The poll list.
CITY_SCHEMA = T.StructType(
    [
        T.StructField("city_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("active", T.BooleanType()),
        T.StructField("added_at", T.TimestampNTZType()),
    ]
)

# The replicated copy: one JSON object per row in _data.
RAW_SCHEMA = T.StructType(
    [
        T.StructField("_raw_id", T.StringType()),
        T.StructField("_extracted_at", T.TimestampNTZType()),
        T.StructField("_meta", T.StringType()),
        T.StructField("_data", T.StringType()),
    ]
)

# Replication run summaries as logged.
SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("connection", T.StringType()),
        T.StructField("logged_at", T.TimestampNTZType()),
        T.StructField("log_line", T.StringType()),
    ]
)

# Fields decoded from a raw JSON row, with the type each decodes to.
RAW_FIELD_TYPES = [
    ("id", "bigint"),
    ("city", "string"),
    ("country", "string"),
    ("latitude", "double"),
    ("longitude", "double"),
    ("temperature", "double"),
    ("feels_like", "double"),
    ("humidity", "bigint"),
    ("pressure", "bigint"),
    ("wind_speed", "double"),
    ("wind_direction", "bigint"),
    ("description", "string"),
    ("visibility", "bigint"),
    ("is_daytime", "boolean"),
    ("created_at", "string"),
]

# The monthly partitioned warehouse table, narrow types, partition column last.
WAREHOUSE_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("temperature", T.FloatType()),
        T.StructField("feels_like", T.FloatType()),
        T.StructField("humidity", T.ShortType()),
        T.StructField("pressure", T.IntegerType()),
        T.StructField("wind_speed", T.FloatType()),
        T.StructField("wind_direction", T.IntegerType()),
        T.StructField("description", T.StringType()),
        T.StructField("visibility", T.LongType()),
        T.StructField("is_daytime", T.BooleanType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("trace_id", T.StringType()),
        T.StructField("yyyymm", T.IntegerType()),
    ]
)
WAREHOUSE_COLUMNS = [f.name for f in WAREHOUSE_SCHEMA.fields]

# The raw destination as the replication jobs write it.
RAW_DESTINATION_SCHEMA = T.StructType(
    [
        T.StructField("_raw_id", T.StringType()),
        T.StructField("_extracted_at", T.TimestampNTZType()),
        T.StructField("_data", T.StringType()),
    ]
)
