"""Scans of the stored tables, always with their declared schema.

Each table is one Parquet dataset named ``<name>.parquet`` under a folder.
Reading with an explicit schema keeps filters and column pruning pushed down
into the Parquet scan and avoids a schema-inference pass over the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def read_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed observation table."""
    return read_table(spark, tables_dir, "weather_obs", schemas.OBSERVATION_SCHEMA)


def read_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The replicated raw JSON table."""
    return read_table(spark, tables_dir, "raw_weather", schemas.RAW_SCHEMA)


def read_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed API responses, one row per landed attempt."""
    return read_table(spark, tables_dir, "api_responses", schemas.RESPONSE_SCHEMA)


def read_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """A raw table kept as JSON-lines text files: one raw row per line.

    ``_data`` is the line; ``_meta`` names the file it came from. Lines carry
    no extraction id or time of their own, so those columns are null; every
    raw query reads only ``_data``.
    """
    lines = spark.read.text(path)
    return lines.select(
        F.lit(None).cast("string").alias("_raw_id"),
        F.lit(None).cast("timestamp_ntz").alias("_extracted_at"),
        F.col("_metadata.file_name").alias("_meta"),
        F.col("value").alias("_data"),
    )


def read_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The poll list of cities."""
    return read_table(spark, tables_dir, "cities", schemas.CITY_SCHEMA)


def read_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged replication run summaries."""
    return read_table(spark, tables_dir, "sync_summaries", schemas.SUMMARY_SCHEMA)


def read_sharded(observations: DataFrame, by: str = "month", shards: int = 8) -> DataFrame:
    """Tag every observation with the slice a parallel extract reads it in.

    ``by='month'`` slices by ``year*100 + month`` of ``created_at`` (0 when it is
    null); ``by='id'`` slices into ``shards`` contiguous id ranges of equal width
    between the table's smallest and largest id. Every row lands in exactly one
    slice. The rows are not moved: a month or id range holding a large share of
    the table would otherwise become one oversized task. Per-slice work groups
    or filters on ``shard``, and a JDBC source would turn the same bounds into
    its partition predicates.
    """
    if by == "month":
        shard = F.coalesce(
            (F.year("created_at") * 100 + F.month("created_at")).cast("int"), F.lit(0)
        )
        return observations.withColumn("shard", shard)
    if by == "id":
        if shards < 1:
            raise ValueError("shards must be positive")
        bounds = observations.agg(F.min("id").alias("lo"), F.max("id").alias("hi")).first()
        lo, hi = bounds["lo"], bounds["hi"]
        if lo is None:
            return observations.withColumn("shard", F.lit(0))
        width = (hi - lo) // shards + 1
        shard = F.least(
            ((F.col("id") - F.lit(lo)) / F.lit(width)).cast("int"), F.lit(shards - 1)
        )
        return observations.withColumn("shard", shard)
    raise ValueError(f"unknown shard key {by!r}")


def read_jdbc_sharded(
    spark: SparkSession,
    url: str,
    table: str,
    by: str = "id",
    shards: int = 8,
    properties: dict | None = None,
) -> DataFrame:
    """Read the typed table from a database in parallel slices, each row once.

    ``by='id'``: one MIN/MAX query is pushed to the database, then Spark reads
    ``shards`` id ranges in parallel (rows outside the bounds fall into the
    first or last range). ``by='month'``: one predicate per calendar month
    between the first and last insert time, plus one for rows without a time.
    """
    props = dict(properties or {})
    if by == "id":
        query = f"(SELECT MIN(id) AS lo, MAX(id) AS hi FROM {table}) b"
        bounds = spark.read.jdbc(url, query, properties=props).first()
        if bounds is None or bounds[0] is None:
            return spark.read.jdbc(url, table, properties=props)
        return spark.read.jdbc(
            url, table, column="id", lowerBound=int(bounds[0]), upperBound=int(bounds[1]) + 1,
            numPartitions=shards, properties=props,
        )
    if by == "month":
        query = f"(SELECT MIN(created_at) AS lo, MAX(created_at) AS hi FROM {table}) b"
        bounds = spark.read.jdbc(url, query, properties=props).first()
        predicates = ["created_at IS NULL"]
        if bounds is not None and bounds[0] is not None:
            year, month = bounds[0].year, bounds[0].month
            while (year, month) <= (bounds[1].year, bounds[1].month):
                nxt = (year + month // 12, month % 12 + 1)
                predicates.append(
                    f"created_at >= '{year:04d}-{month:02d}-01 00:00:00' "
                    f"AND created_at < '{nxt[0]:04d}-{nxt[1]:02d}-01 00:00:00'"
                )
                year, month = nxt
        return spark.read.jdbc(url, table, predicates=predicates, properties=props)
    raise ValueError(f"unknown shard key {by!r}")
