"""A current-conditions table: the newest reading per city, kept by merging batches.

The table is stored as numbered versions; a merge writes the next version
from the previous one plus the batch, and readers read the newest committed
version, so a reader never sees a half-merged table. The per-city newest row
of a batch is found with ``row_number`` = 1, which Spark limits per task
before the shuffle, so a hot city costs one row per task, not all its rows.
Merging is idempotent: the newest row of (table + batch) does not change
when the same batch is merged again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus.functions.ordering import newest_first_typed
from stratus.operators.typed import newest_per_group
from stratus.schemas import OBSERVATION_COLUMNS, OBSERVATION_SCHEMA
from stratus.sources.sinks import newest_version, read_version, write_version


def newest_per_city(rows: DataFrame) -> DataFrame:
    """All sixteen columns of each city's newest row."""
    return newest_per_group(rows, ["city"], newest_first_typed()).select(*OBSERVATION_COLUMNS)


def read_current(spark: SparkSession, table: str) -> DataFrame:
    """The newest complete version of the current-conditions table."""
    version = newest_version(spark, table)
    if version is None:
        return spark.createDataFrame([], OBSERVATION_SCHEMA)
    return read_version(spark, table, version, OBSERVATION_SCHEMA)


def merge_current(spark: SparkSession, batch: DataFrame, table: str) -> DataFrame:
    """Merge ``batch`` into the table at ``table``; return the new current rows."""
    version = newest_version(spark, table)
    merged = newest_per_city(read_current(spark, table).unionByName(newest_per_city(batch.select(*OBSERVATION_COLUMNS))))
    write_version(merged, table, 0 if version is None else version + 1)
    return read_current(spark, table)
