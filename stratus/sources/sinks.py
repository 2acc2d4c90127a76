"""Idempotent table writes.

A batch is written into its own ``batch_id=<n>`` folder: a retried batch replaces
exactly its own folder, also when it has no rows any more, and a new batch adds one. Spark's commit protocol publishes a
batch's files only when the write job commits, so readers never see half a
batch. Readers select the declared columns, so the table keeps its typed
schema whatever partition columns it carries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def subfolders(spark: SparkSession, path: str, pattern: str) -> list[str]:
    """Paths of the folders beneath ``path`` that match ``pattern``, relative to it."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(root, pattern)) or []
    depth = pattern.count("/") + 1
    return sorted("/".join(f.getPath().toString().split("/")[-depth:]) for f in found if f.isDirectory())


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write ``df`` as batch ``batch_id`` of the table at ``path`` (retry-safe)."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={int(batch_id)}")


def batch_schema(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All batches of a batch-partitioned table (``batch_id`` included)."""
    return spark.read.schema(batch_schema(schema)).parquet(path)


def write_version(df: DataFrame, table: str, version: int) -> None:
    """Write ``df`` as the whole content of ``table`` from ``version`` on.

    A one-row pointer then names the new version. Even and odd versions have a
    pointer each, so while one is replaced the other still names its version.
    """
    write_batch(df, f"{table}/versions", version)
    pointer = df.sparkSession.createDataFrame([(int(version),)], "version bigint")
    write_batch(pointer, f"{table}/newest", version % 2)


def newest_version(spark: SparkSession, table: str) -> int | None:
    """The number of the newest complete version of ``table``; None when it has none."""
    if not table_exists(spark, f"{table}/newest"):
        return None
    pointers = spark.read.schema("version bigint").option("ignoreMissingFiles", True).parquet(f"{table}/newest")
    return pointers.agg(F.max("version")).first()[0]


def read_version(spark: SparkSession, table: str, version: int, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{table}/versions/batch_id={version}")


def create_if_absent(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Create an empty batch-partitioned table with ``schema`` when none exists."""
    if not table_exists(spark, path):
        spark.createDataFrame([], schema).write.mode("append").parquet(path)
