"""Joining the many small files that batch loads leave in each warehouse month.

The joined files of a month lie in a hidden folder of the warehouse. A small list
says which month counts from where and which batches it holds; it is replaced as a
whole, so readers see all months before or after a run. ``read_compacted`` reads
the joined files and the batches that came later. Batches are never changed, and a
batch that is loaded again is known by its number. Folders of joined batches are
no longer read; removing them is the owner's decision.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.operators.ids import consecutive_ids
from stratus.operators.warehouse import SORT_KEY
from stratus.runtime import partitions_for
from stratus.schemas import WAREHOUSE_COLUMNS, WAREHOUSE_SCHEMA
from stratus.sources.sinks import newest_version, read_version, subfolders, write_version

JOINED = "_joined"
MONTH_SCHEMA = "yyyymm int, run string, batches array<string>"
FILE_SCHEMA = T.StructType([*WAREHOUSE_SCHEMA.fields, T.StructField("file", T.IntegerType())])


def _joined_months(spark: SparkSession, target: str) -> dict[int, Row]:
    """Per joined month the run that wrote it and the batches in it: one small row a month."""
    version = newest_version(spark, f"{target}/{JOINED}")
    if version is None:
        return {}
    return {r.yyyymm: r for r in read_version(spark, f"{target}/{JOINED}", version, MONTH_SCHEMA).collect()}


def _batches(spark: SparkSession, target: str) -> dict[int, set[str]]:
    """The batch folders of each month."""
    found: dict[int, set[str]] = {}
    for folder in subfolders(spark, target, "yyyymm=*/batch_id=*"):
        month, batch = folder.split("/")
        found.setdefault(int(month.split("=")[1]), set()).add(batch.split("=")[1])
    return found


def _read(spark: SparkSession, target: str, joined: dict[int, Row], batches: dict[int, set[str]], months=None) -> DataFrame:
    """The rows of the given months (all by default), from joined files and the batches not in them."""
    files, later = f"{target}/{JOINED}/files", []
    wanted = lambda month: months is None or month in months
    for month in filter(wanted, batches):
        held = set(joined[month].batches) if month in joined else set()
        later += [f"{target}/yyyymm={month}/batch_id={batch}" for batch in sorted(batches[month] - held)]
    rows = spark.createDataFrame([], FILE_SCHEMA)
    sets = [f"{files}/run={joined[month].run}/yyyymm={month}" for month in filter(wanted, joined)]
    if sets:
        rows = spark.read.schema(FILE_SCHEMA).option("basePath", files).parquet(*sets).select(*FILE_SCHEMA.names)
    if later:
        unjoined = spark.read.schema(WAREHOUSE_SCHEMA).option("basePath", target).parquet(*later)
        unjoined = unjoined.select(*WAREHOUSE_COLUMNS, F.lit(None).cast("int").alias("file"))
        rows = rows.unionByName(unjoined) if sets else unjoined
    return rows


def read_compacted(spark: SparkSession, target: str) -> DataFrame:
    """The warehouse at ``target``; ``file`` numbers the joined files of a month, NULL in later batches."""
    return _read(spark, target, _joined_months(spark, target), _batches(spark, target))


def compact_warehouse(spark: SparkSession, target: str, rows_per_file: int = 500_000) -> DataFrame:
    """Join the batches that ``append_warehouse`` added since the last run; return the warehouse.

    Only months with such batches are written. A month's rows are in the order of
    country, city and insert time, within each file and from file to file, with
    ``rows_per_file`` rows in every file but the last. A stopped run changes nothing
    for readers, and the next one starts over. One run at a time.
    """
    joined, batches = _joined_months(spark, target), _batches(spark, target)
    stale = [m for m, found in batches.items() if found - set(joined[m].batches if m in joined else ())]
    if stale:
        run = uuid.uuid4().hex
        rows = _read(spark, target, joined, batches, set(stale)).drop("file")
        ranked = consecutive_ids(rows, SORT_KEY, start=0, id_col="_rank", materialize_input=False)
        # One row a month.
        first = ranked.groupBy("yyyymm").agg(F.min("_rank").alias("_first"))
        number = F.floor((F.col("_rank") - F.col("_first")) / F.lit(rows_per_file)).cast("int")
        filed = ranked.join(F.broadcast(first), "yyyymm").select(*WAREHOUSE_COLUMNS, number.alias("file"))
        # A file's rows meet in one task, which writes them as one file.
        filed = filed.repartition(partitions_for(rows), "yyyymm", "file").sortWithinPartitions("yyyymm", "file", *SORT_KEY[1:])
        filed.write.partitionBy("yyyymm", "file").parquet(f"{target}/{JOINED}/files/run={run}")
        months = [(m, r.run, r.batches) for m, r in joined.items() if m not in stale]
        months += [(m, run, sorted(batches[m] | set(joined[m].batches if m in joined else ()))) for m in stale]
        version = newest_version(spark, f"{target}/{JOINED}")
        write_version(spark.createDataFrame(months, MONTH_SCHEMA), f"{target}/{JOINED}", 0 if version is None else version + 1)
    return read_compacted(spark, target)
