"""Carrying updates and deletes of the typed table over to its raw replica.

The replica is only read. What differs is written beside it, run by run, and
``read_repaired`` lays it over the replica. Rows are compared by a fingerprint of
their sixteen values. Ids fall into blocks with a checksum each, and only the rows
of blocks whose checksums differ are compared. The replica's JSON text is parsed in
the first run alone; later runs know its rows by their stored fingerprints.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.functions.jsonfields import is_json_null, is_present, json_kind, parse_object, strict_field
from stratus.functions.timefmt import ISO_MICROS, ntz, parse_iso
from stratus.operators.raw import raw_json
from stratus.operators.replication import log_run
from stratus.operators.typed import newest_per_group
from stratus.runtime import work_root
from stratus.schemas import OBSERVATION_SCHEMA
from stratus.sources.sinks import newest_version, read_batches, read_version, write_batch, write_version

CHANGE_SCHEMA = (
    T.StructType().add("id", "long").add("change", "string").add("_data", "string").add("print", "binary").add("_extracted_at", "timestamp_ntz")
)
PRINT_SCHEMA = "id bigint, print binary"
BLOCK_SCHEMA = "block bigint, rows bigint, checksum bigint, width bigint"


def _fingerprint(values: dict[str, Column]) -> Column:
    """Sixteen bytes that are equal for equal values: whole numbers of any width, 0.0 and -0.0."""
    plain = []
    for field in OBSERVATION_SCHEMA.fields:
        value = values[field.name]
        if field.dataType == T.DoubleType():
            value = value + F.lit(0.0)
        elif field.dataType == T.IntegerType():
            value = value.cast("bigint")
        plain.append(value.alias(field.name))
    text = F.to_json(F.struct(*plain), {"timestampNTZFormat": ISO_MICROS, "ignoreNullFields": "false"})
    return F.unhex(F.md5(text))


def _value(v: Column, name: str, kind: T.DataType) -> Column:
    """The value of a replicated field in its column's type; NULL if it is no such value."""
    path = f"$.{name}"
    if kind == T.TimestampNTZType():
        return parse_iso(strict_field(v, path, "string"))
    if kind not in (T.IntegerType(), T.LongType()):
        return strict_field(v, path, kind.simpleString())
    # 50.0 is the whole number 50.
    number = F.when(
        json_kind(v, path).rlike("^(DOUBLE|FLOAT|DECIMAL)"), F.try_variant_get(v, path, "decimal(38,18)")
    )
    return F.coalesce(strict_field(v, path, "bigint"), F.when(number % 1 == 0, number.try_cast("bigint")))


def replica_copies(replica: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The newest copy of each replicated id, with its fingerprint ``print``.

    Rows count if their text is exactly one JSON object with a whole number as
    ``id``. The fingerprint is NULL if a value doesn't fit its column, so such a
    copy equals no source row. An absent key is a null.
    """
    v = F.col("_v")
    values = {f.name: _value(v, f.name, f.dataType) for f in OBSERVATION_SCHEMA.fields}
    unfit = F.lit(False)
    for name, value in values.items():
        unfit |= is_present(v, f"$.{name}") & ~is_json_null(v, f"$.{name}") & value.isNull()
    held = F.struct(*(value.alias(name) for name, value in values.items()), unfit.alias("_unfit"))
    # Out of a generator, so that no filter is moved beneath the parse and repeats it.
    kept = ["_raw_id", "_extracted_at", *keep]
    rows = replica.select(*kept, parse_object(F.col("_data")).alias("_v")).select(*kept, F.inline(F.array(held)))
    prints = F.when(~F.col("_unfit"), _fingerprint({name: F.col(name) for name in values}))
    rows = rows.filter(F.col("id").isNotNull()).select("id", prints.alias("print"), *kept)
    newest = newest_per_group(rows, ["id"], [F.col("_extracted_at").desc(), F.col("_raw_id").desc()])
    return newest.drop("row_num")


def _checksums(prints: DataFrame, width: int) -> DataFrame:
    return prints.groupBy(_block(width).alias("block")).agg(
        F.count(F.lit(1)).alias("rows"), F.bit_xor(F.xxhash64("id", "print")).alias("checksum"), F.lit(width).cast("bigint").alias("width"),
    )


def _block(width: int) -> Column:
    return F.floor(F.col("id") / F.lit(width)).cast("bigint")


def _changes(spark: SparkSession, target: str, last_run: int | None) -> DataFrame:
    """All changes of the completed runs; what a stopped run left doesn't count."""
    if last_run is None:
        return spark.createDataFrame([], T.StructType([*CHANGE_SCHEMA.fields, T.StructField("batch_id", T.LongType())]))
    return read_batches(spark, f"{target}/changes", CHANGE_SCHEMA).filter(F.col("batch_id") <= F.lit(last_run))


def _known(spark: SparkSession, target: str, last_run: int | None, blocks: DataFrame, width: int) -> DataFrame:
    """Fingerprints that the repaired replica has after ``last_run`` in the given blocks."""
    given = spark.read.schema(PRINT_SCHEMA).parquet(f"{target}/given/batch_id=0")
    steps = given.select("id", "print", F.lit(False).alias("gone"), F.lit(-1).cast("bigint").alias("run")).unionByName(
        _changes(spark, target, last_run).select("id", "print", (F.col("change") == "delete").alias("gone"), F.col("batch_id").alias("run"))
    )
    steps = steps.withColumn("block", _block(width)).join(blocks.select("block"), "block", "left_semi")
    newest = steps.groupBy("id").agg(F.max_by(F.struct("print", "gone"), "run").alias("now"))
    return newest.filter(~F.col("now.gone")).select("id", F.col("now.print").alias("print"))


def sync_changes_raw(
    spark: SparkSession, source: DataFrame, replica: DataFrame, target: str, extracted_at, runs_path: str, rows_per_block: int = 10_000
) -> DataFrame:
    """Bring the repaired replica at ``target`` to the rows of ``source``; return what differed.

    One row per id: ``insert`` (the replica lacked it), ``delete`` (the source has
    it no more) or ``update``, with the source row as JSON text, NULL for a delete.
    Rows that agree are not written. A run that was stopped leaves the replica as
    it was, and the next one starts over; a run after a completed one finds only what changed
    since. ``replica`` is compared in the first run for a ``target``. Source rows
    without an id are left out; ids are unique. The log of runs gets the counts.
    """
    work_root(spark)
    last_run = newest_version(spark, f"{target}/blocks")
    run = 0 if last_run is None else last_run + 1
    source = source.filter(F.col("id").isNotNull())
    prints = source.select("id", _fingerprint({c: F.col(c) for c in source.columns}).alias("print"))
    if last_run is None:
        write_batch(replica_copies(replica).select("id", "print"), f"{target}/given", 0)
        given = spark.read.schema(PRINT_SCHEMA).parquet(f"{target}/given/batch_id=0")
        # Ids may have gaps: a block is as wide as holds the wanted rows on average.
        low, top, rows = given.unionByName(prints).agg(F.min("id"), F.max("id"), F.count("id")).first()
        width = max(1, (top - low) * rows_per_block // rows) if rows else 1
        before = _checksums(given, width)
    else:
        before = read_version(spark, f"{target}/blocks", last_run, BLOCK_SCHEMA).checkpoint()
        first = before.first()
        width = first["width"] if first else rows_per_block
    mine = _checksums(prints, width).select("block", F.struct("rows", "checksum").alias("mine"))
    theirs = before.select("block", F.struct("rows", "checksum").alias("theirs"))
    differing = mine.join(theirs, "block", "full_outer").filter(~F.col("mine").eqNullSafe(F.col("theirs"))).select("block").checkpoint()

    rows = source.withColumn("block", _block(width)).join(differing, "block", "left_semi")
    rows = rows.select("id", _fingerprint({c: F.col(c) for c in source.columns}).alias("print"), raw_json().alias("_data"), F.lit(1).alias("here"))
    known = _known(spark, target, last_run, differing, width).select("id", F.col("print").alias("known"), F.lit(1).alias("there"))
    change = (
        F.when(F.col("there").isNull(), "insert")
        .when(F.col("here").isNull(), "delete")
        .when(~F.coalesce(F.col("print") == F.col("known"), F.lit(False)), "update")
    )
    found = rows.join(known, "id", "full_outer").withColumn("change", change).filter(F.col("change").isNotNull())
    write_batch(found.select("id", "change", "_data", "print", ntz(extracted_at).alias("_extracted_at")), f"{target}/changes", run)

    # From what was written, not from the source, which may have changed meanwhile.
    repaired = _checksums(_known(spark, target, run, differing, width), width)
    untouched = before.join(differing, "block", "left_anti")
    write_version(untouched.unionByName(repaired), f"{target}/blocks", run)
    written = _changes(spark, target, run).filter(F.col("batch_id") == F.lit(run))
    counts = {r["change"]: r["count"] for r in written.groupBy("change").count().collect()}
    totals = {f"records_{name}": counts.get(kind, 0) for name, kind in (("inserted", "insert"), ("updated", "update"), ("deleted", "delete"))}
    log_run(spark, runs_path, totals | {"extracted_at": str(extracted_at), "mode": "changes", "status": "completed"})
    return written.select("id", "change", "_data")


def read_repaired(spark: SparkSession, replica: DataFrame, target: str) -> DataFrame:
    """The replica with all changes at ``target`` applied: one row ``id, _extracted_at, _data`` per id."""
    changes = _changes(spark, target, newest_version(spark, f"{target}/blocks"))
    newest = newest_per_group(changes, ["id"], [F.col("batch_id").desc()])
    columns = ["id", "_extracted_at", "_data"]
    untouched = replica_copies(replica, keep=("_data",)).select(*columns).join(newest, "id", "left_anti")
    return untouched.unionByName(newest.filter(F.col("change") != "delete").select(*columns))
