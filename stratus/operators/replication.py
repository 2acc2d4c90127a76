"""Replicating the typed table to the raw JSON destination.

A sync reads typed rows, optionally filters and reshapes them in flight,
packs each row into one JSON text and writes it to the destination. Record
and byte counts are collected with ``DataFrame.observe`` during the write
itself, so counting costs no extra pass over the data.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.functions.timefmt import iso_micros, ntz
from stratus.operators.raw import decode_raw, raw_dedup, raw_json
from stratus.runtime import work_root
from stratus.schemas import OBSERVATION_COLUMNS, RAW_DESTINATION_SCHEMA
from stratus.sources.sinks import newest_version, read_batches, read_version, table_exists, write_batch, write_version

STREAM = "weather_data"


def _predicate(predicate) -> Column:
    if predicate is None:
        return F.lit(True)
    return F.expr(predicate) if isinstance(predicate, str) else predicate


def sync_transform(obs: DataFrame, predicate=None, columns: list[str] | None = None) -> DataFrame:
    """Rows for which ``predicate`` is true (false and null drop the row), projected to ``columns``."""
    cols = columns or OBSERVATION_COLUMNS
    return obs.filter(F.coalesce(_predicate(predicate), F.lit(False))).select(*cols)


def raw_rows(
    rows: DataFrame, extracted_at, run_tag: str, columns: list[str] | None = None, key: str = "id"
) -> DataFrame:
    """Destination rows ``_raw_id, _extracted_at, _data`` for typed ``rows``.

    ``_raw_id`` is derived from the source id and the run, so a retried run
    writes the same ids again rather than new ones.
    """
    cols = columns or OBSERVATION_COLUMNS
    return rows.select(
        F.concat(F.lit(f"{run_tag}-"), F.col(key).cast("string")).alias("_raw_id"),
        ntz(extracted_at).alias("_extracted_at"),
        # Rows that ``replicate`` has measured carry their whole JSON text already.
        (F.col("_data") if columns is None and "_data" in rows.columns else raw_json(cols)).alias("_data"),
    )


def replicate(
    spark: SparkSession,
    source: DataFrame,
    write,
    extracted_at,
    run_tag: str,
    predicate=None,
    columns: list[str] | None = None,
    stream: str = STREAM,
    fields: list[str] | None = None,
    key: str = "id",
) -> dict:
    """Run one sync: transform, encode, write with ``write(df)``, and count.

    A source other than the typed table names its ``fields`` and the one that
    tells its rows apart (``key``). Returns the run's stream statistics. A failing write is reported with
    status ``failed`` and committed counts of 0.
    """
    emitted, committed = Observation("emitted"), Observation("committed")
    wanted = F.coalesce(_predicate(predicate), F.lit(False))
    with_size = source.withColumn("_data", raw_json(fields)).withColumn("_bytes", F.octet_length("_data"))
    counted = with_size.observe(
        emitted, F.count(F.lit(1)).alias("records"), F.coalesce(F.sum("_bytes"), F.lit(0)).alias("bytes"),
        F.coalesce(F.sum(F.when(~wanted, F.col("_bytes"))), F.lit(0)).alias("dropped"),
    )
    kept = counted.filter(wanted)
    out = raw_rows(kept, extracted_at, run_tag, columns, key)
    out = out.withColumn("_out_bytes", F.octet_length("_data")).observe(
        committed,
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.sum("_out_bytes"), F.lit(0)).alias("bytes"),
    ).drop("_out_bytes")
    status, error = "completed", None
    try:
        write(out)
    except Exception as failure:
        # Any failure of the write (storage, permissions, a lost job) ends the run as failed.
        status, error = "failed", str(failure)
    e = emitted.get if status == "completed" else {"records": 0, "bytes": 0}
    c = committed.get if status == "completed" else {"records": 0, "bytes": 0}
    return {
        "stream": stream,
        "records_emitted": int(e.get("records", 0)),
        "records_filtered_out": int(e.get("records", 0)) - int(c.get("records", 0)),
        "records_committed": int(c.get("records", 0)),
        "bytes_emitted": int(e.get("bytes", 0)),
        "bytes_filtered_out": int(e.get("dropped", 0)),
        "bytes_committed": int(c.get("bytes", 0)),
        "status": status,
        "error": error,
    }


STATS_SCHEMA = (
    "stream string, records_emitted bigint, records_filtered_out bigint, records_committed bigint, "
    "bytes_emitted bigint, bytes_committed bigint, status string"
)


def stats_frame(spark: SparkSession, stats: dict) -> DataFrame:
    """The stream row and the total row (stream null) of one run's statistics."""
    keys = ["records_emitted", "records_filtered_out", "records_committed", "bytes_emitted", "bytes_committed"]
    stream_row = tuple([stats["stream"]] + [stats[k] for k in keys] + [stats["status"]])
    total_row = tuple([None] + [stats[k] for k in keys] + [stats["status"]])
    return spark.createDataFrame([stream_row, total_row], STATS_SCHEMA)


def log_run(spark: SparkSession, path: str, record: dict) -> None:
    """Add one line to the log of runs; failed attempts stay in it."""
    spark.createDataFrame([(json.dumps(record, sort_keys=True),)], "run string").write.mode("append").parquet(path)


def _snapshot(table: str, version: int) -> Callable[[DataFrame], None]:
    return lambda rows: write_version(rows, table, version)


def _next_version(spark: SparkSession, table: str) -> int:
    newest = newest_version(spark, table)
    return 0 if newest is None else newest + 1


def sync_full_raw(spark: SparkSession, obs: DataFrame, target: str, extracted_at, runs_path: str) -> DataFrame:
    """Replace the destination at ``target`` with a snapshot of ``obs``; log the run.

    The snapshot is written beside the earlier ones and readers switch to it once
    it is complete (``read_full_raw``). When the write fails, the run is logged as
    failed, the earlier snapshot stays current and the error is raised.
    """
    stats = replicate(spark, obs, _snapshot(target, _next_version(spark, target)), extracted_at, run_tag="full")
    log_run(spark, runs_path, stats | {"mode": "full"})
    if stats["status"] != "completed":
        raise RuntimeError(f"full replication failed: {stats['error']}")
    return read_full_raw(spark, target)


def read_full_raw(spark: SparkSession, target: str) -> DataFrame:
    """The newest complete snapshot of a fully replicated destination."""
    return read_version(spark, target, newest_version(spark, target), RAW_DESTINATION_SCHEMA)


@dataclass(frozen=True)
class Stream:
    """A table to replicate: rows for which ``predicate`` is true, told apart by ``key``."""

    source: DataFrame
    key: str
    predicate: str | Column | None = None


COUNTERS = [f"{what}_{step}" for what in ("records", "bytes") for step in ("emitted", "filtered_out", "committed")]


def sync_streams(spark: SparkSession, streams: dict[str, Stream], target: str, extracted_at, runs_path: str) -> DataFrame:
    """Replicate several tables to raw JSON in one run; return its counters.

    Each stream has a destination of its own, ``<target>/<name>``, read with
    ``read_full_raw``. A stream whose write fails keeps its earlier snapshot, has
    counters of 0 and doesn't stop the others. The result has a row per stream
    and one for the run, with ``stream`` null: the sums, and ``failed`` if any
    stream failed. The log of runs gets the same with the error messages.
    """
    found = []
    for name, stream in streams.items():
        table = f"{target}/{name}"
        found.append(replicate(
            spark, stream.source, _snapshot(table, _next_version(spark, table)), extracted_at, run_tag="full",
            predicate=stream.predicate, stream=name, fields=stream.source.columns, key=stream.key,
        ))
    schema = ", ".join(["stream string", *(f"{c} bigint" for c in COUNTERS), "status string"])
    per_stream = spark.createDataFrame([tuple(s[c] for c in ["stream", *COUNTERS, "status"]) for s in found], schema)
    # "failed" comes after "completed", so the largest status is the run's.
    report = per_stream.rollup("stream").agg(*(F.sum(c).alias(c) for c in COUNTERS), F.max("status").alias("status"))
    total = report.filter("stream is null").first()
    log_run(spark, runs_path, (total.asDict() if total else {}) | {"extracted_at": str(extracted_at), "mode": "full", "streams": found})
    return report


def replication_cursor(destination: DataFrame) -> DataFrame:
    """One row ``cursor``: the largest numeric id decoded from destination objects, or 0."""
    decoded = decode_raw(destination, keep=(), with_object_flag=True, fields=("id",))
    return decoded.filter(F.col("_is_object")).agg(F.coalesce(F.max("id"), F.lit(0)).alias("cursor"))


def sync_incremental_raw(
    spark: SparkSession,
    obs: DataFrame,
    destination: DataFrame,
    append_path: str,
    state_path: str,
    extracted_at,
) -> DataFrame:
    """Append the typed rows past the replication cursor; save the cursor after commit.

    The cursor is read from the state saved by the last committed run. Only
    when there is no saved state yet is it derived, once, from the largest
    id found in the destination, so a run does not decode the whole
    destination again. The rows of a run are written as the batch keyed by
    the cursor they start from: a run retried after a failed write (whose
    cursor was not saved) replaces its own partial batch and appends the
    same rows once, while after a committed run the cursor has moved and a
    rerun finds nothing new. The id cursor suits an append-only source with
    one writer: updates and deletes of earlier rows are not seen.
    """
    saved = None
    if table_exists(spark, state_path):
        saved = read_batches(spark, state_path, STATE_SCHEMA).agg(F.max("cursor")).first()[0]
    if saved is None:
        cursor = int(replication_cursor(destination.select("_data")).first()["cursor"])
    else:
        cursor = int(saved)
    fresh = obs.filter(F.col("id") > F.lit(cursor))
    rows = raw_rows(fresh, extracted_at, run_tag=f"inc{cursor}")
    write_batch(rows, append_path, batch_id=cursor)
    appended = read_batches(spark, append_path, RAW_DESTINATION_SCHEMA).filter(
        F.col("batch_id") == F.lit(cursor)
    )
    # From the rows written, not from the source, which may have grown meanwhile.
    top = appended.agg(F.max(F.substring_index("_raw_id", "-", -1).cast("bigint"))).first()[0]
    new_cursor = cursor if top is None else max(cursor, int(top))
    state = spark.createDataFrame([(new_cursor, str(extracted_at))], STATE_SCHEMA)
    write_batch(state, state_path, batch_id=cursor)
    return appended.drop("batch_id")


STATE_SCHEMA = T.StructType(
    [T.StructField("cursor", T.LongType()), T.StructField("extracted_at", T.StringType())]
)


def reconcile_sync_counts(obs: DataFrame, raw: DataFrame) -> DataFrame:
    """Per city: typed rows up to the cursor, distinct replicated ids, and all raw rows."""
    work_root(obs.sparkSession)
    decoded = decode_raw(raw, keep=(), with_object_flag=True, fields=("id", "city"))
    replicated_id = F.when(F.col("_is_object"), F.col("id"))
    # One pass over the replica gives both the counts and the cursor; it leaves one row a city.
    replica = decoded.groupBy("city").agg(
        F.count_distinct(F.when(replicated_id > 0, replicated_id)).alias("raw_ids"),
        F.count(F.lit(1)).alias("raw_rows"),
        F.max(replicated_id).alias("top"),
    ).checkpoint()
    cursor = replica.agg(F.coalesce(F.max("top"), F.lit(0))).first()[0]
    typed = obs.filter(F.col("id") <= F.lit(cursor)).groupBy("city").agg(
        F.count(F.lit(1)).alias("typed_rows")
    )
    joined = typed.join(replica, "city", "full_outer")
    return joined.select(
        "city",
        F.coalesce("typed_rows", F.lit(0)).alias("typed_rows"),
        F.coalesce("raw_ids", F.lit(0)).alias("raw_ids"),
        F.coalesce("raw_rows", F.lit(0)).alias("raw_rows"),
    )


# Compared fields, with how the typed side is brought to the decoded form.
_COMPARED = [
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
]
_DEFAULTS = {"string": "", "double": 0.0, "bigint": 0, "boolean": False}


def replica_mismatches(obs: DataFrame, raw: DataFrame) -> DataFrame:
    """One row per (id, field) whose replicated value differs from the typed source.

    The raw side is the latest copy per id; a typed null compares as the
    decoded default; insert times compare as six-digit ISO text.
    """
    latest = raw_dedup(raw)
    r = latest.select("id", *[F.col(c).alias(f"r_{c}") for c, _ in _COMPARED], F.col("created_at").alias("r_created_at"))
    t = obs.select("id", *[c for c, _ in _COMPARED], "created_at")
    both = t.join(r, "id")
    checks = []
    for c, kind in _COMPARED:
        typed_v = F.coalesce(F.col(c).cast(kind), F.lit(_DEFAULTS[kind]).cast(kind))
        raw_v = F.col(f"r_{c}")
        checks.append(
            F.struct(
                F.lit(c).alias("field"),
                typed_v.cast("string").alias("typed_value"),
                raw_v.cast("string").alias("raw_value"),
                (~typed_v.eqNullSafe(raw_v)).alias("differs"),
            )
        )
    typed_time = F.coalesce(iso_micros(F.col("created_at")), F.lit(""))
    checks.append(
        F.struct(
            F.lit("created_at").alias("field"),
            typed_time.alias("typed_value"),
            F.col("r_created_at").alias("raw_value"),
            (typed_time != F.col("r_created_at")).alias("differs"),
        )
    )
    exploded = both.select("id", F.inline(F.array(*checks)))
    return exploded.filter(F.col("differs")).select("id", "field", "typed_value", "raw_value")
