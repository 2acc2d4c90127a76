"""Replication run summaries parsed into tables.

Each logged line is a log prefix followed by a pretty-printed JSON document.
Only the fields used are declared in the parse schema; the parser still
accepts the ``NaN`` and exponent-form numbers such documents contain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.functions.timefmt import from_epoch_millis

MARKER = "sync summary: "

SUMMARY_DOC_SCHEMA = (
    "struct<status: string, recordsSynced: bigint, bytesSynced: bigint, startTime: bigint, endTime: bigint,"
    " totalStats: struct<recordsCommitted: bigint>,"
    " performanceMetrics: map<string, struct<elapsedTimeInNanos: bigint, executionCount: bigint>>,"
    " failures: array<struct<failureOrigin: string, externalMessage: string>>>"
)


def parsed_summaries(summaries: DataFrame) -> DataFrame:
    """Distinct runs with their parsed summary document in ``doc``."""
    runs = summaries.dropDuplicates(["run_id"])
    text = F.expr(f"substr(log_line, instr(log_line, '{MARKER}') + {len(MARKER)})")
    return runs.select(
        "run_id",
        "connection",
        F.from_json(text, SUMMARY_DOC_SCHEMA, {"allowNonNumericNumbers": "true"}).alias("doc"),
    )


def sync_log_metrics(summaries: DataFrame) -> DataFrame:
    """One row per run and stage: duration, throughput and elapsed / count per stage."""
    docs = parsed_summaries(summaries)
    duration = F.col("doc.endTime") - F.col("doc.startTime")
    per_run = docs.select(
        "run_id",
        F.col("doc.status").alias("status"),
        from_epoch_millis(F.col("doc.startTime")).alias("started_at"),
        duration.alias("duration_ms"),
        F.col("doc.recordsSynced").alias("records_synced"),
        F.col("doc.bytesSynced").alias("bytes_synced"),
        F.col("doc.performanceMetrics").alias("_stages"),
    )
    staged = per_run.select("*", F.explode_outer("_stages").alias("stage", "_m"))
    return staged.select(
        "run_id",
        "status",
        "started_at",
        "duration_ms",
        "records_synced",
        "bytes_synced",
        F.try_divide(F.col("records_synced").cast("double"), F.col("duration_ms") / F.lit(1000.0)).alias(
            "records_per_s"
        ),
        "stage",
        F.col("_m.elapsedTimeInNanos").alias("elapsed_ns"),
        F.col("_m.executionCount").alias("execution_count"),
        F.try_divide(F.col("_m.elapsedTimeInNanos").cast("double"), F.col("_m.executionCount")).alias("avg_ns"),
    )


def sync_failures(summaries: DataFrame) -> DataFrame:
    """Runs whose status is not 'completed', with their first failure."""
    docs = parsed_summaries(summaries)
    failed = docs.filter(~F.coalesce(F.col("doc.status") == "completed", F.lit(False)))
    first = F.get(F.col("doc.failures"), 0)
    return failed.select(
        "run_id",
        "connection",
        F.col("doc.status").alias("status"),
        from_epoch_millis(F.col("doc.startTime")).alias("started_at"),
        F.col("doc.totalStats.recordsCommitted").alias("records_committed"),
        first["failureOrigin"].alias("failure_origin"),
        first["externalMessage"].alias("failure_message"),
    )
