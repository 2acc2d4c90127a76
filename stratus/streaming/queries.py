"""Streaming queries over landing folders of responses and typed observations."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stratus.operators import current, ingest, loading, replication, telemetry
from stratus.runtime import work_root
from stratus.schemas import OBSERVATION_COLUMNS, OBSERVATION_SCHEMA, RAW_DESTINATION_SCHEMA, RESPONSE_SCHEMA
from stratus.sources.sinks import newest_version, read_batches, write_batch, write_version


def stream_session(spark: SparkSession, state_partitions: int | None) -> SparkSession:
    """The session a stateful query runs in.

    The partition count of streaming state is fixed when a query first
    starts and kept by its checkpoint; each partition commits state files
    every micro-batch. Size it to the state (distinct keys), not to the
    batch-job setting: with ``state_partitions`` the query runs in a child
    session that copies the caller's SQL settings and changes only that count.
    """
    if not state_partitions:
        return spark
    child = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if key.startswith("spark.sql."):
            try:
                child.conf.set(key, value)
            except AnalysisException:
                continue  # static settings are shared with the parent already
    child.conf.set("spark.sql.shuffle.partitions", str(int(state_partitions)))
    return child


def read_landing(spark: SparkSession, folder: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet files arriving in ``folder`` (oldest files first).

    ``folder`` may be a glob such as ``landing/*`` when each arrival is its own
    sub-folder.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _run(writer, checkpoint: str, available_now: bool, interval: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()


def first_seen_requests(landed: DataFrame) -> DataFrame:
    """Each request id once, however late its replays arrive (state in the checkpoint)."""
    return landed.dropDuplicates(["request_id"])


def latest_version(spark: SparkSession, output: str) -> DataFrame | None:
    """The rows of the newest micro-batch written to a versioned output; None before the first."""
    version = newest_version(spark, output)
    return None if version is None else spark.read.parquet(f"{output}/versions/batch_id={version}")


def request_counts_stream(
    spark: SparkSession,
    landing: str,
    checkpoint: str,
    output: str,
    available_now: bool = True,
    interval: str | None = None,
    files_per_batch: int | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Running distinct-request counts by requested city and outcome.

    The complete result (one row per city and outcome) is written as a new
    version per micro-batch; readers take the newest version.
    """
    landed = read_landing(stream_session(spark, state_partitions), landing, RESPONSE_SCHEMA, files_per_batch)
    labelled = ingest.with_payload(landed).select(
        "request_id", "city", ingest.outcome_of(F.col("_v")).alias("outcome")
    )
    firsts = first_seen_requests(labelled)
    counts = firsts.groupBy("city", "outcome").agg(F.count(F.lit(1)).alias("requests"))

    def sink(df: DataFrame, batch_id: int) -> None:
        write_version(df, output, batch_id)

    return _run(counts.writeStream.outputMode("complete").foreachBatch(sink), checkpoint, available_now, interval)


def latency_histogram_stream(
    spark: SparkSession,
    landing: str,
    checkpoint: str,
    output: str,
    bounds: list[float] | None = None,
    available_now: bool = True,
    interval: str | None = None,
    files_per_batch: int | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """The cumulative response-time histogram, kept up to date per micro-batch."""
    bounds = sorted(bounds or telemetry.DEFAULT_BOUNDS)
    landed = read_landing(stream_session(spark, state_partitions), landing, RESPONSE_SCHEMA, files_per_batch)
    seen = first_seen_requests(landed.select("request_id", "elapsed_s")).filter(F.col("elapsed_s").isNotNull())
    totals = seen.agg(
        *[F.count_if(F.col("elapsed_s") <= F.lit(b)).alias(f"_c{i}") for i, b in enumerate(bounds)],
        F.sum("elapsed_s").alias("sum_s"),
        F.count(F.lit(1)).alias("count"),
    )

    def sink(df: DataFrame, batch_id: int) -> None:
        rows = F.array(
            *[
                F.struct(F.lit(float(b)).alias("le"), F.col(f"_c{i}").alias("cumulative_count"))
                for i, b in enumerate(bounds)
            ]
        )
        hist = df.select(F.inline(rows), F.coalesce("sum_s", F.lit(0.0)).alias("sum_s"), "count")
        write_version(hist, output, batch_id)

    return _run(totals.writeStream.outputMode("complete").foreachBatch(sink), checkpoint, available_now, interval)


def latest_per_city_stream(
    spark: SparkSession,
    landing: str,
    checkpoint: str,
    table: str,
    available_now: bool = True,
    interval: str | None = None,
    files_per_batch: int | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch of typed rows into the current-conditions table."""
    rows = read_landing(stream_session(spark, state_partitions), landing, OBSERVATION_SCHEMA, files_per_batch)

    def sink(df: DataFrame, batch_id: int) -> None:
        current.merge_current(df.sparkSession, df, table)

    return _run(rows.writeStream.foreachBatch(sink), checkpoint, available_now, interval)


def sync_incremental_stream(
    spark: SparkSession,
    landing: str,
    checkpoint: str,
    destination: str,
    available_now: bool = True,
    interval: str | None = None,
    files_per_batch: int | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Append every typed row once to the raw destination, one batch folder per micro-batch."""
    rows = read_landing(stream_session(spark, state_partitions), landing, OBSERVATION_SCHEMA, files_per_batch)

    def sink(df: DataFrame, batch_id: int) -> None:
        stamped = replication.raw_rows(
            df.select(*OBSERVATION_COLUMNS), F.current_timestamp().cast("timestamp_ntz"), run_tag=f"s{batch_id}"
        )
        write_batch(stamped, destination, batch_id)

    return _run(rows.writeStream.foreachBatch(sink), checkpoint, available_now, interval)


def read_raw_destination(spark: SparkSession, destination: str) -> DataFrame:
    return read_batches(spark, destination, RAW_DESTINATION_SCHEMA).drop("batch_id")


def ingest_responses_stream(
    spark: SparkSession,
    landing: str,
    checkpoint: str,
    target: str,
    quarantine_path: str,
    available_now: bool = True,
    interval: str | None = None,
    files_per_batch: int | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Validate, flatten and append responses as they land.

    Replays of a request already seen are dropped by the streaming
    de-duplication; each micro-batch is ingested as its own batch of the
    typed table, numbered after the ids of earlier batches.
    """
    landed = read_landing(stream_session(spark, state_partitions), landing, RESPONSE_SCHEMA, files_per_batch)
    # Validation is per row up to its de-duplication, which on a stream keeps
    # every seen request id in the state store; only the derived columns
    # cross that stateful shuffle, not the response bodies.
    checked = ingest.validated(landed)

    def sink(df: DataFrame, batch_id: int) -> None:
        session = df.sparkSession
        work_root(session)
        loading.load_validated(session, df.checkpoint(eager=True), target, quarantine_path, batch_id)

    return _run(checked.writeStream.foreachBatch(sink), checkpoint, available_now, interval)


def read_typed_batches(spark: SparkSession, target: str) -> DataFrame:
    return read_batches(spark, target, OBSERVATION_SCHEMA).select(*OBSERVATION_COLUMNS)
