"""Structured Streaming versions of the ingest, telemetry and replication jobs.

Every query keeps its progress and state in a checkpoint folder, so stopping
and restarting it loses and repeats nothing. Sinks are ``foreachBatch``
writers keyed by the micro-batch id: a micro-batch that is replayed after a
failure rewrites its own output instead of adding to it.

Replays of a request id may arrive any time later, so de-duplication keeps
every seen request id in the state store (no watermark can bound it). For
large streams run these queries with the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``), which keeps that state
on local disk rather than on the executor heap.
"""
