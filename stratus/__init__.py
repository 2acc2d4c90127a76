"""stratus: weather observation pipelines on Spark DataFrames.

Landed API responses are validated and flattened into a typed observation
table, replicated as JSON text, loaded into a monthly partitioned warehouse
with retention, and queried for latest readings, extremes and conditions.
Telemetry about requests and replication runs is derived as ordinary tables.
"""

__all__ = ["schemas", "runtime"]
