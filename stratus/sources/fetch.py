"""Polling the weather service: one request per active city per cycle.

The fetch runs on the executors: the city list is spread over tasks and each
task calls the fetcher for its cities inside ``mapInPandas``, so a long city
list is fetched in parallel and no response passes through Spark's driver. The
fetcher is a plain function, so tests and offline runs can supply their own;
``http_fetcher`` is the real one. Responses are landed as they came back and
every later step derives from the landed table, so a task that Spark retries
only re-fetches, it never double-processes.
"""

from __future__ import annotations

import re
import time
import urllib.error
import urllib.parse
import urllib.request
import uuid
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.schemas import RESPONSE_SCHEMA

# The public current-weather endpoint the poller calls by default.
BASE_URL = "https://api.openweathermap.org/data/2.5/weather"

# A fetcher takes (city name, api key, units, timeout) and returns
# (status_code or None, body or None, error text or None).
Fetcher = Callable[[str, str, str, float], tuple]


def http_fetcher(
    city: str, api_key: str, units: str = "metric", timeout: float = 10.0, base_url: str = BASE_URL
) -> tuple:
    """One GET for the current weather of ``city``; no retry."""
    query = urllib.parse.urlencode({"q": city, "appid": api_key, "units": units})
    try:
        with urllib.request.urlopen(f"{base_url}?{query}", timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", "replace"), None
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", "replace"), None
    except Exception as err:
        return None, None, str(err)


def _redact(text: str | None) -> str | None:
    return None if text is None else re.sub(r"appid=[^& ]*", "appid=***", text)


def _utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def fetch_responses(
    cities: DataFrame,
    fetcher: Fetcher,
    api_key: str = "",
    units: str = "metric",
    timeout: float = 10.0,
    parallelism: int | None = None,
) -> DataFrame:
    """Fetch every active city once; one landed-response row per request.

    Errors are stored with the API key removed from any URL they contain.
    """
    active = cities.filter(F.col("active")).select("name")
    if parallelism:
        active = active.repartition(parallelism)

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for name in batch["name"]:
                trace = uuid.uuid4().hex
                started = _utc_now()
                clock = time.perf_counter()
                status, body, error = fetcher(name, api_key, units, timeout)
                elapsed = None if status is None else time.perf_counter() - clock
                rows.append(
                    {
                        "request_id": uuid.UUID(trace).int >> 65,
                        "city": name,
                        "requested_at": started,
                        "landed_at": _utc_now(),
                        "trace_id": trace,
                        "status_code": status,
                        "body": body,
                        "elapsed_s": elapsed,
                        "error": _redact(error),
                    }
                )
            yield pd.DataFrame(rows, columns=RESPONSE_SCHEMA.fieldNames())

    return active.mapInPandas(fetch, RESPONSE_SCHEMA)


def poll_once(spark: SparkSession, cities: DataFrame, fetcher: Fetcher, landing: str, cycle: int, **kw) -> DataFrame:
    """Run one polling cycle and land its responses as batch ``cycle``; return them."""
    from stratus.sources.sinks import read_batches, write_batch

    write_batch(fetch_responses(cities, fetcher, **kw), landing, cycle)
    landed = read_batches(spark, landing, RESPONSE_SCHEMA)
    return landed.filter(F.col("batch_id") == F.lit(cycle)).drop("batch_id")


def poll_stream(
    spark: SparkSession,
    cities: DataFrame,
    fetcher: Fetcher,
    landing: str,
    checkpoint: str,
    interval: str = "120 seconds",
    available_now: bool = False,
    **kw,
):
    """Poll every active city once per trigger, forever (or one cycle with ``available_now``).

    A ``rate-micro-batch`` source ticks once per trigger; each tick's
    micro-batch id names the landed cycle, so a replayed tick re-lands its
    own cycle instead of adding another.
    """
    ticks = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()

    def cycle(_: DataFrame, batch_id: int) -> None:
        poll_once(spark, cities, fetcher, landing, batch_id, **kw)

    writer = ticks.writeStream.foreachBatch(cycle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
