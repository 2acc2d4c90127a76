"""Request telemetry as tables: the request log, latency histogram, counters,
trace links and landing-quality reports.

All of these read the landed responses; replayed copies of a request count
once. The de-duplication is an aggregate keyed by ``request_id`` that Spark
partially aggregates before the shuffle, so a hot request id never sends its
copies across the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.functions.text import loose_name, redact_api_key
from stratus.functions.timefmt import micros_between, ntz
from stratus.operators import ingest

# Default bucket bounds of a client-side latency histogram, in seconds.
DEFAULT_BOUNDS = [0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0, float("inf")]


def _events(outcome: Column) -> Column:
    last = (
        F.when(outcome == "ok", F.lit("fetched"))
        .when(outcome == "missing_name", F.lit("missing_name"))
        .when(outcome == "http_error", F.lit("http_failure"))
        .when(outcome == "request_error", F.lit("request_exception"))
    )
    return F.array_compact(
        F.array(
            F.lit("request_started"),
            F.when(outcome != "request_error", F.lit("response_received")),
            last,
        )
    )


def request_log(responses: DataFrame) -> DataFrame:
    """One log row per distinct request, with its readings, events and a redacted error."""
    cls = ingest.classified(responses)
    ok = F.col("outcome") == "ok"
    return cls.select(
        "request_id",
        "trace_id",
        "city",
        F.col("status_code").alias("response_code"),
        F.col("body").alias("response_body"),
        (~ok).alias("error"),
        F.when(ok, F.col("_p_temperature")).alias("temperature"),
        F.when(ok, ingest.narrowed_int(F.col("_p_humidity"))).alias("humidity"),
        F.col("_reported_description").alias("weather_description"),
        _events(F.col("outcome")).alias("events"),
        redact_api_key(F.col("error")).alias("error_message"),
    )


def observed_latencies(responses: DataFrame) -> DataFrame:
    """``elapsed_s`` of each distinct request that got a response."""
    return (
        responses.select("request_id", "elapsed_s")
        .dropDuplicates(["request_id"])
        .filter(F.col("elapsed_s").isNotNull())
    )


def latency_histogram(responses: DataFrame, bounds: list[float] | None = None) -> DataFrame:
    """Cumulative counts of ``elapsed_s <= le`` per bound, with the sum and count.

    One global aggregate with a conditional count per bound: partial
    aggregates per task, one small merge, then one row per bound.
    """
    bounds = sorted(bounds or DEFAULT_BOUNDS)
    obs = observed_latencies(responses)
    aggs = [F.count_if(F.col("elapsed_s") <= F.lit(b)).alias(f"_c{i}") for i, b in enumerate(bounds)]
    totals = obs.agg(
        *aggs,
        F.sum("elapsed_s").alias("sum_s"),
        F.count(F.lit(1)).alias("count"),
    )
    rows = F.array(
        *[
            F.struct(F.lit(float(b)).alias("le"), F.col(f"_c{i}").alias("cumulative_count"))
            for i, b in enumerate(bounds)
        ]
    )
    return totals.select(F.inline(rows), F.coalesce("sum_s", F.lit(0.0)).alias("sum_s"), "count")


def request_counts(responses: DataFrame, by: tuple = ("city", "outcome")) -> DataFrame:
    """Distinct requests per group of requested city and/or outcome."""
    cls = ingest.classified(responses)
    groups = [c for c in ("city", "outcome") if c in by]
    counted = cls.groupBy(*groups).agg(F.count(F.lit(1)).alias("requests"))
    return counted.select(
        *[(F.col(c) if c in groups else F.lit(None).cast("string")).alias(c) for c in ("city", "outcome")],
        "requests",
    )


def latency_quantiles(responses: DataFrame, probabilities=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of response time (rank error about 1/accuracy).

    One global ``percentile_approx`` with partial sketches per task; an empty
    input gives a NULL value for every probability.
    """
    probs = [float(p) for p in probabilities]
    est = observed_latencies(responses).agg(F.percentile_approx("elapsed_s", probs, accuracy).alias("_q"))
    rows = F.array(
        *[F.struct(F.lit(p).alias("p"), F.get(F.col("_q"), i).alias("elapsed_s")) for i, p in enumerate(probs)]
    )
    return est.select(F.inline(rows))


def approx_distinct_cities(responses: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct requested cities with an 'ok' request, per calendar day."""
    ok = ingest.classified(responses).filter(F.col("outcome") == "ok")
    return ok.groupBy(F.to_date("requested_at").alias("day")).agg(
        F.approx_count_distinct("city", rsd).alias("cities")
    )


def trace_lookup(obs: DataFrame, responses: DataFrame) -> DataFrame:
    """Every stored row with the request(s) sharing its trace id.

    Untraced (``no_trace_id``) and null trace ids never match and would be a
    single giant join key, so those rows bypass the join and are added back
    with empty request columns.
    """
    requests = responses.select("request_id", "trace_id", "requested_at", "status_code").dropDuplicates(
        ["request_id"]
    )
    traced = F.col("trace_id").isNotNull() & (F.col("trace_id") != "no_trace_id")
    stored = obs.select("id", "trace_id")
    joined = stored.filter(traced).join(requests, "trace_id", "left")
    linked = joined.select(
        "id",
        "trace_id",
        "request_id",
        "requested_at",
        F.col("status_code").alias("response_code"),
        F.col("request_id").isNotNull().alias("matched"),
    )
    bypass = stored.filter(~traced | F.col("trace_id").isNull()).select(
        "id",
        "trace_id",
        F.lit(None).cast("bigint").alias("request_id"),
        F.lit(None).cast("timestamp_ntz").alias("requested_at"),
        F.lit(None).cast("int").alias("response_code"),
        F.lit(False).alias("matched"),
    )
    return linked.unionByName(bypass)


def landing_duplicates(responses: DataFrame) -> DataFrame:
    """Request ids landed more than once, whether the copies agree, first and last landing.

    Copies are found first with a cheap aggregate on the id alone (fixed-width
    buffers, partially aggregated before the shuffle); only the rows of
    repeated ids are then compared. They agree when the smallest and largest
    whole row (as a struct, nulls comparing equal) are the same, which needs
    no list of copies per id.
    """
    repeated = (
        responses.groupBy("request_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .filter(F.col("copies") >= 2)
    )
    row = F.struct(*[F.col(c) for c in responses.columns])
    compared = (
        responses.join(repeated.select("request_id"), "request_id", "left_semi")
        .groupBy("request_id")
        .agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    )
    return repeated.join(compared, "request_id").select(
        "request_id",
        "copies",
        F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"),
        "first_landed_at",
        "last_landed_at",
    )


def late_responses(responses: DataFrame, lateness_s: float = 3600.0) -> DataFrame:
    """Distinct requests that landed more than ``lateness_s`` seconds after the request."""
    delay = micros_between(F.col("requested_at"), F.col("landed_at"))
    return (
        responses.select("request_id", "city", "requested_at", "landed_at")
        .dropDuplicates(["request_id"])
        .withColumn("_delay_us", delay)
        .filter(F.col("_delay_us") > F.lit(int(lateness_s * 1_000_000)))
        .select(
            "request_id",
            "city",
            "requested_at",
            "landed_at",
            (F.col("_delay_us") / F.lit(1_000_000.0)).alias("delay_s"),
        )
    )


def city_name_mismatch(responses: DataFrame) -> DataFrame:
    """'ok' requests whose returned name (a JSON string) differs from the requested city.

    Only the differing rows reach the Python normaliser.
    """
    cls = ingest.classified(responses).filter(F.col("outcome") == "ok")
    named = cls.select(
        "request_id",
        F.col("city").alias("requested_city"),
        F.when(F.col("_name_is_text"), F.col("_p_city")).alias("body_name"),
    )
    differ = named.filter(F.col("body_name").isNotNull() & (F.col("body_name") != F.col("requested_city")))
    return differ.select(
        "request_id",
        "requested_city",
        "body_name",
        (loose_name(F.col("body_name")) == loose_name(F.col("requested_city"))).alias("same_loosely"),
    )


def stale_cities(
    cities: DataFrame, responses: DataFrame, as_of="2025-04-01 00:00:00", max_age_s: float = 86400.0
) -> DataFrame:
    """Active cities without an 'ok' reading within ``max_age_s`` before ``as_of``.

    The newest 'ok' request time per requested city is a partial aggregate,
    so the join sees at most one row per requested city name.
    """
    cutoff = ntz(as_of)
    ok = ingest.classified(responses).filter((F.col("outcome") == "ok") & (F.col("requested_at") <= cutoff))
    last_ok = ok.groupBy(F.col("city").alias("name")).agg(F.max("requested_at").alias("last_ok_at"))
    active = cities.filter(F.col("active")).select("city_id", "name", "country")
    joined = active.join(last_ok, "name", "left")
    limit = F.timestamp_add("MICROSECOND", F.lit(-int(max_age_s * 1_000_000)), cutoff)
    return joined.filter(F.col("last_ok_at").isNull() | (F.col("last_ok_at") < limit)).select(
        "city_id", "name", "country", "last_ok_at"
    )
