"""How readings, landings and the replica develop from day to day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions.jsonfields import json_kind, parse_object
from stratus.functions.timefmt import micros_between
from stratus.operators.ingest import classified, distinct_requests
from stratus.runtime import work_root
from stratus.schemas import OBSERVATION_COLUMNS


def city_daily_summary(obs: DataFrame) -> DataFrame:
    """Readings and lowest, highest and mean temperature per (city, country) and insert day.

    Rows are counted as stored; those without an insert time form a day of their own, null.
    """
    return obs.groupBy("city", "country", F.to_date("created_at").alias("day")).agg(
        F.count("*").alias("readings"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.avg("temperature").alias("mean_temperature"),
    )


def ingest_lag_by_day(responses: DataFrame, probabilities=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """``day, p, requests, lag_s``: percentiles of the seconds from request to landing, per landing day."""
    requests = distinct_requests(responses.select("request_id", "requested_at", "landed_at"))
    lag = micros_between(F.col("requested_at"), F.col("landed_at")) / 1e6
    days = requests.groupBy(F.to_date("landed_at").alias("day")).agg(
        F.count("*").alias("requests"), F.percentile_approx(lag, [float(p) for p in probabilities], accuracy).alias("lags")
    )
    rows = F.array(*(F.struct(F.lit(float(p)).alias("p"), F.get("lags", F.lit(i)).alias("lag_s")) for i, p in enumerate(probabilities)))
    return days.select("day", "requests", F.inline(rows)).select("day", "p", "requests", "lag_s")


def reading_gaps(responses: DataFrame, max_gap: str = "1 day") -> DataFrame:
    """Times longer than ``max_gap`` between two usable readings of a city, and its failed requests meanwhile.

    Requests of the same city and time are summed first; a running count of
    failures then gives those between two readings without pairing rows. No task
    has more than a day of a city: gaps that reach over midnight come from one
    summary row per city and day.
    """
    work_root(responses.sparkSession)
    ok, at = F.col("outcome") == "ok", F.col("requested_at")
    times = classified(responses).groupBy("city", "requested_at").agg(F.max(ok).alias("ok"), F.count_if(~ok).alias("failed"))
    within = Window.partitionBy("city", "day").orderBy("requested_at")
    times = times.withColumn("day", F.to_date("requested_at")).withColumn("until", F.sum("failed").over(within)).checkpoint()
    inner = times.filter("ok").select(
        "city",
        F.lag("requested_at").over(within).alias("gap_start"),
        at.alias("gap_end"),
        (F.col("until") - F.col("failed") - F.lag("until").over(within)).alias("failed_requests"),
    )

    days = times.groupBy("city", "day").agg(
        F.sum("failed").alias("failed"),
        F.min(F.when(F.col("ok"), at)).alias("first"),
        F.max(F.when(F.col("ok"), at)).alias("last"),
        F.min(F.when(F.col("ok"), F.col("until") - F.col("failed"))).alias("until_first"),
        F.max(F.when(F.col("ok"), F.col("until"))).alias("until_last"),
    )
    order = Window.partitionBy("city").orderBy("day")
    days = days.withColumn("earlier", F.sum("failed").over(order) - F.col("failed")).filter("first is not null")
    outer = days.select(
        "city",
        F.lag("last").over(order).alias("gap_start"),
        F.col("first").alias("gap_end"),
        (F.col("earlier") + F.col("until_first") - F.lag(F.col("earlier") + F.col("until_last")).over(order)).alias("failed_requests"),
    )
    length = F.col("gap_end") - F.col("gap_start")
    gaps = inner.unionByName(outer).filter(length > F.expr(f"INTERVAL {max_gap}"))
    return gaps.select("city", "gap_start", "gap_end", (micros_between(F.col("gap_start"), F.col("gap_end")) / 1e6).alias("gap_s"), "failed_requests")


def raw_quality_report(raw: DataFrame) -> DataFrame:
    """Per extraction day: replicated rows that are no JSON object, lack a numeric id or have unknown keys.

    If a key repeats in an object, its last value counts.
    """
    value = parse_object(F.col("_data"))
    checks = F.transform(
        F.array(value),
        lambda v: F.struct(
            v.isNull().alias("not_object"),
            (v.isNotNull() & ~F.coalesce(json_kind(v, "$.id").rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL)"), F.lit(False))).alias("no_numeric_id"),
            (v.isNotNull() & (F.size(F.array_except(F.json_object_keys("_data"), F.array(*map(F.lit, OBSERVATION_COLUMNS)))) > 0)).alias("unknown_keys"),
        ),
    )
    rows = raw.select(F.to_date("_extracted_at").alias("day"), F.inline(checks))
    kinds = ["not_object", "no_numeric_id", "unknown_keys"]
    junk = F.col(kinds[0]) | F.col(kinds[1]) | F.col(kinds[2])
    report = rows.groupBy("day").agg(F.count("*").alias("rows"), *(F.count_if(k).alias(k) for k in kinds), F.count_if(junk).alias("junk_rows"))
    return report.withColumn("junk_rate", F.col("junk_rows") / F.col("rows"))
