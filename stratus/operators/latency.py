"""Response-time percentiles of any period, from one stored summary per day.

A summary is a KLL sketch with the exact number of observations. Sketches merge, so
a period needs the summaries of its days alone. A sketch can't tell a copy that
landed again from a new observation; therefore a day with new landings is
summarised anew from its own responses, and other days are left alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SUMMARY_SCHEMA = "requests bigint, sketch binary, day date"

# Items a sketch keeps per level. 2,000 hold the rank error near 0.2 %; up to that many observations are kept exactly.
SKETCH_SIZE = 2000


def daily_latencies(responses: DataFrame, sketch_size: int = SKETCH_SIZE) -> DataFrame:
    """One summary ``day, requests, sketch`` per date of ``requested_at``.

    Copies of a request count once; requests without a response time don't count.
    """
    timed = responses.filter(F.col("elapsed_s").isNotNull() & F.col("requested_at").isNotNull())
    once = timed.select("request_id", "elapsed_s", F.to_date("requested_at").alias("day")).dropDuplicates(["request_id"])
    return once.groupBy("day").agg(
        F.count(F.lit(1)).alias("requests"), F.kll_sketch_agg_double("elapsed_s", F.lit(sketch_size)).alias("sketch")
    )


def update_daily_latencies(spark: SparkSession, responses: DataFrame, table: str, landed: DataFrame | None = None) -> None:
    """Bring the stored summaries at ``table`` up to date.

    ``responses`` are all responses. With ``landed``, the newly landed ones among
    them, only the days on which those were requested are read and written.
    """
    if landed is not None:
        # One row per calendar day at most.
        days = [r.day for r in landed.select(F.to_date("requested_at").alias("day")).distinct().collect() if r.day]
        if not days:
            return
        first, end = min(days), max(days) + dt.timedelta(days=1)
        between = (F.col("requested_at") >= F.lit(str(first)).cast("timestamp_ntz")) & (F.col("requested_at") < F.lit(str(end)).cast("timestamp_ntz"))
        responses = responses.filter(between & F.to_date("requested_at").isin(days))
    summaries = daily_latencies(responses).repartition("day")
    summaries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(table)


def rolling_latency(spark: SparkSession, table: str, windows=(7, 28), probabilities=(0.5, 0.9, 0.99)) -> DataFrame:
    """Percentiles over the last ``windows`` days for every day that has an observation.

    One row per day, window and probability: ``requests`` is exact, ``elapsed_s`` is
    one of the observations. Days before the first one add nothing. Only the
    summaries are read.
    """
    stored = spark.read.schema(SUMMARY_SCHEMA).parquet(table)
    spans = stored.select("*", F.explode(F.array(*(F.lit(int(w)) for w in windows))).alias("window_days"))
    # Each day counts for itself and the days after it, as far as the window goes.
    reach = F.sequence(F.col("day"), F.date_add("day", F.col("window_days") - 1))
    merged = (
        spans.select("window_days", "requests", "sketch", F.explode(reach).alias("day"))
        .join(stored.select("day"), "day", "left_semi")
        .groupBy("day", "window_days")
        .agg(F.sum("requests").alias("requests"), F.kll_merge_agg_double("sketch").alias("sketch"))
    )
    found = F.array(*(
        F.struct(F.lit(float(p)).alias("p"), F.kll_sketch_get_quantile_double("sketch", F.lit(float(p))).alias("elapsed_s"))
        for p in probabilities
    ))
    return merged.select("day", "window_days", "requests", F.inline(found)).select("day", "window_days", "p", "requests", "elapsed_s")
