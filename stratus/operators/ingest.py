"""From landed API responses to typed observation rows.

Steps, each a projection over the landed rows (no shuffle except where noted):

1. ``distinct_requests`` drops replayed copies of a request (one aggregate
   keyed by ``request_id``, partially aggregated before the shuffle, so the
   copies of a request meet in one place without a list of them).
2. ``classify_responses`` labels each request with its ingest outcome.
3. ``flatten_payload`` reads the thirteen payload columns from the body,
   the way a dynamic client reads it: absent keys get defaults, explicit
   nulls stay null, numeric text is read as a number.
4. ``enforce_schema`` lists constraint violations per row.
5. ``stamp_ingest`` attaches the insert time and trace id.
6. ``assign_ids`` numbers accepted requests consecutively (a range shuffle).

The body is parsed once per landed row, before the de-duplication, into a
variant that all steps share (see ``classified``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.functions.jsonfields import (
    is_array,
    is_json_null,
    is_object,
    is_present,
    json_kind,
    lenient_field,
    lookup,
    parse_object,
)
from stratus.operators.ids import consecutive_ids
from stratus.schemas import OBSERVATION_COLUMNS, PAYLOAD_COLUMNS

BODY_START = 500

INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1


def distinct_requests(responses: DataFrame) -> DataFrame:
    """One row per ``request_id``; landed copies of a request are identical."""
    return responses.dropDuplicates(["request_id"])


def with_payload(responses: DataFrame) -> DataFrame:
    """Add ``_v``: the parsed body when it is one JSON object, else NULL."""
    return responses.withColumn("_v", parse_object(F.col("body")))


def outcome_of(v: Column) -> Column:
    """The first outcome that applies to a response with parsed body ``v``."""
    bad_parent = None
    for parent in ("main", "sys", "coord", "wind"):
        cond = is_present(v, f"$.{parent}") & ~is_object(v, f"$.{parent}")
        bad_parent = cond if bad_parent is None else bad_parent | cond
    weather_present = is_present(v, "$.weather")
    bad_weather = weather_present & (
        ~is_array(v, "$.weather")
        | lookup(v, "$.weather[0]").isNull()
        | ~is_object(v, "$.weather[0]")
    )
    bad_sunrise = is_json_null(v, "$.sys.sunrise")
    return (
        F.when(F.col("status_code").isNull(), "request_error")
        .when(F.col("status_code") != 200, "http_error")
        .when(v.isNull(), "bad_json")
        .when(lookup(v, "$.name").isNull(), "missing_name")
        .when(bad_parent | bad_weather | bad_sunrise, "bad_shape")
        .otherwise("ok")
    )


def classified(responses: DataFrame) -> DataFrame:
    """Distinct requests with their ``outcome`` and payload columns.

    Parsing, classification and payload extraction all happen before the
    de-duplicating aggregate, so they are outputs of it: filters on the
    outcome or the payload cannot be pushed below the aggregate and so never
    repeat the parse or the lookups. Payload columns are filled for 'ok'
    requests only (integers still wide, see ``payload_columns``); columns a
    query does not use are pruned from the aggregate.
    """
    parsed = with_payload(responses).withColumn("outcome", outcome_of(F.col("_v")))
    cols = payload_columns(F.col("_v"))
    ok = F.col("outcome") == "ok"
    wide = parsed.select(
        "request_id",
        "city",
        "requested_at",
        "landed_at",
        "trace_id",
        "status_code",
        # The start of the body is all that anyone reads of it later; whole bodies never cross the shuffle.
        F.substring("body", 1, BODY_START).alias("body"),
        "elapsed_s",
        "error",
        "outcome",
        *[F.when(ok, cols[c]).alias(f"_p_{c}") for c in PAYLOAD_COLUMNS],
        # Two readings the request log and the name check need, taken here so
        # the parsed body itself never has to cross the shuffle.
        F.when(ok, lenient_field(F.col("_v"), "$.weather[0].description", "string", "Unknown")).alias(
            "_reported_description"
        ),
        (json_kind(F.col("_v"), "$.name") == "STRING").alias("_name_is_text"),
    )
    return distinct_requests(wide)


def classify_responses(responses: DataFrame) -> DataFrame:
    """``request_id, city, trace_id, outcome`` for every distinct request."""
    return classified(responses).select("request_id", "city", "trace_id", "outcome")


def _rounded(v: Column, path: str) -> Column:
    """A whole number read leniently (numeric text allowed), rounded half away from zero."""
    return F.round(lenient_field(v, path, "double", 0.0))


def payload_columns(v: Column) -> dict[str, Column]:
    """The thirteen payload columns; integer columns are kept as rounded doubles.

    Integers stay doubles here so that ``enforce_schema`` can tell a value out
    of the 32-bit range apart from a missing one; ``flatten_payload`` narrows.
    """
    sunrise = lenient_field(v, "$.sys.sunrise", "double", 0.0)
    return {
        "city": lenient_field(v, "$.name", "string", None),
        "country": lenient_field(v, "$.sys.country", "string", ""),
        "latitude": lenient_field(v, "$.coord.lat", "double", 0.0),
        "longitude": lenient_field(v, "$.coord.lon", "double", 0.0),
        "temperature": lenient_field(v, "$.main.temp", "double", 0.0),
        "feels_like": lenient_field(v, "$.main.feels_like", "double", 0.0),
        "humidity": _rounded(v, "$.main.humidity"),
        "pressure": _rounded(v, "$.main.pressure"),
        "wind_speed": lenient_field(v, "$.wind.speed", "double", 0.0),
        "wind_direction": _rounded(v, "$.wind.deg"),
        "description": lenient_field(v, "$.weather[0].description", "string", ""),
        "visibility": _rounded(v, "$.visibility"),
        "is_daytime": sunrise > F.lit(0.0),
    }


INT_COLUMNS = ["humidity", "pressure", "wind_direction", "visibility"]


def narrowed_int(c: Column) -> Column:
    """A wide whole number as int, NULL when outside the 32-bit range."""
    return F.when(c.between(INT32_MIN, INT32_MAX), c.cast("int"))


def validated(responses: DataFrame) -> DataFrame:
    """Every distinct request with its outcome, payload columns, reasons and acceptance.

    ``reasons`` is the outcome for a request that is not 'ok', else its
    constraint violations; ``accepted`` is true exactly when it is empty and
    the outcome is 'ok'. Accepted and quarantined rows both come from here.
    """
    cls = classified(responses)
    ok = F.col("outcome") == "ok"
    wide = cls.select(
        "request_id",
        F.col("city").alias("requested_city"),
        "requested_at",
        F.col("trace_id").alias("_request_trace_id"),
        "outcome",
        *[F.col(f"_p_{c}").alias(c) for c in PAYLOAD_COLUMNS],
    )
    reasons = F.when(ok, reasons_of()).otherwise(F.array(F.col("outcome")))
    return wide.withColumn("reasons", reasons).withColumn(
        "accepted", ok & (F.size("reasons") == 0)
    )


def flattened_wide(responses: DataFrame) -> DataFrame:
    """Distinct 'ok' requests with the payload columns (integers still wide)."""
    return validated(responses).filter(F.col("outcome") == "ok")


def narrowed(wide: DataFrame) -> DataFrame:
    return wide.withColumns({c: narrowed_int(F.col(c)) for c in INT_COLUMNS})


def flatten_payload(responses: DataFrame) -> DataFrame:
    """``request_id`` plus the thirteen payload columns of every 'ok' request."""
    return narrowed(flattened_wide(responses)).select("request_id", *PAYLOAD_COLUMNS)


def reasons_of() -> Column:
    """Constraint violations of a wide flattened row, in a fixed order."""
    checks = [F.when(F.col(c).isNull(), F.lit(f"{c}:null")) for c in PAYLOAD_COLUMNS]
    checks += [
        F.when(F.char_length("city") > 255, F.lit("city:too_long")),
        F.when(F.char_length("country") > 255, F.lit("country:too_long")),
    ]
    checks += [
        F.when(~F.col(c).between(INT32_MIN, INT32_MAX), F.lit(f"{c}:out_of_range"))
        for c in INT_COLUMNS
    ]
    return F.array_compact(F.array(*checks))


def checked(responses: DataFrame) -> DataFrame:
    """Wide flattened rows with ``reasons`` and ``valid``."""
    return flattened_wide(responses).withColumn("valid", F.col("accepted"))


def enforce_schema(responses: DataFrame) -> DataFrame:
    """``request_id, valid, reasons`` for every flattened request."""
    return checked(responses).select("request_id", "valid", "reasons")


def stamp_columns() -> dict[str, Column]:
    """Insert time from the request time (so reruns agree) and the trace id."""
    trace = F.col("_request_trace_id")
    return {
        "created_at": F.col("requested_at"),
        "trace_id": F.when(trace.isNull() | (trace == ""), F.lit("no_trace_id")).otherwise(trace),
    }


def stamp_ingest(responses: DataFrame) -> DataFrame:
    """``request_id, created_at, trace_id`` for every flattened request."""
    return flattened_wide(responses).withColumns(stamp_columns()).select(
        "request_id", "created_at", "trace_id"
    )


def accepted_rows(checked_rows: DataFrame) -> DataFrame:
    """Accepted rows of ``validated`` output, narrowed and stamped."""
    ok = checked_rows.filter(F.col("accepted"))
    return narrowed(ok).withColumns(stamp_columns())


def accepted(responses: DataFrame) -> DataFrame:
    """Accepted requests: outcome 'ok' and no constraint violation, narrowed and stamped."""
    return accepted_rows(validated(responses))


def assign_ids(
    accepted_rows: DataFrame, start: int = 1, materialize_input: bool = True, partitions: int | None = None
) -> DataFrame:
    """Consecutive ids from ``start`` by ``requested_at`` then ``request_id``."""
    return consecutive_ids(
        accepted_rows, ["requested_at", "request_id"], start=start, partitions=partitions, materialize_input=materialize_input
    )


def to_observations(numbered: DataFrame) -> DataFrame:
    return numbered.select(*OBSERVATION_COLUMNS)


def repeat_write(accepted_rows: DataFrame, start: int = 1) -> DataFrame:
    """Each accepted request twice: copy 1 traced, copy 2 ``no_trace_id``.

    Ids run consecutively by request time, request id, then copy, so the
    untraced copy's id is right above its traced copy's.
    """
    ranked = consecutive_ids(accepted_rows, ["requested_at", "request_id"], start=0, id_col="_rank")
    copies = ranked.withColumn("copy", F.explode(F.array(F.lit(1), F.lit(2))))
    return copies.select(
        "request_id",
        F.col("copy").cast("int").alias("copy"),
        F.when(F.col("copy") == 1, F.col("trace_id")).otherwise(F.lit("no_trace_id")).alias("trace_id"),
        (F.lit(start) + F.col("_rank") * 2 + F.col("copy") - 1).cast("bigint").alias("id"),
    )


def rejected_rows(checked_rows: DataFrame) -> DataFrame:
    """Rejected rows of ``validated`` output: ``request_id, reasons, reason``."""
    return checked_rows.filter(~F.col("accepted")).select(
        "request_id", "reasons", F.array_join("reasons", ";").alias("reason")
    )


def quarantine(responses: DataFrame) -> DataFrame:
    """Every rejected distinct request with its reason (outcome or violations)."""
    return rejected_rows(validated(responses))
