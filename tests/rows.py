"""Builders of small hand-made tables for the edge-case tests."""

from __future__ import annotations

import datetime as dt

from stratus.schemas import OBSERVATION_SCHEMA, RESPONSE_SCHEMA


def ts(text: str | None):
    return None if text is None else dt.datetime.fromisoformat(text)


def observation(id, city="Buea", country="CM", temperature=20.0, humidity=50, wind_speed=1.0, visibility=10000,
                description="clear sky", created_at="2025-01-01 00:00:00", trace_id="0" * 32, **kw):
    row = {
        "id": id, "city": city, "country": country, "latitude": 4.0, "longitude": 9.0,
        "temperature": temperature, "feels_like": temperature, "humidity": humidity, "pressure": 1000,
        "wind_speed": wind_speed, "wind_direction": 90, "description": description, "visibility": visibility,
        "is_daytime": True, "created_at": ts(created_at), "trace_id": trace_id,
    }
    row.update(kw)
    return tuple(row[f.name] for f in OBSERVATION_SCHEMA.fields)


def observations(spark, rows):
    return spark.createDataFrame(rows, OBSERVATION_SCHEMA)


def response(request_id, body, status=200, city="Buea", requested_at="2025-01-01 00:00:00",
             landed_at=None, trace_id=None, elapsed=0.1, error=None):
    return (
        request_id, city, ts(requested_at), ts(landed_at or requested_at), f"{request_id:032x}" if trace_id is None else trace_id,
        status, body, elapsed, error,
    )


def responses(spark, rows):
    return spark.createDataFrame(rows, RESPONSE_SCHEMA)
