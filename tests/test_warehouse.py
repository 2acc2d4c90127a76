import json
import os

from stratus.operators import current
from tests.rows import observation, observations


def test_current_conditions_merge_is_order_free_and_idempotent(spark, tmp_path):
    a = observations(spark, [observation(1, city="A", created_at="2025-01-01 00:00:00"),
                             observation(2, city="B", created_at="2025-01-03 00:00:00")])
    b = observations(spark, [observation(3, city="A", created_at="2025-01-02 00:00:00"),
                             observation(4, city="B", created_at=None)])
    one, two = str(tmp_path / "one"), str(tmp_path / "two")
    current.merge_current(spark, a, one)
    first = current.merge_current(spark, b, one)
    current.merge_current(spark, b, two)
    current.merge_current(spark, a, two)
    second = current.merge_current(spark, a, two)
    pick = lambda df: sorted((r.city, r.id) for r in df.collect())
    assert pick(first) == pick(second) == [("A", 3), ("B", 4)]


GOOD = json.loads('''{"id": 5, "city": "Buea", "country": "CM", "latitude": 4, "longitude": 9.5, "temperature": 20.5, "feels_like": 21,
    "humidity": 50, "pressure": 1000, "wind_speed": 1.5, "wind_direction": 90, "description": "mist", "visibility": 900,
    "is_daytime": true, "created_at": "2025-01-02T03:04:05.6", "trace_id": "t"}''')

# Made-up rows, damaged in one place each.
ADMISSION = [
    ({}, None), ({"created_at": None}, None), ({"created_at": ...}, None), ({"trace_id": 7}, None), ({"trace_id": ..., "more": 1}, None),
    ({"created_at": "2025-02-30T00:00:00"}, "created_at"), ({"created_at": "2025-02-03 00:00:00"}, "created_at"), ({"created_at": 5}, "created_at"),
    ({"created_at": "2025-02-03T00:00:00.1234567"}, "created_at"), ({"created_at": "2025-02-03T00:00:00Z"}, "created_at"),
    ({"id": 0}, "id"), ({"id": "5"}, "id"), ({"id": 5.0}, "id"), ({"id": ...}, "id"), ({"city": None}, "city"), ({"country": 3}, "country"),
    ({"humidity": 50.5}, "humidity"), ({"humidity": 2**31}, "humidity"), ({"humidity": "50"}, "humidity"), ({"latitude": "4"}, "latitude"),
    ({"is_daytime": 1}, "is_daytime"), ({"visibility": ...}, "visibility"), ({"temperature": None}, "temperature"),
]
