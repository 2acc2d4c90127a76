"""Spellings of one city are one place."""

import unicodedata

import pytest

from stratus.operators import places
from stratus.plans.typed import latest_per_place_job, link_cities_job
from stratus.schemas import CITY_SCHEMA
from tests.compare import duck
from tests.rows import observation, observations, ts


def listed(spark, names):
    return spark.createDataFrame([(i, n, c, 0.0, 0.0, i % 2 == 0, ts("2024-01-01 00:00:00")) for i, n, c in names], CITY_SCHEMA)


def test_spellings_and_their_preference(spark):
    cities = listed(spark, [(9, "Straße", "DE"), (4, "STRASSE", "DE"), (7, "Yaoundé", "CM"), (2, "Yaoundé", "FR"), (3, " lima", "PE"), (5, "Lima", "PE")])
    spelled = {
        ("Straße", "DE"): 9, ("STRASSE", "DE"): 4, ("strasse", "DE"): 4, ("Yaounde\u0301", "CM"): 7, (" YAOUNDÉ\u00a0", "CM"): 7,
        ("Yaounde", "CM"): None, ("Yaoundé", "cm"): None, ("Yaoundé", "FR"): 2, ("Lima", "PE"): 5, ("LIMA", "PE"): 3, ("", "PE"): None,
    }
    rows = [observation(i, city=city, country=country) for i, (city, country) in enumerate([*spelled, *spelled])]
    found = places.link_cities(observations(spark, rows), cities).collect()
    assert sorted((r.id, r.city_id) for r in found) == list(enumerate([*spelled.values(), *spelled.values()]))


def test_newest_reading_of_a_place(spark):
    cities = listed(spark, [(1, "Buea", "CM"), (2, "Buea", "US")])
    rows = [
        observation(1, city="Buea", created_at="2025-01-01 00:00:00"), observation(2, city="BUEA ", created_at="2025-01-02 00:00:00"),
        observation(3, city="Buea", country="US"), observation(4, city="Elsewhere"), observation(5, city="elsewhere"), observation(6, city="Elsewhere"),
    ]
    found = places.latest_per_place(observations(spark, rows), cities).collect()
    assert sorted((r.city_id or 0, r.id) for r in found) == [(0, 5), (0, 6), (1, 2), (2, 3)]


@pytest.mark.parametrize("tables", ["tables_odd", "tables_small"])
def test_every_stored_reading_is_linked(spark, request, tables):
    folder = request.getfixturevalue(tables)
    loose = lambda name: unicodedata.normalize("NFC", name).strip().casefold()
    database = duck(folder)
    cities = database.execute("SELECT name, country, city_id FROM cities").fetchall()
    want = []
    for number, city, country in database.execute("SELECT id, city, country FROM weather_obs").fetchall():
        fits = city is not None and [(n != city, i) for n, c, i in cities if n is not None and c == country and loose(n) == loose(city)]
        want.append((number, min(fits)[1] if fits else None))
    found = [tuple(r) for r in link_cities_job(spark, folder).collect()]
    assert sorted(found, key=lambda r: (r[0] or 0, r[1] or 0)) == sorted(want, key=lambda r: (r[0] or 0, r[1] or 0))
    assert any(r[1] for r in found) and latest_per_place_job(spark, folder).count() > 1
