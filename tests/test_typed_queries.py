from stratus.operators import typed
from tests.rows import observation, observations


def test_thresholds_are_strict(spark):
    obs = observations(spark, [
        observation(1, wind_speed=10.0, visibility=2000),
        observation(2, wind_speed=10.01, visibility=5000),
        observation(3, wind_speed=1.0, visibility=1999),
        observation(4, temperature=35.0, humidity=90),
        observation(5, temperature=36.0, humidity=70),
        observation(6, temperature=35.5, humidity=71),
    ])
    extreme_ids = {r.wind_speed for r in typed.extreme(obs).collect()}
    assert extreme_ids == {10.01, 1.0}
    assert [r.temperature for r in typed.heatwave(obs).collect()] == [35.5]


def test_rain_is_a_case_sensitive_substring(spark):
    obs = observations(spark, [
        observation(1, description="light rain"),
        observation(2, description="Rain"),
        observation(3, description="drizzle"),
        observation(4, description="thunderstorm with light rain"),
    ])
    assert sorted(r.description for r in typed.rainy(obs).collect()) == ["light rain", "thunderstorm with light rain"]


def test_time_range_bounds_are_inclusive_timestamps(spark):
    obs = observations(spark, [
        observation(1, created_at="2025-02-28 00:00:00"),
        observation(2, created_at="2025-02-28 00:00:00.000001"),
        observation(3, created_at="2025-02-01 00:00:00"),
        observation(4, created_at=None),
    ])
    assert sorted(r.id for r in typed.time_range(obs).collect()) == [1, 3]


def test_same_name_in_two_countries(spark):
    obs = observations(spark, [
        observation(1, city="Kribi", country="CM", temperature=30.0, created_at="2025-01-01 00:00:00"),
        observation(2, city="Kribi", country="GA", temperature=31.0, created_at="2025-01-02 00:00:00"),
    ])
    assert len(typed.hottest(obs).collect()) == 2
    latest = typed.latest_per_city(obs).collect()
    assert len(latest) == 1 and latest[0].country == "GA" and latest[0].row_num == 1


def test_newest_first_puts_unknown_time_first_then_higher_id(spark):
    obs = observations(spark, [
        observation(1, created_at="2025-01-05 00:00:00", temperature=1.0),
        observation(2, created_at="2025-01-05 00:00:00", temperature=2.0),
        observation(3, created_at=None, temperature=3.0),
    ])
    assert [r.temperature for r in typed.clear_sky(obs, n=3).collect()] == [3.0, 2.0, 1.0]
    assert typed.latest_per_city(obs).first().temperature == 3.0


def test_empty_table(spark):
    obs = observations(spark, [])
    assert typed.row_count(obs).first().n == 0
    assert typed.hottest(obs).count() == 0
    assert typed.latest_per_city(obs).count() == 0


def test_top_maxima_ties_break_by_city_then_country(spark):
    obs = observations(spark, [
        observation(1, city="B", country="X", temperature=40.0),
        observation(2, city="A", country="Y", temperature=40.0),
        observation(3, city="A", country="X", temperature=40.0),
    ])
    got = [(r.city, r.country) for r in typed.hottest(obs, n=2).collect()]
    assert got == [("A", "X"), ("A", "Y")]


def test_city_rows_is_exact(spark):
    obs = observations(spark, [observation(1, city="Kisa"), observation(2, city="KISA"), observation(3, city=" Kisa")])
    assert [r.id for r in typed.city_rows(obs, "Kisa").collect()] == [1]
    assert typed.city_rows(obs, "Nowhere").count() == 0
