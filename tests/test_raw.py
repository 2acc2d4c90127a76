from pyspark.sql import functions as F

from stratus.operators import raw
from stratus.schemas import RAW_SCHEMA
from tests.rows import observation, observations


def raw_table(spark, texts):
    rows = [(f"r{i}", None, None, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, RAW_SCHEMA).withColumn("_extracted_at", F.lit(None).cast("timestamp_ntz"))


def test_decode_defaults_for_junk(spark):
    texts = [
        "{}",
        "not json at all",
        "",
        '{"id": 7, "city": "Tok',
        '{"id": null, "city": null}',
        '{"city": "Yawa", "temperature": "31.5", "humidity": "81", "station_code": "X-17"}',
        '{"id": 3, "humidity": 70.5, "latitude": 4, "is_daytime": 1, "City": "upper"}',
        '[1, 2]',
    ]
    got = raw.decode_raw(raw_table(spark, texts)).orderBy("_raw_id").collect()
    for r in got[:5]:
        assert (r.id, r.city, r.temperature, r.humidity, r.is_daytime, r.created_at) == (0, "", 0.0, 0, False, "")
    assert (got[5].city, got[5].temperature, got[5].humidity) == ("Yawa", 0.0, 0)
    assert (got[6].id, got[6].humidity, got[6].latitude, got[6].is_daytime, got[6].city) == (3, 0, 4.0, False, "")
    assert got[7].id == 0


def test_encode_then_decode_gives_the_row_back(spark):
    rows = [
        observation(1, city="Kribi é́ \"q\"", description="  overcast clouds ", created_at="2024-02-29 10:00:00"),
        observation(2, created_at=None, trace_id=None, temperature=-0.5),
        observation(3, created_at="2024-01-01 02:29:41.678235", visibility=0),
    ]
    obs = observations(spark, rows)
    encoded = raw.encode_raw(obs).withColumnRenamed("id", "source_id")
    decoded = raw.decode_raw(encoded, keep=("source_id",)).orderBy("source_id").collect()
    assert decoded[0].city == "Kribi é́ \"q\"" and decoded[0].created_at == "2024-02-29T10:00:00.000000"
    assert decoded[1].created_at == "" and decoded[1].temperature == -0.5
    assert decoded[2].created_at == "2024-01-01T02:29:41.678235"
    text = encoded.filter("source_id = 2").first()._data
    assert '"created_at":null' in text and '"trace_id":null' in text


def test_raw_dedup_keeps_latest_extracted_copy(spark):
    rows = [
        ("a", "2024-01-01 00:00:00", None, '{"id": 5, "city": "old"}'),
        ("b", "2024-02-01 00:00:00", None, '{"id": 5, "city": "new"}'),
        ("c", "2024-02-01 00:00:00", None, '{"id": 6, "city": "x"}'),
        ("d", "2024-02-01 00:00:00", None, '{"id": 6, "city": "y"}'),
        ("e", "2024-03-01 00:00:00", None, '{"id": 0, "city": "zero"}'),
        ("f", "2024-03-01 00:00:00", None, "{}"),
    ]
    df = spark.createDataFrame(rows, "_raw_id string, _extracted_at string, _meta string, _data string").withColumn(
        "_extracted_at", F.col("_extracted_at").cast("timestamp_ntz"))
    got = {r.id: r.city for r in raw.raw_dedup(df).collect()}
    assert got == {5: "new", 6: "y"}


def test_raw_latest_groups_junk_under_empty_city(spark):
    texts = ['{"id": 1, "city": "A", "created_at": "2024-01-01T00:00:00.000000"}',
             '{"id": 2, "city": "A", "created_at": "2024-01-02T00:00:00.000000"}', "{}", "oops"]
    got = {r.city: r.created_at for r in raw.raw_latest_per_city(raw_table(spark, texts)).collect()}
    assert got == {"A": "2024-01-02T00:00:00.000000", "": ""}
