"""One place under one name: readings linked to the cities on the poll list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.functions.ordering import newest_first_typed
from stratus.functions.text import loose_name
from stratus.operators.typed import newest_per_group
from stratus.runtime import work_root
from stratus.schemas import OBSERVATION_COLUMNS


def spelled_cities(names: DataFrame, cities: DataFrame) -> DataFrame:
    """``city, country, city_id`` for each spelling in ``names(city, country)`` that a listed city fits.

    The country must be the same. Names fit if they are equal after Unicode
    normalisation (NFC), without outer white space and whatever their case.
    Where several cities fit, one with exactly this spelling comes first, then
    the one with the smallest id.
    """
    spelled = names.distinct().withColumn("name_key", loose_name("city"))
    listed = cities.select("city_id", "name", F.col("country").alias("listed_in"), loose_name("name").alias("listed_key"))
    fits = (F.col("country") == F.col("listed_in")) & (F.col("name_key") == F.col("listed_key"))
    first = F.min(F.struct((F.col("name") != F.col("city")).alias("differs"), "city_id"))
    return spelled.join(listed, fits).groupBy("city", "country").agg(first.alias("first")).select("city", "country", "first.city_id")


def link_cities(observations: DataFrame, cities: DataFrame) -> DataFrame:
    """``id, city_id`` of every reading; ``city_id`` is null where no listed city fits (see ``spelled_cities``).

    Only distinct spellings are normalised, and their dictionary is joined back:
    it has one row a spelling, however many readings a city has.
    """
    work_root(observations.sparkSession)
    dictionary = spelled_cities(observations.select("city", "country"), cities).checkpoint()
    return observations.join(dictionary, ["city", "country"], "left").select("id", "city_id")


def latest_per_place(observations: DataFrame, cities: DataFrame) -> DataFrame:
    """The newest reading of every place, all columns; spellings of one listed city count as one place.

    A reading that no listed city fits stands for the place it names. ``city_id``
    is added; the newest reading is the one with the latest insert time, unknown
    times first, then the largest id.
    """
    work_root(observations.sparkSession)
    dictionary = spelled_cities(observations.select("city", "country"), cities).checkpoint()
    linked = observations.join(dictionary, ["city", "country"], "left")
    linked = linked.withColumn("unlisted", F.when(F.col("city_id").isNull(), F.struct("city", "country")))
    newest = newest_per_group(linked, ["city_id", "unlisted"], newest_first_typed())
    return newest.select(*OBSERVATION_COLUMNS, "city_id")
