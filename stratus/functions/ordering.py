"""Sort orders shared by the "newest first" and "top n" queries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def newest_first_typed() -> list[Column]:
    """Insert time descending with unknown times first, then id descending."""
    return [F.col("created_at").desc_nulls_first(), F.col("id").desc()]


def newest_first_raw() -> list[Column]:
    """Raw rows: ``created_at`` text descending (binary order), then id descending."""
    return [F.col("created_at").desc(), F.col("id").desc()]


def newest_key_typed() -> Column:
    """A struct whose maximum is the newest row under ``newest_first_typed``.

    Unknown insert times rank newest, so the flag leads the struct.
    """
    return F.struct(
        F.col("created_at").isNull().alias("_unknown_time"),
        F.col("created_at").alias("_time"),
        F.col("id").alias("_id"),
    )
