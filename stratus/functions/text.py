"""Small text helpers."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def redact_api_key(text: Column) -> Column:
    """Replace each value after ``appid=`` (up to ``&``, a space or the end) by ``***``."""
    return F.regexp_replace(text, r"appid=[^& ]*", "appid=***")


@F.pandas_udf(T.StringType())
def loose_name(names: pd.Series) -> pd.Series:
    """NFC-normalised, outer-white-space-trimmed, fully case-folded text.

    Spark has no built-in Unicode normalisation or full case folding, so this
    one vectorised helper runs in Python over Arrow batches.
    """
    return names.map(
        lambda s: None if s is None else unicodedata.normalize("NFC", s).strip().casefold(),
        na_action="ignore",
    )
