"""Text normalisation for matching names across sources."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fold(value):
    if value is None:
        return None
    return unicodedata.normalize("NFC", value).strip().casefold()


@F.pandas_udf(T.StringType())
def match_key(names: pd.Series) -> pd.Series:
    """NFC form, surrounding white space removed, case folded: the key two
    spellings of one town name share."""
    return names.map(_fold, na_action="ignore")
