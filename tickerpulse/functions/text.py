"""Text normalization and word tokens for lexicon matching."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# A word is a maximal run of Unicode letters or digits.
WORD_PATTERN = "[\\p{L}\\p{N}]+"


@F.pandas_udf(StringType())
def nfc(texts: pd.Series) -> pd.Series:
    """Unicode NFC composition (Spark SQL has no built-in for it)."""
    return texts.map(lambda t: unicodedata.normalize("NFC", t) if isinstance(t, str) else t)


def word_tokens(c: Column | str) -> Column:
    """Lower-cased NFC words of a text, in order, repeats kept."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_extract_all(F.lower(nfc(col)), F.lit(WORD_PATTERN), 0)
