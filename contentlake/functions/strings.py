"""Missing-value conventions for text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that the article CSV exports use for a missing value (the usual NA spellings of
# CSV readers). Each becomes the sentinel 'Unknown' when articles are cleaned.
NA_TOKENS = [
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "None",
    "<NA>", "#N/A", "#N/A N/A", "#NA", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]


def blank_or_null(c: Column) -> Column:
    """NULL, or empty after trimming spaces (only U+0020; a tab is not trimmed)."""
    return c.isNull() | (F.trim(c) == F.lit(""))


def fill_na_tokens(c: Column, fill: str = "Unknown") -> Column:
    """Replace NULL and NA spellings with ``fill``; other text passes through."""
    return F.when(c.isNull() | c.isin(NA_TOKENS), F.lit(fill)).otherwise(c)
