"""Column-level helpers: every function returns a pyspark Column built from Spark
built-ins, so expressions stay inside whole-stage code generation."""

from contentlake.functions.numbers import (
    plain_number_to_long,
    rounded_percent,
    truncated_percent,
)
from contentlake.functions.strings import blank_or_null, fill_na_tokens, NA_TOKENS
from contentlake.functions.dates import strict_date_prefix, parse_instant_utc
from contentlake.functions.text import (
    TOKEN_PATTERN,
    raw_tokens,
    clean_token,
    is_letters,
)

__all__ = [
    "plain_number_to_long",
    "rounded_percent",
    "truncated_percent",
    "blank_or_null",
    "fill_na_tokens",
    "NA_TOKENS",
    "strict_date_prefix",
    "parse_instant_utc",
    "TOKEN_PATTERN",
    "raw_tokens",
    "clean_token",
    "is_letters",
]
