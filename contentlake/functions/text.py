"""Token rules shared by the corpus and news word statistics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A raw token is a maximal run of non-whitespace, where whitespace is tab, the line
# breaks, U+001C..U+001F, U+0085 and every Unicode space separator (Zs). This is the
# set that Python's str.split() splits on; a plain \S+ misses the Unicode spaces.
WHITESPACE_CLASS = r"\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Zs}\x{2028}\x{2029}"
TOKEN_PATTERN = "[^" + WHITESPACE_CLASS + "]+"

# The 32 ASCII punctuation characters, stripped from both ends of a token.
EDGE_PUNCTUATION = r"^\p{Punct}+|\p{Punct}+$"
LETTERS_ONLY = r"^\p{L}+$"


def raw_tokens(text: Column) -> Column:
    """Array of raw tokens in order; case and punctuation kept; NULL text gives []."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN_PATTERN), 0)


def clean_token(tok: Column) -> Column:
    """Strip ASCII punctuation from both ends of a (lower-cased) token."""
    return F.regexp_replace(tok, EDGE_PUNCTUATION, "")


def is_letters(tok: Column) -> Column:
    """True when the token is non-empty and every character is a Unicode letter."""
    return tok.rlike(LETTERS_ONLY)
