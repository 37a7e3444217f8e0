"""Text functions: the one tokenizer used by indexing, matching and shingling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of Unicode letters, digits and underscore, taken
# from lower-cased text.  No stemming and no stop words.
TOKEN_PATTERN = r"[\p{L}\p{N}_]+"


def tokens(text: Column) -> Column:
    """All tokens of ``text`` in order, repeats kept; null text gives []."""
    return F.coalesce(
        F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0),
        F.array().cast("array<string>"))


def first_word(query: Column) -> Column:
    """Text before the first space (the whole text if none, '' if it starts with one)."""
    return F.substring_index(query, " ", 1)
