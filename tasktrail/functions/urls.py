"""URL functions for the seen-set key and host statistics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def url_key(url: Column) -> Column:
    """The URL before its first '#'; case, query and trailing slash untouched."""
    return F.substring_index(url, "#", 1)


def host_of(url: Column) -> Column:
    """Lower-cased text between the first '://' and the next '/', '?', '#' or end.

    A URL without '://' has host ''.
    """
    return F.lower(F.regexp_extract(url, r"://([^/?#]*)", 1))
