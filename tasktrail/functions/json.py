"""Typed access to raw JSON bodies through Spark's VARIANT type.

Feeds carry hand-written JSON with type drift (a number where a string is
expected, a string where a list is expected).  Parsing once into a VARIANT
and testing each field's JSON type keeps that logic in the JVM; a field of
the wrong type reads as null instead of being coerced.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


# Strict JSON without a limit on the length of strings.
_STRICT = {"columnNameOfCorruptRecord": "_bad", "maxStringLen": str(2**31 - 1),
           "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _only_value(text: Column) -> Column:
    """True when ``text`` is one JSON value; text after it breaks the list around it."""
    items = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", _STRICT)
    return F.coalesce(F.size(items) == 1, F.lit(False))


def is_json(text: Column) -> Column:
    """True when ``text`` is strict JSON: one value, nothing before or after it."""
    held = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "v string, _bad string", _STRICT)
    return held.isNotNull() & held["_bad"].isNull() & _only_value(text)


def parse_object(text: Column, fields: str) -> Column:
    """The struct of ``fields`` (DDL) of a strict JSON object; null for anything else.

    Declare a field ``variant`` to test its JSON type, ``string`` to take text of any
    length (a VARIANT ends at 16 MiB).  Of repeated keys the last counts.
    """
    held = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")),
                       f"v struct<{fields}>, _bad string", _STRICT)
    return F.when(held["_bad"].isNull() & held["v"].isNotNull() & _only_value(text), held["v"])


# Everything up to the next number outside strings, from where the last match ended.
_TO_NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def as_written(text: Column, name: str, value: Column) -> Column:
    """``value``, the field ``name`` of the object ``text``, with a number's own digits.

    Parsing turns 1.50 into 1.5.  Where a value looks like a number, the object is read again
    with all its numbers in quotes, so they stay text.
    """
    quoted = F.from_json(F.regexp_replace(text, _TO_NUMBER, '$1"$2"'), f"{name} string", _STRICT)
    return F.when(value.rlike('^"?-?([0-9.eE+-]+|Infinity)"?$'), quoted[name]).otherwise(value)


_TOKEN = r'"((?:[^"\\]++|\\.)*+)"|(-?[0-9][0-9.eE+-]*+)|(null)'


def mark_values(text: Column) -> Column:
    """Valid JSON with "s" before every string, keys included, and before every number, now a string.

    Read as strings, values then tell their type at any length: those that were no string or
    number don't begin with s.  A null becomes "nulls", which tells it from an absent key.
    """
    return F.regexp_replace(text, _TOKEN, '"$3s$1$2"')


def marked_text(value: Column) -> Column:
    """The text of a string or number that `mark_values` marked, null for other values."""
    return F.when(value.startswith("s"), F.substr(value, F.lit(2)))


def read_marked(text: Column, schema: str) -> Column:
    """The struct ``schema`` of a text from `mark_values`."""
    return F.from_json(text, schema, _STRICT)


def unescape(text: Column) -> Column:
    """``text`` read as the inside of a JSON string; unchanged where that is not valid."""
    held = F.from_json(F.concat(F.lit('["'), text, F.lit('"]')), "array<string>", _STRICT)
    return F.when(text.contains("\\") & text.rlike(r'(?s)^(?:[^"\\]++|\\.)*+$'), F.coalesce(F.get(held, F.lit(0)), text)
                  ).otherwise(text)


def _type(v: Column) -> Column:
    return F.schema_of_variant(v)


def field(v: Column, path: str) -> Column:
    """The VARIANT at ``path``; null when absent or when ``v`` has no such path."""
    return F.try_variant_get(v, path, "variant")


def is_string(v: Column) -> Column:
    return F.coalesce(_type(v) == "STRING", F.lit(False))


def is_integer(v: Column) -> Column:
    return F.coalesce(_type(v).isin(*_INTEGER_TYPES), F.lit(False))


def json_string(v: Column, path: str = "$") -> Column:
    """The string at ``path`` when it is a JSON string, else null."""
    x = field(v, path)
    return F.when(is_string(x), F.try_variant_get(x, "$", "string"))


def json_integer(v: Column, path: str = "$") -> Column:
    """The BIGINT at ``path`` when it is a JSON integer, else null."""
    x = field(v, path)
    return F.when(is_integer(x), F.try_variant_get(x, "$", "bigint"))


def json_string_list(v: Column, path: str = "$") -> Column:
    """The list at ``path`` when it is a JSON list of strings (possibly empty)."""
    x = field(v, path)
    t = _type(x)
    ok = t.isin("ARRAY<STRING>", "ARRAY<VOID>") & ~F.coalesce(
        F.exists(F.try_variant_get(x, "$", "array<variant>"),
                 lambda e: ~is_string(e)), F.lit(True))
    return F.when(ok, F.try_variant_get(x, "$", "array<string>"))
