"""Column expressions shared by the jobs; all run inside the JVM."""

from tasktrail.functions.text import first_word, tokens
from tasktrail.functions.urls import host_of, url_key
from tasktrail.functions.json import (
    is_integer, is_json, is_string, json_integer, json_string, json_string_list, parse_object,
)

__all__ = [
    "first_word", "host_of", "is_integer", "is_json", "is_string", "json_integer",
    "json_string", "json_string_list", "parse_object", "tokens", "url_key",
]
