"""Long blocklists and suggestions against plain loops."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from tasktrail.operators.search import decode_searches, suggest_queries
from tasktrail.sources.tables import read_table


def test_suggestions_equal_a_plain_count(spark, sf001):
    requests = decode_searches(read_table(spark, sf001, "search_requests")).filter("reason is null")
    extra = [("Kalo", "Kalo"), ("ka", "ka"), ("Ka", "Ka"), ("kalo  RI ", "kalo"), ("kalo ri", "kalo"), ("", "")]
    requests = requests.select("query", "first_word").union(spark.createDataFrame(extra, "query string, first_word string"))
    rows = requests.collect()
    asked = Counter(re.sub(r"[ \t\n\r\f\x0b]+", " ", r["query"].lower()).strip(" ") for r in rows)
    expected = {}
    for term in {r.first_word for r in rows} - {""}:
        begun = sorted((-n, text) for text, n in asked.items() if text.startswith(term.lower()) and text != term.lower())
        expected |= {(term, pos): (text, -n) for pos, (n, text) in enumerate(begun[:8])}
    found = suggest_queries(requests).collect()
    assert {(r.term, r.pos): (r.suggestion, r.requests) for r in found} == expected and len(found) == len(expected)
