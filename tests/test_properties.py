"""Properties that must hold whatever the batching or partitioning."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tasktrail.operators import documents as D
from tasktrail.operators import requests as R
from tasktrail.plans.documents import decoded_doc_events, file_document_rows
from tasktrail.sources.tables import read_table


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@settings(max_examples=4, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=3), min_size=1, max_size=1))
def test_upsert_independent_of_batching(spark, sf0001, cuts):
    docs = file_document_rows(decoded_doc_events(spark, sf0001)).drop("reason", "arrived_at")
    whole = _rows(D.upsert_documents(None, docs))
    parts = docs.withColumn("_b", F.pmod(F.xxhash64("seq", F.lit(cuts[0])), F.lit(3)))
    store = None
    for b in (2, 0, 1):
        store = D.upsert_documents(store, parts.filter(F.col("_b") == b).drop("_b"))
    assert _rows(store) == whole
    assert _rows(D.upsert_documents(store, docs)) == whole


@settings(max_examples=3, deadline=None)
@given(st.integers(min_value=1, max_value=13))
def test_first_visits_independent_of_partitioning(spark, sf0001, parts):
    raw = read_table(spark, sf0001, "url_requests")
    base = _rows(R.first_visits(R.accepted(R.decode_requests(raw))))
    shuffled = raw.repartition(parts, F.rand(parts))
    assert _rows(R.first_visits(R.accepted(R.decode_requests(shuffled)))) == base
