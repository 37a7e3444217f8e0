"""Task-scoped search on a hand-made store."""

from __future__ import annotations

import datetime as dt

from tasktrail.operators import index as I
from tasktrail.operators import search as Q

T0 = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)
DOCS = [("t1", "a", "spark spark stream"), ("t1", "b", "spark"), ("t1", "c", "other words"),
        ("t2", "d", "spark")]


def _index(spark):
    docs = spark.createDataFrame(DOCS, "task string, id string, content string")
    post = I.build_postings(docs)
    return I.weighted_postings(post, I.term_statistics(post, docs))


def _requests(spark, args):
    raw = spark.createDataFrame([(i, T0, "u", a) for i, a in enumerate(args)],
                                "request_id bigint, requested_at timestamp, userid string, args string")
    return Q.decode_searches(raw)


def test_decode(spark):
    rows = _requests(spark, ["spark~t1", "spark~t1~extra", "~t", "spark~", "HoloLens crawl_test",
                             " lead~t", "q~~", None]).orderBy("request_id").collect()
    assert [(r.query, r.task, r.first_word, r.reason) for r in rows] == [
        ("spark", "t1", "spark", None), ("spark", "t1", "spark", None), ("", "t", "", None),
        (None, None, None, "no_task"), (None, None, None, "no_task"), (" lead", "t", "", None),
        (None, None, None, "no_task"), (None, None, None, "no_task")]


def test_scores_and_task_scope(spark):
    reqs = _requests(spark, ["spark~t1", "spark~t1~extra", "Spark other~t1", "spark~t9"])
    acc = reqs.filter("reason is null").select("request_id", "task", "first_word")
    hits = Q.search(acc, _index(spark), "first_word").collect()
    by = {}
    for h in hits:
        by.setdefault(h.request_id, []).append((h.rank, h.id, h.score))
    assert sorted(by[0]) == [(1, "b", 1.0), (2, "a", 0.816497)]
    assert sorted(by[1]) == sorted(by[0]) == sorted(by[2])
    assert 3 not in by
    counts = {r.request_id: (r.hits, r.answer) for r in Q.hit_counts(acc, Q.search(
        acc, _index(spark), "first_word")).collect()}
    assert counts[3] == (0, "no") and counts[0] == (2, "2")
    all_words = Q.search(reqs.filter("request_id = 2").select("request_id", "task", "query"),
                         _index(spark), "query").collect()
    assert {h.id for h in all_words} == {"a", "b", "c"}


def test_expansion_limits(spark):
    reqs = _requests(spark, ["spark~t1"]).filter("reason is null")
    sugg = spark.createDataFrame([("spark", 0, "spark sql"), ("spark", 1, "spark"), ("spark", 2, "x")],
                                 "term string, pos int, suggestion string")
    sizes = [Q.expand_queries(reqs, sugg, limit).count() for limit in (0, 1, 3)]
    assert sizes == [1, 1, 3]


def test_top_k_ties_by_id(spark):
    docs = spark.createDataFrame([("t", f"d{i:02d}", "w") for i in range(15)],
                                 "task string, id string, content string")
    post = I.build_postings(docs)
    w = I.weighted_postings(post, I.term_statistics(post, docs))
    reqs = _requests(spark, ["w~t"]).filter("reason is null")
    hits = Q.search(reqs.select("request_id", "task", "first_word"), w, "first_word").collect()
    assert sorted((h.rank, h.id) for h in hits) == [(i + 1, f"d{i:02d}") for i in range(10)]


def test_no_postings_or_hits_are_broadcast(spark):
    reqs = _requests(spark, ["spark~t1", "spark other~t1"]).filter("reason is null").select("request_id", "task", "first_word")
    for found in (Q.search, Q.term_match):
        plan = found(reqs, _index(spark), "first_word")._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


HITS = "request_id bigint, task string, rank int, id string, score double"


def test_documents_of_hits_are_not_broadcast(spark):
    hits = spark.createDataFrame([(0, "t1", 1, "a", 1.0)], HITS)
    docs = spark.createDataFrame([("t1", "a", "u", "text"), ("t1", "b", "u", "more")],
                                 "task string, id string, user string, content string")
    found = Q.with_documents(hits, docs)
    assert [tuple(r) for r in found.collect()] == [(0, 1, "a", 1.0, "t1", "u", "text")]
    assert "Broadcast" not in _plan(found)


def test_hits_are_not_broadcast_to_be_counted(spark):
    reqs = _requests(spark, ["spark~t1", "none~t1"]).filter("reason is null")
    hits = spark.createDataFrame([(0, "t1", 1, "a", 1.0)], HITS)
    assert "Broadcast" not in _plan(Q.hit_counts(reqs, hits))
    assert "Broadcast" not in _plan(Q.zero_hit_queries(reqs, hits))


def test_search_of_suggestions_broadcasts_no_postings(spark):
    variants = spark.createDataFrame([(0, 0, "spark", "t1"), (0, 1, "other stream", "t1")],
                                     "request_id bigint, variant int, query string, task string")
    hits = Q.search(variants, _index(spark), "query")
    assert sorted((h.variant, h.rank, h.id) for h in hits.collect()) == [(0, 1, "b"), (0, 2, "a"), (1, 1, "c"), (1, 2, "a")]
    assert "Broadcast" not in _plan(hits)
