"""File events, the keyed store and the term index on hand-made events."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from tasktrail.operators import documents as D
from tasktrail.operators import index as I

T0 = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)


def _events(spark, bodies):
    return spark.createDataFrame([(i + 1, T0, b) for i, b in enumerate(bodies)],
                                 "seq bigint, arrived_at timestamp, body string")


BODIES = [
    json.dumps({"filename": "my notes.txt", "task": "t1", "user": "u1", "content": "old"}),
    json.dumps({"filename": "mynotes.txt", "task": "t1", "user": "u2", "content": "new"}),
    json.dumps({"filename": "mynotes.txt", "task": "t2", "user": "u1", "content": "a\nb"}),
    "{bad", "[1]", json.dumps({"task": "t1"}),
    "{'filename': 'x', 'task': 't'}",
    json.dumps({"filename": " \t", "task": "t1", "content": 42}),
    json.dumps({"filename": "n.txt", "task": "t1", "content": 42, "extra": [1]}),
]


def test_decode_reasons(spark):
    rows = {r.seq: r for r in D.decode_doc_events(_events(spark, BODIES)).collect()}
    assert [rows[i].reason for i in (4, 5, 6, 7)] == ["json", "not_object", "no_filename", "json"]
    assert rows[9].content == "42" and rows[9].user is None and rows[9].reason is None


def test_upsert_latest_seq_wins_and_is_idempotent(spark):
    docs = D.file_documents(D.decode_doc_events(_events(spark, BODIES)))
    assert docs.filter(F.col("reason") == "empty_id").count() == 1
    docs = docs.filter(F.col("reason").isNull()).drop("reason")
    store = D.upsert_documents(None, docs)
    rows = {(r.task, r.id): r for r in store.collect()}
    assert rows[("t1", "mynotes.txt")].content == "new" and rows[("t1", "mynotes.txt")].user == "u2"
    assert rows[("t2", "mynotes.txt")].content == "a\nb"
    again = D.upsert_documents(store, docs)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, store.collect()))
    early = D.upsert_documents(None, docs.filter(F.col("seq") >= 2))
    late = D.upsert_documents(early, docs.filter(F.col("seq") < 2))
    assert sorted(map(tuple, late.collect())) == sorted(map(tuple, store.collect()))


def test_postings_and_replacement(spark):
    docs = D.file_documents(D.decode_doc_events(_events(spark, BODIES)))
    docs = docs.filter(F.col("reason").isNull()).drop("reason")
    store = D.upsert_documents(None, docs)
    post = {(r.term, r.task, r.id): (r.tf, r.dl) for r in I.build_postings(store).collect()}
    assert post[("a", "t2", "mynotes.txt")] == (1, 2) and ("old", "t1", "mynotes.txt") not in post
    first = D.upsert_documents(None, docs.filter(F.col("seq") == 1))
    p0 = I.build_postings(first)
    newer = D.upsert_documents(first, docs.filter(F.col("seq") > 1))
    changed = newer.join(first.select("task", "id", "seq"), ["task", "id", "seq"], "left_anti")
    updated = sorted(map(tuple, I.replace_postings(p0, changed).collect()))
    assert updated == sorted(map(tuple, I.build_postings(newer).collect()))


def test_upload_archive(spark):
    bodies = [json.dumps({"userid": "u", "filename": "../a.txt", "payload": "one"}),
              json.dumps({"userid": "u", "filename": "../a.txt", "payload": "two"}),
              json.dumps({"filename": "b"}), '{"userid": "u", "filename": "c"']
    raw = spark.createDataFrame([(i, T0, b) for i, b in enumerate(bodies)],
                                "upload_id bigint, received_at timestamp, body string")
    ups = D.decode_uploads(raw)
    assert [r.reason for r in ups.orderBy("upload_id").collect()] == [None, None, "no_userid", "json"]
    arch = D.archive_uploads(None, ups).collect()
    assert [(r.name, r.payload, r.upload_id) for r in arch] == [("u_../a.txt", "two", 1)]


def test_bodies_of_any_length_and_strict_json(spark):
    long = json.dumps({"filename": "big.txt", "task": "t", "content": "x" * (20 << 20)})
    bodies = [long, '{"filename":"a","task":"t"} and more', '{"filename":"a","task":"t","task":"u"}',
              '{"filename":"a","task":"t","content":1.50}', '{"filename":"a","task":"t","content": 1e5}',
              '{"filename":"a","task":"t"},{"b":1}', "null", '"text"', "", '{"filename":"a","task":"t","content":"1.50"}']
    rows = {r.seq: r for r in D.decode_doc_events(_events(spark, bodies)).withColumn(
        "size", F.length("content")).drop("body").collect()}
    assert rows[1].reason is None and rows[1].size == 20 << 20
    assert [rows[i].reason for i in (2, 6, 7, 8, 9)] == ["json", "json", "not_object", "not_object", "json"]
    assert rows[3].reason is None and rows[3].task == "u"
    assert [rows[i].content for i in (4, 5, 10)] == ["1.50", "1e5", "1.50"]


def test_terms_are_counted_within_their_document(spark):
    docs = spark.createDataFrame([("t", "a", "b a B c b"), ("t", "none", " - "), ("t", "null", None), ("u", "a", "x")],
                                 "task string, id string, content string")
    postings = I.build_postings(docs)
    assert sorted(map(tuple, postings.collect())) == [
        ("a", "t", "a", 1, 5), ("b", "t", "a", 3, 5), ("c", "t", "a", 1, 5), ("x", "u", "a", 1, 1)]
    assert "Aggregate" not in postings._jdf.queryExecution().executedPlan().toString()


def test_rejects_need_no_join(spark):
    rejects = D.file_rejects(D.decode_doc_events(_events(spark, BODIES)))
    assert {r.seq: r.reason for r in rejects.collect() if r.reason} == {
        4: "json", 5: "not_object", 6: "no_filename", 7: "json", 8: "empty_id"}
    assert all(r.body == BODIES[r.seq - 1] for r in rejects.collect())
    assert "Join" not in rejects._jdf.queryExecution().executedPlan().toString()


def test_term_weights_are_not_broadcast(spark):
    docs = spark.createDataFrame([("t", "a", "b a b"), ("u", "c", "a")], "task string, id string, content string")
    postings = I.build_postings(docs)
    top = I.top_terms_per_task(postings, I.term_statistics(postings, docs))
    assert {(r.task, r.rank, r.term) for r in top.collect()} == {("t", 1, "b"), ("t", 2, "a"), ("u", 1, "a")}
    assert "Broadcast" not in top._jdf.queryExecution().executedPlan().toString()
