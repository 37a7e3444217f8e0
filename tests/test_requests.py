"""Request decoding, the seen-set rule and the Bloom filter on hand-made rows."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tasktrail.functions import bloom as B
from tasktrail.operators import bloom as BL
from tasktrail.operators import requests as R

T0 = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)


def _raw(spark, lines):
    return spark.createDataFrame([(i, T0, line) for i, line in enumerate(lines)],
                                 "seq bigint, arrived_at timestamp, line string")


def test_decode_line_rules(spark):
    lines = ["http://e.test/a 3 t1 u1", "http://e.test/a 3 t1 u1 ", "http://e.test/a 3  u1",
             "http://e.test/a 3 my task u1", "http://e.test/a 3 t1", "http://e.test/a x t1 u1",
             "http://e.test/a -1 t1 u1", "http://e.test/a 03 t1 u1", "http://e.test/a 3.0 t1 u1",
             "http://e.test/a 99999999999 t1 u1", None, "", "﻿http://e.test/a#f 1 t1 u1"]
    rows = {r.seq: r for r in R.decode_requests(_raw(spark, lines)).collect()}
    assert rows[0].reason is None and rows[0].task == "t1"
    assert rows[1].reason is None and rows[1].user == "u1"
    assert rows[2].reason is None and rows[2].task == ""
    assert rows[3].reason == "fields" and rows[4].reason == "fields"
    assert rows[5].reason == "depth" and rows[6].reason == "negative"
    assert rows[7].depth == 3
    assert rows[8].reason == "depth" and rows[9].reason == "depth"
    assert rows[10].reason == "fields" and rows[11].reason == "fields"
    assert rows[12].url.startswith("﻿") and rows[12].url_key == "﻿http://e.test/a"
    assert rows[5].url is None and rows[5].line == lines[5]


def test_repeated_rows_count_once(spark):
    raw = _raw(spark, ["http://e.test/a 3 t1 u1"]).unionByName(_raw(spark, ["http://e.test/a 3 t1 u1"]))
    assert R.decode_requests(raw).count() == 1


def test_first_visit_winner(spark):
    lines = ["http://e.test/a#1 1 t1 u2", "http://e.test/a#2 2 t1 u1", "http://e.test/a 2 t1 u0",
             "http://e.test/a 0 t2 u9"]
    fv = {(r.task, r.url_key): r for r in
          R.first_visits(R.accepted(R.decode_requests(_raw(spark, lines)))).collect()}
    assert fv[("t1", "http://e.test/a")].url == "http://e.test/a#2"
    assert fv[("t1", "http://e.test/a")].depth == 2
    assert fv[("t2", "http://e.test/a")].user == "u9"


def test_bloom_size_and_example_positions(spark):
    assert B.bloom_size() == (9_585_059, 6)
    m, k = B.bloom_size()
    pos = spark.range(1).select(B.positions(F.lit("t1|http://e.test/a"), m, k).alias("p")).first().p
    assert pos == [2252860, 76905, 7486009, 5310054, 3134099, 958144]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(min_size=1, max_size=12), min_size=1, max_size=30, unique=True))
def test_bloom_has_no_false_negatives(spark, keys):
    df = spark.createDataFrame([(k,) for k in keys], "key string")
    probed = BL.bloom_probe(df, BL.bloom_build(df)).collect()
    assert len(probed) == len(keys) and all(r.present for r in probed)


def test_bloom_merge_equals_build_over_union(spark):
    a = spark.createDataFrame([(f"t|k{i}",) for i in range(50)], "key string")
    b = spark.createDataFrame([(f"t|k{i}",) for i in range(30, 90)], "key string")
    merged = {tuple(r) for r in BL.bloom_merge(BL.bloom_build(a), BL.bloom_build(b)).collect()}
    whole = {tuple(r) for r in BL.bloom_build(a.unionByName(b)).collect()}
    again = {tuple(r) for r in BL.bloom_merge(BL.bloom_build(a), BL.bloom_build(a),
                                              BL.bloom_build(b)).collect()}
    assert merged == whole == again


def test_false_skips_brute_force(spark):
    keys = [(f"t{i % 3}|http://e.test/{i}", i) for i in range(40)]
    df = spark.createDataFrame(keys, "key string, first_seq bigint")
    got = BL.false_skips(df, n=10, p=0.3).first()
    m, k = B.bloom_size(10, 0.3)
    pos = {r.key: set(r.p) for r in
           df.select("key", B.positions(F.col("key"), m, k).alias("p")).collect()}
    seen, skipped = set(), 0
    for key, _ in sorted(keys, key=lambda x: x[1]):
        if pos[key] <= seen:
            skipped += 1
        seen |= pos[key]
    assert got.keys == 40 and got.false_skips == skipped


def test_recrawl_chain(spark):
    day = 24 * 3600
    rows = [(i, T0 + dt.timedelta(days=d), f"http://e.test/a {1} t1 u1")
            for i, d in enumerate([0, 10, 29, 30, 31, 65, 70])]
    raw = spark.createDataFrame(rows, "seq bigint, arrived_at timestamp, line string")
    acc = R.accepted(R.decode_requests(raw))
    got = sorted(r.seq for r in R.recrawl_admissions(acc, 30 * day).collect())
    assert got == [0, 3, 5]


def test_host_and_expiry(spark):
    lines = ["http://A.e.test/x 1 t1 u1", "noscheme 1 t1 u1", "https://b.test?q 1 t2 u1"]
    acc = R.accepted(R.decode_requests(_raw(spark, lines)))
    hosts = {r.host: r.requests for r in R.host_request_skew(acc).collect()}
    assert hosts == {"a.e.test": 1, "": 1, "b.test": 1}


def test_approx_distinct_within_stated_error(spark, sf001):
    from tasktrail.plans.requests import accepted_requests, approx_distinct_urls_per_task
    est = {r.task: r.estimate for r in approx_distinct_urls_per_task(spark, sf001).collect()}
    exact = {r.task: r.n for r in accepted_requests(spark, sf001).groupBy("task")
             .agg(F.count_distinct("url_key").alias("n")).collect()}
    assert set(est) == set(exact)
    for task, n in exact.items():
        assert est[task] == n if n <= 10 else abs(est[task] - n) <= 0.1 * n
