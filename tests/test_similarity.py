"""Exact and near-duplicate detection against brute force."""

from __future__ import annotations

import itertools
import random
import re

from tasktrail.operators import similarity as S


def _shingles(text):
    t = re.findall(r"[^\W]+", text.lower())
    return {tuple(t[i:i + 3]) for i in range(len(t) - 2)}


def test_near_duplicates_match_brute_force(spark):
    rnd = random.Random(3)
    vocab = [f"w{i}" for i in range(60)]
    base = [" ".join(rnd.choice(vocab) for _ in range(80)) for _ in range(6)]
    docs = []
    for i, b in enumerate(base):
        docs.append(("t", f"d{i}", b))
        docs.append(("u", f"e{i}", b + " extra words here"))
        docs.append(("v", f"f{i}", b))
    docs.append(("t", "short", "two words"))
    df = spark.createDataFrame(docs, "task string, id string, content string")
    got = {(r.task_a, r.id_a, r.task_b, r.id_b): r.similarity
           for r in S.near_duplicates(df).collect()}
    sets = {(t, i): _shingles(c) for t, i, c in docs if len(_shingles(c))}
    for a, b in itertools.combinations(sorted(sets), 2):
        sim = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        key = a + b
        if sim >= 0.9:
            assert key in got and abs(got[key] - sim) < 1e-9
        if sim < 0.5:
            assert key not in got
    assert all(v >= 0.5 for v in got.values())


def test_exact_duplicates(spark):
    df = spark.createDataFrame([("t", "a", "x y"), ("s", "b", "x y"), ("t", "c", "X y"),
                                ("t", "d", ""), ("t", "e", None)],
                               "task string, id string, content string")
    rows = sorted(map(tuple, S.exact_duplicates(df).collect()))
    assert rows == [("s", "b", 2, "s", "b"), ("t", "a", 2, "s", "b")]


def test_no_table_of_shingles_or_bands_is_broadcast(spark):
    docs = spark.createDataFrame([("t", "a", "one two three four"), ("t", "b", "one two three four five")],
                                 "task string, id string, content string")
    plan = S.near_duplicates(docs)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
