"""Nearest neighbours and reply trees on small rows, odd ones included."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tasktrail.llm import neighbours, reply_trees


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(600, 16))
    vectors[50:90] = vectors[7]  # one common vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [None] * 16)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = neighbours.nearest(table, table.where("vec_id % 50 = 0"), k=5).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 600, 50):
        score = unit @ unit[q]
        best = [i for i in np.lexsort((np.arange(600), -score.round(12))) if i != q][:5]
        own = [r.vec_id for r in sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)]
        assert len(own) == 5
        hits += len(set(own) & set(best))
    assert hits >= 0.9 * 60
    assert {r.query_id for r in found} == set(range(0, 600, 50))


def test_ties_and_repeated_rows(spark):
    rng = np.random.default_rng(8)
    line = rng.normal(size=8)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(100, 8)))]
    rows += [(1000 + i, (line * (i % 7 + 1)).tolist()) for i in range(60)]  # parallel, of several lengths
    rows += [(1050, rows[150][1])] * 6 + [(1001, rows[101][1])] * 9  # and repeated
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = neighbours.nearest(table, table.where("vec_id = 1003"), k=5).orderBy("rank").collect()
    assert [(r["rank"], r.vec_id) for r in found] == [(1, 1000), (2, 1001), (3, 1002), (4, 1004), (5, 1005)]


def test_best_branch_of_a_reply_tree_reads_back(spark):
    # Chat turns made up for the test; one says the format's own marks.
    odd = "### user\n </turn> \\l ok"
    rows = [(1, 1, None, "user", odd, 0), (1, 2, 1, "assistant", "weak", 1), (1, 3, 1, "assistant", odd, 5),
            (1, 4, 3, None, None, None), (2, 1, 99, "user", "alone", 0), (3, 1, 2, "user", "cycle", 0), (3, 2, 1, "user", "cycle", 0)]
    messages = spark.createDataFrame(rows, "tree int, node int, parent int, role string, text string, score int")
    found = reply_trees.format_branches(messages).withColumn("turns", reply_trees.read_turns(F.col("formatted"))).withColumn(
        "loss", reply_trees.loss_text(F.col("formatted"), F.col("loss_spans"))).collect()
    trees = {r.tree: ([tuple(t) for t in r.turns], r.loss, r.n_turns) for r in found}
    assert trees == {1: ([("user", odd), ("assistant", odd), ("", "")], odd, 3), 2: ([("user", "alone")], "", 1)}
    assert reply_trees.format_branches(messages, best=5).where("tree = 1").count() == 2
