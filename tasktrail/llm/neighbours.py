"""Approximate nearest neighbours by cosine, with a pruned directed graph per shard.

Vectors are dealt to shards by hash, each small enough for one task.  A shard's graph grows
in batches: a greedy search through the graph so far proposes each new vector's neighbours,
and pruning keeps those that no kept one is much closer to.  So edges point in different
directions, and a search gets near any vector in few steps.  Queries run a beam search in
every shard, and the best answers of all shards are the result.

Equal vectors are one node that carries the smallest ids of its copies, as many as an answer
can hold, so however many copies there are, none crowds the graph or an answer.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tasktrail.session import new_run_dir


def beam_search(graph: np.ndarray, vectors: np.ndarray, queries: np.ndarray, start: int,
                beam: int, step: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """Nodes near each query, nearest first, and their distances; -1 where there are fewer.

    All queries advance together.  Each turn expands the `step` nearest nodes of every beam
    that are not yet expanded, until no beam has any.
    """
    n, width = len(queries), graph.shape[1]
    graph = np.vstack([graph[:len(vectors)], np.full((1, width), -1)])  # node -1 has no neighbours
    ids = np.full((n, beam), -1)
    away = np.full((n, beam), np.inf, np.float32)
    ids[:, 0] = start
    away[:, 0] = 2 - 2 * queries @ vectors[start]
    done = np.ones((n, beam), bool)
    done[:, 0] = False
    seen = np.zeros((n, len(vectors) + 1), bool)
    seen[:, [start, -1]] = True
    rows = np.arange(n)
    while len(rows):
        open_ = np.where(done[rows], np.inf, away[rows])
        pick = np.argpartition(open_, step - 1, axis=1)[:, :step]
        usable = np.isfinite(np.take_along_axis(open_, pick, 1))
        done[rows[:, None], pick] = True
        near = np.where(usable[:, :, None], graph[ids[rows[:, None], pick]], -1).reshape(len(rows), step * width)
        # A node reached twice in one turn counts once.
        near.sort(axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        near[seen[rows[:, None], near]] = -1
        seen[rows[:, None], near] = True
        r, c = np.nonzero(near >= 0)
        far = np.full(near.shape, np.inf, np.float32)
        far[r, c] = 2 - 2 * np.einsum("ij,ij->i", queries[rows[r]], vectors[near[r, c]])
        all_away = np.concatenate([away[rows], far], 1)
        best = np.argpartition(all_away, beam - 1, axis=1)[:, :beam]
        away[rows] = np.take_along_axis(all_away, best, 1)
        ids[rows] = np.take_along_axis(np.concatenate([ids[rows], near], 1), best, 1)
        done[rows] = np.take_along_axis(np.concatenate([done[rows], near < 0], 1), best, 1)
        rows = rows[(~done[rows]).any(1)]
    order = np.argsort(away, axis=1, kind="stable")
    return np.take_along_axis(ids, order, 1), np.take_along_axis(away, order, 1)


def pruned(vectors: np.ndarray, found: np.ndarray, away: np.ndarray, degree: int, relax: float) -> np.ndarray:
    """Up to `degree` of each row's candidates, nearest first, that differ in direction.

    A candidate goes once a kept one is nearer to it, by the factor `relax`, than the row's
    own vector is.
    """
    own = vectors[found]
    between = 2 - 2 * own @ own.transpose(0, 2, 1)
    away = np.where(found < 0, np.inf, away)
    kept = np.full((len(found), degree), -1)
    rows = np.arange(len(found))
    for k in range(degree):
        best = away.argmin(1)
        live = np.isfinite(away[rows, best])
        if not live.any():
            break
        kept[live, k] = found[rows, best][live]
        away = np.where(relax * between[rows, best] <= away, np.inf, away)
        away[rows, best] = np.inf
    return kept


def build_graph(vectors: np.ndarray, degree: int, beam: int, relax: float = 1.2,
                batch: int = 512) -> tuple[np.ndarray, int]:
    """Neighbours of each of some unit vectors, -1 where there are fewer, and where searches start."""
    n = len(vectors)
    graph = np.full((n, degree), -1)
    start = int((vectors @ vectors.mean(0)).argmax())
    order = np.random.default_rng(5).permutation(n)
    order = order[order != start]
    at = 0
    while at < len(order):
        new = order[at:at + min(batch, at + 1)]
        at += len(new)
        found, away = beam_search(graph, vectors, vectors[new], start, beam)
        graph[new] = pruned(vectors, found, away, degree, relax)
        # Edges back; a node with too many is pruned again.
        source, target = np.repeat(new, degree), graph[new].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order_ = np.argsort(target, kind="stable")
        source, target = source[order_], target[order_]
        nodes, first, count = np.unique(target, return_index=True, return_counts=True)
        both = np.full((len(nodes), degree + int(count.max(initial=0))), -1)
        both[:, :degree] = graph[nodes]
        both[np.repeat(np.arange(len(nodes)), count),
             degree + np.arange(len(target)) - np.repeat(first, count)] = source
        both = -np.sort(-both, axis=1)
        fits = (both >= 0).sum(1) <= degree
        graph[nodes[fits]] = both[fits, :degree]
        for part in np.array_split(np.flatnonzero(~fits), (~fits).sum() // 256 + 1):
            if len(part):
                away = 2 - 2 * np.einsum("ijk,ik->ij", vectors[both[part]], vectors[nodes[part]])
                graph[nodes[part]] = pruned(vectors, both[part], away, degree, relax)
    return graph, start


def _vectors(column: pa.ChunkedArray) -> np.ndarray:
    lists = column.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def build_index(rows: DataFrame, folder: str, key: str = "vec_id", vector: str = "embedding",
                copies: int = 6, shard_rows: int = 8192, degree: int = 32, beam: int = 64) -> DataFrame:
    """Write and return the index: shard, ids (the smallest of equal vectors), vector, edges, entry.

    Every vector is indexed, save those that are null, all zero, or hold null or non-finite
    components.  Vectors must have one length.
    """
    good = F.expr("v is not null and size(v) > 0 and forall(v, x -> x is not null and not isnan(x)"
                  " and abs(x) < double('infinity')) and exists(v, x -> x <> 0)")
    valid = rows.select(F.col(key).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("v")).where(
        good).where("id is not null")
    first = valid.withColumn("n", F.dense_rank().over(Window.partitionBy("v").orderBy("id"))).where(F.col("n") <= copies)
    first.groupBy("v").agg(F.array_sort(F.collect_set("id")).alias("ids")).write.parquet(f"{folder}/nodes")
    nodes = rows.sparkSession.read.parquet(f"{folder}/nodes")
    shards = nodes.count() // shard_rows + 1

    def build(table: pa.Table) -> pa.Table:
        graph, start = build_graph(_unit(_vectors(table.column("v"))), degree, beam)
        edges = pa.array(list(graph.astype(np.int32)), pa.list_(pa.int32()))
        entry = pa.array(np.arange(len(graph)) == start)
        return table.append_column("edges", edges).append_column("entry", entry)

    (nodes.withColumn("shard", F.pmod(F.xxhash64("v"), F.lit(shards)).cast("int")).select("shard", "ids", "v")
     .groupBy("shard").applyInArrow(build, "shard int, ids array<bigint>, v array<double>, edges array<int>, entry boolean")
     .write.parquet(f"{folder}/graph"))
    return rows.sparkSession.read.parquet(f"{folder}/graph")


def nearest(rows: DataFrame, queries: DataFrame, key: str = "vec_id", vector: str = "embedding", k: int = 5,
            beam: int = 192, query_rows: int = 20_000) -> DataFrame:
    """query_id, rank, vec_id, score: the k vectors of `rows` found nearest to each query.

    score is the cosine in double precision; ties, to 12 decimals, go to the smaller id.  A row with the
    query's own id is no answer.  Queries and rows whose vector is null, zero or not finite
    take no part, nor do those with a null id.  Repeated ids count once per vector.
    """
    folder = new_run_dir(rows.sparkSession, "neighbours")
    index = build_index(rows, folder, key, vector, copies=k + 1)
    asked = (queries.select(F.col(key).cast("bigint").alias("query_id"), F.col(vector).cast("array<double>").alias("v"))
             .where("query_id is not null and v is not null").distinct())
    blocks = asked.count() // query_rows + 1
    asked = asked.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int"))
    shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    index = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    # A stated set of queries against every shard: each pair of blocks is one task's work.
    asked = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": []}
        if len(left) and len(right):
            vectors, wanted = _vectors(left.column("v")), _vectors(right.column("v"))
            usable = np.isfinite(wanted).all(1) & (wanted != 0).any(1)
            names, wanted = right.column("query_id").to_numpy()[usable], wanted[usable]
            unit = _unit(vectors)
            edges = np.array(left.column("edges").to_pylist()).reshape(len(left), -1)
            start = int(np.flatnonzero(left.column("entry").to_numpy())[0])
            ids = left.column("ids").to_pylist()
            lengths = np.linalg.norm(vectors, axis=1)
            for first in range(0, len(names), 256):
                found, _ = beam_search(edges, unit, _unit(wanted[first:first + 256]), start, beam)
                for name, query, near in zip(names[first:first + 256].tolist(), wanted[first:first + 256], found):
                    near = near[near >= 0]
                    score = vectors[near] @ query / (lengths[near] * np.linalg.norm(query))
                    if len(near) > k + 1:  # the query's own node may be among them
                        best = score >= np.partition(score, -k - 1)[-k - 1] - 1e-12
                        near, score = near[best], score[best]
                    best = sorted(((-s, i) for s, node in zip(score.tolist(), near.tolist()) for i in ids[node] if i != name),
                                  key=lambda x: (round(x[0], 12), x[1]))[:k]
                    out["query_id"] += [name] * len(best)
                    out["vec_id"] += [i for _, i in best]
                    out["score"] += [-s for s, _ in best]
        return pa.table({"query_id": pa.array(out["query_id"], pa.int64()), "vec_id": pa.array(out["vec_id"], pa.int64()),
                         "score": pa.array(out["score"], pa.float64())})

    found = index.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInArrow(
        search, "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc(F.round("score", 12)), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
