"""Pages and files in one store: their rows, what a search finds, what is exported, and page weights."""

from __future__ import annotations

import copy
import datetime as dt
import json
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from tasktrail.operators import documents as D
from tasktrail.operators.page_rank import page_rank
from tasktrail.plans.crawl import CrawlRun, page_documents_of, page_rows, with_page_texts, write_documents

T0 = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)
HOME, NEXT, LAST, GONE = (f"http://e.test/{n}" for n in ("home", "next", "last", "gone"))


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    """Home links to next and gone, next to last; the depth ends before last."""
    folder = str(tmp_path_factory.mktemp("tables"))
    pages = [(1, HOME, T0, 200, "text/html",
              f"<title>Home</title><p>apple pear</p><a href='{NEXT}#part'>n</a> <a href='{GONE}'>g</a>"),
             (2, NEXT, T0, 200, "text/html", f"<title>Next</title><p>apple</p><a href='{LAST}'>l</a>"),
             (3, LAST, T0, 200, "text/html", "<title>Last</title><p>plum</p>"),
             (4, GONE, T0, 404, "text/html", None)]
    spark.createDataFrame(pages, "snapshot_id bigint, url string, fetched_at timestamp, http_status int, "
                                 "content_type string, html string").write.parquet(f"{folder}/page_snapshots.parquet")
    seeds = spark.createDataFrame([("t", HOME, HOME, 1, "ann", 7)],
                                  "task string, url_key string, url string, depth int, user string, ord bigint")
    return CrawlRun(spark, folder, seeds, "test-store")


@pytest.fixture(scope="module")
def store(spark, run):
    files = spark.createDataFrame(
        [("t", "notes.txt", "file", "notes.txt", "apple apple", "bob", 3), ("t", HOME, "file", HOME, "older", "bob", 6),
         ("other", "notes.txt", "file", "notes.txt", "apple", "bob", 4)],
        "task string, id string, kind string, file string, content string, user string, seq bigint")
    return D.upsert_documents(None, D.union_documents(page_documents_of(run), files)).cache()


def test_rows_of_pages_and_files(store):
    rows = {(r.task, r.id): (r.kind, r.url, r.file, r.title, r.content, r.user, r.seq) for r in store.collect()}
    assert rows == {
        ("t", HOME): ("page", HOME, None, "Home", "apple pear n g", "ann", 7),
        ("t", NEXT + "#part"): ("page", NEXT + "#part", None, "Next", "apple l", "ann", 7),
        ("t", "notes.txt"): ("file", None, "notes.txt", None, "apple apple", "bob", 3),
        ("other", "notes.txt"): ("file", None, "notes.txt", None, "apple", "bob", 4)}


def test_page_texts_are_not_shuffled_once_per_task(run):
    plan = page_documents_of(run)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[:plan.index("SortMergeJoin")]


def test_pages_are_stored_first_and_get_their_texts_then(spark, run, store):
    file = spark.createDataFrame([("t", HOME, "file", HOME, None, "newer", "bob", 8)], "task string, id string, kind string, "
                                 "file string, title string, content string, user string, seq bigint")
    rows = D.union_documents(page_rows(run), file, ["snapshot_id"])
    newest = D.upsert_documents(None, rows, rows.columns).filter("kind = 'page'").drop("title", "content")
    assert with_page_texts(run, newest).collect() == store.filter(F.col("id") == NEXT + "#part").collect()


def test_a_snapshot_given_twice_makes_one_document(run):
    twice = copy.copy(run)
    twice.fetch = run.fetch.union(run.fetch)
    assert sorted((r.task, r.id) for r in page_documents_of(twice).collect()) == [("t", HOME), ("t", NEXT + "#part")]


def test_written_documents_keep_a_text_of_many_tasks_once(spark, tmp_path):
    # Texts made up for the test: 100 of 20,000 characters, each in 20 tasks, side by side.
    text = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(625)), lambda i: F.md5(F.concat_ws(" ", "page", i))), "")
    docs = spark.range(2000, numPartitions=1).withColumn("page", F.floor(F.col("id") / 20)).select("id", text.alias("content"))
    written = write_documents(docs, f"{tmp_path}/docs")
    assert written.select("content").distinct().count() == 100
    assert sum(f.stat().st_size for f in (tmp_path / "docs").glob("*.parquet")) < 3_000_000


def test_page_rank_equals_the_linear_system(spark):
    names, edges = "abcde", [("a", "b"), ("b", "a"), ("c", "a"), ("c", "b"), ("d", "c")]  # e stands alone
    got = {r.url: r for r in page_rank(spark.createDataFrame([(n,) for n in names], "url string"),
                                       spark.createDataFrame(edges, "src string, dst string"), precision=1e-2).collect()}
    follow = np.zeros((5, 5))
    for n in names:
        to = [d for s, d in edges if s == n]
        for d in to or names:
            follow[names.index(d), names.index(n)] = 1 / len(to or names)
    exact = np.linalg.solve(np.eye(5) - 0.85 * follow, np.full(5, 0.15 / 5))
    assert [got[n].weight for n in names] == pytest.approx(exact, rel=1e-2)
    assert (got["a"].in_links, got["c"].out_links, got["e"].out_links) == (2, 2, 0)
