"""Live fetching: pace per host, repeated calls, slow and failing fetchers, and a whole crawl."""

from __future__ import annotations

import sys
import time

from pyspark import cloudpickle
from pyspark.sql import functions as F

from tasktrail.functions.urls import url_key
from tasktrail.plans.crawl import LiveCrawlRun

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # tasks do not import this file

# A made-up web: every page of a.example links to the next one and to b.example.
PAGES = 12


def _answer(row):
    url, attempt = row["url_key"], row["attempt"]
    if "slow" in url:
        time.sleep(30)
    if "broken" in url:
        raise RuntimeError("made-up failure")
    if "later" in url and attempt < 3:
        return "timeout", None
    if "gone" in url:
        return "http_404", None
    if "//a.example/" in url:
        number = int(url.rsplit("/", 1)[1])
        return "ok", f'<a href="/{number + 1}">next</a><a href="http://b.example/later{number % 3}#x">b</a>'
    return "ok", "<p>text</p>"


def test_live_crawl_fetches_each_page_once_for_all_tasks(spark):
    seeds = spark.createDataFrame(
        [("t1", "http://a.example/0#top", 2, "u", 1), ("t2", "http://a.example/1", 1, "v", 2),
         ("t2", "http://c.example/gone", 3, "v", 3)], "task string, url string, depth int, user string, ord bigint")
    seeds = seeds.withColumn("url_key", url_key(F.col("url")))
    run = LiveCrawlRun(spark, seeds, _answer, interval=0.001, timeout=5.0, attempts=3)
    visited = {(r.task, r.url_key): (r.depth_left, r.status) for r in run.visited.collect()}
    a, b = "http://a.example/", "http://b.example/later"
    assert visited == {
        ("t1", a + "0"): (2, "ok"), ("t1", a + "1"): (1, "ok"), ("t1", b + "0"): (1, "ok"),
        ("t1", a + "2"): (0, "ok"), ("t1", b + "1"): (0, "ok"),
        ("t2", a + "1"): (1, "ok"), ("t2", a + "2"): (0, "ok"), ("t2", b + "1"): (0, "ok"),
        ("t2", "http://c.example/gone"): (3, "http_404")}
    final = run.pages.calls().where("final").groupBy("url_key").count().collect()
    assert all(r["count"] == 1 for r in final) and len(final) == 6
