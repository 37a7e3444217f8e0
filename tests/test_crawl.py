"""The level-by-level crawl against a brute-force reading of the crawl rule."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from tasktrail.operators import pages as P

T0 = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)


def _snapshots(spark, links, missing=()):
    rows = []
    for i, (url, targets) in enumerate(links.items()):
        if url in missing:
            continue
        body = "".join(f'<a href="{t}">x</a>' for t in targets)
        rows.append((i, url, T0, 200, "text/html", f"<html><body><p>{body}</p></body></html>"))
    return spark.createDataFrame(rows, "snapshot_id bigint, url string, fetched_at timestamp, "
                                       "http_status int, content_type string, html string")


def brute_force(links, fetched, seeds):
    """Winner per (task, key): highest depth, then lowest order key, url, user."""
    best = {}
    frontier = [(t, u.split("#")[0], u, d, usr, o) for t, u, d, usr, o in seeds]
    for level in sorted({d for *_, d, _, _ in [(s[0], s[1], s[2], s[3], s[4]) for s in seeds]}
                        | set(range(max(s[2] for s in seeds) + 1)), reverse=True):
        cands = [c for c in frontier if c[3] == level and (c[0], c[1]) not in best]
        win = {}
        for c in cands:
            k = (c[0], c[1])
            if k not in win or (c[5], c[2], c[4]) < (win[k][5], win[k][2], win[k][4]):
                win[k] = c
        best.update(win)
        for (t, key), c in win.items():
            if level > 0 and key in fetched:
                frontier += [(t, x.split("#")[0], x, level - 1, c[4], c[5]) for x in links[key]]
    return {k: (v[2], v[3], v[4], v[5]) for k, v in best.items()}


def test_crawl_matches_brute_force_on_snapshots(spark, sf0001):
    from tasktrail.plans.crawl import request_crawl, request_seeds
    from tasktrail.plans.pages import link_graph_edges
    links: dict[str, list[str]] = {}
    for e in sorted(link_graph_edges(spark, sf0001).collect(), key=lambda e: (e.src_url, e.pos)):
        links.setdefault(e.src_url, []).append(e.dst_url)
    snaps = spark.read.parquet(f"{sf0001}/page_snapshots.parquet")
    fetched = {r.url for r in P.latest_snapshots(snaps).filter("status = 'ok'").collect()}
    for url in fetched:
        links.setdefault(url, [])
    seeds = [(r.task, r.url, r.depth, r.user, r.ord) for r in request_seeds(spark, sf0001).collect()]
    expected = brute_force(links, fetched, seeds)
    got = {(r.task, r.url_key): (r.url, r.depth_left, r.user, r.ord)
           for r in request_crawl(spark, sf0001).visited.collect()}
    assert got == expected
