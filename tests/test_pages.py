"""Titles and category boxes of real snapshots against a plain regex reading."""

from __future__ import annotations

import html
import re

import duckdb
import pyarrow as pa

from tasktrail.operators import html_nodes as H
from tasktrail.plans.pages import page_titles, wiki_categories


def _ok_pages(folder):
    return duckdb.sql(f"select snapshot_id, html from '{folder}/page_snapshots.parquet' "
                      "where http_status = 200 and html is not null").fetchall()


def test_titles_match_regex_reading(spark, sf001):
    got = {r.snapshot_id: r.title for r in page_titles(spark, sf001).collect()}
    for sid, page in _ok_pages(sf001):
        m = re.search(r"<title[^>]*>(.*?)</title>", page, re.S | re.I)
        expected = (" ".join(html.unescape(m.group(1)).split()) or None) if m else None
        assert got[sid] == expected, sid


def test_categories_match_regex_reading(spark, sf001):
    got = {r.snapshot_id: r.categories for r in wiki_categories(spark, sf001).collect()}
    boxes = 0
    for sid, page in _ok_pages(sf001):
        cats = []
        m = re.search(r'id="mw-normal-catlinks"[^>]*>(.*?)</div>', page, re.S)
        if m:
            boxes += 1
            for ul in re.findall(r"<ul[^>]*>(.*?)</ul>", m.group(1), re.S):
                for li in re.findall(r"<li[^>]*>(.*?)</li>", ul, re.S):
                    cats += [html.unescape(re.sub(r"<[^>]+>", "", a)).strip()
                             for a in re.findall(r"<a[^>]*>(.*?)</a>", li, re.S)]
        assert got[sid] == cats, sid
    assert boxes > 0


def test_nodes_leave_in_small_batches():
    pages = pa.RecordBatch.from_pylist([{"page_key": k, "base_url": "https://a.example/", "html": "<p>x</p>" * 2000}
                                        for k in range(20)])
    parts = list(H._flatten_batches([pages]))
    assert max(part.num_rows for part in parts) < 15_000
    rows = [list(row.values()) for part in parts for row in part.to_pylist()]
    assert rows == [row for k in range(20) for row in H.flatten_html(k, "https://a.example/", "<p>x</p>" * 2000)]
