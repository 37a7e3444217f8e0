"""Charsets, base addresses and the import of raw downloads."""

from __future__ import annotations

import datetime as dt

import pytest

from tasktrail.plans.pages import archive_import


def test_archive_import(spark, tmp_path):
    day = lambda n: dt.datetime(2026, 1, n)
    page = '<title> Café </title><base href="/x/"><a href="a#f">1</a><a>2</a><a href="a#f">3</a><a href="mailto:m&amp;n">4</a>'
    rows = [(1, "u://h/1", day(1), None, b"old"), (2, "u://h/1", day(2), "TEXT/HTML; charset=latin-1", b"<title>new</title>"),
            (3, "u://h/1", day(3), "image/png", b"x"), (4, "u://h/1", day(4), None, b""), (5, "u://h/1", day(5), None, None),
            (6, "http://h.example/p", day(1), "application/xhtml+xml", page.encode())]
    spark.createDataFrame(rows, "download_id bigint, url string, fetched_at timestamp, content_type string, body binary").write.parquet(
        f"{tmp_path}/page_downloads.parquet")
    found = {r.url: r for r in archive_import(spark, str(tmp_path)).collect()}
    assert {u: (r.download_id, r.title, r.base) for u, r in found.items()} == {
        "u://h/1": (2, "new", "u://h/1"), "http://h.example/p": (6, "Café", "http://h.example/x/")}
    assert found["http://h.example/p"].links == ["http://h.example/x/a#f"] * 2 + ["mailto:m&n"]
    assert found["http://h.example/p"].html == page and found["u://h/1"].links == []
