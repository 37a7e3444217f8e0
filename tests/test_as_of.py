"""The as-of join and page refreshing against plain loops."""

from __future__ import annotations

import datetime as dt
import random

from tasktrail.operators import pages as P
from tasktrail.plans.crawl import page_refresh
from tasktrail.plans.requests import recrawl_expired
from tasktrail.sources.tables import read_table


def test_page_refresh_equals_a_plain_loop(spark, odd):
    snapshots = {}
    for s in read_table(spark, odd, "page_snapshots").collect():
        snapshots.setdefault(s.url, []).append(s)
    expected = {}
    for r in sorted(recrawl_expired(spark, odd).collect(), key=lambda r: (r.arrived_at, r.seq)):
        older = [s for s in snapshots.get(r.url_key, []) if s.fetched_at <= r.arrived_at]
        page = max(older, key=lambda s: (s.fetched_at, s.snapshot_id), default=None)
        if page is not None and page.http_status == 200 and page.html is not None:
            fetches = expected.get((r.task, r.url_key), (0,) * 5)[-1] + 1
            expected[r.task, r.url_key] = (r.url, page.snapshot_id, r.user, r.seq, fetches)
    found = page_refresh(spark, odd).collect()
    assert {(r.task, r.url_key): (r.id, r.snapshot_id, r.user, r.seq, r.fetches) for r in found} == expected
    assert len(found) == len(expected) > 0
