"""Batch jobs over the crawl request feed: decoding, the seen set and its statistics.

Every job takes ``(spark, tables_dir)``, where ``tables_dir`` holds the
feeds as ``<name>.parquet``, and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasktrail.operators import bloom as BL
from tasktrail.operators import requests as R
from tasktrail.plans.activity import activity_poll_rows
from tasktrail.session import work_root
from tasktrail.sources.tables import read_table

# Requests older than this are forgotten by the expiry and recrawl jobs.
DEFAULT_TTL_SECONDS = 30 * 24 * 3600
# The moment the expiry job measures age from.
DEFAULT_NOW = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
# Requests arriving before this instant form the first of two filter batches.
DEFAULT_SPLIT = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def decoded_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.decode_requests(read_table(spark, tables_dir, "url_requests"))


def accepted_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.accepted(decoded_requests(spark, tables_dir))


def request_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct request line with its fields or its reject reason."""
    return decoded_requests(spark, tables_dir).select(
        "seq", "line", "url", "depth", "task", "user", "url_key", "reason")


def first_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The winning request of every ``(task, url_key)`` pair."""
    return R.first_visits(accepted_requests(spark, tables_dir))


def host_request_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per host, to find hot hosts before partitioning a crawl by host."""
    return R.host_request_skew(accepted_requests(spark, tables_dir)).select(
        "host", "requests", "tasks", "share")


def approx_distinct_urls_per_task(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based count of distinct URL keys requested per task."""
    return R.approx_distinct_urls_per_task(accepted_requests(spark, tables_dir))


def visited_expiry(spark: SparkSession, tables_dir: str, now: dt.datetime = DEFAULT_NOW,
                   ttl_seconds: int = DEFAULT_TTL_SECONDS) -> DataFrame:
    """Seen-set entries still alive at ``now``; older ones may be crawled again."""
    visited = R.first_visits(accepted_requests(spark, tables_dir)).select(
        "task", "url_key", F.col("arrived_at").alias("visited_at"))
    return R.expire_visited(visited, F.lit(now), ttl_seconds)


def recrawl_expired(spark: SparkSession, tables_dir: str,
                    ttl_seconds: int = DEFAULT_TTL_SECONDS) -> DataFrame:
    """Requests admitted when a pair is new or its last admission is ``ttl`` old."""
    work_root(spark)
    admitted = R.recrawl_admissions(accepted_requests(spark, tables_dir), ttl_seconds,
                                    checkpoint=lambda df: df.checkpoint())
    return admitted.select("task", "url_key", "seq", "arrived_at", "url", "depth",
                           F.col("user"))


def _visit_keys(visits: DataFrame) -> DataFrame:
    return visits.select(BL.seen_key(F.col("task"), F.col("url_key")).alias("key"))


def bloom_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seen-set Bloom filter over all first visits."""
    return BL.bloom_build(_visit_keys(first_visits(spark, tables_dir)))


def bloom_merge(spark: SparkSession, tables_dir: str,
                split: dt.datetime = DEFAULT_SPLIT) -> DataFrame:
    """Filters of the requests before and after ``split``, merged by OR."""
    acc = accepted_requests(spark, tables_dir)
    early = acc.filter(F.col("arrived_at") < F.lit(split))
    late = acc.filter(~(F.col("arrived_at") < F.lit(split)))
    a = BL.bloom_build(_visit_keys(R.first_visits(early)))
    b = BL.bloom_build(_visit_keys(R.first_visits(late)))
    return BL.bloom_merge(a, b)


def bloom_probe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request-feed keys probed against a filter built from the activity feed."""
    polled = activity_poll_rows(spark, tables_dir).select(
        "task", F.substring_index("url", "#", 1).alias("url_key"))
    bloom = BL.bloom_build(_visit_keys(polled))
    probes = (accepted_requests(spark, tables_dir)
              .select(BL.seen_key(F.col("task"), F.col("url_key")).alias("key")).distinct())
    return BL.bloom_probe(probes, bloom).select(F.col("key").alias("probe_key"), "present")


def seen_set_false_skips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New pairs the default-sized filter would wrongly report as seen."""
    keys = (accepted_requests(spark, tables_dir)
            .groupBy(BL.seen_key(F.col("task"), F.col("url_key")).alias("key"))
            .agg(F.min("seq").alias("first_seq")))
    return BL.false_skips(keys).select("keys", "false_skips", "rate")
