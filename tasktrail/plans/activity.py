"""Batch jobs over the activity log, the web form and the merged request feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasktrail.operators import activity as A
from tasktrail.operators import requests as R
from tasktrail.session import new_run_dir
from tasktrail.sources.tables import read_table

# February 2026 (UTC) in epoch milliseconds: the window of the range job.
FEBRUARY_2026_START_MS = 1769904000000
FEBRUARY_2026_END_MS = 1772323200000


def activity_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.unnest_activity(read_table(spark, tables_dir, "activity_responses"))


def activity_unnest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per polled event."""
    return activity_events(spark, tables_dir).select(*A.EVENT_COLUMNS, "task_is_list")


def activity_in_range(spark: SparkSession, tables_dir: str,
                      project: str = A.DEFAULT_PROJECT,
                      start_ms: int = FEBRUARY_2026_START_MS,
                      end_ms: int = FEBRUARY_2026_END_MS) -> DataFrame:
    """One project's events within an inclusive event-time range."""
    return A.activity_between(activity_events(spark, tables_dir), project, start_ms,
                              end_ms).select(*A.EVENT_COLUMNS)


def activity_valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events with a URL and a list of task names."""
    return A.valid_activity(activity_events(spark, tables_dir)).select(*A.EVENT_COLUMNS)


def blocked_urls(spark: SparkSession, tables_dir: str,
                 blocklist=A.DEFAULT_BLOCKLIST) -> DataFrame:
    """Events whose URL holds no blocklist entry."""
    events = activity_events(spark, tables_dir).filter(F.col("web_url").isNotNull())
    return A.drop_blocked_urls(events, blocklist).select(*A.EVENT_COLUMNS)


def _activity_requests_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = A.drop_blocked_urls(A.valid_activity(activity_events(spark, tables_dir)))
    return A.activity_to_requests(events)


def activity_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid, unblocked events as typed crawl requests at the default depth."""
    return (_activity_requests_all(spark, tables_dir).filter(F.col("reason").isNull())
            .select("response_id", "pos", "url", "depth", "task", F.col("user")))


def activity_poll_rows(spark: SparkSession, tables_dir: str,
                       start_ms: int | None = None, end_ms: int | None = None) -> DataFrame:
    """The poller over the whole log as a batch: request lines of kept events."""
    return (A.poll_requests(activity_events(spark, tables_dir), start_ms=start_ms,
                            end_ms=end_ms)
            .select("response_id", "pos", "url", "depth", "task", F.col("user"), "line"))


def late_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events a range-based poller would never fetch: older than their window."""
    raw = read_table(spark, tables_dir, "activity_responses")
    return A.late_events(A.unnest_activity(raw), raw)


def submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.submissions_to_requests(read_table(spark, tables_dir, "form_submissions"))


def submission_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Form submissions with every field as typed requests and their line text."""
    return (submissions(spark, tables_dir).filter(F.col("reason").isNull())
            .select("sub_id", "url", "depth", "task", F.col("user"),
                    R.request_line(F.col("url"), F.col("depth"), F.col("task"),
                                   F.col("user")).alias("line")))


def request_lines_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Submitted requests published as lines that decode back to the same fields.

    Lines land in a folder that the crawl can stream from (``seq, arrived_at, line``); rows
    that would not decode back are kept beside it with a reason.
    """
    folder = new_run_dir(spark, "request-lines")
    reqs = submissions(spark, tables_dir).filter(F.col("reason").isNull()).drop("reason")
    lines = R.lines_out(reqs)
    (lines.filter(F.col("reason").isNull())
     .select(F.col("sub_id").alias("seq"), F.col("received_at").alias("arrived_at"), "line")
     .write.parquet(f"{folder}/lines"))
    (lines.filter(F.col("reason").isNotNull()).drop("line").write.parquet(f"{folder}/refused"))
    return spark.read.parquet(f"{folder}/lines").select(F.col("seq").alias("sub_id"), "line")


def request_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Polled, submitted and line requests as one bag of typed requests."""
    act = activity_requests(spark, tables_dir).select(
        F.lit("activity").alias("source"), F.col("response_id").alias("src_id"), "pos",
        "url", "depth", "task", F.col("user"))
    form = submission_requests(spark, tables_dir).select(
        F.lit("form").alias("source"), F.col("sub_id").alias("src_id"),
        F.lit(0).alias("pos"), "url", "depth", "task", F.col("user"))
    line = R.accepted(R.decode_requests(read_table(spark, tables_dir, "url_requests"))).select(
        F.lit("line").alias("source"), F.col("seq").alias("src_id"),
        F.lit(0).alias("pos"), "url", "depth", "task", F.col("user"))
    return act.unionByName(form).unionByName(line)
