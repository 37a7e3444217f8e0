"""Feed health: counts per outcome and one quarantine table for all rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasktrail.operators import activity as A
from tasktrail.operators import documents as D
from tasktrail.operators import feeds as FD
from tasktrail.operators import requests as R
from tasktrail.operators import search as Q
from tasktrail.sources.tables import read_table


def feed_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows read, accepted and rejected per feed and reason; zero counts omitted."""
    urls = read_table(spark, tables_dir, "url_requests")
    files = read_table(spark, tables_dir, "file_events")
    searches = read_table(spark, tables_dir, "search_requests")
    responses = read_table(spark, tables_dir, "activity_responses")
    events = A.unnest_activity(responses)
    kept = A.poll_requests(events)
    activity = (responses.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("read").alias("outcome"), "rows")
                .unionByName(events.agg(F.count(F.lit(1)).alias("rows"))
                             .select(F.lit("events").alias("outcome"), "rows"))
                .unionByName(kept.agg(F.count(F.lit(1)).alias("rows"))
                             .select(F.lit("kept").alias("outcome"), "rows"))
                .select(F.lit("activity").alias("feed"), "outcome", "rows"))
    return (FD.outcome_counts("url_requests", urls, R.decode_requests(urls), "seq")
            .unionByName(FD.outcome_counts("file_events", files, D.decode_doc_events(files), "seq"))
            .unionByName(FD.outcome_counts("search_requests", searches,
                                           Q.decode_searches(searches), "request_id"))
            .unionByName(activity)
            .filter(F.col("rows") > 0))


def rejected_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rejected input row of every feed with its reason and raw value."""
    urls = R.decode_requests(read_table(spark, tables_dir, "url_requests"))
    docs = D.decode_doc_events(read_table(spark, tables_dir, "file_events"))
    searches = Q.decode_searches(read_table(spark, tables_dir, "search_requests"))
    forms = R.submissions_to_requests(read_table(spark, tables_dir, "form_submissions"))
    uploads = D.decode_uploads(read_table(spark, tables_dir, "upload_bodies"))
    responses = read_table(spark, tables_dir, "activity_responses")
    bad_responses = responses.withColumn(
        "reason", F.when(A.activity_items(F.col("body")).isNull(), F.lit("json")))
    return (FD.quarantine("url_requests", urls, "seq", F.col("line"))
            .unionByName(FD.quarantine("file_events", D.file_rejects(docs), "seq", F.col("body")))
            .unionByName(FD.quarantine("search_requests", searches, "request_id", F.col("args")))
            .unionByName(FD.quarantine("form_submissions", forms, "sub_id", F.col("url")))
            .unionByName(FD.quarantine("upload_bodies", uploads, "upload_id", F.col("body")))
            .unionByName(FD.quarantine("activity_responses", bad_responses, "response_id",
                                       F.col("body"))))
