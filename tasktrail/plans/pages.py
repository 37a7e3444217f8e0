"""Batch jobs over page snapshots: fetch status, node table, titles, links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasktrail.operators import html_nodes as H
from tasktrail.operators.extract import reliable_checkpoint
from tasktrail.operators import pages as P
from tasktrail.operators.page_rank import page_rank as rank_pages
from tasktrail.plans.requests import accepted_requests
from tasktrail.session import new_run_dir
from tasktrail.sources.archives import decode_downloads, download_reason
from tasktrail.sources.tables import read_table


def snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "page_snapshots")


def snapshot_fetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each requested URL key resolved to the snapshot standing for its fetch."""
    keys = accepted_requests(spark, tables_dir).select("url_key")
    return P.resolve_fetch(keys, snapshots(spark, tables_dir))


def fetched_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Node table of the latest fetched snapshot of every URL."""
    return H.page_nodes(P.fetched_pages(snapshots(spark, tables_dir)))


def html_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fetched page flattened to element and text nodes."""
    return fetched_nodes(spark, tables_dir)


def link_graph_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every anchor of every fetched page, resolved, with whether its target is fetched."""
    pages = P.fetched_pages(snapshots(spark, tables_dir))
    links = P.page_links(H.page_nodes(pages))
    return P.link_graph(pages, links)


def dangling_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source host, links to pages that cannot be fetched."""
    return P.dangling_by_host(link_graph_edges(spark, tables_dir))


def page_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fetched page's weight in the link graph, with its distinct links in and out."""
    pages = P.fetched_pages(snapshots(spark, tables_dir))
    edges = (P.link_graph(pages, P.page_links(H.page_nodes(pages)))
             .filter(F.col("dst_fetched") & (F.col("src_url") != F.col("dst_key")))
             .select(F.col("src_url").alias("src"), F.col("dst_key").alias("dst")).distinct())
    return rank_pages(pages.select("url"), edges)


def page_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The title element's text of every snapshot fetched with status 200."""
    ok = P.ok_snapshots(snapshots(spark, tables_dir))
    t = P.titles(H.page_nodes(ok))
    return (ok.select("snapshot_id", "url")
            .join(t.withColumnRenamed("page_key", "snapshot_id"), "snapshot_id", "left")
            .select("snapshot_id", "url", "title"))


def wiki_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category names from the wiki category box of every snapshot with status 200."""
    ok = P.ok_snapshots(snapshots(spark, tables_dir))
    return (P.categories(H.page_nodes(ok))
            .select(F.col("page_key").alias("snapshot_id"), "categories"))


def imported_pages(spark: SparkSession, downloads: DataFrame) -> DataFrame:
    """``download_id, url, fetched_at, html, base`` of each URL's latest download that is a page.

    Refused downloads are written beside the pages, with a reason.
    """
    folder = new_run_dir(spark, "archive-import")
    judged = downloads.withColumn("reason", download_reason(F.col("body"), F.col("content_type")))
    judged.filter(F.col("reason").isNotNull()).drop("body").write.parquet(f"{folder}/refused")
    accepted = judged.filter(F.col("reason").isNull())
    # Found on narrow rows, so each body is shuffled at most once.
    latest = (accepted.groupBy("url").agg(F.max(F.struct("fetched_at", "download_id")).alias("m"))
              .select("m.download_id"))
    decode_downloads(accepted.join(latest, "download_id", "left_semi")).write.parquet(f"{folder}/pages")
    return spark.read.parquet(f"{folder}/pages")


def archive_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A web archive's downloads as pages: text, title, base address and links.

    The pages are also written as a snapshot table, which the crawl can fetch from.
    """
    pages = imported_pages(spark, read_table(spark, tables_dir, "page_downloads"))
    (pages.select(F.col("download_id").alias("snapshot_id"), "url", "fetched_at", F.lit(200).alias("http_status"),
                  F.lit("text/html").alias("content_type"), "html")
     .write.parquet(f"{new_run_dir(spark, 'archive')}/page_snapshots.parquet"))
    nodes = reliable_checkpoint(H.page_nodes(pages, "download_id", "base"))
    links = (P.page_links(nodes).groupBy("page_key").agg(F.array_sort(F.collect_list(F.struct("pos", "href"))).alias("l"))
             .select("page_key", F.col("l.href").alias("links")))
    return (pages.join(P.titles(nodes).withColumnRenamed("page_key", "download_id"), "download_id", "left")
            .join(links.withColumnRenamed("page_key", "download_id"), "download_id", "left")
            .select("url", "download_id", "html", "title", "base",
                    F.coalesce("links", F.array().cast("array<string>")).alias("links")))
