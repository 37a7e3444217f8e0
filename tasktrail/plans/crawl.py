"""Batch crawl jobs: seeds from the request feed or the activity log, links
followed over page snapshots, pages shaped as task documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasktrail.functions.columns import shuffled
from tasktrail.functions.urls import url_key
from tasktrail.operators import crawl as C
from tasktrail.operators.as_of import as_of
from tasktrail.operators.blocklist import contained_entries
from tasktrail.operators import html_nodes as H
from tasktrail.operators.fetch import Fetcher, LivePages
from tasktrail.operators import pages as P
from tasktrail.operators.requests import first_visits
from tasktrail.operators import documents as D
from tasktrail.operators.index import build_postings
from tasktrail.plans.activity import activity_poll_rows
from tasktrail.plans.documents import decoded_doc_events, file_document_rows
from tasktrail.plans.extraction import extract_pages
from tasktrail.plans.requests import accepted_requests, recrawl_expired
from tasktrail.session import new_run_dir
from tasktrail.sources.tables import read_table


class CrawlRun:
    """One crawl over the snapshots of ``tables_dir``, materialized under a run folder.

    The fetch table (latest snapshot per URL) and the link table of fetched
    pages are written once and shared by every level.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, seeds: DataFrame, label: str):
        self.spark = spark
        self.run = new_run_dir(spark, label)
        snaps = read_table(spark, tables_dir, "page_snapshots")
        P.latest_snapshots(snaps).select("url", "snapshot_id", "status", "html") \
            .write.parquet(f"{self.run}/fetch")
        self.fetch = spark.read.parquet(f"{self.run}/fetch")
        ok = self.fetch.filter(F.col("status") == P.STATUS_OK).select("snapshot_id", "url", "html")
        P.page_links(H.page_nodes(ok)).write.parquet(f"{self.run}/links")
        self.links = spark.read.parquet(f"{self.run}/links")
        self.visited = C.crawl(spark, seeds, self.fetch.drop("html"), self.links,
                               f"{self.run}/visited")

    def fetched(self) -> DataFrame:
        return self.visited.filter(F.col("status") == P.STATUS_OK)


class LiveCrawlRun(CrawlRun):
    """One crawl that fetches each page when it is first reached.

    Takes the arguments of :class:`tasktrail.operators.fetch.LivePages`.
    """

    def __init__(self, spark: SparkSession, seeds: DataFrame, fetcher: Fetcher, label: str = "live-crawl",
                 prepare=None, **limits):
        self.spark = spark
        self.run = new_run_dir(spark, label)
        self.pages = LivePages(spark, f"{self.run}/pages", fetcher, prepare, **limits)
        self.visited = C.crawl(spark, seeds, None, None, f"{self.run}/visited", reach=self.pages.reach)
        self.fetch = self.pages.fetched()
        self.links = self.pages.links()


def request_seeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted request lines as crawl seeds ordered by ``seq``."""
    return accepted_requests(spark, tables_dir).select(
        "task", "url_key", "url", "depth", F.col("user"), F.col("seq").alias("ord"))


def request_crawl(spark: SparkSession, tables_dir: str) -> CrawlRun:
    return CrawlRun(spark, tables_dir, request_seeds(spark, tables_dir), "crawl")


def crawl_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs the crawl admits and fetches, with the winning request."""
    return request_crawl(spark, tables_dir).fetched().select(
        "task", "url_key", "url", "depth_left", F.col("user"), F.col("ord").alias("seq"))


def crawl_visited(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every admitted pair with its fetch outcome, failures included.

    The table is written after the page documents and postings that it covers, so a
    pair that it lists as fetched can be searched.
    """
    return index_crawl(request_crawl(spark, tables_dir))


def index_crawl(run: CrawlRun) -> DataFrame:
    """Write a crawl's page documents, their postings and then its visited table, which is returned."""
    docs = write_documents(page_documents_of(run), f"{run.run}/page_docs")
    build_postings(docs).write.parquet(f"{run.run}/postings")
    run.visited.select("task", "url_key", "depth_left", F.col("ord").alias("seq"), "status") \
        .write.parquet(f"{run.run}/visited_pairs")
    return run.spark.read.parquet(f"{run.run}/visited_pairs")


def live_crawl(spark: SparkSession, seeds: DataFrame, fetcher: Fetcher, prepare=None, **limits) -> DataFrame:
    """Crawl through ``fetcher`` and index the pages; returns every call made:
    ``url_key, attempt, host, status, started_at``."""
    run = LiveCrawlRun(spark, seeds, fetcher, prepare=prepare, **limits)
    index_crawl(run)
    return run.pages.calls().select("url_key", "attempt", "host", "status", "started_at")


def crawl_frontier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What to crawl next: per task, the linked pages that the depth limit left out."""
    run = request_crawl(spark, tables_dir)
    return C.frontier(run.visited, run.links, run.fetch)


def crawl_depth_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crawled pairs counted by the depth they had left when admitted."""
    return (crawl_snapshot(spark, tables_dir).groupBy("depth_left")
            .agg(F.count(F.lit(1)).alias("pairs")))


def cross_task_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crawled pages collected in more than one task."""
    return (crawl_snapshot(spark, tables_dir).groupBy("url_key")
            .agg(F.count_distinct("task").alias("n_tasks"),
                 F.array_sort(F.collect_set("task")).alias("tasks"))
            .filter(F.col("n_tasks") >= 2))


def link_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests that each fetched first visit with depth left makes for its links."""
    visits = first_visits(accepted_requests(spark, tables_dir))
    fetch = P.latest_snapshots(read_table(spark, tables_dir, "page_snapshots"))
    ok = fetch.filter(F.col("status") == P.STATUS_OK).select("snapshot_id", "url", "html")
    links = P.page_links(H.page_nodes(ok))
    admitted = (visits
                .join(fetch.select(F.col("url").alias("url_key"), "snapshot_id", "status"),
                      "url_key")
                .withColumn("ord", F.col("seq")))
    return C.link_requests(admitted, links).select(
        "task", "parent_key", "pos", "url", "depth", F.col("user"), F.col("ord").alias("seq"))


def page_rows(run: CrawlRun) -> DataFrame:
    """Fetched pairs of a crawl as store rows that name their page, ``snapshot_id``, in place of its text."""
    return run.fetched().select("task", F.col("url").alias("id"), F.lit("page").alias("kind"), "url",
                                F.col("user"), F.col("ord").alias("seq"), "snapshot_id")


def with_page_texts(run: CrawlRun, rows: DataFrame) -> DataFrame:
    """Store documents of `page_rows`, with each snapshot's title and extracted main text.

    A page has a document in every task that reached it.  Its text is shuffled once for them
    all, and their rows lie side by side, where a written table takes the text up about once.
    """
    ids = run.fetched().select("snapshot_id").distinct()
    pages = run.fetch.join(ids, "snapshot_id", "left_semi").select("snapshot_id", "url", "html")
    extracted = (extract_pages(run.spark, pages).select("snapshot_id", "title", "content")
                 .dropDuplicates(["snapshot_id"]))  # a snapshot may be given twice
    return (rows.join(shuffled(extracted), "snapshot_id", "left")
            .select("task", "id", "kind", "url", F.lit(None).cast("string").alias("file"), "title", "content",
                    F.col("user"), "seq"))


def page_documents_of(run: CrawlRun) -> DataFrame:
    """Fetched pairs of a crawl as page documents: keyed by the winner's URL
    (fragment kept), with the snapshot's title and extracted main text.  A pair has one winner, so no key repeats."""
    return with_page_texts(run, page_rows(run))


def write_documents(docs: DataFrame, path: str) -> DataFrame:
    """Write page documents and read them back.

    A page that many tasks hold has many equal texts.  A large dictionary keeps each of them once per row group.
    """
    docs.write.option("parquet.dictionary.page.size", 64 << 20).parquet(path)
    return docs.sparkSession.read.parquet(path)


def page_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crawled pages shaped as store documents; the table is written."""
    run = request_crawl(spark, tables_dir)
    return write_documents(page_documents_of(run), f"{run.run}/page_docs")


def document_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page and file documents in one table and key space, not deduplicated."""
    pages = page_documents(spark, tables_dir)
    files = file_document_rows(decoded_doc_events(spark, tables_dir))
    return D.union_documents(pages, files)


def blocklist_cleanup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crawled pages whose URL contains a blocklist entry, with the entries: they leave the store.

    The document table and the postings of the other pages are written.
    """
    folder = new_run_dir(spark, "blocklist-cleanup")
    docs = page_documents(spark, tables_dir)
    covered = contained_entries(docs, "id", read_table(spark, tables_dir, "blocklist_entries"), "entry")
    docs.join(covered, "id", "left_anti").select(*D.DOC_COLUMNS).write.parquet(f"{folder}/page_docs")
    build_postings(spark.read.parquet(f"{folder}/page_docs")).write.parquet(f"{folder}/postings")
    return docs.select("task", "id").join(covered, "id").select("task", "id", "entries")


def page_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored pages kept fresh: each admitted request fetches its page as it stood on arrival.

    A success replaces the pair's page whole; a failure leaves it and is written down with
    its status.  The newest pages are written with their main text, and only they have
    postings.  ``fetches`` counts the successes.
    """
    folder = new_run_dir(spark, "page-refresh")
    snaps = read_table(spark, tables_dir, "page_snapshots")
    outcomes = snaps.select("snapshot_id", P.fetch_status(F.col("http_status"), F.col("html")).alias("status"))
    (as_of(recrawl_expired(spark, tables_dir), snaps.select(F.col("url").alias("url_key"), "fetched_at", "snapshot_id"),
           "url_key", "arrived_at", "fetched_at", "snapshot_id")
     .join(outcomes, "snapshot_id", "left").withColumn("status", F.coalesce("status", F.lit("missing")))
     .write.parquet(f"{folder}/fetches"))
    fetched = spark.read.parquet(f"{folder}/fetches").filter(F.col("status") == P.STATUS_OK)
    newest = (fetched.groupBy("task", "url_key")
              .agg(F.max(F.struct("arrived_at", "seq", "url", F.col("user"), "snapshot_id")).alias("w"),
                   F.count("*").alias("fetches"))
              .select("task", "url_key", "w.url", "w.user", "w.seq", "w.snapshot_id", "fetches"))
    newest.write.parquet(f"{folder}/newest")
    newest = spark.read.parquet(f"{folder}/newest")
    pages = snaps.join(newest.select("snapshot_id").distinct(), "snapshot_id", "left_semi")
    (newest.join(extract_pages(spark, pages.select("snapshot_id", "url", "html")).drop("url"), "snapshot_id", "left")
     .select("task", "url_key", F.col("url").alias("id"), F.lit("page").alias("kind"), "url",
             F.lit(None).cast("string").alias("file"), "title", "content", F.col("user"), "seq", "snapshot_id", "fetches")
     .write.parquet(f"{folder}/page_docs"))
    docs = spark.read.parquet(f"{folder}/page_docs")
    build_postings(docs).write.parquet(f"{folder}/postings")
    return docs.select("task", "url_key", "id", "snapshot_id", "title", F.col("user"), "seq", "fetches")


def activity_to_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Polled activity to crawl requests, the crawl over snapshots, and page
    documents: request lines, the visited table and documents are written."""
    lines = activity_poll_rows(spark, tables_dir)
    seeds = lines.select("task", url_key(F.col("url")).alias("url_key"), "url", "depth",
                         F.col("user"), F.struct("response_id", "pos").alias("ord"))
    run = CrawlRun(spark, tables_dir, seeds, "activity-crawl")
    lines.select("response_id", "pos", "line").write.parquet(f"{run.run}/request_lines")
    write_documents(page_documents_of(run).withColumn("seq", F.lit(None).cast("bigint")), f"{run.run}/page_docs")
    return run.fetched().select("task", "url_key", "url", "depth_left", F.col("user"))
