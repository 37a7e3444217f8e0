"""Page snapshots: fetch resolution, titles, links and the link graph.

Live fetching is replaced by a table of page snapshots.  A URL key is
fetched when its latest snapshot (by ``fetched_at``, then ``snapshot_id``)
has status 200 and markup.  Titles, anchors and category boxes come from
the node table of :mod:`tasktrail.operators.html_nodes`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tasktrail.functions.urls import host_of, url_key
from tasktrail.operators.subtrees import inside, subtree_text

STATUS_OK = "ok"

# Unicode white space, as Python's str.split() sees it.
_WS = r"(?U)\s+"
_EDGE_WS = r"^(?U)\s+|(?U)\s+$"


def fetch_status(http_status: Column, html: Column) -> Column:
    """'ok', 'timeout' (no status), or 'http_' plus the code."""
    return (F.when((http_status == 200) & html.isNotNull(), F.lit(STATUS_OK))
            .when(http_status.isNull(), F.lit("timeout"))
            .otherwise(F.concat(F.lit("http_"), http_status.cast("string"))))


def latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """The latest snapshot of each URL with its ``status``.

    The latest id per URL is found on narrow rows first; the markup is
    joined on afterwards, so the page bodies are shuffled at most once.
    """
    latest = (snapshots.groupBy("url")
              .agg(F.max(F.struct("fetched_at", "snapshot_id")).alias("m"))
              .select(F.col("m.snapshot_id").alias("snapshot_id")))
    return (snapshots.join(latest, "snapshot_id", "left_semi")
            .withColumn("status", fetch_status(F.col("http_status"), F.col("html"))))


def fetched_pages(snapshots: DataFrame) -> DataFrame:
    """Latest snapshots that count as fetched: ``snapshot_id, url, html``."""
    return (latest_snapshots(snapshots).filter(F.col("status") == STATUS_OK)
            .select("snapshot_id", "url", "html"))


def ok_snapshots(snapshots: DataFrame) -> DataFrame:
    """Every snapshot with status 200 and markup (not only the latest)."""
    return snapshots.filter((F.col("http_status") == 200) & F.col("html").isNotNull())


def resolve_fetch(keys: DataFrame, snapshots: DataFrame, key_col: str = "url_key") -> DataFrame:
    """``key_col, snapshot_id, status`` for each distinct key; 'missing' when no
    snapshot has that URL exactly."""
    latest = latest_snapshots(snapshots).select(
        F.col("url").alias(key_col), "snapshot_id", "status")
    return (keys.select(key_col).distinct().join(latest, key_col, "left")
            .select(key_col, "snapshot_id",
                    F.coalesce("status", F.lit("missing")).alias("status")))


def page_links(nodes: DataFrame) -> DataFrame:
    """Every ``a`` element with an ``href``, resolved, in document order:
    ``page_key, pos, href``.  Repeats stay."""
    w = Window.partitionBy("page_key").orderBy("node_id")
    return (nodes.filter((F.col("tag") == "a") & F.col("href").isNotNull())
            .select("page_key", "node_id", "href")
            .withColumn("pos", (F.row_number().over(w) - 1).cast("int"))
            .select("page_key", "pos", "href"))


def link_graph(pages: DataFrame, links: DataFrame) -> DataFrame:
    """Edges of fetched ``pages`` (``snapshot_id, url``): ``dst_fetched`` is true
    when the target's URL key is itself a fetched page."""
    srcs = pages.select("snapshot_id", F.col("url").alias("src_url"))
    edges = (links.withColumnRenamed("page_key", "snapshot_id")
             .join(srcs, "snapshot_id")
             .select(F.col("snapshot_id").alias("src_snapshot_id"), "pos", "src_url",
                     F.col("href").alias("dst_url"),
                     url_key(F.col("href")).alias("dst_key")))
    targets = pages.select(F.col("url").alias("dst_key"),
                           F.lit(True).alias("dst_fetched")).distinct()
    return (edges.join(targets, "dst_key", "left")
            .select("src_snapshot_id", "pos", "src_url", "dst_url", "dst_key",
                    F.coalesce("dst_fetched", F.lit(False)).alias("dst_fetched")))


def dangling_by_host(edges: DataFrame) -> DataFrame:
    """Per source host: links, links to unfetchable targets, and their share."""
    return (edges.groupBy(host_of(F.col("src_url")).alias("host"))
            .agg(F.count(F.lit(1)).alias("links"),
                 F.count_if(~F.col("dst_fetched")).alias("dangling"))
            .withColumn("share", (F.col("dangling") / F.col("links")).cast("double")))


def clean_text(text: Column) -> Column:
    """Runs of white space as one space, ends trimmed; null when empty."""
    t = F.regexp_replace(F.regexp_replace(text, _WS, " "), _EDGE_WS, "")
    return F.when(t != "", t)


def titles(nodes: DataFrame) -> DataFrame:
    """``page_key, title``: the first ``title`` element's cleaned text, or null."""
    first = (nodes.filter(F.col("tag") == "title")
             .groupBy("page_key").agg(F.min("node_id").alias("node_id")))
    text = subtree_text(nodes, first)
    return (nodes.select("page_key").distinct()
            .join(text, "page_key", "left")
            .select("page_key", clean_text(F.col("text")).alias("title")))


def categories(nodes: DataFrame, box_id: str = "mw-normal-catlinks") -> DataFrame:
    """``page_key, categories``: texts of ``a`` elements inside an ``li`` inside a
    ``ul`` inside the element whose id is ``box_id``, in document order."""
    parts = (nodes.withColumn("_in", inside(F.col("eid") == box_id))
             .withColumn("_in", inside(F.col("_in") & (F.col("tag") == "ul")))
             .withColumn("_in", inside(F.col("_in") & (F.col("tag") == "li"))))
    hits = parts.filter(F.col("_in") & (F.col("tag") == "a")).select("page_key", "node_id")
    texts = subtree_text(nodes, hits)
    found = (hits.join(texts, ["page_key", "node_id"], "left")
             .groupBy("page_key")
             .agg(F.transform(F.array_sort(F.collect_list(F.struct(
                 "node_id", F.regexp_replace(F.coalesce("text", F.lit("")), _EDGE_WS, "")
                 .alias("t")))), lambda s: s["t"]).alias("categories")))
    return (nodes.select("page_key").distinct()
            .join(found, "page_key", "left")
            .select("page_key", F.coalesce("categories", F.array().cast("array<string>"))
                    .alias("categories")))
