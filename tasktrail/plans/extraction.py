"""Batch jobs exposing each stage of main-content extraction over all fetched pages.

Each stage job runs the stages before it; ``page_extraction`` runs them all
and is what the crawl uses to fill page documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasktrail.operators import extract as X
from tasktrail.operators import html_nodes as H
from tasktrail.operators import pages as P
from tasktrail.plans.pages import imported_pages, snapshots


# The columns of the stages that return a node table.
_NODE_COLUMNS = [*H.NODE_SCHEMA.names, "tl", "tc", "te", "tx"]


def _pruned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.prune_boilerplate(H.page_nodes(P.fetched_pages(snapshots(spark, tables_dir))))


def boilerplate_prune(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Node table after unlikely subtrees go and text-only divs become paragraphs."""
    return _pruned(spark, tables_dir).filter(F.col("alive")).select(*_NODE_COLUMNS)


def block_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per element: text length, comma pieces, link density, class weight, counts."""
    return X.block_features(_pruned(spark, tables_dir))


def _chosen(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.chosen_blocks(_pruned(spark, tables_dir))


def block_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate blocks with their density-scaled scores."""
    return (_chosen(spark, tables_dir).filter(F.col("score").isNotNull())
            .select("page_key", "node_id", "parent_id", "tag", "score"))


def best_block(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page's winning block, or its body."""
    return (_chosen(spark, tables_dir).filter(F.col("tag") == X.ROOT)
            .select("page_key", "top_id", "top_score", "top_parent", "is_body"))


def main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page's winning block and qualifying siblings as text."""
    return (X.with_block_text(_chosen(spark, tables_dir)).groupBy("page_key")
            .agg(X.joined_blocks().alias("content")))


def _cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.clean_article(X.article_nodes(_chosen(spark, tables_dir)).drop(*X.FEATURES, *X.CHOICE))


def article_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article nodes after forms, embeds and spurious headings are removed."""
    return _cleaned(spark, tables_dir).filter(F.col("alive")).select(*_NODE_COLUMNS)


def junk_block_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article nodes after thin or link-heavy tables, lists and divs are removed."""
    return X.drop_junk_blocks(_cleaned(spark, tables_dir)).filter(F.col("alive")).select(*_NODE_COLUMNS)


def article_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The absolute URLs of the links left in each cleaned article, in order."""
    return (X.drop_junk_blocks(_cleaned(spark, tables_dir)).groupBy("page_key")
            .agg(X.links_left().alias("links")).filter(F.size("links") > 0))


def extract_pages(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """``snapshot_id, url, title, content, links, status`` for ``pages``
    (``snapshot_id, url, html``)."""
    nodes = X.reliable_checkpoint(H.page_nodes(pages))
    extracted = X.extract_content(nodes)
    titles = P.titles(nodes)
    return (pages.select("snapshot_id", "url")
            .join(titles.withColumnRenamed("page_key", "snapshot_id"), "snapshot_id", "left")
            .join(extracted.withColumnRenamed("page_key", "snapshot_id"), "snapshot_id", "left")
            .select("snapshot_id", "url", "title", "content", "links", "status"))


def page_extraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title, main text and article links of every fetched page."""
    return extract_pages(spark, P.fetched_pages(snapshots(spark, tables_dir)))


def extract_downloads(spark: SparkSession, downloads: DataFrame) -> DataFrame:
    """`extract_pages` of raw downloads: charset and base address come from the pages themselves."""
    pages = imported_pages(spark, downloads)
    return extract_pages(spark, pages.select(F.col("download_id").alias("snapshot_id"), F.col("base").alias("url"), "html"))
