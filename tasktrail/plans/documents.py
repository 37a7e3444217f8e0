"""Batch jobs over file events, the document store and its term index."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasktrail.operators import documents as D
from tasktrail.operators import index as I
from tasktrail.operators import similarity as S
from tasktrail.session import new_run_dir
from tasktrail.sources.tables import read_table

# File events arriving before this instant form the current store; the rest
# are the batch applied to it.
DEFAULT_SPLIT = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def decoded_doc_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.decode_doc_events(read_table(spark, tables_dir, "file_events"))


def doc_event_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct file event with its fields or its reject reason."""
    return decoded_doc_events(spark, tables_dir).select(
        "seq", "filename", "task", "user", "content", "reason")


def file_document_rows(events: DataFrame) -> DataFrame:
    """Accepted file documents (non-empty id) of decoded events."""
    return D.file_documents(events).filter(F.col("reason").isNull()).drop("reason")


def file_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted file events shaped as store documents, one per event."""
    return file_document_rows(decoded_doc_events(spark, tables_dir)).select(
        "seq", "task", "id", "kind", "url", "file", "title", "content", "user")


def file_store_of(events: DataFrame) -> DataFrame:
    """The document store that file events produce: latest ``seq`` per key."""
    return D.upsert_documents(None, file_document_rows(events))


def file_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole file-event feed applied to an empty store."""
    return file_store_of(decoded_doc_events(spark, tables_dir))


def _split(spark: SparkSession, tables_dir: str, split: dt.datetime):
    events = decoded_doc_events(spark, tables_dir)
    early = events.filter(F.col("arrived_at") < F.lit(split))
    late = events.filter(~(F.col("arrived_at") < F.lit(split)))
    return early, late


def document_upsert(spark: SparkSession, tables_dir: str,
                    split: dt.datetime = DEFAULT_SPLIT) -> DataFrame:
    """The store of events before ``split`` with the later events applied.

    The new version is written to a fresh folder, never over the one read.
    """
    early, late = _split(spark, tables_dir, split)
    run = new_run_dir(spark, "document-upsert")
    file_store_of(early).write.parquet(f"{run}/docs-v0")
    current = spark.read.parquet(f"{run}/docs-v0")
    updated = D.upsert_documents(current, file_document_rows(late))
    updated.write.parquet(f"{run}/docs-v1")
    return spark.read.parquet(f"{run}/docs-v1").select(*D.FILE_STORE_COLUMNS)


def index_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings of the file store; postings and term statistics are written."""
    run = new_run_dir(spark, "index-build")
    docs = file_store(spark, tables_dir)
    docs.write.parquet(f"{run}/docs")
    docs = spark.read.parquet(f"{run}/docs")
    I.build_postings(docs).write.parquet(f"{run}/postings")
    postings = spark.read.parquet(f"{run}/postings")
    I.term_statistics(postings, docs).write.parquet(f"{run}/stats")
    return postings


def term_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store-wide ``N``, per-term ``df`` and ``idf``."""
    docs = file_store(spark, tables_dir)
    return I.term_statistics(I.build_postings(docs), docs)


def top_terms_per_task(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each task's ten heaviest terms by total tf times idf."""
    docs = file_store(spark, tables_dir)
    postings = I.build_postings(docs)
    return I.top_terms_per_task(postings, I.term_statistics(postings, docs))


def index_incremental_update(spark: SparkSession, tables_dir: str,
                             split: dt.datetime = DEFAULT_SPLIT) -> DataFrame:
    """Apply the events after ``split`` to the index built before it.

    Only replaced or new documents are re-tokenized; their old postings are
    dropped.  Documents are written before postings, each version to a new
    folder.
    """
    early, late = _split(spark, tables_dir, split)
    run = new_run_dir(spark, "index-update")
    file_store_of(early).write.parquet(f"{run}/docs-v0")
    docs0 = spark.read.parquet(f"{run}/docs-v0")
    I.build_postings(docs0).write.parquet(f"{run}/postings-v0")
    postings0 = spark.read.parquet(f"{run}/postings-v0")
    D.upsert_documents(docs0, file_document_rows(late)).write.parquet(f"{run}/docs-v1")
    docs1 = spark.read.parquet(f"{run}/docs-v1")
    changed = docs1.join(docs0.select("task", "id", "seq"), ["task", "id", "seq"],
                         "left_anti")
    I.replace_postings(postings0, changed).write.parquet(f"{run}/postings-v1")
    return spark.read.parquet(f"{run}/postings-v1")


def duplicate_file_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored files whose content exactly equals another's."""
    return S.exact_duplicates(file_store(spark, tables_dir))


def near_duplicate_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of stored files with nearly the same text."""
    return S.near_duplicates(file_store(spark, tables_dir))


def task_summary_of(docs: DataFrame) -> DataFrame:
    return (docs.groupBy("task")
            .agg(F.count_if(F.col("kind") == "page").alias("pages"),
                 F.count_if(F.col("kind") == "file").alias("files"),
                 F.count_distinct(F.col("user")).alias("users")))


def task_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page documents, file documents and distinct users per task."""
    return task_summary_of(file_store(spark, tables_dir))


def upload_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest upload per ``userid_filename``; bodies are archived, not indexed."""
    uploads = D.decode_uploads(read_table(spark, tables_dir, "upload_bodies"))
    run = new_run_dir(spark, "upload-archive")
    D.archive_uploads(None, uploads).write.parquet(f"{run}/archive")
    return spark.read.parquet(f"{run}/archive")
