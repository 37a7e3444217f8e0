"""Cleaning a corpus for language-model training, stage by stage.

Each stage takes (spark, docs, tables_dir) and works on what the one before kept.  `run`
writes every stage's result to the shared work folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tasktrail.llm import bpe, decontamination, jobs, near_duplicates, quality, secrets
from tasktrail.session import new_run_dir


def _set_aside(docs: DataFrame, name: str) -> tuple[DataFrame, list[Column]]:
    """`docs` with a column called `name` out of the way, and the columns that bring `docs` back."""
    held = name
    while held in docs.columns:
        held += "_"
    return docs.withColumnRenamed(name, held), [F.col(held if c == name else c).alias(c) for c in docs.columns]


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose chance of being good is under 0.3; null texts count as empty."""
    model = jobs.quality_model(spark, docs, tables_dir)
    free, columns = _set_aside(docs, "quality")
    return quality.score_quality(free, model).where("quality >= 0.3").select(*columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies (five-word shingles, 0.8).

    Documents without words have no copies.  Of rows with the same doc_id one stays.
    """
    dropped = near_duplicates.near_duplicates(docs).where("not kept").select("doc_id")
    kept = docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():  # the usual case, told from the ids alone
        return kept
    return kept.join(repeated, "doc_id", "left_anti").select(*docs.columns).union(
        kept.join(repeated, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id"]))


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a passage of the benchmark; empty and null texts contain none."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    free, columns = _set_aside(docs, "benchmark_items")
    return decontamination.find_benchmark_passages(free, benchmark).where("size(benchmark_items) = 0").select(*columns)


def redact(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark; null texts stay null."""
    return secrets.redact_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add each document's token ids and their number; null and empty texts have none."""
    return bpe.encode_texts(docs, jobs.tokenizer_file())


STAGES = [
    ("quality", keep_good_texts),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark passages", drop_benchmark_texts),
    ("secrets", redact),
    ("tokens", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; returns the encoded documents that were kept."""
    folder = new_run_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
