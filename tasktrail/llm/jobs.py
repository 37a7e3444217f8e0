"""Jobs of this package over a folder of `<table>.parquet` files: job(spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasktrail.llm import (bpe, collocations, decontamination, near_duplicates, neighbours, quality, repeated_passages,
                           repeated_phrases, secrets, token_files, whitening)
from tasktrail.session import new_run_dir


def tokenizer_file() -> str:
    """The byte-level tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of near copies, by 4-word shingles and a similarity of 0.8."""
    return near_duplicates.near_duplicates(_documents(spark, tables_dir), words=4, limit=0.8)


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, as checksums of both."""
    encoded = bpe.encode_texts(_documents(spark, tables_dir).select("doc_id", "text"), tokenizer_file())
    decoded = bpe.decode_tokens(encoded.drop("text"), tokenizer_file())
    return decoded.select("doc_id", "n_tokens", F.sha2("tokens", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the 400-byte strings that occur more than once, as a checksum."""
    found = repeated_passages.drop_repeated_passages(_documents(spark, tables_dir), length=400)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
                        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files, then read back each one's place and checksum."""
    path = new_run_dir(spark, "token-files")
    token_files.write_token_files(_documents(spark, tables_dir), path, tokenizer_file(), end_id=2)
    return (token_files.token_starts(spark, path).join(token_files.token_checksums(spark, path), "place")
            .select("doc_id", "start", "n_tokens", "ids_crc32"))


def quality_model(spark: SparkSession, docs: DataFrame, tables_dir: str) -> quality.QualityModel:
    """Fit quality on the labelled documents, one in five of which no fit ever sees."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    labels = (spark.read.parquet(f"{tables_dir}/labels.parquet").where(fold != 0)
              .select("doc_id", F.col("quality").alias("label"), (fold == 1).alias("calibrate")))
    return quality.fit_quality(docs, labels, calibrate="calibrate")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's chance of being good; held_out marks those no label was learnt from."""
    docs = _documents(spark, tables_dir).select("doc_id", "text")
    scored = quality.score_quality(docs, quality_model(spark, docs, tables_dir))
    return scored.select("doc_id", (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out"),
                         F.col("quality").alias("score"), (F.col("quality") >= 0.3).cast("int").alias("predicted"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets of every document: counts by kind, all spans, and a checksum of the known shapes."""
    found = secrets.find_secrets(_documents(spark, tables_dir).select("doc_id", "text"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    count = lambda kind: F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("bigint")
    return found.select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(joined(F.filter("secrets", lambda x: x["kind"] != "entropy")), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector, by cosine."""
    rows = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return neighbours.nearest(rows, rows.where("vec_id % 50 = 0"), k=5)


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with all benchmark items whose passages it contains."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    docs = _documents(spark, tables_dir).select("doc_id", "text")
    return decontamination.find_benchmark_passages(docs, benchmark).select("doc_id", "benchmark_items")


def language_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's 2,000 strongest collocations of two to five words."""
    phrases = collocations.frequent_phrases(_documents(spark, tables_dir))
    return collocations.collocations(phrases, top=2000).withColumnRenamed("label", "lang")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along the eight strongest directions of all, each with unit variance."""
    rows = whitening.finite_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), "embedding").select(
        "vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * 1024) + 100000).alias("x"))
    model = whitening.fit_whitening(rows, "x", components=8)
    if model is None:
        return spark.createDataFrame([], "vec_id bigint, component int, n bigint, deviation bigint, whitened double, "
                                         "explained double, identity_error double")
    shares = F.array(*(F.lit(float(v / model.total_variance)) for v in model.variances))
    return (whitening.whiten(rows, "x", model)
            .select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("bigint").alias("n"),
                    F.col("deviation").cast("bigint").alias("deviation"), "whitened",
                    F.get(shares, "place").alias("explained"), F.lit(model.identity_error).alias("identity_error")))


def repeated_phrase_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the runs of 20 words that stand earlier in the corpus."""
    found = repeated_phrases.drop_repeated_phrases(_documents(spark, tables_dir), length=20)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"), F.col("kept").alias("text"))
