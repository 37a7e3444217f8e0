"""Every stage of the corpus pipeline on a small table with odd rows."""

from __future__ import annotations

import corpus_pipeline


def test_stages_on_odd_rows(spark, sf0001, tmp_path):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").limit(150)
    odd = docs.limit(1).selectExpr("-1L as doc_id", "null as text", "null as lang", "null as source", "null as n_chars")
    docs = docs.union(docs.limit(3)).union(odd).selectExpr("*", "'q' as quality", "1 as secrets", "2 as benchmark_items", "3 as clean")
    docs.write.parquet(f"{tmp_path}/0")
    docs = spark.read.parquet(f"{tmp_path}/0")
    columns, rows = docs.columns, docs.count()
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES, 1):
        stage(spark, docs, sf0001).write.parquet(f"{tmp_path}/{k}")
        docs = spark.read.parquet(f"{tmp_path}/{k}")
        assert docs.columns[:len(columns)] == columns or name == "tokens", name
        assert 0 < docs.count() <= rows, name
        rows = docs.count()
        assert docs.where("quality <> 'q' or secrets <> 1 or benchmark_items <> 2 or clean <> 3").isEmpty(), name
        if name == "near duplicates":
            assert docs.select("doc_id").distinct().count() == rows


def test_stages_on_an_empty_table(spark, sf0001):
    empty = spark.read.parquet(f"{sf0001}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES[1:]:
        assert stage(spark, empty, sf0001).count() == 0, name
