"""The term index of the document store.

``postings(term, task, id, tf, dl)`` has one row per term and document:
``tf`` counts the term in the document and ``dl`` is the document's token
count.  Term statistics span all tasks: ``N`` documents in the store and
``df`` documents holding each term.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tasktrail.functions.columns import once, shuffled
from tasktrail.functions.text import tokens

POSTING_COLUMNS = ["term", "task", "id", "tf", "dl"]


def build_postings(docs: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Tokenize ``content`` and count each term of every document, one row per ``(task, id)``.

    ``also`` names further columns of the document to carry along.

    Terms are counted inside their row: equal ones lie side by side once sorted, and a term's
    count is the distance between the end of its run and the end of the run before.  So no
    task keeps a table of the terms of all its documents, and nothing is shuffled.
    """
    keys = ["task", "id", *also]
    toks = docs.select(*keys, once(F.array_sort(tokens(F.col("content")))).alias("_t"))
    n = F.size("_t")
    ends = F.filter(F.sequence(F.lit(1), n), lambda i: (i == n) | (F.get("_t", i) != F.get("_t", i - 1)))
    runs = toks.filter(n > 0).select(*keys, n.cast("bigint").alias("dl"), "_t", once(ends).alias("_ends"))
    counted = F.transform("_ends", lambda end, k: F.struct(
        F.get("_t", end - 1).alias("term"),
        (end - F.coalesce(F.get("_ends", k - 1), F.lit(0))).cast("bigint").alias("tf")))
    return (runs.select(*keys, "dl", once(counted).alias("_terms")).select(*keys, "dl", F.inline("_terms"))
            .select(*POSTING_COLUMNS, *also))


def idf(n_docs: Column, df: Column) -> Column:
    """Inverse document frequency ``1 + ln(N / (df + 1))``."""
    return F.lit(1.0) + F.ln(n_docs.cast("double") / (df + 1).cast("double"))


def term_statistics(postings: DataFrame, docs: DataFrame) -> DataFrame:
    """``df``, ``n_docs`` and ``idf`` per term; ``N`` counts every stored document."""
    n_docs = docs.select(F.count(F.lit(1))).scalar()
    return (postings.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
            .select("term", "df", n_docs.alias("n_docs"))
            .withColumn("idf", idf(F.col("n_docs"), F.col("df"))))


def weighted_postings(postings: DataFrame, stats: DataFrame) -> DataFrame:
    """Postings with each term's contribution to a document's score,
    ``sqrt(tf) * idf / sqrt(dl)``, computed once per index version."""
    return (shuffled(postings).join(stats.select("term", "idf"), "term")
            .withColumn("weight", F.sqrt("tf") * F.col("idf") / F.sqrt("dl")))


def replace_postings(current: DataFrame, changed_docs: DataFrame) -> DataFrame:
    """Postings after some documents were replaced: drop every posting of a
    changed ``(task, id)`` and add the postings of its new content."""
    keys = changed_docs.select("task", "id").distinct()
    kept = current.join(keys, ["task", "id"], "left_anti")
    return kept.select(*POSTING_COLUMNS).unionByName(build_postings(changed_docs))


def top_terms_per_task(postings: DataFrame, stats: DataFrame, k: int = 10) -> DataFrame:
    """Per task, the ``k`` terms with the largest total ``tf`` times ``idf``."""
    per = (postings.groupBy("task", "term").agg(F.sum("tf").alias("tf"))
           .join(shuffled(stats.select("term", "idf")), "term")
           .withColumn("weight", F.col("tf") * F.col("idf")))
    w = Window.partitionBy("task").orderBy(F.desc("weight"), F.asc("term"))
    return (per.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("task", F.col("rank").cast("int"), "term", "weight"))
