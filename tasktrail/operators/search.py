"""Task-scoped full-text search over the term index.

A request is ``query~task``.  By default only the query's first word is
searched.  Expansion adds stored suggestions for that word, each searched
on its own.  A document matches when it is in the request's task and holds
a query token; its score is the sum over distinct matched tokens of
``sqrt(tf) * (1 + ln(N / (df + 1))) / sqrt(dl)``, and each request keeps
its ten best documents by score (rounded to 6 places) descending, then id.

Many requests share a query (popular words, repeated voice searches), so the
index is searched once per distinct ``(task, query tokens)`` and the hits
are joined back to the requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tasktrail.functions.columns import shuffled
from tasktrail.functions.text import first_word, tokens
from tasktrail.operators import index as I

DEFAULT_K = 10


def decode_searches(raw: DataFrame) -> DataFrame:
    """Split ``args`` on '~' after dropping trailing empty fields.

    With two or more fields, ``query`` is the first and ``task`` the second;
    the rest is ignored.  Otherwise both are null and ``reason`` is
    ``no_task``.  ``first_word`` is the query before its first space.
    """
    parts = F.split(F.expr("rtrim('~', args)"), "~", -1)
    ok = F.size(parts) >= 2
    return raw.select(
        "request_id", "requested_at", "userid", "args",
        F.when(ok, F.get(parts, 0)).alias("query"),
        F.when(ok, F.get(parts, 1)).alias("task"),
        F.when(ok, first_word(F.get(parts, 0))).alias("first_word"),
        F.when(~F.coalesce(ok, F.lit(False)), F.lit("no_task")).alias("reason"))


def expand_queries(requests: DataFrame, suggestions: DataFrame, limit: int) -> DataFrame:
    """Variant 0 is the first word; variants ``pos + 1`` are the stored
    suggestions for exactly that word with ``pos < limit - 1``.

    The suggestion table is joined by term; Catalyst broadcasts it when its
    size on disk is under the broadcast threshold and shuffles otherwise.
    """
    base = requests.select("request_id", F.lit(0).alias("variant"),
                           F.col("first_word").alias("query"), "task")
    if limit <= 1:
        return base
    sugg = suggestions.filter(F.col("pos") < limit - 1).select(
        F.col("term"), "pos", "suggestion")
    extra = (requests.select("request_id", "first_word", "task")
             .join(sugg, F.col("first_word") == F.col("term"))
             .select("request_id", (F.col("pos") + 1).alias("variant"),
                     F.col("suggestion").alias("query"), "task"))
    return base.unionByName(extra).withColumn("variant", F.col("variant").cast("int"))


def query_tokens(queries: DataFrame, text_col: str) -> DataFrame:
    """Adds ``qtok``: the sorted distinct tokens of ``text_col``."""
    return queries.withColumn(
        "qtok", F.array_sort(F.array_distinct(tokens(F.col(text_col)))))


def asked_postings(queries: DataFrame, text_col: str, postings: DataFrame,
                   docs: DataFrame) -> DataFrame:
    """Weighted postings of the terms that ``queries`` ask for, and of no others.

    Postings are filtered by term before statistics are computed, so a few searches
    never weigh the whole index.  A term keeps all its postings, hence its exact weight.
    """
    terms = queries.select(F.explode(tokens(F.col(text_col))).alias("term")).distinct()
    asked = postings.join(terms, "term", "left_semi")
    return I.weighted_postings(asked, I.term_statistics(asked, docs))


def _distinct_queries(queries: DataFrame) -> DataFrame:
    return (queries.select("task", "qtok").filter(F.size("qtok") > 0).distinct())


def match_queries(queries: DataFrame, wpostings: DataFrame) -> DataFrame:
    """Documents of each distinct ``(task, qtok)`` holding a query token,
    with ``matched`` distinct tokens and the summed ``raw_score``."""
    terms = _distinct_queries(queries).select("task", "qtok", F.explode("qtok").alias("term"))
    return (terms.join(shuffled(wpostings.select("term", "task", "id", "weight")), ["task", "term"])
            .groupBy("task", "qtok", "id")
            .agg(F.count(F.lit(1)).cast("int").alias("matched"),
                 F.sum("weight").alias("raw_score")))


def rank_matches(matches: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Top ``k`` per ``(task, qtok)`` by rounded score desc, then id.

    ``row_number() <= k`` plans as a window group limit, which keeps only
    ``k`` rows per query on each partition before the shuffle.
    """
    scored = matches.withColumn("score", F.round("raw_score", 6))
    w = Window.partitionBy("task", "qtok").orderBy(F.desc("score"), F.asc("id"))
    return (scored.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select("task", "qtok", F.col("rank").cast("int"), "id", "score"))


def search(queries: DataFrame, wpostings: DataFrame, text_col: str,
           k: int = DEFAULT_K) -> DataFrame:
    """Hits for each query row: its columns plus ``rank, id, score``."""
    q = query_tokens(queries, text_col)
    hits = rank_matches(match_queries(q, wpostings), k)
    return q.join(shuffled(hits), ["task", "qtok"]).drop("qtok")


def term_match(queries: DataFrame, wpostings: DataFrame, text_col: str) -> DataFrame:
    """Every (query row, matching document) with ``matched`` token count."""
    q = query_tokens(queries, text_col)
    m = match_queries(q, wpostings)
    return q.join(shuffled(m), ["task", "qtok"]).drop("qtok")


def with_documents(hits: DataFrame, docs: DataFrame) -> DataFrame:
    """Hits with their documents' user and content."""
    return (hits.join(shuffled(docs.select("task", "id", F.col("user"), "content")), ["task", "id"])
            .select("request_id", "rank", "id", "score", "task", F.col("user"), "content"))


def hit_counts(requests: DataFrame, hits: DataFrame) -> DataFrame:
    """Rows returned per request, 0 to ``k``; ``answer`` is the count or 'no'."""
    per = hits.groupBy("request_id").agg(F.count(F.lit(1)).alias("hits"))
    return (requests.select("request_id").join(shuffled(per), "request_id", "left")
            .select("request_id", F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits"))
            .withColumn("answer", F.when(F.col("hits") == 0, F.lit("no"))
                        .otherwise(F.col("hits").cast("string"))))


def zero_hit_queries(requests: DataFrame, hits: DataFrame) -> DataFrame:
    """Per ``(task, first_word)``, how often it was asked when none of its requests hit."""
    per = hits.groupBy("request_id").agg(F.count(F.lit(1)).alias("hits"))
    return (requests.join(shuffled(per), "request_id", "left")
            .groupBy("task", "first_word")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.max(F.coalesce("hits", F.lit(0))).alias("_most"))
            .filter(F.col("_most") == 0)
            .drop("_most"))


def popular_queries(requests: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Per task, the ``k`` most requested lower-cased first words."""
    counts = (requests.filter(F.col("first_word") != "")
              .groupBy("task", F.lower("first_word").alias("word"))
              .agg(F.count(F.lit(1)).alias("requests")))
    w = Window.partitionBy("task").orderBy(F.desc("requests"), F.asc("word"))
    return (counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("task", F.col("rank").cast("int"), "word", "requests"))


def suggest_queries(requests: DataFrame, k: int = 8) -> DataFrame:
    """``term, pos, suggestion, requests``: per searched first word, the ``k`` most asked texts it begins.

    ``requests`` has ``query`` and ``first_word``.  Texts are lower-cased queries with single
    spaces.  Requests are counted per text first.  A text then meets the terms through its
    prefixes, of the lengths that terms have, and each partition keeps only its best ``k`` per
    term before terms are shuffled, so a common prefix never gathers in one task.
    """
    text = F.trim(F.regexp_replace(F.lower("query"), r"[ \t\n\r\f\x0B]+", " "))
    asked = requests.groupBy(text.alias("suggestion")).agg(F.count("*").alias("requests"))
    terms = (requests.filter(F.col("first_word") != "").select(F.col("first_word").alias("term")).distinct()
             .withColumn("prefix", F.lower("term")))
    lengths = terms.agg(F.sort_array(F.collect_set(F.length("prefix"))).alias("lengths"))
    begun = (asked.join(F.broadcast(lengths))  # one row, with a number per length of a word
             .select("suggestion", "requests", F.explode(F.filter("lengths", lambda n: n < F.length("suggestion"))).alias("n"))
             .select("suggestion", "requests", F.expr("left(suggestion, n)").alias("prefix")))
    best = Window.partitionBy("prefix").orderBy(F.desc("requests"), "suggestion")
    ranked = (begun.join(terms.select("prefix").distinct(), "prefix", "left_semi")
              .withColumn("pos", F.row_number().over(best) - 1).filter(F.col("pos") < k))
    return terms.join(ranked, "prefix").select("term", F.col("pos").cast("int").alias("pos"), "suggestion", "requests")
