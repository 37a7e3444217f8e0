"""Crawl requests: decoding the line feed, the typed feeds, and the seen-set rule.

A crawl request is ``url depth task user``.  It arrives as a text line on the
request feed, as a polled activity event, or as a web-form submission; all
three become the typed schema ``(url, depth INT, task, user)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasktrail.functions.urls import host_of, url_key

DEFAULT_DEPTH = 3

# Reject reasons of the line decoder, in the order they are tested.
REASON_FIELDS = "fields"
REASON_DEPTH = "depth"
REASON_NEGATIVE = "negative"

_DECIMAL_INT = r"^[+-]?[0-9]+\z"


def decode_requests(raw: DataFrame) -> DataFrame:
    """Decode ``url_requests(seq, arrived_at, line)``, one row per distinct ``seq``.

    Trailing spaces are dropped, then the line is split on every single space;
    inner empty fields count.  Exactly four fields are needed (reason
    ``fields``), depth must be a base-10 32-bit integer (``depth``) and not
    negative (``negative``).  Accepted rows have a null ``reason``; rejected
    rows keep ``line`` with null fields.  Nothing is trimmed or case-folded.
    """
    # Rows sharing a seq are copies of one message: a whole-row distinct keeps
    # one, as a hash aggregate rather than a sort-based first-row pick.
    return decode_lines(raw.select("seq", "arrived_at", "line").distinct())


def decode_lines(rows: DataFrame) -> DataFrame:
    """`decode_requests` row by row, copies included, as a stream needs it."""
    parts = F.split(F.rtrim(F.col("line")), " ", -1)
    return (rows
            .select("seq", "arrived_at", "line", parts.alias("_p"))
            .withColumn("_depth", F.when(F.get(F.col("_p"), 1).rlike(_DECIMAL_INT),
                                         F.get(F.col("_p"), 1).try_cast("int")))
            .withColumn("reason", _reason(F.col("line"), F.col("_p"), F.col("_depth")))
            .select(
                "seq", "arrived_at", "line",
                _if_ok(F.get(F.col("_p"), 0)).alias("url"),
                _if_ok(F.col("_depth")).alias("depth"),
                _if_ok(F.get(F.col("_p"), 2)).alias("task"),
                _if_ok(F.get(F.col("_p"), 3)).alias("user"),
                _if_ok(url_key(F.get(F.col("_p"), 0))).alias("url_key"),
                "reason"))


def _reason(line: Column, parts: Column, depth: Column) -> Column:
    return (F.when(line.isNull() | (F.size(parts) != 4), F.lit(REASON_FIELDS))
            .when(depth.isNull(), F.lit(REASON_DEPTH))
            .when(depth < 0, F.lit(REASON_NEGATIVE)))


def _if_ok(c: Column) -> Column:
    return F.when(F.col("reason").isNull(), c)


def accepted(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("reason").isNull())


def winner_struct(*order: Column) -> Column:
    """Struct whose minimum is the winning request: highest depth, then
    lowest seq, then smallest url, then smallest user."""
    return F.struct((-F.col("depth")).alias("neg_depth"), F.col("seq"), F.col("url"),
                    F.col("user"), *order)


def first_visits(requests: DataFrame) -> DataFrame:
    """The seen-set rule: one winning request per ``(task, url_key)``.

    The winner has the highest depth, then lowest seq, url and user.  It is an
    aggregate (not a window) so a hot pair is reduced map-side before the
    shuffle instead of sorting all of its rows in one task.
    """
    w = (requests
         .groupBy("task", "url_key")
         .agg(F.min(winner_struct(F.col("arrived_at"))).alias("w")))
    return w.select("task", "url_key", F.col("w.url").alias("url"),
                    (-F.col("w.neg_depth")).cast("int").alias("depth"),
                    F.col("w.user").alias("user"), F.col("w.seq").alias("seq"),
                    F.col("w.arrived_at").alias("arrived_at"))


def host_request_skew(requests: DataFrame) -> DataFrame:
    """Requests, distinct tasks and share of all requests per host of ``url_key``."""
    total = requests.select(F.count(F.lit(1))).scalar()
    return (requests
            .withColumn("host", host_of(F.col("url_key")))
            .groupBy("host")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_distinct("task").alias("tasks"))
            .withColumn("share", F.col("requests") / total))


def approx_distinct_urls_per_task(requests: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Distinct ``url_key`` count per task from mergeable HLL sketches.

    A sketch is a few KB whatever the task's size, and partial sketches are
    merged after the shuffle, so a hot task never gathers its keys in one
    place.  ``lg_config_k=12`` gives about 1.6% relative standard error; small
    counts are kept exactly in the sketch's list mode.
    """
    return (requests
            .groupBy("task")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("url_key", lg_config_k))
                 .cast("double").alias("estimate")))


def expire_visited(visited: DataFrame, now: Column, ttl_seconds: int,
                   time_col: str = "visited_at") -> DataFrame:
    """Forget seen-set entries, key by key, whose visit is not after ``now - ttl``."""
    cutoff = now - F.make_interval(secs=F.lit(ttl_seconds))
    return visited.filter(F.col(time_col) > cutoff)


def recrawl_admissions(requests: DataFrame, ttl_seconds: int,
                       checkpoint=None, prior: DataFrame | None = None) -> DataFrame:
    """Admit a request per ``(task, url_key)`` again once the last admission is
    at least ``ttl`` old; rows are taken in ``(arrived_at, seq)`` order.

    Admissions form a chain per key: the first row, then the first row at
    least ``ttl`` after it, and so on.  Each round admits, per key, the
    earliest row at or beyond the previous admission plus ``ttl`` - an
    aggregate with map-side reduction, so a hot key costs no more than any
    other.  Rounds stop when no key admits a row; their number is the longest
    chain, about the time span over ``ttl``.  ``prior`` (``task, url_key,
    last_at``) carries each key's last admission from earlier batches, so a
    stream continues its chains.  ``checkpoint`` cuts the lineage of the
    shrinking remainder between rounds.
    """
    ttl = F.make_interval(secs=F.lit(ttl_seconds))
    order = F.struct("arrived_at", "seq")
    rows = requests.select("task", "url_key", "seq", "arrived_at", "url", "depth",
                           F.col("user"))
    remaining = rows
    if prior is not None:
        remaining = (rows.join(prior.select("task", "url_key", "last_at"), ["task", "url_key"],
                               "left")
                     .filter(F.col("last_at").isNull()
                             | (F.col("arrived_at") >= F.col("last_at") + ttl))
                     .drop("last_at"))
    admitted_parts = []
    while True:
        frontier = (remaining.groupBy("task", "url_key")
                    .agg(F.min(order).alias("a"))
                    .select("task", "url_key", F.col("a.arrived_at").alias("last_at"),
                            F.col("a.seq").alias("last_seq")))
        if checkpoint is not None:
            frontier = checkpoint(frontier)
        admitted_parts.append(frontier.select("task", "url_key",
                                              F.col("last_seq").alias("seq")))
        remaining = (remaining.join(frontier, ["task", "url_key"])
                     .filter(F.col("arrived_at") >= F.col("last_at") + ttl)
                     .drop("last_at", "last_seq"))
        if checkpoint is not None:
            remaining = checkpoint(remaining)
        if remaining.isEmpty():
            break
    admitted = admitted_parts[0]
    for part in admitted_parts[1:]:
        admitted = admitted.unionByName(part)
    return rows.join(admitted, ["task", "url_key", "seq"], "left_semi")


def submissions_to_requests(subs: DataFrame, depth: int = DEFAULT_DEPTH) -> DataFrame:
    """Web-form submissions as typed requests; ``type``, ``summary`` and
    ``timestamp`` are dropped.  A missing field (null or the text
    ``undefined``) rejects the row with reason ``missing_field``."""
    def missing(c: str) -> Column:
        return F.col(c).isNull() | (F.col(c) == "undefined")

    reason = F.when(missing("uri") | missing("task") | missing("userid"),
                    F.lit("missing_field"))
    return subs.select(
        "sub_id", "received_at",
        F.col("uri").alias("url"), F.lit(depth).cast("int").alias("depth"),
        "task", F.col("userid").alias("user"), reason.alias("reason"))


def request_line(url: Column, depth: Column, task: Column, user: Column) -> Column:
    """The feed's text form ``url depth task user``."""
    return F.concat_ws(" ", url, depth.cast("string"), task, user)


def lines_out(requests: DataFrame) -> DataFrame:
    """Serialize typed requests to lines, refusing rows that would not decode back.

    A written line decodes to the same fields: url, task and user hold no
    space, url and user are non-empty, and url has no trailing space.
    """
    def has_space(c: str) -> Column:
        return F.col(c).contains(" ")

    reason = (F.when(F.col("url").isNull() | F.col("task").isNull() | F.col("user").isNull()
                     | F.col("depth").isNull(), F.lit("missing_field"))
              .when(has_space("url") | has_space("task") | has_space("user"), F.lit("space"))
              .when((F.col("url") == "") | (F.col("user") == ""), F.lit("empty_field"))
              .when(F.col("depth") < 0, F.lit("negative")))
    return requests.withColumn("reason", reason).withColumn(
        "line", F.when(F.col("reason").isNull(),
                       request_line(F.col("url"), F.col("depth"), F.col("task"), F.col("user"))))
