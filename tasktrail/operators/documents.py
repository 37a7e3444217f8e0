"""The keyed document store: file events, page documents, upserts and uploads.

The store holds one row per ``(task, id)``:
``task, id, kind, url, file, title, content, user, seq``.  Pages are keyed
by their URL (fragment kept), files by their name with whitespace removed.
A repeated key replaces the whole document; the row with the highest ``seq``
wins, so applying the same batch twice, or batches out of order, gives the
same store.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasktrail.functions import json as J
from tasktrail.functions.columns import once

DOC_COLUMNS = ["task", "id", "kind", "url", "file", "title", "content", "user", "seq"]
FILE_STORE_COLUMNS = ["task", "id", "file", "user", "content", "seq"]

# Every ASCII white-space character: space, tab, newline, carriage return,
# form feed, vertical tab.  Non-ASCII spaces stay in file names.
_ASCII_SPACE = r"[ \t\n\r\f\x0B]"


def decode_doc_events(raw: DataFrame, repeats: bool = False) -> DataFrame:
    """Decode ``file_events(seq, arrived_at, body)``, one row per distinct ``seq``.

    With ``repeats`` rows sent again stay, so a stream need not remember every body.

    Reasons, first failing only: ``json`` (null or not strict JSON),
    ``not_object``, ``no_filename`` and ``no_task`` (absent, null or not a
    string).  ``user`` and ``content`` are taken as sent; a numeric content
    becomes its JSON number text.  Extra keys are ignored.
    """
    v = F.col("_v")
    reason = (F.when(v.isNull(), F.when(J.is_json(F.col("body")), F.lit("not_object")).otherwise(F.lit("json")))
              .when(J.json_string(v["filename"]).isNull(), F.lit("no_filename"))
              .when(J.json_string(v["task"]).isNull(), F.lit("no_task")))
    ok = F.col("reason").isNull()
    rows = raw.select("seq", "arrived_at", "body")
    return ((rows if repeats else rows.distinct())
            .withColumn("_v", once(J.parse_object(
                F.col("body"), "filename variant, task variant, user string, content string")))
            .withColumn("reason", reason)
            .select("seq", "arrived_at", "body",
                    F.when(ok, J.json_string(v["filename"])).alias("filename"),
                    F.when(ok, J.json_string(v["task"])).alias("task"),
                    F.when(ok, J.as_written(F.col("body"), "user", v["user"])).alias("user"),
                    F.when(ok, J.as_written(F.col("body"), "content", v["content"])).alias("content"),
                    "reason"))


def file_rejects(decoded: DataFrame) -> DataFrame:
    """``seq, reason, body`` of decoded file events; accepted ones have no reason.

    Adds ``empty_id`` to the reasons: those of a name that is all white space.
    """
    no_id = F.regexp_replace("filename", _ASCII_SPACE, "") == ""
    return decoded.select("seq", F.coalesce("reason", F.when(no_id, F.lit("empty_id"))).alias("reason"), "body")


def file_documents(decoded: DataFrame) -> DataFrame:
    """Shape accepted file events as store documents.

    ``id`` and ``file`` are the file name with all ASCII white space removed;
    an empty id is rejected with reason ``empty_id``.  Content is stored raw.
    """
    file_id = F.regexp_replace(F.col("filename"), _ASCII_SPACE, "")
    return (decoded.filter(F.col("reason").isNull())
            .select("seq", "arrived_at", "task", file_id.alias("id"),
                    F.lit("file").alias("kind"), F.lit(None).cast("string").alias("url"),
                    file_id.alias("file"), F.lit(None).cast("string").alias("title"),
                    "content", F.col("user"),
                    F.when(file_id == "", F.lit("empty_id")).alias("reason")))


def upsert_documents(current: DataFrame | None, updates: DataFrame,
                     columns: list[str] = DOC_COLUMNS) -> DataFrame:
    """Apply ``updates`` to ``current``: per ``(task, id)`` the highest ``seq`` wins whole.

    Rows with equal ``seq`` are identical, so the result does not depend on
    batching, replays or arrival order.  The aggregate reduces map-side: a
    file re-sent many times never gathers in one task.
    """
    rows = updates.select(*columns)
    if current is not None:
        rows = current.select(*columns).unionByName(rows)
    rest = [c for c in columns if c not in ("task", "id", "seq")]
    best = F.max(F.struct(F.col("seq"), *[F.col(c) for c in rest])).alias("w")
    return (rows.groupBy("task", "id").agg(best)
            .select("task", "id", *[F.col(f"w.{c}").alias(c) for c in columns
                                    if c not in ("task", "id")])
            .select(*columns))


def union_documents(pages: DataFrame, files: DataFrame, also: list[str] | None = None) -> DataFrame:
    """Pages and files in one table and key space; a field one kind lacks is null.

    ``also`` names further columns to carry along.
    """
    return (pages.unionByName(files, allowMissingColumns=True)
            .select(*[F.col(c) for c in [*DOC_COLUMNS, *(also or [])]]))


def decode_uploads(raw: DataFrame) -> DataFrame:
    """Decode ``upload_bodies``; reasons ``json``, ``no_userid``, ``no_filename``."""
    v = F.col("_v")
    reason = (F.when(v.isNull(), F.lit("json"))
              .when(J.json_string(v["userid"]).isNull(), F.lit("no_userid"))
              .when(J.json_string(v["filename"]).isNull(), F.lit("no_filename")))
    ok = F.col("reason").isNull()
    return (raw.withColumn("_v", once(J.parse_object(
                F.col("body"), "userid variant, filename variant, payload string")))
            .withColumn("reason", reason)
            .select("upload_id", "received_at", "body",
                    F.when(ok, J.json_string(v["userid"])).alias("userid"),
                    F.when(ok, J.json_string(v["filename"])).alias("filename"),
                    F.when(ok, J.as_written(F.col("body"), "payload", v["payload"])).alias("payload"),
                    "reason"))


def archive_uploads(current: DataFrame | None, uploads: DataFrame) -> DataFrame:
    """Keep each upload under ``userid + '_' + filename``; the highest ``upload_id`` wins.

    Names are data, never paths: '/' and '../' are kept verbatim.
    """
    rows = (uploads.filter(F.col("reason").isNull())
            .select(F.concat(F.col("userid"), F.lit("_"), F.col("filename")).alias("name"),
                    "userid", "filename", "payload", "upload_id"))
    if current is not None:
        rows = current.select(*rows.columns).unionByName(rows)
    return (rows.groupBy("name")
            .agg(F.max(F.struct("upload_id", "userid", "filename", "payload")).alias("w"))
            .select("name", "w.userid", "w.filename", "w.payload", "w.upload_id"))
