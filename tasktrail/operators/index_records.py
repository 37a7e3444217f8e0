"""Documents from the records of an earlier search service, whose texts were escaped twice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasktrail.functions import json as J

_FIELDS = ["url", "file", "title", "content", "user"]


def decode_index_records(raw: DataFrame) -> DataFrame:
    """Store documents of ``record_id, record``, or the ``reason`` why a record is none.

    A record is a strict JSON object with strings ``_type`` (the task) and ``_id`` and an object
    ``_source`` with a url (a page) or a file.  One level of escaping is undone in all fields of a
    page and in a file's content.  Numbers keep their digits; other values that are no
    strings become null.  ``seq`` is the record's id.

    Reasons, the first that applies: ``json``, ``no_type``, ``no_id``, ``no_source``.
    """
    source = "s_source struct<" + ", ".join(f"s{f} string" for f in _FIELDS) + ">"
    marked = J.read_marked(J.mark_values(F.col("record")), f"s_type string, s_id string, {source}")
    strict = J.parse_object(F.col("record"), "_type variant, _id variant")
    rows = raw.select("record_id", "record", F.explode(F.array(F.struct(strict.alias("strict"), marked.alias("m")))).alias("v"))
    has = {f: F.col(f"v.m.s_source.s{f}").isNotNull() for f in ("url", "file")}
    reason = (F.when(F.col("v.strict").isNull(), "json")
              .when(J.json_string(F.col("v.strict._type")).isNull(), "no_type")
              .when(J.json_string(F.col("v.strict._id")).isNull(), "no_id")
              .when(~(has["url"] | has["file"]), "no_source"))
    rows = rows.select("record_id", "record", reason.alias("reason"), F.when(has["url"], "page").otherwise("file").alias("kind"),
                       J.marked_text(F.col("v.m.s_type")).alias("task"), J.marked_text(F.col("v.m.s_id")).alias("id"),
                       *(J.marked_text(F.col(f"v.m.s_source.s{f}")).alias(f) for f in _FIELDS))
    page = F.col("kind") == "page"
    plain = {f: F.when(page, J.unescape(F.col(f))).otherwise(F.col(f)) for f in ["task", "id", *_FIELDS]}
    plain["content"] = J.unescape(F.col("content"))
    return rows.withColumns(plain).withColumn("seq", F.col("record_id"))
