"""Formatting the best branches of reply trees as training conversations.

Messages form trees by their parent.  Every path from a root to a leaf is one way the
conversation went.  Paths are found by self-joins that double their reach each time, so a
thread of a thousand replies takes ten joins.  Only ids are joined; texts come in at the end.

A formatted turn is `### role`, a line break, the text and `</turn>`, another line break.
Inside roles and texts, `#`, `<` and the backslash are written as a backslash and a letter, so
neither mark can occur there, and reading the format back gives the texts unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tasktrail.session import new_run_dir

END = "</turn>\n"
_ESCAPES = (("\\", "\\b"), ("#", "\\h"), ("<", "\\l"), ("\n", "\\n"))


def escaped(text: Column, in_line: bool = False) -> Column:
    """Text without marks; null reads as empty.  in_line: line breaks are escaped too."""
    text = F.coalesce(text, F.lit(""))
    for plain, code in _ESCAPES if in_line else _ESCAPES[:3]:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescaped(text: Column, in_line: bool = False) -> Column:
    """What `escaped` was given."""
    for plain, code in reversed(_ESCAPES if in_line else _ESCAPES[:3]):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def leaf_paths(messages: DataFrame) -> DataFrame:
    """tree, leaf, node, up: every message on the way from each leaf up to its root.

    messages: tree, node, parent; a parent that the tree doesn't hold makes a root.  Messages
    on a cycle, and those that answer them, belong to no path.
    """
    spark = messages.sparkSession
    folder = new_run_dir(spark, "leaf-paths")
    nodes = messages.select("tree", "node", "parent")
    parents = nodes.select("tree", F.col("parent").alias("node")).where("node is not null").distinct()
    known = nodes.select("tree", F.col("node").alias("parent"))
    jumps = nodes.join(known, ["tree", "parent"], "left_semi").select("tree", "node", F.col("parent").alias("above"))
    jumps.write.parquet(f"{folder}/jumps-0")
    (nodes.join(parents, ["tree", "node"], "left_anti")
     .select("tree", F.col("node").alias("leaf"), "node", F.lit(0).alias("up")).write.parquet(f"{folder}/paths/step=0"))
    largest = nodes.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    step = 0
    while 2 ** step <= largest:
        jumps = spark.read.parquet(f"{folder}/jumps-{step}")
        paths = spark.read.parquet(f"{folder}/paths").drop("step")
        (paths.join(jumps, ["tree", "node"])
         .select("tree", "leaf", F.col("above").alias("node"), (F.col("up") + 2 ** step).alias("up"))
         .write.parquet(f"{folder}/paths/step={step + 1}"))
        further = jumps.select("tree", F.col("node").alias("above"), F.col("above").alias("top"))
        (jumps.join(further, ["tree", "above"]).select("tree", "node", F.col("top").alias("above"))
         .write.parquet(f"{folder}/jumps-{step + 1}"))
        step += 1
    paths = spark.read.parquet(f"{folder}/paths").drop("step")
    # A path that is no longer than its tree and ends without a parent has come to a root.
    roots = nodes.join(known, ["tree", "parent"], "left_anti").select("tree", "node")
    ended = paths.join(roots, ["tree", "node"]).select("tree", "leaf")
    return paths.join(ended, ["tree", "leaf"], "left_semi")


def format_branches(messages: DataFrame, best: int = 1) -> DataFrame:
    """tree, branch, score, n_turns, formatted, loss_spans: the best-scored paths of each tree.

    messages: tree, node, parent, role, text and score (null counts as 0).  A path scores the
    sum of its messages; ties go to the smaller leaf; branch counts from 1 to `best`.
    loss_spans are the (start, end) of assistant texts in `formatted`, in code points, end
    exclusive: what a model is trained to say.  Null roles and texts read as empty.  Rows
    without a tree or node are left out, as are other columns; nodes must be unique in a tree.
    """
    paths = leaf_paths(messages)
    scored = paths.join(messages.select("tree", "node", F.coalesce("score", F.lit(0)).alias("score")), ["tree", "node"])
    order = Window.partitionBy("tree").orderBy(F.desc("score"), "leaf")
    chosen = (scored.groupBy("tree", "leaf").agg(F.sum("score").alias("score"), F.count("*").alias("n_turns"))
              .withColumn("branch", F.row_number().over(order)).where(F.col("branch") <= best))

    head = F.concat(F.lit("### "), escaped(F.col("role"), in_line=True), F.lit("\n"))
    body = escaped(F.col("text"))
    turns = (paths.join(chosen.select("tree", "leaf"), ["tree", "leaf"], "left_semi")
             .join(messages.select("tree", "node", (F.coalesce("role", F.lit("")) == "assistant").alias("loss"),
                                   head.alias("head"), body.alias("body")), ["tree", "node"]))
    size = F.length("head") + F.length("body") + len(END)
    before = Window.partitionBy("tree", "leaf").orderBy(F.desc("up")).rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(size).over(before), F.lit(0)) + F.length("head")
    turns = turns.select("tree", "leaf", F.struct(
        start.cast("int").alias("start"), (start + F.length("body")).cast("int").alias("end"), "loss",
        F.concat("head", "body", F.lit(END)).alias("turn")).alias("t"))
    whole = turns.groupBy("tree", "leaf").agg(F.array_sort(F.collect_list("t")).alias("turns"))
    spans = F.transform(F.filter("turns", lambda t: t["loss"]), lambda t: F.struct(t["start"], t["end"]))
    return (whole.select("tree", "leaf", F.array_join("turns.turn", "").alias("formatted"), spans.alias("loss_spans"))
            .join(chosen, ["tree", "leaf"])
            .select("tree", "branch", "score", "n_turns", "formatted", "loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The (role, text) of each turn of a formatted conversation."""
    parts = F.split(formatted, END)
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda turn: F.struct(
        unescaped(F.substring_index(F.substr(turn, F.lit(5)), "\n", 1), in_line=True).alias("role"),
        unescaped(F.substr(turn, F.locate("\n", turn) + 1)).alias("text")))


def loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(spans, lambda s: unescaped(
        F.substr(formatted, s["start"] + 1, s["end"] - s["start"]))), "")
