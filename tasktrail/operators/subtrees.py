"""Questions about subtrees of the node table, answered from id ranges.

A node's descendants are the ids after it up to its ``end_id``, and two such ranges
either nest or lie apart.  Running maxima and sums in document order therefore tell
what encloses a node and what an element holds: work and memory grow with a page's
length, however deeply its elements nest.

``nodes`` must hold every node of its pages; removed ones have ``alive`` false.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tasktrail.functions.columns import once

TEXT = "#text"


def document_order():
    return Window.partitionBy("page_key").orderBy("node_id")


def before():
    """The nodes of the page that start before the current one."""
    return document_order().rowsBetween(Window.unboundedPreceding, -1)


def up_to_here():
    """The nodes of the page up to and with the current one."""
    return document_order().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def inside(root: Column) -> Column:
    """True for nodes that an element for which ``root`` is true encloses."""
    return F.coalesce(F.max(F.when(root, F.col("end_id"))).over(before()) >= F.col("node_id"), F.lit(False))


def with_subtree_sums(nodes: DataFrame, values: dict[str, Column], at_end: tuple[str, ...] = ()) -> DataFrame:
    """``nodes`` and, per name, the sum of its value, never negative, over the node's descendants.

    The columns named by ``at_end`` come back as ``end_<name>``, as they are at the last
    node of the node's subtree.  That node has the same ``end_id`` and, of all that share
    it, the highest id and running sum; so no page is joined to itself.
    """
    same_end = Window.partitionBy("page_key", "end_id")
    return (nodes.withColumns({k: F.sum(v).over(up_to_here()) for k, v in values.items()})
            .withColumns({**{f"end_{k}": F.max(k).over(same_end) for k in values},
                          **{f"end_{k}": F.max_by(k, "node_id").over(same_end) for k in at_end}})
            .withColumns({k: F.col(f"end_{k}") - F.col(k) for k in values})
            .drop(*[f"end_{k}" for k in values]))


def with_subtree_text(nodes: DataFrame, name: str, root: Column) -> DataFrame:
    """``nodes`` with the text that each node holds for which ``root`` is true, as `subtree_text`
    reads it; null for the others.

    Each page is one row in between, so this shuffles nothing that is dealt out by page.
    """
    row = F.struct("node_id", *[c for c in nodes.columns if c not in ("page_key", "node_id")],
                   _own_text(nodes).alias("_part"), root.alias("_root"))
    pages = (nodes.groupBy("page_key").agg(F.sort_array(F.collect_list(row)).alias("_nodes"))
             .select("page_key", "_nodes", once(F.col("_nodes._part")).alias("_parts")))
    texts = F.transform("_nodes", lambda n: F.when(
        n["_root"], F.array_join(F.slice("_parts", n["node_id"] + 2, n["end_id"] - n["node_id"]), "")))
    return (pages.select("page_key", F.explode(F.arrays_zip("_nodes", texts.alias("_texts"))).alias("_n"))
            .select("page_key", *[F.col(f"_n._nodes.{c}") for c in nodes.columns if c != "page_key"],
                    F.col("_n._texts").alias(name)))


def _own_text(nodes: DataFrame) -> Column:
    """What a live text node adds to the text of the elements around it."""
    live = F.col("alive") if "alive" in nodes.columns else F.lit(True)
    return F.when(live & (F.col("tag") == TEXT), F.concat(F.when(F.col("space_before"), " ").otherwise(""), "text"))


def subtree_text(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """``page_key, node_id, text`` of each root: the live text nodes it holds, in document
    order, with a space at block boundaries.

    ``roots`` has ``page_key, node_id``.  A page's texts form one array with an entry per
    node, so each root's part is a slice of it.
    """
    pages = (nodes.groupBy("page_key")
             .agg(F.array_sort(F.collect_list(F.struct("node_id", "end_id", _own_text(nodes).alias("text")))).alias("_nodes"))
             .select("page_key", F.col("_nodes.end_id").alias("_ends"), F.col("_nodes.text").alias("_texts")))
    sets = roots.groupBy("page_key").agg(F.collect_set("node_id").alias("_roots"))
    found = F.transform("_roots", lambda r: F.struct(
        r.alias("node_id"),
        F.array_join(F.slice("_texts", r + 2, F.element_at("_ends", r + 1) - r), "").alias("text")))
    return pages.join(sets, "page_key").select("page_key", F.inline(found))
