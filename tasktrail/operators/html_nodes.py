"""Flatten fetched pages into a table of element and text nodes.

This is the one Python step of page extraction: each page's markup is read
by the standard library's ``html.parser`` with a small stack that repairs
the common breakage (void tags, unclosed ``p``/``li``/``td``, stray end tags,
truncated input).  Everything after it - titles, links, boilerplate pruning,
block scoring - is joins and aggregations on the node table.

``nodes`` has one row per node, numbered in document (pre-order) order:

``page_key, node_id, parent_id, depth, tag, cls, eid, href, src, text,
end_id, grand_id, space_before``

``tag`` is ``#text`` for text nodes and ``#document`` for the root (id 0).
``space_before`` marks text nodes that follow a block boundary.
``end_id`` is the last node id inside the element, so the subtree of ``n``
is ``n.node_id .. n.end_id``, and the elements around a node are those whose
range holds it.  ``parent_id`` and ``grand_id`` are the nearest two, or -1.
``href`` of an ``a`` element is resolved against the page URL.  Scripts, styles, stylesheet links and comments are not emitted;
``font`` becomes ``span``.
"""

from __future__ import annotations

from collections import defaultdict
from html.parser import HTMLParser
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

NODE_SCHEMA = T.StructType([
    T.StructField("page_key", T.LongType()),
    T.StructField("node_id", T.IntegerType()),
    T.StructField("parent_id", T.IntegerType()),
    T.StructField("depth", T.IntegerType()),
    T.StructField("tag", T.StringType()),
    T.StructField("cls", T.StringType()),
    T.StructField("eid", T.StringType()),
    T.StructField("href", T.StringType()),
    T.StructField("src", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("end_id", T.IntegerType()),
    T.StructField("grand_id", T.IntegerType()),
    T.StructField("space_before", T.BooleanType()),
])

_END = NODE_SCHEMA.names.index("end_id")

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_SKIPPED = frozenset(("script", "style"))
# Tags that may stand before the body.
_HEAD = frozenset("html head title meta link base script style noscript template frameset".split())
# Start tags that close an open paragraph.
_CLOSES_P = frozenset((
    "address article aside blockquote center details dialog dir div dl fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav "
    "ol p pre section table ul").split())
# Elements that bound the search for an open element to close implicitly.
_SCOPE = frozenset("html table td th caption marquee object applet template button".split())
_LIST_SCOPE = _SCOPE | {"ul", "ol"}
_IMPLIED = {
    "li": ("li", _LIST_SCOPE),
    "dt": ("dt dd", _SCOPE), "dd": ("dt dd", _SCOPE),
    "tr": ("tr", frozenset(("table",))),
    "td": ("td th", frozenset(("table", "tr"))), "th": ("td th", frozenset(("table", "tr"))),
    "option": ("option", _SCOPE),
}

# Block-level elements: their start and end (and every <br>) separate the
# surrounding text by a space when a subtree's text is read.
_BLOCKS = frozenset((
    "address article aside blockquote body canvas caption center col colgroup dd "
    "details div dl dt fieldset figcaption figure footer form frameset h1 h2 h3 h4 h5 "
    "h6 header hgroup hr html li main menu nav noframes ol p pre section table tbody "
    "td tfoot th thead title tr ul video audio br").split())

# Two or more <br> in a row stand for a paragraph break.
BR_RUN = r"(?i)(<br[^>]*>[ \n\r\t]*){2,}"


class _Flattener(HTMLParser):
    def __init__(self, page_key: int, base_url: str | None):
        super().__init__(convert_charrefs=True)
        self.page_key = page_key
        self.base = base_url or ""
        self.rows: list[list] = []
        self.stack: list[int] = []
        self.tags: list[str] = []
        self.open: dict[str, list[int]] = defaultdict(list)  # places in the stack, per tag
        self.skip: str | None = None
        self.pending_space = False
        self.has_body = False
        self._emit("#document", None, None, None, None, None, container=True)

    def _emit(self, tag, cls, eid, href, src, text, container=False):
        node_id = len(self.rows)
        parent = self.stack[-1] if self.stack else -1
        grand = self.stack[-2] if len(self.stack) > 1 else -1
        space = None
        if tag == "#text":
            space = self.pending_space
            self.pending_space = False
        elif tag in _BLOCKS:
            self.pending_space = True
        self.rows.append([self.page_key, node_id, parent, len(self.stack), tag, cls, eid,
                          href, src, text, node_id, grand, space])
        if container:
            self.open[tag].append(len(self.stack))
            self.stack.append(node_id)
            self.tags.append(tag)
        return node_id

    def _pop_to(self, index: int):
        last = len(self.rows) - 1
        while len(self.stack) > index:
            node = self.stack.pop()
            self.open[self.tags.pop()].pop()
            self.rows[node][_END] = last

    def _innermost(self, names) -> int:
        """Place in the stack of the innermost open element called one of ``names``, or -1."""
        return max((self.open[n][-1] for n in names if self.open.get(n)), default=-1)

    def _find_open(self, names, scope) -> int:
        found = self._innermost(names)
        return found if found >= self._innermost(scope) else -1

    def _open_body(self):
        """Start the body that the markup leaves out, outside any open head."""
        if self.has_body:
            return
        self.has_body = True
        for i in range(1, len(self.tags)):
            if self.tags[i] != "html":
                self._pop_to(i)
                break
        self._emit("body", None, None, None, None, None, container=True)

    def handle_starttag(self, tag, attrs):
        if self.skip:
            return
        if tag == "body":
            if self.has_body:
                return
            self.has_body = True
        elif tag not in _HEAD:
            self._open_body()
        if tag in _SKIPPED:
            self.skip = tag
            return
        a = dict(attrs)
        if tag == "link" and "stylesheet" in (a.get("rel") or "").lower():
            return
        if tag == "font":
            tag = "span"
        if tag in _CLOSES_P:
            i = self._find_open(("p",), _SCOPE)
            if i > 0:
                self._pop_to(i)
        if tag in _IMPLIED:
            names, scope = _IMPLIED[tag]
            i = self._find_open(names.split(), scope)
            if i > 0:
                self._pop_to(i)
        href = a.get("href")
        if href is not None and tag == "a":
            try:
                href = urljoin(self.base, href)
            except ValueError:
                pass
        # Embedded objects name their content in other attributes.
        src = a.get("src") or a.get({"object": "data", "param": "value"}.get(tag, "src"))
        self._emit(tag, a.get("class"), a.get("id"), href, src, None,
                   container=tag not in _VOID)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in _VOID and not self.skip and self.tags and self.tags[-1] == tag:
            self._pop_to(len(self.stack) - 1)

    def handle_endtag(self, tag):
        if self.skip:
            if tag == self.skip:
                self.skip = None
            return
        if tag == "font":
            tag = "span"
        if tag in ("html", "body", "head"):
            return
        i = self._innermost((tag,))
        if i > 0:
            self._pop_to(i)
            if tag in _BLOCKS:
                self.pending_space = True

    def handle_data(self, data):
        if self.skip or not data:
            return
        if data.strip() and not self.open.get("title"):
            self._open_body()
        self._emit("#text", None, None, None, None, data)

    def parse_marked_section(self, i, report=1):
        """An unknown ``<![keyword`` is a comment, not an error."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.parse_bogus_comment(i)

    def finish(self) -> list[list]:
        self.close()
        self._pop_to(0)
        return self.rows


def flatten_html(page_key: int, base_url: str | None, html: str | None) -> list[list]:
    """Node rows of one page (see the module docstring)."""
    p = _Flattener(page_key, base_url)
    if html:
        p.feed(html)
    return p.finish()


# Pages held as Python strings at once, and rows gathered before they are handed on.
_PAGES = 16
_ROWS = 10_000


def _flatten_batches(batches):
    """Node rows of Arrow batches of pages; memory stays that of a few pages beside the batch."""
    schema = to_arrow_schema(NODE_SCHEMA)

    def packed(rows: list[list]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(values, field.type) for values, field in zip(zip(*rows), schema)], schema=schema)

    for batch in batches:
        rows: list[list] = []
        for start in range(0, batch.num_rows, _PAGES):
            for page in batch.slice(start, _PAGES).to_pylist():
                rows.extend(flatten_html(page["page_key"], page["base_url"], page["html"]))
                if len(rows) >= _ROWS:
                    yield packed(rows)
                    rows = []
        if rows:
            yield packed(rows)


def page_nodes(pages: DataFrame, key_col: str = "snapshot_id", url_col: str = "url",
               html_col: str = "html", partitions: int | None = None) -> DataFrame:
    """The node table of ``pages`` (one Python pass per page, Arrow-batched).

    Pages are hash-partitioned by key into ``partitions`` parts (default:
    ``spark.sql.shuffle.partitions``) before parsing.  Parsing is CPU-bound
    while markup compresses well, so size-based coalescing of the input would
    leave the parse to a few tasks; an explicit count spreads it over all cores.
    """
    spark = pages.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    prepped = (pages.select(F.col(key_col).cast("bigint").alias("page_key"),
                            F.col(url_col).alias("base_url"),
                            F.regexp_replace(F.col(html_col), BR_RUN, "</p><p>").alias("html"))
               .repartition(n, "page_key"))
    return prepped.mapInArrow(_flatten_batches, NODE_SCHEMA)
