"""Main-content extraction as joins and aggregations over the node table.

The classic readability heuristics, applied to a whole corpus at once:

1. ``prune_boilerplate`` drops unlikely subtrees by class and id, and turns
   ``div`` elements without block-level content into paragraphs.
2. ``block_features`` measures every element: text length, comma pieces,
   link density, class weight and descendant tag counts.
3. ``score_blocks`` lets each paragraph of 25+ characters give points to its
   parent and grandparent; totals are scaled by link density.
4. ``best_block`` picks the top candidate per page, or the whole body.
5. ``main_text`` joins the winner and its qualifying siblings.
6. ``clean_article`` and ``drop_junk_blocks`` tidy the selected article;
   only its links and the retry decision depend on them, since the text is
   taken before cleaning.
7. ``extract_content`` runs it all, retrying pages whose cleaned article is
   empty without step 1's unlikely-node removal.

Every step is a column more on the node table, found by windows over a page or a part
of it.  So a page's nodes are shuffled once, to where all steps then take place, and
nothing gathers more than one page's elements in one place.  Removing a subtree only
clears the ``alive`` flag of its nodes, so node ids keep their pre-order meaning: the
subtree of element ``e`` is the id range ``e.node_id .. e.end_id``, and any subtree sum
is the difference of two running sums in document order
(:mod:`tasktrail.operators.subtrees`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tasktrail.operators.subtrees import (TEXT, before, inside, subtree_text, up_to_here,
                                          with_subtree_sums, with_subtree_text)
from tasktrail.session import new_run_dir

# Class and id patterns of the readability heuristics (case-insensitive,
# unanchored), as the service configures them.
UNLIKELY = "combx|comment|disqus|foot|header|menu|meta|nav|rss|shoutbox|sidebar|sponsor"
MAYBE = "and|article|body|column|main"
POSITIVE = "article|body|content|entry|hentry|page|pagination|post|text"
NEGATIVE = ("combx|comment|contact|foot|footer|footnote|link|media|meta|promo|related|"
            "scroll|shoutbox|sponsor|tags|widget")
VIDEO = r"http:\/\/(www\.)?(youtube|vimeo)\.com"

# A div holding one of these tags (by name prefix) is not turned into a paragraph.
_BLOCK_TAG = "^(a|blockquote|dl|div|img|ol|p|pre|table|ul)"
_WS = r"(?U)\s+"
_EDGE_WS = r"^(?U)\s+|(?U)\s+$"
MIN_PARAGRAPH = 25
ROOT = "#document"


def _rx(pattern: str) -> str:
    return "(?i)" + pattern


def _match_string(cls: Column, eid: Column) -> Column:
    return F.concat_ws(" ", F.coalesce(cls, F.lit("")), F.coalesce(eid, F.lit("")))


def class_weight(cls: Column, eid: Column) -> Column:
    """-25 per attribute matching NEGATIVE, +25 per attribute matching POSITIVE."""
    def one(c: Column) -> Column:
        c = F.coalesce(c, F.lit(""))
        return (F.when(c.rlike(_rx(NEGATIVE)), -25).otherwise(0)
                + F.when(c.rlike(_rx(POSITIVE)), 25).otherwise(0))
    return one(cls) + one(eid)


def tag_score(tag: Column) -> Column:
    return (F.when(tag == "div", 5)
            .when(tag.isin("pre", "td", "blockquote"), 3)
            .when(tag.isin("address", "ol", "ul", "dl", "dd", "dt", "li", "form"), -3)
            .when(tag.isin("h1", "h2", "h3", "h4", "h5", "h6", "th"), -5)
            .otherwise(0))


def with_alive(nodes: DataFrame) -> DataFrame:
    """The node table with an ``alive`` flag (all true when not yet present) and what
    later stages need of each node's text, computed once: its length ``tl`` with white
    space collapsed, its commas ``tc``, those at its end ``te``, whether it holds
    anything before them, ``tx``, or but white space, ``tw``, whether it ends in white
    space, ``ts``, and whether the node names a page of a video site, ``video``."""
    if "alive" in nodes.columns:
        return nodes
    text = F.when(F.col("tag") == TEXT, F.regexp_replace("text", _WS, " ")).otherwise("")
    body = F.rtrim(F.rtrim("_text"), F.lit(","))
    return (nodes.withColumns({"alive": F.lit(True), "_text": text})
            .withColumns({"tl": F.length("_text"),
                          "tc": F.length("_text") - F.length(F.replace("_text", F.lit(","))),
                          "te": F.length(F.rtrim("_text")) - F.length(body),
                          "tx": body != "",
                          "tw": F.coalesce(F.col("text").rlike(r"(?U)\S"), F.lit(False)),
                          "ts": F.col("text").rlike(r"(?U)\s$"),
                          "video": F.concat_ws(" ", "src", "href", "text").rlike(_rx(VIDEO))})
            .drop("_text"))


def _is_element(tag: Column) -> Column:
    return ~tag.isin(TEXT, ROOT)


def _without(nodes: DataFrame, root: Column) -> DataFrame:
    """Clear ``alive`` on the nodes for which ``root`` is true and all they enclose."""
    return (nodes.withColumn("_root", F.coalesce(root, F.lit(False)))
            .withColumn("alive", F.col("alive") & ~F.col("_root") & ~inside(F.col("_root")))
            .drop("_root"))


def prune_boilerplate(nodes: DataFrame, keep_unlikely: bool = False,
                      negate_maybe: bool = False) -> DataFrame:
    """Mark unlikely subtrees dead and rename text-only ``div`` elements to ``p``.

    An element is unlikely when its class and id match UNLIKELY and (by
    default, as the service does) also MAYBE; ``negate_maybe=True`` applies
    the intended "and not MAYBE" test.  ``body`` is never removed.  A ``div``
    whose original content holds no element named by _BLOCK_TAG becomes ``p``.
    """
    blocks = with_subtree_sums(with_alive(nodes), {"_blocks": F.when(
        _is_element(F.col("tag")) & F.col("tag").rlike(_BLOCK_TAG), 1).otherwise(0)})
    renamed = (blocks.withColumn("tag", F.when((F.col("tag") == "div") & (F.col("_blocks") == 0), "p")
                                 .otherwise(F.col("tag")))
               .drop("_blocks"))
    if keep_unlikely:
        return renamed
    m = _match_string(F.col("cls"), F.col("eid"))
    maybe = m.rlike(_rx(MAYBE))
    return _without(renamed, _is_element(F.col("tag")) & ~F.col("tag").isin("body", "html")
                    & m.rlike(_rx(UNLIKELY)) & (~maybe if negate_maybe else maybe))


def element_text(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Exact inner text of selected elements (``page_key, node_id``): their live text
    nodes in document order, a space at block boundaries, white-space runs as one
    space, trimmed."""
    return subtree_text(nodes, roots).withColumn("text", _clean("text"))


def _clean(text: str) -> Column:
    return F.regexp_replace(F.regexp_replace(text, _WS, " "), _EDGE_WS, "")


def comma_pieces(text: Column) -> Column:
    """Parts of ``text`` split on commas, trailing empty parts not counted."""
    trimmed = F.regexp_replace(text, ",+$", "")
    return F.when(text.rlike("^,+$"), F.lit(0)).otherwise(F.size(F.split(trimmed, ",", -1)))


# What choosing an article adds to each node.
CHOICE = "p_len p_pieces p_stop score found top_id top_score top_parent is_body".split()
FEATURES = "text_len link_len density pieces weight n_img n_li n_p n_input n_embed n_media n_video".split()


def with_features(nodes: DataFrame) -> DataFrame:
    """The node table with FEATURES as columns, meant for its live elements."""
    nodes = with_alive(nodes)
    live_text = F.col("alive") & (F.col("tag") == TEXT)
    tl = F.when(live_text, F.col("tl")).otherwise(0)
    # Commas that end a text can go on in the next text node, unless a space stands between.
    spaced = F.last(F.when(live_text & (F.col("tl") > 0), F.col("ts")), ignorenulls=True)
    settled = F.last(F.when(live_text & (F.col("tx") | (F.col("_spaced") & (F.col("te") > 0))),
                            F.col("_commas") - F.col("te")), ignorenulls=True)
    n = (nodes.drop(*FEATURES)
         .withColumns({"_in_a": inside(F.col("alive") & (F.col("tag") == "a")),
                       "_spaced": F.col("space_before") | F.coalesce(spaced.over(before()), F.lit(False)),
                       "_commas": F.sum(F.when(live_text, F.col("tc")).otherwise(0)).over(up_to_here())})
         .withColumn("_ending", F.col("_commas") - F.coalesce(settled.over(up_to_here()), F.lit(0))))

    def count(cond: Column) -> Column:
        return F.when(F.col("alive") & cond, 1).otherwise(0)

    sums = with_subtree_sums(n, {
        "text_len": tl,
        "link_len": F.when(F.col("_in_a"), tl).otherwise(0),
        "pieces": F.when(live_text, F.col("tc")).otherwise(0),
        "n_img": count(F.col("tag") == "img"),
        "n_li": count(F.col("tag") == "li"),
        "n_p": count(F.col("tag") == "p"),
        "n_input": count(F.col("tag") == "input"),
        "n_embed": count((F.col("tag") == "embed") & ~F.col("video")),
        "n_media": count(F.col("tag").isin("img", "embed", "object")),
        "n_video": count(F.col("video")),
    }, at_end=("_ending",))
    return (sums.withColumns({
                # Links count for themselves and what encloses them, not for the elements they hold.
                "link_len": F.when(F.col("_in_a") & (F.col("tag") != "a"), 0).otherwise(F.col("link_len")),
                "pieces": F.col("pieces") + 1 - F.least("pieces", "end__ending"),
                "weight": class_weight(F.col("cls"), F.col("eid")),
                "n_video": F.col("n_video") + F.when(F.col("video"), 1).otherwise(0)})
            .withColumn("density", F.coalesce(F.try_divide("link_len", "text_len"), F.lit(0.0)))
            .drop("_in_a", "_spaced", "_commas", "_ending", "end__ending"))


def block_features(nodes: DataFrame) -> DataFrame:
    """Per live element: ``text_len``, ``link_len``, ``density``, ``pieces``,
    ``weight``, descendant counts of ``img, li, p, input, embed`` and of all media
    (``img, embed, object``), and how often it or its content names a video page.

    Lengths add up per text node with white space collapsed, so a subtree's length is
    a sum, not a concatenation.  ``pieces`` are the parts of the text between commas;
    commas at its end make none.
    """
    n = nodes if FEATURES[0] in nodes.columns else with_features(nodes)
    return (n.filter(F.col("alive") & _is_element(F.col("tag")))
            .select("page_key", "node_id", "parent_id", "tag", *FEATURES, "src"))


def with_paragraphs(nodes: DataFrame) -> DataFrame:
    """The node table and, for every live paragraph, its text's length ``p_len`` and comma
    pieces ``p_pieces``, and whether a sentence ends in it, ``p_stop``."""
    texts = with_subtree_text(nodes, "_p", F.col("alive") & (F.col("tag") == "p")).withColumn("_p", _clean("_p"))
    return texts.withColumns({"p_len": F.length("_p"), "p_pieces": comma_pieces(F.col("_p")),
                              "p_stop": F.col("_p").rlike(r"\.( |$)")}).drop("_p")


def score_blocks(nodes: DataFrame) -> DataFrame:
    """The node table with the ``score`` of each candidate block, null for other nodes.

    Each paragraph of 25+ characters gives ``1 + pieces + min(length div 100, 3)`` to its
    parent and half, rounded down, to its grandparent.  A score is class weight plus tag
    value plus these points, scaled by ``1 - link density`` and truncated toward zero.
    ``found`` tells candidates apart by their first paragraph, parent before grandparent.
    """
    def gift(to: str, points: Column, level: int) -> Column:
        return F.struct(F.col(to).alias("to"), points.cast("int").alias("points"),
                        F.when(points.isNotNull(), F.struct(F.col("node_id").alias("first_p"), F.lit(level).alias("level")))
                        .alias("found"))

    points = F.when(F.col("p_len") >= MIN_PARAGRAPH,
                    1 + F.col("p_pieces") + F.least(F.floor(F.col("p_len") / 100), F.lit(3)))
    own = gift("node_id", F.lit(None).cast("int"), 0)
    given = nodes.withColumn("_points", points).withColumn("_gift", F.explode(
        F.when(F.col("_points").isNull(), F.array(own))
        .otherwise(F.array(own, gift("parent_id", F.col("_points"), 0), gift("grand_id", F.floor(F.col("_points") / 2), 1)))))
    block = Window.partitionBy("page_key", "_to")
    taken = (given.withColumn("_to", F.col("_gift.to"))
             .withColumns({"_points": F.sum("_gift.points").over(block), "found": F.min("_gift.found").over(block)})
             .filter(F.col("_to") == F.col("node_id")).drop("_gift", "_to"))
    total = F.col("weight") + tag_score(F.col("tag")) + F.col("_points")
    scaled = F.when(F.col("text_len") > 0,
                    total * (F.col("text_len") - F.col("link_len")) / F.col("text_len")).otherwise(total)
    return taken.withColumn("score", F.when(F.col("alive") & _is_element(F.col("tag")), scaled.cast("long"))).drop("_points")


def best_block(nodes: DataFrame) -> DataFrame:
    """The node table with its page's ``top_id, top_score, top_parent, is_body``: the highest
    score, ties to the candidate found first; pages without candidates, or whose winner is
    ``body``, use the whole body: the first live ``body`` element, else the root."""
    page = Window.partitionBy("page_key")
    rank = F.struct((-F.col("score")).alias("low"), "found", "node_id", "parent_id", "tag")
    use_body = F.col("_top").isNull() | (F.col("_top.tag") == "body")
    return (nodes.withColumns({
                "_top": F.min(F.when(F.col("score").isNotNull(), rank)).over(page),
                "_body": F.min(F.when((F.col("tag") == "body") & F.col("alive"), F.col("node_id"))).over(page)})
            .withColumns({"top_id": F.when(use_body, F.coalesce("_body", F.lit(0))).otherwise(F.col("_top.node_id")),
                          "top_score": F.when(use_body, 0).otherwise(-F.col("_top.low")),
                          "top_parent": F.when(use_body, -1).otherwise(F.col("_top.parent_id")),
                          "is_body": use_body})
            .drop("_top", "_body"))


def select_siblings(nodes: DataFrame) -> DataFrame:
    """The node table with ``chosen`` true for the winner and each qualifying sibling.

    A sibling stays with a score of at least ``max(10, trunc(0.2 top))``, or
    as a paragraph longer than 80 with density under 0.25, or shorter than
    80 with no links and a sentence end.  A body winner stands alone.
    """
    threshold = F.greatest(F.lit(10), (F.col("top_score") * 0.2).cast("long"))
    stays = (F.coalesce(F.col("score") >= threshold, F.lit(False))
             | ((F.col("tag") == "p")
                & (((F.col("p_len") > 80) & (F.col("density") < 0.25))
                   | ((F.col("p_len") < 80) & (F.col("density") == 0) & F.col("p_stop")))))
    sibling = F.col("alive") & _is_element(F.col("tag")) & (F.col("parent_id") == F.col("top_parent")) & ~F.col("is_body")
    return nodes.withColumn("chosen", (F.col("node_id") == F.col("top_id")) | (sibling & F.coalesce(stays, F.lit(False))))


def with_block_text(nodes: DataFrame) -> DataFrame:
    """The node table with the text of each chosen block, ``block``."""
    return with_subtree_text(nodes, "block", F.col("chosen")).withColumn("block", _clean("block"))


def joined_blocks(separator: str = " ") -> Column:
    """A page's main text: its chosen blocks' texts in document order."""
    blocks = F.sort_array(F.collect_list(F.when(F.col("chosen"), F.struct("node_id", "block"))))
    return F.array_join(blocks["block"], separator)


def article_nodes(nodes: DataFrame) -> DataFrame:
    """The node table with only the chosen blocks' subtrees left alive.

    ``wrapped`` marks a whole body that stands for the article.
    """
    return nodes.withColumns({"alive": F.col("alive") & (F.col("chosen") | inside(F.col("chosen"))),
                              "wrapped": F.col("chosen") & F.col("is_body")})


def clean_article(article: DataFrame) -> DataFrame:
    """Remove forms, objects, ``h1``, a lone ``h2``, iframes (those of videos stay)
    and headings with negative weight or link density above 0.33.

    An ``h2`` is lone when it is the only one outside what the first three remove.
    """
    feats = with_features(article)
    first = F.col("alive") & (F.col("tag").isin("form", "h1") | ((F.col("tag") == "object") & (F.col("n_video") == 0)))
    h2s = F.count_if(F.col("alive") & (F.col("tag") == "h2") & ~F.col("_gone")).over(Window.partitionBy("page_key"))
    return _without(feats.withColumn("_gone", inside(first)).withColumn("_h2s", h2s),
                    first | ((F.col("tag") == "h2") & (F.col("_h2s") == 1))
                    | ((F.col("tag") == "iframe") & (F.col("n_video") == 0))
                    | (F.col("tag").isin("h2", "h3", "h4", "h5", "h6")
                       & ((F.col("weight") < 0) | (F.col("density") > 0.33)))).drop("_gone", "_h2s", *FEATURES)


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Write ``df`` to a table under the session's checkpoint folder and read it from there."""
    folder = new_run_dir(df.sparkSession, "written")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def drop_junk_blocks(article: DataFrame) -> DataFrame:
    """Three rounds - ``table``, ``ul``, ``div`` - removing thin or link-heavy
    blocks, counts recomputed between rounds; then empty paragraphs go.

    A ``wrapped`` body is judged as the ``div`` that wraps it.
    """
    wrapped = F.col("wrapped") if "wrapped" in article.columns else F.lit(False)
    few_pieces = ((F.col("n_img") > F.col("n_p"))
                  | ((F.col("_block") != "ul") & (F.col("n_li") - 100 > F.col("n_p")))
                  | (F.col("n_input") > F.floor(F.col("n_p") / 3))
                  | ((F.col("text_len") < 25) & ((F.col("n_img") == 0) | (F.col("n_img") > 2)))
                  | ((F.col("weight") < 25) & (F.col("density") > 0.2))
                  | ((F.col("weight") > 25) & (F.col("density") > 0.5))
                  | ((F.col("n_embed") == 1) & (F.col("text_len") < 75))
                  | (F.col("n_embed") > 1))
    current = article
    for tag in ("table", "ul", "div"):
        feats = with_features(current).withColumn(
            "_block", F.when(wrapped & (F.col("tag") != ROOT), "div").otherwise(F.col("tag")))
        junk = (F.col("weight") < 0) | ((F.col("pieces") < 10) & few_pieces)
        current = _without(feats, F.col("alive") & (F.col("_block") == tag) & junk).drop("_block", *FEATURES)
    shown = F.col("tx") | (F.col("te") > 0)
    held = with_subtree_sums(current, {"_held": F.when(
        F.col("alive") & (shown | F.col("tag").isin("img", "embed", "object")), 1).otherwise(0)})
    return _without(held, (F.col("tag") == "p") & (F.col("_held") == 0)).drop("_held")


def links_left() -> Column:
    """A page's resolved ``href`` of each ``a`` left, in order, repeats kept."""
    left = (F.col("tag") == "a") & F.col("href").isNotNull() & F.col("alive")
    return F.sort_array(F.collect_list(F.when(left, F.struct("node_id", "href"))))["href"]


def chosen_blocks(nodes: DataFrame) -> DataFrame:
    """Steps 2 to 4 on a pruned node table: features, paragraphs, scores, the page's winner, ``chosen``."""
    return select_siblings(best_block(score_blocks(with_paragraphs(with_features(nodes)))))


def _pass(nodes: DataFrame, keep_unlikely: bool, separator: str) -> DataFrame:
    chosen = with_block_text(chosen_blocks(prune_boilerplate(nodes, keep_unlikely=keep_unlikely)))
    # From here on only what the article's rules ask for is carried along.
    article = article_nodes(chosen).drop(*FEATURES, *CHOICE, "text", "src")
    return (drop_junk_blocks(clean_article(article)).groupBy("page_key")
            .agg(joined_blocks(separator).alias("content"), links_left().alias("links"),
                 F.bool_or((F.col("tag") == TEXT) & F.col("alive") & F.col("tw")).alias("has_text")))


def extract_content(nodes: DataFrame, separator: str = " ") -> DataFrame:
    """``page_key, content, links, status`` for every page of the node table.

    Pages whose cleaned article has no text are run again without
    unlikely-node removal; the second pass's result stands, with status
    ``unparsed`` when it is empty too.  ``nodes`` is read once per pass.
    """
    first = reliable_checkpoint(_pass(nodes, False, separator))
    retry_keys = first.filter(~F.col("has_text")).select("page_key")

    def with_status(df: DataFrame, s: Column) -> DataFrame:
        return df.select("page_key", "content", "links", s.alias("status"))

    result = with_status(first.filter(F.col("has_text")), F.lit("ok"))
    if retry_keys.isEmpty():
        return result
    second = _pass(nodes.join(retry_keys, "page_key", "left_semi"), True, separator)
    return result.unionByName(with_status(second, F.when(F.col("has_text"), F.lit("ok"))
                                          .otherwise(F.lit("unparsed"))))
