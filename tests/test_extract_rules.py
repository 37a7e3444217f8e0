"""Each rule and threshold of article cleaning on a page of its own, and pages that nest deeply."""

from __future__ import annotations

from tasktrail.operators import extract as X
from tasktrail.operators import html_nodes as H
from tasktrail.operators.subtrees import inside

VIDEO = "http://www.youtube.com/v/1"


def _text(total, linked=0):
    return f'<a href="/l">{"w" * linked}</a>{"w" * (total - linked)}' if linked else "w" * total


# Markup and the tag of the element in question: (what stays, what goes).
JUNK = {
    "negative class": ("div", f"<div>{_text(30)}</div>", f'<div class="promo">{_text(30)}</div>'),
    "images against paragraphs": ("div", f"<div><p>{_text(30)}</p><img></div>", f"<div>{_text(30)}<img></div>"),
    "list items": ("div", f"<div><ul>{'<li>ab' * 100}</ul></div>", f"<div><ul>{'<li>ab' * 101}</ul></div>"),
    "inputs": ("div", f"<div>{'<p>' + _text(30) + '</p>':s}{'<p>w</p>' * 2}<input></div>",
               f"<div>{'<p>' + _text(30) + '</p>':s}{'<p>w</p>' * 2}<input><input></div>"),
    "short text": ("div", f"<div>{_text(25)}</div>", f"<div>{_text(24)}</div>"),
    "short text beside images": ("div", f"<div>{'<p>w</p>' * 3}<img><img></div>", f"<div>{'<p>w</p>' * 3}{'<img>' * 3}</div>"),
    "links, plain class": ("div", f"<div>{_text(100, 20)}</div>", f"<div>{_text(100, 21)}</div>"),
    "links, good class and id": ("div", f'<div class="post" id="text">{_text(100, 50)}</div>',
                                 f'<div class="post" id="text">{_text(100, 51)}</div>'),
    "one embed": ("div", f"<div>{_text(75)}<embed></div>", f"<div>{_text(74)}<embed></div>"),
    "two embeds": ("div", f"<div>{_text(99)}<embed></div>", f"<div>{_text(99)}<embed><embed></div>"),
    "pieces": ("div", f"<div>{'a,' * 9}a</div>", f"<div>{'a,' * 9}</div>"),
    "commas at the end, in parts": ("div", f"<div>{'a,' * 8}a<b>,</b> ,</div>", f"<div>{'a,' * 8}a<b>,</b>,</div>"),
    "table": ("table", f"<table><tr><td>{_text(25)}</table>", f"<table><tr><td>{_text(24)}</table>"),
    "list": ("ul", f"<ul>{'<li>' + 'w' * 25:s}</ul>", f"<ul>{'<li>' + 'w' * 24:s}</ul>"),
    "empty paragraph": ("p", "<p><img></p>", "<p> </p>"),
}
CLEAN = {
    "form": ("form", None, "<form>text</form>"),
    "first heading": ("h1", None, "<h1>text</h1>"),
    "object": ("object", f'<object data="{VIDEO}"></object>', '<object data="/game"></object>'),
    "frame": ("iframe", f'<iframe src="{VIDEO}"></iframe>', '<iframe src="/ad"></iframe>'),
    "lone second heading": ("h2", "<h2>one</h2><h2>two</h2>", "<h2>one</h2>"),
    "lone beside a form": ("h2", None, "<form><h2>one</h2></form><h2>two</h2>"),
    "heading of negative class": ("h3", "<h3>text</h3>", '<h3 class="promo">text</h3>'),
    "heading with links": ("h4", f"<h4>{_text(100, 33)}</h4>", f"<h4>{_text(100, 34)}</h4>"),
}


def _left(spark, cases, clean):
    """Cases whose element is (stays, goes) against what is said above."""
    pages = [(2 * k + gone, None, f"<body>{html}</body>") for k, case in enumerate(cases.values())
             for gone, html in enumerate(case[1:]) if html]
    nodes = X.reliable_checkpoint(X.with_alive(H.page_nodes(
        spark.createDataFrame(pages, "snapshot_id bigint, url string, html string"))))
    left = {(r.page_key, r.tag) for r in clean(nodes).filter("alive").select("page_key", "tag").collect()}
    wrong = []
    for k, (name, (tag, stays, _)) in enumerate(cases.items()):
        if (stays and (2 * k, tag) not in left) or (2 * k + 1, tag) in left:
            wrong.append(name)
    return wrong


def test_junk_blocks(spark):
    assert _left(spark, JUNK, X.drop_junk_blocks) == []


def test_clean_article(spark):
    assert _left(spark, CLEAN, X.clean_article) == []


def test_thirty_thousand_unclosed_tags(spark):
    html = "<p>" + "<font>word, " * 30_000
    out = X.extract_content(H.page_nodes(spark.createDataFrame(
        [(1, None, html)], "snapshot_id bigint, url string, html string"))).collect()
    assert out[0].content == " ".join(["word,"] * 30_000) and out[0].status == "ok"


def test_inside_and_text_of_nested_elements(spark):
    html = "<body>a<div id='o'>b<div id='i'>c</div>d</div>e</body>"
    nodes = H.page_nodes(spark.createDataFrame([(1, None, html)], "snapshot_id bigint, url string, html string")).cache()
    texts = X.element_text(nodes, nodes.filter("tag = 'div'")).join(nodes.select("node_id", "eid"), "node_id")
    assert {r.eid: r.text for r in texts.collect()} == {"o": "b c d", "i": "c"}
    held = nodes.withColumn("held", inside(nodes.eid == "o")).filter("held and text is not null")
    assert {r.text for r in held.collect()} == {"b", "c", "d"}
