"""Main-content extraction on hand-derived pages."""

from __future__ import annotations

import pytest

from tasktrail.operators import extract as X
from tasktrail.operators import html_nodes as H
from tasktrail.operators import pages as P

PAR = "Alpha beta gamma, delta epsilon zeta."
CASES = {
    1: (f'<div class="content"><p>{PAR}</p></div>', PAR),
    2: (f'<div class="content"><p>{PAR}</p></div><p>Short tail.</p>', PAR + " Short tail."),
    3: (f'<div><p>{PAR}</p></div><div><p>{PAR}</p></div>', PAR),
    4: (f'<div class="post"><p>{PAR}</p></div><div class="post"><p>{PAR}</p></div>', f"{PAR} {PAR}"),
    5: (f'<div class="content"><p>{PAR}</p><p class="sidebar">kept</p><p class="main-nav">gone</p></div>',
        PAR + " kept"),
    6: (f'<div class="content"><p>{PAR} <a href="b">x</a></p><ul><li><a href="/c">menu</a></li></ul></div>',
        PAR + " x menu"),
    7: (f'<div class="main-nav"><p>{PAR}</p></div>', PAR),
    8: ("<p>tiny</p>", "tiny"),
    9: (f'<div class="content"><p>{PAR}</p></div><p>{"y" * 78}.</p>', f'{PAR} {"y" * 78}.'),
    10: (f'<div class="content"><p>{PAR}</p></div><p>{"y" * 79}.</p>', PAR),
    11: (f'<div class="content"><p>{PAR}</p></div><p>{"y" * 80}.</p>', f'{PAR} {"y" * 80}.'),
}


@pytest.fixture(scope="module")
def nodes(spark):
    pages = [(k, "http://e.test/a/", f"<html><head><title> T &amp; {k} </title></head><body>{v}</body></html>")
             for k, (v, _) in CASES.items()]
    pages.append((99, "http://e.test/a/", '<html><body><div id="mw-normal-catlinks"><ul><li>'
                                          '<a href="/c">Cats</a></li><li><a>&amp;Dogs </a></li></ul></div>'))
    df = spark.createDataFrame(pages, "snapshot_id bigint, url string, html string")
    return H.page_nodes(df).cache()


def test_cases(nodes):
    got = {r.page_key: r for r in X.extract_content(nodes).collect()}
    for k, (_, expected) in CASES.items():
        assert got[k].content == expected, k
    assert got[6].links == ["http://e.test/a/b"]
    assert got[8].status == "unparsed" and got[1].status == "ok" and got[7].status == "ok"


def test_titles_and_categories(nodes):
    titles = {r.page_key: r.title for r in P.titles(nodes).collect()}
    assert titles[1] == "T & 1" and titles[99] is None
    cats = {r.page_key: r.categories for r in P.categories(nodes).collect()}
    assert cats[99] == ["Cats", "&Dogs"] and cats[1] == []


def test_flattener_repairs_markup():
    rows = H.flatten_html(1, "http://e.test/", "<p>a<p>b<ul><li>x<li>y</ul><b>z<script>var s='</p>';</script>")
    tags = [r[4] for r in rows]
    assert tags.count("p") == 2 and tags.count("li") == 2 and "script" not in tags
    lis = [r for r in rows if r[4] == "li"]
    assert lis[0][2] == lis[1][2]


def _features(spark, html):
    nodes = X.reliable_checkpoint(X.with_alive(H.page_nodes(spark.createDataFrame(
        [(1, "http://x.example/", html)], "snapshot_id bigint, url string, html string"))))
    return nodes, {(r.tag, r.node_id): r for r in X.block_features(nodes).collect()}


def test_markup_without_html_and_body_tags(spark):
    out = X.extract_content(H.page_nodes(spark.createDataFrame(
        [(1, None, "<title>TTL</title>tiny"), (2, None, "<p>" + "A paragraph, long enough to count. " * 3 + "</p>")],
        "snapshot_id bigint, url string, html string"))).collect()
    content = {r.page_key: r.content.strip() for r in out}
    assert content[1] == "tiny"
    assert content[2].startswith("A paragraph")


def test_link_density_counts_links_at_or_below_an_element(spark):
    _, rows = _features(spark, "<body><a href='/a'><div><p>linked text</p></div></a><p>plain</p></body>")
    density = {tag: r.density for (tag, _), r in sorted(rows.items(), key=lambda x: -x[0][1])}
    assert density["div"] == 0 and density["a"] == 1
    assert 0 < density["body"] < 1


def test_anchors_in_noscript_and_headings_full_of_links(spark):
    nodes, _ = _features(spark, "<body><noscript><a href='/n'>n</a></noscript><h4><a href='/h'>all link</a></h4>"
                                "<form>gone</form><p>text</p></body>")
    assert {r.href for r in nodes.filter("tag = 'a'").collect()} == {"http://x.example/n", "http://x.example/h"}
    left = {r.tag for r in X.reliable_checkpoint(X.clean_article(nodes)).filter("alive").collect()}
    assert not left & {"h4", "form"}


def test_choosing_and_cleaning_an_article_shuffles_its_page_once(spark, nodes):
    chosen = X.chosen_blocks(X.prune_boilerplate(X.reliable_checkpoint(nodes)))
    cleaned = X.drop_junk_blocks(X.clean_article(X.article_nodes(chosen).drop(*X.FEATURES, *X.CHOICE)))
    plan = cleaned._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1 and "Join" not in plan
