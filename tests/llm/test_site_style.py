"""Main text of made-up pages whose article is known."""

import random

from tagwise.llm.site_style import PageTree, main_texts

SCHEMA = "page_id long, url string, html string, text string"


def made_up_page(i, rng, declared):
    words = lambda n: " ".join(rng.choices(["alpha", "beta", "gamma", "delta", "x&amp;y", "&eacute;t&#233;"], k=n))
    paragraphs = [f"{i} {words(12)}" for _ in range(rng.randint(1, 4))]
    body = "".join(f"<p>{p.replace(' ', chr(10) + ' ', 1)}" for p in paragraphs)
    content = f"<article><h1>Title {i}</h1>{body}</article>" if declared else f"<div class=post>{body}</div>"
    text = ([f"Title {i}"] if declared else []) + [
        p.replace("&amp;", "&").replace("&eacute;", "é").replace("&#233;", "é") for p in paragraphs]
    html = (
        "<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a='<p>no</p>'</script></head><body>"
        f"<nav><ul><li><a href=/>Home<li>News</ul></nav><!-- <p>no</p> --><div class='ad-box'>{words(3)}</div>"
        f"<div class=bar>Welcome to the site</div>{content}"
        "<section id=comments><p>Nice!</p></section><footer>&copy; site</footer></body></html>")
    return html, " ".join(text)


def test_articles_of_one_host(spark):
    rng = random.Random(1)
    made = [made_up_page(i, rng, i % 2 == 0) for i in range(40)]
    rows = [(i, f"https://User@Site.example:80/p/{i}", html, "clash") for i, (html, _) in enumerate(made)]
    got = {r.page_id: r.text for r in main_texts(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: text for i, (_, text) in enumerate(made)}


def test_odd_pages(spark):
    rows = [
        (1, None, None, ""), (2, "", "", ""), (3, "no url", "plain  text &am", ""), (None, "http://a/", "<p>a<br>b</p>c", ""),
        (5, "http://a/", "<article><p>cut <b>of", ""), (5, "http://a/", "<article><p>cut <b>of", ""),
        (6, "http://b/", "<div>" * 3000 + "deep" + "</div>" * 3000, ""), (7, "http://b/", "<script>only", ""),
        (8, "http://b/", "<article>" + "<p>long text</p>" * 30_000, ""),
    ]
    got = sorted(((r.page_id, r.text) for r in main_texts(spark.createDataFrame(rows, SCHEMA)).collect()), key=repr)
    want = [(1, ""), (2, ""), (3, "plain text &am"), (None, "a b c"), (5, "cut of"), (5, "cut of"), (6, "deep"), (7, ""),
            (8, " ".join(["long text"] * 30_000))]
    assert got == sorted(want, key=repr)
    assert main_texts(spark.createDataFrame([], SCHEMA)).collect() == []


def test_copies_and_small_hosts(spark):
    page = "<body><div class=bar>Welcome</div><div class=post>{}</div></body>".format
    rows = [(i, "http://copies/", page("one text" if i < 190 else f"text {i}"), "") for i in range(200)]
    rows += [(200 + i, "http://small/", page(f"text {i}"), "") for i in range(3)]
    rows += [(300 + i, "http://slots/", page(f"text {i}").replace("Welcome", "Only here" if i == 7 else "Welcome"), "")
             for i in range(100)]
    got = {r.page_id: r.text for r in main_texts(spark.createDataFrame(rows, SCHEMA)).collect()}
    want = {i: "one text" if i < 190 else f"text {i}" for i in range(200)} | {200 + i: f"text {i}" for i in range(3)}
    assert got == want | {300 + i: "Only here text 7" if i == 7 else f"text {i}" for i in range(100)}


def test_names_and_notices_are_only_evidence(spark):
    """Made-up pages: articles inside elements named like frame, and a notice without a telling name."""
    wrapped = "<body><div class=elementor-widget-container><h1>Title {0}</h1><p>words of text {0}</p></div><div class=ad>x</div>"
    form = "<body><form id=page><nav>Menu</nav><div class='ad-box'>Buy</div><p>a longer text of page {0}</p></form>"
    notice = "<body><article><h1>Same title</h1><div class=x>We use cookies</div><p>an article with text {0}</p></article>"
    hosts = {"http://wrapped/": (wrapped, "Title {0} words of text {0}"), "http://form/": (form, "a longer text of page {0}"),
             "http://notice/": (notice, "Same title an article with text {0}")}
    rows, want = [], {}
    for host, (html, text) in hosts.items():
        for i in range(12):
            want[len(rows)] = text.format(i)
            rows.append((len(rows), host, html.format(i), ""))
    assert {r.page_id: r.text for r in main_texts(spark.createDataFrame(rows, SCHEMA)).collect()} == want


def texts(html):
    return [text for _, text in PageTree(html).blocks]


def test_blocks_of_odd_markup():
    assert texts("<p>a<b>b</b>c <i>d</i></p><ul><li>e<li>f</ul>") == ["abc d", "e", "f"]
    assert texts("<p title='>' class=x>1 < 2</p><!-- <p> --><A HREF=x>b</A><!doctype x><p data-x=\"a>b\">c") == [
        "1 < 2", "b", "c"]
    assert texts("<script>'<p>x</p>'</script>a<style>b</style><div class='with-sidebar'>c</div>") == ["a", "c"]
