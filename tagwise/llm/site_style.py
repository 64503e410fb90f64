"""Main text of web pages through a style tree of each site.

Pages of one host share their frame.  All their element trees are merged into one style
tree per host: a style node is the path of elements (tag, class, id, role) that leads to
an element, and it counts on how many pages it stands and what it held there.

* Presentation: children that look the same on all pages are template, children that vary
  carry information.
* Content: text that recurs on all pages says nothing about any of them.

Each is the entropy over the host's distinct pages, to the base of their number: 0 if all
are equal, 1 if all differ.  Copies of a page count once, so they do not make its text look
like template.  A node's importance is the larger one.  In nodes below the limit, the texts
that recur are removed from each page, and what only few pages have there stays.

Tags and names are evidence beside it.  Navigation, footers, asides, scripts and reader
comments are frame wherever they stand.  Any other element whose tag, class, id or role
speaks of frame is taken at its word unless it holds most of the page's main text, as page
builders and page-wide forms do.  Main text is what stands in ``article`` or ``main``, or all
text where a page has neither.  Inside them the tree decides as elsewhere, but headings and
nodes with at least half of the main text stay, so articles that a host repeats are kept.

Trees are counted, not collected: every page sends one short row per node, which is
combined before the shuffle, so a host with a third of all pages is no heavier than others.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagwise.session import checkpoint_root, fresh_dir

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
FRAME = frozenset(
    "nav footer aside script style noscript template head title iframe object svg canvas button "
    "select textarea dialog menu".split())
MAYBE_FRAME = frozenset({"header", "form"})
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
INLINE = frozenset(
    "a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup "
    "time tt u var wbr".split())
# Elements that an opening tag of the same group ends when their end tag was left out.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
            "th": {"td", "th"}, "option": {"option"}}
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr "
    "main menu nav ol p pre section table ul".split())
FRAME_NAME = re.compile(
    r"(?!(?:with|has|no)[-_])(?:.*[-_])?(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|"
    r"popup|modal|nav|navbar|navigation|menu|breadcrumbs?|sidebar|masthead|footer|related|share|social|"
    r"subscribe|newsletter|login|search|widget|complementary|contentinfo)(?:[-_].*)?", re.I)
COMMENTS_NAME = re.compile(r"(?!(?:with|has|no)[-_])(?:.*[-_])?(?:comments?|disqus|replies)(?:[-_].*)?", re.I)
# The share of a page's main text from which on an element is no frame, whatever its name.
MAIN_SHARE = 0.75
PARAGRAPH_LIMITS = FRAME | MAYBE_FRAME | {"article", "main", "div", "section", "td", "li"}
LIST_LIMITS = frozenset({"ul", "ol", "dl", "table", "select"})
RAW = frozenset({"script", "style", "title", "textarea", "iframe", "noscript"})
# A node must stand on so many distinct pages to be judged, or on all pages of a smaller host.
MIN_PAGES = 5
# The share of a node's pages from which on a text recurs.
RECURRING = 0.01


# A comment, a declaration, or a tag with its name and attributes; cut ones reach the end.
MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*(?:>|\Z)|(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+|[^>]*)(?:>|\Z))""",
    re.S)
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""")


@dataclass(slots=True)
class Element:
    """One element of a page: its style path, child styles and the text directly in it.

    ``frame`` is sure, ``maybe_frame`` is judged once the page is read; ``size`` is then the
    main text in the element.
    """

    tag: str
    style: str = ""
    frame: bool = False
    maybe_frame: bool = False
    declared: bool = False
    parent: Element | None = None
    path: int = 0
    size: int = 0
    styles: list[str] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)


class PageTree:
    """Elements of a page in order, and its text outside the frame in blocks.

    A block is (element, text); white space in it is reduced to single spaces.
    """

    def __init__(self, html: str):
        self.at = Element("")
        self.elements = [self.at]
        self.pieces: list[tuple[Element, str]] = []
        self.runs: list[tuple[Element, list[tuple[Element, str]]]] = []
        at = 0
        while tag := MARKUP.search(html, at):
            self._text(html[at:tag.start()])
            at = tag.end()
            if not (name := tag[2]):
                continue
            name = name.lower()
            if tag[1]:
                self._close(name)
            elif self._open(name, tag[3]) and name in RAW:
                closing = re.compile(f"</{name}", re.I).search(html, at)
                at = closing.start() if closing else len(html)
        self._text(html[at:])
        self._break()
        self._judge_names()
        self.blocks = list(self._blocks())

    def _text(self, data: str) -> None:
        if data and not self.at.frame:
            self.pieces.append((self.at, data))

    def _break(self) -> None:
        """End the block; its text counts for the nearest element that makes blocks."""
        if self.pieces:
            node = self.at
            while node.parent and node.tag in INLINE:
                node = node.parent
            self.runs.append((node, self.pieces))
            self.pieces = []

    def _judge_names(self) -> None:
        """Decide which elements are frame, and name the style paths of all others."""
        declared = any(e.declared for e in self.elements)
        for _, pieces in self.runs:
            for element, data in pieces:
                if element.declared or not declared:
                    element.size += len(data.strip())
        for element in reversed(self.elements[1:]):
            element.parent.size += element.size
        self.size = self.elements[0].size
        for element in self.elements[1:]:
            above = element.parent
            element.frame |= above.frame or element.maybe_frame and (
                not self.size or element.size < MAIN_SHARE * self.size)
            if not element.frame:
                above.styles.append(element.style)
                element.path = xxhash.xxh3_64_intdigest(element.style, above.path) >> 1

    def _blocks(self) -> Iterator[tuple[Element, str]]:
        for node, pieces in self.runs:
            text = "".join(data for element, data in pieces if not element.frame)
            if text := " ".join((unescape(text) if "&" in text else text).split()):
                node.texts.append(text)
                yield node, text

    def _open(self, tag: str, attributes: str) -> bool:
        """Add an element; False if it can hold nothing."""
        if tag not in INLINE:
            self._break()
            if tag in ENDS_PARAGRAPH:
                self._end("p", PARAGRAPH_LIMITS)
            for ended in ENDED_BY.get(tag, ()):
                self._end(ended, LIST_LIMITS)
        if tag in VOID:
            return False
        names = []
        if attributes and not attributes.isspace():
            names = [(k.lower(), re.sub("[0-9]+", "", unescape(a or b or c)))
                     for k, a, b, c in ATTRIBUTE.findall(attributes) if k.lower() in ("class", "id", "role")]
        above = self.at
        style = " ".join([tag, *(f"{k}={v}" for k, v in names)])
        words = [] if tag in ("html", "body", "article", "main") else [word for _, v in names for word in v.split()]
        self.at = Element(
            tag, style, above.frame or tag in FRAME or any(COMMENTS_NAME.fullmatch(word) for word in words),
            tag in MAYBE_FRAME and not (tag == "header" and above.declared)
            or any(FRAME_NAME.fullmatch(word) for word in words),
            above.declared or tag in ("article", "main"), above)
        self.elements.append(self.at)
        return True

    def _end(self, tag: str, limits: frozenset) -> None:
        """Close the nearest open ``tag``, unless one of ``limits`` stands in between."""
        node = self.at
        while node.parent and node.tag != tag and node.tag not in limits:
            node = node.parent
        if node.parent and node.tag == tag:
            self.at = node.parent

    def _close(self, tag: str) -> None:
        if tag not in INLINE:
            self._break()
        self._end(tag, frozenset())


def _signed(number: int) -> int:
    return number - (1 << 64) if number >> 63 else number


def _identity(tree: PageTree, nodes: list[dict]) -> bytes:
    """What copies of a page have in common: the longest block of a declared article, or else everything."""
    article = max((text for e, text in tree.blocks if e.declared), key=len, default=None)
    return (article or "\n".join([repr(nodes), *(text for _, text in tree.blocks)])).encode("utf-8", "surrogatepass")


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per page its blocks of text and, for the style tree, what its style nodes hold."""
    for batch in batches:
        for at in range(0, len(batch), 200):
            part, blocks, nodes, digests = batch.slice(at, 200), [], [], []
            for html in part.column(2):
                tree = PageTree(html.as_py() or "")
                held: dict[int, tuple[list, list]] = {}
                declared = {}
                for e in tree.elements:
                    if not e.frame:
                        styles, texts = held.setdefault(e.path, ([], []))
                        styles.append("|".join(e.styles))
                        texts += e.texts
                        if e.declared:
                            declared[e.path] = e.tag
                # In a declared article, headings and the bulk of the text are not judged.
                kept = {path for path, tag in declared.items()
                        if tag in HEADINGS or not held[path][1] or 2 * sum(map(len, held[path][1])) >= tree.size}
                content = {path: _signed(xxhash.xxh3_64_intdigest(" ".join(t), path)) if t and path not in kept else None
                           for path, (_, t) in held.items()}
                nodes.append([
                    {"path": path, "children": _signed(xxhash.xxh3_64_intdigest("/".join(s))), "content": content[path]}
                    for path, (s, _) in held.items() if path not in kept])
                blocks.append([{"content": content[e.path], "text": text} for e, text in tree.blocks])
                digests.append(_signed(xxhash.xxh3_64_intdigest(_identity(tree, nodes[-1]))))
            yield pa.RecordBatch.from_arrays(
                [*part.columns[:2], pa.array(blocks, BLOCKS), pa.array(nodes, NODES), pa.array(digests, pa.int64())],
                names=["page_id", "url", "blocks", "nodes", "digest"])


BLOCKS = pa.list_(pa.struct([("content", pa.int64()), ("text", pa.string())]))
NODES = pa.list_(pa.struct([("path", pa.int64()), ("children", pa.int64()), ("content", pa.int64())]))


def style_trees(nodes: DataFrame) -> DataFrame:
    """``host, path, pages, presentation, content`` for every style node.

    ``nodes (host, path, children, content)`` has one row per node and page.  ``presentation``
    is the entropy of the node's child lists over its pages, ``content`` that of its texts
    (null without text).
    """
    def spread(column: str, name: str) -> DataFrame:
        """The entropy of the values over the pages: 1 if all differ, 0 if all are equal."""
        n = nodes.filter(F.col(column).isNotNull()).groupBy("host", "path", column).agg(F.count("*").alias("n"))
        part = n.groupBy("host", "path").agg(F.sum("n").alias("pages"), F.sum(F.col("n") * F.log("n")).alias("nlogn"))
        entropy = F.log("pages") - F.col("nlogn") / F.col("pages")
        return part.select("host", "path", "pages", F.when(
            F.col("pages") > 1, entropy / F.log("pages")).otherwise(1.0).alias(name))

    return spread("children", "presentation").join(
        spread("content", "content").drop("pages"), ["host", "path"], "left")


def recurring_texts(nodes: DataFrame, limit: float) -> DataFrame:
    """``host, recurring``: the contents that recur in nodes whose importance is below ``limit``.

    ``nodes`` is as in ``style_trees``; the node with path 0 is the page itself.
    """
    trees = style_trees(nodes)
    hosts = trees.filter("path = 0").select("host", F.col("pages").alias("host_pages"))
    template = trees.filter(F.greatest("presentation", F.coalesce("content", F.lit(1.0))) < limit).join(hosts, "host").filter(
        F.col("pages") >= F.least(F.lit(MIN_PAGES), "host_pages")).select("host", "path", "pages")
    repeated = nodes.filter("content is not null").groupBy("host", "path", "content").agg(F.count("*").alias("n")).filter("n > 1")
    return repeated.join(template, ["host", "path"]).filter(F.col("n") >= RECURRING * F.col("pages")).groupBy("host").agg(
        F.collect_set("content").alias("recurring"))


def host_of(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))


def main_texts(pages: DataFrame, limit: float = 0.2) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages (page_id, url, html)``.

    ``text`` has the blocks of the page in order, white space inside them reduced to one
    space, character references decoded; it is empty if nothing is left.  A null or empty
    ``html`` has no text; a null or odd ``url`` counts as one host without a name.  Style
    nodes on fewer than five distinct pages are too few to judge and stay, unless the host has
    no more pages; a single page is never judged.  Repeated rows are
    extracted one by one, an empty table gives no rows, other columns are ignored.
    """
    spark = pages.sparkSession
    checkpoint_root(spark)
    folder = fresh_dir(spark, "site-style")
    (
        pages.select("page_id", "url", "html")
        .mapInArrow(_parse, "page_id long, url string, blocks array<struct<content: long, text: string>>, "
                            "nodes array<struct<path: long, children: long, content: long>>, digest long")
        .withColumn("host", host_of(F.col("url"))).write.parquet(f"{folder}/parsed")
    )
    parsed = spark.read.parquet(f"{folder}/parsed")
    (
        parsed.groupBy("host", "digest").agg(F.min("nodes").alias("nodes")).select("host", F.inline("nodes"))
        .write.parquet(f"{folder}/nodes")
    )
    recurring_texts(spark.read.parquet(f"{folder}/nodes"), limit).write.parquet(f"{folder}/recurring")
    judged = parsed.select("page_id", "url", "host", "blocks").join(spark.read.parquet(f"{folder}/recurring"), "host", "left")
    left_out = F.coalesce("recurring", F.array().cast("array<long>"))
    kept = F.filter("blocks", lambda b: b.content.isNull() | ~F.array_contains(left_out, b.content))
    return judged.select("page_id", "url", F.array_join(F.transform(kept, lambda b: b.text), " ").alias("text"))
