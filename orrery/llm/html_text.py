"""Main text of web pages, without what a site repeats on its pages.

Two kinds of page parts go.  Some say themselves what they are: navigation,
footers, forms, scripts, and elements whose class, id or role names an advert, a
notice, a sidebar or comments.  Others only show in comparison: every element
subtree is hashed, Spark counts on how many differently titled pages of a host each
hash occurs, and subtrees that recur across many of them are template parts.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery.llm.tables import saved
from orrery.sources.tables import read_table

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[!?][^>]*>|[^<]+|<""", re.S)
_NAMED = re.compile(r"""(?:^|[\s"'])(class|id|role|hidden|aria-hidden)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript template iframe xmp".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
                   "math small span strike strong sub sup time tt u var wbr".split())
#: Elements that never hold main text.
DROPPED = frozenset("script style noscript template iframe xmp textarea head title svg annotation annotation-xml canvas object audio video map nav "
                    "footer aside form button select option datalist dialog menu".split())
#: Words in a class, id or role that mark a part as no main text.
MARKED = frozenset("ad ads adv advert adverts advertisement advertising banner promo promotion promoted sponsor sponsored nav navbar "
                   "navigation menu menubar breadcrumb breadcrumbs sidebar aside footer masthead cookie cookies consent gdpr notice "
                   "popup modal overlay newsletter subscribe subscription signup login share sharing social related recommended "
                   "recommendations comment comments commentlist disqus respond reply replies pagination pager search contentinfo "
                   "complementary toolbar widget skip hidden".split())
#: In a declared article these stay whatever their class or id says.
TEXTUAL = INLINE | frozenset("p h1 h2 h3 h4 h5 h6".split())
#: Elements nested deeper than this lie side by side in the tree; their text and order stay.
MAX_DEPTH = 400
#: An open paragraph ends where one of these begins.
ENDS_P = frozenset("address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr "
                   "main menu nav ol p pre section table ul".split())
#: Elements that end an open one of the same kind, and where the search for it stops.
REPEATS = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr td th", "table"),
           "td": ("td th", "tr table"), "th": ("td th", "tr table"), "option": ("option", "select")}
#: In a declared article these hold what its author wrote, even if other pages repeat it.
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol li dl dt dd table thead tbody tfoot tr td th figure figcaption".split())


class Node:
    """An element: its tag, its child nodes and strings, and whether it names itself as no main text."""

    __slots__ = ("tag", "children", "marked", "dropped")

    def __init__(self, tag: str, marked: bool = False):
        self.tag, self.children, self.marked, self.dropped = tag, [], marked, False


def _is_marked(attributes: str) -> bool:
    for name, *values in _NAMED.findall(attributes):
        value = "".join(values).lower()
        if name.lower() in ("hidden", "aria-hidden"):
            if value != "false":
                return True
        elif not MARKED.isdisjoint(re.split(r"[^a-z]+", value)):
            return True
    return False


def parse(page: str) -> Node:
    """The element tree of a page; ends left out are filled in and unknown ends ignored."""
    root = Node("html")
    # open elements, each with the node that takes its content
    stack, at, is_open = [("html", root)], 0, Counter(["html"])

    def close(depth: int) -> None:
        is_open.subtract(tag for tag, _ in stack[depth:])
        del stack[depth:]

    while found := _TOKEN.match(page, at):
        at = found.end()
        tag = found[2]
        if tag is None:
            text = found[0]
            if not text.startswith(("<!", "<?")):
                stack[-1][1].children.append(html.unescape(text))
            continue
        tag = tag.lower()
        if found[1]:
            for depth in range(len(stack) - 1, 0, -1) if is_open[tag] else ():
                if stack[depth][0] == tag:
                    close(depth)
                    break
            continue
        ends, until = (("p",), ("article", "section", "div", "td", "th", "li", "body")) if tag in ENDS_P else \
            tuple(map(str.split, REPEATS.get(tag, ("", ""))))
        for depth in range(len(stack) - 1, 0, -1) if any(is_open[end] for end in ends) else ():
            if stack[depth][0] in ends:
                close(depth)
                break
            if stack[depth][0] in until:
                break
        node = Node(tag, bool(found[3]) and _is_marked(found[3]))
        around = stack[-1][1]
        flat = len(stack) > MAX_DEPTH and tag not in RAW and tag not in VOID and (around.dropped or not (node.marked or tag in DROPPED))
        if flat:
            node = around
        else:
            around.children.append(node)
            node.dropped = around.dropped or node.marked or tag in DROPPED
        if tag in RAW:
            end = re.compile(f"</{tag}\\s*>", re.I).search(page, at)
            node.children.append(html.unescape(page[at : end.start() if end else len(page)]))
            at = end.end() if end else len(page)
        elif tag not in VOID:
            stack.append((tag, node))
            is_open[tag] += 1
    return root


def _is_dropped(node: Node, in_article: bool) -> bool:
    marked = node.marked and node.tag not in (TEXTUAL if in_article else ("html", "body", "article", "main"))
    return node.tag in DROPPED or marked or (node.tag == "header" and not in_article)


def _trim(node: Node, in_article: bool = False) -> None:
    """Remove the parts that name themselves as no main text.  An article's own header keeps its headings only."""
    kept = []
    for child in node.children:
        if isinstance(child, Node):
            if _is_dropped(child, in_article) or (node.tag == "header" and not re.fullmatch("h[1-6]|hgroup|div", child.tag)):
                continue
            _trim(child, in_article or child.tag in ("article", "main"))
        kept.append(child)
    node.children = kept


def _articles(node: Node) -> list[Node]:
    """The outermost declared articles, or the main element around other text."""
    found = []
    for child in node.children:
        if isinstance(child, Node):
            found += [child] if child.tag == "article" else _articles(child) or ([child] if child.tag == "main" else [])
    return found


def _hashes(node: Node, in_article: bool, out: dict) -> int:
    """Hash a subtree and note it, under its node, if it may be a template part."""
    parts = [node.tag]
    for child in node.children:
        parts.append(str(_hashes(child, in_article, out)) if isinstance(child, Node) else " ".join(child.split()))
    value = xxhash.xxh3_64_intdigest("\0".join(parts)) - (1 << 63)
    if node.tag not in INLINE and node.tag not in VOID and not (in_article and node.tag in PROSE):
        out[node] = value
    return value


def _blocks(node: Node, removed: set, parts: list[str]) -> None:
    """Collect text, with a blank at the edges of blocks."""
    for child in node.children:
        if isinstance(child, str):
            parts.append(child)
        elif child not in removed:
            edge = "" if child.tag in INLINE else " "
            parts.append(edge)
            _blocks(child, removed, parts)
            parts.append(edge)


class Page:
    """The main part of a page and the hashes of its subtrees."""

    def __init__(self, source: str | None):
        tree = parse(source or "")
        _trim(tree)
        articles = _articles(tree)
        self.main = Node("main")
        self.main.children = articles or tree.children
        self.hashes: dict[Node, int] = {}
        for node in self.main.children:
            if isinstance(node, Node):
                _hashes(node, bool(articles), self.hashes)
        for node in articles:
            self.hashes.pop(node, None)

    def text(self, templates: set = frozenset()) -> str:
        removed = {node for node, value in self.hashes.items() if value in templates}
        parts: list[str] = []
        _blocks(self.main, removed, parts)
        return " ".join("".join(parts).split())

    def content(self) -> int:
        """A hash of the page's whole main text, which copies of a page share."""
        return xxhash.xxh3_64_intdigest(self.text()) - (1 << 63)


def main_text(pages: DataFrame, least_pages: int = 5) -> DataFrame:
    """The main text of every page.

    ``pages`` has ``page_id``, ``url`` and ``html``.  Returns these ids with ``text``:
    character references decoded, white space inside a block made one blank, blocks
    joined by one blank in page order, empty if nothing is left.  A page that declares
    articles is read from them alone.

    Subtrees go if they occur on at least ``least_pages`` pages of the host, however many
    it has, counting pages of the same text once, since copies of an article are no
    template.  Null or broken urls share one host; null pages have no text.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1)), F.lit(""))
    pages = pages.select("page_id", "url", "html", host.alias("host"))

    def subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parsed = [Page(source) for source in batch["html"].to_pylist()]
            yield pa.record_batch({"host": batch["host"], "digest": batch["digest"],
                                   "content": pa.array([page.content() for page in parsed], pa.int64()),
                                   "hashes": pa.array([list(set(page.hashes.values())) for page in parsed], pa.list_(pa.int64()))})

    # equal pages of a host have equal templates, so a page is known by its host and a digest
    pages = pages.withColumn("digest", F.unhex(F.md5("html")))
    parts = saved(pages.select("host", "html", "digest").mapInArrow(
        subtrees, "host string, digest binary, content long, hashes array<long>"), "page-subtrees")
    templates = saved(parts.select("host", "content", F.explode("hashes").alias("hash")).distinct()
                      .groupBy("host", "hash").count().where(F.col("count") >= least_pages).select("host", "hash"), "site-templates")
    found = saved(parts.select("host", "digest", F.explode("hashes").alias("hash")).join(templates, ["host", "hash"])
                  .groupBy("host", "digest").agg(F.collect_set("hash").alias("templates")), "page-templates")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [Page(source).text(set(templates or ())) for source, templates
                     in zip(batch["html"].to_pylist(), batch["templates"].to_pylist())]
            yield pa.record_batch({"page_id": batch["page_id"], "url": batch["url"], "text": pa.array(texts, pa.string())})

    id_type = pages.schema["page_id"].dataType.simpleString()
    return pages.join(found, ["host", "digest"], "left").select("page_id", "url", "html", "templates").mapInArrow(
        extract, f"page_id {id_type}, url string, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    return main_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
