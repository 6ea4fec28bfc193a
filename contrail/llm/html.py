"""Main text of web pages by tree scoring."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from contrail.llm.rows import packed, unpacked

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][\w:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"([^\s=\"'/]+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

#: Elements whose content is no text of the page.
SILENT = {"script", "style", "title", "textarea", "noscript", "template", "svg", "iframe", "object", "math"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that never hold article text.
ASIDE = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "head", "label"}
#: Words in class, id or role that mark something other than the article.
OTHER = set(
    "ad ads adv advert advertisement advertising banner breadcrumb breadcrumbs consent "
    "cookie cookies footer login masthead menu modal nav navbar navigation newsletter notice "
    "notices pagination popup promo promotion recommended related search share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that say what part of a page such an element is. Inside an article, a name
#: with any other word, as in "share-price", may well be about the article's subject.
PARTS = set(
    "area article bar block bottom box btn button buttons column container content footer form group "
    "header icon icons inline inner item items left line link links list main outer panel post posts "
    "right section site slot story stories text top unit wrap wrapper".split()
)
#: Words that mark what readers wrote, which can be longer than the article.
REPLIES = {"comment", "comments", "disqus", "respond"}
#: A name with one of these tells what stands in or beside an element, as in "with-sidebar".
STATES = {"with", "without", "no", "has", "open", "closed"}
BLOCKS = set(
    "address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
ARTICLE = {"article", "main"}
#: Elements for any purpose. All other blocks hold text, such as paragraphs, headings and sections.
GROUPS = {"div", "center", "fieldset", "article", "main", "header"}
#: Characters outside links from which bare words in such an element are a passage of text.
PASSAGE = 80
#: Why an element isn't the article, by rising certainty. Only the first two can be mistaken.
NAMED, REPLY, APART, HIDDEN = 1, 2, 3, 4
#: An opening tag ends an open element of these kinds.
CLOSES = {
    "li": {"li", "p"},
    "dd": {"dd", "dt", "p"},
    "dt": {"dd", "dt", "p"},
    "tr": {"tr", "td", "th", "p"},
    "td": {"td", "th", "p"},
    "th": {"td", "th", "p"},
}
_SCOPES = {"ul", "ol", "dl", "table", "article", "section", "main", "body"}


@dataclass
class Node:
    tag: str
    parent: Node | None = None
    other: int = 0  # NAMED to HIDDEN if the element isn't the article
    parts: list = field(default_factory=list)  # texts, None at a block's edge, and nodes
    score: float = 0.0
    chars: int = 0
    linked: int = 0
    own_linked: int = 0  # without the blocks inside
    has_blocks: bool = False  # text in a paragraph, heading or the like
    inside: int = 0  # the most certain mark of the element and those around it
    weight: float = 0.0  # points of all paragraphs inside


def _mark(tag: str, attributes: str, inside_article: bool) -> int:
    """The reason why an element isn't the article, or 0."""
    found = 0
    if tag in ASIDE or tag == "header" and not inside_article:
        found = NAMED if tag in ("form", "head") else APART
    if not attributes or tag in ARTICLE or tag in ("html", "body"):
        return found
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name == "hidden" or name == "style" and "display:none" in value.lower().replace(" ", ""):
            return HIDDEN
        if name in ("class", "id", "role"):
            for part in value.split():
                words = {w.lower() for w in _NAME_PART.findall(part)}
                if words & STATES or inside_article and words - OTHER - REPLIES - PARTS:
                    continue
                found = max(found, REPLY if words & REPLIES else NAMED if words & OTHER else 0)
    return found


def _tree(html: str) -> Node:
    """Block elements as nodes; inline markup leaves only its text, and links are measured."""
    root = node = Node("html")
    at = links = articles = 0

    def text(end: int) -> None:
        if end > at:
            node.parts.append(found := html[at:end])
            size = len(found.strip())
            node.chars += size
            node.linked += size if links else 0

    position = 0
    while match := _MARKUP.search(html, position):
        text(match.start())
        at = position = match.end()
        closing, tag, attributes = match.group(1), (match.group(2) or "").lower(), match.group(3)
        if tag in ("svg", "math") and attributes.endswith("/"):
            continue
        if tag in SILENT and not closing:
            end = re.compile(rf"</{tag}\s*>", re.I).search(html, at)
            at = position = end.end() if end else len(html)
        elif tag == "a":
            links = 0 if closing else 1
        elif tag == "br":
            node.parts.append(" ")
        elif tag in BLOCKS or tag in ASIDE:
            if closing:
                above = node
                while above and above.tag != tag:
                    above = above.parent
                if above and above.parent:
                    while node is not above.parent:
                        articles -= node.tag in ARTICLE
                        node = node.parent
                links = 0
            elif tag not in ("html", "body") and tag not in EMPTY:
                ends = CLOSES.get(tag, {"p"})
                above = node
                while above.parent and above.tag not in ends and above.tag not in _SCOPES and above.tag != "div":
                    above = above.parent
                if above.tag in ends:
                    node = above.parent
                child = Node(tag, node, _mark(tag, attributes, articles > 0))
                node.parts.append(child)
                node = child
                articles += tag in ARTICLE
            else:
                node.parts.append(None)
    text(len(html))
    return root


def _points(node: Node) -> float:
    """Points of a node's own text, without that of the blocks in it."""
    own = "".join(p for p in node.parts if isinstance(p, str))
    if not own.strip():
        return 0.0
    return (1 + own.count(",") + min(len(own) / 100, 3)) * (1 - node.linked / max(1, node.chars))


def _unmark_wrappers(root: Node) -> None:
    """Clear the marks of elements that stand around the article.

    A name such as "sidebar-layout" can belong to a wrapper of the whole page.
    If every ``article`` or ``main`` is inside marked elements, the longest one
    is freed, unless it is a teaser beside five times as much other text. On
    other pages without a free one, elements with most of the text are.
    """
    order, free = [root], 0.0
    for node in order:
        node.weight = _points(node)
        free += 0 if node.inside else node.weight
        for part in node.parts:
            if isinstance(part, Node) and part.other != HIDDEN:
                part.inside = max(node.inside, part.other)
                order.append(part)
    for node in reversed(order):
        if node.parent and node.other <= NAMED:
            node.parent.weight += node.weight
    articles = [n for n in order if n.tag == "main" or n.tag == "article" and n.inside <= NAMED]
    if any(not n.inside for n in articles):
        return
    above = max(articles, key=lambda n: n.weight, default=None)
    if above and 5 * above.weight >= free:
        while above:
            above.other, above = 0, above.parent
        return
    likely = NAMED if root.weight else REPLY
    for node in order:
        if node.other == likely and 2 * node.weight > root.weight:
            node.other = 0


def _score(node: Node) -> None:
    """Give every ancestor its share of the points of the paragraphs below it."""
    stack, order = [node], []
    while stack:
        order.append(found := stack.pop())
        stack.extend(p for p in found.parts if isinstance(p, Node) and not p.other)
    for found in reversed(order):
        if points := _points(found):
            above, share = found if found.tag in ("div", "td") else found.parent or found, 1.0
            while above and share > 0.1:
                above.score += points * share
                above, share = above.parent, share / 2
    for found in order:
        found.own_linked = found.linked
    for found in reversed(order):
        found.has_blocks |= found.tag not in GROUPS and found.chars > found.linked
        if found.parent:
            found.parent.has_blocks |= found.has_blocks
            found.parent.chars += found.chars
            found.parent.linked += found.linked


def _belongs(node: Node, best: Node) -> bool:
    """Whether a node beside the article's container is text of the article."""
    free = node.chars - node.linked
    if node.other or 2 * free <= node.chars:
        return False
    return node.has_blocks or free >= PASSAGE or node.score >= max(best.score / 5, 1)


def _beside(node: Node, best: Node) -> bool:
    """Whether a node next to an ``article`` or ``main`` element belongs to it.

    ``main`` holds all of the text by definition, so only something much like it
    does. An h1 is the headline of an article without one, else the site's name.
    """
    if best.tag == "main":
        return not node.other and node.score >= max(best.score / 5, 1)
    if node.tag != "h1":
        return _belongs(node, best)
    stack = [best]
    while stack:
        inner = stack.pop()
        if inner.tag == "h1":
            return False
        stack.extend(p for p in inner.parts if isinstance(p, Node))
    return not node.other


def _widened(best: Node) -> Node:
    """The outermost element around ``best``, with all that isn't the article marked."""
    node = best
    while above := node.parent:
        own = "".join(p for p in above.parts if isinstance(p, str))
        loose = above.own_linked * 2 < len(own.strip())
        for part in above.parts:
            if isinstance(part, Node) and part is not node and not _belongs(part, best):
                title = part.tag == "h1" and node is best and not part.other
                part.other = part.other or (0 if title else NAMED)
        if not loose:
            above.parts = [None if isinstance(p, str) else p for p in above.parts]
        node = above
    return node


def _blocks(node: Node, out: list[str]) -> None:
    """The text of a node, one entry for each block, without what isn't the article."""
    stack, run = [iter(node.parts)], []

    def close() -> None:
        if block := " ".join(unescape("".join(run)).split()):
            out.append(block)
        run.clear()

    while stack:
        part = next(stack[-1], stack)
        if part is stack:
            stack.pop()
            close()
        elif part is None:
            close()
        elif isinstance(part, str):
            run.append(part)
        else:
            close()
            if not part.other:
                stack.append(iter(part.parts))
    close()


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in order, one to a line.

    Paragraphs give points for their length and commas to their ancestors,
    half as many at each step up, less for text inside links. The container
    with the most points is the article, widened to an enclosing ``article``
    or ``main`` element; titles and text beside it belong to it.
    Without such an element, everything around the container that reads as
    text belongs to it too: paragraphs, headings, lists, sections, elements
    that hold these, and passages of bare words, unless they are mostly links
    or named as something else.
    """
    root = _tree(html or "")
    _unmark_wrappers(root)
    _score(root)
    best, stack = root, [root]
    while stack:
        node = stack.pop()
        if node.score * (1 - node.linked / max(1, node.chars)) > best.score * (
            1 - best.linked / max(1, best.chars)
        ):
            best = node
        stack.extend(p for p in node.parts if isinstance(p, Node) and not p.other)
    above = best
    while above:
        if above.tag in ARTICLE:
            best = above
        above = above.parent
    out: list[str] = []
    if best.tag not in ARTICLE:
        _blocks(_widened(best), out)
        return "\n".join(out)
    siblings = [p for p in best.parent.parts if isinstance(p, Node)]
    for node in siblings:
        if node is best or _beside(node, best):
            _blocks(node, out)
    return "\n".join(out)


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text of each page, and ``n_chars``.

    Every page is read whole, whatever its markup; null or empty HTML, and
    pages without an article, give an empty text.
    """

    def of_pages(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(html) for html in pages.to_pylist()], pa.string())

    rows = packed(pages, text=arrow_udf(of_pages, "string")(F.col(f"`{html_col}`")))
    return unpacked(rows, pages.columns, text=F.col("text"), n_chars=F.length("text").cast("long"))


def run_extract_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return extract_text(pages).select("page_id", "url", "text", "n_chars")
