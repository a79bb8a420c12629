"""The main text of web pages by composite text density.

A page becomes a tree of elements.  What is boilerplate by its tag, its class or
id names, or because it is hidden is left out.  Every other element gets a
density, its characters per tag, lowered the more of them are links; the
element whose children have the largest sum of densities holds the main text.
What stands beside it or beside an element around it belongs to it as well if it
isn't mostly links: paragraphs, headings, lists and the like however short they
are, and containers that reach the least density on the way up to the body.
"""

from __future__ import annotations

import html
import math
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkledger.session import ship_package

#: A comment, another declaration, or a tag; quoted attribute values may hold ">".
MARKUP = re.compile(r"""<!--(?:>|->|.*?(?:-->|--!>|\Z))|<[!?][^>]*+(?:>|\Z)"""
                    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*+)(?:>|\Z)""", re.S)
ATTRIBUTE = re.compile(r"""([^\s=/>"']+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))|(\bhidden\b)""")
#: Elements whose content is text up to their end tag.
RAW = frozenset("script style textarea title noscript template iframe xmp noembed noframes".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold main text.
BOILERPLATE = RAW | frozenset("head nav footer aside form button select dialog menu svg canvas object audio video".split())
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol optgroup option p
    pre section summary table tbody td tfoot th thead tr ul""".split())
#: Blocks of text, as opposed to containers.
TEXT = frozenset("p h1 h2 h3 h4 h5 h6 hgroup header blockquote pre ul ol dl table figure address b em i span strong a".split())
LINKS = 0.3     # least share of link text in a block that is mostly links
#: A start tag that ends an open element of the given kinds, up to a border.
CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
          "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
          "option": ({"option"}, {"select"})}
#: Parts of class and id names that mark boilerplate.
NOISE = frozenset("""ad ads adsense advert adverts advertisement advertising sponsor sponsored promo promotion banner
    cookie cookies consent gdpr notice notices popup modal overlay newsletter subscribe subscription signup login
    sidebar menu nav navbar navigation breadcrumb breadcrumbs footer header masthead comment comments commentlist
    disqus reply replies respond related recommended recommendations share sharing social widget widgets pagination
    pager toolbar search""".split())
#: Parts that show the name is about a container of text, as in "has-sidebar".
CONTAINER = frozenset("no has with without content article entry post body main text wrapper container page".split())
PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Element:
    __slots__ = ("tag", "parent", "children", "begin", "end", "own", "chars", "tags", "link_chars", "link_tags", "density", "total")

    def __init__(self, tag: str, parent: "Element | None", begin: int):
        self.tag, self.parent, self.begin, self.end = tag, parent, begin, begin
        self.children: list[Element] = []
        self.own = self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.total = 0.0


def _is_noise(tag: str, attributes: str, in_text: bool) -> bool:
    """Whether an element is boilerplate; ``in_text``: inside an article or main element."""
    if tag in BOILERPLATE or tag == "header" and not in_text:
        return True
    if not attributes or tag in ("html", "body", "main"):
        return False
    for name, *values, hidden in ATTRIBUTE.findall(attributes):
        value = "".join(values)
        name = name.lower()
        if hidden or name == "aria-hidden" and value == "true":
            return True
        if name == "style" and re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value):
            return True
        if name == "role" and value in ("navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert"):
            return True
        if name in ("class", "id"):
            for word in value.split():
                parts = {p.lower() for p in PARTS.findall(word)}
                if parts & NOISE and not parts & CONTAINER:
                    return True
    return False


def parse(page: str) -> tuple[Element, list[str | None]]:
    """The tree without boilerplate, and the page's pieces of text; None ends a block."""
    pieces: list[str | None] = []
    root = node = Element("#page", None, 0)
    skipped: list[str] = []     # open elements inside boilerplate
    at = in_text = 0

    def text(low: int, high: int) -> None:
        if low < high and not skipped:
            piece = html.unescape(page[low:high])
            pieces.append(piece)
            node.own += len(piece.strip())

    def close(until: Element) -> None:
        nonlocal node, in_text
        while True:
            done = node
            done.end = len(pieces)
            in_text -= done.tag in ("article", "main")
            node = done.parent
            if done.tag in BLOCKS:
                pieces.append(None)
            if done is until:
                return

    def find(tags, borders) -> Element | None:
        up = node
        while up is not root and up.tag not in borders:
            if up.tag in tags:
                return up
            up = up.parent
        return None

    while found := MARKUP.search(page, at):
        text(at, found.start())
        at = found.end()
        if found[2] is None:
            continue
        tag, attributes = found[2].lower(), found[3]
        if found[1]:
            if skipped:
                if tag in skipped:
                    while skipped.pop() != tag:
                        pass
            elif opened := find({tag}, ()):
                close(opened)
            elif tag in BLOCKS:
                pieces.append(None)
            continue
        if tag in RAW:
            end = re.compile(rf"</{tag}(?=[\s/>])", re.I).search(page, at)
            at = end.start() if end else len(page)
            after = page.find(">", at)
            at = after + 1 if end and after >= 0 else len(page)
            continue
        if tag in VOID:
            if not skipped:
                pieces.append(None if tag == "hr" else " " if tag == "br" else "")
                node.tags += 1
            continue
        if skipped:
            if tag == skipped[0] or tag in BLOCKS or tag in BOILERPLATE:
                skipped.append(tag)
            continue
        if tag in BLOCKS and (opened := find({"p"}, {"td", "th", "button", "caption"})):
            close(opened)
        if tag in CLOSES and (opened := find(*CLOSES[tag])):
            close(opened)
        if tag in BLOCKS:
            pieces.append(None)
        if _is_noise(tag, attributes, in_text > 0):
            skipped = [tag]
            continue
        child = Element(tag, node, len(pieces))
        node.children.append(child)
        node = child
        in_text += tag in ("article", "main")
    text(at, len(page))
    while node is not root:
        close(node)
    root.end = len(pieces)
    return root, pieces


def measure(root: Element) -> Element:
    """Fill in all densities; return the element with the largest sum of its children's."""
    order = [root]
    for node in order:
        order += node.children
    for node in reversed(order):
        node.chars += node.own
        node.tags += len(node.children)
        for child in node.children:
            node.chars += child.chars
            node.tags += child.tags
            node.link_chars += child.chars if child.tag == "a" else child.link_chars
            node.link_tags += child.link_tags + (child.tag == "a")
    share = root.link_chars / max(root.chars, 1)
    best = root
    for node in order:
        chars, tags, links = node.chars, max(node.tags, 1), max(node.link_chars, 1)
        if chars:
            base = math.log(chars / max(chars - node.link_chars, 1) * node.link_chars + share * chars + math.e)
            ratio = chars / links * tags / max(node.link_tags, 1)
            node.density = chars / tags * math.log(ratio + math.e) / math.log(max(base, 1) + 1)
    for node in order:
        node.total = node.own + sum(c.density for c in node.children)
        if node.total > best.total:
            best = node
    return best


def extract(page: str | None) -> str:
    """The main text: one line per block, white space inside a block as one space."""
    root, pieces = parse(page or "")
    best = measure(root)
    path = [best]
    while path[-1].parent is not None:
        path.append(path[-1].parent)
    least = min((n.density for n in path if n.tag not in ("#page", "html")), default=0)
    spans = [(best.begin, best.end)]
    for node, above in zip(path, path[1:]):
        at = above.begin
        for child in above.children:
            spans.append((at, child.begin))   # text of the surrounding element itself
            at = child.end
            if child is not node and child.link_chars < LINKS * child.chars and (
                    child.tag in TEXT or child.density >= least):
                spans.append((child.begin, child.end))
        spans.append((at, above.end))
    blocks: list[str] = []
    for begin, end in sorted(spans):
        block: list[str] = []
        for piece in [*pieces[begin:end], None]:
            if piece is not None:
                block.append(piece)
            elif block:
                if line := " ".join("".join(block).split()):
                    blocks.append(line)
                block = []
    return "\n".join(blocks)


def main_texts(pages: DataFrame, column: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text of each page; null and empty pages have an empty one."""
    ship_package(pages.sparkSession)

    @F.arrow_udf("string")
    def text(values: pa.Array) -> pa.Array:
        return pa.array([extract(v.as_py()) for v in values], pa.string())

    return pages.withColumn("text", text(F.col(column).cast("string")))
