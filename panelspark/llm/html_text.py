"""Main text of web pages by composite text density.

For every element of a page the density is its number of characters per tag,
adjusted for links: text inside links counts against it.  Of the elements
that hold blocks, the one whose children's densities have the largest sum
holds the main text.  The lowest density on the path up to the body is the
threshold that what stands beside it must reach to belong to the text.  Short
pieces don't reach it: headings belong to the text all the same, and so do
paragraphs without links, such as a byline or a last line.  An element that the
page marks as its article only bounds the search: within it, nothing but
stretches of links below the threshold is left out.

Elements that never hold an article's words (menus, scripts, forms, adverts,
reader comments, ...) are left out by tag, role, class or id before densities
are computed.  A class or id doesn't count where the element holds an article
or nearly all of the page's text; replies are left out even if each is marked as
an article, as long as there is another one.  The text is returned in blocks, one for each paragraph,
heading, list item or the like, joined by an empty line.  Null, empty and
textless pages give the empty text; unclosed and cut-off markup is read as
browsers do.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that run on within a line; all others begin and end a block.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s "
                   "samp small span strike strong sub sup td th time tt u var wbr".split())
#: Elements without words of the article.
DROPPED = frozenset("applet aside audio button canvas dialog embed footer form frame frameset head iframe input "
                    "map menu nav noframes noscript object option script select style svg template textarea title "
                    "video".split())
ROLES = frozenset("alert banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
#: Words in a class or id that name something other than the article.
NAMES = frozenset("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies "
                  "disqus footer header masthead menu modal nav navbar navigation newsletter notice outbrain pagination "
                  "pager popup promo promoted recommended related replies reply responses share sharing sidebar signup social sponsor "
                  "sponsored subscribe subscription taboola toolbar widget".split())
#: Those that name what readers have written.
READERS = frozenset("comment comments disqus replies reply responses".split())
#: Parts of a class that tell what an element has or allows, not what it is.
STATES = re.compile(r"(?<!\S)(?:has|no|with|without)-\S+|\S+-(?:open|closed|enabled|disabled)(?!\S)")
#: With one of these words, a header is the article's own.
OWN = frozenset("article content entry post story".split())
#: An open element that ends when one of these starts.
ENDED_BY = {
    "p": frozenset("address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 "
                   "h5 h6 header hr main menu nav ol p pre section table ul".split()),
    "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]),
    "tr": frozenset(["tr", "tbody", "tfoot"]), "td": frozenset(["td", "th", "tr", "tbody", "tfoot"]),
    "th": frozenset(["td", "th", "tr", "tbody", "tfoot"]), "option": frozenset(["option", "optgroup"])}
#: The open elements that each tag ends.
ENDS = {tag: [name for name, tags in ENDED_BY.items() if tag in tags] for tags in ENDED_BY.values() for tag in tags}
#: Elements that can hold an article.
HOLDERS = frozenset("article body div html main section td".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 hgroup header".split())
#: An element doesn't end another one outside these.
SCOPES = frozenset("article body html main table td th ul ol dl".split())


class Element:
    """A node of the page: its parts are texts and elements in order."""

    __slots__ = ("tag", "parts", "dropped", "named", "chars", "links", "tags", "link_tags", "density", "density_sum")

    def __init__(self, tag: str, dropped: bool = False, named: frozenset[str] = frozenset()):
        self.tag, self.dropped, self.named, self.parts = tag, dropped, named, []

    def children(self) -> list["Element"]:
        return [p for p in self.parts if isinstance(p, Element) and not p.dropped]


def is_dropped(tag: str, attributes: dict[str, str | None]) -> bool:
    if tag in DROPPED or "hidden" in attributes or (attributes.get("role") or "").lower() in ROLES:
        return True
    return (tag not in ("html", "body", "main")
            and "display:none" in (attributes.get("style") or "").replace(" ", ""))


def other_names(tag: str, attributes: dict[str, str | None]) -> frozenset[str]:
    """Words of the class and id that name something other than the article."""
    if tag in ("html", "body", "main") or not attributes:
        return frozenset()
    names = f"{attributes.get('class') or ''} {attributes.get('id') or ''}"
    parts = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", STATES.sub("", names)).lower())
    return NAMES.intersection(parts) - (frozenset() if OWN.isdisjoint(parts) else {"header"})


class Page(HTMLParser):
    """Builds the tree of elements, closing what the markup leaves open.

    Open elements are counted by tag within each scope, so the open ones are
    searched only if there is one to close: many that are never closed cost no more.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = Element("html")
        self.open = [self.root]
        self.scopes = [Counter(["html"])]
        self.all_open = Counter(["html"])
        # A tag that the page's end cuts off isn't text.
        self.feed(re.sub(r"<[a-zA-Z/!][^<>]*\Z", "", html))
        self.close()

    def shut(self, depth: int) -> None:
        """Close the open elements from ``depth`` on."""
        while len(self.open) > depth:
            tag = self.open.pop().tag
            self.all_open[tag] -= 1
            self.scopes[-1][tag] -= 1
            if tag in SCOPES:
                self.scopes.pop()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if any(self.scopes[-1][name] > 0 for name in ENDS.get(tag, ())):
            depth = len(self.open) - 1
            while tag not in ENDED_BY.get(self.open[depth].tag, ()):
                depth -= 1
            self.shut(depth)
        element = Element(tag, is_dropped(tag, dict(attrs)), other_names(tag, dict(attrs)))
        self.open[-1].parts.append(element)
        if tag not in VOID:
            self.open.append(element)
            self.all_open[tag] += 1
            if tag in SCOPES:
                self.scopes.append(Counter())
            self.scopes[-1][tag] += 1

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        anywhere = tag in SCOPES or tag in ("div", "section")
        if (self.all_open if anywhere else self.scopes[-1])[tag] > 0:
            depth = len(self.open) - 1
            while depth and self.open[depth].tag != tag:
                depth -= 1
            if depth:  # the page itself stays open
                self.shut(depth)

    def handle_data(self, data: str) -> None:
        self.open[-1].parts.append(data)


def in_order(root: Element) -> list[Element]:
    """All elements that aren't dropped, each before its children."""
    found, ahead = [], [root]
    while ahead:
        found.append(ahead.pop())
        ahead.extend(reversed(found[-1].children()))
    return found


def drop_named(elements: list[Element]) -> None:
    """Drop elements by their names, unless they hold an article or nearly all text."""
    if not any(e.named for e in elements):
        return
    by_readers, other_article = set(), False
    for e in elements:
        if id(e) in by_readers or not e.named.isdisjoint(READERS):
            by_readers.update([id(e)], map(id, e.children()))
        else:
            other_article |= e.tag == "article"
    chars, plain, holds = {}, {}, {}
    for e in reversed(elements):
        inner = e.children()
        own = sum(len("".join(p.split())) for p in e.parts if isinstance(p, str))
        chars[id(e)] = own + sum(chars[id(c)] for c in inner)
        plain[id(e)] = own + sum(plain[id(c)] for c in inner if not c.named)
        holds[id(e)] = not (other_article and id(e) in by_readers) and (
            e.tag == "article" and e.named.isdisjoint(READERS) or e.tag == "main" or any(holds[id(c)] for c in inner))
    rest = plain[id(elements[0])] + sum(plain[id(e)] for e in elements if e.named and holds[id(e)])
    # The largest first, so that a wrapper is kept before what it holds is judged.
    for e in sorted((e for e in elements if e.named and not holds[id(e)]), key=lambda e: -chars[id(e)]):
        if chars[id(e)] > 4 * rest and not (other_article and id(e) in by_readers):
            rest += plain[id(e)]
        else:
            e.dropped = True


def measure(body: Element, elements: list[Element]) -> None:
    """Composite text density of each element, and the sum over its children."""
    for e in reversed(elements):
        inner = e.children()
        own = sum(len("".join(p.split())) for p in e.parts if isinstance(p, str))
        e.chars = own + sum(c.chars for c in inner)
        e.tags = sum(c.tags + 1 for c in inner)
        e.links = e.chars if e.tag == "a" else sum(c.links for c in inner)
        e.link_tags = sum(c.link_tags + (c.tag == "a") for c in inner)
    share = body.links / max(1, body.chars)
    for e in reversed(elements):
        tags, links, link_tags = max(1, e.tags), max(1, e.links), max(1, e.link_tags)
        density = e.chars / tags
        if e.chars:
            base = math.log(e.chars / max(1, e.chars - e.links) * e.links + share * e.chars + math.e)
            density *= max(0.0, math.log(e.chars / links * tags / link_tags + 1) / math.log(base + 1))
        e.density = density
        e.density_sum = sum(c.density for c in e.children()) or density


def blocks(element: Element) -> list[str]:
    """Text of an element, cut where blocks begin and end, white space evened out."""
    done, line = [], []
    ahead: list = [element]
    while ahead:
        part = ahead.pop()
        if isinstance(part, str):
            line.append(part)
        elif part is None:
            done.append("".join(line))
            line = []
        elif part.tag in ("br", "td", "th"):
            line.append(" ")
            ahead.extend(reversed([] if part.dropped else part.parts))
        elif not part.dropped:
            inner = list(reversed(part.parts))
            if part.tag in INLINE:
                ahead.extend(inner)
            else:
                ahead.extend([None, *inner, None])
    done.append("".join(line))
    return [text for text in (" ".join(d.split()) for d in done) if text]


def main_text(html: str | None) -> str:
    """The article of one page, its blocks joined by an empty line."""
    root = Page(html or "").root
    drop_named(in_order(root))
    elements = in_order(root)
    body = next((e for e in elements if e.tag == "body"), root)
    measure(body, elements)
    if not body.chars:
        return ""
    best = max((e for e in elements if e.tag in HOLDERS), key=lambda e: e.density_sum)
    parent = {id(c): e for e in elements for c in e.children()}
    path = [best]
    while path[-1] is not body and id(path[-1]) in parent:
        path.append(parent[id(path[-1])])
    marked = next((i for i, e in enumerate(path) if e.tag in ("article", "main")), None)
    top = min(1, len(path) - 1) if marked is None else marked
    threshold = min(e.density for e in path)

    def belongs(e: Element) -> bool:
        if e.density >= threshold or e.tag in HEADINGS:
            return True
        if marked is None:
            return e.tag == "p" and not e.links and path[top] is not body
        return 2 * e.links <= e.chars

    for inner, outer in zip(path[:top], path[1:top + 1]):
        for e in outer.children():
            if e is not inner and not belongs(e):
                e.dropped = True
    return "\n\n".join(blocks(path[top]))


def article_text(html: Column) -> Column:
    """The main text of a column of HTML pages."""
    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py()) for p in pages], pa.string())

    return extract(html)
