"""The main text of web pages, by scoring their element trees.

Every paragraph passes points for its length and its commas to the elements around
it, less for the share of its text inside links.  The element with the most points
holds the article; it stays with those of its siblings that score well too.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from catalog_features.llm.storage import schema_with

#: A comment, a declaration, or a tag with its attributes; quoted values may hold ``>``.
TAG = re.compile(
    r"<(?:!--(?:-?>|.*?(?:--!?>|\Z))|[!?][^>]*+(?:>|\Z)"
    r"|(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))?+)*+)(?:>|\Z))", re.DOTALL)
#: Attributes that tell what an element is for.
PURPOSE = re.compile(r"""(?:^|[\s"'/])(class|id|role|hidden|aria-hidden)(?=[\s=/]|$)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']+)))?""", re.IGNORECASE)

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is text up to their end tag, whatever it holds.
RAW = frozenset("script style textarea title iframe noembed noframes xmp".split())
#: Elements that are never part of an article.
FURNITURE = frozenset("""script style title textarea iframe noembed noframes head noscript template svg math object canvas audio
    video nav footer aside form button select datalist dialog menu""".split())
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody tfoot thead tr caption ul""".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Text right inside these is theirs; any other block passes its points to the element around it.
CONTAINERS = frozenset("article body html main section".split())
#: A start tag ends an open element of the first set, unless one of the second is in between.
ENDED_BY = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr"}, {"table"}),
}
#: Words of class names, ids and roles that mark page furniture; longer words may begin with those of the second list.
FURNITURE_WORDS = frozenset("""ad ads alert banner breadcrumb breadcrumbs complementary consent contentinfo disqus foot gdpr login
    masthead menu modal nav notice overlay pager pagination popup related replies search share sharing sidebar signup social
    toolbar widget""".split())
FURNITURE_BEGINNINGS = ("advert", "comment", "cookie", "footer", "navbar", "navigation", "newsletter", "promo", "recommend", "sponsor", "subscri")
#: Such names tell what the page has somewhere, not what the element is.
STATES = ("has-", "with-", "no-", "is-", "js-")
COMMAS = re.compile("[,،、，]")
#: A sibling of the best element stays if it has so much of the points of the best; a group of links goes if so much of its text is links.
SIBLING_SHARE, MOSTLY_LINKS, GROUP_OF_LINKS = 0.2, 0.5, 3


def _is_furniture(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in FURNITURE or (tag == "header" and not in_article):
        return True
    if not attributes or tag in ("html", "body", "article", "main"):
        return False
    for name, *values in PURPOSE.findall(attributes):
        value = "".join(values).lower()
        if name.lower() == "hidden" or (name.lower() == "aria-hidden" and value == "true"):
            return True
        for entry in value.split():
            words = [] if entry.startswith(STATES) else re.findall("[a-z]+", entry)
            if any(w in FURNITURE_WORDS or w.startswith(FURNITURE_BEGINNINGS) for w in words) or (words == ["header"] and not in_article):
                return True
    return False


class Page:
    """The elements of a page, parents before children, and its blocks of text in order."""

    def __init__(self, html: str):
        self.tags, self.parents, self.dropped, self.linked, self.in_article, self.links = ["html"], [-1], [False], [False], [False], [0]
        self.blocks: list[tuple[int, list[str], list[str]]] = []
        self.owners = [0]
        self._stack, self._open, self._fresh = [0], Counter(["html"]), True
        at = 0
        while at < len(html):
            tag = TAG.search(html, at)
            self._text(html[at:tag.start() if tag else len(html)])
            if not tag:
                break
            at, name = tag.end(), (tag[2] or "").lower()
            if tag[1]:
                self._end(name)
            elif name:
                self._start(name, tag[3])
                if name in RAW:
                    close = re.compile(f"</{name}(?=[\\s/>])", re.IGNORECASE).search(html, at)
                    at = close.start() if close else len(html)

    def _text(self, text: str) -> None:
        here = self._stack[-1]
        if not text or self.dropped[here]:
            return
        if self._fresh:
            self.blocks.append((self.owners[here], [], []))
            self._fresh = False
        text = unescape(text) if "&" in text else text
        self.blocks[-1][1].append(text)
        if self.linked[here]:
            self.blocks[-1][2].append(text)

    def _close(self, tags: set[str], fence: set[str] | frozenset[str] = frozenset()) -> None:
        """End the innermost open element of ``tags`` and all inside it."""
        if not any(self._open[tag] for tag in tags):
            return
        for place in range(len(self._stack) - 1, 0, -1):
            tag = self.tags[self._stack[place]]
            if tag in tags:
                self._open.subtract(self.tags[i] for i in self._stack[place:])
                del self._stack[place:]
                return
            if tag in fence:
                return

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCKS:
            self._close({"p"})
            self._fresh = True
        if tag in ENDED_BY:
            self._close(*ENDED_BY[tag])
        if tag in VOID or tag in ("td", "th"):
            self._text(" ")
        if tag in VOID or tag in ("html", "body"):
            return
        parent = self._stack[-1]
        self.links[parent] += tag == "a"
        self.tags.append(tag)
        self.parents.append(parent)
        self.in_article.append(self.in_article[parent] or tag in ("article", "main"))
        self.dropped.append(self.dropped[parent] or _is_furniture(tag, attributes, self.in_article[parent]))
        self.linked.append(self.linked[parent] or tag == "a")
        self.links.append(0)
        self.owners.append(len(self.tags) - 1 if tag in BLOCKS else self.owners[parent])
        self._stack.append(len(self.tags) - 1)
        self._open[tag] += 1

    def _end(self, tag: str) -> None:
        self._close({tag})
        if tag in BLOCKS:
            self._fresh = True

    def main_text(self) -> str:
        """The blocks of the best element and of its good siblings."""
        n = len(self.tags)
        texts = [(owner, " ".join("".join(parts).split()), len(" ".join("".join(links).split()))) for owner, parts, links in self.blocks]
        texts = [block for block in texts if block[1]]
        if not texts:
            return ""
        points, chars, linked, holds_blocks = [0.0] * n, [0] * n, [0] * n, [False] * n
        for owner, text, link in texts:
            chars[owner] += len(text)
            linked[owner] += link
        links = list(self.links)
        for i in range(n - 1, 0, -1):
            parent = self.parents[i]
            chars[parent] += chars[i]
            linked[parent] += linked[i]
            links[parent] += links[i]
            if self.tags[i] in BLOCKS:
                holds_blocks[parent] = True
        for owner, text, link in texts:
            gain = (1 + len(COMMAS.findall(text)) + min(len(text) / 100, 3)) * (1 - link / len(text))
            own = self.tags[owner] in CONTAINERS or holds_blocks[owner]
            at = owner if own else self.parents[owner]
            while at >= 0 and gain > 0.01:
                points[at] += gain
                at, gain = self.parents[at], gain / 2
        for i in range(n):
            points[i] *= 1 - linked[i] / max(1, chars[i])
        best = max(range(n), key=lambda i: (points[i], i))
        at = best
        while at > 0:  # the whole article, not only its longest part
            if self.tags[at] in ("article", "main"):
                best = at
                break
            at = self.parents[at]
        inside = [False] * n
        for i in range(n):
            parent = self.parents[i]
            sibling = i > 0 and parent == self.parents[best] and linked[i] <= MOSTLY_LINKS * chars[i]
            if self.tags[best] in ("article", "main"):  # only further articles belong to it
                sibling = sibling and self.tags[i] == self.tags[best]
            inside[i] = (i == best or (parent >= 0 and inside[parent]) or (sibling and (
                self.tags[i] in HEADINGS or self.tags[i] == "p" or points[i] >= SIBLING_SHARE * points[best])))
            if i != best and links[i] >= GROUP_OF_LINKS and linked[i] > MOSTLY_LINKS * chars[i] and self.tags[i] != "p":
                inside[i] = False  # a menu inside the article
        return "\n\n".join(text for owner, text, _ in texts if inside[owner])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the article of the page in ``html``, and ``n_chars``.

    Blocks stand in page order with an empty line between them; white space inside a block
    is one space, character references are decoded.  Menus, page headers and footers,
    sidebars, notices, adverts, forms, scripts, styles and comments of readers are left
    out.  A null or empty page, and one without such text, has the text ``''``.  Broken and
    unclosed tags are read as browsers do.  All other columns and repeated rows stay;
    columns of the new names are replaced.  One pass over whole pages, without a shuffle.
    """
    kept = pages.drop("text", "n_chars")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [Page(html.as_py() or "").main_text() for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                             [*batch.schema.names, "text", "n_chars"])

    return kept.mapInArrow(extract, schema_with(kept, text=T.StringType(), n_chars=T.LongType()))
