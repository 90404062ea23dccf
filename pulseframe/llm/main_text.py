"""Extracting the main text of web pages by scoring the element tree.

Every paragraph earns points for its length and its commas and passes them to
its ancestors, less with each level.  Points count for less where much of the
text is links.  The container with the most points is kept, with those of its
siblings that also look like text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from pulseframe.llm.words import slices

# Elements that never hold the text of an article.
DROPPED = frozenset("""script style noscript template title nav footer aside button select textarea
    iframe object svg canvas dialog menu""".split())
# Words in class, id or role that mark other parts of a page.
OTHER_PARTS = frozenset("""ad ads adv advert adverts advertisement advertising sponsor sponsored promo
    promotion banner cookie cookies consent gdpr notice notices notification alert popup modal overlay
    newsletter subscribe subscription signup login comment comments commentlist disqus respond reply
    replies discussion sidebar aside nav navbar navigation menu breadcrumb breadcrumbs pagination pager
    footer masthead header share sharing social related recommended recommendations widget toolbar
    contentinfo complementary search""".split())
FORM = frozenset(["form"])  # dropped like these, by its tag
# Those of them that mark what readers wrote, which can be longer than the article.
REPLIES = frozenset("comment comments commentlist disqus respond reply replies".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("""a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt
    ruby s samp small span strike strong sub sup time tt u var wbr""".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ENDS_PARAGRAPH = frozenset("""address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5
    h6 header hr main nav ol p pre section table ul""".split())

MIN_PARAGRAPH = 25  # characters
LEVELS = 5
_COMMAS = re.compile("[,،、，]")
_PART = re.compile("[^a-z0-9]+")
_LAYOUT = re.compile("\\b(?:with|has|no|without)[-_][a-z0-9]+")  # "with-sidebar" names a page's layout


class PageTree(HTMLParser):
    """Elements as parallel lists, parents before children, and the text in page order."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tag, self.parent, self.dropped = ["body"], [-1], [False]
        self.named: dict[int, frozenset[str]] = {}  # dropped for these words in their names alone
        self.open, self.names = [0], Counter()
        self.text: list[tuple[int, str]] = []
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        if tag in ("html", "body"):
            return
        if tag in ENDS_PARAGRAPH:
            self.text.append((self.open[-1], "\n"))
            if self.names["p"]:
                self.handle_endtag("p")
        if tag in VOID:
            self.text.append((self.open[-1], "" if tag in INLINE else "\n"))
            return
        parent = self.open[-1]
        self.tag.append(tag)
        self.parent.append(parent)
        self.dropped.append(self._is_other_part(tag, dict(attrs)))
        if tag == "form" and "hidden" not in dict(attrs):
            self.named[len(self.tag) - 1] = FORM
        elif self.dropped[-1] and tag not in DROPPED and tag not in ("header", "article", "main") and not (
                "hidden" in dict(attrs)):
            self.named[len(self.tag) - 1] = OTHER_PARTS.intersection(_PART.split(_marks(dict(attrs))))
        self.open.append(len(self.tag) - 1)
        self.names[tag] += 1
        if tag not in INLINE:
            self.text.append((parent, "\n"))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if not self.names[tag]:
            return
        while True:
            last = self.tag[self.open.pop()]
            self.names[last] -= 1
            if last not in INLINE:
                self.text.append((self.open[-1], "\n"))
            if last == tag:
                return

    def handle_data(self, data):
        self.text.append((self.open[-1], data))

    def _is_other_part(self, tag: str, attrs: dict[str, str | None]) -> bool:
        if tag in DROPPED or tag == "form" or "hidden" in attrs:
            return True
        if tag in HEADINGS:
            return False
        if tag == "header":
            return not (self.names["article"] or self.names["main"])
        if tag in ("article", "main"):
            words = _PART.split((attrs.get("class") or "").lower())
            return bool({"comment", "related", "ad", "promo", "sponsored"} & set(words))
        return not OTHER_PARTS.isdisjoint(_PART.split(_marks(attrs)))


def _marks(attrs: dict[str, str | None]) -> str:
    return _LAYOUT.sub("", " ".join(filter(None, map(attrs.get, ("class", "id", "role")))).lower())


def _paragraph_points(text: str) -> float:
    return 1 + len(_COMMAS.findall(text)) + min(len(text) / 100, 3)


def _keep_wrappers(page: PageTree) -> None:
    """Take back elements dropped for their names that wrap the article.

    These hold all article and main elements of the page, or, with others of such
    names, several paragraphs with most of the page's points.  Links, replies and
    parts dropped for their tags do not count.
    """
    tag, parent, n = page.tag, page.parent, len(page.tag)
    out, block = [False] * n, list(range(n))
    for i in range(1, n):
        up = parent[i]
        out[i] = out[up] or tag[i] == "a" or page.dropped[i] and not REPLIES.isdisjoint(page.named.get(i, REPLIES))
        block[i] = block[up] if tag[i] in INLINE else i
    paragraphs: dict[int, list[str]] = {}
    for i, text in page.text:
        if not out[i] and text.strip():
            paragraphs.setdefault(block[i], []).append(text)
    points, articles, several = [0.0] * n, [0] * n, [0] * n
    for i, parts in paragraphs.items():
        text = " ".join("".join(parts).split())
        if len(text) >= MIN_PARAGRAPH and tag[i] not in HEADINGS:
            points[i], several[i] = _paragraph_points(text), 1
    for i in range(n - 1, 0, -1):
        articles[i] += tag[i] in ("article", "main") and not out[i]
        points[parent[i]] += points[i]
        several[parent[i]] += several[i]
        articles[parent[i]] += articles[i]
    held, count = Counter(), Counter()
    for i, words in page.named.items():
        up = parent[i]
        while up > 0 and page.named.get(up) != words:
            up = parent[up]
        if up <= 0:  # not inside another one of these names
            held[words] += points[i]
            count[words] += several[i]
    for i, words in page.named.items():
        if not out[i] and (count[words] > 1 and held[words] > points[0] / 2 or 0 < articles[i] == articles[0]):
            page.dropped[i] = False


def main_text(html: str) -> str:
    """The article's text, its blocks in page order joined by single spaces."""
    page = PageTree(html)
    if page.named:
        _keep_wrappers(page)
    tag, parent, n = page.tag, page.parent, len(page.tag)
    dropped, in_link, block = page.dropped, [False] * n, list(range(n))
    for i in range(1, n):
        up = parent[i]
        dropped[i] |= dropped[up]
        in_link[i] = tag[i] == "a" or in_link[up]
        block[i] = block[up] if tag[i] in INLINE else i

    paragraphs: dict[int, list[str]] = {}
    length, links, points = [0] * n, [0] * n, [0.0] * n
    for i, text in page.text:
        if not dropped[i] and (size := len(text.strip())):
            paragraphs.setdefault(block[i], []).append(text)
            length[i] += size
            links[i] += size * in_link[i]
    for i in range(n - 1, 0, -1):
        length[parent[i]] += length[i]
        links[parent[i]] += links[i]
    for i, parts in paragraphs.items():
        text = " ".join("".join(parts).split())
        if len(text) < MIN_PARAGRAPH or tag[i] in HEADINGS:
            continue
        score = _paragraph_points(text)
        up = parent[i] if i else 0
        for level in range(LEVELS):
            points[up] += score / (1, 2, 6, 9, 12)[level]
            if not up:
                break
            up = parent[up]
    for i in range(n):
        points[i] *= 1 - links[i] / max(length[i], 1)

    best = max(range(n), key=lambda i: (points[i], length[i] if tag[i] == "article" else 0, -i))
    if not points[best]:  # only headings and short lines
        articles = [i for i in range(n) if tag[i] in ("article", "main") and length[i]]
        best = max(articles, key=length.__getitem__, default=0)
    inside = best
    while inside > 0 and tag[inside] != "article":
        inside = parent[inside]
    best = inside or best

    kept = [False] * n
    kept[best] = True
    for i in range(1, n):
        if best and i != best and parent[i] == parent[best] and tag[best] != "article":
            dense = links[i] / max(length[i], 1)
            kept[i] = dense < 0.25 and (
                tag[i] in HEADINGS or tag[i] == "p"
                or points[i] > (max(10, points[best] / 5) if i in page.named else 0))
        kept[i] |= kept[parent[i]]
    return " ".join("".join(text for i, text in page.text if kept[i] and not dropped[i]).split())


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the main text of ``html``.

    The text is empty for a null or empty page and for one without an article.
    All other columns are passed through; a ``text`` column is replaced.
    """
    kept = [c for c in pages.columns if c != "text"]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            texts = [main_text(html or "") for html in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])

    source = pages.select(*kept)
    schema = T.StructType([*source.schema.fields, T.StructField("text", T.StringType())])
    return source.mapInArrow(extract, schema)
