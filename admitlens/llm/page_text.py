"""Main text of web pages by composite text density.

Every node of a page gets the characters of its text per tag, lowered for text
inside links.  The node whose children's densities add up to most is the core of
the article.  The least density on the way from it to the body is the threshold
that tells the article's other parts from what surrounds it.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from admitlens.sources.tables import read_table

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe|title)\b.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<[!?][^>]*>""",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_WORD = re.compile(r"[a-z]+")

# Elements that stay within a line of text.
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
             "strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements and class, id or role words of what is not part of an article.
ASIDE_TAGS = set("nav footer aside button select menu dialog head".split())
ASIDE_WORDS = set("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary "
                  "consent contentinfo cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter "
                  "notice popup promo promotion related replies share sharing sidebar social sponsor sponsored "
                  "subscribe widget".split())
# Words that tell where such a part is or how it is built, as in "site-footer".
PLACE_WORDS = set("body bottom box left main right site top".split())
# Discussions are often longer than the article.
COMMENT_WORDS = {"comment", "comments", "disqus", "replies"}
ARTICLE_TAGS = {"article", "main"}


def _aside_names(attributes: str) -> list[set[str]]:
    """Words of each class, id or role name that says nothing but that an element is no part of an article.

    "cookie-notice" does; "has-sidebar" tells of something else in the element.
    """
    names = [set(_WORD.findall(n)) for m in _NAMES.finditer(attributes) for n in "".join(filter(None, m.groups())).lower().split()]
    return [n for n in names if n & ASIDE_WORDS and n <= ASIDE_WORDS | PLACE_WORDS]


class _Page:
    """Nodes of a page in order; a node's descendants follow it up to ``last[node]``."""

    def __init__(self, source: str):
        self.tag, self.parent, self.last, self.skip = ["body"], [0], [0], [False]
        self.doubtful: dict[int, bool] = {}  # asides by name or form; whether they may be long
        self.articles: list[int] = []
        self.text: list[tuple[int, str]] = []  # (node, text); an empty text ends a block
        stack, at = [0], 0
        for mark in _MARKUP.finditer(source):
            self._add(stack[-1], source[at : mark.start()])
            at = mark.end()
            tag = (mark[3] or "").lower()
            if not tag:
                continue
            if tag not in INLINE:
                self.text.append((stack[-1], ""))
            elif tag == "br":
                self.text.append((stack[-1], " "))
            if mark[2]:
                self._close(stack, tag)
            elif tag not in VOID and tag not in ("html", "body"):
                if tag in ("p", "li", "td", "th", "tr", "dt", "dd", "option"):
                    self._close(stack, tag, inside=True)
                elif tag not in INLINE:
                    self._close(stack, "p", inside=True)
                self._open(stack, tag, mark[4])
        self._add(stack[-1], source[at:])
        while stack:
            self.last[stack.pop()] = len(self.tag)
        self._skip_doubtful()
        self.text = [(node, html.unescape(text)) for node, text in self.text if not (text and self.skip[node])]

    def _add(self, node: int, text: str) -> None:
        if text and not self.skip[node]:
            self.text.append((node, text))

    def _skip_doubtful(self) -> None:
        """Skip doubtful elements unless they hold an article or most of the page's text outside links."""
        if not self.doubtful:
            return
        size = len(self.tag)
        chars, linked, articles = [0] * size, [False] * size, [0] * size
        for node in range(1, size):
            linked[node] = self.tag[node] == "a" or linked[self.parent[node]]
        for node, text in self.text:
            chars[node] += 0 if linked[node] else len(text.strip())
        for node in self.articles:
            articles[self.parent[node]] += 1
        for node in range(size - 1, 0, -1):
            chars[self.parent[node]] += chars[node]
            articles[self.parent[node]] += articles[node]
        for node in range(1, size):
            aside = node in self.doubtful and not articles[node] and (self.doubtful[node] or 2 * chars[node] <= chars[0])
            self.skip[node] = self.skip[node] or self.skip[self.parent[node]] or aside

    def _open(self, stack: list[int], tag: str, attributes: str) -> None:
        parent = stack[-1]
        names = _aside_names(attributes)
        # A header inside an article holds its title.
        header = tag == "header" and not any(self.tag[n] in ARTICLE_TAGS for n in stack)
        aside = tag in ASIDE_TAGS or header
        if tag in ARTICLE_TAGS:
            if not names:  # single comments are often marked up as articles
                self.articles.append(len(self.tag))
        elif tag == "form" or names:
            self.doubtful[len(self.tag)] = any(n & COMMENT_WORDS for n in names)
        stack.append(len(self.tag))
        self.tag.append(tag)
        self.parent.append(parent)
        self.last.append(0)
        self.skip.append(self.skip[parent] or aside)

    def _close(self, stack: list[int], tag: str, inside: bool = False) -> None:
        """Close the innermost ``tag`` and what it holds; ``inside`` looks no further than the block around."""
        for k in range(len(stack) - 1, 0, -1):
            if self.tag[stack[k]] == tag:
                for node in stack[k:]:
                    self.last[node] = len(self.tag)
                del stack[k:]
                return
            if inside and self.tag[stack[k]] not in INLINE:
                return

    def densities(self) -> list[float]:
        size = len(self.tag)
        chars, links, tags, link_tags = [0] * size, [0] * size, [1] * size, [0] * size
        linked = [False] * size
        for node in range(1, size):
            linked[node] = self.tag[node] == "a" or linked[self.parent[node]]
            link_tags[node] = int(linked[node])
        for node, text in self.text:
            length = len(text.strip())
            chars[node] += length
            links[node] += length * linked[node]
        for node in range(size - 1, 0, -1):
            for counts in (chars, links, tags, link_tags):
                counts[self.parent[node]] += counts[node]
        out = []
        for c, lc, t, lt in zip(chars, links, tags, link_tags, strict=True):
            base = math.log(c / max(c - lc, 1) * lc + links[0] / max(chars[0], 1) * c + math.e)
            ratio = (c / max(lc, 1)) * (t / max(lt, 1))
            out.append(c / t * math.log(ratio) / math.log(max(base, 1.1)) if c and ratio > 1 else 0.0)
        return out


def main_text(source: str) -> str:
    """Blocks of the article of a page, one per line; empty if the page has no text of its own."""
    page = _Page(source)
    density = page.densities()
    total = [0.0] * len(density)
    for node in range(1, len(density)):
        total[page.parent[node]] += density[node]
    best = max(range(len(total)), key=lambda n: (total[n], -n))
    path = [best]
    while path[-1]:
        path.append(page.parent[path[-1]])
    least = min(density[n] for n in path)
    whole = next((n for n in reversed(path) if page.tag[n] in ARTICLE_TAGS), best)
    kept = [n in path or density[n] >= least for n in range(len(density))]
    for node in range(1, len(kept)):  # parts of the article are kept whole, parts of the rest as their block is
        if whole <= page.parent[node] < page.last[whole] or page.tag[node] in INLINE:
            kept[node] = kept[page.parent[node]]
        else:
            kept[node] = kept[node] and kept[page.parent[node]]
    blocks, line = [], []
    for node, text in [*page.text, (0, "")]:
        if text:
            line.append(text if kept[node] else "")
        elif line:
            blocks.append(" ".join("".join(line).split()))
            line = []
    return "\n".join(filter(None, blocks))


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every row; a NULL or empty page has an empty text."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(x) if x else "" for x in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array([len(x) for x in texts], pa.int64())], ["page_id", "url", "text", "n_chars"]
            )

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(
        work, f"page_id {kind}, url string, text string, n_chars long"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every crawled page."""
    return extract_text(read_table(spark, data_dir, "pages"))
