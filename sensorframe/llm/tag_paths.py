"""Main text of web pages by the text that their tag paths hold.

For every root-to-leaf tag path of a page, text length and punctuation are
summed over its nodes.  Both ratios are smoothed along the page and fused, and
paths above a threshold mark the content.  The element that holds most of it is
the core, which grows to the whole <article> or <main> around it.  Its blocks are
the text, without menus, adverts, forms and comments that stand inside it.  What
stands beside the core belongs to the text too: other content, and on pages that
mark no article also titles and short sections, but not elements made of links.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Markup inside a line; it neither ends a block nor counts as a step of a path.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small"
    " span strike strong sub sup time tt u var".split()
)
# Elements without reading matter, whatever they hold.
SKIPPED = frozenset(
    "aside button dialog footer form head iframe menu nav noscript object script select style svg"
    " template textarea title".split()
)
# Words in a class, id or role that mark such elements.
BOILERPLATE = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|consent|cookies?|disqus"
    r"|footer|menu|modal|nav|navbar|navigation|newsletter|notices?|popup|promo|related|replies|share"
    r"|sharing|sidebar|social|sponsor(?:ed)?|subscribe|widget)(?:$|[\s_-])", re.I,
)
# A new one of these ends an open one.
SELF_CLOSING = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
    "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"},
}
CONTAINERS = frozenset("article body div html main section td".split())
ARTICLES = frozenset(("article", "main"))
PUNCTUATION = re.compile(r"[.,;:!?…。、，！？；：]")
# Share of the page's mean score that a path needs, and of the content's text
# that an element needs to be the core.
LEAST_SCORE = 0.5
LEAST_HELD = 0.8
# An element beside the core with a larger share of its text in links is a menu.
MOST_LINKED = 0.5


class _Blocks(HTMLParser):
    """Cuts a page into blocks of text, each with the elements that hold it and
    the number of its characters in links."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, bool]] = [("", 0, False)]  # name, number, skipped
        self.elements = 0
        self.text: list[str] = []
        self.in_link = False
        self.linked = 0
        self.blocks: list[tuple[list[tuple[str, int, bool]], str, int]] = []

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text and not self.open[-1][2]:
            self.blocks.append((list(self.open), text, self.linked))
        self.text, self.in_link, self.linked = [], False, 0

    def _close(self, depth: int) -> None:
        self.end_block()
        del self.open[depth:]

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.text.append(" ")
        if tag == "a":
            self.in_link = any(k == "href" for k, _ in attrs)
        if tag in VOID or tag in INLINE:
            return
        names = [name for name, _, _ in self.open]
        if "p" in names:  # no block lies inside a paragraph
            self._close(names.index("p"))
        elif ends := SELF_CLOSING.get(tag):
            inner = next((i for i in range(len(names) - 1, 0, -1) if names[i] in ends), 0)
            if inner and not {"ul", "ol", "dl", "table"} & set(names[inner:]):
                self._close(inner)
        self.end_block()
        marks = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        hidden = any(k == "hidden" for k, _ in attrs)
        # A page's own header is a menu; an article's header is its title.
        header = tag == "header" and not {"article", "main"} & set(names)
        skipped = self.open[-1][2] or tag in SKIPPED or header or hidden or (
            tag not in ("html", "body", "article", "main") and bool(BOILERPLATE.search(marks))
        )
        self.elements += 1
        self.open.append((tag, self.elements, skipped))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag == "a":
            self.in_link = False
        if tag in VOID or tag in INLINE:
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                return self._close(i)

    def handle_data(self, data):
        self.text.append(data)
        if self.in_link:
            self.linked += len(" ".join(data.split()))


def main_text(html: str) -> str:
    """The text's blocks, joined by an empty line; "" if there is none."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    blocks = parser.blocks
    if not blocks:
        return ""
    paths = ["/".join(name for name, _, _ in held) for held, _, _ in blocks]
    sums = defaultdict(lambda: np.zeros(3))
    for path, (_, text, _) in zip(paths, blocks):
        sums[path] += (1, len(text), len(PUNCTUATION.findall(text)))
    ratios = np.array([sums[p][1:] / sums[p][0] for p in paths])
    ratios[:, 1] += 1
    # Neighbours weigh a quarter each; the ends repeat.
    padded = np.concatenate([ratios[:1], ratios, ratios[-1:]])
    smooth = (padded[:-2] + 2 * padded[1:-1] + padded[2:]) / 4
    fused = smooth.prod(axis=1)
    scores = defaultdict(list)
    for path, score in zip(paths, fused):
        scores[path].append(score)
    least = LEAST_SCORE * fused.mean()
    content = {p for p, s in scores.items() if np.mean(s) >= least}
    held = defaultdict(int)
    for path, (elements, text, _) in zip(paths, blocks):
        if path in content:
            for name, number, _ in elements:
                if name in CONTAINERS or not number:
                    held[number] += len(text)
    # Elements are numbered as they open, so the last that holds enough is innermost.
    core = max(n for n, size in held.items() if size >= LEAST_HELD * held[0])
    around = next(e for e, _, _ in blocks if any(n == core for _, n, _ in e))
    around = around[: 1 + next(i for i, (_, n, _) in enumerate(around) if n == core)]
    article = next((i for i, (name, _, _) in enumerate(around) if name in ARTICLES), None)
    if article is not None:
        around = around[: article + 1]
    core, outer = around[-1][1], {n for _, n, _ in around}
    # Blocks beside the core are judged by the largest element that does not hold it.
    beside = [
        0 if any(n == core for _, n, _ in elements)
        else next((n for _, n, _ in elements if n not in outer), -1 - i)
        for i, (elements, _, _) in enumerate(blocks)
    ]
    length, linked, telling = defaultdict(int), defaultdict(int), {0}
    for path, part, (_, text, links) in zip(paths, beside, blocks):
        length[part] += len(text)
        linked[part] += links
        if article is None or path in content or path.endswith("/h1"):
            telling.add(part)
    kept = {n for n in telling if not n or linked[n] <= MOST_LINKED * length[n]}
    return "\n\n".join(text for part, (_, text, _) in zip(beside, blocks) if part in kept)


def extract_text(pages: DataFrame, html: str = "html", out: str = "text") -> DataFrame:
    """All columns but ``html``, and ``out``, the page's main text.

    A null, empty or textless page gives an empty text.  Pages are read whole.
    """
    keep = [c for c in pages.columns if c not in (html, out)]
    schema = T.StructType([*pages.select(keep).schema.fields, T.StructField(out, T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py() or "") for page in batch.column(len(keep))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(texts, pa.string())], names=schema.names
            )

    return pages.select(*keep, F.col(html).alias("__html")).mapInArrow(run, schema)
