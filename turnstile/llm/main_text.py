"""Main text of web pages by boosted trees over the blocks of a page.

Each block element is described by its tag, the words of its attributes, its
depth, how dense its subtree is in text and links, and how it compares with its
siblings and ancestors.  Gradient-boosted trees turn that into the log-odds of
holding main text.  The decision is then made for the page as a whole: the
choice with the largest total likelihood in which no block is kept whose parent
is dropped.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.arrow import map_batches, slices
from turnstile.llm.boosting import BoostedTrees
from turnstile.llm.dom import Page
from turnstile.llm.sample_pages import sample_pages

TRAINING_PAGES = 1500

TAG_GROUPS = (
    {"article", "main"}, {"nav", "menu"}, {"header", "hgroup"}, {"footer"}, {"aside"}, {"form", "fieldset", "dialog"},
    {"p", "pre", "blockquote"}, {"h1"}, {"h2", "h3", "h4", "h5", "h6"}, {"ul", "ol", "li", "dl", "dt", "dd"},
    {"table", "tbody", "thead", "tfoot", "tr", "td", "th"}, {"page", "html", "body"},
)
# Words in class, id and role that hint at what a block is for.
CONTENT_WORDS = frozenset("article body content entry main post story text".split())
FURNITURE_WORDS = (
    frozenset("breadcrumb breadcrumbs menu nav navbar navigation pager pagination skip toc toolbar".split()),
    frozenset("bottom colophon contentinfo copyright foot footer head header masthead top".split()),
    frozenset("aside more popular recommended related sidebar trending widget widgets".split()),
    frozenset("ad ads adsense advert advertisement adverts banner promo promoted promotion sponsor sponsored".split()),
    frozenset(
        "alert consent cookie cookies disclaimer form gdpr login modal newsletter notice notification overlay popup search signup"
        " subscribe warning".split()
    ),
    frozenset("comment commentlist comments discussion disqus replies reply respond responses".split()),
    frozenset("buttons meta share sharing social tags".split()),
)


def describe(page: Page) -> np.ndarray:
    """A row of features for every block of the page."""
    blocks = page.blocks
    total = [[b.chars, b.link_chars, b.tags, b.marks] for b in blocks]
    for i in range(len(blocks) - 1, 0, -1):
        above = total[blocks[i].parent]
        for k, value in enumerate(total[i]):
            above[k] += value
    whole = max(1, total[0][0])
    alike = Counter((b.parent, b.tag) for b in blocks)
    has_main = float(any(b.tag in TAG_GROUPS[0] for b in blocks))
    place = [0] * len(blocks)  # how many siblings stand before a block
    for b in blocks:
        for k, child in enumerate(b.children):
            place[child] = k
    before, read = [], 0  # text of the page up to a block
    for b in blocks:
        before.append(read / whole)
        read += b.chars
    rows: list[list[float]] = []
    inherited: list[tuple[float, ...]] = []
    for i, b in enumerate(blocks):
        chars, links, tags, marks = total[i]
        own = [float(b.tag in group) for group in TAG_GROUPS]
        hints = [float(not b.tokens.isdisjoint(words)) for words in FURNITURE_WORDS] if b.tokens else [0.0] * len(FURNITURE_WORDS)
        content = float(not b.tokens.isdisjoint(CONTENT_WORDS))
        above = inherited[b.parent] if i else (0.0,) * 4
        furniture = max(own[1], own[3], own[4], own[5], *hints)
        inherited.append((max(above[0], own[0]), max(above[1], furniture), max(above[2], content), max(above[3], own[2])))
        siblings = len(blocks[b.parent].children) if i else 1
        level = total[b.parent][0] if i else chars
        rows.append([
            *own, *hints, content, furniture, *above, has_main, b.depth, np.log1p(chars), links / max(1, chars), chars / tags,
            marks / max(1, chars), chars / whole, siblings, alike[b.parent, b.tag] / siblings, chars / max(1, level),
            np.log1p(level / siblings), len(b.children), place[i] / siblings, before[i],
        ])
    return np.array(rows, np.float32)


def choose(page: Page, margin: np.ndarray) -> list[bool]:
    """The likeliest set of blocks to keep in which every kept block has a kept parent."""
    gain = margin.tolist()  # log-likelihood of keeping a block less that of dropping it
    for i in range(len(gain) - 1, 0, -1):
        gain[page.blocks[i].parent] += max(0.0, gain[i])
    keep = [gain[0] > 0]
    for i in range(1, len(gain)):
        keep.append(keep[page.blocks[i].parent] and gain[i] > 0)
    return keep


@lru_cache(maxsize=1)
def trained_trees() -> BoostedTrees:
    """The model, fitted on made-up pages; the same every time."""
    pages = [Page(html) for html in sample_pages(TRAINING_PAGES)]
    labels = [b.tag == "page" or b.attributes.endswith(" keep") for page in pages for b in page.blocks]
    return BoostedTrees().fit(np.vstack([describe(page) for page in pages]), np.array(labels, float))


def main_texts(htmls: list[str], trees: BoostedTrees) -> list[str]:
    """Main text of each page: its kept lines, joined by line ends."""
    pages = [Page(html) for html in htmls]
    if not pages:
        return []
    margins = np.split(trees.margin(np.vstack(list(map(describe, pages)))), np.cumsum([len(p.blocks) for p in pages])[:-1])
    kept = [choose(page, margin) for page, margin in zip(pages, margins, strict=True)]
    return ["\n".join(line for i, line in page.lines if keep[i]) for page, keep in zip(pages, kept, strict=True)]


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every row of ``pages`` (``page_id``, ``url``, ``html``; other columns are left out).

    Returns ``page_id``, ``url``, ``text`` and ``n_chars``, its code points.
    Menus, headers, footers, sidebars, notices, adverts, forms, scripts,
    styles and reader comments are left out; white space inside a block
    becomes one space and blocks are joined by a line end.  Null, empty and
    textless pages give an empty text.  Broken markup is read as far as it
    goes; repeated rows are extracted row by row.
    """
    trees = trained_trees()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, htmls in slices(batches, "html"):
            texts = main_texts(htmls, trees)
            columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    read = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return map_batches(read, run, "page_id long, url string, text string, n_chars long")
