"""A forgiving reader of HTML that keeps block elements and the lines of text in them."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape

# Elements that start a new line of text.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements whose content is never text of the page.
HIDDEN = frozenset(
    "audio button canvas head iframe map math noscript object option script select style svg template textarea title video".split()
)
RAW = frozenset("script style textarea title iframe noscript".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that end when one of their kind starts.
ENDED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
    "option": {"option"}, "tbody": {"thead", "tbody"}, "tfoot": {"tbody"},
}
# An end tag or an implied end does not reach beyond these.
WALLS = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"table"}, "th": {"table"}, "p": {"td", "th"}}

TAG = re.compile(r"<(?:!--|(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)>|[!?/])")
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d+")


@dataclass
class Block:
    """A block element: ``parent`` is its number, ``tokens`` are the words of its class, id and role."""

    tag: str
    parent: int
    depth: int
    tokens: frozenset[str] = frozenset()
    attributes: str = ""
    children: list[int] = field(default_factory=list)
    tags: int = 1
    chars: int = 0
    link_chars: int = 0
    marks: int = 0


class Page:
    """Blocks in page order (the first is the page itself) and lines as pairs of block number and text."""

    def __init__(self, html: str):
        self.blocks = [Block("page", -1, 0)]
        self.lines: list[tuple[int, str]] = []
        self.text: list[str] = []
        self.open: list[tuple[str, int]] = [("page", 0)]
        self.places: defaultdict[str, list[int]] = defaultdict(list)  # where in ``open`` each tag stands
        self.links = self.hidden = 0
        self.read(html)
        self.end_line()

    def end_line(self) -> None:
        line = " ".join("".join(self.text).split())
        self.text.clear()
        if line:
            self.lines.append((self.open[-1][1], line))
            block = self.blocks[self.open[-1][1]]
            block.chars += len(line)
            block.marks += line.count(".") + line.count("!") + line.count("?")

    def close(self, tags: set[str], walls: set[str]) -> None:
        """End the innermost open element of ``tags`` with all inside it, unless one of ``walls`` is in between."""
        first = max((self.places[tag][-1] for tag in tags if self.places[tag]), default=0)
        if not first or any(self.places[wall] and self.places[wall][-1] > first for wall in walls):
            return
        if any(tag in BLOCKS for tag, _ in self.open[first:]):
            self.end_line()
        for tag, _ in self.open[first:]:
            self.places[tag].pop()
            self.links -= tag == "a"
            self.hidden -= tag in HIDDEN
        del self.open[first:]

    def start(self, tag: str, attributes: str) -> None:
        if tag in BLOCKS:
            self.end_line()
            self.close({"p"}, WALLS["p"])
        if tag in ENDED_BY:
            self.close(ENDED_BY[tag], WALLS.get(tag, set()))
        if tag == "body":
            self.close({"head"}, set())
        number = self.open[-1][1]
        self.blocks[number].tags += 1
        if tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        if tag in BLOCKS and not self.hidden:
            names = " ".join("".join(found) for found in NAMES.findall(attributes)) if "=" in attributes else ""
            parent, number = number, len(self.blocks)
            tokens = frozenset(map(str.lower, TOKEN.findall(names)))
            self.blocks[parent].children.append(number)
            self.blocks.append(Block(tag, parent, self.blocks[parent].depth + 1, tokens, attributes))
        self.links += tag == "a"
        self.hidden += tag in HIDDEN
        self.places[tag].append(len(self.open))
        self.open.append((tag, number))

    def add(self, text: str) -> None:
        if text and not self.hidden:
            text = unescape(text) if "&" in text else text
            self.text.append(text)
            if self.links:
                self.blocks[self.open[-1][1]].link_chars += len(text)

    def read(self, html: str) -> None:
        at, lower, last = 0, None, html.rfind(">") + 1  # no tag ends after ``last``
        while found := TAG.search(html, at, last):
            self.add(html[at : found.start()])
            at, tag = found.end(), (found[2] or "").lower()
            if not tag:  # a comment or a declaration; one without an end takes the rest
                end = html.find("-->" if found[0] == "<!--" else ">", at)
                if end < 0:
                    return
                at = end + (3 if found[0] == "<!--" else 1)
            elif found[1]:
                self.close({tag}, set())
            else:
                self.start(tag, found[3])
                if tag in RAW:
                    lower = lower or html.lower()
                    end = lower.find(f"</{tag}", at) if len(lower) == len(html) else html.find(f"</{tag}", at)
                    if end < 0:
                        return
                    at = end
        rest = html[at:]
        cut = re.search(r"<[a-zA-Z/!?]", rest)  # a tag without an end is no text
        self.add(rest[: cut.start()] if cut else rest)
