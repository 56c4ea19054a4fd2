"""Web pages as trees of elements and blocks of text, read tolerantly in one pass.

Only elements that start a new block are nodes; inline ones are part of the text around them. A block of text is a leaf below
the element that holds it.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from zlib import crc32

PLACES = 1 << 14
"""Numbers that names of elements, classes and so on are hashed to."""

BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre search section summary table tbody td tfoot th "
    "thead tr ul".split()
)
"""Elements that start a new line of text."""
SILENT = frozenset("audio button canvas datalist head map math object select svg template video".split())
"""Elements whose text is no part of the page's text."""
RAW = frozenset("iframe noembed noframes noscript script style textarea title xmp".split())
"""The same, and their content is not markup: it lasts until their own end tag."""
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu", "dir"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tbody": ({"thead", "tbody", "tfoot"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot"}, {"table"}),
}
"""Open elements that the start of another one ends, and how far up they are looked for."""

TAG = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))"""
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^"'>]++|"[^"]*+"|'[^']*+')*+)>"""
    r"""|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>?"""
    r"""|<[!?/][^>]*+>?""",
    re.DOTALL,
)
ATTRIBUTE = re.compile(r"""([^\s"'=/]+)(?:\s*=\s*(?:"([^"]*+)"|'([^']*+)'|([^\s"'>]+)))?""")
NAME = re.compile(r"[A-Z]?[a-z]{2,}|[A-Z]{2,}")
SENTENCE_ENDS = (".", "!", "?", "…", "。", "！", "？", '."', ".”", ".»", ":")
LABEL = "data-main"
"""Attribute that marks an element of a labelled page, with all below it, as main text ("yes") or not ("no")."""


@lru_cache(1 << 16)
def place(name: str) -> int:
    return crc32(name.encode("utf-8", "replace")) % PLACES


@lru_cache(1 << 14)
def cues(tag: str, attributes: str) -> tuple[tuple[int, ...], str | None]:
    """Hashed names of an element and of the words in its class, id and role, and its label if it has one."""
    found, label = {place(f"tag {tag}")}, None
    for name, *values in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name in ("class", "id", "role", "itemprop", "aria-label"):
            found |= {place(f"name {word.lower()}") for word in NAME.findall(unescape(value))}
        elif name == "hidden" or (name == "style" and "display:none" in value.replace(" ", "").lower()):
            found.add(place("hidden"))
        elif name == LABEL:
            label = value
    return tuple(sorted(found)), label


@dataclass
class Tree:
    """A page's nodes, parents first. Leaves have a text, its words and how many of them are links."""

    parents: list[int] = field(default_factory=lambda: [-1])
    cues: list[tuple[int, ...]] = field(default_factory=lambda: [()])
    texts: list[str | None] = field(default_factory=lambda: [None])
    words: list[int] = field(default_factory=lambda: [0])
    linked: list[int] = field(default_factory=lambda: [0])
    sentences: list[bool] = field(default_factory=lambda: [False])
    labels: list[bool] = field(default_factory=lambda: [False])

    def add(self, parent: int, found: tuple[int, ...], label: bool, text: str | None = None, linked: int = 0) -> int:
        self.parents.append(parent)
        self.cues.append(found)
        self.texts.append(text)
        self.words.append(text.count(" ") + 1 if text else 0)
        self.linked.append(linked)
        self.sentences.append(bool(text) and text.endswith(SENTENCE_ENDS))
        self.labels.append(label)
        return len(self.parents) - 1


def read_page(page: str) -> Tree:
    """The tree of a page. References are decoded and white space within a block becomes one blank."""
    tree = Tree()
    stack = [("", 0, False)]  # name, node and whether its text counts
    opened: Counter[str] = Counter()
    parts: list[str] = []
    linked, link, at = 0, 0, 0  # link: height of the stack where a link began, or 0

    def close_text() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        parts.clear()
        if text:
            node = stack[-1][1]
            tree.add(node, tree.cues[node], tree.labels[node], text, min(linked, text.count(" ") + 1))
        linked = 0

    def pop(height: int) -> None:
        nonlocal link
        if any(name in BLOCKS for name, _, _ in stack[height:]):
            close_text()
        opened.subtract(name for name, _, _ in stack[height:])
        del stack[height:]
        if link > height:
            link = 0

    def hear(text: str) -> None:
        nonlocal linked
        if not stack[-1][2]:
            text = unescape(text) if "&" in text else text
            parts.append(text)
            if link:
                linked += len(text.split())

    while found := TAG.search(page, at):
        if found.start() > at:
            hear(page[at : found.start()])
        at = found.end()
        closing, name, attributes = found.group(1, 2, 3) if found[2] else found.group(4, 5, 6)
        if not name:
            continue
        name = name.lower()
        if closing:
            if name == "a":
                link = 0
            elif opened[name]:
                pop(next(i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name))
        elif name in RAW:
            end = re.compile(rf"</{name}(?=[\s/>])", re.IGNORECASE).search(page, at)
            at = end.start() if end else len(page)
        elif name == "a":
            link = len(stack)
        elif name == "br":
            hear(" ")
        elif name in SILENT:
            stack.append((name, stack[-1][1], True))
            opened[name] += 1
        elif name in BLOCKS:
            if name == "body" and stack[-1][0] == "head":
                pop(len(stack) - 1)
            close_text()
            if stack[-1][0] == "p" or (stack[-1][0] in ("h1", "h2", "h3", "h4", "h5", "h6") and name[0] == "h" and name[1:].isdigit()):
                pop(len(stack) - 1)
            ended, limits = ENDS.get(name, ((), ()))
            for height in range(len(stack) - 1, 0, -1) if ended else ():
                if stack[height][0] in limits:
                    break
                if stack[height][0] in ended:
                    pop(height)
                    break
            if name != "hr":
                _, above, silent = stack[-1]
                known, label = cues(name, attributes)
                node = tree.add(above, known, tree.labels[above] if label is None else label == "yes")
                stack.append((name, node, silent))
                opened[name] += 1
    if at < len(page):
        hear(page[at:])
    close_text()
    return tree
