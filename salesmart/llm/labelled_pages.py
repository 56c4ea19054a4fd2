"""Made-up web pages whose main text is marked, to learn from. Their words are drawn at random.

They show how pages are commonly laid out and what the parts are commonly called; some parts have no telling
name, so that their text has to tell.
"""

from __future__ import annotations

from random import Random

from salesmart.llm.page_trees import LABEL

MAIN = "article content post entry story main body text page".split()
OTHER = {
    "header": "header masthead branding topbar logo site",
    "nav": "nav menu navbar navigation breadcrumb breadcrumbs pagination pager tabs toc links",
    "footer": "footer copyright legal colophon bottom imprint",
    "aside": "sidebar aside rail widget related recommended popular trending tags categories archive teaser",
    "notice": "notice cookie cookies consent gdpr privacy alert popup modal overlay announcement warning message",
    "advert": "ad ads advert advertisement sponsor sponsored promo promotion banner partner",
    "form": "form newsletter subscribe signup search login contact register poll",
    "comments": "comments comment replies reply discussion responses disqus reviews feedback respond",
    "share": "share social follow tools print author bio",
}
"""What parts other than the main text are called in class and id."""
NEUTRAL = "wrapper container inner block box row col left right section module area wrap clearfix".split()
ELEMENTS = {"header": "header", "nav": "nav", "footer": "footer", "aside": "aside", "form": "form"}
LINKS = {"nav": 1.0, "aside": 0.6, "header": 0.5, "footer": 0.4, "share": 0.6, "advert": 0.3}
"""Share of each part's blocks that are links."""


class Writer:
    """Writes the parts of one page."""

    def __init__(self, seed: int) -> None:
        self.draw = Random(seed)

    def words(self, n: int) -> str:
        return " ".join("".join(self.draw.choices("abcdefghijklmnoprstuvw", k=self.draw.randint(1, 9))) for _ in range(n)).capitalize()

    def sentences(self, longest: int) -> str:
        return " ".join(self.words(self.draw.randint(1, 20)) + self.draw.choice("...?!") for _ in range(self.draw.randint(1, longest)))

    def element(self, tag: str, names: list[str], inside: str, label: str = "") -> str:
        chosen = [self.draw.choice(names)] if names else []
        chosen += [self.draw.choice(NEUTRAL)] if self.draw.random() < 0.3 else []
        where = self.draw.choice(["class", "class", "id"])
        named = f' {where}="{self.draw.choice(["-", " ", "_"]).join(chosen)}"' if chosen else ""
        return f"<{tag}{named}{label}>{inside}</{tag}>"

    def other(self, kind: str) -> str:
        """A part that is not main text."""
        linked = self.draw.random() < LINKS.get(kind, 0.1)
        prose = kind in ("comments", "notice", "advert", "footer", "share", "form", "aside") and not linked
        blocks = []
        for _ in range(self.draw.choice([1, 1, 2, 3, 5, 8])):
            text = self.sentences(4 if kind == "comments" else 2) if prose else self.words(self.draw.randint(1, 5))
            blocks.append(f'<a href="/x">{text}</a>' if linked else text)
        if len(blocks) == 1 and self.draw.random() < 0.6:
            inside = blocks[0]
        elif linked and self.draw.random() < 0.8:
            inside = "<ul>" + "".join(f"<li>{x}</li>" for x in blocks) + "</ul>"
        else:
            inside = "".join(f"<{tag}>{x}</{tag}>" for x in blocks for tag in [self.draw.choice(["p", "p", "div"])])
        if self.draw.random() < 0.3:
            inside = f"<h3>{self.words(2)}</h3>{inside}"
        own = ELEMENTS.get(kind)
        label = f' {LABEL}="no"'
        if own and self.draw.random() < 0.5:
            return self.element(own, OTHER[kind].split() if self.draw.random() < 0.5 else [], inside, label)
        named = self.draw.random() < (0.97 if prose else 0.85)
        return self.element(self.draw.choice(["div", "div", "section", "aside"]), OTHER[kind].split() if named else [], inside, label)

    def block(self) -> str:
        """A block of main text."""
        kind = self.draw.random()
        if kind < 0.75:
            return f"<p>{self.sentences(self.draw.choice([1, 1, 3, 8]))}</p>"
        if kind < 0.85:
            return f"<h2>{self.words(self.draw.randint(1, 7))}</h2>"
        if kind < 0.92:
            return "<ul>" + "".join(f"<li>{self.sentences(1)}</li>" for _ in range(self.draw.randint(1, 5))) + "</ul>"
        if kind < 0.96:
            return f"<blockquote><p>{self.sentences(2)}</p></blockquote>"
        return self.draw.choice(["<table><tr><td>{}</td><td>{}</td></tr></table>", "<figure><figcaption>{} {}</figcaption></figure>"]).format(
            self.words(2), self.words(3)
        )

    def article(self) -> str:
        title = f"<h1>{self.words(self.draw.randint(1, 12))}</h1>"
        blocks = [self.block() for _ in range(self.draw.choice([0, 1, 1, 2, 3, 5, 9, 20]))]
        for kind in self.draw.sample(["advert", "share", "aside", "form"], self.draw.choice([0, 0, 0, 1, 2])):
            blocks.insert(self.draw.randint(0, len(blocks)), self.other(kind))
        if self.draw.random() < 0.2:
            blocks.append(self.other("comments"))
        if self.draw.random() < 0.2:
            title = f"<header>{title}</header>"
        tag = self.draw.choice(["article", "article", "main", "div", "div", "section"])
        names = MAIN if self.draw.random() < (0.5 if tag in ("article", "main") else 0.9) else []
        inside = title + "".join(blocks)
        if self.draw.random() < 0.3:
            inside = title + self.element("div", MAIN, "".join(blocks))
        return self.element(tag, names, inside, f' {LABEL}="yes"')

    def page(self) -> str:
        before = [self.other(kind) for kind in ("notice", "header", "nav", "advert", "nav") if self.draw.random() < 0.5]
        after = [self.other(kind) for kind in ("share", "comments", "aside", "advert", "form", "footer", "notice") if self.draw.random() < 0.5]
        parts = [*before, self.article(), *after]
        if self.draw.random() < 0.5:
            first, last = self.draw.randint(0, len(before)), self.draw.randint(len(before) + 1, len(parts))
            held = self.element(self.draw.choice(["div", "main", "section"]), [*NEUTRAL, *MAIN], "".join(parts[first:last]))
            parts[first:last] = [held]
        return f'<html><body {LABEL}="no">{"".join(parts)}</body></html>'


def labelled_pages(n: int, seed: int = 0) -> list[str]:
    """The same ``n`` pages for the same seed."""
    return [Writer(seed * 1_000_003 + i).page() for i in range(n)]
