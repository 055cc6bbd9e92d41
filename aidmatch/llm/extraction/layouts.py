"""Generate synthetic labelled training pages from common web layouts.

Hand-labelled pages are scarce, but the model uses only structure, cues and lengths, so placeholder
text is sufficient. Generated pages mark sections with semantic tags, attributes or neither, nest
boilerplate inside articles, and wrap articles in containers with misleading cues.
"""

from __future__ import annotations

import random

from aidmatch.llm.extraction.cues import CONTENT_CUES, BOILERPLATE_CUES

# Placeholder characters for main text and for all other text.
MAIN, OTHER = "m", "o"


class _PageGenerator:
    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self._tagged = self._random.choice([0, 0.5, 1, 1])
        self._named = self._random.choice([0, 0.7, 1, 1, 1, 1])
        self._typical_length = self._random.choice([15, 80, 200, 200, 500, 1500])

    def _chance(self, prob: float) -> bool:
        return self._random.random() < prob

    def _some(self, generate, *counts: int) -> str:
        return "".join(generate() for _ in range(self._random.choice(counts)))

    def _text(self, fill_char: str, median_len: int) -> str:
        return fill_char * (2 + int(median_len * self._random.lognormvariate(0, 0.9)))

    def _link(self, median_len: int = 8) -> str:
        return f'<a href="/">{self._text(OTHER, median_len)}</a>'

    def _links(self, median_len: int) -> str:
        if self._chance(0.3):
            return self._some(lambda: f"{self._link(median_len)} ", 2, 4, 7)
        return f"<ul>{self._some(lambda: f'<li>{self._link(median_len)}</li>', 1, 2, 3, 6)}</ul>"

    def _heading(self, fill_char: str, prob: float = 1) -> str:
        tag = self._random.choice(["h2", "h3"])
        return f"<{tag}>{self._text(fill_char, 20)}</{tag}>" * self._chance(prob)

    def _blurb(self, median_len: int) -> str:
        text = self._text(OTHER, median_len) + f" {self._link()}" * self._chance(0.3)
        return f"<p>{text}</p>" if self._chance(0.5) else text

    def _token(self, cues: dict[str, tuple[str, str]]) -> str:
        return self._random.choice(self._random.choice(list(cues.values()))[1].split())

    def _box(self, kind: str, inner_html: str, always_named: bool = False) -> str:
        tags, tokens = (
            names.split() for names in (BOILERPLATE_CUES | CONTENT_CUES)[kind]
        )
        inner_html = f"<div>{inner_html}</div>" if self._chance(0.15) else inner_html
        use_semantic_tag = bool(tags) and self._chance(self._tagged)
        generic_tag = (
            "div" if "<" in inner_html else self._random.choice(["div", "div", "p"])
        )
        tag = tags[0] if use_semantic_tag else generic_tag
        has_class = (
            self._chance(0.3)
            if use_semantic_tag
            else always_named or self._chance(self._named)
        )
        # Real class names often mix content and boilerplate cues: "main-menu", "post tag-social".
        opposite_cues, mix_prob = (
            (CONTENT_CUES, 0.25)
            if kind in BOILERPLATE_CUES
            else (BOILERPLATE_CUES, 0.05)
        )
        is_mixed = (
            kind in BOILERPLATE_CUES or use_semantic_tag and f">{MAIN}" in inner_html
        ) and self._chance(mix_prob)
        class_name = (
            self._random.choice(tokens) + f"-{self._token(opposite_cues)}" * is_mixed
        )
        return f"<{tag}{f' class={class_name}' * has_class}>{inner_html}</{tag}>"

    def _comment(self) -> str:
        body = self._some(lambda: f"<p>{self._text(OTHER, 200)}</p>", 1, 1, 2, 3)
        body = (
            self._box(self._random.choice(list(CONTENT_CUES)), body)
            if self._chance(0.3)
            else body
        )
        comment = (
            f"<div>{self._link()} {self._text(OTHER, 12)}</div>" * self._chance(0.6)
            + body
        )
        if self._chance(0.1):
            return f"<article class=comment>{comment}</article>"
        return (
            self._box("comments", comment)
            if self._chance(0.6)
            else f"<div>{comment}</div>"
        )

    def _teaser(self) -> str:
        return self._box("article", f"<h3>{self._link(35)}</h3>{self._blurb(90)}")

    def _furniture(self, kind: str, always_named: bool = False) -> str:
        button = f"<button>{self._text(OTHER, 6)}</button>"
        match kind:
            case "menu":
                inner_html = self._links(8)
            case "header":
                site_name = (
                    self._link(15) if self._chance(0.5) else self._text(OTHER, 15)
                )
                inner_html = (
                    f"<h1>{site_name}</h1>"
                    if self._chance(0.5)
                    else f"<div>{site_name}</div>"
                )
                inner_html += self._blurb(40) * self._chance(0.4) + self._any_of(
                    0.5, "menu"
                )
            case "footer":
                inner_html = self._links(10) * self._chance(0.4) + self._blurb(80)
            case "sidebar":
                inner_html = self._heading(OTHER, 0.6) + self._links(25) * self._chance(
                    0.7
                )
                inner_html += self._some(lambda: self._blurb(180), 0, 1, 2)
            case "notice":
                inner_html = self._blurb(150) + button * self._chance(0.6)
            case "form":
                inner_html = (
                    f"{self._heading(OTHER, 0.3)}{self._blurb(50)}<input>{button}"
                )
            case "comments":
                inner_html = self._heading(OTHER, 0.6) + self._some(
                    self._comment, 1, 2, 3, 6
                )
            case "links":
                related = (
                    self._some(self._teaser, 1, 3)
                    if self._chance(0.3)
                    else self._links(30)
                )
                inner_html = self._heading(OTHER, 0.6) + related
            case _:
                inner_html = self._blurb(90)
        # Without a cue, these sections would be indistinguishable from article paragraphs.
        return self._box(
            kind, inner_html, always_named or kind in ("comments", "sidebar")
        )

    def _any_of(self, prob: float, *kinds: str, always_named: bool = False) -> str:
        return "".join(
            self._furniture(kind, always_named) for kind in kinds if self._chance(prob)
        )

    def _paragraph(self) -> str:
        text = self._text(MAIN, self._random.choice([5, *[self._typical_length] * 5]))
        if self._chance(0.2):
            text += f' <a href="/">{self._text(MAIN, 12)}</a> {self._text(MAIN, 60)}'
        return f"<p><b>{text}</b></p>" if self._chance(0.15) else f"<p>{text}</p>"

    def _passage(self) -> str:
        def make_elements(tag: str, median_len: int) -> str:
            return self._some(
                lambda: f"<{tag}>{self._text(MAIN, median_len)}</{tag}>", 2, 3
            )

        match self._random.randrange(24):
            case 0 | 1:
                return self._heading(MAIN) + self._paragraph()
            case 2:
                return f"<ul>{make_elements('li', 50)}</ul>"
            case 3:
                return f"<table><tr>{make_elements('th', 8)}</tr><tr>{make_elements('td', 12)}</tr></table>"
            case 4:
                return f"<blockquote>{self._paragraph()}</blockquote>"
            case 5:
                tag = self._random.choice(["pre", "div", "blockquote"])
                return f"<{tag}>{self._text(MAIN, self._typical_length)}</{tag}>"
            case 6:
                return f"<section>{self._heading(MAIN, 0.7)}{self._passage()}</section>"
            case 7:
                return self._text(MAIN, self._typical_length) + self._paragraph()
            case 8:
                kinds = ["advert", "advert", "sidebar", "links", "form", "notice"]
                kind = self._random.choice(kinds)
                return self._furniture(kind, always_named=True) + self._paragraph()
            case _:
                return self._paragraph()

    def _article(self) -> str:
        has_title = self._chance(0.65)
        allow_header = self._chance(0.9)
        title = (
            f"<h1>{self._text(MAIN, 35)}</h1>"
            if has_title
            else self._heading(MAIN, 0.3)
        )
        title = (
            self._box("header", title) if allow_header and self._chance(0.12) else title
        )
        if self._chance(0.08):
            line_template = self._random.choice(["{}<br>", "<div>{}</div>"])
            body = self._some(
                lambda: line_template.format(self._text(MAIN, 300)), 1, 3, 6
            )
        else:
            make_block = self._passage if self._chance(0.6) else self._paragraph
            body = self._some(
                make_block, 1, 1, 2, 3, 4, 6, 9, 60 if self._chance(0.2) else 14
            )
        body = (
            self._box(self._random.choice(list(CONTENT_CUES)), body)
            if self._chance(0.25)
            else body
        )
        body += self._any_of(
            0.1, "links", "footer", "comments", "form", always_named=True
        )
        body = self._any_of(0.05, "menu", "advert", always_named=True) + title + body
        kind = self._random.choice(["article", "article", "article", "main"])
        return self._box(kind, body) if self._chance(0.9) else body

    def page(self) -> str:
        prob = self._random.choice([0, 0.3, 0.3, 0.5, 0.5, 0.5, 0.7, 0.7])
        middle = self._article() + self._any_of(prob / 2, "links", "comments", "form")
        middle = self._box("main", middle) if self._chance(0.4) else middle
        middle = (
            self._any_of(prob / 3, "sidebar")
            + middle
            + self._any_of(prob / 2, "sidebar")
        )
        if self._chance(0.06):
            cells = f"<td>{self._links(10)}</td><td>{middle}</td>"
            middle = f"<table><tr>{cells}</tr></table>"
        top = self._any_of(prob / 2, "notice") + self._any_of(
            prob, "header", "menu", "advert"
        )
        bottom = self._any_of(prob / 4, "comments", "advert") + self._any_of(
            prob * 1.5, "footer"
        )
        misleading_wrappers = ["<form>{}</form>", '<div id="has-sidebar">{}</div>']
        wrapper = self._random.choice(
            ["{}"] * 10 + ["<div>{}</div>"] * 4 + misleading_wrappers
        )
        if self._chance(0.5):
            return wrapper.format(top + middle + bottom)
        return top + wrapper.format(middle) + bottom


def compose_page(seed: int) -> str:
    """Generate a page where a text block is main text if and only if it starts with ``MAIN``."""
    return _PageGenerator(seed).page()
