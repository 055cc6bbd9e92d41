"""Semantic cues from HTML tag names and attribute tokens. The model learns how to weight each."""

from __future__ import annotations

import functools
import re

# Maps each boilerplate category to the tags and the class, id or role tokens that indicate it.
BOILERPLATE_CUES = {
    "menu": (
        "nav menu",
        "nav navbar navigation menu breadcrumb breadcrumbs pagination pager skip",
    ),
    "header": ("header", "header masthead topbar logo branding"),
    "footer": ("footer address", "footer foot copyright contentinfo colophon legal"),
    "sidebar": ("aside", "sidebar side aside widget widgets complementary rail"),
    "notice": (
        "dialog",
        "cookie cookies consent gdpr notice alert modal popup overlay dialog",
    ),
    "advert": (
        "",
        "ad ads advert adverts advertisement sponsor sponsored promo banner adslot",
    ),
    "form": (
        "form button select fieldset label",
        "form search newsletter subscribe signup login",
    ),
    "comments": (
        "",
        "comment comments reply replies respond responses discussion feedback",
    ),
    "links": (
        "",
        "related recommended popular trending more share sharing social tags",
    ),
}
CONTENT_CUES = {
    "article": ("article", "article post entry story articlebody"),
    "main": ("main", "main content primary"),
    "prose": ("", "text body prose"),
}
STRUCTURE_CUES = {
    "title": ("h1", ""),
    "heading": ("h2 h3 h4 h5 h6", ""),
    "paragraph": ("p", ""),
    "list": ("ul ol dl li dt dd", ""),
    "table": ("table thead tbody tfoot tr td th caption", ""),
    "quotation": ("blockquote pre figure figcaption", ""),
}

_ALL_CUES = BOILERPLATE_CUES | CONTENT_CUES | STRUCTURE_CUES
CUE_BITS = {name: 1 << index for index, name in enumerate(_ALL_CUES)}
# Set for <article> and <main> elements, regardless of their attributes.
ARTICLE_TAG_BIT = 1 << len(CUE_BITS)
BOILERPLATE_MASK = sum(CUE_BITS[name] for name in BOILERPLATE_CUES)
CONTENT_MASK = sum(CUE_BITS[name] for name in CONTENT_CUES)

TAG_CUES = {
    tag: CUE_BITS[name] for name, (tags, _) in _ALL_CUES.items() for tag in tags.split()
}
TAG_CUES |= {tag: TAG_CUES[tag] | ARTICLE_TAG_BIT for tag in ("article", "main")}
_TOKEN_CUES = {
    token: CUE_BITS[name]
    for name, (_, tokens) in _ALL_CUES.items()
    for token in tokens.split()
}

_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@functools.lru_cache(maxsize=4096)
def read_attributes(source: str) -> tuple[int, bool]:
    """Parse a tag's attributes and return the cue bitmask and whether the element is hidden."""
    attrs = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(source)
    }
    cue_text = " ".join(
        attrs.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    cues = sum(
        {
            _TOKEN_CUES.get(token.lower(), 0)
            for token in _TOKEN_PATTERN.findall(cue_text)
        }
    )
    return cues, "hidden" in attrs or bool(
        _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    )
