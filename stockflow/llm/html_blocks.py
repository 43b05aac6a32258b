"""Splitting raw HTML into text blocks, each with its place in the page."""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

#: Elements that hold blocks.
CONTAINERS = frozenset(
    "html head body main article section div nav header footer aside form ul ol dl table tbody "
    "thead tfoot tr blockquote figure details fieldset menu dialog".split())
#: Elements that start a block of text and end at the next block.
BLOCKS = frozenset("p li h1 h2 h3 h4 h5 h6 dt dd td th pre figcaption caption summary legend "
                   "address hr title option label button select".split())
#: Elements of a page besides its article.  A form is one too, unless it is around the whole page.
ASIDES = frozenset("head nav header footer aside menu dialog title option label button "
                   "select".split())
#: Words in a class, id or role that mark such elements.
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary contentinfo cookie cookies dialog disqus footer form header menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies reply search share sharing "
    "sidebar signup social sponsor sponsored subscribe widget".split())
#: Those that only count at the start of a name: a market-share is no share button.
LEADING_WORDS = frozenset("search share sharing social widget".split())
#: Words of names for parts of an article; a post-header holds its title.
ARTICLE_WORDS = frozenset("article entry post story".split())
ARTICLES = frozenset(("article", "main"))

MARKUP = re.compile(
    r"<!--(?:.*?-->|.*)"
    r"|<(?P<raw>script|style|noscript|template|iframe|svg|textarea)\b(?:.*?</(?P=raw)\s*>|.*)"
    r"""|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attrs>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
    r"|</?[a-z!?][^>]*+>?", re.IGNORECASE | re.DOTALL)
MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
#: Words of a name such as site-header or siteHeader.
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Names that say what lies inside an element, such as has-sidebar.
INSIDE = re.compile(r"\b(?:has|with|no|without)[-_][\w-]+", re.IGNORECASE)


class Block(NamedTuple):
    """A tag (text None) or a text with the tag of its block.

    ``aside``: it lies in a part of the page other than the article.
    ``article``: it lies in an article element.  ``form``: the number of the form
    around it, 0 without one.
    """

    shape: str
    text: str | None
    aside: bool = False
    article: bool = False
    form: int = 0


def _is_aside(tag: str, attrs: str, in_article: bool) -> bool:
    found = {tag} & ASIDES
    for value in MARKS.findall(attrs):
        for name in INSIDE.sub("", value).strip("\"'").split():
            words = [w.lower() for w in WORDS.findall(name)]
            marks = ASIDE_WORDS.intersection(words) - LEADING_WORDS.intersection(words[1:])
            found |= marks - {"header"} if ARTICLE_WORDS.intersection(words) else marks
    # An article's own header holds its title.
    return bool(found - {"header"} if in_article else found) and tag not in ARTICLES | {"body"}


def split_blocks(html: str) -> list[Block]:
    """Tags and texts of a page in page order; scripts, styles and comments are left out.

    Character references are decoded and white space inside a block becomes
    one space.  Missing end tags are made up for as far as blocks go: a new
    block ends the one before it.
    """
    blocks: list[Block] = []
    stack: list[tuple[str, bool, bool, int]] = [("", False, False, 0)]
    leaf, leaf_aside, parts, at, forms = "", False, [], 0, 0

    def flush() -> None:
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if text:
            _, aside, article, form = stack[-1]
            blocks.append(Block(leaf + "#", text, aside or leaf_aside, article, form))

    for found in MARKUP.finditer(html):
        parts.append(html[at:found.start()])
        at = found.end()
        tag = (found["tag"] or "").lower()
        if tag == "br":
            parts.append(" ")
        if tag not in CONTAINERS and tag not in BLOCKS:
            continue
        flush()
        leaf, leaf_aside = "", False
        _, aside, article, form = stack[-1]
        if tag == "form" and not found["end"]:
            forms += 1
            form = forms
        if tag in BLOCKS:
            if not found["end"]:
                leaf, leaf_aside = tag, _is_aside(tag, found["attrs"], article)
        elif not found["end"]:
            stack.append((tag, aside or _is_aside(tag, found["attrs"], article),
                          article or tag in ARTICLES, form))
            blocks.append(Block(f"<{tag}>", None))
        elif any(tag == name for name, *_ in stack):
            while stack.pop()[0] != tag:
                pass
            blocks.append(Block(f"</{tag}>", None))
    parts.append(html[at:])
    flush()
    return blocks
