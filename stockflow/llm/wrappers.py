"""Main text of web pages by wrappers inferred from pages of the same host.

A wrapper is a union-free regular expression over a host's pages: tags and
texts in page order, with optional parts, repeated groups and text slots.  It
starts as the first page and is aligned with one page after the other.  Where
they differ, a text becomes a slot, a tag or text that only one side has
becomes optional, and neighbouring equal groups become one repeated group.

Pages vote for the text at each place of the wrapper, so a few odd pages don't
hide what all others share.  Such text belongs to the template.  The rest varies
from page to page and shows where the article is: in an article element, a form
or beside them.  Menus, comments and adverts vary as well; they are known by tags
and names.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from difflib import SequenceMatcher
from typing import NamedTuple

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.html_blocks import Block, split_blocks
from stockflow.llm.shared import stored, text_or_empty

SLOT = "#"

#: Longest repeated group that is recognised, in tags and texts.
LONGEST_GROUP = 24

#: Pages from which a host's template can be told, and the votes it needs of them: those of
#: pages with the text less those of pages with another one.
TEMPLATE_PAGES = 10
TEMPLATE_VOTES = 0.8

#: Places of a wrapper that fewer than one in so many pages have are dropped.
RARE = 16

#: The least part of an article that varies, unless the host's pages are copies of one another.
VARYING_SHARE = 0.2

#: The least part of a page's varying text that article elements hold if they have the article.
ARTICLE_SHARE = 0.25

#: Tasks that can share the pages of one host.
HOST_SHARES = 64

WRAPPERS = ("host string, pages long, tokens array<struct<shape: string, common: long, votes: long, "
            "seen: long, optional: boolean, repeated: boolean>>")


class Token(NamedTuple):
    """shape: a tag, a block of text (``p#``) or a group of them in brackets.

    common: a hash of the text that most pages have here, None for tags.  Each page
    with it adds a vote, each with another text takes one away.  seen: pages that
    have this place at all.
    """

    shape: str
    common: int | None
    votes: int = 1
    seen: int = 1
    optional: bool = False
    repeated: bool = False

    @property
    def text(self) -> int | str | None:
        """None for tags, SLOT where pages differ, else the hash of the text they share."""
        return SLOT if self.common is not None and self.votes < self.seen else self.common


def text_hash(block: Block) -> int:
    """52 bits, which pandas keeps when it reads a column with nulls as floats."""
    return xxhash.xxh64_intdigest(block.shape + block.text) >> 12


def page_tokens(blocks: Iterable[Block]) -> list[Token]:
    """A page as a wrapper of its own, repeated groups folded."""
    tokens: list[Token] = []
    for block in blocks:
        tokens.append(Token(block.shape, text_hash(block) if block.text else None))
        _fold_last_group(tokens)
    return tokens


def _fold_last_group(tokens: list[Token]) -> None:
    """Join the last tokens with an equal group right before them."""
    for size in range(1, min(LONGEST_GROUP, len(tokens) - 1) + 1):
        last = tokens[-size:]
        before = tokens[-size - 1]
        if size == 1:
            if last[0].text is not None and before.shape == last[0].shape:
                tokens[-2:] = [Token(before.shape, 0, votes=0, repeated=True)]
                return
            continue
        group = f"({' '.join(t.shape for t in last)})"
        if before.shape == group:
            tokens[-size:] = []
            return
        if (2 * size <= len(tokens) and tokens[-2 * size].shape == last[0].shape
                and [t.shape for t in tokens[-2 * size:-size]] == [t.shape for t in last]):
            tokens[-2 * size:] = [Token(group, 0, votes=0, repeated=True)]
            return


def align(wrapper: list[Token], other: list[Token]) -> list[Token]:
    """The wrapper that covers both, in the order of both."""
    left, right = [t.shape for t in wrapper], [t.shape for t in other]
    if left == right:
        return [_joined(a, b) for a, b in zip(wrapper, other)]
    merged: list[Token] = []
    for step, a, b, c, d in SequenceMatcher(None, left, right, autojunk=False).get_opcodes():
        if step == "equal":
            merged += map(_joined, wrapper[a:b], other[c:d])
        elif (group := _one_group(wrapper[a:b], other[c:d])) is not None:
            merged.append(group)
        else:
            merged += [t._replace(optional=True) for t in (*wrapper[a:b], *other[c:d])]
    return merged


def _joined(a: Token, b: Token) -> Token:
    if b.votes > a.votes:
        a, b = b, a
    return Token(a.shape, a.common, a.votes + (b.votes if a.common == b.common else -b.votes),
                 a.seen + b.seen, a.optional or b.optional, a.repeated or b.repeated)


def _one_group(a: list[Token], b: list[Token]) -> Token | None:
    """The repeated group that is all of one side and once, written out, the other."""
    for one, many in ((a, b), (b, a)):
        if len(one) == 1 and one[0].shape == f"({' '.join(t.shape for t in many)})":
            return one[0]
    return None


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """host, pages (without copies in a row) and tokens of the wrapper of every host.

    ``pages`` has host and html, neither null.  Tasks align their own pages
    first, so a host with very many pages sends one wrapper per task, not its
    pages; those are aligned as they stream by.
    """
    def of_pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for host, htmls in batch.groupby("host")["html"]:
                found = ((1, page_tokens(split_blocks(html))) for html in htmls)
                # A page without text has nothing to say about the others.
                yield _row(host, (x for x in found if any(t.common is not None for t in x[1])))

    def of_wrappers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        host, held = None, []
        for batch in batches:
            for row in batch.itertuples(index=False):
                tokens = [Token(**t) for t in row.tokens]
                if row.host != host and held:
                    yield _row(host, held)
                    held = []
                host = row.host
                held = [_aligned([*held, (row.pages, tokens)])]
        if held:
            yield _row(host, held)

    return (pages.select("host", "html").mapInPandas(of_pages, WRAPPERS)
            .repartition("host").sortWithinPartitions("host").mapInPandas(of_wrappers, WRAPPERS))


def _aligned(found: Iterable[tuple[int, list[Token]]]) -> tuple[int, list[Token]]:
    """One wrapper for all and the number of pages behind it, without copies in a row."""
    pages, wrapper, last = 0, [], None
    for more, tokens in found:
        if more == 1 and tokens == last:
            continue
        wrapper, last = align(wrapper, tokens) if pages else tokens, tokens
        pages += more
        wrapper = [t for t in wrapper if t.seen * RARE >= pages]
    return pages, wrapper


def _row(host: str, found: Iterable[tuple[int, list[Token]]]) -> pd.DataFrame:
    pages, tokens = _aligned(found)
    return pd.DataFrame({"host": [host], "pages": [pages],
                         "tokens": [[t._asdict() for t in tokens]]})


def extract_text(html: str, template: frozenset[int] = frozenset()) -> str:
    """The article's blocks, one per line.

    Blocks whose hashes are in ``template`` are left out, unless they are nearly all the
    text: then the host's pages are copies of one another, and what they share is their
    article.
    """
    texts = [b for b in split_blocks(html) if b.text and not b.aside]
    varying = [b for b in texts if text_hash(b) not in template] if template else texts
    chosen = _article(varying)
    if _size(chosen) < VARYING_SHARE * _size(whole := _article(texts)):
        chosen = whole
    return "\n".join(b.text for b in chosen)


def _article(texts: list[Block]) -> list[Block]:
    """The blocks of the article among all outside menus and other asides."""
    # A form around an article or most of the page, title included, is no form to fill in.
    forms = {b.form for b in texts if b.form and (b.article or b.shape == "h1#")}
    around = {f for f in forms if 2 * _size([b for b in texts if b.form == f]) > _size(texts)}
    texts = [b for b in texts if not b.form or b.form in around]
    # Next to a longer story, an article element is a teaser for another one.
    inside = [b for b in texts if b.article]
    if inside and _size(inside) < ARTICLE_SHARE * _size(texts):
        return [b for b in texts if not b.article]
    return inside or texts


def _size(blocks: list[Block]) -> int:
    return sum(len(b.text) for b in blocks)


def main_texts(pages: DataFrame) -> DataFrame:
    """page_id, url and text of every row of ``pages`` (page_id, url, html).

    Null or empty html gives an empty text, a page without url shares a
    wrapper with others of its kind, and repeated rows are pages like others.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][^:/]*://([^/?#]*)", 1)), F.lit(""))
    pages = pages.select("page_id", "url", host.alias("host"), text_or_empty("html").alias("html"))
    wrappers = stored(infer_wrappers(pages))
    same = F.filter("tokens", lambda t: t["common"].isNotNull()
                    & (t["votes"] >= TEMPLATE_VOTES * F.col("pages")))
    templates = (wrappers.filter(F.col("pages") >= TEMPLATE_PAGES)
                 .select("host", F.transform(same, lambda t: t["common"]).alias("template"))
                 .filter(F.size("template") > 0)
                 .withColumn("share", F.explode(F.expr(f"sequence(0L, {HOST_SHARES - 1}L)"))))
    # The pages of a busy host are dealt to many tasks.
    share = F.pmod(F.xxhash64("page_id", "url"), F.lit(HOST_SHARES))

    @F.pandas_udf("string")
    def text_of(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for htmls, found in batches:
            yield pd.Series([extract_text(html, frozenset(() if same is None else same))
                             for html, same in zip(htmls, found)], dtype=object)

    return (pages.withColumn("share", share).join(templates, ["host", "share"], "left")
            .select("page_id", "url", text_of("html", "template").alias("text")))
