"""Main text of web pages by block rules in two passes.

A page is cut into blocks of text.  The first pass decides each block by
itself: by the part of the page it stands in, the share of its text inside
links, its length, and the density of stop words.  Short blocks that this
leaves open take the label of the nearest decided neighbours in the second
pass, so a short paragraph between two long ones stays in the article.
"""

from __future__ import annotations

import html as entities
import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Frequent short words of running text, by language.
STOP_WORDS = frozenset(
    "a an and are as at be by for from had has have he her his in is it its not of on or she that the their they this "
    "to was were which will with you "
    "au aux ce cette dans de des du elle en est et il la le les leur ne nous on ou par pas plus pour qui que sa se ses "
    "son sont sur un une vous "
    "als am auf aus bei das dem den der des die ein eine einer er es für hat ich im in ist mit nach nicht sich sie sind "
    "und von war wie wir wird zu zum zur "
    "al como con de del el en es esta la las lo los más no o para pero por que se sin su sus un una y".split())

#: What may follow a tag's name: anything but angle brackets, except inside quotes.
_REST = r"(?:[^<>\"']|\"[^\"]*\"|'[^']*')*+"
#: A comment, a part whose content is no text, a tag with its attributes, or text.
PIECE = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<raw>script|style|template|noscript|textarea|select|iframe|title)\b{_REST}>.*?(?:</(?P=raw)\s*>|\Z)"
    rf"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9-]*+)(?P<with>{_REST})>|<[!?][^<>]*>|[^<]+|<",
    re.IGNORECASE | re.DOTALL)
ATTRIBUTE = re.compile(r"(?<![\w-])(class|id|role|hidden|aria-hidden|style)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?",
                       re.IGNORECASE)

#: Tags that leave the text around them in one block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Parts of a page that never belong to its article.
OUTSIDE = frozenset("nav footer aside form menu dialog button header".split())
ARTICLE = frozenset("article main".split())
#: Names of such parts in a class, id or role.
OUTSIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo banner nav navbar navigation menu breadcrumb breadcrumbs sidebar "
    "widget footer header masthead cookie cookies consent gdpr notice alert popup modal newsletter subscribe signup login share "
    "sharing social related recommended comment comments respond replies disqus pagination pager toolbar search complementary "
    "contentinfo dialog".split())
#: What may stand beside such a name, as in ``site-footer`` or ``comments-area``.
BESIDE_NAMES = frozenset(
    "site global main top bottom left right primary secondary post article entry page list item items area section wrapper wrap "
    "container box block inner bar links buttons slot unit message form thread".split())
#: A header of one of these holds the article's title.
TITLE_OF = frozenset("post article entry page".split())
NAME_PARTS = re.compile(r"[-_]+|(?<=[a-z])(?=[A-Z])")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
WORD = re.compile(r"[^\W\d_]+")


@dataclass
class Block:
    text: str
    link_chars: int
    marks: tuple[int, ...]  # the marked elements around it
    article: bool


@dataclass
class Page:
    """The blocks of a page, and of each marked element its tag and whether an article begins inside it."""

    blocks: list[Block]
    tags: list[str]
    holds_article: set[int]


def names_outside(value: str) -> bool:
    """Whether a class, id or role names a part beside the article; ``has-sidebar`` or ``post-header`` does not."""
    for name in value.split():
        parts = {p.lower() for p in NAME_PARTS.split(name) if p and not p[0].isdigit()}
        named = parts & OUTSIDE_NAMES
        if named and parts <= OUTSIDE_NAMES | BESIDE_NAMES and not (named == {"header"} and parts & TITLE_OF):
            return True
    return False


def _marks_outside(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element and all in it seem to be beside the article."""
    found = [(name.lower(), "".join(values)) for name, *values in ATTRIBUTE.findall(attributes)]
    if any(name == "hidden" or name == "aria-hidden" and value == "true" or name == "style" and HIDDEN_STYLE.search(value)
           for name, value in found):
        return True
    names = " ".join(value for name, value in found if name in ("class", "id", "role"))
    if tag == "header":
        return not in_article and not any(TITLE_OF & set(NAME_PARTS.split(n)) for n in names.split())
    if tag in OUTSIDE:
        return True
    return tag not in ("html", "body", "h1", "h2", "h3", "h4", "h5", "h6") and tag not in ARTICLE and names_outside(names)


def blocks(page: str) -> Page:
    """The page's blocks of text in order, with character references decoded and blanks collapsed."""
    found, tags, holding = [], [], set()
    parts: list[str] = []
    linked: list[str] = []
    stack: list[tuple[str, tuple[int, ...], bool]] = []  # open elements: tag, marked ones so far, whether in the article
    links = 0

    def close_block() -> None:
        text = " ".join(entities.unescape("".join(parts)).split())
        if text:
            _, marks, article = stack[-1] if stack else ("", (), False)
            found.append(Block(text, len(" ".join(entities.unescape("".join(linked)).split())), marks, article))
        parts.clear()
        linked.clear()

    for m in PIECE.finditer(page):
        tag = m["tag"]
        if tag is None:
            if m["raw"] is None and (m[0][0] != "<" or m[0] == "<"):
                parts.append(m[0])
                if links:
                    linked.append(m[0])
            continue
        tag = tag.lower()
        marks, article = stack[-1][1:] if stack else ((), False)
        if m["end"]:
            if tag not in INLINE:
                close_block()
            if tag == "a":
                links = max(0, links - 1)
            at = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if at is not None:
                if stack[-1][1] != (stack[at - 1][1] if at else ()):
                    close_block()
                del stack[at:]
            continue
        marked = _marks_outside(tag, m["with"], article)
        if tag not in INLINE or marked:
            close_block()
        if tag in VOID or m["with"].endswith("/"):
            continue
        if tag == "p" and stack and any(s[0] == "p" for s in stack[-3:]):  # a paragraph ends where the next begins
            del stack[max(i for i, s in enumerate(stack) if s[0] == "p"):]
            marks, article = stack[-1][1:] if stack else ((), False)
        if tag == "a":
            links += 1
        if tag in ARTICLE:
            holding.update(marks)
        if tag not in INLINE or marked:
            if marked:
                marks = (*marks, len(tags))
                tags.append(tag)
            stack.append((tag, marks, article or tag in ARTICLE))
    close_block()
    return Page(found, tags, holding)


def outside(page: Page) -> list[bool]:
    """Whether each block stands beside the article: in a marked element, unless that holds the article itself.

    It does if all articles of the page are in marked elements and one begins
    in this one, or if it is a form around most of the page's text.
    """
    size = [len(b.text) - b.link_chars for b in page.blocks]
    inside: dict[int, int] = {}
    for b, n in zip(page.blocks, size, strict=True):
        for mark in b.marks:
            inside[mark] = inside.get(mark, 0) + n
    wrong = {m for m, n in inside.items() if page.tags[m] == "form" and 2 * n > sum(size)}
    articles = [b for b in page.blocks if b.article]
    if articles and all(set(b.marks) - wrong for b in articles):
        wrong |= page.holds_article
    return [bool(set(b.marks) - wrong) for b in page.blocks]


def classify(page: Page, most_linked: float = 0.5, long_words: int = 12, stop_share: float = 0.12) -> list[bool]:
    """Whether each block belongs to the article.

    On a page that marks its article, all blocks in it do but those of parts
    beside it.  Elsewhere, the first pass decides what it can: a block beside
    the article or a short one mostly made of links does not belong; one
    of ``long_words`` words with a share of ``stop_share`` stop words does.
    Second pass: an open block takes the label of the nearest decided block on
    either side, the article's where they disagree at the same distance.
    Where that leaves nothing, all words that are neither beside the article
    nor links are taken.
    """
    found, beside = page.blocks, outside(page)
    if any(b.article and not out for b, out in zip(found, beside, strict=True)):
        return [b.article and not out for b, out in zip(found, beside, strict=True)]
    labels: list[bool | None] = []
    for b, out in zip(found, beside, strict=True):
        words = WORD.findall(b.text.lower())
        linked, long = b.link_chars > most_linked * len(b.text), len(words) >= long_words
        if out or linked and not long:
            labels.append(False)
        elif long and not linked and sum(w in STOP_WORDS for w in words) >= stop_share * len(words):
            labels.append(True)
        else:
            labels.append(None)
    decided = [i for i, x in enumerate(labels) if x is not None and not beside[i]]

    def inherited(i: int) -> bool:
        k = bisect_left(decided, i)
        near = [(abs(j - i), not labels[j]) for j in decided[max(0, k - 1) : k + 1]]
        return bool(near) and not min(near)[1]

    kept = [inherited(i) if x is None else x for i, x in enumerate(labels)]
    if any(kept):
        return kept
    return [not out and b.link_chars <= most_linked * len(b.text) and bool(WORD.search(b.text))
            for b, out in zip(found, beside, strict=True)]


def main_text(page: str | None) -> str:
    """The article of a page: its blocks in order, joined by blanks; empty for null or where there is none."""
    found = blocks(page or "")
    return " ".join(b.text for b, keep in zip(found.blocks, classify(found), strict=True) if keep)


def extract(page: Column) -> Column:
    """The main text of each page, however long; repeated pages give the same text.  Null, empty and broken pages don't fail."""

    @F.pandas_udf("string")
    def extracted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([main_text(p) for p in pages], dtype=object)

    return extracted(page)
