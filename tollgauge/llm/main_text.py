"""The main text of web pages, by the best-scoring run of words between tags.

A page is read as a line of words and tags.  Words mostly score positive and
tags negative; one pass finds the contiguous run with the largest sum.  The
weights come from pages that mark their article with an <article> element:
how much more often a kind of word or tag stands inside than outside.  Where
a page has such elements itself, their words score higher if they hold most of
its text, and lower if they hold little of it, as teasers do.  Menus,
footers and the like are left out.  A class that speaks against article text
lowers the score of what the element holds, the more the less that is.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from math import inf, log

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE = 1000  # labelled pages that the weights are taken from, about
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|title|textarea|svg|iframe)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<[!?][^>]*>"
    r"""|<(?P<end>/?)(?P<name>[a-z][\w:-]*)(?P<attributes>(?:"[^"]*"|'[^']*'|[^'">])*+)>"""
    r"|<(?P<end2>/?)(?P<name2>[a-z][\w:-]*)[^>]*>",
    re.S | re.I,
)
# elements that stand within a line of text; all others begin and end a block
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
# elements without an end
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# elements whose end may be left out, so that they don't tell what lies in them
LOOSE = frozenset("p li dt dd tr td th thead tbody tfoot option".split())
# elements that hold no article text
OTHER = frozenset("nav footer aside form button select menu dialog object canvas head".split())
# words in the class, id or role of an element that often holds no article text
SIGNS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies disqus "
    "footer menu modal nav navbar navigation newsletter notice notices pagination popup promo related replies respond search share sharing sidebar "
    "social sponsor sponsored subscribe toolbar widget".split()
)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
WORD_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

Element = tuple[int, bool]  # where it begins, and whether it surely holds no article text
Token = tuple[str, str, bool, tuple[Element, ...]]  # kind of word or tag, text, in an article, elements around it that speak against article text


def _is_other(name: str, attributes: str, in_article: bool) -> bool:
    if name in OTHER or name == "header" and not in_article:
        return True
    if name in ("html", "body", "main", "article") or not attributes:
        return False
    signs = " ".join(" ".join(x) for x in NAMED.findall(attributes))
    return not SIGNS.isdisjoint(part.lower() for part in WORD_PARTS.findall(signs))


def tokens(html: str) -> Iterator[Token]:
    """The page's texts and tags in order; a text's kind is the block that it stands in, marked if it is a link."""
    opened: list[tuple[str, bool, tuple[Element, ...]]] = [("", False, ())]  # name, in an article, elements that speak against article text
    block, link, at = "", False, 0
    for tag in MARKUP.finditer(html):
        _, inside, other = opened[-1]
        if tag.start() > at:
            yield f"{block} {'link' if link else 'word'}", html[at : tag.start()], inside, other
        at = tag.end()
        name = (tag["name"] or tag["name2"] or tag["raw"] or "").lower()
        if not name:
            continue
        ends = bool(tag["end"] or tag["end2"])
        if name not in INLINE:
            block = "" if ends else name
        elif name == "a":
            link = not ends
        if tag["raw"] or name in EMPTY or name in LOOSE:
            pass
        elif ends:
            for i in range(len(opened) - 1, 0, -1):
                if opened[i][0] == name:
                    del opened[i:]
                    break
        else:
            found = _is_other(name, tag["attributes"] or "", inside)
            if name not in INLINE or found:
                # a form can hold a whole page
                opened.append((name, inside or name == "article", (*other, (tag.start(), name in OTHER - {"form"} or name == "header")) if found else other))
        yield f"<{name}>", "", inside or opened[-1][1], max(other, opened[-1][2], key=len)
    if at < len(html):
        yield f"{block} {'link' if link else 'word'}", html[at:], opened[-1][1], opened[-1][2]


def penalties(found: list[Token]) -> dict[Element, float]:
    """What each element takes from the score of its words: nothing if it holds most of the words in articles or, unless it surely is none, of the page."""
    words, marked = Counter(), Counter()
    total = in_articles = 0
    for _, text, within, others in found:
        count = len(text.split())
        total, in_articles = total + count, in_articles + count * within
        for element in others:
            words[element] += count
            marked[element] += count * within
    # an element within the article holds words of it only
    whole = {element for element in words if 2 * marked[element] > in_articles}
    return {x: 0.0 if x in whole or not x[1] and 2 * n >= total else -inf if x[1] else 3 * log((n + 0.5) / (total - n + 0.5)) for x, n in words.items()}


def weigh(pages: Iterator[str]) -> dict[str, float]:
    """The log odds of each kind of word and tag to stand in an article, from pages that mark theirs; tags stay below 0."""
    inside, outside = Counter(), Counter()
    for html in pages:
        found = list(tokens(html))
        if any(token[2] for token in found):
            taken = penalties(found)
            for kind, text, within, others in found:
                if any(taken.get(x, -inf) for x in others):
                    continue
                (inside if within else outside)[kind] += len(text.split()) if text else kind[0] == "<"
    odds = {kind: log((inside[kind] + 0.5) / (outside[kind] + 0.5)) for kind in inside | outside}
    return {kind: min(value, -0.1) if kind[0] == "<" else value for kind, value in odds.items()}


def extract(html: str | None, weights: dict[str, float]) -> str:
    """The main text: blocks in page order, one a line, with character references decoded and white space made single spaces."""
    found = list(tokens(html or ""))
    taken = penalties(found)
    counts = Counter()
    for _, text, within, others in found:
        counts[within] += 0 if any(taken[x] for x in others) else len(text.split())
    # from -1 to 1; at either end it outweighs all that the kinds of words say
    share = max(-1.0, min(1.0, 3 * (counts[True] - counts[False]) / sum(counts.values()))) if counts[True] else 0.0
    article = share * (1 + max(map(abs, weights.values()), default=0.5))
    blocks: list[tuple[str, float]] = []
    parts: list[str] = []
    score = 0.0

    def close(tag: float) -> None:
        nonlocal score
        if text := " ".join("".join(parts).split()):
            blocks.append((text, score))
            score = 0.0
        elif not blocks:
            score = 0.0
        score += tag
        parts.clear()

    for kind, text, within, others in found:
        if text:
            less = sum(taken[x] for x in others)
            weight = weights.get(kind, 0.5 if kind.endswith("word") else -0.5) + less
            if weight > 0 or not less:
                parts.append(unescape(text))
                score += len(text.split()) * (weight + (article if within else -article))
        elif kind[1:-1] not in INLINE:
            close(weights.get(kind, -0.5))
        elif kind == "<br>":
            parts.append(" ")
    close(0.0)

    best, best_run, total, start = 0.0, (0, 0), 0.0, 0
    for i, (_, value) in enumerate(blocks):
        if total <= 0:
            total, start = 0.0, i
        total += value
        if total > best:
            best, best_run = total, (start, i + 1)
    return "\n".join(text for text, _ in blocks[slice(*best_run)])


def train(pages: DataFrame, html_column: str = "html", sample: int = SAMPLE) -> dict[str, float]:
    """Weights from about sample pages with an <article> element, chosen by their hash; empty if there are none."""
    marked = pages.select(F.col(html_column).alias("html")).where(F.lower("html").contains("<article"))
    share = min(1.0, sample / max(marked.count(), 1))
    drawn = marked.where(F.pmod(F.xxhash64("html"), F.lit(1 << 30)) < share * (1 << 30))
    return weigh(row.html for row in drawn.toLocalIterator())


def main_text(html: Column, weights: dict[str, float]) -> Column:
    """The main text of a page; empty for a null or empty page and for one without text."""

    @F.pandas_udf("string")
    def extracted(pages: pd.Series) -> pd.Series:
        return pd.Series([extract(page, weights) for page in pages], dtype=object)

    return extracted(html)
