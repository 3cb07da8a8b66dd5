"""Main text of web pages by block rules in two passes.

A page is cut into blocks of text at its block-level tags. The first pass looks
at each block alone: its place in the page, the share of its text inside links,
its length and the share of stop words. Blocks that stay ambiguous, mostly
short ones, then take the label of the nearest decided block. An article tag is
one more sign: blocks inside it and beyond it are compared among themselves.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Common function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a all also and are as at be but by can for from had has have he her his i if in is it its not of on or our she so
that the their them there they this to was we were what when which who will with you your
aber als am an auch auf aus bei bin bis das dass dem den der des die durch ein eine einem einen einer er es für hat
ich ihr im ist ja kann mit nach nicht noch nur oder sein sich sie sind über um und uns von war wenn wie wir zu zum zur
au aux avec ce ces cette dans de du elle en est et eux il ils je la le les leur mais me mes ne nous ou où par pas plus
pour qu que qui sa sans ses son sont sur te tu un une vous
al como con del desde donde el ella ellos esta este fue ha hay las lo los más mi muy no nos o para pero por porque
se ser si sin su sus también tiene todo una uno y ya yo
""".split())

# A block with more of its text inside links is a menu or a list of links.
MAX_LINK_SHARE = 0.5
# Characters of a block that can be judged by its words, and the share of stop words of prose.
MIN_LENGTH = 70
MIN_STOP_SHARE = 0.2

# Elements that start a new block of text.
_BLOCK = frozenset("""
address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer
form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol option p pre section select summary table tbody td tfoot th
thead title tr ul
""".split())
# Elements that never hold the main text, and those that hold it.
_OUTSIDE = frozenset("aside button dialog footer form head header label menu nav select".split())
_ARTICLE = frozenset("article main".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements whose content is not text.
_RAW = "script|style|noscript|template|textarea|iframe|object|svg|math|canvas|audio|video"
# Words in class and id names of parts around the main text. They also occur in names of its
# wrappers, such as "has-sidebar", so they don't count for the element that holds the page's text.
_NAMED = re.compile(r"""(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|commentlist|consent|cookies?|disqus|
    footer|gdpr|masthead|menu|modal|nav\w*|newsletter|notices?|pager|pagination|popup|promo\w*|related|replies|
    respond|share|sharing|sidebar|site-?header|skip|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])""",
                    re.I | re.X)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
# No part of these patterns is tried again from another place, so odd markup takes no longer than other text.
_ATTRIBUTES = r"""(?:[^<>"']|"[^"]*+"|'[^']*+')*+"""
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_RAW})\b{_ATTRIBUTES}>.*?(?:</\1\s*+>|\Z)|<(/?)([a-zA-Z][^\s/<>]*+)({_ATTRIBUTES})>"
    r"|<[!?/a-zA-Z][^<>]*+>", re.I | re.S)
_HREF = re.compile(r"\bhref\s*+=", re.I)
_WORD = re.compile(r"\w+")


@dataclass
class Block:
    text: str
    linked: int
    outside: bool
    article: bool
    title: bool
    good: bool | None = None


def blocks(html: str) -> tuple[list[Block], list[tuple[int, int]]]:
    """Blocks of text in page order, white space collapsed and references decoded, and the
    first and last block (exclusive) of every element that is named like a part around the main text."""
    found: list[Block] = []
    parts: list[str] = []
    linked = 0
    open_tags: list[tuple[str, bool, bool, int]] = []
    depth: Counter[str] = Counter()
    named: list[tuple[int, int]] = []
    outside = article = 0
    # Elements open around an open link, and whether it began in a paragraph: the link ends with them.
    link: tuple[int, bool] | None = None
    paragraph = False

    def close() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            found.append(Block(text, linked, outside > 0, article > 0, depth["h1"] > 0))
        parts.clear()
        linked = 0

    at = 0
    for tag in _MARKUP.finditer(html):
        if tag.start() > at:
            piece = html[at:tag.start()]
            parts.append(piece)
            if link:
                linked += len(unescape(piece).strip())
        at = tag.end()
        if not tag[3]:
            continue
        name = tag[3].lower()
        if name == "a":
            # An anchor with a name only marks a place.
            is_link = not tag[2] and (not tag[4].strip() or _HREF.search(tag[4]))
            link = (len(open_tags), paragraph) if is_link else None
        elif name == "br":
            parts.append(" ")
        if name in _BLOCK or name in _OUTSIDE:
            close()
            paragraph = name == "p" and not tag[2]
            if link and link[1]:
                link = None
        if tag[2]:
            if depth[name]:
                while True:
                    last, was_outside, was_article, first = open_tags.pop()
                    depth[last] -= 1
                    outside -= was_outside
                    article -= was_article
                    if first >= 0:
                        named.append((first, len(found)))
                    if last == name:
                        break
                if link and link[0] > len(open_tags):
                    link = None
        elif name not in _VOID and not tag[4].endswith("/") and (name in _BLOCK or name in _OUTSIDE) and name != "p":
            is_named = name not in ("html", "body") and any(
                _NAMED.search(next(filter(None, m.groups()), "")) for m in _NAMES.finditer(tag[4]))
            is_outside = name in _OUTSIDE and not (name == "header" and article)
            is_article = name in _ARTICLE
            open_tags.append((name, is_outside, is_article, len(found) if is_named else -1))
            depth[name] += 1
            outside += is_outside
            article += is_article
    parts.append(html[at:])
    close()
    named += [(first, len(found)) for *_, first in open_tags if first >= 0]
    return found, named


def _is_prose(b: Block) -> bool:
    """Whether a block is long enough to be judged by its words, and has enough stop words."""
    if len(b.text) < MIN_LENGTH:
        return False
    words = _WORD.findall(b.text.lower())
    return bool(words) and sum(w in STOP_WORDS for w in words) >= MIN_STOP_SHARE * len(words)


def _follow(part: list[Block], content: bool) -> None:
    """Give undecided blocks the label of their neighbours; without any ``content`` they are kept."""
    decided = [i for i, b in enumerate(part) if b.good is not None]
    labels = [part[i].good for i in decided]
    after = 0
    for i, b in enumerate(part):
        if b.good is not None:
            continue
        while after < len(decided) and decided[after] < i:
            after += 1
        near = [k for k in (after - 1, after) if 0 <= k < len(decided)]
        if not content:
            b.good = True
        elif b.article:  # one good neighbour is enough
            b.good = any(labels[k] for k in near)
        else:  # between two equally near ones the good one counts
            nearest = min(near, key=lambda k: (abs(decided[k] - i), not labels[k]), default=None)
            b.good = nearest is not None and bool(labels[nearest])


def _apart(page: list[Block], prose: list[bool], named: list[tuple[int, int]]) -> list[bool]:
    """Which blocks lie in an element that is named like a part around the main text, and is one.

    An element that has most of the page's prose is none of them. It must also
    have the page's title, or else its article, as reader comments can be longer
    than what they are about.
    """
    def running(values) -> list[int]:
        return [0, *accumulate(values)]
    size = running(len(b.text) if is_prose else 0 for b, is_prose in zip(page, prose))
    signs = running(b.title and not b.outside for b in page)
    if not signs[-1]:
        signs = running(b.article and not b.outside for b in page)
    edges = [0] * (len(page) + 1)
    for first, last in named:
        if 2 * (size[last] - size[first]) <= size[-1] or signs[-1] and signs[last] == signs[first]:
            edges[first] += 1
            edges[last] -= 1
    return [n > 0 for n in accumulate(edges[:-1])]


def classify(page: list[Block], named: list[tuple[int, int]]) -> list[Block]:
    """Set ``good`` of every block, first by itself, then by its neighbours."""
    links = [False, *(b.linked > MAX_LINK_SHARE * len(b.text) for b in page), False]
    prose = [not b.outside and not links[i] and _is_prose(b) for i, b in enumerate(page, 1)]
    apart = _apart(page, prose, named)
    if all(b.outside or links[i] or apart[i - 1] for i, b in enumerate(page, 1)):
        # Without any text elsewhere, the prose of the named elements is the main text.
        apart = [a and not is_prose for a, is_prose in zip(apart, prose)]
    for i, b in enumerate(page, 1):
        if b.outside or apart[i - 1]:
            b.good = False
        elif links[i]:
            # A single linked line of an article may be its title; several are a list of links.
            b.good = None if b.article and not links[i - 1] and not links[i + 1] else False
        elif prose[i - 1]:
            b.good = True
    inside, beyond = [b for b in page if b.article], [b for b in page if not b.article]
    if any(b.good for b in inside) or inside and not any(b.good for b in beyond):
        _follow(inside, any(b.good for b in inside))
        _follow(beyond, any(b.good for b in page))
    else:  # no article, or one without prose on a page that has some elsewhere
        _follow(page, any(b.good for b in page))
    return page


def main_text(html: str) -> str:
    """The main text: its blocks in page order with an empty line between them."""
    return "\n\n".join(b.text for b in classify(*blocks(html)) if b.good)


def extract(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """Add ``text_col`` with the main text of every page; null and empty pages give an
    empty text. All other columns and rows stay; an own column of that name is replaced."""
    @F.pandas_udf("string")
    def run(html):
        return html.fillna("").map(main_text)
    return pages.withColumn(text_col, run(F.coalesce(F.col(html_col).cast("string"), F.lit(""))))
