"""Main text of web pages, by paths that the pages of a host agree on.

Every page is read once to score its containers. A container is known by its
path of tags and classes, with digits taken out, so that the article of one
page has the same path as that of the next. Each page votes for the path of
its best container, Spark counts the votes of each host, and the pages are
read again with the winning path.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalcast.llm.staging import bound_batches, free_name, staged, without

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style)\b[^>]*>.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:"[^"]*"|'[^']*'|[^'">])*+)>|<[!?/][^>]*(?:>|\Z)|<[a-z][^>]*\Z""",
    re.IGNORECASE | re.DOTALL,
)
_NAMED = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

_CONTAINERS = frozenset("body main article section div td".split())
_BLOCKS = _CONTAINERS | frozenset(
    "html head p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr th caption blockquote pre figure figcaption "
    "address hr center fieldset details summary header footer nav aside form title menu dialog".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is not part of the page that a reader sees, or only labels a control.
_HIDDEN = frozenset("title noscript template button select textarea iframe object svg".split())
#: Elements that stand beside an article, unless they surround it.
_ASIDE = frozenset("nav header footer aside form menu dialog".split())
#: Whole classes, ids and roles that say the same.
_ASIDE_NAMES = frozenset(
    "ad ads adsense advert adverts advertisement advertising banner sponsor sponsored promo promotion sidebar menu nav navbar navigation "
    "breadcrumb breadcrumbs header footer masthead comment comments reply replies disqus cookie cookies consent notice popup modal "
    "overlay newsletter subscribe subscription signup login share sharing social related recommended widget toolbar search pagination pager "
    "ad-box ad-banner ad-container ad-slot ad-wrapper site-header site-footer page-footer site-navigation nav-menu main-menu side-bar "
    "sidebar-left sidebar-right left-sidebar right-sidebar widget-area comments-area comment-list comment-form cookie-banner cookie-notice "
    "cookie-consent share-buttons social-share social-links related-posts related-articles search-form newsletter-signup".split()
)
#: Names of these elements tell what an article is about, or how a table is laid out.
_NAMED_BY_CONTENT = frozenset("html body main article h1 h2 h3 h4 h5 h6 table thead tbody tfoot tr td th caption pre code".split())
#: A start tag ends an open element of these kinds, up to the given parents.
_ENDS = {
    "li": (frozenset(["li"]), frozenset(["ul", "ol"])),
    "dt": (frozenset(["dt", "dd"]), frozenset(["dl"])),
    "dd": (frozenset(["dt", "dd"]), frozenset(["dl"])),
    "tr": (frozenset(["tr"]), frozenset(["table"])),
    "td": (frozenset(["td", "th"]), frozenset(["tr", "table"])),
    "th": (frozenset(["td", "th"]), frozenset(["tr", "table"])),
}
_OPEN_P = (frozenset(["p"]), _BLOCKS - {"p"})
#: An article element is the article if it has this share of the text around it.
_MOST = 0.8
#: Characters outside links up to which text without a full sentence is a label, a date or a byline.
_FEW = 40
_ARTICLE = re.compile(r"(?:^|/)article(?![a-z])")
_SENTENCE = re.compile(r"""[.!?…。！？।؟]["'”’»)\]]*$""")


class Block(NamedTuple):
    """One block of text, the path of the containers around it, its rank as a heading (h1: 2, h2: 1) and its characters in links."""

    path: str
    text: str
    heading: int
    linked: int


class _Open(NamedTuple):
    tag: str
    path: str
    hidden: bool
    link: bool
    code: bool
    asides: frozenset[int]


class _Part(NamedTuple):
    text: str
    link: bool
    asides: frozenset[int]


def _labels(attributes: str) -> tuple[str, bool]:
    """The generalised first class, and whether a name says that the element stands beside the article."""
    first, aside = "", False
    for name, *values in _NAMED.findall(attributes):
        for word in "".join(values).lower().split():
            aside |= word in _ASIDE_NAMES
            if not first and name.lower() == "class":
                first = "." + re.sub(r"\d+", "", word)
    return first, aside


def _around_article(blocks: list[tuple[str, int, list[_Part]]], articles: list[tuple[str, frozenset[int]]]) -> frozenset[int]:
    """The asides that surround the article, and so are none.

    These are the ones around main, or else around the article element that
    has the fewest. Without such elements, they are the ones with most of the
    text that is not in links.
    """
    if articles:
        best = "main" if any(tag == "main" for tag, _ in articles) else "article"
        return min((asides for tag, asides in articles if tag == best), key=len)
    sizes: Counter[int] = Counter()
    total = 0
    for _, _, parts in blocks:
        for part in parts:
            if not part.link:
                size = len(part.text.strip())
                total += size
                for aside in part.asides:
                    sizes[aside] += size
    return frozenset(aside for aside, size in sizes.items() if 2 * size > total)


def text_blocks(page: str) -> list[Block]:
    """The blocks of a page in order, without elements that stand beside the article."""
    stack = [_Open("", "", False, False, False, frozenset())]
    blocks: list[tuple[str, int, list[_Part]]] = []
    articles: list[tuple[str, frozenset[int]]] = []
    parts: list[_Part] = []
    heading, at, n_asides = 0, 0, 0

    def add(text: str) -> None:
        if not stack[-1].hidden:
            parts.append(_Part(text, stack[-1].link, stack[-1].asides))

    def flush() -> None:
        if parts:
            blocks.append((stack[-1].path, heading, parts.copy()))
            parts.clear()

    def close(kinds: frozenset[str], within: frozenset[str]) -> None:
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag in kinds:
                del stack[depth:]
                return
            if stack[depth].tag in within:
                return

    for markup in _MARKUP.finditer(page):
        if markup.start() > at:
            add(page[at : markup.start()])
        at = markup.end()
        if not markup[3]:
            continue
        tag = markup[3].lower()
        block = tag in _BLOCKS
        if block:
            flush()
            heading = 0
        elif tag == "br":
            add(" ")
        if markup[2]:
            close(frozenset([tag]), frozenset() if block else _BLOCKS)
            continue
        if block:
            close(*_OPEN_P)
            if tag in _ENDS:
                close(*_ENDS[tag])
        if tag in _VOID:
            continue
        heading = {"h1": 2, "h2": 1}.get(tag, 0 if block else heading)
        above = stack[-1]
        label, named = _labels(markup[4]) if markup[4] else ("", False)
        path = f"{above.path}/{tag}{label}" if tag in _CONTAINERS else above.path
        asides = above.asides
        if tag in ("main", "article"):
            articles.append((tag, asides))
        elif tag in _ASIDE or named and tag not in _NAMED_BY_CONTENT and not above.code:
            asides |= {n_asides}
            n_asides += 1
        stack.append(
            _Open(tag, path, above.hidden or tag in _HIDDEN, above.link or tag == "a", above.code or tag in ("pre", "code"), asides)
        )
    if at < len(page):
        add(page[at:])
    flush()

    around = _around_article(blocks, articles) if n_asides else frozenset()
    found = []
    for path, rank, every in blocks:
        kept = [part for part in every if part.asides <= around]
        text = " ".join(html.unescape("".join(part.text for part in kept)).split())
        if text:
            found.append(Block(path, text, rank, sum(len(part.text.strip()) for part in kept if part.link)))
    return found


def _running_text(blocks: list[Block]) -> bool:
    """Whether blocks hold more than links and a few words."""
    told = [b for b in blocks if 2 * b.linked < len(b.text)]
    return sum(len(b.text) - b.linked for b in told) > _FEW or any(_SENTENCE.search(b.text) for b in told)


def best_container(blocks: list[Block]) -> tuple[str, int]:
    """The path of the container that holds the article, and its characters.

    Goes down from the whole page as long as what stays outside the largest
    container is not running text and has no higher heading. Beside an article
    element with most of the text, other text may stay outside. An article
    element is not entered.
    """
    path, inside = "", blocks
    while True:
        sizes: dict[str, int] = {}
        for block in inside:
            rest = block.path[len(path) + 1 :]
            if rest:
                child = f"{path}/{rest.partition('/')[0]}"
                sizes[child] = sizes.get(child, 0) + len(block.text)
        total = sum(len(b.text) for b in inside)
        child = max(sizes, key=lambda p: (sizes[p], p), default=None)
        if child is None or _ARTICLE.match(path.rpartition("/")[2]):
            return path, total
        kept = [b for b in inside if _within(b.path, child)]
        marked = sum(len(b.text) for b in kept if _ARTICLE.search(b.path, len(path)))
        if marked < _MOST * total and _running_text([b for b in inside if not _within(b.path, child)]):
            return path, total
        if max(b.heading for b in inside) > max(b.heading for b in kept):
            return path, total
        path, inside = child, kept


def _within(path: str, container: str) -> bool:
    return path == container or path.startswith(container + "/")


def article_text(page: str, container: str | None) -> str:
    """The blocks inside the container, one a line.

    The page's own best container counts instead if the page lacks the given one,
    or if that would leave out running text, such as an introduction above it.
    Outside an article element, such text is not missed.
    """
    blocks = text_blocks(page)
    own, _ = best_container(blocks)
    if container is not None and any(_within(b.path, container) for b in blocks):
        left_out = [b for b in blocks if _within(b.path, own) and not _within(b.path, container)]
        if not _within(container, own) or _ARTICLE.search(container) or not _running_text(left_out):
            own = container
    return "\n".join(b.text for b in blocks if _within(b.path, own))


def host_of(url: Column) -> Column:
    """The lower-case host of a URL; empty without one."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))


def _votes(pages: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([best_container(text_blocks(p or "")) for p in pages], columns=["path", "chars"])


def _articles(pages: pd.Series, containers: pd.Series) -> pd.Series:
    return pd.Series([article_text(p or "", c) for p, c in zip(pages, containers, strict=True)], dtype=object)


def extract_main_text(pages: DataFrame, page: str = "html", url: str = "url") -> DataFrame:
    """``pages`` with the article of each page in ``text``, which replaces a column of that name.

    Blocks are in page order, one a line, each with single spaces. Null and
    empty pages have an empty text. Pages without a host vote together. Votes
    that tie go to the path with more text, then to the first by name.
    """
    bound_batches(pages.sparkSession)
    pages = without(pages, "text") if page.lower() != "text" else pages
    host, container = free_name(pages, "host"), free_name(pages, "container")
    vote = F.pandas_udf(_votes, "path string, chars long")
    article = F.pandas_udf(_articles, "string")
    votes = pages.select(host_of(F.col(url)).alias(host), vote(F.col(page)).alias("vote")).where("vote.chars > 0")
    counted = votes.groupBy(host, F.col("vote.path").alias(container)).agg(F.count("*").alias("n"), F.sum("vote.chars").alias("chars"))
    winners = counted.groupBy(host).agg(F.expr(f"max_by({container}, struct(n, chars, {container}))").alias(container))
    return (
        pages.withColumn(host, host_of(F.col(url)))
        .join(staged(winners, "host-paths"), host, "left")
        .withColumn("text", article(F.col(page), F.col(container)))
        .drop(host, container)
    )
