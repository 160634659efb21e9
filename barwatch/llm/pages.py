"""Main text of web pages by tag path ratios.

The text of a page hangs on root-to-leaf tag paths. For each path the text length and the punctuation
per node tell running text from menus and labels. The ratios are smoothed over the paths of the same
container, fused, and compared with the best container's, which gives the content nodes. Elements that
never hold an article's text by their tag are left out first. So are forms and elements with a telling word in
their class, id or role, unless they wrap an article element or, where none stands outside of them, most of
the page's running text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# In a tag, a quote opens a value only after an equals sign.
TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|textarea|title|noscript|template|iframe|svg)\b.*?(?:</\1\s*>|\Z)|<(/?)([a-z][^\s/>]*)((?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+)>|<[!?][^>]*>""",
    re.I | re.S,
)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr img label".split())
# Opening one of these closes an open element of the same group.
CLOSES = {tag: group for group in (("p",), ("li",), ("dt", "dd"), ("tr",), ("td", "th"), ("option",)) for tag in group}
# Blocks that end an open paragraph.
ENDS_PARAGRAPH = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
NEVER = frozenset("head nav footer aside button select menu dialog object".split())
ARTICLES = frozenset(("article", "main"))
CONTAINERS = frozenset("body div section td article main".split())
BOILERPLATE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|sidebar|widget|nav|navbar|navigation|menu|breadcrumbs?|footer|masthead|comments?|respond|disqus|share|sharing|social|related|newsletter|subscribe|complementary|contentinfo|search)(?:$|[\s_-])",
    re.I,
)
PUNCTUATION = re.compile(r"[.,;:!?…。、，؟]")
# A path is content if its fused ratio reaches this share of the best container's.
THRESHOLD = 0.15
# What text outside an article element counts for where there is one.
OUTSIDE_ARTICLE = 0.05
# What a path that ends in a link counts for outside an article element.
LINKED = 0.05


def doubtful(tag: str, attributes: str) -> bool:
    """Whether an element seldom holds the article: a form, or by a word of its class, id or role."""
    if tag == "form":
        return True
    if tag in ("html", "body") or not attributes:
        return False
    return any(BOILERPLATE.search(a or b or c) for a, b, c in NAMED.findall(attributes))


def text_blocks(html: str) -> list[tuple[str, str, str]]:
    """Blocks of text in page order as (container, path, text), without boilerplate elements."""
    stack: list[tuple[str, bool, bool, tuple[int, ...]]] = []  # tag, left out, in an article, doubtful elements around
    found: list[tuple[str, str, str, tuple[int, ...]]] = []
    parts: list[str] = []
    place: tuple[str, str] = ("", "")
    around: tuple[int, ...] = ()
    running: list[int] = []  # characters of running text in each doubtful element
    wraps: set[int] = set()  # doubtful elements with an article inside
    marked = False  # whether an article stands outside of them

    def end_block() -> None:
        if parts and (text := " ".join("".join(parts).split())):
            found.append((*place, text, around))
        parts.clear()

    at = 0
    for token in TOKEN.finditer(html):
        if token.start() > at and not (stack and stack[-1][1]):
            if not parts:
                tags = [tag for tag, *_ in stack if tag not in INLINE or tag == "a"]
                depth = next((i for i, tag in enumerate(tags) if tag in ARTICLES), None)
                if depth is None:
                    # Text that stands right in a cell is data and belongs to what the table stands in.
                    holds = len(tags) - (tags[-1:] == ["a"]) - 1
                    depth = max((i for i, tag in enumerate(tags) if tag in CONTAINERS and (tag != "td" or i < holds)), default=-1)
                place = "/".join(tags[: depth + 1]), "/".join(tags)
                around = stack[-1][3] if stack else ()
            parts.append(unescape(html[at : token.start()]))
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag == "br":
            parts.append(" ")
            continue
        if tag not in INLINE:
            end_block()
        if token[2]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if depth is not None:
                del stack[depth:]
        elif tag not in VOID and not token[4].endswith("/"):
            closes = CLOSES.get(tag, ()) + (("p",) if tag in ENDS_PARAGRAPH else ())
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] in closes:
                    del stack[i:]
                    break
                if stack[i][0] not in INLINE:
                    break
            _, out, article, inside = stack[-1] if stack else ("", False, False, ())
            article |= tag in ARTICLES
            out = out or tag in NEVER or (tag == "header" and not article)
            if not out:
                named = doubtful(tag, token[4])
                if tag == "main" or (tag == "article" and not named):
                    wraps.update(inside)
                    marked |= not inside
                elif named and tag != "article":  # a comment can be an article by its tag, and goes with the list around it
                    inside = (*inside, len(running))
                    running.append(0)
            stack.append((tag, out, article, inside))
    if at < len(html) and not (stack and stack[-1][1]):
        parts.append(unescape(html[at:]))
    end_block()
    total = 0
    for _, path, text, inside in found:
        if PUNCTUATION.search(text) and not path.endswith("/a"):
            total += len(text)
            for i in inside:
                running[i] += len(text)
    gone = {i for i, n in enumerate(running) if i not in wraps and (marked or 2 * n <= total)}
    return [(container, path, text) for container, path, text, inside in found if gone.isdisjoint(inside)]


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, one per line; empty if there is none."""
    blocks = text_blocks(html or "")
    sums: dict[str, list[int]] = defaultdict(lambda: [0, 0, 0])  # characters, punctuation and nodes of each path
    for _, path, text in blocks:
        of_path = sums[path]
        for i, n in enumerate((len(text), len(PUNCTUATION.findall(text)), 1)):
            of_path[i] += n
    ratio = {path: chars / nodes * (1 + marks / nodes) for path, (chars, marks, nodes) in sums.items()}
    smooth: dict[str, list[float]] = defaultdict(lambda: [0.0, 0.0])
    for container, path, text in blocks:
        smooth[container][0] += ratio[path] * len(text)
        smooth[container][1] += len(text)
    articles = any(tag in ARTICLES for container in smooth for tag in container.split("/"))

    def fused(container: str, path: str) -> float:
        total, n = smooth[container]
        if ARTICLES.intersection(container.split("/")):
            return total / n
        return total / n * (OUTSIDE_ARTICLE if articles else 1) * (LINKED if path.endswith("/a") else 1)

    scores = {(container, path): fused(container, path) for container, path, _ in blocks}
    least = THRESHOLD * max(scores.values(), default=0)
    return "\n".join(text for container, path, text in blocks if scores[container, path] >= least)


def extracted(html: Column) -> Column:
    """The main text of each page; empty for a null page."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(page) for page in pages], dtype=object)

    return extract(html)


def extracted_pages(pages: DataFrame) -> DataFrame:
    """The main text of every page: page_id, url, text, n_chars. Repeated rows stay."""
    found = pages.select("page_id", "url", extracted(F.col("html")).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
