"""The main text of web pages, found by how text length is spread over a page's blocks."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container, Iterator
from html import unescape
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from anomspark.llm.common import map_texts

# Elements whose content is no text of the page.
HIDDEN = "script style noscript template iframe object svg canvas math textarea select title xmp".split()
# Elements and class names of what stands around an article.
AROUND = "nav header footer aside form menu dialog button".split()
_around = (r"(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notice|alert|popup|modal|sidebar|menu|nav\w*|"
           r"breadcrumbs?|header|footer|comments?|respond|replies|share|social|related|newsletter|subscribe|widget)")
# Words that tell as part of any name: "site-footer" and "comment-list", but not "no-sidebar".
_telling = (r"(?:ads?|advert\w*|banner|sponsor\w*|cookies?|consent|popup|modal|sidebar|menu|nav|navbar|navigation|breadcrumbs?|"
            r"footer|comments?|replies|newsletter|subscribe|widget)")
_without = "".join(rf"(?<!\b{word}[_-])" for word in ("no", "has", "with", "without", "hide"))
# The other words tell only in names made up of such words: "share" and "social-share", but not "market-share".
AROUND_NAMES = re.compile(rf"(?<!\S){_around}(?:[_-]+{_around})*(?!\S)|(?<![^\s_-]){_without}{_telling}(?![^\s_-])", re.I)
BLOCKS = frozenset("""address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3
    h4 h5 h6 hgroup hr html li main ol p pre section summary table tbody td tfoot th thead tr ul""".split())
# Blocks other than paragraphs, beyond which a tag closes no paragraph and no inline element.
CONTAINERS = (BLOCKS | frozenset(AROUND)) - {"p"}
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ARTICLE = frozenset(["article", "main"])
# Elements that are never left out for their names.
NAMED_FREELY = frozenset("html body article main h1 h2 h3 h4 h5 h6 hgroup".split())
# What an opening tag closes by itself, and the elements beyond which it closes nothing.
_rows, _cells = ("thead", "tbody", "tfoot"), ("td", "th")
CLOSED_BY = {"li": (("li",), ("ul", "ol", "menu")), **dict.fromkeys(("dt", "dd"), (("dt", "dd"), ("dl",))),
             **dict.fromkeys(_cells, (_cells, ("table", "tr"))), "tr": (("tr",), ("table",)),
             **dict.fromkeys(_rows, (_rows, ("table",)))}

_markup = re.compile(
    rf"<!--.*?(?:-->|$)|<({'|'.join(HIDDEN)})\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</\1\s*>|$)"
    r"|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S | re.I)
_names = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


def _ends(tags: list[tuple[str, str]]) -> dict[int, int]:
    """For each opening tag the number of the tag at which its element ends, also where HTML closes it implicitly.

    ``tags`` has "/" or nothing, and the name, of each tag.  Elements that stay open end behind the last one.
    """
    ends: dict[int, int] = {}
    stack: list[int] = []
    count: Counter = Counter()

    def close(names: tuple[str, ...], limits: Container[str], at: int) -> None:
        if not any(count[name] for name in names):
            return
        for depth in range(len(stack) - 1, -1, -1):
            name = tags[stack[depth]][1]
            if name in names:
                for i in stack[depth:]:
                    ends[i] = at
                    count[tags[i][1]] -= 1
                del stack[depth:]
                return
            if name in limits:
                return

    for at, (closing, tag) in enumerate(tags):
        if not tag or tag in VOID and tag != "hr":
            continue
        block = tag in BLOCKS or tag in AROUND
        if closing:
            close((tag,), () if block else CONTAINERS, at)
            continue
        if block:
            close(("p",), CONTAINERS, at)
        if tag in CLOSED_BY:
            close(*CLOSED_BY[tag], at)
        if tag not in VOID:
            stack.append(at)
            count[tag] += 1
    return ends | dict.fromkeys(stack, len(tags))


def blocks(html: str, gap: int) -> list[tuple[str, bool]]:
    """The page's blocks in order, without markup, and whether each stands in an article element.

    What stands around an article, by its element, class, id or role, becomes
    one empty block, unless it holds all articles of the page; where an article
    begins or ends, ``gap`` of them stand.
    """
    found: list[tuple[str, bool]] = []
    parts: list[str] = []
    articles, at, skip = 0, 0, 0
    matches = list(_markup.finditer(html))
    tags = [(match[2] or "", (match[3] or "").lower()) for match in matches]
    ends = _ends(tags)
    # Articles that begin before each tag.
    begun = [0, *accumulate(not closing and tag in ARTICLE for closing, tag in tags)]

    def end() -> None:
        if text := " ".join("".join(parts).split()):
            found.append((text, articles > 0))
        parts.clear()

    def add(text: str) -> None:
        if text:
            parts.append(unescape(text) if "&" in text else text)

    for i, (match, (closing, tag)) in enumerate(zip(matches, tags, strict=True)):
        if i < skip:
            continue
        if i > skip or not skip:
            add(html[at:match.start()])
        at = match.end()
        if tag == "br":
            parts.append(" ")
        elif not closing and tag not in VOID and (tag in AROUND or match[4] and tag not in NAMED_FREELY and any(
                AROUND_NAMES.search("".join(x)) for x in _names.findall(match[4]))) and not (
                begun[ends[i]] - begun[i] == begun[-1] > 0):
            end()
            found.append(("", articles > 0))
            skip = ends[i]
            if skip == len(tags):
                return found
        elif tag in BLOCKS or tag in AROUND:
            end()
            if tag in ARTICLE:
                found.extend([("", False)] * gap)
                articles = max(0, articles - 1) if closing else articles + 1
    add(html[at:])
    end()
    return found


def main_text(html: str, window: int = 3, surge: int = 80) -> str:
    """The page's article, its blocks joined by an empty line.

    Text lengths are summed over windows of ``window`` blocks.  The text surges
    where a sum reaches ``surge`` characters, and dives where the sums fall to
    nothing; what lies between is kept whole, short blocks included.  A surge
    inside an article element also brings back the blocks from the article's
    beginning.  If no article of the page gets that far, the fullest window in
    one counts as its surge.  A page that never surges is kept whole.
    """
    found = blocks(html, window)
    inside = np.array([within for _, within in found] + [False], bool)
    lengths = np.array([len(text) for text, _ in found] + [0] * window)
    sums = np.convolve(lengths, np.ones(window, int))[window - 1:len(lengths)]  # of each block and those behind it
    least = np.where(inside, min(surge, max(1, sums[inside].max(initial=0))), surge)
    kept, start = np.zeros(len(found), bool), None
    for i, total in enumerate(sums):
        if start is None and total >= least[i]:
            start = i
            while start and inside[i] and inside[start - 1]:
                start -= 1
        elif start is not None and not total:
            kept[start:i] = True
            start = None
    if not kept.any():
        kept[:] = True
    return "\n\n".join(text for (text, _), keep in zip(found, kept, strict=True) if keep and text)


def main_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page; a null or empty page has an empty text."""
    source = pages.select(F.struct(F.col(id_col).alias("page_id"), F.col(url_col).alias("url")).alias("doc_id"),
                          F.col(html_col).cast("string").alias("text"))

    def run(rows: Iterator[str]) -> Iterator[tuple]:
        return ((main_text(html),) for html in rows)

    return map_texts(source, [("main_text", T.StringType())], run).select(
        "doc_id.page_id", "doc_id.url", F.col("main_text").alias("text"))
