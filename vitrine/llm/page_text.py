"""The main text of web pages, by tag-path ratios.

All text of an article hangs from few paths of tags, and there is much of it for each
node, with the punctuation of sentences; menus and notices have many nodes with little
text. So text length and punctuation are summed by path, divided by the path's nodes,
smoothed along the page, fused and held against a threshold. The element that encloses
all nodes which pass is the article, short paragraphs and headings in it included. A title
or lead often stands before that element, and is taken from there.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from enum import IntEnum
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

# A quote holds a tag open only where a value begins.
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>""", re.DOTALL)
_ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>][^\s>]*))?""")
_SENTENCE = re.compile(r"[,.;:!?…。、]")

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW = frozenset("script style title textarea iframe noframes xmp".split())
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split())
_ASIDE = frozenset("nav footer aside head script style noscript template svg button select menu dialog object canvas audio video".split())
_CLOSES_P = frozenset("address article aside blockquote center div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
_SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_LISTS = frozenset("ul ol dl table select body".split())
_HEADINGS = ("h1", "h2")

#: Names in an element's class, id or role that say it isn't part of an article.
_ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related search share sharing sidebar social sponsored subscribe toolbar widget".split()
)
_TALK_NAMES = frozenset("comment comments disqus replies".split())
#: Words that such a name can be joined with. With any other, as in no-sidebar, it says something else.
_PLACES = frozenset("area bar block bottom box buttons container inner item items left links list main outer page posts primary right secondary section site slot top unit wrap wrapper".split())


class Aside(IntEnum):
    """Why an element isn't part of an article: its tag or that it is hidden, its name, or that readers talk there."""

    NO = 0
    NAMED = 1
    TALK = 2
    ALWAYS = 3


def _aside(tag: str, attributes: str, within: list[str]) -> Aside:
    if tag in _ASIDE or (tag == "header" and "article" not in within and "main" not in within):
        return Aside.ALWAYS
    if tag in ("html", "body", "article", "main"):
        return Aside.NO
    found = Aside.NAMED if tag == "form" else Aside.NO
    for name, value in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'").lower()
        if name == "hidden" or (name == "aria-hidden" and value == "true"):
            return Aside.ALWAYS
        for token in value.split() if name in ("class", "id", "role") else ():
            words = {x for x in re.split("[_-]+", token) if x and not x.isdigit()} - _PLACES
            if words and words <= _ASIDE_NAMES | _TALK_NAMES:
                found = max(found, Aside.TALK if words & _TALK_NAMES else Aside.NAMED)
    return found


def _without_asides(blocks: list[tuple[str, tuple[int, ...], str]], asides: dict[int, Aside]) -> list[tuple[str, tuple[int, ...], str]]:
    """Drop the text of elements named as asides, unless the article is in them: several blocks with most of the
    page's sentences. Readers can write more than the author, so what they wrote stays only if it is all there is."""
    if not asides:
        return blocks
    total, size, count = 0, Counter(), Counter()
    for _, elements, text in blocks:
        if _SENTENCE.search(text):
            total += len(text)
            for element in asides.keys() & elements:
                size[element] += len(text)
                count[element] += 1
    dropped = {e for e, why in asides.items() if count[e] < 2 or (size[e] < total if why == Aside.TALK else 2 * size[e] <= total)}
    return [x for x in blocks if dropped.isdisjoint(x[1])]


def text_blocks(html: str) -> list[tuple[str, tuple[int, ...], str]]:
    """Blocks of text outside asides: the path of tags, the enclosing elements' numbers, the text."""
    blocks, parts = [], []
    stack: list[tuple[str, int, bool]] = [("", 0, False)]  # tag, number, within what is always left out
    asides: dict[int, Aside] = {}
    made, at = 0, 0
    # Behind the last > no tag ends, so none is looked for.
    last = html.rfind(">") + 1
    html = html[:last] + html[last:].partition("<!--")[0]

    def end_block() -> None:
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if text:
            blocks.append(("/".join(x[0] for x in stack), tuple(x[1] for x in stack), text))

    while at < len(html):
        token = _TOKEN.search(html, at, last)
        text_end = token.start() if token else len(html)
        if not stack[-1][2]:
            parts.append(html[at:text_end])
        if not token:
            break
        at = token.end()
        tag = (token[2] or "").lower()
        if not tag:
            continue
        if tag in _VOID:
            if tag == "hr":
                end_block()
            elif tag == "br":
                parts.append(" ")
            continue
        if token[1]:
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == tag), 0)
            if depth:
                end_block()
                del stack[depth:]
            continue
        if tag in _RAW:
            close = re.compile(rf"</{re.escape(tag)}\b[^>]*>?", re.IGNORECASE).search(html, at)
            at = close.end() if close else len(html)
            continue
        aside = Aside.ALWAYS if stack[-1][2] else _aside(tag, token[3], [x[0] for x in stack])
        if tag in _INLINE and (stack[-1][2] or not aside):
            continue
        end_block()
        ends = _SIBLINGS.get(tag, {"p"} if tag in _CLOSES_P else ())
        for k in range(len(stack) - 1, 0, -1) if ends else ():
            if stack[k][0] in ends:
                del stack[k:]
                if tag != "tr":
                    break
            elif stack[k][0] in _LISTS:
                break
        made += 1
        # What it closed may have been an aside.
        aside = Aside.ALWAYS if stack[-1][2] else _aside(tag, token[3], [x[0] for x in stack])
        if aside in (Aside.NAMED, Aside.TALK):
            asides[made] = aside
        stack.append((tag, made, aside == Aside.ALWAYS))
    if not stack[-1][2]:
        end_block()
    return _without_asides(blocks, asides)


def main_text(html: str | None) -> str:
    """The text of the page's article, one line for each block."""
    blocks = text_blocks(html or "")
    if not blocks:
        return ""
    nodes, length, marks = Counter(), Counter(), Counter()
    for path, _, text in blocks:
        nodes[path] += 1
        length[path] += len(text)
        marks[path] += len(_SENTENCE.findall(text))
    ratio = np.array([length[p] / nodes[p] * (1 + marks[p] / nodes[p]) for p, _, _ in blocks])
    kernel = np.array([0.25, 0.5, 0.25])
    smooth = np.convolve(np.pad(ratio, 1, mode="edge"), kernel, mode="valid")
    fused = np.sqrt(ratio * smooth)
    # Long pages have many blocks of text; their mean is what menus and notices stay below.
    chosen = fused >= min(fused.mean(), fused.max() / 2)
    first, last = np.flatnonzero(chosen)[[0, -1]]
    # Elements are numbered along the page, so what encloses the first and the last encloses all between.
    home = [a for a, b in zip(blocks[first][1], blocks[last][1], strict=False) if a == b]
    tags = blocks[first][0].split("/")[: len(home)]
    around = [k for k, tag in enumerate(tags) if tag in ("article", "main")]
    if around:
        home = home[: around[-1] + 1]
    elif tags[-1] in ("p", "li", "td", "pre", "blockquote") and len(home) > 1:
        home.pop()  # one long paragraph: what stands beside it belongs to it
    inside = [k for k, (_, elements, _) in enumerate(blocks) if home[-1] in elements]
    start, end = inside[0], inside[-1] + 1
    own = [path.rsplit("/", 1)[-1] for path, _, _ in blocks]

    def beside(k: int) -> bool:
        return own[k] in ("p", *_HEADINGS) and blocks[k][1][-2] in home

    if not around:
        while start and beside(start - 1):
            start -= 1
        while end < len(blocks) and beside(end):
            end += 1
    if not any(tag in _HEADINGS for tag in own[start : first + 1]):
        start = next((k for k in range(start - 1, -1, -1) if own[k] in _HEADINGS), start)
    return "\n".join(text for _, _, text in blocks[start:end])


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) of every page.

    ``html`` is read whole. Menus, headers, footers, sidebars, notices, adverts, forms,
    scripts, styles and reader comments are left out, character references decoded; white
    space within a block becomes one space, and blocks are joined by a line feed. A page
    without text, or null html, gives an empty text. Repeated rows are extracted each;
    other columns are ignored.
    """

    def extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = [main_text(x) for x in frame.pop("html")]
            yield frame.assign(text=texts, n_chars=[len(x) for x in texts])

    schema = pages.select("page_id", "url").schema.add("text", "string").add("n_chars", "long")
    return pages.select("page_id", "url", "html").mapInPandas(extract, schema)
