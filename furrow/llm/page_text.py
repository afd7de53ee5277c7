"""Extract the main text of web pages by tag-path ratios.

Text on a page is grouped by its path of tags from the root. Running text sits on paths with
much text and punctuation per node, menus and notices on paths with little. Both features are
taken per path, fused and smoothed over the order of the page. What HTML or an element's own
names say about it is a weight in that ratio. The element that holds most of the running text is
the article, and all of it is kept, tables, lists and code too. Only navigation, adverts, forms
and comments in it drop out, and none of these that holds most of the running text itself.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from furrow.llm.text import small_batches, without
from furrow.sources.tables import SourceTables

ADDED = ("text", "n_chars")
# Elements without text of the page.
SILENT = frozenset("head script style noscript template svg math iframe object canvas audio video map".split())
# Elements that are never part of an article.
APART = frozenset("nav footer aside form button select textarea input dialog menu".split())
# Names in class, id or role that mark an element as something beside the article.
BESIDE = frozenset(
    """ad ads adv advert advertisement advertising banner breadcrumb breadcrumbs comment comments cookie cookies
    consent copyright disclaimer disqus footer header login masthead menu modal nav navbar navigation newsletter
    notice notification pager pagination popup promo promoted promotion recommended related search share sharing
    sidebar signup social sponsor sponsored subscribe subscription toolbar widget""".split()
)
# Of these, the names that say nothing within an article.
OWN = frozenset("banner copyright disclaimer footer header masthead notice notification search widget".split())
# Of these, the names of readers' comments, which are never the article, however long they are.
READERS = frozenset("comment comments disqus".split())
# Before a name, these tell how a page is laid out, as in has-sidebar.
STATES = frozenset("has with no without".split())
# Elements that hold no article, however little else a page has.
NEVER = frozenset("footer button select textarea input".split())
ARTICLE = frozenset("article main".split())
PAGE = frozenset(["", "html", "body"])
# Elements that can hold a whole article.
HOLDERS = PAGE | ARTICLE | frozenset("section div td form center".split())
LISTS = frozenset("ul ol dl div section table p".split())
# Weights of text in an article element and of text in an element beside the article.
DECLARED, ASIDE = 2.0, 0.1
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that flow within a line; all others start and end a block.
INLINE = frozenset(
    """a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span
    strike strong sub sup time tt u var wbr""".split()
)
# A start tag that ends an open element of the same kind, and the elements at which that stops.
ENDS = {
    "p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
    "th": {"td", "th"}, "option": {"option"},
}
SCOPES = frozenset("ul ol dl table tbody div article main section body html nav aside footer header form".split())
# Start tags that end an open paragraph.
CLOSES_P = frozenset(
    """address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6
    header hr main menu nav ol p pre section table ul""".split()
)
# A path holds running text when its fused ratio reaches this share of the page's mean ratio by character.
THRESHOLD = 0.05
_SMOOTHING = (0.1, 0.2, 0.4, 0.2, 0.1)

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z) | <!\[CDATA\[.*?(?:\]\]>|\Z) | <[!?][^>]*(?:>|\Z)
    | <(?P<raw>script|style|textarea|title|noscript|iframe|xmp)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:[^'">]|"[^"]*"|'[^']*')*+)>
    | <(?P<end2>/?)(?P<tag2>[a-z][^\s/>]*)(?P<rest2>[^>]*)(?:>|\Z)
    | (?P<text>[^<]+|<)""",
    re.I | re.S | re.X,
)
_NAMES = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_UNSEEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
_PUNCTUATION = re.compile(r"[.,;:!?…、。，？！،।]")


# How sure it is that an element stands beside the article: part of a name says so, its tag or a
# whole name does, or it holds readers' comments.
MAYBE, SURELY, COMMENTS = 1, 2, 3


@dataclass
class _Element:
    parent: int
    tag: str
    path: int
    silent: bool
    beside: int
    weight: float
    article: bool
    linked: bool


@dataclass
class _Node:
    block: int
    element: int
    text: str


def _beside(tag: str, attributes: str, in_article: bool) -> int:
    """Whether an element declares itself no part of the article, 0 if it does not. The header of an
    article holds its headline, so there the word header says nothing. Within an article a name
    such as market-share is doubtful, since one of its words is no such name."""
    if tag in APART or (tag == "header" and not in_article):
        return SURELY
    if tag in PAGE or tag in ARTICLE or not attributes:
        return 0
    known, found = BESIDE - OWN if in_article else BESIDE, 0
    for name in " ".join(map("".join, _NAMES.findall(attributes))).split():
        words = re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower())
        named = {w for w, before in zip(words, ["", *words]) if before not in STATES}
        if named & READERS:
            return COMMENTS
        if named & known:
            found = max(found, SURELY if not in_article or named <= BESIDE | {""} else MAYBE)
    return SURELY if _UNSEEN.search(attributes) else found


def parsed(page: str) -> tuple[list[_Element], list[_Node]]:
    """The elements of a page, parents first, and its text nodes in order, each with the block it stands in."""
    elements = [_Element(0, "", 0, False, 0, 1.0, False, False)]
    stack = [0]
    paths: dict[tuple[int, str], int] = {}
    nodes: list[_Node] = []
    block = 0

    def close(kinds: set[str] | frozenset[str], within: frozenset[str]) -> None:
        for i in range(len(stack) - 1, 0, -1):
            if elements[stack[i]].tag in kinds:
                del stack[i:]
                return
            if elements[stack[i]].tag in within:
                return

    for found in _TOKEN.finditer(page):
        if (text := found["text"]) is not None:
            nodes.append(_Node(block, stack[-1], html.unescape(text)))
            continue
        tag = (found["tag"] or found["tag2"] or "").lower()
        if not tag:
            continue
        if tag == "br" or tag == "wbr":
            if tag == "br":
                nodes.append(_Node(block, stack[-1], " "))
            continue
        block += tag not in INLINE
        if found["end"] or found["end2"]:
            # An inline end tag never closes the block around it.
            close({tag}, SCOPES | {"p"} if tag in INLINE else frozenset())
            continue
        if tag in CLOSES_P:
            close({"p"}, SCOPES)
        if tag in ENDS and tag != "p":
            close(ENDS[tag], SCOPES - {"tbody"} if tag == "tr" else SCOPES)
        rest = found["rest"] if found["rest"] is not None else found["rest2"] or ""
        if tag in VOID or rest.endswith("/") and tag in SILENT:
            continue
        top = elements[stack[-1]]
        beside = _beside(tag, rest, top.article)
        weight = ASIDE if beside > MAYBE else top.weight
        if tag in ARTICLE and not top.article:
            weight *= DECLARED
        path = top.path if tag in INLINE else paths.setdefault((top.path, tag), len(paths) + 1)
        silent, article = top.silent or tag in SILENT, top.article or tag in ARTICLE
        elements.append(_Element(stack[-1], tag, path, silent, beside, weight, article, top.linked or tag == "a"))
        stack.append(len(elements) - 1)
    return elements, nodes


def _running(texts: list[tuple[_Element, str]]) -> list[bool]:
    """Which text nodes are on tag paths whose smoothed, fused text and punctuation ratio marks running text."""
    chars, marks, linked, count = (defaultdict(float) for _ in range(4))
    keys = [(element.path, element.weight) for element, _ in texts]
    for key, (element, text) in zip(keys, texts):
        chars[key] += len(text)
        marks[key] += len(_PUNCTUATION.findall(text))
        linked[key] += len(text) if element.linked else 0
        count[key] += 1
    ratio = {k: k[1] * (chars[k] - linked[k]) / count[k] * (1 + marks[k] / count[k]) for k in chars}
    padded = [0.0, 0.0, *(ratio[k] for k in keys), 0.0, 0.0]
    total = defaultdict(float)
    for i, key in enumerate(keys):
        total[key] += sum(w * v for w, v in zip(_SMOOTHING, padded[i : i + 5]))
    size = sum(chars.values())
    limit = THRESHOLD * sum(ratio[k] * chars[k] for k in chars) / size if size else 0.0
    kept = {k for k in chars if total[k] / count[k] >= limit and linked[k] <= 0.8 * chars[k]}
    return [k in kept for k in keys]


def _summed(elements: list[_Element], values: list[float]) -> list[float]:
    """Per element the sum over all that it holds."""
    for i in range(len(elements) - 1, 0, -1):
        values[elements[i].parent] += values[i]
    return values


def _kept(elements: list[_Element], nodes: list[_Node]) -> list[bool]:
    """Which elements' own text belongs to the article."""
    none = [False] * len(elements)
    filled = [(n.element, t) for n in nodes if not elements[n.element].silent and (t := n.text.strip())]
    running = _running([(elements[at], text) for at, text in filled])
    # An element around the whole article is not its comments, whatever its name says.
    articles = _summed(elements, [float(e.tag in ARTICLE) for e in elements])
    readers = list(none)
    for i, e in enumerate(elements):
        readers[i] = readers[e.parent] or e.beside == COMMENTS and not articles[i]
    mass, prose, size = ([0.0] * len(elements) for _ in range(3))
    for (at, text), runs in zip(filled, running):
        size[at] += len(text)
        if runs and not elements[at].linked and not readers[at]:
            mass[at] += len(text) * elements[at].weight
            prose[at] += len(text)
    most = _summed(elements, mass)[0] / 2
    if not most:
        # Without running text, what the page declares as its article is all there is.
        kept = list(none)
        for i, e in enumerate(elements):
            dropped = readers[i] or e.silent or e.beside or e.tag in NEVER
            kept[i] = not dropped and (kept[e.parent] or e.tag in ARTICLE)
        return kept
    _summed(elements, size)
    holds = _summed(elements, list(prose))
    gone = list(none)
    for i, e in enumerate(elements):
        named = e.beside >= SURELY and mass[i] <= most or e.beside == MAYBE and holds[i] <= size[i] / 2
        gone[i] = gone[e.parent] or e.silent or readers[i] or e.tag in NEVER or named
    chars, linked, links = ([0.0] * len(elements) for _ in range(3))
    for at, text in filled:
        if not gone[at]:
            chars[at] += len(text)
            linked[at] += len(text) if elements[at].linked else 0
    for i, e in enumerate(elements):
        links[i] = float(e.tag == "a" and not gone[i])
        prose[i] = 0.0 if gone[i] else prose[i]
    for values in (chars, linked, links, prose):
        _summed(elements, values)
    if not chars[0]:
        return none

    # Parents stand before what they hold, so the last such element is the innermost.
    inner = max(i for i, e in enumerate(elements) if i == 0 or mass[i] > most and e.tag in HOLDERS and not gone[i])
    core = inner
    while elements[core].tag not in PAGE:
        parent = elements[core].parent
        if elements[parent].tag in PAGE or linked[parent] - linked[core] > (chars[parent] - chars[core]) / 2:
            break
        core = parent
    above, at = {0}, core
    while at:
        at = elements[at].parent
        above.add(at)
    above.discard(core)

    kept, sure = list(none), list(none)
    for i, e in enumerate(elements):
        sure[i] = i and sure[e.parent] or e.article or i == inner and e.tag not in PAGE
        if i == core:
            kept[i] = True
        elif i in above or e.parent in above:
            # Beside the article's element, only what is running text itself.
            kept[i] = i not in above and prose[i] > chars[i] / 2
        else:
            menu = e.tag in LISTS and links[i] > 2 and linked[i] > 0.8 * chars[i]
            kept[i] = kept[e.parent] and (sure[i] or not menu or mass[i] > most)
    return [k and not g for k, g in zip(kept, gone)]


def main_text(page: str | None) -> str:
    """The article of a page, one line per block; empty when the page has none.

    White space inside a block becomes one space and empty blocks go. Broken markup is read as
    far as it goes.
    """
    elements, nodes = parsed(page or "")
    kept = _kept(elements, nodes)
    blocks: dict[int, list[str]] = defaultdict(list)
    for node in nodes:
        if kept[node.element]:
            blocks[node.block].append(node.text)
    lines = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def extract_main_text(pages: DataFrame, source: str = "html") -> DataFrame:
    """All rows of ``pages`` with ``text``, the article of the whole ``html``, and its length
    ``n_chars`` in code points. Columns of ``pages`` with these names are replaced, and the
    markup itself is dropped. A null or empty page has an empty text."""
    small_batches(pages.sparkSession)

    @pandas_udf("string")
    def extracted(markup: pd.Series) -> pd.Series:
        return markup.map(main_text)

    own = without(pages, *ADDED)
    texts = own.withColumn("_text", extracted(F.coalesce(F.col(source), F.lit(""))))
    kept = [F.col(f"`{c}`") for c in own.columns if c != source]
    return texts.select(*kept, F.col("_text").alias("text"), F.length("_text").cast("long").alias("n_chars"))


def extract_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every captured page."""
    return extract_main_text(SourceTables(spark, source_dir).table("pages").select("page_id", "url", "html"))
