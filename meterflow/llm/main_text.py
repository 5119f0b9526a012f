"""Main text of web pages by tag-path ratios.

Texts that a page's template treats alike share a tag path: the names of their
elements from the root down. Paths of an article carry long texts with much
punctuation, those of menus and buttons short ones without. So text length and
punctuation are averaged per path, smoothed along the page, fused to one ratio
per path and cut at a threshold. The element that holds most of the selected
text is the article; short pieces inside it, such as headings, belong to it too.

Elements that say what they are (``nav``, ``footer``, a class ``cookie-notice``)
are taken at their word: paths through them never count as content.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from meterflow.llm.batches import slices

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is no markup and never shown as text of the page.
RAW = {
    name: re.compile(rf"</{name}(?=[\s/>])", re.I)
    for name in "script style title textarea iframe xmp noembed noframes noscript template".split()
}
#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol option p pre search section select summary table tbody "
    "td tfoot th thead tr ul".split()
)
#: Open elements that the start of another one ends.
ENDED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"},
    "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"}, "tbody": {"td", "th", "tr", "thead", "tbody"},
}
#: Elements that are never part of an article.
APART = frozenset("nav footer aside form menu dialog button select search svg object canvas audio video".split())
#: Words in class, id or role that mark such parts.
APART_WORDS = frozenset(
    "ad ads advert advertisement advertising adsense alert banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice notification overlay pager pagination "
    "popup promo promotion recommended related replies reply respond share sharing sidebar signup skip social sponsor sponsored subscribe "
    "toolbar widget".split()
)
HEADINGS = frozenset(("h1", "h2"))
TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"'=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|["'=])*+)>""")
ROLE = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？]")
#: Deeper elements count as part of their parent, as in browsers.
MAX_DEPTH = 512
#: A path is content if its ratio reaches this share of the best path's.
SELECTED = 0.3
#: An element holds the article if it has this share of the selected text.
MOST = 2 / 3


class Page:
    """Elements and texts of a page in order; every element is known by its number."""

    def __init__(self, source: str):
        self.names, self.parents, self.paths = ["", ], [-1], [0]
        self.apart, self.article, self.linked = [False], [False], [False]
        self.has_article = False
        #: (element, block, text) of each stretch of text.
        self.texts: list[tuple[int, int, str]] = []
        self._path_numbers: dict[tuple[int, str], int] = {}
        self._read(source)

    def _read(self, source: str) -> None:
        stack, block, at = [0], 0, 0
        while at < len(source):
            begins = source.find("<", at)
            begins = len(source) if begins < 0 else begins
            if begins > at:
                self.texts.append((stack[-1], block, source[at:begins]))
            if begins == len(source):
                break
            tag = TAG.match(source, begins)
            if tag is None:
                at = self._skip(source, begins, stack[-1], block)
                continue
            at, name = tag.end(), tag[2].lower()
            if name == "br":
                self.texts.append((stack[-1], block, " "))
                continue
            blocky = name in BLOCKS
            block += blocky
            if tag[1]:
                self._end(stack, name, blocky)
            elif name in RAW:
                end = RAW[name].search(source, at)
                at = end.start() if end else len(source)
            else:
                if blocky:
                    self._end_implied(stack, name)
                if name not in VOID and len(stack) < MAX_DEPTH:
                    stack.append(self._add(stack[-1], name, tag[3]))

    def _skip(self, source: str, at: int, element: int, block: int) -> int:
        """Where the page goes on after a comment, a declaration, an unfinished tag or a mere ``<``."""
        if source.startswith("<!--", at):
            end = source.find("-->", at + 4)
            return len(source) if end < 0 else end + 3
        if source[at + 1 : at + 2] in ("!", "?", "/"):
            end = source.find(">", at)
            return len(source) if end < 0 else end + 1
        if source[at + 1 : at + 2].isascii() and source[at + 1 : at + 2].isalpha():
            return len(source)
        self.texts.append((element, block, "<"))
        return at + 1

    def _block(self, stack: list[int]) -> int:
        """Place of the innermost open block."""
        k = len(stack) - 1
        while k and self.names[stack[k]] not in BLOCKS:
            k -= 1
        return k

    def _end_implied(self, stack: list[int], name: str) -> None:
        ended = ENDED_BY.get(name, ())
        while (k := self._block(stack)) and (self.names[stack[k]] == "p" or self.names[stack[k]] in ended):
            del stack[k:]

    def _end(self, stack: list[int], name: str, blocky: bool) -> None:
        lowest = 1 if blocky else self._block(stack) + 1
        for k in range(len(stack) - 1, lowest - 1, -1):
            if self.names[stack[k]] == name:
                del stack[k:]
                return

    def _add(self, parent: int, name: str, attributes: str) -> int:
        words = {w for m in ROLE.findall(attributes) for w in re.split(r"[^a-z]+", m.lower())} if attributes else set()
        main = name in ("article", "main")
        in_article = self.article[parent] or main
        # Headers of an article hold its title, those of a page do not.
        header = not in_article and (name == "header" or "header" in words)
        marked = not APART_WORDS.isdisjoint(words) and name not in ("html", "body")
        apart = self.apart[parent] or name in APART or marked or header
        if main and not marked and not self.has_article:
            # The first article of a page is one, even inside an element named after its side bar.
            apart, self.has_article = False, True
        self.names.append(name)
        self.parents.append(parent)
        self.apart.append(apart)
        self.article.append(in_article)
        self.linked.append(self.linked[parent] or name == "a")
        self.paths.append(self._path_numbers.setdefault((self.paths[parent], name), len(self._path_numbers) + 1))
        return len(self.names) - 1


def path_ratios(paths: np.ndarray, lengths: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """One ratio per path: its mean text length and punctuation, smoothed along the page and fused."""
    nodes = np.maximum(np.bincount(paths), 1)
    fused = np.ones(len(paths))
    for measure in (lengths, marks + 1.0):
        ratio = (np.bincount(paths, measure) / nodes)[paths]
        around = np.pad(ratio, 1, mode="edge")
        fused *= (around[:-2] + 2 * ratio + around[2:]) / 4
    return np.bincount(paths, np.sqrt(fused)) / nodes


def _article(page: Page, weights: np.ndarray) -> int:
    """The innermost element that holds most of the selected text and every main heading around it."""
    headings = np.array([name in HEADINGS and not apart for name, apart in zip(page.names, page.apart)], np.int64)
    heaviest = [0] * len(weights)
    for k in range(len(weights) - 1, 0, -1):
        parent = page.parents[k]
        weights[parent] += weights[k]
        headings[parent] += headings[k]
        if weights[k] >= weights[heaviest[parent]] or not heaviest[parent]:
            heaviest[parent] = k
    found = 0
    while page.names[found] != "article":
        child = heaviest[found]
        if not child or page.names[child] in ("p", "li", "pre", *HEADINGS) or page.names[child] not in BLOCKS:
            break
        if weights[child] < MOST * weights[found] or headings[child] < headings[found]:
            break
        found = child
    return found


def main_text(source: str | None) -> str:
    """The article of a page as plain text, one space between words and between blocks; empty if there is none."""
    page = Page(source or "")
    texts = [(e, b, html.unescape(t)) for e, b, t in page.texts if not page.apart[e]]
    shown = [(e, t) for e, _, t in texts if not t.isspace()]
    if not shown:
        return ""
    owners = np.array([e for e, _ in shown])
    paths = np.array(page.paths)[owners]
    lengths = np.array([len(t) for _, t in shown], float)
    ratios = path_ratios(paths, lengths, np.array([len(PUNCTUATION.findall(t)) for _, t in shown], float))
    selected = ratios >= SELECTED * ratios[paths].max()
    article = _article(page, np.bincount(owners, lengths * selected[paths], len(page.names)))

    inside = [False] * len(page.names)
    for k in range(article, len(inside)):
        inside[k] = k == article or (k > 0 and inside[page.parents[k]])
    blocks: dict[int, list[str]] = {}
    spoken = set()
    for element, block, text in texts:
        if inside[element]:
            blocks.setdefault(block, []).append(text)
            # Blocks of nothing but links are lists to click on, unless their path is one of content.
            if not text.isspace() and (not page.linked[element] or selected[page.paths[element]]):
                spoken.add(block)
    lines = (" ".join("".join(parts).split()) for block, parts in blocks.items() if block in spoken)
    return " ".join(filter(None, lines))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url and text of every page: its article without menus, headers, footers, forms, adverts and comments.

    ``pages`` has page_id, url and html. White space inside a block becomes one
    space and blocks are joined by one space. Character references are decoded
    once. A null or empty html, or one without an article, gives an empty text.
    Broken markup is read as browsers do: missing end tags are added and what
    follows an unfinished tag at the end is dropped. Html without any tag is
    all article. Repeated rows each keep their row; other columns are ignored.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            yield pa.RecordBatch.from_pydict({
                "page_id": batch["page_id"], "url": batch["url"],
                "text": pa.array([main_text(source) for source in batch["html"].to_pylist()], pa.string()),
            })

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(extract, f"page_id {kind}, url string, text string")
