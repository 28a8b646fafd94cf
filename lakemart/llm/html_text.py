"""Main text of web pages by scoring the element tree.

Paragraphs pass points for their length and commas to the elements around them, half as many to
each next one. An element's points are discounted by the share of its text that is links. The
best element is kept whole, or the article or main element around it, and of its siblings those
that score too. Menus, page headers, footers, sidebars, notices, adverts, forms, scripts, styles
and reader comments are left out.
"""

from __future__ import annotations

import html
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructField

from lakemart.llm.columns import add_columns

TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)                                       # comment
      | <(/?)([a-zA-Z][^\s/>]*)((?>[^>"']+|"[^"]*"|'[^']*')*+)>  # tag with its attributes
      | <(/?)([a-zA-Z][^\s/>]*)([^>]*)>                          # the same with a stray quote
      | <[!?/][^>]*>                                             # declaration
      | <[a-zA-Z!?/][^>]*\Z                                      # tag cut off by the end of the page""",
    re.S | re.X,
)
#: Elements whose content is not page text.
RAW = {"script", "style", "title", "textarea", "noscript", "template", "svg", "iframe", "select", "button", "object", "annotation"}
VOID = {"area", "base", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track"}
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q ruby rb rp rt s samp "
    "small span strike strong sub sup time tt u var wbr img input "
    "math semantics mrow mi mo mn ms mtext msup msub msubsup mfrac msqrt mroot mover munder munderover mstyle mspace".split()
)
#: Elements that hold one paragraph and so pass their points on to the element around them.
PARAGRAPHS = {"p", "pre", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "td", "th", "figcaption", "blockquote"}
#: A start tag of the key also ends an open element of the value.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"td", "th", "tr"}, "td": {"td", "th"}, "th": {"td", "th"}}
NOISE = {"nav", "footer", "aside", "menu", "dialog"}
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: A class, id or role made of these words alone marks what isn't the page's text.
NOISE_WORDS = set(
    "ad ads advert adverts advertisement advertising adsense banner sponsor sponsored promo promotion cookie cookies consent gdpr "
    "notice notices alert popup modal newsletter subscribe comment comments commentlist respond replies disqus sidebar "
    "complementary menu menus nav navbar navigation breadcrumb breadcrumbs pagination pager share sharing social related "
    "recommended footer contentinfo toolbar search".split()
)
HEADER_WORDS = {"header", "masthead"}
#: Words that such names often have besides.
PLAIN_WORDS = set(
    "main site page post posts article articles story stories list lists box slot wrapper container section area block bar top "
    "bottom left right link links button buttons item items widget widgets form signup global primary secondary unit inner outer "
    "row col column panel text icons icon media news global banner".split()
)
WORD_ENDS = re.compile(r"[\s_-]+|(?<=[a-z])(?=[A-Z0-9])")
HIDDEN = re.compile(r"""(?:^|\s)hidden(?=$|[\s=])|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
CONTENT_NAMES = re.compile(r"(?:^|[\s_-])(?:article|main|content|entry|post|story|text|body)(?=$|[\s_-])", re.I)

HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}

MIN_PARAGRAPH = 25
SIBLING_SHARE, SIBLING_LEAST = 0.2, 10.0


def named_for(words: set[str], names: list[str]) -> bool:
    """Whether one of the names consists of ``words``, apart from plain ones and numbers."""
    for name in names:
        parts = {part.lower() for part in WORD_ENDS.split(name) if part}
        if parts & words and all(part in words or part in PLAIN_WORDS or part.isdigit() for part in parts):
            return True
    return False


class Element:
    """An open or closed block element; inline markup gets none.

    ``whole`` is the outermost article or main element around it, if there is one.
    """

    __slots__ = ("name", "parent", "noise", "whole", "points", "chars", "linked", "part", "form")

    def __init__(self, name: str, parent: Element | None, attributes: str = ""):
        self.name, self.parent = name, parent
        self.whole = parent and parent.whole or (self if name in ("article", "main") else None)
        names = " ".join(a or b or c for a, b, c in NAMED.findall(attributes)).split() if "=" in attributes else []
        self.noise = bool(parent and parent.noise) or name in NOISE
        if name not in ("html", "body", "article", "main") and name not in HEADINGS:
            self.noise |= named_for(NOISE_WORDS, names) or bool(attributes and HIDDEN.search(attributes))
            self.noise |= (name == "header" or named_for(HEADER_WORDS, names)) and not self.whole
        self.points = 25.0 if self.whole is self or any(CONTENT_NAMES.search(n) for n in names) else 0.0
        self.chars = self.linked = 0
        self.part: Element | None = None
        self.form = False

    def score(self) -> float:
        return self.points * (1 - self.linked / self.chars) if self.chars else 0.0


def read_blocks(page: str) -> tuple[list[Element], list[tuple[Element, str, int]]]:
    """The elements, each after the one around it, and the blocks of text in page order:
    (element, text, characters in links)."""
    here = Element("html", None)
    elements, open_names = [here], Counter()
    blocks: list[tuple[Element, str, int]] = []
    parts: list[str] = []
    linked, in_link, at = 0, False, 0

    def end_block():
        nonlocal linked
        if parts:
            if text := " ".join("".join(parts).split()):
                blocks.append((here, text, min(linked, len(text))))
            parts.clear()
        linked = 0

    def leave():
        nonlocal here
        open_names[here.name] -= 1
        here = here.parent

    def add(raw: str):
        nonlocal linked
        if raw and not here.noise:
            text = html.unescape(raw) if "&" in raw else raw
            parts.append(text)
            if in_link:
                linked += len(text.strip())

    while (tag := TAG.search(page, at)) is not None:
        add(page[at : tag.start()])
        at = tag.end()
        closing, name = tag[1] or tag[4], (tag[2] or tag[5] or "").lower()
        if not name:
            continue
        if name == "br":
            parts.append(" ")
        elif name in RAW:
            if not closing:
                end = re.compile(f"</{re.escape(name)}[^>]*>", re.I).search(page, at)
                at = end.end() if end else len(page)
        elif name in INLINE:
            if name == "a":
                in_link = not closing
        elif name in VOID:
            end_block()
        elif closing:
            end_block()
            if open_names[name]:
                while here.name != name:
                    leave()
                leave()
        elif name in ("html", "body", "head"):
            end_block()
        else:
            end_block()
            while here.name == "p" or here.name in ENDS.get(name, ()):
                leave()
            here = Element(name, here, tag[3] or tag[6] or "")
            open_names[name] += 1
            elements.append(here)
    add(page[at:])
    end_block()
    return elements, blocks


def main_text(page: str | None) -> str:
    """The page's article: its blocks in page order, joined by a line feed; empty for a page without text."""
    elements, blocks = read_blocks(page or "")
    passed = dict.fromkeys(elements, 0.0)
    for element, text, linked in blocks:
        element.chars += len(text)
        element.linked += linked
        if element.name in HEADINGS:
            passed[element] += 1
        elif len(text) >= MIN_PARAGRAPH and element.name != "form":
            passed[element] += 1 + text.count(",") + min(len(text) // 100, 3)
    for e in reversed(elements):  # from the leaves up
        inner = e.name in PARAGRAPHS
        e.points += 0 if inner else passed[e]
        if e.parent:
            e.parent.chars += e.chars
            e.parent.linked += e.linked
            passed[e.parent] += passed[e] if inner else passed[e] / 2

    best = max((e for e in elements if e.name not in PARAGRAPHS), key=Element.score)
    whole = best.whole or best
    around, e = set(), best
    while e is not None:
        around.add(e)
        e = e.parent
    least = max(SIBLING_LEAST, SIBLING_SHARE * whole.score())
    elements[0].part = whole if whole is elements[0] else None
    for e in elements[1:]:  # the part of the page that an element outside ``whole`` belongs to
        above = e.parent
        e.part = whole if e is whole or above.part is whole else above.part or (None if e in around else e)
        e.form = above.form or e.name == "form" and e not in around

    def beside(element: Element, text: str, linked: int) -> bool:
        """Whether to keep a block outside ``whole``."""
        part = element.part
        if whole.name in ("article", "main"):
            if element.whole:
                return element.linked <= element.chars / 2
            if part is None or part.parent is not whole.parent:
                return False
            if part.name in PARAGRAPHS:
                return linked < len(text) / 4 and (len(text) > 80 or part.name in ("h1", "h2"))
            return part.score() >= least
        if part is None or part.name in PARAGRAPHS:
            return linked <= len(text) / 2 and (len(text) >= MIN_PARAGRAPH or part is not None)
        return part.linked <= part.chars / 2 and part.points > 0

    def menu(element: Element) -> bool:
        """A list of links, which only an article may hold."""
        items = element.parent if element.name == "li" else element
        return not element.whole and items.name in ("ul", "ol") and items.linked > 0.8 * items.chars

    return "\n".join(t for e, t, n in blocks if not e.form and (e.part is whole or beside(e, t, n)) and not menu(e))


def extract_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text of each page, and ``n_chars``, its code points.

    The page source is replaced by these columns; other columns stay. A null or empty page
    and a page without text give an empty text. Each page is read whole, by itself, so
    repeated rows give repeated results and nothing is shuffled.
    """
    at = [c.lower() for c in pages.columns].index(html_column.lower())

    def compute(batch: pa.RecordBatch) -> list:
        texts = [main_text(x.as_py()) for x in batch.column(at)]
        return [pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]

    fields = [StructField("text", StringType()), StructField("n_chars", LongType())]
    return add_columns(pages, fields, compute).drop(*({html_column} - {"text", "n_chars"}))
