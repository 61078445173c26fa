"""Extract the main text of web pages by the text and punctuation of their tag paths.

Content repeats along the same root-to-leaf path of tags: long runs of text
with punctuation. Menus and notices repeat along others, short and without it.
Each path gets a text ratio and a punctuation ratio; both are smoothed along
the page, and where their product passes a threshold the blocks are content.
The text is the article or main element that holds them or, without one, the
element around them that adds no menu.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Elements whose content is never text of the page; one that is never closed takes the rest of it.
RAW = frozenset("script style template noscript title textarea iframe".split())
# The same, but one that is never closed is only its own tag.
CLOSED_RAW = frozenset("svg math object select button".split())
TOKEN = re.compile(
    r"<(?:!--.*?(?:-->|$)|(?P<end>/?)(?P<name>[a-z][a-z0-9:-]*)"
    r"(?P<attributes>(?:[^>\"']+|\"[^\"]*(?:\"|$)|'[^']*(?:'|$))*)(?:>|$)|[!?/][^>]*(?:>|$))",
    re.DOTALL | re.IGNORECASE)
END_TAG = {name: re.compile(rf"</{name}\s*>", re.IGNORECASE) for name in RAW | CLOSED_RAW}
ATTRIBUTE = re.compile(r"([^\s=>\"'/]+)(?:\s*=\s*(?:\"([^\"]*)\"?|'([^']*)'?|([^\s>]+)))?")
# Elements that end the running block of text and enter the tag path.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr "
    "ul".split())
VOID = frozenset(["hr"])
# A start tag on the left ends an open element on the right.
CLOSES = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th"},
          "td": {"td", "th"}, "th": {"td", "th"}}
# Elements that no name marks as surroundings.
CONTENT = frozenset("article body html main".split())
PAGE = frozenset(["", "html", "body"])
# Elements and words of class and id names that mark what surrounds an article.
AROUND = frozenset("aside dialog footer head menu nav".split())
AROUND_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer masthead menu modal nav navbar navigation newsletter notice notification pagination popup "
    "promo promoted recommended related replies reply respond share sharing sidebar signup social sponsor sponsored "
    "subscribe toolbar widget widgets".split())
# Words that may stand beside them in a name; any other word gives the name a meaning of its own.
PLAIN_WORDS = frozenset(
    "area article articles bar block body bottom box button buttons column container content form global group header "
    "icons inner item items left links list main media page policy post posts primary right secondary section site slot "
    "stories text thread top unit user wrap wrapper".split())
PUNCTUATION = ".,;:!?…。，、；：！？"
KERNEL = np.array([0.25, 0.5, 0.25])


class _Element:
    __slots__ = ("name", "parent", "path", "around", "inside", "named", "size", "weight", "linked")

    def __init__(self, name: str, parent: _Element | None, path: int, attributes: str) -> None:
        self.name, self.parent, self.path = name, parent, path
        self.size, self.weight, self.linked = 0, 0, 0
        self.inside = name in ("article", "main") or bool(parent and parent.inside)
        self.around = name in AROUND or (name == "header" and not self.inside) or bool(parent and parent.around)
        self.named = name == "form"
        for key, a, b, c in ATTRIBUTE.findall(attributes) if not self.around and attributes else ():
            key, value = key.lower(), a or b or c
            if key == "hidden" or (key == "aria-hidden" and value.strip().lower() == "true"):
                self.around = True
            elif key in ("class", "id", "role", "aria-label") and name not in CONTENT:
                self.named |= any(map(_marks_surroundings, value.split()))


def _marks_surroundings(name: str) -> bool:
    """Whether a class or id name says no more than that this is a menu, an advert or the like."""
    words = set(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower()))
    return not AROUND_WORDS.isdisjoint(words) and words <= AROUND_WORDS | PLAIN_WORDS


class _Block(NamedTuple):
    text: str
    element: _Element
    linked: int  # characters that are links


def _blocks(html: str) -> tuple[list[_Block], list[_Element]]:
    """The page's blocks of text and its elements, both in page order."""
    here = root = _Element("", None, 0, "")
    elements, opened = [root], Counter()
    paths: dict[tuple[int, str], int] = {}
    ends: dict[str, int] = {}
    found, pieces, linked, in_link, at = [], [], 0, False, 0

    def close_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            found.append(_Block(text, here, min(linked, len(text))))
        pieces.clear()
        linked = 0

    def leave() -> None:
        nonlocal here
        opened[here.name] -= 1
        here = here.parent

    def end_of(name: str, start: int) -> int:
        """Where the next end tag of ``name`` ends; each is looked for once."""
        if ends.get(name, 0) < start:
            end = END_TAG[name].search(html, start)
            ends[name] = end.end() if end else len(html) + 1
        return ends[name]

    while token := TOKEN.search(html, at):
        if token.start() > at:
            pieces.append(html[at:token.start()])
            linked += in_link * len(pieces[-1])
        at = token.end()
        name = (token["name"] or "").lower()
        if name in END_TAG:
            if not token["end"] and not (name in ("svg", "math") and token["attributes"].endswith("/")):
                end = end_of(name, at)
                at = end if end <= len(html) else len(html) if name in RAW else at
        elif name == "a":
            in_link = not token["end"]
        elif name == "br":
            pieces.append(" ")
        elif name in BLOCKS:
            close_block()
            if token["end"]:
                if opened[name]:
                    while here.name != name:
                        leave()
                    leave()
            elif name not in VOID:
                if here.name == "p" or here.name in CLOSES.get(name, ()):
                    while here.name in CLOSES.get(name, ()) or here.name == "p":
                        leave()
                here = _Element(name, here, paths.setdefault((here.path, name), len(paths) + 1), token["attributes"])
                elements.append(here)
                opened[name] += 1
    pieces.append(html[at:])
    close_block()
    return found, elements


def _add_up(elements: list[_Element], field: str) -> None:
    """Add every element's number to those of all elements around it."""
    for element in reversed(elements[1:]):
        setattr(element.parent, field, getattr(element.parent, field) + getattr(element, field))


def _within(elements: list[_Element], outer: Callable[[_Element], bool]) -> set[_Element]:
    """The elements for which ``outer`` holds, and all inside them."""
    found: set[_Element] = set()
    for element in elements:
        if element.parent in found or outer(element):
            found.add(element)
    return found


def _without_surroundings(blocks: list[_Block], elements: list[_Element]) -> list[_Block]:
    """Drop the blocks in surroundings; names do not mark an element that holds most of the page's content.

    Content is the text of article and main elements, or all text on pages
    without them. A form is marked like an element with such a name.
    """
    blocks = [b for b in blocks if not b.element.around]
    for text, element, linked in [b for b in blocks if b.element.inside] or blocks:
        element.size += len(text) - linked
    _add_up(elements, "size")
    dropped = _within(elements, lambda e: e.named and 2 * e.size <= elements[0].size)
    return [b for b in blocks if b.element not in dropped]


def _is_content(blocks: list[_Block]) -> list[bool]:
    """Whether the ratios of each block's path, smoothed along the page, mark it as content."""
    number = np.unique([b.element.path for b in blocks], return_inverse=True)[1].reshape(-1)
    size = np.array([len(b.text) for b in blocks])
    own = size - [b.linked for b in blocks]
    signs = np.array([sum(map(b.text.count, PUNCTUATION)) for b in blocks]) * own / size
    many = np.bincount(number)
    smooth = [np.convolve(np.pad(np.log1p(np.bincount(number, x) / many)[number], 1, mode="edge"), KERNEL, mode="valid")
              for x in (own, signs)]
    scores = smooth[0] * smooth[1]
    mostly_links = (2 * np.bincount(number, own) < np.bincount(number, size))[number]
    return ((scores >= min(scores.std(), scores.max())) & ~mostly_links).tolist()


def main_text(html: str | None) -> str:
    """The article of a page: its blocks joined by blank lines; empty for null, empty and text-free pages."""
    blocks, elements = _blocks(html or "")
    blocks = _without_surroundings(blocks, elements)
    if not blocks:
        return ""
    content = _is_content(blocks)
    for (text, element, linked), chosen in zip(blocks, content, strict=True):
        element.weight += chosen * (len(text) - linked + 1)
    for element in elements:
        element.size = 0
    for text, element, linked in blocks:
        element.size += len(text)
        element.linked += linked
    for field in ("weight", "size", "linked"):
        _add_up(elements, field)
    total = elements[0].weight
    node = next((e for e in elements if e.name in ("article", "main") and total and e.weight >= 0.8 * total), None)
    if node is not None:
        inside = _within(elements, lambda e: e is node)
        return "\n\n".join(b.text for b in blocks if b.element in inside)
    node = _around_content([e for e in elements if e.weight == total][-1])
    inside = _within(elements, lambda e: e is node)
    titled = any(b.element.name == "h1" and b.element in inside for b in blocks)
    first = content.index(True) if node.name in PAGE and any(content) else 0
    return "\n\n".join(b.text for at, b in enumerate(blocks) if (b.element.name == "h1" and not titled) or (
        b.element in inside and (at >= first or 2 * b.linked < len(b.text))))


def _around_content(node: _Element) -> _Element:
    """The outermost element around ``node`` that adds no menu.

    A menu is more links than other text or, once the whole page is reached,
    any link. The element that a paragraph stands in always counts.
    """
    if node.parent is not None and node.name not in PAGE:
        node = node.parent
    while node.parent is not None:
        linked = node.parent.linked - node.linked
        if linked and (node.parent.name in PAGE or 2 * linked > node.parent.size - node.size):
            break
        node = node.parent
    return node


def extract_main_text(pages: DataFrame, html_column: str = "html", output_column: str = "text") -> DataFrame:
    """``pages`` with the main text in place of the html column; empty where a page has none."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(html.as_py()) for html in batch.column("_html")], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], [*batch.schema.names[:-1], "_text"])

    kept = [c for c in pages.columns if c not in (html_column, output_column)]
    source = pages.select(*kept, F.col(html_column).alias("_html"))
    schema = StructType([*source.schema.fields[:-1], StructField("_text", StringType())])
    return source.mapInArrow(run, schema).withColumnRenamed("_text", output_column)
