"""The main text of a web page, by the ratio of text to tags along its tag paths.

Every block of text hangs on a path of tags from the root of the page. Articles put long, punctuated blocks on few
paths; menus and notices put short ones on others. For each path, and for each part of it from the root, the page's
text length and punctuation are summed and divided by the number of blocks. A path's score is the mean of these
ratios over its parts, which lifts the short headings and list items of an article to the level of what surrounds
them. A very long block counts as a long one, so that it doesn't make the rest look poor.

Paths that score well below the page's best go, unless they lie in the article: the element around the path with most
text. There, tables, lists and notes stay however short and nested their blocks are, and only links are judged by score.

Elements that say what they are (menus, adverts, reader comments and so on) never take part. Forms, and elements with a
longer name that has such a word in it, don't either, unless they hold most of the page's text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# A path stays if its score is at least this part of the best.
MIN_SCORE = 0.15
# What a block counts for at most in its paths' ratios.
LONG_BLOCK = 1000
# Characters that one mark of punctuation counts for.
PUNCTUATION_WEIGHT = 10

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q", "s",
    "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
NOT_CONTENT = {
    "applet", "aside", "audio", "button", "canvas", "dialog", "footer", "head", "header", "iframe", "menu", "nav", "noscript", "object",
    "script", "select", "style", "svg", "template", "textarea", "title", "video",
}
# What page authors call such parts in class, id and role.
NOT_CONTENT_NAMES = (
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|commentlist|complementary|contentinfo|cookies?|consent|disqus|footer|header|menu|modal|nav|navbar|navigation"
    r"|newsletter|notices?|popup|promo\w*|related|replies|respond|search|share|sharing|sidebar|skip|social|sponsor\w*|subscribe|toolbar|widget)"
)
_IS_NOT_CONTENT = re.compile(rf"{NOT_CONTENT_NAMES}|(?:\w+[_-])*comments?(?:[_-]\w+)*", re.IGNORECASE)
_MAY_BE_NOT_CONTENT = re.compile(rf"(?:.*[_-])?{NOT_CONTENT_NAMES}(?:[_-].*)?", re.IGNORECASE)
# Names that say what an element has around or inside it, such as has-sidebar.
_DESCRIBES = re.compile(r"(?:has|no|with|without|is|show|hide)[_-].*|.*[_-](?:enabled|disabled|open|closed)", re.IGNORECASE)
# Tags that end an open element of the same group.
_ENDED_BY = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_ENDS_PARAGRAPH = {"address", "article", "blockquote", "div", "dl", "fieldset", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "hr", "main", "ol", "pre", "section", "table", "ul"}
_PUNCTUATION = re.compile(r"[.,;:!?、。，]")


_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_OPEN, _DOUBTFUL, _HIDDEN = range(3)


class _Tree:
    """Numbered nodes, each with its parent (an earlier one) and a label; node 0 is the root."""

    def __init__(self):
        self.parents, self.labels = [0], [""]

    def add(self, parent: int, label: str = "") -> int:
        self.parents.append(parent)
        self.labels.append(label)
        return len(self.parents) - 1

    def sums(self, values: list[tuple[int, int]]) -> list[int]:
        """For each node, the sum of the values at it and below."""
        total = [0] * len(self.parents)
        for node, value in values:
            total[node] += value
        for node in range(len(total) - 1, 0, -1):
            total[self.parents[node]] += total[node]
        return total

    def spread(self, marked: list[bool]) -> list[bool]:
        """Whether a node or one above it is marked."""
        marked = list(marked)
        for node in range(1, len(marked)):
            marked[node] = marked[node] or marked[self.parents[node]]
        return marked


@dataclass
class _Block:
    path: int  # its tag path's node
    doubt: int  # the innermost element around it that may not be content
    text: str
    linked: bool  # whether most of it is links


def _kind(tag: str, names: list[str]) -> int:
    if tag in NOT_CONTENT:
        return _HIDDEN
    if tag in ("html", "body", "article", "main"):
        return _OPEN
    names = [name for name in names if not _DESCRIBES.fullmatch(name)]
    if any(map(_IS_NOT_CONTENT.fullmatch, names)):
        return _HIDDEN
    return _DOUBTFUL if tag == "form" or any(map(_MAY_BE_NOT_CONTENT.fullmatch, names)) else _OPEN


class _Page(HTMLParser):
    """Collects a page's blocks of text."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.paths, self.doubts = _Tree(), _Tree()
        self.known: dict[tuple[int, str], int] = {}
        self.tags: list[str] = []
        self.open: list[tuple[int, int, bool]] = [(0, 0, False)]  # path, doubtful element, and whether text is hidden
        self.blocks: list[_Block] = []
        self.text: list[str] = []
        self.link_size = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        path, doubt, hidden = self.open[-1]
        if text and not hidden:
            self.blocks.append(_Block(path, doubt, text, 2 * self.link_size > len(text)))
        self.text.clear()
        self.link_size = 0

    def _close(self, index: int) -> None:
        if any(tag not in INLINE for tag in self.tags[index:]) or self.open[-1][1:] != self.open[index][1:]:
            self.end_block()
        del self.tags[index:], self.open[index + 1 :]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            if tag in ("br", "hr"):
                self.text.append(" ")
            return
        ended = _ENDED_BY.get(tag) or ({"p"} if tag in _ENDS_PARAGRAPH else set())
        for index in range(len(self.tags) - 1, -1, -1):
            if self.tags[index] in ended:
                self._close(index)
                break
            if self.tags[index] not in INLINE and self.tags[index] not in ("td", "th"):
                break
        names = " ".join(value for name, value in attrs if name in ("class", "id", "role") and value)
        kind = _kind(tag, names.split())
        if tag not in INLINE or kind != _OPEN:
            self.end_block()
        path, doubt, hidden = self.open[-1]
        if tag not in INLINE:
            step = (path, f"{tag}.{names}" if tag in ("div", "section") and names else tag)
            if step not in self.known:
                self.known[step] = self.paths.add(*step)
            path = self.known[step]
        self.tags.append(tag)
        self.open.append((path, self.doubts.add(doubt) if kind == _DOUBTFUL else doubt, hidden or kind == _HIDDEN))

    def handle_endtag(self, tag: str) -> None:
        if tag in self.tags:
            self._close(len(self.tags) - 1 - self.tags[::-1].index(tag))

    def handle_data(self, data: str) -> None:
        self.text.append(data)
        if "a" in self.tags:
            self.link_size += len(data.strip())

    def content(self) -> list[_Block]:
        """The blocks without those in doubtful elements, except where such an element holds most of the text."""
        sizes = self.doubts.sums([(block.doubt, len(block.text)) for block in self.blocks])
        hidden = self.doubts.spread([node > 0 and 2 * size <= sizes[0] for node, size in enumerate(sizes)])
        return [block for block in self.blocks if not hidden[block.doubt]]


def _size(text: str) -> int:
    return min(LONG_BLOCK, len(text) + PUNCTUATION_WEIGHT * len(_PUNCTUATION.findall(text)))


def _scores(paths: _Tree, blocks: list[_Block]) -> list[float]:
    """For each path, the mean ratio of text to blocks over its parts; the root, html and body are no parts."""
    weight, count = paths.sums([(block.path, _size(block.text)) for block in blocks]), paths.sums([(block.path, 1) for block in blocks])
    total, parts = [0.0] * len(weight), [0] * len(weight)
    for node in range(1, len(weight)):
        above, counts = paths.parents[node], paths.labels[node] not in ("html", "body")
        total[node], parts[node] = total[above] + counts * weight[node] / max(1, count[node]), parts[above] + counts
    return [own / number if number else weight[0] / max(1, count[0]) for own, number in zip(total, parts)]


def _in_article(paths: _Tree, blocks: list[_Block]) -> list[bool]:
    """Which blocks lie in the element around the path with most text. If that is the whole body, the article reaches
    from the first block of the path, with the headings right before it, to the last."""
    sizes = [0] * len(paths.parents)
    for block in blocks:
        sizes[block.path] += _size(block.text)
    main = sizes.index(max(sizes))
    around = paths.parents[main]
    is_element = paths.spread([label not in ("", "html", "body") for label in paths.labels])
    if is_element[around]:
        inside = paths.spread([node == around for node in range(len(sizes))])
        return [inside[block.path] for block in blocks]
    places = [place for place, block in enumerate(blocks) if block.path == main]
    first = places[0] if places else 0
    while first and paths.labels[blocks[first - 1].path] in _HEADINGS:
        first -= 1
    return [first <= place <= places[-1] for place in range(len(blocks))]


def main_text(html: str) -> str:
    """The main text of one page: its blocks in page order, joined by one space, with single spaces inside. Markup
    that is not closed, nested wrongly or absent is read as browsers do; an empty page has an empty text."""
    page = _Page()
    page.feed(html)
    page.close()
    page.end_block()
    blocks = page.content()
    scores = _scores(page.paths, blocks)
    least = MIN_SCORE * max((scores[block.path] for block in blocks), default=0)
    inside = _in_article(page.paths, blocks)
    return " ".join(block.text for block, own in zip(blocks, inside) if scores[block.path] >= least or own and not block.linked)


def main_text_of(html: Column | str) -> Column:
    """:func:`main_text` for a column of whole pages; a null page has an empty text."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py() or "") for page in pages], pa.string())

    return extract(html)
