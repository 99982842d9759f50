"""Visible text of HTML pages, laid out much as a text browser shows it.

A page is read into a tree that supplies the tags HTML lets authors leave out.
Rendering walks the tree: hidden elements give nothing, blocks stand on lines of
their own with the spacing of their kind, list items get markers and indents, and
the cells of a table are aligned in columns, spanning cells included.  Nothing here
calls itself, so pages may nest to any depth and keep all their text and layout.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Generator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript template iframe xmp noembed noframes".split())
HIDDEN = frozenset("head script style template noscript iframe object audio video canvas datalist title".split())
#: All that may stand in a head; text and other tags end it.
IN_HEAD = frozenset("base link meta noframes noscript script style template title".split())
#: Elements of drawings and formulas that describe them and are not shown.
UNSHOWN = frozenset("desc metadata annotation annotation-xml mphantom".split())
#: Elements of formulas whose parts stand in different places, such as above each other.
PARTED = frozenset("mfrac mroot msub msup msubsup munder mover munderover mmultiscripts mtable mtr mlabeledtr".split())
BLOCKS = frozenset(
    "address article aside body blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer"
    " form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol optgroup option p pre section summary"
    " table tbody td tfoot th thead tr ul caption".split()
)
#: Blocks with an empty line before and after.
SPACED = frozenset("blockquote dl figure h1 h2 h3 h4 h5 h6 ol p pre table ul menu dir".split())
#: An opening tag of the key ends the open elements of its value, looking no further than the scope.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu", "dir"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "thead": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "option": ({"option"}, {"select", "datalist"}),
    "optgroup": ({"option", "optgroup"}, {"select"}),
}
#: An end tag looks no further than the open cell or table that it stands in.
CELLS = frozenset("table td th caption".split())
TABLE_PARTS = frozenset("caption thead tbody tfoot tr td th colgroup".split())
#: Lists and quotations nested deeper stay at this indent, so that a text grows no faster than its page.
MAX_INDENTS = 40
#: Quotes hold a value only after "="; a stray one is part of the tag.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*+(?:\"[^\"]*\"|'[^']*')|[^>])*+)(?:>|\Z)", re.S
)
_ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)", re.I)
_SPACE = re.compile(r"[ \t\n\r\f]+")
_LOOK = re.compile(r"hidden|style|start|value|alt|type|display|visibility|span", re.I)


class Node:
    """An element: its name, the attributes that rendering needs, and its children."""

    __slots__ = ("name", "look", "children")

    def __init__(self, name: str, look: dict[str, str]):
        self.name, self.look, self.children = name, look, []


class OpenElements:
    """The elements open at one place of a page, outermost first, with the places of each name."""

    def __init__(self, root: Node):
        self.nodes, self.places = [root], defaultdict(list)

    def add(self, node: Node) -> None:
        self.places[node.name].append(len(self.nodes))
        self.nodes.append(node)

    def innermost(self, names: frozenset[str] | set[str]) -> int:
        """Place of the innermost open element of these names; 0 if there is none."""
        return max((self.places[name][-1] for name in names if self.places.get(name)), default=0)

    def close(self, names: frozenset[str] | set[str], scope: frozenset[str] | set[str]) -> bool:
        """End the innermost element of ``names``, and all inside it, unless one of ``scope`` is open inside it."""
        place = self.innermost(names)
        if place <= self.innermost(scope):
            return False
        while len(self.nodes) > place:
            self.places[self.nodes.pop().name].pop()
        return True

    def text(self, text: str) -> None:
        if self.nodes[-1].name == "head" and _SPACE.sub("", text):
            self.close({"head"}, set())
        self.nodes[-1].children.append(text)

    def drawn(self) -> bool:
        """Whether the place is inside a drawing or formula."""
        return self.innermost({"svg", "math"}) > 0


def parse(html: str) -> Node:
    """Tree of a page.  Broken markup never fails: unknown ends are skipped, open elements end with the page."""
    root = Node("html", {})
    open_, at, size = OpenElements(root), 0, len(html)
    while at < size:
        token = _TOKEN.search(html, at)
        if not token:
            open_.text(html[at:])
            break
        if token.start() > at:
            open_.text(html[at : token.start()])
        at, name = token.end(), token[2]
        if not name:
            continue
        name = name.lower()
        if token[1]:
            edge = set() if name == "table" else {"table"} if name in TABLE_PARTS else CELLS
            if not open_.close({name}, edge) and name == "p":
                open_.nodes[-1].children.append(Node("p", {}))
            continue
        if name == "html":
            continue
        if open_.nodes[-1].name == "head" and name not in IN_HEAD:
            open_.close({"head"}, set())
        if name in BLOCKS and name not in ("td", "th", "tr"):
            open_.close({"p"}, {"td", "th", "li", "div", "table", "body", "blockquote", "section", "article"})
        if name in ENDS:
            open_.close(*ENDS[name])
        look = {}
        if token[3] and (name == "tspan" or _LOOK.search(token[3])):
            look = {a[1].lower(): unescape(a[2] or a[3] or a[4] or "") for a in _ATTRIBUTE.finditer(token[3])}
        if (name in UNSHOWN or look.get("display") == "none" or look.get("visibility") in ("hidden", "collapse")) and open_.drawn():
            look["hidden"] = ""
        node = Node(name, look)
        open_.nodes[-1].children.append(node)
        if name in VOID or token[3].endswith("/") and name not in BLOCKS and (name not in RAW or open_.drawn()):
            continue
        if name in RAW:
            end = re.compile(rf"</{name}\b[^>]*>?", re.I).search(html, at)
            node.children.append(html[at : end.start() if end else size])
            at = end.end() if end else size
            continue
        open_.add(node)
    return root


def _visible(node: Node) -> bool:
    look = node.look
    if node.name in HIDDEN or "hidden" in look or node.name == "input" and look.get("type", "").lower() == "hidden":
        return False
    return not ("style" in look and _INVISIBLE.search(look["style"]))


def width(text: str) -> int:
    """Columns that a line takes up; wide East Asian characters take two, combining marks none."""
    if text.isascii():
        return len(text)
    return sum(0 if unicodedata.combining(c) else 2 if unicodedata.east_asian_width(c) in "WF" else 1 for c in text)


class Page:
    """Lines of rendered text; ``gap`` is the number of empty lines owed before the next text."""

    def __init__(self):
        self.lines: list[str] = []
        self.line: list[str] = []
        self.gap, self.blank = 0, False

    def word(self, text: str, keep: bool = False) -> None:
        if keep:
            first, *more = text.split("\n")
            self._put(first)
            for part in more:
                self.end(True)
                self._put(part)
            return
        text = _SPACE.sub(" ", text)
        if text.startswith(" "):
            self.blank = True
        inner = text.strip(" ")
        if inner:
            self._put((" " if self.blank and self.line else "") + inner)
            self.blank = text.endswith(" ")

    def _put(self, text: str) -> None:
        if text:
            if not self.line and self.gap and self.lines:
                self.lines += [""] * self.gap
            self.gap = self.gap if not text else 0
            self.line.append(text)

    def end(self, force: bool = False) -> None:
        if self.line or force:
            self.lines.append("".join(self.line).rstrip())
        self.line, self.blank = [], False

    def block(self, lines: list[str]) -> None:
        self.end()
        if lines:
            if self.gap and self.lines:
                self.lines += [""] * self.gap
            self.gap = 0
            self.lines += lines


def _result(call: Generator) -> list[str]:
    """What a generator returns that yields other such generators to be given their results."""
    calls, result = [call], None
    while calls:
        try:
            calls.append(calls[-1].send(result))
            result = None
        except StopIteration as done:
            calls.pop()
            result = done.value
    return result


def _lines(node: Node, keep: bool = False, indents: int = 0) -> Generator:
    """Lines of one element, without empty ones at the ends."""
    page = Page()
    work: list = [(child, keep) for child in reversed(node.children)]
    number = int(node.look["start"]) if re.fullmatch(r"-?\d{1,9}", node.look.get("start", "")) else 1
    while work:
        child, kept = work.pop()
        if isinstance(child, int):
            page.end()
            page.gap = max(page.gap, child)
        elif isinstance(child, str):
            page.word(unescape(child), kept)
        elif not _visible(child):
            continue
        elif child.name == "br":
            page.end(True)
        elif child.name == "hr":
            page.block(["---"])
        elif child.name == "img":
            page.word(child.look.get("alt", ""))
        elif child.name == "table":
            page.end()
            page.gap = 1
            page.block((yield _table(child, indents)))
            page.gap = 1
        elif child.name in ("ul", "ol", "menu", "dir", "li", "dd", "blockquote"):
            space = 1 if child.name in SPACED and node.name != "li" else 0
            page.end()
            page.gap = max(page.gap, space)
            mark = "  " if child.name in ("dd", "blockquote") else ""
            if child.name == "li":
                mark = "- "
                if node.name == "ol":
                    number = int(child.look["value"]) if re.fullmatch(r"-?\d{1,9}", child.look.get("value", "")) else number
                    mark, number = f"{number}. ", number + 1
            own = yield _lines(child, kept, indents + bool(mark))
            if mark and own:
                indent = " " * len(mark)
                if child.name == "li":
                    own[0] = mark + own[0]
                elif indents < MAX_INDENTS:
                    own[0] = indent + own[0]
                if indents < MAX_INDENTS:
                    own[1:] = [line and indent + line for line in own[1:]]
            page.block(own)
            page.gap = max(page.gap, space)
        else:
            kept = kept or child.name in ("pre", "textarea")
            space = int(child.name in SPACED) if child.name in BLOCKS else None
            if space is not None:
                page.end()
                page.gap = max(page.gap, space)
                work.append((space, False))
            inner = child.children
            if child.name in PARTED:
                inner = [piece for part in inner for piece in (part, " ")]
            elif child.name == "text" or child.name == "tspan" and not child.look.keys().isdisjoint(("x", "y", "dy")):
                inner = [" ", *inner, " "]
            work += [(piece, kept) for piece in reversed(inner)]
    page.end()
    lines, first = page.lines, 0
    while lines and not lines[-1]:
        lines.pop()
    while first < len(lines) and not lines[first]:
        first += 1
    return lines[first:]


def _span(cell: Node, name: str, most: int) -> int:
    """Rows or columns that a cell takes up; a ``rowspan`` of 0 reaches to the end of its part of the table."""
    digits = re.match(r"\s*(\d{1,6})", cell.look.get(name, ""))
    found = int(digits[1]) if digits else 1
    return min(found or (most if name == "rowspan" else 1), most)


def _table(table: Node, indents: int) -> Generator:
    """Rows of a table with cells padded to their column's width; captions and stray text come first.

    A cell over several columns is as wide as they are together.  The text of one
    over several rows stands in the first, and its place stays empty in the others.
    """
    head, rows, work = Node("div", {}), [], list(reversed(table.children))
    # Last row in which a column is taken by a cell from above, and the column where the next cell goes.
    taken, column = {}, 0
    while work:
        child = work.pop()
        if child is None:
            taken = {}
        elif isinstance(child, str) or child.name not in TABLE_PARTS or child.name == "caption":
            head.children.append(child)
        elif not _visible(child):
            continue
        elif child.name in ("td", "th"):
            rows = rows or [{}]
            while taken.get(column, -1) >= len(rows) - 1:
                column += 1
            end, deep = column + _span(child, "colspan", 1000), _span(child, "rowspan", 65534)
            rows[-1][column] = end, (yield _lines(child, False, indents))
            if deep > 1:
                taken |= dict.fromkeys(range(column, end), len(rows) + deep - 2)
            column = end
        elif child.name == "tr":
            rows.append({})
            column = 0
            work += reversed(child.children)
        else:
            work += [None, *reversed(child.children), None]
    rows = [row for row in rows if any(lines for _, lines in row.values())]
    # Columns in which no cell begins are part of the one before.
    begins = sorted({column for row in rows for column in row})
    rows = [
        [(bisect_left(begins, column), bisect_left(begins, end), lines) for column, (end, lines) in row.items()] for row in rows
    ]
    wide = [0] * len(begins)
    for first, end, lines in sorted((cell for row in rows for cell in row), key=lambda cell: cell[1] - cell[0]):
        lack = max(map(width, lines), default=0) - sum(wide[first:end]) - 3 * (end - first - 1)
        wide[end - 1] += max(lack, 0)
    out = yield _lines(head, False, indents)
    for row in rows:
        for at in range(max(len(lines) for _, _, lines in row)):
            parts, column = [], 0
            for first, end, lines in row:
                parts += [" " * space for space in wide[column:first]]
                text = lines[at] if at < len(lines) else ""
                parts.append(text + " " * (sum(wide[first:end]) + 3 * (end - first - 1) - width(text)))
                column = end
            out.append(" | ".join(parts).rstrip())
    return out


def render(html: str | None) -> str:
    """Visible text of one page; null gives an empty text."""
    return "\n".join(_result(_lines(parse(html or ""))))


def extract_text(pages: DataFrame, html_col: str = "html", name: str = "text") -> DataFrame:
    """Every page with its visible text in column ``name`` instead of its markup.

    A null or empty page has an empty text.  Other columns stay; one already
    called ``name``, in whatever case, is replaced.
    """
    kept = [c for c in pages.columns if c.lower() not in (html_col.lower(), name.lower())]

    def run(batches):
        for batch in batches:
            for low in range(0, batch.num_rows, 200):
                part = batch.slice(low, 200)
                text = pa.array([render(html) for html in part.column(len(kept)).to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([part.column(i) for i in range(len(kept))] + [text], names=[*kept, name])

    schema = pages.select(*kept).schema.add(name, "string")
    return pages.select(*kept, html_col).mapInArrow(run, schema)
