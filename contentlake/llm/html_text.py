"""Visible text of HTML pages, laid out roughly as a browser shows it.

A tree builder closes elements whose end tags HTML lets authors omit, visibility rules drop
what a browser hides, and a renderer separates blocks, numbers lists and aligns table cells.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = frozenset("head script style template noscript title datalist object audio video canvas svg iframe".split())
# What may stand in a head, and elements there that may hold other tags.
IN_HEAD = frozenset("head base link meta title style script noscript template".split())
HEAD_PARTS = {"title", "noscript", "template"}
# Elements that a browser sets apart: with a blank line, or only on lines of their own.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure".split())
BLOCK = SPACED | frozenset("html body div section article aside nav header footer main form fieldset address li dt dd tr caption figcaption hr details summary".split())
# An opening tag closes these open elements, looked for up to the given boundary elements.
IMPLIED_END = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "tbody": ({"thead", "tbody", "tr", "td", "th"}, {"table"}), "tfoot": ({"tbody", "tr", "td", "th"}, {"table"}), "option": ({"option"}, {"select"}),
}
# Elements that only hold parts of a table, and tags that may stand there; anything else moves before the table.
TABLE_FRAME = ("table", "thead", "tbody", "tfoot", "tr")
TABLE_PARTS = frozenset("caption colgroup col thead tbody tfoot tr td th".split())
IN_TABLE = TABLE_PARTS | {"script", "style", "template"}
MOST_COLUMNS, MOST_ROWS = 1000, 65534
INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
BLANKS = re.compile(r"[ \t\n\r\f]+")
CELL_GAP = "  "


def small_number(text: str | None, default: int, most: int = 10**9) -> int:
    """A whole number as an attribute gives it, at most ``most``."""
    return min(int(text), most) if text and len(text) < 19 and text.isdecimal() else default


class Node:
    """An element with its attributes; children are nodes or strings."""

    __slots__ = ("tag", "attrs", "children", "holds_table")

    def __init__(self, tag: str, attrs: dict[str, str | None]):
        self.tag, self.attrs, self.children, self.holds_table = tag, attrs, [], False

    def hidden(self) -> bool:
        return self.tag in HIDDEN or "hidden" in self.attrs or bool(INVISIBLE_STYLE.search(self.attrs.get("style") or ""))

    def shown(self) -> list:
        """The children, but of a closed selection box only the chosen option: the last one marked, or else the first."""
        if self.tag != "select" or "multiple" in self.attrs:
            return self.children
        options = [n for n in elements(self) if n.tag == "option" and not n.hidden()]
        return ([n for n in options if "selected" in n.attrs] or options[:1])[-1:]


class TreeBuilder(HTMLParser):
    """Builds the element tree; stray end tags are ignored, open elements end with the page.

    ``places`` has the depths of the open elements by tag, so no tag searches the whole stack.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("html", {})
        self.open = [self.root]
        self.places: dict[str, list[int]] = defaultdict(list)

    def innermost(self, tags) -> int:
        """Depth of the innermost open element with one of the tags, or 0."""
        return max((self.places[t][-1] for t in tags if self.places[t]), default=0)

    def close_from(self, depth: int) -> None:
        for node in self.open[depth:]:
            self.places[node.tag].pop()
        del self.open[depth:]

    def close_through(self, tags: set[str], boundary: set[str]) -> None:
        """Close the outermost open element with one of the tags, looking out to a boundary."""
        border = self.innermost(boundary)
        found = [self.places[t][i] for t in tags if (i := bisect_right(self.places[t], border)) < len(self.places[t])]
        if found:
            self.close_from(min(found))

    def add(self, child: Node | str) -> None:
        """Put a child into the open element, or before the table if it may not stand between its cells."""
        table = self.places["table"][-1] if self.places["table"] else 0
        loose = child.tag not in IN_TABLE if isinstance(child, Node) else BLANKS.sub("", child)
        if table and self.open[-1].tag in TABLE_FRAME and loose:
            self.open[table - 1].children.insert(-1, child)
        else:
            self.open[-1].children.append(child)

    def handle_starttag(self, tag, attrs):
        if tag in BLOCK:
            self.close_through({"p"}, {"td", "th", "li", "div", "table", "button"})
        if tag in ("body", "div", "p", "main", "article"):
            self.close_through({"head"}, set())
        elif tag not in IN_HEAD:
            self.close_through({"head"}, HEAD_PARTS)
        if tag in IMPLIED_END:
            self.close_through(*IMPLIED_END[tag])
        if tag in TABLE_PARTS and (frame := self.innermost(TABLE_FRAME)):
            self.close_from(frame + 1)
            if tag in ("td", "th") and self.open[-1].tag != "tr":
                self.handle_starttag("tr", [])
        node = Node(tag, dict(attrs))
        if tag == "table" and self.places["table"] and self.open[-1].tag not in TABLE_FRAME:
            self.open[self.places["table"][-1]].holds_table = True
        self.add(node)
        if tag not in VOID:
            self.places[tag].append(len(self.open))
            self.open.append(node)

    def parse_marked_section(self, i, report=1):
        """``<![...>`` is no more than a comment in HTML."""
        return self.rawdata.find(">", i) + 1 or -1

    def up_to_end(self, found: int, start: int, closes: bool = True) -> int:
        """Where to read on: the parser gets whole pages, so what it finds unfinished (-1) will never be closed."""
        return found if found >= 0 else closes and self.rawdata.find(">", start) + 1 or len(self.rawdata)

    def parse_starttag(self, i):
        return self.up_to_end(super().parse_starttag(i), i)

    def parse_endtag(self, i):
        return self.up_to_end(super().parse_endtag(i), i)

    def parse_pi(self, i):
        return self.up_to_end(super().parse_pi(i), i)

    def parse_html_declaration(self, i):
        return self.up_to_end(super().parse_html_declaration(i), i)

    def parse_comment(self, i, report=1):
        return self.up_to_end(super().parse_comment(i, report), i, closes=False)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if self.places[tag]:
            self.close_from(self.places[tag][-1])

    def handle_data(self, data):
        if self.open[-1].tag == "head" and BLANKS.sub("", data):
            self.close_from(len(self.open) - 1)
        self.add(data)


class Renderer:
    """Collects lines; blocks ask for line breaks, which never pile up."""

    def __init__(self):
        self.lines: list[str] = []
        self.line: list[str] = []
        self.blank_before = False

    def text(self, data: str) -> None:
        data = BLANKS.sub(" ", data)
        if not self.line or self.line[-1].endswith(" "):
            data = data.lstrip(" ")
        if data:
            self.line.append(data)

    def next_cell(self) -> None:
        """Set what follows on this line apart from what precedes it."""
        if self.line:
            self.line.append(CELL_GAP[self.line[-1].endswith(" ") :])

    def end_line(self, spaced: bool = False) -> None:
        line = "".join(self.line).rstrip()
        if line:
            if self.blank_before and self.lines:
                self.lines.append("")
            self.lines.append(line)
            self.blank_before = False
        self.line = []
        self.blank_before |= spaced

    def raw(self, lines: list[str]) -> None:
        """Lines whose inner spacing is kept."""
        for line in lines:
            self.line = [line]
            self.end_line()

    def result(self) -> str:
        self.end_line()
        return "\n".join(self.lines)


def render(top: Node, out: Renderer) -> None:
    """Write a node's visible text. Works with a stack of its own, so depth has no limit."""
    stack: list = [top]
    while stack:
        item = stack.pop()
        if callable(item):
            item()
        elif isinstance(item, str):
            out.text(item)
        elif item.hidden():
            continue
        elif item.tag == "br":
            out.end_line()
        elif item.tag == "img":
            out.text(item.attrs.get("alt") or "")
        elif item.tag == "pre":
            out.end_line(spaced=True)
            out.raw(plain_text(item).strip("\n").split("\n"))
            out.end_line(spaced=True)
        elif item.tag == "table" and not item.holds_table:
            out.end_line(spaced=True)
            out.raw(table_lines(item))
            out.end_line(spaced=True)
        else:
            block, spaced = item.tag in BLOCK, item.tag in SPACED
            if block:
                out.end_line(spaced)
                stack.append(lambda spaced=spaced: out.end_line(spaced))
            if item.tag in ("td", "th"):
                out.next_cell()
            children = item.shown()
            if item.tag in ("ul", "ol"):
                children = marked_items(item)
            stack.extend(reversed(children))


def marked_items(items: Node) -> list:
    """A list's children, each item's text preceded by its bullet or number."""
    number, children = small_number(items.attrs.get("start"), 1), []
    for child in items.children:
        if isinstance(child, Node) and child.tag == "li" and not child.hidden():
            marked = Node("li", child.attrs)
            marked.children = [f"{number}. " if items.tag == "ol" else "- ", *child.children]
            number, child = number + 1, marked
        children.append(child)
    return children


def elements(top: Node) -> Iterator[Node]:
    """All elements below a node, in document order."""
    stack = [c for c in reversed(top.children) if isinstance(c, Node)]
    while stack:
        node = stack.pop()
        yield node
        stack.extend(c for c in reversed(node.children) if isinstance(c, Node))


def plain_text(top: Node) -> str:
    """Text below a node as written, for preformatted blocks."""
    parts, stack = [], [top]
    while stack:
        item = stack.pop()
        if isinstance(item, str):
            parts.append(item)
        elif item.tag == "br":
            parts.append("\n")
        elif not item.hidden():
            stack.extend(reversed(item.shown()))
    return "".join(parts)


def table_lines(table: Node) -> list[str]:
    """One line per table row; every cell starts where its column does, also beside cells that span several."""
    rows, captions, taken = [], [], {}
    for node in visible_parts(table, {"tr", "caption"}):
        if node.tag == "caption":
            captions.append(cell_text(node))
            continue
        row, column = [], 0
        for cell in visible_parts(node, {"td", "th"}):
            while taken.get(column, 0) > len(rows):
                column += 1
            wide, high = small_number(cell.attrs.get("colspan"), 1, MOST_COLUMNS) or 1, small_number(cell.attrs.get("rowspan"), 1, MOST_ROWS)
            row.append((column, wide, cell_text(cell)))
            if high > 1:
                taken.update(dict.fromkeys(range(column, column + wide), len(rows) + high))
            column += wide
        rows.append(row)
    widths: dict[int, int] = defaultdict(int)
    for row in rows:
        for column, wide, text in row[:-1]:
            if wide == 1:
                widths[column] = max(widths[column], len(text))
    starts, at = {}, 0
    for column in range(max((row[-1][0] for row in rows if row), default=-1) + 1):
        starts[column] = at
        at += widths[column] + len(CELL_GAP)
    return captions + [aligned(row, starts) for row in rows]


def aligned(row: list[tuple[int, int, str]], starts: dict[int, int]) -> str:
    """A row's cells, each at its column's start or after the one before it."""
    parts, length = [], 0
    for column, _, text in row:
        gap = max(starts[column] - length, len(CELL_GAP) if parts else 0)
        parts += [" " * gap, text]
        length += gap + len(text)
    return "".join(parts)


def visible_parts(top: Node, tags: set[str]) -> Iterator[Node]:
    """The nearest visible elements with one of the tags."""
    stack = [c for c in reversed(top.children) if isinstance(c, Node)]
    while stack:
        node = stack.pop()
        if node.hidden():
            continue
        if node.tag in tags:
            yield node
        else:
            stack.extend(c for c in reversed(node.children) if isinstance(c, Node))


def cell_text(cell: Node) -> str:
    out = Renderer()
    inner = Node("span", {})
    inner.children = cell.children
    render(inner, out)
    return " ".join(line for line in out.result().split("\n") if line)


def page_text(html: str | None) -> str:
    """All visible text of a page; null and empty pages give an empty text.

    Of a page that the parser can't read to its end, the text before that place is given.
    """
    if not html:
        return ""
    builder = TreeBuilder()
    try:
        builder.feed(html)
        builder.close()
    except (AssertionError, ValueError):
        pass  # the parser gives up on some malformed markup; what it has read so far stays
    out = Renderer()
    render(builder.root, out)
    return out.result()


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id`` and ``text`` of every page, from its ``html``; one row per input row."""

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"page_id": batch["page_id"], "text": [page_text(h) for h in batch["html"]]})

    return pages.select(F.col("page_id").cast("long"), "html").mapInPandas(extract, "page_id long, text string")
