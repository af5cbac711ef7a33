"""Visible text of web pages, laid out roughly as a browser shows it.

A tree builder reads the markup, adding the end tags that authors may leave out and ignoring
those that close nothing. A walk over the tree then writes every visible text: blocks on lines
of their own with the usual spacing, list items with bullets or numbers, preformatted text as it
stands, and the cells of data tables aligned in columns. Hidden elements (by element kind,
``hidden`` attribute or inline style) are left out, and nothing else is: menus and footers stay.

* Null and empty pages give an empty text; plain text without markup comes back as it is.
* A table with a cell of several lines is a layout table: its cells follow one another as blocks.
* A cell wider than ``WIDEST_COLUMN`` doesn't widen its column, so padding stays small.
* Both steps use explicit stacks, so deep nesting is no danger, and run page by page.
"""

from __future__ import annotations

import re
from html import unescape

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlake.sources.raw import read_table

WIDEST_COLUMN = 40
MOST_COLUMNS = 1000  # the limit that HTML sets for colspan

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+)>|[^<]++|<", re.DOTALL
)
ATTRIBUTE = re.compile(r"([^\s=/\"']+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"']+)))?")
SPACES = re.compile(r"[ \t\n\f\r]+")
NOT_SHOWN = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)", re.IGNORECASE)

words = lambda text: frozenset(text.split())
VOID = words("area base br col embed hr img input link meta param source track wbr")
RAW = words("script style textarea title xmp iframe noembed noframes")
HIDDEN = words("head script style template noscript iframe noembed noframes object audio video canvas svg datalist title")
IN_HEAD = words("base link meta noscript script style template title")
SPACED = words("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure hr")
BLOCK = SPACED | words(
    "address article aside body caption center dd details dialog div dt fieldset figcaption footer form header html "
    "hgroup legend li main menu nav optgroup option search section summary tr tbody thead tfoot td th"
)
ENDS_P = BLOCK - words("html body tr tbody thead tfoot td th caption option optgroup")
ROWS = words("tr tbody thead tfoot")
# A start tag closes the nearest of these that is open, unless one of the barriers comes first.
CLOSES = {
    "li": (words("li"), words("ul ol menu table td th")),
    "dt": (words("dt dd"), words("dl table td th")),
    "dd": (words("dt dd"), words("dl table td th")),
    "option": (words("option"), words("select datalist")),
    "optgroup": (words("option optgroup"), words("select")),
    "td": (words("td th caption"), words("table tr")),
    "th": (words("td th caption"), words("table tr")),
    "tr": (words("tr caption"), words("table")),
    **dict.fromkeys(("tbody", "thead", "tfoot"), (words("tbody thead tfoot tr caption"), words("table"))),
}
BARRIER = words("table td th caption template object button")


class Node:
    """An element: its tag, attributes as written, and children (nodes and texts)."""

    __slots__ = ("tag", "written", "children")

    def __init__(self, tag: str, written: str = "") -> None:
        self.tag, self.written, self.children = tag, written, []

    def attribute(self, name: str) -> str | None:
        for found in ATTRIBUTE.finditer(self.written):
            if found[1].lower() == name:
                return unescape(found[2] or found[3] or found[4] or "")
        return None

    def number(self, name: str, most: int = MOST_COLUMNS) -> int:
        value = (self.attribute(name) or "").strip() if name in self.written.lower() else ""
        return min(max(int(value), 1), most) if value.isascii() and value[:9].isdigit() and len(value) < 9 else 1

    def shown(self) -> bool:
        if self.tag in HIDDEN:
            return False
        if not self.written or ("hidden" not in (low := self.written.lower()) and "style" not in low):
            return True
        return self.attribute("hidden") is None and not NOT_SHOWN.search(self.attribute("style") or "")


def close(open_nodes: list[Node], tags: frozenset[str], barrier: frozenset[str]) -> None:
    """End the outermost open element of ``tags`` above the nearest barrier, with all inside it."""
    found = 0
    for i in range(len(open_nodes) - 1, 0, -1):
        if open_nodes[i].tag in barrier:
            break
        if open_nodes[i].tag in tags:
            found = i
            if open_nodes[i].tag not in ROWS:
                break
    if found:
        del open_nodes[found:]


def build_tree(html: str) -> Node:
    """The page's elements with implied end tags put in."""
    root = Node("#root")
    open_nodes, at, seen = [root], 0, set()
    while found := TOKEN.match(html, at):
        at = found.end()
        tag = found[2]
        if tag is None:
            text = found[0]
            if not text.startswith(("<!", "<?")):
                if open_nodes[-1].tag == "head" and not text.isspace():
                    open_nodes.pop()
                open_nodes[-1].children.append(unescape(text) if "&" in text else text)
            continue
        tag = tag.lower()
        if found[1]:
            if tag == "br":
                open_nodes[-1].children.append(Node("br"))
            elif tag in seen:
                own = BARRIER if tag not in BARRIER | ROWS else words("table") - {tag}
                close(open_nodes, frozenset((tag,)), own)
            continue
        if open_nodes[-1].tag == "head" and tag not in IN_HEAD:
            open_nodes.pop()
        if tag in ENDS_P and "p" in seen:
            close(open_nodes, words("p"), BARRIER)
        if tag in CLOSES:
            close(open_nodes, *CLOSES[tag])
        node = Node(tag, found[3])
        open_nodes[-1].children.append(node)
        if tag in RAW:
            end = re.compile(rf"</{tag}\b[^>]*>?", re.IGNORECASE).search(html, at)
            text = html[at : end.start() if end else len(html)]
            node.children.append(unescape(text) if tag in ("textarea", "title") else text)
            at = end.end() if end else len(html)
        elif tag not in VOID:
            open_nodes.append(node)
            seen.add(tag)
    return root


class Lines:
    """Text being written: collapses spaces and keeps the largest gap asked for between blocks."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.gap = 0
        self.space = False
        self.mark = ""
        self.indent = ""

    def block(self, gap: int) -> None:
        self.gap, self.space = max(self.gap, gap), False

    def write(self, text: str, kept: bool = False) -> None:
        if not kept:
            text = SPACES.sub(" ", text)
            if text == " ":
                self.space = True
                return
            self.space |= text[:1] == " "
        if not text:
            return
        if self.gap or not self.parts:
            self.parts.append(("\n" * self.gap if self.parts else "") + self.indent + self.mark)
            self.mark = ""
        elif self.space:
            self.parts.append(" ")
        self.parts.append(text.replace("\n", "\n" + self.indent) if kept else text.strip(" "))
        self.gap, self.space = 0, not kept and text[-1] == " "

    def text(self) -> str:
        return "".join(self.parts)


class Table:
    """Cells of an open table, by row, each with the column it starts in."""

    def __init__(self) -> None:
        self.rows: list[list[tuple[int, int, str]]] = []
        self.held: dict[int, int] = {}  # column: rows that a cell from above still takes

    def row(self) -> None:
        self.rows.append([])
        self.held = {c: n - 1 for c, n in self.held.items() if n > 1}

    def cell(self, text: str, columns: int, rows: int) -> None:
        if not self.rows:
            self.row()
        row = self.rows[-1]
        at = row[-1][0] + row[-1][1] if row else 0
        while at in self.held:
            at += 1
        if rows > 1:
            self.held.update(dict.fromkeys(range(at, at + columns), rows))
        row.append((at, columns, text))

    def text(self) -> str:
        rows = [row for row in self.rows if any(text for _, _, text in row)]
        if any("\n" in text for row in rows for _, _, text in row):
            return "\n".join(text for row in rows for _, _, text in row if text)
        widths: dict[int, int] = {}
        for row in rows:
            for at, columns, text in row:
                if columns == 1 and len(text) <= WIDEST_COLUMN:
                    widths[at] = max(widths.get(at, 0), len(text))
        ends = {}
        place = 0
        for column in range(max((at + n for row in rows for at, n, _ in row), default=0)):
            ends[column] = place
            place += widths.get(column, 0) + 2
        lines = []
        for row in rows:
            line = ""
            for at, _, text in row:
                line = (line + "  " if line else "").ljust(ends[at]) + text
            lines.append(line.rstrip())
        return "\n".join(lines)


def render(root: Node) -> str:
    """The visible text below ``root``."""
    out, tables, lists = [Lines()], [], []
    todo: list = [(root, False)]
    preformatted = 0
    while todo:
        node, leaving = todo.pop()
        if isinstance(node, str):
            out[-1].write(node, preformatted > 0)
            continue
        tag = node.tag
        if not leaving:
            if not node.shown():
                continue
            if tag == "br":
                out[-1].write("\n", True) if preformatted else out[-1].block(out[-1].gap + 1)
                continue
            if tag == "table":
                out[-1].block(2)
                tables.append(Table())
            elif tag == "tr" and tables:
                tables[-1].row()
            elif tag in ("td", "th") and tables:
                out.append(Lines())
            elif tag in BLOCK:
                out[-1].block(1 + (tag in SPACED and not (lists and tag in ("ul", "ol"))))
            if tag in ("ul", "ol", "menu"):
                lists.append([tag == "ol", node.number("start", 10**8) if tag == "ol" else 1])
                out[-1].indent += "  " * (len(lists) > 1)
            elif tag == "li":
                out[-1].mark = f"{lists[-1][1]}. " if lists and lists[-1][0] else "- "
                if lists:
                    lists[-1][1] += 1
            preformatted += tag == "pre"
            todo.append((node, True))
            todo.extend((child, False) for child in reversed(node.children))
            continue
        preformatted -= tag == "pre"
        if tag in ("ul", "ol", "menu"):
            lists.pop()
            out[-1].indent = out[-1].indent[2 * (len(lists) > 0) :]
        if tag == "table":
            out[-1].write(tables.pop().text(), True)
            out[-1].block(2)
        elif tag in ("td", "th") and tables:
            tables[-1].cell(out.pop().text(), node.number("colspan"), node.number("rowspan"))
        elif tag in BLOCK and tag != "tr":
            out[-1].mark = "" if tag == "li" else out[-1].mark
            out[-1].block(1 + (tag in SPACED and not (lists and tag in ("ul", "ol"))))
    return out[0].text()


def visible_text(html: str | None) -> str:
    """Visible text of one page."""
    return render(build_tree(html)) if html else ""


def visible_text_column(html: Column) -> Column:
    """Visible text of a column of pages."""

    def texts(pages: pd.Series) -> pd.Series:
        return pd.Series([visible_text(p) for p in pages], dtype="object")

    return F.pandas_udf(texts, "string")(html)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Visible text of every page."""
    pages = read_table(spark, sf_dir, "pages")
    return pages.select("page_id", "url", visible_text_column(F.col("html")).alias("text"))
