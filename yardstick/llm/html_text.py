"""Render web pages as plain text, laid out as a browser would show them."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

VOID = set("area base br col embed hr img input link meta source track wbr".split())
UNSEEN = set("script style template noscript noframes noembed title iframe object canvas audio video datalist".split())
SPACED = set("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure hr".split())
BLOCKS = SPACED | set("""address article aside body caption center dd details dialog div dt fieldset figcaption footer form
    header html legend li main menu nav optgroup option section summary tbody td tfoot th thead tr""".split())
OWN_BOX = set("li dd blockquote td th table caption".split())
# A start tag ends open elements of these kinds, but none beyond the elements named after them.
IMPLIED_ENDS = {
    "li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "option": ("option", "select datalist"),
    "optgroup": ("option optgroup", "select"), "td": ("td th caption", "table"), "th": ("td th caption", "table"),
    "tr": ("tr td th caption", "table"), "tbody": ("tbody thead tfoot tr td th caption", "table"),
    "thead": ("tbody thead tfoot tr td th caption", "table"), "tfoot": ("tbody thead tfoot tr td th caption", "table"),
}
IMPLIED_ENDS = {k: (set(a.split()), set(b.split())) for k, (a, b) in IMPLIED_ENDS.items()}
_PARAGRAPH = ({"p"}, set("table td th caption button".split()))
# Comments, strings and arguments in styles, where colons and semicolons separate nothing.
_OPAQUE = re.compile(r"""/\*.*?(?:\*/|$)|"[^"]*"|'[^']*'|\([^()]*\)""", re.S)
# Parts of SVG that are not drawn where they stand, and those of SVG and MathML that contain HTML.
UNDRAWN = set("defs symbol desc metadata clippath mask marker pattern".split())
HTML_WITHIN = {"svg": set("foreignobject desc title".split()), "math": set("mi mo mn ms mtext".split())}
# Start tags that end all open elements of SVG and MathML around them.
LEAVING = set("""b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img li listing menu
    meta nobr ol p pre ruby s small span strong strike sub sup table tt u ul var""".split())
_SPACES = re.compile(r"[ \t\n\r\f]+")
WIDEST = 60  # characters in a line of a table cell, after which its words go on in the next line
WIDEST_MARGIN = 1000  # spaces before a cell; columns further right are not aligned
DEEPEST = 512  # open elements; browsers too add what is nested deeper to the page without nesting it further


class _Element(NamedTuple):
    """An open element. ``kind`` and ``within`` are "svg", "math" or, for HTML, empty: what the element is
    and what it contains. Its own text shows if it is ``drawn`` and ``visible``; of a ``closed`` one only a summary shows."""

    tag: str = ""
    hides: bool = False
    box: bool = False
    kind: str = ""
    within: str = ""
    drawn: bool = True
    visible: bool = True
    closed: bool = False


_PAGE = _Element()


class _Box:
    """Text lines of one element that is laid out for itself; None stands for a blank line to keep."""

    def __init__(self, tag: str, attributes: dict, visible: bool = True):
        self.tag, self.attributes, self.visible, self.lines, self.line = tag, attributes, visible, [], []
        self.rows, self.spans, self.column, self.number = [], [], 0, None


class PageRenderer(HTMLParser):
    """Keeps the open elements, with ends implied as in browsers, and lays boxes out as they close."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open, self.hidden, self.kept = [], 0, 0
        self.places = defaultdict(list)  # where in ``open`` each tag stands, ascending
        self.boxes = [_Box("", {})]

    def handle_starttag(self, tag, attrs):
        attributes = dict(attrs)
        if tag in LEAVING or tag == "font" and attributes.keys() & {"color", "face", "size"}:
            while self._innermost().within:
                self._end_last()
        if tag in IMPLIED_ENDS:
            self._end_within(*IMPLIED_ENDS[tag])
        if tag in BLOCKS and tag not in ("html", "body"):
            self._end_within(*_PARAGRAPH)
            self._break(self._is_spaced(tag))
        if tag in VOID:
            if tag == "br" and self._shows():
                self._break(False, always=True)
            elif tag == "input" and attributes.get("type", "text").lower() in ("submit", "button", "reset", "text"):
                self.handle_data(f" {attributes.get('value') or ''} ")
            return
        parent = self._innermost()
        kind = tag if tag in ("svg", "math") else parent.within
        display, visibility = _shown_by_style(attributes, kind)
        hides = (tag in UNSEEN or "hidden" in attributes or display == "none" or kind == "svg" and tag in UNDRAWN
                 or visibility == "collapse" and tag in ("tr", "tbody", "thead", "tfoot")
                 or tag == "dialog" and "open" not in attributes or parent.closed and tag != "summary")
        box = tag in OWN_BOX and not (self.hidden or hides) and len(self.open) < DEEPEST
        within = "" if tag in HTML_WITHIN.get(kind, ()) or tag == "annotation-xml" and "html" in (
            attributes.get("encoding") or "").lower() else kind
        drawn = kind != "svg" or tag in ("text", "foreignobject") or tag != "svg" and parent.kind == "svg" and parent.drawn
        visible = visibility in ("visible", "initial") or parent.visible and visibility not in ("hidden", "collapse")
        if kind == "svg" and (tag == "text" or tag == "tspan" and attributes.keys() & {"x", "y"}):
            self._space()  # it has a place of its own
        closed = tag == "details" and "open" not in attributes
        self.places[tag].append(len(self.open))
        self.open.append(_Element(tag, hides, box, kind, within, drawn, visible, closed))
        self.hidden += hides
        self.kept += tag in ("pre", "textarea")
        if tag in ("ol", "ul", "menu"):
            start = attributes.get("start") or ""
            self.boxes[-1].number = (int(start) - 1 if re.fullmatch(r"-?\d{1,9}", start) else 0) if tag == "ol" else None
        if tag == "tr" and self.boxes[-1].tag == "table":
            self._new_row(self.boxes[-1])
        if box:
            self.boxes.append(_Box(tag, attributes, visible))

    def handle_endtag(self, tag):
        if tag == "p" and not self.places["p"]:
            self._break(True)
        elif self.places[tag] and tag not in VOID:
            barrier = set() if tag in ("table", "html", "body", "td", "th", "tr") else {"td", "th", "table"}
            self._end_within({tag}, barrier - {tag}, once=True)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and self._innermost().kind:  # a slash closes nothing in HTML
            self._end_last()

    def handle_data(self, data):
        if not self._shows():
            return
        if self.kept:
            first, *rest = data.replace("\r\n", "\n").split("\n")
            self.boxes[-1].line.append(first.replace(" ", "\xa0"))
            for part in rest:
                self._break(False, always=True)
                self.boxes[-1].line.append(part.replace(" ", "\xa0"))
        else:
            self.boxes[-1].line.append(data)

    def text(self) -> str:
        """The page's text, after ending all elements that are still open."""
        while self.open:
            self._end_last()
        self._break(False)
        return "\n".join(_settled(self.boxes[0].lines))

    def _innermost(self) -> _Element:
        return self.open[-1] if self.open else _PAGE

    def _shows(self) -> bool:
        """Whether text at this place can be seen."""
        element = self._innermost()
        return not self.hidden and element.drawn and element.visible and not element.closed

    def _space(self) -> None:
        if not self.hidden:
            self.boxes[-1].line.append(" ")

    def _is_spaced(self, tag: str) -> bool:
        """Whether blank lines surround the element; lists within list items have none."""
        return tag in SPACED and not (tag in ("ul", "ol") and self.boxes[-1].tag == "li")

    def _end_within(self, ends: set[str], barrier: set[str], once: bool = False) -> None:
        """End the outermost open element (or the innermost, ``once``) of the kinds ``ends`` inside the barrier."""
        floor = max((self.places[t][-1] for t in barrier - ends if self.places[t]), default=-1)
        inside = [places for t in ends if (places := self.places[t]) and places[-1] > floor]
        if inside:
            last = max(p[-1] for p in inside) if once else min(p[bisect_right(p, floor)] for p in inside)
            while len(self.open) > last:
                self._end_last()

    def _end_last(self) -> None:
        tag, hides, box, kind, *_ = self.open.pop()
        self.places[tag].pop()
        if kind == "svg" and tag == "text":
            self._space()
        if tag in BLOCKS:
            self._break(self._is_spaced(tag))
        self.kept -= tag in ("pre", "textarea")
        self.hidden -= hides
        if box:
            self._place(self.boxes.pop())

    def _break(self, blank: bool, always: bool = False) -> None:
        """End the current line; ``blank`` asks for a blank line, ``always`` keeps an empty one."""
        box = self.boxes[-1]
        if self.hidden:
            return
        line = _SPACES.sub(" ", "".join(box.line)).strip(" ").replace("\xa0", " ").rstrip()
        if line or always:
            box.lines.append(line)
        if blank:
            box.lines.append(None)
        box.line = []

    def _place(self, box: _Box) -> None:
        into, lines = self.boxes[-1], _settled(box.lines)
        if box.tag in ("td", "th") and into.tag == "table":
            self._add_cell(into, box.attributes, lines)
        elif box.tag == "table":
            into.lines += [None, *lines, *_aligned(box.rows), None]
        elif box.tag == "li":
            mark = "- "
            if into.number is not None:
                value = box.attributes.get("value") or ""
                into.number = int(value) if re.fullmatch(r"-?\d{1,9}", value) else into.number + 1
                mark = f"{into.number}. "
            if not box.visible:
                mark = " " * len(mark)
            into.lines += [(mark if i == 0 else " " * len(mark)) + x if x or i == 0 else x for i, x in enumerate(lines)]
        else:
            indent = "  " if box.tag in ("dd", "blockquote") else ""
            blank = [None] if box.tag == "blockquote" else []
            into.lines += [*blank, *(indent + x if x else x for x in lines), *blank]

    @staticmethod
    def _new_row(table: _Box) -> None:
        table.rows.append({})
        table.column = 0
        table.spans = [span for span in table.spans if span[2] >= len(table.rows)]

    def _add_cell(self, table: _Box, attributes: dict, lines: list[str]) -> None:
        """Put the cell into the first free columns of its row. ``spans`` holds (first column, end, last row) of cells that
        reach into later rows, neighbours that end together as one."""
        if not table.rows:
            self._new_row(table)
        across, down = (max(1, min(int(v), most)) if re.fullmatch(r"\d{1,9}", v := attributes.get(k) or "") else 1
                        for k, most in (("colspan", 1000), ("rowspan", 65534)))
        number = len(table.rows)
        for first, end, _ in table.spans:
            if first <= table.column < end:
                table.column = end
        table.rows[-1][table.column] = lines
        if down > 1:
            first, end, until = table.column, table.column + across, number + down - 1
            if table.spans and table.spans[-1][1:] == (first, until):
                first = table.spans.pop()[0]
            table.spans = sorted([*table.spans, (first, end, until)])
        table.column += across


def _shown_by_style(attributes: dict, kind: str) -> tuple[str, str]:
    """The values of ``display`` and ``visibility`` that an element states for itself, empty where it states none.

    Of several declarations the last counts, but important ones come first. SVG also has both as attributes."""
    found = {k: ((attributes.get(k) or "").strip().lower() if kind == "svg" else "", False) for k in ("display", "visibility")}
    if style := attributes.get("style"):
        for declaration in _OPAQUE.sub(" ", style).lower().split(";"):
            name, _, value = declaration.partition(":")
            value, _, rank = value.partition("!")
            name, value, important = name.strip(), value.strip(), rank.strip() == "important"
            if name in found and value and important >= found[name][1]:
                found[name] = value, important
    return found["display"][0], found["visibility"][0]


def _settled(lines: list[str | None]) -> list[str]:
    """Lines with each wish for blank lines as one blank line, and none at either end."""
    out: list[str] = []
    for line in lines:
        if line or out and (line == "" or out[-1]):
            out.append(line or "")
    while out and not out[-1]:
        out.pop()
    return out


def _aligned(rows: list[dict[int, list[str]]]) -> list[str]:
    """Table rows (lines by first column) with the cells of a column below each other.

    Words of long cells go on in further lines of the same column; only a single word of over ``WIDEST`` characters
    pushes what follows in its line."""
    rows = [{c: [part for line in lines for part in _wrapped(line)] for c, lines in row.items()} for row in rows]
    widths: dict[int, int] = {}
    for row in rows:
        for column, lines in row.items():
            widths[column] = max([widths.get(column, 0), *(min(len(x), WIDEST) for x in lines)])
    places, at = {}, 0
    for column in sorted(widths):
        places[column] = min(at, WIDEST_MARGIN)
        at += widths[column] + 2 if widths[column] else 0
    out = []
    for row in rows:
        for at in range(max([len(lines) for lines in row.values()], default=0)):
            line = ""
            for column in sorted(row):
                if at < len(row[column]) and (text := row[column][at]):
                    line = (line and line + "  ").ljust(places[column]) + text
            if line:
                out.append(line.rstrip())
    return out


def _wrapped(line: str) -> list[str]:
    """The line in parts of at most ``WIDEST`` characters, cut at spaces; longer words stay whole."""
    parts = []
    while len(line) > WIDEST:
        cut = line.rfind(" ", 1, WIDEST + 1)
        if cut < 1 or not line[:cut].strip():
            cut = line.find(" ", WIDEST)
            if cut < 0:
                break
        parts.append(line[:cut].rstrip())
        line = line[cut + 1:]
    return [*parts, line]


def render(html: str | None) -> str:
    """All visible text of a page; empty for null. Broken markup is read as far as browsers would read it."""
    page = PageRenderer()
    page.feed(html or "")
    page.close()
    return page.text()


def visible_text(html: str) -> Column:
    """``render`` of column ``html``."""

    @F.arrow_udf("string")
    def convert(pages: pa.Array) -> pa.Array:
        return pa.array([render(p) for p in pages.to_pylist()], pa.string())

    return convert(F.col(html))
