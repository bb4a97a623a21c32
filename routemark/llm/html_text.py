"""Render HTML as plain text, preserving the layout of blocks, lists and tables."""

import math
import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate, chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from routemark.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    Element,
    parse,
)
from routemark.llm.text import map_texts

# Browser defaults: tags that are hidden, have vertical margins, or preserve whitespace.
_HIDDEN_TAGS = """audio canvas datalist desc iframe metadata noembed noframes noscript rp script style template title
    video""".split()
_MARGIN_TAGS = (
    HEADING_TAGS | LIST_TAGS | {"blockquote", "dl", "figure", "hr", "p", "pre", "table"}
)
_PREFORMATTED_TAGS = ["listing", "pre", "textarea", "xmp"]
_DEFAULT_DISPLAY = dict.fromkeys(
    BLOCK_TAGS | {"caption", "option", "textarea"}, "block"
) | dict.fromkeys(_HIDDEN_TAGS, "none")
_BLOCK_DISPLAYS = {
    "block",
    "flex",
    "flow-root",
    "grid",
    "list-item",
    "table",
    "table-row",
    "table-cell",
}

# These limits affect layout only and never truncate text. Indentation is capped, oversized cells shift their
# neighbours to the right, and cells of tables nested too deeply are rendered as plain blocks.
_MAX_INDENT = 64
_MAX_COLUMN_WIDTH = 80
_MAX_TABLE_WIDTH = 1000
_MAX_TABLE_DEPTH = 16
_COLUMN_GAP = 2

_COLLAPSIBLE_WHITESPACE = re.compile(r"[\t\n\r\f][ \t\n\r\f]*| [ \t\n\r\f]+")
_DECLARATION = re.compile(
    r"(?<![\w-])(display|visibility|white-space)\s*:\s*([\w-]+)(\s*!\s*important)?"
)
_SIMPLE_SELECTOR = re.compile(r"[.#]?[\w-]+")
_CSS_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
# Inline styles have higher specificity than any selector.
_INLINE_SPECIFICITY = (math.inf,)


def extract_text(pages: DataFrame) -> DataFrame:
    """Replace the ``html`` column with a ``text`` column of each page's visible text; see ``render``.

    Null, empty and fully hidden pages produce an empty string, and malformed markup is repaired. Each row is
    rendered independently from its HTML alone. Other columns pass through, except that an existing ``text`` column
    is overwritten. Empty input returns no rows.
    """
    return pages.withColumn("text", visible_text("html")).drop("html")


def visible_text(html: Column | str) -> Column:
    return map_texts(
        lambda pages: pa.array(map(render, pages.to_pylist()), pa.string()),
        html,
        "string",
    )


def render(html: str) -> str:
    """Return all text that a browser would display, including navigation and footers.

    Blocks start on a new line, and paragraphs, headings, lists and tables are surrounded by blank lines. List items
    get a bullet or number, nested content is indented, and table cells are aligned in columns. An element can be
    hidden by its tag, the ``hidden`` attribute, a closed ``details`` or ``dialog``, or the ``display`` and
    ``visibility`` properties. These are read from inline styles and from stylesheet rules whose selector is any
    combination of a tag, classes and an id.
    """
    root, stylesheets = parse(html)
    buffer = _LineBuffer()
    rules = _parse_style_rules(stylesheets)
    stack = [_render_element(root, _RenderContext(buffer), rules)]
    while stack:
        if child := next(stack[-1], None):
            stack.append(_render_element(*child, rules))
        else:
            stack.pop()
    return "\n".join(buffer.finish())


class _LineBuffer:
    """Accumulates output lines. Blank lines collapse between blocks like CSS margins and are trimmed at both ends."""

    def __init__(self):
        self.indent = 0
        self.markers: list[tuple[int, str]] = []
        self._lines = []
        self._parts = []
        self._n_blank = 0

    def write(self, text: str) -> None:
        text = _COLLAPSIBLE_WHITESPACE.sub(" ", text)
        if not self._parts or self._parts[-1].endswith(" "):
            text = text.lstrip(" ")
        if text:
            self._parts.append(text)

    def write_verbatim(self, text: str) -> None:
        for line_index, line in enumerate(text.split("\n")):
            if line_index:
                self.break_line()
            if line:
                self._parts.append(line)

    def break_line(self) -> None:
        if not self._end_line():
            self._n_blank += 1

    def end_block(self, n_blank: int) -> None:
        self._end_line()
        self._n_blank = max(self._n_blank, n_blank)

    def finish(self) -> list[str]:
        self._end_line()
        return self._lines

    def _end_line(self) -> bool:
        line, self._parts = (
            "".join(self._parts).replace("\xa0", " ").replace("\xad", "").rstrip(" \t"),
            [],
        )
        if line:
            prefix = ""
            for column, marker in self.markers:
                prefix = prefix.ljust(min(column, _MAX_INDENT)) + marker
            self._lines += [""] * self._n_blank if self._lines else []
            self._lines.append(prefix.ljust(min(self.indent, _MAX_INDENT)) + line)
            self.markers, self._n_blank = [], 0
        return bool(line)


class _ListMarkers:
    """Generates the bullet or number for each item in a list."""

    def __init__(self, element: Element):
        self._is_ordered = element.tag == "ol"
        self._step = -1 if "reversed" in element.attributes else 1
        n_items = sum(getattr(child, "tag", "") == "li" for child in element.children)
        self._next = _parse_int_attribute(
            element, "start", 1 if self._step > 0 else n_items
        )

    def marker(self, item: Element) -> str:
        number = _parse_int_attribute(item, "value", self._next)
        self._next = number + self._step
        return f"{number}. " if self._is_ordered else "* "


class _Cell(NamedTuple):
    lines: list[str]
    n_columns: int
    n_rows: int


class _RenderContext(NamedTuple):
    """Inherited rendering state: output buffer, visibility, whitespace mode, and the enclosing list and table."""

    canvas: _LineBuffer
    is_visible: bool = True
    is_verbatim: bool = False
    numbering: _ListMarkers | None = None
    rows: list[list[_Cell]] | None = None
    table_depth: int = 0


def _render_element(
    element: Element, context: _RenderContext, rules: dict[str, dict]
) -> Iterator[tuple[Element, _RenderContext]]:
    """Render an element, yielding each child element and its context for the caller to render in document order."""
    tag = element.tag
    style = _compute_style(element, rules)
    buffer = context.canvas
    if style["display"] == "none":
        return
    is_block = style["display"] in _BLOCK_DISPLAYS or tag == "table" or tag in CELL_TAGS
    n_blank = int(tag in _MARGIN_TAGS and not (tag in LIST_TAGS and context.numbering))
    child_context = _child_context(element, style, context)
    outer_indent = buffer.indent
    if is_block:
        buffer.end_block(n_blank)
        n_markers = len(buffer.markers)
        if tag == "li":
            buffer.markers.append(
                (
                    outer_indent,
                    context.numbering.marker(element) if context.numbering else "* ",
                )
            )
            buffer.indent += len(buffer.markers[-1][1])
        elif tag in ("blockquote", "dd"):
            buffer.indent += 2
    elif tag in BLOCK_TAGS or tag == "button":
        buffer.write(" ")
    if tag == "tr":
        context.rows.append([])

    for child in _visible_children(element):
        if not isinstance(child, str):
            yield child, child_context
        elif not child_context.is_visible:
            child_context.canvas.write(" ")
        elif child_context.is_verbatim:
            child_context.canvas.write_verbatim(child)
        else:
            child_context.canvas.write(child)

    if tag == "br":
        buffer.break_line()
    elif child_context.canvas is not buffer:
        spans = (
            min(max(_parse_int_attribute(element, name, 1), 1), _MAX_TABLE_WIDTH)
            for name in ("colspan", "rowspan")
        )
        context.rows[-1].append(_Cell(child_context.canvas.finish(), *spans))
    elif tag == "table":
        buffer.end_block(0)
        buffer.write_verbatim("\n".join(_render_table_lines(child_context.rows)))
    if is_block:
        buffer.end_block(n_blank)
        buffer.indent = outer_indent
        del buffer.markers[n_markers:]


def _child_context(
    element: Element, style: dict[str, str], context: _RenderContext
) -> _RenderContext:
    if style.get("visibility") in ("visible", "hidden", "collapse"):
        context = context._replace(is_visible=style["visibility"] == "visible")
    if "white-space" in style or element.tag in _PREFORMATTED_TAGS:
        context = context._replace(
            is_verbatim=style.get("white-space", "pre").startswith(("pre", "break"))
        )
    if element.tag in LIST_TAGS:
        return context._replace(numbering=_ListMarkers(element))
    if element.tag in CELL_TAGS and context.table_depth <= _MAX_TABLE_DEPTH:
        return context._replace(canvas=_LineBuffer(), numbering=None)
    return (
        context._replace(rows=[], table_depth=context.table_depth + 1)
        if element.tag == "table"
        else context
    )


def _visible_children(element: Element) -> list:
    tag, attributes, children = element
    if tag == "details" and "open" not in attributes:
        return [child for child in children if getattr(child, "tag", "") == "summary"][
            :1
        ]
    if tag in _PREFORMATTED_TAGS and children and isinstance(children[0], str):
        return [children[0].removeprefix("\n"), *children[1:]]
    return children


def _compute_style(element: Element, rules: dict[str, dict]) -> dict[str, str]:
    """Apply the CSS cascade over the browser defaults, ranking by importance, specificity and then source order."""
    tag, attributes, _ = element
    is_hidden = "hidden" in attributes or (tag == "dialog" and "open" not in attributes)
    style = {"display": "none" if is_hidden else _DEFAULT_DISPLAY.get(tag, "inline")}
    if tag in _HIDDEN_TAGS or not (rules or "style" in attributes):
        return style
    selectors = {
        tag,
        f"#{attributes.get('id', '')}",
        *(f".{name}" for name in attributes.get("class", "").split()),
    }
    matched = [
        entry
        for key in selectors
        for (required, *_), entry in rules.get(key, {}).items()
        if required <= selectors
    ]
    inline = _parse_declarations(attributes.get("style", ""))
    matched += [
        (is_important, _INLINE_SPECIFICITY, name, value)
        for (name, is_important), value in inline.items()
    ]
    return style | {name: value for *_, name, value in sorted(matched)}


def _parse_style_rules(stylesheets: list[str]) -> dict[str, dict]:
    """Index the ranked declarations of each compound selector, such as ``p.ad.wide``, by its last simple selector.

    Only tag, class and id selectors are supported. Rules for ``body`` are skipped, since pages hide it only until
    a script has run.
    """
    rules = defaultdict(dict)
    for source_order, (selectors, body) in enumerate(
        chain.from_iterable(map(_iter_top_level_rules, stylesheets))
    ):
        declarations = _parse_declarations(body)
        for selector in map(str.strip, selectors.split(",")) if declarations else []:
            parts = _SIMPLE_SELECTOR.findall(selector)
            if selector == "".join(parts) and selector.lower() not in ("", "body"):
                parts = [part if part[0] in ".#" else part.lower() for part in parts]
                rank = (
                    selector.count("#"),
                    selector.count("."),
                    len(parts),
                    source_order,
                )
                for (name, is_important), value in declarations.items():
                    rules[parts[-1]][frozenset(parts), name, is_important] = (
                        is_important,
                        rank,
                        name,
                        value,
                    )
    return rules


def _iter_top_level_rules(sheet: str) -> Iterator[tuple[str, str]]:
    """Yield ``(selectors, body)`` for each top-level rule, skipping nested rules such as those inside ``@media``."""
    parts = re.split(r"([{}])", _CSS_COMMENT.sub("", sheet))
    selector_stack = []
    for text, brace in zip(parts[0::2], parts[1::2]):
        if brace == "{":
            selector_stack.append(text.rpartition(";")[2])
        elif len(selector_stack) == 1:
            yield selector_stack.pop(), text
        elif selector_stack:
            selector_stack.pop()


def _parse_declarations(text: str) -> dict[tuple[str, bool], str]:
    """Return the last declared value of each layout property, keyed by ``(name, is_important)``."""
    return {
        (name, bool(important)): value
        for name, value, important in _DECLARATION.findall(text.lower())
    }


def _render_table_lines(rows: list[list[_Cell]]) -> Iterator[str]:
    """Yield a table's lines, with cells left-aligned in columns sized to fit their content."""
    grid = []
    occupied_until = defaultdict(int)
    widths = defaultdict(int)
    for index, row in enumerate(rows):
        grid.append([])
        column = 0
        for cell in row:
            while column < _MAX_TABLE_WIDTH and occupied_until[column] > index:
                column += 1
            columns = range(
                min(column, _MAX_TABLE_WIDTH),
                min(column + cell.n_columns, _MAX_TABLE_WIDTH + 1),
            )
            occupied_until.update(dict.fromkeys(columns, index + cell.n_rows))
            grid[-1] += [(columns, cell.lines)] if cell.lines else []
            column += cell.n_columns
    for columns, lines in sorted(
        (cell for row in grid for cell in row), key=lambda cell: len(cell[0])
    ):
        required_width = (
            min(max(map(_display_width, lines)), _MAX_COLUMN_WIDTH) + _COLUMN_GAP
        )
        widths[columns[-1]] += max(
            0, required_width - sum(widths[column] for column in columns)
        )
    starts = [
        0,
        *accumulate(widths[column] for column in range(max(widths, default=0))),
    ]

    for row in grid:
        line_parts = defaultdict(list)
        line_widths = defaultdict(int)
        for columns, lines in row:
            for index, line in enumerate(lines):
                gap = max(
                    min(starts[columns[0]], _MAX_TABLE_WIDTH) - line_widths[index],
                    _COLUMN_GAP * (index in line_parts),
                )
                line_parts[index].append(" " * gap + line)
                line_widths[index] += gap + _display_width(line)
        yield from map("".join, line_parts.values())


def _display_width(line: str) -> int:
    """Return the monospace width, counting wide East Asian characters as two columns and combining marks as zero."""
    if line.isascii():
        return len(line)
    return sum(
        (
            0
            if unicodedata.combining(char)
            else 1 + (unicodedata.east_asian_width(char) in "WF")
        )
        for char in line
    )


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = (
        re.match(r"\s*(-?[0-9]{1,9})", element.attributes[attribute])
        if attribute in element.attributes
        else None
    )
    return int(match[1]) if match else default
