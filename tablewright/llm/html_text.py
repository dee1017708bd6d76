"""Extract the visible text from HTML pages, using a layout similar to a text-mode browser's."""

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tablewright.llm.html_tree import (
    BLOCK_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    ROW_GROUP_TAGS,
    Element,
    parse_visible_tree,
)
from tablewright.llm.tasks import map_texts
from tablewright.runtime.sizes import repartition_for_parallelism

# Tags that browsers render with margins or preserved whitespace, and CSS values with similar effects.
_MARGIN_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | {"blockquote", "dl", "figure", "hr", "listing", "p", "pre", "table", "xmp"}
)
_PREFORMATTED_TAGS = frozenset({"listing", "pre", "textarea", "xmp"})
_BLOCK_DISPLAYS = frozenset(
    {"block", "flex", "grid", "list-item", "table", "table-row"}
)
_PRESERVE_WHITESPACE_STYLES = frozenset({"break-spaces", "pre", "pre-wrap"})

_COLLAPSIBLE_WHITESPACE = re.compile(r" [ \t\n\f]+|[\t\n\f][ \t\n\f]*")
_SMALL_NUMBER = re.compile(r"\s*([+-]?[0-9]{1,9})")

# Padding limits that keep the output size proportional to the input. Exceeding them never truncates text.
_MAX_INDENT = 80
_MAX_COLUMN_WIDTH = 80
_MAX_CELL_SPAN = 64

# Each render generator yields generators for its children, so arbitrarily deep nesting needs no recursion.
RenderSteps = Iterator["Steps"]


def extract_text(pages: DataFrame) -> DataFrame:
    """Replace the ``html`` column with a ``text`` column containing each page's visible text.

    Paragraphs are separated by blank lines and other blocks by line breaks. List items are indented
    after their bullets or numbers, and table cells are aligned in columns. Inline styles are applied,
    but stylesheets and scripts are not evaluated. Malformed markup is repaired, a null or empty page
    produces an empty string, and the row count is preserved.
    """
    return (
        repartition_for_parallelism(pages)
        .withColumn("text", visible_text(col("html")))
        .drop("html")
    )


def visible_text(html: Column) -> Column:
    """Render an HTML column as plain text. See ``extract_text`` for the layout rules."""
    return map_texts(
        html,
        lambda pages: pa.array(map(render, pages.to_pylist()), pa.string()),
        "string",
    )


def render(markup: str) -> str:
    """Render a single HTML page as plain text."""
    buffer = _TextBuffer()
    stack = [_render_element(parse_visible_tree(markup), buffer, False)]
    while stack:
        if (child_steps := next(stack[-1], None)) is None:
            stack.pop()
        else:
            stack.append(child_steps)
    return "\n".join(buffer.lines())


class _TextBuffer:
    """Output buffer that defers spaces and line breaks until more text is written."""

    def __init__(self) -> None:
        self.indent = 0
        self.open_lists = 0
        self.markers = ""
        self._parts: list[str] = []
        self._owed_line_ends = 0
        self._owes_space = False

    def part_blocks(self, line_breaks: int) -> None:
        self._owed_line_ends = max(self._owed_line_ends, line_breaks)

    def break_line(self) -> None:
        self._owed_line_ends += 1

    def write(self, text: str) -> None:
        if "  " in text or "\n" in text or "\t" in text or "\f" in text:
            text = _COLLAPSIBLE_WHITESPACE.sub(" ", text)
        self._owes_space |= text.startswith(" ")
        self._put(text.strip(" "))
        self._owes_space |= text.endswith(" ")

    def write_verbatim(self, text: str) -> None:
        first_line, *remaining_lines = text.split("\n")
        self._put(first_line)
        for line in remaining_lines:
            self.break_line()
            self._put(line)

    def lines(self) -> list[str]:
        text = "\n".join(
            line.rstrip()
            for line in "".join(self._parts).replace("\xa0", " ").split("\n")
        )
        return text.strip("\n").split("\n")

    def _put(self, text: str) -> None:
        if not text:
            return
        if self._owed_line_ends or not self._parts:
            self._parts.append(
                "\n" * self._owed_line_ends
                + self.markers.rjust(min(self.indent, _MAX_INDENT))
            )
        elif self._owes_space:
            self._parts.append(" ")
        self._parts.append(text)
        self.markers, self._owed_line_ends, self._owes_space = "", 0, False


@dataclass(frozen=True)
class _Cell:
    first_column: int
    columns: int
    lines: list[str]


def _render_element(
    element: Element, buffer: _TextBuffer, preserve_whitespace: bool, marker: str = ""
) -> RenderSteps:
    name = element.name
    if "white-space" in element.style:
        preserve_whitespace = (
            element.style["white-space"] in _PRESERVE_WHITESPACE_STYLES
        )
    else:
        preserve_whitespace |= name in _PREFORMATTED_TAGS
    line_breaks = _count_line_breaks(element, buffer)
    indent = 2 if name in ("blockquote", "dd") else len(marker)

    buffer.part_blocks(line_breaks)
    buffer.indent += indent
    buffer.markers += marker
    buffer.open_lists += name in LIST_TAGS
    if name == "br":
        buffer.break_line()
    elif name == "table":
        yield _render_table(element, buffer, preserve_whitespace)
    else:
        yield from _render_children(element, buffer, preserve_whitespace)
    buffer.open_lists -= name in LIST_TAGS
    buffer.markers = buffer.markers.removesuffix(marker)
    buffer.indent -= indent
    buffer.part_blocks(line_breaks)


def _render_children(
    parent: Element, buffer: _TextBuffer, preserve_whitespace: bool
) -> RenderSteps:
    write = buffer.write_verbatim if preserve_whitespace else buffer.write
    item_number = _get_int_attribute(parent, "start", 1)
    for index, child in enumerate(parent.children):
        if isinstance(child, str):
            text = (
                child.removeprefix("\n")
                if index == 0 and parent.name in _PREFORMATTED_TAGS
                else child
            )
            write(text)
        elif child.name == "li" and _count_line_breaks(child, buffer):
            item_number = _get_int_attribute(child, "value", item_number)
            yield _render_element(
                child,
                buffer,
                preserve_whitespace,
                f"{item_number}. " if parent.name == "ol" else "- ",
            )
            item_number += 1
        else:
            yield _render_element(child, buffer, preserve_whitespace)


def _count_line_breaks(element: Element, buffer: _TextBuffer) -> int:
    """Return the number of line breaks around an element: 0 if inline, 1 for a block, 2 for a block with margins."""
    name = element.name
    display = element.style.get("display", "")
    if display.startswith("inline") and name != "table":
        return 0
    if name in _MARGIN_TAGS:
        return 1 if name in LIST_TAGS and buffer.open_lists else 2
    return int(
        name in BLOCK_TAGS
        or name in ("caption", "option")
        or display in _BLOCK_DISPLAYS
    )


def _render_table(
    table: Element, buffer: _TextBuffer, preserve_whitespace: bool
) -> RenderSteps:
    rows, non_row_content = [], Element("div")
    for child in table.children:
        if isinstance(child, Element) and child.name in ROW_GROUP_TAGS:
            rows += child.children
        else:
            (
                rows
                if isinstance(child, Element) and child.name == "tr"
                else non_row_content.children
            ).append(child)
    yield _render_element(non_row_content, buffer, False)

    grid: list[list[_Cell]] = []
    next_free_row: dict[int, int] = {}
    for row_index, row in enumerate(rows):
        grid.append([])
        column = 0
        for cell in row.children:
            while next_free_row.get(column, 0) > row_index:
                column += 1
            yield _render_element(
                cell, cell_buffer := _TextBuffer(), preserve_whitespace
            )
            colspan = min(
                max(_get_int_attribute(cell, "colspan", 1), 1), _MAX_CELL_SPAN
            )
            grid[-1].append(_Cell(column, colspan, cell_buffer.lines()))
            next_free_row |= dict.fromkeys(
                range(column, column + colspan),
                row_index + _get_int_attribute(cell, "rowspan", 1),
            )
            column += colspan
    buffer.write_verbatim("\n".join(_format_table_lines(grid)))


def _format_table_lines(grid: list[list[_Cell]]) -> Iterator[str]:
    """Yield a table's lines with two spaces between columns. An overflowing cell shifts the next one to the right."""
    grid = [
        non_empty_cells
        for row in grid
        if (non_empty_cells := [cell for cell in row if cell.lines != [""]])
    ]
    cells = sorted(
        (cell for row in grid for cell in row), key=lambda cell: cell.columns
    )
    widths = [0] * max((cell.first_column + cell.columns for cell in cells), default=0)
    for cell in cells:
        end = cell.first_column + cell.columns
        required_width = (
            min(max(map(_display_width, cell.lines)), _MAX_COLUMN_WIDTH) + 2
        )
        widths[end - 1] += max(0, required_width - sum(widths[cell.first_column : end]))
    column_offsets = list(accumulate(widths, initial=0))
    for row in grid:
        height = max(len(cell.lines) for cell in row)
        lines = [[] for _ in range(height)]
        line_widths = [0] * height
        for cell in row:
            for line_index, text in enumerate(cell.lines):
                padding = max(
                    column_offsets[cell.first_column] - line_widths[line_index],
                    2 if line_widths[line_index] else 0,
                )
                lines[line_index].append(" " * padding + text)
                line_widths[line_index] += padding + _display_width(text)
        yield from map("".join, lines)


def _display_width(text: str) -> int:
    """Return the monospace display width, counting wide East Asian characters as 2 and combining marks as 0."""
    if text.isascii():
        return len(text)
    return sum(
        1 + (unicodedata.east_asian_width(char) in "WF")
        for char in text
        if not unicodedata.combining(char)
    )


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = attribute in element.attributes and _SMALL_NUMBER.match(
        element.attributes[attribute]
    )
    return int(match[1]) if match else default
