"""Extract visible text from HTML with text-browser layout: block spacing, list markers and aligned tables."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import zip_longest
from string import ascii_lowercase
from typing import NamedTuple
from unicodedata import combining, east_asian_width

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shiftledger.llm.frames import map_chunks, null_to_empty, repartition_if_small
from shiftledger.llm.html_style import Cascade, SelectorMatches
from shiftledger.llm.html_tree import (
    BLOCKS,
    CELLS,
    HEADINGS,
    LISTS,
    ROW_GROUPS,
    Element,
    HtmlTree,
)

# Tags grouped by layout behavior: not rendered, whitespace preserved, surrounded by blank lines, and
# starting a new line without a margin.
_NON_RENDERED_TAGS = frozenset(
    "audio canvas datalist defs desc metadata object rp template video".split()
)
_PREFORMATTED_TAGS = frozenset("listing pre textarea xmp".split())
_MARGIN_TAGS = (
    HEADINGS
    | LISTS
    | _PREFORMATTED_TAGS
    | frozenset("blockquote dl figure hr p table".split())
)
_LINE_BREAK_TAGS = BLOCKS | CELLS | frozenset("caption option tr".split())
_BLOCK_DISPLAYS = ("block", "flex", "flow-root", "grid", "list-item", "table")
_INHERIT_KEYWORDS = ("inherit", "unset")
_INDENTS = {"blockquote": "> ", "dd": "    "}
# Roman numerals mapped to their values, in descending order.
_ROMAN_NUMERALS = dict(
    m=1000, cm=900, d=500, cd=400, c=100, xc=90, l=50, xl=40, x=10, ix=9, v=5, iv=4, i=1
)
_COLUMN_GAP = 2
# Cap table padding so it cannot dominate the output: wider cells overflow, and extra columns are left unaligned.
_MAX_COLUMN_WIDTH = 80
_MAX_ALIGNED_COLUMNS = 64

_COLLAPSIBLE_SPACES = re.compile(r"  +")


def extract_text(pages_df: DataFrame) -> DataFrame:
    """Return one row per input row with `page_id`, `url`, a nullable `title` and the visible `text`.

    Excludes scripts, styles, comments, templates, fallback content, closed dialogs and details, and anything hidden
    by the `hidden` attribute, an inline style or the page's embedded stylesheets. Navigation and footers are visible,
    so they are kept. A hidden body is also kept, because pages only hide it until their scripts have run.

    Null or empty HTML produces empty text. Pages are never truncated by length or depth, and malformed markup is
    repaired rather than rejected; for duplicate attributes, the first value is used. Null and duplicate IDs and URLs
    are passed through, an empty input returns no rows, and other columns are ignored.
    """

    def extract_batch(batch: pa.RecordBatch) -> list:
        titles, texts = zip(
            *(
                render(html.decode(errors="replace"))
                for html in batch["html"].to_pylist()
            )
        )
        return [batch["page_id"], batch["url"], list(titles), list(texts)]

    html = null_to_empty(col("html")).cast("binary").alias("html")
    df = repartition_if_small(
        pages_df.select(col("page_id").cast("long"), col("url").cast("string"), html),
        "page_id",
    )
    return map_chunks(
        df,
        extract_batch,
        "page_id long, url string, title string, text string",
        sized_by="html",
    )


def render(html: str) -> tuple[str | None, str]:
    """Return the title and visible text of one page."""
    tree = HtmlTree(html)
    cascade = Cascade(tree.style_elements)
    matches = SelectorMatches()
    for element in (tree.html, tree.root):
        _, matches = cascade.style(element, matches)
    return tree.title, "\n".join(
        _Layout(cascade).lines(tree.root, _InheritedState(matches))
    )


@dataclass
class _ListNumbering:
    """Counter for an ordered list: the next item's `number`, the `step` between items and the numeral `style`."""

    number: int
    step: int
    style: str

    def next_marker(self, item: Element) -> str:
        number = _get_int_attribute(item, "value", self.number)
        self.number = number + self.step
        return f"{_format_numeral(number, item.attributes.get('type', self.style))}. "


class _InheritedState(NamedTuple):
    """Layout state inherited by an element's children. `numbering` is the enclosing ordered list's counter."""

    matches: SelectorMatches
    visible: bool = True
    preformatted: bool = False
    in_list: bool = False
    numbering: _ListNumbering | None = None


class _TextFlow:
    """Accumulates inline text and blocks into lines, collapsing adjacent margins."""

    def __init__(self):
        self.lines: list[str] = []
        self._pieces: list[str] = []
        self._margin = False

    def write(self, text: str, preformatted: bool) -> None:
        if preformatted:
            *complete_lines, text = text.split("\n")
            for line in complete_lines:
                self._pieces.append(line)
                self.break_line()
        else:
            text = text.replace("\n", " ").replace("\t", " ").replace("\f", " ")
            if "  " in text:
                text = _COLLAPSIBLE_SPACES.sub(" ", text)
            if not self._pieces or self._pieces[-1].endswith(" "):
                text = text.lstrip(" ")
        if text:
            self._pieces.append(text)

    def break_line(self) -> None:
        line, self._pieces = "".join(self._pieces).replace("\xa0", " ").rstrip(" "), []
        self.add([line])

    def end_block(self, has_margin: bool = False) -> None:
        if self._pieces:
            self.break_line()
        self._margin |= has_margin

    def add(self, lines: list[str]) -> None:
        if self._margin and lines and lines[0] and self.lines and self.lines[-1]:
            self.lines.append("")
        if lines and (self.lines or lines[0]):
            self.lines += lines
            self._margin = False


class _Layout:
    def __init__(self, cascade: Cascade):
        self._cascade = cascade

    def lines(self, element: Element, state: _InheritedState) -> list[str]:
        """Render an element's children as a standalone block and return its lines."""
        flow = _TextFlow()
        self._place_all(element.children, state, flow)
        flow.end_block()
        while flow.lines and not flow.lines[-1]:
            flow.lines.pop()
        return flow.lines

    def _drawn(
        self, nodes: list, state: _InheritedState
    ) -> Iterator[tuple[Element | str, _InheritedState, str]]:
        """Yield (node, state for its children, `display` value or "") for each node that takes part in layout."""
        for node in nodes:
            if isinstance(node, str):
                yield node, state, ""
                continue
            style, matches = self._cascade.style(node, state.matches)
            is_closed_dialog = node.tag == "dialog" and "open" not in node.attributes
            display = style.get(
                "display",
                "none" if is_closed_dialog or "hidden" in node.attributes else "",
            )
            if display == "none" or node.tag in _NON_RENDERED_TAGS:
                continue
            child_state = (
                state if matches == state.matches else state._replace(matches=matches)
            )
            if (
                visibility := style.get("visibility", "inherit")
            ) not in _INHERIT_KEYWORDS:
                child_state = child_state._replace(
                    visible=visibility not in ("hidden", "collapse")
                )
            white_space = style.get(
                "white-space", "pre" if node.tag in _PREFORMATTED_TAGS else "inherit"
            )
            if white_space not in _INHERIT_KEYWORDS:
                child_state = child_state._replace(
                    preformatted=white_space.startswith(("pre", "break-spaces"))
                )
            yield node, child_state, display

    def _place_all(self, nodes: list, state: _InheritedState, flow: _TextFlow) -> None:
        for node, child_state, display in self._drawn(nodes, state):
            if isinstance(node, str):
                flow.write(
                    node if child_state.visible else " ", child_state.preformatted
                )
            elif node.tag == "br":
                flow.break_line()
            elif display.startswith("inline") and node.tag != "table":
                self._place_all(node.children, child_state, flow)
            elif (
                node.tag in _LINE_BREAK_TAGS
                or node.tag in _MARGIN_TAGS
                or display.startswith(_BLOCK_DISPLAYS)
            ):
                has_margin = node.tag in _MARGIN_TAGS and not (
                    node.tag in LISTS and state.in_list
                )
                flow.end_block(has_margin)
                self._place_block(node, child_state, flow)
                flow.end_block(has_margin)
            else:
                self._place_all(node.children, child_state, flow)

    def _place_block(
        self, block: Element, state: _InheritedState, flow: _TextFlow
    ) -> None:
        if block.tag in LISTS:
            numbering = self._numbering(block, state) if block.tag == "ol" else None
            self._place_all(
                block.children, state._replace(in_list=True, numbering=numbering), flow
            )
        elif block.tag == "li":
            marker = state.numbering.next_marker(block) if state.numbering else "- "
            flow.add(_prefix_lines(self.lines(block, state), marker, " " * len(marker)))
        elif block.tag in _INDENTS:
            flow.add(
                _prefix_lines(
                    self.lines(block, state), _INDENTS[block.tag], _INDENTS[block.tag]
                )
            )
        elif block.tag == "table":
            rows = [[]]
            self._gather_cells(block, state, rows, flow)
            flow.end_block()
            flow.add(_format_table(rows))
        elif block.tag == "details" and "open" not in block.attributes:
            summaries = [
                child
                for child in block.children
                if isinstance(child, Element) and child.tag == "summary"
            ]
            self._place_all(summaries[:1], state, flow)
        else:
            self._place_all(block.children, state, flow)

    def _numbering(
        self, ordered_list: Element, state: _InheritedState
    ) -> _ListNumbering:
        start, step = 1, 1
        if "reversed" in ordered_list.attributes:
            rendered_nodes = self._drawn(ordered_list.children, state)
            start = sum(
                isinstance(node, Element) and node.tag == "li"
                for node, _, _ in rendered_nodes
            )
            step = -1
        return _ListNumbering(
            _get_int_attribute(ordered_list, "start", start),
            step,
            ordered_list.attributes.get("type", "1"),
        )

    def _gather_cells(
        self,
        element: Element,
        state: _InheritedState,
        rows: list[list],
        flow: _TextFlow,
    ) -> None:
        """Append a table's cells to `rows`. Captions and other content outside cells are rendered before the table."""
        for node, child_state, _ in self._drawn(element.children, state):
            tag = "" if isinstance(node, str) else node.tag
            if tag in CELLS:
                spans = (
                    max(_get_int_attribute(node, name, 1), 1)
                    for name in ("colspan", "rowspan")
                )
                rows[-1].append((self.lines(node, child_state), *spans))
            elif tag == "tr" or tag in ROW_GROUPS:
                if tag == "tr":
                    rows.append([])
                self._gather_cells(node, child_state, rows, flow)
            else:
                self._place_all([node], state, flow)


def _format_table(rows: list[list[tuple[list[str], int, int]]]) -> list[str]:
    """Format rows of (lines, colspan, rowspan) cells as column-aligned lines of text."""
    grid, next_free_row = [], {}
    for row_index, row in enumerate(rows):
        grid.append([])
        column = 0
        for lines, colspan, rowspan in row:
            while next_free_row.get(column, 0) > row_index:
                column += 1
            end_column = min(column + colspan, _MAX_ALIGNED_COLUMNS)
            next_free_row |= dict.fromkeys(
                range(column, end_column), row_index + rowspan
            )
            grid[-1].append((column, end_column, lines))
            column = end_column

    offsets = [0] * (_MAX_ALIGNED_COLUMNS + 1)
    for column, end_column, lines in sorted(
        (cell for row in grid for cell in row), key=lambda cell: cell[1]
    ):
        end_offset = (
            offsets[column]
            + min(max(map(_display_width, lines), default=0), _MAX_COLUMN_WIDTH)
            + _COLUMN_GAP
        )
        if column < end_column and end_offset > offsets[end_column]:
            offsets[end_column:] = [end_offset] * (len(offsets) - end_column)

    table_lines = []
    for row in grid:
        for cell_texts in zip_longest(*(lines for _, _, lines in row), fillvalue=""):
            parts, width = [], 0
            for (column, _, _), text in zip(row, cell_texts):
                if text:
                    padding = max(offsets[column] - width, _COLUMN_GAP if parts else 0)
                    parts.append(" " * padding + text)
                    width += padding + _display_width(text)
            table_lines.append("".join(parts))
    return table_lines


def _display_width(text: str) -> int:
    if text.isascii():
        return len(text)
    return sum(
        1 + (east_asian_width(character) in "WF")
        for character in text
        if not combining(character)
    )


def _prefix_lines(
    lines: list[str], initial_prefix: str, subsequent_prefix: str
) -> list[str]:
    return [
        ((subsequent_prefix if index else initial_prefix) + line).rstrip(" ")
        for index, line in enumerate(lines)
    ]


def _format_numeral(number: int, style: str) -> str:
    """Format a number as letters (style `a` or `A`) or Roman numerals (`i` or `I`), falling back to digits."""
    numeral = ""
    if style in ("a", "A"):
        while number > 0:
            number, letter_index = divmod(number - 1, len(ascii_lowercase))
            numeral = ascii_lowercase[letter_index] + numeral
    elif style in ("i", "I") and 0 < number < 4000:
        for symbol, value in _ROMAN_NUMERALS.items():
            count, number = divmod(number, value)
            numeral += symbol * count
    return (numeral.upper() if style.isupper() else numeral) or str(number)


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    value = element.attributes.get(attribute, "").strip()
    return (
        int(value)
        if len(value) < 10 and value.removeprefix("-").isdecimal()
        else default
    )
