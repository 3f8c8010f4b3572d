"""Plain-text layout with margins, indentation, list markers and column-aligned tables."""

import re
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from math import inf

_COLUMN_GAP = 2
_WHITE_SPACE = re.compile(r"[\t\n\f][ \t\n\f]*| [ \t\n\f]+")


@dataclass(frozen=True)
class PaddingLimits:
    """Limits on layout padding, so that a very long cell or deep nesting cannot inflate the output size.

    ``column`` caps the width a cell can require of its column, and ``run`` caps the number of consecutive padding
    spaces. Neither limit truncates or merges text.
    """

    column: float = 80
    run: float = 1000


UNBOUNDED = PaddingLimits(inf, inf)


def width_of(text: str) -> int:
    """Return the display width of ``text`` in a monospace font."""
    if text.isascii():
        return len(text)
    return sum(
        1 + (unicodedata.east_asian_width(c) in "WF")
        for c in text
        if not unicodedata.combining(c)
    )


class Canvas:
    """Builds output lines from inline text and block boundaries. Adjacent margins collapse to the largest."""

    def __init__(self, padding: PaddingLimits) -> None:
        self._padding = padding
        self._lines: list[str] = []
        self._parts: list[str] = []
        self._indents = [0]
        self._unshown_markers: list[str] = []
        self._blank_lines = 0

    def write(self, text: str) -> None:
        """Append inline text. Whitespace is collapsed to single spaces and trimmed at line boundaries."""
        text = _WHITE_SPACE.sub(" ", text)
        if not self._parts or self._parts[-1].endswith(" "):
            text = text.removeprefix(" ")
        if text:
            self._parts.append(text)

    def write_verbatim(self, text: str) -> None:
        """Append text, preserving its spaces and line breaks."""
        for line_idx, line in enumerate(text.split("\n")):
            if line_idx:
                self.break_line()
            if line:
                self._parts.append(line)

    def break_line(self) -> None:
        """End the current line, even if it is empty."""
        if not self._flush():
            self._blank_lines += 1

    def margin(self, blank_lines: int) -> None:
        """Flush any pending line and leave at least ``blank_lines`` blank lines before the next."""
        self._flush()
        self._blank_lines = max(self._blank_lines, blank_lines)

    def indent(self, marker: str) -> None:
        """Prefix the next line with ``marker`` and indent later lines by its length until ``dedent`` is called."""
        self._indents.append(self._indents[-1] + len(marker))
        self._unshown_markers.append(marker)

    def dedent(self) -> None:
        """Flush any pending line and remove the innermost indentation level."""
        self._flush()
        del self._indents[-1], self._unshown_markers[-1:]

    def finish(self) -> list[str]:
        """Flush and return all lines, without leading or trailing blank lines."""
        self._flush()
        return self._lines

    def _flush(self) -> bool:
        line = "".join(self._parts).rstrip().replace("\N{NO-BREAK SPACE}", " ")
        self._parts.clear()
        if line:
            indentation = " " * min(
                self._indents[-len(self._unshown_markers) - 1], self._padding.run
            )
            self._lines += [""] * (self._blank_lines if self._lines else 0)
            self._lines.append("".join([indentation, *self._unshown_markers, line]))
            self._unshown_markers, self._blank_lines = [], 0
        return bool(line)


@dataclass(slots=True)
class Cell:
    """A table cell with its text ``lines``, colspan (``columns``), rowspan (``rows``) and alignment."""

    lines: list[str]
    columns: int = 1
    rows: int = 1
    align: str = "left"


def _compute_start_columns(
    rows: Sequence[Sequence[Cell]], column_limit: float
) -> list[list[int]]:
    """Return each cell's start column, accounting for cells to its left and rowspans from earlier rows."""
    spans_by_column: dict[int, tuple[int, int]] = {}
    start_cols = []
    for row_idx, row in enumerate(rows):
        column, row_start_cols = 0, []
        for cell in row:
            while (
                column < column_limit
                and spans_by_column.get(column, (0, 0))[0] > row_idx
            ):
                column += spans_by_column[column][1]
            row_start_cols.append(column)
            spans_by_column[column] = row_idx + cell.rows, cell.columns
            column += cell.columns if column < column_limit else 1
        start_cols.append(row_start_cols)
    return start_cols


def render_table(rows: Sequence[Sequence[Cell]], limits: PaddingLimits) -> list[str]:
    """Render a table with aligned columns. Overflowing text shifts the rest of its row right and is not truncated."""
    start_cols = _compute_start_columns(rows, limits.run)
    positioned_rows = [
        list(zip(cols, row, strict=True))
        for cols, row in zip(start_cols, rows, strict=True)
    ]
    cells = sorted(
        (entry for row in positioned_rows for entry in row),
        key=lambda entry: entry[1].columns,
    )
    widths = [0] * max((col + cell.columns for col, cell in cells), default=0)
    for col, cell in cells:
        if cell.lines:
            required_width = (
                min(max(map(width_of, cell.lines)), limits.column) + _COLUMN_GAP
            )
            widths[col + cell.columns - 1] += max(
                required_width - sum(widths[col : col + cell.columns]), 0
            )
    col_offsets, lines = [0, *accumulate(widths)], []
    for row in positioned_rows:
        height = max((len(cell.lines) for _, cell in row), default=0)
        parts, line_widths = [[] for _ in range(height)], [0] * height
        for col, cell in row:
            for line_idx, line in enumerate(cell.lines):
                slack = max(
                    col_offsets[col + cell.columns]
                    - col_offsets[col]
                    - _COLUMN_GAP
                    - width_of(line),
                    0,
                )
                start = col_offsets[col] + {"right": slack, "center": slack // 2}.get(
                    cell.align, 0
                )
                padding = min(
                    max(
                        start - line_widths[line_idx],
                        _COLUMN_GAP if parts[line_idx] else 0,
                    ),
                    limits.run,
                )
                parts[line_idx].append(" " * padding + line)
                line_widths[line_idx] += padding + width_of(line)
        lines += ["".join(line).rstrip() for line in parts]
    return lines
