"""Extract the visible text of HTML pages, preserving block spacing, list markers and table layout."""

import re
import string
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from keyloom.llm.batches import map_text_batches
from keyloom.llm.columns import text_of, unused_name
from keyloom.llm.html_layout import Canvas, Cell, PaddingLimits, render_table
from keyloom.llm.html_style import Cascade
from keyloom.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    ROW_GROUP_TAGS,
    Element,
    Page,
)

# User-agent style sheet defaults: hidden elements, block elements, margins, indentation and preformatted text.
_HIDDEN_TAGS = frozenset(
    """audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style template title
    video""".split()
)
_BLOCK_TAGS = (
    BLOCK_TAGS
    | ROW_GROUP_TAGS
    | CELL_TAGS
    | {"caption", "legend", "optgroup", "option", "textarea", "tr"}
)
_MARGIN_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | frozenset("blockquote dl figure hr listing p pre table xmp".split())
)
_INDENTS = {"blockquote": "  ", "dd": "  "}
_PREFORMATTED_TAGS = frozenset("listing pre textarea xmp".split())
_BLOCK_DISPLAYS = frozenset(
    "block flex flow-root grid list-item table table-row".split()
)
_ROMAN_NUMERALS = dict(
    m=1000, cm=900, d=500, cd=400, c=100, xc=90, l=50, xl=40, x=10, ix=9, v=5, iv=4, i=1
)

_NUMBER = re.compile(r"\s*(-?[0-9]{1,9})")


class _InheritedStyle(NamedTuple):
    """Style state that children inherit from their parent element."""

    visible: bool = True
    verbatim: bool = False
    in_item: bool = False


# Rendering is trampolined: each generator yields child generators, which must be exhausted before it resumes.
Drawing = Iterator["Drawing"]


def _parse_int_attribute(element: Element, name: str, default: int) -> int:
    return (
        int(match[1])
        if (match := _NUMBER.match(element.attributes.get(name, "")))
        else default
    )


def _format_list_number(number: int, list_type: str) -> str:
    """Format a list item number as digits, letters or Roman numerals, according to the list's ``type`` attribute."""
    if list_type not in ("a", "A", "i", "I") or not 0 < number < 4000:
        return str(number)
    numeral = ""
    if list_type in "iI":
        for letters, value in _ROMAN_NUMERALS.items():
            count, number = divmod(number, value)
            numeral += letters * count
    while number:
        number, letter_idx = divmod(number - 1, 26)
        numeral = string.ascii_lowercase[letter_idx] + numeral
    return numeral.upper() if list_type.isupper() else numeral


def _get_visible_children(element: Element) -> list[Element | str]:
    """Return the element's children, or only the first ``<summary>`` for a closed ``<details>``."""
    if element.tag != "details" or "open" in element.attributes:
        return element.children
    return [
        child
        for child in element.children
        if not isinstance(child, str) and child.tag == "summary"
    ][:1]


class _Renderer:
    def __init__(self, page: Page, padding: PaddingLimits):
        self._cascade = Cascade(page.style_sheets)
        self._padding = padding
        self._list, self._next_number = page.body, 1

    def _enter(
        self, element: Element, inherited: _InheritedStyle
    ) -> tuple[dict[str, str], _InheritedStyle | None]:
        """Return the element's style and the style its children inherit (``None`` if it is not displayed)."""
        tag = element.tag
        attributes = element.attributes
        style = self._cascade.style_of(element)
        hidden_by_default = (
            "hidden" in attributes or tag == "dialog" and "open" not in attributes
        )
        if (
            tag in _HIDDEN_TAGS
            or style.get("display", "none" if hidden_by_default else "") == "none"
        ):
            return style, None
        visible = {"visible": True, "hidden": False, "collapse": False}.get(
            style.get("visibility"), inherited.visible
        )
        verbatim = inherited.verbatim or tag in _PREFORMATTED_TAGS
        if "white-space" in style:
            verbatim = style["white-space"].startswith(("pre", "break"))
        return style, _InheritedStyle(
            visible, verbatim, inherited.in_item or tag == "li"
        )

    def draw_all(
        self, nodes: list[Element | str], canvas: Canvas, inherited: _InheritedStyle
    ) -> Drawing:
        for node in nodes:
            if not isinstance(node, str):
                yield self._draw(node, canvas, inherited)
            elif inherited.visible:
                (canvas.write_verbatim if inherited.verbatim else canvas.write)(node)

    def _draw(
        self, element: Element, canvas: Canvas, inherited: _InheritedStyle
    ) -> Drawing:
        style, child_style = self._enter(element, inherited)
        tag = element.tag
        children = _get_visible_children(element)
        if child_style is None:
            return
        if tag == "br":
            canvas.break_line()
        elif (
            tag != "table"
            and style.get("display", "block" if tag in _BLOCK_TAGS else "")
            not in _BLOCK_DISPLAYS
        ):
            # Separate boxes on the same line with spaces so that their text does not merge.
            sep = (
                [" "]
                if tag in _BLOCK_TAGS
                or tag == "button"
                or style.get("display", "inline") != "inline"
                else []
            )
            yield from self.draw_all(sep + children + sep, canvas, child_style)
        else:
            margin = int(
                tag in _MARGIN_TAGS and not (tag in LIST_TAGS and inherited.in_item)
            )
            canvas.margin(margin)
            canvas.indent(
                self._marker(element) if tag == "li" else _INDENTS.get(tag, "")
            )
            if tag == "table":
                yield self._draw_rows(element, canvas, child_style, rows := [])
                canvas.margin(0)
                canvas.write_verbatim("\n".join(render_table(rows, self._padding)))
            elif tag in LIST_TAGS:
                yield self._draw_list(element, canvas, child_style)
            else:
                yield from self.draw_all(children, canvas, child_style)
            canvas.dedent()
            canvas.margin(margin)

    def _draw_list(
        self, element: Element, canvas: Canvas, inherited: _InheritedStyle
    ) -> Drawing:
        saved_state = self._list, self._next_number
        item_count = sum(
            not isinstance(child, str) and child.tag == "li"
            for child in element.children
        )
        default_start = item_count if "reversed" in element.attributes else 1
        self._list, self._next_number = element, _parse_int_attribute(
            element, "start", default_start
        )
        yield from self.draw_all(element.children, canvas, inherited)
        self._list, self._next_number = saved_state

    def _marker(self, item: Element) -> str:
        if self._list.tag != "ol":
            return "* "
        number = _parse_int_attribute(item, "value", self._next_number)
        self._next_number = number + (-1 if "reversed" in self._list.attributes else 1)
        return (
            f"{_format_list_number(number, self._list.attributes.get('type', '1'))}. "
        )

    def _draw_rows(
        self,
        element: Element,
        canvas: Canvas,
        inherited: _InheritedStyle,
        rows: list[list[Cell]],
    ) -> Drawing:
        """Collect the rows of a table, row group or row into ``rows``.

        Captions and other content outside cells are rendered before the table.
        """
        cells = []
        for node in sorted(
            element.children,
            key=lambda node: not isinstance(node, str) and node.tag == "tfoot",
        ):
            if isinstance(node, str) or node.tag not in CELL_TAGS | ROW_GROUP_TAGS | {
                "tr"
            }:
                yield from self.draw_all([node], canvas, inherited)
                continue
            style, child_style = self._enter(node, inherited)
            if child_style and node.tag in CELL_TAGS:
                yield from self.draw_all(
                    node.children, cell_canvas := Canvas(self._padding), child_style
                )
                colspan = min(max(_parse_int_attribute(node, "colspan", 1), 1), 1000)
                rowspan = max(_parse_int_attribute(node, "rowspan", 1), 1)
                align = style.get(
                    "text-align", node.attributes.get("align", "left").lower()
                )
                cells.append(Cell(cell_canvas.finish(), colspan, rowspan, align))
            elif child_style:
                yield self._draw_rows(node, canvas, child_style, rows)
        if cells or element.tag == "tr":
            rows.append(cells)


def render_page(
    html: str, padding: PaddingLimits = PaddingLimits()
) -> tuple[str | None, str]:
    """Return the page's title (``None`` if missing) and visible text. Supports arbitrarily deep nesting."""
    page, canvas = Page(html), Canvas(padding)
    stack = [
        _Renderer(page, padding).draw_all(page.body.children, canvas, _InheritedStyle())
    ]
    while stack:
        if (child := next(stack[-1], None)) is None:
            stack.pop()
        else:
            stack.append(child)
    return page.title, "\n".join(canvas.finish())


def extract_text(
    pages: DataFrame,
    padding: PaddingLimits = PaddingLimits(),
    *,
    html_column: str = "html",
) -> DataFrame:
    """Add ``title`` and visible ``text`` columns without a shuffle. Accepts malformed and arbitrarily long HTML.

    Boilerplate such as menus and footers is kept. Only content that a browser would not display is dropped: scripts,
    templates, comments, closed ``<details>``, and elements hidden by an attribute, an inline style, or a tag, class or
    id rule in the page's style sheets. Null or empty HTML produces empty text, and a missing title is null. Pass
    ``html_layout.UNBOUNDED`` as ``padding`` to align table cells of any width.
    """
    temp_column = unused_name("rendered")
    return_type = "struct<title: string, text: string>"
    render = partial(render_page, padding=padding)
    rendered = map_text_batches(
        pages.sparkSession,
        text_of(html_column),
        lambda batch: [*map(render, batch)],
        return_type,
    )
    output_columns = {name: col(temp_column)[name] for name in ("title", "text")}
    return (
        pages.withColumn(temp_column, rendered)
        .withColumns(output_columns)
        .drop(temp_column)
    )
