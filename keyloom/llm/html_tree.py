"""Parse HTML into an element tree, inferring omitted tags as a browser would."""

import re
from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass, field
from html import unescape

# Element categories defined by the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("dir menu ol ul".split())
CELL_TAGS = frozenset("td th".split())
ROW_GROUP_TAGS = frozenset("thead tbody tfoot".split())
BLOCK_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | frozenset(
        """address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form header
    hgroup hr li listing main nav p pre search section summary table xmp""".split()
    )
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
_TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"caption", "colgroup", "tr"}
_TABLE_SCOPE = frozenset("table template".split())
_SCOPE = _TABLE_SCOPE | CELL_TAGS | {"caption", "marquee", "object"}
_ITEM_SCOPE = _SCOPE | BLOCK_TAGS - {"address", "div", "p"}

# Maps a start tag to (tags it implicitly closes, scope boundaries that stop the search for them).
_IMPLIED_END_TAGS = {
    "a": ({"a"}, _SCOPE | BLOCK_TAGS),
    "li": ({"li"}, _ITEM_SCOPE),
    "option": ({"option"}, _SCOPE | {"select"}),
    "optgroup": ({"optgroup", "option"}, _SCOPE | {"select"}),
    "tr": (_TABLE_PART_TAGS - ROW_GROUP_TAGS, _TABLE_SCOPE),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _ITEM_SCOPE)),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, _SCOPE | {"ruby"})),
    **dict.fromkeys(CELL_TAGS, (CELL_TAGS | {"caption", "colgroup"}, _TABLE_SCOPE)),
    **dict.fromkeys(
        ROW_GROUP_TAGS | {"caption", "colgroup"}, (_TABLE_PART_TAGS, _TABLE_SCOPE)
    ),
}

_MARKUP = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*+) ((?: =\s*+"[^"]*+" | =\s*+'[^']*+' | [^>=]++ | = )*+) >?
           | !--(?: -?> | .*?(?:--!?>|\Z) )
           | [!?/][^>]*+>? )""",
    re.VERBOSE | re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True)
class Element:
    """An HTML element whose ``children`` are elements and text nodes."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)


def _decode_entities(text: str) -> str:
    return (
        unescape(_OVERSIZED_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )


def _is_self_closing(raw_attrs: str) -> bool:
    """Return whether a tag ends with a slash that is not part of an unquoted attribute value."""
    return raw_attrs.endswith("/") and all(
        match.end() < len(raw_attrs) for match in _ATTRIBUTE.finditer(raw_attrs)
    )


def _tokenize(
    html: str, is_open: Callable[[str], bool]
) -> Iterator[str | tuple[bool, str, str]]:
    """Yield text tokens and ``(is_end_tag, tag, raw_attrs)`` tuples, skipping comments.

    ``is_open`` reports whether the element of the most recent start tag is still open.
    """
    position = 0
    while markup := _MARKUP.search(html, position):
        if markup.start() > position:
            yield _decode_entities(html[position : markup.start()])
        position = markup.end()
        if markup[2]:
            tag = markup[2].lower()
            yield bool(markup[1]), tag, markup[3]
            if tag in _RAW_TEXT_TAGS and not markup[1] and is_open(tag):
                start = position
                position = _RAW_TEXT_ENDS[tag].search(html, position).start()
                yield (
                    _decode_entities(html[start:position])
                    if tag in ("textarea", "title")
                    else html[start:position]
                )
    yield _decode_entities(html[position:])


class Page:
    """A parsed HTML page with its ``body``, ``title`` and raw ``style_sheets``. Parsing accepts any string.

    Nesting depth is unlimited. Open element depths are indexed by tag to avoid scanning the stack.
    """

    def __init__(self, html: str):
        self.body = Element("body")
        self.title = None
        self.style_sheets = []
        self._open, self._depths = [self.body], {}
        html = (
            html.removeprefix("\N{BOM}")
            .replace("\r\n", "\n")
            .replace("\r", "\n")
            .replace("\0", "")
        )
        for token in _tokenize(html, lambda tag: self._open[-1].tag == tag):
            if isinstance(token, str):
                self._add_text(token)
            elif token[1] not in ("html", "head", "body"):
                (self._end if token[0] else self._start)(*token[1:])

    def _add_text(self, text: str) -> None:
        parent = self._open[-1]
        in_template = "template" in self._depths
        if (
            parent.tag == "style"
            and not in_template
            and parent.attributes.get("media") != "print"
        ):
            self.style_sheets.append(text)
        elif (
            parent.tag == "title"
            and self.title is None
            and not in_template
            and not self._in_drawing()
        ):
            self.title = " ".join(text.split())
        elif parent.tag in ("pre", "listing", "textarea") and not parent.children:
            text = text.removeprefix("\n")
        parent.children.append(text)

    def _start(self, tag: str, raw_attrs: str) -> None:
        if tag in _IMPLIED_END_TAGS:
            while self._close(*_IMPLIED_END_TAGS[tag]):
                pass
        if tag in BLOCK_TAGS:
            self._close(("p",), _SCOPE)
        if tag in HEADING_TAGS and self._open[-1].tag in HEADING_TAGS:
            self._pop()
        if tag in _TABLE_PART_TAGS:
            if "table" not in self._depths:
                return
            while self._open[-1].tag not in _TABLE_PART_TAGS | _TABLE_SCOPE:
                self._pop()
            if tag in CELL_TAGS and self._open[-1].tag != "tr":
                self._push(Element("tr"))
        attributes = {
            name.lower(): _decode_entities(a or b or c)
            for name, a, b, c in reversed(_ATTRIBUTE.findall(raw_attrs))
        }
        self._push(Element(tag, attributes))
        if tag in _VOID_TAGS or _is_self_closing(raw_attrs) and self._in_drawing():
            self._pop()

    def _end(self, tag: str, raw_attrs: str) -> None:
        if tag == "br":
            self._start(tag, raw_attrs)
        elif tag in _TABLE_PART_TAGS or tag in _TABLE_SCOPE:
            self._close((tag,), () if tag == "template" else _TABLE_SCOPE)
        elif tag in BLOCK_TAGS:
            closed = self._close(
                HEADING_TAGS if tag in HEADING_TAGS else (tag,),
                _SCOPE | LIST_TAGS if tag == "li" else _SCOPE,
            )
            if tag == "p" and not closed:
                self._open[-1].children.append(Element("p"))
        else:
            self._end_inline(tag)

    def _end_inline(self, tag: str) -> None:
        """Close an inline element, reparenting any block elements still open inside it.

        The blocks stay open. If the inline element has attributes, their children are wrapped in a copy of it.
        """
        if not (depth := self._depth_of((tag,), _SCOPE)):
            return
        inline = self._open[depth]
        popped = self._open[depth:]
        self._pop_to(depth)
        blocks = [
            parent.children.pop()
            for parent, child in zip(popped, popped[1:], strict=False)
            if child.tag in BLOCK_TAGS
        ]
        for block in blocks:
            if inline.attributes and block.children:
                block.children = [
                    Element(inline.tag, inline.attributes, block.children)
                ]
            self._push(block)

    def _push(self, element: Element) -> None:
        self._open[-1].children.append(element)
        self._depths.setdefault(element.tag, []).append(len(self._open))
        self._open.append(element)

    def _pop(self) -> None:
        depths = self._depths[tag := self._open.pop().tag]
        depths.pop()
        if not depths:
            del self._depths[tag]

    def _pop_to(self, depth: int) -> None:
        while len(self._open) > depth:
            self._pop()

    def _innermost(self, tags: Collection[str]) -> int:
        return max(
            (self._depths[tag][-1] for tag in self._depths.keys() & tags), default=0
        )

    def _depth_of(self, tags: Collection[str], boundary_tags: Collection[str]) -> int:
        """Return the depth of the innermost open element matching ``tags``, or 0 if none is in scope."""
        if self._open[-1].tag in tags:
            return len(self._open) - 1
        return (
            depth
            if (depth := self._innermost(tags))
            and depth >= self._innermost(boundary_tags)
            else 0
        )

    def _close(self, tags: Collection[str], boundary_tags: Collection[str]) -> bool:
        if depth := self._depth_of(tags, boundary_tags):
            self._pop_to(depth)
        return depth > 0

    def _in_drawing(self) -> bool:
        return "svg" in self._depths or "math" in self._depths
