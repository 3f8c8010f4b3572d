"""Parse the CSS declarations that affect text rendering and resolve the cascade for each element."""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

from keyloom.llm.html_tree import Element

_DECLARATION = re.compile(
    r"(?<![\w-])(display|visibility|white-space|text-align)\s*:\s*([\w-]+)[^;!:}]*+(!\s*important)?",
    re.IGNORECASE,
)
_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_BRACE = re.compile(r"([{}])")
_COMPOUND_SELECTOR = re.compile(r"(\*|[\w-]*+)((?:[.#][\w-]++)*+)")
_CLASS_OR_ID = re.compile(r"[.#][\w-]+")


class _Declaration(NamedTuple):
    """A CSS declaration, ordered by cascade precedence. The one that sorts last for a property takes effect."""

    is_important: bool
    is_inline: bool
    specificity: tuple[int, ...]
    order: tuple[int, int]
    name: str
    value: str


def _parse_declarations(
    text: str, specificity: tuple[int, ...] = (), rule_idx: int = 0
) -> Iterator[_Declaration]:
    """Yield the declarations of a rule body, or of an inline ``style`` attribute if ``specificity`` is empty."""
    for idx, (name, value, important) in enumerate(_DECLARATION.findall(text)):
        yield _Declaration(
            bool(important),
            not specificity,
            specificity,
            (rule_idx, idx),
            name.lower(),
            value.lower(),
        )


def _parse_rules(sheets: Iterable[str]) -> Iterator[tuple[str, str]]:
    """Yield (selector, rule body) pairs. Rules inside ``@media`` are skipped because they are device-dependent."""
    for sheet in filter(_DECLARATION.search, sheets):
        parts, depth, selectors = _BRACE.split(_COMMENT.sub("", sheet)), 0, ""
        for text, brace in zip(parts[::2], parts[1::2], strict=False):
            if brace == "{" and depth == 0:
                selectors = text.rpartition(";")[2]
            elif brace == "}" and depth == 1:
                yield from (
                    (selector.strip(), text) for selector in selectors.split(",")
                )
            depth = depth + 1 if brace == "{" else max(depth - 1, 0)


class Cascade:
    """Resolves styles from tag, class and id selectors. Selectors that depend on other elements are ignored."""

    def __init__(self, sheets: Iterable[str]):
        self._by_name: dict[str, list[tuple[set[str], _Declaration]]] = defaultdict(
            list
        )
        for rule_idx, (selector, body) in enumerate(_parse_rules(sheets)):
            if selector and (compound := _COMPOUND_SELECTOR.fullmatch(selector)):
                simple_selectors = [
                    compound[1].lower() or "*",
                    *_CLASS_OR_ID.findall(compound[2]),
                ]
                specificity = (
                    selector.count("#"),
                    selector.count("."),
                    int(simple_selectors[0] != "*"),
                )
                for declaration in _parse_declarations(body, specificity, rule_idx):
                    self._by_name[simple_selectors[-1]].append(
                        (set(simple_selectors), declaration)
                    )

    def style_of(self, element: Element) -> dict[str, str]:
        """Return the cascaded value of each property for ``element``.

        Precedence is decided by ``!important``, then inline style, then specificity, then source order (last wins).
        """
        attributes = element.attributes
        matched = (
            list(_parse_declarations(attributes["style"]))
            if "style" in attributes
            else []
        )
        if self._by_name:
            classes = (f".{name}" for name in attributes.get("class", "").split())
            selectors = {"*", element.tag, f"#{attributes.get('id', '')}", *classes}
            matched += (
                d
                for name in selectors
                for required, d in self._by_name.get(name, ())
                if required <= selectors
            )
        return {declaration.name: declaration.value for declaration in sorted(matched)}
