"""Resolve the CSS cascade of a page's embedded and inline styles for `display`, `visibility` and `white-space`.

Supports type, class and ID selectors with child and descendant combinators. Unsupported selectors match nothing.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain
from typing import NamedTuple

from shiftledger.llm.html_tree import Element

_PROPERTIES = ("display", "visibility", "white-space")
_SCREEN_MEDIA = frozenset({"", "all", "screen", "only screen"})
_INLINE_SPECIFICITY = (float("inf"),)

_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_COMPOUND_PATTERN = r"(?:\*|[.#]?[\w-]++)++"
_SELECTOR = re.compile(
    rf"\s*+{_COMPOUND_PATTERN}(?:\s*+>?\s*+{_COMPOUND_PATTERN})*+\s*+"
)
_SELECTOR_STEP = re.compile(rf"(>\s*+)?({_COMPOUND_PATTERN})")
_SIMPLE_SELECTOR = re.compile(r"[.#]?[\w-]+")


class _Declaration(NamedTuple):
    """A CSS declaration. For a given property, the declaration that sorts last takes precedence."""

    important: bool
    specificity: tuple
    order: tuple
    name: str
    value: str


@dataclass(eq=False)
class _Step:
    """A compound selector. An element must match all `names`, and its parent or an ancestor must match `previous`."""

    names: frozenset[str]
    previous: "_Step | None"
    by_parent: bool
    declarations: list[_Declaration] = field(default_factory=list)


class SelectorMatches(NamedTuple):
    """Selector steps matched by an element itself (`own`), and by the element or any ancestor (`so_far`)."""

    own: frozenset[_Step] = frozenset()
    so_far: frozenset[_Step] = frozenset()

    def lead_to(self, step: _Step) -> bool:
        return step.previous is None or step.previous in (
            self.own if step.by_parent else self.so_far
        )


class Cascade:
    def __init__(self, style_elements: list[Element]):
        self._steps_by_name: dict[str, list[_Step]] = defaultdict(list)
        sheets = (
            style.children[0]
            for style in style_elements
            if _is_screen_media(style.attributes.get("media", ""))
        )
        for order, (selector, block) in enumerate(
            chain.from_iterable(map(_parse_rules, sheets))
        ):
            step, prefixes = None, []
            for combinator, compound in _SELECTOR_STEP.findall(selector):
                names = [
                    name if name[0] in ".#" else name.lower()
                    for name in _SIMPLE_SELECTOR.findall(compound)
                ]
                step = _Step(frozenset(names), step, by_parent=bool(combinator))
                self._steps_by_name[names[-1] if names else "*"].append(step)
                prefixes += (name[0] for name in names)
            step.declarations += _parse_declarations(
                block, (prefixes.count("#"), prefixes.count("."), len(prefixes)), order
            )

    def style(
        self, element: Element, parent_matches: SelectorMatches
    ) -> tuple[dict[str, str], SelectorMatches]:
        """Return the element's cascaded property values and the selector matches to pass to its children."""
        attributes, declarations, matches = element.attributes, [], parent_matches
        if self._steps_by_name:
            classes = (f".{name}" for name in attributes.get("class", "").split())
            names = {"*", element.tag, f"#{attributes.get('id', '')}", *classes}
            candidates = (
                step for name in names for step in self._steps_by_name.get(name, ())
            )
            matched = frozenset(
                step
                for step in candidates
                if step.names <= names and parent_matches.lead_to(step)
            )
            declarations += (
                declaration for step in matched for declaration in step.declarations
            )
            matches = SelectorMatches(matched, parent_matches.so_far | matched)
        if "style" in attributes:
            declarations += _parse_declarations(
                attributes["style"], _INLINE_SPECIFICITY, 0
            )
        return {
            declaration.name: declaration.value for declaration in sorted(declarations)
        }, matches


def _is_screen_media(media: str) -> bool:
    return any(query.strip() in _SCREEN_MEDIA for query in media.lower().split(","))


def _parse_declarations(
    block: str, specificity: tuple, order: int
) -> Iterator[_Declaration]:
    for position, declaration in enumerate(block.lower().split(";")):
        name, _, raw_value = map(str.strip, declaration.partition(":"))
        value, _, priority = map(str.strip, raw_value.partition("!"))
        if name in _PROPERTIES and value:
            yield _Declaration(
                priority == "important", specificity, (order, position), name, value
            )


def _parse_rules(sheet: str) -> Iterator[tuple[str, str]]:
    """Yield (selector, declaration block) pairs, skipping conditional rules such as print or size media queries."""
    tokens = re.split(r"([{}])", _COMMENT.sub("", sheet))
    # One entry per open block: its selectors and whether its nested rules apply.
    block_stack = [("", True)]
    for text, brace in zip(tokens[::2], tokens[1::2]):
        if brace == "{":
            prelude = text.rpartition(";")[2].strip() if block_stack[-1][1] else ""
            block_stack.append(
                (
                    prelude,
                    prelude.startswith("@media")
                    and _is_screen_media(prelude.removeprefix("@media")),
                )
            )
        elif len(block_stack) > 1:
            selectors, _ = block_stack.pop()
            if any(name in text.lower() for name in _PROPERTIES):
                yield from (
                    (selector, text)
                    for selector in _iter_supported_selectors(selectors)
                )


def _iter_supported_selectors(selectors: str) -> Iterator[str]:
    bracket_depth = 0
    for selector in selectors.split(","):
        if not bracket_depth and _SELECTOR.fullmatch(selector):
            yield selector
        bracket_depth += sum(map(selector.count, "([")) - sum(map(selector.count, ")]"))
