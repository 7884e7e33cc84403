"""A lenient HTML tree builder that infers omitted start and end tags."""

import re
from dataclasses import dataclass, field
from html import unescape

# Element categories from the HTML standard.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LISTS = frozenset("dir menu ol ul".split())
CELLS = frozenset("td th".split())
ROW_GROUPS = frozenset("thead tbody tfoot".split())
BLOCKS = (
    HEADINGS
    | LISTS
    | frozenset(
        "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form "
        "header hgroup hr legend li listing main nav p pre search section summary table xmp".split()
    )
)
_VOID_TAGS = frozenset(
    "area base br col embed frame hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
_FOREIGN_TAGS = frozenset("math svg".split())
_TABLE_PARTS = CELLS | ROW_GROUPS | {"caption", "tr"}

# Scope boundaries: a search of the stack of open elements stops at these tags.
_SCOPE = CELLS | {"button", "caption", "object", "table", "template"}
_TABLE_SCOPE = frozenset({"table", "template"})
_INLINE_SCOPE = BLOCKS | _SCOPE
# Maps a start tag to (tags it implicitly closes, scope boundaries for the search).
_IMPLIED_END_TAGS = {
    "a": ({"a"}, _INLINE_SCOPE),
    "li": ({"li"}, LISTS | _SCOPE),
    "option": ({"option"}, {"select"}),
    "optgroup": ({"option", "optgroup"}, {"select"}),
    "tr": (CELLS | {"caption", "tr"}, _TABLE_SCOPE),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _SCOPE | {"dl"})),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, {"ruby"})),
    **dict.fromkeys(HEADINGS, (HEADINGS, _INLINE_SCOPE)),
    **dict.fromkeys(CELLS, (CELLS | {"caption"}, _TABLE_SCOPE)),
    **dict.fromkeys(ROW_GROUPS, (_TABLE_PARTS, _TABLE_SCOPE)),
}
# As in browsers, elements nested deeper than this are flattened into siblings.
_MAX_DEPTH = 128

_MARKUP = re.compile(
    r"""<(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+>?",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,}+;?")


@dataclass
class Element:
    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)
    depth: int = 0


class HtmlTree:
    """A parsed page: the body element (`root`), a childless `html` element, the `title` and the `style_elements`."""

    def __init__(self, html: str):
        self.html = Element("html")
        self.root = Element("body")
        self.title: str | None = None
        self.style_elements: list[Element] = []
        self._open = [self.root]

        html = (
            html.removeprefix("\ufeff")
            .replace("\r\n", "\n")
            .replace("\r", "\n")
            .replace("\0", "")
        )
        pos = 0
        while markup := _MARKUP.search(html, pos):
            self._text(html[pos : markup.start()])
            pos = markup.end()
            closing_slash, name, attributes = markup.groups()
            if name is None:
                continue
            tag = name.lower()
            if closing_slash:
                self._end(tag)
            elif tag in _RAW_TEXT_TAGS and not self._closes_itself(tag, attributes):
                end_tag = _RAW_TEXT_END[tag].search(html, pos)
                self._raw_text(
                    tag, attributes, html[pos : end_tag.start() if end_tag else None]
                )
                pos = end_tag.end() if end_tag else len(html)
            else:
                self._start(tag, attributes)
        self._text(html[pos:])

    def _text(self, text: str) -> None:
        if text:
            self._open[-1].children.append(_decode_entities(text))

    def _raw_text(self, tag: str, attributes: str, text: str) -> None:
        if tag == "style" and not self._within({"template"}):
            self.style_elements.append(_build_element(tag, attributes, text))
        elif tag == "title" and self.title is None and not self._within(_FOREIGN_TAGS):
            self.title = " ".join(_decode_entities(text).split())
        elif tag in ("textarea", "xmp"):
            self._open[-1].children.append(
                _build_element(
                    tag, attributes, text if tag == "xmp" else _decode_entities(text)
                )
            )

    def _start(self, tag: str, attributes: str = "") -> None:
        if tag in ("html", "body"):
            implied_element = self.html if tag == "html" else self.root
            implied_element.attributes = (
                _build_element(tag, attributes).attributes | implied_element.attributes
            )
            return
        # Head content is never rendered, wherever it appears, so no <head> element is needed.
        if tag == "head" or (tag in _TABLE_PARTS and not self._within({"table"})):
            return
        if tag in BLOCKS:
            self._close({"p"}, _SCOPE)
        if tag in _IMPLIED_END_TAGS:
            while self._close(*_IMPLIED_END_TAGS[tag]):
                pass
        if tag in _TABLE_PARTS:
            while self._open[-1].tag not in _TABLE_PARTS | _TABLE_SCOPE:
                self._open.pop()
            if tag in CELLS and self._open[-1].tag != "tr":
                self._start("tr")

        element = _build_element(tag, attributes)
        stays_open = tag not in _VOID_TAGS and not self._closes_itself(tag, attributes)
        if stays_open and self._open[-1].depth >= _MAX_DEPTH:
            self._open.pop()
        element.depth = self._open[-1].depth + 1
        self._open[-1].children.append(element)
        if stays_open:
            self._open.append(element)

    def _end(self, tag: str) -> None:
        if tag == "br":
            self._start(tag)
        elif tag == "template":
            self._close({tag}, ())
        elif tag == "table" or tag in _TABLE_PARTS:
            self._close({tag}, _TABLE_SCOPE)
        elif tag not in BLOCKS and tag not in _SCOPE:
            self._end_inline(tag)
        elif not self._close({tag}, _SCOPE) and tag == "p":
            self._open[-1].children.append(Element("p"))

    def _end_inline(self, tag: str) -> None:
        """Close an inline element but keep its nested blocks open. Content after those blocks is placed outside it."""
        closed_elements = self._close({tag}, _SCOPE)
        self._open += [element for element in closed_elements if element.tag in BLOCKS]

    def _close(self, tags, scope) -> list[Element]:
        """Pop and return the innermost open element in `scope` that matches `tags`, along with its open descendants."""
        for depth in range(len(self._open) - 1, 0, -1):
            tag = self._open[depth].tag
            if tag in tags:
                closed_elements, self._open = self._open[depth:], self._open[:depth]
                return closed_elements
            if tag in scope:
                break
        return []

    def _within(self, tags) -> bool:
        return any(element.tag in tags for element in reversed(self._open))

    def _closes_itself(self, tag: str, attributes: str) -> bool:
        return attributes.endswith("/") and (
            tag in _FOREIGN_TAGS or self._within(_FOREIGN_TAGS)
        )


def _build_element(tag: str, attributes: str, *children: str) -> Element:
    matches = reversed(_ATTRIBUTE.findall(attributes)) if attributes else ()
    return Element(
        tag,
        {
            name.lower(): double or single or unquoted
            for name, double, single, unquoted in matches
        },
        [*children],
    )


def _decode_entities(text: str) -> str:
    return unescape(_OVERLONG_REFERENCE.sub("\ufffd", text)) if "&" in text else text
