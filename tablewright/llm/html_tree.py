"""A lenient HTML tree builder that keeps only the content a browser would display.

It follows the main parsing rules of the HTML standard: raw text elements, void elements, implied
end tags, implied table rows, and foster parenting (moving misplaced table content before the table).
Misnested formatting tags are not reopened, since they do not affect the text.
"""

import html
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

# Element categories from the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
NON_RENDERED_TAGS = frozenset(
    "audio canvas datalist iframe noembed noframes noscript rp script style svg template title video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("dir menu ol ul".split())
CELL_TAGS = frozenset("td th".split())
ROW_GROUP_TAGS = frozenset("tbody tfoot thead".split())
TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"caption", "tr"}
BLOCK_TAGS = HEADING_TAGS.union(
    LIST_TAGS,
    """address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form
    header hgroup hr legend li listing main nav p pre search section summary table xmp""".split(),
)

# These tags do not affect the text: head content is hidden wherever it appears, and anything else starts the body.
_IMPLICIT_TAGS = frozenset({"body", "colgroup", "head", "html"})

# Scope boundaries: a tag cannot close anything outside the innermost open element in the set.
_TABLE_SCOPE = frozenset({"table", "template"})
_SCOPE = _TABLE_SCOPE | CELL_TAGS | {"caption", "object"}
_INLINE_SCOPE = _SCOPE | BLOCK_TAGS

# Maps a start tag to the open elements it implicitly closes and the scope to search for them.
_IMPLIED_END_TAGS = {
    "a": ({"a"}, _INLINE_SCOPE),
    "li": ({"li"}, _SCOPE | LIST_TAGS),
    "option": ({"option"}, _SCOPE),
    "tr": ({"tr", "caption"}, _TABLE_SCOPE),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _SCOPE | {"dl"})),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, _SCOPE | {"ruby"})),
    **dict.fromkeys(CELL_TAGS, (CELL_TAGS | {"caption"}, _TABLE_SCOPE)),
    **dict.fromkeys(ROW_GROUP_TAGS | {"caption"}, (TABLE_PART_TAGS, _TABLE_SCOPE)),
}

_MARKUP = re.compile(
    r"""<(?:(?P<slash>/?)(?P<name>[A-Za-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
    | !--(?:-?>|.*?(?:--!?>|\Z))
    | [!?/][^>]*+(?:>|\Z))""",
    re.VERBOSE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""", re.ASCII
)
_RAW_TEXT_ENDS = {
    name: re.compile(rf"</{name}[\s/>]|\Z", re.IGNORECASE | re.ASCII)
    for name in RAW_TEXT_TAGS
}
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True)
class Element:
    """An HTML element with its inline style. ``shows_text`` is false when CSS ``visibility`` hides its own text."""

    name: str
    attributes: dict[str, str] = field(default_factory=dict)
    style: dict[str, str] = field(default_factory=dict)
    shows_text: bool = True
    children: list["Element | str"] = field(default_factory=list)


def parse_visible_tree(markup: str) -> Element:
    """Parse a page and return its body, excluding comments, hidden elements and hidden text."""
    builder = _TreeBuilder()
    for token_type, value, attributes in _tokenize(markup):
        if token_type == "text":
            builder.add_text(value)
        elif value in _IMPLICIT_TAGS:
            continue
        elif token_type == "start":
            builder.start(value, attributes)
        else:
            builder.end(value)
    return builder.body


def _tokenize(markup: str) -> Iterator[tuple[str, str, str]]:
    """Yield ``(token_type, value, attribute_text)`` tuples for decoded text, start tags and end tags."""
    markup = (
        markup.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    position = 0
    while match := _MARKUP.search(markup, position):
        if match.start() > position:
            yield "text", _decode_entities(markup[position : match.start()]), ""
        position = match.end()
        if name := (match["name"] or "").lower():
            yield "end" if match["slash"] else "start", name, match["attributes"]
            if name in RAW_TEXT_TAGS and not match["slash"]:
                position = _RAW_TEXT_ENDS[name].search(markup, position).start()
                content = markup[match.end() : position]
                yield "text", (
                    _decode_entities(content) if name == "textarea" else content
                ), ""
    if position < len(markup):
        yield "text", _decode_entities(markup[position:]), ""


def _decode_entities(text: str) -> str:
    return (
        html.unescape(_OVERLONG_REFERENCE.sub("\ufffd", text)) if "&" in text else text
    )


class _TreeBuilder:
    """Build the element tree using a stack of open elements.

    Hidden elements are pushed onto the stack but not attached to the tree, so their content is discarded.
    """

    def __init__(self) -> None:
        self.body = Element("body")
        self._open = [self.body]
        self._depths: defaultdict[str, list[int]] = defaultdict(list)

    def add_text(self, text: str) -> None:
        current = self._open[-1]
        if current.shows_text and not _is_collapsed(current):
            self._parent_for("").children.append(text)

    def start(self, name: str, attribute_text: str) -> None:
        if name in TABLE_PART_TAGS and "table" not in self._depths:
            return
        if name in _IMPLIED_END_TAGS:
            while self._close(*_IMPLIED_END_TAGS[name]):
                pass
        if name in BLOCK_TAGS:
            self._close({"p"}, _SCOPE)
        if name in HEADING_TAGS and self._open[-1].name in HEADING_TAGS:
            self._close(HEADING_TAGS, _SCOPE)
        if name in TABLE_PART_TAGS:
            self._close_from(self._depth(_TABLE_SCOPE | ROW_GROUP_TAGS | {"tr"}) + 1)
        if name in CELL_TAGS and self._open[-1].name != "tr":
            self.start("tr", "")

        element = _create_element(name, attribute_text, self._open[-1])
        if _is_rendered(element, self._open[-1]):
            self._parent_for(name).children.append(element)
        is_foreign = (
            name in ("svg", "math") or "svg" in self._depths or "math" in self._depths
        )
        if name not in VOID_TAGS and not (is_foreign and attribute_text.endswith("/")):
            self._depths[name].append(len(self._open))
            self._open.append(element)

    def end(self, name: str) -> None:
        if name in TABLE_PART_TAGS or name in _TABLE_SCOPE:
            scope = _TABLE_SCOPE if name != "template" else frozenset()
        else:
            scope = (
                _SCOPE
                if name in BLOCK_TAGS or name in NON_RENDERED_TAGS or name in _SCOPE
                else _INLINE_SCOPE
            )
        if not self._close(
            HEADING_TAGS if name in HEADING_TAGS else {name}, scope
        ) and name in ("p", "br"):
            self._parent_for(name).children.append(Element(name))

    def _parent_for(self, name: str) -> Element:
        """Return the current element, or the enclosing table for content misplaced between rows or cells."""
        current = self._open[-1]
        if (
            current.name == "tr" or current.name in ROW_GROUP_TAGS
        ) and name not in TABLE_PART_TAGS:
            return self._open[self._depth(_TABLE_SCOPE)]
        return current

    def _depth(self, names: Iterable[str]) -> int:
        """Return the stack index of the innermost open element whose tag is in ``names``, or 0 if there is none."""
        return max(
            (self._depths[name][-1] for name in self._depths.keys() & names), default=0
        )

    def _close(self, names: Iterable[str], scope: Iterable[str]) -> bool:
        depth = self._depth(names)
        if in_scope := depth > 0 and (
            depth == len(self._open) - 1 or depth >= self._depth(scope)
        ):
            self._close_from(depth)
        return in_scope

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            name = self._open.pop().name
            self._depths[name].pop()
            if not self._depths[name]:
                del self._depths[name]


def _create_element(name: str, attribute_text: str, parent: Element) -> Element:
    attributes, style = {}, {}
    for key, *values in _ATTRIBUTE.findall(attribute_text):
        attributes.setdefault(key.lower(), "".join(values))
    if "style" in attributes:
        for declaration in (
            attributes["style"].lower().replace("!important", "").split(";")
        ):
            key, _, value = declaration.partition(":")
            style[key.strip()] = value.strip()
    visibility = style.get("visibility")
    shows_text = visibility == "visible" or (
        parent.shows_text and visibility not in ("hidden", "collapse")
    )
    return Element(name, attributes, style, shows_text)


def _is_rendered(element: Element, parent: Element) -> bool:
    return not (
        element.name in NON_RENDERED_TAGS
        or "hidden" in element.attributes
        or element.style.get("display") == "none"
        or (element.name == "dialog" and "open" not in element.attributes)
        or (_is_collapsed(parent) and element.name != "summary")
    )


def _is_collapsed(element: Element) -> bool:
    return element.name == "details" and "open" not in element.attributes
