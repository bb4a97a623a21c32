"""Parse HTML into an element tree, inferring omitted tags as browsers do.

The parser accepts any input, runs in linear time and does not use recursion.
"""

import re
from collections import defaultdict
from html import unescape
from typing import NamedTuple

# Element categories from the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("dir menu ol ul".split())
CELL_TAGS = frozenset("td th".split())
BLOCK_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | frozenset(
        """address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form
    header hgroup hr legend li listing main nav p pre search section summary table xmp""".split()
    )
)
_VOID_TAGS = frozenset(
    "area base br col embed frame hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
_ROW_GROUP_TAGS = frozenset("tbody tfoot thead".split())
_TABLE_PART_TAGS = CELL_TAGS | _ROW_GROUP_TAGS | {"caption", "colgroup", "tr"}
# The root element represents these tags. No head element is needed, since its contents are hidden by their own tags.
_IMPLIED_TAGS = frozenset("html head body".split())
_SCOPE_TAGS = CELL_TAGS | {"button", "caption", "object", "table", "template"}
_ANY_BLOCK = "any block"

# Maps a start tag to the open elements it implicitly closes and the scope boundaries that stop the search.
_IMPLIED_END_RULES = {
    "a": ({"a"}, _SCOPE_TAGS | {_ANY_BLOCK}),
    "li": ({"li"}, _SCOPE_TAGS | LIST_TAGS),
    "option": ({"option"}, {"select"}),
    "optgroup": ({"option", "optgroup"}, {"select"}),
    "tr": (_TABLE_PART_TAGS - _ROW_GROUP_TAGS, {"table"}),
    **dict.fromkeys(["dd", "dt"], ({"dd", "dt"}, _SCOPE_TAGS | {"dl"})),
    **dict.fromkeys(["rp", "rt"], ({"rp", "rt"}, {"ruby"})),
    **dict.fromkeys(CELL_TAGS, (CELL_TAGS | {"caption", "colgroup"}, {"table"})),
    **dict.fromkeys(
        _ROW_GROUP_TAGS | {"caption", "colgroup"}, (_TABLE_PART_TAGS, {"table"})
    ),
}

_MARKUP = re.compile(
    r"""<(?: !-- (?: -?> | .*? (?: --!?> | \Z ) )
           | (?P<slash>/?) (?P<tag>[A-Za-z][^\s/>]*+)
             (?P<attributes> (?: [^>=]++ | =\s*+ (?: "[^"]*+"? | '[^']*+'? )?+ )*+ ) >?
           | [!?/] [^>]*+ >? )""",
    re.VERBOSE | re.DOTALL,
)
_DECIMAL_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)


class Element(NamedTuple):
    """An HTML element. ``children`` holds elements and text strings, with character references decoded."""

    tag: str
    attributes: dict[str, str]
    children: list


def parse(html: str) -> tuple[Element, list[str]]:
    """Parse a page and return its root element and stylesheets, excluding print-only ones."""
    html = (
        html.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    builder = _TreeBuilder()
    stylesheets = []
    position = 0
    while markup := _MARKUP.search(html, position):
        builder.add_text(_unescape_references(html[position : markup.start()]))
        position = markup.end()
        slash, tag, raw_attributes = markup.groups()
        if tag is None or (tag := tag.lower()) in _IMPLIED_TAGS:
            continue
        if slash:
            builder.end(tag)
            continue
        attribute_matches = (
            reversed(_ATTRIBUTE.findall(raw_attributes)) if raw_attributes else ()
        )
        attributes = {
            name.lower(): _unescape_references("".join(value))
            for name, *value in attribute_matches
        }
        builder.start(tag, attributes)
        if raw_attributes.endswith("/") and builder.is_in_xml():
            builder.end(tag)
        elif tag in _RAW_TEXT_TAGS:
            content_end = (
                re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE)
                .search(html, position)
                .start()
            )
            content = html[position:content_end]
            position = content_end
            builder.add_text(
                _unescape_references(content) if tag == "textarea" else content
            )
            if tag == "style" and attributes.get("media") != "print":
                stylesheets.append(content)
    builder.add_text(_unescape_references(html[position:]))
    return builder.root, stylesheets


def _unescape_references(text: str) -> str:
    """Decode character references. Decimal references are truncated to eight significant digits, which is already
    outside the Unicode range, because Python refuses to parse integers with thousands of digits.
    """
    return unescape(_DECIMAL_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


class _TreeBuilder:
    def __init__(self):
        self.root = Element("body", {}, [])
        self._open = [self.root]
        self._depths: defaultdict[str, list[int]] = defaultdict(list)

    def add_text(self, text: str) -> None:
        if text:
            self._open[-1].children.append(text)

    def is_in_xml(self) -> bool:
        return self._innermost({"math", "svg"}) > 0

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in _TABLE_PART_TAGS and not self._depths["table"]:
            return
        if tag in _IMPLIED_END_RULES:
            while self._close(*_IMPLIED_END_RULES[tag]):
                pass
        if tag in BLOCK_TAGS:
            self._close({"p"}, _SCOPE_TAGS)
        if tag in HEADING_TAGS and self._open[-1].tag in HEADING_TAGS:
            self._pop()
        if tag in CELL_TAGS and self._innermost({"tr"}) < self._innermost({"table"}):
            self.start("tr", {})
        element = Element(tag, attributes, [])
        self._open[-1].children.append(element)
        if tag not in _VOID_TAGS:
            self._push(element)

    def end(self, tag: str) -> None:
        """Close the matching element and its open descendants. The search stops at scope boundaries such as table
        cells and, for inline tags, at the enclosing block."""
        if tag == self._open[-1].tag:
            self._pop()
        elif tag == "br":
            self.start("br", {})
        elif tag == "table" or tag in _TABLE_PART_TAGS:
            self._close({tag}, {"table"} - {tag})
        elif tag not in BLOCK_TAGS and tag not in _SCOPE_TAGS:
            self._close({tag}, _SCOPE_TAGS | {_ANY_BLOCK})
        elif (
            not self._close(
                HEADING_TAGS if tag in HEADING_TAGS else {tag}, _SCOPE_TAGS - {tag}
            )
            and tag == "p"
        ):
            self._open[-1].children.append(Element("p", {}, []))

    def _close(self, tags: set[str], boundary_tags: set[str]) -> bool:
        depth = self._innermost(tags)
        if not depth or depth < self._innermost(boundary_tags):
            return False
        while len(self._open) > depth:
            self._pop()
        return True

    def _innermost(self, tags: set[str]) -> int:
        return max(
            [self._depths[tag][-1] for tag in tags if self._depths[tag]], default=0
        )

    def _push(self, element: Element) -> None:
        self._depths[element.tag].append(len(self._open))
        if element.tag in BLOCK_TAGS:
            self._depths[_ANY_BLOCK].append(len(self._open))
        self._open.append(element)

    def _pop(self) -> None:
        tag = self._open.pop().tag
        self._depths[tag].pop()
        if tag in BLOCK_TAGS:
            self._depths[_ANY_BLOCK].pop()
