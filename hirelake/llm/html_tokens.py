"""Parse HTML into a tree of block elements and text nodes, flattening inline markup into text."""

import re
from dataclasses import dataclass, field
from html import unescape

MAX_DEPTH = 80

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Flow tags hold text content; container tags only group other elements.
FLOW_TAGS = HEADING_TAGS | set(
    "p pre blockquote ul ol li dl dt dd figure figcaption caption th".split()
)
CONTAINER_TAGS = frozenset(
    "address article aside center details dialog div fieldset footer form header hgroup main menu "
    "nav section summary table td tr".split()
)

# Open elements that a start tag implicitly closes, unless one of `_SCOPE_TAGS` is open inside them.
_IMPLIED_END_TAGS = {"li": {"li"}, "tr": {"tr"}}
_IMPLIED_END_TAGS |= dict.fromkeys(("dt", "dd"), {"dt", "dd"}) | dict.fromkeys(
    ("td", "th"), {"td", "th"}
)
_SCOPE_TAGS = frozenset({"ul", "ol", "dl", "table"})

_ATTRIBUTE_LIST_PATTERN = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+"""
_MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|title|noscript|template|textarea|select|button|iframe|svg|object)(?=[\s>])"
    rf"{_ATTRIBUTE_LIST_PATTERN}(?<!/)>.*?(?:</\1\s*+>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTE_LIST_PATTERN})(?:>|\Z)"
    r"|[!?][^>]*+>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([\w-]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_SERIAL_NUMBER_PATTERN = re.compile(r"[-_]\d+\b|\d{4,}+")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(slots=True, eq=False)
class Node:
    """An element with `labels` from its class, id and role, or a text node if `tag` is empty."""

    tag: str = ""
    labels: str = ""
    children: list["Node"] = field(default_factory=list)
    text: str = ""
    linked: int = 0

    @property
    def name(self) -> str:
        if self.tag:
            return f"{self.tag} {self.labels}"[:80].rstrip()
        return "#link" if 2 * self.linked > len(self.text) else "#text"

    @property
    def token(self) -> str:
        """The alignment key. Containers include their first child's name for disambiguation."""
        if self.tag in CONTAINER_TAGS and self.children:
            return f"{self.name} / {self.children[0].name}"
        return self.name if self.tag else "#text"


def parse(html: str) -> Node:
    """Parse HTML and return the root node.

    Missing end tags are implied and unmatched ones are ignored, so any input parses. A single
    `<br>` becomes a space, and two in a row end the text node. Nesting beyond `MAX_DEPTH` is
    flattened.
    """
    stack, overflow_depth = [Node("body")], 0
    text_buffer, link_chars, in_link, previous_tag = [], 0, False, None

    def flush_text() -> None:
        nonlocal link_chars
        if text_buffer and (text := " ".join("".join(text_buffer).split())):
            stack[-1].children.append(
                Node(text=text, linked=min(link_chars, len(text)))
            )
        text_buffer.clear()
        link_chars = 0

    parts = _MARKUP_PATTERN.split(html.removeprefix("\N{BYTE ORDER MARK}")) + [None] * 4
    for text, _, closing, tag, attributes in zip(*[iter(parts)] * 5):
        if text:
            text_buffer.append(unescape(text))
            link_chars += len(text_buffer[-1]) * in_link
        tag = tag and tag.lower()
        if tag in FLOW_TAGS or tag in CONTAINER_TAGS:
            flush_text()
            in_link &= not closing
            if closing and overflow_depth:
                overflow_depth -= tag in CONTAINER_TAGS
            elif closing:
                _close_element(stack, HEADING_TAGS if tag in HEADING_TAGS else {tag})
            elif (
                len(stack) < MAX_DEPTH
                or tag in FLOW_TAGS
                and len(stack) < MAX_DEPTH + 4
            ):
                _open_element(
                    stack, Node(tag, attributes and _extract_labels(tag, attributes))
                )
            else:
                overflow_depth += tag in CONTAINER_TAGS
        elif tag == "a":
            in_link = not closing and "href" in attributes.lower()
        elif tag == "hr" or tag == previous_tag == "br" and not text.strip():
            flush_text()
        elif tag == "br":
            text_buffer.append(" ")
        previous_tag = tag
    flush_text()
    return stack[0]


def _open_element(stack: list[Node], element: Node) -> None:
    if (
        stack[-1].tag == "p"
        or stack[-1].tag in HEADING_TAGS
        and element.tag in FLOW_TAGS
    ):
        stack.pop()
    if element.tag in _IMPLIED_END_TAGS:
        _close_element(stack, _IMPLIED_END_TAGS[element.tag], _SCOPE_TAGS)
    stack[-1].children.append(element)
    stack.append(element)


def _close_element(
    stack: list[Node], tags: set[str], scope_tags: frozenset[str] = frozenset()
) -> None:
    for depth in range(len(stack) - 1, 0, -1):
        if stack[depth].tag in tags:
            del stack[depth:]
            return
        if stack[depth].tag in scope_tags:
            return


def _extract_labels(tag: str, attributes: str) -> str:
    values = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    if tag in FLOW_TAGS and tag not in _SCOPE_TAGS:
        # Heading and paragraph IDs are link anchors that vary between pages.
        values.pop("id", None)
    labels = " ".join(
        values.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    if "hidden" in values or _HIDDEN_STYLE_PATTERN.search(values.get("style", "")):
        labels += " hidden"
    return " ".join(_SERIAL_NUMBER_PATTERN.sub("", labels).split())
