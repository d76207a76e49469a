"""Parse HTML pages into trees of block elements with text blocks as leaves.

Inline elements only contribute their text. Malformed markup never raises: unmatched end tags are
ignored, and unclosed elements are closed with their parent.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

# HTML elements that begin a new block of text.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre
    search section summary table tbody td tfoot th thead tr ul""".split()
)
# Void elements, and elements whose content is not extracted as text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_DOCUMENT_TAGS = frozenset(["html", "head", "body"])

# Attributes that describe an element's purpose.
_NAME_ATTRIBUTES = ("id", "class", "role", "aria-label", "itemprop")

# Open elements that each start tag implicitly closes. Any block element closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dd": {"p", "dd", "dt"},
    "dt": {"p", "dd", "dt"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
    "tbody": {"p", "td", "th", "tr", "thead", "tbody"},
}

_MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:-->|\Z))
        |(script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</\1[^>]*>?|\Z)
        |(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
        |[!?/][^>]*>?)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#(\d{9,})")


@dataclass
class Forest:
    """The nodes of multiple pages in document order. Each subtree is a contiguous index range.

    A page's root is its own parent. A text node has the tag of its parent; an element has no text.
    `names` holds an element's id, class, role and similar attributes. A text node inherits them
    from an inline element that fully encloses it.
    """

    parents: list[int] = field(default_factory=list)
    ends: list[int] = field(default_factory=list)
    tags: list[str] = field(default_factory=list)
    names: list[str] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)
    link_chars: list[int] = field(default_factory=list)
    roots: list[int] = field(default_factory=list)

    @classmethod
    def of(cls, pages: list[str]) -> "Forest":
        """Parse HTML pages into a forest."""
        forest = cls()
        for page in pages:
            _PageParser(forest).read(page)
        return forest

    def add(
        self,
        parent: int,
        tag: str,
        names: str = "",
        text: str = "",
        link_chars: int = 0,
    ) -> int:
        """Append a node and return its index."""
        self.parents.append(parent)
        self.ends.append(len(self.parents))
        self.tags.append(tag)
        self.names.append(names)
        self.texts.append(text)
        self.link_chars.append(link_chars)
        return len(self.parents) - 1


@dataclass
class _Block:
    """Buffer for the current text block, tracking the named inline element it started in."""

    pieces: list[str] = field(default_factory=list)
    link_chars: int = 0
    open_wrapper: str = ""
    names: str = ""

    def add(self, text: str, in_link: bool) -> None:
        if text.isspace() and not self.pieces:
            return
        if self.names and not (self.open_wrapper or text.isspace()):
            self.names = ""
        self.pieces.append(_decode_entities(text) if "&" in text else text)
        self.link_chars += len(text) * in_link


class _PageParser:
    """Parser that appends the nodes of one page to a forest."""

    def __init__(self, forest: Forest):
        self.forest = forest
        forest.roots.append(forest.add(len(forest.parents), "body"))
        # Stack of open elements: (tag, node that receives its text, whether it is visible).
        self.open = [("body", forest.roots[-1], True)]
        self.open_tags = Counter()
        self.block, self.in_link = _Block(), False

    def read(self, page: str) -> None:
        parts = [*_MARKUP.split(page), None, None, None, None]
        for text, _, slash, tag, attributes in zip(*[iter(parts)] * 5):
            if text and self.open[-1][2]:
                self.block.add(text, self.in_link)
            if tag and (tag := tag.lower()) not in _DOCUMENT_TAGS:
                if slash:
                    self._end(tag)
                else:
                    self._start(tag, attributes)
        self._end_block()
        while self.open:
            self._close()

    def _start(self, tag: str, attributes: str) -> None:
        is_block = _is_block(tag)
        if is_block or (tag in ("br", "hr") and self.open[-1][2]):
            self._end_block()
        if tag in _VOID_TAGS or (
            not is_block and tag != "a" and attributes.endswith("/")
        ):
            return
        while is_block and self.open[-1][0] in _IMPLIED_END_TAGS.get(tag, ("p",)):
            self._close()
        _, node, visible = self.open[-1]
        names, hidden = _parse_attributes(attributes) if attributes else ("", False)
        visible = visible and not hidden and tag not in _NON_TEXT_TAGS
        if visible and not is_block:
            self.in_link = self.in_link or (tag == "a" and "href" in attributes.lower())
            if names and not (self.block.pieces or self.block.open_wrapper):
                self.block.open_wrapper, self.block.names = tag, names
            return
        names = names if tag in _BLOCK_TAGS else f"{tag} {names}"
        self.open.append(
            (tag, self.forest.add(node, tag, names) if visible else node, visible)
        )
        self.open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        if _is_block(tag):
            self._end_block()
        elif tag == "a":
            self.in_link = False
        if tag == self.block.open_wrapper:
            self.block.open_wrapper = ""
        if self.open_tags[tag]:
            while self._close() != tag:
                pass

    def _close(self) -> str:
        tag, node, _ = self.open.pop()
        self.open_tags[tag] -= 1
        self.forest.ends[node] = len(self.forest.ends)
        return tag

    def _end_block(self) -> None:
        block, self.block = self.block, _Block()
        if block.pieces and (text := " ".join("".join(block.pieces).split())):
            node = self.open[-1][1]
            link_chars = min(block.link_chars, len(text))
            self.forest.add(node, self.forest.tags[node], block.names, text, link_chars)


def _is_block(tag: str) -> bool:
    """Check for a block tag. Custom (hyphenated) elements count, as most are containers."""
    return tag in _BLOCK_TAGS or "-" in tag


def _parse_attributes(attributes: str) -> tuple[str, bool]:
    """Return an element's space-joined naming attributes and whether it is hidden."""
    values = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
    hidden = "hidden" in values or (
        "style" in values and _HIDDEN_STYLE.search(values["style"])
    )
    names = [values[name].strip("\"'") for name in _NAME_ATTRIBUTES if name in values]
    return " ".join(names), bool(hidden)


def _decode_entities(text: str) -> str:
    """Decode HTML character references.

    Overlong numeric references are truncated to stay within Python's integer parsing limit. Such
    large values are not valid code points anyway.
    """
    return unescape(
        _OVERLONG_REFERENCE.sub(lambda match: "&#0" + match[1].lstrip("0")[:8], text)
    )
