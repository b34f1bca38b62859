"""Parse an HTML page into an element tree with a hash for every subtree."""

import html
import re
from collections import defaultdict
from collections.abc import Iterator

import xxhash

from wordloom.llm.page_markup import (
    BLOCK_TAGS,
    HEADING_TAGS,
    ElementRole,
    classify_element,
)

# Matches a comment, a raw-text element, a tag or a declaration, any of which may be truncated.
MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(script|style|textarea|title)(?=[\s>]).*?(?:</\1\s*>|\Z)
    | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)
      (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    | <[!?/][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Open elements that each start tag implicitly closes. Every block tag also closes an open <p>.
IMPLIED_END_TAGS = {
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "li": ("li",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}


class Element:
    """An HTML element whose children are elements or decoded text.

    `digest` hashes the subtree's tags and text. It excludes attributes, which a template varies
    from page to page. Character counts exclude whitespace. `n_prose`, `has_heading` and
    `has_marked` consider only content elements, and prose excludes links and headings.
    """

    def __init__(self, tag: str, attributes: dict[str, str]):
        self.tag = tag
        self.attributes = attributes
        self.role = classify_element(tag, attributes)
        self.is_content = (
            self.role is ElementRole.CONTENT or self.role is ElementRole.ARTICLE
        )
        self.children: list[Element | str] = []
        self.digest = self.n_own_chars = 0
        self.n_chars = self.n_link_chars = self.n_links = self.n_prose = 0
        self.has_blocks = self.has_heading = self.has_headline = False
        self.has_marked = self.holds_article = False

    @property
    def is_header(self) -> bool:
        """Whether the tag or class identifies this element as a header."""
        return (
            self.tag == "header" or "header" in self.attributes.get("class", "").lower()
        )

    def elements(self) -> list["Element"]:
        """Return the child elements that contain text."""
        return [
            child
            for child in self.children
            if not isinstance(child, str) and child.n_chars
        ]

    def subtrees(self) -> Iterator["Element"]:
        """Yield this element and all descendants that contain text, in document order."""
        stack = [self]
        while stack:
            element = stack.pop()
            yield element
            stack += reversed(element.elements())

    def close(self) -> None:
        """Compute the digest and counts. All children must already be closed."""
        hash_parts = [self.tag]
        for child in self.children:
            if isinstance(child, str):
                hash_parts.append("".join(child.split()))
                self.n_own_chars += len(hash_parts[-1])
            elif child.n_chars:
                hash_parts.append(f" {child.digest} ")
        self.digest = xxhash.xxh3_64_intdigest("".join(hash_parts).encode()) >> 1
        self.tally()

    def replace_children(self, new_children: list["Element"]) -> None:
        """Replace the children and reset the role to CONTENT.

        An emptied block still separates the text on either side of it.
        """
        self.children, self.n_own_chars = list(new_children), 0
        self.role, self.is_content = ElementRole.CONTENT, True
        self.tally()

    def tally(self) -> None:
        """Recompute the counts and flags from the current children."""
        self.n_chars = self.n_prose = self.n_own_chars
        self.n_link_chars = self.n_links = 0
        self.has_blocks = self.has_heading = self.has_headline = False
        self.has_marked = self.holds_article = False
        for child in self.children:
            if isinstance(child, str):
                continue
            if child.is_content:
                self.n_prose += child.n_prose
                self.has_heading |= child.has_heading
                self.has_marked |= child.has_marked or child.role is ElementRole.ARTICLE
            if child.n_chars:
                self.n_chars += child.n_chars
                self.n_link_chars += child.n_link_chars
                self.n_links += child.n_links
                self.has_blocks |= child.has_blocks or child.tag in BLOCK_TAGS
                self.has_headline |= child.has_headline
                self.holds_article |= child.holds_article
        if self.tag == "a" and "href" in self.attributes:
            self.n_links, self.n_link_chars, self.n_prose = 1, self.n_chars, 0
        elif self.tag in HEADING_TAGS and self.n_chars:
            self.has_heading, self.n_prose = True, self.n_prose * self.has_blocks
            self.has_headline |= self.tag == "h1"
        elif self.role is ElementRole.ARTICLE:
            self.holds_article |= (
                self.tag != "article" or self.has_headline or self.has_heading
            )


def parse_html(source: str) -> Element:
    """Parse any string into an element tree, inferring missing end tags and ignoring stray ones."""
    stack, position = _OpenElementStack(), 0
    root = stack.elements[0]
    for match in MARKUP_PATTERN.finditer(source):
        if match.start() > position:
            stack.elements[-1].children.append(
                _unescape_html(source[position : match.start()])
            )
        position = match.end()
        closing, tag, attributes = match.group("closing", "tag", "attributes")
        if tag and closing:
            stack.end(tag.lower())
        elif tag:
            stack.start(tag.lower(), attributes)
    stack.elements[-1].children.append(_unescape_html(source[position:]))
    stack.close_from(1)
    root.close()
    return root


class _OpenElementStack:
    """The stack of open elements, indexed by tag so that lookups take constant time at any depth."""

    def __init__(self):
        self.elements = [Element("html", {})]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._block_depths = [0]

    def start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self.end("head")
            tags_to_close = ("p", *IMPLIED_END_TAGS.get(tag, ()))
            while self.elements[self._block_depths[-1]].tag in tags_to_close:
                self.close_from(self._block_depths[-1])
        pairs = ATTRIBUTE_PATTERN.findall(attributes) if attributes else ()
        element = Element(
            tag, {name.lower(): value.strip("\"'") for name, value in pairs}
        )
        self.elements[-1].children.append(element)
        if tag not in VOID_TAGS and not (attributes.endswith("/") and tag != "a"):
            self._depths[tag].append(len(self.elements))
            if tag in BLOCK_TAGS:
                self._block_depths.append(len(self.elements))
            self.elements.append(element)

    def end(self, tag: str) -> None:
        if depths := self._depths[tag]:
            self.close_from(depths[-1])

    def close_from(self, depth: int) -> None:
        while len(self.elements) > depth:
            element = self.elements.pop()
            self._depths[element.tag].pop()
            if element.tag in BLOCK_TAGS:
                self._block_depths.pop()
            element.close()


def _unescape_html(text: str) -> str:
    return (
        html.unescape(OVERLONG_CHAR_REF_PATTERN.sub("�", text)) if "&" in text else text
    )
