"""Classify HTML elements as content or boilerplate from their tags and attributes."""

import re
from enum import Enum, auto

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dl dt figcaption figure li ol p pre table tbody td tfoot th thead tr ul".split()
)
BLOCK_TAGS = PROSE_TAGS | frozenset(
    """address article aside body center details dialog div fieldset footer form header hgroup hr
    html main menu nav section summary""".split()
)
# Elements that surround or interrupt an article, or that render no prose.
BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer head header iframe label menu nav noscript object
    select svg template video""".split()
)
# A class, id or role indicates boilerplate only if all its words are in these three sets and at
# least one is not a layout word. "site-footer" matches; "with-sidebar" and "binary-search" do not.
COMMENT_WORDS = frozenset("comment commentlist comments replies reply".split())
BOILERPLATE_WORDS = COMMENT_WORDS | frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs complementary consent
    contentinfo cookie cookies copyright dialog footer header masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related search share sidebar social sponsor
    sponsored subscribe tags toolbar widget""".split()
)
LAYOUT_WORDS = frozenset(
    """area articles bar block body bottom box buttons container content form global inner item left
    links list main outer page panel posts primary reader right secondary section signup site slot
    stories thread top unit user wrap wrapper""".split()
)
NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class ElementRole(Enum):
    """The role of an element in a page, as indicated by its markup. Defaults to CONTENT."""

    CONTENT = auto()
    ARTICLE = auto()
    # Boilerplate, identified by its tag.
    FURNITURE = auto()
    # Possible boilerplate: a form, a hidden element, or one matched only by class, id or role.
    # Such elements sometimes wrap the entire page.
    SUSPECT = auto()
    COMMENTS = auto()


def classify_element(tag: str, attributes: dict[str, str]) -> ElementRole:
    """Return an element's role. Boilerplate keywords apply only to non-heading block elements."""
    if tag in BOILERPLATE_TAGS:
        return ElementRole.FURNITURE
    if tag == "main" or attributes.get("role") == "main":
        return ElementRole.ARTICLE
    if attributes and tag not in ("html", "body"):
        if "hidden" in attributes or HIDDEN_STYLE_PATTERN.search(
            attributes.get("style", "")
        ):
            return ElementRole.SUSPECT
        if tag in BLOCK_TAGS and tag not in HEADING_TAGS:
            attr_matches = {
                name: _find_boilerplate_words(attributes.get(name, ""))
                for name in ("class", "role")
            }
            id_matches = _find_boilerplate_words(attributes.get("id", ""))
            if COMMENT_WORDS & (id_matches | attr_matches["class"]):
                return ElementRole.COMMENTS
            # Ignore section ids, which are derived from titles (e.g. "cookies" in a recipe).
            if any(attr_matches.values()) or (id_matches and tag != "section"):
                return ElementRole.SUSPECT
    return {"article": ElementRole.ARTICLE, "form": ElementRole.SUSPECT}.get(
        tag, ElementRole.CONTENT
    )


def _find_boilerplate_words(attribute_value: str) -> set[str]:
    matches = set()
    for name in attribute_value.split():
        words = set(map(str.lower, NAME_WORD_PATTERN.findall(name))) - LAYOUT_WORDS
        if words <= BOILERPLATE_WORDS:
            matches |= words
    return matches
