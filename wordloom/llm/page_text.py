"""Extract the main text from a page's element tree, given its site's template.

Subtrees that recur across pages are removed first. Markup heuristics then catch the rest: comments,
rotating ads, and boilerplate on hosts with few pages. Both passes evaluate an element relative to
its frame: the nearest ancestor with a role other than CONTENT, or the page root if there is none.
All traversals are iterative, so nesting depth is unlimited.
"""

from collections import Counter
from collections.abc import Callable, Iterator, Set

from wordloom.llm.page_markup import BLOCK_TAGS, HEADING_TAGS, PROSE_TAGS, ElementRole
from wordloom.llm.page_tree import Element

# Maximum number of characters between the links of a menu.
SEPARATOR_CHARS = 3
SENTENCE_CHARS, PARAGRAPH_CHARS = 60, 200
PROSE_KIND = "prose"


def delete_template(
    page: Element, recurring_digests: Set[int], sitewide_digests: Set[int]
) -> int:
    """Delete the block subtrees with the given digests and return the number of characters removed.

    Articles can share passages, so a recurring block is kept if it looks like part of the article:
    it sits among non-recurring paragraphs of the same style, or is plain prose in a marked article.
    Site-wide blocks are deleted even in those cases. Siblings that together make up most of the
    article are kept however often they recur, since the other pages are then revisions of this one.
    """
    if not recurring_digests:
        return 0
    initial_chars = page.n_chars
    has_unique_heading = any(
        e.tag in HEADING_TAGS and e.digest not in recurring_digests
        for e in page.subtrees()
    )

    def prune(parent: Element, frame: Element) -> None:
        children = parent.elements()
        recurring_children = [
            child for child in children if child.digest in recurring_digests
        ]
        in_article = (
            frame.role is ElementRole.ARTICLE or parent.digest in recurring_digests
        )
        content_styles = {
            _style_key(c)
            for c in children
            if not c.has_blocks and c.digest not in recurring_digests
        }
        if in_article:
            content_styles.add((PROSE_KIND, ""))
        has_recurring_title = not has_unique_heading and any(
            c.has_heading for c in recurring_children if c.is_content
        )
        prose_by_kind = Counter()
        for child in recurring_children:
            prose_by_kind[_element_kind(child)] += child.n_prose * child.is_content
        dominant_kinds = {
            kind
            for kind, n_prose in prose_by_kind.items()
            if 2 * n_prose > frame.n_prose
        }

        def should_keep(child: Element) -> bool:
            kind = _element_kind(child)
            is_rare = child.digest not in sitewide_digests
            if not child.is_content:
                return not _is_boilerplate(child, frame)
            if kind in dominant_kinds or (dominant_kinds and child.tag in HEADING_TAGS):
                if (
                    in_article
                    or has_recurring_title
                    or prose_by_kind[kind] == frame.n_prose
                ):
                    return True
                if is_rare and (
                    kind == PROSE_KIND or 2 * child.n_prose > frame.n_prose
                ):
                    return True
            return is_rare and (
                _style_key(child) in content_styles or child.holds_article
            )

        for child in [child for child in recurring_children if not should_keep(child)]:
            child.replace_children([])

    _edit_blocks(page, prune)
    return initial_chars - page.n_chars


def main_text(page: Element) -> str:
    """Return the blocks from `extract_main_blocks`, joined by blank lines."""
    return "\n\n".join(extract_main_blocks(page))


def extract_main_blocks(page: Element) -> list[str]:
    """Delete boilerplate in place and return the article's text blocks with whitespace collapsed.

    The article is identified by its markup, falling back to the container of the page's headline.
    """
    _edit_blocks(page, _delete_boilerplate)
    roots = _find_marked_article(page) or [_find_headline_container(page)]
    return [block for root in roots for block in _extract_text_blocks(root)]


def _find_marked_article(page: Element) -> list[Element]:
    """Return the elements marked up as the main article, if any.

    Comments and teasers also use <article>, but they are small and have no headline.
    """
    candidates = list(
        _find_outermost(page, lambda element: element.role is ElementRole.ARTICLE)
    )
    articles = [
        a
        for candidate in candidates
        for a in _find_outermost(candidate, lambda e: e.tag == "article")
    ]
    if any(candidate.has_headline for candidate in candidates):
        return [article for article in articles if article.has_headline] or candidates
    is_aside = (
        candidates == articles
        and page.n_prose > PARAGRAPH_CHARS + 4 * _count_chars(candidates)
    )
    titled = [article for article in articles if article.has_heading]
    return (
        []
        if is_aside
        else (
            titled
            if 2 * _count_chars(titled) > _count_chars(candidates)
            else candidates
        )
    )


def _edit_blocks(page: Element, edit: Callable[[Element, Element], None]) -> None:
    """Call `edit(parent, frame)` top-down on each parent of blocks, then recompute the counts."""
    stack, visited = [(page, page)], []
    while stack:
        parent, frame = stack.pop()
        frame = frame if parent.role is ElementRole.CONTENT else parent
        edit(parent, frame)
        visited.append(parent)
        stack += [(child, frame) for child in parent.elements() if child.has_blocks]
    for parent in reversed(visited):
        parent.tally()


def _delete_boilerplate(parent: Element, frame: Element) -> None:
    children = parent.elements()
    in_article = frame.role is ElementRole.ARTICLE
    has_paragraphs = any(child.tag == "p" and child.n_prose for child in children)
    is_prose_container = has_paragraphs and parent.tag not in ("html", "body")
    for previous, child in zip([None, *children], children):
        if not child.is_content:
            if _is_boilerplate(child, frame):
                is_article_header = (
                    in_article or is_prose_container
                ) and child.is_header
                headings = (
                    _find_outermost(child, lambda e: e.tag in HEADING_TAGS)
                    if is_article_header
                    else []
                )
                child.replace_children(list(headings))
        elif _is_link_heavy(child) and not (
            parent.tag != "html" and _is_link_heavy(parent)
        ):
            # Treat links among an article's paragraphs or under a heading as references.
            is_reference = in_article or (
                previous and (is_prose_container or previous.tag in HEADING_TAGS)
            )
            if not (is_reference and (child.tag in PROSE_TAGS or child.has_blocks)):
                child.replace_children([])


def _is_boilerplate(element: Element, frame: Element) -> bool:
    """Return whether an element marked up as non-content is actually boilerplate.

    A whole page may be wrapped in a form, a "sidebar" or an unclosed menu. An attribute match
    therefore removes most of a page only if an article can be found outside the element.
    """
    non_link_chars = element.n_chars - element.n_link_chars
    is_dominant = 2 * non_link_chars > frame.n_chars - frame.n_link_chars
    if element.role is ElementRole.COMMENTS:
        return not is_dominant or frame.n_prose > 0 or frame.has_marked
    if is_dominant and element.holds_article:
        return False
    if (
        element.role is ElementRole.FURNITURE
        or frame.has_marked
        or not (is_dominant or element.holds_article)
    ):
        return True
    if frame.has_heading and frame.n_prose:
        return frame.n_prose >= SENTENCE_CHARS or non_link_chars < PARAGRAPH_CHARS
    return (
        frame.n_prose > 0
        and non_link_chars < PARAGRAPH_CHARS
        and not element.has_heading
    )


def _is_link_heavy(element: Element) -> bool:
    min_links = 2 if element.tag in PROSE_TAGS else 1
    return (
        element.n_links >= min_links
        and element.tag in BLOCK_TAGS
        and element.tag not in ("html", "body")
        and element.role is not ElementRole.ARTICLE
        and not (element.holds_article and element.has_headline)
        and element.n_chars - element.n_link_chars
        <= SEPARATOR_CHARS * (element.n_links - 1)
    )


def _find_outermost(
    root: Element, predicate: Callable[[Element], bool]
) -> Iterator[Element]:
    """Yield the outermost matches, without descending into boilerplate that contains no article."""
    stack = [root]
    while stack:
        element = stack.pop()
        if predicate(element):
            yield element
        elif (
            element is root
            or element.role is not ElementRole.FURNITURE
            or element.holds_article
        ):
            stack += reversed(element.elements())


def _find_headline_container(page: Element) -> Element:
    """Return the smallest element containing the only headline, some prose and most of the text."""
    container = page
    while True:
        candidates = [child for child in container.elements() if child.has_headline]
        if (
            len(candidates) != 1
            or not candidates[0].n_prose
            or 2 * candidates[0].n_chars <= page.n_chars
        ):
            return container
        container = candidates[0]


def _extract_text_blocks(root: Element) -> list[str]:
    blocks: list[list[str]] = [[]]
    # None is a sentinel for a block boundary.
    stack: list[Element | str | None] = [root]
    after_break = False
    while stack:
        node = stack.pop()
        if isinstance(node, str):
            blocks[-1].append(node)
            after_break = after_break and not node.strip()
        elif node is None:
            blocks.append([])
        elif node.tag == "br":
            # A single <br> is whitespace; two in a row end the paragraph.
            stack.append(None if after_break else " ")
            after_break = True
        elif node.tag in BLOCK_TAGS:
            stack += [None, *reversed(node.children), None]
        elif node.is_content or node.has_blocks:
            stack += reversed(node.children)
    return [
        text for block in blocks if block and (text := " ".join("".join(block).split()))
    ]


def _count_chars(elements: list[Element]) -> int:
    return sum(element.n_chars for element in elements)


def _element_kind(element: Element) -> str:
    if element.tag in PROSE_TAGS:
        return PROSE_KIND
    return f"{element.tag} of blocks" if element.has_blocks else element.tag


def _style_key(element: Element) -> tuple[str, str]:
    return _element_kind(element), element.attributes.get("class", "")
