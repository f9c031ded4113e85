"""Match a page against its host's template and extract the slot that contains the article.

The template's weights select the article element, and its whole subtree is included: headings, lists, tables and
links too. Blocks are then filtered individually to remove template notices, rotating content, surrounding menus,
and trailing repeated records such as comments. There is no cutoff point after which all content is dropped.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Set
from itertools import starmap
from typing import NamedTuple

from shedflow.llm.html_tokens import (
    CONTAINERS,
    BOILERPLATE_TAGS,
    HEADINGS,
    Block,
    Element,
    Page,
    parse_page,
)

# A slot above this link density is not treated as prose, and may be a menu.
_MAX_LINK_DENSITY = 2 / 3
# Comments and teasers follow an article and may outweigh it, so pick the first section with this fraction of the max weight.
_MAIN_WEIGHT_RATIO = 1 / 3
# Without a title, that section could be a sidebar preceding the article, so use a higher threshold.
_MAIN_WEIGHT_RATIO_WITHOUT_TITLE = 2 / 3
# Short text in these tags can repeat across articles without being a notice or an ad.
_SHORT_TEXT_TAGS = HEADINGS | {
    "caption",
    "dd",
    "dt",
    "li",
    "pre",
    "summary",
    "td",
    "th",
}


class Template(NamedTuple):
    """Text and structure shared by a host's pages. With an empty template, extraction uses only page-level signals."""

    fixed_texts: Set[int] = frozenset()
    rotating_slots: Set[int] = frozenset()
    repeating: Set[int] = frozenset()
    slot_weights: Mapping[int, float] = {}

    def explains(self, block: Block) -> bool:
        is_rotating = (
            block.element.role in self.rotating_slots
            and block.element.tag not in _SHORT_TEXT_TAGS
        )
        return is_rotating or block.token in self.fixed_texts


def extract_article_text(
    html: str, template: Template = Template(), use_hints: bool = True
) -> str:
    """Return the article's text blocks joined by blank lines. ``use_hints`` enables tag and class name heuristics."""
    page = parse_page(html)
    content = _remove_boilerplate(page) if use_hints else page.blocks
    semantic_elements = _find_semantic_content(page) if use_hints else set()
    # A page that fully matches its template is a duplicate of other pages, not an empty page.
    non_template_blocks = [
        block for block in content if not template.explains(block)
    ] or content
    link_slots = _find_link_slots(content)
    prose_blocks = [
        block for block in non_template_blocks if block.element.role not in link_slots
    ]
    if not prose_blocks:
        return ""
    titles = [block for block in prose_blocks if block.element.tag == "h1"]
    title = max(
        titles, key=lambda block: block.element in semantic_elements, default=None
    )
    section_by_element = _assign_sections(page)
    section, body = _find_main_slot(
        prose_blocks,
        title,
        semantic_elements,
        section_by_element,
        template.slot_weights,
    )
    before_body = non_template_blocks[: non_template_blocks.index(body[0])][-1:]
    title = title or next(
        (block for block in before_body if block.element.tag in HEADINGS), None
    )
    article = _find_article(section, title, semantic_elements)
    has_article_tag = article in semantic_elements and article.tag == "article"
    article_elements = _collect_subtrees(page, {article}) - _collect_subtrees(
        page, _find_repeated_records(page, body[-1], template, has_article_tag)
    )

    def is_menu(block: Block) -> bool:
        in_main_flow = (
            article.parent
            and section_by_element[block.element] is section
            and block.place > (title or body[0]).place
        )
        return block.element.role in link_slots and not (
            has_article_tag or in_main_flow
        )

    def is_structural(block: Block) -> bool:
        return (
            block.element.tag in _SHORT_TEXT_TAGS
            and block.element.role not in link_slots
        )

    non_template_set = set(non_template_blocks)
    candidates = (
        block
        for block in content
        if block is title or block.element in article_elements and not is_menu(block)
    )
    article_blocks = [
        block
        for block in candidates
        if block in non_template_set or is_structural(block)
    ]
    # Drop trailing template headings, which belonged to the removed comments or teasers.
    while (
        article_blocks[-1].element.tag in HEADINGS
        and article_blocks[-1] not in non_template_set
    ):
        article_blocks.pop()
    return "\n\n".join(block.text for block in article_blocks)


def _self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _collect_subtrees(page: Page, roots: set[Element]) -> set[Element]:
    subtree_elements = set(roots)
    for element in page.elements:
        if element.parent in subtree_elements:
            subtree_elements.add(element)
    return subtree_elements


def _find_semantic_content(page: Page) -> set[Element]:
    return _collect_subtrees(
        page, {node for node in page.elements if node.tag in ("article", "main")}
    )


def _remove_boilerplate(page: Page) -> list[Block]:
    """Return the blocks outside any element marked up as navigation, an ad, a form, a comment or similar."""
    prose_lengths, main_ancestors = Counter(), set()
    for block in page.blocks:
        prose_lengths[block.element] += block.prose
    for element in reversed(page.elements):
        prose_lengths[element.parent] += prose_lengths[element]
        if element.tag in ("h1", "main") or element in main_ancestors:
            main_ancestors |= {element, element.parent}

    def wraps_article(element: Element) -> bool:
        return (
            element in main_ancestors
            and element.tag not in BOILERPLATE_TAGS
            and 2 * prose_lengths[element] > prose_lengths[None]
        )

    boilerplate = _collect_subtrees(
        page,
        {
            node
            for node in page.elements
            if node.is_declared_furniture and not wraps_article(node)
        },
    )
    headers = _collect_subtrees(
        page, {node for node in page.elements if "header" in (node.tag, node.name)}
    )
    semantic_elements = _find_semantic_content(page)
    boilerplate |= {
        node
        for node in headers
        if not (node in semantic_elements and node.tag in HEADINGS)
    }
    return [block for block in page.blocks if block.element not in boilerplate]


def _find_link_slots(blocks: list[Block]) -> set[int]:
    excess_link_chars = Counter()
    for block in blocks:
        if block.element.tag != "h1":
            excess_link_chars[
                block.element.role
            ] += block.link_chars - _MAX_LINK_DENSITY * len(block.text)
    return set(+excess_link_chars)


def _is_container(element: Element) -> bool:
    return (element.tag in CONTAINERS or element.tag == "td") and bool(element.children)


def _assign_sections(page: Page) -> dict[Element, Element]:
    """Map each element to its section container. Paragraphs, lists and repeated containers inherit their parent's."""
    root, *descendants = page.elements
    sections = {root: root}
    for element in descendants:
        has_matching_sibling = element.parent.children[element.tag, element.name] > 1
        is_repeated = has_matching_sibling and (
            element.name or element.tag == "section"
        )
        sections[element] = (
            element
            if _is_container(element) and not is_repeated
            else sections[element.parent]
        )
    return sections


def _find_main_slot(
    prose_blocks: list[Block],
    title: Block | None,
    semantic_elements: set[Element],
    section_by_element: Mapping[Element, Element],
    slot_weights: Mapping[int, float],
) -> tuple[Element, list[Block]]:
    """Return the first section after the title that meets the weight threshold, and the blocks of its first such slot.

    Slot weights are averaged over the host's pages, so a short article is found in the same slot as the long ones.
    """
    body = prose_blocks[prose_blocks.index(title) + 1 :] if title else prose_blocks
    if not title or title.element in semantic_elements:
        body = [block for block in body if block.element in semantic_elements] or body

    blocks_by_section = defaultdict(lambda: defaultdict(list))
    for block in body or prose_blocks:
        blocks_by_section[section_by_element[block.element]][block.element.role].append(
            block
        )

    def get_slot_weight(role: int, blocks: list[Block]) -> float:
        return slot_weights.get(role, sum(block.prose for block in blocks))

    def find_first_qualifying[T](weights: dict[T, float]) -> T:
        threshold = (
            _MAIN_WEIGHT_RATIO if title else _MAIN_WEIGHT_RATIO_WITHOUT_TITLE
        ) * max(weights.values())
        return next(key for key, weight in weights.items() if weight >= threshold)

    section = find_first_qualifying(
        {
            node: sum(starmap(get_slot_weight, blocks_by_role.items()))
            for node, blocks_by_role in blocks_by_section.items()
        }
    )
    blocks_by_role = blocks_by_section[section]
    return (
        section,
        blocks_by_role[
            find_first_qualifying(
                {
                    role: get_slot_weight(role, blocks)
                    for role, blocks in blocks_by_role.items()
                }
            )
        ],
    )


def _find_article(
    section: Element, title: Block | None, semantic_elements: set[Element]
) -> Element:
    """Return the section's enclosing ``article``, else its lowest non-root common ancestor with the title, else itself."""
    title_ancestors = set(_self_and_ancestors(title and title.element))
    section_ancestors = [node for node in _self_and_ancestors(section) if node.parent]
    enclosing_articles = [
        node
        for node in section_ancestors
        if node.tag == "article" and node in semantic_elements
    ]
    return [
        *enclosing_articles,
        *(node for node in section_ancestors if node in title_ancestors),
        section,
    ][0]


def _find_repeated_records(
    page: Page, last_block: Block, template: Template, has_article_tag: bool
) -> set[Element]:
    """Find unmarked comments and teasers: containers repeated on the page or host whose parent follows the article text.

    Inside an ``article`` tag, such containers count as article content unless they are ``article`` elements themselves.
    """

    def is_record(element: Element) -> bool:
        if has_article_tag:
            return element.tag == "article"
        is_repeated = (
            element.role in template.repeating
            or element.parent.children[element.tag, element.name] > 1
        )
        has_container_child = any(tag in CONTAINERS for tag, _ in element.children)
        is_container = (
            element.tag in CONTAINERS - {"details", "section"}
            or element.tag == "li"
            and has_container_child
        )
        return is_repeated and is_container and element.parent.place > last_block.place

    return {
        element
        for element in page.elements
        if element.place > last_block.place and is_record(element)
    }
