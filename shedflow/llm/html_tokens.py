"""Tokenize an HTML page for template inference.

A token is a block element or its text. It is identified by its *role*, the path of tags and class names
from the root, so identical markup in a menu and in an article produces different tokens.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

import xxhash

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Layout containers, and the full set of elements that start a new text block.
CONTAINERS = frozenset(
    "article aside center details dialog div fieldset footer form header main nav section".split()
)
_BLOCK_TAGS = CONTAINERS.union(
    HEADINGS,
    "address blockquote caption dd dl dt figcaption figure li menu ol p pre summary table td th tr ul".split(),
)
# Tags that never open an element: void elements, plus html, head and body, which are implied even if omitted.
_UNPAIRED_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": "li",
    "dd": "dd dt",
    "dt": "dd dt",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}

# Tags, and keywords in a class, id or role attribute, that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer label menu nav select svg template video".split()
)
_BOILERPLATE_WORDS = frozenset("""
    ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment
    commentlist comments complementary consent contentinfo cookie cookies copyright dialog disclaimer disqus
    footer gdpr logo masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo
    recommended related replies reply search share sharing sidebar signup social sponsor sponsored subscribe
    toolbar topbar widget
    """.split())
# Position and presentation words, ignored when matching boilerplate keywords. A name with a word in neither set,
# such as "related-work" or "has-sidebar", describes the element's topic or contents and does not mark boilerplate.
_LAYOUT_WORDS = frozenset("""
    area articles bar block body bottom box button buttons container content form global holder icons inline inner
    item items left link links list main mobile outer page panel post posts primary reader right secondary section
    site slot sticky stories thread top unit user wrap wrapper
    """.split())
# Boilerplate keywords are ignored on content tags, and inside code tags, where classes only highlight syntax.
_CONTENT_TAGS = HEADINGS | {"article", "main"}
_CODE_TAGS = ("code", "pre")

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    | <[!?][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_DIGITS = re.compile(r"\d+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(eq=False, slots=True)
class Element:
    """A block element. ``name`` is its first class, falling back to its id, with digits removed."""

    place: int
    tag: str
    name: str
    role: int
    parent: "Element | None"
    is_declared_furniture: bool = False
    children: Counter = field(default_factory=Counter)


class Block(NamedTuple):
    """A run of text between two block boundaries. Two consecutive ``<br>`` tags also count as a boundary."""

    place: int
    element: Element
    token: int
    text: str
    link_chars: int

    @property
    def prose(self) -> int:
        return len(self.text) - self.link_chars


class Page(NamedTuple):
    """Elements and blocks in document order, sharing one position index (``place``). The first element is the root."""

    elements: list[Element]
    blocks: list[Block]


class _OpenElement(NamedTuple):
    tag: str
    element: Element
    in_link: bool
    is_muted: bool


def parse_page(html: str) -> Page:
    """Parse any string as HTML. Unmatched end tags are ignored, and unclosed elements are closed with their parent."""
    parser, position = _PageParser(), 0
    for match in _MARKUP.finditer(html):
        parser.add_text(html[position : match.start()])
        position = match.end()
        if match[2]:
            parser.close(match[3].lower())
        elif match[3]:
            parser.open(match[3].lower(), match[4])
    parser.add_text(html[position:])
    parser.end_block()
    return parser.page


class _PageParser:
    def __init__(self):
        self.page = Page([Element(0, "body", "", 0, None)], [])
        self._stack = [_OpenElement("body", self.page.elements[0], False, False)]
        self._open_tags = Counter()
        self._after_break = False
        self._texts, self._link_chars = [], 0

    def add_text(self, text: str) -> None:
        if text and not self._stack[-1].is_muted:
            self._after_break &= text.isspace()
            self._texts.append(_decode_entities(text))
            self._link_chars += len(self._texts[-1].strip()) * self._stack[-1].in_link

    def end_block(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            element = self._stack[-1].element
            link_chars = min(self._link_chars, len(text))
            self.page.blocks.append(
                Block(
                    self._place(), element, _hash(text, element.role), text, link_chars
                )
            )
        self._texts, self._link_chars = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag == "hr" or tag == "br" and self._after_break:
            self.end_block()
        elif tag == "br":
            self.add_text(" ")
            self._after_break = True
        if (
            tag in _UNPAIRED_TAGS
            or tag not in _BLOCK_TAGS
            and tag != "a"
            and attributes.endswith("/")
        ):
            return
        name, is_boilerplate, is_hidden = (
            _parse_attributes(attributes) if attributes else ("", False, False)
        )
        is_boilerplate &= tag not in _CONTENT_TAGS and not any(
            map(self._open_tags.get, _CODE_TAGS)
        )
        is_boilerplate |= tag in BOILERPLATE_TAGS or tag == "form"
        if tag in _BLOCK_TAGS:
            self.end_block()
            while (
                enclosing := self._stack[-1].element.tag
            ) == "p" or enclosing in _IMPLIED_END_TAGS.get(tag, "").split():
                self.close(enclosing)
            element = self._add_element(tag, name, is_boilerplate)
        else:
            element = self._stack[-1].element
            is_hidden = is_hidden or is_boilerplate
        parent = self._stack[-1]
        self._stack.append(
            _OpenElement(
                tag, element, parent.in_link or tag == "a", parent.is_muted or is_hidden
            )
        )
        self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        while self._open_tags[tag]:
            if self._stack[-1].tag in _BLOCK_TAGS:
                self.end_block()
            closed_tag = self._stack.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return

    def _place(self) -> int:
        return len(self.page.elements) + len(self.page.blocks)

    def _add_element(self, tag: str, name: str, is_boilerplate: bool) -> Element:
        parent = self._stack[-1].element
        parent.children[tag, name] += 1
        # Unnamed layout elements can only be distinguished by their position among siblings.
        sibling_index = (
            parent.children[tag, name] if tag in ("div", "td") and not name else ""
        )
        role = _hash(f"<{tag} {name}{sibling_index}", parent.role)
        self.page.elements.append(
            Element(self._place(), tag, name, role, parent, is_boilerplate)
        )
        return self.page.elements[-1]


def _parse_attributes(attributes: str) -> tuple[str, bool, bool]:
    """Parse an element's attribute string into ``(name, is_boilerplate, is_hidden)``."""
    values = {
        key.lower(): "".join(value_groups)
        for key, *value_groups in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(values.get(key, "") for key in ("class", "id", "role")).split()
    word_sets = ({part.lower() for part in _NAME_PARTS.findall(name)} for name in names)
    is_boilerplate = any(
        set() < words - _LAYOUT_WORDS <= _BOILERPLATE_WORDS for words in word_sets
    )
    is_hidden = "hidden" in values or bool(
        _HIDDEN_STYLE.search(values.get("style", ""))
    )
    name = _DIGITS.sub("", names[0]) if names else ""
    return name if len(name) > 2 else "".join(names[:1]), is_boilerplate, is_hidden


def _decode_entities(text: str) -> str:
    try:
        return unescape(text)
    except (
        ValueError
    ):  # Raised for an invalid numeric character reference with thousands of digits.
        return text


def _hash(text: str, seed: int) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(), seed) >> 1
