"""Extract visible text blocks from possibly malformed HTML and classify them by their markup."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple
from zlib import crc32

# Block labels derived from the markup: no signal (UNDECLARED), article body text (PROSE), and
# boilerplate or text outside the article (FURNITURE).
UNDECLARED, PROSE, FURNITURE = range(3)

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</\1[^>]*>|\Z)
           | (/?)([a-z][^\s/>]*+) ((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) >?
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([\w-]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")

# HTML tags grouped by category.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img input ins kbd link mark meta nobr "
    "picture q rp rt ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
_EMPTY_TAGS = frozenset("area base body br col embed head hr html param track".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | frozenset(
    "blockquote caption dd dl dt figcaption figure li ol p pre section table tbody td tfoot th "
    "thead tr ul".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer label menu nav object select svg video".split()
)
_SIBLING_CLOSED_TAGS = frozenset("dd dt li option td th tr".split())

# Keywords that indicate boilerplate in a class, id or ARIA role.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related replies reply search share sidebar social "
    "sponsor sponsored subscribe widget".split()
)


class Block(NamedTuple):
    """A run of text between two block-level tags."""

    text: str
    slot: int
    """Hash of the enclosing tags and classes, identifying the block's position in the site template."""
    declared: int


@dataclass(slots=True)
class _Element:
    name: str
    parent: "_Element | None"
    slot: int = 0
    kind: str = ""
    """``article``, ``main``, ``header``, ``furniture`` (boilerplate), ``suspect`` or an empty string."""
    characters: int = 0
    holds_content: bool = False
    is_furniture: bool = False
    is_inside: bool = False
    is_prose: bool = False
    in_header: bool = False


def extract_blocks(html: str) -> list[Block]:
    """Return the text blocks in document order, with HTML entities decoded and whitespace collapsed.

    Scripts, styles, comments and the title are skipped. Unclosed and unmatched tags are tolerated.
    """
    elements, texts = _parse_html(html)
    has_article = _classify_elements(elements)
    blocks = []
    for text, element, only_links in texts:
        is_title = (
            element.name == "h1" or element.is_inside and element.name in _HEADING_TAGS
        )
        if (
            element.is_furniture
            or element.in_header
            and not (is_title and element.is_inside)
        ):
            label = FURNITURE
        elif element.is_prose:
            label = PROSE
        elif only_links or has_article and not element.is_inside and not is_title:
            label = FURNITURE
        else:
            label = UNDECLARED
        blocks.append(Block(text, element.slot, label))
    return blocks


def _parse_html(html: str) -> tuple[list[_Element], list[tuple[str, _Element, bool]]]:
    """Parse HTML into block-level elements (parents first) and ``(text, element, only_links)`` tuples."""
    current = _Element("", None)
    elements = [current]
    texts = []
    open_tag_counts = Counter()
    fragments, in_link, only_links = [], False, True

    def close_element(tag: str) -> _Element:
        element = current
        while element.name != tag:
            open_tag_counts[element.name] -= 1
            element = element.parent
        open_tag_counts[tag] -= 1
        return element.parent

    parts = [*_MARKUP.split(html), None, "", "br", ""]
    for text, closing, tag, attributes in zip(
        parts[::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if text:
            fragments.append(unescape(_OVERLONG_REFERENCE.sub("\ufffd", text)))
            only_links = only_links and (
                in_link or not any(map(str.isalnum, fragments[-1]))
            )
        if not tag:
            continue
        tag = tag.lower()
        if tag in _INLINE_TAGS:
            in_link = not closing if tag == "a" else in_link
            continue
        if fragments:
            if block_text := " ".join("".join(fragments).split()):
                texts.append(
                    (
                        block_text,
                        current,
                        only_links and any(map(str.isalnum, block_text)),
                    )
                )
                current.characters += len(block_text)
            fragments, only_links = [], True
        if closing:
            in_link = False
            if open_tag_counts[tag]:
                current = close_element(tag)
        elif tag not in _EMPTY_TAGS and not attributes.endswith("/"):
            if current.name == "p" and tag not in _BOILERPLATE_TAGS:
                current = close_element("p")
            if current.name == tag and tag in _SIBLING_CLOSED_TAGS:
                current = close_element(tag)
            current = _create_element(tag, attributes, current)
            elements.append(current)
            open_tag_counts[tag] += 1
    return elements, texts


def _create_element(tag: str, attributes: str, parent: _Element) -> _Element:
    attr_values, keywords = {}, set()
    if attributes:
        attr_values = {
            key: "".join(value)
            for key, *value in _ATTRIBUTE.findall(attributes.lower())
        }
        identifiers = " ".join(
            attr_values.get(key, "") for key in ("class", "id", "role")
        )
        keywords = set(re.findall("[a-z]+", identifiers))
    is_hidden = "hidden" in attr_values or "display:none" in attr_values.get(
        "style", ""
    ).replace(" ", "")
    if tag in _BOILERPLATE_TAGS or is_hidden:
        kind = "furniture"
    elif tag == "main" or attr_values.get("role") == "main":
        kind = "main"
    elif (
        tag == "form"
        or tag not in _HEADING_TAGS
        and not keywords.isdisjoint(_BOILERPLATE_KEYWORDS)
    ):
        kind = "suspect"
    elif tag == "header" or tag not in _HEADING_TAGS and "header" in keywords:
        kind = "header"
    else:
        kind = "article" if tag == "article" else ""
    path_hash = crc32(" ".join([tag, *sorted(keywords)]).encode(), parent.slot)
    return _Element(tag, parent, path_hash, kind)


def _classify_elements(elements: list[_Element]) -> bool:
    """Flag boilerplate and article elements in place; return whether an article container was found."""
    root, *descendants = elements
    for element in reversed(descendants):
        element.holds_content |= element.name == "h1" or element.kind == "main"
        element.parent.holds_content |= element.holds_content
        element.parent.characters += element.characters

    content_kinds = set()
    for element in descendants:
        # A form, or a class such as "with-sidebar", may just wrap the page's content.
        is_large = element.name == "article" or 2 * element.characters > root.characters
        is_wrapper = element.holds_content and is_large
        is_boilerplate = (
            element.kind == "furniture" or element.kind == "suspect" and not is_wrapper
        )
        element.is_furniture = is_boilerplate or element.parent.is_furniture
        if element.characters and not element.is_furniture:
            content_kinds.add(element.kind)

    container_kind = next(
        (kind for kind in ("article", "main") if kind in content_kinds), None
    )
    for element in descendants:
        parent = element.parent
        is_container = element.kind == container_kind
        element.is_inside = is_container or parent.is_inside
        element.is_prose = (
            is_container or parent.is_prose and element.name in _PROSE_TAGS
        )
        element.in_header = not is_container and (
            element.kind == "header" or parent.in_header
        )
    return container_kind is not None
