"""Split an HTML page into text blocks annotated with their DOM position and page zone."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Marked up as a menu, sidebar, advert, comment or similar.
BOILERPLATE = "furniture"
# Inside and outside the element that the page marks up as its article.
ARTICLE, OUTSIDE = "article", "outside"
# Inside and outside the element with the most non-link text, for pages without article markup.
DENSEST, UNMARKED = "densest", "unmarked"

# HTML tags grouped by layout and parsing behaviour.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol
    p pre search section summary table tbody td tfoot th thead tr ul""".split()
)
_SECTION_TAGS = frozenset("blockquote dl ol section ul".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    "p": _BLOCK_TAGS - {"br"},
}
# Tags, and keywords in class, id and role attributes, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies dialog foot footer header masthead
    menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended
    related replies reply respond share sharing side sidebar signup social sponsor sponsored
    subscribe toolbar topbar widget""".split()
)
_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_MARKUP_START = re.compile("<[A-Za-z/!?]")
_OVERLONG_CHAR_REF = re.compile("&#[0-9]{100,};?")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False)
class _Element:
    tag: str
    parent: "_Element | None" = None
    depth: int = 0
    box: "_Element | None" = None
    marks: frozenset[str] = frozenset()
    landmark: str | None = None
    unread: bool = False
    in_link: bool = False
    prose: int = 0
    near_prose: float = 0
    holds_title: bool = False
    holds_main: bool = False
    zone: str = UNMARKED


@dataclass
class _Block:
    box: _Element
    parts: list[str] = field(default_factory=list)
    link_chars: int = 0
    chars: int = 0


class _BlockParser(HTMLParser):
    """Collect elements in document order, and the text blocks between block-level tags."""

    def __init__(self) -> None:
        super().__init__()
        self.current = _Element("")
        self.current.box = self.current
        self.elements = [self.current]
        self.blocks: list[_Block] = []
        self._open_tags: Counter[str] = Counter()
        self._in_block = False

    def _close(self, tag: str) -> None:
        while self._open_tags[tag]:
            closed, self.current = self.current, self.current.parent
            self._open_tags[closed.tag] -= 1
            if closed.tag == tag:
                break

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not self.current.unread:
            self._in_block = False
        while tag in _IMPLICITLY_CLOSED_BY.get(self.current.box.tag, ()):
            if self.current.unread and not self.current.box.unread:
                break
            self._close(self.current.box.tag)
        if tag in _VOID_TAGS:
            return
        parent = self.current
        attributes = {name: value or "" for name, value in attrs}
        element = self.current = _Element(tag, parent, parent.depth + 1)
        element.box = element if tag in _BLOCK_TAGS else parent.box
        element.in_link = parent.in_link or (tag == "a" and "href" in attributes)
        if (role := attributes.get("role", tag)) in ("article", "main"):
            element.landmark = role
        element.marks = _BOILERPLATE_TAGS & {tag}
        if attr_text := " ".join(
            attributes[name] for name in ("class", "id", "role") if name in attributes
        ):
            element.marks |= _BOILERPLATE_KEYWORDS & set(
                map(str.lower, _NAME_TOKEN_PATTERN.findall(attr_text))
            )
        is_hidden = (
            "hidden" in attributes
            or _HIDDEN_STYLE.search(attributes.get("style", "")) is not None
        )
        element.unread = parent.unread or is_hidden or tag in _SKIPPED_TAGS
        self.elements.append(element)
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS and not self.current.unread:
            self._in_block = False
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if self.current.unread or (not self._in_block and data.isspace()):
            return
        if not self._in_block or self.blocks[-1].box is not self.current.box:
            self.blocks.append(_Block(self.current.box))
            self._in_block = True
        block = self.blocks[-1]
        n_chars = len(data.strip())
        block.parts.append(data)
        block.chars += n_chars
        block.link_chars += n_chars * self.current.in_link

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Parse ``<![...`` as a comment, as browsers do; the standard parser may fail on it."""
        return self.parse_bogus_comment(i, report)


def _accumulate_element_stats(elements: list[_Element], blocks: list[_Block]) -> None:
    """Propagate non-link text length and the presence of ``h1`` and ``main`` up the DOM tree."""
    for block in blocks:
        block.box.prose += block.chars - block.link_chars
    for element in reversed(elements[1:]):
        element.holds_title |= element.tag == "h1"
        element.holds_main |= element.tag == "main"
        element.parent.prose += element.prose
        element.parent.holds_title |= element.holds_title
        element.parent.holds_main |= element.holds_main


def _is_boilerplate(element: _Element, page_prose_chars: int) -> bool:
    """Check for boilerplate markers, ignoring article wrappers and the article's title header."""
    if not element.marks or element.tag in ("html", "body") or element.holds_main:
        return False
    if element.marks == {"header"} and element.parent.zone == ARTICLE:
        return not element.holds_title
    return not (
        element.holds_title
        and (element.landmark or 2 * element.prose > page_prose_chars)
    )


def _find_main_element(elements: list[_Element], blocks: list[_Block]) -> _Element:
    """Return the marked-up article unless it is only a teaser, else the highest-scoring element.

    Each paragraph adds its non-link text length to its container's score, and half of that to the
    container's parent. Scores are doubled for elements that contain the title.
    """
    root = elements[0]
    block_counts = Counter(block.box for block in blocks)
    for block in (block for block in blocks if block.box.zone != BOILERPLATE):
        box = block.box
        prose_chars = block.chars - block.link_chars
        is_container = box.landmark or (block_counts[box] > 1 and box.tag != "p")
        container = box if is_container else box.parent or root
        if container.tag in _SECTION_TAGS:
            container = container.parent
        container.near_prose += prose_chars
        (container.parent or root).near_prose += prose_chars / 2
    densest = max(
        reversed(elements), key=lambda elem: elem.near_prose * (1 + elem.holds_title)
    )
    articles = (
        elem
        for elem in elements
        if elem.landmark == "article" and elem.zone != BOILERPLATE
    )
    article = max(
        articles, key=lambda elem: (elem.holds_title, elem.prose), default=densest
    )
    return (
        article
        if article.holds_title or 2 * article.prose > densest.near_prose
        else densest
    )


def _assign_zones(elements: list[_Element], blocks: list[_Block]) -> None:
    root, *descendants = elements
    for element in descendants:
        if element.parent.zone == BOILERPLATE or _is_boilerplate(element, root.prose):
            element.zone = BOILERPLATE
        else:
            element.zone = ARTICLE if element.landmark else element.parent.zone
    main_element = _find_main_element(elements, blocks)
    inside_zone, outside_zone = (
        (ARTICLE, OUTSIDE) if main_element.zone == ARTICLE else (DENSEST, UNMARKED)
    )
    for element in (element for element in elements if element.zone != BOILERPLATE):
        in_main = element is main_element or (
            element is not root and element.parent.zone == inside_zone
        )
        element.zone = inside_zone if in_main else outside_zone


def _tree_distance(a: _Element, b: _Element) -> int:
    distance = 0
    while a is not b:
        a, b = (a.parent, b) if a.depth >= b.depth else (a, b.parent)
        distance += 1
    return distance


def read_blocks(html: str | None) -> list[tuple[str, str, str, float, int, int | None]]:
    """Parse a page into its visible text blocks, in document order.

    Each tuple holds the block's text, tag, zone, link density, DOM distance from the previous
    block, and the index of the previous block with the same parent.
    """
    parser = _BlockParser()
    parser.feed(_OVERLONG_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", html or ""))
    # Drop markup truncated at the end of the page, as browsers do; close() would emit it as text.
    if not _MARKUP_START.match(parser.rawdata):
        parser.close()
    blocks = [block for block in parser.blocks if block.chars]
    _accumulate_element_stats(parser.elements, blocks)
    _assign_zones(parser.elements, blocks)
    rows, last_index_by_parent = [], {}
    for index, block in enumerate(blocks):
        box = block.box
        text = " ".join("".join(block.parts).split())
        distance = _tree_distance(blocks[max(index - 1, 0)].box, box)
        link_density = block.link_chars / block.chars
        rows.append(
            (
                text,
                box.tag,
                box.zone,
                link_density,
                distance,
                last_index_by_parent.get(box.parent),
            )
        )
        last_index_by_parent[box.parent] = index
    return rows
