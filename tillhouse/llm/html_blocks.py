"""Parse a web page into a flat list of text blocks with structural features from the markup."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import accumulate

BLOCK_FIELDS = {
    "text": "string",
    "words": "int",
    "link_density": "double",
    "is_heading": "boolean",
    "is_cell": "boolean",
    "is_loose": "boolean",
    "in_furniture": "boolean",
    "in_article": "boolean",
    "beside_article": "boolean",
    "with_title": "boolean",
    "box_share": "double",
    "page_loose_share": "double",
}

# HTML tags grouped by their effect on text flow. All other tags are treated as inline.
_CONTAINER_TAGS = frozenset(
    "article aside body center div footer form header main nav section".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_LINE_BREAK_TAGS = _CONTAINER_TAGS.union(
    _HEADING_TAGS,
    """address blockquote br caption dd details dialog dl dt fieldset figcaption figure hr html
    legend li menu ol p pre summary table td th tr ul""".split(),
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li p td th tr".split())

# Keywords in tags, roles, class names and ids that sites use to identify page sections.
_BOILERPLATE_HINTS = frozenset(
    """ad ads adv advert advertisement adverts alert aside banner breadcrumb breadcrumbs byline
    comment comments complementary consent contentinfo cookie cookies copyright dialog disclaimer
    discussion feedback foot footer form gdpr header legal login masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo recommended related replies reply
    responses search share sharing side sidebar signup social sponsor sponsored subscribe toolbar
    topbar widget""".split()
)
_ARTICLE_HINTS = frozenset("article content entry main post story".split())
_STATE_PREFIXES = ("has-", "with-", "no-", "is-", "tag-", "category-")

_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")


def extract_text_blocks(html: str) -> list[tuple]:
    """Split a page's visible text at line-breaking tags and return `BLOCK_FIELDS` tuples in order.

    `is_loose` flags text directly inside a container rather than a paragraph, list or cell.
    `in_furniture` flags text marked up as boilerplate, such as menus, ads and comments. Content
    words are those outside both boilerplate and links. `box_share` is the content word count of the
    block's container relative to the highest count of any container. `with_title` flags blocks in
    the smallest container that holds the main heading and a substantial share of the content words.
    """
    parser = _PageParser()
    parser.feed(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", html))
    parser.close()
    _propagate_hints(parser.elements, parser.blocks)
    return _described(parser.blocks)


@dataclass(eq=False)
class _Element:
    """An HTML element spanning the block indices from `first` (inclusive) to `end` (exclusive).

    `line` is the nearest line-breaking element and `box` is the nearest container. Either may be
    the element itself.
    """

    tag: str
    parent: _Element | None
    depth: int
    first: int
    unseen: bool = False
    furniture: bool = False
    article: bool = False
    end: int = 0

    def __post_init__(self):
        self.line = self if self.tag in _LINE_BREAK_TAGS else self.parent.line
        self.box = (
            self if self.tag in _CONTAINER_TAGS or self.tag == "td" else self.parent.box
        )


@dataclass
class _Block:
    text: str
    words: int
    link_density: float
    element: _Element

    @property
    def unlinked_words(self) -> float:
        return self.words * (1 - self.link_density)

    @property
    def plain_words(self) -> float:
        return 0 if self.element.furniture else self.unlinked_words


class _PageParser(HTMLParser):
    """Collects elements and text blocks, tolerating missing and unmatched end tags like a browser."""

    def __init__(self):
        super().__init__()
        self.elements: list[_Element] = []
        self.blocks: list[_Block] = []
        self._open = [_Element("body", None, 0, 0)]
        self._open_by_tag = defaultdict(list)
        self._pieces: list[tuple[str, bool, _Element]] = []
        self._link: _Element | None = None

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _IMPLICITLY_CLOSED_TAGS and self._open[-1].line.tag == tag:
            self.handle_endtag(tag)
        elif tag in _LINE_BREAK_TAGS and not self._open[-1].unseen:
            self.handle_endtag("br" if tag == "br" else "p")
        if tag in _VOID_TAGS:
            return
        parent = self._open[-1]
        attributes = {name: value or "" for name, value in attrs}
        hints = _extract_hints(tag, attributes)
        if hints & _ARTICLE_HINTS or self._open_by_tag["article"]:
            hints.discard(
                "header"
            )  # An article's header holds its title, so it is not boilerplate
        is_hidden = (
            tag in _IGNORED_TAGS
            or "hidden" in attributes
            or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        )
        element = _Element(
            tag,
            parent,
            len(self._open),
            len(self.blocks),
            unseen=parent.unseen or bool(is_hidden),
            furniture=bool(hints & _BOILERPLATE_HINTS),
            article=bool(hints & _ARTICLE_HINTS) and tag in _CONTAINER_TAGS,
        )
        self.elements.append(element)
        self._open.append(element)
        self._open_by_tag[tag].append(element)
        if tag == "a":
            self._link = element if "href" in attributes else None

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._link = None
        if tag in _LINE_BREAK_TAGS and not self._open[-1].unseen:
            self._end_block()
        if matching_elements := self._open_by_tag[tag]:
            can_close_blocks = tag in _LINE_BREAK_TAGS or tag in _IGNORED_TAGS
            if can_close_blocks or matching_elements[-1].line is self._open[-1].line:
                self._close_from(matching_elements[-1].depth)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._pieces.append((data, self._link is not None, self._open[-1]))

    def close(self) -> None:
        super().close()
        self._end_block()
        self._close_from(1)
        self._open[0].end = len(self.blocks)

    def _close_from(self, depth: int) -> None:
        for element in self._open[depth:]:
            element.end = len(self.blocks)
            self._open_by_tag[element.tag].pop()
            if element is self._link:
                self._link = None
        del self._open[depth:]

    def _end_block(self) -> None:
        fragments, self._pieces = self._pieces, []
        if words := "".join(data for data, _, _ in fragments).split():
            n_link_words = sum(
                len(data.split()) for data, in_link, _ in fragments if in_link
            )
            _, _, element = max(
                fragments, key=lambda fragment: len(fragment[0].strip())
            )
            link_density = min(n_link_words / len(words), 1.0)
            self.blocks.append(
                _Block(" ".join(words), len(words), link_density, element)
            )


def _extract_hints(tag: str, attributes: dict[str, str]) -> set[str]:
    """Return the tag name and the keywords in its class, id and role attributes.

    Attributes are ignored on headings, and on `html` and `body`, where they describe the whole page
    rather than a section.
    """
    if not attributes or tag in ("html", "body") or tag in _HEADING_TAGS:
        return {tag}
    names = " ".join(attributes.get(key, "") for key in ("class", "id", "role")).split()
    semantic_names = (name for name in names if not name.startswith(_STATE_PREFIXES))
    return {
        tag,
        *(
            part.lower()
            for name in semantic_names
            for part in _NAME_PART_PATTERN.findall(name)
        ),
    }


def _propagate_hints(elements: list[_Element], blocks: list[_Block]) -> None:
    """Propagate boilerplate and article flags from parents to children, ignoring misleading hints.

    A wrapper that contains the title and most of the text is not boilerplate, regardless of its
    hints. A container whose attributes suggest an article is not one if it has very little text.
    """
    word_prefix_sums = [0, *accumulate(block.unlinked_words for block in blocks)]
    title_prefix_sums = [
        0,
        *accumulate(block.element.line.tag == "h1" for block in blocks),
    ]
    for element in elements:
        n_words = word_prefix_sums[element.end] - word_prefix_sums[element.first]
        has_title = title_prefix_sums[element.end] > title_prefix_sums[element.first]
        is_wrapper = (
            has_title
            and element.end > element.first + 1
            and 2 * n_words > word_prefix_sums[-1]
        )
        is_plausible_article = (
            element.tag in _ARTICLE_HINTS or 20 * n_words > word_prefix_sums[-1]
        )
        element.furniture = element.parent.furniture or (
            element.furniture and not is_wrapper
        )
        element.article = element.parent.article or (
            element.article and is_plausible_article
        )


def _described(blocks: list[_Block]) -> list[tuple]:
    words_by_container = defaultdict(float)
    for block in blocks:
        words_by_container[block.element.box] += block.plain_words
    max_words = max([1, *words_by_container.values()])
    total_words = max(1, sum(words_by_container.values()))
    loose_words = sum(
        block.plain_words
        for block in blocks
        if block.element.line.tag in _CONTAINER_TAGS
    )
    has_article = any(block.element.article and block.plain_words for block in blocks)
    title_container_range = _find_title_container_range(blocks)
    return [
        (
            block.text,
            block.words,
            block.link_density,
            block.element.line.tag in _HEADING_TAGS,
            block.element.line.tag == "td",
            block.element.line.tag in _CONTAINER_TAGS,
            block.element.furniture,
            block.element.article,
            has_article and not block.element.article,
            index in title_container_range,
            words_by_container[block.element.box] / max_words,
            loose_words / total_words,
        )
        for index, block in enumerate(blocks)
    ]


def _find_title_container_range(blocks: list[_Block]) -> range:
    headings = [
        b for b in blocks if b.element.line.tag in ("h1", "h2") and b.plain_words
    ]
    if not headings:
        return range(len(blocks))
    word_prefix_sums = [0, *accumulate(block.plain_words for block in blocks)]
    title = min(
        headings,
        key=lambda heading: (not heading.element.article, heading.element.line.tag),
    )
    container = title.element.box
    while container.parent and (
        container.end - container.first < 2
        or 5 * (word_prefix_sums[container.end] - word_prefix_sums[container.first])
        < word_prefix_sums[-1]
    ):
        container = container.parent.box
    return range(container.first, container.end)
