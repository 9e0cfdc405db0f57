"""Segment an HTML page into text blocks and compute the features used by the extraction rules."""

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Container
from html.parser import HTMLParser
from itertools import accumulate
from typing import NamedTuple

# Page zones inferred from the markup, ordered from least to most likely to contain main text.
FURNITURE, FORM, UNMARKED, CONTENT, ARTICLE = range(5)

# Part id shared by all marked content outside article elements.
_CONTENT_PART = -1
_MAIN_CONTENT_BOOST = 3

# Block-level tags, void tags, headings, and tags implicitly closed by a sibling's start tag.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr legend li main menu nav ol p pre
    section summary table td th tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li option td th tr".split())
# Elements that render no body text.
_NON_TEXT_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
# Tags and class, id or role keywords that indicate boilerplate or content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies footer gdpr header masthead menu modal nav navbar navigation
    newsletter pagination popup promo sidebar signup sponsored subscribe teaser topbar
    widget""".split()
)
_CONTENT_WORDS = frozenset("article content entry main post story".split())
# Words that indicate boilerplate on their own, but may describe the topic, as in "side-effects".
_POSSIBLE_BOILERPLATE_WORDS = frozenset(
    """alert banner copyright disclaimer discussion foot legal notice rail related replies reply
    responses share side social sponsor""".split()
)
# Generic words that carry no information about an element's purpose.
_FILLER_WORDS = frozenset(
    """area articles bar block bottom box buttons col column container icons inner left links list
    page panel posts right section site slot stories top wrap wrapper""".split()
)

_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Modifiers, as in "has-sidebar" or "page-with-ads", do not describe the element's own purpose.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<![a-z])(?:category|has|no|tag|with|without)[-_]\S*"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_PUNCTUATION_PATTERN = re.compile(r"[.,;:!?()\"]")


class Block(NamedTuple):
    """A text block and its features. ``parent`` is the parent element's id, used to find siblings.

    ``part`` identifies the page region: one id per article, one for all other marked content, and 0
    for unmarked content. ``in_story`` flags the part selected as the main article. ``hint`` is 1 if
    the markup suggests content, -1 if it suggests boilerplate, and 0 otherwise.
    """

    text: str
    link_density: float
    stop_word_density: float
    parent: int
    heading_level: int
    part: int
    hint: int
    in_story: bool = False


class _AttributeHints(NamedTuple):
    """Hints about an element's purpose, derived from its class, id and role attributes."""

    furniture: bool = False
    doubtful: bool = False
    content: bool = False
    header: bool = False


class _Element(NamedTuple):
    tag: str = ""
    zone: int = UNMARKED
    number: int = 0
    parent: int = 0
    unseen: bool = False
    linked: bool = False
    heading_zone: int | None = None
    part: int = 0
    doubtful: bool = False


def page_blocks(
    html: str, stop_words: Container[str], shortest_article: int
) -> list[Block]:
    """Return a page's non-boilerplate blocks in document order, tolerating badly nested tags.

    The page is parsed a second time if its article is wrapped in what looks like boilerplate.
    """
    parser = _Cutter(stop_words).read(html)
    if wrapper_ids := parser.wrappers(shortest_article):
        parser = _Cutter(stop_words, wrapper_ids).read(html)
    blocks = [
        block for block, zone in zip(parser.blocks, parser.zones) if zone >= UNMARKED
    ]
    return _mark_main_article(blocks, parser.parts_in_main)


def _mark_main_article(blocks: list[Block], parts_in_main: set[int]) -> list[Block]:
    """Mark the part with the most non-link text, boosted by h1 and main tags, as the main article.

    Other articles and unmarked content get a negative hint if they lack one of these signals that
    the main article has. A part is never penalized for its size.
    """
    boosted_part_sets = parts_in_main, {
        block.part for block in blocks if block.heading_level == 1
    }
    part_scores = Counter()
    for block in blocks:
        boost = _MAIN_CONTENT_BOOST ** sum(
            block.part in parts for parts in boosted_part_sets
        )
        part_scores[block.part] += boost * len(block.text) * (1 - block.link_density)
    main_part = max(part_scores, key=part_scores.get, default=0)

    def compute_hint(block: Block) -> int:
        if block.part == main_part:
            return block.hint or int(main_part != 0)
        lacks_signal = any(
            main_part in parts and block.part not in parts
            for parts in boosted_part_sets
        )
        return block.hint or -int(lacks_signal and block.part != _CONTENT_PART)

    return [
        block._replace(hint=compute_hint(block), in_story=block.part == main_part)
        for block in blocks
    ]


class _Cutter(HTMLParser):
    def __init__(self, stop_words: Container[str], wrapper_ids: Container[int] = ()):
        super().__init__()
        self.blocks: list[Block] = []
        self.zones: list[int] = []
        self.parts_in_main: set[int] = set()
        self._stop_words = stop_words
        self._wrappers = wrapper_ids
        self._path, self._open = [_Element()], Counter()
        self._pieces, self._linked = [], 0
        self._elements, self._after_break = 0, False
        # Block indices of candidate wrapper starts and ends, and of h1 headings.
        self._begins = {}
        self._ends = {}
        self._titles = []

    def read(self, html: str) -> "_Cutter":
        # Some HTMLParser versions raise on marked sections, which browsers treat as comments.
        self.feed(html.replace("<![", "<!-["))
        self.close()
        self.end_block()
        return self

    def wrappers(self, shortest_article: int) -> set[int]:
        """Return ids of forms and mixed boilerplate/content elements that wrap a titled article."""
        cumulative_lengths = [
            0,
            *accumulate(len(b.text) * (1 - b.link_density) for b in self.blocks),
        ]

        def wraps_article(element_id: int) -> bool:
            start = self._begins[element_id]
            end = self._ends.get(element_id, len(self.blocks))
            has_title = bisect_left(self._titles, start) < bisect_left(
                self._titles, end
            )
            return (
                has_title
                and cumulative_lengths[end] - cumulative_lengths[start]
                > shortest_article
            )

        return set(filter(wraps_article, self._begins))

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if (
            tag in _BLOCK_TAGS
            and self._open["p"]
            and not any(map(self._open.get, _NON_TEXT_TAGS))
        ):
            self.handle_endtag("p")
        if tag in _IMPLICITLY_CLOSED_TAGS and self._path[-1].tag == tag:
            self.handle_endtag(tag)
        if not self._path[-1].unseen:
            if tag in _BLOCK_TAGS or tag == "br" and self._after_break:
                self.end_block()
            elif tag == "br":
                self._pieces.append(" ")
                self._after_break = True
        if tag not in _VOID_TAGS:
            self._path.append(self._child(tag, dict(attrs)))
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self._open[tag]:
            if self._path[-1].tag in _BLOCK_TAGS and not self._path[-1].unseen:
                self.end_block()
            element = self._path.pop()
            self._open[element.tag] -= 1
            if element.tag in _BLOCK_TAGS and element.number in self._begins:
                self._ends[element.number] = len(self.blocks)
            if element.tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self._path[-1].unseen:
            self._pieces.append(data)
            self._after_break = self._after_break and data.isspace()
            if self._path[-1].linked:
                self._linked += len(" ".join(data.split()))

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            words = _PUNCTUATION_PATTERN.sub(" ", text.lower()).split()
            stop_word_density = sum(map(self._stop_words.__contains__, words)) / max(
                len(words), 1
            )
            element = self._path[-1]
            heading_level = next(
                (int(tag[1]) for tag in _HEADING_TAGS if self._open.get(tag)), 0
            )
            zone = (
                element.heading_zone
                if heading_level and element.heading_zone
                else element.zone
            )
            if heading_level == 1:
                self._titles.append(len(self.blocks))
            if self._open.get("main"):
                self.parts_in_main.add(element.part)
            markup_features = (
                element.parent,
                heading_level,
                element.part,
                -int(element.doubtful),
            )
            self.blocks.append(
                Block(
                    text, self._linked / len(text), stop_word_density, *markup_features
                )
            )
            self.zones.append(zone)
        self._pieces, self._linked, self._after_break = [], 0, False

    def _child(self, tag: str, attributes: dict) -> _Element:
        parent = self._path[-1]
        use_hints = attributes and tag not in ("html", "body") and not self._open["pre"]
        hints = _parse_attribute_hints(attributes) if use_hints else _AttributeHints()
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style") or ""
        )
        skip_text = parent.unseen or tag in _NON_TEXT_TAGS or bool(is_hidden)
        if tag not in _BLOCK_TAGS:
            # Inline boilerplate counts toward the block's link density instead of being removed.
            counts_as_link = (
                "href" in attributes if tag == "a" else parent.linked or hints.furniture
            )
            return parent._replace(tag=tag, unseen=skip_text, linked=counts_as_link)

        self._elements += 1
        element_id, effective_tag = self._elements, tag
        if element_id in self._wrappers:
            hints = _AttributeHints(content=hints.content)
            effective_tag = "div" if tag == "form" else tag
        elif tag == "form" or hints.furniture and (hints.content or tag == "article"):
            self._begins[element_id] = len(self.blocks)

        # An article's header is boilerplate, except for the title it contains.
        is_article_header = parent.zone >= CONTENT and (tag == "header" or hints.header)
        heading_zone = parent.zone if is_article_header else parent.heading_zone
        zone = _classify_zone(effective_tag, hints, parent.zone)
        part = parent.part
        maybe_boilerplate = parent.doubtful or hints.doubtful
        if zone > max(parent.zone, UNMARKED):
            part = element_id if zone == ARTICLE else _CONTENT_PART
            maybe_boilerplate = hints.doubtful
        return _Element(
            tag,
            zone,
            element_id,
            parent.number,
            skip_text,
            parent.linked,
            heading_zone,
            part,
            maybe_boilerplate,
        )


def _classify_zone(tag: str, hints: _AttributeHints, parent_zone: int) -> int:
    if tag == "main":
        return max(parent_zone, CONTENT)
    if parent_zone == FURNITURE or tag in _BOILERPLATE_TAGS or hints.furniture:
        return FURNITURE
    if tag == "form":
        return FORM
    # An article may be inside a page-wide form. One nested in another article is a user comment.
    if tag == "article":
        return FURNITURE if parent_zone == ARTICLE else ARTICLE
    if parent_zone == UNMARKED and tag in ("div", "section", "td") and hints.content:
        return CONTENT
    return parent_zone


def _parse_attribute_hints(attributes: dict) -> _AttributeHints:
    """Derive hints from an element's class, id and role attributes.

    Ids are often generated from headings, so an id indicates boilerplate only if all of its
    significant words do.
    """

    def tokenize(name: str) -> set[str]:
        return {
            word.lower()
            for word in _NAME_WORD_PATTERN.findall(
                _MODIFIER_CLASS_PATTERN.sub("", name)
            )
        }

    def is_boilerplate(words: set[str]) -> bool:
        significant_words = words - _FILLER_WORDS - _CONTENT_WORDS
        return (
            bool(significant_words)
            and not significant_words - _BOILERPLATE_WORDS - _POSSIBLE_BOILERPLATE_WORDS
        )

    classes_and_roles = (
        f"{attributes.get('class') or ''} {attributes.get('role') or ''}".split()
    )
    words_per_class = list(map(tokenize, classes_and_roles))
    id_words = tokenize(attributes.get("id") or "")
    class_words = set().union(*words_per_class)
    return _AttributeHints(
        bool(class_words & _BOILERPLATE_WORDS)
        or any(map(is_boilerplate, [*words_per_class, id_words])),
        doubtful=bool(
            class_words & _POSSIBLE_BOILERPLATE_WORDS or id_words & _BOILERPLATE_WORDS
        ),
        content=bool((class_words | id_words) & _CONTENT_WORDS),
        header="header" in class_words | id_words,
    )
