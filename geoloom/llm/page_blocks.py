"""Parse an HTML page into visible text blocks, annotated with signals from the enclosing markup."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Block-level elements, void elements (no end tag), and elements whose content is not page text.
_BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
# Elements that wrap the whole page and so carry no signal. The root has an empty tag.
PAGE_TAGS = ("", "html", "body")
_TABLE_PARTS = ("thead", "tr", "th", "td")
# Open elements implicitly closed by each start tag. Any block tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, and keywords in a class, id or role, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert alertdialog banner breadcrumb "
    "breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies "
    "copyright dialog disclaimer discussion disqus foot footer form gdpr header login masthead "
    "menu menubar modal nav navbar navigation newsletter notice notification overlay pager "
    "pagination paywall popup promo promotion recommended related replies reply respond search "
    "share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar trending "
    "widget widgets".split()
)
# Complete headings or labels that introduce boilerplate, in English, Spanish, French and German.
_BOILERPLATE_HEADING = re.compile(
    r"(?:\d+ (?:replies|responses|respuestas|réponses|antworten)"
    r"|(?:\d+ |reader |user )?(?:comments?|comentarios?|commentaires?|kommentare?)"
    r"|leave a (?:comment|reply)|read next|related (?:articles|posts|stories)"
    r"|advertisement|publicidad|publicité|anzeige)[\d ():]*",
    re.IGNORECASE,
)
# Increasing levels of confidence that a tag or keyword identifies the article.
UNMARKED, CONTENT_NAME, MAIN_REGION, ARTICLE_NAME, ARTICLE = range(5)
_ARTICLE_TAGS = {"article": ARTICLE, "main": MAIN_REGION}
_ARTICLE_WORDS = {
    "articlebody": ARTICLE,
    **dict.fromkeys(["article", "entry", "post", "story"], ARTICLE_NAME),
    **dict.fromkeys(["content", "main"], CONTENT_NAME),
}
_SEMANTIC_TAG = re.compile(
    rf"(?i)(</?)(?:{'|'.join([*_ARTICLE_TAGS, *_BOILERPLATE_TAGS])})(?=[\s>])"
)
# Class names that describe a layout or a topic, such as "has-sidebar" and "tag-social".
_MODIFIER_CLASS = re.compile(
    r"(?<![a-zA-Z])(?:category|has|no|tag|with|without)[-_]\S*"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_TAG_START = re.compile(r"<[a-zA-Z]")
_MARKUP_START = re.compile(r"<[a-zA-Z/!?]")
# Python rejects very long integer strings. Eight digits already exceed the Unicode range.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class BoilerplateSignals(NamedTuple):
    """Markup signals that an element is boilerplate, each between 0 and 1.

    ``name`` comes from a class, role or id. An id used as a section's link target counts as
    ``anchor`` instead.
    """

    tag: float = 0.0
    name: float = 0.0
    anchor: float = 0.0
    announcement: float = 0.0


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element, with counts of all blocks and of body blocks in its subtree.

    ``own_level`` is the confidence that it is the article, based on the tag or class in
    ``article_mark``. ``article_level`` is the maximum level over the element and its ancestors.
    """

    tag: str
    parent: "Element | None" = None
    depth: int = 0
    box: "Element | None" = None
    silent: bool = False
    in_link: bool = False
    furniture: BoilerplateSignals = BoilerplateSignals()
    id_words: frozenset[str] = frozenset()
    own_level: int = UNMARKED
    article_level: int = UNMARKED
    article_mark: str | None = None
    first_block: int = 0
    block_count: int = 0
    body_count: int = 0
    holds_title: bool = False


@dataclass(slots=True)
class Block:
    """A run of text between block boundaries, with its nearest enclosing block element."""

    text: str
    link_share: float
    box: Element

    @property
    def prose(self) -> int:
        """The number of characters outside links."""
        return round(len(self.text) * (1 - self.link_share))

    @property
    def is_body(self) -> bool:
        """Whether the block is neither a heading nor entirely link text."""
        return self.link_share < 1 and self.box.tag not in HEADINGS

    @property
    def ends_sentence(self) -> bool:
        """Whether the text ends with sentence-final punctuation."""
        return self.text[-1] in '.!?…。"”'


class Page(NamedTuple):
    """A parsed page: its elements and blocks in document order, and its title."""

    elements: list[Element]
    blocks: list[Block]
    title: str


def parse_page(html: str) -> Page:
    """Parse an HTML page, decoding character references and collapsing whitespace."""
    parser = _BlockParser()
    parser.feed(_LONG_CHAR_REFERENCE.sub(r"&#\1", html.removeprefix("\ufeff")))
    parser.close()
    parser.end_block()
    page = Page(parser.elements, parser.blocks, " ".join(parser.title.split()))
    _aggregate_subtree_stats(page)
    _score_element_ids(page)
    _mark_boilerplate_sections(page.blocks)
    return page


def replace_semantic_tags(html: str) -> str:
    """Replace all semantic article and boilerplate tags with ``div``."""
    return _SEMANTIC_TAG.sub(r"\1div", html)


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        root = Element("")
        root.box = root
        self.elements = [root]
        self.blocks = []
        self.title = ""
        self._current, self._open = root, Counter()
        self._parts, self._link_chars = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_implied(tag)
        elif tag == "a" and self._current.tag == "a":
            self._end_element()
        if tag in _VOID_TAGS:
            if tag in ("br", "hr"):
                self.handle_data(" ")
            return

        parent = self._current
        element = Element(tag, parent, parent.depth + 1, parent.box)
        element.silent = parent.silent or tag in _SKIPPED_TAGS
        element.in_link = parent.in_link
        _set_markup_signals(element, dict(attrs))
        starts_block = tag in _BLOCK_TAGS or any(element.furniture) or element.id_words
        if starts_block and not element.silent:
            self.end_block()
            element.box = element
        element.first_block = len(self.blocks)
        self.elements.append(element)
        self._current = element
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open[tag]:
            while self._end_element().tag != tag:
                pass
        elif tag in ("p", "br"):
            self.handle_data(" ")

    def handle_data(self, data: str) -> None:
        if not self._current.silent:
            self._parts.append(data)
            if self._current.in_link:
                self._link_chars += len(data.strip())
        elif self._current.tag == "title" and not self._current.parent.silent:
            self.title += data

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class may raise an error."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        """Drop an unterminated tag or comment, which the base class may parse as text in quadratic
        time. A tag with an unclosed single or double quote ends at its first ``>``."""
        for _ in range(2):
            if _TAG_START.match(self.rawdata):
                remaining, self.rawdata = self.rawdata.partition(">")[2], ""
                self.feed(remaining)
        if not _MARKUP_START.match(self.rawdata):
            super().close()

    def end_block(self) -> None:
        """Flush the buffered text into a block."""
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                link_density = min(1.0, self._link_chars / len(text))
                self.blocks.append(Block(text, link_density, self._current.box))
            self._parts, self._link_chars = [], 0

    def _end_implied(self, tag: str) -> None:
        tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
        while (
            container := self._current.box
        ).tag == "p" or container.tag in tags_to_close:
            if self._current.silent:
                return
            while self._end_element() is not container:
                pass

    def _end_element(self) -> Element:
        element = self._current
        if element.box is element:
            self.end_block()
        self._current = element.parent
        self._open[element.tag] -= 1
        return element


def _set_markup_signals(element: Element, attributes: dict[str, str | None]) -> None:
    tag, words, id_words = element.tag, frozenset(), frozenset()
    level = _ARTICLE_TAGS.get(tag) or _ARTICLE_TAGS.get(
        attributes.get("role"), UNMARKED
    )
    element.holds_title = tag == "h1"
    element.article_mark = (
        tag if level else attributes.get("class") or attributes.get("id")
    )
    if attributes:
        element.in_link |= tag == "a" and "href" in attributes
        style = attributes.get("style") or ""
        element.silent |= "hidden" in attributes or bool(_HIDDEN_STYLE.search(style))
        # In code blocks, a class such as "comment" is only for syntax highlighting.
        if tag not in PAGE_TAGS and element.box.tag != "pre":
            words = _split_name_words(attributes.get("class")) | _split_name_words(
                attributes.get("role")
            )
            words |= {(attributes.get("itemprop") or "").lower()}
            id_words = _split_name_words(attributes.get("id"))
            level = max(
                level,
                *(_ARTICLE_WORDS.get(word, UNMARKED) for word in words | id_words),
            )
    element.own_level, element.article_level = level, max(
        level, element.parent.article_level
    )

    # A header inside the article, or in one of its tables, is content rather than a page header.
    in_article = element.article_level >= (
        CONTENT_NAME if tag in _TABLE_PARTS else MAIN_REGION
    )
    exempt = {"header"} if in_article else set()
    if attributes or tag in _BOILERPLATE_TAGS:
        element.furniture = BoilerplateSignals(
            tag=float(tag in _BOILERPLATE_TAGS - exempt),
            name=float(bool((words - exempt) & _BOILERPLATE_WORDS)),
            announcement=float(
                bool(_BOILERPLATE_HEADING.fullmatch(attributes.get("aria-label") or ""))
            ),
        )
    if (id_words - exempt) & _BOILERPLATE_WORDS and element.box.tag not in HEADINGS:
        element.id_words = id_words


def _split_name_words(names: str | None) -> frozenset[str]:
    return frozenset(
        map(str.lower, _NAME_WORD.findall(_MODIFIER_CLASS.sub("", names or "")))
    )


def _aggregate_subtree_stats(page: Page) -> None:
    for block in page.blocks:
        block.box.block_count += 1
        block.box.body_count += block.is_body
    for element in reversed(page.elements[1:]):
        element.parent.block_count += element.block_count
        element.parent.body_count += element.body_count
        element.parent.holds_title |= element.holds_title


def _score_element_ids(page: Page) -> None:
    """Score ids that contain boilerplate keywords as ``name`` or ``anchor`` signals.

    Ids such as ``related-work`` are often generated from section headings as link targets. If an
    element starts with a heading, its id's ``name`` score is therefore only the fraction of its
    words that are boilerplate keywords and do not appear in that heading.
    """
    for element in page.elements:
        if (words := element.id_words) and element.block_count:
            first_block = page.blocks[element.first_block]
            id_score = 1.0
            if (
                not any(map(_BOILERPLATE_HEADING.fullmatch, words))
                or element.tag in HEADINGS
            ):
                if element.tag == "section" or element.tag in HEADINGS:
                    id_score = 0.0
                elif first_block.box.tag in HEADINGS:
                    id_score = len(
                        words & _BOILERPLATE_WORDS - _split_name_words(first_block.text)
                    ) / len(words)
            name_score = max(id_score, element.furniture.name)
            element.furniture = element.furniture._replace(
                name=name_score, anchor=float(not name_score)
            )


def _mark_boilerplate_sections(blocks: list[Block]) -> None:
    """Mark sections that start with a heading such as "12 comments" as boilerplate."""
    for idx, block in enumerate(blocks):
        if (
            idx
            and block.box.tag in HEADINGS
            and _BOILERPLATE_HEADING.fullmatch(block.text)
        ):
            section = block.box.parent
            is_article = section.holds_title or section.own_level >= ARTICLE_NAME
            if section.first_block == idx and not is_article:
                section.furniture = section.furniture._replace(announcement=1.0)
