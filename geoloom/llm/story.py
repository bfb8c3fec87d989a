"""Locate a page's main content and produce confidence scores for the block classifier.

Every element containing text is a candidate. Its score sums terms for article markup, title and
share of the prose, minus a penalty for enclosing boilerplate. Each term is bounded, and an article
tag or headline outweighs the maximum prose term, so long text or many comments cannot dominate.
A candidate's confidence depends on how close its score is to the best score.
"""

from collections import Counter, defaultdict
from dataclasses import dataclass, field
from typing import NamedTuple

from geoloom.llm.page_blocks import (
    ARTICLE,
    ARTICLE_NAME,
    CONTENT_NAME,
    HEADINGS,
    MAIN_REGION,
    PAGE_TAGS,
    Block,
    Element,
    BoilerplateSignals,
    Page,
)

# Weights of the score terms. The baseline score for a page with no main content is 0.
_MARKUP_WEIGHTS = {CONTENT_NAME: 1.0, MAIN_REGION: 3.0, ARTICLE_NAME: 4.0, ARTICLE: 6.0}
_HEADLINE, _OTHER_HEADING = 6.0, 1.5
_MOST_PROSE_WEIGHT = 3.0
_BOILERPLATE_PENALTY = 7.0

# Multiplier for the markup score of an article that contains only headings and links.
_NO_PROSE_WEIGHT = 0.5

# Shares of a heading's weight assigned to the first two text blocks that follow it.
_TITLE_OVERLAP_THRESHOLDS = (2 / 3, 1 / 3)

# Score gap from the best candidate over which confidence decays linearly from 1 to 0.
_SCORE_DECAY = 2.5

# Multiplier applied to a headline's affinity for each block between it and the main content.
_AFFINITY_DECAY_PER_BLOCK = 0.8


class MarkupEvidence(NamedTuple):
    """Markup features for a block, each between 0 and 1.

    Boilerplate signals are discounted to the extent that their element wraps the main content.
    """

    in_story: float
    in_article: float
    leads_story: float
    furniture: BoilerplateSignals


@dataclass(eq=False, slots=True)
class _ElementContext:
    """An element's nearest content container (``unit``) and boilerplate container (``fence``)."""

    unit: Element | None = None
    fence: Element | None = None
    claim: float = 0.0
    cost: float = 0.0
    wrapper_cost: float = 0.0


@dataclass(eq=False, slots=True)
class _Candidate:
    """An element or a group of sibling content containers, with the amount of prose in each."""

    place: _ElementContext
    prose: Counter[Element] = field(default_factory=Counter)
    paragraphs: int = 0
    title: float = 0.0
    closeness: float = 0.0


def score_markup(page: Page) -> list[MarkupEvidence]:
    """Return the markup features for each block of the page."""
    return _ArticleScorer(page).evidence()


class _ArticleScorer:
    def __init__(self, page: Page):
        self._page = page
        self._places = {None: _ElementContext()}
        for element in page.elements:
            self._places[element] = _derive_context(
                self._places[element.parent], element
            )
        self._candidates: dict[object, _Candidate] = {}
        self._titled: dict[int, _Candidate] = {}
        self._credit_prose()
        self._credit_titles()
        self._compare()

    def evidence(self) -> list[MarkupEvidence]:
        elements = self._page.elements
        candidates = self._candidates.values()
        confidences = {member: c.closeness for c in candidates for member in c.prose}
        subtree_max = defaultdict(float, confidences)
        for element in reversed(elements):
            subtree_max[element.parent] = max(
                subtree_max[element.parent], subtree_max[element]
            )

        per_element = {None: MarkupEvidence(0.0, 0.0, 0.0, BoilerplateSignals())}
        for element in elements:
            in_story, in_article, _, boilerplate = per_element[element] = per_element[
                element.parent
            ]
            if element in confidences or any(element.furniture):
                if self._outer_namesake(element):
                    in_story = in_article = 0.0
                confidence = confidences.get(element, 0.0)
                discounted = (
                    signal * (1 - subtree_max[element]) for signal in element.furniture
                )
                per_element[element] = MarkupEvidence(
                    max(in_story, confidence),
                    max(
                        in_article, confidence * (element.article_level >= ARTICLE_NAME)
                    ),
                    0.0,
                    BoilerplateSignals(*map(max, boilerplate, discounted)),
                )
        per_block = [per_element[block.box] for block in self._page.blocks]
        for idx, candidate in self._titled.items():
            per_block[idx] = per_block[idx]._replace(
                leads_story=_headline_affinity(idx, candidate)
            )
        return per_block

    def _candidate(self, element: Element) -> _Candidate:
        context = self._places[element]
        member = context.unit or element
        key = (
            (member.parent, member.own_level, context.cost) if context.unit else member
        )
        if key not in self._candidates:
            self._candidates[key] = _Candidate(context)
        self._candidates[key].prose[member] += 0
        return self._candidates[key]

    def _holder(self, block: Block) -> Element:
        """Return the block's content container, falling back to its enclosing element."""
        element = block.box
        context = self._places[block.box]
        is_container = (
            element.block_count > 1 or context.fence is element or not element.parent
        )
        return context.unit or (element if is_container else element.parent)

    def _credit_prose(self) -> None:
        for block in self._page.blocks:
            container = self._holder(block)
            context = self._places[block.box]
            if context.unit:
                self._candidate(container)
            if not block.is_body:
                continue
            candidate = self._candidate(container)
            candidate.prose[container] += block.prose
            candidate.paragraphs += block.ends_sentence or block.box.tag == "p"
            if container.parent and container not in (context.unit, context.fence):
                self._candidate(container.parent).prose[container.parent] += (
                    block.prose / 2
                )

    def _credit_titles(self) -> None:
        """Assign each heading's weight to the text directly after it and to its own container."""
        sections = {}
        for element in self._page.elements:
            sections[element] = (
                element if element.body_count else sections.get(element.parent, element)
            )
        weights = self._heading_worths()
        following = defaultdict(list)
        for idx, block in reversed(list(enumerate(self._page.blocks))):
            next_containers = following[self._places[block.box].fence]
            if block.is_body:
                next_containers[:] = self._holder(block), *next_containers[:1]
            elif idx in weights and next_containers:
                shares = Counter()
                for container, share in zip(next_containers, _TITLE_OVERLAP_THRESHOLDS):
                    shares[self._candidate(container)] += share
                section = sections[block.box]
                if (
                    section.tag not in PAGE_TAGS
                    and next_containers[0].own_level < ARTICLE
                ):
                    shares[self._candidate(section)] = sum(
                        _TITLE_OVERLAP_THRESHOLDS[: section.body_count]
                    )
                for candidate, share in shares.items():
                    candidate.title = max(candidate.title, share * weights[idx])
                if weights[idx] == _HEADLINE:
                    self._titled[idx] = self._candidate(next_containers[0])

    def _heading_worths(self) -> dict[int, float]:
        """Return heading weights. An ``h1`` is a headline unless only others match the title."""
        blocks = self._page.blocks
        title = self._page.title
        headings = [
            idx
            for idx, block in enumerate(blocks)
            if block.box.tag in HEADINGS and block.prose
        ]
        h1_indices = {idx for idx in headings if blocks[idx].box.tag == "h1"}
        eligible = (
            idx
            for idx in h1_indices
            if title and not self._places[blocks[idx].box].fence
        )
        headlines = {
            idx for idx in eligible if blocks[idx].text[: len(title)] in title
        } or h1_indices
        return {
            idx: _HEADLINE * (idx in headlines) if idx in h1_indices else _OTHER_HEADING
            for idx in headings
        }

    def _compare(self) -> None:
        candidates = list(self._candidates.values())
        penalties = [
            c.place.cost
            + c.place.wrapper_cost
            + _BOILERPLATE_PENALTY * self._as_replies(c)
            for c in candidates
        ]
        prose_sizes = [max(c.prose.values()) for c in candidates]
        min_penalty = min(penalties, default=0)
        max_size = max(
            [
                1,
                *(
                    size
                    for size, penalty in zip(prose_sizes, penalties)
                    if penalty == min_penalty
                ),
            ]
        )
        scores = [
            c.place.claim * (1 if size else _NO_PROSE_WEIGHT)
            + c.title
            + _MOST_PROSE_WEIGHT * min(1, size / max_size)
            - penalty
            for c, size, penalty in zip(candidates, prose_sizes, penalties)
        ]
        best_score = max([0, *scores])
        for candidate, score in zip(candidates, scores):
            candidate.closeness = max(0.0, 1 - (best_score - score) / _SCORE_DECAY)

    def _as_replies(self, candidate: _Candidate) -> float:
        """Return the confidence that nested articles are comments on the enclosing article."""
        outer = self._outer_namesake(next(iter(candidate.prose)))
        return (
            min(1, self._candidate(outer).paragraphs * len(candidate.prose) / 2)
            if outer
            else 0
        )

    def _outer_namesake(self, element: Element) -> Element | None:
        outer = self._places[element.parent].unit
        is_container = self._places[element].unit is element
        return (
            outer
            if is_container and outer and outer.article_mark == element.article_mark
            else None
        )


def _derive_context(parent: _ElementContext, element: Element) -> _ElementContext:
    """Return the context inside ``element``.

    Article markup clears the wrapper penalty, and ``main`` clears all penalties.
    """
    boilerplate_score = (
        max(element.furniture._replace(anchor=0)) if any(element.furniture) else 0
    )
    if not boilerplate_score and not element.own_level:
        return parent
    context = _ElementContext(
        parent.unit, parent.fence, parent.claim, parent.cost, parent.wrapper_cost
    )
    if boilerplate_score:
        context.unit, context.fence = None, element
        may_wrap = element.tag == "form" or element.own_level == CONTENT_NAME
        context.wrapper_cost += _BOILERPLATE_PENALTY * boilerplate_score * may_wrap
        context.cost += _BOILERPLATE_PENALTY * boilerplate_score * (not may_wrap)
    if element.tag == "p" or element.tag in HEADINGS:
        return context
    if element.own_level > element.parent.article_level:
        context.claim += _MARKUP_WEIGHTS[element.own_level]
    outer = context.unit
    has_stronger_markup = element.own_level > (
        outer.own_level if outer else CONTENT_NAME
    )
    if has_stronger_markup or outer and element.article_mark == outer.article_mark:
        context.unit, context.wrapper_cost = element, 0.0
        context.cost *= element.own_level != MAIN_REGION
    return context


def _headline_affinity(headline_idx: int, candidate: _Candidate) -> float:
    """Return the confidence that a headline before an untitled candidate is main content."""
    first_element = next(iter(candidate.prose))
    blocks_between = first_element.first_block - headline_idx - 1
    if first_element.holds_title or blocks_between < 0:
        return 0.0
    return candidate.closeness * _AFFINITY_DECAY_PER_BLOCK**blocks_between
