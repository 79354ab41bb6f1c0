"""Classify a page's text blocks as boilerplate or main content based on its HTML structure.

Pages also use ``<article>`` for teasers and reader comments, and ``<main>`` often contains more
than the article. Landmarks are therefore scored, and only the best one is trusted as main content.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import compress

import numpy as np

from kerbflow.llm.html_blocks import Block, Element, parse_page_blocks

# Score multipliers for text next to a headline, in an article, and in any other landmark.
_HEADLINE_FACTOR = 4
_ARTICLE_FACTOR = 8
_LANDMARK_FACTOR = 2

_MIN_REPEATED_CONTAINERS = 3
_MAX_BYLINE_WORDS = 6

# Headings that introduce reader comments (in four languages) and recommendations.
_BOILERPLATE_HEADING_PATTERN = re.compile(
    r"""(?: (?:\d+|no|readers?|user|latest|recent)\ )?
        (?:comments?|kommentare?|commentaires?|comentarios?) (?:\ \(\d+\))?
    | \d+\ (?:comments?|responses?|repl(?:y|ies)|thoughts?) (?:\ (?:on|to)\ ["“].*)?
    | (?:leave|add|post)\ a\ (?:comment|reply)
    | (?:related|recommended|popular|more)\ (?:articles|posts|stories)
    | you\ (?:may|might)\ also\ like | share\ this(?:\ \w+)?""",
    re.IGNORECASE | re.VERBOSE,
)


class Outline:
    """A page's text blocks and the structural flags they inherit from their ancestors.

    ``is_aside`` and ``in_landmark`` are boolean masks over the blocks. ``has_landmark`` indicates
    whether the main article is marked up as a landmark.
    """

    def __init__(self, html: str) -> None:
        self.blocks, self.elements = parse_page_blocks(html)
        self.link_shares = np.array([block.link_share for block in self.blocks])
        aside_elements = {element for element in self.elements if element.is_aside}
        self.is_aside = (
            self.within(aside_elements - self._wrappers())
            | self._under_aside_headings()
        )

        regions = self._parts()
        text_lengths = dict.fromkeys(regions.values(), 0.0)
        headlines: dict[Element, Element] = {}
        for block in self._open_blocks():
            if block.heading_level == 1:
                headlines.setdefault(regions[block.element], block.element)
            elif not block.heading_level:
                text_lengths[regions[block.element]] += _count_non_link_chars(block)

        main_article = _find_main_article(text_lengths, headlines)
        self.is_aside |= self.within(
            _find_secondary_articles(main_article, text_lengths)
        )
        self.has_landmark = main_article.is_landmark
        # An article with no headline starts at the enclosing landmark's headline, to include the lead.
        candidate_headlines = (
            headlines[e]
            for e in _get_self_and_ancestors(main_article)
            if e.is_landmark and e in headlines
        )
        in_article = (
            self.within([main_article, next(candidate_headlines, main_article)])
            & self.has_landmark
        )
        self.in_landmark = (
            np.maximum.accumulate(in_article)
            & np.maximum.accumulate(in_article[::-1])[::-1]
        )

    def within(self, roots: Iterable[Element]) -> np.ndarray:
        """Return a mask of the blocks contained in any of the given elements."""
        subtree_elements = set(roots)
        for element in self.elements if subtree_elements else ():
            if element.parent in subtree_elements:
                subtree_elements.add(element)
        return np.array(
            [block.element in subtree_elements for block in self.blocks], bool
        )

    def placings(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return block masks for the body, repeated sibling containers, and containers with a button.

        The body is the element with the most non-link text, and the other two masks exclude it.
        Repeated containers suggest comments, while a button suggests a notice.
        """
        sections = _find_sections(self._open_blocks())
        containers = [block.container for block in self.blocks]
        containers = [c.parent if c in sections else c for c in containers]
        body = self._densest(containers)
        other_containers = set(containers).difference(_get_self_and_ancestors(body))
        sibling_counts = Counter(c.parent for c in {*other_containers, body})
        is_repeated = [
            c in other_containers
            and sibling_counts[c.parent] >= _MIN_REPEATED_CONTAINERS
            for c in containers
        ]
        has_button = [c in other_containers and c.has_button for c in containers]
        in_body = self.within([body])
        return (
            in_body,
            np.array(is_repeated, bool) & ~in_body,
            np.array(has_button, bool) & ~in_body,
        )

    def _densest(self, containers: list[Element]) -> Element:
        """Return the element with the most non-link text, counting child containers at half weight.

        Sibling containers with bylines imply multiple authors, so their scores are divided by their count.
        """
        content_blocks = list(
            compress(zip(self.blocks, containers, strict=True), ~self.is_aside)
        )
        with_byline = {
            container for block, container in content_blocks if _is_byline(block)
        }
        byline_counts = Counter(container.parent for container in with_byline)
        with_headline = {
            container for block, container in content_blocks if block.heading_level == 1
        }
        scores = dict.fromkeys(self.elements, 0.0)
        for block, container in content_blocks:
            is_discounted = container in with_byline and container not in with_headline
            weight = _count_non_link_chars(block) / (
                byline_counts[container.parent] if is_discounted else 1
            )
            scores[container] += weight
            scores[container.parent or container] += weight / 2
        return max(
            scores,
            key=lambda e: scores[e] * (_HEADLINE_FACTOR if e in with_headline else 1),
        )

    def _open_blocks(self) -> list[Block]:
        return [self.blocks[i] for i in np.flatnonzero(~self.is_aside).tolist()]

    def _wrappers(self) -> set[Element]:
        """Return the elements that wrap the page's content, regardless of their names.

        A wrapper contains most of the non-link text and an ``<h1>`` or ``<main>``. Some frameworks
        wrap every page in a form, so for forms any element marked as content is also accepted.
        """
        text_lengths = [0.0] * len(self.elements)
        contains_main = [e.tag in ("h1", "main") for e in self.elements]
        contains_content = [e.is_landmark or e.is_named_content for e in self.elements]
        for block in self.blocks:
            text_lengths[block.element.number] += _count_non_link_chars(block)
        for element in self.elements[:0:-1]:
            index, parent_index = element.number, element.parent.number
            text_lengths[parent_index] += text_lengths[index]
            contains_main[parent_index] |= contains_main[index]
            contains_content[parent_index] |= contains_content[index]
        return {
            element
            for index, element in enumerate(self.elements)
            if 2 * text_lengths[index] > text_lengths[0]
            and (
                contains_main[index]
                or (element.tag == "form" and contains_content[index])
            )
        }

    def _under_aside_headings(self) -> np.ndarray:
        """Return a mask of the blocks under a boilerplate heading such as "3 comments".

        A heading's scope ends with its parent or at the next sibling heading of equal or higher rank.
        """
        is_boilerplate = np.zeros(len(self.blocks), bool)
        last_descendant = list(range(len(self.elements)))
        for element in self.elements[:0:-1]:
            parent_index = element.parent.number
            last_descendant[parent_index] = max(
                last_descendant[parent_index], last_descendant[element.number]
            )

        section, section_level = None, 0
        for i, block in enumerate(self.blocks):
            element = block.element
            heading_level = block.heading_level
            if section:
                in_section = (
                    section.number <= element.number <= last_descendant[section.number]
                )
                if not in_section or (
                    element.parent is section and 0 < heading_level <= section_level
                ):
                    section = None
            if heading_level == 1:
                section = None
            elif (
                heading_level
                and not section
                and _BOILERPLATE_HEADING_PATTERN.fullmatch(block.text.rstrip(":"))
            ):
                section = element.parent
                section_level = heading_level
            is_boilerplate[i] = section is not None
        return is_boilerplate

    def _parts(self) -> dict[Element, Element]:
        """Map each element to its region: the nearest article, else the outermost landmark or root."""
        root = self.elements[0]
        regions = {root: root}
        for element in self.elements[1:]:
            parent_region = regions[element.parent]
            starts_region = element.tag == "article" or (
                element.is_landmark and parent_region is root
            )
            regions[element] = element if starts_region else parent_region
        return regions


def _count_non_link_chars(block: Block) -> float:
    return len(block.text) * (1 - block.link_share)


def _is_byline(block: Block) -> bool:
    is_short = block.text.count(" ") < _MAX_BYLINE_WORDS and not block.ends_sentence
    return is_short and not block.heading_level and block.element.tag != "li"


def _find_sections(blocks: list[Block]) -> set[Element]:
    """Find the elements that only split their parent's text into sections.

    They and their siblings must be plain text, without link lists or comment lists. Either all but
    the first start with a subheading, or the parent's name or headline marks it as content.
    """
    first_blocks: dict[Element, Block] = {}
    link_counts: Counter[Element | None] = Counter()
    for block in blocks:
        element = block.element
        while (
            block.heading_level != 1 and element.parent and element not in first_blocks
        ):
            first_blocks[element], element = block, element.parent
        if block.link_share > 0.5:
            link_counts.update([block.container, block.container.parent])
    with_paragraphs = {
        b.container for b in blocks if b.link_share <= 0.5 and not b.heading_level
    }
    with_headline = {block.container for block in blocks if block.heading_level == 1}
    with_byline = {block.container for block in blocks if _is_byline(block)}
    children: dict[Element | None, list[Element]] = {}
    for element in first_blocks:
        children.setdefault(element.parent, []).append(element)

    def is_marked_as_content(parent: Element) -> bool:
        is_only_child = children.get(parent.parent) == [parent]
        candidates = [parent, parent.parent] if is_only_child else [parent]
        return any(e.is_named_content or e in with_headline for e in candidates)

    def is_body_text(child: Element) -> bool:
        is_wrapper = (
            child.tag in ("div", "section") and first_blocks[child].element is not child
        )
        return not is_wrapper or (child in with_paragraphs and child not in with_byline)

    sections = set()
    for parent, siblings in children.items():
        if len(siblings) < 2 or any(link_counts[child] > 1 for child in siblings):
            continue
        are_subsections = with_paragraphs.issuperset(siblings) and all(
            first_blocks[child].heading_level for child in siblings[1:]
        )
        if are_subsections or (
            is_marked_as_content(parent) and all(map(is_body_text, siblings))
        ):
            sections.update(siblings)
    return sections


def _get_self_and_ancestors(element: Element) -> list[Element]:
    """Return the element and its ancestors, innermost first."""
    ancestors = [element]
    while ancestors[-1].parent:
        ancestors.append(ancestors[-1].parent)
    return ancestors


def _find_main_article(
    text_lengths: dict[Element, float], headlines: dict[Element, Element]
) -> Element:
    """Return the highest-scoring region. Sibling articles, often teasers, are down-weighted."""
    sibling_counts = Counter(
        region.parent for region in text_lengths if region.tag == "article"
    )

    def score_region(region: Element) -> tuple[bool, float, bool, bool]:
        is_article = region.tag == "article"
        has_headline = region in headlines
        weight = text_lengths[region] * (_HEADLINE_FACTOR if has_headline else 1)
        if is_article:
            weight *= _ARTICLE_FACTOR / sibling_counts[region.parent]
        elif region.is_landmark:
            weight *= _LANDMARK_FACTOR
        has_text = weight > 0
        return (
            is_article and has_headline and has_text,
            weight,
            is_article and has_text,
            has_headline,
        )

    return max(text_lengths, key=score_region)


def _find_secondary_articles(
    main_article: Element, text_lengths: dict[Element, float]
) -> list[Element]:
    """Find teasers and comments: ``<article>`` elements that don't contain the main article.

    If the main article isn't an ``<article>``, skip a lone one at least half as long: it may be the body.
    """
    ancestors = set(_get_self_and_ancestors(main_article))
    other_articles = [
        region
        for region in text_lengths
        if region.tag == "article" and region not in ancestors
    ]
    may_be_body = main_article.tag != "article" and len(other_articles) == 1
    return [
        region
        for region in other_articles
        if not (may_be_body and 2 * text_lengths[region] >= text_lengths[main_article])
    ]
