"""Extract the main text of a web page by scoring its DOM tree.

Each paragraph is scored by length and comma count, and the score propagates to its ancestors with
decreasing weight. A container's score is discounted by its link density. The top-scoring container
is kept, along with any siblings that appear to be part of the same content.
"""

import re
from collections import Counter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from tripmill.llm.batches import map_texts
from tripmill.llm.frames import sanitize_text
from tripmill.llm.html_tree import (
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    TextBlock,
    Element,
    parse_page,
)

_COMMAS = ",\N{ARABIC COMMA}\N{IDEOGRAPHIC COMMA}\N{FULLWIDTH COMMA}"
_ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_CONTENT_BONUS = 25
_SIBLING_SCORE_RATIO = 0.2
_MAX_LINK_DENSITY = 0.5

# Tags and names that indicate main content; tags that contain all of it, or only ever a part.
_CONTENT_WORDS = frozenset("article main content post entry story".split())
_SELF_CONTAINED_TAGS = frozenset(("article", "main"))
_CONTENT_PART_TAGS = (PARAGRAPH_TAGS - {"td"}) | {
    *"ul ol dl blockquote figure hgroup table thead tbody tr".split()
}

# Comment section headings in English, German, French and Spanish, with an optional count.
_COMMENTS_HEADING = re.compile(
    r"[\d\W]*(?:(?:reader )?comments?|replies|leave a reply|kommentare?|commentaires?|comentarios?)"
    r"[\d\W]*",
    re.IGNORECASE,
)


class _ElementStats(NamedTuple):
    """Per-element subtree character count, link character count and propagated score."""

    chars: Counter
    link_chars: Counter
    points: Counter

    def link_density(self, element: Element) -> float:
        return self.link_chars[element] / max(self.chars[element], 1)

    def score(self, element: Element) -> float:
        has_content_hint = not _CONTENT_WORDS.isdisjoint({element.tag, *element.names})
        raw_score = self.points[element] + _CONTENT_BONUS * has_content_hint
        return raw_score * (1 - self.link_density(element))


def extract_main_text(pages: DataFrame, *, html: str = "html") -> DataFrame:
    """Add each page's main ``text`` and its ``n_chars``, overwriting those columns if they exist.

    The main text is the article and its headline, excluding menus, headers, footers, sidebars,
    notices, ads, forms, scripts, styles, markup and comments. Character references are decoded,
    whitespace within a block is collapsed, and blocks are joined by blank lines in document order.

    All rows are preserved, including duplicates, and no shuffle is needed. Null, empty and
    boilerplate-only pages produce an empty string. Score ties go to the first container. Pages may
    have any length and nesting depth, and may contain unclosed tags.
    """
    extracted_df = pages.withColumn(
        "text", map_texts(main_text, "string", sanitize_text(html))
    )
    return extracted_df.withColumn("n_chars", length("text").cast("bigint"))


def main_text(html: str) -> str:
    """Extract the main text of a single page."""
    elements, blocks = parse_page(html)
    blocks = _remove_boilerplate(elements, blocks)
    stats = _score_elements(elements, blocks)
    top_candidate = max(
        (element for element in elements if stats.points[element]),
        key=stats.score,
        default=None,
    )
    if top_candidate is None:
        return ""
    container = _find_enclosing_container(top_candidate, stats)
    content_elements = {
        container,
        *_find_content_siblings(
            container,
            _SIBLING_SCORE_RATIO * stats.score(top_candidate),
            elements,
            stats,
        ),
    }
    for element in elements:
        if element.parent in content_elements and not _is_link_list(element, stats):
            content_elements.add(element)

    def is_sibling_text(block: TextBlock) -> bool:
        is_sibling = (
            block.element is container.parent
            and container.tag not in _SELF_CONTAINED_TAGS
        )
        return is_sibling and block.link_density() <= _MAX_LINK_DENSITY

    return "\n\n".join(
        block.text
        for block in blocks
        if block.element in content_elements or is_sibling_text(block)
    )


def _sum_by_element(
    elements: list[Element], blocks: list[TextBlock], values: list[int]
) -> Counter:
    """Sum per-block values over each element's subtree."""
    totals = Counter()
    for block, value in zip(blocks, values, strict=True):
        totals[block.element] += value
    for element in reversed(elements):
        totals[element.parent] += totals[element]
    return totals


def _remove_boilerplate(
    elements: list[Element], blocks: list[TextBlock]
) -> list[TextBlock]:
    """Drop boilerplate, unless the element wraps ``<main>`` or the headline and its body text."""
    is_headline = [block.element.tag == "h1" for block in blocks]
    body_lengths = [
        0 if block.element.tag == "h1" else len(block.text) for block in blocks
    ]
    headline_counts = _sum_by_element(elements, blocks, is_headline)
    body_chars = _sum_by_element(elements, blocks, body_lengths)
    content_wrappers = set()
    for element in reversed(elements):
        has_body = (
            element.tag == "article"
            or 2 * body_chars[element] > body_chars[elements[0]]
        )
        if (
            (headline_counts[element] and has_body)
            or element.tag == "main"
            or element in content_wrappers
        ):
            content_wrappers.update((element, element.parent))
    excluded = _find_comment_sections(blocks) - content_wrappers
    for element in elements:
        if element.parent in excluded or (
            element.is_furniture and element not in content_wrappers
        ):
            excluded.add(element)
    return [block for block in blocks if block.element not in excluded]


def _find_comment_sections(blocks: list[TextBlock]) -> set[Element]:
    """Find containers that start with a comments heading, regardless of their class or id."""
    sections, visited = set(), {None}
    for index, block in enumerate(blocks):
        new_elements, element = [], block.element
        while element not in visited:
            new_elements.append(element)
            element = element.parent
        visited.update(new_elements)
        is_section_heading = (
            index
            and len(new_elements) > 1
            and block.element.tag in HEADING_TAGS - {"h1"}
        )
        if is_section_heading and _COMMENTS_HEADING.fullmatch(block.text):
            sections.update(new_elements)
    return sections


def _score_elements(elements: list[Element], blocks: list[TextBlock]) -> _ElementStats:
    scores = Counter()
    for block in blocks:
        element, text = block.element, block.text
        block_score = (
            min(len(text) / 25, 1)
            + min(len(text) / 100, 3)
            + sum(map(text.count, _COMMAS))
        )
        ancestor = element.parent if element.tag in PARAGRAPH_TAGS else element
        for weight in _ANCESTOR_SCORE_WEIGHTS:
            if ancestor is not None:
                scores[ancestor] += weight * block_score * (1 - block.link_density())
                ancestor = ancestor.parent
    chars = _sum_by_element(elements, blocks, [len(block.text) for block in blocks])
    return _ElementStats(
        chars,
        _sum_by_element(elements, blocks, [block.link_chars for block in blocks]),
        scores,
    )


def _find_enclosing_container(top_candidate: Element, stats: _ElementStats) -> Element:
    """Expand the candidate to its enclosing article, list or wrapper with no other text, if any."""
    container = top_candidate.article or top_candidate
    while container.tag not in _SELF_CONTAINED_TAGS and container.parent is not None:
        is_fragment = container.tag in _CONTENT_PART_TAGS and not _is_link_list(
            container.parent, stats
        )
        if not is_fragment and stats.chars[container.parent] > stats.chars[container]:
            break
        container = container.parent
    return container


def _find_content_siblings(
    container: Element, min_score: float, elements: list[Element], stats: _ElementStats
) -> list[Element]:
    """Find siblings that continue the main content, based on their score, tag and names."""

    def is_continuation(sibling: Element) -> bool:
        has_same_markup = (sibling.tag, sibling.names) == (
            container.tag,
            container.names,
        )
        meets_threshold = (
            stats.points[sibling] * (1 - stats.link_density(sibling)) >= min_score
        )
        if container.tag in _SELF_CONTAINED_TAGS:
            return has_same_markup and meets_threshold
        is_repeated_section = has_same_markup and (
            bool(container.names) or container.tag == "section"
        )
        return (
            meets_threshold or is_repeated_section or sibling.tag in _CONTENT_PART_TAGS
        )

    siblings = (element for element in elements if element.parent is container.parent)
    return [
        sibling
        for sibling in siblings
        if is_continuation(sibling) and not _is_link_list(sibling, stats)
    ]


def _is_link_list(element: Element, stats: _ElementStats) -> bool:
    return (
        element.tag not in PARAGRAPH_TAGS
        and stats.link_density(element) > _MAX_LINK_DENSITY
    )
