"""Main text extraction from web pages, based on Weninger et al., "CETR: Content Extraction via Tag Ratios" (2010).

Per-line text-to-tag ratios are smoothed across the page, and two-means clustering finds the threshold above which
lines form content regions. The article consists of all regions under the element that contains its title. Short
paragraphs and headings have low ratios, so each region is expanded to its enclosing element.
"""

import bisect
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from runledger.llm import texts
from runledger.llm.page_lines import (
    HEADING_TAGS,
    TEXT_BLOCK_TAGS,
    Element,
    Line,
    read_lines,
)

SMOOTHING_LINES = 1.0
MAX_LINK_DENSITY = 0.6

_MAIN_CONTENT_TAGS = ("article", "main")
_NON_CONTAINER_TAGS = TEXT_BLOCK_TAGS | {"section", "table", "tbody", "tr"}
# Score multiplier applied once per signal: having a main content tag, and having a title.
_SIGN_FACTOR = 3
# Maximum number of lines by which the title may precede the article, allowing for a date or byline in between.
_MAX_TITLE_DISTANCE = 3


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add or replace `text` with the article extracted from the full `html`, with boilerplate removed.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined by a blank line.
    Null, empty and boilerplate-only pages yield ''. Malformed HTML is parsed on a best-effort basis. Ties go to the
    first article. Duplicate rows and other columns are preserved. Empty input returns an empty DataFrame.
    """

    def extract(batch: pa.Array) -> pa.Array:
        return pa.array(map(main_text, batch.to_pylist()), pa.string())

    return pages.withColumn("text", texts.map_texts(extract, "string", "html"))


def main_text(html: str) -> str:
    lines, boilerplate = read_lines(html)
    char_counts, tag_counts, link_chars = (
        np.array([(len(x.text), x.tags, x.link_chars) for x in lines]).reshape(-1, 3).T
    )
    is_eligible = ~_is_boilerplate(lines, boilerplate, char_counts)
    is_link_dense = link_chars > MAX_LINK_DENSITY * char_counts
    weights = (char_counts - link_chars) * (is_eligible & ~is_link_dense)
    if not weights.any():
        return ""

    ratios = np.log1p(weights / np.maximum(tag_counts, 1))
    smoothed = smooth(ratios, SMOOTHING_LINES)
    is_content = np.maximum(smoothed, ratios) >= two_means_threshold(
        np.append(smoothed, 0)
    )

    is_heading = np.array([line.element.tag in HEADING_TAGS for line in lines])
    mask = (
        _expand_content(lines, weights, is_content)
        & is_eligible
        & (~is_link_dense | is_heading | _has_marked_neighbours(weights > 0))
    )
    return "\n\n".join(lines[idx].text for idx in np.flatnonzero(mask))


def smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Apply Gaussian smoothing with zero padding at both ends."""
    radius = int(3 * sigma)
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius : radius + len(values)]


def two_means_threshold(values: np.ndarray) -> float:
    """Return the minimum of the upper cluster in the optimal two-means split. Requires at least two values."""
    ordered = np.sort(values)
    lower_sizes = np.arange(1, len(ordered))
    separation = np.cumsum(ordered - ordered.mean())[:-1] ** 2 / (
        lower_sizes * (len(ordered) - lower_sizes)
    )
    return ordered[separation.argmax() + 1]


def _is_boilerplate(
    lines: list[Line], boilerplate: list[Element], char_counts: np.ndarray
) -> np.ndarray:
    """Return a mask of the lines inside boilerplate elements.

    A non-header element with the title and most of the text is exempt, even a form or one of class `sidebar-layout`.
    """
    chars_before = texts.group_offsets(char_counts)
    titles_before = texts.group_offsets([line.element.tag == "h1" for line in lines])
    mask = np.zeros(len(lines), bool)
    for element in boilerplate:
        has_title = titles_before[element.end] > titles_before[element.first]
        has_most_text = (
            2 * (chars_before[element.end] - chars_before[element.first])
            > chars_before[-1]
        )
        mask[element.first : element.end] |= not (
            has_title and has_most_text and element.tag != "header"
        )
    return mask


def _has_marked_neighbours(mask: np.ndarray) -> np.ndarray:
    """Return True where both neighbours are set. Used to keep a single link-dense paragraph but not a run of links."""
    padded = np.pad(mask, 1)
    return padded[:-2] & padded[2:]


def _expand_content(
    lines: list[Line], weights: np.ndarray, is_content: np.ndarray
) -> np.ndarray:
    """Return a mask of the title, all regions in its container, the lines between them, and adjacent continuations."""
    region_lines = defaultdict(list)
    for idx in np.flatnonzero(
        weights * is_content if (weights * is_content).any() else weights
    ).tolist():
        region_lines[_find_container(lines[idx].element)].append(idx)
    title_indices = [
        idx
        for idx, line in enumerate(lines)
        if line.element.tag == "h1" and weights[idx]
    ]

    def find_title(element: Element) -> int | None:
        next_title = bisect.bisect_left(title_indices, element.first)
        candidates = [
            idx
            for idx in title_indices[max(next_title - 1, 0) : next_title + 1]
            if idx < element.end
        ]
        return (
            candidates[-1]
            if candidates and candidates[-1] >= element.first - _MAX_TITLE_DISTANCE
            else None
        )

    def score_region(element: Element) -> float:
        signals = (element.tag in _MAIN_CONTENT_TAGS) + (
            element.parent is not None and find_title(element) is not None
        )
        return weights[region_lines[element]].sum() * _SIGN_FACTOR**signals

    def get_span_with_title(element: Element) -> tuple[int, int]:
        title_idx = find_title(element)
        return (
            element.first if title_idx is None else min(title_idx, element.first)
        ), element.end

    def get_region_span(region: Element) -> tuple[int, int]:
        """Return the line span, trimming the root and the best region's ancestors as they extend beyond the article."""
        if region.parent and region not in ancestors:
            return get_span_with_title(region)
        return _extend_to_adjacent_paragraphs(
            region_lines[region][0],
            region_lines[region][-1] + 1,
            region,
            lines,
            weights,
        )

    def is_continuation(region: Element) -> bool:
        """Check whether a region next to the title's container continues the article, by CSS class or prose content."""
        if container.classes and (region.parent, region.tag, region.classes) == (
            container.parent,
            container.tag,
            container.classes,
        ):
            return True
        is_prose = (
            sum(
                lines[idx].element.tag not in HEADING_TAGS
                for idx in region_lines[region]
            )
            > 1
        )
        has_semantic_tag = (
            container.tag in _MAIN_CONTENT_TAGS or region.tag == "article"
        )
        return (
            is_prose
            and not has_semantic_tag
            and outer_container in (region, _find_larger_ancestor(region))
        )

    best_region = max(region_lines, key=score_region)
    mask = np.zeros(len(lines), bool)
    ancestors = set(best_region.lineage()) - {best_region}
    container = _find_enclosing_article(
        _find_title_container(best_region, title_indices)
    )
    outer_container = _find_larger_ancestor(container)
    spans = [
        (idx, idx + 1)
        for idx in title_indices
        if container.first <= idx < container.end
    ]
    if (article := _find_enclosing_article(best_region)).parent:
        spans.append(get_span_with_title(article))
    for region in region_lines:
        if container.first <= region.first and region.end <= container.end:
            spans.append(get_region_span(region))
        elif is_continuation(region):
            mask[slice(*get_region_span(region))] = True
    starts, ends = zip(*spans)
    mask[
        slice(
            *_extend_to_adjacent_paragraphs(
                min(starts), max(ends), container, lines, weights
            )
        )
    ] = True
    return mask


def _find_title_container(region: Element, title_indices: list[int]) -> Element:
    """Return the innermost enclosing element with a title (or a main content tag if untitled), or else the root."""
    for element in region.lineage():
        has_title = bisect.bisect_left(
            title_indices, element.first
        ) < bisect.bisect_left(title_indices, element.end)
        if has_title or not title_indices and element.tag in _MAIN_CONTENT_TAGS:
            break
    return element


def _find_enclosing_article(element: Element) -> Element:
    return next(
        (outer for outer in element.lineage() if outer.tag == "article"), element
    )


def _find_larger_ancestor(element: Element) -> Element | None:
    """Return the nearest ancestor that spans more lines than `element`, if any."""
    return next(
        (
            outer
            for outer in element.lineage()
            if outer.end - outer.first > element.end - element.first
        ),
        None,
    )


def _find_container(element: Element) -> Element:
    """Return the innermost enclosing element that could contain a full article, falling back to the root."""
    while element.parent and element.tag not in _MAIN_CONTENT_TAGS:
        if element.tag not in _NON_CONTAINER_TAGS and element.end - element.first > 1:
            break
        element = element.parent
    return element


def _extend_to_adjacent_paragraphs(
    start: int, end: int, container: Element, lines: list[Line], weights: np.ndarray
) -> tuple[int, int]:
    while (
        start > container.first
        and weights[start - 1]
        and lines[start - 1].element.tag in TEXT_BLOCK_TAGS
    ):
        start -= 1
    while (
        end < container.end
        and weights[end]
        and lines[end].element.tag in TEXT_BLOCK_TAGS
    ):
        end += 1
    return start, end
