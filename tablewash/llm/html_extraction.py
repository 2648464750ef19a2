"""Extract the main text of web pages using text-to-tag ratios (Weninger, Hsu and Han, "CETR", 2010).

Articles have a high text-to-tag ratio and menus a low one. Each line's ratio is smoothed with its
neighbours', and the smoothed values are clustered into content and non-content. The element where
the content is concentrated becomes the content region. Short lines in that region are kept too,
since the ratio alone cannot distinguish them from menu items.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from tablewash.llm.arrays import sizes_to_offsets, to_strings
from tablewash.llm.html_lines import CONTAINERS, Element, Line, parse_lines
from tablewash.llm.tasks import map_texts

_SIGMA_LINES = 1.0
_RADIUS = 3
_GAUSSIAN = np.exp(-0.5 * (np.arange(-_RADIUS, _RADIUS + 1) / _SIGMA_LINES) ** 2)
# Minimum fraction of the content an element must contain to be selected as the article.
_REGION_SHARE = 0.6


def extract_main_text(html: Column) -> Column:
    """Extract the article text, dropping menus, headers, footers, sidebars, notices, ads, forms and comments.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks
    are trimmed and joined with newlines in page order. ``<br>`` ends a block. Pages are never
    truncated, and malformed markup is parsed on a best-effort basis. Null, empty and textless pages
    return an empty string. Rows are processed independently with no shuffle, so extra columns,
    duplicate rows and empty tables need no special handling.
    """
    return map_texts(_extract_batch, "string", html.cast("string"))


def _extract_batch(pages: pa.Array) -> pa.Array:
    return pa.array(
        [extract_page_text(page) for page in to_strings(pages)], pa.string()
    )


def extract_page_text(html: str) -> str:
    """Extract one page's text as in :func:`extract_main_text`. If regions tie on content, the first is used."""
    lines, elements = parse_lines(html)
    if not lines:
        return ""
    char_counts, link_chars, tag_counts = np.array(
        [(len(line.text), line.link_chars, line.tags) for line in lines]
    ).T
    is_boilerplate = _boilerplate_mask(lines, elements, char_counts)
    prose_chars = np.where(is_boilerplate, 0, char_counts - link_chars)
    is_content = (
        content_cluster_mask(gaussian_smooth(prose_chars / np.maximum(tag_counts, 1)))
        & ~is_boilerplate
    )
    if not prose_chars[is_content].any():
        return ""

    start, end = _find_content_region(elements, prose_chars * is_content)
    while (
        start
        and lines[start - 1].is_heading
        and not is_boilerplate[start - 1]
        and not lines[start].is_heading
    ):
        start -= 1
    is_link_list = _drop_isolated_flags(2 * link_chars > char_counts) & ~np.array(
        [line.is_heading for line in lines]
    )
    selected_indices = start + np.flatnonzero(
        ~(is_boilerplate | is_link_list)[start:end]
    )
    return "\n".join(lines[index].text for index in selected_indices)


def gaussian_smooth(ratios: np.ndarray) -> np.ndarray:
    """Replace each value with the Gaussian-weighted mean of its neighbourhood."""
    weighted_sums, weights = (
        np.convolve(values, _GAUSSIAN)[_RADIUS:-_RADIUS]
        for values in (ratios, np.ones(len(ratios)))
    )
    return weighted_sums / weights


def content_cluster_mask(ratios: np.ndarray) -> np.ndarray:
    """Return a mask of the values in the higher of two clusters.

    Uses 2-means on a log scale so that one very long paragraph does not dominate. The lower
    centroid is fixed at zero so that a page containing only content is not split in two.
    """
    log_ratios = np.log1p(ratios)
    mask = log_ratios > 0
    while mask.any() and not np.array_equal(
        mask, next_mask := log_ratios > log_ratios[mask].mean() / 2
    ):
        mask = next_mask
    return mask


def _boilerplate_mask(
    lines: list[Line], elements: list[Element], char_counts: np.ndarray
) -> np.ndarray:
    """Return a mask of the lines the page labels as boilerplate. Their text is treated as markup.

    Labels are ignored on wrappers that contain the title and most of the page, and for headings in an
    article's own header.
    """

    def nesting_depth(selected: list[Element]) -> np.ndarray:
        bounds = (
            np.array([(element.first, element.end) for element in selected], np.int64)
            .reshape(-1, 2)
            .T
        )
        open_counts, close_counts = (
            np.bincount(indices, minlength=len(lines) + 1) for indices in bounds
        )
        return np.cumsum(open_counts - close_counts)[:-1]

    def range_sum(prefix_sums: np.ndarray, element: Element) -> int:
        return prefix_sums[element.end] - prefix_sums[element.first]

    is_title, in_article = (
        nesting_depth([element for element in elements if element.tag == tag]) > 0
        for tag in ("h1", "article")
    )
    title_prefix_sums = sizes_to_offsets(is_title)
    char_prefix_sums = sizes_to_offsets(char_counts * ~is_title)

    def is_wrapper(element: Element) -> bool:
        follows_article_text = element.first and in_article[element.first - 1]
        covers_page = (
            range_sum(title_prefix_sums, element)
            and 2 * range_sum(char_prefix_sums, element) > char_prefix_sums[-1]
        )
        return (
            covers_page
            and element.tag not in ("aside", "header")
            and not follows_article_text
        )

    boilerplate = [
        element
        for element in elements
        if element.is_furniture and not is_wrapper(element)
    ]
    article_headers = [
        element
        for element in boilerplate
        if in_article[element.first] and "header" in element.tag + element.classes
    ]
    return nesting_depth(boilerplate) > nesting_depth(article_headers) * np.array(
        [line.is_heading for line in lines]
    )


def _find_content_region(
    elements: list[Element], content_chars: np.ndarray
) -> tuple[int, int]:
    """Return the line range of the main content element, falling back to the range spanning all content lines."""
    prefix_sums = sizes_to_offsets(content_chars)

    def content_share(element: Element) -> float:
        return (prefix_sums[element.end] - prefix_sums[element.first]) / prefix_sums[-1]

    article = max(
        (element for element in elements if element.tag == "article"),
        key=content_share,
        default=None,
    )
    if article is None or content_share(article) < 1 - _REGION_SHARE:
        article = next(
            (
                element
                for element in elements
                if element.tag in CONTAINERS and content_share(element) >= _REGION_SHARE
            ),
            None,
        )
    if article is None:
        content_indices = np.flatnonzero(content_chars)
        return content_indices[0], content_indices[-1] + 1
    signature = article.tag, article.classes
    is_generic = signature in (("div", ""), ("td", ""))
    siblings = [
        element
        for element in elements
        if element.parent is article.parent
        and (element.tag, element.classes) == signature
    ]
    return (
        (article.first, article.end)
        if is_generic
        else (siblings[0].first, siblings[-1].end)
    )


def _drop_isolated_flags(flags: np.ndarray) -> np.ndarray:
    """Keep only the true flags that are adjacent to another true flag."""
    padded = np.pad(flags, 1)
    return flags & (padded[:-2] | padded[2:])
