"""Extract the main text of web pages using the line-block distribution function (Chen, 2010).

Stripping the markup leaves one line per text block, with empty lines at layout boundaries. The text
length in a sliding window of lines rises sharply where content begins and drops to zero where it
ends. Menus and other link lists have zero weight, so they never reach the ``surge`` threshold.
"""

from __future__ import annotations

from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from stationwx.llm.html_lines import Line, DomContext, strip_markup
from stationwx.llm.tasks import add_computed_columns, decode_strings, text_or_empty


def extract_main_text(
    pages: DataFrame, html_col: str = "html", window_size: int = 3, surge: int = 80
) -> DataFrame:
    """Add a ``text`` column with each page's article, one line per block, HTML entities decoded.

    Whitespace within a block is collapsed to one space. Null, empty and boilerplate-only pages
    produce an empty string. Pages are read in full regardless of length, and malformed or truncated
    markup is tolerated. If segments tie on weight, the first is the main segment. Duplicate rows
    are preserved, an existing ``text`` column is replaced, and empty input produces empty output.

    Args:
        window_size: Number of lines in the sliding window.
        surge: Character count that at least one window must reach in any secondary segment.
    """

    def extract_text(sources: pa.Array) -> list:
        return [
            [
                extract_article_text(source, window_size, surge)
                for source in decode_strings(sources)
            ]
        ]

    return add_computed_columns(
        pages, text_or_empty(html_col), extract_text, "text string"
    )


def extract_article_text(source: str, window_size: int = 3, surge: int = 80) -> str:
    """Return the text of the highest-weight segment and its continuations.

    A segment is a run of windows with nonzero weight. It continues the main segment if it shares a
    layout ID with it, and either reaches the ``surge`` threshold or is semantically marked as
    content. Headlines are too short to reach the threshold, so one just before the text is prepended.
    """
    lines = _pad_layout_boundaries(strip_markup(source, surge), window_size)
    prefix_sums = [0, *accumulate(line.weight for line in lines)]
    window_sums = [
        prefix_sums[min(i + window_size, len(lines))] - prefix_sums[i]
        for i in range(len(lines))
    ]
    runs = groupby(range(len(lines)), key=lambda i: window_sums[i] > 0)
    segments = [list(segment) for has_text, segment in runs if has_text]
    if not segments:
        return ""
    main_segment = max(
        segments, key=lambda seg: prefix_sums[seg[-1] + 1] - prefix_sums[seg[0]]
    )
    main_layouts = {lines[i].place.layout for i in main_segment if lines[i].weight}

    body_indices = []
    for segment in segments:
        start = next(i for i in segment if lines[i].weight)
        ctx = lines[start].place
        meets_threshold = max(window_sums[i] for i in segment) >= surge
        if segment is main_segment or (
            ctx.layout in main_layouts and (meets_threshold or ctx.marked)
        ):
            body_indices += (i for i in range(start, segment[-1] + 1) if lines[i].text)
    body = [lines[i] for i in body_indices]
    return "\n".join(
        line.text
        for line in [*_find_missing_headline(lines[: body_indices[0]], body), *body]
    )


def _find_missing_headline(preceding: list[Line], body: list[Line]) -> list[Line]:
    """Return the headline immediately preceding the body, if the body has none.

    A link-only headline with a different layout ID is treated as a site logo and ignored.
    """
    candidate = next((line for line in reversed(preceding) if line.text), Line())
    is_title = candidate.is_headline and (
        candidate.weight or candidate.place.layout == body[0].place.layout
    )
    return (
        [candidate] if is_title and not any(line.is_headline for line in body) else []
    )


def _pad_layout_boundaries(lines: list[Line], window_size: int) -> list[Line]:
    """Insert a window of empty lines between adjacent lines from unrelated layout regions."""
    padded, prev_ctx = [], DomContext()
    for line in lines:
        if prev_ctx.layout not in (line.place.layout, line.place.outer):
            padded += [Line()] * (
                1 if prev_ctx.outer == line.place.layout else window_size
            )
        padded.append(line)
        prev_ctx = line.place
    return padded
