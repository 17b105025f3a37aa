"""Extract the main text of web pages using their line-block distribution.

Once markup is stripped, an article is a dense run of long lines among blank and short ones. Text
density is the sum of line lengths over a sliding window. The article starts where the density rises
sharply and ends where it drops to zero.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from payflow.llm import frames
from payflow.llm.markup import extract_text_lines


@dataclass(frozen=True)
class LineBlocks:
    """Main text extractor based on the text density of blocks of ``window`` lines.

    A block is dense if it reaches ``surge_share`` of the page's peak density. The threshold is
    relative so that short articles are detected and notices around long articles are excluded.
    Lines in an ``article`` or ``main`` element have their length multiplied by ``content_weight``.
    """

    window: int = 3
    surge_share: float = 0.35
    content_weight: int = 20

    def extract(self, page: str) -> str:
        """Return the lines selected by ``span``, joined with single spaces."""
        lines = extract_text_lines(page, self.window)
        weights = [
            line.weight * (self.content_weight if line.in_content else 1)
            for line in lines
        ]
        return " ".join(line.text for line in lines[self.span(weights)] if line.text)

    def span(self, weights: list[int]) -> slice:
        """Return the line range covering all dense blocks, extended to the nearest empty blocks."""
        if not any(weights):
            return slice(0, 0)
        # Block i ends just before line i, so the first and last blocks are empty.
        densities = np.convolve([0, *weights, 0], np.ones(self.window, np.int64))
        dense_idx = np.flatnonzero(densities >= self.surge_share * densities.max())
        empty_idx = np.flatnonzero(densities == 0)
        return slice(
            empty_idx[empty_idx < dense_idx[0]][-1],
            empty_idx[empty_idx > dense_idx[-1]][0] - self.window,
        )


def with_main_text(pages: DataFrame, extractor: LineBlocks = LineBlocks()) -> DataFrame:
    """Add a ``text`` column containing the article extracted from each row's ``html``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments
    are removed. Character references are decoded, whitespace within a block is collapsed, and blocks
    are joined with single spaces in page order. Null pages and pages without an article produce an
    empty string. Rows are processed independently, so ties and duplicates do not affect the result.
    """

    def extract_batch(html: pa.Array) -> pa.Array:
        return pa.array(map(extractor.extract, html.to_pylist()), pa.string())

    return pages.withColumn(
        "text", frames.chunked_udf(extract_batch, "string")(frames.valid_text("html"))
    )
