"""Extract the main text of web pages using minimum-cut labelling.

Each text block is a graph node. The classifier's log-odds that the block is content set the
capacity of its edge from the source or to the sink. Smoothness edges connect blocks that are
adjacent or close in the element tree and penalize labelling them differently. The minimum cut
gives the lowest-cost labelling of the whole page: a short line between two paragraphs is kept,
while a long sentence in a list of links is dropped.

The classifier has two parts. Explicit markup, such as ``<nav>`` or ``<article>``, has fixed
weights. A logistic regression on text and position features handles blocks without such markup,
and is trained on the pages that have it.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.llm.html_blocks import Block, Element
from kerbflow.llm.html_outline import Outline
from kerbflow.llm.min_cut import find_source_side
from kerbflow.llm.support import arrays
from kerbflow.llm.support.training import sample_training_rows

# Block features and their prior weights, before any training.
_PRIOR_WEIGHTS = {
    "constant": -4.0,
    "log of the words": 0.5,
    "share of the text in links": -5.0,
    "ends a sentence": 0.5,
    "is a paragraph": 0.5,
    "is the headline": 4.5,
    "in the element with most prose": 4.5,
    "outside it, in a row of boxes": -3.0,
    "outside it, in a box with a button": -3.0,
    "in an element named as content": 1.5,
}
_PRIOR_STRENGTH = 20.0
_NEWTON_STEPS = 10
_MAX_LEARNED_LOG_ODDS = 5.0

# Fixed log-odds for explicit markup: boilerplate, and inside or outside the article landmark.
_BOILERPLATE_LOG_ODDS = -30.0
_LANDMARK_LOG_ODDS = 9.0

# Penalty for labelling two blocks differently, indexed by levels to their common ancestor.
_SMOOTHNESS_WEIGHTS = (2.0, 2.0, 0.5, 0.2)
_CAPACITY_PER_LOG_ODDS = 100


@dataclass(frozen=True)
class BlockClassifier:
    """Classifies blocks as content or boilerplate. Feature weights default to the priors."""

    weights: tuple[float, ...] = tuple(_PRIOR_WEIGHTS.values())

    def main_text(self, html: Column) -> Column:
        """Return each page's content blocks in document order, joined by single spaces.

        Character references are decoded and whitespace within a block is collapsed. Pages that
        are null, empty or have no content return an empty string. Pages are parsed in full
        regardless of length or nesting depth, and ties go to the labelling with less content.
        The result depends only on the page, so duplicate rows get the same text, and no other
        column is read or modified.
        """

        @F.arrow_udf("string")
        def main_text(pages: pa.Array) -> pa.Array:
            return pa.array(
                [self.extract(page.as_py() or "") for page in pages], pa.string()
            )

        return main_text(html)

    def extract(self, html: str) -> str:
        """Extract the main text of a single page."""
        page = _Page(html)
        learned_log_odds = (page.features() @ self.weights).clip(
            -_MAX_LEARNED_LOG_ODDS, _MAX_LEARNED_LOG_ODDS
        )
        terminal_capacities = np.rint(
            (learned_log_odds + page.stated_odds()) * _CAPACITY_PER_LOG_ODDS
        ).astype(int)
        content_mask = find_source_side(
            terminal_capacities.tolist(), page.smoothness_edges()
        )
        return " ".join(
            b.text
            for b, is_content in zip(page.blocks, content_mask, strict=True)
            if is_content
        )


def fit_block_classifier(
    pages: DataFrame, max_pages: int = 1000, max_blocks: int = 200_000
) -> BlockClassifier:
    """Fine-tune the prior weights on a corpus, using article markup as weak labels.

    Args:
        pages: DataFrame with ``page_id`` and ``html``; other columns are ignored. If it is empty
            or no page has an article landmark, the prior weights are left unchanged.
        max_pages: Maximum number of pages to sample.
        max_blocks: Maximum number of blocks to sample from those pages.
    """

    def extract_labelled_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                row
                for html in batch["html"]
                for row in _Page(html.as_py() or "").labelled()
            ]
            yield pa.record_batch({"block": pa.array(rows, pa.list_(pa.float64()))})

    sample = sample_training_rows(pages.select("page_id", "html"), "page_id", max_pages)
    blocks = sample.mapInArrow(extract_labelled_blocks, "block array<double>")
    collected = blocks.orderBy(F.xxhash64("block")).limit(max_blocks).toArrow()["block"]
    training_data = arrays.unpack_list_array(collected)[1].reshape(
        -1, len(_PRIOR_WEIGHTS) + 1
    )
    features = training_data[:, :-1]
    labels = training_data[:, -1]

    weights = prior = np.array(BlockClassifier().weights)
    for _ in range(_NEWTON_STEPS):
        probs = 1 / (1 + np.exp(-features @ weights))
        gradient = features.T @ (labels - probs) - _PRIOR_STRENGTH * (weights - prior)
        neg_hessian = (
            features.T * probs * (1 - probs)
        ) @ features + _PRIOR_STRENGTH * np.eye(len(prior))
        step = np.linalg.solve(neg_hessian, gradient)
        weights = weights + step / max(1.0, np.abs(step).max())
    # Pages with landmarks may not be representative, so clip each weight to 0.5-2x its prior.
    return BlockClassifier(tuple((prior * (weights / prior).clip(0.5, 2)).tolist()))


class _Page(Outline):
    """A parsed page that provides classifier features and min-cut graph edges."""

    def features(self) -> np.ndarray:
        """Return the feature matrix: one row per block, columns in ``_PRIOR_WEIGHTS`` order."""
        block_features = [
            (
                1.0,
                log1p(block.text.count(" ") + 1),
                block.link_share,
                block.ends_sentence,
                block.element.tag == "p",
                block.element.tag == "h1",
            )
            for block in self.blocks
        ]
        in_named_content = self.within(e for e in self.elements if e.is_named_content)
        return np.column_stack(
            [np.reshape(block_features, (-1, 6)), *self.placings(), in_named_content]
        )

    def stated_odds(self) -> np.ndarray:
        """Return each block's markup-based log-odds. Link text gets no boost from a landmark."""
        landmark_scores = (
            np.where(self.in_landmark, 1 - self.link_shares, -1) * self.has_landmark
        )
        return np.where(
            self.is_aside, _BOILERPLATE_LOG_ODDS, _LANDMARK_LOG_ODDS * landmark_scores
        )

    def labelled(self) -> np.ndarray:
        """Return the features with a markup-derived label appended; empty without a landmark."""
        is_content = self.in_landmark & ~self.is_aside & (self.link_shares < 0.5)
        return np.column_stack([self.features(), is_content])[
            : None if self.has_landmark else 0
        ]

    def smoothness_edges(self) -> Iterator[tuple[int, int, int]]:
        """Yield weighted edges joining each block to the previous block and previous sibling."""
        last_index_by_parent: dict[Element | None, int] = {}
        for index, block in enumerate(self.blocks):
            for prev_index in {
                index - 1,
                last_index_by_parent.get(block.element.parent, -1),
            } - {-1}:
                cost = _SMOOTHNESS_WEIGHTS[
                    _count_levels_to_common_ancestor(block, self.blocks[prev_index])
                ]
                yield prev_index, index, round(cost * _CAPACITY_PER_LOG_ODDS)
            last_index_by_parent[block.element.parent] = index


def _count_levels_to_common_ancestor(left: Block, right: Block) -> int:
    """Count levels to the lowest common ancestor, up to the last ``_SMOOTHNESS_WEIGHTS`` index."""
    left_ancestors = [left.element]
    right_ancestors = [right.element]
    for levels in range(len(_SMOOTHNESS_WEIGHTS) - 1):
        if (
            left_ancestors[-1] in right_ancestors
            or right_ancestors[-1] in left_ancestors
        ):
            return levels
        left_ancestors.append(left_ancestors[-1].parent or left_ancestors[-1])
        right_ancestors.append(right_ancestors[-1].parent or right_ancestors[-1])
    return len(_SMOOTHNESS_WEIGHTS) - 1
