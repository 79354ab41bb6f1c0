"""Finding personal data by gradient boosting over candidate spans, in built-in functions only.

Generators propose overlapping spans. Those in a certain format are all kept. The doubtful ones
are scored by boosted trees on their format and context, and kept from a calibrated probability on
that is chosen for each kind. The whole detector is one column expression, so it needs no shuffle.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.llm.pii_candidates import (
    HIGH_CONFIDENCE_GENERATORS,
    AMBIGUOUS_GENERATORS,
    PII_KINDS,
    features,
    find_pii_candidates,
)
from kerbflow.llm.support import spans, training
from kerbflow.llm.support.columns import bind_once, prefix_scan

# The probabilities that a threshold is chosen from. Of equally good ones, the first is taken.
_THRESHOLDS = (0.5, 0.4, 0.6, 0.3, 0.7, 0.2, 0.8, 0.1, 0.9)


@dataclass(frozen=True)
class PiiModel:
    """Trees that score a proposal, and by kind the calibrated probability that selects it."""

    trees: training.BoostedTrees
    calibration: training.IsotonicCalibration
    thresholds: dict[str, float]

    def find(self, text: Column) -> Column:
        """The spans of personal data in a whole text, by start and then in the order of ``KINDS``.

        Each has ``start``, ``end``, ``kind`` and ``certain``. A doubtful span that lies inside
        another span is left out; of two with the same bounds the likelier stays.

        A null or empty text has no spans, and texts of any length are searched whole. The spans
        depend on nothing but the text, so repeated rows get the same ones, and no other column is
        read or changed.
        """
        least_margins = [
            self.calibration.margin_at(self.thresholds[kind]) for kind in PII_KINDS
        ]

        def rated(proposal: Column, margin: Column) -> Column:
            return spans.match_to_span(proposal, proposal["kind"]).withField(
                "margin", margin
            )

        def scored(proposal: Column) -> Column:
            return rated(
                proposal, bind_once(features(proposal), self.trees.margin_column)
            )

        def is_selected(span: Column) -> Column:
            number = F.array_position(F.lit(list(PII_KINDS)), span["kind"]).cast("int")
            return span["margin"] >= F.element_at(F.lit(least_margins), number)

        def published(span: Column) -> Column:
            return span.withField("certain", span["margin"] == np.inf).dropFields(
                "margin"
            )

        certain = F.transform(
            find_pii_candidates(text, HIGH_CONFIDENCE_GENERATORS),
            lambda one: rated(one, F.lit(np.inf)),
        )
        selected = F.filter(
            F.transform(find_pii_candidates(text, AMBIGUOUS_GENERATORS), scored),
            is_selected,
        )
        kept = _drop_nested_spans(F.concat(certain, selected))
        return spans.sort_spans(F.transform(kept, published), PII_KINDS)

    def redact(self, text: Column) -> Column:
        """The text with its personal data replaced by marks such as ``[EMAIL]``."""
        return bind_once(self.find(text), lambda found: spans.redact_spans(text, found))


def fit_pii_model(
    annotated: DataFrame, max_proposals: int = 50_000, miss_cost: float = 2.0
) -> PiiModel:
    """Learn which doubtful proposals are personal data.

    Args:
        annotated: Has ``text`` and the true ``spans`` in it, as ``annotated_examples`` gives them.
            Without any true proposal, the model keeps the certain spans alone.
        max_proposals: The bound on the sample of proposals that the trees are fitted to.
        miss_cost: How many needless redactions one miss is worth, when thresholds are chosen.
    """
    proposal = F.col("proposal")
    is_true = F.array_contains("spans", spans.match_to_span(proposal, proposal["kind"]))
    proposed = annotated.select(
        "spans",
        F.explode_outer(find_pii_candidates(F.col("text"), AMBIGUOUS_GENERATORS)).alias(
            "proposal"
        ),
    )
    sample = (
        proposed.filter(proposal.isNotNull())
        .orderBy(F.xxhash64(proposal))
        .limit(max_proposals)
        .select(features(proposal), F.coalesce(is_true, F.lit(False)), proposal["kind"])
        .collect()
    )
    rows, labels, kinds = map(
        np.array, zip(*sample or [([0.0], False, "")], strict=True)
    )

    margins = training.compute_out_of_fold_margins(rows, labels)
    calibration = training.fit_calibration(margins, labels)
    chances = calibration.probabilities(margins)

    def cheapest_threshold(own: np.ndarray) -> float:
        def cost(threshold: float) -> float:
            is_wrong = own & ((chances >= threshold) != labels)
            return np.where(labels[is_wrong], miss_cost, 1).sum()

        return min(_THRESHOLDS, key=cost)

    thresholds = {kind: cheapest_threshold(kinds == kind) for kind in PII_KINDS}
    return PiiModel(training.fit_boosted_trees(rows, labels), calibration, thresholds)


def _drop_nested_spans(rated: Column) -> Column:
    """The certain spans, and those others that reach beyond all that come before them."""
    ordered = spans.sort_array_by(
        rated, lambda span: [span["start"], -span["end"], -span["margin"]]
    )

    def without_inner(ordered: Column) -> Column:
        def stays(reached: Column, span: Column, i: Column) -> Column:
            goes_beyond = span["end"] > F.coalesce(F.get(reached, i - 1), F.lit(0))
            return goes_beyond | (span["margin"] == np.inf)

        return bind_once(
            prefix_scan(ordered["end"], F.greatest),
            lambda reached: F.filter(ordered, lambda span, i: stays(reached, span, i)),
        )

    return bind_once(ordered, without_inner)
