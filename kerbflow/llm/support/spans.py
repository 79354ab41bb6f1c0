"""Column expressions that find, format and redact text spans without Python UDFs or a shuffle.

A *span* is a struct of ``start``, ``end`` and ``kind``. Offsets are zero-based code points, and
``end`` is exclusive. Runtime is near linear in the text length, regardless of the number of spans.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbflow.llm.support.columns import bind_once, nested_literal, prefix_scan

_CONTEXT_CHARS = 32


def find_matches(text: Column, pattern: Column) -> Column:
    """Find the leftmost non-overlapping matches. ``pattern`` must not match the empty string.

    Each match has ``start``, ``end`` and ``value``, plus ``before`` and ``after`` context that
    stops at adjacent matches. Offsets are cumulative sums of the match and gap lengths.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            prefix_scan(lengths, lambda x, acc: x + acc),
            lambda end, i: F.struct(
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                F.right(gaps[i], F.lit(_CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], F.lit(_CONTEXT_CHARS)).alias("after"),
            ),
        )

    def build_matches_or_empty(values: Column) -> Column:
        matches = bind_once(
            F.split(text, pattern), lambda gaps: build_matches(values, gaps)
        )
        return F.when(F.size(values) > 0, matches).otherwise(F.array())

    return bind_once(F.regexp_extract_all(text, pattern, 0), build_matches_or_empty)


def match_to_span(match: Column, kind: Column) -> Column:
    """Convert a match to a span of the given kind."""
    return F.struct(
        match["start"].alias("start"), match["end"].alias("end"), kind.alias("kind")
    )


def sort_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """Sort spans by start, then by the order of ``kinds``, then by end."""
    kind_order = nested_literal(kinds, "array<string>")
    return sort_array_by(
        spans, lambda span: [span["start"], F.array_position(kind_order, span["kind"])]
    )


def sort_array_by(
    elements: Column, sort_keys: Callable[[Column], list[Column]]
) -> Column:
    """Sort an array by ``sort_keys``, breaking ties by element value."""
    keyed = F.transform(elements, lambda x: F.struct(*sort_keys(x), x.alias("element")))
    return F.sort_array(keyed)["element"]


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    entries = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(entries, ",")


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder for its kind, such as ``[EMAIL]``. Nulls are preserved.

    ``spans`` must be sorted by start. Overlapping spans are merged under the first placeholder.
    """

    def build_redacted_text(chars: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(chars, start + 1, end - start), "")

        def redact_segment(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                span["start"] >= prev_end,
                F.concat(slice_text(prev_end, span["start"]), placeholder),
            )

        head = F.array_join(F.transform(spans, redact_segment), "")
        return F.concat(head, slice_text(F.element_at(max_ends, -1), F.size(chars)))

    ends = prefix_scan(spans["end"], F.greatest)
    redacted = bind_once(
        F.split(text, ""),
        lambda chars: bind_once(ends, lambda e: build_redacted_text(chars, e)),
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)
