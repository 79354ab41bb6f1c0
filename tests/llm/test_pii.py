"""Tests for high-confidence PII spans against reference regexes and accuracy on ambiguous spans.

All addresses and numbers in this file are synthetic.
"""

import re
from dataclasses import replace
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F

from kerbflow.llm.pii import fit_pii_model
from kerbflow.llm.pii_candidates import (
    HIGH_CONFIDENCE_GENERATORS,
    AMBIGUOUS_GENERATORS,
    find_pii_candidates,
)
from kerbflow.llm.pii_examples import ANNOTATED_SCHEMA, generate_annotated_examples
from tests.llm.support import create_df, with_conflicting_columns
from tests.support.sessions import get_physical_plan

FRAGMENTS = [
    *("a", "x.y", "_", "@", "@host.org", ".", " ", "-", "+", "(", ")", "é", "😀", "\n"),
    *(
        "0",
        "1",
        "255",
        "256",
        "0000255",
        "10.0.0.",
        "4111 1111 ",
        "1111",
        "+49 30 ",
        "123456",
    ),
    "4111111111111111",
]


def _brute_force_pii_spans(text: str) -> list[tuple]:
    def extract_digits(value: str) -> list[int]:
        return [int(char) for char in value if char.isdigit()]

    def is_valid_card(value: str) -> bool:
        luhn_terms = [
            digit * (1 + i % 2)
            for i, digit in enumerate(reversed(extract_digits(value)))
        ]
        return (
            12 <= len(luhn_terms) <= 19
            and sum(sum(divmod(term, 10)) for term in luhn_terms) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    spans = [
        (*match.span(), kind)
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[0])


@pytest.fixture(scope="module")
def model(spark):
    return fit_pii_model(generate_annotated_examples(spark))


@pytest.fixture(scope="module")
def found(model):
    return model.find(F.col("text")).alias("found")


def test_high_confidence_spans_match_reference_regexes(spark, found):
    rng = Random(9)
    texts = [None, "", "a@b.c_d@e.f", "a@b.c_d@e.f", "4111111111111111@host.org"]
    texts += ["".join(rng.choices(FRAGMENTS, k=14)) for _ in range(1500)]
    documents_df = with_conflicting_columns(
        create_df(spark, [(None, text) for text in texts]), "kind", "end"
    )
    result_df = documents_df.select("text", found)
    assert not re.search("Python|Pandas|InArrow", get_physical_plan(result_df))
    rows = result_df.collect()
    assert len(rows) == len(texts)
    for text, spans in rows:
        assert [span[:3] for span in spans if span.certain] == _brute_force_pii_spans(
            text or ""
        )
    assert len({span.kind for _, spans in rows for span in spans if span.certain}) == 4


@pytest.mark.parametrize(
    "generators", [HIGH_CONFIDENCE_GENERATORS, AMBIGUOUS_GENERATORS]
)
def test_generators_return_same_candidates_without_hints(spark, generators):
    at_variants = ("@", " @ ", " at ", " AT ", "[at]", "(at)", " [AT] ", " (AT) ")
    dot_variants = (".", " dot ", " DOT ", "[dot]", "(dot)", " [DOT] ", " (DOT) ")
    texts = [
        f"jane{at}example{dot}com" for at, dot in product(at_variants, dot_variants)
    ]
    texts += ["10.0.0.1", "fe:ab::cd", "4111 1111 1111 1111", "+1 (202) 555-0143"]
    texts += ["900-12-3456", "DE00 1234 5678 9012", "1984-03-12"]
    unhinted_generators = tuple(
        replace(generator, hints=("",)) for generator in generators
    )
    candidate_cols = [
        find_pii_candidates(F.col("text"), group)
        for group in (generators, unhinted_generators)
    ]
    rows = create_df(spark, enumerate(texts)).select(*candidate_cols).collect()
    assert [hinted_spans for hinted_spans, _ in rows] == [spans for _, spans in rows]
    assert {span.kind for _, spans in rows for span in spans} == {
        generator.kind for generator in generators
    }


def test_long_runs_and_many_spans_avoid_stack_overflow_and_quadratic_time(spark, found):
    texts = ["a" * 300_000 + " @", "1" * 200_000, "1 " * 50_000, "a@b" + ".c" * 100_000]
    texts.append("é a@b.org " * 20_000)
    rows = (
        create_df(spark, enumerate(texts))
        .select("doc_id", found)
        .orderBy("doc_id")
        .collect()
    )
    assert [len(row.found) for row in rows] == [0, 0, 0, 1, 20_000]


def test_recall_and_false_positive_rate_on_held_out_examples(spark, found):
    rows = (
        generate_annotated_examples(spark, 1000, seed=1)
        .select("spans", found)
        .collect()
    )
    detected = [
        any(
            span.start <= true_span.start and true_span.end <= span.end
            for span in spans
        )
        for true_spans, spans in rows
        for true_span in true_spans
    ]
    false_positives = [
        any(not span.certain for span in spans)
        for true_spans, spans in rows
        if not true_spans
    ]
    assert sum(detected) >= 0.97 * len(detected)
    assert sum(false_positives) <= 0.05 * len(false_positives)


def test_redaction_depends_on_context_and_format(spark, model):
    cases = {
        "Please call 2025550143 today.": "Please call [PHONE] today.",
        "Your order 2025550143 has left.": None,
        "Write to jane [at] example [dot] com now": "Write to [EMAIL] now",
        "Her SSN is 900-12-3456.": "Her SSN is [NATIONAL_ID].",
        "He was born 1984-03-12 there.": "He was born [BIRTH_DATE] there.",
        "It opened on 1984-03-12 at 10:30:45, for 1990-2005.": None,
        "😀 a@example.org, +1 (202) 555-0143!": "😀 [EMAIL], [PHONE]!",
    }
    rows = (
        create_df(spark, enumerate(cases))
        .select("text", model.redact(F.col("text")))
        .collect()
    )
    assert dict(rows) == {text: redacted or text for text, redacted in cases.items()}


def test_empty_input_returns_no_rows_and_fits_high_confidence_only_model(spark, found):
    assert create_df(spark, []).select(found).collect() == []
    untrained_model = fit_pii_model(create_df(spark, [], ANNOTATED_SCHEMA))
    documents_df = create_df(spark, [(1, "call (202) 555-0143 or a@example.org")])
    assert documents_df.select(untrained_model.find(F.col("text"))["kind"]).first()[
        0
    ] == ["email"]
