"""Check that the indexed secret scan matches a brute-force scan of every pattern and text.

All credentials in this file are fake.
"""

import re
from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kerbflow.llm.secret_scan import (
    FORMAT_RULES,
    RULES,
    SecretRule,
    find_candidate_documents,
    scan_secrets,
    build_trigram_index,
)
from kerbflow.llm.support.spans import redact_spans
from kerbflow.llm.trigram_query import (
    MATCH_ALL,
    AllOf,
    Query,
    all_of,
    any_of,
    build_trigram_query,
)
from tests.llm.support import create_df, with_conflicting_columns
from tests.support.sessions import get_physical_plan

FRAGMENTS = [
    *("password", "PassWD", "secret", "token", "api_key", "APIKEY", "toKen", "AKIA"),
    *(
        "=",
        " = ",
        ":",
        '"',
        "'",
        " ",
        "\n",
        "😀",
        "İ",
        "abc12",
        "x",
        "A1" * 8,
        "0f" * 12,
        "0f" * 6,
    ),
    *(
        " ghp_" + "x" * 36,
        " xoxb-" + "1" * 10,
        " sk_live_" + "z" * 16,
        " AIza" + "y" * 35,
    ),
    *(
        " eyJxxxxxxxx.eyJyyyyyyyy.zzzzzzzz",
        " Bearer " + "k1" * 10,
        " db://user:word@host",
    ),
    "-----BEGIN EC PRIVATE KEY-----\nxyz=\n-----END EC PRIVATE KEY-----",
]


def _brute_force_secret_spans(text: str) -> list[tuple]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    matches_by_kind = {
        "assign": [m for m in re.finditer(assignment_pattern, text) if len(m[2]) >= 6],
        "access": [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20],
        "hex": [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24],
        **{
            rule.kind: re.finditer(rule.pattern, text, re.ASCII)
            for rule in FORMAT_RULES
        },
    }
    spans = [
        (*match.span(), kind)
        for kind, matches in matches_by_kind.items()
        for match in matches
    ]
    return sorted(spans, key=lambda span: span[0])


def _matches_query(text: str, query: Query) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if isinstance(query, AllOf) else any)(
        _matches_query(text, q) for q in query.parts
    )


def test_query_contains_required_trigrams():
    assert build_trigram_query("AKIA[A-Z]+") == all_of(["aki", "kia"])
    assert build_trigram_query(r"ab(c|de)\d") == any_of(["abc", all_of(["abd", "bde"])])
    assert build_trigram_query("abc.*x{3,}") == all_of(["abc", "xxx"])
    for pattern in (
        "[0-9a-f]{24,}",
        "abc|d",
        "(abc)*",
        "a[^b]c",
        r"abc\p{L}",
        "[a-c&&b]cde",
    ):
        assert build_trigram_query(pattern) == MATCH_ALL
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


_REGEX_STRATEGY = st.recursive(
    st.sampled_from(["a", "ab", "Abc", "bca", "[ab]", "[a-c]", "[^a]", ".", "é"]),
    lambda children: st.builds(
        str.format,
        st.sampled_from(
            ["{}{}", "({}|{})", "({})?{}", "{}({})+", "({}){{2}}{}", "{}({}){{4,5}}"]
        ),
        children,
        children,
    ),
    max_leaves=6,
)


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(st.data())
def test_every_regex_match_satisfies_trigram_query(data):
    pattern = data.draw(_REGEX_STRATEGY)
    match = data.draw(st.from_regex(pattern, fullmatch=True, alphabet="Aabcé"))
    assert _matches_query(match, build_trigram_query(pattern))


def test_finds_all_spans_with_duplicate_ids_null_ids_and_conflicting_columns(spark):
    rng = Random(5)
    texts = [None, "", "ab", "token=token: abcdefg", "é" * 1022 + " token=abcdef"]
    texts += ["é token=abcdef " * 20_000, "a" * 300_000]
    texts += ["".join(rng.choices(FRAGMENTS, k=12)) for _ in range(500)]
    rows = [
        *enumerate(texts),
        (2, "secret=abcdef"),
        (2, "secret=abcdef"),
        (None, "token:abcdef"),
    ]
    scanned_df = scan_secrets(
        with_conflicting_columns(create_df(spark, rows), "row", "numbers", "secrets")
    )
    assert scanned_df.columns == ["doc_id", "text", "row", "numbers", "secrets"]
    assert not re.search("Python|Pandas|InArrow", get_physical_plan(scanned_df))

    actual = scanned_df.collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert list(map(tuple, row.secrets)) == _brute_force_secret_spans(
            row.text or ""
        )
    assert {span.kind for row in actual for span in row.secrets} == {
        rule.kind for rule in RULES
    }


def test_full_index_is_reusable_for_new_rules(spark):
    documents_df = create_df(
        spark, [(1, "my PIN 1234"), (2, "nothing, 1234"), (3, "pin to pin")]
    )
    postings_df = build_trigram_index(documents_df)
    rule = SecretRule("pin", "PIN [0-9]+")
    candidates_df = find_candidate_documents(
        postings_df, {0: build_trigram_query(rule.pattern)}
    )
    assert sorted(row.doc_id for row in candidates_df.collect()) == [1, 3]
    findings_df = scan_secrets(documents_df, [rule], postings_df).select(
        "doc_id", F.inline("secrets")
    )
    assert list(map(tuple, findings_df.collect())) == [(1, 3, 11, "pin")]


def test_rules_without_trigrams_use_full_scan_and_overlaps_are_redacted_once(spark):
    texts = [None, "", "clean", "😀 12ab34 é 5", "12"]
    rules = [SecretRule("number", "[0-9]+"), SecretRule("mixed", "2[a-z]+3")]
    scanned_df = scan_secrets(create_df(spark, enumerate(texts)), rules).orderBy(
        "doc_id"
    )
    rows = scanned_df.select(redact_spans(F.col("text"), F.col("secrets"))).collect()
    redacted = [row[0] for row in rows]
    assert redacted == [None, "", "clean", "😀 [NUMBER] é [NUMBER]", "[NUMBER]"]


def test_empty_input_returns_no_rows(spark):
    assert scan_secrets(create_df(spark, [])).collect() == []
