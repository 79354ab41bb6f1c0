"""Candidate generation and feature extraction for PII detection.

The patterns run in linear time and constant stack space: a run of characters is only matched from
its start, and repeated groups are possessive.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbflow.llm.support import spans
from kerbflow.llm.support.columns import nested_literal


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates the leftmost, non-overlapping matches of ``pattern`` that satisfy ``accepts``.

    Only runs on texts that contain one of its ``hints``, so every match must contain a hint.
    """

    kind: str
    pattern: str
    hints: tuple[str, ...]
    accepts: Callable[[Column], Column] | None = None


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    reversed_digits = F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), 0)
    doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    terms = F.transform(
        reversed_digits.cast("array<int>"),
        lambda digit, i: F.when(i % 2 == 0, digit).otherwise(doubled[digit]),
    )
    return F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10 == 0


def _passes_mod_97(value: Column) -> Column:
    """Validate the IBAN mod-97 checksum, mapping the letters A-Z to 10-35."""
    rotated = F.regexp_replace(value, "^(.{4})(.*)", "$2$1")
    chars = F.regexp_extract_all(rotated, F.lit("[0-9A-Z]"), 0)
    numbers = F.transform(chars, lambda char: F.conv(char, 36, 10).cast("int"))

    def update_remainder(remainder: Column, number: Column) -> Column:
        return (remainder * F.when(number < 10, 10).otherwise(100) + number) % 97

    return F.aggregate(numbers, F.lit(0), update_remainder) == 1


def _is_ip_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."), lambda octet: octet.rlike("^0*(25[0-5]|2[0-4].|1?.?.)$")
    )


def _is_card_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(12, 19) & _passes_luhn(value)


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


_DIGITS = tuple("0123456789")
_EMAIL_LOCAL_CHAR_CLASS = "[A-Za-z0-9._%+-]"
_DOMAIN_LABEL_PATTERN = "[A-Za-z0-9-]++"

# Formats that are PII regardless of context. Their matches bypass the model.
HIGH_CONFIDENCE_GENERATORS = (
    CandidateGenerator(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR_CLASS})){_EMAIL_LOCAL_CHAR_CLASS}++@{_DOMAIN_LABEL_PATTERN}(?:\.{_DOMAIN_LABEL_PATTERN})++",
        ("@",),
    ),
    CandidateGenerator(
        "ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _DIGITS, _is_ip_address
    ),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9])++", _DIGITS, _is_card_number),
    CandidateGenerator("phone", r"\+[0-9][ ().0-9-]+[0-9]", ("+",), _is_phone_number),
)

# Loose formats that overlap and produce many false positives.
AMBIGUOUS_GENERATORS = (
    CandidateGenerator(
        "email",
        rf"(?<!{_EMAIL_LOCAL_CHAR_CLASS}){_EMAIL_LOCAL_CHAR_CLASS}++(?: ?[\[(](?:at|AT)[\])] ?| (?:at|AT|@) )"
        rf"{_DOMAIN_LABEL_PATTERN}(?:(?: ?[\[(](?:dot|DOT)[\])] ?| (?:dot|DOT) |\.){_DOMAIN_LABEL_PATTERN})++",
        (" at ", " AT ", " dot ", " DOT ", "at]", "at)", "AT]", "AT)", " @ "),
    ),
    CandidateGenerator(
        "ip", r"(?<![\w:])(?:[0-9A-Fa-f]{1,4}::?){2,7}[0-9A-Fa-f]{1,4}(?![\w:])", (":",)
    ),
    CandidateGenerator(
        "card",
        r"(?<![0-9])[0-9]{4}([ .-]?)(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})(?![0-9])",
        _DIGITS,
    ),
    CandidateGenerator(
        "phone",
        r"(?:\([0-9]{2,5}\) ?|(?<![0-9])[0-9]{2,5}[ ./-]?)[0-9]{2,4}(?:[ .-]?[0-9]{2,4}){1,3}"
        r"(?![0-9])",
        _DIGITS,
    ),
    CandidateGenerator(
        "national_id", r"(?<![0-9])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![0-9])", _DIGITS
    ),
    CandidateGenerator(
        "account", r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b", _DIGITS
    ),
    CandidateGenerator(
        "birth_date",
        r"(?<![0-9])[0-9]{1,4}([./-])[0-9]{1,2}\1[0-9]{2,4}(?![0-9])",
        _DIGITS,
    ),
)

# Context keywords, in four languages, that typically precede each kind of PII.
PII_CONTEXT_PATTERNS = {
    "email": "mail|contact|write|kontakt|courriel|correo",
    "ip": "ip|host|client|server|address",
    "card": "card|visa|amex|credit|karte|carte|tarjeta",
    "phone": "phone|tel|tél|call|mobil|móvil|fax|cell",
    "national_id": "ssn|social security|taxpayer|steuer|sécurité sociale|seguro social",
    "account": "iban|account|konto|compte|cuenta",
    "birth_date": "born|birth|dob|gebor|geburt|naissance|nacimiento",
}

# Context keywords that suggest the following number is not PII.
NON_PII_CONTEXT_PATTERN = (
    "order|invoice|serial|version|isbn|tracking|ticket|part|ref|total|build|released"
)

PII_KINDS = tuple(PII_CONTEXT_PATTERNS)


def find_pii_candidates(
    text: Column, generators: tuple[CandidateGenerator, ...]
) -> Column:
    """Return the matches of all ``generators`` in a text, each tagged with its ``kind``."""
    generator_table = nested_literal(
        [
            {"kind": gen.kind, "pattern": gen.pattern, "hints": gen.hints}
            for gen in generators
        ],
        "array<struct<kind: string, pattern: string, hints: array<string>>>",
    )

    def has_hint(generator: Column) -> Column:
        return F.exists(generator["hints"], lambda hint: F.contains(text, hint))

    def generate_candidates(generator: Column) -> Column:
        matches = spans.find_matches(text, generator["pattern"])
        return F.transform(
            matches, lambda match: match.withField("kind", generator["kind"])
        )

    def is_accepted(match: Column) -> Column:
        with_validator = [gen for gen in generators if gen.accepts]
        checks = [
            (match["kind"] != gen.kind) | gen.accepts(match["value"])
            for gen in with_validator
        ]
        return reduce(and_, checks, F.lit(True))

    return F.filter(
        F.flatten(
            F.transform(F.filter(generator_table, has_hint), generate_candidates)
        ),
        is_accepted,
    )


def features(candidate: Column) -> Column:
    """Build a feature vector from a candidate's kind, format and surrounding text."""
    value = candidate["value"]
    kind = candidate["kind"]
    before = F.lower(candidate["before"])
    after = candidate["after"]
    kind_index = F.array_position(F.lit(list(PII_KINDS)), kind).cast("int")
    context_pattern = F.element_at(
        F.lit([rf"\b(?:{keywords})" for keywords in PII_CONTEXT_PATTERNS.values()]),
        kind_index,
    )
    count_patterns = (
        "[0-9]",
        "[A-Za-z]",
        "[0-9A-Za-z]+",
        " ",
        "-",
        r"\.",
        "/",
        ":",
        "::",
        r"[(\[]",
    )
    length_patterns = ("[0-9]+", "[^0-9][0-9]+[^0-9]", "[0-9A-Za-z]{1,16}$")
    columns = [
        *[kind == name for name in PII_KINDS],
        F.length(value),
        *[F.regexp_count(value, F.lit(pattern)) for pattern in count_patterns],
        *[F.length(F.regexp_extract(value, pattern, 0)) for pattern in length_patterns],
        F.ascii(_extract_digits(value)),
        (kind == "card") & _passes_luhn(value),
        (kind == "account") & _passes_mod_97(value),
        value.rlike(r"(?i)\b(?:com|org|net|edu|gov|io|de|fr|es|uk)$"),
        F.regexp_like(before, context_pattern),
        before.rlike(rf"\b(?:{NON_PII_CONTEXT_PATTERN})"),
        before.rlike(r"(?:\w|[0-9)][ ./-])\z"),
        after.rlike(r"^(?:\w|[ ./-][0-9])"),
    ]
    return F.array(*[column.cast("double") for column in columns])
