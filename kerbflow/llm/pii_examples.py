"""Synthetic sentences with labeled spans, for training the PII model without annotated data.

Values are generated from templates: ``#`` is a digit, ``?`` a letter, ``~`` a hex digit, ``@`` a
card's Luhn check digit and ``%`` an IBAN's check digits. No real personal data is used.
"""

import random
import re
import string
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.llm.pii_candidates import PII_CONTEXT_PATTERNS, NON_PII_CONTEXT_PATTERN
from kerbflow.llm.support.columns import nested_literal

ANNOTATED_SCHEMA = (
    "text string, spans array<struct<start: int, end: int, kind: string>>"
)


class _ValueTemplates(NamedTuple):
    """``telling`` templates are PII by format alone; ``ambiguous`` ones need a context keyword."""

    telling: tuple[str, ...]
    ambiguous: tuple[str, ...]


_PII_TEMPLATES = {
    "email": _ValueTemplates(
        (
            "????? [at] ?????? [dot] com",
            "???.????(at)?????.org",
            "?????? at ????? dot net",
            "????## AT ??????? DOT com",
            "???? @ ??????.de",
            "?.??????[at]????[dot]????[dot]edu",
        ),
        (),
    ),
    "ip": _ValueTemplates(
        (
            "2~~~:~~~~:~~~:~~~~:~~~~:~~:~~~~:~~~~",
            "2001:~~~::~~~~:~~~",
            "fe80::~~~~:~~~~:~~~~:~~~~",
        ),
        (),
    ),
    "card": _ValueTemplates(
        (
            "4###.####.####.###@",
            "5### #### #### ###@",
            "4##############@",
            "37## ###### ####@",
        ),
        ("4###-####-####-####", "5### #### #### ####"),
    ),
    "phone": _ValueTemplates(
        (
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
            "0# ## ## ## ##",
            "(0##) #### ####",
        ),
        ("##########", "### ### ###", "###-####", "0## #######", "0###/######"),
    ),
    "national_id": _ValueTemplates(("###-##-####",), ("#########", "### ## ####")),
    "account": _ValueTemplates(
        ("DE% #### #### #### #### ##", "ES%####################"), ()
    ),
    "birth_date": _ValueTemplates((), ("19##-0#-1#", "2#.0#.19##", "0#/1#/19##")),
}

# Hard negatives: order numbers, amounts, versions, times and other values the generators match.
_NON_PII_TEMPLATES = (
    "################",
    "############",
    "########",
    "######",
    "978-#-####-####-#",
    "####-####",
    "19##-20##",
    "## ### ###",
    "##.###.###",
    "####.##",
    "#.##.##",
    "## ## ##",
    "####-#####-###",
    "1#:3#:4#",
    "~~:~~:~~",
    "RX## #### #### ####",
    "SN##############",
    "???? at ??? dot ??????",
    "?????? at ????? dot ????",
    "????? @ ##.##",
)

_PLACEHOLDER_CHARSETS = {
    "#": string.digits,
    "?": string.ascii_lowercase,
    "~": "0123456789abcdef",
}


def generate_annotated_examples(
    spark: SparkSession, num_examples: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate ``num_examples`` sentences as ``text``, each with its PII ``spans``, if any."""
    rng = random.Random(seed)
    examples = nested_literal(
        [_generate_example(rng) for _ in range(num_examples)],
        f"array<struct<{ANNOTATED_SCHEMA}>>",
    )
    return spark.range(0, 1, numPartitions=1).select(F.inline(examples))


def _generate_example(rng: random.Random) -> dict:
    kind, templates = rng.choice(list(_PII_TEMPLATES.items()))
    template = rng.choice(
        rng.choice([templates.telling + templates.ambiguous] * 2 + [_NON_PII_TEMPLATES])
    )
    pii_keywords = "" if template in _NON_PII_TEMPLATES else PII_CONTEXT_PATTERNS[kind]
    keywords = rng.choice(["", pii_keywords, pii_keywords, NON_PII_CONTEXT_PATTERN])
    is_pii = template in templates.telling or (
        template in templates.ambiguous and keywords == pii_keywords
    )

    context = rng.choice(keywords.split("|")) + rng.choice([": ", " ", " no. ", " is "])
    prefix = f"{_generate_filler_text(rng)} {context if keywords else ''}"
    value = _fill_template(template, rng)
    suffix = rng.choice([" ", ". ", ", "]) + _generate_filler_text(rng)
    span = {"start": len(prefix), "end": len(prefix) + len(value), "kind": kind}
    return {"text": prefix + value + suffix, "spans": [span] if is_pii else []}


def _generate_filler_text(rng: random.Random) -> str:
    return _fill_template(
        " ".join("?" * rng.randint(2, 8) for _ in range(rng.randint(0, 6))), rng
    )


def _fill_template(template: str, rng: random.Random) -> str:
    value = "".join(
        rng.choice(_PLACEHOLDER_CHARSETS.get(char, char)) for char in template
    )
    digits = re.sub(r"\D", "", value)
    if template.endswith("@"):
        terms = [int(digit) * (2 - i % 2) for i, digit in enumerate(reversed(digits))]
        return value[:-1] + str(-sum(term // 10 + term % 10 for term in terms) % 10)
    if "%" in template:
        country_digits = "".join(str(int(letter, 36)) for letter in value[:2])
        return value.replace("%", f"{98 - int(digits + country_digits + '00') % 97:02}")
    return value
