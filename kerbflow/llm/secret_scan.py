"""Finding credentials with a trigram inverted index, in built-in functions only.

Each rule's pattern gives a Boolean query over trigrams. Intersecting the postings of those
trigrams names the documents that may match, and only they are verified with the pattern. Building
the postings costs one pass however many rules there are. A rule without mandatory trigrams is run
on every document.
"""

from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.llm.support import spans
from kerbflow.llm.support.columns import nested_literal
from kerbflow.llm.support.scratch import ScratchDirectory
from kerbflow.llm.trigram_query import (
    MATCH_ALL,
    AllOf,
    Query,
    build_trigram_query,
    trigrams_of,
)
from kerbflow.operators.lookup import lookup_join

# Texts are indexed in windows, so that no array grows with the length of a text.
_WINDOW_BYTES = 2048

_RULE_TABLE_TYPE = "array<struct<kind: string, pattern: string, check: string>>"


@dataclass(frozen=True)
class SecretRule:
    """A ``kind`` of secret: the leftmost, non-overlapping matches of ``pattern``.

    A match in which ``check`` isn't found is dropped, and its text isn't searched again.
    """

    kind: str
    pattern: str
    check: str = ""


# Assignments of six or more characters to a telling name, access key ids, and long hex strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        check=r"""^[^:=]*[:=] *["']?[A-Za-z0-9+/_.=-]{6}""",
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# The published formats of some services' tokens, and other places where credentials stand.
FORMAT_RULES = (
    SecretRule("github", r"\b(?:gh[pousr]|github_pat)_[A-Za-z0-9_]{36,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[rs]k_(?:live|test)_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("bearer", r"\bBearer (?=[\w.~+/-]*[0-9])[\w.~+/-]{20,}=*"),
    SecretRule("url_login", r"://[^\s:/@]{1,64}:[^\s/@]{3,128}@"),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
)

RULES = BASE_RULES + FORMAT_RULES


def build_trigram_index(
    documents: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """The index: each ``trigram`` with the ``doc_id`` of every lower-cased text that has it.

    Without a list of ``trigrams`` it has all those of ASCII characters, and once it is stored it
    serves rules that are written later.
    """
    lowered = documents.select("doc_id", F.lower("text").cast("binary").alias("bytes"))
    firsts = F.sequence(F.lit(1), F.length("bytes") - 2, F.lit(_WINDOW_BYTES))
    windows = F.transform(
        F.when(F.length("bytes") >= 3, firsts),
        lambda first: F.substring("bytes", first, _WINDOW_BYTES + 2),
    )
    trigram = F.substring("window", F.col("place"), 3).cast("string")
    is_indexed = (
        trigram.rlike(r"\p{ASCII}{3}") if trigrams is None else trigram.isin(*trigrams)
    )
    return (
        lowered.select("doc_id", F.explode(windows).alias("window"))
        .withColumn("place", F.explode(F.sequence(F.lit(1), F.length("window") - 2)))
        .filter(is_indexed)
        .select(trigram.alias("trigram"), "doc_id")
        .distinct()
    )


def find_candidate_documents(
    postings: DataFrame, queries: dict[int, Query]
) -> DataFrame:
    """Each ``doc_id`` whose postings satisfy some of the queries, with their ``numbers``."""

    def holds(query: Query) -> Column:
        if isinstance(query, str):
            return F.array_contains("trigrams", query)
        return reduce(
            and_ if isinstance(query, AllOf) else or_, map(holds, query.parts)
        )

    satisfied = F.array(
        *[F.when(holds(query), number) for number, query in queries.items()]
    )
    return (
        postings.filter(F.col("trigram").isin(*_collect_query_trigrams(queries)))
        .groupBy("doc_id")
        .agg(F.collect_set("trigram").alias("trigrams"))
        .select(
            "doc_id", F.array_compact(satisfied.cast("array<int>")).alias("numbers")
        )
        .filter(F.size("numbers") > 0)
    )


def scan_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    postings: DataFrame | None = None,
) -> DataFrame:
    """Add ``secrets``: the spans of all rules' matches, by start and then by the rules' order.

    Args:
        documents: Has ``doc_id`` and ``text``. All rows and columns are kept, except a column
            named ``secrets``, so an empty table stays empty. A null or empty text has no spans,
            and texts of any length are scanned whole. Each row gets the spans of its own text,
            also if its id is repeated. A row without an id is verified against every rule.
        rules: One or more patterns in Java's syntax, none of which matches the empty string.
        postings: A stored index of these documents. By default the rules' trigrams are indexed.
    """
    queries = {
        number: build_trigram_query(rule.pattern) for number, rule in enumerate(rules)
    }
    indexed = {number: query for number, query in queries.items() if query != MATCH_ALL}
    if postings is None:
        postings = build_trigram_index(documents, _collect_query_trigrams(indexed))
    with ScratchDirectory(documents.sparkSession, "secret_scan") as scratch:
        suspects = scratch.result(find_candidate_documents(postings, indexed))

    every = list(queries)
    always = nested_literal(
        [number for number in every if number not in indexed], "array<int>"
    )
    due = F.when(
        F.col("doc_id").isNull(), nested_literal(every, "array<int>")
    ).otherwise(F.concat(always, F.coalesce("numbers", F.array())))
    table = nested_literal(list(map(asdict, rules)), _RULE_TABLE_TYPE)
    secrets = F.transform(
        due, lambda number: _verified(F.col("row.text"), table[number])
    )
    ordered = spans.sort_spans(F.flatten(secrets), [rule.kind for rule in rules])
    rows = documents.select("doc_id", F.struct("*").alias("row"))
    return (
        lookup_join(rows, suspects, ["doc_id"], how="left")
        .select(F.col("row").withField("secrets", ordered).alias("row"))
        .select("row.*")
    )


def _collect_query_trigrams(queries: dict[int, Query]) -> list[str]:
    return sorted(set().union(*map(trigrams_of, queries.values())))


def _verified(text: Column, rule: Column) -> Column:
    matches = spans.find_matches(text, rule["pattern"])
    passing = F.filter(
        matches, lambda match: F.regexp_like(match["value"], rule["check"])
    )
    return F.transform(passing, lambda match: spans.match_to_span(match, rule["kind"]))
