"""Synthetic documents and helpers shared by the brute-force reference implementations."""

from collections.abc import Iterable, Sequence
from itertools import product
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TEXTS_SCHEMA = "doc_id long, text string"

WORDS = [
    "".join(syllables)
    for syllables in product("ka lo mi ne su vé za ri".split(), repeat=3)
]


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = TEXTS_SCHEMA
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema)
    ).repartition(2)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add dummy columns whose names collide with those an operator creates."""
    return df.withColumns(dict.fromkeys(names, F.lit("clash")))


def generate_text(rng: Random, num_words: int) -> str:
    return " ".join(rng.choices(WORDS, k=num_words))


def apply_random_edits(
    rng: Random, tokens: Sequence[str], num_edits: int, vocabulary: Sequence[str]
) -> list[str]:
    """Return a copy of ``tokens`` with random insertions, deletions and substitutions."""
    tokens = list(tokens)
    for _ in range(num_edits):
        position = rng.randint(0, len(tokens))
        num_deleted, num_inserted = rng.choice([(0, 1), (1, 0), (1, 1)])
        tokens[position : position + num_deleted] = rng.choices(
            vocabulary, k=num_inserted
        )
    return tokens


def compute_degrees_and_components(
    node_ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict:
    """Map each node to its degree and the smallest node ID in its connected component."""
    neighbours = {node: set() for node in node_ids}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    component_ids = {}
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return {node: (len(neighbours[node]), component_ids[node]) for node in neighbours}
