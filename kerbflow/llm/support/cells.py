"""Block partitioning for pairwise comparison within groups, with bounded task size under skew.

An oversized group is hashed into blocks, and each pair of blocks is a *cell*. Any two rows are
paired in exactly one cell, one ``on_left`` and the other ``on_right``. When a block is paired with
itself, every row is on both sides. A group that fits in one block is a single such cell and isn't
replicated.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.llm.support.arrays import find_run_offsets
from kerbflow.llm.support.scratch import ScratchDirectory
from kerbflow.operators.hot_keys import SALT_COLUMNS, salt_join_side
from kerbflow.operators.lookup import lookup_join


def compute_block_fraction(
    row_size: Column, block_size: int, block_rows: int
) -> Column:
    """Return the fraction of a block that a row occupies, by size or row count, capped at 0.5."""
    return F.least(F.greatest(row_size / block_size, F.lit(1 / block_rows)), F.lit(0.5))


def assign_all_pairs_cells(
    df: DataFrame,
    group: Sequence[str],
    id_columns: Sequence[str],
    block_fraction: Column,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Replicate each row to every cell that it belongs to. Reads ``df`` twice."""
    block_counts = df.groupBy(*group).agg(F.ceil(F.sum(block_fraction)).alias("blocks"))
    oversized_groups = scratch.step(block_counts.filter(F.col("blocks") > 1))
    num_blocks = F.coalesce("blocks", F.lit(1))
    own_block = F.col("own_block")
    other_block = F.col("other_block")
    return (
        lookup_join(df, oversized_groups, group, how="left")
        .withColumn("own_block", F.pmod(F.xxhash64(*id_columns), num_blocks))
        .withColumn("other_block", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        .select(
            *df.columns,
            F.least(own_block, other_block).alias("left_block"),
            F.greatest(own_block, other_block).alias("right_block"),
            (own_block <= other_block).alias("on_left"),
            (own_block >= other_block).alias("on_right"),
        )
    )


def assign_bipartite_cells(
    df: DataFrame,
    group: Sequence[str],
    id_columns: Sequence[str],
    block_fraction: Column,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Assign cells that pair each ``is_open`` row once with a copy of every row in its group.

    Copies have ``is_open`` set to false. A row gets one per block of open rows, usually just one.
    """
    fractions = {
        "left_slices": F.when(F.col("is_open"), block_fraction),
        "right_slices": block_fraction,
    }
    block_counts = df.groupBy(*group).agg(
        *[F.ceil(F.sum(fraction)).alias(name) for name, fraction in fractions.items()]
    )
    oversized_groups = scratch.step(block_counts.filter(F.col("right_slices") > 1))
    left = salt_join_side(
        df.filter("is_open"), "left", oversized_groups, group, id_columns
    )
    right = salt_join_side(
        df.withColumn("is_open", F.lit(False)),
        "right",
        oversized_groups,
        group,
        id_columns,
    )
    column_mapping = dict(zip(SALT_COLUMNS, ("left_block", "right_block"), strict=True))
    return left.unionByName(right).withColumnsRenamed(column_mapping)


def map_cells(
    dealt: DataFrame,
    group: Sequence[str],
    compare: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: str,
    tasks: int | None = None,
) -> DataFrame:
    """Call ``compare`` on Arrow tables of complete cells, passing the offsets of those cells."""
    cell_keys = [*group, "left_block", "right_block"]

    def compare_complete_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending_batches = []
        for batch in filter(len, batches):
            table = pa.Table.from_batches([*pending_batches, batch])
            offsets = find_run_offsets(*[table[name].to_numpy() for name in cell_keys])[
                :-1
            ]
            if len(offsets) > 1:
                yield from compare(table[: offsets[-1]], offsets).to_batches()
            pending_batches = table[offsets[-1] :].to_batches()
        if pending_batches:
            table = pa.Table.from_batches(pending_batches)
            yield from compare(table, np.array([0, len(table)])).to_batches()

    partitioned_df = (
        dealt.repartition(tasks, *cell_keys) if tasks else dealt.repartition(*cell_keys)
    )
    sorted_df = partitioned_df.sortWithinPartitions(*cell_keys)
    return sorted_df.mapInArrow(compare_complete_cells, schema)
