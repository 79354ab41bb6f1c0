"""Join readings to lookup tables that grow with the data, such as the zone map."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_BYTES_CONF = "spark.kerbflow.broadcastBytes"

_DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
_ROWS_PER_COMBINE = 500_000


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the size of ``table`` as JSON is within ``spark.kerbflow.broadcastBytes``."""
    max_bytes = int(
        table.sparkSession.conf.get(BROADCAST_BYTES_CONF, str(_DEFAULT_BROADCAST_BYTES))
    )
    size_bytes = table.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return (size_bytes or 0) <= max_bytes


def lookup_join(
    rows: DataFrame, table: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a stateless stream to ``table``, broadcasting the table if it is within the size limit.

    Larger tables use a sort-merge join. Adaptive query execution then splits skewed partitions,
    which it supports for streams only if they are stateless.
    """
    hinted_table = F.broadcast(table) if fits_broadcast(table) else table.hint("merge")
    return rows.join(hinted_table, list(key), how)


def lookup_join_preaggregated(
    tallies: DataFrame,
    table: DataFrame,
    key: str,
    sums: Sequence[str],
    how: str = "inner",
    broadcast: bool | None = None,
) -> DataFrame:
    """Join ``tallies`` to ``table`` ahead of an aggregation that sums the columns in ``sums``.

    If the table is too large to broadcast, the input is pre-aggregated to reduce each hot key to
    a few rows. Streams use a map-side combine for this, because update mode doesn't support
    chained aggregations and salting would replicate the whole table many times per micro-batch.

    Pass ``broadcast`` to skip the size check if the table has already been measured.
    """
    if broadcast is None:
        broadcast = fits_broadcast(table)
    if broadcast:
        return tallies.join(F.broadcast(table), key, how)
    group_cols = [name for name in tallies.columns if name not in sums]
    if tallies.isStreaming:
        preaggregated = combined_in_tasks(tallies, group_cols, sums)
    else:
        preaggregated = tallies.groupBy(*group_cols).agg(
            *[F.sum(name).alias(name) for name in sums]
        )
    return preaggregated.join(table.hint("merge"), key, how)


def combined_in_tasks(
    tallies: DataFrame, groups: list[str], sums: Sequence[str]
) -> DataFrame:
    """Compute partial sums of the bigint columns ``sums`` by ``groups``, without shuffle or state."""
    columns = tallies.columns

    def aggregate_batches(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        grouped = pa.Table.from_batches(batches).group_by(groups, use_threads=False)
        totals = grouped.aggregate([(name, "sum") for name in sums])
        renamed = totals.rename_columns({f"{name}_sum": name for name in sums})
        return renamed.select(columns).to_batches()

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= _ROWS_PER_COMBINE:
                yield from aggregate_batches(buffer)
                buffer = []
        if buffer:
            yield from aggregate_batches(buffer)

    return tallies.mapInArrow(aggregate_partition, tallies.schema.toNullable())
