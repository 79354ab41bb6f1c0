"""Corpus-wide frequency counts for the keys of each text, such as shingles.

A text has hundreds of keys and most occur only once, so one row per key would shuffle many times
the size of the corpus. Instead, texts are hash-partitioned into *chunks* of a few megabytes. Each
chunk pre-aggregates its keys and sends them, packed, to range-partitioned *buckets*, so a hot key
costs one entry per chunk. Each bucket returns one byte per key, in the order received.
"""

from collections.abc import Callable
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from kerbflow.llm.support.arrays import (
    BATCH_BYTES,
    to_binary_array,
    unpack_binary_array,
    release_memory,
    find_run_offsets,
)

# Maps a chunk's keys to their frequency levels, defined as floor(log2(count)).
FrequencyLevelLookup = Callable[[np.ndarray], np.ndarray]

_MAX_FREQUENCY_LEVEL = 31
_ROUTING_SCHEMA = "bucket int, sender int"
_PARTIAL_COUNTS_SCHEMA = f"{_ROUTING_SCHEMA}, keys binary, counts binary"
_ROW_BYTES = 64
_MIN_CHUNK_BYTES = 256 << 10


def map_with_key_counts(
    texts: DataFrame,
    extract_keys: Callable[[pa.Table], np.ndarray],
    transform: Callable[[pa.Table, FrequencyLevelLookup], pa.Table],
    schema: str,
) -> DataFrame:
    """Count keys across all chunks, then ``transform`` each chunk using its frequency levels.

    ``texts`` must have a ``text`` column. Rows that match on all other columns share a chunk.
    Keys must be well-mixed unsigned 64-bit integers, and ``transform`` must look up exactly the
    keys that ``extract_keys`` returned. Level 0 guarantees that a key occurs once. A bucket only
    compares 32 bits of each key, so collisions inflate about one level in a thousand, but do so
    consistently across chunks.
    """
    total_bytes = texts.agg(F.sum(F.octet_length("text") + _ROW_BYTES)).first()[0] or 1
    chunked, unused_bits = _group_into_chunks(texts, total_bytes)

    def count_chunk_keys(chunk: pa.Table) -> pa.Table:
        keys, counts = np.unique(extract_keys(chunk) >> unused_bits, return_counts=True)
        buckets = (keys >> 32).astype(np.int32)
        offsets = find_run_offsets(buckets)
        return pa.table(
            {
                "bucket": buckets[offsets[:-1]],
                "sender": np.full(
                    len(offsets) - 1, chunk["chunk"][0].as_py(), np.int32
                ),
                "keys": to_binary_array(offsets, keys.astype(np.uint32)),
                "counts": to_binary_array(
                    offsets, counts.clip(max=0xFFFF).astype(np.uint16)
                ),
            }
        )

    def transform_chunk(chunk: pa.Table, chunk_levels: pa.Table) -> pa.Table:
        _, levels = unpack_binary_array(chunk_levels.sort_by("bucket")["levels"])
        result = transform(
            chunk,
            lambda keys: levels[np.unique(keys >> unused_bits, return_inverse=True)[1]],
        )
        release_memory()
        return result

    partial_counts = chunked.applyInArrow(count_chunk_keys, _PARTIAL_COUNTS_SCHEMA)
    frequency_levels = _repartition_and_group(partial_counts, "bucket").applyInArrow(
        _compute_frequency_levels, f"{_ROUTING_SCHEMA}, levels binary"
    )
    return chunked.cogroup(
        _repartition_and_group(frequency_levels, "sender")
    ).applyInArrow(transform_chunk, schema)


def _group_into_chunks(texts: DataFrame, total_bytes: int) -> tuple[GroupedData, int]:
    """Return batch-sized chunks, spread evenly across tasks, and the number of unused key bits."""
    num_partitions = _get_shuffle_partitions(texts)
    num_chunks = min(
        num_partitions * ceil(total_bytes / (num_partitions * BATCH_BYTES)),
        ceil(total_bytes / _MIN_CHUNK_BYTES),
    )
    id_columns = [name for name in texts.columns if name != "text"]
    with_chunk_ids = texts.withColumn(
        "chunk", F.pmod(F.xxhash64(*id_columns), F.lit(num_chunks)).cast("int")
    )
    return (
        _repartition_and_group(with_chunk_ids, "chunk"),
        32 - (num_chunks // 2).bit_length(),
    )


def _repartition_and_group(df: DataFrame, partition_column: str) -> GroupedData:
    # Partition by id: with so few, large groups, hash partitioning would heavily skew the tasks.
    return df.repartitionById(_get_shuffle_partitions(df), partition_column).groupBy(
        partition_column
    )


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _compute_frequency_levels(tallies: pa.Table) -> pa.Table:
    byte_offsets, keys = unpack_binary_array(tallies["keys"])
    _, counts = unpack_binary_array(tallies["counts"])
    _, key_indices = np.unique(keys.view(np.uint32), return_inverse=True)
    totals = np.bincount(key_indices, counts.view(np.uint16))
    levels = np.log2(totals).clip(max=_MAX_FREQUENCY_LEVEL).astype(np.uint8)
    return tallies.select(["bucket", "sender"]).append_column(
        "levels", to_binary_array(byte_offsets // 4, levels[key_indices])
    )
