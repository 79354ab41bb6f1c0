"""Find the small subset of keys that texts share, in a single pass over the texts.

As in ``key_counts``, each *chunk* of texts sends its packed distinct keys to range-partitioned
*buckets*. Here a chunk is a batch of a task's input, and each key carries the index of its first
*holder* in the chunk, so no text has to be shuffled or read again. A bucket returns only the
matched keys, each with its *anchor*: the key's first holder in the whole corpus. Similar texts
share many keys, but those keys have few distinct anchors.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from kerbflow.llm.support import arrays

MAX_HOLDERS = 1 << 15

_BUCKET_TEXT_BYTES = 16 << 20
_MIN_BUCKET_TEXT_BYTES = 256 << 10
_ROUTING_SCHEMA = "bucket int, sender long"

# Chunk state that is needed after matching. It is passed through a single bucket unchanged.
_PASSTHROUGH_SCHEMA = "shared binary, notes binary"
_PARTIAL_COUNTS_SCHEMA = f"{_ROUTING_SCHEMA}, {_PASSTHROUGH_SCHEMA}, keys binary, marks binary, repeats binary"
_BUCKET_MATCHES_SCHEMA = f"{_ROUTING_SCHEMA}, {_PASSTHROUGH_SCHEMA}, met binary"

# Entry layout: 16-bit bucket, 32-bit key, and a mark (15-bit holder, 1-bit ``is_sought`` flag).
_MATCH_DTYPE = np.dtype([("entry", "<u8"), ("count", "<i8"), ("anchor", "<i8")])


class Keys(NamedTuple):
    """Uniformly distributed uint64 keys. The other two arrays broadcast to their shape."""

    values: np.ndarray
    holders: np.ndarray
    is_sought: np.ndarray


class MatchedKeys(NamedTuple):
    """A chunk's truncated matched keys, one entry per holder, with each key's holder count."""

    values: np.ndarray
    holders: np.ndarray
    is_sought: np.ndarray
    counts: np.ndarray
    anchors: np.ndarray


def map_matched_keys(
    texts: DataFrame,
    text_bytes: int,
    extract_keys: Callable[[pa.Table], tuple[bytes, Iterable[Keys]]],
    process_matches: Callable[[bytes, MatchedKeys], pa.Table],
    schema: str,
) -> DataFrame:
    """Run ``extract_keys`` on each chunk, then ``process_matches`` on its metadata and matches.

    ``texts`` must be materialized so that a retried task reads the same chunks. ``text_bytes`` is
    the approximate size of its ``text`` column. A key matches if it has multiple holders and at
    least one sets ``is_sought``. Only a key's high bits (at least 32) are compared. A chunk may
    have one holder per text or per 256 bytes of text, up to ``MAX_HOLDERS`` in total.
    """
    cores = texts.sparkSession.sparkContext.defaultParallelism
    min_buckets = max(
        text_bytes // _BUCKET_TEXT_BYTES,
        min(cores - 1, text_bytes // _MIN_BUCKET_TEXT_BYTES),
    )
    bucket_bits = min(min_buckets.bit_length(), 16)

    def count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sender, chunk in enumerate(
            _iter_chunks(batches), TaskContext.get().partitionId() << 24
        ):
            yield _count_keys_by_bucket(sender, bucket_bits, *extract_keys(chunk))
        arrays.release_memory()

    partial_counts = texts.mapInArrow(
        count_keys, _PARTIAL_COUNTS_SCHEMA
    ).repartitionById(1 << bucket_bits, "bucket")
    matches = partial_counts.groupBy("bucket").applyInArrow(
        _match_bucket_keys, _BUCKET_MATCHES_SCHEMA
    )
    return matches.groupBy("sender").applyInArrow(
        lambda group: process_matches(*_decode_bucket_matches(group)), schema
    )


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch a task's input into size-bounded chunks of at most ``MAX_HOLDERS`` rows."""
    pending = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*pending, batch])
        sizes = (
            pc.binary_length(table["text"])
            .to_numpy()
            .clip(arrays.BATCH_BYTES // MAX_HOLDERS)
        )
        *full_slices, last_slice = arrays.iter_weighted_batches(
            sizes, arrays.BATCH_BYTES
        )
        yield from (table[row_slice] for row_slice in full_slices)
        pending = table[last_slice].to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def _count_keys_by_bucket(
    sender: int, bucket_bits: int, metadata: bytes, keys: Iterable[Keys]
) -> pa.RecordBatch:
    """Return one row per bucket with a chunk's distinct keys and any additional holder counts."""
    entries = np.concatenate(list(map(partial(_pack_entries, bucket_bits), keys)))
    entries.sort()
    entries, shared = _get_first_and_shared_entries(entries)
    offsets = arrays.find_run_offsets(shared >> 16)
    repeats = shared[offsets[:-1]] >> 16 << 16 | np.diff(offsets).astype(np.uint64) - 1

    buckets = np.arange(1 << bucket_bits, dtype=np.uint64)
    entry_offsets, repeat_offsets = (
        np.append(packed.searchsorted(buckets << 48), len(packed))
        for packed in (entries, repeats)
    )
    is_after_passthrough = np.arange(len(buckets) + 1) > (
        sender + (sender >> 24)
    ) % len(buckets)
    return pa.record_batch(
        {
            "bucket": buckets.astype(np.int32),
            "sender": np.full(len(buckets), sender),
            "shared": arrays.to_binary_array(
                is_after_passthrough * len(shared), shared
            ),
            "notes": arrays.to_binary_array(
                is_after_passthrough * len(metadata), np.frombuffer(metadata, "u1")
            ),
            "keys": arrays.to_binary_array(
                entry_offsets, _extract_bucket_keys(entries)
            ),
            "marks": arrays.to_binary_array(entry_offsets, entries.astype(np.uint16)),
            "repeats": arrays.to_binary_array(repeat_offsets, repeats),
        }
    )


def _pack_entries(bucket_bits: int, keys: Keys) -> np.ndarray:
    entries = keys.values >> 32 - bucket_bits
    entries <<= 16
    entries |= keys.holders.astype(np.uint64) << 1
    entries |= keys.is_sought.astype(np.uint64)
    return entries.ravel()


def _extract_bucket_keys(entries: np.ndarray) -> np.ndarray:
    return np.right_shift(entries, 16, out=np.empty(len(entries), np.uint32))


def _get_first_and_shared_entries(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first entry per key, and one entry per holder for each duplicated key.

    ``entries`` must be sorted. A returned entry has ``is_sought`` set if any it represents does.
    """
    keys = _extract_bucket_keys(entries)
    duplicates = np.flatnonzero(keys[1:] == keys[:-1]) + 1
    duplicates = duplicates[entries[duplicates] >> 48 == entries[duplicates - 1] >> 48]
    indices = arrays.sorted_distinct(np.concatenate([duplicates - 1, duplicates]))
    shared = entries[indices]
    starts = arrays.find_run_offsets(shared >> 16)[:-1]
    entries[indices[starts]] |= np.maximum.reduceat(shared & 1, starts)
    return (
        np.delete(entries, duplicates),
        shared[arrays.find_run_offsets(shared >> 1)[1:] - 1],
    )


def _match_bucket_keys(tallies: pa.Table) -> pa.Table:
    """Return each chunk's matched entries within one bucket."""
    byte_offsets, keys = arrays.unpack_binary_array(tallies["keys"])
    keys = keys.view(np.uint32)
    marks = _unpack_binaries(tallies["marks"], np.uint16)
    query_keys = arrays.sorted_distinct(keys[marks & 1 == 1])
    indices, slots = arrays.lookup_hashes(query_keys, keys)
    counts = np.bincount(slots, minlength=len(query_keys))
    repeats = _unpack_binaries(tallies["repeats"], np.uint64)
    repeat_indices, repeat_slots = arrays.lookup_hashes(
        query_keys, _extract_bucket_keys(repeats)
    )
    np.add.at(counts, repeat_slots, repeats[repeat_indices].astype(np.int64) & 0xFFFF)
    is_matched = counts[slots] > 1
    indices = indices[is_matched]
    slots = slots[is_matched]

    offsets = indices.searchsorted(byte_offsets // 4)
    senders = tallies["sender"].to_numpy().repeat(np.diff(offsets))
    anchors = np.full(len(query_keys), np.iinfo(np.int64).max)
    np.minimum.at(anchors, slots, senders * MAX_HOLDERS + (marks[indices] >> 1))
    matches = np.empty(len(indices), _MATCH_DTYPE)
    bucket = tallies["bucket"][0].as_py()
    matches["entry"] = (
        bucket << 48 | keys[indices].astype(np.uint64) << 16 | marks[indices]
    )
    matches["count"], matches["anchor"] = counts[slots], anchors[slots]
    passthrough = tallies.drop_columns(["keys", "marks", "repeats"])
    return passthrough.append_column("met", arrays.to_binary_array(offsets, matches))


def _decode_bucket_matches(bucket_matches: pa.Table) -> tuple[bytes, MatchedKeys]:
    """Decode one chunk's metadata and matched keys from its per-bucket results."""
    matches = _unpack_binaries(
        bucket_matches.select(["bucket", "met"]).sort_by("bucket")["met"], _MATCH_DTYPE
    )
    shared = _unpack_binaries(bucket_matches["shared"], np.uint64)
    indices, slots = arrays.lookup_hashes(matches["entry"] >> 16, shared >> 16)
    holder_matches = matches[slots]
    holder_matches["entry"] = shared[indices]
    matches = np.concatenate([np.delete(matches, slots), holder_matches])
    values, marks = (
        part.astype(np.int64) for part in np.divmod(matches["entry"], 1 << 16)
    )
    metadata = _unpack_binaries(bucket_matches["notes"], np.uint8).tobytes()
    return metadata, MatchedKeys(
        values, marks >> 1, marks & 1 == 1, matches["count"], matches["anchor"]
    )


def _unpack_binaries(binaries: pa.ChunkedArray, dtype: np.dtype | type) -> np.ndarray:
    return arrays.unpack_binary_array(binaries)[1].view(dtype)
