"""NumPy and Arrow helpers for code that runs inside Spark tasks.

Ragged lists are stored as one flat array plus *offsets*: list ``i`` runs from
``offsets[i]`` up to, but not including, ``offsets[i + 1]``.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text a task processes per batch, which keeps its arrays near 100 MB.
BATCH_BYTES = 8 << 20

_CACHED_VALUES = 1 << 15


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges given by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def iter_weighted_batches(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices that total at most ``max_weight`` or contain a single element."""
    offsets = lengths_to_offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_weight, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_range_batches(
    starts: np.ndarray, lengths: np.ndarray, batch_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Expand ranges into (range indices, values) batches of about ``batch_size`` elements."""
    for batch in iter_weighted_batches(lengths, batch_size):
        range_indices = np.repeat(np.arange(batch.start, batch.stop), lengths[batch])
        yield range_indices, concat_ranges(starts[batch], lengths[batch])


def iter_text_batches(
    texts: pa.Array, batch_bytes: int = BATCH_BYTES
) -> Iterator[slice]:
    """Yield slices of about ``batch_bytes`` bytes each, without splitting any text."""
    yield from iter_weighted_batches(
        pc.binary_length(texts).fill_null(0).to_numpy(), batch_bytes
    )
    release_memory()


def release_memory() -> None:
    """Release unused Arrow memory, which a worker would otherwise retain between tasks."""
    pa.default_memory_pool().release_unused()


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive elements with equal ``keys``."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[0] = is_boundary[-1] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return is_boundary.nonzero()[0]


def rank_within_runs(*keys: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal ``keys``."""
    offsets = find_run_offsets(*keys)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate. Hash-based ``np.unique`` is much slower on large integer arrays."""
    sorted_values = np.sort(values)
    return sorted_values[find_run_offsets(sorted_values)[:-1]]


def lookup_hashes(
    sorted_hashes: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of matches in ``hashes`` and in ``sorted_hashes``. Fast if few match."""
    bit_mask = (16 << len(sorted_hashes).bit_length()) - 1
    is_occupied = np.zeros(bit_mask + 1, bool)
    is_occupied[sorted_hashes.astype(np.int64) & bit_mask] = True
    is_candidate = np.zeros(len(hashes), bool)
    for start in range(0, len(hashes), _CACHED_VALUES):
        batch = slice(start, start + _CACHED_VALUES)
        is_candidate[batch] = is_occupied.take(
            hashes[batch].astype(np.int64) & bit_mask
        )
    positions = np.flatnonzero(is_candidate)
    lookup_indices = sorted_hashes.searchsorted(hashes[positions])
    is_match = sorted_hashes.take(lookup_indices, mode="clip") == hashes[positions]
    return positions[is_match], lookup_indices[is_match]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit integers."""
    values = values.astype(np.uint64)
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def build_bit_matrix(
    rows: np.ndarray, columns: np.ndarray, height: int, width: int
) -> np.ndarray:
    """Build a bit matrix in 64-bit words with the given positions set. They must be distinct."""
    words_per_row = width // 64 + 1
    bits = np.zeros(height * words_per_row, np.uint64)
    np.add.at(
        bits,
        rows * words_per_row + (columns >> 6),
        1 << (columns & 63).astype(np.uint64),
    )
    return bits.reshape(height, words_per_row)


def unpack_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and values of a numeric Arrow list array, treating null lists as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lengths_to_offsets(lengths), pc.list_flatten(lists).to_numpy()


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def unpack_binary_array(
    strings: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and bytes of an Arrow string or binary array, which must have no nulls."""
    if not len(strings):
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    if isinstance(strings, pa.ChunkedArray):
        strings = strings.combine_chunks()
    strings = strings.cast(pa.large_binary())
    _, offset_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def to_binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Pack numeric lists as raw bytes, which Spark transfers much faster than arrays."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def concat_selected_lists(
    lists: pa.ListArray, indices: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Concatenate the ``lists`` selected by each group of ``indices``, delimited by ``offsets``."""
    selected = lists.take(indices)
    return to_list_array(selected.offsets.to_numpy()[offsets], selected.values)


class EncodedWords(NamedTuple):
    """Dictionary-encoded words of a batch of texts: ``codes`` are indices into ``vocabulary``."""

    offsets: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace (space and codes 9 to 13). A null text has no words."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.dictionary_encode()
    offsets = lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()]
    return EncodedWords(
        offsets, encoded.indices.to_numpy()[is_word], encoded.dictionary
    )
