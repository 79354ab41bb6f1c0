"""Vectorized byte-level BPE encoding and decoding.

Merges are applied per batch rather than per word. The distinct words in a batch of texts share one
linked list of tokens, with an inverted index from each token pair to its positions. Merges run in
rank order: each looks up its positions in the index, merges them all at once, and indexes only the
new pairs formed with the left and right neighbours.

Each task processes its own partition, so encoding needs no shuffle, and a frequent word costs no
more than a rare one.
"""

import base64
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbflow.llm.support import arrays

# Pre-tokenization pattern: splits text into contractions, letters, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Code points of letters and numbers added after Unicode 16, which tiktoken treats as symbols.
_NEWER_CODE_POINTS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA
    18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24
    1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
    1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
""".split()
_NEWER_CHAR_CLASS = "[{}]".format(
    "".join(
        "-".join(chr(int(end, 16)) for end in span.split("-"))
        for span in _NEWER_CODE_POINTS
    )
)

_NO_MERGE = -1


@dataclass(frozen=True)
class Vocabulary:
    """BPE ``tokens`` ordered by rank, with a lookup from sorted token-pair keys to merge ranks."""

    tokens: pa.BinaryArray
    byte_ranks: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray

    @property
    def gap(self) -> int:
        """Sentinel id that is outside the vocabulary and never merges."""
        return len(self.tokens)

    def merges(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token pair, or ``_NO_MERGE`` if it has none."""
        keys = left.astype(np.int64) << 32 | right
        indices = self.pair_keys.searchsorted(keys)
        return np.where(
            self.pair_keys[indices] == keys, self.pair_ranks[indices], _NO_MERGE
        )


def load_vocabulary(rank_file: str) -> Vocabulary:
    """Load a vocabulary from a file of ``<base64 token> <rank>`` lines.

    Ranks must be contiguous from 0 and cover every single byte. All other tokens are assumed to be
    reachable by merges of increasing rank, as produced by BPE training. The lookup tables add a
    few megabytes to the serialized tasks.
    """
    entries = (
        line.rpartition(b" ")
        for line in Path(rank_file).read_bytes().splitlines()
        if line
    )
    ranks = {base64.b64decode(token): int(rank) for token, _, rank in entries}
    single_bytes = [bytes([byte]) for byte in range(256)]
    if set(ranks.values()) != set(range(len(ranks))) or not ranks.keys() >= set(
        single_bytes
    ):
        raise ValueError(f"{rank_file} has gaps in its ranks or lacks a single byte.")
    merges = [
        (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
        for token, rank in ranks.items()
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    ]
    pair_keys, pair_ranks = np.array(
        [*sorted(merges), (np.iinfo(np.int64).max, _NO_MERGE)]
    ).T
    return Vocabulary(
        pa.array(sorted(ranks, key=ranks.get), pa.binary()),
        np.array([ranks[byte] for byte in single_bytes], np.int32),
        np.ascontiguousarray(pair_keys),
        pair_ranks.astype(np.int32),
    )


def encode(text: Column, vocabulary: Vocabulary) -> Column:
    """Encode text as an array of token ids, without truncation or special tokens.

    Null or empty text produces an empty array. The ids depend only on the text, so duplicate rows
    encode identically, and no other column is read or modified. Ties merge left to right.
    """
    return _make_batched_udf(
        lambda texts: encode_texts(texts, vocabulary), "array<int>"
    )(text)


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to bytes. Null arrays and null ids decode to empty bytes.

    An out-of-vocabulary id raises an error.
    """

    @F.arrow_udf("binary")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        return decode_ids(id_lists, vocabulary)

    return decode_udf(ids)


def encode_and_decode(text: Column, vocabulary: Vocabulary) -> Column:
    """Return a struct of token ``ids`` and their ``decoded`` bytes, using a single Python UDF."""

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = encode_texts(texts, vocabulary)
        return pa.StructArray.from_arrays(
            [ids, decode_ids(ids, vocabulary)], ["ids", "decoded"]
        )

    return _make_batched_udf(round_trip, "struct<ids: array<int>, decoded: binary>")(
        text
    )


def encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Encode each text as a list of token ids."""
    text_offsets, data = arrays.unpack_binary_array(texts.fill_null(""))

    # A space after a visible character is always a word boundary. Splitting there first is cheap,
    # and the regex then only has to run on the distinct chunks.
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        (data[1:] == ord(" ")) & (data[:-1] > ord(" ")) & (data[:-1] <= ord("~"))
    )
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = arrays.to_binary_array(boundaries, data).dictionary_encode()

    distinct_chunks = chunks.dictionary.cast(pa.string()).to_numpy(zero_copy_only=False)
    chunk_words = list(map(tuple, map(_make_pretokenizer(texts), distinct_chunks)))
    word_offsets = arrays.lengths_to_offsets(
        np.fromiter(map(len, chunk_words), np.int64, len(chunk_words))
    )
    words = pa.array(
        list(chain.from_iterable(chunk_words)), pa.string()
    ).dictionary_encode()
    del distinct_chunks, chunk_words

    word_tokens = apply_merges(words.dictionary, vocabulary)
    chunk_tokens = arrays.concat_selected_lists(
        word_tokens, words.indices, word_offsets
    )
    return arrays.concat_selected_lists(
        chunk_tokens, chunks.indices, boundaries.searchsorted(text_offsets)
    )


def decode_ids(ids: pa.ListArray, vocabulary: Vocabulary) -> pa.BinaryArray:
    """Decode each list of token ids to bytes."""
    id_offsets = arrays.lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
    token_offsets, data = arrays.unpack_binary_array(
        vocabulary.tokens.take(ids.flatten()).fill_null(b"")
    )
    return arrays.to_binary_array(token_offsets[id_offsets], data)


def apply_merges(words: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Apply all merges in rank order and return the token ids of each word."""
    offsets, data = arrays.unpack_binary_array(words)
    tokens = np.insert(vocabulary.byte_ranks[data], offsets, vocabulary.gap)
    linked_list = _TokenLinkedList(tokens, vocabulary)
    for rank in range(vocabulary.gap):
        if rank in linked_list.index:
            linked_list.merge(rank)
    is_token = linked_list.tokens != vocabulary.gap
    boundaries = offsets + np.arange(len(offsets))
    return arrays.to_list_array(
        arrays.lengths_to_offsets(is_token)[boundaries], linked_list.tokens[is_token]
    )


def _make_pretokenizer(texts: pa.Array) -> Callable[[str], list[str]]:
    """Build the regex pre-tokenizer.

    Excluding post-Unicode 16 characters is slow, so it is only done in the rare case they occur.
    """
    if not pc.any(pc.match_substring_regex(texts, _NEWER_CHAR_CLASS)).as_py():
        return regex.compile(SPLIT_PATTERN).findall
    pattern = regex.sub(
        r"\\p\{[LN]\}",
        lambda match: f"[{match[0]}--{_NEWER_CHAR_CLASS}]",
        SPLIT_PATTERN,
    )
    return regex.compile(f"(?V1){pattern}").findall


class _TokenLinkedList:
    """Doubly linked list of tokens, with words delimited by sentinels.

    ``index`` maps each merge rank to the start positions of its pairs. Stale entries are left in
    the index and detected using ``pending``, which holds the current merge rank at each position.
    """

    def __init__(self, tokens: np.ndarray, vocabulary: Vocabulary) -> None:
        positions = np.arange(len(tokens), dtype=np.int32)
        self.vocabulary = vocabulary
        self.tokens = tokens
        self.preceding = positions - 1
        self.following = positions + 1
        self.pending = np.full(len(tokens), _NO_MERGE, np.int32)
        self.index: dict[int, list[np.ndarray]] = defaultdict(list)
        self._file_pairs(positions[:-1])

    def merge(self, rank: int) -> None:
        """Merge all pairs of this rank and index the new pairs formed with their neighbours."""
        candidates = np.concatenate(self.index.pop(rank))
        left_pos = candidates[self.pending[candidates] == rank]
        if not len(left_pos):
            return
        left_pos = arrays.sorted_distinct(left_pos)
        overlaps = self.following[left_pos[:-1]] == left_pos[1:]
        if overlaps.any():
            # Pairs overlap in a run of identical tokens, so merge every other one from the first.
            left_pos = left_pos[
                arrays.rank_within_runs(arrays.lengths_to_offsets(~overlaps)) % 2 == 0
            ]

        right_pos = self.following[left_pos]
        next_pos = self.following[right_pos]
        self.tokens[left_pos], self.tokens[right_pos] = rank, self.vocabulary.gap
        self.pending[right_pos] = _NO_MERGE
        self.following[left_pos], self.preceding[next_pos] = next_pos, left_pos
        self._file_pairs(np.concatenate([self.preceding[left_pos], left_pos]))

    def _file_pairs(self, positions: np.ndarray) -> None:
        right_ids = self.tokens[self.following[positions]]
        self.pending[positions] = ranks = self.vocabulary.merges(
            self.tokens[positions], right_ids
        )
        is_mergeable = ranks != _NO_MERGE
        entries = np.sort(
            ranks[is_mergeable].astype(np.int64) << 32 | positions[is_mergeable]
        )
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        offsets = arrays.find_run_offsets(ranks).tolist()
        for rank, start, end in zip(
            ranks[offsets[:-1]].tolist(), offsets[:-1], offsets[1:], strict=True
        ):
            self.index[rank].append(positions[start:end])


def _make_batched_udf(
    transform: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable:
    """Build an Arrow UDF that applies ``transform`` to text in batches of a few megabytes."""

    @F.arrow_udf(return_type)
    def byte_bpe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in arrays.iter_text_batches(texts):
                yield transform(texts[batch_slice])

    return byte_bpe
