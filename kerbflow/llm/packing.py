"""Pack documents into fixed-length training sequences, splitting only those that are too long.

``tokenize_into_pieces`` tokenizes and splits documents, ``pack_pieces`` assigns each piece to a
sequence, and ``assemble_sequences`` concatenates the token ids. Ids are stored in a binary column
as little-endian unsigned 32-bit integers, the format that training programs read.
"""

import os
from collections.abc import Iterator
from itertools import chain
from math import ceil
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kerbflow.llm.bin_packing import assign_bins
from kerbflow.llm.support import arrays
from kerbflow.llm.support.scratch import ScratchDirectory
from kerbflow.operators.lookup import lookup_join

SEQUENCE_TOKENS = 2048

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_WORD_CACHE_BYTES = 64 << 20
_TOKENIZE_BATCH_BYTES = 64 << 10
_PUNCTUATION = b".,;:!?"
# A shard is skewed if it exceeds its target number of pieces by more than this factor.
_SHARD_SKEW_FACTOR = 2


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_token_id: int = 0,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each text, append ``eos_token_id``, and split into pieces of up to ``capacity``.

    Args:
        documents: DataFrame with ``doc_id`` and ``text``; other columns are ignored. Null or empty
            text yields only the EOS token. Rows with null or duplicate ids are also processed.
        tokenizer_path: Path to a ``tokenizers`` JSON file. Its contents are broadcast.
        capacity: Number of tokens in every piece of a document except the last.
        eos_token_id: Token id that marks the end of a document.
        by_word: Enable if the tokenizer drops whitespace and no token spans whitespace or a
            letter-to-punctuation boundary. Each worker then caches token ids per word, which is
            several times faster.

    Returns:
        One row per piece (none for empty input) with ``doc_id``, ``piece`` (zero-based index),
        ``start`` (token offset within the document), ``length`` and ``ids``.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Workers reuse broadcast values across tasks, so the encoder's word cache persists too.
            if "encoder" not in tokenizer_broadcast.value:
                tokenizer_broadcast.value["encoder"] = _CachingEncoder(
                    tokenizer_broadcast.value["definition"]
                )
            encoder = tokenizer_broadcast.value["encoder"]
            for batch_slice in arrays.iter_text_batches(batch["text"]):
                texts = batch["text"][batch_slice].fill_null("")
                token_ids = (
                    encoder.word_by_word(texts) if by_word else encoder.whole(texts)
                )
                yield _pieces(
                    batch["doc_id"][batch_slice], token_ids, capacity, eos_token_id
                )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        tokenize_batches, _PIECES_SCHEMA
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, shard_pieces: int = 100_000
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, laid out contiguously from 0.

    Pieces are hash-partitioned into shards, so each shard has the overall length distribution and
    packing it independently wastes less than one sequence. Packing uses only the lengths: it first
    fixes the provably dominant sets, then places the rest by best fit.

    Args:
        pieces: DataFrame with ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. Every
            row, including duplicates, gets its own position; pieces of equal length are placed in
            id order. All columns are kept, but ``sequence_id`` and ``offset`` are overwritten.
        capacity: Maximum number of tokens per sequence.
        shard_pieces: Approximate number of pieces per shard, regardless of duplicate ids.
    """

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc_id", "ascending"), ("piece", "ascending")])
        bins, offsets = assign_bins(shard["length"].to_numpy(), capacity)
        sequence_ids = shard["shard"].to_numpy() << 32 | bins
        return pa.table(
            {"row_no": shard["row_no"], "sequence_id": sequence_ids, "offset": offsets}
        )

    # Materialize the row ids before using them so that a task retry can't change them.
    with ScratchDirectory(pieces.sparkSession, "packing") as scratch:
        row_id = F.monotonically_increasing_id().alias("row_no")
        indexed_pieces = scratch.result(
            pieces.select(row_id, F.struct("*").alias("row"))
        )
    lengths = indexed_pieces.select("row_no", "row.doc_id", "row.piece", "row.length")
    assignments = (
        _assign_shards(lengths, shard_pieces)
        .groupBy("shard")
        .applyInArrow(pack_shard, "row_no long, sequence_id long, offset long")
    )
    packed_row = F.col("row").withField("sequence_id", F.col("sequence_id"))
    packed_row = packed_row.withField("offset", F.col("offset"))
    return (
        indexed_pieces.join(assignments, "row_no")
        .select(packed_row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``length``, ``ids`` and piece ``offsets``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), parts
    )
    token_ids = F.aggregate(
        "parts", F.lit(b""), lambda acc, part: F.concat(acc, part["ids"])
    )
    offsets = F.col("parts.offset").alias("offsets")
    return sequences.select("sequence_id", "length", token_ids.alias("ids"), offsets)


def _assign_shards(pieces: DataFrame, shard_pieces: int) -> DataFrame:
    """Add a ``shard`` column by hashing the ids, so packing is independent of input partitioning.

    Only a heavily duplicated id can skew a shard. That shard's pieces are rehashed by ``row_no``.
    """
    num_shards = max(1, ceil(pieces.count() / shard_pieces))

    def hash_to_shard(*keys: Column | str) -> Column:
        return F.pmod(F.xxhash64(*keys), F.lit(num_shards))

    sharded = pieces.withColumn(
        "shard", hash_to_shard(F.coalesce("doc_id", "row_no"), "piece")
    )
    if num_shards <= _SHARD_SKEW_FACTOR:
        return sharded
    skewed_shards = (
        sharded.groupBy("shard")
        .count()
        .filter(F.col("count") > _SHARD_SKEW_FACTOR * shard_pieces)
    )
    shard = F.when(F.col("count").isNull(), F.col("shard")).otherwise(
        hash_to_shard("row_no")
    )
    return (
        lookup_join(sharded, skewed_shards, ["shard"], "left")
        .withColumn("shard", shard)
        .drop("count")
    )


def _pieces(
    doc_ids: pa.Array, token_ids: pa.ListArray, capacity: int, eos_token_id: int
) -> pa.RecordBatch:
    offsets, values = arrays.unpack_list_array(token_ids)
    ids_with_eos = np.insert(values.astype("<u4"), offsets[1:], eos_token_id)
    doc_lengths = np.diff(offsets) + 1
    doc_indices = arrays.offsets_to_parent_indices(
        arrays.lengths_to_offsets(-(-doc_lengths // capacity))
    )
    piece_indices = arrays.rank_within_runs(doc_indices)
    lengths = np.minimum(doc_lengths[doc_indices] - piece_indices * capacity, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": lengths,
            "ids": arrays.to_binary_array(
                arrays.lengths_to_offsets(lengths), ids_with_eos
            ),
        }
    )


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space before each punctuation mark that follows an ASCII letter."""
    offsets, data = arrays.unpack_binary_array(texts)
    punct_indices = (
        np.flatnonzero(np.isin(np.arange(256), list(_PUNCTUATION))[data[1:]]) + 1
    )
    punct_indices = punct_indices[
        np.isin(data[punct_indices - 1], list(ascii_letters.encode()))
    ]
    spaced = np.insert(data, punct_indices, ord(" "))
    return arrays.to_binary_array(
        offsets + punct_indices.searchsorted(offsets), spaced
    ).cast(pa.string())


class _CachingEncoder:
    """Tokenizer with a size-bounded cache of token ids per word. Entries are never evicted."""

    def __init__(self, definition: str) -> None:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))

    def whole(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each full text, without using the cache."""
        lengths, parts = [], [np.zeros(0, np.uint32)]
        for batch_slice in arrays.iter_text_batches(texts, _TOKENIZE_BATCH_BYTES):
            strings = texts[batch_slice].to_numpy(zero_copy_only=False).tolist()
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            lengths += map(len, id_lists)
            parts.append(np.fromiter(chain.from_iterable(id_lists), np.uint32))
        offsets = arrays.lengths_to_offsets(np.array(lengths, np.int64))
        return arrays.to_list_array(offsets, np.concatenate(parts))

    def word_by_word(self, texts: pa.Array) -> pa.ListArray:
        """Tokenize each word using the cache, and concatenate the token ids for each text."""
        offsets, codes, vocabulary = arrays.split_words(_separate_punctuation(texts))
        vocabulary = vocabulary.cast(pa.string())
        vocab_indices = (
            pc.index_in(self._words, value_set=vocabulary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
            vocab_indices >= 0
        )

        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        new_words = vocabulary.take(cache_misses)
        word_ids = pa.concat_arrays([self._word_ids, self.whole(new_words)])
        if self._words.nbytes + self._word_ids.nbytes < _WORD_CACHE_BYTES:
            self._words, self._word_ids = (
                pa.concat_arrays([self._words, new_words]),
                word_ids,
            )
        return arrays.concat_selected_lists(
            word_ids.take(cache_indices), codes, offsets
        )
