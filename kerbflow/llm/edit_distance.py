"""Banded bit-parallel edit distance, vectorized over many string pairs.

Implements Hyyrö, "A bit-vector algorithm for computing Levenshtein and Damerau edit
distances" (2003): one machine word encodes the deltas between cells in a band around the main
diagonal and advances along it with a few bit operations per character. Bands wider than a word
fall back to the diagonal-transition algorithm of Ukkonen, "Algorithms for approximate string
matching" (1985).
"""

import numpy as np

from kerbflow.llm.support import arrays

_BAND_EDIT_LIMITS = (7, 15, 23, 31, 47, 62)
_STRIP_COLUMNS = 32
_COMPARE_BATCH_CHARS = 1 << 20
_COUNT_BATCH_CHARS = 1 << 15
_QGRAM_SIZE = 5


def is_within_edit_distance(
    offsets: np.ndarray,
    chars: np.ndarray,
    one: np.ndarray,
    other: np.ndarray,
    max_edits: np.ndarray | int,
) -> np.ndarray:
    """Return whether the strings ``one[i]`` and ``other[i]`` are at most ``max_edits`` edits apart.

    Strings are defined by ``offsets`` into ``chars``. An edit is a single-character insertion,
    deletion or substitution. ``max_edits`` is either a scalar or one threshold per pair.
    """
    lengths = np.diff(offsets)
    is_longer = lengths[one] >= lengths[other]
    long = np.where(is_longer, one, other)
    short = np.where(is_longer, other, one)

    # Trim the common prefix and suffix, which don't affect the distance.
    prefix_len = _common_run(chars, offsets[long], offsets[short], lengths[short], 1)
    trimmed_len = lengths[short] - prefix_len
    trimmed_len -= _common_run(
        chars, offsets[long + 1] - 1, offsets[short + 1] - 1, trimmed_len, -1
    )
    len_diff = lengths[long] - lengths[short]
    pairs = np.stack(
        [offsets[long] + prefix_len, offsets[short] + prefix_len, trimmed_len, len_diff]
    )

    max_edits = np.broadcast_to(max_edits, len(one))
    is_within = trimmed_len + len_diff <= max_edits
    is_candidate = ~is_within & (len_diff <= max_edits)
    pairs_with_limits = np.vstack([pairs, max_edits])
    for band in _BAND_EDIT_LIMITS:
        in_band = is_candidate & (max_edits <= band)
        is_within[in_band] = (
            _compute_banded_distances(chars, *pairs_with_limits[:, in_band], band + 1)
            <= max_edits[in_band]
        )
        is_candidate &= ~in_band
    candidates = np.flatnonzero(is_candidate)
    for batch in arrays.iter_weighted_batches(
        (trimmed_len + len_diff)[candidates], _COUNT_BATCH_CHARS
    ):
        is_candidate[candidates[batch]] = (
            _compute_qgram_lower_bound(chars, *pairs[:, candidates[batch]])
            <= max_edits[candidates[batch]]
        )
    is_within[is_candidate] = _reaches_end(chars, pairs_with_limits[:, is_candidate])
    return is_within


def _compute_qgram_lower_bound(
    chars: np.ndarray,
    long_starts: np.ndarray,
    short_starts: np.ndarray,
    n_columns: np.ndarray,
    len_diff: np.ndarray,
) -> np.ndarray:
    """Compute a lower bound on each pair's edit distance from hashed q-gram counts.

    One edit changes at most ``_QGRAM_SIZE`` q-grams in each string. Q-grams that extend past the
    end of a string are accounted for as one extra edit.
    """
    n_buckets = 2 * (n_columns + len_diff)
    bucket_offsets = arrays.lengths_to_offsets(n_buckets)

    def count_qgrams(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        text = np.pad(
            chars[arrays.concat_ranges(starts, lengths)].astype(np.uint32),
            (0, _QGRAM_SIZE),
        )
        hashes = np.zeros(lengths.sum(), np.uint32)
        for shift in range(_QGRAM_SIZE):
            hashes = (hashes + text[shift : shift + len(hashes)]) * 0x9E3779B1
        buckets = bucket_offsets[:-1].repeat(lengths) + (
            hashes * n_buckets.repeat(lengths) >> 32
        )
        return np.bincount(buckets, minlength=bucket_offsets[-1])

    count_diffs = abs(
        count_qgrams(long_starts, n_columns + len_diff)
        - count_qgrams(short_starts, n_columns)
    )
    return np.add.reduceat(count_diffs, bucket_offsets[:-1]) // (2 * _QGRAM_SIZE) - 1


def _reaches_end(chars: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Return whether each pair is within its edit threshold, using Ukkonen's algorithm.

    The rows of ``pairs`` match the per-pair arguments of ``_compute_banded_distances``.
    ``frontier`` holds the furthest column reachable with ``n_edits`` edits, per pair and diagonal.
    A pair is accepted once its remaining edit ``budget`` covers all remaining characters. Diagonals
    that can't reach the final cell within the budget are pruned.
    """
    is_within = np.zeros(pairs.shape[1], bool)
    active = np.arange(len(is_within))
    frontier = np.zeros((len(active), 1), np.int64)
    n_edits, min_diagonal, unreachable = 0, 0, -2
    while len(active):
        long_starts, short_starts, n_columns, len_diff, max_edits = pairs[
            :, active, None
        ]
        diagonals = min_diagonal + np.arange(frontier.shape[1])
        budget = max_edits - n_edits
        max_column = n_columns + np.minimum(0, len_diff - diagonals)
        frontier = np.minimum(frontier, max_column)
        in_bounds = (frontier >= 0) & (frontier + diagonals >= 0)
        long_pos = long_starts + diagonals + frontier
        short_pos = short_starts + frontier
        can_extend = in_bounds & (
            chars.take(long_pos, mode="clip") == chars.take(short_pos, mode="clip")
        )
        frontier[can_extend] += _common_run(
            chars,
            long_pos[can_extend],
            short_pos[can_extend],
            (max_column - frontier)[can_extend],
            1,
        )
        frontier[~in_bounds] = unreachable

        remaining_chars = n_columns - frontier + np.maximum(0, len_diff - diagonals)
        is_within[active] = (in_bounds & (remaining_chars <= budget)).any(axis=1)
        is_feasible = in_bounds & (abs(len_diff - diagonals) <= budget)
        still_active = ~is_within[active] & (budget[:, 0] > 0) & is_feasible.any(axis=1)
        if not still_active.any():
            break
        first, last = np.flatnonzero(is_feasible[still_active].any(axis=0))[[0, -1]]
        padded = np.full((still_active.sum(), last - first + 5), unreachable)
        padded[:, 2:-2] = frontier[still_active, first : last + 1]
        frontier = np.maximum(
            padded[:, :-2], np.maximum(padded[:, 1:-1], padded[:, 2:]) + 1
        )
        active = active[still_active]
        n_edits = n_edits + 1
        min_diagonal = min_diagonal + first - 1
    return is_within


def _common_run(
    chars: np.ndarray,
    one: np.ndarray,
    other: np.ndarray,
    limits: np.ndarray,
    direction: int,
) -> np.ndarray:
    """Count consecutive matches from two start positions in ``direction``, capped at ``limits``."""
    match_lengths = np.zeros(len(one), np.int64)
    active = np.arange(len(one))
    width = _STRIP_COLUMNS
    while len(active):
        width = max(_STRIP_COLUMNS, min(2 * width, _COMPARE_BATCH_CHARS // len(active)))
        steps = match_lengths[active, None] + np.arange(width)
        left_chars = chars.take(one[active, None] + direction * steps, mode="clip")
        right_chars = chars.take(other[active, None] + direction * steps, mode="clip")
        is_match = (left_chars == right_chars) & (steps < limits[active, None])
        still_active = is_match.all(axis=1)
        match_lengths[active] += np.where(still_active, width, is_match.argmin(axis=1))
        active = active[still_active]
    return match_lengths


def _compute_banded_distances(
    chars: np.ndarray,
    long_starts: np.ndarray,
    short_starts: np.ndarray,
    n_columns: np.ndarray,
    len_diff: np.ndarray,
    max_edits: np.ndarray,
    n_bits: int,
) -> np.ndarray:
    """Return each pair's edit distance, or some value above ``max_edits`` if it exceeds the limit.

    ``max_edits`` must be below ``n_bits``, and ``n_columns`` is the length of the shorter string.
    A path that leaves the diagonals between the first and final cells must return to them, so
    ``max_edits + 1`` diagonals suffice. Bit ``b`` of the band is the row ``b - upper_width`` below
    the main diagonal. The distance is tracked along the diagonal ending in the final cell, where
    it never decreases, so a pair exits early once it exceeds its limit.

    ``vp``/``vn`` and ``hp``/``hn`` are the positive/negative vertical and horizontal delta vectors,
    and ``d0`` marks the cells whose diagonal delta is zero.
    """
    band_mask = np.uint64((1 << n_bits) - 1)
    upper_width = (max_edits - len_diff) // 2
    top_rows = long_starts - upper_width
    distances = len_diff.copy()
    active = np.flatnonzero((n_columns > 0) & (len_diff <= max_edits))
    vn = ((1 << upper_width[active]) - 1).astype(np.uint64)
    vp = band_mask ^ vn

    offset = 0
    while len(active):
        match_masks = _build_match_masks(
            chars, top_rows[active] + offset, short_starts[active] + offset, n_bits
        )
        d0_by_column = np.empty_like(match_masks)
        for column, matches in enumerate(match_masks):
            d0_by_column[column] = d0 = (
                (((matches & vp) + vp) ^ vp) | matches | vn
            ) & band_mask
            hp, hn = vn | ~(d0 | vp), d0 & vp
            d0_shifted = d0 >> 1
            vn = d0_shifted & hp
            vp = (hn | ~(d0_shifted | hp)) & band_mask

        costs = (
            ~d0_by_column >> (upper_width[active] + len_diff[active]).astype(np.uint64)
            & 1
        )
        in_bounds = offset + np.arange(_STRIP_COLUMNS)[:, None] < n_columns[active]
        distances[active] += (costs * in_bounds).sum(axis=0, dtype=np.int64)
        offset += _STRIP_COLUMNS
        still_active = (distances[active] <= max_edits[active]) & (
            n_columns[active] > offset
        )
        active = active[still_active]
        vp = vp[still_active]
        vn = vn[still_active]
    return distances


def _build_match_masks(
    chars: np.ndarray, top_rows: np.ndarray, short_starts: np.ndarray, n_bits: int
) -> np.ndarray:
    """Build a bitmask per strip column and pair, marking band rows matching the column's character.

    Positions outside the longer string may match spuriously, but never affect the result.
    """
    rows = chars.take(
        top_rows + np.arange(_STRIP_COLUMNS + n_bits - 1)[:, None], mode="clip"
    )
    strip = chars.take(short_starts + np.arange(_STRIP_COLUMNS)[:, None], mode="clip")
    match_masks = np.zeros((*strip.shape, 8), np.uint8)
    for low_bit in range(0, n_bits, 8):
        byte = np.zeros(strip.shape, np.uint8)
        for bit in reversed(range(low_bit, min(low_bit + 8, n_bits))):
            byte += byte
            byte += (rows[bit : bit + _STRIP_COLUMNS] == strip).view(np.uint8)
        match_masks[..., low_bit // 8] = byte
    return match_masks.view("<u8")[..., 0]
