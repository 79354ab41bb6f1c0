"""Dense toxicity features: lexicon densities, second-person targeting, all caps and obfuscation.

Word-level features are computed once per distinct word in a batch of texts.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kerbflow.llm.support import arrays

# Common insults in English, German, French and Spanish. Corpus-specific terms come from the labels.
SEED_LEXICON = """
    asshole bastard bitch cretin disgusting dumbass fuck fucking idiot idiots imbecile loser
    losers moron morons pathetic scum shit stupid worthless
    abschaum arschloch dummkopf mistkerl trottel vollidiot
    abruti connard crétin imbécile ordure salaud
    cabrón estúpido gilipollas idiota imbécil pendejo
""".split()

# Second-person forms in the same languages.
SECOND_PERSON_PRONOUNS = """
    you your yours yourself youre u ur
    du dich dir dein deine ihr euch
    tu toi ton ta tes vous votre
    tú usted ustedes tus vosotros eres
""".split()

# Characters substituted for letters, or inserted between them, to evade filters.
_LEETSPEAK_TABLE = bytes.maketrans(b"013457@$!", b"oieastasi")
_SEPARATOR_BYTES = np.frombuffer(b".-_*'", np.uint8)

_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_STEM_LENGTHS = (3, 4, 5, 7)
_PROXIMITY_WINDOW_WORDS = 4
_PASSAGE_WORDS = 100
# A term is high-confidence if at least this fraction of its occurrences are in toxic documents.
_HIGH_TOXIC_RATIO = 0.8


class Lexicon(NamedTuple):
    """Learned ``terms`` with their toxic rates (``shares``) and ``evidence`` scores.

    A term is either a word or a stem with a trailing space.
    """

    terms: pa.Array
    shares: np.ndarray
    evidence: np.ndarray


class TokenizedBatch:
    """A batch of tokenized texts, with the normalized form of each distinct word."""

    def __init__(self, texts: pa.Array) -> None:
        self.offsets, self.codes, self.written = arrays.split_words(texts)
        self.lengths = np.diff(self.offsets)
        self.owners = arrays.offsets_to_parent_indices(self.offsets)
        self.plain, self.is_disguised = _normalize_words(self.written)

    def terms(self) -> Iterator[pa.Array]:
        """Yield the normalized words, then their stems of each length (null if too short)."""
        yield self.plain
        lengths = pc.utf8_length(self.plain)
        for length in _STEM_LENGTHS:
            stems = pc.utf8_replace_slice(self.plain, length, 2**31 - 1, " ")
            yield pc.if_else(pc.greater(lengths, length), stems, None)

    def features(self, lexicon: Lexicon) -> np.ndarray:
        """Return the feature matrix, with one row per text."""
        is_seed = self._is_one_of(SEED_LEXICON)
        word_evidence, stem_evidence, in_lexicon = self._signs(lexicon)
        is_toxic = is_seed | (word_evidence > 0) | (stem_evidence > 0)
        evidence = np.maximum(word_evidence, stem_evidence)
        toxic_positions = np.flatnonzero(is_toxic[self.codes])
        is_second_person = self._is_one_of(SECOND_PERSON_PRONOUNS)

        counts = [
            self._sums(values)
            for values in (is_toxic, is_seed, in_lexicon, evidence, word_evidence)
        ]
        counts += [
            self._sums(is_toxic & self.is_disguised),
            self._aimed(toxic_positions, is_second_person),
        ]
        style = [is_second_person, self.is_disguised, *self._style_of_words()]
        rates = np.array([*counts, *map(self._sums, style)]) / np.maximum(
            self.lengths, 1
        )
        max_evidence = self._greatest(
            toxic_positions, evidence[self.codes[toxic_positions]]
        )
        max_density = self._densest(toxic_positions)
        return np.column_stack(
            [*rates, *counts, max_evidence, max_density, self.lengths]
        )

    def _is_one_of(self, words: list[str]) -> np.ndarray:
        return pc.is_in(self.plain, pa.array(words)).to_numpy(zero_copy_only=False)

    def _signs(self, lexicon: Lexicon) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return, per word, high-confidence word and stem evidence and whether any term matched."""
        indices = [
            pc.index_in(terms, lexicon.terms).fill_null(-1).to_numpy()
            for terms in self.terms()
        ]
        strong_evidence = np.append(
            lexicon.evidence * (lexicon.shares >= _HIGH_TOXIC_RATIO), 0
        )[indices]
        return (
            strong_evidence[0],
            strong_evidence[1:].max(axis=0),
            np.max(indices, axis=0) >= 0,
        )

    def _style_of_words(self) -> Iterator[np.ndarray]:
        """Yield per-word all-caps flags, then counts of capitals, "!", "?" and all punctuation."""
        is_long = pc.greater(pc.utf8_length(self.written), 2)
        yield pc.and_(pc.utf8_is_upper(self.written), is_long).to_numpy(
            zero_copy_only=False
        )
        offsets, data = arrays.unpack_binary_array(self.written)
        for chars in ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "!", "?", _PUNCTUATION):
            byte_mask = np.isin(np.arange(256), list(chars.encode()))
            yield np.diff(np.flatnonzero(byte_mask[data]).searchsorted(offsets))

    def _sums(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values`` (one value per distinct word) over the tokens of each text."""
        positions = np.flatnonzero((word_values != 0)[self.codes])
        return np.bincount(
            self.owners[positions],
            word_values[self.codes[positions]],
            len(self.lengths),
        )

    def _greatest(self, positions: np.ndarray, values: np.ndarray) -> np.ndarray:
        max_values = np.zeros(len(self.lengths))
        np.maximum.at(max_values, self.owners[positions], values)
        return max_values

    def _around(
        self, positions: np.ndarray, targets: np.ndarray, radius: int
    ) -> np.ndarray:
        """Count the ``targets`` within ``radius`` words of each position in the same text."""
        text_indices = self.owners[positions]
        start = np.maximum(positions - radius, self.offsets[text_indices])
        end = np.minimum(positions + radius + 1, self.offsets[text_indices + 1])
        return targets.searchsorted(end) - targets.searchsorted(start)

    def _aimed(self, positions: np.ndarray, is_second_person: np.ndarray) -> np.ndarray:
        """Count the positions in each text that are near a second-person word."""
        nearby = self._around(
            positions,
            np.flatnonzero(is_second_person[self.codes]),
            _PROXIMITY_WINDOW_WORDS,
        )
        return np.bincount(
            self.owners[positions[nearby > 0]], minlength=len(self.lengths)
        )

    def _densest(self, positions: np.ndarray) -> np.ndarray:
        """Return each text's maximum hit count in one passage, which a long text can't dilute."""
        return self._greatest(
            positions, self._around(positions, positions, _PASSAGE_WORDS // 2)
        )


def _normalize_words(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase and deobfuscate words ("1.d.i.0.t!" to "idiot"), flagging the obfuscated ones."""
    trimmed = pc.utf8_trim(pc.utf8_lower(words), _PUNCTUATION + "¡¿«»„“”‘’…")
    offsets, data = arrays.unpack_binary_array(trimmed)
    letters = np.frombuffer(data.tobytes().translate(_LEETSPEAK_TABLE), np.uint8)

    # Collapse runs of three or more identical letters to one.
    repeats = np.zeros(len(data) + 2, bool)
    repeats[2:-1] = (letters[1:] == letters[:-1]) & (letters[1:] < 0x80)
    repeats[offsets + 1] = False
    drop_indices = np.flatnonzero(
        repeats[1:-1] & (repeats[:-2] | repeats[2:]) | np.isin(data, _SEPARATOR_BYTES)
    )

    new_offsets = offsets - drop_indices.searchsorted(offsets)
    deobfuscated = arrays.to_binary_array(new_offsets, np.delete(letters, drop_indices))
    trimmed = trimmed.cast(pa.string())
    normalized = pc.if_else(
        pc.utf8_is_lower(trimmed), deobfuscated.cast(pa.string()), trimmed
    )
    return normalized, pc.not_equal(normalized, trimmed).to_numpy(zero_copy_only=False)
