"""Tokenize and dictionary-encode batches of texts, so each distinct word is processed only once."""

import unicodedata
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from weathermart.llm.batches import (
    as_numpy,
    concat_bytes,
    segment_histograms,
    sizes_to_offsets,
    sizes_to_segment_ids,
    ranges,
    segment_sums,
)

CHARACTER_CLASSES = (
    "lower",
    "upper",
    "uncased",
    "digit",
    "prose",
    "emphasis",
    "symbol",
    "other",
)

# Punctuation and symbols, up to the end of the CJK Symbols and Punctuation block.
_PUNCTUATION = "".join(
    c for c in map(chr, range(0x3040)) if unicodedata.category(c)[0] in "PS"
)
# The fractional part of the golden ratio, a common multiplier for mixing 64-bit hashes.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class TokenizedTexts:
    """Text ``i`` consists of the words ``vocabulary[ids[offsets[i] : offsets[i + 1]]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Tokenize ``texts`` on ASCII whitespace."""
        token_lists = pc.ascii_split_whitespace(texts)
        encoded = token_lists.flatten().dictionary_encode()
        offsets = sizes_to_offsets(as_numpy(token_lists.value_lengths()))
        return cls(
            encoded.dictionary, as_numpy(encoded.indices), offsets
        )._without_blanks()

    def stripped(self) -> Self:
        """Strip leading and trailing punctuation from words, dropping any that become empty."""
        trimmed = pc.utf8_trim(self.vocabulary, _PUNCTUATION)
        return type(self)(trimmed, self.ids, self.offsets)._without_blanks()

    @property
    def sizes(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return sizes_to_segment_ids(self.sizes)

    def caseless_hashes(self) -> np.ndarray:
        """Return the hash of each lowercased word."""
        return hash_strings(pc.utf8_lower(self.vocabulary))[self.ids]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every ``width``-word window that fits within a single text."""
        return ranges(self.offsets[:-1], np.maximum(self.sizes - width + 1, 0))

    def character_counts(self) -> np.ndarray:
        """Count the characters of each text's words in each of ``CHARACTER_CLASSES``."""
        code_points = np.frombuffer(
            _concat_and_decode(self.vocabulary).encode("utf-32-le"), np.uint32
        )
        unique_points = np.flatnonzero(np.bincount(code_points))
        class_lookup = np.zeros(code_points.max(initial=0) + 1, np.int8)
        class_lookup[unique_points] = [
            CHARACTER_CLASSES.index(_classify_character(chr(p))) for p in unique_points
        ]
        word_ids = sizes_to_segment_ids(as_numpy(pc.utf8_length(self.vocabulary)))
        shape = len(self.vocabulary), len(CHARACTER_CLASSES)
        class_counts = segment_histograms(
            word_ids, class_lookup[code_points], shape
        ).T.copy()
        return np.column_stack(
            [segment_sums(counts[self.ids], self.offsets) for counts in class_counts]
        )

    def _without_blanks(self) -> Self:
        is_non_empty = (as_numpy(pc.binary_length(self.vocabulary)) > 0)[self.ids]
        ids = self.ids[is_non_empty].astype(np.intp, copy=False)
        return type(self)(
            self.vocabulary, ids, sizes_to_offsets(is_non_empty)[self.offsets]
        )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    values = as_numpy(strings.cast(pa.binary()))
    return np.fromiter(map(xxh3_64_intdigest, values), np.uint64, len(values))


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """Combine each window of ``width`` hashes into one hash, indexed by the window's start."""
    count = max(len(hashes) - width + 1, 0)
    combined = np.zeros(count, np.uint64)
    for shift in range(width):
        combined += hashes[shift : shift + count]
        combined *= np.uint64(_HASH_MULTIPLIER)
    return mix_bits(combined)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer, so that every output bit depends on many input bits."""
    mixed = values.astype(np.uint64)
    for _ in range(2):
        mixed *= np.uint64(_HASH_MULTIPLIER)
        mixed ^= mixed >> np.uint64(32)
    return mixed


def _concat_and_decode(strings: pa.Array) -> str:
    return concat_bytes(strings).decode()


def _classify_character(character: str) -> str:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return {"Ll": "lower", "Lu": "upper", "Lt": "upper"}.get(category, "uncased")
    if character in "!?":
        return "emphasis"
    if character in "#%&*/@\\_[]{}":
        return "symbol"
    return {"N": "digit", "P": "prose", "S": "symbol"}.get(category[0], "other")
