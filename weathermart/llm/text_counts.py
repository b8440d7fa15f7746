"""Per-text counts that measure noise and repetition."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from weathermart.llm.batches import (
    as_numpy,
    concat_bytes,
    sizes_to_offsets,
    sizes_to_segment_ids,
    segment_sums,
)
from weathermart.llm.words import TokenizedTexts, mix_bits, hash_ngrams

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW = 5


def compute_text_counts(
    texts: pa.Array, tokenized: TokenizedTexts
) -> dict[str, np.ndarray]:
    """Compute the ``COUNT_COLUMNS`` for each text.

    In order, these count words, code points in words, markup symbols, non-blank lines that
    duplicate an earlier line, and words covered by a 5-gram that occurs more than once.
    """
    word_lengths = as_numpy(pc.utf8_length(tokenized.vocabulary))
    word_chars = segment_sums(word_lengths[tokenized.ids], tokenized.offsets)
    repeat_counts = _count_duplicate_lines(texts), _count_repeated_words(tokenized)
    return dict(
        zip(
            COUNT_COLUMNS,
            (tokenized.sizes, word_chars, _count_symbols(tokenized), *repeat_counts),
        )
    )


def _count_symbols(tokenized: TokenizedTexts) -> np.ndarray:
    is_symbol = np.isin(np.arange(256), list(_SYMBOLS))
    vocab_bytes = np.frombuffer(concat_bytes(tokenized.vocabulary), np.uint8)
    symbols_per_word = segment_sums(
        is_symbol[vocab_bytes],
        sizes_to_offsets(as_numpy(pc.binary_length(tokenized.vocabulary))),
    )
    return segment_sums(symbols_per_word[tokenized.ids], tokenized.offsets)


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten().dictionary_encode()
    line_ids = as_numpy(lines.indices)
    text_indices = sizes_to_segment_ids(as_numpy(lines_per_text.value_lengths()))
    is_duplicate = (
        as_numpy(pc.binary_length(pc.ascii_trim_whitespace(lines.dictionary))) > 0
    )[line_ids]
    is_duplicate[
        np.unique(text_indices * len(lines) + line_ids, return_index=True)[1]
    ] = False
    return np.bincount(text_indices[is_duplicate], minlength=len(texts))


def _count_repeated_words(tokenized: TokenizedTexts) -> np.ndarray:
    ngram_starts = tokenized.window_starts(_REPEAT_WINDOW)
    text_word_hashes = mix_bits(
        tokenized.owners * len(tokenized.vocabulary) + tokenized.ids
    )
    ngram_hashes = hash_ngrams(text_word_hashes, _REPEAT_WINDOW)[ngram_starts]
    order = np.argsort(ngram_hashes)
    duplicate_indices = np.flatnonzero(np.diff(ngram_hashes[order]) == 0)
    repeat_starts = ngram_starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    is_repeated = np.zeros(len(tokenized.ids), bool)
    for offset in range(_REPEAT_WINDOW):
        is_repeated[repeat_starts + offset] = True
    return segment_sums(is_repeated, tokenized.offsets)
