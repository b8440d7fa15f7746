"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from collections.abc import Sequence
from itertools import pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from weathermart.llm.batches import (
    as_list_array,
    as_numpy,
    broadcast_with_code,
    concat_bytes,
    map_text_batches,
    sizes_to_offsets,
    sizes_to_segment_ids,
    ranges,
)
from weathermart.llm.words import TokenizedTexts

# Token ids are stored as bytes: little-endian unsigned 32-bit integers.
ID_TYPE, ID_BYTES = "<u4", 4
# Per-worker memory budget for the word cache, and the overhead of each cache entry.
_MEMO_BYTES, _ENTRY_BYTES = 96 << 20, 120
_WORDS_PER_CALL = 1024


def tokenize_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    max_length: int,
    eos_id: int = 0,
    by_word: bool = False,
) -> DataFrame:
    """Return one row per piece: ``doc_id``, zero-based ``piece``, ``start``, ``length``, ``ids``.

    ``eos_id`` is appended to every document, so a null or empty text produces a piece of length 1.
    Only documents with more than ``max_length`` tokens are split, and only the last piece can be
    shorter than that. Duplicate rows and rows with a null id are processed like any other row.
    Other columns are ignored.

    Set ``by_word`` if the tokenizer discards whitespace and no token spans whitespace. Each
    distinct word is then encoded only once, which produces the same ids several times faster.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    encoder = broadcast_with_code(docs.sparkSession, _CachingEncoder(tokenizer_json))
    eos_bytes = np.array([eos_id], ID_TYPE).tobytes()

    def tokenize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        encode = encoder.value.by_word if by_word else encoder.value.whole
        ids = pc.binary_join_element_wise(encode(batch["text"]), eos_bytes, b"")
        return _split_into_pieces(batch["doc_id"], ids, max_length)

    texts_df = docs.select(F.col("doc_id").cast("bigint"), "text")
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_text_batches(texts_df, tokenize_batch, schema)


class _CachingEncoder:
    """A tokenizer with a size-bounded word cache that each worker reuses across tasks."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo: dict[str, bytes] = {}
        self._memo_bytes = 0

    def whole(self, texts: pa.Array) -> pa.Array:
        """Encode each full text into token ids."""
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return pa.array(
            [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings],
            pa.binary(),
        )

    def by_word(self, texts: pa.Array) -> pa.Array:
        """Encode each text by concatenating the token ids of its words, using the cache."""
        tokenized = TokenizedTexts.of(texts)
        vocabulary = as_numpy(tokenized.vocabulary)
        cached_ids = pa.array(list(map(self._memo.get, vocabulary)), pa.binary())
        uncached_words = vocabulary[as_numpy(cached_ids.is_null())]
        word_batches = np.split(
            uncached_words, range(_WORDS_PER_CALL, len(uncached_words), _WORDS_PER_CALL)
        )
        new_ids = [
            ids for word_batch in word_batches for ids in self._encode(word_batch)
        ]
        self._remember(uncached_words, new_ids)
        ids = pc.replace_with_mask(
            cached_ids, cached_ids.is_null(), pa.array(new_ids, pa.binary())
        )
        return pc.binary_join(
            as_list_array(ids.take(tokenized.ids), tokenized.sizes), pa.scalar(b"")
        )

    def _encode(self, words: Sequence[str]) -> list[bytes]:
        """Return each word's token ids. Encoding one joined string halves the cost per word."""
        encoding = self._tokenizer.encode(" ".join(words), add_special_tokens=False)
        ids = np.array(encoding.ids, ID_TYPE).tobytes()
        token_starts = np.fromiter(map(itemgetter(0), encoding.offsets), np.int64)
        word_starts = sizes_to_offsets(np.fromiter(map(len, words), np.int64) + 1)
        byte_offsets = (np.searchsorted(token_starts, word_starts) * ID_BYTES).tolist()
        return [ids[start:end] for start, end in pairwise(byte_offsets)]

    def _remember(self, words: Sequence[str], ids: Sequence[bytes]) -> None:
        """Cache the words. When full, evict the newest first, as frequent words are seen early."""
        self._memo.update(zip(words, ids))
        self._memo_bytes += (
            sum(map(len, words)) + sum(map(len, ids)) + _ENTRY_BYTES * len(ids)
        )
        if self._memo_bytes > _MEMO_BYTES:
            while self._memo_bytes > _MEMO_BYTES * 3 // 4:
                self._memo_bytes -= sum(map(len, self._memo.popitem())) + _ENTRY_BYTES


def _split_into_pieces(
    doc_ids: pa.Array, ids: pa.Array, max_length: int
) -> pa.RecordBatch:
    token_counts = as_numpy(pc.binary_length(ids)).astype(np.int64) // ID_BYTES
    piece_counts = -(-token_counts // max_length)
    doc_indices = sizes_to_segment_ids(piece_counts)
    piece_indices = ranges(0, piece_counts)
    lengths = np.minimum(
        token_counts[doc_indices] - piece_indices * max_length, max_length
    )
    byte_offsets = (sizes_to_offsets(lengths) * ID_BYTES).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(concat_bytes(ids))]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * max_length,
            "length": lengths,
            "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
        }
    )
