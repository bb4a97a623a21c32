"""Tokenize documents with a given vocabulary and split them into pieces that fit a training sequence."""

import os
import string
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from routemark.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    to_binary,
)
from routemark.llm.text import split_batches, split_words, sanitize_text

ID_TYPE = np.dtype("<u4")

_ID_LIST_TYPE = pa.list_(pa.uint32())
_TOKENIZER_BATCH_BYTES = 4 << 20
_MAX_CACHED_WORDS = 1 << 20
_WORDS_PER_CALL = 256
_WORD_SEPARATOR = "^"
# Probe inputs for checking whether the encoder's two fast paths match the tokenizer's own output.
_PLAIN_PROBES = ["a", "the", "unbelievably", string.ascii_lowercase * 5]
_SPACING_PROBE = " It's one,  (two)\tTHREE\r\n4 56 e \u0301 ß.\v\f! "


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    max_length: int = 2048,
    end_id: int = 0,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and return its pieces as ``(doc_id, piece, start, length, ids)``.

    Only documents longer than ``max_length`` are split, into pieces of that length plus a remainder. ``start`` is
    the piece's token offset in the document, and ``ids`` holds its token ids as little-endian unsigned 32-bit
    integers. ``tokenizer_file`` is a ``tokenizers`` library file in ``tokenizer_dir``, which defaults to
    ``$TOKENIZER_DIR``. It is read on the driver and broadcast to the executors.

    A null or empty text produces only the end id. Each row is processed independently, including duplicates and
    rows with null ids. Empty input returns no rows, and other columns are ignored.
    """
    if max_length < 1:
        raise ValueError("a piece holds at least one token")
    definition = Path(
        tokenizer_dir or os.environ.get("TOKENIZER_DIR", ""), tokenizer_file
    ).read_text(encoding="utf-8")
    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    tokenize = partial(
        _tokenize_and_split,
        docs.sparkSession.sparkContext.broadcast({"definition": definition}),
        max_length,
        end_id,
    )
    return texts.mapInArrow(
        tokenize, "doc_id long, piece int, start long, length long, ids binary"
    )


class _Encoder:
    """Encodes batches of texts. If the tokenizer discards whitespace, token ids are cached per word."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = self._ids(_SPACING_PROBE) == list(
            chain.from_iterable(map(self._ids, _SPACING_PROBE.split()))
        )
        self._keeps_plain_words = self._model_ids(_PLAIN_PROBES) == list(
            map(self._ids, _PLAIN_PROBES)
        )
        self._divider_ids = self._ids(_WORD_SEPARATOR)
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], _ID_LIST_TYPE)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the per-text offsets."""
        if not self._by_word:
            ids_per_text = pa.array(map(self._ids, texts.to_pylist()), _ID_LIST_TYPE)
            return ids_per_text.values.to_numpy(), ids_per_text.offsets.to_numpy()
        words = split_words(texts)
        encoded = words.values.dictionary_encode()
        cache_indices = self._remember(encoded.dictionary)
        ids_per_word = self._word_ids.take(cache_indices).take(encoded.indices)
        return (
            ids_per_word.values.to_numpy(),
            ids_per_word.offsets.to_numpy()[words.offsets],
        )

    def _remember(self, distinct_words: pa.Array) -> np.ndarray:
        """Encode and cache any uncached words, and return the cache index of each word."""
        if len(self._words) > _MAX_CACHED_WORDS:
            # Evict the newest entries, since common words tend to be cached first.
            retained = slice(_MAX_CACHED_WORDS // 2)
            self._words, self._word_ids = (
                self._words[retained],
                self._word_ids[retained],
            )
        # Build the hash table from the batch's words, the much smaller side. An extra last slot absorbs unmatched entries.
        cache_indices = np.full(len(distinct_words) + 1, -1)
        cache_indices[pc.index_in(self._words, distinct_words).fill_null(-1)] = (
            np.arange(len(self._words))
        )
        cache_indices = cache_indices[:-1]
        is_plain = (
            np.array(
                pc.and_(
                    pc.ascii_is_alpha(distinct_words), pc.ascii_is_lower(distinct_words)
                )
            )
            & self._keeps_plain_words
        )
        for mask, encode in [
            (is_plain, self._model_ids),
            (~is_plain, self._ids_of_words),
        ]:
            is_cache_miss = mask & (cache_indices < 0)
            new_words = distinct_words.filter(is_cache_miss)
            cache_indices[is_cache_miss] = len(self._words) + np.arange(len(new_words))
            words = new_words.to_numpy(zero_copy_only=False).tolist()
            chunks = [
                words[start : start + _WORDS_PER_CALL]
                for start in range(0, len(words), _WORDS_PER_CALL)
            ]
            self._words = pa.concat_arrays([self._words, new_words])
            self._word_ids = pa.concat_arrays(
                [
                    self._word_ids,
                    *(pa.array(encode(chunk), _ID_LIST_TYPE) for chunk in chunks),
                ]
            )
        # Arrow's memory pool would otherwise retain the buffers of the arrays that were just replaced.
        pa.default_memory_pool().release_unused()
        return cache_indices

    def _model_ids(self, words: list[str]) -> list[list[int]]:
        """Encode a-z words directly with the model, since they need no normalization or pre-tokenization."""
        tokenize = self._tokenizer.model.tokenize
        return [[token.id for token in tokenize(word)] for word in words]

    def _ids_of_words(self, words: list[str]) -> pa.ListArray:
        """Encode all words in one call, with a separator after each. Fall back to one call per word if ambiguous."""
        ids = np.array(self._ids(f" {_WORD_SEPARATOR} ".join([*words, ""])), np.uint32)
        if len(self._divider_ids) == 1:
            separator_indices = np.flatnonzero(ids == self._divider_ids[0])
            if len(separator_indices) == len(words):
                offsets = np.append(0, separator_indices - np.arange(len(words)))
                return pa.ListArray.from_arrays(
                    offsets, np.delete(ids, separator_indices)
                )
        return pa.array(map(self._ids, words), _ID_LIST_TYPE)

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


def _tokenize_and_split(
    shared: Broadcast, max_length: int, end_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    # Workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
    if "encoder" not in shared.value:
        shared.value["encoder"] = _Encoder(shared.value["definition"])
    for docs in split_batches(batches, _TOKENIZER_BATCH_BYTES):
        ids, offsets = shared.value["encoder"].encode(docs["text"])
        ids = np.insert(ids.astype(ID_TYPE), offsets[1:], end_id)
        n_tokens = np.diff(offsets).astype(np.int64) + 1
        n_pieces = -(-n_tokens // max_length)
        doc_indices = parent_indices(lengths_to_offsets(n_pieces))
        piece_indices = concat_ranges(np.zeros_like(n_pieces), n_pieces)
        lengths = np.minimum(
            n_tokens[doc_indices] - piece_indices * max_length, max_length
        )
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * max_length,
                "length": lengths,
                "ids": to_binary(ids, lengths_to_offsets(lengths)),
            }
        )
