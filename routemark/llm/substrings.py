"""Remove passages duplicated from earlier documents, using Rabin-Karp hashes of sliding word windows."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from routemark.llm.arrays import (
    PRIMARY_HASH_BASE,
    SECONDARY_HASH_BASE,
    RollingHash,
    mix_hashes,
    concat_ranges,
)
from routemark.llm.blocks import (
    BLOCK_BYTES,
    AggregateLookup,
    TextBlocks,
    KeyedValues,
    reduce_by_key,
)
from routemark.llm.frames import corpus_steps
from routemark.llm.text import filter_words, factorize_words, split_words, sanitize_text

_WINDOW_REDUCERS = (np.add, np.minimum)
_RESULT_SCHEMA = "doc_id long, n_words long, removed array<struct<start: long, end: long>>, text string"


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 13,
    min_count: int = 2,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove passages that appear in earlier documents and return ``(doc_id, n_words, removed, text)``.

    Texts are split on ASCII whitespace, without normalization. Every sequence of ``window`` consecutive words is
    counted across the corpus. A window is removed if it occurs at least ``min_count`` times and also appears in a
    document with a smaller ``doc_id``. ``removed`` holds the maximal intervals of word positions covered by those
    windows, and ``text`` holds the remaining words, joined by single spaces.

    Nothing is removed from texts shorter than a window, including null texts. Rows with the same ``doc_id`` are not
    deduplicated against each other, and null ids sort last. Empty input returns no rows; other columns are ignored.

    Windows are identified by a 64-bit hash within a bucket chosen by a second hash. The collision rate is about
    one window in 10**13, regardless of corpus size.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    with corpus_steps(docs.sparkSession) as materialize_result:
        blocks = TextBlocks(
            docs.select(col("doc_id").cast("long"), sanitize_text().alias("text")),
            block_bytes,
        )
        totals = blocks.total(
            lambda block: _Windows(block, window).distinct, _WINDOW_REDUCERS
        )
        return materialize_result(
            blocks.map(
                partial(_remove_block_passages, window, min_count),
                [totals],
                _RESULT_SCHEMA,
            ),
            "without-repeats",
        )


class _Windows:
    """A block's sliding windows, each with its start word offset, document id and index into the distinct windows."""

    def __init__(self, docs: pa.RecordBatch, length: int):
        self.words = split_words(docs["text"])
        self.bounds = self.words.offsets.to_numpy().astype(np.int64)
        windows_per_doc = np.maximum(np.diff(self.bounds) - length + 1, 0)
        self.starts = concat_ranges(self.bounds[:-1], windows_per_doc)
        self.doc_ids = np.repeat(
            docs["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy(), windows_per_doc
        )

        word_codes, vocabulary_hashes = factorize_words(self.words.values)
        word_hashes = vocabulary_hashes[word_codes]
        keys = RollingHash(word_hashes, PRIMARY_HASH_BASE)(
            self.starts, self.starts + length
        )
        values = np.column_stack([np.ones_like(self.doc_ids), self.doc_ids])
        self.numbers, first_indices, values = reduce_by_key(
            keys, values, _WINDOW_REDUCERS
        )
        bucket_hashes = mix_hashes(
            RollingHash(word_hashes, SECONDARY_HASH_BASE)(
                self.starts[first_indices], self.starts[first_indices] + length
            )
        )
        self.distinct = KeyedValues(keys[first_indices], bucket_hashes, values)


def _remove_block_passages(
    length: int, min_count: int, docs: pa.RecordBatch, answers: list[AggregateLookup]
) -> pa.Table:
    windows = _Windows(docs, length)
    counts, min_doc_ids = answers[0](windows.distinct).take(windows.numbers, axis=0).T
    duplicate_starts = windows.starts[
        (counts >= min_count) & (min_doc_ids < windows.doc_ids)
    ]
    coverage_deltas = np.zeros(windows.bounds[-1] + 1, np.int32)
    coverage_deltas[duplicate_starts] += 1
    coverage_deltas[duplicate_starts + length] -= 1
    is_covered = np.cumsum(coverage_deltas[:-1]) > 0
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_words": np.diff(windows.bounds),
            "removed": _covered_intervals(is_covered, windows.bounds),
            "text": pc.binary_join(filter_words(windows.words, ~is_covered), " "),
        }
    )


def _covered_intervals(is_covered: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Return each document's maximal runs of covered words. A sentinel after each document separates adjacent runs."""
    edges = np.flatnonzero(
        np.diff(np.insert(is_covered, offsets[1:], False), prepend=False)
    )
    padded_offsets = offsets + np.arange(len(offsets))
    interval_offsets = np.searchsorted(edges[0::2], padded_offsets)
    doc_starts = np.repeat(padded_offsets[:-1], np.diff(interval_offsets))
    intervals = pa.StructArray.from_arrays(
        [edges[0::2] - doc_starts, edges[1::2] - doc_starts], ["start", "end"]
    )
    return pa.ListArray.from_arrays(interval_offsets, intervals)
