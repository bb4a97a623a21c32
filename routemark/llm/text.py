"""Split Arrow batches of texts into words and characters, using vectorized operations instead of per-word loops."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from routemark.llm.arrays import (
    RollingHash,
    lengths_to_offsets,
    mix_hashes,
    run_offsets,
)

TEXT_BATCH_BYTES = 1 << 20


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace nulls with empty strings and repair invalid UTF-8, as every operator expects."""
    return make_valid_utf8(coalesce(text, lit("")))


def map_texts(
    func: Callable[[pa.Array], pa.Array], text: Column | str, return_type: str
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, in chunks of about one megabyte.

    Texts are sanitized in the Python worker, so if they come from another Arrow UDF, one worker runs both UDFs.
    """

    @arrow_udf(return_type)
    def map_texts_udf(texts: pa.Array) -> pa.Array:
        texts = _sanitize_text_array(texts)
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in _slices_by_bytes(texts, TEXT_BATCH_BYTES)]
        )

    return map_texts_udf((col(text) if isinstance(text, str) else text).cast("string"))


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = TEXT_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most roughly ``max_bytes`` of ``text``."""
    for batch in batches:
        for chunk in _slices_by_bytes(batch["text"], max_bytes):
            yield batch[chunk]


def _sanitize_text_array(texts: pa.Array) -> pa.Array:
    """Apply the equivalent of ``sanitize_text`` to an Arrow array."""
    texts = texts.fill_null("")
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        return pa.array(
            [
                text.decode(errors="replace")
                for text in texts.cast(pa.binary()).to_pylist()
            ]
        )
    return texts


def _slices_by_bytes(texts: pa.Array, max_bytes: int) -> list[slice]:
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)
    n_chunks = offsets[-1] // max_bytes + 1
    return [
        slice(*bounds)
        for bounds in pairwise(
            run_offsets(offsets[:-1] * n_chunks // offsets[-1]).tolist()
        )
    ]


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text into words on ASCII whitespace, dropping empty strings."""
    parts = pc.ascii_split_whitespace(texts.cast(pa.string()))
    return filter_words(parts, pc.binary_length(parts.values).to_numpy() > 0)


def filter_words(words: pa.ListArray, mask: np.ndarray) -> pa.ListArray:
    if mask.all():
        return words
    return pa.ListArray.from_arrays(
        lengths_to_offsets(mask)[words.offsets], words.values.filter(mask)
    )


def factorize_words(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's dictionary index and the 64-bit hashes of the distinct words."""
    encoded = words.dictionary_encode()
    distinct = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return encoded.indices.to_numpy(), np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )


def lowercase_code_points(
    texts: pa.Array, predicate: Callable[[str], bool]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated lowercase code points of all texts, and the per-text offsets.

    A 0 terminates each text and replaces characters that fail ``predicate``.
    """
    code_points = np.frombuffer(
        "\0".join([*texts.to_pylist(), ""]).encode("utf-32-le"), np.uint32
    ).astype(np.intp)
    is_present = np.bincount(code_points) > 0
    lowercase_map = np.zeros(len(is_present), np.uint32)
    lowercase_map[is_present] = [
        ord(char.lower()[0]) if predicate(char) else 0
        for char in map(chr, np.flatnonzero(is_present))
    ]
    return lowercase_map[code_points], lengths_to_offsets(
        pc.utf8_length(texts).to_numpy() + 1
    )


class Terms:
    """The lowercase alphanumeric runs in an array of texts, i.e. their words ignoring case and punctuation."""

    def __init__(self, texts: pa.Array):
        code_points, offsets = lowercase_code_points(texts, str.isalnum)
        edges = np.flatnonzero(np.diff(code_points != 0, prepend=False))
        self._starts = edges[0::2]
        self._stops = edges[1::2]
        self._rolling_hash = RollingHash(code_points)
        self.bounds = np.searchsorted(self._starts, offsets)

    def hashes(self, prefix_length: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each term, or of its first ``prefix_length`` characters."""
        stops = (
            self._stops
            if prefix_length is None
            else np.minimum(self._stops, self._starts + prefix_length)
        )
        return mix_hashes(self._rolling_hash(self._starts, stops))
