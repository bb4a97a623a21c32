"""Find benchmark passages in training documents using spaced seeds, tolerating word substitutions.

A seed hashes the words at the 1 positions of a mask, so a substitution at a 0 position leaves it unchanged.
Document seeds are joined to benchmark seeds, and each candidate is verified by comparing the surrounding words.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    shiftrightunsigned,
    sort_array,
    when,
)

from routemark.llm.arrays import combine_hashes, parent_indices
from routemark.llm.frames import corpus_steps, document_key
from routemark.llm.spans import merge_spans, span, total_length
from routemark.llm.text import Terms, split_batches, sanitize_text
from routemark.session import materialize

# Caps the Bloom filter at 64 MB. If a benchmark saturates it, the only effect is that more seeds reach the join.
_MAX_FILTER_ADDRESS_BITS = 23
# Padding for both ends of a text. Each side of the join uses a different value so that padding never matches.
_DOCUMENT_PADDING, _BENCHMARK_PADDING = 0, 1


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as a span of up to ``window`` aligned words, at least ``min_matches`` of which match.

    A benchmark item of up to ``min_matches`` words may have one substitution if it has at least
    ``min_edited_words``, and must otherwise match exactly. Items shorter than ``min_item_words`` are skipped as
    phrases that could occur in any text; set it to 1 to search for every item. The masks are validated to be
    lossless: wherever the substitutions fall in a window, some placement of a mask avoids them all.
    """

    window: int = 13
    min_matches: int = 10
    masks: tuple[str, ...] = (
        "111111",
        "11110011",
        "101010111",
        "1101001011",
        "110010001011",
    )
    min_edited_words: int = 8
    min_item_words: int = 5

    def __post_init__(self):
        if not 0 < self.min_matches <= self.window <= 31:
            raise ValueError(
                "a window has 1 to 31 words, and min_matches of them must agree"
            )
        if not all(
            mask.strip("0") == mask and 0 < len(mask) <= self.window
            for mask in self.masks
        ):
            raise ValueError(
                "a mask starts and ends with a 1, and fits into the window"
            )
        if self.min_item_words < 1 or self.min_edited_words < 2:
            raise ValueError("at least one word of an item must agree")
        shifted_masks = [
            int(mask, 2) << shift
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatch_bits in combinations(
            [1 << position for position in range(self.window)],
            self.window - self.min_matches,
        ):
            if all(shifted_mask & sum(mismatch_bits) for shifted_mask in shifted_masks):
                raise ValueError(
                    f"no mask finds a window with these words replaced: {sum(mismatch_bits):0{self.window}b}"
                )

    @property
    def lead(self) -> int:
        """The maximum offset of a seed, in words, from the start of a window that contains it."""
        short_item_offsets = [
            n - len(mask)
            for n in range(self.min_matches + 1)
            for mask in self.masks_for(n)
        ]
        return max([self.window - min(map(len, self.masks)), *short_item_offsets])

    def n_needed(self, n_words: int) -> int:
        """Return the number of matching words required for an overlap with an item of ``n_words``."""
        allows_mismatch = (
            n_words >= self.min_edited_words and self.min_matches < self.window
        )
        return min(n_words - allows_mismatch, self.min_matches)

    def masks_for(self, n_words: int) -> tuple[str, ...]:
        """Return lossless masks for an item of ``n_words``. One substitution leaves half of a short item intact."""
        if n_words > self.min_matches:
            return self.masks
        if n_words < min(self.min_item_words, self.min_matches):
            return ()
        return ("1" * (n_words if self.n_needed(n_words) == n_words else n_words // 2),)


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return ``(doc_id, contaminated, item_id, n_overlap_words, overlaps)`` for each document.

    ``benchmark`` has an ``item_id`` and a ``text``, and may be of any size. Words are case-insensitive runs of
    letters and digits. ``overlaps`` holds the merged intervals of word positions covered by overlaps, each from its
    first matching word to its last. ``item_id`` is the minimum id among the matched items, or null.

    Null, empty and very short texts never match, on either side. Duplicate rows and rows with null or duplicate
    ids are each evaluated on their own text. An empty benchmark leaves every document uncontaminated, empty
    ``docs`` produce an empty result, and other columns are ignored.
    """
    contaminated = _find_contaminated(docs, benchmark, rule)
    overlaps = coalesce("overlaps", array())
    joined = docs.select(document_key().alias("owner")).join(
        contaminated, "owner", "left"
    )
    return joined.select(
        "owner.doc_id",
        col("overlaps").isNotNull().alias("contaminated"),
        "item_id",
        total_length(overlaps).alias("n_overlap_words"),
        overlaps.alias("overlaps"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return the rows in which ``find_benchmark_overlaps`` finds no overlap, preserving all columns."""
    contaminated = _find_contaminated(docs, benchmark, rule).select("owner")
    return docs.join(contaminated, document_key() == contaminated["owner"], "left_anti")


def _find_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Return ``(owner, item_id, overlaps)`` per contaminated document, where ``owner`` is its ``document_key``."""
    with corpus_steps(docs.sparkSession) as save_result:
        benchmark_seeds = _extract_seeds(
            benchmark, col("item_id"), rule, _BENCHMARK_PADDING
        )
        benchmark_seeds = benchmark_seeds.groupBy(
            "seed", "mask", col("context").alias("expected"), "n_needed"
        )
        benchmark_seeds = materialize(
            benchmark_seeds.agg(F.min("owner").alias("item_id")), "benchmark-seeds"
        )
        masks = [
            f"{row.mask:b}"
            for row in benchmark_seeds.select("mask").distinct().collect()
        ]
        doc_seeds = _extract_seeds(
            docs,
            document_key(),
            rule,
            _DOCUMENT_PADDING,
            masks,
            _build_bloom_filter(benchmark_seeds),
        )
        # The materialized side has no trailing aggregation, so adaptive execution can split skewed seed partitions.
        candidates = doc_seeds.drop("mask", "n_needed").join(benchmark_seeds, "seed")
        overlaps = _verified(candidates, rule).groupBy("owner")
        merged = merge_spans(sort_array(col("overlaps"))).alias("overlaps")
        overlaps = overlaps.agg(
            F.min("item_id").alias("item_id"), collect_set("overlap").alias("overlaps")
        )
        return save_result(overlaps.select("owner", "item_id", merged), "overlaps")


def _verified(candidates: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return the candidates that lie in an overlap, with its span. Matching context words are encoded as a bitmask."""
    positions = range(rule.lead + rule.window)
    match_bits_sql = " | ".join(
        f"IF(context[{i}] = expected[{i}], {1 << i}L, 0L)" for i in positions
    )
    windows = [
        col("agreeing").bitwiseAND((2**rule.window - 1) << start)
        for start in range(rule.lead + 1)
    ]
    matching_windows = [
        when(bit_count(window) >= col("n_needed"), window).otherwise(0)
        for window in windows
    ]
    matches = candidates.withColumn("agreeing", explode(array(expr(match_bits_sql))))
    matches = matches.withColumn(
        "covered", reduce(Column.bitwiseOR, matching_windows)
    ).filter("covered != 0")
    context_start = col("position") - rule.lead
    covered = col("covered")
    overlap_span = span(
        context_start + bit_count(covered.bitwiseAND(-covered) - 1),
        context_start + F.length(F.bin(covered)),
    )
    return matches.select("owner", "item_id", overlap_span.alias("overlap"))


def _build_bloom_filter(benchmark_seeds: DataFrame) -> np.ndarray:
    """Build a Bloom filter of 64-bit words. A seed's high bits select a word, and its low bits set three bits in it."""
    address_bits = min(
        benchmark_seeds.count().bit_length() + 3, _MAX_FILTER_ADDRESS_BITS
    )
    bits = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    addresses, words = (
        benchmark_seeds.groupBy(shiftrightunsigned("seed", 64 - address_bits))
        .agg(bit_or(bits))
        .toArrow()
    )
    bloom = np.zeros(1 << address_bits, np.int64)
    bloom[addresses.to_numpy()] = words.to_numpy()
    return bloom.view(np.uint64)


def _probe_bloom_filter(bloom: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    words = bloom[(seeds >> (65 - len(bloom).bit_length())).view(np.int64)]
    indices = np.flatnonzero(words)
    for shift in (0, 6, 12):
        indices = indices[(words[indices] >> ((seeds[indices] >> shift) & 63)) & 1 == 1]
    return indices


def _extract_seeds(
    texts: DataFrame,
    owner: Column,
    rule: OverlapRule,
    padding: int,
    masks: list[str] | None = None,
    bloom: np.ndarray | None = None,
) -> DataFrame:
    """Return each seed with its word position and 32-bit context word hashes, filtered by ``bloom`` if given.

    ``n_needed`` and the default ``masks`` for each text are those of a benchmark item of the same length.
    """
    keyed_texts = texts.select(owner.alias("owner"), sanitize_text().alias("text"))
    schema = f"owner {dict(keyed_texts.dtypes)['owner']}, seed long, mask int, position int, n_needed int, context array<int>"
    return keyed_texts.mapInArrow(
        partial(_hash_seeds, rule, padding, masks, bloom), schema
    )


def _hash_seeds(
    rule: OverlapRule,
    padding: int,
    masks: list[str] | None,
    bloom: np.ndarray | None,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    context_offsets = np.arange(-rule.lead, rule.window)
    # Longer word counts are clamped to the last length in this range.
    lengths = range(rule.min_matches + 2)
    n_needed = np.array([rule.n_needed(length) for length in lengths], np.int32)
    masks_by_length = [
        rule.masks_for(length) if masks is None else masks for length in lengths
    ]
    for batch in split_batches(batches):
        terms = Terms(batch["text"])
        word_to_text = parent_indices(terms.bounds)
        n_words = np.minimum(np.diff(terms.bounds), lengths[-1])
        text_starts = terms.bounds + rule.window * np.arange(1, len(batch) + 2)
        padded_hashes = np.full(text_starts[-1], padding, np.uint64)
        padded_hashes[
            np.arange(len(word_to_text)) + rule.window * (word_to_text + 1)
        ] = terms.hashes()
        for mask in sorted(set().union(*masks_by_length)):
            columns = [
                padded_hashes[i : i - rule.window]
                for i, digit in enumerate(mask)
                if digit == "1"
            ]
            seeds = combine_hashes(int(mask, 2), *columns)
            positions = (
                np.arange(len(seeds))
                if bloom is None
                else _probe_bloom_filter(bloom, seeds)
            )
            positions = positions[
                (columns[0][positions] != padding) & (columns[-1][positions] != padding)
            ]
            text_indices = np.searchsorted(text_starts, positions, side="right") - 1
            uses_mask = np.array(
                [mask in length_masks for length_masks in masks_by_length]
            )[n_words[text_indices]]
            positions = positions[uses_mask]
            text_indices = text_indices[uses_mask]
            contexts = padded_hashes[positions[:, np.newaxis] + context_offsets].astype(
                np.int32
            )
            yield pa.record_batch(
                {
                    "owner": batch["owner"].take(text_indices),
                    "seed": seeds[positions].view(np.int64),
                    "mask": np.full(len(positions), int(mask, 2), np.int32),
                    "position": (positions - text_starts[text_indices]).astype(
                        np.int32
                    ),
                    "n_needed": n_needed[n_words[text_indices]],
                    "context": pa.ListArray.from_arrays(
                        np.arange(len(positions) + 1) * len(context_offsets),
                        contexts.ravel(),
                    ),
                }
            )
