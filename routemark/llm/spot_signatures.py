"""Fingerprint documents with spot signatures and match them by Jaccard similarity (Theobald et al., 2008).

A signature is an anchor (a common word) plus the chain of content words that follows it. Anchors are frequent in
prose and rare in menus, tables and advertisements, so a fingerprint mostly reflects a page's prose. The less prose
a text has, the more of its other words also start chains, so that the fingerprint still covers the whole text.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    md5,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from routemark.functions.columns import evaluate_once
from routemark.llm.arrays import (
    RollingHash,
    lengths_to_offsets,
    combine_hashes,
    mix_hashes,
    factorize,
    parent_indices,
    concat_ranges,
)
from routemark.llm.frames import corpus_steps
from routemark.llm.groups import with_component_ids, with_roots
from routemark.llm.text import (
    Terms,
    lowercase_code_points,
    filter_words,
    map_texts,
    split_words,
)
from routemark.operators.bloom import with_may_match
from routemark.operators.components import connected_components
from routemark.operators.skew import skew_join
from routemark.session import materialize, materialize_counting, release

# Tolerance on pruning bounds, so that rounding errors can't drop a pair that is exactly at the threshold.
_SLACK = 1e-9
# A text is under-anchored if it has fewer than one anchor per this many words.
_WORDS_PER_ANCHOR = 8
# Minimum fraction of the under-anchored texts that must contain a word for it to count as common.
_MIN_SHARE_OF_TEXTS = 0.01
# Maximum number of candidate words, per batch and for the corpus. Affects performance, not the selected anchors.
_MAX_LEADERS = 4096
# Caps the Bloom filter that flags possible duplicate texts at 4 MB.
_FILTER_WORDS = 1 << 19
_WORD_COUNTS = "word string, n_texts long, n_uses long"


@dataclass(frozen=True)
class SpotSignatureConfig:
    """Signature extraction settings. Fingerprints are comparable only if built with the same config.

    A chain starts after each of the ``anchors`` and at the start of a text. It takes every ``distance``-th
    non-anchor word until it has ``chain_length`` words or the text ends.

    A spot is a content word directly after an anchor. A text is expected to have one per ``max_gap`` words. If a
    fraction of those is missing, the same fraction of all its words, sampled by hash, start fallback chains that
    don't skip anchors. In a text with no spots, every word starts one. A gap of more than ``max_gap`` words between
    spots is also hashed as one signature, so a menu next to enough prose has little weight but changes to it are
    still detected.
    """

    anchors: tuple[str, ...]
    chain_length: int = 2
    distance: int = 1
    max_gap: int = 16


def select_anchor_words(docs: DataFrame, n_words: int = 64) -> tuple[str, ...]:
    """Select the common words of the corpus's languages, lowercased, to use as anchors.

    Each pass selects the top ``n_words`` by document frequency, counting duplicate texts once. Ties are broken by
    total occurrences, then lexicographically. The next pass repeats this on the texts that are still under-anchored,
    until a pass resolves too few of them. See ``SpotSignatureConfig`` for how the remaining texts are fingerprinted.
    """
    vocabulary_col = map_texts(
        _build_vocabularies, "text", "struct<words: string, counts: array<int>>"
    )
    with corpus_steps(docs.sparkSession):
        vocabularies = _deduplicate_vocabularies(
            docs.select(evaluate_once(vocabulary_col).alias("own")).select("own.*")
        )
        under_anchored = vocabularies.withColumn("n_anchors", lit(0).cast("long"))
        anchors, n_under_anchored, min_doc_freq = (), under_anchored.count(), 1
        while n_under_anchored >= min_doc_freq and (
            added := _find_top_words(under_anchored, n_words, min_doc_freq)
        ):
            anchors += added
            previous, n_previous = under_anchored, n_under_anchored
            remaining = previous.mapInArrow(
                partial(_filter_under_anchored, added), previous.schema
            )
            under_anchored, n_under_anchored = materialize_counting(
                remaining, "vocabularies", lit(True)
            )
            release(previous)
            if n_previous - n_under_anchored < min_doc_freq:
                break
            min_doc_freq = max(2, _MIN_SHARE_OF_TEXTS * n_under_anchored)
    return anchors


def extract_signatures(text: Column | str, spots: SpotSignatureConfig) -> Column:
    """Return a text's fingerprint: the distinct 64-bit hashes of its signatures, in ascending order.

    Words are case-insensitive alphanumeric runs. A text with no content words gets a signature built from all its
    words, so a fingerprint is never empty. Null and empty texts have the same fingerprint.
    """
    return map_texts(partial(_compute_signatures, spots), text, "array<long>")


def fingerprint_documents(docs: DataFrame, spots: SpotSignatureConfig) -> DataFrame:
    """Return ``(doc_id, signatures)`` for each row, based only on its full text; see ``extract_signatures``.

    Null and duplicate ids are allowed, empty input returns no rows, and other columns are ignored.
    """
    return docs.select(
        "doc_id", evaluate_once(extract_signatures("text", spots)).alias("signatures")
    )


def jaccard_similarity(
    left: Column | str, right: Column | str, min_similarity: float = 0.0
) -> Column:
    """Return the Jaccard similarity of two fingerprints, or 0 if their sizes alone put it below ``min_similarity``."""
    sizes = size(left), size(right)
    intersection_size = array(size(array_intersect(left, right)))
    jaccard = transform(
        intersection_size, lambda overlap: overlap / (sum(sizes) - overlap)
    )[0]
    return when(least(*sizes) / greatest(*sizes) >= min_similarity, jaccard).otherwise(
        0.0
    )


def find_matching_groups(
    docs: DataFrame, spots: SpotSignatureConfig, threshold: float = 0.8
) -> DataFrame:
    """Group near-duplicate documents and return ``(doc_id, n_signatures, component_id)``.

    Two documents match if their ``jaccard_similarity`` is at least ``threshold``. ``component_id`` is the smallest
    id in a connected component of matches. Identical fingerprints are deduplicated first. Candidate pairs come from
    the posting lists of each set's rarest signatures, partitioned by set size, which misses no matches. Members of
    a list are first compared with its centre. After that only members that are still in different components are
    compared, so a large group of near-duplicates never generates all its pairs.

    Texts with no words match each other. Duplicate rows each get the same result, and a component whose ids are all
    null has a null id. Empty input returns no rows, and other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0, and 1 at most")
    digest = unhex(md5(col("signatures").cast("string"))).alias("digest")
    with corpus_steps(docs.sparkSession) as materialize_result:
        fingerprints = materialize(
            fingerprint_documents(docs, spots).select("*", digest), "signatures"
        )
        distinct = fingerprints.select("digest", "signatures").dropDuplicates(
            ["digest"]
        )
        # A set's id is shuffled with each of its signatures, so use a surrogate key that is much smaller than the digest.
        sets = materialize(
            distinct.withColumn("print", monotonically_increasing_id()),
            "signature-sets",
        )
        index = materialize(_build_prefix_index(sets, threshold), "signature-index")
        initial_components = connected_components(
            _verified(_pairs_with_centre(index, threshold), sets, threshold)
        )
        grouped_index = materialize(
            with_roots(index, "print", initial_components), "grouped-index"
        )
        cross_edges = _verified(
            _pairs_across_groups(grouped_index, threshold), sets, threshold
        ).select("root", "other_root")
        doc_info = fingerprints.select(
            "doc_id", size("signatures").cast("long").alias("n_signatures"), "digest"
        )
        doc_info = skew_join(
            doc_info, sets.select("digest", "print"), ["digest"], "inner"
        ).drop("digest")
        doc_info = with_roots(doc_info, "print", initial_components).withColumnRenamed(
            "root", "first_root"
        )
        return materialize_result(
            with_component_ids(doc_info.drop("print"), "first_root", cross_edges).drop(
                "first_root"
            ),
            "groups",
        )


def _build_vocabularies(texts: pa.Array) -> pa.Array:
    """Return each text's distinct ``words``, joined by spaces, and their ``counts``."""
    code_points, offsets = lowercase_code_points(texts, str.isalnum)
    normalized = np.maximum(code_points, ord(" ")).tobytes().decode("utf-32-le")
    words = split_words(
        pa.array(
            [normalized[start:stop] for start, stop in pairwise(offsets)], pa.string()
        )
    )
    word_offsets = words.offsets.to_numpy()
    encoded = words.values.dictionary_encode()
    codes, first_indices = factorize(
        parent_indices(word_offsets) * len(encoded.dictionary)
        + encoded.indices.to_numpy()
    )
    offsets = np.searchsorted(first_indices, word_offsets)
    distinct_words = pc.binary_join(
        pa.ListArray.from_arrays(offsets, words.values.take(first_indices)), " "
    )
    counts = pa.ListArray.from_arrays(offsets, np.bincount(codes).astype(np.int32))
    return pa.StructArray.from_arrays([distinct_words, counts], ["words", "counts"])


def _deduplicate_vocabularies(vocabularies: DataFrame) -> DataFrame:
    """Drop duplicate vocabularies. Only rows whose hash may be duplicated are shuffled and compared in full."""
    hashed = materialize(
        vocabularies.withColumn("hash", xxhash64("words", "counts")), "vocabularies"
    )
    duplicate_hashes = materialize(
        hashed.groupBy("hash").count().filter("count > 1").select("hash"),
        "repeated-hashes",
    )
    flagged = with_may_match(hashed, duplicate_hashes, ["hash"], _FILTER_WORDS)
    deduplicated = materialize(
        flagged.filter("may_match").select("words", "counts").distinct(),
        "folded-copies",
    )
    return (
        flagged.filter("NOT may_match")
        .select("words", "counts")
        .unionByName(deduplicated)
    )


def _find_top_words(
    vocabularies: DataFrame, n_words: int, min_doc_freq: float
) -> tuple[str, ...]:
    """Return the exact top words by document frequency, shuffling the long tail only if it can't be pruned.

    A word's lower bound is the sum of its reported batch counts. Its upper bound is the sum of its leads plus the
    cutoffs of all batches. It is pruned if the upper bound is below ``min_doc_freq`` or below the lower bounds of
    ``n_words`` other words. The remaining candidates are recounted unless their two bounds are equal.
    """
    partial_counts = _sum_word_counts(
        vocabularies.mapInArrow(_count_batch_top_words, f"{_WORD_COUNTS}, lead long")
    )
    cutoff_row, *top_rows = partial_counts.orderBy(
        col("word").isNotNull(), desc("lead")
    ).take(1 + _MAX_LEADERS)
    lower_bounds = sorted((row.n_texts for row in top_rows), reverse=True)
    required_lead = (
        max([min_doc_freq, *lower_bounds[n_words - 1 : n_words]]) - cutoff_row.n_texts
    )
    max_omitted_lead = top_rows[-1].lead if len(top_rows) == _MAX_LEADERS else 0
    if max_omitted_lead >= required_lead:
        return _recount_top_words(vocabularies, n_words, min_doc_freq)
    candidates = [row for row in top_rows if row.lead >= required_lead]
    if any(row.n_texts < row.lead + cutoff_row.n_texts for row in candidates):
        return _recount_top_words(
            vocabularies, n_words, min_doc_freq, only=[row.word for row in candidates]
        )
    ranked = sorted(candidates, key=lambda row: (-row.n_texts, -row.n_uses, row.word))
    return tuple(row.word for row in ranked[:n_words])


def _recount_top_words(
    vocabularies: DataFrame,
    n_words: int,
    min_doc_freq: float,
    only: list[str] | None = None,
) -> tuple[str, ...]:
    counts = vocabularies.mapInArrow(
        lambda batches: (_count_words(batch, only) for batch in batches), _WORD_COUNTS
    )
    common_words = _sum_word_counts(counts).filter(col("n_texts") >= min_doc_freq)
    return tuple(
        row.word
        for row in common_words.orderBy(desc("n_texts"), desc("n_uses"), "word").take(
            n_words
        )
    )


def _sum_word_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("word").agg(
        *[F.sum(name).alias(name) for name in counts.columns if name != "word"]
    )


def _count_batch_top_words(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the counts of each batch's most common words, with their margin over the batch cutoff as ``lead``.

    The cutoff is the highest document frequency of any omitted word. It is emitted as the ``n_texts`` of a null word.
    """
    for counts in map(_count_words, batches):
        doc_freqs = counts["n_texts"].to_numpy()
        cutoff = np.sort(doc_freqs)[:-_MAX_LEADERS].max(initial=0)
        top_words = counts.append_column("lead", pa.array(doc_freqs - cutoff)).filter(
            doc_freqs > cutoff
        )
        yield top_words
        yield pa.RecordBatch.from_pylist(
            [{"word": None, "n_texts": cutoff}], top_words.schema
        )


def _count_words(
    batch: pa.RecordBatch, only: list[str] | None = None
) -> pa.RecordBatch:
    words = split_words(batch["words"]).values
    counts = batch["counts"].flatten()
    if only is not None:
        is_selected = pc.is_in(words, pa.array(only))
        words = words.filter(is_selected)
        counts = counts.filter(is_selected)
    encoded = words.dictionary_encode()
    codes = encoded.indices.to_numpy()
    n_occurrences = np.bincount(codes, counts.to_numpy()).astype(np.int64)
    return pa.record_batch(
        {
            "word": encoded.dictionary,
            "n_texts": np.bincount(codes),
            "n_uses": n_occurrences,
        }
    )


def _filter_under_anchored(
    added: tuple[str, ...], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the vocabularies that are still under-anchored with the ``added`` anchors, with those words removed.

    A vocabulary containing most of the added anchors is also dropped. Otherwise near-duplicates of one long word
    list would dominate every pass.
    """
    for batch in batches:
        words, counts = (
            split_words(batch["words"]),
            batch["counts"].flatten().to_numpy(),
        )
        is_added = np.array(pc.is_in(words.values, pa.array(added)))
        n_words, n_distinct_added, n_added = (
            np.diff(lengths_to_offsets(values)[words.offsets])
            for values in (counts, is_added, counts * is_added)
        )
        n_previous = batch["n_anchors"].to_numpy()
        remaining_words = filter_words(words, ~is_added)
        is_under_anchored = (
            n_previous + n_added < (n_previous + n_words) // _WORDS_PER_ANCHOR
        )
        columns = {
            "words": pc.binary_join(remaining_words, " "),
            "counts": pa.ListArray.from_arrays(
                remaining_words.offsets, counts[~is_added]
            ),
            "n_anchors": n_previous + n_added,
        }
        yield pa.record_batch(columns).filter(
            is_under_anchored & (2 * n_distinct_added <= len(added))
        )


def _build_prefix_index(sets: DataFrame, threshold: float) -> DataFrame:
    """Build the inverted index ``(list, print, size, n_left)`` for prefix filtering.

    Signatures are ordered globally, rarest first, and ``n_left`` counts a set's signatures from the indexed one
    onwards. At the first signature that two matching sets share, at least a ``threshold`` fraction of each set
    remains. Their sizes are also within that factor, so the smaller set is in the same size partition as the larger
    one or the partition below. Each set is therefore indexed in both.
    """
    entries = sets.select(
        "print",
        size("signatures").alias("size"),
        explode("signatures").alias("signature"),
    )
    shared_signatures = materialize(
        entries.groupBy("signature").count().filter("count > 1"), "shared-signatures"
    )
    by_frequency_desc = sort_array(
        collect_list(struct("count", "signature")), asc=False
    )["signature"]
    # The number of shared signatures grows with the corpus, so never broadcast them.
    with_counts = skew_join(
        entries, shared_signatures.hint("shuffle_hash"), ["signature"], "inner"
    )
    ordered = with_counts.groupBy("print", "size").agg(by_frequency_desc.alias("all"))
    with_positions = ordered.select("print", "size", posexplode("all")).withColumn(
        "n_left", col("pos") + 1
    )
    size_partition = floor(log("size") / (math.log(1 / threshold) + 1000 * _SLACK))
    list_keys = explode(
        array(xxhash64("col", size_partition), xxhash64("col", size_partition - 1))
    ).alias("list")
    prefixes = with_positions.filter(
        col("n_left") >= (threshold - _SLACK) * col("size")
    )
    return prefixes.select(list_keys, "print", "size", "n_left")


def _pairs_with_centre(index: DataFrame, threshold: float) -> DataFrame:
    """Generate candidate pairs between each posting list's members and its centre.

    The centre has the smallest fraction of rarer signatures. Among near-duplicates, it is the least edited one.
    """
    member = struct(
        (col("n_left") / col("size")).alias("share"), "print", "size", "n_left"
    )
    centres = index.groupBy("list").agg(
        F.max(member).alias("other"), count("*").alias("n_members")
    )
    centres = materialize(centres.filter("n_members > 1").drop("n_members"), "centres")
    pairs = (
        skew_join(index, centres, ["list"], "inner")
        .filter("print != other.print")
        .filter(_passes_positional_filter(threshold))
    )
    return pairs.select("print", col("other.print").alias("other_print"))


def _pairs_across_groups(grouped_index: DataFrame, threshold: float) -> DataFrame:
    """Generate candidate pairs that share a posting list but are not yet in the same component.

    At least one side of each pair is outside the list's largest component.
    """
    group_sizes = grouped_index.groupBy("list", "root").count().groupBy("list")
    mixed_lists = group_sizes.agg(
        F.max(struct("count", "root"))["root"].alias("largest"),
        count("*").alias("n_groups"),
    )
    mixed_lists = materialize(mixed_lists.filter("n_groups > 1"), "mixed-lists")
    members = materialize(
        skew_join(grouped_index, mixed_lists, ["list"], "inner"), "mixed-members"
    )
    other_member = struct("print", "root", "size", "n_left").alias("other")
    minority_members = members.filter("root != largest").select("list", other_member)
    pairs = skew_join(members, minority_members, ["list"], "inner")
    is_canonical_pair = (col("root") == col("largest")) | (
        col("root") < col("other.root")
    )
    other_cols = col("other.print").alias("other_print"), col("other.root").alias(
        "other_root"
    )
    return pairs.filter(
        is_canonical_pair & _passes_positional_filter(threshold)
    ).select("print", "root", *other_cols)


def _passes_positional_filter(threshold: float) -> Column:
    """Check that both sets have enough signatures left to match, assuming this is their first shared signature."""
    min_overlap = (threshold / (1 + threshold) - _SLACK) * (
        col("size") + col("other.size")
    )
    return least("n_left", "other.n_left") >= min_overlap


def _verified(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Return the distinct pairs that meet the threshold. One join fetches both sides, so ``sets`` is shuffled once."""
    set_ids = explode(array("print", "other_print")).alias("print")
    candidates = materialize(pairs.distinct(), "candidates").select(
        struct(*pairs.columns).alias("pair"), set_ids
    )
    joined = skew_join(candidates, sets, ["print"], "inner")
    by_pair = joined.groupBy("pair").agg(collect_list("signatures").alias("both"))
    pair_sets = col("both")
    return by_pair.filter(
        jaccard_similarity(pair_sets[0], pair_sets[1], threshold) >= threshold
    ).select("pair.*")


def _compute_signatures(spots: SpotSignatureConfig, texts: pa.Array) -> pa.Array:
    terms = Terms(texts)
    words = terms.hashes()
    is_anchor = np.array(
        pc.is_in(words, pa.array(Terms(pa.array([" ".join(spots.anchors)])).hashes()))
    )
    anchor_indices = np.flatnonzero(is_anchor)
    content_indices = np.flatnonzero(~is_anchor)
    content_words = np.append(words[content_indices], np.uint64(0))
    content_offsets = np.searchsorted(content_indices, terms.bounds)

    # The start of each text acts as a virtual anchor. These entries come before the real anchors.
    text_indices = np.concatenate(
        [np.arange(len(texts)), parent_indices(terms.bounds)[anchor_indices]]
    )
    anchor_hashes = np.concatenate(
        [np.zeros(len(texts), np.uint64), words[anchor_indices]]
    )
    starts = (
        np.concatenate(
            [content_offsets[:-1], anchor_indices - np.arange(len(anchor_indices))]
        )
        + spots.distance
        - 1
    )
    chain_positions = [
        starts + spots.distance * step for step in range(spots.chain_length)
    ]
    stops = content_offsets[text_indices + 1]
    hashes = mix_hashes(
        combine_hashes(
            0,
            anchor_hashes,
            *[content_words[np.where(pos < stops, pos, -1)] for pos in chain_positions],
        )
    )

    is_valid = starts < stops
    chainless = np.flatnonzero(~is_valid[: len(texts)])
    hashes[chainless], is_valid[chainless] = (
        RollingHash(words)(terms.bounds[chainless], terms.bounds[chainless + 1]),
        True,
    )
    parts = [
        (text_indices[is_valid], hashes[is_valid]),
        *_compute_gap_signatures(spots, words, terms.bounds, is_anchor),
    ]
    text_indices, hashes = map(np.concatenate, zip(*parts))
    hashes = hashes.view(np.int64)
    order = np.lexsort((hashes, text_indices))
    text_indices = text_indices[order]
    hashes = hashes[order]
    is_first = np.append(True, (np.diff(text_indices) != 0) | (np.diff(hashes) != 0))
    return pa.ListArray.from_arrays(
        np.searchsorted(text_indices[is_first], np.arange(len(texts) + 1)),
        hashes[is_first],
    )


def _compute_gap_signatures(
    spots: SpotSignatureConfig,
    words: np.ndarray,
    offsets: np.ndarray,
    is_anchor: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield text indices and hashes for long gaps between spots, then for fallback chains that replace missing spots."""
    text_indices, lengths = parent_indices(offsets), np.diff(offsets)
    spot_indices = (
        np.flatnonzero(
            is_anchor[:-1] & ~is_anchor[1:] & (text_indices[:-1] == text_indices[1:])
        )
        + 1
    )
    boundaries = np.sort(np.concatenate([offsets, spot_indices]), kind="stable")
    long_gaps = np.flatnonzero(np.diff(boundaries) > spots.max_gap)
    yield text_indices[boundaries[long_gaps]], RollingHash(words)(
        boundaries[long_gaps], boundaries[long_gaps + 1]
    )

    missing_fraction = 1 - spots.max_gap * np.diff(
        np.searchsorted(spot_indices, offsets)
    ) / np.maximum(lengths, 1)
    starts = concat_ranges(
        offsets[:-1][missing_fraction > 0], lengths[missing_fraction > 0]
    )
    text_indices, padded = text_indices[starts], np.append(words, np.uint64(0))
    chain_positions = [
        starts + spots.distance * step for step in range(spots.chain_length + 1)
    ]
    hashes = mix_hashes(
        combine_hashes(
            1,
            *[
                padded[np.where(pos < offsets[text_indices + 1], pos, -1)]
                for pos in chain_positions
            ],
        )
    )
    is_sampled = hashes / 2.0**64 <= missing_fraction[text_indices]
    yield text_indices[is_sampled], hashes[is_sampled]
