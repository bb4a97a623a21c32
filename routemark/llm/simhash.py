"""Group near-duplicates by SimHash, using a grid range join on the fingerprints' per-segment popcounts.

Each fingerprint is split into segments and embedded as a point whose coordinates are their popcounts. Flipping a
bit changes one coordinate by 1, so the Manhattan distance between points is a lower bound on the Hamming distance.

Points within Manhattan distance ``r`` differ along at most ``r`` axes. With the axes partitioned into groups, they
therefore share a unit cell in at least one of the grids that omit ``r`` groups. Points are compared only within
cells, where pairs are prefiltered by Manhattan distance and verified by Hamming distance. No match is missed.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)

from routemark.llm.arrays import (
    lengths_to_offsets,
    concat_bytes,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from routemark.llm.frames import corpus_steps, row_struct
from routemark.llm.groups import with_component_ids
from routemark.llm.text import map_texts, split_words
from routemark.session import materialize, materialize_counting

HASH_SEED = 42
POINTS_PER_BLOCK = 2048
# Approximate number of pair comparisons that cost as much as shuffling one row.
_PAIRS_PER_SHUFFLED_ROW = 300


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)``, labelling each connected component with its smallest id.

    Two documents are connected if their fingerprints differ in at most ``max_distance`` bits. Texts without words,
    including nulls, have fingerprint 0 and are matched like any other. Duplicate rows each get the same result. Rows
    with a null id are matched too; a component containing only such rows has a null id. Empty input returns no
    rows, and other columns are ignored.
    """
    with corpus_steps(docs.sparkSession) as materialize_result:
        fingerprints = materialize(
            docs.select(
                "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
            ),
            "prints",
        )
        distinct = materialize(
            fingerprints.select("fingerprint").distinct(), "distinct-prints"
        )
        return materialize_result(
            with_component_ids(
                fingerprints, "fingerprint", find_spanning_edges(distinct, max_distance)
            ),
            "groups",
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the document with the smallest id in each group from ``find_near_duplicate_groups``, with all columns.

    An id identifies one document. Among rows sharing an id, including null, only the one whose text sorts first is
    kept. If any of them is in a group with a smaller id, all of them are dropped.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    duplicate_ids = groups.filter(
        ~col("doc_id").eqNullSafe(col("component_id"))
    ).select(struct("doc_id").alias("id"))
    canonical_docs = docs.select(
        struct("doc_id").alias("id"), row_struct(docs).alias("row")
    ).join(duplicate_ids, "id", "left_anti")
    row_number = F.row_number().over(Window.partitionBy("id").orderBy("row.text"))
    return (
        canonical_docs.withColumn("place", row_number)
        .filter("place = 1")
        .select("row.*")
    )


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute a text's 64-bit SimHash: a bit is set if it is set in more than half of the shingles' XXH64 hashes.

    A shingle is ``shingle_words`` consecutive words (or all words if there are fewer), ASCII-lowercased and joined
    by single spaces. Every occurrence of a repeated shingle counts.
    """
    return map_texts(partial(_compute_fingerprints, shingle_words), text, "long")


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int = 4,
    segment_bits: int = 2,
    points_per_block: int = POINTS_PER_BLOCK,
) -> DataFrame:
    """Return edges between distinct fingerprints that form the same components as all pairs within ``max_distance``.

    Each cell emits a spanning forest instead of every pair, so a dense group of near-duplicates produces few rows.
    """
    if (
        64 % segment_bits
        or segment_bits > 32
        or not 0 <= max_distance <= 64 // segment_bits - 2
    ):
        raise ValueError(
            "segments must divide the 64 bits evenly, and number at least max_distance + 2"
        )
    points = fingerprints.select(
        "fingerprint", _popcount_embedding(segment_bits).alias("point")
    )
    grid_masks = _choose_grid_masks(fingerprints.count(), max_distance, segment_bits)
    cells = array(
        *[
            xxhash64(lit(mask), col("point").bitwiseAND(lit(mask)))
            for mask in grid_masks
        ]
    )
    cell_points = _split_skewed_cells(
        points.withColumn("cell", explode(cells)), points_per_block
    )
    sorted_points = cell_points.repartition("cell").sortWithinPartitions("cell")
    return sorted_points.mapInArrow(
        partial(_link_cells, max_distance), "fingerprint long, linked long"
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words = split_words(pc.ascii_lower(texts))
    buffer = concat_bytes(words.values, b" ").to_pybytes()
    byte_offsets = lengths_to_offsets(pc.binary_length(words.values).to_numpy() + 1)
    word_offsets = words.offsets.to_numpy()
    n_words = np.diff(word_offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    text_indices = parent_indices(lengths_to_offsets(n_shingles))
    starts = concat_ranges(word_offsets[:-1], n_shingles)
    stops = np.minimum(starts + shingle_words, word_offsets[1:][text_indices])
    shingles = zip(byte_offsets[starts].tolist(), (byte_offsets[stops] - 1).tolist())
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(buffer[start:stop], HASH_SEED)
            for start, stop in shingles
        ],
        "<u8",
    )

    byte_to_bits = (np.arange(256)[:, np.newaxis] >> np.arange(8)) & 1
    bit_counts = [
        np.bincount(256 * text_indices + byte, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    is_set = 2 * np.hstack(bit_counts) > n_shingles[:, np.newaxis]
    return pa.array(np.packbits(is_set, bitorder="little").view("<i8"))


def _popcount_embedding(segment_bits: int) -> Column:
    """Replace each segment with its popcount in unary. The Hamming distance between two encoded values equals
    the Manhattan distance between their points."""
    mask = 2**segment_bits - 1
    popcounts = {
        shift: f"bit_count(shiftright(fingerprint, {shift}) & {mask}L)"
        for shift in range(0, 64, segment_bits)
    }
    return expr(
        " | ".join(
            f"shiftleft(shiftleft(1L, {n_bits}) - 1, {shift})"
            for shift, n_bits in popcounts.items()
        )
    )


def _choose_grid_masks(
    n_points: int, max_distance: int, segment_bits: int
) -> list[int]:
    """Return each grid's axis bitmask, using the cheapest group count. More groups mean finer cells but more grids."""
    n_axes = 64 // segment_bits
    collision_prob = math.comb(2 * segment_bits, segment_bits) / 4**segment_bits

    def estimate_cost(n_groups: int) -> float:
        expected_cell_size = n_points * collision_prob ** (
            n_axes * (1 - max_distance / n_groups)
        )
        return math.comb(n_groups, max_distance) * (
            _PAIRS_PER_SHUFFLED_ROW + expected_cell_size / 2
        )

    n_groups = min(range(max_distance + 2, n_axes + 1), key=estimate_cost)
    axis_masks = [
        (2**segment_bits - 1) << shift for shift in range(0, 64, segment_bits)
    ]
    group_masks = [sum(axis_masks[i::n_groups]) for i in range(n_groups)]
    grid_masks = [
        sum(subset) for subset in combinations(group_masks, n_groups - max_distance)
    ]
    return np.array(grid_masks, np.uint64).view(np.int64).tolist()


def _split_skewed_cells(cell_points: DataFrame, points_per_block: int) -> DataFrame:
    """Hash the points of each skewed cell into blocks, and assign each pair of blocks its own cell."""
    cell_sizes = cell_points.groupBy("cell").agg(
        ceil(F.count("*") / points_per_block).alias("n_blocks")
    )
    skewed_cells, n_skewed = materialize_counting(
        cell_sizes.filter("n_blocks > 1"), "crowded-cells", lit(True)
    )
    if not n_skewed:
        return cell_points
    n_blocks = coalesce("n_blocks", lit(1))
    block = pmod(xxhash64("fingerprint"), n_blocks)
    other_blocks = transform(
        sequence(lit(1), greatest(n_blocks - 1, lit(1))),
        lambda offset: (block + offset) % n_blocks,
    )
    cells = transform(
        other_blocks,
        lambda other: xxhash64("cell", least(block, other), greatest(block, other)),
    )
    return cell_points.join(skewed_cells, "cell", "left").select(
        "fingerprint", "point", explode(cells).alias("cell")
    )


def _link_cells(
    max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    last_cell = []
    for batch in batches:
        rows = pa.concat_batches([*last_cell, batch])
        last_cell_start = run_offsets(rows["cell"].to_numpy())[-2]
        last_cell = [rows[last_cell_start:]]
        yield _spanning_forest(rows[:last_cell_start], max_distance)
    for rows in last_cell:
        yield _spanning_forest(rows, max_distance)


def _spanning_forest(rows: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Build a spanning forest per cell by comparing each row with later rows in its cell at increasing offsets."""
    fingerprints, points = (
        rows[name].to_numpy().view(np.uint64) for name in ("fingerprint", "point")
    )
    cell_offsets = run_offsets(rows["cell"].to_numpy())
    left = np.arange(len(rows))
    roots = np.arange(len(rows))
    n_following = np.repeat(cell_offsets[1:], np.diff(cell_offsets)) - left - 1
    for offset in count(1):
        left = left[n_following[left] >= offset]
        if not len(left):
            break
        candidates = left[
            np.bitwise_count(points[left] ^ points[left + offset]) <= max_distance
        ]
        matches = candidates[
            np.bitwise_count(
                fingerprints[candidates] ^ fingerprints[candidates + offset]
            )
            <= max_distance
        ]
        _union_trees(roots, matches, matches + offset)
    forest = pa.record_batch(
        {"fingerprint": rows["fingerprint"], "linked": rows["fingerprint"].take(roots)}
    )
    return forest.filter(roots != np.arange(len(rows)))


def _union_trees(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the union-find trees of each pair of rows in place, with full path compression."""
    while not np.array_equal(left := roots[left], right := roots[right]):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
