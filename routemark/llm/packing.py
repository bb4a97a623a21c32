"""Bin-pack token pieces into training sequences using an island-model grouping genetic algorithm.

Pieces are hash-partitioned into shards of a fixed target size, so the work per task does not grow with the corpus.
Each shard is solved by a ring of islands, which run as tasks that receive only the piece lengths. Between epochs,
a shuffle migrates each island's best packing to the next island.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from routemark.llm.arrays import lengths_to_offsets, parent_indices, run_offsets
from routemark.llm.bin_packing import Island
from routemark.llm.frames import corpus_steps, row_struct
from routemark.session import materialize, materialize_counting, shuffle_partitions

_ISLAND_SCHEMA = "shard long, island int, sizes array<int>, packings array<array<int>>"
_PLACEMENT_SCHEMA = "item long, sequence_id long, offset long, is_leftover boolean"


@dataclass(frozen=True)
class EvolutionConfig:
    """Search budget for the genetic algorithm. An island stops early once its best packing reaches the lower bound."""

    pieces_per_shard: int = 50_000
    n_islands: int = 4
    n_epochs: int = 3
    packings_per_island: int = 6
    children_per_epoch: int = 150
    seed: int = 0


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    evolution: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Pack pieces into sequences by ``length``, adding or overwriting the ``sequence_id`` and ``offset`` columns.

    A sequence holds at most ``capacity`` tokens, laid out contiguously from offset 0. Each row is a separate piece,
    including duplicates, and its other columns pass through. Pieces with a null or non-positive length get nulls,
    and a piece longer than ``capacity`` gets its own sequence. Empty input returns no rows.
    """
    input_df = pieces.drop("sequence_id", "offset")
    indexed = input_df.select(
        monotonically_increasing_id().alias("item"), row_struct(input_df).alias("piece")
    )
    length = col("piece.length")
    is_packable = coalesce((length > 0) & (length < capacity), lit(False))
    with corpus_steps(pieces.sparkSession) as materialize_result:
        materialized, n_items = materialize_counting(indexed, "pieces", is_packable)
        items = materialized.filter(is_packable).select(
            "item", length.cast("int").alias("size")
        )
        # Placements grow with the corpus, so never broadcast them. A shuffle hash join avoids sorting the wide rows.
        placements = _assign_to_sequences(items, n_items, capacity, evolution).hint(
            "shuffle_hash"
        )
        packed = materialized.filter(is_packable).join(placements, "item")
        standalone_cols = {
            "sequence_id": when(length > 0, col("item")),
            "offset": when(length > 0, lit(0).cast("long")),
        }
        result = packed.unionByName(
            materialized.filter(~is_packable).withColumns(standalone_cols)
        )
        return materialize_result(
            result.select("piece.*", "sequence_id", "offset"), "packed"
        )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return ``(sequence_id, length, ids, offsets)`` with each sequence's concatenated token ids and piece offsets."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    return (
        packed.filter(col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(
            F.sum("length").alias("length"),
            aggregate(
                sorted_pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
            ).alias("ids"),
            sorted_pieces["offset"].alias("offsets"),
        )
    )


def _assign_to_sequences(
    items: DataFrame, n_items: int, capacity: int, evolution: EvolutionConfig
) -> DataFrame:
    """Pack each shard, then repack the leftovers (items in each shard's least-filled sequence) across shards."""
    placements = _pack_shards(items, n_items, capacity, evolution)
    if n_items > evolution.pieces_per_shard:
        placements, n_leftovers = materialize_counting(
            placements, "places", col("is_leftover")
        )
        leftovers = items.join(placements.filter("is_leftover"), "item", "left_semi")
        placements = placements.filter("NOT is_leftover").union(
            _pack_shards(leftovers, n_leftovers, capacity, evolution)
        )
    return placements.drop("is_leftover")


def _pack_shards(
    items: DataFrame, n_items: int, capacity: int, evolution: EvolutionConfig
) -> DataFrame:
    n_shards = max(1, math.ceil(n_items / evolution.pieces_per_shard))
    n_partitions = min(
        n_shards * evolution.n_islands, shuffle_partitions(items.sparkSession)
    )
    shard_id = pmod(xxhash64("item"), lit(n_shards))
    members = sort_array(collect_list(struct("item", "size")))
    shards = items.groupBy(shard_id.alias("shard")).agg(
        members["item"].alias("items"), members["size"].alias("sizes")
    )
    shards = materialize(shards, "shards")

    def run_epoch(messages: DataFrame, epoch: int) -> DataFrame:
        # Repartition explicitly: the rows are few and small, so AQE would coalesce all islands into one task.
        islands = messages.repartition(n_partitions, "shard", "island").groupBy(
            "shard", "island"
        )
        return islands.applyInArrow(
            lambda group: evolve_island(group, epoch, capacity, evolution),
            _ISLAND_SCHEMA,
        )

    island_ids = explode(sequence(lit(0), lit(evolution.n_islands - 1))).alias("island")
    state = shards.select(
        "shard",
        island_ids,
        "sizes",
        array().cast("array<array<int>>").alias("packings"),
    )
    for epoch in range(evolution.n_epochs):
        state = run_epoch(state, epoch)
    elite = col("packings")[0]
    best = state.groupBy("shard").agg(
        F.min(struct(array_max(elite), elite.alias("bins")))["bins"].alias("bins")
    )
    return shards.join(best, "shard").mapInArrow(_compute_placements, _PLACEMENT_SCHEMA)


def evolve_island(
    messages: pa.Table, epoch: int, capacity: int, evolution: EvolutionConfig
) -> pa.Table:
    """Evolve an island for one epoch. Emit its population for itself and its best packing for the next island."""
    shard_id = messages["shard"][0].as_py()
    island_id = messages["island"][0].as_py()
    sizes = messages["sizes"].drop_null()[0].values.to_numpy()
    island = Island(sizes, capacity, [evolution.seed, shard_id, island_id, epoch])
    population = sorted(
        (packing.values.to_numpy() for row in messages["packings"] for packing in row),
        key=np.ndarray.tobytes,
    )
    population = population or island.found(evolution.packings_per_island)
    fittest = island.evolve(
        population, evolution.packings_per_island, evolution.children_per_epoch
    )
    fittest = [packing.astype(np.int32) for packing in fittest]
    return pa.table(
        {
            "shard": [shard_id, shard_id],
            "island": pa.array(
                [island_id, (island_id + 1) % evolution.n_islands], pa.int32()
            ),
            "sizes": [sizes, None],
            "packings": [fittest, fittest[:1]],
        }
    )


def _compute_placements(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lay out each bin's items contiguously in input order, using the first item's id as the sequence id."""
    for batch in batches:
        for shard in zip(batch["items"], batch["sizes"], batch["bins"]):
            items, sizes, bins = (column.values.to_numpy() for column in shard)
            sort_order = np.argsort(bins, kind="stable")
            bin_offsets = run_offsets(bins[sort_order])
            token_offsets = lengths_to_offsets(sizes[sort_order])
            bin_indices = parent_indices(bin_offsets)
            bin_starts = bin_offsets[bin_indices]
            yield pa.record_batch(
                {
                    "item": items[sort_order],
                    "sequence_id": items[sort_order[bin_starts]],
                    "offset": token_offsets[:-1] - token_offsets[bin_starts],
                    "is_leftover": bin_indices
                    == np.diff(token_offsets[bin_offsets]).argmin(),
                }
            )
