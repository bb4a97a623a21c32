import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from routemark.llm.bin_packing import Island, lower_bound
from routemark.llm.packing import (
    EvolutionConfig,
    assemble_sequences,
    evolve_island,
    pack_pieces,
)
from routemark.llm.tokens import tokenize_into_pieces
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    EDGE_CASE_ROWS,
    make_documents_df,
    sorted_tuples,
    generate_text,
)


def generate_triplet_sizes(seed, n_bins, capacity=1000):
    """Generate sizes that fill ``n_bins`` bins exactly, three items each: a hard case for best-fit decreasing."""
    rng, sizes = random.Random(seed), []
    for _ in range(n_bins):
        first = rng.randint(380, 490)
        second = rng.randint(250, (capacity - first) // 2)
        sizes += [first, second, capacity - first - second]
    return np.array(rng.sample(sizes, len(sizes)))


def get_sequence_token_counts(packed_df):
    """Return each sequence's token count, asserting that its pieces are contiguous from offset 0."""
    token_counts = defaultdict(int)
    for row in packed_df.orderBy("offset").collect():
        assert row.offset == token_counts[row.sequence_id]
        token_counts[row.sequence_id] += row.length
    return list(token_counts.values())


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_match_full_text_tokenization(spark, file):
    rng = random.Random(0)
    alphabet = [
        *"aAΣς's \n\t\x1c\x85\xa0 \u0327\u0301^~.,!7İ각",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *((100 + i, "".join(rng.choices(alphabet, k=30))) for i in range(300)),
    ]
    rows += [(1000 + n_words, "a " * n_words) for n_words in (98, 99, 100, 199)]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], file))
    expected = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        pieces = [
            token_ids[start : start + 100] for start in range(0, len(token_ids), 100)
        ]
        expected += [
            (doc_id, i, 100 * i, len(piece), piece.tobytes())
            for i, piece in enumerate(pieces)
        ]
    assert sorted_tuples(
        tokenize_into_pieces(make_documents_df(spark, rows), file, 100).collect()
    ) == sorted_tuples(expected)


def test_pieces_round_trip_through_packed_sequences(spark):
    rows = [(i, generate_text(i, i * i % 97)) for i in range(120)] + [
        row for row in EDGE_CASE_ROWS if row[0] != 6
    ]
    pieces_df = tokenize_into_pieces(
        make_documents_df(spark, rows), "word_bpe_49k.json", 128
    )
    packed_df = pack_pieces(pieces_df, 128)
    assert sorted_tuples(
        packed_df.select(*pieces_df.columns).collect()
    ) == sorted_tuples(pieces_df.collect())
    token_counts = get_sequence_token_counts(packed_df)
    assert max(token_counts) == 128
    assert (
        len(token_counts)
        <= lower_bound(np.array([row.length for row in pieces_df.collect()]), 128) + 1
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for row in packed_df.collect():
        assert (
            sequences[row.sequence_id].ids[4 * row.offset :][: 4 * row.length]
            == row.ids
        )
        assert row.offset in sequences[row.sequence_id].offsets


def test_crossover_injects_whole_bins_and_unassigns_displaced_items():
    island = Island(np.full(600, 1), 3, [0])
    recipient = np.arange(600) // 3
    donor = np.arange(600) % 200
    child = island.cross(recipient, donor)

    def get_bins(packing):
        return {
            frozenset(np.flatnonzero(packing == bin_id))
            for bin_id in set(packing) - {-1}
        }

    injected_bins = get_bins(child) - get_bins(recipient)
    assert injected_bins and injected_bins <= get_bins(donor)
    removed_bins = [
        bin_items
        for bin_items in get_bins(recipient)
        if bin_items & frozenset.union(*injected_bins)
    ]
    assert set(np.flatnonzero(child < 0)) == frozenset.union(
        *removed_bins
    ) - frozenset.union(*injected_bins)


def test_lower_bound_counts_separate_bins_for_large_items():
    assert lower_bound(np.array([6, 6, 6]), 10) == 3
    assert lower_bound(np.array([7, 7, 4, 4, 4]), 10) == 4
    assert all(
        lower_bound(generate_triplet_sizes(seed, 9), 1000) == 9 for seed in range(20)
    )


def test_genetic_algorithm_outperforms_best_fit_decreasing(spark):
    sizes = generate_triplet_sizes(1, 60)
    [best_fit] = Island(sizes, 1000, [0]).found(1)
    token_counts = get_sequence_token_counts(
        pack_pieces(
            spark.createDataFrame([(int(size),) for size in sizes], "length long"), 1000
        )
    )
    assert max(token_counts) <= 1000
    assert len(token_counts) <= 62 < 66 <= best_fit.max()


def test_island_retains_and_forwards_fitter_migrant():
    optimal, suboptimal = [0, 0, 1, 1], [0, 1, 2, 3]
    input_columns = {
        "shard": [7, 7],
        "island": [3, 3],
        "sizes": [[6, 4, 5, 5], None],
        "packings": [[suboptimal], [optimal]],
    }
    output_rows = evolve_island(
        pa.table(input_columns), 1, 10, EvolutionConfig(children_per_epoch=0)
    ).to_pylist()
    assert [(row["island"], row["packings"]) for row in output_rows] == [
        (3, [optimal, suboptimal]),
        (0, [optimal]),
    ]


def test_merges_partial_sequences_across_shards(spark, no_broadcast):
    pieces_df = spark.range(1000).select(lit(5).alias("length"))
    token_counts = get_sequence_token_counts(
        pack_pieces(
            pieces_df,
            50,
            EvolutionConfig(pieces_per_shard=150, n_islands=2, n_epochs=1),
        )
    )
    assert token_counts == [50] * 100


def test_handles_edge_case_lengths_and_column_name_collisions(spark):
    extra_columns = [name for name in CLASHING_COLUMNS if name != "length"]
    lengths_df = spark.createDataFrame(
        [(None,), (0,), (-3,), (11,), (10,), (5,), (5,)], "length int"
    )
    packed_df = pack_pieces(
        lengths_df.select(
            "length", *[lit("extra").alias(name) for name in extra_columns]
        ),
        10,
    )
    assert sorted(packed_df.columns) == sorted(CLASHING_COLUMNS)
    assert sorted(get_sequence_token_counts(packed_df.filter("length > 0"))) == [
        10,
        10,
        11,
    ]
    assert [
        row[-2:] for row in packed_df.filter("length IS NULL OR length <= 0").collect()
    ] == [(None, None)] * 3


def test_handles_empty_input(spark):
    assert (
        pack_pieces(
            tokenize_into_pieces(make_documents_df(spark, []), "word_bpe_49k.json")
        ).collect()
        == []
    )
