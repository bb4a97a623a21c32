import random

import pytest

from routemark.llm import simhash
from routemark.operators.components import connected_components
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    collect_ids_and_texts,
    sorted_tuples,
    generate_text,
    replace_words,
)


def signed(fingerprint):
    return fingerprint - (fingerprint >> 63 << 64)


def expected_groups(rows, shingle_words=4, max_distance=4):
    fingerprints = [
        (doc_id, brute_force.simhash(text, shingle_words)) for doc_id, text in rows
    ]
    roots = brute_force.components(
        {fp for _, fp in fingerprints}, lambda a, b: (a ^ b).bit_count() <= max_distance
    )
    ids_by_root = {
        root: [
            doc_id
            for doc_id, fp in fingerprints
            if roots[fp] == root and doc_id is not None
        ]
        for root in roots
    }
    return sorted_tuples(
        (doc_id, signed(fp), min(ids_by_root[roots[fp]], default=None))
        for doc_id, fp in fingerprints
    )


@pytest.mark.parametrize(("shingle_words", "max_distance"), [(4, 4), (1, 6)])
def test_groups_match_brute_force(spark, no_broadcast, shingle_words, max_distance):
    variants = [
        replace_words(generate_text(seed, 600), range(0, 9 * step, 9))
        for seed in range(4)
        for step in range(25)
    ]
    rows = [
        *enumerate(variants, 100),
        (300, variants[0].upper().replace(" ", "\n\t")),
        *EDGE_CASE_ROWS,
    ]
    expected = expected_groups(rows, shingle_words, max_distance)
    assert len({row[2] for row in expected}) < len({row[1] for row in expected}) / 2
    groups_df = simhash.find_near_duplicate_groups(
        make_documents_df(spark, rows), shingle_words, max_distance
    )
    assert sorted_tuples(groups_df.collect()) == expected


@pytest.mark.parametrize(
    ("segment_bits", "points_per_block"), [(2, 2048), (4, 40), (8, 150)]
)
def test_spanning_edge_components_match_brute_force(
    spark, segment_bits, points_per_block
):
    rng = random.Random(segment_bits)

    def flip_random_bits(fingerprint, n_bits, bit_width=64):
        return fingerprint ^ sum(
            1 << bit for bit in rng.sample(range(bit_width), n_bits)
        )

    centres = [rng.getrandbits(64) for _ in range(300)]
    fingerprints = {
        *centres,
        *(flip_random_bits(centre, rng.choice([4, 4, 5])) for centre in centres),
    }
    fingerprints |= {
        flip_random_bits(centres[0], rng.randint(4, 9), bit_width=24)
        for _ in range(400)
    }
    # These fingerprints have the same popcount in every segment but differ in every bit.
    fingerprints |= {0x5555555555555555, 0xAAAAAAAAAAAAAAAA}
    fingerprints_df = spark.createDataFrame(
        [(signed(fp),) for fp in fingerprints], "fingerprint long"
    )
    edges_df = simhash.find_spanning_edges(
        fingerprints_df, 4, segment_bits, points_per_block
    )
    roots = brute_force.components(
        map(signed, fingerprints), lambda a, b: ((a ^ b) % 2**64).bit_count() <= 4
    )
    assert dict(connected_components(edges_df).collect()) == {
        node: root for node, root in roots.items() if node != root
    }


def test_dense_group_yields_few_edges(spark):
    edges_df = simhash.find_spanning_edges(
        spark.range(4096).toDF("fingerprint"), points_per_block=4096
    )
    assert edges_df.count() < 15 * 4096
    assert set(dict(connected_components(edges_df).collect()).values()) == {0}


def test_deduplication_keeps_one_document_per_group(spark):
    deduplicated_rows = collect_ids_and_texts(
        simhash.drop_near_duplicates(make_documents_df(spark, EDGE_CASE_ROWS))
    )
    texts = {
        doc_id: min(
            text or "" for other_id, text in EDGE_CASE_ROWS if other_id == doc_id
        )
        or None
        for doc_id, _ in EDGE_CASE_ROWS
    }
    assert deduplicated_rows == sorted_tuples(
        (doc_id, texts[doc_id]) for doc_id in [-(2**63), 1, 4, 5, 6, 7, 8, 2**63 - 2]
    )


def test_deduplication_keeps_one_document_when_group_has_only_null_ids(spark):
    rows = [(None, "no name"), (None, "no name"), (1, "something else")]
    assert collect_ids_and_texts(
        simhash.drop_near_duplicates(make_documents_df(spark, rows))
    ) == sorted_tuples(rows[1:])


def test_handles_empty_input(spark):
    assert (
        collect_ids_and_texts(
            simhash.drop_near_duplicates(make_documents_df(spark, []))
        )
        == []
    )
