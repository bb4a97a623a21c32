import random
from itertools import combinations

import pytest

from routemark.llm.decontamination import (
    OverlapRule,
    find_benchmark_overlaps,
    drop_contaminated,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    collect_ids_and_texts,
    sorted_tuples,
    generate_text,
    replace_words,
)


def create_benchmark_df(spark, items):
    return spark.createDataFrame(list(items), "item_id long, text string")


def test_overlaps_match_brute_force(spark, no_broadcast):
    rng = random.Random(2)
    items = {
        i: generate_text(f"item {i}", n_words)
        for i, n_words in enumerate([5, 6, 9, 10, 12, 13, 20, 45])
    }
    items[8] = items[7]
    rows, expected = [], []
    for doc_id in range(200):
        edited_items = [
            replace_words(item, rng.sample(range(45), rng.randrange(22)))
            for item in rng.sample([*items.values()], 2)
        ]
        text = " ".join(
            [
                generate_text(doc_id, rng.randrange(4)),
                edited_items[0].upper().replace(" ", ", "),
                generate_text(-doc_id, 2),
                edited_items[1],
            ]
        )
        overlaps = {
            i: positions
            for i, item in items.items()
            if (positions := brute_force.overlapping_positions(text, item))
        }
        positions = set().union(*overlaps.values())
        rows.append((doc_id, text))
        expected.append(
            (
                doc_id,
                bool(overlaps),
                min(overlaps, default=None),
                len(positions),
                brute_force.contiguous_intervals(positions),
            )
        )
    assert 40 < sum(row[1] for row in expected) < 180
    assert (
        sorted(
            find_benchmark_overlaps(
                make_documents_df(spark, rows),
                create_benchmark_df(spark, items.items()),
            ).collect()
        )
        == expected
    )


def test_tolerates_three_word_substitutions_but_not_four(spark):
    item = " ".join(f"word{i}" for i in range(13))
    edits = [*combinations(range(13), 3), *combinations(range(13), 4)]
    docs_df = make_documents_df(
        spark, [(len(positions), replace_words(item, positions)) for positions in edits]
    )
    counts_df = (
        find_benchmark_overlaps(docs_df, create_benchmark_df(spark, [(0, item)]))
        .groupBy("doc_id", "contaminated")
        .count()
    )
    assert sorted(counts_df.collect()) == [(3, True, 286), (4, False, 715)]


@pytest.mark.parametrize(
    ("rule", "shortest"), [(OverlapRule(), 5), (OverlapRule(min_item_words=1), 1)]
)
def test_short_items_allow_one_substitution_only_with_at_least_eight_words(
    spark, rule, shortest
):
    items = {
        n_words: " ".join(f"item{n_words}word{i}" for i in range(n_words))
        for n_words in range(1, 12)
    }
    edits = [
        (n, positions)
        for n in items
        for n_replaced in range(3)
        for positions in combinations(range(n), n_replaced)
    ]
    rows = [
        (i, f"before {replace_words(items[n], positions)} after")
        for i, (n, positions) in enumerate(edits)
    ]
    results = sorted(
        find_benchmark_overlaps(
            make_documents_df(spark, rows),
            create_benchmark_df(spark, items.items()),
            rule,
        ).collect()
    )
    for row, (n, positions) in zip(results, edits, strict=True):
        matches = [i + 1 for i in range(n) if i not in positions]
        is_contaminated = n >= shortest and len(positions) <= (n >= 8)
        assert (row.item_id, row.overlaps) == (
            (n, [(matches[0], matches[-1] + 1)]) if is_contaminated else (None, [])
        )


def test_overlaps_do_not_cross_document_or_item_boundaries(spark):
    words = generate_text("whole", 16).split()
    whole = [(0, " ".join(words))]
    halves = [(0, " ".join(words[:8])), (1, " ".join(words[8:]))]
    assert (
        drop_contaminated(
            make_documents_df(spark, halves, 1), create_benchmark_df(spark, whole)
        ).count()
        == 2
    )
    quarters = [(i, " ".join(words[i : i + 4])) for i in range(0, 16, 4)]
    assert (
        drop_contaminated(
            make_documents_df(spark, whole),
            create_benchmark_df(spark, quarters).coalesce(1),
        ).count()
        == 1
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask finds"):
        OverlapRule(masks=("111111", "11110011"))


def test_edge_case_rows_are_classified_independently(spark):
    benchmark_df = create_benchmark_df(
        spark,
        [
            (1, LONG_TEXT[-150:]),
            (None, generate_text(7, 40)),
            (2, generate_text("tie", 30)),
            (3, None),
            (4, ""),
        ],
    )
    contaminated_texts = {LONG_TEXT, generate_text(7, 40), generate_text("tie", 30)}
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    result_df = find_benchmark_overlaps(docs_df, benchmark_df).select(
        "doc_id", "contaminated"
    )
    assert sorted_tuples(result_df.collect()) == sorted_tuples(
        (doc_id, text in contaminated_texts) for doc_id, text in EDGE_CASE_ROWS
    )
    assert collect_ids_and_texts(
        drop_contaminated(docs_df, benchmark_df)
    ) == sorted_tuples(
        row for row in EDGE_CASE_ROWS if row[1] not in contaminated_texts
    )


def test_empty_tables(spark):
    rows = [(1, generate_text(1, 20))]
    assert (
        collect_ids_and_texts(
            drop_contaminated(
                make_documents_df(spark, rows), create_benchmark_df(spark, [])
            )
        )
        == rows
    )
    assert (
        find_benchmark_overlaps(
            make_documents_df(spark, []), create_benchmark_df(spark, rows)
        ).collect()
        == []
    )
