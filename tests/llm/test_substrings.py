import random

import pytest
from pyspark import TaskContext

from routemark.llm.substrings import remove_repeated_passages
from tests.llm import brute_force
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    sorted_tuples,
    generate_text,
)


def expected_rows(rows, window=13, min_count=2):
    expected = []
    for (doc_id, text), repeated_positions in zip(
        rows, brute_force.repeated_positions(rows, window, min_count)
    ):
        words = brute_force.split_words(text)
        cleaned_text = " ".join(
            word for i, word in enumerate(words) if i not in repeated_positions
        )
        expected.append(
            (
                doc_id,
                len(words),
                brute_force.contiguous_intervals(repeated_positions),
                cleaned_text,
            )
        )
    return sorted_tuples(expected)


def actual_rows(cleaned_df):
    return sorted_tuples(
        (row.doc_id, row.n_words, [*map(tuple, row.removed)], row.text)
        for row in cleaned_df.collect()
    )


@pytest.mark.parametrize(
    ("window", "min_count", "block_bytes"),
    [(13, 2, 1 << 20), (13, 2, 900), (3, 25, 900), (1, 2, 5000)],
)
def test_removed_passages_match_brute_force(spark, window, min_count, block_bytes):
    rng = random.Random(9)
    passages = [
        generate_text(i, n_words)
        for i, n_words in enumerate([1, 5, 12, 13, 14, 30, 60])
    ] + [generate_text(3, 13).upper()]
    rows = [
        (
            doc_id,
            rng.choice(" \n\t").join(
                rng.choice([*passages, generate_text(rng.random(), 4)])
                for _ in range(rng.randrange(5))
            ),
        )
        for doc_id in rng.sample(range(-500, 500), 120)
    ]
    cleaned_df = remove_repeated_passages(
        make_documents_df(spark, rows), window, min_count, block_bytes
    )
    assert actual_rows(cleaned_df) == expected_rows(rows, window, min_count)


def test_handles_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (9, LONG_TEXT[-300:]),
        (0, LONG_TEXT[-900:-600]),
        (10, "again " * 100),
        (11, "again " * 13),
    ]
    assert actual_rows(
        remove_repeated_passages(make_documents_df(spark, rows))
    ) == expected_rows(rows)


def test_keeps_one_copy_of_frequent_passage_despite_task_retries(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    rows = [
        (i, f"{generate_text(i, 5)} {generate_text('hot', 60)}") for i in range(600)
    ]
    docs_df = make_documents_df(spark, rows).select("doc_id", "text")
    cleaned_df = remove_repeated_passages(
        docs_df.mapInArrow(fail_first_attempt, docs_df.schema), block_bytes=20_000
    )
    assert actual_rows(cleaned_df) == expected_rows(rows)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "too short")]])
def test_handles_empty_input_and_texts_shorter_than_window(spark, rows):
    assert actual_rows(
        remove_repeated_passages(make_documents_df(spark, rows))
    ) == expected_rows(rows)
