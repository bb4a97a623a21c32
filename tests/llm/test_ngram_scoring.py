import random

import pytest
from pyspark.sql.functions import col, lit

from routemark.llm.ngram_scoring import score_texts
from tests.llm.brute_force import NgramModel
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, sorted_tuples


def generate_markov_text(seed, n_words):
    """Generate text from a noisy second-order Markov chain over a small vocabulary."""
    rng, word_ids = random.Random(seed), [0, 1]
    for _ in range(n_words):
        word_ids.append(
            rng.randrange(12)
            if rng.random() < 0.2
            else (word_ids[-1] + 5 * word_ids[-2]) % 12
        )
    return " ".join(rng.choice("wW") + str(word_id) for word_id in word_ids[2:])


def assert_scores_match_reference(spark, rows, order, block_bytes):
    def is_training(doc_id):
        return doc_id is not None and doc_id % 3 != 0

    model = NgramModel(
        [text for doc_id, text in rows if is_training(doc_id)], order, 2.5
    )
    expected = sorted_tuples(
        (doc_id, is_training(doc_id), *model.describe(text)) for doc_id, text in rows
    )
    scores_df = score_texts(
        make_documents_df(spark, rows), col("doc_id") % 3 != 0, order, 2.5, block_bytes
    )
    actual = [(row[:4], row[4:]) for row in sorted_tuples(scores_df.collect())]
    assert actual == [(row[:4], pytest.approx(row[4:], rel=1e-9)) for row in expected]


@pytest.mark.parametrize("order", [2, 3, 4])
def test_automaton_scores_match_reference_model(spark, order):
    rows = [
        (i, generate_markov_text(i, i * i % 300) + f" rare{i}" * (i % 4 == 0))
        for i in range(90)
    ]
    assert_scores_match_reference(spark, rows, order, block_bytes=2000)


@pytest.mark.parametrize("block_bytes", [1 << 20, 40_000])
def test_handles_edge_case_rows(spark, block_bytes):
    assert_scores_match_reference(spark, EDGE_CASE_ROWS, 3, block_bytes)


def test_handles_blocks_without_words(spark):
    assert_scores_match_reference(
        spark, [(1, None), (2, ""), (3, "a"), (4, "")], 3, block_bytes=1
    )


def test_reference_probabilities_sum_to_one_for_any_history():
    model = NgramModel([generate_markov_text(i, 30) for i in range(10)], 3, 2.5)
    for history in [
        (model.START,),
        (model.START, "w1"),
        ("w1", "w6"),
        ("unheard", "w2"),
        ("w2", "unheard"),
    ]:
        assert sum(
            model.probability((*history, word))
            for word in [*model.vocabulary, "unknown"]
        ) == pytest.approx(1)


def test_unseen_text_scores_higher_than_reversed_text(spark):
    words = generate_markov_text("unseen", 300).split()
    rows = [
        *((i, generate_markov_text(i, 300)) for i in range(60)),
        (-1, " ".join(words)),
        (-2, " ".join(words[::-1])),
    ]
    reversed_row, original_row = (
        score_texts(make_documents_df(spark, rows), col("doc_id") >= 0)
        .orderBy("doc_id")
        .take(2)
    )
    assert original_row.unigram_score == pytest.approx(reversed_row.unigram_score)
    assert original_row.score > max(original_row.unigram_score, reversed_row.score) + 30


def test_handles_empty_training_set_and_empty_input(spark):
    assert score_texts(
        make_documents_df(spark, [(1, "a b")]), lit(False)
    ).collect() == [(1, False, 3, 0, 0, 0, 0)]
    assert score_texts(make_documents_df(spark, []), lit(True)).collect() == []
