import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from routemark.llm.frames import sample_training_data
from routemark.llm.languages import (
    drop_rejected,
    fit_language_models,
    identify_languages,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    SYLLABLES,
    make_documents_df,
    collect_ids_and_texts,
    sorted_tuples,
    generate_text,
)


def create_labelled_df(spark, rows):
    return spark.createDataFrame(list(rows), "lang string, text string")


@pytest.fixture(scope="module")
def models(spark):
    rows = [
        (lang, generate_text(i, 10 + 3 * i, lang))
        for lang in SYLLABLES
        for i in range(40)
    ]
    return fit_language_models(
        create_labelled_df(
            spark,
            [*rows, *rows[:9], (None, "no label"), ("xx", None), ("yy", "123 ...")],
        )
    )


def predict_languages(spark, models, texts):
    return (
        identify_languages(make_documents_df(spark, [*enumerate(texts)]), models)
        .orderBy("doc_id")
        .collect()
    )


def kneser_ney_entropy(training_texts, text, order):
    def extract_ngrams(document):
        padded = " " * (order - 1) + "".join(
            f"{word} " for word in re.findall(r"[^\W\d_]+", document.lower())
        )
        return [padded[i : i + order] for i in range(len(padded) - order + 1)]

    counts = {
        order: Counter(
            ngram for document in training_texts for ngram in extract_ngrams(document)
        )
    }
    for length in range(order - 1, 0, -1):
        counts[length] = Counter(ngram[1:] for ngram in counts[length + 1])

    def probability(ngram):
        if not ngram:
            return 2**-17
        order_counts = counts[len(ngram)]
        n1, n2 = (
            sum(count == frequency for count in order_counts.values()) + 1
            for frequency in (1, 2)
        )
        discount = n1 / (n1 + 2 * n2)
        context_counts = [
            count for other, count in order_counts.items() if other[:-1] == ngram[:-1]
        ]
        if not context_counts:
            return probability(ngram[1:])
        return (
            max(order_counts[ngram] - discount, 0)
            + discount * len(context_counts) * probability(ngram[1:])
        ) / sum(context_counts)

    return -sum(math.log2(probability(ngram)) for ngram in extract_ngrams(text)) / len(
        extract_ngrams(text)
    )


@pytest.mark.parametrize("order", [1, 3, 5])
def test_cross_entropy_matches_kneser_ney_reference(spark, order):
    training_texts = [generate_text(i, 30) for i in range(6)]
    texts = [generate_text("new", 12).title() + ", 42 times!", "qüx", "a"]
    models = fit_language_models(
        create_labelled_df(spark, [("en", text) for text in training_texts]), order
    )
    expected = [kneser_ney_entropy(training_texts, text, order) for text in texts]
    assert [
        row.cross_entropy for row in predict_languages(spark, models, texts)
    ] == pytest.approx(expected, rel=1e-5)


def test_identifies_and_accepts_unseen_texts(spark, models):
    cases = [
        (lang, generate_text(f"unseen {i}", 3 + i, lang).upper())
        for lang in SYLLABLES
        for i in range(100)
    ]
    predictions = predict_languages(spark, models, [text for _, text in cases])
    assert [(row.lang, row.rejected) for row in predictions] == [
        (lang, False) for lang, _ in cases
    ]
    assert all(0.9 < row.confidence <= 1 for row in predictions)


def test_rejects_gibberish_and_unknown_languages(spark, models):
    noise = "".join(random.Random(0).choices(string.ascii_lowercase + " ", k=200))
    texts = [
        noise,
        "Το γρήγορο καφέ αλεπουδάκι πηδά",
        "Zwölf Boxkämpfer jagen Viktor quer über den großen Sylter Deich",
    ]
    assert all(
        row.rejected and row.lang in SYLLABLES
        for row in predict_languages(spark, models, texts)
    )


def test_long_text_is_not_truncated(spark, models):
    assert (
        predict_languages(
            spark, models, [generate_text(0, 30_000, "fi") + " " + LONG_TEXT]
        )[0].lang
        == "en"
    )


def test_texts_without_letters_are_undetermined(spark, models):
    predictions = predict_languages(
        spark, models, [None, "", "12 + 3 = ?", "\u0301\U0001f600_²"]
    )
    assert {row[1:] for row in predictions} == {("und", 0, None, True)}


def test_drop_rejected_filters_edge_case_rows_by_text(spark, models):
    rows = [row for row in EDGE_CASE_ROWS if row[0] != 4]
    expected = [
        (doc_id, text) for doc_id, text in rows if text and doc_id not in (3, 5)
    ]
    assert collect_ids_and_texts(
        drop_rejected(make_documents_df(spark, rows), models)
    ) == sorted_tuples(expected)


def test_breaks_language_ties_alphabetically(spark):
    [prediction] = predict_languages(
        spark,
        fit_language_models(
            create_labelled_df(spark, [("b", "same text"), ("a", "same text")])
        ),
        ["other"],
    )
    assert (prediction.lang, prediction.confidence, prediction.rejected) == (
        "a",
        0.5,
        False,
    )


def test_empty_training_set_rejects_only_texts_without_letters(spark):
    models = fit_language_models(create_labelled_df(spark, []))
    predictions = predict_languages(spark, models, ["text", ""])
    assert [(row.lang, row.rejected) for row in predictions] == [
        ("und", False),
        ("und", True),
    ]
    assert predict_languages(spark, models, []) == []


def test_training_sample_is_bounded_and_covers_all_labels(spark):
    rows = [("hot", generate_text(i, 20)) for i in range(2000)]
    rows += [("rare", "x"), ("long", LONG_TEXT + "a"), ("long", LONG_TEXT + "b")]
    examples_df = create_labelled_df(spark, rows).toDF("label", "text")
    sample_df = sample_training_data(examples_df, 30_000)
    chars_by_label = dict(
        sample_df.groupBy("label").agg(F.sum(F.length("text"))).collect()
    )
    assert (chars_by_label["rare"], chars_by_label["long"]) == (1, len(LONG_TEXT) + 1)
    assert 9000 < chars_by_label["hot"] < 10_300
    assert sorted(
        sample_training_data(examples_df.repartition(7), 30_000).collect()
    ) == sorted(sample_df.collect())
