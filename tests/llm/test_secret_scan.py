"""Test secret detection and redaction. All keys and passwords are fake test values, not real credentials."""

import base64
import random
import string

import pytest
from pyspark.sql.functions import col, lit

from routemark.llm.secret_scan import (
    find_secrets,
    fit_secret_model,
    generate_labelled_samples,
    randomness_score,
    redact_secrets,
)
from tests.helpers import physical_plan
from tests.llm import brute_force
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    collect_ids_and_texts,
    sorted_tuples,
    generate_text,
)

IDENTIFIERS = """
    getUserAccountName AbstractSingletonProxyFactoryBean MAX_RETRY_BACKOFF_MILLIS internationalization
    usr/local/share/fonts/truetype x86_64-unknown-linux-gnu XMLHttpRequestUpload Donaudampfschifffahrt
    2024-01-15T10-30-00 4111111111111111 convert_utf8_to_utf16 kube-controller-manager test_quickly_jumping_zebra
    sha256WithRSAEncryption ------------------ aaaaaaaaaaaaaaaaaaaaaz
""".split()


@pytest.fixture(scope="module")
def model(spark):
    return fit_secret_model(
        generate_labelled_samples(
            make_documents_df(
                spark,
                [(i, generate_text(i, 200)) for i in range(20)] + EDGE_CASE_ROWS[:5],
            )
        )
    )


def find_spans_by_row(spark, model, texts):
    spans_by_id = dict(
        find_secrets(make_documents_df(spark, [*enumerate(texts)]), model).collect()
    )
    return [
        [tuple(span) for span in spans_by_id[doc_id]] for doc_id in range(len(texts))
    ]


def test_pattern_spans_match_brute_force(spark, model):
    rng = random.Random(6)
    fragments = [
        "token",
        "API_key",
        "apikey",
        "PassWD",
        "secret",
        "ſecret",
        "toKen",
        *"=:  \"'\n\U0001f600",
    ]
    fragments += ["AKIA", "ABCDEFG1", "0123456789ab", "cdef", "hunter", "x.-/", "é"]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(1500)]
    texts += [
        "token: token: abcdefgh",
        "token=AKIA" + "0" * 24,
        "secret = '" + "a" * 24,
        "AKIA" + "A" * 15,
        "0" * 23,
    ]
    pattern_spans = [
        [span for span in spans if span[0] != "random"]
        for spans in find_spans_by_row(spark, model, texts)
    ]
    assert pattern_spans == [brute_force.find_secret_spans(text) for text in texts]
    assert {span[0] for spans in pattern_spans for span in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_model_flags_random_strings_but_not_identifiers(spark, model):
    rng = random.Random(8)
    keys = [base64.urlsafe_b64encode(rng.randbytes(24)).decode() for _ in range(100)]
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_lowercase + string.digits,
        "0123456789ABCDEF",
    ]
    keys += [
        "".join(rng.choices(alphabet, k=32))
        for alphabet in alphabets
        for _ in range(100)
    ]
    spans_by_row = find_spans_by_row(
        spark, model, [f"\U0001f511 {token}." for token in [*IDENTIFIERS, *keys]]
    )
    assert [token for token, spans in zip(IDENTIFIERS, spans_by_row) if spans] == []
    assert spans_by_row.count([("random", 2, 34)]) >= 0.97 * len(keys)


def test_redacts_short_keys_without_keyword_and_preserves_short_identifiers(
    spark, model
):
    # These keys are fake test values.
    keys = ["q7Zk2xV9mB4wT8j"[:length] for length in range(8, 16)]
    identifiers = "strength McDonald COVID-19 1920x1080 sha256sum python3-dev B2B H2SO4"
    texts = [f"{identifiers} {key} {identifiers}" for key in keys]
    start = len(identifiers) + 1
    assert find_spans_by_row(spark, model, texts) == [
        [("random", start, start + len(key))] for key in keys
    ]
    redacted_df = redact_secrets(make_documents_df(spark, [*enumerate(texts)]), model)
    assert {row.text for row in redacted_df.collect()} == {
        f"{identifiers} [SECRET] {identifiers}"
    }


def test_model_learns_from_labelled_samples(spark):
    rows = [
        ("abababab", True),
        ("aaaabbbb", False),
        (None, True),
        ("ab", None),
        ("", False),
        ("a b é", False),
    ]
    model = fit_secret_model(
        spark.createDataFrame(rows * 50, "text string, is_random boolean")
    )
    alternating_score, repeating_score = (
        spark.range(1)
        .select(*[randomness_score(lit(text), model) for text in ("bababa", "aaabbb")])
        .first()
    )
    assert alternating_score > 0 > repeating_score


def test_finds_and_redacts_all_secrets_in_long_text(spark, model):
    text = LONG_TEXT + " é password: swordfish" * 5000
    assert find_spans_by_row(spark, model, [text]) == [
        brute_force.find_secret_spans(text)
    ]
    redacted_df = redact_secrets(make_documents_df(spark, [(1, text)]), model)
    assert redacted_df.first().text == text.replace("swordfish", "[SECRET]")


def test_redacts_overlapping_secrets_with_single_placeholder(spark, model):
    cases = {
        f'\ufeff\U0001f600 token = "{"0a" * 20}"\ufeff.': '\ufeff\U0001f600 token = "[SECRET]"\ufeff.',
        "ab" * 12 + "AKIA" + "Z" * 16: "[SECRET]",
        "passwd=abcdef, passwd=abcde": "passwd=[SECRET], passwd=abcde",
    }
    redacted_df = redact_secrets(make_documents_df(spark, [*enumerate(cases)]), model)
    assert collect_ids_and_texts(redacted_df) == [*enumerate(cases.values())]
    assert all(not row.secrets for row in find_secrets(redacted_df, model).collect())


def test_edge_case_rows_are_unchanged(spark, model):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    assert sorted_tuples(find_secrets(docs_df, model).collect()) == sorted_tuples(
        (doc_id, []) for doc_id, _ in EDGE_CASE_ROWS
    )
    assert collect_ids_and_texts(redact_secrets(docs_df, model)) == sorted_tuples(
        EDGE_CASE_ROWS
    )


def test_handles_empty_input(spark):
    docs_df = make_documents_df(spark, [])
    assert (
        find_secrets(
            docs_df, fit_secret_model(generate_labelled_samples(docs_df))
        ).collect()
        == []
    )


def test_scan_plan_has_no_python_udf_or_shuffle(spark, model):
    docs_df = spark.range(3).select(
        col("id").alias("doc_id"), col("id").cast("string").alias("text")
    )
    for plan in (
        physical_plan(find_secrets(docs_df, model)),
        physical_plan(redact_secrets(docs_df, model)),
    ):
        assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
