import random
from collections import Counter
from itertools import combinations

import pytest

from routemark.llm import spot_signatures
from routemark.llm.spot_signatures import (
    SpotSignatureConfig,
    select_anchor_words,
    fingerprint_documents,
    jaccard_similarity,
    find_matching_groups,
)
from tests.helpers import work_done
from tests.llm import brute_force
from tests.llm.corpus import (
    COMMON_WORDS,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    sorted_tuples,
    generate_text,
    replace_words,
)

SPOTS = SpotSignatureConfig(COMMON_WORDS)
SHORT_ODD_ROWS = [row for row in EDGE_CASE_ROWS if row[1] != LONG_TEXT]


def test_selects_most_frequent_words_as_anchors(spark):
    docs_df = make_documents_df(
        spark, [(1, "B b, c. A a É é É"), (2, None), (None, "d")]
    )
    assert select_anchor_words(docs_df, 3) == ("é", "a", "b")
    assert select_anchor_words(make_documents_df(spark, [])) == ()


def test_ranks_anchors_by_deduplicated_document_frequency(spark):
    texts = ["the cat", "the dog", "the bird", "echo " * 7, *["buy now"] * 50]
    assert select_anchor_words(make_documents_df(spark, [*enumerate(texts)]), 1) == (
        "the",
    )


def test_anchors_cover_every_language_despite_large_near_duplicate_group(spark):
    def generate_language_text(lang, seed):
        return " ".join(
            f"{lang}{i % 4} {lang}{seed}noun{i} {lang}{seed}verb{i}" for i in range(20)
        )

    n_texts_by_lang = {"big": 20, "mid": 8, "small": 3}
    base_text = " ".join(f"entry{i}" for i in range(400))
    texts = [f"{base_text} edit{i}" for i in range(60)]
    texts += [
        generate_language_text(lang, seed)
        for lang in n_texts_by_lang
        for seed in range(n_texts_by_lang[lang])
    ]
    anchors = select_anchor_words(make_documents_df(spark, [*enumerate(texts)]), 4)
    assert anchors[4:] == tuple(
        f"{lang}{i}" for lang in n_texts_by_lang for i in range(4)
    )


def test_anchor_selection_does_not_shuffle_unique_texts_or_rare_words(spark):
    texts = [
        " ".join(f"the rare{doc_id}x{i}" for i in range(100)) for doc_id in range(600)
    ]
    docs_df = make_documents_df(spark, [*enumerate(texts + texts[:10])]).checkpoint()
    with work_done(spark) as metrics:
        assert select_anchor_words(docs_df, 1) == ("the",)
    assert 0 < metrics["bytes_shuffled"] < sum(map(len, texts)) / 20


@pytest.mark.parametrize(
    ("max_leaders", "filter_words"), [(1, 1), (8, 4), (20, 1 << 19), (4096, 1 << 19)]
)
def test_anchors_are_exact_with_few_candidates_or_saturated_filter(
    spark, monkeypatch, max_leaders, filter_words
):
    monkeypatch.setattr(spot_signatures, "_MAX_LEADERS", max_leaders)
    monkeypatch.setattr(spot_signatures, "_FILTER_WORDS", filter_words)
    rng = random.Random(0)
    weights = [1 / rank**2 for rank in range(1, 201)]
    topics = [
        [f"w{(rank + shift) % 200}" for rank in range(200)] for shift in (0, 1, -6)
    ]
    texts = [
        " ".join(["the"] * 5 + rng.choices(words, weights, k=12))
        for words in topics
        for _ in range(100)
    ]
    texts += [texts[-1]] * 200 + [texts[0].upper(), None, "", " ,"]
    distinct_docs = {
        tuple(Counter(text.lower().split()).items()) for text in texts[:-3]
    }
    doc_freq = Counter(word for word_counts in distinct_docs for word, _ in word_counts)
    term_freq = sum(
        (Counter(dict(word_counts)) for word_counts in distinct_docs), Counter()
    )
    expected = sorted(
        doc_freq, key=lambda word: (-doc_freq[word], -term_freq[word], word)
    )[:6]
    docs_df = spark.createDataFrame(
        [(i % 7 or None, text) for i, text in enumerate(texts)],
        "doc_id long, text string",
    )
    assert select_anchor_words(docs_df, 6) == tuple(expected)


def test_texts_without_words_yield_no_anchors(spark):
    assert (
        select_anchor_words(
            make_documents_df(spark, [(1, None), (1, None), (None, ""), (2, " ?")])
        )
        == ()
    )


@pytest.mark.parametrize(("chain_length", "distance"), [(2, 1), (3, 2)])
def test_fingerprint_overlap_matches_reference_signatures(
    spark, chain_length, distance
):
    texts = [text for _, text in SHORT_ODD_ROWS] + [
        "the of",
        "The, of!",
        "the cat",
        "cat the",
        "the cat the cat the cat",
    ]
    texts += [
        replace_words(generate_text(1, 80), range(0, 80, step))
        for step in (3, 7, 20, 79)
    ]
    fingerprints = dict(
        fingerprint_documents(
            make_documents_df(spark, [*enumerate(texts)]),
            SpotSignatureConfig(COMMON_WORDS, chain_length, distance),
        ).collect(),
    )
    expected = [
        brute_force.spot_signatures(text, COMMON_WORDS, chain_length, distance)
        for text in texts
    ]
    assert all(
        fingerprints[i] == sorted(set(fingerprints[i]))
        and len(fingerprints[i]) == len(expected[i])
        for i in fingerprints
    )
    for left, right in combinations(fingerprints, 2):
        assert len({*fingerprints[left]} & {*fingerprints[right]}) == len(
            expected[left] & expected[right]
        )


def test_fingerprint_is_robust_to_boilerplate_and_covers_end_of_long_text(spark):
    menu = " | ".join(f"link{i}" for i in range(300))
    texts = [
        generate_text(1, 300),
        f"{menu} {generate_text(1, 300)} {menu}",
        LONG_TEXT,
        LONG_TEXT + " the very end",
    ]
    fingerprints = {
        doc_id: set(signatures)
        for doc_id, signatures in fingerprint_documents(
            make_documents_df(spark, [*enumerate(texts)]), SPOTS
        ).collect()
    }
    assert brute_force.jaccard(fingerprints[0], fingerprints[1]) > 0.9
    assert fingerprints[2] != fingerprints[3]


@pytest.mark.parametrize(
    "opening",
    ["site map", "site map of pages", generate_text("opening", 20)],
    ids=["none", "one", "few"],
)
def test_texts_with_few_anchors_fall_back_to_comparing_all_words(spark, opening):
    links, prices = (
        " ".join([opening, *(f"{prefix}{i}" for i in range(300))])
        for prefix in ("link", "price")
    )
    variants = [
        replace_words(links, [0]),
        replace_words(links, [1, 290]),
        links.replace("link99", "the"),
    ]
    groups_df = find_matching_groups(
        make_documents_df(spark, [*enumerate([links, prices, *variants])]), SPOTS
    )
    assert [row.component_id for row in sorted(groups_df.collect())] == [0, 1, 0, 0, 0]


def test_fingerprint_covers_every_word_in_long_span_without_anchors(spark):
    menu = " ".join(f"link{i}" for i in range(60))
    texts = [
        f"{generate_text(1, 300)} {replace_words(menu, [i])} {generate_text(2, 300)}"
        for i in range(60)
    ]
    fingerprints_df = fingerprint_documents(
        make_documents_df(spark, [*enumerate(texts)]), SPOTS
    )
    assert fingerprints_df.select("signatures").distinct().count() == len(texts)


def test_jaccard_similarity_is_exact_unless_pruned_by_length(spark):
    pairs_df = spark.createDataFrame(
        [([1, 2, 3], [2, 3, 4]), ([1], [1, 2, 3, 4]), ([7], [7])],
        "a array<long>, b array<long>",
    )
    assert pairs_df.select(
        jaccard_similarity("a", "b"), jaccard_similarity("a", "b", 0.5)
    ).collect() == [(0.5, 0.5), (0.25, 0), (1, 1)]


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_groups_match_brute_force(spark, no_broadcast, threshold):
    rng = random.Random(4)
    truncated_texts = [
        " ".join(generate_text(seed, 150).split()[: rng.randint(60, 150)])
        for seed in range(6)
        for _ in range(25)
    ]
    variants = [
        replace_words(text, rng.sample(range(150), rng.randrange(10)))
        for text in truncated_texts
    ]
    rows = [*enumerate(variants, 100), *SHORT_ODD_ROWS]
    signatures = [brute_force.spot_signatures(text, COMMON_WORDS) for _, text in rows]
    roots = brute_force.components(
        range(len(rows)),
        lambda a, b: brute_force.jaccard(signatures[a], signatures[b]) >= threshold,
    )
    ids_by_root = {
        root: [rows[i][0] for i in roots if roots[i] == root and rows[i][0] is not None]
        for root in roots
    }
    expected = [
        (doc_id, len(signatures[i]), min(ids_by_root[roots[i]], default=None))
        for i, (doc_id, _) in enumerate(rows)
    ]
    assert 12 < len(set(roots.values())) < 140
    assert sorted_tuples(
        find_matching_groups(make_documents_df(spark, rows), SPOTS, threshold).collect()
    ) == sorted_tuples(expected)


def test_large_near_duplicate_group_needs_few_comparisons(spark, monkeypatch):
    base_text = generate_text("copied", 400)
    n_copies = 1500
    rows = [
        (i, replace_words(base_text, [i % 400], f"the edit{i}"))
        for i in range(n_copies)
    ]
    comparison_counts = []
    original_verified = spot_signatures._verified

    def count_and_verify(pairs_df, *args):
        comparison_counts.append(pairs_df.distinct().count())
        return original_verified(pairs_df, *args)

    monkeypatch.setattr(spot_signatures, "_verified", count_and_verify)
    groups_df = find_matching_groups(
        make_documents_df(spark, [*rows, (-1, generate_text("other", 400))]), SPOTS
    )
    assert dict(groups_df.groupBy("component_id").count().collect()) == {
        0: n_copies,
        -1: 1,
    }
    assert sum(comparison_counts) < 10 * n_copies


def test_handles_empty_input(spark):
    assert (
        find_matching_groups(
            make_documents_df(spark, []), SpotSignatureConfig(())
        ).collect()
        == []
    )
