"""Test the built-in queries and the pipeline on the sample tables and on small corpora with injected test cases."""

import hashlib
import math
import zlib
from itertools import pairwise
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from routemark.llm import queries
from tests.helpers import assert_same_table
from tests.llm import brute_force
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    EDGE_CASE_ROWS,
    generate_text,
    replace_words,
)

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)


@pytest.fixture(scope="module")
def sample(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def docs(sample):
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{sample}/documents.parquet").to_pylist()
    }


def collect_by_doc_id(df, docs):
    rows = df.collect()
    assert sorted(row.doc_id for row in rows) == sorted(docs)
    return {row.doc_id: row for row in rows}


def assign_fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


def write_corpus(corpus_dir, rows, benchmark_texts):
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )
    for name in CLASHING_COLUMNS:
        table = table.append_column(name, pa.array(["extra"] * len(table), pa.string()))
    pq.write_table(table, corpus_dir / "documents.parquet")
    benchmark = {
        "item_id": pa.array(range(len(benchmark_texts)), pa.int64()),
        "text": pa.array(benchmark_texts, pa.string()),
    }
    pq.write_table(pa.table(benchmark), corpus_dir / "benchmark.parquet")
    return str(corpus_dir)


def test_simhash_groups(spark, sample, docs):
    fingerprints = {
        doc_id: brute_force.simhash(row["text"]) for doc_id, row in docs.items()
    }
    roots = brute_force.components(
        fingerprints,
        lambda left, right: (fingerprints[left] ^ fingerprints[right]).bit_count() <= 4,
    )
    expected = {
        doc_id: (doc_id, f"{fingerprints[doc_id]:016x}", roots[doc_id])
        for doc_id in docs
    }
    assert collect_by_doc_id(queries.simhash_groups(spark, sample), docs) == expected


def test_packed_pieces_use_minimum_sequence_count(spark, sample, docs):
    rows = queries.packed_pieces(spark, sample).collect()
    assert {row.doc_id for row in rows} == set(docs)
    assert len({row.sequence_id for row in rows}) == math.ceil(
        sum(row.length for row in rows) / 2048
    )


def test_benchmark_contamination(spark, sample, docs):
    benchmark_texts = [
        " ".join(brute_force.extract_terms(text))
        for text in pq.read_table(f"{sample}/benchmark.parquet")["text"].to_pylist()
    ]
    texts = {
        doc_id: " ".join(brute_force.extract_terms(row["text"]))
        for doc_id, row in docs.items()
    }
    contaminated_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(item in text for item in benchmark_texts)
    }
    results = collect_by_doc_id(queries.benchmark_contamination(spark, sample), docs)
    assert (
        {doc_id for doc_id, row in results.items() if row.contaminated}
        == contaminated_ids
        != set()
    )


def test_spot_signature_groups_cluster_duplicates(spark, sample, docs):
    results = collect_by_doc_id(queries.spot_signature_groups(spark, sample), docs)
    n_distinct_texts = len({row["text"] for row in docs.values()})
    assert (
        len(
            {
                (docs[doc_id]["text"], row.component_id)
                for doc_id, row in results.items()
            }
        )
        == n_distinct_texts
    )
    assert (
        0.85 * n_distinct_texts
        < len({row.component_id for row in results.values()})
        < n_distinct_texts
    )


def test_toxicity_scores_generalize_to_held_out_documents(spark, sample, docs):
    results = collect_by_doc_id(queries.toxicity_scores(spark, sample), docs)
    assert all(
        row.held_out == (assign_fold(row.doc_id, 5) == 0)
        and row.predicted == (row.score >= 0.5)
        for row in results.values()
    )
    labels = [
        row
        for row in pq.read_table(f"{sample}/labels.parquet").to_pylist()
        if results[row["doc_id"]].held_out
    ]
    n_misclassified = sum(
        results[row["doc_id"]].predicted != row["toxic"] for row in labels
    )
    assert n_misclassified <= sum(row["toxic"] for row in labels) / 2


def test_secret_findings(spark, sample, docs):
    for doc_id, row in collect_by_doc_id(
        queries.secret_findings(spark, sample), docs
    ).items():
        spans = brute_force.find_secret_spans(docs[doc_id]["text"], whole_matches=True)
        expected_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("random")
        ] == expected_spans
        assert expected_spans or not row.spans


def test_secret_findings_assignment_spans_start_at_keyword(spark, tmp_path):
    # These passwords and keys are fake test values.
    cases = [
        ("\U0001f600 PassWord: hunter, passwd=short", (1, 0, 0), "assign:2:18"),
        (f'token = "{"0a" * 12}"', (1, 0, 1), "assign:0:33,hex:9:33"),
        (
            f"{'0' * 23}api_key=AKIA{'Z' * 16}",
            (1, 1, 1),
            "hex:0:24,assign:23:51,access:31:51",
        ),
        (None, (0, 0, 0), ""),
    ]
    table = pa.table(
        {"doc_id": range(len(cases)), "text": [text for text, _, _ in cases]}
    )
    pq.write_table(table, tmp_path / "documents.parquet")
    rows = sorted(queries.secret_findings(spark, str(tmp_path)).collect())
    for row, (_, expected_counts, expected_spans) in zip(rows, cases, strict=True):
        assert (row.n_assign, row.n_access, row.n_hex) == expected_counts
        assert row.base_sha256 == hashlib.sha256(expected_spans.encode()).hexdigest()
        assert (
            ",".join(
                span for span in row.spans.split(",") if not span.startswith("random")
            )
            == expected_spans
        )


def test_language_model_scores(spark, sample, docs):
    model = brute_force.NgramModel(
        [row["text"] for doc_id, row in docs.items() if assign_fold(doc_id, 7) != 2],
        3,
        500,
    )
    results = collect_by_doc_id(queries.language_model_scores(spark, sample), docs)
    for doc_id, row in results.items():
        actual = (
            row.n_tokens,
            row.n_known,
            row.base_score,
            row.score,
            row.train_tokens,
        )
        assert actual == pytest.approx(model.describe(docs[doc_id]["text"]), rel=1e-9)
        assert row.held_out == (assign_fold(doc_id, 7) == 2)
    assert (
        sum(row.score - row.base_score for row in results.values() if row.held_out) > 0
    )


def test_page_texts(spark, sample):
    rows = queries.page_texts(spark, sample).collect()
    assert len(rows) == pq.read_metadata(f"{sample}/pages.parquet").num_rows
    assert all(
        row.text.startswith("* ") and "©" in row.text and "<" not in row.text
        for row in rows
    )


def test_repeated_passages_match_reference_sql(spark, sample):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample}/documents.parquet").create_view("documents")
        expected = connection.sql(queries.REPEATED_PASSAGES_SQL).to_arrow_table()
    assert_same_table(queries.repeated_passages(spark, sample), expected)


def test_language_predictions_generalize_to_held_out_documents(spark, sample, docs):
    held_out = [
        row
        for row in collect_by_doc_id(
            queries.language_predictions(spark, sample), docs
        ).values()
        if row.held_out
    ]
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in docs if assign_fold(doc_id, 4) == 2
    }
    n_correct = sum(
        row.lang_pred == docs[row.doc_id]["lang"] and not row.rejected
        for row in held_out
    )
    assert n_correct >= 0.99 * len(held_out)


def test_each_stage_affects_only_its_target_documents(spark, tmp_path, capsys):
    clean_texts = {doc_id: generate_text(doc_id, 900) for doc_id in range(20)}
    benchmark_text = generate_text("benchmark", 30)
    dirty_texts = {
        20: "12345 !!!",
        21: "Το γρήγορο καφέ αλεπουδάκι πηδά " * 5,
        22: clean_texts[0],
        23: clean_texts[1] + " more",
        24: f"{generate_text(24, 50)} {replace_words(benchmark_text, range(0, 30, 6))}",
        # This password is a fake test value.
        25: f"{generate_text(25, 200)} password = swordfish",
    }
    rows = [
        (doc_id, text, "en" if doc_id in clean_texts else None, "web", len(text))
        for doc_id, text in (clean_texts | dirty_texts).items()
    ]
    corpus_dir = write_corpus(tmp_path, rows, [benchmark_text])
    df, dropped_ids_by_stage = queries.read_table(spark, corpus_dir), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, df, corpus_dir).write.parquet(f"{corpus_dir}/{name}")
        previous_df, df = df, spark.read.parquet(f"{corpus_dir}/{name}")
        assert df.schema == previous_df.schema
        dropped_ids_by_stage.append(
            sorted(
                row.doc_id
                for row in previous_df.select("doc_id")
                .exceptAll(df.select("doc_id"))
                .collect()
            )
        )
    assert dropped_ids_by_stage == [[20, 21], [22, 23], [24], []]
    expected = clean_texts | {25: dirty_texts[25].replace("swordfish", "[SECRET]")}
    assert {row.doc_id: (row.text, row.n_chars) for row in df.collect()} == {
        doc_id: (text, len(text)) for doc_id, text in expected.items()
    }

    corpus_pipeline.main([corpus_dir, f"{corpus_dir}/sequences"])
    sequences = spark.read.parquet(capsys.readouterr().out.strip()).collect()
    pieces = [
        row.ids[4 * start : 4 * end]
        for row in sequences
        for start, end in pairwise([*row.offsets, row.length])
    ]
    assert sorted(pieces) == sorted(
        row.ids for row in queries.build_checksummed_pieces(df).collect()
    )


@pytest.mark.parametrize(
    ("stage", "n_rows"), list(zip(dict(corpus_pipeline.STAGES), [10, 8, 12, 15, None]))
)
def test_each_stage_handles_edge_case_rows(spark, tmp_path, stage, n_rows):
    rows = [
        (doc_id, text, "en" if doc_id in (1, 6, 7, 8) else None, None, None)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    corpus_dir = write_corpus(tmp_path, rows, [generate_text(7, 40), None])
    result_df = dict(corpus_pipeline.STAGES)[stage](
        spark, queries.read_table(spark, corpus_dir), corpus_dir
    )
    assert (
        result_df.count() == n_rows
        if n_rows
        else result_df.filter("piece = 0").count() == len(rows)
    )


def test_pipeline_handles_empty_tables_and_removes_intermediate_outputs(
    spark, tmp_path
):
    scratch_dir = Path(
        spark.conf.get("spark.checkpoint.dir"),
        "routemark",
        spark.sparkContext.applicationId,
    )
    existing_paths = set(scratch_dir.glob("*"))
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [])).collect() == []
    assert [
        path.name.partition("-")[0]
        for path in set(scratch_dir.glob("*")) - existing_paths
    ] == ["best_fit_packing"]
