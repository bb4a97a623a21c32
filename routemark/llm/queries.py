"""Prebuilt queries that run the corpus operators on ``documents``, ``labels``, ``benchmark`` and ``pages`` tables.

Each query takes ``(spark, data_dir)``. Where the result can be expressed in plain SQL, a constant next to the
function holds the equivalent DuckDB query, which the tests use as a reference.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from routemark.llm import (
    decontamination,
    html_text,
    languages,
    ngram_scoring,
    packing,
    secret_scan,
    simhash,
    spot_signatures,
    substrings,
    tokens,
    toxicity,
)
from routemark.llm.spans import total_length

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_LENGTH = 2048


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a document is in the given fold, based on the CRC-32 of its id. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read_table(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum instead of its token ids."""
    return packing.pack_pieces(
        build_checksummed_pieces(read_table(spark, data_dir)).drop("ids"),
        SEQUENCE_LENGTH,
    )


def build_checksummed_pieces(docs: DataFrame) -> DataFrame:
    """Run ``tokenize_into_pieces`` with the default tokenizer and length, adding a CRC-32 of each piece's token ids."""
    return tokens.tokenize_into_pieces(
        docs, TOKENIZER_FILE, SEQUENCE_LENGTH
    ).withColumn("ids_crc32", crc32("ids"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document overlaps a benchmark item."""
    return decontamination.find_benchmark_overlaps(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def spot_signature_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by matching spot signatures, using the most frequent words in the corpus as anchors."""
    docs = read_table(spark, data_dir)
    return spot_signatures.find_matching_groups(
        docs,
        spot_signatures.SpotSignatureConfig(spot_signatures.select_anchor_words(docs)),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding the labels of one of five folds out of training."""
    docs = read_table(spark, data_dir)
    held_out = in_fold(0, 5)
    model = toxicity.fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of the regex-based findings.

    Spans cover the whole regex match, so an assignment's span runs from its keyword to the end of its value.
    """

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    docs = read_table(spark, data_dir)
    regex_kinds = [secret_scan.ASSIGN, secret_scan.ACCESS, secret_scan.HEX]
    model = secret_scan.fit_secret_model(secret_scan.generate_labelled_samples(docs))
    return secret_scan.find_secrets(docs, model, whole_matches=True).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in regex_kinds
        ],
        sha2(format_spans(filter_by_kind(*regex_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under trigram and add-one unigram models fit on six of seven folds."""
    scores = ngram_scoring.score_texts(
        read_table(spark, data_dir), is_training=~in_fold(2, 7)
    )
    held_out = (~col("is_training")).alias("held_out")
    base_score = col("unigram_score").alias("base_score")
    return scores.select(
        "doc_id", held_out, "n_tokens", "n_known", "train_tokens", base_score, "score"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's visible text, preserving its rendered layout."""
    return html_text.extract_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word passages seen in earlier documents, returning word counts and a digest of the remaining text."""
    cleaned = substrings.remove_repeated_passages(read_table(spark, data_dir))
    n_removed = total_length(col("removed")).alias("n_removed")
    return cleaned.select(
        "doc_id", "n_words", n_removed, sha2("text", 256).alias("kept_sha256")
    )


REPEATED_PASSAGES_SQL = r"""
WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER thirteen AS passage FROM words
    WINDOW thirteen AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    QUALIFY count(*) OVER thirteen = 13
),
repeats AS (SELECT doc_id, place FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)),
covered AS (SELECT doc_id, unnest(range(place, place + 13)) AS place FROM repeats),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM words ANTI JOIN covered USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding one of four folds out of training."""
    docs = read_table(spark, data_dir)
    held_out = in_fold(2, 4)
    predictions = languages.identify_languages(
        docs, languages.fit_language_models(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        col("lang").alias("lang_pred"),
        col("confidence").alias("score"),
        "cross_entropy",
        "rejected",
    )
